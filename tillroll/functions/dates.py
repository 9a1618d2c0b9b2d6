"""Column functions for parsing and formatting dates in the sales exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Supported date formats. A date must be followed by a space, a T or the end of the string.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_END_PATTERN = r"(?![^ T])"
_PADDED_DOTTED_DATE_PATTERN = rf"^\d\d\.\d\d\.{_YEAR_PATTERN}{_DATE_END_PATTERN}"
_DOTTED_DATE_PATTERN = rf"(?s)^(\d\d?)\.(\d\d?)\.({_YEAR_PATTERN}){_DATE_END_PATTERN}.*"
_ISO_DATE_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d{_DATE_END_PATTERN}"


def parse_day(text: Column) -> Column:
    """Parse a `d.M.yyyy` or `yyyy-MM-dd` string as a date, ignoring any time after a space or T.

    Other formats and invalid dates return null instead of raising an error. The most common format,
    `05.03.2022`, is reordered with substrings, which is much cheaper than pattern-based parsing.
    """
    reordered_date = F.concat_ws(
        "-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)
    )
    return (
        F.when(text.rlike(_PADDED_DOTTED_DATE_PATTERN), reordered_date)
        .when(text.rlike(_ISO_DATE_PATTERN), text.substr(1, 10))
        .when(
            text.rlike(_DOTTED_DATE_PATTERN),
            F.regexp_replace(text, _DOTTED_DATE_PATTERN, "$3-$2-$1"),
        )
        .try_cast("date")
    )


def extract_date(df: DataFrame, column: str) -> Column:
    """Convert a string, date or timestamp column of `df` to a date."""
    if isinstance(df.schema[column].dataType, StringType):
        return parse_day(F.col(column))
    return F.col(column).cast("date")


def format_dotted_date(date: Column) -> Column:
    """Format a date as `dd.MM.yyyy`."""
    return F.date_format(date, "dd.MM.yyyy")


def format_month(date: Column) -> Column:
    """Format a date as `yyyy-MM`, or `undated` if null, so the result is safe to use as a partition value."""
    return F.coalesce(date.cast("string").substr(1, 7), F.lit("undated"))
