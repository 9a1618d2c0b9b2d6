"""Column functions for validating and parsing raw CSV records with an unknown number of fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4180 grammar, extended to allow non-ASCII characters. Possessive quantifiers prevent the
# regex engine from recursing on long fields.
_QUOTED_TEXT_PATTERN = r'[^"\x00-\x09\x0b\x0c\x0e-\x1f\x7f]*+'
_UNQUOTED_TEXT_PATTERN = r'[^",\x00-\x1f\x7f]*+'
_VALID_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}(?:""{_QUOTED_TEXT_PATTERN})*+"|{_UNQUOTED_TEXT_PATTERN})'
_VALID_RECORD_PATTERN = rf"^{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"

# Matches a comma and the following field. A field with malformed quoting extends to the next comma.
_NEXT_FIELD_PATTERN = r',((?:"[^"]*+")*+[^,]*+)'
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def is_valid_record(record: Column) -> Column:
    """Check whether the string is exactly one correctly quoted CSV record."""
    return record.rlike(_VALID_RECORD_PATTERN)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted field, meaning the record continues on the next line."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def is_data_record(record: Column, header: Column) -> Column:
    """Check whether the record is neither an empty line nor a repeated header row."""
    return (record != "") & (record != header)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.when(
        record.contains('"'),
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_NEXT_FIELD_PATTERN)),
    ).otherwise(F.split(record, ","))


def field_value(field: Column) -> Column:
    """Unquote a field returned by `split_fields`. A missing field becomes an empty string."""
    unquoted = F.regexp_replace(F.regexp_replace(field, r'^"|"\z', ""), '""', '"')
    return F.when(field.startswith('"'), unquoted).otherwise(
        F.coalesce(field, F.lit(""))
    )


def get_field_by_name(fields: Column, header_fields: Column, name: str) -> Column:
    """Look up a field value by header name, returning an empty string if the name is not in the header."""
    position = F.greatest(
        F.array_position(header_fields, name),
        F.array_position(header_fields, f'"{name}"'),
    )
    return field_value(F.get(fields, position.cast("int") - 1))
