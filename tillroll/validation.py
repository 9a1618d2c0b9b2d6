"""Argument validation that fails fast, before any Spark job starts."""

from __future__ import annotations

from numbers import Integral, Real

from pyspark.sql import DataFrame


def require_fraction(name: str, value: object) -> None:
    """Raise `ValueError` unless `value` is a number between 0 and 1, inclusive."""
    if isinstance(value, bool) or not isinstance(value, Real) or not 0 <= value <= 1:
        raise ValueError(f"{name} must be one number from 0 to 1, not {value!r}")


def require_positive_int(name: str, value: object) -> None:
    """Raise `ValueError` unless `value` is a positive integer."""
    if isinstance(value, bool) or not isinstance(value, Integral) or value < 1:
        raise ValueError(f"{name} must be a whole number of at least 1, not {value!r}")


def require_columns(name: str, df: DataFrame, *columns: object) -> None:
    """Raise `ValueError` unless each entry in `columns` names exactly one column of `df`."""
    actual_columns = df.columns
    for column in columns:
        if not isinstance(column, str) or actual_columns.count(column) != 1:
            raise ValueError(
                f"{name} must have one column named {column!r}; found {actual_columns}"
            )
