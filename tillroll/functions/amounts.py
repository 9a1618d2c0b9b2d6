"""Exact decimal arithmetic on prices and quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tillroll.schemas import MONEY_SUM


def is_plain_decimal(text: Column) -> Column:
    """Check whether a string is digits with an optional minus sign and dot-separated fractional part."""
    return text.rlike(r"^-?\d+(\.\d+)?\z")


def parse_amount(text: Column, data_type: DataType) -> Column:
    """Parse a plain decimal, rounded to the type's scale. Other formats (`12,50`, `1e3`) and overflow return null."""
    return F.when(is_plain_decimal(text), text.try_cast(data_type))


def round_amount(amount: Column, scale: int = 2) -> Column:
    """Round a monetary amount to `scale` decimal places using HALF_UP (ties away from zero)."""
    return F.round(amount, scale).cast(DecimalType(MONEY_SUM.precision, scale))


def whole_amount(amount: Column) -> Column:
    """Round an amount to whole units. Uses precision 20 because revenue overflows Spark's default of 10."""
    return amount.cast(DecimalType(20, 0))


def line_revenue(quantity: str, price: str) -> Column:
    """Return the exact, signed product of quantity and price, or null if either is null."""
    return F.col(quantity) * F.col(price)
