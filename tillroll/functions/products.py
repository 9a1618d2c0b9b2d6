"""Column functions for classifying store products by product code."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product code prefixes for fuel and wholesale, which are excluded from retail analyses.
EXCLUDED_PREFIXES = ("BT", "AEC", "BET", "VOLG", "QSC", "MAT")
# The subset of excluded prefixes counted in the control report.
AUDITED_PREFIXES = ("AEC", "BET", "BT", "VOLG")


def has_prefix(code: Column, prefixes: Sequence[str]) -> Column:
    """Check whether the code starts with any prefix. Matching is literal and case-sensitive, with no trimming."""
    return reduce(or_, (code.startswith(prefix) for prefix in prefixes), F.lit(False))


def product_family(code: Column) -> Column:
    """Return the product family, i.e. the first two characters of the product code."""
    return code.substr(1, 2)
