"""Prevent Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Force an expression to be evaluated exactly once per row. Use only as a top-level column in a projection.

    Spark re-evaluates a projected expression in every pushed-down filter and for every match in a
    broadcast join. Wrapping the expression in a generator prevents both.
    """
    return F.explode(F.array(expression))
