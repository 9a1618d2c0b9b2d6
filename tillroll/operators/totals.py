"""Product-level aggregations that retain a product name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_with_name(
    lines: DataFrame, keys: Sequence[str], **aggs: Column
) -> DataFrame:
    """Compute sums or counts per group, with the minimum `product_name` as a deterministic label.

    Aggregating strings makes Spark use sort aggregation instead of hash aggregation. Lines are therefore
    first hash-aggregated to one row per group and name variant, so only those few rows are sorted.
    """
    subtotals = lines.groupBy(*keys, "product_name").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    schema = subtotals.schema
    return subtotals.groupBy(*keys).agg(
        F.min("product_name").alias("product_name"),
        *(F.sum(name).cast(schema[name].dataType).alias(name) for name in aggs),
    )


def aggregate_small_groups_with_name(
    lines: DataFrame, keys: Sequence[str], **aggs: Column
) -> DataFrame:
    """Single-shuffle `aggregate_with_name` for small groups, such as product-days, that rarely have name variants."""
    agg_exprs = (expr.alias(name) for name, expr in aggs.items())
    return lines.groupBy(*keys).agg(
        F.min("product_name").alias("product_name"), *agg_exprs
    )
