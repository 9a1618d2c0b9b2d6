"""Support thresholds and pruning of infrequent items before baskets are built."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import materialize_lookup

MAX_BROADCAST_ITEMS = 100_000


def min_count(support: float, n_baskets: int) -> int:
    """Return ceil(support * n_baskets), at least 1, in exact arithmetic. With floats, 0.02 * 350 would round up to 8."""
    return max(1, math.ceil(Fraction(str(support)) * n_baskets))


def support_for_count(count: int, n_baskets: int) -> float:
    """Return a support fraction that MLlib rounds to a minimum count of exactly `count`."""
    return (count - 0.5) / max(n_baskets, 1)


def nullify_rare_items(
    lines: DataFrame, n_lines: int, min_freq: int, key: str | None = None
) -> DataFrame:
    """Set `item` to null if it occurs in fewer than `min_freq` lines, or distinct keys if `key` is given.

    At most n_lines / min_freq distinct items remain, regardless of data size. This bounds the size of both
    the broadcast and every basket collected afterwards, even one that contains a third of all lines.
    """
    item_counts = lines.groupBy("item").agg(
        (F.count_distinct(key) if key else F.count("*")).alias("count")
    )
    frequent_items = item_counts.filter(F.col("count") >= min_freq).select(
        F.col("item").alias("_common")
    )
    frequent_items = (
        F.broadcast(frequent_items)
        if n_lines // min_freq <= MAX_BROADCAST_ITEMS
        else materialize_lookup(frequent_items)
    )
    return (
        lines.join(frequent_items, F.col("item") == F.col("_common"), "left")
        .drop("item")
        .withColumnRenamed("_common", "item")
    )
