"""Basket-level aggregation and sampling of sales lines.

The collection functions return one row per basket. The mining and co-occurrence operators read the
lines directly instead, so that a very large basket never has to fit into a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schemas import MONEY_SUM
from tillroll.validation import require_columns, require_fraction

_SAMPLE_RESOLUTION = 10**9


def to_basket_lines(
    lines: DataFrame, key: str = "receipt_id", item: str = "product_id"
) -> DataFrame:
    """Project lines to the (`basket`, `item`) schema used by the mining operators, dropping null keys."""
    require_columns("lines", lines, key, item)
    return lines.filter(F.isnotnull(key)).select(
        F.col(key).alias("basket"), F.col(item).alias("item")
    )


def collect_item_sets(
    lines: DataFrame, key: str = "receipt_id", item: str = "product_id"
) -> DataFrame:
    """Collect each basket's distinct `items` in ascending order, deduplicating before the shuffle."""
    return (
        lines.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.sort_array(F.collect_set(item)).alias("items"))
    )


def collect_item_lists(
    lines: DataFrame, key: str = "receipt_id", item: str = "product_id"
) -> DataFrame:
    """Collect each basket's `items` in ascending order, one entry per line. Duplicates are shuffled as counts."""
    item_counts = F.sort_array(
        F.collect_list(F.when(F.isnotnull(item), F.struct(item, "_n")))
    )
    return (
        lines.filter(F.isnotnull(key))
        .groupBy(key, item)
        .agg(F.count("*").cast("int").alias("_n"))
        .groupBy(key)
        .agg(
            F.flatten(
                F.transform(item_counts, lambda x: F.array_repeat(x[item], x["_n"]))
            ).alias("items")
        )
    )


def format_baskets_as_text(
    lines: DataFrame, key: str = "receipt_id", item: str = "product_id"
) -> DataFrame:
    """Format each basket's distinct items as a space-separated string and include its `first_item`."""
    return collect_item_sets(lines, key, item).select(
        key,
        F.get("items", 0).alias("first_item"),
        F.array_join("items", " ").alias("items_text"),
    )


def profile_basket_sizes(lines: DataFrame) -> DataFrame:
    """Compute basket count, line count, revenue and cumulative basket share per basket size.

    Basket size is the number of distinct products. The unpartitioned window is safe because it
    has one row per size, and n lines produce at most sqrt(2n) sizes.
    """
    by_size = (
        lines.filter("receipt_id IS NOT NULL")
        .groupBy("receipt_id")
        .agg(
            F.count_distinct("product_id").cast("int").alias("basket_size"),
            F.count("*").alias("n_lines"),
            F.sum("gross_price").alias("revenue"),
        )
        .groupBy("basket_size")
        .agg(
            F.count("*").alias("n_baskets"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        )
    )
    running_window = Window.orderBy("basket_size")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return by_size.withColumn(
        "cumulative_share",
        F.sum("n_baskets").over(running_window) / F.sum("n_baskets").over(full_window),
    )


def sample_baskets(
    lines: DataFrame, fraction: float, key: str = "receipt_id", seed: int = 0
) -> DataFrame:
    """Sample a fraction of the baskets, keeping all lines of each sampled basket.

    Sampling hashes the key, so it needs no shuffle and is deterministic across runs and retries.
    """
    require_fraction("fraction", fraction)
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_SAMPLE_RESOLUTION))
    return lines.filter(
        F.isnotnull(key) & (hash_bucket < round(fraction * _SAMPLE_RESOLUTION))
    )
