"""Sorting, top-k and running sums that avoid processing an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.scratch import materialize
from tillroll.validation import require_positive_int

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
MAX_PUSHED_LIMIT = 1_000


def sort_descending(df: DataFrame, by: str, *tiebreakers: str) -> DataFrame:
    """Sort descending with nulls last; `tiebreakers` make the order deterministic."""
    return df.orderBy(F.desc_nulls_last(by), *tiebreakers)


def top_rows(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows with their `position`. Each task keeps a local top `k`, avoiding a global sort."""
    require_positive_int("k", k)
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `position`.

    Spark pushes a small row-number limit below the shuffle, so a skewed group shuffles at most
    `k` rows per input partition. For a larger `k`, rows are numbered using range partitioning.
    """
    require_positive_int("k", k)
    if k > MAX_PUSHED_LIMIT:
        ranked = with_running_sums(df, by, order, position=F.lit(1)).drop(
            "position_total"
        )
    else:
        ranked = df.withColumn(
            "position", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    return ranked.filter(F.col("position") <= k)


def with_running_sums(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a running sum (`name`) and a group total (`name_total`) for each non-null amount.

    A plain window would sort each group, or the whole table if `by` is empty, in one task. Instead, rows
    are range-partitioned by the sort order, each partition is summed independently, and only one subtotal
    per partition and group is accumulated across partitions.
    """
    partitioned = materialize(
        df.withColumns(amounts)
        .repartitionByRange(*by, *order)
        .withColumn("_range", F.spark_partition_id())
    )
    # A struct join key makes the join null-safe on the group columns.
    join_key = F.struct(*by, "_range").alias("_piece")
    group_window = Window.partitionBy(*by).orderBy("_range")
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            join_key,
            *(
                (F.sum(name).over(group_window) - F.col(name)).alias(f"_{name}_offset")
                for name in amounts
            ),
            *(
                F.sum(name).over(total_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )
    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn("_piece", join_key)
        .join(offsets, "_piece")
        .withColumns(
            {
                name: F.col(f"_{name}_offset") + F.sum(name).over(running_window)
                for name in amounts
            }
        )
        .drop("_piece", "_range", *(f"_{name}_offset" for name in amounts))
    )


def lower_medians(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact lower `median` of each group's non-null values: the value at rank ceil(n / 2).

    Values are pre-aggregated into counts before the shuffle, so the cost scales with their cardinality.
    """
    histogram = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("_n"))
    )
    median_rank = F.expr("(_upto_total + 1) div 2")
    return (
        with_running_sums(histogram, by, [value_col], _upto=F.col("_n"))
        .filter(
            (F.col("_upto") - F.col("_n") < median_rank)
            & (median_rank <= F.col("_upto"))
        )
        .select(*by, F.col(value_col).alias("median"))
    )
