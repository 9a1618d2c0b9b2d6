"""Streaming jobs for store sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.dates import extract_date, format_month
from tillroll.operators.cleaning import clean, with_day
from tillroll.operators.joins import prune_by_key_ranges
from tillroll.schemas import STORE_EXPORT
from tillroll.sources.incremental import (
    AppendTable,
    UpsertTable,
    aggregate_by,
    replace_by,
)
from tillroll.sources.scratch import materialize_with_count
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.feeds import Feed, process_available, create_resumable_writer


def append_cleaned_lines(
    warehouse: Warehouse, feed: Feed, name: str = "cleaned_store_lines"
) -> DataFrame:
    """Clean incoming lines, parse their dates and append them to a table exactly once."""
    lines_df = with_day(clean(feed.stream(warehouse.spark)), "delivery_date").select(
        *STORE_EXPORT.schema.names
    )
    warehouse.ensure(name, lines_df.schema)
    create_resumable_writer(warehouse, name, lines_df).toTable(
        warehouse.qualified(name), "parquet"
    ).awaitTermination()
    return warehouse.table(name)


def close_store_days(
    warehouse: Warehouse, feed: Feed, grace_days: int = 7
) -> DataFrame:
    """Keep each store's daily revenue from the cleaned lines that arrive within `grace_days` of their day.

    Later and undated lines go to the table `store_lines_set_aside`. Lateness is judged by each line's
    own `loaded_at`; a watermark would make the outcome depend on how the lines are batched.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: totals_table.merge(batch_id, _aggregate_daily_totals(batch_df)),
            lambda: rejected_table.append(batch_id, _get_rejected_lines(batch_df)),
        )

    cleaned_df = clean(feed.stream(warehouse.spark))
    flagged_df = cleaned_df.withColumn(
        "day", extract_date(cleaned_df, "delivery_date")
    ).withColumn(
        "in_time",
        F.coalesce(
            F.datediff(F.to_date("loaded_at"), "day") <= grace_days, F.lit(False)
        ),
    )
    merge_totals = aggregate_by(
        ["month", "store_id", "delivery_date"],
        revenue=F.sum("revenue"),
        n_lines=F.sum("n_lines"),
    )
    totals_table = UpsertTable(
        warehouse, "store_day_totals", merge_totals, partition="month"
    )
    rejected_table = AppendTable(warehouse, "store_lines_set_aside")
    totals_table.declare(_aggregate_daily_totals(flagged_df))
    rejected_table.declare(_get_rejected_lines(flagged_df))
    process_available(warehouse, totals_table.name, flagged_df, write_batch)
    return totals_table.read().drop("month")


def assemble_baskets(
    warehouse: Warehouse, feed: Feed, partition_receipts: int = 500_000
) -> DataFrame:
    """Upsert each receipt's distinct products, line count and revenue, accepting arbitrarily late lines.

    Each batch writes new receipts to new partitions of at most about `partition_receipts` rows. An existing
    partition is rewritten only when a late line arrives for one of its receipts.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.recover()
        incoming_df, n_incoming = materialize_with_count(_aggregate_baskets(batch_df))
        existing_df = prune_by_key_ranges(table.read(), incoming_df, "receipt_id")
        # Hash partitioning is uneven, so target half the maximum partition size on average.
        n_partitions = 2 * n_incoming // partition_receipts + 1
        table.merge(
            batch_id,
            _merge_saved_baskets(
                _assign_lots(incoming_df, batch_id, n_partitions), existing_df
            ),
        )

    cleaned_df = clean(feed.stream(warehouse.spark)).filter("receipt_id IS NOT NULL")
    cleaned_df = cleaned_df.select("receipt_id", "product_id", "gross_price")
    table = UpsertTable(
        warehouse, "receipt_baskets", replace_by("receipt_id"), partition="lot"
    )
    table.declare(_assign_lots(_aggregate_baskets(cleaned_df), 0, 1))
    process_available(warehouse, table.name, cleaned_df, write_batch)
    return table.read().drop("lot")


def _aggregate_daily_totals(flagged_df: DataFrame) -> DataFrame:
    return (
        flagged_df.filter("in_time")
        .groupBy("store_id", F.col("day").alias("delivery_date"))
        .agg(F.sum("gross_price").alias("revenue"), F.count("*").alias("n_lines"))
        .withColumn("month", format_month(F.col("delivery_date")))
    )


def _get_rejected_lines(flagged_df: DataFrame) -> DataFrame:
    reason = F.when(F.isnull("day"), "undated").otherwise("late")
    return (
        flagged_df.filter("NOT in_time")
        .withColumn("reason", reason)
        .drop("day", "in_time")
    )


def _aggregate_baskets(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("receipt_id").agg(
        F.collect_set("product_id").alias("items"),
        F.count("*").alias("n_lines"),
        F.sum("gross_price").alias("revenue"),
    )


def _assign_lots(baskets_df: DataFrame, batch_id: int, n_partitions: int) -> DataFrame:
    return baskets_df.withColumn(
        "lot", F.expr(f"'{batch_id}-' || pmod(xxhash64(receipt_id), {n_partitions})")
    )


def _merge_saved_baskets(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge each incoming basket with the existing row for its receipt, if any."""
    return (
        incoming_df.alias("new")
        .join(existing_df.alias("old"), "receipt_id", "left")
        .selectExpr(
            "receipt_id",
            "sort_array(coalesce(array_union(old.items, new.items), new.items)) AS items",
            "coalesce(old.n_lines, 0) + new.n_lines AS n_lines",
            "coalesce(old.revenue + new.revenue, old.revenue, new.revenue) AS revenue",
            "coalesce(old.lot, new.lot) AS lot",
        )
    )
