"""Incrementally join streaming store and web sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.functions.dates import format_month
from tillroll.operators.channels import CHANNELS, store_sales, web_sales
from tillroll.operators.cleaning import clean
from tillroll.operators.joins import many_to_many_join, rebalance
from tillroll.sources.incremental import AppendTable
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.feeds import Feed, process_available

MATCH_KEYS = ["supplier_product_id", "sale_date"]


def match_same_day(warehouse: Warehouse, store_feed: Feed, web_feed: Feed) -> DataFrame:
    """Join cleaned store lines to web lines on product and sale date, and append the matches.

    Either side can arrive arbitrarily late, so a stream-stream join would need unbounded executor state.
    Lines are instead persisted in `channel_lines`, partitioned by month. Each batch joins its new lines
    to the stored lines for the dates it covers, so a pair is emitted exactly once, by the batch that
    completes it.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics = _append_lines(history_table, batch_id, batch_df)
        is_new = F.col("batch_id") == batch_id
        is_old = F.col("batch_id") < batch_id
        dates_sql = (
            ", ".join(f"date_from_unix_date({day})" for day in metrics["days"])
            or "NULL"
        )
        lines_df = history_table.read().filter(f"sale_date IN ({dates_sql})")
        store_lines_df = lines_df.filter(
            is_new | (is_old & F.col("month").isin(metrics["web_months"]))
        )
        web_lines_df = lines_df.filter(
            is_new | (is_old & F.col("month").isin(metrics["store_months"]))
        )
        matches_table.append(
            batch_id, _join_new_pairs(store_lines_df, web_lines_df, batch_id)
        )

    spark = warehouse.spark
    sales_df = (
        store_sales(clean(store_feed.stream(spark)), "receipt_id")
        .unionByName(
            web_sales(web_feed.stream(spark), "order_id"), allowMissingColumns=True
        )
        .dropna(subset=MATCH_KEYS)
        .drop("quantity")
        .withColumn("month", format_month(F.col("sale_date")))
    )
    history_table = AppendTable(
        warehouse, "channel_lines", partition_by=["channel", "month"]
    )
    matches_table = AppendTable(warehouse, "same_day_matches")
    history_table.declare(sales_df)
    empty_df = history_table.read().limit(0)
    matches_table.declare(_join_new_pairs(empty_df, empty_df, 0))
    process_available(warehouse, matches_table.name, sales_df, write_batch)
    return matches_table.read().drop("batch_id")


def _append_lines(
    history_table: AppendTable, batch_id: int, lines_df: DataFrame
) -> dict[str, list]:
    """Append lines sorted by date, collecting their `days`, `store_months` and `web_months` in the same pass."""
    observation = Observation()
    rebalanced_df = rebalance(
        lines_df, ["channel", "month"], "supplier_product_id"
    ).observe(
        observation,
        # Safe to collect because dates have low cardinality.
        F.collect_set(F.unix_date("sale_date")).alias("days"),
        *(
            F.collect_set(F.when(F.col("channel") == name, F.col("month"))).alias(
                f"{name}_months"
            )
            for name in CHANNELS
        ),
    )
    history_table.append(
        batch_id, rebalanced_df.sortWithinPartitions("channel", "month", "sale_date")
    )
    return observation.get


def _join_new_pairs(
    store_lines_df: DataFrame, web_lines_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the pairs with at least one line from this batch, using a single join.

    All web lines join to new store lines, and new web lines also join to historical store lines.
    `store_is_new` is part of the join key, so two historical lines are never matched again.
    """
    is_new = F.col("batch_id") == batch_id
    join_keys = [*MATCH_KEYS, "store_is_new"]
    store_df = store_lines_df.filter("channel = 'store'").withColumn(
        "store_is_new", is_new
    )
    web_df = web_lines_df.filter("channel = 'web'").withColumn(
        "store_is_new", F.lit(True)
    )
    if batch_id > 0:
        web_df = web_df.union(
            web_df.filter(is_new).withColumn("store_is_new", F.lit(False))
        )
    return many_to_many_join(
        store_df.selectExpr(*join_keys, "receipt_id", "revenue AS store_revenue"),
        web_df.selectExpr(*join_keys, "order_id", "revenue AS web_revenue"),
        join_keys,
    ).select(*MATCH_KEYS, "receipt_id", "order_id", "store_revenue", "web_revenue")
