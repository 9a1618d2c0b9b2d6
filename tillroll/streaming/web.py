"""Streaming jobs for web order lines and web baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.items import split_items
from tillroll.operators.joins import prune_by_key_ranges
from tillroll.operators.mining.rules import predict
from tillroll.operators.web_reports import daily_totals
from tillroll.session import clone_session
from tillroll.sources.dataset import create_literal_table
from tillroll.sources.incremental import AppendTable, UpsertTable, replace_by
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.feeds import Feed, process_available

# Lines are pre-aggregated by day before the shuffle, so a few state store partitions suffice at any volume.
DAILY_STATE_PARTITIONS = 4


def update_daily_sales(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Incrementally update daily sales totals, accepting arbitrarily late lines.

    Spark's state store holds the exact sums in one small row per day and emits the days that each batch
    changes. Those totals are rounded once and upserted into the table.
    """

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so it must run once even for a retried batch.
        table.merge(batch_id, materialize(updates_df))

    stream_session = clone_session(
        warehouse.spark, {"spark.sql.shuffle.partitions": str(DAILY_STATE_PARTITIONS)}
    )
    totals_df = daily_totals(feed.stream(stream_session))
    table = UpsertTable(warehouse, "web_daily_sales", replace_by("order_date"))
    table.declare(totals_df)
    process_available(warehouse, table.name, totals_df, write_batch, mode="update")
    return table.read()


def drop_repeated_lines(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Deduplicate order lines across all batches, ignoring `loaded_at`, and append the new ones.

    Duplicates within a batch are combined before the shuffle. Duplicates share an `order_id`, so each
    batch is compared only with existing lines from the same orders.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = prune_by_key_ranges(
            table.read().filter(F.col("batch_id") < batch_id), batch_df, "order_id"
        )
        distinct_df = batch_df.distinct()
        is_duplicate = [
            distinct_df[column].eqNullSafe(existing_df[column])
            for column in distinct_df.columns
        ]
        table.append(batch_id, distinct_df.join(existing_df, is_duplicate, "left_anti"))

    lines_df = feed.stream(warehouse.spark).drop("loaded_at")
    table = AppendTable(warehouse, "web_lines_distinct")
    table.declare(lines_df)
    process_available(warehouse, table.name, lines_df, write_batch)
    return table.read().drop("batch_id")


def score_baskets(
    warehouse: Warehouse, feed: Feed, rules_table: str = "web_rules"
) -> DataFrame:
    """Append a `prediction` for each incoming basket line (`line_id`, `line_text`) using saved association rules."""
    rules_df = warehouse.table(rules_table)

    def score_lines(lines_df: DataFrame) -> DataFrame:
        baskets_df = lines_df.select(
            "line_id", F.array_distinct(split_items(F.col("line_text"))).alias("items")
        )
        return predict(baskets_df, rules_df, "line_id").drop("items")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_id, score_lines(batch_df))

    table = AppendTable(warehouse, "web_predictions")
    table.declare(score_lines(create_literal_table(warehouse.spark, [], feed.schema)))
    process_available(warehouse, table.name, feed.stream(warehouse.spark), write_batch)
    return table.read().drop("batch_id")
