"""Incremental batch and streaming queries that return the final table after all input is processed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.items import split_items
from tillroll.jobs import store_loads
from tillroll.jobs.basket_mining import CONFIDENCE, WEB_SUPPORT
from tillroll.operators.mining.itemsets import mine_baskets
from tillroll.operators.mining.rules import generate_association_rules
from tillroll.plans import sql_parts as sql
from tillroll.plans.inputs import store_lines, web_lines
from tillroll.plans.web import WEB_SALES_BY_DAY_SQL
from tillroll.schemas import STORE_EXPORT
from tillroll.sources.dataset import read_table
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import channels, store, web
from tillroll.streaming.feeds import replay, replay_in_order

# Start dates of the second and third incremental loads.
LOAD_STARTS = (dt.date(2023, 7, 1), dt.date(2024, 1, 1))


def store_daily_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily sales per product over three incremental loads, including late-arriving lines."""
    return _merge_loads(spark, data_dir, store_loads.merge_daily_sales)


STORE_DAILY_SALES_UPSERT_SQL = f"""
WITH {sql.CLEANED_CTE}
SELECT sale_day AS delivery_date, product_id, sum(gross_price)::DECIMAL(28, 4) AS revenue,
       sum(quantity)::DECIMAL(28, 3) AS quantity, count(*) AS n_lines,
       max(CASE WHEN loaded_at < '2023-07-01' THEN 1 WHEN loaded_at < '2024-01-01' THEN 2 ELSE 3 END) AS last_run
FROM cleaned GROUP BY sale_day, product_id"""


def product_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each store product's latest name and supplier product ID over three incremental loads."""
    return _merge_loads(spark, data_dir, store_loads.merge_product_master)


PRODUCT_MASTER_UPSERT_SQL = f"""
WITH {sql.CLEANED_CTE}
SELECT product_id, any_value(product_name ORDER BY loaded_at DESC, product_name) AS product_name,
       any_value(supplier_product_id ORDER BY loaded_at DESC, supplier_product_id) AS supplier_product_id,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM cleaned GROUP BY product_id"""


def stream_store_clean_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of store lines and append them to a table exactly once."""
    stream_df = replay(store_lines(spark, data_dir).select(*STORE_EXPORT.schema.names))
    return store.append_cleaned_lines(Warehouse.for_query(spark), stream_df)


STREAM_STORE_CLEAN_APPEND_SQL = f"""
WITH {sql.CLEANED_CTE}
SELECT receipt_id, product_id, product_name, supplier_product_id, store_id, store_name,
       sale_day AS delivery_date, quantity, gross_price
FROM cleaned"""


def stream_store_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue per store from lines that arrive within seven days, quarantining the rest."""
    warehouse = Warehouse.for_query(spark)
    for stream_df in replay_in_order(store_lines(spark, data_dir), "loaded_at"):
        totals = store.close_store_days(warehouse, stream_df)
    return totals


STREAM_STORE_DAY_CLOSE_SQL = f"""
WITH {sql.CLEANED_CTE}
SELECT store_id, sale_day AS delivery_date, sum(gross_price)::DECIMAL(28, 4) AS revenue, count(*) AS n_lines
FROM cleaned WHERE loaded_at::DATE <= sale_day + 7 GROUP BY store_id, sale_day"""


def stream_receipt_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate store lines into receipt baskets across micro-batches."""
    stream_df = replay(
        store_lines(spark, data_dir).select("receipt_id", "product_id", "gross_price")
    )
    return store.assemble_baskets(Warehouse.for_query(spark), stream_df)


STREAM_RECEIPT_BASKETS_SQL = f"""
WITH {sql.CLEANED_CTE}
SELECT receipt_id, list(DISTINCT product_id ORDER BY product_id) AS items, count(*) AS n_lines,
       sum(gross_price)::DECIMAL(28, 4) AS revenue
FROM cleaned WHERE receipt_id IS NOT NULL GROUP BY receipt_id"""


def stream_web_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily web sales from a stream of order lines."""
    stream_df = replay(
        web_lines(spark, data_dir).select(
            "order_date", "product_id", "quantity", "line_revenue"
        )
    )
    return web.update_daily_sales(Warehouse.for_query(spark), stream_df)


STREAM_WEB_DAILY_SALES_SQL = WEB_SALES_BY_DAY_SQL


def stream_web_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of web order lines."""
    return web.drop_repeated_lines(
        Warehouse.for_query(spark), replay(web_lines(spark, data_dir))
    )


STREAM_WEB_DEDUP_SQL = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM web_trx"


def stream_basket_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine and save association rules, then use them to recommend products for a stream of web baskets."""
    warehouse = Warehouse.for_query(spark)
    lines = read_table(spark, data_dir, "web_baskets")
    baskets = lines.select(split_items(F.col("line_text")).alias("items"))
    itemsets, stream_df = run_concurrently(
        spark, lambda: mine_baskets(baskets, WEB_SUPPORT), lambda: replay(lines)
    )
    warehouse.save(generate_association_rules(itemsets, CONFIDENCE), "web_rules")
    return web.score_baskets(warehouse, stream_df, "web_rules")


STREAM_BASKET_PREDICTIONS_SQL = f"""
WITH RECURSIVE {sql.WEB_BASKETS_CTE}, {sql.rules(0.005, 0.4)}, {sql.PREDICTIONS_CTE}
SELECT line_id, coalesce(prediction, []) AS prediction FROM web_baskets LEFT JOIN suggested ON basket = line_id"""


def stream_channel_same_day_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the store and web line streams on product and date."""
    store_columns = [
        "receipt_id",
        "product_id",
        "supplier_product_id",
        "delivery_date",
        "quantity",
        "gross_price",
    ]
    web_columns = ["order_id", "product_id", "order_date", "quantity", "unit_price"]
    store_stream, web_stream = run_concurrently(
        spark,
        lambda: replay(store_lines(spark, data_dir).select(store_columns)),
        lambda: replay(web_lines(spark, data_dir).select(web_columns)),
    )
    return channels.match_same_day(Warehouse.for_query(spark), store_stream, web_stream)


STREAM_CHANNEL_SAME_DAY_JOIN_SQL = f"""
WITH {sql.CLEANED_CTE}, {sql.WEB_CTE}
SELECT supplier_product_id, web.sale_day AS sale_date, receipt_id, order_id,
       {sql.exact_product("cleaned.quantity", "gross_price")} AS store_revenue,
       {sql.exact_product("web.quantity", "unit_price")} AS web_revenue
FROM cleaned JOIN web ON supplier_product_id = web.product_id AND cleaned.sale_day = web.sale_day"""


def _merge_loads(
    spark: SparkSession,
    data_dir: str,
    merge: Callable[[Warehouse, int, DataFrame], DataFrame],
) -> DataFrame:
    warehouse = Warehouse.for_query(spark)
    for run_id, batch_df in store_loads.split_into_loads(
        store_lines(spark, data_dir), LOAD_STARTS
    ):
        merged_df = merge(warehouse, run_id, batch_df)
    return merged_df
