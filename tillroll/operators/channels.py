"""Cross-channel comparison of store and web sales.

The supplier's product ID is the key common to both channels. Unlike in the single-channel reports,
revenue here is quantity times price for both channels, so that the two are comparable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import line_revenue
from tillroll.functions.dates import extract_date
from tillroll.functions.evaluation import evaluate_once
from tillroll.operators.joins import many_to_many_join, repartition_if_small

CHANNELS = ("store", "web")


def store_sales(store_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Project store lines to the common sales schema, plus `extra_columns`."""
    return store_lines.select(
        F.lit("store").alias("channel"),
        extract_date(store_lines, "delivery_date").alias("sale_date"),
        "supplier_product_id",
        "quantity",
        line_revenue("quantity", "gross_price").alias("revenue"),
        *extra_columns,
    )


def web_sales(web_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Project web lines to the common sales schema, plus `extra_columns`."""
    return web_lines.select(
        F.lit("web").alias("channel"),
        extract_date(web_lines, "order_date").alias("sale_date"),
        F.col("product_id").alias("supplier_product_id"),
        "quantity",
        line_revenue("quantity", "unit_price").alias("revenue"),
        *extra_columns,
    )


def union_channels(store_lines: DataFrame, web_lines: DataFrame) -> DataFrame:
    """Union store and web lines in the common sales schema."""
    return store_sales(store_lines).unionByName(web_sales(web_lines))


def join_channels_by_product(store_lines: DataFrame, web_lines: DataFrame) -> DataFrame:
    """Join every store line to every web line for the same product, regardless of date.

    The join is many-to-many, so summing its output overcounts. Use `sales_by_day_product` for totals.
    """
    store = store_sales(store_lines, "product_id").select(
        "supplier_product_id",
        "product_id",
        evaluate_once(F.col("sale_date")).alias("delivery_date"),
        evaluate_once(F.col("revenue")).alias("store_revenue"),
    )
    web = web_sales(web_lines).selectExpr(
        "supplier_product_id", "sale_date AS order_date", "revenue AS web_revenue"
    )
    return many_to_many_join(
        repartition_if_small(store), web, ["supplier_product_id"]
    ).select(
        "delivery_date", "product_id", "order_date", "store_revenue", "web_revenue"
    )


def sales_by_day_product(store_lines: DataFrame, web_lines: DataFrame) -> DataFrame:
    """Aggregate daily quantity and revenue per channel for products sold in both channels at any time.

    The channels are unioned and aggregated rather than joined, so every line is counted once. The window
    runs over daily totals, so each partition has at most one row per date.
    """
    measures = [
        _sum_for_channel(channel, measure)
        for channel in CHANNELS
        for measure in ("quantity", "revenue")
    ]
    window = Window.partitionBy("supplier_product_id")
    return (
        _sales_with_product_id(store_lines, web_lines)
        .groupBy("supplier_product_id", "sale_date")
        .agg(*measures, *map(_count_channel_lines, CHANNELS))
        .withColumn(
            "n_fewer",
            F.least(
                F.max("n_store_lines").over(window), F.max("n_web_lines").over(window)
            ),
        )
        .filter("n_fewer > 0")
        .drop("n_store_lines", "n_web_lines", "n_fewer")
    )


def compare_products(store_lines: DataFrame, web_lines: DataFrame) -> DataFrame:
    """Return each product's line count and revenue per channel, with `sold_in` set to store, web or both."""
    sold_in = (
        F.when(F.col("n_web_lines") == 0, "store")
        .when(F.col("n_store_lines") == 0, "web")
        .otherwise("both")
    )
    return (
        _sales_with_product_id(store_lines, web_lines)
        .groupBy("supplier_product_id")
        .agg(
            *map(_count_channel_lines, CHANNELS),
            *(_sum_for_channel(channel, "revenue") for channel in CHANNELS),
        )
        .withColumn("sold_in", sold_in)
        .select(
            "supplier_product_id",
            "sold_in",
            "n_store_lines",
            "n_web_lines",
            "store_revenue",
            "web_revenue",
        )
    )


def _sales_with_product_id(store_lines: DataFrame, web_lines: DataFrame) -> DataFrame:
    return union_channels(store_lines, web_lines).filter(
        "supplier_product_id IS NOT NULL"
    )


def _sum_for_channel(channel: str, measure: str) -> Column:
    return F.sum(F.when(F.col("channel") == channel, F.col(measure))).alias(
        f"{channel}_{measure}"
    )


def _count_channel_lines(channel: str) -> Column:
    return F.count_if(F.col("channel") == channel).alias(f"n_{channel}_lines")
