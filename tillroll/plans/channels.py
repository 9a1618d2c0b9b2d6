"""Queries across the store and web channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import channels
from tillroll.plans import sql_parts as sql
from tillroll.plans.inputs import cleaned_lines, web_lines


def channel_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned store lines to web lines by product (many-to-many), with each side's date and revenue."""
    return channels.join_channels_by_product(
        cleaned_lines(spark, data_dir), web_lines(spark, data_dir)
    )


CHANNEL_JOIN_SQL = f"""
WITH {sql.CLEANED_CTE}, {sql.WEB_CTE}
SELECT cleaned.sale_day AS delivery_date, cleaned.product_id, web.sale_day AS order_date,
       {sql.exact_product("cleaned.quantity", "gross_price")} AS store_revenue,
       {sql.exact_product("web.quantity", "unit_price")} AS web_revenue
FROM cleaned JOIN web ON supplier_product_id = web.product_id"""


def sales_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union store and web lines with common product ID, date and revenue columns."""
    return channels.union_channels(
        cleaned_lines(spark, data_dir), web_lines(spark, data_dir)
    )


SALES_LINE_REVENUE_SQL = f"""
WITH {sql.CLEANED_CTE}, {sql.WEB_CTE}
SELECT 'store' AS channel, sale_day AS sale_date, supplier_product_id, quantity,
       {sql.exact_product("quantity", "gross_price")} AS revenue
FROM cleaned
UNION ALL SELECT 'web', sale_day, product_id, quantity, {sql.exact_product("quantity", "unit_price")} FROM web"""


def channel_sales_by_day_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily store and web sales for products sold in both channels, without double counting."""
    return channels.sales_by_day_product(
        cleaned_lines(spark, data_dir), web_lines(spark, data_dir)
    )


CHANNEL_SALES_BY_DAY_PRODUCT_SQL = f"""
WITH sales AS ({SALES_LINE_REVENUE_SQL})
SELECT supplier_product_id, sale_date,
       (sum(quantity) FILTER (channel = 'store'))::DECIMAL(28, 3) AS store_quantity,
       sum(revenue) FILTER (channel = 'store') AS store_revenue,
       (sum(quantity) FILTER (channel = 'web'))::DECIMAL(28, 3) AS web_quantity,
       sum(revenue) FILTER (channel = 'web') AS web_revenue
FROM sales
WHERE supplier_product_id IN (SELECT supplier_product_id FROM sales GROUP BY 1 HAVING count(DISTINCT channel) = 2)
GROUP BY ALL"""


def channel_product_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as sold in stores, on the web or both, with revenue per channel."""
    return channels.compare_products(
        cleaned_lines(spark, data_dir), web_lines(spark, data_dir)
    )


CHANNEL_PRODUCT_COMPARISON_SQL = f"""
SELECT supplier_product_id, if(count(DISTINCT channel) = 2, 'both', min(channel)) AS sold_in,
       count(*) FILTER (channel = 'store') AS n_store_lines, count(*) FILTER (channel = 'web') AS n_web_lines,
       sum(revenue) FILTER (channel = 'store') AS store_revenue,
       sum(revenue) FILTER (channel = 'web') AS web_revenue
FROM ({SALES_LINE_REVENUE_SQL}) WHERE supplier_product_id IS NOT NULL GROUP BY supplier_product_id"""
