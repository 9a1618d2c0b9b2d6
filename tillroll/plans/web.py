"""Reports on the web shop's order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import web_reports
from tillroll.plans import sql_parts as sql
from tillroll.plans.inputs import web_lines
from tillroll.sources.dataset import read_table


def web_lines_by_delivery_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count web order lines per delivery method, sorted by count descending."""
    return web_reports.lines_by_delivery_method(web_lines(spark, data_dir))


WEB_LINES_BY_DELIVERY_METHOD_SQL = (
    "SELECT delivery_method, count(*) AS n_lines FROM web_trx GROUP BY ALL"
)


def web_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return web revenue, quantity and line count per product."""
    return web_reports.sales_by_product(web_lines(spark, data_dir))


WEB_SALES_BY_PRODUCT_SQL = """
SELECT product_id, min(product_name) AS product_name, round(sum(line_revenue), 2)::DECIMAL(28, 2) AS revenue,
       sum(quantity)::DECIMAL(28, 3) AS quantity, count(product_id) AS n_lines
FROM web_trx GROUP BY product_id"""


def web_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the web shop's total revenue."""
    return web_reports.total_revenue(web_lines(spark, data_dir))


WEB_TOTAL_REVENUE_SQL = (
    "SELECT round(sum(line_revenue), 2)::DECIMAL(28, 2) AS revenue FROM web_trx"
)


def web_sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, quantity and line count per day, sorted by revenue descending."""
    return web_reports.sales_by_day(web_lines(spark, data_dir))


WEB_SALES_BY_DAY_SQL = f"""
WITH {sql.WEB_CTE}
SELECT sale_day AS order_date, round(sum(line_revenue), 2)::DECIMAL(28, 2) AS revenue,
       sum(quantity)::DECIMAL(28, 3) AS quantity, count(product_id) AS n_lines
FROM web GROUP BY sale_day"""


def web_sales_by_day_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and quantity per day and product, sorted by revenue descending."""
    return web_reports.sales_by_day_product(web_lines(spark, data_dir))


WEB_SALES_BY_DAY_PRODUCT_SQL = f"""
WITH {sql.WEB_CTE}
SELECT sale_day AS order_date, product_id, min(product_name) AS product_name,
       sum(line_revenue)::DECIMAL(28, 4) AS revenue, sum(quantity)::DECIMAL(28, 3) AS quantity
FROM web GROUP BY sale_day, product_id"""


def web_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stated revenue against quantity times unit price for each product."""
    return web_reports.reconcile_revenue(web_lines(spark, data_dir))


WEB_REVENUE_RECONCILIATION_SQL = f"""
WITH priced AS (SELECT *, {sql.exact_product("quantity", "unit_price")} AS computed FROM web_trx),
compared AS (SELECT *, abs(line_revenue - computed) AS gap FROM priced)
SELECT product_id, count(*) AS n_lines, count(*) FILTER (gap IS NULL) AS n_incomplete,
       count(*) FILTER (gap > 0.01) AS n_mismatched,
       (sum(line_revenue) FILTER (gap IS NOT NULL))::DECIMAL(28, 4) AS stated_revenue,
       (sum(computed) FILTER (gap IS NOT NULL))::DECIMAL(38, 7) AS computed_revenue
FROM compared GROUP BY product_id"""


def web_sales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per province and delivery method."""
    return web_reports.sales_by_province(
        web_lines(spark, data_dir), read_table(spark, data_dir, "postcodes")
    )


WEB_SALES_BY_PROVINCE_SQL = """
SELECT province, delivery_method, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
       round(sum(line_revenue), 2)::DECIMAL(28, 2) AS revenue
FROM web_trx LEFT JOIN (SELECT postcode, min(province) AS province FROM postcodes GROUP BY ALL) USING (postcode)
GROUP BY ALL"""
