"""Reports on the cleaned store line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import estimates, store_reports
from tillroll.plans import sql_parts as sql
from tillroll.plans.inputs import cleaned_lines
from tillroll.sources.csv_ingest import read_unit_factors
from tillroll.sources.dataset import read_table


def store_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store revenue per product, rounded both to two decimal places and to whole numbers."""
    return store_reports.revenue_by_product(cleaned_lines(spark, data_dir))


STORE_REVENUE_BY_PRODUCT_SQL = f"""
WITH {sql.CLEANED_CTE}
SELECT product_id, min(product_name) AS product_name, round(sum(gross_price), 2)::DECIMAL(28, 2) AS revenue,
       round(sum(gross_price), 0)::DECIMAL(28, 0) AS revenue_whole
FROM cleaned GROUP BY product_id"""


def store_revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per store, rounded to whole numbers."""
    return store_reports.revenue_by_store(cleaned_lines(spark, data_dir))


STORE_REVENUE_BY_STORE_SQL = f"""
WITH {sql.CLEANED_CTE}
SELECT store_name, round(sum(gross_price), 0)::DECIMAL(20, 0) AS revenue FROM cleaned GROUP BY store_name"""


def store_units_by_day_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per day and product, sorted by date descending."""
    return store_reports.units_by_day_product(cleaned_lines(spark, data_dir))


STORE_UNITS_BY_DAY_PRODUCT_SQL = f"""
WITH {sql.CLEANED_CTE}
SELECT sale_day AS delivery_date, product_id, min(product_name) AS product_name,
       sum(quantity)::DECIMAL(28, 3) AS quantity
FROM cleaned GROUP BY sale_day, product_id"""


def store_sales_by_day_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and quantity per day and product, sorted by revenue descending."""
    return store_reports.sales_by_day_product(cleaned_lines(spark, data_dir))


STORE_SALES_BY_DAY_PRODUCT_SQL = f"""
WITH {sql.CLEANED_CTE}
SELECT sale_day AS delivery_date, product_id, min(product_name) AS product_name,
       sum(gross_price)::DECIMAL(28, 4) AS revenue, sum(quantity)::DECIMAL(28, 3) AS quantity
FROM cleaned GROUP BY sale_day, product_id"""


def top_product_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 (day, product) pairs by revenue."""
    return store_reports.top_product_days(cleaned_lines(spark, data_dir))


TOP_PRODUCT_DAYS_SQL = f"""
WITH {sql.CLEANED_CTE}
SELECT row_number() OVER (ORDER BY sum(gross_price) DESC NULLS LAST, sale_day NULLS LAST, product_id)::INTEGER
           AS "position",
       sale_day AS delivery_date, product_id, sum(gross_price)::DECIMAL(28, 4) AS revenue, count(*) AS n_lines
FROM cleaned GROUP BY sale_day, product_id QUALIFY "position" <= 100"""


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue for each store."""
    return store_reports.top_products_per_store(cleaned_lines(spark, data_dir))


TOP_PRODUCTS_PER_STORE_SQL = f"""
WITH {sql.CLEANED_CTE}
SELECT store_id,
       row_number() OVER (PARTITION BY store_id ORDER BY sum(gross_price) DESC, product_id)::INTEGER
           AS "position",
       product_id, sum(gross_price)::DECIMAL(28, 4) AS revenue, count(*) AS n_lines
FROM cleaned WHERE store_id IS NOT NULL AND gross_price IS NOT NULL
GROUP BY store_id, product_id QUALIFY "position" <= 10"""


def store_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and receipt counts by store and month, with subtotals and a grand total."""
    return store_reports.revenue_rollup(cleaned_lines(spark, data_dir))


STORE_REVENUE_ROLLUP_SQL = f"""
WITH {sql.CLEANED_CTE}
SELECT ['store_month', 'store', 'month', 'total'][grouping(store_name, month_start) + 1] AS grain,
       store_name, month_start, sum(gross_price)::DECIMAL(28, 4) AS revenue, count(*) AS n_lines,
       count(DISTINCT receipt_id) AS n_receipts
FROM (SELECT *, date_trunc('month', sale_day)::DATE AS month_start FROM cleaned)
GROUP BY CUBE (store_name, month_start) HAVING count(*) > 0"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative share of revenue."""
    return store_reports.assign_abc_classes(cleaned_lines(spark, data_dir))


PRODUCT_ABC_CLASSES_SQL = f"""
WITH {sql.CLEANED_CTE},
products AS (
    SELECT product_id, sum(gross_price)::DECIMAL(28, 4) AS revenue FROM cleaned GROUP BY ALL HAVING revenue > 0),
ranked AS (
    SELECT *, row_number() OVER best AS "position", sum(revenue) OVER best AS upto, sum(revenue) OVER () AS total
    FROM products WINDOW best AS (ORDER BY revenue DESC, product_id))
SELECT product_id, revenue, "position", upto::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (upto - revenue) * 100 < total * 80 THEN 'A'
            WHEN (upto - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""


def store_revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines priced at over 100 times their store's median, such as payments on account and data entry errors."""
    return store_reports.find_revenue_outliers(cleaned_lines(spark, data_dir))


STORE_REVENUE_OUTLIERS_SQL = f"""
WITH {sql.CLEANED_CTE},
medians AS (
    SELECT store_id, list(gross_price ORDER BY gross_price)[(count(*) + 1) // 2] AS median_price
    FROM cleaned WHERE gross_price > 0 GROUP BY store_id)
SELECT store_id, receipt_id, product_id, product_name, gross_price, median_price
FROM cleaned JOIN medians USING (store_id) WHERE abs(gross_price) > median_price::DECIMAL(28, 4) * 100"""


def product_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weekly demand per product, with a moving average and the prior-year value."""
    return store_reports.build_weekly_series(cleaned_lines(spark, data_dir))


PRODUCT_WEEKLY_SERIES_SQL = f"""
WITH {sql.CLEANED_CTE},
sold AS (
    SELECT product_id, date_trunc('week', sale_day)::DATE AS week_start, sum(quantity) AS sold
    FROM cleaned WHERE sale_day IS NOT NULL GROUP BY ALL),
weeks AS (
    SELECT product_id, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM sold GROUP BY product_id),
series AS (
    SELECT product_id, week_start, coalesce(sold, 0)::DECIMAL(28, 3) AS quantity
    FROM weeks LEFT JOIN sold USING (product_id, week_start))
SELECT *, avg(quantity) OVER (by_week ROWS 3 PRECEDING) AS mean_4_weeks,
       lag(quantity, 52) OVER by_week AS quantity_year_before
FROM series WINDOW by_week AS (PARTITION BY product_id ORDER BY week_start)"""


def unit_factor_lookup(
    spark: SparkSession, data_dir: str, factors_csv: str | None = None
) -> DataFrame:
    """Convert quantities to base units using conversion factors from the dataset or a CSV file."""
    factors = (
        read_unit_factors(spark, factors_csv)
        if factors_csv
        else read_table(spark, data_dir, "unit_factors")
    )
    return store_reports.quantities_in_base_units(
        cleaned_lines(spark, data_dir), factors
    )


UNIT_FACTOR_LOOKUP_SQL = f"""
WITH {sql.CLEANED_CTE}
SELECT product_id, unit, factor, count(*) AS n_lines, sum(quantity)::DECIMAL(28, 3) AS quantity,
       (sum(quantity) * factor)::DECIMAL(38, 3) AS base_quantity
FROM cleaned LEFT JOIN unit_factors USING (unit) GROUP BY product_id, unit, factor"""


def approx_store_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of receipts, customers and products per store and overall."""
    return estimates.estimate_store_reach(cleaned_lines(spark, data_dir))


def approx_basket_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles of receipt value per store."""
    return estimates.estimate_receipt_value_quantiles(cleaned_lines(spark, data_dir))
