"""Data quality reports on raw records and loaded line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.store_sales import quarantine_invalid_records
from tillroll.operators import cleaning, quality
from tillroll.plans import sql_parts as sql
from tillroll.plans.inputs import store_lines, web_lines
from tillroll.schemas import TABLE_SCHEMAS
from tillroll.sources.dataset import read_table
from tillroll.sources.warehouse import Warehouse


def store_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid store CSV records and return the first failed validation check for each."""
    records = read_table(spark, data_dir, "store_csv")
    return quarantine_invalid_records(Warehouse.for_query(spark), records).select(
        "line_id", "shard", "reason"
    )


STORE_CSV_VALIDATION_SQL = rf"""
WITH {sql.STORE_RECORDS_CTE}
SELECT line_id, shard, CASE
    WHEN NOT regexp_full_match(',' || record, '(,("([^"\x00-\x1f\x7f]|[\r\n]|"")*"|[^",\x00-\x1f\x7f]*))+')
        THEN 'quoting'
    WHEN len(fields) <> len(headings) THEN 'field_count'
    WHEN {sql.field("Beleg")} IS NULL OR {sql.field("Produkt")} IS NULL THEN 'missing_key'
    WHEN {sql.day(sql.field("Lieferdatum"))} IS NULL THEN 'date'
    WHEN ({sql.is_plain_decimal(sql.field("Liefermenge"))}
        AND {sql.is_plain_decimal(sql.field("VerkaufspreisInkl"))}) IS NOT TRUE THEN 'amount'
    END AS reason
FROM records WHERE reason IS NOT NULL"""


def store_shard_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each store shard's columns, inferred types and row count to detect schema drift before appending."""
    return quality.profile_store_records(read_table(spark, data_dir, "store_csv"))


STORE_SHARD_PROFILE_SQL = f"""
WITH {sql.STORE_RECORDS_CTE},
cells AS (
    SELECT shard, place, headings[place] AS column_name, coalesce(fields[place], '') AS cell
    FROM (SELECT *, unnest(generate_series(1, len(headings))) AS place FROM records))
SELECT shard, place::INTEGER AS "position", column_name,
       CASE WHEN bool_and(cell = '') THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '(-?[0-9]+)?')) THEN 'integer'
            WHEN bool_and(cell = '' OR {sql.is_plain_decimal("cell")}) THEN 'decimal'
            ELSE 'text' END AS data_type,
       count(*) AS n_rows, count(*) FILTER (cell = '') AS n_empty,
       count(*) FILTER ({sql.is_plain_decimal("cell")}) AS n_numeric
FROM cells GROUP BY shard, place, column_name"""


def prefix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count store lines (total, per non-retail prefix and remainder) to reconcile the cleaning step."""
    return cleaning.audit_prefixes(store_lines(spark, data_dir))


PREFIX_AUDIT_SQL = """
SELECT 'total' AS bucket, count(*) AS n_lines FROM store_trx
UNION ALL
SELECT prefix, (SELECT count(*) FROM store_trx WHERE starts_with(product_id, prefix))
FROM (SELECT unnest(['AEC', 'BET', 'BT', 'VOLG']) AS prefix)
UNION ALL
SELECT 'remainder', count(*) FROM store_trx WHERE NOT regexp_matches(product_id, '^(AEC|BET|BT|VOLG)')"""


def excluded_family_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue and counts for each product family excluded from the reports."""
    return cleaning.summarize_excluded_families(store_lines(spark, data_dir))


EXCLUDED_FAMILY_REVENUE_SQL = """
SELECT prefix, count(product_id) AS n_lines, count(DISTINCT product_id) AS n_products,
       count(DISTINCT receipt_id) AS n_receipts, sum(gross_price)::DECIMAL(28, 4) AS revenue,
       count(product_id) / (SELECT nullif(count(*), 0) FROM store_trx) AS line_share
FROM (SELECT unnest(['BT', 'AEC', 'BET', 'VOLG', 'QSC', 'MAT']) AS prefix)
LEFT JOIN store_trx ON starts_with(product_id, prefix) GROUP BY prefix"""


def store_lines_with_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "BT"
) -> DataFrame:
    """Return the date, price, product and store of each line matching a product ID prefix, for inspection."""
    return cleaning.filter_by_prefix(store_lines(spark, data_dir), prefix).selectExpr(
        "product_id",
        "delivery_date AS date_text",
        "gross_price",
        "product_name",
        "store_id",
    )


STORE_LINES_WITH_PREFIX_SQL = """
SELECT product_id, delivery_date AS date_text, gross_price, product_name, store_id
FROM store_trx WHERE starts_with(product_id, 'BT')"""


def sales_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed date and line count for each distinct date string per channel."""
    return quality.profile_date_formats(
        store_lines(spark, data_dir), web_lines(spark, data_dir)
    )


SALES_DATE_PARSING_SQL = f"""
WITH texts AS (
    SELECT 'store' AS channel, delivery_date AS date_text FROM store_trx
    UNION ALL SELECT 'web', order_date FROM web_trx),
days AS (SELECT *, {sql.day("date_text")} AS sale_date FROM texts)
SELECT *, strftime(sale_date, '%d.%m.%Y') AS dotted_text, count(*) AS n_lines FROM days GROUP BY ALL"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconciliation row counts for the sales tables, web reports and basket file."""
    baskets = read_table(spark, data_dir, "web_baskets")
    return quality.compute_control_counts(
        store_lines(spark, data_dir), web_lines(spark, data_dir), baskets
    )


TABLE_ROW_COUNTS_SQL = f"""
WITH {sql.CLEANED_CTE}, {sql.WEB_CTE}
SELECT 'store_lines' AS subject, count(*) AS n_rows FROM store_trx
UNION ALL SELECT 'cleaned_lines', count(*) FROM cleaned
UNION ALL SELECT 'web_lines', count(*) FROM web
UNION ALL SELECT 'web_products', count(*) FROM (SELECT DISTINCT product_id FROM web)
UNION ALL SELECT 'web_days', count(*) FROM (SELECT DISTINCT sale_day FROM web)
UNION ALL SELECT 'web_baskets', count(*) FROM web_baskets"""


def sales_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns, types, row counts and null counts of the loaded store and web tables."""
    return quality.describe_tables(
        store_lines=store_lines(spark, data_dir), web_lines=web_lines(spark, data_dir)
    )


SALES_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{subject}' AS subject, {position} AS "position", '{column.name}' AS column_name,
       '{column.dataType.simpleString()}' AS data_type, count(*) AS n_rows,
       count(*) FILTER ({column.name} IS NULL) AS n_nulls
FROM {table}"""
    for subject, table in (("store_lines", "store_trx"), ("web_lines", "web_trx"))
    for position, column in enumerate(TABLE_SCHEMAS[table], start=1)
)


def store_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete and late-arriving lines per shard and load month."""
    return quality.profile_load_quality(store_lines(spark, data_dir))


STORE_LOAD_QUALITY_SQL = f"""
SELECT shard, date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS n_lines,
       count(*) - count(DISTINCT line) AS n_repeated,
       count(*) FILTER (coalesce(receipt_id, '') = '') AS n_no_receipt,
       count(*) FILTER (coalesce(product_id, '') = '') AS n_no_product,
       count(*) FILTER (delay IS NULL) AS n_bad_date, count(*) FILTER (delay > 1) AS n_late,
       max(delay)::INTEGER AS max_delay_days
FROM (SELECT *, loaded_at::DATE - {sql.day("delivery_date")} AS delay FROM store_trx) line GROUP BY ALL"""
