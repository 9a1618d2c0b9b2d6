"""Ingestion, cleaning and export queries that read back and return their saved output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import store_sales, web_sales
from tillroll.operators.baskets import sample_baskets
from tillroll.plans import sql_parts as sql
from tillroll.plans.inputs import cleaned_lines, store_lines
from tillroll.schemas import STORE_EXPORT
from tillroll.sources.dataset import read_table, table_path
from tillroll.sources.exports import CSV_LINE_SEPARATOR, export_csv, export_parquet
from tillroll.sources.scratch import materialize, scratch_path
from tillroll.sources.warehouse import Warehouse


def store_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the store CSV shards into one typed table of sales lines, also saving one table per shard."""
    return store_sales.load_shards(
        Warehouse.for_query(spark), table_path(data_dir, "store_csv")
    ).lines


STORE_CSV_INGEST_SQL = f"""
WITH {sql.STORE_RECORDS_CTE}
SELECT shard, {sql.field("Beleg")} AS receipt_id, {sql.field("Produkt")} AS product_id,
       {sql.field("Bezeichnung")} AS product_name,
       {sql.field("Lieferantenprodukt-Nummer")} AS supplier_product_id,
       {sql.field("Mandant")} AS store_id, {sql.field("MandantName")} AS store_name,
       {sql.day(sql.field("Lieferdatum"))} AS delivery_date,
       {sql.amount(sql.field("Liefermenge"), 3)} AS quantity,
       {sql.amount(sql.field("VerkaufspreisInkl"), 4)} AS gross_price
FROM records"""


def store_clean_and_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the raw store table, then replace it with a cleaned copy."""
    warehouse = Warehouse.for_query(spark)
    warehouse.save(store_lines(spark, data_dir), store_sales.LINES_TABLE)
    return store_sales.clean_and_swap(warehouse)


STORE_CLEAN_AND_SWAP_SQL = f"SELECT * FROM store_trx WHERE {sql.RETAIL_PREDICATE}"


def store_parquet_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """The cleaned lines, exported as a Snappy Parquet folder."""
    return export_parquet(
        cleaned_lines(spark, data_dir), folder or scratch_path(spark, "export")
    )


STORE_PARQUET_EXPORT_SQL = STORE_CLEAN_AND_SWAP_SQL


def store_csv_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """The cleaned lines, exported as CSV files with headers."""
    lines = cleaned_lines(spark, data_dir).select(*STORE_EXPORT.schema.names)
    return export_csv(lines, folder or scratch_path(spark, "export"))


STORE_CSV_EXPORT_SQL = f"""
SELECT nullif(COLUMNS('^(receipt_id|.*product_.*|store_.*|delivery_date)$'), ''), quantity, gross_price
FROM store_trx WHERE {sql.RETAIL_PREDICATE}"""


def receipt_sample_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """The cleaned lines of a repeatable 1% sample of whole receipts, exported as CSV for desktop tools."""
    sample = sample_baskets(cleaned_lines(spark, data_dir), 0.01).select(
        *STORE_EXPORT.schema.names
    )
    # CSV cannot distinguish empty strings from nulls, so return the sample instead of the rows read back.
    sample = materialize(sample.hint("rebalance"))
    export_csv(sample, folder or scratch_path(spark, "export"))
    return sample


def store_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the store job end to end on the raw CSV shards and return the product, store and daily reports."""
    return store_sales.run_store_job(
        Warehouse.for_query(spark), table_path(data_dir, "store_csv")
    )


STORE_SALES_JOB_SQL = f"""
WITH lines AS (SELECT * FROM ({STORE_CSV_INGEST_SQL}) WHERE {sql.RETAIL_PREDICATE}),
reports (report, label, delivery_date, revenue, quantity) AS (
    SELECT 'day_product', product_id, delivery_date, sum(gross_price)::DECIMAL(28, 4), sum(quantity)
    FROM lines GROUP BY product_id, delivery_date
    UNION ALL
    SELECT 'product', product_id, NULL, round(sum(gross_price), 2)::DECIMAL(28, 4), NULL
    FROM lines GROUP BY product_id
    UNION ALL
    SELECT 'store', store_name, NULL, round(sum(gross_price), 0)::DECIMAL(28, 4), NULL
    FROM lines GROUP BY store_name)
SELECT * REPLACE (quantity::DECIMAL(28, 3) AS quantity) FROM reports"""


def web_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the web shop's CSV export into a typed table of order lines."""
    return web_sales.load_lines(
        Warehouse.for_query(spark), table_path(data_dir, "web_csv")
    )


WEB_CSV_INGEST_SQL = f"""
WITH {sql.WEB_RECORDS_CTE}
SELECT {sql.field("ProductId")} AS product_id, {sql.field("Product")} AS product_name,
       {sql.day(sql.field("Datum"))} AS order_date,
       {sql.amount(sql.field("OrderQuantity"), 3)} AS quantity,
       {sql.amount(sql.field("UnitPrice"), 4)} AS unit_price,
       {sql.amount(sql.field("ProduktUmsatz"), 4)} AS line_revenue,
       {sql.field("Liefermethode")} AS delivery_method
FROM records"""


def postcode_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the postcodes as CSV in the landing directory and load them into a catalog table."""
    warehouse = Warehouse.for_query(spark)
    landing_dir = warehouse.path("landing/postcodes")
    export_csv(read_table(spark, data_dir, "postcodes"), landing_dir)
    return web_sales.load_postcodes(warehouse, landing_dir, CSV_LINE_SEPARATOR)


POSTCODE_TABLE_LOAD_SQL = "SELECT nullif(COLUMNS(*), '') FROM postcodes"


def web_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the web shop job end to end on the raw CSV export and return its five reports."""
    return web_sales.run_web_job(
        Warehouse.for_query(spark),
        table_path(data_dir, "web_csv"),
        table_path(data_dir, "postcodes"),
    )


WEB_SALES_JOB_SQL = f"""
WITH lines AS ({WEB_CSV_INGEST_SQL}),
reports (report, label, order_date, revenue, quantity, n_lines) AS (
    SELECT 'day_product', product_id, order_date, sum(line_revenue), sum(quantity), count(*)
    FROM lines GROUP BY product_id, order_date
    UNION ALL
    SELECT 'method', delivery_method, NULL, sum(line_revenue), sum(quantity), count(*)
    FROM lines GROUP BY delivery_method
    UNION ALL
    SELECT 'product', product_id, NULL, sum(line_revenue), sum(quantity), count(product_id)
    FROM lines GROUP BY product_id
    UNION ALL
    SELECT 'day', NULL, order_date, sum(line_revenue), sum(quantity), count(product_id)
    FROM lines GROUP BY order_date
    UNION ALL
    SELECT 'total', NULL, NULL, sum(line_revenue), sum(quantity), count(*) FROM lines)
SELECT * REPLACE (
    if(report = 'day_product', revenue::DECIMAL(28, 4), round(revenue, 2)::DECIMAL(28, 4)) AS revenue,
    quantity::DECIMAL(28, 3) AS quantity)
FROM reports"""
