"""Web sales job: load the postcodes and order lines, and build reports from the lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.concurrency import run_concurrently
from tillroll.jobs.intake import is_parquet, ingest_export
from tillroll.operators.web_reports import build_standard_reports
from tillroll.schemas import WEB_EXPORT
from tillroll.sources.csv_ingest import read_csv
from tillroll.sources.warehouse import Warehouse

LINES_TABLE = "web_lines"
POSTCODES_TABLE = "postcodes"
REPORTS_TABLE = "web_reports"


def run_web_job(
    warehouse: Warehouse,
    export_path: str,
    postcodes_path: str,
    keep_extra_columns: bool = False,
) -> DataFrame:
    """Save the postcodes, the web lines and the standard reports, and return the reports.

    Every step overwrites its output, so an interrupted job is safe to rerun.
    """
    _, lines = run_concurrently(
        warehouse.spark,
        lambda: load_postcodes(warehouse, postcodes_path),
        lambda: load_lines(warehouse, export_path, keep_extra_columns),
    )
    return warehouse.save(build_standard_reports(lines), REPORTS_TABLE)


def load_lines(
    warehouse: Warehouse, export_path: str, keep_extra_columns: bool = False
) -> DataFrame:
    """Load the web shop's CSV export into a table of typed order lines, optionally keeping extra source columns."""
    lines = ingest_export(warehouse, export_path, WEB_EXPORT, keep_extra_columns).lines
    return warehouse.save(lines.drop("shard"), LINES_TABLE)


def load_postcodes(
    warehouse: Warehouse, path: str, record_separator: str | None = None
) -> DataFrame:
    """Load the postcode list into a table. CSV input is read as string columns named by its header."""
    spark = warehouse.spark
    postcodes = (
        spark.read.parquet(path)
        if is_parquet(path)
        else read_csv(spark, path, record_end=record_separator)
    )
    return warehouse.save(postcodes, POSTCODES_TABLE)
