"""Ingestion step of the load jobs: read source data into DataFrames.

The input is either raw files or a `.parquet` table of their captured lines. Captured lines are first
written to files in the warehouse landing area, so both input types go through the same reader.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.schemas import BASKET_LINES_SCHEMA, STORE_EXPORT, ExportFormat
from tillroll.sources import files
from tillroll.sources.basket_files import read_baskets
from tillroll.sources.csv_ingest import (
    CsvSource,
    MissingHeaderFields,
    find_sources,
    read_export,
    read_records,
)
from tillroll.sources.landing import land_csv, land_text
from tillroll.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """An export's typed `lines`, their source `shards` and any headers with missing fields (`gaps`)."""

    lines: DataFrame
    shards: list[str]
    gaps: list[MissingHeaderFields]


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def ingest_export(
    warehouse: Warehouse,
    path: str,
    export_format: ExportFormat,
    keep_extra_columns: bool = False,
) -> IngestResult:
    """Read a CSV export and log a warning for each header that is missing expected fields."""
    spark = warehouse.spark
    if is_parquet(path):
        records = spark.read.schema(export_format.captured).parquet(path)
        sources = land_csv(
            records, export_format, warehouse.path(f"landing/{export_format.name}")
        )
    elif export_format.is_sharded:
        sources = find_sources(spark, path)
    else:
        sources = [CsvSource("", files.qualify_path(spark, path))]
    lines, incomplete_headers = read_export(
        spark, sources, export_format, keep_extra_columns
    )
    for header in incomplete_headers:
        logger.warning(
            "the header of %s lacks %s; loading them as null",
            header.path,
            ", ".join(header.missing),
        )
    return IngestResult(
        lines, sorted({source.shard for source in sources}), incomplete_headers
    )


def ingest_store_records(warehouse: Warehouse, path: str) -> DataFrame:
    """Read the raw records of a store export without parsing them."""
    spark = warehouse.spark
    if is_parquet(path):
        return spark.read.schema(STORE_EXPORT.captured).parquet(path)
    return read_records(spark, find_sources(spark, path), STORE_EXPORT.encoding)


def ingest_baskets(warehouse: Warehouse, path: str) -> DataFrame:
    """Read a basket text file into a DataFrame with one `items` array per line."""
    spark = warehouse.spark
    if not is_parquet(path):
        return read_baskets(spark, path)
    landing_dir = warehouse.path("landing/web_baskets")
    line_separator = land_text(
        spark.read.schema(BASKET_LINES_SCHEMA).parquet(path), "line_text", landing_dir
    )
    return read_baskets(spark, landing_dir, line_end=line_separator)
