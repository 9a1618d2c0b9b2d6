"""Store sales job: load the CSV shards, clean them, export the result and build reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.errors import DataCheckError
from tillroll.functions.products import EXCLUDED_PREFIXES
from tillroll.jobs.intake import ingest_export, ingest_store_records
from tillroll.operators.cleaning import check_cleaned, clean
from tillroll.operators.quality import (
    GOOD,
    SKIPPED,
    classify_store_records,
    count_table_rows,
)
from tillroll.operators.store_reports import build_standard_reports
from tillroll.schemas import STORE_EXPORT
from tillroll.sources.csv_ingest import MissingHeaderFields
from tillroll.sources.exports import export_parquet
from tillroll.sources.warehouse import Warehouse, table_name

logger = logging.getLogger(__name__)

LINES_TABLE = "store_lines"
REPORTS_TABLE = "store_reports"
QUARANTINE_TABLE = "store_quarantine"
EXPORT_FOLDER = "exports/store_lines"


@dataclass(frozen=True)
class StoreLoad:
    """The saved `lines` of all shards, the table name for each shard and any headers with missing fields (`gaps`)."""

    lines: DataFrame
    shard_tables: dict[str, str]
    gaps: list[MissingHeaderFields]


def run_store_job(
    warehouse: Warehouse,
    export_path: str,
    keep_extra_columns: bool = False,
    save_shard_tables: bool = False,
    quarantine: bool = False,
) -> DataFrame:
    """Load, clean and export the store lines, then save and return the standard reports.

    Optionally keeps extra source columns, also saves each shard as its own table, and writes invalid
    records to a quarantine table. Every step overwrites its output, so an interrupted job is safe
    to rerun.
    """
    warehouse.resume_swap(LINES_TABLE)
    if quarantine:
        quarantine_invalid_records(
            warehouse, ingest_store_records(warehouse, export_path)
        )
    if save_shard_tables:
        load_shards(warehouse, export_path, keep_extra_columns)
    else:
        warehouse.save(
            ingest_export(
                warehouse, export_path, STORE_EXPORT, keep_extra_columns
            ).lines,
            LINES_TABLE,
        )
    cleaned_lines = clean_and_swap(warehouse)
    _, reports = run_concurrently(
        warehouse.spark,
        lambda: export_parquet(cleaned_lines, warehouse.path(EXPORT_FOLDER)),
        lambda: warehouse.save(build_standard_reports(cleaned_lines), REPORTS_TABLE),
    )
    return reports


def load_shards(
    warehouse: Warehouse, export_path: str, keep_extra_columns: bool = False
) -> StoreLoad:
    """Save a combined table and one table per shard, and reconcile their row counts.

    The CSV files are parsed once. Rows are clustered by shard in the combined table, so Parquet
    statistics let each per-shard query skip most of the other shards' data.
    """
    ingest_result = ingest_export(
        warehouse, export_path, STORE_EXPORT, keep_extra_columns
    )
    lines = warehouse.save(ingest_result.lines, LINES_TABLE)
    table_names = {
        shard: table_name(LINES_TABLE, shard) for shard in ingest_result.shards
    }
    save_tasks = [
        partial(warehouse.save, lines.filter(F.col("shard") == shard), name)
        for shard, name in table_names.items()
    ]
    shard_tables = dict(
        zip(
            table_names.values(),
            run_concurrently(warehouse.spark, *save_tasks),
            strict=True,
        )
    )

    counts = dict(count_table_rows(**shard_tables, **{LINES_TABLE: lines}).collect())
    n_lines = counts.pop(LINES_TABLE)
    if sum(counts.values()) != n_lines:
        raise DataCheckError(
            f"the shard tables hold {counts}, which is not the {n_lines} lines of all shards"
        )
    logger.info("loaded %d store lines: %s", n_lines, counts)
    return StoreLoad(lines, table_names, ingest_result.gaps)


def clean_and_swap(
    warehouse: Warehouse,
    table: str = LINES_TABLE,
    excluded_prefixes: Sequence[str] = EXCLUDED_PREFIXES,
) -> DataFrame:
    """Stage and validate a cleaned copy of a store lines table, swap it in, and return the updated table."""
    warehouse.resume_swap(table)
    staged_lines = warehouse.stage(
        clean(warehouse.table(table), excluded_prefixes), table
    )
    check_cleaned(staged_lines, excluded_prefixes)
    warehouse.swap(table)
    return warehouse.table(table)


def quarantine_invalid_records(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Quarantine raw records that would load with incorrect or missing values, each with its `reason`."""
    observation = Observation()
    status = F.col("verdict")
    invalid_records = (
        classify_store_records(records)
        .observe(
            observation,
            *(F.count_if(status == name).alias(name) for name in (GOOD, SKIPPED)),
        )
        .filter(~status.isin(GOOD, SKIPPED))
        .withColumnRenamed("verdict", "reason")
    )
    quarantined_records = warehouse.save(invalid_records, QUARANTINE_TABLE)
    counts = dict(count_table_rows(read=records, faulty=quarantined_records).collect())
    if counts["read"] and counts["read"] != counts["faulty"] + sum(
        observation.get.values()
    ):
        raise DataCheckError(f"the records do not add up: {counts | observation.get}")
    logger.info("quarantined %(faulty)d of %(read)d store records", counts)
    return quarantined_records
