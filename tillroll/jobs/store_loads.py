"""Incrementally update tables by upserting each new load of store lines.

Each load has a run number. Merges are idempotent per run number, and an interrupted merge is
completed by the next one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import format_month
from tillroll.operators.cleaning import clean, with_day
from tillroll.sources.incremental import UpsertTable, aggregate_by
from tillroll.sources.warehouse import Warehouse

MASTER_FIELDS = ("product_name", "supplier_product_id")


def split_into_loads(
    lines: DataFrame, split_dates: Sequence[dt.date]
) -> Iterator[tuple[int, DataFrame]]:
    """Split lines by `loaded_at` into loads numbered from 1. Each date in `split_dates` starts a new load."""
    loaded_at = F.col("loaded_at")
    bounds = [
        None,
        *(
            F.lit(split_date).cast("timestamp_ntz")
            for split_date in sorted(split_dates)
        ),
        None,
    ]
    for run, (start, end) in enumerate(pairwise(bounds), start=1):
        load = lines if start is None else lines.filter(loaded_at >= start)
        yield run, load if end is None else load.filter(loaded_at < end)


def merge_daily_sales(warehouse: Warehouse, run: int, load: DataFrame) -> DataFrame:
    """Add a load's cleaned lines to the sales per day and product, and return the table.

    Only the months that the load has lines for are rewritten, so a late line costs one more month.
    """
    totals = (
        with_day(clean(load), "delivery_date")
        .groupBy("delivery_date", "product_id")
        .agg(
            F.sum("gross_price").alias("revenue"),
            F.sum("quantity").alias("quantity"),
            F.count("*").alias("n_lines"),
        )
        .withColumns(
            {"last_run": F.lit(run), "month": format_month(F.col("delivery_date"))}
        )
    )
    sum_totals = aggregate_by(
        ["month", "delivery_date", "product_id"],
        revenue=F.sum("revenue"),
        quantity=F.sum("quantity"),
        n_lines=F.sum("n_lines"),
        last_run=F.max("last_run"),
    )
    table = UpsertTable(warehouse, "store_daily_sales", sum_totals, partition="month")
    table.merge(run, totals)
    return table.read().drop("month")


def merge_product_master(warehouse: Warehouse, run: int, load: DataFrame) -> DataFrame:
    """Upsert each product's name and supplier product ID from a load, and return the table.

    Each field takes its most recently loaded non-null value, with ties broken by the smallest value.
    The table stores a load timestamp per field, so loads can be merged in any order.
    """
    product_versions = (
        clean(load)
        .groupBy("product_id", *MASTER_FIELDS)
        .agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .withColumns(
            {
                f"{field}_at": F.when(F.isnotnull(field), F.col("last_loaded_at"))
                for field in MASTER_FIELDS
            }
        )
    )
    keep_latest = aggregate_by(
        ["product_id"],
        first_loaded_at=F.min("first_loaded_at"),
        last_loaded_at=F.max("last_loaded_at"),
        **{field: _latest_non_null(field) for field in MASTER_FIELDS},
        **{f"{field}_at": F.max(f"{field}_at") for field in MASTER_FIELDS},
    )
    table = UpsertTable(warehouse, "product_master", keep_latest)
    table.merge(run, product_versions)
    return table.read().drop(*(f"{field}_at" for field in MASTER_FIELDS))


def _latest_non_null(field: str) -> Column:
    age = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - F.col(f"{field}_at")
    return F.min_by(field, F.when(F.isnotnull(field), F.struct(age, field)))
