"""Data quality checks on raw export records and loaded sales lines."""

from __future__ import annotations

from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import is_plain_decimal
from tillroll.functions.dates import extract_date, format_dotted_date, parse_day
from tillroll.functions.records import (
    field_value,
    is_data_record,
    is_valid_record,
    get_field_by_name,
    split_fields,
)
from tillroll.operators.cleaning import clean
from tillroll.operators.joins import KeySalter, repartition_if_small
from tillroll.schemas import STORE_EXPORT
from tillroll.sources.scratch import materialize

SKIPPED, GOOD = "skipped", "good"


def classify_store_records(records: DataFrame) -> DataFrame:
    """Add a `verdict` to raw store records: `skipped`, `good`, or the first failed check.

    The checks are `quoting`, `field_count`, `missing_key` (no receipt or product), `date` and `amount`.
    """
    text = F.col("_text")
    fields = F.col("_fields")
    header_fields = F.col("_header_fields")
    raw_columns = {
        column.name: get_field_by_name(fields, header_fields, name)
        for name, column in STORE_EXPORT.fields.items()
    }
    verdict = (
        F.when(~is_data_record(text, F.col("header_text")), SKIPPED)
        .when(~is_valid_record(text), "quoting")
        .when(F.size(fields) != F.size(header_fields), "field_count")
        .when(F.expr("receipt_id = '' OR product_id = ''"), "missing_key")
        .when(parse_day(F.col("delivery_date")).isNull(), "date")
        .when(
            ~(
                is_plain_decimal(F.col("quantity"))
                & is_plain_decimal(F.col("gross_price"))
            ),
            "amount",
        )
        .otherwise(GOOD)
    )
    return (
        _split_store_records(records)
        .withColumns(raw_columns)
        .select(*records.columns, verdict.alias("verdict"))
    )


def profile_store_records(records: DataFrame) -> DataFrame:
    """Return the column name, inferred type and value counts per shard and header position.

    Differences between shards indicate schema drift and should be reviewed before appending.
    """
    value = F.col("value")
    is_numeric = is_plain_decimal(value)
    n_non_empty = F.col("n_rows") - F.col("n_empty")
    data_type = (
        F.when(n_non_empty == 0, "empty")
        .when(F.col("n_numeric") < n_non_empty, "text")
        .when(F.col("n_with_point") == 0, "integer")
        .otherwise("decimal")
    )
    return (
        _split_store_records(records)
        .filter(is_data_record(F.col("_text"), F.col("header_text")))
        .select(
            "shard", "_fields", F.posexplode("_header_fields").alias("index", "heading")
        )
        .withColumn("value", field_value(F.get("_fields", "index")))
        .groupBy(
            "shard",
            (F.col("index") + 1).alias("position"),
            field_value(F.col("heading")).alias("column_name"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(value == "").alias("n_empty"),
            F.count_if(is_numeric).alias("n_numeric"),
            F.count_if(value.contains(".")).alias("n_with_point"),
        )
        .select(
            "shard",
            "position",
            "column_name",
            data_type.alias("data_type"),
            "n_rows",
            "n_empty",
            "n_numeric",
        )
    )


def profile_load_quality(
    store_lines: DataFrame, expected_delay_days: int = 1
) -> DataFrame:
    """Count duplicate, incomplete, undated and late-arriving lines per shard and load month.

    Duplicates are detected by comparing all columns, but only candidate duplicates are grouped on the full row.
    Other lines are grouped on just the columns that the report needs. The input is scanned twice.
    """
    copies, delay = F.col("copies"), F.col("delay")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, copies).otherwise(0))

    return (
        _mark_possible_repeats(store_lines)
        .groupBy(
            "shard",
            "delivery_date",
            F.to_date("loaded_at").alias("load_day"),
            F.expr("coalesce(receipt_id, '') = ''").alias("no_receipt"),
            F.expr("coalesce(product_id, '') = ''").alias("no_product"),
            F.when(F.col("_may_repeat"), F.struct(*store_lines.columns)).alias("line"),
        )
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "delay", F.datediff("load_day", extract_date(store_lines, "delivery_date"))
        )
        .groupBy("shard", F.trunc("load_day", "month").alias("load_month"))
        .agg(
            F.sum(copies).alias("n_lines"),
            F.sum(F.when(F.isnotnull("line"), copies - 1).otherwise(0)).alias(
                "n_repeated"
            ),
            count_lines_where(F.col("no_receipt")).alias("n_no_receipt"),
            count_lines_where(F.col("no_product")).alias("n_no_product"),
            count_lines_where(delay.isNull()).alias("n_bad_date"),
            count_lines_where(delay > expected_delay_days).alias("n_late"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def profile_date_formats(store_lines: DataFrame, web_lines: DataFrame) -> DataFrame:
    """Return each distinct date string per channel with its parsed date and line count."""
    store_dates = store_lines.selectExpr(
        "'store' AS channel", "delivery_date AS date_text"
    )
    web_dates = web_lines.selectExpr("'web' AS channel", "order_date AS date_text")
    return (
        store_dates.unionByName(web_dates)
        .groupBy("channel", "date_text")
        .agg(F.count("*").alias("n_lines"))
        .withColumn("sale_date", parse_day(F.col("date_text")))
        .withColumn("dotted_text", format_dotted_date(F.col("sale_date")))
        .select("channel", "date_text", "sale_date", "dotted_text", "n_lines")
    )


def count_table_rows(**tables: DataFrame) -> DataFrame:
    """Return the row count of each named table."""
    counts = [
        df.agg(F.lit(table_name).alias("subject"), F.count("*").alias("n_rows"))
        for table_name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def describe_tables(**tables: DataFrame) -> DataFrame:
    """Return one row per column of each named table: its position, type, null count and the table's row count."""

    def describe(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(name).alias("name"),
                F.lit(data_type).alias("type"),
                F.count(df[name]).alias("n"),
            )
            for name, data_type in df.dtypes
        ]
        table_stats = df.agg(
            F.count("*").alias("n_rows"), F.array(*column_stats).alias("columns")
        )
        return table_stats.select(
            F.lit(table_name).alias("subject"), "n_rows", F.posexplode("columns")
        )

    return reduce(DataFrame.unionByName, starmap(describe, tables.items())).selectExpr(
        "subject",
        "pos + 1 AS position",
        "col.name AS column_name",
        "col.type AS data_type",
        "n_rows",
        "n_rows - col.n AS n_nulls",
    )


def compute_control_counts(
    store_lines: DataFrame, web_lines: DataFrame, web_baskets: DataFrame
) -> DataFrame:
    """Return post-load control counts: lines before and after cleaning, report sizes and baskets."""
    return count_table_rows(
        store_lines=store_lines,
        cleaned_lines=clean(store_lines),
        web_lines=web_lines,
        web_products=web_lines.select("product_id").distinct(),
        web_days=web_lines.select(
            extract_date(web_lines, "order_date").alias("day")
        ).distinct(),
        web_baskets=web_baskets,
    )


def _mark_possible_repeats(lines: DataFrame) -> DataFrame:
    """Add `_may_repeat` to flag candidate duplicates: lines that have the same hash as another line.

    The shuffle hash join builds on the duplicate hashes only and streams the lines without sorting.
    Hot keys are salted by input partition ID to avoid skew.
    """
    line_hash = F.xxhash64(*lines.columns)
    duplicate_hashes = materialize(
        lines.groupBy(line_hash.alias("_hash")).count().filter("count > 1")
    )
    salter = KeySalter(duplicate_hashes, ["_hash"])
    salted_lines = salter.deal(
        lines.withColumns({"_hash": line_hash, "_task": F.spark_partition_id()}),
        ["_task"],
    )
    salted_hashes = (
        salter.copy(duplicate_hashes)
        .selectExpr("_hash AS _shared_hash", "_lane AS _shared_lane")
        .hint("shuffle_hash")
    )
    # Hashes do not compress, so the join recomputes them instead of shuffling them with the lines.
    join_condition = (line_hash == F.col("_shared_hash")) & (
        F.col("_lane") == F.col("_shared_lane")
    )
    joined = salted_lines.join(salted_hashes, join_condition, "left")
    return joined.select(
        *lines.columns, F.isnotnull("_shared_hash").alias("_may_repeat")
    )


def _split_store_records(records: DataFrame) -> DataFrame:
    return (
        repartition_if_small(records)
        .withColumn("_text", F.decode("record_bytes", STORE_EXPORT.encoding))
        .withColumns(
            {
                "_header_fields": split_fields(F.col("header_text")),
                "_fields": split_fields(F.col("_text")),
            }
        )
    )
