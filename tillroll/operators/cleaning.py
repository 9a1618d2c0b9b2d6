"""Filter non-retail sales out of the store lines and audit the excluded rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.errors import DataCheckError
from tillroll.functions.dates import extract_date
from tillroll.functions.evaluation import evaluate_once
from tillroll.functions.products import AUDITED_PREFIXES, EXCLUDED_PREFIXES, has_prefix
from tillroll.schemas import TEXT, build_schema
from tillroll.sources.dataset import create_literal_table


def clean(
    store_lines: DataFrame, prefixes: Sequence[str] = EXCLUDED_PREFIXES
) -> DataFrame:
    """Keep only retail lines, whose product code is non-null and matches none of the prefixes."""
    product_id = F.col("product_id")
    return store_lines.filter(
        product_id.isNotNull() & ~has_prefix(product_id, prefixes)
    )


def filter_by_prefix(store_lines: DataFrame, *prefixes: str) -> DataFrame:
    """Keep lines whose product code starts with any of the prefixes."""
    return store_lines.filter(has_prefix(F.col("product_id"), prefixes))


def with_day(lines: DataFrame, column: str) -> DataFrame:
    """Convert `column` to a date; unparseable values become null."""
    return lines.withColumn(column, extract_date(lines, column))


def filter_valid_dates(lines: DataFrame, column: str) -> DataFrame:
    """Parse `column` into a `day` column and drop lines without a valid date."""
    return lines.withColumn("day", evaluate_once(extract_date(lines, column))).filter(
        "day IS NOT NULL"
    )


def check_cleaned(
    store_lines: DataFrame, prefixes: Sequence[str] = EXCLUDED_PREFIXES
) -> None:
    """Raise `DataCheckError` if any product code still starts with one of the prefixes."""
    if (
        invalid_row := filter_by_prefix(store_lines, *prefixes)
        .select("product_id")
        .first()
    ):
        raise DataCheckError(
            f"the store lines are not cleaned: found product {invalid_row.product_id!r}"
        )


def audit_prefixes(
    store_lines: DataFrame, prefixes: Sequence[str] = AUDITED_PREFIXES
) -> DataFrame:
    """Count lines in a single pass: the `total`, each prefix, and the `remainder` matching no prefix.

    Lines with a null product code are counted only in the total.
    """
    product_id = F.col("product_id")
    bucket_conditions = {
        "total": F.lit(True),
        **{prefix: product_id.startswith(prefix) for prefix in prefixes},
        "remainder": product_id.isNotNull() & ~has_prefix(product_id, prefixes),
    }
    counts = [
        F.struct(F.lit(bucket).alias("bucket"), F.count_if(condition).alias("n_lines"))
        for bucket, condition in bucket_conditions.items()
    ]
    return store_lines.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def summarize_excluded_families(
    store_lines: DataFrame, prefixes: Sequence[str] = EXCLUDED_PREFIXES
) -> DataFrame:
    """Summarize the lines, products, receipts and revenue that each prefix excludes from the reports.

    Prefixes with no matches still get a row. A line matching several prefixes is assigned to the first.
    """
    prefixes_df = create_literal_table(
        store_lines.sparkSession,
        [(prefix,) for prefix in prefixes],
        build_schema(prefix=TEXT),
    )
    product_id = F.col("product_id")
    totals = (
        filter_by_prefix(store_lines, *prefixes)
        .groupBy(
            F.coalesce(*(F.when(product_id.startswith(p), p) for p in prefixes)).alias(
                "prefix"
            )
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("product_id").alias("n_products"),
            F.count_distinct("receipt_id").alias("n_receipts"),
            F.sum("gross_price").alias("revenue"),
        )
    )
    n_total_lines = store_lines.select(F.count("*")).scalar()
    return (
        prefixes_df.join(totals, "prefix", "left")
        .fillna(0, ["n_lines", "n_products", "n_receipts"])
        .withColumn("line_share", F.try_divide("n_lines", n_total_lines))
    )
