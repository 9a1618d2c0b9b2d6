"""Approximate per-store metrics from fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.scratch import materialize_with_metrics

# Amounts with four decimal places round-trip through a double without precision loss up to this magnitude.
_MAX_EXACT_DOUBLE = 10**11


def estimate_store_reach(lines: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct receipt, customer and product counts per store and across all stores.

    The default HyperLogLog precision has a standard error of 0.8%. The total row is computed from the
    union of the per-store sketches, so the lines are scanned only once.
    """
    source_columns = {
        "n_receipts": "receipt_id",
        "n_customers": "customer_id",
        "n_products": "product_id",
    }
    # Hash the values first: the sketch ignores empty strings, which are valid values here.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), precision_bits
        ).alias(name)
        for name, column in source_columns.items()
    ]
    return (
        lines.groupBy("store_id")
        .agg(F.count("*").alias("n_lines"), *sketches)
        .rollup("store_id")
        .agg(
            F.when(F.grouping("store_id") == 0, "store")
            .otherwise("total")
            .alias("grain"),
            F.sum("n_lines").alias("n_lines"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in source_columns
            ),
        )
        .select("grain", "store_id", "n_lines", *source_columns)
    )


def estimate_receipt_value_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate receipt value percentiles per store (`p50`, ...) with a rank error of at most 1 / `accuracy`.

    Each estimate is the value of an actual receipt.
    """
    receipt_totals = (
        lines.filter(
            "store_id IS NOT NULL AND receipt_id IS NOT NULL AND gross_price IS NOT NULL"
        )
        .groupBy("store_id", "receipt_id")
        .agg(F.sum("gross_price").alias("value"))
    )
    names = [f"p{percentile}" for percentile in percentiles]
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    estimates, metrics = materialize_with_metrics(
        receipt_totals.groupBy("store_id").agg(
            F.count("*").alias("n_receipts"),
            *(quantiles[index].alias(name) for index, name in enumerate(names)),
        ),
        n_huge=F.count_if(
            F.array_max(F.array(*map(F.abs, names))) >= _MAX_EXACT_DOUBLE
        ),
    )
    if not metrics["n_huge"]:
        return estimates
    # The sketch stores doubles, so very large estimates may lose precision. Use the nearest actual value.
    return (
        receipt_totals.join(broadcast_if_small(estimates), "store_id")
        .groupBy("store_id", "n_receipts")
        .agg(
            *(
                F.min_by("value", F.abs(F.col("value") - F.col(name))).alias(name)
                for name in names
            )
        )
    )
