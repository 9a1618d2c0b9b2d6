"""Reports on web shop order lines. Revenue is `line_revenue`, the amount charged."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import line_revenue, round_amount
from tillroll.operators.cleaning import with_day
from tillroll.operators.joins import materialize_lookup
from tillroll.operators.ranking import sort_descending
from tillroll.operators.totals import (
    aggregate_small_groups_with_name,
    aggregate_with_name,
)
from tillroll.schemas import MONEY_SUM, QUANTITY_SUM


def lines_by_delivery_method(lines: DataFrame) -> DataFrame:
    """Count lines (not orders) per raw delivery method value, sorted by count descending."""
    counts = lines.groupBy("delivery_method").agg(F.count("*").alias("n_lines"))
    return sort_descending(counts, "n_lines", "delivery_method")


def sales_by_product(lines: DataFrame) -> DataFrame:
    """Return sales per product, sorted by revenue descending. `n_lines` is 0 for the null `product_id` group."""
    totals = aggregate_with_name(
        lines,
        ["product_id"],
        revenue=F.sum("line_revenue"),
        quantity=F.sum("quantity"),
        n_lines=F.count("product_id"),
    )
    return sort_descending(
        totals.withColumn("revenue", round_amount(F.col("revenue"))),
        "revenue",
        "product_id",
    )


def total_revenue(lines: DataFrame) -> DataFrame:
    """Return one row with the total revenue, rounded after summing; null if there are no revenue values."""
    return lines.agg(round_amount(F.sum("line_revenue")).alias("revenue"))


def daily_totals(lines: DataFrame) -> DataFrame:
    """Return daily revenue, quantity and count of lines with a product, unsorted. Supports streaming input."""
    return (
        with_day(lines, "order_date")
        .groupBy("order_date")
        .agg(
            round_amount(F.sum("line_revenue")).alias("revenue"),
            F.sum("quantity").alias("quantity"),
            F.count("product_id").alias("n_lines"),
        )
    )


def sales_by_day(lines: DataFrame) -> DataFrame:
    """Return the daily totals, sorted by revenue descending."""
    return sort_descending(daily_totals(lines), "revenue", "order_date")


def sales_by_day_product(lines: DataFrame) -> DataFrame:
    """Return unrounded revenue and quantity per day and product, sorted by revenue descending."""
    keys = ["order_date", "product_id"]
    totals = aggregate_small_groups_with_name(
        with_day(lines, "order_date"),
        keys,
        revenue=F.sum("line_revenue"),
        quantity=F.sum("quantity"),
    )
    return sort_descending(totals, "revenue", *keys)


def build_standard_reports(lines: DataFrame) -> DataFrame:
    """Build the `method`, `product`, `day`, `day_product` and `total` reports as one table, in a single scan.

    Lines are pre-aggregated at the finest grain before being expanded into grouping sets.
    """
    keys = ["delivery_method", "product_id", "order_date"]
    pre_aggregated = (
        with_day(lines, "order_date")
        .groupBy(*keys)
        .agg(
            F.sum("line_revenue").alias("revenue"),
            F.sum("quantity").alias("quantity"),
            F.count("*").alias("n_lines"),
            F.count("product_id").alias("n_with_product"),
        )
    )
    by_method, by_product, by_day = (F.grouping(key) == 0 for key in keys)
    report_name = (
        F.when(by_method, "method")
        .when(by_product & by_day, "day_product")
        .when(by_product, "product")
        .when(by_day, "day")
        .otherwise("total")
    )
    revenue = F.sum("revenue").cast(MONEY_SUM)
    # Grouping sets return no rows for empty input; a placeholder row ensures the total is always present.
    placeholder = lines.sparkSession.sql("SELECT 0L AS n_lines")
    grouping_sets = [
        ["delivery_method"],
        ["product_id"],
        ["order_date"],
        ["product_id", "order_date"],
        [],
    ]
    return (
        pre_aggregated.unionByName(placeholder, allowMissingColumns=True)
        .groupingSets(grouping_sets, *keys)
        .agg(
            report_name.alias("report"),
            F.when(by_product & by_day, revenue)
            .otherwise(F.round(revenue, 2))
            .cast(MONEY_SUM)
            .alias("revenue"),
            F.sum("quantity").cast(QUANTITY_SUM).alias("quantity"),
            F.when(by_product != by_day, F.sum("n_with_product"))
            .otherwise(F.sum("n_lines"))
            .alias("n_lines"),
            (F.sum("n_lines") > 0).alias("has_lines"),
        )
        .filter("has_lines OR report = 'total'")
        .withColumn("label", F.coalesce("delivery_method", "product_id"))
        .select("report", "label", "order_date", "revenue", "quantity", "n_lines")
    )


def reconcile_revenue(
    lines: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Compare the amount charged with quantity times price per product, over lines where all three are non-null."""
    stated = F.col("line_revenue")
    computed = line_revenue("quantity", "unit_price")
    is_complete = stated.isNotNull() & computed.isNotNull()
    return lines.groupBy("product_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(~is_complete).alias("n_incomplete"),
        F.count_if(F.abs(stated - computed) > F.lit(tolerance)).alias("n_mismatched"),
        F.sum(F.when(is_complete, stated)).alias("stated_revenue"),
        F.sum(F.when(is_complete, computed)).alias("computed_revenue"),
    )


def sales_by_province(lines: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Return order count, line count and revenue per province and delivery method.

    A postcode that spans several provinces maps to the first alphabetically, to avoid double-counting lines.
    """
    province_lookup = postcodes.groupBy("postcode").agg(
        F.min("province").alias("province")
    )
    return (
        lines.join(materialize_lookup(province_lookup), "postcode", "left")
        .groupBy("province", "delivery_method")
        .agg(
            F.count_distinct("order_id").alias("n_orders"),
            F.count("*").alias("n_lines"),
            round_amount(F.sum("line_revenue")).alias("revenue"),
        )
    )
