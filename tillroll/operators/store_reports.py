"""Reports on cleaned store lines.

Revenue is the sum of `gross_price`, not multiplied by quantity; if the tills record unit prices, pass a
different `amount`. Credits, returns and duplicate lines are all included. Each report uses map-side partial
aggregation, so a hot key such as a best seller or a large store shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import round_amount, whole_amount
from tillroll.functions.dates import extract_date
from tillroll.operators.cleaning import filter_valid_dates, with_day
from tillroll.operators.joins import materialize_lookup, broadcast_if_small
from tillroll.operators.ranking import (
    lower_medians,
    with_running_sums,
    sort_descending,
    top_per_group,
    top_rows,
)
from tillroll.operators.totals import (
    aggregate_small_groups_with_name,
    aggregate_with_name,
)
from tillroll.schemas import MONEY_SUM, QUANTITY_SUM

DAY_AND_PRODUCT = ("delivery_date", "product_id")


def revenue_by_product(
    lines: DataFrame, amount: Column | str = "gross_price"
) -> DataFrame:
    """Return revenue per product in descending order, rounded both to two decimals and to whole amounts."""
    totals = aggregate_with_name(lines, ["product_id"], exact=F.sum(amount))
    exact_revenue = F.col("exact")
    return sort_descending(totals, "exact", "product_id").select(
        "product_id",
        "product_name",
        round_amount(exact_revenue, 2).alias("revenue"),
        round_amount(exact_revenue, 0).alias("revenue_whole"),
    )


def revenue_by_store(
    lines: DataFrame, amount: Column | str = "gross_price"
) -> DataFrame:
    """Return revenue per store in whole amounts, in descending order. Stores are grouped by name only."""
    totals = lines.groupBy("store_name").agg(
        whole_amount(F.sum(amount)).alias("revenue")
    )
    return sort_descending(totals, "revenue", "store_name")


def units_by_day_product(lines: DataFrame) -> DataFrame:
    """Return quantity per day and product, sorted by date descending."""
    totals = aggregate_small_groups_with_name(
        with_day(lines, "delivery_date"), DAY_AND_PRODUCT, quantity=F.sum("quantity")
    )
    return sort_descending(totals, *DAY_AND_PRODUCT)


def sales_by_day_product(
    lines: DataFrame, amount: Column | str = "gross_price"
) -> DataFrame:
    """Return revenue and quantity per day and product, sorted by revenue descending."""
    totals = aggregate_small_groups_with_name(
        with_day(lines, "delivery_date"),
        DAY_AND_PRODUCT,
        revenue=F.sum(amount),
        quantity=F.sum("quantity"),
    )
    return sort_descending(totals, "revenue", *DAY_AND_PRODUCT)


def build_standard_reports(lines: DataFrame) -> DataFrame:
    """Build the `product`, `store` and `day_product` reports as one table, each with its own rounding.

    The product report is rolled up from the daily totals instead of from the lines.
    """
    daily = (
        with_day(lines, "delivery_date")
        .groupBy(F.col("product_id").alias("label"), "delivery_date")
        .agg(F.sum("gross_price").alias("revenue"), F.sum("quantity").alias("quantity"))
    )
    is_daily = F.grouping("delivery_date") == 0
    revenue = F.sum("revenue").cast(MONEY_SUM)
    by_product = daily.groupingSets(
        [["label", "delivery_date"], ["label"]], "label", "delivery_date"
    ).agg(
        F.when(is_daily, "day_product").otherwise("product").alias("report"),
        F.when(is_daily, revenue)
        .otherwise(F.round(revenue, 2))
        .cast(MONEY_SUM)
        .alias("revenue"),
        F.when(is_daily, F.sum("quantity")).cast(QUANTITY_SUM).alias("quantity"),
    )
    by_store = lines.groupBy(
        F.lit("store").alias("report"), F.col("store_name").alias("label")
    ).agg(whole_amount(F.sum("gross_price")).cast(MONEY_SUM).alias("revenue"))
    return by_product.unionByName(by_store, allowMissingColumns=True).select(
        "report", "label", "delivery_date", "revenue", "quantity"
    )


def top_product_days(lines: DataFrame, k: int = 100) -> DataFrame:
    """Return the top `k` (day, product) pairs by revenue."""
    totals = _aggregate_revenue_and_lines(
        with_day(lines, "delivery_date"), *DAY_AND_PRODUCT
    )
    order = [
        F.desc_nulls_last("revenue"),
        F.asc_nulls_last("delivery_date"),
        "product_id",
    ]
    return top_rows(totals, order, k).select("position", *totals.columns)


def top_products_per_store(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return each store's top `k` products by revenue, ignoring lines with a null store or price."""
    totals = _aggregate_revenue_and_lines(
        lines.dropna(subset=["store_id", "gross_price"]), "store_id", "product_id"
    )
    top_products = top_per_group(
        totals, ["store_id"], [F.desc("revenue"), "product_id"], k
    )
    return top_products.select(
        "store_id", "position", "product_id", "revenue", "n_lines"
    )


def revenue_rollup(lines: DataFrame) -> DataFrame:
    """Return revenue, line and receipt counts by store name and month, with subtotals and a grand total.

    `grain` distinguishes a subtotal from an actual null name or month. Lines are pre-aggregated by receipt
    before the cube expands each row into four grouping sets.
    """
    with_month = lines.withColumn(
        "month_start", F.trunc(extract_date(lines, "delivery_date"), "month")
    )
    grains = F.lit(["store_month", "store", "month", "total"])
    return (
        _aggregate_revenue_and_lines(
            with_month, "store_name", "month_start", "receipt_id"
        )
        .cube("store_name", "month_start")
        .agg(
            grains[F.grouping_id().cast("int")].alias("grain"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
            F.sum("n_lines").alias("n_lines"),
            F.count_distinct("receipt_id").alias("n_receipts"),
        )
        .select(
            "grain", "store_name", "month_start", "revenue", "n_lines", "n_receipts"
        )
    )


def assign_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and classify them by cumulative revenue share.

    A product is `A` if higher-ranked products account for less than `a_percent` of the total, `B` if they
    account for less than `b_percent`, and `C` otherwise. The comparisons are exact.
    """
    totals = (
        lines.groupBy("product_id")
        .agg(F.sum("gross_price").alias("revenue"))
        .filter("revenue > 0")
    )
    ranked = with_running_sums(
        totals,
        [],
        [F.desc("revenue"), "product_id"],
        position=F.lit(1),
        upto=F.col("revenue"),
    )
    cumulative = F.col("upto").cast(MONEY_SUM)
    total = F.col("upto_total").cast(MONEY_SUM)
    scaled_preceding_revenue = (cumulative - F.col("revenue")) * 100
    return ranked.select(
        "product_id",
        "revenue",
        "position",
        (cumulative.cast("double") / total.cast("double")).alias("cumulative_share"),
        F.when(scaled_preceding_revenue < total * a_percent, "A")
        .when(scaled_preceding_revenue < total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def find_revenue_outliers(lines: DataFrame, factor: int = 100) -> DataFrame:
    """Return lines whose absolute price exceeds `factor` times their store's median positive price.

    These are the payments on account and data entry errors that inflate revenue.
    """
    positive_lines = lines.filter("store_id IS NOT NULL AND gross_price > 0")
    medians = lower_medians(
        positive_lines, ["store_id"], "gross_price"
    ).withColumnRenamed("median", "median_price")
    return (
        lines.join(materialize_lookup(medians), "store_id")
        .filter(F.abs("gross_price") > F.col("median_price") * factor)
        .select(
            "store_id",
            "receipt_id",
            "product_id",
            "product_name",
            "gross_price",
            "median_price",
        )
    )


def build_weekly_series(lines: DataFrame) -> DataFrame:
    """Return gap-filled weekly quantity per product, with a four-week moving average and a 52-week lag.

    The windows run over weekly totals, so their size is bounded by the number of weeks, and they share one shuffle.
    """
    weekly_sales = (
        filter_valid_dates(lines, "delivery_date")
        .groupBy("product_id", F.trunc("day", "week").alias("sold_in"))
        .agg(F.sum("quantity").alias("quantity"))
    )
    next_sale_week = F.lead("sold_in").over(
        Window.partitionBy("product_id").orderBy("sold_in")
    )
    gap_filled = (
        weekly_sales.withColumn(
            "span", F.coalesce(F.datediff(next_sale_week, "sold_in"), F.lit(7))
        )
        .withColumn("days_after", F.explode(F.expr("sequence(0, span - 7, 7)")))
        .select(
            "product_id",
            F.date_add("sold_in", "days_after").alias("week_start"),
            F.expr("if(days_after = 0, coalesce(quantity, 0), 0)")
            .cast(QUANTITY_SUM)
            .alias("quantity"),
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("week_start")
    rolling_window = product_window.rowsBetween(-3, 0)
    return gap_filled.withColumns(
        {
            "mean_4_weeks": F.sum("quantity").over(rolling_window).cast("double")
            / F.count("*").over(rolling_window),
            "quantity_year_before": F.lag("quantity", 52).over(product_window),
        }
    )


def quantities_in_base_units(lines: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Sum quantity per product and unit and convert it to base units. Unmatched units are kept, with nulls.

    The join is case-sensitive because some unit labels differ only in case.
    """
    return (
        lines.groupBy("product_id", "unit")
        .agg(F.count("*").alias("n_lines"), F.sum("quantity").alias("quantity"))
        .join(broadcast_if_small(unit_factors), "unit", "left")
        .withColumn("base_quantity", F.col("quantity") * F.col("factor"))
        .select("product_id", "unit", "factor", "n_lines", "quantity", "base_quantity")
    )


def _aggregate_revenue_and_lines(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.sum("gross_price").alias("revenue"), F.count("*").alias("n_lines")
    )
