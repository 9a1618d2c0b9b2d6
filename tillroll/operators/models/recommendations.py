"""Recommendations of products that a customer has not purchased yet.

The model is a two-step choice: a customer picks a product family by preference, then a product by its
popularity within that family. Preferences are smoothed towards a global prior, so a customer with
a short history gets the overall best sellers.

Within a family, the product ranking is the same for every customer. Products are therefore ranked once per
group (the `shelf` column: a family or the whole assortment), and only enough candidates are generated to find `k`
unpurchased products. This gives the exact top `k` without a cross join of customers and products.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.products import product_family
from tillroll.operators.joins import broadcast_if_small, repartition_if_small
from tillroll.operators.ranking import with_running_sums, top_per_group
from tillroll.sources.scratch import materialize, materialize_with_metrics

# Longer than any family name, so it can't collide with one.
WHOLE_ASSORTMENT = "(all)"
# Purchase weights are scaled to integers so that sums and ranks don't depend on row order.
WEIGHT_SCALE = 1_000_000


def count_purchases(lines: DataFrame) -> DataFrame:
    """Count lines (`n_lines`) per customer and product, and materialize the result."""
    return materialize(
        lines.groupBy("customer_id", "product_id").agg(F.count("*").alias("n_lines"))
    )


def recommend(purchases: DataFrame, k: int = 10, smoothing: float = 5.0) -> DataFrame:
    """Return each customer's top `k` unpurchased products; `score` is the next-purchase probability.

    Repeat purchases are weighted logarithmically. `smoothing` is the strength of the global prior,
    expressed as a number of purchases.
    """
    weighted = purchases.withColumns(
        {
            "family": product_family(F.col("product_id")),
            "weight": F.round((1 + F.ln("n_lines")) * WEIGHT_SCALE).cast("bigint"),
        }
    )
    prior = smoothing * WEIGHT_SCALE
    group_purchases = weighted.withColumn(
        "shelf", F.explode(F.array("family", F.lit(WHOLE_ASSORTMENT)))
    )
    rankings, total_weight = _rank_products_by_group(group_purchases)
    preferences = group_purchases.groupBy("customer_id", "shelf").agg(
        F.count("*").alias("n_bought"),
        F.sum(F.expr("if(shelf = family, weight, 0)")).alias("own_weight"),
    )
    # The whole-assortment group scores a product as if the customer had never purchased from its family.
    # If they have, the product also appears in its family group with the correct, higher score.
    raw_score = (
        F.col("own_weight") / F.col("shelf_weight") + prior / total_weight
    ) * F.col("weight")
    top_products = _top_unpurchased(
        _generate_candidates(preferences, rankings, k).withColumn("score", raw_score),
        purchases,
        k,
    )
    customer_totals = weighted.groupBy("customer_id").agg(
        (F.sum("weight") + prior).alias("all_appeal")
    )
    return top_products.join(customer_totals, "customer_id").selectExpr(
        "customer_id", "position", "product_id", "score / all_appeal AS score"
    )


def recommend_best_sellers(purchases: DataFrame, k: int = 10) -> DataFrame:
    """Return the popularity baseline: each customer's top `k` unpurchased products by customer count."""
    group_purchases = purchases.withColumns(
        {"shelf": F.lit(WHOLE_ASSORTMENT), "weight": F.lit(1)}
    )
    rankings, _ = _rank_products_by_group(group_purchases)
    purchase_counts = group_purchases.groupBy("customer_id", "shelf").agg(
        F.count("*").alias("n_bought")
    )
    return _top_unpurchased(
        _generate_candidates(purchase_counts, rankings, k).withColumnRenamed(
            "weight", "score"
        ),
        purchases,
        k,
    )


def count_hits(holdout_lines: DataFrame, **recommendations: DataFrame) -> DataFrame:
    """Count the recommendations of each named `method` and how many of them were later purchased."""
    purchased = holdout_lines.select(
        "customer_id", "product_id", F.lit(True).alias("bought")
    ).distinct()
    hit_counts = [
        recommended.join(purchased, ["customer_id", "product_id"], "left").agg(
            F.lit(method).alias("method"),
            F.count("*").alias("n_recommended"),
            F.count("bought").alias("n_hits"),
        )
        for method, recommended in recommendations.items()
    ]
    return reduce(DataFrame.unionByName, hit_counts)


def _rank_products_by_group(group_purchases: DataFrame) -> tuple[DataFrame, int]:
    """Return each product's rank (`place`) and `weight` per group, and the total weight of the assortment."""
    products = group_purchases.groupBy("shelf", "product_id").agg(
        F.sum("weight").alias("weight")
    )
    ranked = with_running_sums(
        products,
        ["shelf"],
        [F.desc("weight"), "product_id"],
        place=F.lit(1),
        upto=F.col("weight"),
    )
    rankings, metrics = materialize_with_metrics(
        ranked.selectExpr(
            "shelf", "place", "product_id", "weight", "upto_total AS shelf_weight"
        ),
        total=F.max("shelf_weight"),
    )
    return rankings, metrics["total"] or 1


def _generate_candidates(
    purchase_counts: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Return the top k + `n_bought` products per customer and group, enough to cover its top k unpurchased ones."""
    ranks = F.explode(F.sequence(F.lit(1), F.col("n_bought") + k))
    return (
        repartition_if_small(purchase_counts)
        .withColumn("place", ranks)
        .join(broadcast_if_small(rankings), ["shelf", "place"])
    )


def _top_unpurchased(candidates: DataFrame, purchases: DataFrame, k: int) -> DataFrame:
    keys = ["customer_id", "product_id"]
    unpurchased = (
        candidates.groupBy(*keys)
        .agg(F.max("score").alias("score"))
        .join(purchases, keys, "left_anti")
    )
    top_products = top_per_group(
        unpurchased, ["customer_id"], [F.desc("score"), "product_id"], k
    )
    return top_products.select("customer_id", "position", "product_id", "score")
