"""Co-purchase analysis of product pairs."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cooccurrence import Cooccurrence, symmetrize_pairs, count_pairs
from tillroll.operators.joins import materialize_lookup, broadcast_if_small
from tillroll.operators.mining.rules import match_baskets
from tillroll.sources.scratch import materialize
from tillroll.validation import require_fraction

_RULE_KEYS = ["antecedent", "consequent"]


def top_copurchased_products(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return each product's top `k` co-purchased products by shared receipts, with no support threshold."""
    cooccurrence = Cooccurrence(lines, "receipt_id", "product_id")
    confidence = F.col("n_shared") / F.col("n_member")
    return cooccurrence.with_member_counts(cooccurrence.top_partners(k)).select(
        F.col("member").alias("product_id"),
        "position",
        F.col("partner").alias("companion_id"),
        F.col("n_shared").alias("n_together"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_partner") / max(cooccurrence.n_groups, 1))).alias(
            "lift"
        ),
    )


def find_similar_products(
    lines: DataFrame, min_jaccard: float = 0.3, min_baskets: int = 5
) -> DataFrame:
    """Return the product pairs whose sets of baskets have a Jaccard similarity of at least `min_jaccard`.

    At threshold t, a qualifying pair shares at least 2t / (1 + t) * `min_baskets` baskets, which prunes most
    pairs early. The result is exact. MinHash could miss pairs, and one very large receipt would skew its buckets.
    """
    require_fraction("min_jaccard", min_jaccard)
    threshold = Fraction(str(min_jaccard))
    min_shared = math.ceil(2 * threshold / (1 + threshold) * min_baskets)
    return (
        Cooccurrence(lines, "receipt_id", "product_id")
        .pairs(min_shared, min_share=min_jaccard)
        .filter(F.least("n_member", "n_partner") >= min_baskets)
        .selectExpr(
            "member AS product_a",
            "partner AS product_b",
            "n_shared AS n_together",
            "n_shared / (n_member + n_partner - n_shared) AS jaccard",
        )
        .filter(F.col("jaccard") >= min_jaccard)
    )


def pair_rules_by_store(
    lines: DataFrame,
    min_support: float = 0.02,
    min_confidence: float = 0.4,
    min_baskets: int = 3,
) -> DataFrame:
    """Mine product-to-product association rules per store, along with each rule's chain-wide confidence.

    All stores are mined in the same aggregations, so a large store is still distributed across tasks. Only
    products that individually meet a store's support threshold are paired for that store.
    """
    require_fraction("min_support", min_support)
    require_fraction("min_confidence", min_confidence)
    lines = lines.select("store_id", "receipt_id", "product_id").dropna()
    distinct_lines = materialize(lines.distinct())
    min_freq = F.ceil(F.count_distinct("receipt_id") * F.lit(Decimal(str(min_support))))
    thresholds = lines.groupBy("store_id").agg(
        F.greatest(min_freq, F.lit(min_baskets)).alias("needed")
    )
    product_counts = distinct_lines.groupBy("store_id", "product_id").agg(
        F.count("*").alias("n_holding")
    )
    frequent_products = materialize(
        product_counts.join(materialize_lookup(thresholds), "store_id").filter(
            "n_holding >= needed"
        )
    )
    frequent_products = broadcast_if_small(frequent_products)

    baskets = materialize(_build_store_baskets(distinct_lines, frequent_products))
    rules = materialize(_mine_store_rules(baskets, frequent_products, min_confidence))
    return rules.join(_compute_chain_confidences(baskets, rules), _RULE_KEYS).select(
        *rules.columns, "chain_confidence"
    )


def _build_store_baskets(
    distinct_lines: DataFrame, frequent_products: DataFrame
) -> DataFrame:
    """Collect each basket's products that are frequent in any store (`items`) and in its own (`frequent_here`)."""
    return (
        distinct_lines.join(
            frequent_products.select("product_id"), "product_id", "left_semi"
        )
        .join(frequent_products, ["store_id", "product_id"], "left")
        .groupBy("store_id", "receipt_id")
        .agg(
            F.collect_list("product_id").alias("items"),
            F.sort_array(
                F.collect_list(F.when(F.isnotnull("needed"), F.col("product_id")))
            ).alias("frequent_here"),
        )
        .drop("receipt_id")
    )


def _mine_store_rules(
    baskets: DataFrame, frequent_products: DataFrame, min_confidence: float
) -> DataFrame:
    pairs = count_pairs(baskets, "frequent_here", by=["store_id"]).toDF(
        "store_id", *_RULE_KEYS, "n_together"
    )
    return (
        symmetrize_pairs(pairs, *_RULE_KEYS)
        .join(
            frequent_products.withColumnRenamed("product_id", "antecedent"),
            ["store_id", "antecedent"],
        )
        .withColumn("confidence", F.col("n_together") / F.col("n_holding"))
        .filter(
            (F.col("n_together") >= F.col("needed"))
            & (F.col("confidence") >= min_confidence)
        )
        .select(*pairs.columns, "confidence")
    )


def _compute_chain_confidences(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the confidence of each distinct rule over the baskets of all stores."""
    rule_pairs = (
        rules.select(_RULE_KEYS)
        .distinct()
        .withColumn("pair", F.sort_array(F.array(_RULE_KEYS)))
    )
    pair_counts = (
        match_baskets(baskets.select("items"), rule_pairs, "pair")
        .groupBy(_RULE_KEYS)
        .agg(F.count("*").alias("n_both"))
    )
    antecedent_counts = (
        baskets.select(F.explode("items").alias("antecedent"))
        .groupBy("antecedent")
        .count()
    )
    return pair_counts.join(antecedent_counts, "antecedent").selectExpr(
        *_RULE_KEYS, "n_both / count AS chain_confidence"
    )
