"""Association rules: generation, prediction, evaluation and conversion to a network."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.items import contains_all, item_at
from tillroll.operators.joins import broadcast_if_small, many_to_many_join
from tillroll.operators.mining.itemsets import Itemsets, mine_baskets, split_itemsets
from tillroll.operators.mining.support import nullify_rare_items, min_count
from tillroll.sources.scratch import materialize
from tillroll.validation import require_positive_int, require_fraction

RULE_COLUMNS = ("antecedent", "consequent", "confidence", "lift", "support")


def generate_association_rules(itemsets: Itemsets, min_confidence: float) -> DataFrame:
    """Generate the rules from an `antecedent` itemset to one `consequent` item that meet `min_confidence`.

    The result has `RULE_COLUMNS` plus `freq`, the number of baskets that contain both sides of the rule.
    """
    require_fraction("min_confidence", min_confidence)
    itemset_freqs = broadcast_if_small(itemsets.table)
    item_freqs = itemset_freqs.filter("size(items) = 1").selectExpr(
        "items[0] AS item", "freq AS item_freq"
    )
    n_baskets = max(itemsets.n_baskets, 1)
    confidence = F.col("freq") / F.col("rest_freq")
    return (
        split_itemsets(itemsets)
        .join(itemset_freqs.toDF("rest", "rest_freq"), "rest")
        .filter(confidence >= min_confidence)
        .join(item_freqs, "item")
        .select(
            F.col("rest").alias("antecedent"),
            F.col("item").alias("consequent"),
            confidence.alias("confidence"),
            (confidence / (F.col("item_freq") / n_baskets)).alias("lift"),
            (F.col("freq") / n_baskets).alias("support"),
            "freq",
        )
    )


def meets_thresholds(
    itemsets: Itemsets, min_support: float, min_confidence: float
) -> Column:
    """Return a predicate for whether a rule generated from `itemsets` also meets stricter thresholds."""
    return (F.col("freq") >= min_count(min_support, itemsets.n_baskets)) & (
        F.col("confidence") >= min_confidence
    )


def match_baskets(
    baskets: DataFrame, candidates: DataFrame, itemset_col: str = "antecedent"
) -> DataFrame:
    """Join each basket of distinct `items` to the `candidates` whose `itemset_col` is a subset of those items.

    Each itemset is keyed by its last item, which makes this an equi-join: a basket is only tested
    against the itemsets keyed by one of its own items.
    """
    keyed_itemsets = candidates.withColumn("_anchor", F.element_at(itemset_col, -1))
    exploded_baskets = baskets.withColumn("_anchor", F.explode("items"))
    # The join matches the last item, so checking the first decides most cases without an array intersection.
    items = F.col("items")
    itemset = F.col(itemset_col)
    contains_rest = F.array_contains(items, itemset[0]) & (
        (F.size(itemset) <= 2) | contains_all(items, itemset)
    )
    return (
        many_to_many_join(exploded_baskets, keyed_itemsets, ["_anchor"])
        .filter(contains_rest)
        .drop("_anchor")
    )


def predict(baskets: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """Add a `prediction` column with the consequents of matching rules that are not already in the basket.

    `key` identifies a basket. The prediction is sorted ascending, and empty if no rule applies.
    """
    grouped_rules = rules.groupBy("antecedent").agg(
        F.collect_list("consequent").alias("consequents")
    )
    suggestions = match_baskets(baskets.select(key, "items"), grouped_rules).select(
        key, F.explode("consequents").alias("_item")
    )
    # Union the baskets with their suggestions and aggregate once to avoid a join.
    passthrough_aggs = [
        F.first(name, ignorenulls=True).alias(name)
        for name in baskets.columns
        if name != key
    ]
    new_items = F.coalesce(
        F.sort_array(F.array_except("prediction", "items")), F.array()
    )
    return (
        baskets.unionByName(suggestions, allowMissingColumns=True)
        .groupBy(key)
        .agg(*passthrough_aggs, F.collect_set("_item").alias("prediction"))
        .withColumn("prediction", new_items)
    )


def evaluate_on_holdout(
    lines: DataFrame, test_from: dt.date, min_support: float, min_confidence: float
) -> DataFrame:
    """Mine rules from the baskets that begin before `test_from` and measure their confidence on later baskets.

    `lines` must have non-null `basket`, `item` and `day` columns.
    """
    is_train = F.col("day") < F.lit(test_from)
    n_lines, n_train_baskets = lines.agg(
        F.count("*"), F.count_distinct(F.when(is_train, F.col("basket")))
    ).first()
    baskets = materialize(
        nullify_rare_items(lines, n_lines, min_count(min_support, n_train_baskets))
        .groupBy("basket")
        .agg(
            F.bool_or(is_train).alias("is_early"), F.collect_set("item").alias("items")
        )
        .drop("basket")
    )
    itemsets = mine_baskets(baskets.filter("is_early"), min_support)
    rules = materialize(
        generate_association_rules(itemsets, min_confidence).select(
            "antecedent", "consequent", "confidence"
        )
    )
    test_counts = (
        match_baskets(baskets.filter("NOT is_early"), rules)
        .groupBy("antecedent", "consequent")
        .agg(
            F.count("*").alias("n_matched"),
            F.count_if(F.array_contains("items", F.col("consequent"))).alias(
                "n_confirmed"
            ),
        )
    )
    return (
        rules.join(test_counts, ["antecedent", "consequent"], "left")
        .fillna(0, ["n_matched", "n_confirmed"])
        .withColumn("test_confidence", F.try_divide("n_confirmed", "n_matched"))
    )


def flatten_rules(rules: DataFrame, n_lhs: int = 2) -> DataFrame:
    """Flatten rules into fixed columns `lhs_0`, ..., `rhs_0`, padding or truncating antecedents to `n_lhs` items."""
    require_positive_int("n_lhs", n_lhs)
    return rules.select(
        *(
            item_at(F.col("antecedent"), index).alias(f"lhs_{index}")
            for index in range(n_lhs)
        ),
        F.col("consequent").cast("string").alias("rhs_0"),
        "confidence",
    )


def network_edges(
    flat_rules: DataFrame, cut: float, lhs: str = "lhs_0", rhs: str = "rhs_0"
) -> DataFrame:
    """Return one edge per flattened rule whose confidence is strictly above `cut`. Parallel edges are preserved."""
    require_fraction("cut", cut)
    return (
        flat_rules.filter(F.col("confidence") > cut)
        .select(lhs, rhs, "confidence")
        .toDF("src", "dst", "confidence")
    )


def build_network_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints sorted by `id`, with the `label` and `title` visualization tools expect."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return ids.selectExpr("id", "id AS label", "id AS title").orderBy("id")
