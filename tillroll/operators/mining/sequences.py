"""Sequential pattern mining over customer purchase histories."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.baskets import to_basket_lines
from tillroll.operators.joins import repartition_if_small
from tillroll.operators.mining.itemsets import mine_lines
from tillroll.operators.mining.support import (
    nullify_rare_items,
    min_count,
    support_for_count,
)
from tillroll.sources.scratch import materialize
from tillroll.validation import require_positive_int, require_fraction


def mine_sequential_patterns(
    lines: DataFrame,
    key_col: str,
    time_col: str | None,
    item_col: str,
    min_support: float = 0.2,
    max_items: int = 5,
) -> DataFrame:
    """Mine frequent subsequences of itemsets (`pattern`), allowing gaps, along with their `freq`.

    `key_col` identifies a sequence, and its items with the same `time_col` form one itemset. If `time_col` is
    None, every sequence is a single itemset, so this reduces to frequent itemset mining. Lines with a null in any
    of these columns are ignored. A sequence contains only frequent items, at most once per point in time.
    """
    require_fraction("min_support", min_support)
    require_positive_int("max_items", max_items)
    if time_col is None:
        itemsets = mine_lines(
            to_basket_lines(lines, key_col, item_col).dropna(), min_support, max_items
        )
        return itemsets.table.select(F.array("items").alias("pattern"), "freq")

    events = (
        lines.select(key_col, time_col, item_col).toDF("key", "time", "item").dropna()
    )
    n_lines, n_sequences = events.agg(F.count("*"), F.count_distinct("key")).first()
    min_freq = min_count(min_support, n_sequences)
    non_empty_itemsets = F.collect_list(
        F.when(F.size("items") > 0, F.struct("time", "items"))
    )
    # Materialize the sequences because MLlib evaluates its input more than once.
    sequences = materialize(
        _collect_sequence_itemsets(
            nullify_rare_items(events, n_lines, min_freq, key="key")
        )
        .groupBy("key")
        .agg(F.sort_array(non_empty_itemsets).getField("items").alias("sequence"))
        .drop("key")
    )
    prefix_span = PrefixSpan(
        minSupport=support_for_count(min_freq, n_sequences), maxPatternLength=max_items
    )
    return prefix_span.findFrequentSequentialPatterns(sequences).selectExpr(
        "transform(sequence, step -> sort_array(step)) AS pattern", "freq"
    )


def mine_next_visit_rules(
    purchases: DataFrame, min_support: float = 0.003
) -> DataFrame:
    """Compute how often a visit with `product_id` is followed by one with `next_product_id`, and the mean gap.

    `purchases` has `customer_id`, `day` and `product_id`. A transition is a pair of consecutive visits by one
    customer; product pairs seen in at least `min_support` of all transitions are kept. Products too rare to
    meet that threshold are pruned before pairing, and each customer's window partition has one row per day.
    """
    require_fraction("min_support", min_support)
    events = (
        purchases.select("customer_id", "day", "product_id")
        .toDF("key", "time", "item")
        .dropna()
    )
    n_lines, n_transitions = (
        events.groupBy("key", "time")
        .count()
        .selectExpr("coalesce(sum(count), 0)", "count(*) - count(DISTINCT key)")
        .first()
    )
    min_freq = min_count(min_support, n_transitions)
    visit_window = Window.partitionBy("key").orderBy("time")
    transitions = _collect_sequence_itemsets(
        nullify_rare_items(events, n_lines, min_freq)
    ).select(
        "items",
        F.lead("items").over(visit_window).alias("next_items"),
        F.datediff(F.lead("time").over(visit_window), "time").alias("gap"),
    )
    # A null next product acts as a wildcard, so its row counts all transitions from the product.
    n_from_product = F.max("n_steps").over(Window.partitionBy("product_id"))
    return (
        repartition_if_small(transitions.filter("gap IS NOT NULL"))
        .withColumn("product_id", F.explode("items"))
        .withColumn(
            "next_product_id", F.explode(F.expr("concat(next_items, array(NULL))"))
        )
        .groupBy("product_id", "next_product_id")
        .agg(F.count("*").alias("n_steps"), F.avg("gap").alias("mean_gap_days"))
        .filter(F.col("n_steps") >= min_freq)
        .withColumn("confidence", F.col("n_steps") / n_from_product)
        .filter("next_product_id IS NOT NULL")
        .select(
            "product_id", "next_product_id", "n_steps", "confidence", "mean_gap_days"
        )
    )


def _collect_sequence_itemsets(events: DataFrame) -> DataFrame:
    """Collect the distinct `items` for each key and time, sorted ascending."""
    return events.groupBy("key", "time").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
