"""Frequent itemset mining: finding the sets of items that occur in a minimum fraction of all baskets.

Itemsets are grown two items per pass from *conditional baskets*, as in FP-Growth. These are DataFrame rows
rather than trees in a task's memory, so the same plan scales to any number of baskets.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillroll.operators.joins import lookup_join
from tillroll.operators.mining.support import nullify_rare_items, min_count
from tillroll.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    materialize_and_release,
)
from tillroll.validation import require_columns, require_fraction


@dataclass(frozen=True)
class Itemsets:
    """A materialized `table` of `items` (sorted ascending) and their `freq`, mined from `n_baskets` baskets."""

    table: DataFrame
    n_baskets: int


def mine_lines(
    lines: DataFrame, min_support: float, max_size: int | None = None
) -> Itemsets:
    """Mine frequent itemsets from (`basket`, `item`) lines. An item counts once per basket."""
    require_fraction("min_support", min_support)
    n_lines, n_baskets = lines.agg(F.count("*"), F.count_distinct("basket")).first()
    return Itemsets(
        _mine_itemsets(lines, n_lines, min_count(min_support, n_baskets), max_size),
        n_baskets,
    )


def mine_baskets(
    baskets: DataFrame,
    min_support: float,
    items_col: str = "items",
    max_size: int | None = None,
) -> Itemsets:
    """Mine frequent itemsets from an array column, which may contain duplicate items.

    Empty baskets count towards the total; null ones do not.
    """
    require_fraction("min_support", min_support)
    require_columns("baskets", baskets, items_col)
    if not isinstance(baskets.schema[items_col].dataType, ArrayType):
        raise ValueError(f"column {items_col!r} must hold arrays of items")
    # Removing nulls with array_except also deduplicates the array.
    distinct_items = F.array_except(items_col, F.array(F.lit(None))).alias("items")
    materialized, metrics = materialize_with_metrics(
        baskets.select(F.monotonically_increasing_id().alias("basket"), distinct_items),
        n_baskets=F.count("items"),
        n_lines=F.coalesce(F.sum(F.array_size("items")), F.lit(0)),
    )
    lines = materialized.select("basket", F.explode("items").alias("item"))
    table = _mine_itemsets(
        lines,
        metrics["n_lines"],
        min_count(min_support, metrics["n_baskets"]),
        max_size,
    )
    release(materialized)
    return Itemsets(table, metrics["n_baskets"])


def mine_approx_itemsets(lines: DataFrame, min_support: float) -> DataFrame:
    """Mine frequent itemsets with their approximate `support`, counted over all baskets.

    Basket keys are replaced with a 64-bit hash to reduce shuffle size. A rare hash collision merges
    two baskets, which changes a support count by about one.
    """
    itemsets = mine_lines(lines.withColumn("basket", F.xxhash64("basket")), min_support)
    return itemsets.table.select(
        "items", (F.col("freq") / max(itemsets.n_baskets, 1)).alias("support")
    )


def find_closed_itemsets(itemsets: Itemsets) -> DataFrame:
    """Return the itemsets with no superset of equal `freq`, flagged `is_maximal` if no superset is frequent.

    Support never increases as an itemset grows, so both checks only need the immediate supersets.
    """
    max_superset_freqs = (
        split_itemsets(itemsets)
        .groupBy(F.col("rest").alias("items"))
        .agg(F.max("freq").alias("superset_freq"))
    )
    return (
        itemsets.table.join(max_superset_freqs, "items", "left")
        .filter("superset_freq IS NULL OR superset_freq < freq")
        .select("items", "freq", F.isnull("superset_freq").alias("is_maximal"))
    )


def split_itemsets(itemsets: Itemsets) -> DataFrame:
    """Return every split of each multi-item itemset into one `item` and the `rest`, with the itemset's `freq`."""
    return (
        itemsets.table.filter("size(items) > 1")
        .withColumn("item", F.explode("items"))
        .selectExpr("array_remove(items, item) AS rest", "item", "freq")
    )


def _mine_itemsets(
    lines: DataFrame, n_lines: int, min_freq: int, max_size: int | None
) -> DataFrame:
    """Mine the itemsets that occur in at least `min_freq` baskets.

    A conditional basket represents `n` baskets that contain the prefix `items` and the suffix `later`.
    Each pass counts every prefix extended by one and by two suffix items, and prunes infrequent extensions.
    The remaining rows are merged where equal and materialized for the next pass, which avoids recomputation.
    """
    frequent_lines = nullify_rare_items(lines, n_lines, min_freq).dropna()
    baskets = frequent_lines.groupBy("basket").agg(
        F.sort_array(F.collect_set("item")).alias("later")
    )
    conditional = materialize(
        _merge_duplicate_baskets(
            baskets.selectExpr("slice(later, 1, 0) AS items", "later", "1 AS n")
        )
    )
    results = []
    for size in itertools.count(2, 2):
        # A null second item is a sentinel for a single-item extension.
        second_item = F.expr("explode(concat(later, array(NULL)))").alias("item")
        extended = _extend_conditional_baskets(conditional).select(
            "row", "n", "items", second_item
        )
        candidates = extended.groupBy("items", "item").agg(
            F.sum("n").alias("freq"), F.count("*").alias("n_rows")
        )
        frequent, metrics = materialize_with_metrics(
            candidates.filter(F.col("freq") >= min_freq), n_longest=F.count("item")
        )
        results.append(
            frequent.selectExpr(
                "if(item IS NULL, items, array_append(items, item)) AS items", "freq"
            )
        )
        # Apriori property: an itemset one item larger can only be frequent if all its subsets of this size are.
        if metrics["n_longest"] <= size or size >= (max_size or math.inf):
            break
        pruned = (
            lookup_join(
                extended.dropna(),
                frequent,
                ["items", "item"],
                "left_semi",
                ["row"],
                counted_in="n_rows",
            )
            .groupBy("row", "n", "items")
            .agg(F.sort_array(F.collect_list("item")).alias("later"))
        )
        conditional = materialize_and_release(
            _merge_duplicate_baskets(
                _extend_conditional_baskets(pruned).filter("size(later) > 0")
            ),
            conditional,
        )
    release(conditional)
    table = reduce(DataFrame.unionByName, results)
    return table.filter(F.size("items") <= max_size) if max_size else table


def _extend_conditional_baskets(baskets: DataFrame) -> DataFrame:
    """Return one conditional basket per suffix item, with that item appended to the prefix."""
    return baskets.select("*", F.posexplode("later").alias("index", "item")).selectExpr(
        "row",
        "n",
        "array_append(items, item) AS items",
        "slice(later, index + 2, size(later)) AS later",
    )


def _merge_duplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Merge duplicate conditional baskets and assign each a `row` ID, which is only stable once materialized."""
    merged = baskets.groupBy("items", "later").agg(F.sum("n").alias("n"))
    return merged.withColumn("row", F.monotonically_increasing_id())
