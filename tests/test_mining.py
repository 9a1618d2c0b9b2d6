from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_rows
from tillroll.operators.mining import itemsets, rules
from tillroll.operators.mining.sequences import mine_sequential_patterns
from tillroll.operators.mining.support import min_count, support_for_count

# The six baskets of the FP-Growth example in Spark's documentation; each letter is an item.
BASKETS = ["hkprz", "stuvwxyz", "norsx", "emqstxyz", "z", "pqrtxyz"]
ITEMS_SCHEMA = "items array<string>"


@pytest.fixture(scope="module")
def mined(frame) -> itemsets.Itemsets:
    return itemsets.mine_baskets(
        frame([(list(basket),) for basket in BASKETS], ITEMS_SCHEMA), 0.2
    )


def brute_force_itemsets(baskets, min_freq: int) -> list[tuple]:
    subsets = (
        subset
        for b in baskets
        for size in range(len(b))
        for subset in combinations(sorted(set(b)), size + 1)
    )
    return [(subset, n) for subset, n in Counter(subsets).items() if n >= min_freq]


def test_min_count_avoids_floating_point_error():
    assert [min_count(0.02, n) for n in (0, 1, 350, 351)] == [1, 1, 7, 8]


@given(st.integers(1, 10**12), st.integers(0, 10**12))
def test_mllib_support_round_trips_to_exact_count(count, n_other):
    assert (
        math.ceil(support_for_count(count, count + n_other) * (count + n_other))
        == count
    )


def test_known_itemsets_and_rules(mined):
    assert Counter(len(row.items) for row in mined.table.collect()) == {
        1: 8,
        2: 18,
        3: 17,
        4: 9,
        5: 2,
    }
    confidences = {
        row[:2]: row[2]
        for row in collect_rows(rules.generate_association_rules(mined, 0.4))
    }
    assert len(confidences) == 133
    assert (
        confidences[("x",), "z"],
        confidences[("z",), "x"],
        confidences[("z",), "p"],
    ) == (0.75, 0.6, 0.4)


def test_mine_lines_with_duplicates_and_large_basket_matches_brute_force(frame):
    rng = random.Random(0)
    baskets = [
        rng.choices("abcdefgh", weights=range(8, 0, -1), k=rng.randint(1, 7))
        for _ in range(349)
    ]
    lines = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    lines += (
        [(-1, f"rare {n}") for n in range(500)] + [(-1, "repeated")] * 200 + [(-1, "a")]
    )
    result = itemsets.mine_lines(frame(lines, "basket int, item string"), 0.02)
    assert result.n_baskets == 350
    assert_same_rows(result.table, brute_force_itemsets([*baskets, "a"], 7))


def test_mine_baskets_with_frequent_12_itemset_matches_brute_force(frame):
    rng = random.Random(1)
    baskets = [
        [*"abcdefghijkl" * (n % 10 == 0), *rng.sample("abcdmnopqrstuvwxyz", 2)]
        for n in range(100)
    ]
    itemsets_df = itemsets.mine_baskets(frame(zip(baskets), ITEMS_SCHEMA), 0.1).table
    assert_same_rows(itemsets_df, brute_force_itemsets(baskets, 10))
    assert itemsets_df.filter("size(items) = 12").count() == 1


def test_basket_count_includes_empty_and_excludes_null_baskets(
    frame, without_broadcasts
):
    baskets_df = frame(
        [(["b", "a", "b"],), (["a", None, "b"],), (["c"],), ([],), (None,), (None,)],
        ITEMS_SCHEMA,
    )
    result = itemsets.mine_baskets(baskets_df, 0.3)
    assert result.n_baskets == 4
    assert_same_rows(result.table, [(["a"], 2), (["b"], 2), (["a", "b"], 2)])


@pytest.mark.parametrize(
    "threshold", [-0.1, 1.1, math.nan, "0.5", [0.1, 0.2], True, None]
)
def test_rejects_invalid_support_and_confidence_thresholds(frame, mined, threshold):
    with pytest.raises(ValueError, match="min_support"):
        itemsets.mine_baskets(frame([], ITEMS_SCHEMA), threshold)
    with pytest.raises(ValueError, match="min_confidence"):
        rules.generate_association_rules(mined, threshold)


@pytest.mark.parametrize("column", ["products", ["items"], None, "id"])
def test_rejects_invalid_items_column(frame, column):
    with pytest.raises(ValueError, match="column"):
        itemsets.mine_baskets(frame([], f"id int, {ITEMS_SCHEMA}"), 0.5, column)


def test_closed_and_maximal_itemsets(mined):
    frequent = {frozenset(items): n for items, n in brute_force_itemsets(BASKETS, 2)}
    superset_counts = {
        items: [n for other, n in frequent.items() if items < other]
        for items in frequent
    }
    expected = [
        (sorted(items), n, not superset_counts[items])
        for items, n in frequent.items()
        if n not in superset_counts[items]
    ]
    assert_same_rows(itemsets.find_closed_itemsets(mined), expected)


def test_predict_when_rules_are_too_large_to_broadcast(
    frame, mined, without_broadcasts
):
    rules_df = rules.generate_association_rules(mined, 0.7)
    rule_rows = rules_df.collect()
    baskets = [["z", "x"], ["q"], ["unknown"], [], None]
    expected = [
        (
            key,
            sorted(
                {
                    rule.consequent
                    for rule in rule_rows
                    if set(rule.antecedent) <= basket_items
                }
                - basket_items
            ),
        )
        for key, basket_items in enumerate(set(basket or ()) for basket in baskets)
    ]
    predictions_df = rules.predict(
        frame(enumerate(baskets), f"key int, {ITEMS_SCHEMA}"), rules_df, "key"
    )
    assert_same_rows(predictions_df.drop("items"), expected)


def test_rules_are_flattened_filtered_and_converted_to_network(frame):
    rule_rows = [
        (["d"], "a", 0.5),
        (["b", "c"], "a", 0.5),
        (["b", "c", "e"], "a", 0.5),
        (["x"], "y", 0.02),
    ]
    flat_df = rules.flatten_rules(
        frame(
            rule_rows, "antecedent array<string>, consequent string, confidence double"
        )
    )
    assert collect_rows(flat_df.drop("confidence")) == [
        ("d", None, "a"),
        ("b", "c", "a"),
        ("b", "c", "a"),
        ("x", None, "y"),
    ]
    edges_df = rules.network_edges(flat_df, cut=0.02)
    assert collect_rows(edges_df) == [("d", "a", 0.5), ("b", "a", 0.5), ("b", "a", 0.5)]
    assert [row.id for row in rules.build_network_nodes(edges_df).collect()] == [
        "a",
        "b",
        "d",
    ]


def test_approx_itemsets_compute_support_over_all_baskets(spark):
    divisors_expr = "explode(filter(array(1, 3, 50), n -> id % n = 0)) AS item"
    lines_df = spark.range(600_000).selectExpr("id AS basket", divisors_expr)
    assert dict(
        collect_rows(itemsets.mine_approx_itemsets(lines_df, min_support=0.05))
    ) == {(1,): 1, (3,): 1 / 3, (1, 3): 1 / 3}


def test_sequential_patterns_allow_gaps_and_count_once_per_sequence(frame):
    visits = {
        1: ["ab", "x", "c", "c"],
        2: ["ba", "c"],
        3: ["c", "a"],
        4: ["y"],
        None: ["a", "c"],
    }
    rows = [
        (key, time, item)
        for key, steps in visits.items()
        for time, step in enumerate(steps)
        for item in step
    ]
    lines_df = frame([*rows, (4, None, "a")], "key int, time int, item string")
    short_patterns = [
        ([["a"]], 3),
        ([["b"]], 2),
        ([["c"]], 3),
        ([["a", "b"]], 2),
        ([["a"], ["c"]], 2),
        ([["b"], ["c"]], 2),
    ]

    assert_same_rows(
        mine_sequential_patterns(lines_df, "key", "time", "item", 0.5),
        [*short_patterns, ([["a", "b"], ["c"]], 2)],
    )
    assert_same_rows(
        mine_sequential_patterns(lines_df, "key", "time", "item", 0.5, max_items=2),
        short_patterns,
    )


def test_sequence_without_time_column_is_single_basket(frame):
    lines_df = frame(
        [(key, item) for key, basket in enumerate(BASKETS) for item in basket],
        "key int, item string",
    )
    expected = [
        ([items], n) for items, n in brute_force_itemsets(BASKETS, 2) if len(items) <= 3
    ]
    assert_same_rows(
        mine_sequential_patterns(lines_df, "key", None, "item", 0.2, max_items=3),
        expected,
    )
