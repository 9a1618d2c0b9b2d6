"""Compare co-occurrence counts with brute force for groups above and below the `narrow_rows` threshold."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tillroll.operators import cooccurrence, ranking
from tillroll.operators.cooccurrence import Cooccurrence, count_pairs
from tillroll.sources.scratch import materialize

rng = random.Random(3)
GROUPS = [
    rng.sample(range(120), size)
    for size in [110, 70, 45, 45, 20, 12, 9, *rng.choices(range(1, 6), k=50)]
]
PAIR_COUNTS = Counter(pair for group in GROUPS for pair in permutations(group, 2))
MEMBER_COUNTS = Counter(member for group in GROUPS for member in group)


@pytest.fixture(
    scope="module", params=[1000, 100, 8], ids=["all narrow", "one wide", "some wide"]
)
def counted(request, frame) -> Cooccurrence:
    rows = [
        (group_id, member) for group_id, group in enumerate(GROUPS) for member in group
    ]
    rows += [rows[-1]] * 20 + [(None, 1), (0, None)]
    return Cooccurrence(
        frame(rows, "g int, m int"), "g", "m", narrow_rows=request.param
    )


def brute_force_top_k(k: int, excluded: set) -> list[tuple]:
    ranked = defaultdict(list)
    for (member, partner), n in sorted(
        PAIR_COUNTS.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        if (member, partner) not in excluded:
            ranked[member].append((member, partner, n, len(ranked[member]) + 1))
    return [row for rows in ranked.values() for row in rows[:k]]


def test_counts_distinct_groups_and_members(counted):
    assert counted.n_groups == len(GROUPS)
    assert_same_rows(counted.member_counts, MEMBER_COUNTS.items())


@pytest.mark.parametrize(("min_shared", "min_share"), [(2, 0.0), (3, 0.6)])
def test_pairs(counted, min_shared, min_share):
    assert_same_rows(
        counted.pairs(min_shared, min_share).select(
            "member", "partner", "n_shared", "n_member", "n_partner"
        ),
        [
            (a, b, n, MEMBER_COUNTS[a], MEMBER_COUNTS[b])
            for (a, b), n in PAIR_COUNTS.items()
            if a < b
            and n >= min_shared
            and n / max(MEMBER_COUNTS[a], MEMBER_COUNTS[b]) >= min_share
        ],
    )


def test_top_partners(counted):
    actual_df = counted.top_partners(4).select(
        "member", "partner", "n_shared", "position"
    )
    assert_same_rows(actual_df, brute_force_top_k(4, set()))


def test_top_partners_avoids_shuffling_pairs_of_rare_members(frame, shuffled_bytes):
    groups = [
        sorted(random.Random(seed).sample(range(3_000), 300)) for seed in range(12)
    ]
    groups_df = frame(enumerate(groups), "g int, members array<int>")
    materialize(count_pairs(groups_df, "members"))
    materialize(
        Cooccurrence(
            groups_df.selectExpr("g", "explode(members) AS m"), "g", "m"
        ).top_partners(5)
    )
    all_pairs_bytes, *step_bytes = shuffled_bytes
    assert sum(step_bytes) < all_pairs_bytes / 2


@pytest.mark.parametrize(("k", "max_popular"), [(1, 5_000), (5, 5_000), (5, 1)])
def test_top_partners_handles_skew_duplicates_and_nulls(
    frame, monkeypatch, k, max_popular
):
    monkeypatch.setattr(cooccurrence, "MAX_POPULAR", max_popular)
    # Synthetic keys, chosen so that popular members sort before, between and after the rare ones.
    popular = ["", "5", "z", "😀"]
    rare = [" ", "Z", "￠", *(f"{n} " for n in range(900))]
    local_rng = random.Random(k)
    groups = [
        local_rng.sample(popular, local_rng.randrange(5))
        + local_rng.sample(rare, local_rng.randrange(10))
        for _ in range(400)
    ]
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    counts = Cooccurrence(
        frame([*rows, *rows[::3], (None, "z"), (0, None)], "g int, m string"), "g", "m"
    )

    pair_counts = Counter(pair for group in groups for pair in permutations(group, 2))
    ranked = defaultdict(list)
    for (member, partner), n in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        ranked[member].append((member, partner, n, len(ranked[member]) + 1))
    actual_df = counts.top_partners(k).select(
        "member", "partner", "n_shared", "position"
    )
    assert_same_rows(
        actual_df, [row for member_rows in ranked.values() for row in member_rows[:k]]
    )


@pytest.mark.parametrize("pushed_limit", [ranking.MAX_PUSHED_LIMIT, 10])
def test_top_partners_handles_any_number_of_exclusions(
    counted, frame, monkeypatch, pushed_limit
):
    monkeypatch.setattr(ranking, "MAX_PUSHED_LIMIT", pushed_limit)
    excluded = {row[:2] for row in brute_force_top_k(100, set()) if row[3] <= row[0]}
    actual_df = counted.top_partners(3, frame(excluded, "member int, partner int"))
    assert_same_rows(
        actual_df.select("member", "partner", "n_shared", "position"),
        brute_force_top_k(3, excluded),
    )


@pytest.mark.parametrize("n_huge", [1, 3])
def test_groups_with_billions_of_pairs_are_not_exploded(spark, n_huge):
    n = 100_000
    huge_groups_df = spark.range(n * n_huge).selectExpr(
        f"-1 - id div {n} AS g", f"id % {n} AS m"
    )
    small_groups_df = spark.range(n).selectExpr("id div 2 AS g", "id AS m")
    counts = Cooccurrence(huge_groups_df.union(small_groups_df), "g", "m")

    actual_df = (
        counts.top_partners(2)
        .filter(F.col("member").isin(0, 777))
        .select("member", "partner", "n_shared")
    )
    assert_same_rows(
        actual_df,
        [(0, 1, n_huge + 1), (0, 2, n_huge), (777, 776, n_huge + 1), (777, 0, n_huge)],
    )
    assert counts.pairs(n_huge + 1).count() == n // 2


def test_largest_group_is_not_exploded_with_many_equivalence_classes(spark):
    n = 100_000
    huge_group_df = spark.range(n).selectExpr("-1L AS g", "id AS m")
    small_groups_df = spark.range(n).selectExpr("id div 2 AS g", "id AS m")
    counts = Cooccurrence(huge_group_df.union(small_groups_df), "g", "m", narrow_rows=1)

    assert_same_rows(
        counts.top_partners(2).groupBy("position", "n_shared").count(),
        [(1, 2, n), (2, 1, n)],
    )
    assert counts.pairs().count() == n // 2


@pytest.mark.parametrize(
    ("n_groups", "chances", "narrow_rows"),
    [(16, np.full(4_400, 0.5), 1_000), (150, np.geomspace(0.9, 0.01, 300), 10)],
    ids=["random halves", "rare and ubiquitous members"],
)
def test_randomly_overlapping_wide_groups_match_brute_force(
    frame, n_groups, chances, narrow_rows
):
    membership = np.random.default_rng(0).random((n_groups, len(chances))) < chances
    pair_counts = membership.T.astype(np.float32) @ membership.astype(np.float32)
    np.fill_diagonal(pair_counts, 0)
    top_partners = np.argsort(-pair_counts, axis=1, kind="stable")[:, :5]
    counts = Cooccurrence(
        frame(np.argwhere(membership).tolist(), "g int, m int"), "g", "m", narrow_rows
    )
    expected = [
        (i, j, int(pair_counts[i, j]))
        for i, partners in enumerate(top_partners.tolist())
        for j in partners
    ]
    actual_df = counts.top_partners(5).select("member", "partner", "n_shared")
    assert_same_rows(actual_df, [row for row in expected if row[2]])
