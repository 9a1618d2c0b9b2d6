from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.top_k import quantise, top_inner_products

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, rows, k):
    def drop_nulls(records):
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in records
            if None not in (vec_id, vector, *(vector or ()))
        ]

    def clamped_dot(left, right):
        return max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(left, right))))

    for query_id, query in set(drop_nulls(queries)):
        ranked = sorted(
            (-clamped_dot(query, vector), vec_id)
            for vec_id, vector in drop_nulls(rows)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def assert_matches_brute_force(frame, queries, rows, k, **options):
    vectors_df = frame(rows, SCHEMA).withColumns(
        {"cutoff": F.lit("clash"), "query_id": F.lit(0)}
    )
    actual = top_inner_products(
        frame(queries, SCHEMA), vectors_df, k, **options
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(brute_force_top_k(queries, rows, k))


@pytest.mark.parametrize("n_slices", [1, 3])
def test_multiple_blocks_with_ties_and_heavily_duplicated_vector(
    frame, without_broadcasts, n_slices
):
    vectors = np.random.default_rng(n_slices).integers(-3, 4, (400, 7))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -50))
    assert_matches_brute_force(
        frame, rows[::4], rows, 5, n_slices=n_slices, block_rows=64
    )


def test_edge_case_vectors_match_brute_force(frame):
    rows = [
        (1, None),
        (None, [9, 9]),
        (2, [1, None]),
        (3, []),
        (4, [-5]),
        (5, [1, 2, 3]),
        (5, [1, 2, 3]),
        (6, [1] * 5000),
    ]
    rows += [(7, [2**53 + 1, 0]), (8, [2**53, 0]), (9, [2**62, -(2**62)])]
    assert_matches_brute_force(frame, rows, rows, 3)


def test_handles_fewer_than_k_candidates_and_empty_tables(frame):
    rows = [(1, [1, 2]), (2, [-3, -4])]
    for queries, vectors in ((rows, rows), ([], rows), (rows, [])):
        assert_matches_brute_force(frame, queries, vectors, 5)


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(frame):
    vectors = [
        [0.5, -0.001],
        [float("nan")],
        [1.0, float("-inf")],
        [1.0, None],
        None,
        [],
    ]
    actual_df = (
        frame(list(enumerate(vectors)), "n int, x array<float>")
        .orderBy("n")
        .select(quantise("x", 256))
    )
    assert [row[0] for row in actual_df.collect()] == [
        [128, -1],
        None,
        None,
        None,
        None,
        [],
    ]
