"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm (Cao and Wang, 2004).

A score is the sum of m partial scores, one per slice of the dimensions, so each block of vectors has m
score lists per query.

1. Take the top entries of each list. Their k-th highest total is a safe cutoff, since at least k
   vectors reach that score.
2. Send the cutoff to every block. A vector can reach it only if one of its partial scores reaches the
   uniform threshold cutoff / m, so all other vectors are pruned.
3. Rescore the candidates whose upper bound reaches the cutoff using exact integer arithmetic.

Partial scores are computed in floating point with an error bound. All slices of a vector are in the same task, so
the last two phases run in a single pass. A block returns at most k rows per query, and usually none.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import python_values, run_slices
from tillroll.llm.corpus import Corpus
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.ranking import top_per_group
from tillroll.sources.scratch import materialize, materialize_with_count
from tillroll.validation import require_positive_int

# Maximum number of queries and vectors per matrix multiplication.
QUERY_STEP, VECTOR_STEP = 256, 4096
MAX_ENTRIES_PER_CHUNK = 16_384
QUERY_KEY = ["query_id", "query_hash"]


def quantise(vector: Column | str, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if the vector is null or has a null or non-finite component."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    n_slices: int = 2,
    block_rows: int = 16_384,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return the top `k` integer vectors by inner product for each query, excluding those with the query's own ID.

    The output columns are `query_id`, `rank`, `vec_id` and `score`. Ties are broken by ascending ID. If there are
    fewer than `k` candidates, all are returned. Rows with a null ID, vector or component are dropped. Shorter
    vectors are zero-padded, and scores are clamped to the int64 range. Duplicate candidate rows are ranked
    individually, duplicate query rows are deduplicated, and different vectors with the same query ID are treated
    as separate queries. Extra columns are ignored. The result is empty if either input is empty.
    """
    for name, value in (("k", k), ("n_slices", n_slices), ("block_rows", block_rows)):
        require_positive_int(name, value)
    valid_queries = (
        _select_valid_vectors(queries, id_col, vector_col)
        .distinct()
        .withColumn("query_hash", F.xxhash64("vector"))
    )
    valid_queries, n_queries = materialize_with_count(
        valid_queries.withColumnRenamed("vec_id", "query_id")
    )
    valid_vectors, n_vectors = materialize_with_count(
        _select_valid_vectors(vectors, id_col, vector_col)
    )
    n_query_blocks = max(1, math.ceil(n_queries / block_rows))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_vector_blocks = max(
        math.ceil(n_vectors / block_rows), math.ceil(parallelism / n_query_blocks)
    )

    def find_top_k(query_df: DataFrame, phase: Callable, score_type: str) -> DataFrame:
        schema = f"query_id long, query_hash long, vec_id long, score {score_type}"
        scan = partial(_scan_tiles, phase, k, n_slices)
        candidates = _build_tiles(
            query_df, n_query_blocks, valid_vectors, n_vector_blocks
        ).mapInArrow(scan, schema)
        return top_per_group(candidates, QUERY_KEY, [F.desc("score"), "vec_id"], k)

    lower_bounds = find_top_k(
        valid_queries, partial(_compute_lower_bounds, k), "double"
    )
    cutoffs = materialize(
        lower_bounds.filter(F.col("position") == k).select(
            *QUERY_KEY, F.col("score").alias("cutoff")
        )
    )
    exact_top_k = find_top_k(
        valid_queries.join(broadcast_if_small(cutoffs), QUERY_KEY, "left"),
        _score_candidates,
        "long",
    )
    return exact_top_k.select(
        "query_id", F.col("position").cast("int").alias("rank"), "vec_id", "score"
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return (
        Corpus(df, vec_id=id_col, vector=vector_col)
        .rows.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
        .select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    )


def _build_tiles(
    queries: DataFrame, n_query_blocks: int, vectors: DataFrame, n_vector_blocks: int
) -> DataFrame:
    """Build one partition (tile) per pair of query and vector blocks.

    Within tile t, queries (`run` 2t) sort before vectors (`run` 2t + 1).
    """

    def replicate_blocks(
        df: DataFrame,
        id_col: str,
        block_col: str,
        n_blocks: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        block_id = F.pmod(F.xxhash64(id_col, "vector"), F.lit(n_blocks))
        return df.select(
            "*",
            block_id.alias(block_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
        )

    tile_id = F.col("row") * n_vector_blocks + F.col("column")
    return (
        replicate_blocks(
            queries, "query_id", "row", n_query_blocks, "column", n_vector_blocks
        )
        .unionByName(
            replicate_blocks(
                vectors, "vec_id", "column", n_vector_blocks, "row", n_query_blocks
            ),
            allowMissingColumns=True,
        )
        .repartitionById(n_query_blocks * n_vector_blocks, tile_id.cast("int"))
        .withColumn("run", 2 * tile_id + F.isnull("query_id").cast("int"))
        .sortWithinPartitions("run")
    )


class PartialScores:
    """Query-by-vector score matrices, one per dimension slice (`partials`), with a rounding `error` bound on their sum."""

    def __init__(
        self, queries: pa.RecordBatch, vectors: np.ndarray, n_slices: int
    ) -> None:
        self.queries = queries
        left = _as_matrix(queries["vector"])
        n_dims = min(left.shape[1], vectors.shape[1])
        self.left = left[:, :n_dims]
        self.right = vectors[:, :n_dims]
        left = self.left.astype(float)
        right = self.right.astype(float)
        slices = zip(
            np.array_split(left, n_slices, axis=1),
            np.array_split(right, n_slices, axis=1),
        )
        self.partials = [
            query_slice @ vector_slice.T for query_slice, vector_slice in slices
        ]
        self._largest = (
            np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1).max()
        )
        self.error = self._largest * (n_dims + n_slices + 4) * np.finfo(float).eps

    def totals(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return sum(scores[rows, columns] for scores in self.partials)

    def exact(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        dtype = np.int64 if self._largest.max() < 2**62 else object
        limits = np.iinfo(np.int64)
        scores = np.empty(len(rows), np.int64)
        for chunk in (
            slice(start, start + MAX_ENTRIES_PER_CHUNK)
            for start in range(0, len(rows), MAX_ENTRIES_PER_CHUNK)
        ):
            products = self.left[rows[chunk]].astype(dtype) * self.right[
                columns[chunk]
            ].astype(dtype)
            scores[chunk] = np.clip(products.sum(axis=1), limits.min, limits.max)
        return scores


def _compute_lower_bounds(
    k: int, lists: PartialScores
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phase 1: compute score lower bounds for the top k + 1 entries of each list. The extra one allows for a self-match."""
    is_candidate = np.zeros(lists.partials[0].shape, bool)
    n_top = min(k + 1, is_candidate.shape[1])
    for scores in lists.partials:
        np.put_along_axis(
            is_candidate,
            np.argpartition(scores, -n_top, axis=1)[:, -n_top:],
            True,
            axis=1,
        )
    rows, columns = np.nonzero(is_candidate)
    return rows, columns, lists.totals(rows, columns) - lists.error[rows]


def _score_candidates(
    lists: PartialScores,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phases 2 and 3: compute exact scores for entries that may reach the cutoff. A null cutoff disables pruning."""
    min_scores = python_values(lists.queries["cutoff"].fill_null(-np.inf)) - lists.error
    threshold = min_scores[:, None] / len(lists.partials)
    rows, columns = np.nonzero(
        np.any([scores >= threshold for scores in lists.partials], axis=0)
    )
    is_candidate = lists.totals(rows, columns) >= min_scores[rows]
    return (
        rows[is_candidate],
        columns[is_candidate],
        lists.exact(rows[is_candidate], columns[is_candidate]),
    )


def _scan_tiles(
    phase: Callable, k: int, n_slices: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply `phase` to each chunk of each tile and yield its top `k` entries per query, excluding self-matches."""
    for query_batches, vectors in _iter_tile_parts(batches):
        matrix = _as_matrix(vectors["vector"])
        ids = vectors["vec_id"].to_numpy()
        for queries in query_batches:
            rows, columns, scores = phase(PartialScores(queries, matrix, n_slices))
            non_self = np.flatnonzero(
                queries["query_id"].to_numpy()[rows] != ids[columns]
            )
            ascending_order = non_self[
                np.lexsort((~ids[columns[non_self]], scores[non_self], rows[non_self]))
            ]
            group_ends = rows[ascending_order].searchsorted(
                rows[ascending_order], "right"
            )
            top_indices = ascending_order[group_ends - np.arange(len(group_ends)) <= k]
            keys = {name: queries[name].take(rows[top_indices]) for name in QUERY_KEY}
            yield pa.record_batch(
                {
                    **keys,
                    "vec_id": ids[columns[top_indices]],
                    "score": scores[top_indices],
                }
            )


def _iter_tile_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[pa.RecordBatch], pa.RecordBatch]]:
    """Buffer each tile's queries and stream its vectors, yielding (query batches, vector batch) pairs."""
    buffered_run_id, query_buffer = None, []
    for batch in batches:
        run_ids = batch["run"].to_numpy()
        for run_slice in run_slices(run_ids):
            run_id, rows = run_ids[run_slice.start], batch[run_slice]
            if run_id % 2 == 0:
                query_buffer = (
                    query_buffer if run_id == buffered_run_id else []
                ) + _split_batch(rows, QUERY_STEP)
                buffered_run_id = run_id
            elif run_id - 1 == buffered_run_id:
                yield from (
                    (query_buffer, vectors)
                    for vectors in _split_batch(rows, VECTOR_STEP)
                )


def _split_batch(batch: pa.RecordBatch, chunk_size: int) -> list[pa.RecordBatch]:
    return [
        batch[start : start + chunk_size] for start in range(0, len(batch), chunk_size)
    ]


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
