"""Match every seed to its first occurrence in the corpus without creating one row per seed.

1. The seeds of a batch of texts are packed into one *block*, sorted by anchor.
2. Each block deduplicates its seeds and sends their first occurrences as lookup requests, bucketed by anchor. A seed
   is shuffled once per block regardless of its frequency, so heavily duplicated passages do not skew the buckets.
3. Each bucket returns the seeds that occur earlier in another block or whose anchor has multiple variants.
4. Each block applies the lookup results to all its occurrences and merges consecutive matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    to_binary_array,
    flatten_bytes,
    offsets_to_parent_indices,
    run_starts,
)
from tillroll.llm.corpus import ROW_KEY
from tillroll.operators.joins import CHUNKS_PER_TASK
from tillroll.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_shuffles,
    materialize_and_release,
)

SEED_BLOCKS_SCHEMA = "texts binary, seeds binary, n_seeds long"
LOOKUP_REQUESTS_SCHEMA = "block long, bucket long, first_index long, seeds binary"
LOOKUP_RESULTS_SCHEMA = "block long, answers binary"
MATCHES_SCHEMA = "id long, text_hash long, source_id long, source_hash long, start int, source_start int, length int"
SEEDS_PER_BUCKET = 1 << 18

# The variant distinguishes seeds that share an anchor. It is 0 for seeds whose anchor is their own hash.
SEED_KEY = ["anchor", "variant"]
OCCURRENCE_KEY = [*ROW_KEY, "start"]
ROW_KEY_DTYPE = np.dtype([("id", "<i8"), ("text_hash", "<i8")])
SEED_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("variant", "<i8"),
        ("text", "<i4"),
        ("start", "<i4"),
        ("length", "<i4"),
    ]
)
LOOKUP_REQUEST_DTYPE = np.dtype(
    [("anchor", "<i8"), ("variant", "<i8"), *ROW_KEY_DTYPE.descr, ("start", "<i4")]
)
LOOKUP_RESULT_DTYPE = np.dtype(
    [*ROW_KEY_DTYPE.descr, ("start", "<i4"), ("index", "<i4"), ("varies", "?")]
)


def build_seed_block(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    anchors: np.ndarray,
    variants: np.ndarray,
) -> pa.RecordBatch:
    """Pack seeds into one `SEED_BLOCKS_SCHEMA` row. `starts` are word offsets relative to the whole batch."""
    row_keys, text_indices = np.unique(
        _to_structured_array(
            ROW_KEY_DTYPE, *(batch[name].to_numpy() for name in ROW_KEY)
        ),
        return_inverse=True,
    )
    row_indices = offsets.searchsorted(starts, "right") - 1
    text_indices = text_indices[row_indices]
    starts = starts - offsets[row_indices]
    seed_keys = (anchors.view(np.int64), variants.view(np.int64))
    seeds = _to_structured_array(
        SEED_DTYPE, *seed_keys, text_indices, starts, lengths
    ).take(_argsort_by_anchor(*seed_keys, text_indices, starts))
    return pa.record_batch(
        {
            "texts": [row_keys.tobytes()],
            "seeds": [seeds.tobytes()],
            "n_seeds": [len(seeds)],
        }
    )


def match_first_occurrences(blocks: DataFrame) -> DataFrame:
    """Match the seeds in `SEED_BLOCKS_SCHEMA` rows to their first occurrences, materialized as `MATCHES_SCHEMA` rows.

    A document matches itself only for seeds that first occur in it and whose anchor has multiple variants.
    """
    spark = blocks.sparkSession
    # Materialize the table so the generated block IDs are stable before anything reads them.
    blocks_with_ids = blocks.filter("n_seeds > 0").withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks, metrics = materialize_with_metrics(blocks_with_ids, n=F.sum("n_seeds"))
    n_seeds = metrics["n"] or 0
    parallelism = spark.sparkContext.defaultParallelism
    n_buckets = max(
        math.ceil(n_seeds / SEEDS_PER_BUCKET), CHUNKS_PER_TASK * parallelism
    )
    requests = blocks.mapInArrow(
        partial(_build_lookup_requests, n_buckets), LOOKUP_REQUESTS_SCHEMA
    )
    results = materialize(
        requests.groupBy("bucket").applyInArrow(
            _resolve_lookup_requests, LOOKUP_RESULTS_SCHEMA
        )
    )
    release_shuffles(spark)
    matches = (
        blocks.groupBy("block")
        .cogroup(results.groupBy("block"))
        .applyInArrow(_build_block_matches, MATCHES_SCHEMA)
    )
    return materialize_and_release(matches, blocks, results)


def _build_lookup_requests(
    n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each block's distinct seeds into one request per bucket, recording the index of its first seed."""
    for batch in batches:
        for block_id, *packed in zip(
            batch["block"].to_pylist(), batch["texts"], batch["seeds"]
        ):
            first_occurrences, _ = _find_first_occurrences(*_unpack_block(*packed))
            # Bucket by the low bits, because a minimizer's high bits are mostly zero.
            buckets = _low_bits(first_occurrences["anchor"]) * n_buckets >> 32
            bucket_starts = run_starts(buckets)
            seeds = to_binary_array(
                first_occurrences, np.append(bucket_starts, len(first_occurrences))
            )
            yield pa.record_batch(
                {
                    "block": np.full(len(bucket_starts), block_id),
                    "bucket": buckets[bucket_starts],
                    "first_index": bucket_starts,
                    "seeds": seeds,
                }
            )


def _resolve_lookup_requests(offers: pa.Table) -> pa.Table:
    """For each request in a bucket, return the seeds that occur earlier in another or have a multi-variant anchor."""
    packed, byte_offsets = flatten_bytes(offers["seeds"].combine_chunks())
    seeds = packed.view(LOOKUP_REQUEST_DTYPE)
    offsets = byte_offsets // LOOKUP_REQUEST_DTYPE.itemsize
    order = _argsort_by_anchor(*(seeds[name] for name in LOOKUP_REQUEST_DTYPE.names))
    anchors, variants = (seeds[name][order] for name in SEED_KEY)
    is_first = _differs_from_previous(anchors, variants)
    anchor_groups = np.cumsum(_differs_from_previous(anchors))
    is_multi_variant = (variants != 0) & (
        np.bincount(anchor_groups, is_first & (variants != 0))[anchor_groups] > 1
    )
    selected = np.flatnonzero(is_multi_variant | ~is_first)
    selected = selected[order[selected].argsort()]
    positions = order[selected]
    first_occurrences = seeds.take(order[is_first][np.cumsum(is_first)[selected] - 1])
    result_offsets = positions.searchsorted(offsets)
    indices = (
        positions
        + (offers["first_index"].to_numpy() - offsets[:-1])[
            offsets_to_parent_indices(result_offsets)
        ]
    )
    results = _to_structured_array(
        LOOKUP_RESULT_DTYPE,
        *(first_occurrences[name] for name in OCCURRENCE_KEY),
        indices,
        is_multi_variant[selected],
    )
    return pa.table(
        {"block": offers["block"], "answers": to_binary_array(results, result_offsets)}
    ).filter(np.diff(result_offsets) > 0)


def _build_block_matches(block: pa.Table, replies: pa.Table) -> pa.Table:
    """Apply the lookup results to one block and return its `MATCHES_SCHEMA` rows."""
    row_keys, seeds = _unpack_block(block["texts"][0], block["seeds"][0])
    (first_occurrences, indices), results = _find_first_occurrences(
        row_keys, seeds
    ), flatten_bytes(replies["answers"].combine_chunks())[0].view(LOOKUP_RESULT_DTYPE)
    is_multi_variant = np.zeros(len(first_occurrences), bool)
    is_multi_variant[results["index"]] = results["varies"]
    for name in OCCURRENCE_KEY:
        first_occurrences[name][results["index"]] = results[name]
    doc_keys = row_keys.take(seeds["text"])
    sources = first_occurrences.take(indices)
    matches = pa.table(
        {
            **{name: doc_keys[name] for name in ROW_KEY},
            "source_id": sources["id"],
            "source_hash": sources["text_hash"],
            "start": seeds["start"],
            "source_start": sources["start"],
            "length": seeds["length"],
        }
    )
    is_self_match = (doc_keys["id"] == sources["id"]) & (
        doc_keys["text_hash"] == sources["text_hash"]
    )
    return pa.concat_tables(
        [
            matches.filter(is_self_match & is_multi_variant[indices]),
            _merge_matches(matches.filter(~is_self_match)),
        ]
    )


def _merge_matches(matches: pa.Table) -> pa.Table:
    """Merge adjacent or overlapping matches that share a document, source and diagonal."""
    *pair_keys, starts, source_starts, lengths = (
        column.to_numpy() for column in matches.columns
    )
    diagonal_keys = [*pair_keys, source_starts - starts]
    order = np.lexsort([starts, *diagonal_keys])
    positions = (
        np.cumsum(_differs_from_previous(*(column[order] for column in diagonal_keys)))
        << 32
    ) + starts[order]
    ends = np.maximum.accumulate(positions + lengths[order])
    group_starts = np.flatnonzero(positions > np.append(0, ends)[:-1])
    merged_lengths = (
        np.maximum.reduceat(ends, group_starts) - positions[group_starts]
    ).astype(np.int32)
    return (
        matches.drop_columns("length")
        .take(order[group_starts])
        .append_column("length", pa.array(merged_lengths))
    )


def _unpack_block(
    row_keys: pa.Scalar, seeds: pa.Scalar
) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row_keys.as_buffer(), ROW_KEY_DTYPE), np.frombuffer(
        seeds.as_buffer(), SEED_DTYPE
    )


def _find_first_occurrences(
    row_keys: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first occurrence of each distinct seed in a block, and every occurrence's index into that array."""
    is_first = _differs_from_previous(*(seeds[name] for name in SEED_KEY))
    distinct_seeds = seeds.compress(is_first)
    doc_keys = (row_keys[name][distinct_seeds["text"]] for name in ROW_KEY)
    return (
        _to_structured_array(
            LOOKUP_REQUEST_DTYPE,
            *(distinct_seeds[name] for name in SEED_KEY),
            *doc_keys,
            distinct_seeds["start"],
        ),
        np.cumsum(is_first) - 1,
    )


def _low_bits(anchors: np.ndarray) -> np.ndarray:
    return anchors & 0xFFFFFFFF


def _argsort_by_anchor(anchors: np.ndarray, *tiebreakers: np.ndarray) -> np.ndarray:
    """Return the indices that sort by anchor, `_low_bits` first. Only duplicate anchors are sorted by `tiebreakers`."""
    rotated = (_low_bits(anchors) << 32 | _low_bits(anchors >> 32)).view(np.uint64)
    order = rotated.argsort()
    is_new = _differs_from_previous(rotated[order])
    ties = np.flatnonzero(~(is_new & np.append(is_new, True)[1:]))
    order[ties] = order[ties][
        np.lexsort([key[order[ties]] for key in reversed([rotated, *tiebreakers])])
    ]
    return order


def _differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always true."""
    is_new = np.zeros(len(columns[0]), bool)
    is_new[:1] = True
    for column in columns:
        is_new[1:] |= column[1:] != column[:-1]
    return is_new


def _to_structured_array(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(columns, dtype)).view(dtype)
