"""Find word n-grams shared between documents without exploding to one row per word.

1. A seed is an n-gram of `seed_words` words. Texts are packed into blocks, and seeds are pre-aggregated per block.
2. Seed hashes are range-partitioned into buckets. Each block sends one packed request per bucket, so a seed
   is shuffled once per block regardless of its frequency.
3. Each bucket reports, in request order, which seeds occur in multiple documents. Positions are never shuffled.
4. A passage requires a dense cluster of shared seeds, so seeds outside dense regions are filtered out.

Each shared seed gets a group key, stored in `circles`, that combines its *level* (the log2 of its count) with the
minimum *tag* (a location hash) of its occurrences. Equal seeds share a key, as do most seeds of a fully copied text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    to_binary_array,
    chunk_batches_by_body_size,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_starts,
)
from tillroll.llm.corpus import ROW_KEY
from tillroll.llm.words import hash_ngrams, mix64
from tillroll.operators.joins import CHUNKS_PER_TASK, repartition_if_small
from tillroll.sources.scratch import materialize_each, materialize_with_metrics, release

if TYPE_CHECKING:
    from tillroll.llm.fuzzy_passages import PassageSettings

BLOCK_SCHEMA = (
    "texts array<struct<id: long, text_hash: long, body: binary>>, n_words long"
)
SEED_REQUEST_SCHEMA = (
    "block long, bucket long, anchors binary, counts binary, tags binary, shared binary"
)
SEED_RESPONSE_SCHEMA = "block long, bucket long, levels binary, tags binary"
CANDIDATE_SCHEMA = "id long, text_hash long, body binary, circles binary"
SEEDS_PER_BUCKET = 1 << 20
# Above this word count, shuffle in multiple passes (waves) so that shuffle files can be freed incrementally.
WAVE_WORDS = 8 << 20
MAX_PASSES = 3
# Number of consecutive word positions in a text that share a tag.
TAG_WORDS = 64
TAG_BITS = 32
# Words per chunk when hashing seeds, sized to fit in the CPU cache.
STEP_WORDS = 1 << 13


def find_candidate_texts(
    texts: DataFrame, settings: PassageSettings
) -> list[DataFrame]:
    """Return the texts that may contain a shared passage, as one materialized DataFrame per wave.

    `texts` is a materialized table of word hashes (`body`) and is released by this function.
    `circles` holds a 64-bit value per word: the group key of the seed starting there, or 0 if it was filtered out.
    """
    packed = repartition_if_small(texts.select(*ROW_KEY, "body")).mapInArrow(
        _pack_blocks, BLOCK_SCHEMA
    )
    # Materialize the nondeterministic block IDs so that every downstream read sees the same values.
    with_block_ids = packed.withColumn("block", F.monotonically_increasing_id())
    blocks, metrics = materialize_with_metrics(with_block_ids, n=F.sum("n_words"))
    release(texts)
    n_words = metrics["n"] or 1
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_waves = min(math.ceil(n_words / WAVE_WORDS), MAX_PASSES)
    n_buckets = max(
        math.ceil(n_words / SEEDS_PER_BUCKET), CHUNKS_PER_TASK * parallelism * n_waves
    )

    def build_responses(wave: int) -> DataFrame:
        requests = blocks.mapInArrow(
            partial(_build_seed_requests, settings, n_buckets, n_waves, wave),
            SEED_REQUEST_SCHEMA,
        )
        return requests.groupBy("bucket").applyInArrow(
            _build_seed_responses, SEED_RESPONSE_SCHEMA
        )

    responses = materialize_each(map(build_responses, range(n_waves)))

    def select_candidates(wave: int) -> DataFrame:
        in_wave = F.pmod(F.xxhash64("block"), F.lit(n_waves)) == wave
        grouped_blocks, grouped_responses = (
            df.filter(in_wave).groupBy("block")
            for df in (blocks, reduce(DataFrame.union, responses))
        )
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(
            lambda block, block_responses: _select_block_candidates(
                settings, block, block_responses
            ),
            CANDIDATE_SCHEMA,
        )

    candidate_dfs = materialize_each(map(select_candidates, range(n_waves)))
    release(blocks, *responses)
    return candidate_dfs


def hash_seeds(settings: PassageSettings, words: np.ndarray | bytes) -> np.ndarray:
    """Return the hash of the seed starting at each word."""
    words, seed_length = np.frombuffer(words, np.uint32), settings.seed_words
    chunks = (
        words[start : start + STEP_WORDS + seed_length - 1]
        for start in range(0, len(words) + 1, STEP_WORDS)
    )
    return np.concatenate(
        [hash_ngrams(mix64(chunk.astype(np.uint64)), seed_length) for chunk in chunks]
    ).view(np.int64)


def locate_seeds(
    settings: PassageSettings, bodies: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start position and hash of every seed in `bodies`."""
    packed, offsets = flatten_bytes(bodies)
    n_seeds = np.maximum(np.diff(offsets) // 4 - settings.seed_words + 1, 0)
    rows = np.repeat(np.arange(len(bodies)), n_seeds)
    positions = concat_ranges(offsets[:-1] // 4, n_seeds)
    return (
        rows,
        positions - (offsets // 4)[rows],
        hash_seeds(settings, packed)[positions],
    )


def is_in_dense_region(
    settings: PassageSettings, starts: np.ndarray, rows: np.ndarray | int = 0
) -> np.ndarray:
    """Return a mask of the seeds that fall in a passage-length span with sufficient seed density.

    Seeds must be sorted by row and start position. An inserted or substituted word breaks at most `seed_words`
    seeds, and a deleted word one fewer. Only spans up to `reach` are checked, since any longer passage contains a
    shorter one.
    """
    seed_length = settings.seed_words
    min_identity = settings.min_identity
    starts = starts.astype(np.int64) + (rows << 32)
    max_loss_rate = (1 - min_identity) * max(
        seed_length, (seed_length - 1) / min_identity if min_identity else 0
    ) + 1e-9
    first = np.arange(len(starts))
    ends = np.full(len(starts), -1)
    last = starts.searchsorted(starts + settings.reach - seed_length, "right") - 1
    while len(first):
        n_words = starts[last] - starts[first] + seed_length
        is_long_enough = n_words >= settings.min_words
        is_dense = is_long_enough & (
            last - first + seed_length >= n_words * (1 - max_loss_rate)
        )
        ends[first[is_dense]] = last[is_dense]
        should_shrink = is_long_enough & ~is_dense & (last > first)
        first = first[should_shrink]
        last = last[should_shrink] - 1
    return np.maximum.accumulate(ends) >= np.arange(len(starts))


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches_by_body_size(batches):
        texts = pa.ListArray.from_arrays(
            [0, len(batch)], batch.take(np.arange(len(batch))).to_struct_array()
        )
        yield pa.record_batch(
            {"texts": texts, "n_words": [len(flatten_bytes(batch["body"])[0]) // 4]}
        )


def _build_seed_requests(
    settings: PassageSettings,
    n_buckets: int,
    n_waves: int,
    wave: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct seeds for the buckets in this wave, sorted by hash."""

    def assign_buckets(seed_hashes: np.ndarray) -> np.ndarray:
        return ((seed_hashes >> 32) + 2**31) * n_buckets >> 32

    def get_min_hash(wave: int) -> int:
        bucket = -(-wave * n_buckets // n_waves)
        return (-(-(bucket << 32) // n_buckets) - 2**31) << 32

    for batch in batches:
        for block_id, texts in zip(batch["block"].to_pylist(), batch["texts"]):
            ids, text_hashes, bodies = texts.values.flatten()
            packed, byte_offsets = flatten_bytes(bodies)
            seed_hashes, offsets = hash_seeds(settings, packed), byte_offsets // 4
            positions = np.flatnonzero(
                (seed_hashes >= get_min_hash(wave))
                & (seed_hashes <= get_min_hash(wave + 1) - 1)
            )
            rows = offsets_to_parent_indices(positions.searchsorted(offsets))
            valid_indices = np.flatnonzero(
                positions <= (offsets[1:] - settings.seed_words)[rows]
            )
            valid_indices = valid_indices[
                seed_hashes[positions[valid_indices]].argsort()
            ]
            rows = rows[valid_indices]
            positions = positions[valid_indices]
            starts, seed_hashes = positions - offsets[rows], seed_hashes[positions]
            row_keys = mix64(
                ids.to_numpy().view(np.uint64)
            ) + text_hashes.to_numpy().view(np.uint64)
            tags = mix64(row_keys[rows] + (starts // TAG_WORDS).view(np.uint64)).astype(
                np.uint32
            )
            group_starts = run_starts(seed_hashes)
            columns = {
                "anchors": seed_hashes[group_starts],
                "counts": np.diff(group_starts, append=len(seed_hashes)).astype(
                    np.uint32
                ),
                "tags": np.minimum.reduceat(tags, group_starts),
                "shared": np.minimum.reduceat(rows, group_starts)
                != np.maximum.reduceat(rows, group_starts),
            }
            buckets = assign_buckets(columns["anchors"])
            bucket_starts = run_starts(buckets)
            packed = {
                name: to_binary_array(
                    values, np.append(bucket_starts, len(group_starts))
                )
                for name, values in columns.items()
            }
            yield pa.record_batch(
                {
                    "block": np.full(len(bucket_starts), block_id),
                    "bucket": buckets[bucket_starts],
                    **packed,
                }
            )


def _build_seed_responses(offers: pa.Table) -> pa.Table:
    """Build a response to each request in a bucket: `levels` for all seeds (0 if unshared) and `tags` for shared ones."""
    packed, byte_offsets = flatten_bytes(offers["anchors"].combine_chunks())
    seed_hashes = packed.view(np.int64)
    offsets = byte_offsets // 8
    order = seed_hashes.argsort()
    group_starts = run_starts(seed_hashes[order])
    n_blocks = np.diff(group_starts, append=len(order))
    is_shared = (n_blocks > 1) | _unpack_binary_column(offers, "shared", bool)[
        order[group_starts]
    ]
    order = order[np.repeat(is_shared, n_blocks)]
    n_blocks = n_blocks[is_shared]
    group_starts = lengths_to_offsets(n_blocks)[:-1]
    counts = np.add.reduceat(
        _unpack_binary_column(offers, "counts", np.uint32)[order],
        group_starts,
        dtype=np.int64,
    )
    levels = np.zeros(len(seed_hashes), np.uint8)
    tags = np.zeros(len(seed_hashes), np.uint32)
    levels[order] = np.repeat(np.log2(counts).astype(np.uint8), n_blocks)
    tags[order] = np.repeat(
        np.minimum.reduceat(
            _unpack_binary_column(offers, "tags", np.uint32)[order], group_starts
        ),
        n_blocks,
    )
    return pa.table(
        {
            "block": offers["block"],
            "bucket": offers["bucket"],
            "levels": to_binary_array(levels, offsets),
            "tags": to_binary_array(
                tags[levels > 0], lengths_to_offsets(levels > 0)[offsets]
            ),
        }
    )


def _select_block_candidates(
    settings: PassageSettings, block: pa.Table, responses: pa.Table
) -> pa.Table:
    """Return the texts in a block that have a dense region of shared seeds, with their group keys in `circles`."""
    responses = responses.sort_by("bucket")
    texts = block["texts"][0].values
    group_keys = (
        _unpack_binary_column(responses, "levels", np.uint8).astype(np.int64)
        << TAG_BITS
    )
    group_keys[group_keys > 0] += _unpack_binary_column(responses, "tags", np.uint32)
    rows, starts, seed_hashes = locate_seeds(settings, texts.field("body"))
    group_keys = group_keys[np.unique(seed_hashes, return_inverse=True)[1]]
    seed_indices = np.flatnonzero(group_keys)
    seed_indices = seed_indices[
        is_in_dense_region(settings, starts[seed_indices], rows[seed_indices])
    ]
    offsets = flatten_bytes(texts.field("body"))[1] // 4
    keys_by_word = np.zeros(offsets[-1], np.int64)
    keys_by_word[offsets[rows[seed_indices]] + starts[seed_indices]] = group_keys[
        seed_indices
    ]
    texts_with_keys = pa.Table.from_struct_array(texts).append_column(
        "circles", to_binary_array(keys_by_word, offsets)
    )
    return texts_with_keys.filter(
        np.bincount(rows[seed_indices], minlength=len(texts)) > 0
    )


def _unpack_binary_column(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return flatten_bytes(table[column].combine_chunks())[0].view(dtype)
