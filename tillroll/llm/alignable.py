"""Vectorised alignment prefilter that prunes words that cannot belong to a passage shared by a pair of texts.

Texts are binary values with one 32-bit hash per word. The filter allows false positives, but never drops a word
that an alignment would use.
"""

from __future__ import annotations

import math
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

from tillroll.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_slices,
    run_starts,
)
from tillroll.llm.chaining import EDIT_COST

if TYPE_CHECKING:
    from tillroll.llm.fuzzy_passages import PassageSettings

# Number of slots per word in the hash table used for n-gram lookups.
SLOTS_PER_WORD = 64
MAX_TABLE_BITS = 26
# Pairs are processed in chunks of roughly this size so that they fit in the CPU cache.
CHUNK_BYTES = 1 << 18
# The prime closest to 2**32 divided by the golden ratio (Knuth, 1973).
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class WordRanges:
    """A set of half-open word ranges. The position of word w in text t is encoded as (t << 32) + w."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray) -> None:
        order = starts.argsort()
        self._starts = starts[order]
        self._reach = np.maximum.accumulate(np.append(-1, ends[order]))

    def holds(self, starts: np.ndarray | int, ends: np.ndarray | int) -> np.ndarray:
        """Return a mask of the query ranges that are fully contained in a single stored range."""
        return self._reach[self._starts.searchsorted(starts, "right")] >= ends


def may_share_passage(
    settings: PassageSettings,
    texts: pa.Array,
    sources: pa.Array,
    source_indices: np.ndarray,
    resolved_ranges: WordRanges,
) -> np.ndarray:
    """Flag texts that may share a passage with `sources[source_indices]`, ignoring passages within a resolved range.

    Alternates between the two sides, pruning each to the words that can align with the other's remaining words.
    """
    sides = [(texts, np.arange(len(texts))), (sources, source_indices)]
    candidate_indices = np.arange(len(texts))
    for iteration, min_length in enumerate(
        2 * [settings.min_words, math.floor(settings.min_words * settings.min_identity)]
    ):
        (queries, query_indices), (targets, target_indices) = sides
        sizes = np.diff(flatten_bytes(queries)[1])[query_indices]
        sizes += np.diff(flatten_bytes(targets)[1])[target_indices] * (
            np.diff(target_indices, prepend=-1) != 0
        )
        pruned_chunks = [
            _filter_to_alignable_words(
                settings,
                queries,
                query_indices[chunk],
                targets,
                target_indices[chunk],
                min_length,
                None if iteration else resolved_ranges,
            )
            for chunk in run_slices(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES)
        ]
        pruned_texts = pa.chunked_array(
            pruned_chunks, pa.large_binary()
        ).combine_chunks()
        non_empty_indices = np.flatnonzero(np.diff(flatten_bytes(pruned_texts)[1]))
        sides = [
            (targets, target_indices[non_empty_indices]),
            (pruned_texts, non_empty_indices),
        ]
        candidate_indices = candidate_indices[non_empty_indices]
    return np.bincount(candidate_indices, minlength=len(texts)) > 0


def find_alignable_words(
    settings: PassageSettings,
    queries: pa.Array,
    targets: pa.Array,
    target_indices: np.ndarray,
    min_length: int,
) -> np.ndarray:
    """Return flat word indices of ranges of at least `min_length` words with enough unigrams and bigrams in the target.

    An edit breaks at most k k-grams, and a word inserted on the other side breaks at most k - 1, so the bound
    applies to both a passage and its source. A range must start and end with n-grams found in the target, because an
    alignment ends either with a seed or with enough matching words to offset the cost of the preceding edit.
    """
    (data, offsets), (target_data, target_offsets) = flatten_bytes(
        queries
    ), flatten_bytes(targets)
    words = data.view(np.uint32)
    target_words = target_data.view(np.uint32)
    offsets = offsets // 4
    target_lengths = np.diff(target_offsets) // 4
    anchor_length = min(settings.seed_words, EDIT_COST)
    table_bits = min(
        max(1, (SLOTS_PER_WORD * len(target_words)).bit_length() - 1), MAX_TABLE_BITS
    )
    query_hashes = np.repeat(target_indices.astype(np.uint32), np.diff(offsets))
    target_hashes = np.repeat(np.arange(len(targets), dtype=np.uint32), target_lengths)
    match_masks = []
    for k in range(1, anchor_length + 1):
        query_hashes = _extend_ngram_hashes(query_hashes, words[k - 1 :])
        target_hashes = _extend_ngram_hashes(target_hashes, target_words[k - 1 :])
        hash_table = np.zeros(1 << table_bits, bool)
        hash_table[target_hashes >> 32 - table_bits] = True
        match_masks.append(hash_table.take(query_hashes >> 32 - table_bits))
        if k > 1:
            match_masks[-1] &= match_masks[-2][:-1] & match_masks[-2][1:]

    starts = np.flatnonzero(match_masks[-1])
    text_ends = np.repeat(offsets[1:], np.diff(starts.searchsorted(offsets)))
    is_in_bounds = starts + anchor_length <= text_ends
    starts, text_ends = starts[is_in_bounds], text_ends[is_in_bounds]
    ends = text_ends
    for k in range(1, min(3, settings.seed_words)):
        max_mismatch_rate, cumulative_matches = k * (
            1 - settings.min_identity
        ), lengths_to_offsets(match_masks[k - 1])
        # Shift each text's scores well below the previous text's so that no range crosses a text boundary.
        score_shift = 4.0 * text_ends + 4.0 * np.repeat(
            offsets[:-1], np.diff(starts.searchsorted(offsets))
        )
        start_scores, end_scores = (
            cumulative_matches[pos] - (1 - max_mismatch_rate) * pos - score_shift
            for pos in (starts, starts + anchor_length - k + 1)
        )
        suffix_max = np.maximum.accumulate(end_scores[::-1])
        last_anchor_indices = (
            len(starts)
            - 1
            - suffix_max.searchsorted(
                start_scores[::-1] - (k - 1) * max_mismatch_rate - 1e-3
            )[::-1]
        )
        ends = np.minimum(ends, starts[last_anchor_indices] + anchor_length)
    meets_min_length = ends - starts >= min_length
    ends = np.maximum.accumulate(ends[meets_min_length])
    starts = np.maximum(starts[meets_min_length], np.append(0, ends)[:-1])
    return concat_ranges(starts, ends - starts)


def _extend_ngram_hashes(hashes: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash with the next word to produce (n + 1)-gram hashes."""
    hashes = hashes[: len(next_words)]
    return ((hashes ^ hashes >> 15) + next_words) * HASH_MULTIPLIER


def _filter_to_alignable_words(
    settings: PassageSettings,
    queries: pa.Array,
    query_indices: np.ndarray,
    targets: pa.Array,
    target_indices: np.ndarray,
    min_length: int,
    resolved_ranges: WordRanges | None,
) -> pa.Array:
    """Prune the texts at `query_indices` to their runs of alignable words, dropping runs within a resolved range."""
    queries, (unique_target_indices, target_indices) = queries.take(
        query_indices
    ), np.unique(target_indices, return_inverse=True)
    data, byte_offsets = flatten_bytes(queries)
    word_indices = find_alignable_words(
        settings,
        queries,
        targets.take(unique_target_indices),
        target_indices,
        min_length,
    )
    offsets = byte_offsets // 4
    if resolved_ranges:
        positions = word_indices + np.repeat(
            (query_indices << 32) - offsets[:-1],
            np.diff(word_indices.searchsorted(offsets)),
        )
        start_indices = run_starts(positions - np.arange(len(positions)))
        lengths = np.diff(start_indices, append=len(positions))
        word_indices = word_indices[
            ~np.repeat(
                resolved_ranges.holds(
                    positions[start_indices], positions[start_indices] + lengths
                ),
                lengths,
            )
        ]
    return to_binary_array(
        data.view(np.uint32)[word_indices], word_indices.searchsorted(offsets)
    ).cast(pa.large_binary())
