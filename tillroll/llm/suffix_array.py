"""Build the suffix array of a shard with SA-IS (Nong, Zhang and Chan, 2009) and compute its permuted LCP array."""

from __future__ import annotations

import numpy as np

from tillroll.llm.batches import lengths_to_offsets, concat_ranges

# Marks a slot that the current pass has not filled yet.
PENDING = -1
MIN_VECTORIZED_SLOTS = 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    with_sentinel = np.zeros(len(data) + 1, np.int16)
    with_sentinel[:-1] = data
    with_sentinel[:-1] += 1
    return _sort_suffixes(with_sentinel)[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of `text`, which must end with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    lms_positions = (np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1).astype(
        np.int32
    )
    ranks = _rank_lms_substrings(
        text, lms_positions, _induced_sort(text, is_s_type, lms_positions)
    )
    if ranks.max() + 1 < len(ranks):
        lms_order = _sort_suffixes(ranks)
    else:
        lms_order = np.empty_like(ranks)
        lms_order[ranks] = np.arange(len(ranks))
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). A run of equal symbols takes the type of its last one."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Bucket the leftmost S-type (LMS) suffixes, then induce the order of the L-type and S-type suffixes."""
    bucket_sizes = np.bincount(text)
    heads = lengths_to_offsets(bucket_sizes)[:-1]
    n_l_type = np.bincount(text[~is_s_type], minlength=len(bucket_sizes))
    # Suffix 0 induces nothing, so it is a safe placeholder for slots that the first pass leaves empty.
    suffix_array = np.zeros(len(text), np.int32)
    _append_to_buckets(
        suffix_array, heads + n_l_type, text[lms_positions], lms_positions
    )
    suffix_array[concat_ranges(heads, n_l_type)] = PENDING
    _induce_pass(
        suffix_array, heads.copy(), np.insert(np.where(is_s_type, -1, text), 0, -1)
    )
    suffix_array[concat_ranges(heads + n_l_type, bucket_sizes - n_l_type)[1:]] = PENDING
    _induce_pass(
        suffix_array[::-1],
        len(text) - heads - bucket_sizes,
        np.insert(np.where(is_s_type, text, -1), 0, -1),
    )
    return suffix_array


def _induce_pass(
    suffix_array: np.ndarray, heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan `suffix_array` once, appending each suffix's predecessor to its bucket unless `prev_symbols` is -1 there.

    All slots before the next pending one are final, so they are processed in one vectorized step. When there are
    only a few, as in periodic text, a scalar loop is faster.
    """
    slots, next_free, prev_symbols_view = map(
        memoryview, (suffix_array, heads, prev_symbols)
    )
    cursor, step = 0, 1
    while cursor < len(suffix_array):
        block = suffix_array[cursor : cursor + 2 * step + 256]
        min_index = int(block.argmin())
        step = min_index if block[min_index] == PENDING else len(block)
        if step < MIN_VECTORIZED_SLOTS:
            step = MIN_VECTORIZED_SLOTS
            for suffix in slots[cursor : cursor + step]:
                if (symbol := prev_symbols_view[suffix]) >= 0:
                    slots[next_free[symbol]] = suffix - 1
                    next_free[symbol] += 1
        else:
            symbols = prev_symbols.take(block[:step])
            to_induce = (symbols >= 0).nonzero()[0]
            _append_to_buckets(
                suffix_array, heads, symbols[to_induce], block[to_induce] - 1
            )
        cursor += step


def _append_to_buckets(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    symbols: np.ndarray,
    suffixes: np.ndarray,
) -> None:
    """Append each suffix to the bucket for its first symbol, preserving input order, and advance the bucket heads."""
    sort_order = symbols.argsort(kind="stable")
    symbols = symbols[sort_order].astype(np.intp)
    slots = heads[symbols] + np.arange(len(symbols)) - symbols.searchsorted(symbols)
    suffix_array[slots] = suffixes[sort_order]
    heads[symbols] = slots + 1


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, given a suffix `order` in which those substrings are sorted."""
    lms_index = np.full(len(text), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_index[order]
    lms_order = lms_order[lms_order >= 0]
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    is_new_rank = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~is_new_rank)
    if len(same_length):
        positions = concat_ranges(starts[same_length], lengths[same_length])
        is_mismatch = (
            text[positions]
            != text[
                positions
                + np.repeat(
                    starts[same_length + 1] - starts[same_length], lengths[same_length]
                )
            ]
        )
        is_new_rank[same_length] = np.logical_or.reduceat(
            is_mismatch, lengths_to_offsets(lengths[same_length])[:-1]
        )
    ranks = np.zeros(len(lms_positions), np.int32)
    ranks[lms_order[1:]] = np.cumsum(is_new_rank)
    return ranks


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's longest common prefix (LCP) length with its predecessor in `suffix_array`.

    If both suffixes are preceded by the same byte, the value is the previous one minus 1. Only the remaining,
    irreducible values need a comparison (Kärkkäinen, Manzini and Puglisi, 2009), which is vectorized and
    reads eight bytes at a time.
    """
    size = len(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_irreducible = (
        (np.roll(data, 1) != data[predecessors - 1])
        | (predecessors == 0)
        | (predecessors == size)
    )
    is_irreducible[:1] = True
    starts = np.flatnonzero(is_irreducible)
    prev_starts = predecessors[starts].astype(np.intp)
    max_lcp = size - np.maximum(starts, prev_starts)
    uint64_view = np.ndarray(
        size + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    match_ends = np.zeros(size, np.int32)
    n_matched = 0
    while len(starts):
        diff = uint64_view[starts + n_matched] ^ uint64_view[prev_starts + n_matched]
        is_done = (diff != 0) | (max_lcp <= n_matched + 8)
        final_diff = diff[is_done]
        n_equal_bytes = (
            np.bitwise_count(~final_diff & (final_diff - np.uint64(1))).astype(np.intp)
            // 8
        )
        match_ends[starts[is_done]] = starts[is_done] + np.minimum(
            n_matched + n_equal_bytes, max_lcp[is_done]
        )
        starts = starts[~is_done]
        prev_starts = prev_starts[~is_done]
        max_lcp = max_lcp[~is_done]
        n_matched = n_matched + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)
