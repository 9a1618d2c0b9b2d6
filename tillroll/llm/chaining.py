"""Collinear chaining of seed matches with a Fenwick tree, and word alignment along a chain."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, compress, count, pairwise
from operator import add, ne
from typing import NamedTuple

import numpy as np

# Chain score penalty per word skipped in either text. Each matched word scores 1.
GAP_COST = 0.125
# Alignment score penalty per edit. Each word advanced scores 1.
EDIT_COST = 4
# Stop extending beyond the outer seeds after this many edits without a new best score.
PATIENCE = 6
# Initial lookahead of an extension (grown as needed), and the edit count after which it restarts from its best position.
STRIDE_WORDS = 256
STRIDE_EDITS = 32
# Gaps that need more edits than this are excluded from passages, unless an adjacent subchain is too short on its own.
WIDE_GAP_EDITS = 12
# Maximum gap length in words for the bit-vector algorithm, whose memory use is quadratic in the length.
BIT_VECTOR_WORDS = 4096


class Match(NamedTuple):
    """An exact match of `length` words at `start` in the document and `source_start` in its source."""

    start: int
    source_start: int
    length: int


class Passage(NamedTuple):
    """A pair of aligned word ranges (end-exclusive) that differ by `n_edits` word edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int

    @property
    def identity(self) -> float:
        return 1 - self.n_edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class FenwickMax:
    """A Fenwick tree for prefix-maximum queries. Entries can only increase."""

    def __init__(self, size: int, lowest: tuple) -> None:
        self._nodes = [lowest] * (size + 1)

    def raise_to(self, place: int, entry: tuple) -> None:
        nodes = self._nodes
        size = len(self._nodes)
        place = place + 1
        # Stopping early is safe: each node on the update path covers the previous one, so it is at least as large.
        while place < size and nodes[place] < entry:
            nodes[place] = entry
            place += place & -place

    def best_of_first(self, n: int) -> tuple:
        nodes = self._nodes
        best = nodes[n]
        while n := n & n - 1:
            if nodes[n] > best:
                best = nodes[n]
        return best


def merge_matches(matches: Sequence[Match]) -> list[Match]:
    """Merge adjacent or overlapping matches on the same diagonal and sort the result by start."""
    merged: list[Match] = []
    for match in sorted(
        matches, key=lambda match: (match.source_start - match.start, match.start)
    ):
        last = merged[-1] if merged else None
        if (
            last
            and match.start - last.start
            == match.source_start - last.source_start
            <= last.length
        ):
            merged[-1] = Match(
                last.start,
                last.source_start,
                max(last.length, match.start - last.start + match.length),
            )
        else:
            merged.append(match)
    return sorted(merged)


def chain_matches(
    matches: Sequence[Match], gap_cost: float = GAP_COST
) -> list[list[Match]]:
    """Group matches, sorted by start, into collinear chains. The highest-scoring chain comes first.

    A sweep inserts each match that has ended into a Fenwick tree indexed by source position, along with the part
    of the gap cost that depends only on that match. The best predecessor then takes one prefix query: O(n log n).
    """
    if len(matches) == 1:
        return [list(matches)]
    ends = [start + length for start, _, length in matches]
    source_ends = [source_start + length for _, source_start, length in matches]
    positions = sorted(set(source_ends))
    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    tree = FenwickMax(len(positions), (float("-inf"), -1))
    scores, predecessors = [], []
    for start, source_start, length in matches:
        while ends[pending[-1]] <= start:
            index = pending.pop()
            entry = scores[index] + gap_cost * (ends[index] + source_ends[index]), index
            tree.raise_to(bisect_left(positions, source_ends[index]), entry)
        best, index = tree.best_of_first(bisect_right(positions, source_start))
        gain = best - gap_cost * (start + source_start)
        scores.append(length + gain if gain > 0 else length)
        predecessors.append(index if gain > 0 else -1)

    chains, visited = [], {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    chain: Sequence[Match],
    words: Sequence,
    source: Sequence,
    min_identity: float,
    min_words: int,
) -> Iterator[Passage]:
    """Yield passages of at least `min_words` words by aligning a chain's gaps and extending its ends.

    If a gap is wide or the overall identity is below `min_identity`, the chain is split at the gap with the most
    edits. Subchains that end up too short are rejoined to their neighbours across any gaps `min_identity` allows.
    """

    def build_passage(first: int, last: int, n_edits: int) -> Passage:
        head, tail = chain[first], chain[last]
        end = tail.start + tail.length
        source_end = tail.source_start + tail.length
        return Passage(head.start, end, head.source_start, source_end, n_edits)

    def align_subchain(first: int, last: int) -> Passage:
        core = build_passage(first, last, sum(gap_edits[first:last]))
        passage = extend_passage(core, PATIENCE)
        return passage if passage.identity >= min_identity else extend_passage(core, 0)

    def extend_passage(core: Passage, patience: int) -> Passage:
        start, end, source_start, source_end, n_edits = core
        before = (words[:start][::-1], source[:source_start][::-1])
        after = (words[end:], source[source_end:])
        n_left, n_source_left, left_edits = _extend_alignment(
            *before, patience, left_cache
        )
        n_right, n_source_right, right_edits = _extend_alignment(
            *after, patience, right_cache
        )
        n_edits += left_edits + right_edits
        return Passage(
            start - n_left,
            end + n_right,
            source_start - n_source_left,
            source_end + n_source_right,
            n_edits,
        )

    left_cache, right_cache = {}, {}
    span = (
        extend_passage(build_passage(0, -1, 0), PATIENCE)
        if len(chain) > 1
        else build_passage(0, 0, 0)
    )
    edit_cutoff = (
        int(
            (1 - min_identity)
            * max(span.end - span.start, span.source_end - span.source_start)
            + 1e-9
        )
        + 1
    )
    gap_edits = [
        edit_distance(
            words[match.start + match.length : next_match.start],
            source[match.source_start + match.length : next_match.source_start],
            max(edit_cutoff, WIDE_GAP_EDITS + 1),
        )
        for match, next_match in pairwise(chain)
    ]
    subchains, uncovered = [(0, len(chain) - 1)], []
    while subchains:
        first, last = subchains.pop()
        inner_edits = gap_edits[first:last]
        if (
            max(inner_edits, default=0) <= WIDE_GAP_EDITS
            and (passage := align_subchain(first, last)).identity >= min_identity
        ):
            if passage.end - passage.start >= min_words:
                yield passage
            else:
                uncovered += range(first, last + 1)
            continue
        split_index = first + inner_edits.index(max(inner_edits))
        subchains += [(split_index + 1, last), (first, split_index)]
    if uncovered and _can_bridge(chain, gap_edits, min_identity, min_words):
        yield from (
            align_subchain(*bounds)
            for bounds in _find_covering_passages(
                chain, gap_edits, np.array(uncovered), min_identity, min_words
            )
        )


def drop_nested_passages(passages: Iterable[tuple]) -> list[tuple]:
    """Sort (start, end, source, ...) tuples and drop those whose range is contained in another."""
    outermost: list[tuple] = []
    for passage in sorted(passages, key=lambda p: (p[0], -p[1], p[2] is None, *p[2:])):
        if not outermost or passage[1] > outermost[-1][1]:
            outermost.append(passage)
    return outermost


def _can_bridge(
    chain: Sequence[Match], gap_edits: list[int], min_identity: float, min_words: int
) -> bool:
    """Return whether any subchain spans `min_words` and meets `min_identity` for its length in either text."""
    max_edit_rate = 1 - min_identity + 1e-6
    cum_edits = list(accumulate(gap_edits, initial=0))
    first = 0
    doc_best = float("-inf")
    source_best = float("-inf")
    for (start, source_start, length), n_edits in zip(chain, cum_edits):
        while first < len(chain) and chain[first].start + min_words <= start + length:
            doc_best = max(
                doc_best, cum_edits[first] - max_edit_rate * chain[first].start
            )
            source_best = max(
                source_best,
                cum_edits[first] - max_edit_rate * chain[first].source_start,
            )
            first += 1
        if (
            max(
                doc_best + max_edit_rate * (start + length),
                source_best + max_edit_rate * (source_start + length),
            )
            >= n_edits
        ):
            return True
    return False


def _find_covering_passages(
    chain: Sequence[Match],
    gap_edits: list[int],
    targets: np.ndarray,
    min_identity: float,
    min_words: int,
) -> list[tuple[int, int]]:
    """Return the distinct (first, last) match indices of the minimum-edit passage covering each match in `targets`."""
    starts, source_starts, lengths = np.array(chain).T
    cum_edits = np.cumsum([0, *gap_edits])
    min_edits = np.full(len(targets), np.inf)
    bounds = np.zeros((len(targets), 2), int)
    for first in range(targets.max() + 1):
        n_words = (starts + lengths)[first:] - starts[first]
        max_lengths = np.maximum(
            n_words, (source_starts + lengths)[first:] - source_starts[first]
        )
        is_passage = (n_words >= min_words) & (
            1 - (cum_edits[first:] - cum_edits[first]) / max_lengths >= min_identity
        )
        if len(last_indices := first + np.flatnonzero(is_passage)):
            last = last_indices.take(last_indices.searchsorted(targets), mode="clip")
            improved = (
                (first <= targets)
                & (targets <= last)
                & (cum_edits[last] - cum_edits[first] < min_edits)
            )
            min_edits[improved], bounds[improved, 0], bounds[improved, 1] = (
                cum_edits[last[improved]] - cum_edits[first],
                first,
                last[improved],
            )
    return sorted(set(map(tuple, bounds[min_edits < np.inf].tolist())))


def edit_distance(one: Sequence, other: Sequence, at_most: int) -> int:
    """Return the Levenshtein distance between two sequences, capped at `at_most`."""
    if one == other:
        return 0
    shorter, longer = (one, other) if len(one) <= len(other) else (other, one)
    if len(longer) - len(shorter) >= at_most or set(shorter).isdisjoint(longer):
        return min(len(longer), at_most)
    if len(longer) <= BIT_VECTOR_WORDS:
        return min(_bit_vector_distance(shorter, longer), at_most)
    for n_edits, wavefront in enumerate(_wavefronts(one, other)):
        if n_edits == at_most or wavefront.get(len(other) - len(one)) == len(one):
            break
    return n_edits


def _bit_vector_distance(shorter: Sequence, longer: Sequence) -> int:
    """Compute the edit distance, storing each DP column as bit vectors of +1 and -1 deltas (Myers, 1999)."""
    match_masks = dict.fromkeys(shorter, 0)
    for index, word in enumerate(longer):
        if word in match_masks:
            match_masks[word] |= 1 << index
    column_mask = (1 << len(longer)) - 1
    vert_pos, vert_neg = column_mask, 0
    for match_mask in map(match_masks.get, shorter):
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & column_mask
        vert_neg = horiz_pos & diag_zero & column_mask
    return len(shorter) + vert_pos.bit_count() - vert_neg.bit_count()


def _extend_alignment(
    one: Sequence, other: Sequence, patience: int, cache: dict | None = None
) -> tuple[int, int, int]:
    """Return the lengths of the two best-aligned prefixes and their edit count.

    Extending in strides keeps the cost linear in the length rather than quadratic in the edit count. `cache`
    memoises results for the suffixes of one pair of texts, so an extension can stop when it reaches one of them.
    """
    cache = {} if cache is None else cache
    strides = []
    while (key := (len(one), len(other), patience)) not in cache:
        *stride, is_last = _extend_one_stride(one, other, patience)
        if is_last:
            cache[key] = tuple(stride)
        else:
            strides.append((key, stride))
            one, other = one[stride[0] :], other[stride[1] :]
    total = cache[key]
    for key, stride in reversed(strides):
        total = cache[key] = tuple(map(add, stride, total))
    return total


def _extend_one_stride(
    one: Sequence, other: Sequence, patience: int
) -> tuple[int, int, int, bool]:
    """Extend until the alignment ends or reaches `STRIDE_EDITS`. Return its lengths, edits and whether it ended."""
    n_equal = next(compress(count(), map(ne, one, other)), min(len(one), len(other)))
    # Edits break even only if a run of `EDIT_COST` matching words follows, and the first such run ends in this window.
    window = slice(n_equal, n_equal + EDIT_COST * patience + 1)
    one_window = tuple(one[window])
    other_window = tuple(other[window])
    shares_bigram = not set(zip(one_window[::2], one_window[1::2])).isdisjoint(
        pairwise(other_window)
    )
    if not shares_bigram or set(_iter_break_even_ngrams(one_window)).isdisjoint(
        _iter_break_even_ngrams(other_window)
    ):
        return n_equal, n_equal, 0, True
    window_size = STRIDE_WORDS
    align = _align_prefixes_cached
    while True:
        window = slice(n_equal, n_equal + window_size)
        n_one, n_other, n_edits = align(
            tuple(one[window]), tuple(other[window]), patience
        )
        # A search that had reached the end of the window would have scored higher there than in its first half.
        is_last = (
            max(len(one), len(other)) <= window.stop
            or 2 * max(n_one, n_other) <= window_size
        )
        if is_last or n_edits >= STRIDE_EDITS:
            return n_equal + n_one, n_equal + n_other, n_edits, is_last
        window_size = 2 * window_size
        align = _align_prefixes


@lru_cache(maxsize=256)
def _align_prefixes_cached(
    one: tuple, other: tuple, patience: int
) -> tuple[int, int, int]:
    """Cache `_align_prefixes`, since periodic text repeats the same few strides at every shift of its period."""
    return _align_prefixes(one, other, patience)


def _iter_break_even_ngrams(words: Sequence) -> Iterator[tuple]:
    return zip(*[words[shift:] for shift in range(EDIT_COST)])


def _align_prefixes(
    one: Sequence, other: Sequence, patience: int
) -> tuple[int, int, int]:
    best_score, best = 0.0, (0, 0, 0)
    for n_edits, wavefront in enumerate(_wavefronts(one, other)):
        for diagonal, offset in wavefront.items():
            if (score := offset + diagonal / 2 - EDIT_COST * n_edits) > best_score:
                best_score = score
                best = (offset, offset + diagonal, n_edits)
        if n_edits - best[2] >= patience:
            break
    return best


def _wavefronts(one: Sequence, other: Sequence) -> Iterator[dict[int, int]]:
    """Yield the furthest-reaching offset into `one` on each diagonal for 0, 1, 2, ... edits (Ukkonen, 1985)."""
    wavefront = {0: -1}
    unreachable = -2
    n_one = len(one)
    n_other = len(other)
    for n_edits in count():
        get_previous = wavefront.get
        wavefront = {}
        min_diagonal = max(-n_edits, -n_one)
        below = get_previous(min_diagonal - 1, unreachable)
        current = get_previous(min_diagonal, unreachable)
        for diagonal in range(min_diagonal, min(n_edits, n_other) + 1):
            above = get_previous(diagonal + 1, unreachable)
            limit = n_one if n_one + diagonal < n_other else n_other - diagonal
            offset = max(current + 1, above + 1, below)
            while offset < limit and one[offset] == other[offset + diagonal]:
                offset += 1
            wavefront[diagonal], below, current = (
                offset if offset < limit else limit,
                current,
                above,
            )
        yield wavefront
