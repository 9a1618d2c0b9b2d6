"""Find fuzzy passage matches between a text and all earlier texts that contain its seeds.

1. `shared_seeds` finds the seeds that may be part of a passage and labels each with its seed group (`circle`).
2. A seed is *uncovered* until all its words are marked for removal. One seed is enough to identify a passage's
   source, so only seeds that can be the rarest uncovered one in a passage are looked up. These are the *probes*.
   An isolated common line never produces a probe.
3. A source must also contain a second seed of the passage, on the same side of the first. *Neighbor masks*,
   bitmasks of the seed groups before and after a seed, filter out the other sources during the join.
4. The *region* around the probes is sent to each remaining source, then chained and aligned against its full text.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillroll.llm.alignable import WordRanges, find_alignable_words, may_share_passage
from tillroll.llm.batches import (
    to_binary_array,
    chunk_batches_by_body_size,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    python_values,
    concat_ranges,
    run_slices,
    run_starts,
    text_udf,
)
from tillroll.llm.chaining import (
    Match,
    Passage,
    align_chain,
    chain_matches,
    drop_nested_passages,
)
from tillroll.llm.corpus import MAX_ID, ROW_KEY
from tillroll.llm.shared_seeds import (
    TAG_BITS,
    is_in_dense_region,
    hash_seeds,
    find_candidate_texts,
)
from tillroll.llm.words import mix64
from tillroll.operators.joins import (
    estimate_size_bytes,
    fits_broadcast,
    lookup_join,
    many_to_many_join,
    repartition_if_small,
)
from tillroll.operators.ranking import top_per_group
from tillroll.sources.scratch import (
    materialize,
    materialize_each,
    materialize_with_metrics,
    materialize_step,
    release,
    release_shuffles,
    get_materialized_row_count,
    materialize_and_release,
)

if TYPE_CHECKING:
    from tillroll.llm.fuzzy_passages import PassageSettings

SOURCE_KEY = ["source_id", "source_hash"]
# A seed group sets one bit in each mask of a side, so two sides that share a group overlap in every mask.
MASKS_PER_SIDE = 4
SIDES = [
    [f"{side}_{index}" for index in range(MASKS_PER_SIDE)]
    for side in ("before", "after")
]
COMPANY = [*SIDES[0], *SIDES[1]]
SHARES_COMPANY = " OR ".join(
    " AND ".join(f"({mask} & their_{mask}) != 0" for mask in side) for side in SIDES
)
HOLDER = [*SOURCE_KEY, "circle", *(f"their_{mask}" for mask in COMPANY)]
# The first pass tries only the earliest sources, which resolves heavily duplicated passages. Seeds that remain
# uncovered are then matched against all sources.
EARLY_HOLDERS = 16
# Approximate size of each chunk of regions sent to a source.
PARCEL_BYTES = 1 << 20
# Chunks are processed in rounds. Each round is the size of the materialized texts or this size, whichever is larger.
WAVE_BYTES = 32 << 20
PASSAGE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "source_doc_id": pa.int64(),
        "source_start": pa.int32(),
        "source_end": pa.int32(),
        "identity": pa.float64(),
    }
)
PROBE = pa.struct(dict.fromkeys(["circle", *COMPANY], pa.int64()))
REGIONS = pa.list_(
    pa.struct(
        {
            "offset": pa.int32(),
            "words": pa.binary(),
            "anchors": pa.list_(pa.int64()),
            "probes": pa.list_(PROBE),
        }
    )
)
FINDINGS = pa.list_(
    pa.struct({"id": pa.int64(), "text_hash": pa.int64(), "passage": PASSAGE})
)


def with_edited_passages(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Replace a materialized table of word hashes (`body`) and known `passages` with one row per `passage`."""
    spark = texts.sparkSession
    passages = materialize(
        texts.select(*ROW_KEY, F.explode("passages").alias("passage"))
    )
    parts = find_candidate_texts(texts, settings)
    shared = reduce(DataFrame.union, parts)
    regions = materialize(_find_uncovered_regions(shared, passages, settings))
    tried = []
    for n_holders in (EARLY_HOLDERS, None):
        if not get_materialized_row_count(regions):
            break
        release_shuffles(spark)
        pairs = materialize_step(
            spark,
            partial(_find_candidate_pairs, shared, regions, settings, n_holders, tried),
        )
        new_passages = materialize_step(
            spark, partial(_search_candidate_pairs, shared, regions, pairs, settings)
        )
        release_shuffles(spark)
        if get_materialized_row_count(new_passages):
            passages = materialize_and_release(
                _deduplicate_passages(passages.union(new_passages)), passages
            )
            if n_holders:
                # A text's regions depend only on its own removed spans, so recompute only the texts that changed.
                keys = materialize(new_passages.select(*ROW_KEY).distinct())
                changed = (
                    F.broadcast(keys)
                    if fits_broadcast(keys)
                    else keys.hint("shuffle_hash")
                )
                recomputed = _find_uncovered_regions(
                    shared.join(changed, ROW_KEY, "left_semi"), passages, settings
                )
                regions = materialize_and_release(
                    regions.join(changed, ROW_KEY, "left_anti").union(recomputed),
                    regions,
                )
                pairs = materialize_and_release(
                    pairs.join(changed, ROW_KEY, "left_anti"), pairs, keys
                )
        tried.append(pairs)
        release(new_passages)
    release(*parts, regions, *tried)
    return passages


def _find_uncovered_regions(
    shared: DataFrame, passages: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the regions around seeds not covered by `passages`, each with the passages that overlap it (`cuts`)."""
    span = F.struct(
        "passage.start",
        "passage.end",
        F.coalesce("passage.source_doc_id", F.lit(MAX_ID)).alias("source"),
    )
    removed_spans = passages.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set(span)).alias("cuts")
    )
    uncovered_regions = text_udf(
        partial(_extract_uncovered_regions, settings), from_arrow_type(REGIONS)
    )("body", "circles", "cuts")
    with_spans = repartition_if_small(
        shared.join(removed_spans.hint("shuffle_hash"), ROW_KEY, "left")
    )
    start = F.col("offset")
    end = F.col("offset") + F.length("words") / 4
    overlapping = F.filter(
        "cuts", lambda span: (span["start"] < end) & (span["end"] > start)
    )
    return with_spans.select(*ROW_KEY, "cuts", F.inline(uncovered_regions)).withColumn(
        "cuts", overlapping
    )


def _search_candidate_pairs(
    shared: DataFrame, regions: DataFrame, pairs: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the passages that each region shares with its candidate sources."""
    loads = pairs.groupBy(*SOURCE_KEY).agg(
        F.sum("size").alias("load"), F.count("*").alias("count")
    )
    loads, metrics = materialize_with_metrics(
        loads.withColumn("n", F.ceil(F.col("load") / PARCEL_BYTES)), size=F.sum("load")
    )
    if not metrics["size"]:
        return pairs.select(F.inline(F.lit(None).cast(from_arrow_type(FINDINGS))))

    sources = shared.select(*ROW_KEY, "body").toDF(*SOURCE_KEY, "body")
    release_shuffles(shared.sparkSession)
    n_rounds = math.ceil(metrics["size"] / max(estimate_size_bytes(shared), WAVE_BYTES))
    results = text_udf(partial(_compare_batch, settings), from_arrow_type(FINDINGS))(
        "body", "source_id", "regions"
    )

    def search_round(round_index: int) -> DataFrame:
        in_round = F.pmod(F.xxhash64(*SOURCE_KEY), F.lit(n_rounds)) == round_index
        chunks = (
            lookup_join(pairs.where(in_round), loads, SOURCE_KEY, counted_in="count")
            .join(regions.hint("shuffle_hash"), [*ROW_KEY, "offset"])
            .repartition(
                *SOURCE_KEY, salt := F.pmod(F.xxhash64(*ROW_KEY, "offset"), F.col("n"))
            )
            .groupBy(*SOURCE_KEY, salt)
            .agg(
                F.collect_list(
                    F.struct(*ROW_KEY, "offset", "words", "anchors", "cuts")
                ).alias("regions")
            )
            .join(sources.where(in_round).hint("shuffle_hash"), SOURCE_KEY)
        )
        return repartition_if_small(chunks).select(F.inline(results))

    return reduce(DataFrame.union, materialize_each(map(search_round, range(n_rounds))))


def _find_candidate_pairs(
    shared: DataFrame,
    regions: DataFrame,
    settings: PassageSettings,
    n_holders: int | None,
    tried: list[DataFrame],
) -> DataFrame:
    """Pair each region and its `size` with every earlier source that matches a probe and its neighbor masks.

    If `n_holders` is set, use only that many of each probe's earliest sources. Pairs in `tried` are excluded.
    """
    probes = regions.select(
        *ROW_KEY, "offset", F.length("words").alias("size"), F.inline("probes")
    )
    sources = repartition_if_small(
        shared.select(*ROW_KEY, F.col("circles").alias("body"))
    )
    sources = sources.mapInArrow(
        partial(_emit_source_seed_groups, settings),
        ", ".join(f"{name} long" for name in HOLDER),
    )
    sources = sources.join(
        probes.select("circle").distinct().hint("shuffle_hash"), "circle", "left_semi"
    )
    sources = materialize(
        top_per_group(sources, ["circle"], SOURCE_KEY, n_holders)
        if n_holders
        else sources
    )
    release_shuffles(shared.sparkSession)
    pairs = (
        many_to_many_join(repartition_if_small(probes), sources, ["circle"])
        .where("source_id < id OR source_id = id AND source_hash < text_hash")
        .where(SHARES_COMPANY)
        .select(*ROW_KEY, "offset", "size", *SOURCE_KEY)
    )
    return reduce(DataFrame.subtract, tried, pairs.distinct())


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Deduplicate each text's passages by word range, keeping the earliest source."""
    earliest = F.min_by(
        "passage", F.struct(F.isnull("passage.source_doc_id"), "passage")
    ).alias("passage")
    return (
        passages.groupBy(*ROW_KEY, "passage.start", "passage.end")
        .agg(earliest)
        .select(*ROW_KEY, "passage")
    )


def _seed_group_bits(circles: np.ndarray) -> np.ndarray:
    """Hash each seed group to one bit in each mask of a side."""
    return 1 << (
        mix64(circles.view(np.uint64)).view(np.int64)[:, None]
        >> 6 * np.arange(MASKS_PER_SIDE)
        & 63
    )


def _union_range_masks(
    bits: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the bitwise OR of bits[start:end] for each range."""
    run_offsets = run_starts(starts << 32 | ends)
    starts, ends, run_lengths = (
        starts[run_offsets],
        ends[run_offsets],
        np.diff(run_offsets, append=len(ends)),
    )
    padded = np.concatenate([bits, np.zeros((1, MASKS_PER_SIDE), np.int64)])
    masks = (
        np.bitwise_or.reduceat(padded, np.column_stack([starts, ends]).ravel())[::2]
        * (starts < ends)[:, None]
    )
    return np.repeat(masks, run_lengths, axis=0)


def _aggregate_masks_by_seed_group(
    rows: np.ndarray, circles: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """OR the neighbor masks per (row, seed group). Return the row indices and each group followed by its masks."""

    def merge_adjacent(
        rows: np.ndarray, circles: np.ndarray, masks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        run_offsets = np.flatnonzero(
            np.diff(rows, prepend=-1) | np.diff(circles, prepend=-1)
        )
        return (
            rows[run_offsets],
            circles[run_offsets],
            np.bitwise_or.reduceat(masks, run_offsets),
        )

    rows, circles, masks = merge_adjacent(rows, circles, masks)
    order = np.lexsort((circles, rows))
    rows, circles, masks = merge_adjacent(rows[order], circles[order], masks[order])
    return rows, np.column_stack([circles, masks])


def _emit_source_seed_groups(
    settings: PassageSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each source's seed groups and their neighbor masks, with the columns in `HOLDER`.

    A run of seeds from one group counts as its own neighbor only if a whole source passage fits in it.
    """
    reach = min(math.ceil(settings.reach / (settings.min_identity or 1)), 2**30)
    min_source_words = math.floor(settings.min_words * settings.min_identity)
    for batch in chunk_batches_by_body_size(batches):
        packed, byte_offsets = flatten_bytes(batch["body"])
        groups = packed.view(np.int64)
        offsets = byte_offsets // 8
        boundaries = np.union1d(run_starts(groups), offsets)
        has_group = groups[boundaries[:-1]] > 0
        starts = boundaries[:-1][has_group]
        n_seeds = np.diff(boundaries)[has_group]
        rows, runs, bits = (
            offsets.searchsorted(starts, "right") - 1,
            np.arange(len(starts)),
            _seed_group_bits(groups[starts]),
        )
        positions = starts + (rows << 32)
        is_long = n_seeds + settings.seed_words > min_source_words
        before = _union_range_masks(
            bits, (positions + n_seeds).searchsorted(positions - reach), runs + is_long
        )
        after = _union_range_masks(
            bits,
            runs + 1 - is_long,
            positions.searchsorted(positions + n_seeds + reach),
        )
        rows, group_masks = _aggregate_masks_by_seed_group(
            rows, groups[starts], np.hstack([before, after])
        )
        yield pa.record_batch(
            [*(batch[name].take(rows) for name in ROW_KEY), *group_masks.T], HOLDER
        )


def _extract_uncovered_regions(
    settings: PassageSettings, bodies: pa.Array, circles: pa.Array, cut_lists: pa.Array
) -> pa.Array:
    """Extract the words around each text's probes.

    A probe is an uncovered seed that can form a passage with seeds that are covered or at least about as frequent.
    """
    (packed, byte_offsets), group_by_word = flatten_bytes(bodies), flatten_bytes(
        circles
    )[0].view(np.int64)
    positions = np.flatnonzero(group_by_word)
    offsets = byte_offsets // 4
    rows = offsets_to_parent_indices(positions.searchsorted(offsets))
    # Put the row index in the high bits so that seeds from different texts are never neighbors.
    starts = positions - offsets[rows] + (rows << 32)
    probes, masks = _select_probes(
        settings,
        starts,
        group_by_word[positions],
        _is_uncovered(settings, positions, offsets, cut_lists),
    )
    positions = positions[probes]
    rows = rows[probes]
    starts = starts[probes]

    region_ids = np.cumsum(np.diff(starts, prepend=starts[:1]) > 2 * settings.reach)
    first_probes = run_starts(region_ids)
    rows = rows[first_probes]
    region_indices = np.arange(len(first_probes) + 1)
    region_starts = np.maximum(positions[first_probes] - settings.reach, offsets[rows])
    n_words = (
        np.minimum(
            np.maximum.reduceat(positions, first_probes) + settings.reach,
            offsets[rows + 1],
        )
        - region_starts
    )
    anchors, codes = np.unique(
        hash_seeds(settings, packed)[positions], return_inverse=True
    )
    codes = np.sort(region_ids << 32 | codes)
    anchor_regions, codes = np.divmod(codes[run_starts(codes)], 1 << 32)
    probe_regions, lookups = _aggregate_masks_by_seed_group(
        region_ids, group_by_word[positions], masks
    )
    lookups = pa.StructArray.from_arrays(lookups.T, PROBE.names)
    fields = [
        pa.array(region_starts - offsets[rows], pa.int32()),
        to_binary_array(
            packed.view(np.uint32)[concat_ranges(region_starts, n_words)],
            lengths_to_offsets(n_words),
        ),
        pa.ListArray.from_arrays(
            anchor_regions.searchsorted(region_indices), anchors[codes]
        ),
        pa.ListArray.from_arrays(probe_regions.searchsorted(region_indices), lookups),
    ]
    regions = pa.StructArray.from_arrays(fields, REGIONS.value_type.names)
    return pa.ListArray.from_arrays(
        rows.searchsorted(np.arange(len(bodies) + 1)), regions
    )


def _is_uncovered(
    settings: PassageSettings,
    positions: np.ndarray,
    offsets: np.ndarray,
    cut_lists: pa.Array,
) -> np.ndarray:
    """Flag the seeds with a word outside their text's removed spans. `positions` index the concatenated texts."""
    shifts = np.repeat(offsets[:-1], cut_lists.value_lengths().fill_null(0).to_numpy())
    spans = cut_lists.flatten()
    is_retained = np.ones(offsets[-1], bool)
    for start, end in zip(
        *((spans.field(name).to_numpy() + shifts).tolist() for name in ("start", "end"))
    ):
        is_retained[start:end] = False
    n_retained = lengths_to_offsets(is_retained)
    return n_retained[positions + settings.seed_words] > n_retained[positions]


def _select_probes(
    settings: PassageSettings,
    starts: np.ndarray,
    circles: np.ndarray,
    is_uncovered: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of seeds that can be a passage's rarest uncovered seed, and their neighbor masks."""
    levels = np.where(is_uncovered, circles >> TAG_BITS, np.inf)
    rows = starts >> 32
    probes = [np.empty(0, np.int64)]
    masks = [np.empty((0, len(COMPANY)), np.int64)]
    for level in np.flatnonzero(np.bincount(circles[is_uncovered] >> TAG_BITS)):
        has_level = np.bincount(rows[levels == level], minlength=rows[-1] + 1) > 0
        candidates = np.flatnonzero((levels >= level) & has_level[rows])
        is_dense = is_in_dense_region(settings, starts[candidates])
        # Later levels use fewer seeds, so a seed outside a dense region now cannot be in one later.
        dense_seeds, levels[candidates[~is_dense]] = candidates[is_dense], 0
        if len(at_level := np.flatnonzero(levels[dense_seeds] == level)):
            probes.append(dense_seeds[at_level])
            masks.append(
                _required_neighbor_masks(
                    settings, starts[dense_seeds], circles[dense_seeds], at_level
                )
            )
    order = np.concatenate(probes).argsort()
    return np.concatenate(probes)[order], np.concatenate(masks)[order]


def _required_neighbor_masks(
    settings: PassageSettings, starts: np.ndarray, circles: np.ndarray, own: np.ndarray
) -> np.ndarray:
    """Build neighbor masks for the seeds indexed by `own`. Any passage containing a seed has one of its neighbors.

    A passage cannot fit in a window shorter than `min_words`, so the masks cover the seeds outside such a window.
    The window is placed over the contiguous run of seeds around the seed, because every source containing that
    line shares them. If the seed's group recurs outside the window, a source may have both seeds in one run, so
    the whole neighborhood is used instead.
    """
    run_offsets = run_starts(circles)
    positions = starts[own]
    width = settings.min_words - settings.seed_words - 1
    bits = _seed_group_bits(circles[run_offsets])
    run_ids = offsets_to_parent_indices(np.append(run_offsets, len(circles) + 1))

    def build_masks(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _union_range_masks(
            bits,
            run_ids[begins],
            np.where(begins < ends, run_ids[ends - 1] + 1, run_ids[begins]),
        )

    segments = starts - np.arange(len(starts))
    first = starts[segments.searchsorted(segments[own])]
    last = starts[segments.searchsorted(segments[own], "right") - 1]
    window_start = (
        np.where(last - first <= width, first + last, 2 * positions) - width
    ) // 2
    lower = starts.searchsorted(positions - settings.reach)
    upper = starts.searchsorted(positions + settings.reach)
    before = build_masks(lower, starts.searchsorted(window_start))
    after = build_masks(starts.searchsorted(window_start + width, "right"), upper)
    probe_bits = bits.take(run_ids[own], axis=0)
    if (
        recurs := (before & probe_bits).all(axis=1) | (after & probe_bits).all(axis=1)
    ).any():
        before[recurs] = build_masks(lower[recurs], own[recurs] + 1)
        after[recurs] = build_masks(own[recurs], upper[recurs])
    return np.hstack([before, after])


def _compare_batch(
    settings: PassageSettings, bodies: pa.Array, ids: pa.Array, region_lists: pa.Array
) -> pa.Array:
    regions = region_lists.flatten()
    source_rows = offsets_to_parent_indices(
        lengths_to_offsets(region_lists.value_lengths().to_numpy())
    )
    resolved = _find_resolved_ranges(
        regions, regions.field("cuts"), ids.to_numpy()[source_rows]
    )
    is_candidate = may_share_passage(
        settings, regions.field("words"), bodies, source_rows, resolved
    )
    regions = regions.filter(is_candidate)
    source_rows = source_rows[is_candidate]
    results = [[] for _ in range(len(bodies))]
    for part in run_slices(source_rows):
        row = source_rows[part.start]
        candidates = regions[part]
        results[row] += _compare_regions_to_source(
            settings,
            bodies[row].as_py(),
            ids[row].as_py(),
            candidates,
            candidates.field("cuts"),
        )
    return pa.array(results, FINDINGS)


def _find_resolved_ranges(
    regions: pa.StructArray, cut_lists: pa.Array | None, source_ids: np.ndarray
) -> WordRanges:
    """Return the ranges of each region where a known removed span would supersede a passage from its source."""
    if cut_lists is None:
        return WordRanges(*np.empty((2, 0), np.int64))
    rows = offsets_to_parent_indices(
        lengths_to_offsets(cut_lists.value_lengths().fill_null(0).to_numpy())
    )
    starts, ends, sources = (
        cut_lists.flatten().field(name).to_numpy()
        for name in ("start", "end", "source")
    )
    shifts = np.tile((rows << 32) - regions.field("offset").to_numpy()[rows], 2)
    # For identical word ranges, the earliest source takes precedence.
    is_replaceable = sources >= source_ids[rows]
    return WordRanges(
        np.append(starts + is_replaceable, starts) + shifts,
        np.append(ends, ends - is_replaceable) + shifts,
    )


def _compare_regions_to_source(
    settings: PassageSettings,
    source: bytes,
    source_id: int,
    regions: pa.StructArray,
    cut_lists: pa.Array | None = None,
) -> Iterator[tuple]:
    """Yield the passages that the regions share with one source, using only chains that overlap a probe.

    Passages superseded by one of a region's known removed spans may be omitted.
    """
    resolved = _find_resolved_ranges(
        regions, cut_lists, np.full(len(regions), source_id)
    )
    source_seeds = hash_seeds(settings, source)
    order = source_seeds.argsort()
    source_seeds = source_seeds[order]
    columns = (
        python_values(regions.field(name)).tolist()
        for name in (*ROW_KEY, "offset", "words", "anchors")
    )
    for row, (*key, offset, words, probe_seeds) in enumerate(zip(*columns)):
        seeds = hash_seeds(settings, words)
        lower_bounds = source_seeds.searchsorted(seeds)
        hits = np.flatnonzero(source_seeds.take(lower_bounds, mode="clip") == seeds)
        hits = hits[is_in_dense_region(settings, hits)]
        probe_seeds = np.sort(probe_seeds)
        probes = hits[
            probe_seeds.take(probe_seeds.searchsorted(seeds[hits]), mode="clip")
            == seeds[hits]
        ]
        if not len(probes):
            continue
        counts = source_seeds.searchsorted(seeds[hits], "right") - lower_bounds[hits]
        matches = _merge_seed_runs(
            settings.seed_words,
            np.repeat(hits, counts),
            order[concat_ranges(lower_bounds[hits], counts)],
        )
        window_ids, windows = _find_alignment_windows(settings, words, source, matches)
        windows = {
            window_id: bounds
            for window_id, bounds in windows.items()
            if not resolved.holds((row << 32) + bounds[0], (row << 32) + bounds[1])
        }
        if not windows:
            continue
        passages = _align_candidate_windows(
            settings, words, source, matches, window_ids, windows, probes.tolist()
        )
        source_doc_id = None if source_id == MAX_ID else source_id
        for passage in drop_nested_passages(
            (
                p.start + offset,
                p.end + offset,
                source_doc_id,
                p.source_start,
                p.source_end,
                p.identity,
            )
            for p in passages
        ):
            yield *key, passage


def _align_candidate_windows(
    settings: PassageSettings,
    words: bytes,
    source: bytes,
    matches: np.ndarray,
    window_ids: np.ndarray,
    windows: dict[int, list[int]],
    probes: list[int],
) -> Iterator[Passage]:
    """Yield the passages in `windows` by aligning the chains of `matches` that overlap one of the `probes`."""
    matches = list(map(Match._make, matches.tolist()))
    # A passage contains at least one complete match from its chain.
    window_by_match = {
        match: window_id
        for match, window_id in zip(matches, window_ids.tolist())
        if window_id in windows
    }
    diagonals = dict.fromkeys(windows, range(-len(words), len(source)))
    texts = memoryview(words).cast("I"), memoryview(source).cast("I")
    # Set the gap penalty so that one seed's score offsets a passage-length gap in both texts.
    for chain in chain_matches(matches, settings.seed_words / settings.min_words / 2):
        if bisect_left(probes, chain[0].start) == bisect_left(
            probes, chain[-1].start + chain[-1].length
        ):
            continue
        if not any(
            m.source_start - m.start in diagonals[window_by_match[m]]
            for m in chain
            if m in window_by_match
        ):
            continue
        for passage in align_chain(
            chain, *texts, settings.min_identity, settings.min_words
        ):
            yield passage
            for window_id in {
                window_by_match[m] for m in chain if m in window_by_match
            }:
                diagonals[window_id] = _diagonals_left(
                    settings, diagonals[window_id], windows[window_id], passage
                )


def _find_alignment_windows(
    settings: PassageSettings, words: bytes, source: bytes, matches: np.ndarray
) -> tuple[np.ndarray, dict[int, list[int]]]:
    """Return each match's window ID, and the start, end and source start of each window wide enough for a passage.

    An *alignment window* pairs one run of alignable words from each text, trimmed to the words present in the other
    run. A passage never extends beyond its window.
    """
    min_source_words = math.floor(settings.min_words * settings.min_identity)
    text_bounds, source_bounds = (
        np.flatnonzero(
            np.diff(_is_alignable(settings, *side), prepend=False, append=False)
        )
        for side in [
            (words, source, settings.min_words),
            (source, words, min_source_words),
        ]
    )
    text_runs = text_bounds.searchsorted(matches[:, 0], "right")
    source_runs = source_bounds.searchsorted(matches[:, 1], "right")
    window_ids = np.where(text_runs & source_runs & 1, text_runs << 32 | source_runs, 0)
    windows = {}
    for window_id in set(window_ids.tolist()) - {0}:
        text_run, source_run = divmod(window_id, 1 << 32)
        start, end, source_start, source_end = map(
            int,
            [
                *text_bounds[text_run - 1 : text_run + 1],
                *source_bounds[source_run - 1 : source_run + 1],
            ],
        )
        if len(source_bounds) > 2:
            sides = (
                words[4 * start : 4 * end],
                source[4 * source_start : 4 * source_end],
            )
            if not (
                alignable := _is_alignable(settings, *sides, settings.min_words)
            ).any():
                continue
            start = start + int(alignable.argmax())
            end = end - int(alignable[::-1].argmax())
        windows[window_id] = [start, end, source_start]
    return window_ids, windows


def _diagonals_left(
    settings: PassageSettings, diagonals: range, window: list[int], passage: Passage
) -> range:
    """Return the diagonals that still need to be searched after finding `passage`.

    A passage that fills its window can only be replaced by the same words at the same or an earlier source position.
    """
    start, end, source_start = window
    if passage.start > start or passage.end < end or not settings.min_identity:
        return diagonals
    max_edits = math.ceil((end - start) * (1 / settings.min_identity - 1))
    return range(
        source_start - start - max_edits,
        min(diagonals.stop, passage.source_start - start + max_edits + 1),
    )


def _is_alignable(
    settings: PassageSettings, words: bytes, other: bytes, min_length: int
) -> np.ndarray:
    """Flag the words that may align with `other`. This avoids aligning periodic text at every shift of its period."""
    positions = find_alignable_words(
        settings,
        pa.array([words]),
        pa.array([other]),
        np.zeros(1, np.int64),
        min_length,
    )
    return np.bincount(positions, minlength=len(words) // 4) > 0


def _merge_seed_runs(
    length: int, starts: np.ndarray, source_starts: np.ndarray
) -> np.ndarray:
    """Merge consecutive seed matches into runs and return them as sorted rows of `Match` fields.

    The first and last seeds of a long run stay separate, so runs that overlap at their ends can still be chained.
    """
    keys = np.sort(((source_starts - starts) << 32) + starts)
    run_offsets = run_starts(keys - np.arange(len(keys)))
    run_keys = keys[run_offsets]
    lengths = np.diff(run_offsets, append=len(keys)) + length - 1
    is_long = lengths >= 3 * length
    boundary_keys = np.concatenate(
        [run_keys[is_long], (run_keys + lengths - length)[is_long]]
    )
    diagonals, starts = np.divmod(
        np.concatenate([run_keys + length * is_long, boundary_keys]), 1 << 32
    )
    lengths = np.concatenate(
        [lengths - 2 * length * is_long, np.full(len(boundary_keys), length)]
    )
    return np.column_stack([starts, starts + diagonals, lengths])[
        ((starts << 32) + diagonals).argsort()
    ]
