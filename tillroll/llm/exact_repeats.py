"""Exact substring deduplication: remove repeated byte sequences from a corpus using sharded suffix arrays.

A suffix array only finds duplicates within its own shard, so identical windows must be routed to the same shard:

1. Each window is keyed by its *anchor* (minimizer), the minimum hash of its long substrings. Identical windows have
   the same anchor, and a run of consecutive windows shares one. Runs whose anchor occurs once cannot be duplicates.
2. All runs of an anchor get the same partition key (`home`). A rare anchor's key is derived from where it occurs,
   so adjacent runs are colocated and shuffled as one *passage*. Identical passages are counted before the shuffle.
3. Each task packs whole key groups into shards, builds each shard's suffix array by induced sorting, and derives
   the equivalence classes of identical windows from the longest common prefixes (LCP).
4. An anchor too frequent for one shard is salted across several buckets (`lane`). The buckets then exchange one
   digest per window class, partitioned by digest. This finds the remaining duplicates regardless of skew.

Repeated word sequences are found the same way, after encoding each word as four bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tillroll.functions.evaluation import evaluate_once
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
    rebatch_by_group,
)
from tillroll.llm.corpus import ROW_KEY, Corpus, text_bytes
from tillroll.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tillroll.llm.words import (
    GOLDEN_GAMMA,
    hash_ngrams,
    is_space,
    mix64,
    sliding_minima,
    split_words,
)
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import (
    materialize,
    release,
    release_shuffles,
    materialize_and_release,
)
from tillroll.validation import require_positive_int

SPANS_TYPE = "array<struct<start: int, end: int>>"
SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
REMOVAL_RESULT_TYPE = pa.struct(
    {
        "removed_spans": SPANS_ARROW_TYPE,
        "kept_bytes": pa.binary(),
        "kept_text": pa.string(),
        "word_spans": SPANS_ARROW_TYPE,
    }
)
PASSAGE_SPANS_SCHEMA = pa.schema(
    {"digest": pa.binary(), "start": pa.int32(), "end": pa.int32()}
)
SEARCH_RESULTS_SCHEMA = pa.schema(
    [*PASSAGE_SPANS_SCHEMA, ("meeting", pa.int64()), ("classes", pa.binary())]
)
# An equivalence class of identical windows: their 128-bit digest, and the passage and start of one representative.
WINDOW_CLASS_DTYPE = np.dtype(
    [("high", "i8"), ("low", "i8"), ("passage", "V32"), ("start", "i4")]
)
SHARD_BYTES = 2 << 20
# An anchor with more runs than this is used as its own partition key.
RARE_RUNS = 48
# Rare anchors within about this many consecutive bytes share a partition key.
HOME_BYTES = 8 << 10
# Windows are hashed in blocks small enough to fit in the CPU cache.
HASH_BLOCK = 1 << 15
WORD_CODE_DTYPE = np.dtype(np.uint32)
# Encodes texts as the bytes to search. None searches the original bytes.
TextEncoder = Callable[[pa.Array], pa.Array] | None


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int | None = None,
    cut_words: bool = True,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    If `min_words` is set, repeated sequences of that many words are also removed, regardless of their byte length.
    Words are split on ASCII whitespace and compared by a 32-bit hash. If `cut_words` is false, these sequences are
    only reported.

    All occurrences are removed, whether in different rows or overlapping in the same row. Matches never span rows.
    Adds the following columns, replacing any with the same name:

    - `removed_spans`: the maximal removed spans as byte offsets (`start`, `end`), end exclusive
    - `kept_bytes`: the remaining bytes, concatenated
    - `kept_text`: the remaining text, excluding characters split by a span boundary
    - `word_spans` (only if `cut_words` is false): the byte offsets of the maximal repeated word sequences

    A null text is treated as empty, but its `kept_text` stays null. Each row is a separate document, so duplicate
    rows match each other, and IDs may be null or duplicated. `shard_bytes` limits memory use and does not affect
    the result. An empty input produces an empty result.
    """
    require_positive_int("min_bytes", min_bytes)
    require_positive_int("shard_bytes", shard_bytes)
    if min_words is not None:
        require_positive_int("min_words", min_words)
    corpus = Corpus(docs, doc_id=id_col, text=text_col)
    spans = _find_repeats(corpus, None, min_bytes, shard_bytes)
    if min_words is not None:
        code_spans = _find_repeats(
            corpus, _encode_words, min_words * WORD_CODE_DTYPE.itemsize, shard_bytes
        )
        spans = materialize_and_release(
            spans.join(code_spans.toDF(*ROW_KEY, "code_spans"), ROW_KEY, "full"),
            spans,
            code_spans,
        )

    # Use a single UDF, evaluated once: each extra call would keep another Python worker per task in memory.
    remove_spans_udf = text_udf(
        partial(_remove_spans, min_words, cut_words),
        from_arrow_type(REMOVAL_RESULT_TYPE),
    ).asNondeterministic()
    result = (
        corpus.join(spans, "left")
        .withColumn(
            "cut", remove_spans_udf(text_bytes(), *spans.drop(*ROW_KEY).columns)
        )
        .select("*", "cut.*")
        .withColumn("kept_bytes", F.coalesce("kept_bytes", text_bytes()))
        .withColumn("kept_text", F.coalesce("kept_text", F.col("text").cast("string")))
    )
    return corpus.restore(
        result,
        "removed_spans",
        "kept_bytes",
        "kept_text",
        *([] if cut_words else ["word_spans"]),
    )


def _find_repeats(
    corpus: Corpus, spell: TextEncoder, window: int, shard_bytes: int
) -> DataFrame:
    """Return the `spans` covered by repeated windows in each document, as offsets into the text encoded by `spell`."""
    passages = _find_candidate_passages(
        corpus, spell, window, runs_per_shard=max(1, shard_bytes // (2 * window))
    )
    spans = _find_repeated_spans(passages, window, shard_bytes)
    release(passages)
    release_shuffles(spans.sparkSession)
    return spans


def _find_candidate_passages(
    corpus: Corpus, spell: TextEncoder, window: int, runs_per_shard: int
) -> DataFrame:
    """Return the location, `body`, `digest`, `home` and `n_lanes` of every passage that may contain a duplicate."""
    spark = corpus.rows.sparkSession
    schema = "id long, text_hash long, anchor long, start int, n_windows int"
    runs = materialize(
        corpus.bodies().mapInArrow(
            partial(_split_runs_by_anchor, spell, window), schema
        )
    )
    n_runs = F.count("*")
    locality_key = F.min(F.xxhash64(*ROW_KEY, F.floor(F.col("start") / HOME_BYTES)))
    repeated_anchors = materialize(
        runs.groupBy("anchor")
        .agg(
            n_runs.alias("n_runs"),
            F.when(n_runs <= RARE_RUNS, locality_key)
            .otherwise(F.col("anchor"))
            .alias("home"),
        )
        .where("n_runs > 1")
    )
    end = F.col("start") + F.col("n_windows") + (window - 1)
    n_buckets = F.ceil(F.col("n_runs") / runs_per_shard)
    # Keep the runs of a frequent anchor separate so that periodic text does not merge into one long passage.
    merge_key = F.when(F.col("n_runs") > RARE_RUNS, F.col("start")).otherwise(-1)
    run = F.struct(
        F.struct("home", n_buckets.alias("n_lanes"), merge_key).alias("route"),
        "start",
        end.alias("end"),
    )
    candidate_ranges = materialize(
        lookup_join(runs, repeated_anchors, ["anchor"], counted_in="n_runs")
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set(run)).alias("runs"))
        .select(*ROW_KEY, _merge_adjacent_runs(F.col("runs"), window).alias("passages"))
    )
    release(runs, repeated_anchors)
    release_shuffles(spark)

    def with_body(passage: Column) -> Column:
        return passage.withField(
            "body",
            F.substring(
                "whole", passage["start"] + 1, passage["end"] - passage["start"]
            ),
        )

    passages = materialize(
        corpus.join(candidate_ranges, "inner")
        .withColumn(
            "whole",
            evaluate_once(
                text_udf(spell, "binary")(text_bytes()) if spell else text_bytes()
            ),
        )
        .select(*ROW_KEY, F.inline(F.transform("passages", with_body)))
        .select(
            *ROW_KEY,
            "start",
            "body",
            F.unhex(F.sha2("body", 256)).alias("digest"),
            "home",
            "n_lanes",
        )
    )
    release(candidate_ranges)
    release_shuffles(spark)
    return passages


def _merge_adjacent_runs(runs: Column, window: int) -> Column:
    """Merge sorted runs that have the same `route` and no other window between them."""

    def is_boundary(left: Column, right: Column) -> Column:
        is_adjacent = right["start"] == left["end"] - window + 1
        return ~((left["route"] == right["route"]) & is_adjacent).eqNullSafe(True)

    def merge_runs(first: Column, last: Column) -> Column:
        return (
            first["route"]
            .withField("start", first["start"])
            .withField("end", last["end"])
        )

    first_runs = F.filter(
        runs, lambda run, index: is_boundary(F.get(runs, index - 1), run)
    )
    last_runs = F.filter(
        runs, lambda run, index: is_boundary(run, F.get(runs, index + 1))
    )
    return F.zip_with(first_runs, last_runs, merge_runs)


def _find_repeated_spans(
    passages: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the `spans` to remove from each document, omitting documents that have none."""
    search_results = materialize(
        passages.groupBy("home", "n_lanes", "digest", "body")
        .agg(F.count("*").alias("copies"))
        .withColumn("lane", F.xxhash64("home", F.pmod(F.xxhash64("digest"), "n_lanes")))
        .repartition("lane")
        .sortWithinPartitions("lane")
        .mapInArrow(
            partial(_search_shards, window, shard_bytes),
            from_arrow_schema(SEARCH_RESULTS_SCHEMA),
        )
    )
    cross_shard_spans = (
        search_results.select("meeting", "classes")
        .dropna()
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(
            partial(_find_cross_shard_repeats, window),
            from_arrow_schema(PASSAGE_SPANS_SCHEMA),
        )
    )
    merged = F.arrow_udf(_merge_span_lists, SPANS_TYPE)(
        F.sort_array(F.collect_set(F.struct("start", "end")))
    ).alias("spans")
    local_spans = search_results.select(*cross_shard_spans.columns).dropna()
    by_passage = materialize_and_release(
        local_spans.union(cross_shard_spans).groupBy("digest").agg(merged),
        search_results,
    )
    by_document = (
        lookup_join(
            passages.selectExpr(*ROW_KEY, "start AS base", "digest"),
            by_passage,
            ["digest"],
        )
        .select(*ROW_KEY, "base", F.inline("spans"))
        .withColumns(
            {bound: F.col("base") + F.col(bound) for bound in ("start", "end")}
        )
        .groupBy(*ROW_KEY)
        .agg(merged)
    )
    return materialize_and_release(by_document, by_passage)


def _split_runs_by_anchor(
    spell: TextEncoder, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each text's windows into runs that share an anchor. A run containing its anchor twice is emitted twice."""
    width = max(1, window * 5 // 8)
    byte_hashes = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA)
    for batch in chunk_batches_by_body_size(batches):
        data, offsets = flatten_bytes(spell(batch["body"]) if spell else batch["body"])
        # A text's valid window starts are the half-open range [offset, stop).
        stops = np.maximum(offsets[:-1], offsets[1:] - window + 1)
        boundaries = np.union1d(offsets, stops)
        block_runs = []
        for base in range(0, len(data) - window + 1, HASH_BLOCK):
            hashes = hash_ngrams(
                byte_hashes.take(data[base : base + HASH_BLOCK + window - 1]),
                window - width + 1,
            )
            minima = sliding_minima(hashes, width)
            local_boundaries = (
                boundaries[slice(*boundaries.searchsorted([base, base + len(minima)]))]
                - base
            )
            starts = np.union1d(run_starts(minima), local_boundaries)
            anchor_enters = hashes[width - 1 :] == minima
            enters_at_start = anchor_enters[starts]
            anchor_enters[starts] = False
            block_runs.append(
                (
                    starts + base,
                    minima[starts],
                    enters_at_start,
                    np.logical_or.reduceat(anchor_enters, starts),
                )
            )
        if not block_runs:
            continue
        starts, anchors, enters_at_start, anchor_repeats = map(
            np.concatenate, zip(*block_runs)
        )
        # Merge runs that were split only by a block boundary.
        is_continuation = np.append(False, anchors[1:] == anchors[:-1]) & ~np.isin(
            starts, boundaries
        )
        run_offsets = np.flatnonzero(~is_continuation)
        anchor_repeats = np.logical_or.reduceat(
            anchor_repeats | (is_continuation & enters_at_start), run_offsets
        )
        starts = starts[run_offsets]
        anchors = anchors[run_offsets]
        lengths = np.diff(starts, append=len(data) - window + 1)
        row = offsets.searchsorted(starts, "right") - 1
        # Only periodic text has runs longer than `width` windows. These are emitted in parts.
        n_parts = -(-lengths // width)
        n_records = np.where(
            starts < stops[row], np.maximum(n_parts, 1 + anchor_repeats), 0
        )
        run = np.repeat(np.arange(len(starts)), n_records)
        part_offsets = (
            concat_ranges(np.zeros_like(n_records), n_records) % n_parts[run] * width
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(row[run]) for name in ROW_KEY},
                "anchor": anchors[run].view(np.int64),
                "start": (starts[run] - offsets[row[run]] + part_offsets).astype(
                    np.int32
                ),
                "n_windows": np.minimum(lengths[run] - part_offsets, width).astype(
                    np.int32
                ),
            }
        )


def _search_shards(
    window: int, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "lane"):
        # If every passage in an unsalted bucket has an exact duplicate, emit the passages whole and skip the search.
        buckets = batch["lane"].to_numpy()
        needs_search = np.isin(
            buckets,
            buckets[
                (batch["copies"].to_numpy() == 1) | (batch["n_lanes"].to_numpy() > 1)
            ],
        )
        duplicates = batch.filter(~needs_search)
        batch = batch.filter(needs_search)
        full_spans = [
            duplicates["digest"],
            np.zeros(len(duplicates), np.int32),
            pc.binary_length(duplicates["body"]),
        ]
        yield _to_search_results(
            pa.record_batch(full_spans, schema=PASSAGE_SPANS_SCHEMA)
        )

        _, offsets = flatten_bytes(batch["body"])
        bucket_starts = run_starts(batch["lane"].to_numpy())
        shard_ids = np.repeat(
            offsets[bucket_starts] // shard_bytes,
            np.diff(bucket_starts, append=len(batch)),
        )
        for part in run_slices(shard_ids):
            yield from _search_shard(batch[part], window)


def _search_shard(passages: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the spans repeated within the shard, then the window classes that may also occur in other buckets."""
    data, offsets = flatten_bytes(passages["body"])
    suffix_array = build_suffix_array(data)
    classes = np.cumsum(
        (compute_permuted_lcp(data, suffix_array) < window)[suffix_array],
        dtype=np.int32,
    )
    is_valid_start = np.ones(len(data), bool)
    is_valid_start[offsets[1:, None] - np.arange(1, window)] = False
    valid_ranks = np.flatnonzero(is_valid_start[suffix_array])
    starts = suffix_array[valid_ranks]
    classes = classes[valid_ranks]

    is_repeated = (
        np.repeat(passages["copies"].to_numpy() > 1, np.diff(offsets)) & is_valid_start
    )
    duplicates = np.flatnonzero(classes[1:] == classes[:-1])
    is_repeated[starts[duplicates]] = is_repeated[starts[duplicates + 1]] = True
    repeated_starts = np.flatnonzero(is_repeated)
    passage_idx = offsets.searchsorted(repeated_starts, "right") - 1
    spans = _windows_to_spans(
        passages["digest"], passage_idx, repeated_starts - offsets[passage_idx], window
    )
    yield _to_search_results(spans)

    is_salted = np.repeat(passages["n_lanes"].to_numpy() > 1, np.diff(offsets))
    if is_salted.any():
        salted = np.flatnonzero(is_salted[starts])
        yield _to_search_results(
            _pack_window_classes(
                passages, np.sort(starts[salted][run_starts(classes[salted])]), window
            )
        )


def _pack_window_classes(
    passages: pa.RecordBatch, starts: np.ndarray, window: int
) -> pa.RecordBatch:
    """Pack the windows at `starts` into `classes` for cross-shard comparison, one row per shuffle key (`meeting`)."""
    data, offsets = flatten_bytes(passages["body"])
    text, digests = memoryview(data), bytearray()
    for start in starts.tolist():
        digests += xxhash.xxh3_128_digest(text[start : start + window])
    passage_idx = offsets.searchsorted(starts, "right") - 1
    classes = np.empty(len(starts), WINDOW_CLASS_DTYPE)
    classes["high"], classes["low"] = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    classes["passage"], classes["start"] = (
        flatten_bytes(passages["digest"])[0].view("V32")[passage_idx],
        starts - offsets[passage_idx],
    )
    shuffle_keys = (
        passages["home"].to_numpy()[passage_idx]
        ^ classes["low"] % passages["n_lanes"].to_numpy()[passage_idx]
    )
    order = np.argsort(shuffle_keys, kind="stable")
    group_starts = run_starts(shuffle_keys[order])
    packed = to_binary_array(
        classes[order].view(np.uint8),
        np.append(group_starts, len(order)) * WINDOW_CLASS_DTYPE.itemsize,
    )
    return pa.record_batch(
        {"meeting": shuffle_keys[order[group_starts]], "classes": packed}
    )


def _find_cross_shard_repeats(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows reported by more than one bucket."""
    for batch in rebatch_by_group(batches, "meeting"):
        for group in run_slices(batch["meeting"].to_numpy()):
            classes = flatten_bytes(batch["classes"][group])[0].view(WINDOW_CLASS_DTYPE)
            order = np.lexsort((classes["low"], classes["high"]))
            duplicates = np.flatnonzero(
                (np.diff(classes["high"][order]) == 0)
                & (np.diff(classes["low"][order]) == 0)
            )
            repeated = classes[order[np.union1d(duplicates, duplicates + 1)]]
            digests, passage_idx = np.unique(repeated["passage"], return_inverse=True)
            order = np.lexsort((repeated["start"], passage_idx))
            yield _windows_to_spans(
                pa.array(digests.tolist(), pa.binary()),
                passage_idx[order],
                repeated["start"][order],
                window,
            )


def _windows_to_spans(
    digests: pa.Array, passage_idx: np.ndarray, starts: np.ndarray, window: int
) -> pa.RecordBatch:
    """Merge windows into spans. The input must be sorted by passage index, then by start within the passage."""
    positions = (passage_idx << 32) + starts
    first_windows = np.flatnonzero(np.diff(positions, prepend=-(2**32)) > window)
    spans = {
        "start": starts[first_windows],
        "end": np.maximum.reduceat(starts, first_windows) + window,
    }
    return pa.record_batch(
        {"digest": digests.take(passage_idx[first_windows]), **spans},
        schema=PASSAGE_SPANS_SCHEMA,
    )


def _to_search_results(batch: pa.RecordBatch) -> pa.RecordBatch:
    nulls = {
        field.name: pa.nulls(len(batch), field.type) for field in SEARCH_RESULTS_SCHEMA
    }
    return pa.record_batch(nulls | dict(zip(batch.column_names, batch.columns)))


def _merge_span_lists(spans: pa.Array) -> pa.Array:
    """Merge adjacent or overlapping spans in each list. Each list must be sorted by start."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return _merge_flat_spans(
        starts, ends, lengths_to_offsets(spans.value_lengths().to_numpy())
    )


def _merge_flat_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    row_base = offsets_to_parent_indices(offsets) << 32
    running_max_end = np.maximum.accumulate(row_base + ends)
    first_spans = np.flatnonzero(
        row_base + starts > np.append(-1, running_max_end[:-1])
    )
    merged = pa.StructArray.from_arrays(
        [starts[first_spans], np.maximum.reduceat(ends, first_spans)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(first_spans.searchsorted(offsets), merged)


def _encode_words(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    return to_binary_array(words.hashes().astype(WORD_CODE_DTYPE), words.offsets)


def _merge_word_spans(
    min_words: int, texts: pa.Array, byte_spans: pa.Array, code_spans: pa.Array
) -> pa.Array:
    """Convert the whole words in each text's `code_spans` to byte offsets and merge them with its `byte_spans`."""
    span_lists = []
    code_size = WORD_CODE_DTYPE.itemsize
    for text, row_byte_spans, row_code_spans in zip(
        python_values(texts), byte_spans.to_pylist(), code_spans.to_pylist()
    ):
        spans = [(span["start"], span["end"]) for span in row_byte_spans or []]
        if row_code_spans:
            boundaries = np.flatnonzero(
                np.diff(
                    is_space(np.frombuffer(text, np.uint8)), prepend=True, append=True
                )
            )
            runs = (
                (-(-span["start"] // code_size), span["end"] // code_size)
                for span in row_code_spans
            )
            spans += [
                (boundaries[2 * start], boundaries[2 * end - 1])
                for start, end in runs
                if end - start >= min_words
            ]
        span_lists.append(sorted(spans))
    starts, ends = (
        np.array([span for spans in span_lists for span in spans], np.int32)
        .reshape(-1, 2)
        .T
    )
    return _merge_flat_spans(
        starts, ends, lengths_to_offsets([len(spans) for spans in span_lists])
    )


def _remove_spans(
    min_words: int | None,
    cut_words: bool,
    texts: pa.Array,
    spans: pa.Array,
    code_spans: pa.Array | None = None,
) -> pa.Array:
    """Remove the spans from each text and return `REMOVAL_RESULT_TYPE` rows.

    `kept_bytes` and `kept_text` are null when equal to the input, which avoids sending most texts back to the JVM.
    """
    no_spans = pa.nulls(len(texts))
    code_spans = no_spans if code_spans is None else code_spans
    spans = _merge_word_spans(
        min_words, texts, spans, code_spans if cut_words else no_spans
    )
    word_spans = _merge_word_spans(
        min_words, texts, no_spans, no_spans if cut_words else code_spans
    )
    kept_bytes, kept_texts = [], []
    for segments in _iter_retained_segments(texts, spans):
        is_unchanged = len(segments) == 1
        text = "".join(segment.decode(errors="ignore") for segment in segments)
        kept_bytes.append(None if is_unchanged else b"".join(segments))
        kept_texts.append(
            None if is_unchanged and text.encode() == segments[0] else text
        )
    kept_arrays = pa.array(kept_bytes, pa.binary()), pa.array(kept_texts, pa.string())
    return pa.StructArray.from_arrays(
        [spans, *kept_arrays, word_spans], REMOVAL_RESULT_TYPE.names
    )


def _iter_retained_segments(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    """Yield the segments before, between and after the sorted spans of each binary text."""
    starts, ends = (
        iter(field.to_numpy().tolist()) for field in spans.flatten().flatten()
    )
    for text, n_spans in zip(
        python_values(texts), spans.value_lengths().to_numpy().tolist()
    ):
        yield [
            text[start:end]
            for start, end in zip(
                [0, *islice(ends, n_spans)], [*islice(starts, n_spans), None]
            )
        ]
