"""Remove passages that are exact or near duplicates of text in an earlier document, using seed-chain-align.

1. Short *seeds* are the minimizers of a text's word n-grams. Long seeds are its *spans* (the `stretches` column):
   consecutive passage-length windows that share an *anchor*, the minimum hash of their long n-grams.
2. `first_holders` matches each occurrence of a seed to the first one in the corpus. A passage shared by a million
   documents therefore produces a million matches instead of one per pair.
3. Identical windows have the same anchor. Where an anchor's spans differ, such as at passage boundaries, every
   window in the first occurrence of each span becomes a seed. This ensures every duplicate window is matched.
4. The matches for each document-source pair are chained in order, with gap penalties.
5. Each chain fetches only the surrounding source words and is aligned in its own document's partition.
6. This resolves most duplicates cheaply. For the remaining words, `edited_passages` searches all earlier documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillroll.llm.batches import (
    to_binary_array,
    chunk_batches_by_body_size,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    python_values,
    concat_ranges,
    run_starts,
    text_udf,
)
from tillroll.llm.chaining import (
    Match,
    align_chain,
    chain_matches,
    merge_matches,
    drop_nested_passages,
)
from tillroll.llm.corpus import MAX_ID, ROW_KEY, Corpus, text_bytes
from tillroll.llm.edited_passages import PASSAGE, SOURCE_KEY, with_edited_passages
from tillroll.llm.first_holders import (
    SEED_BLOCKS_SCHEMA,
    match_first_occurrences,
    build_seed_block,
)
from tillroll.llm.words import (
    count_words,
    hash_ngrams,
    mix64,
    sliding_minima,
    split_words,
)
from tillroll.operators.joins import lookup_join, repartition_if_small
from tillroll.sources.scratch import (
    materialize,
    release_shuffles,
    materialize_and_release,
)
from tillroll.validation import require_positive_int, require_fraction

IS_FIRST_OCCURRENCE = "id = source_id AND text_hash = source_hash"
CHAINS_TYPE = "array<array<struct<start: int, source_start: int, length: int>>>"
REMOVAL_RESULT_TYPE = pa.struct(
    {
        "passages": pa.list_(PASSAGE),
        "n_words": pa.int64(),
        "n_removed_words": pa.int64(),
        "kept_text": pa.string(),
    }
)
WORD_PATTERN = re.compile(rb"\S+")


@dataclass(frozen=True)
class PassageSettings:
    """Matching thresholds: a passage needs at least `min_words` words, with a `min_identity` fraction unedited.

    It must begin and end with `seed_words` unchanged words. The other settings tune the fast first pass, which picks
    one n-gram of `minimizer_words` words in every `seed_spacing` and aligns up to `margin` words beyond a chain.
    """

    min_words: int = 50
    min_identity: float = 0.8
    minimizer_words: int = 6
    seed_spacing: int = 20
    margin: int = 128

    def __post_init__(self) -> None:
        require_fraction("min_identity", self.min_identity)
        for name in ("min_words", "minimizer_words", "seed_spacing", "margin"):
            require_positive_int(name, getattr(self, name))

    @cached_property
    def reach(self) -> int:
        """The length of two `min_words` segments plus the maximum number of edits allowed between them."""
        return (
            math.ceil(2 * self.min_words / self.min_identity)
            if self.min_identity
            else 2**30
        )

    @cached_property
    def seed_words(self) -> int:
        """The longest exact match, in words, guaranteed in every passage regardless of where its edits fall."""
        lengths = np.arange(self.min_words, 2 * self.min_words + 2)
        n_edits = np.floor(lengths * (1 - self.min_identity) + 1e-9)
        return max(1, int(np.ceil((lengths - n_edits) / (n_edits + 1)).min()))


def remove_fuzzy_passages(
    docs: DataFrame,
    settings: PassageSettings = PassageSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the passages that each text shares with a document of a lower ID, keeping the first occurrence.

    Words are split on ASCII whitespace, and A-Z are lowercased for comparison. Adds these columns, replacing any
    with the same name:

    - `passages`: each passage's word range (end exclusive), source document, source range and identity score
    - `n_words`, `n_removed_words`
    - `kept_text`: the text with those passages removed, or the original text if there are none

    Null or blank texts have no words and are unchanged. Rows with the same ID are ordered by text hash, and null
    IDs sort last. Rows with the same ID and text are treated as one document and get the same result.
    Duplicates within a document are kept. Empty input returns an empty result.
    """
    corpus = Corpus(docs, doc_id=id_col, text=text_col)
    matches = match_first_occurrences(
        corpus.bodies().mapInArrow(
            partial(_build_seed_blocks, settings), SEED_BLOCKS_SCHEMA
        )
    )
    release_shuffles(docs.sparkSession)
    sources = _build_candidate_sources(corpus, matches)
    release_shuffles(docs.sparkSession)
    window_matches = match_first_occurrences(
        _build_window_seeds(sources, settings.min_words)
    )
    chains = materialize_and_release(
        _build_chains(matches.union(window_matches)), matches, window_matches
    )
    doc_chains = materialize_and_release(
        _with_source_words(chains, sources, settings.margin), chains, sources
    )
    release_shuffles(docs.sparkSession)
    passages = (
        _find_passages(corpus, doc_chains, settings)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("passage").alias("found"))
    )
    cleaned = text_udf(_clean_texts, from_arrow_type(REMOVAL_RESULT_TYPE))(
        text_bytes(), "found"
    )
    result = (
        repartition_if_small(corpus.join(passages, "left"))
        .withColumn("cleaned", cleaned)
        .select("*", "cleaned.*")
    )
    result = result.withColumn("kept_text", F.coalesce("kept_text", "text"))
    return corpus.restore(result, "passages", "n_words", "n_removed_words", "kept_text")


def _find_passages(
    corpus: Corpus, doc_chains: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return each `passage` aligned from the chains, plus any they missed. Releases the materialized `doc_chains`."""
    hashed_docs = (
        corpus.bodies()
        .withColumn("body", text_udf(_hash_words, "binary")("body"))
        .dropDuplicates(ROW_KEY)
    )
    aligned = text_udf(
        partial(_align_texts, settings), from_arrow_type(pa.list_(PASSAGE))
    )("body", "chains")
    docs_with_chains = repartition_if_small(
        hashed_docs.join(doc_chains.hint("shuffle_hash"), ROW_KEY, "left")
    )
    texts = materialize_and_release(
        docs_with_chains.select(*ROW_KEY, "body", aligned.alias("passages")), doc_chains
    )
    release_shuffles(texts.sparkSession)
    return with_edited_passages(texts, settings)


def _build_candidate_sources(corpus: Corpus, matches: DataFrame) -> DataFrame:
    """Return each candidate source's hashed `words` and the multi-variant spans (`stretches`) that first occur in it."""
    source_keys = (
        matches.where(~F.expr(IS_FIRST_OCCURRENCE)).select(*SOURCE_KEY).distinct()
    )
    candidates = materialize(
        matches.where(IS_FIRST_OCCURRENCE)
        .select(*ROW_KEY, F.struct("start", "length").alias("stretch"))
        .union(source_keys.withColumn("stretch", F.lit(None)))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("stretch").alias("stretches"))
    )
    words = text_udf(_hash_words, "binary")(text_bytes()).alias("words")
    sources = (
        corpus.join(candidates, "inner")
        .select(*ROW_KEY, words, "stretches")
        .dropDuplicates(ROW_KEY)
    )
    return materialize_and_release(sources, candidates)


def _build_window_seeds(sources: DataFrame, min_words: int) -> DataFrame:
    """Build seed blocks from the windows in each source's `stretches`."""
    sources_with_spans = sources.where("size(stretches) > 0").withColumnRenamed(
        "words", "body"
    )
    return sources_with_spans.mapInArrow(
        partial(_windows, min_words), SEED_BLOCKS_SCHEMA
    )


def _build_chains(matches: DataFrame) -> DataFrame:
    """Return one row per `chain` of matches between a document and a source."""
    return (
        matches.where(~F.expr(IS_FIRST_OCCURRENCE))
        .groupBy(*ROW_KEY, *SOURCE_KEY)
        .agg(F.collect_set(F.struct(*Match._fields)).alias("matches"))
        .select(
            *ROW_KEY,
            *SOURCE_KEY,
            F.explode(F.arrow_udf(_chain_match_lists, CHAINS_TYPE)("matches")).alias(
                "chain"
            ),
        )
    )


def _with_source_words(chains: DataFrame, sources: DataFrame, margin: int) -> DataFrame:
    """Collect `chains` per document, each with a slice of its source's hashed `words` starting at `offset`."""
    last_match = F.element_at("chain", -1)
    offset = F.greatest(F.col("chain")[0]["source_start"] - margin, F.lit(0))
    n_words = last_match["source_start"] + last_match["length"] + margin - offset
    words = F.substring("words", 4 * offset + 1, 4 * n_words)
    chain_with_words = F.struct(
        "source_id", offset.alias("offset"), words.alias("words"), "chain"
    )
    return (
        lookup_join(chains, sources.toDF(*SOURCE_KEY, "words", "stretches"), SOURCE_KEY)
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list(chain_with_words)).alias("chains"))
    )


def _build_seed_blocks(
    settings: PassageSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches_by_body_size(batches):
        words = split_words(batch["body"], lower=True)
        hashes = words.hashes()
        seed_sets = (
            select_seeds(settings, hashes, words.offsets)
            for select_seeds in (_select_minimizers, _split_windows_by_anchor)
        )
        yield build_seed_block(
            batch, words.offsets, *map(np.concatenate, zip(*seed_sets))
        )


def _select_minimizers(
    settings: PassageSettings, hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select the n-grams with the minimum hash in any window of `seed_spacing` consecutive n-grams of a text."""
    length = settings.minimizer_words
    spacing = settings.seed_spacing
    ngram_hashes = hash_ngrams(hashes, length)
    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - length - spacing + 2, 0)
    )
    minima = np.zeros(len(ngram_hashes) + spacing - 1, np.uint64)
    minima[window_starts + spacing - 1] = sliding_minima(ngram_hashes, spacing)[
        window_starts
    ]
    # An n-gram is a minimizer if its hash equals the largest minimum of the windows that contain it.
    starts = np.flatnonzero(~sliding_minima(~minima, spacing) == ngram_hashes)
    # Hashes tie in periodic text; keeping one per `spacing` words is enough.
    bin_starts = (
        starts - (starts - offsets[offsets.searchsorted(starts, "right") - 1]) % spacing
    )
    starts = starts[
        _sorted_union(run_starts(ngram_hashes[starts]), run_starts(bin_starts))
    ]
    return (
        starts,
        np.full(len(starts), length),
        ngram_hashes[starts],
        np.zeros(len(starts), np.uint64),
    )


def _split_windows_by_anchor(
    settings: PassageSettings, hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split each text's windows into spans of at most `seed_spacing` windows that share an anchor."""
    window_size = settings.min_words
    spacing = min(settings.seed_spacing, settings.min_words)
    n_windows = np.maximum(np.diff(offsets) - window_size + 1, 0)
    starts = concat_ranges(offsets[:-1], n_windows)
    anchors = sliding_minima(hash_ngrams(hashes, window_size - spacing + 1), spacing)[
        starts
    ]
    boundaries = _sorted_union(run_starts(anchors), lengths_to_offsets(n_windows))
    position_in_span = (
        concat_ranges(np.zeros_like(boundaries[1:]), np.diff(boundaries)) % spacing
    )
    span_starts = np.flatnonzero(position_in_span == 0)
    variants = np.add.reduceat(
        mix64(
            hash_ngrams(hashes, window_size)[starts] + position_in_span.view(np.uint64)
        ),
        span_starts,
    )
    return (
        starts[span_starts],
        np.diff(span_starts, append=len(starts)) + window_size - 1,
        anchors[span_starts],
        variants,
    )


def _windows(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches_by_body_size(batches):
        packed, byte_offsets = flatten_bytes(batch["body"])
        words = mix64(packed.view(np.uint32).astype(np.uint64))
        offsets = byte_offsets // 4
        span_starts, lengths = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        n_windows = lengths - min_words + 1
        starts = concat_ranges(
            span_starts
            + np.repeat(offsets[:-1], batch["stretches"].value_lengths().to_numpy()),
            n_windows,
        )
        hashes = hash_ngrams(words, min_words)[starts]
        span_indices = offsets_to_parent_indices(lengths_to_offsets(n_windows))
        # A span of periodic text repeats the same window many times; the first and last occurrences cover the rest.
        order = np.lexsort((hashes, span_indices))
        group_starts = _sorted_union(
            run_starts(hashes[order]), run_starts(span_indices)
        )
        endpoints = _sorted_union(order[group_starts], order[group_starts - 1])
        variants = np.zeros(len(endpoints), np.uint64)
        yield build_seed_block(
            batch,
            offsets,
            starts[endpoints],
            np.full(len(endpoints), min_words),
            hashes[endpoints],
            variants,
        )


def _sorted_union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sorted union of two arrays. Avoids `np.union1d`, whose hash table is many times slower than a sort."""
    combined = np.sort(np.concatenate([left, right]))
    return combined[run_starts(combined)]


def _iter_match_lists(match_lists: pa.Array) -> Iterator[list[Match]]:
    matches = map(
        Match, *(field.to_numpy().tolist() for field in match_lists.flatten().flatten())
    )
    return (
        list(islice(matches, n))
        for n in match_lists.value_lengths().to_numpy().tolist()
    )


def _chain_match_lists(match_lists: pa.Array) -> pa.Array:
    chains = [
        chain_matches(merge_matches(matches))
        for matches in _iter_match_lists(match_lists)
    ]
    return pa.array(
        chains,
        pa.list_(pa.list_(pa.struct([(name, pa.int32()) for name in Match._fields]))),
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    """Hash each word to four bytes, which is enough because a word is compared with only a few others."""
    words = split_words(texts, lower=True)
    return to_binary_array(words.hashes().astype(np.uint32), words.offsets)


def _align_texts(
    settings: PassageSettings, bodies: pa.Array, chain_lists: pa.Array
) -> pa.Array:
    *source_fields, matches = chain_lists.flatten().flatten()
    chains = zip(
        *(python_values(field).tolist() for field in source_fields),
        _iter_match_lists(matches),
    )
    results = []
    for packed, n_chains in zip(
        *map(python_values, (bodies, chain_lists.value_lengths().fill_null(0)))
    ):
        words = np.frombuffer(packed, np.uint32)
        passages = (
            passage
            for chain in islice(chains, n_chains)
            for passage in _align_source_chain(settings, words, *chain)
        )
        results.append(drop_nested_passages(passages))
    return pa.array(results, pa.list_(PASSAGE))


def _clean_texts(texts: pa.Array, passage_lists: pa.Array) -> pa.Array:
    """Remove the matched passages from each text. `kept_text` is null if nothing was removed."""
    results = []
    for text, n_words, candidates in zip(
        python_values(texts), count_words(texts).to_pylist(), passage_lists.to_pylist()
    ):
        passages = drop_nested_passages(
            tuple(passage.values()) for passage in candidates or []
        )
        results.append((passages, n_words, *_remove_passages(text, passages)))
    return pa.array(results, REMOVAL_RESULT_TYPE)


def _align_source_chain(
    settings: PassageSettings,
    doc_words: np.ndarray,
    source_id: int,
    source_offset: int,
    source_words: bytes,
    chain: list[Match],
) -> Iterator[tuple]:
    doc_offset = max(0, chain[0].start - 2 * settings.margin)
    doc_slice = memoryview(
        doc_words[doc_offset : chain[-1].start + chain[-1].length + 2 * settings.margin]
    )
    matches = [
        Match(start - doc_offset, source_start - source_offset, length)
        for start, source_start, length in chain
    ]
    for alignment in align_chain(
        matches,
        doc_slice,
        memoryview(source_words).cast("I"),
        settings.min_identity,
        settings.min_words,
    ):
        source = (
            None if source_id == MAX_ID else source_id,
            alignment.source_start + source_offset,
            alignment.source_end + source_offset,
        )
        yield alignment.start + doc_offset, alignment.end + doc_offset, *source, alignment.identity


def _remove_passages(text: bytes, passages: list[tuple]) -> tuple[int, str | None]:
    """Remove the passages and their trailing whitespace, returning the removed word count and the remaining text."""
    if not passages:
        return 0, None
    word_starts = [word.start() for word in WORD_PATTERN.finditer(text)] + [len(text)]
    segments = [text[: word_starts[0]]]
    n_removed = 0
    prev_end = 0
    for start, end, *_ in passages:
        start = max(start, prev_end)
        segments.append(text[word_starts[prev_end] : word_starts[start]])
        n_removed, prev_end = n_removed + end - start, end
    return n_removed, b"".join([*segments, text[word_starts[prev_end] :]]).decode(
        errors="replace"
    )
