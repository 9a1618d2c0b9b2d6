from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import generate_prose, words
from tillroll.llm import chaining, edited_passages, first_holders
from tillroll.llm.chaining import (
    GAP_COST,
    Match,
    chain_matches,
    edit_distance,
    merge_matches,
)
from tillroll.llm.fuzzy_passages import PassageSettings, remove_fuzzy_passages
from tillroll.llm.shared_seeds import hash_seeds


def gap_cost(prev, curr):
    gaps = (
        curr.start - prev.start - prev.length,
        curr.source_start - prev.source_start - prev.length,
    )
    return GAP_COST * sum(gaps) if min(gaps) >= 0 else float("inf")


@settings(deadline=None)
@given(
    st.lists(
        st.builds(Match, st.integers(0, 90), st.integers(0, 90), st.integers(1, 9)),
        min_size=1,
        max_size=25,
    )
)
def test_best_chain_matches_quadratic_search(matches):
    matches, scores = merge_matches(matches), []
    for match in matches:
        scores.append(
            match.length
            + max(
                [
                    0,
                    *(
                        score - gap_cost(prev, match)
                        for prev, score in zip(matches, scores)
                    ),
                ]
            )
        )
    chains = chain_matches(matches)
    assert sum(match.length for match in chains[0]) - sum(
        gap_cost(*pair) for pair in pairwise(chains[0])
    ) == max(scores)
    assert sorted(match for chain in chains for match in chain) == matches


@settings(deadline=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_edit_distance_matches_full_dp_table(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    assert edit_distance(left, right, at_most=7) == min(row[-1], 7)


def test_alignment_extension_matches_unpruned_search():
    rng = random.Random(1)
    for _ in range(5_000):
        alphabet, edit_rate = range(rng.choice([2, 5, 50])), rng.random() / 2
        original = rng.choices(alphabet, k=rng.randint(0, 60))
        edited = (
            (
                [x]
                if rng.random() > edit_rate
                else rng.choices(alphabet, k=rng.randint(0, 2))
            )
            for x in original
        )
        args = (
            original,
            [x for piece in edited for x in piece],
            rng.choice([0, 1, 2, chaining.PATIENCE]),
        )
        assert chaining._extend_alignment(*args) == chaining._align_prefixes(*args)


def cleaned(frame, rows):
    return (
        remove_fuzzy_passages(frame(rows, "doc_id long, text string"))
        .orderBy("doc_id", "text")
        .collect()
    )


def test_removes_duplicate_passages_and_preserves_other_text(frame):
    passage = words(1, 150)
    long_text = generate_prose(2, 50_000)
    edited = [
        *passage[:30],
        "new",
        *passage[30:70],
        *passage[72:110],
        "other",
        *passage[111:],
    ]
    texts = [
        f"{generate_prose(3, 40)} {' '.join(passage)} {generate_prose(4, 40)}",
        f"Head\n{' '.join(passage).replace('b', 'B')} tail",
        f"front {' '.join(edited)} back",
        f"fifty {' '.join(passage[:50])} words",
        f"only {' '.join(passage[60:109])} here",
        f"{' '.join(passage[:60])} {'unlike ' * 30}{' '.join(passage[90:])}",
        long_text,
        f"again {long_text}",
        generate_prose(5, 300) + " " + generate_prose(5, 300),
    ]
    actual = cleaned(frame, list(enumerate(texts)))
    expected = [
        texts[0],
        "Head\ntail",
        "front back",
        "fifty words",
        texts[4],
        "unlike " * 30,
        long_text,
        "again ",
        texts[8],
    ]
    assert [row.kept_text for row in actual] == expected
    assert [row.n_removed_words for row in actual] == [
        0,
        150,
        149,
        50,
        0,
        120,
        0,
        50_000,
        0,
    ]
    assert [tuple(span) for span in actual[2].passages] == [
        (1, 150, 0, 40, 190, 1 - 4 / 150)
    ]


def test_detects_passage_whose_ngrams_all_occur_in_earlier_documents(
    frame, without_broadcasts
):
    passage = words(1, 100)
    fragments = [
        f"{generate_prose(start + 9, 30)} {' '.join(passage[start : start + 40])}"
        for start in range(0, 70, 10)
    ]
    full_copies = [f"own{i} {' '.join(passage)} end{i}" for i in range(300)]
    actual = cleaned(frame, list(enumerate(fragments + full_copies)))
    assert [row.n_removed_words for row in actual] == [0] * (len(fragments) + 1) + [
        100
    ] * 299


def test_removes_every_window_seen_in_an_earlier_document(frame):
    rng, texts = random.Random(1), []
    for i in range(20):
        passage = words(i, 50 + i)
        # Earlier documents contain every 49-gram of the passage, but none of its 50-grams.
        texts += [passage[start : start + 49] for start in range(len(passage) - 48)]
        for _ in range(3):
            prefix, suffix = (
                words(rng.randrange(100, 10**6), rng.randint(0, 30)) for _ in range(2)
            )
            texts.append([*prefix, *passage, *suffix] * rng.randint(1, 2))
    texts += [
        ["ha"] * 55,
        ["ha"] * 3000,
        ["to", "and", "fro"] * 17,
        ["so", *["and", "fro", "to"] * 400],
    ]

    seen, n_docs_with_duplicates = set(), 0
    for text, row in zip(
        texts, cleaned(frame, list(enumerate(map(" ".join, texts)))), strict=True
    ):
        windows = [tuple(text[start : start + 50]) for start in range(len(text) - 49)]
        expected = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(50)
        }
        assert expected <= {
            pos for span in row.passages for pos in range(span.start, span.end)
        }
        assert windows or not row.passages
        seen.update(windows)
        n_docs_with_duplicates += bool(expected)
    assert n_docs_with_duplicates == 42


def test_handles_nulls_duplicate_rows_and_column_name_collisions(frame):
    text = generate_prose(1, 80)
    rows = [
        (None, text, "a", 1),
        (1, None, "b", 1),
        (2, "", None, 1),
        (3, text, "c", 1),
        (3, text, "c", 1),
        (4, text, "d", 1),
    ]
    actual_df = remove_fuzzy_passages(
        frame(rows, "doc_id long, text string, chains string, n_words int")
    ).orderBy("doc_id")
    assert [
        (row.chains, row.n_words, row.kept_text) for row in actual_df.collect()
    ] == [
        *(("a", 80, ""), ("b", 0, None), (None, 0, "")),
        *(("c", 80, text), ("c", 80, text), ("d", 80, "")),
    ]


def test_empty_table(frame):
    assert cleaned(frame, []) == []


def replace_words_at(passage, positions):
    """Return a copy of the passage with the words at `positions` replaced by synthetic tokens."""
    return [
        f"edit{pos}" if pos in positions else word for pos, word in enumerate(passage)
    ]


def test_detects_edited_copy_regardless_of_ngram_frequency_in_earlier_documents(
    frame, without_broadcasts
):
    texts, expected = [], []
    for n_copies in (1, 40):
        passage = words(n_copies, 100)
        fragments = [
            passage[start : start + 40] for start in range(0, 70, 10)
        ] * n_copies
        texts += [*fragments, passage, replace_words_at(passage, {33, 66})]
        expected += [0] * (len(fragments) + 1) + [100]
    assert [
        row.n_removed_words
        for row in cleaned(frame, list(enumerate(map(" ".join, texts))))
    ] == expected


def test_removes_copies_with_scattered_edits_at_or_above_identity_threshold(frame):
    rng, texts = random.Random(1), []
    edits = [
        (n, range(step - 1, n - 4, step))
        for n, step in [(60, 10), (100, 7), (54, 5), (399, 5)] * 10
    ]
    edits += [
        (n, rng.sample(range(4, n - 4), n // step))
        for n in (50, 60, 100)
        for step in (5, 7, 10, 20) * 20
    ]
    for i, (n_words, positions) in enumerate(edits):
        texts += [words(i, n_words), replace_words_at(words(i, n_words), positions)]
    actual = cleaned(frame, list(enumerate(map(" ".join, texts))))
    assert [row.n_removed_words for row in actual] == [
        n for n_words, _ in edits for n in (0, n_words)
    ]


def test_chains_short_matches_across_gaps_within_identity_threshold(frame):
    texts = []
    for i, n_inserted in enumerate([13, 22, 23]):
        passage = words(i, 90)
        texts += [
            passage,
            [*passage[:45], *(f"new{pos}" for pos in range(n_inserted)), *passage[45:]],
        ]
    passage = words(9, 110)
    texts += [passage, passage[:45] + passage[65:]]
    actual = cleaned(frame, list(enumerate(map(" ".join, texts))))
    assert [row.n_removed_words for row in actual] == [0, 103, 0, 112, 0, 0, 0, 90]
    assert [tuple(span) for span in actual[1].passages] == [
        (0, 103, 0, 0, 90, 1 - 13 / 103)
    ]


def test_shuffle_size_per_step_is_bounded_by_input_size(frame, shuffled_bytes):
    lines = [words(i, 10) for i in range(40)]
    texts = [
        " ".join(
            [
                *lines[i % 40],
                *words(100 + i, 34),
                *lines[i // 40],
                *words(5000 + i, 500),
            ]
        )
        for i in range(1600)
    ]
    assert [row.kept_text for row in cleaned(frame, list(enumerate(texts)))] == texts
    assert max(shuffled_bytes) < 3 * sum(map(len, texts))


def test_detects_edited_copies_across_waves(frame, monkeypatch):
    monkeypatch.setattr("tillroll.llm.shared_seeds.WAVE_WORDS", 1)
    monkeypatch.setattr("tillroll.llm.edited_passages.WAVE_BYTES", 1)
    texts = []
    for i in range(40):
        passage = words(i, 99)
        with_deletions = [word for pos, word in enumerate(passage) if pos % 6 != 4]
        texts += [
            passage,
            passage,
            passage,
            replace_words_at(passage, range(4, 95, 5)),
            with_deletions,
        ]
    actual = cleaned(frame, list(enumerate(map(" ".join, texts))))
    assert [row.n_removed_words for row in actual] == [0, 99, 99, 99, 83] * 40


def test_large_edit_distance_needs_few_word_comparisons(monkeypatch):
    comparisons = []

    class SpyWord(str):
        __hash__ = str.__hash__

        def __eq__(self, other):
            comparisons.append(other)
            return super().__eq__(other)

    left, right = (
        [SpyWord(char) for char in text]
        for text in ("a" * 100 + "b" * 300, "c" * 250 + "b" * 150)
    )
    assert edit_distance(left, right, at_most=400) == 250
    assert len(comparisons) < 10 * len(left)
    monkeypatch.setattr(chaining, "BIT_VECTOR_WORDS", 0)
    assert edit_distance(left, right, at_most=400) == 250


def test_pruning_does_not_change_alignments_of_periodic_text(monkeypatch):
    rng, options = random.Random(1), PassageSettings()

    def generate_hash_runs() -> bytes:
        """Generate synthetic word hashes with long runs of repeated values."""
        lengths = rng.choices([1, 3, 9, 18, 27, 42], k=9)
        return (
            np.repeat(rng.choices(range(1, 7), k=9), lengths)
            .astype(np.uint32)
            .tobytes()
        )

    def compare_to_source(text: bytes, source: bytes) -> list[tuple]:
        region = {
            "id": 2,
            "text_hash": 0,
            "offset": 0,
            "words": text,
            "anchors": hash_seeds(options, text),
        }
        return list(
            edited_passages._compare_regions_to_source(
                options, source, 1, pa.array([region])
            )
        )

    pairs = [(generate_hash_runs(), generate_hash_runs()) for _ in range(120)]
    actual = [compare_to_source(*pair) for pair in pairs]
    monkeypatch.setattr(
        edited_passages,
        "_is_alignable",
        lambda _, text, *args: np.ones(len(text) // 4, bool),
    )
    monkeypatch.setattr(chaining, "_can_bridge", lambda *_: True)
    assert actual == [compare_to_source(*pair) for pair in pairs]
    assert any(actual) and not all(actual)


def test_aligns_periodic_text_just_below_identity_threshold_in_linear_time(monkeypatch):
    wavefront_sizes = []
    original_wavefronts = chaining._wavefronts

    def spy_wavefronts(*texts):
        for wavefront in original_wavefronts(*texts):
            wavefront_sizes.append(len(wavefront))
            assert sum(wavefront_sizes) < 30 * len(source)
            yield wavefront

    monkeypatch.setattr(chaining, "_wavefronts", spy_wavefronts)
    source = list(range(30)) * 100
    text = replace_words_at(range(30), {4, 8, 12, 17, 21, 25, 29}) * 100
    chain = [Match(pos, pos, 4) for pos, word in enumerate(source) if word in (0, 13)]
    assert list(chaining.align_chain(chain, text, source, 0.8, 50)) == []
    assert list(chaining.align_chain(chain[99:100], text, source, 0.75, 50)) == [
        (0, 2987, 0, 2987, 99 * 7 + 3)
    ]


def test_prunes_only_pairs_covered_by_known_duplicate_spans(monkeypatch):
    rng = random.Random(2)
    options = PassageSettings()
    sources = []
    regions = []
    for doc_id in range(150):
        # Generate long runs of synthetic word hashes and mark the 55-word runs as already removed.
        run_hashes, lengths = rng.choices(range(1, 9), k=6), rng.choices(
            [1, 3, 9, 27, 42, 55], k=6
        )
        text, ends = np.repeat(run_hashes, lengths).astype(
            np.uint32
        ).tobytes(), 7 + np.cumsum(lengths)
        known_spans = [
            {"start": end - 55, "end": end, "source": doc_id % 3}
            for end in ends[np.array(lengths) == 55]
        ]
        region = {
            "id": doc_id,
            "text_hash": 0,
            "offset": 7,
            "words": text,
            "anchors": hash_seeds(options, text),
        }
        regions.append([region | {"cuts": known_spans}])
        source_hashes = np.repeat(
            rng.choices(range(1, 9), k=4), rng.choices([2, 9, 30, 45, 70], k=4)
        )
        sources.append(source_hashes.astype(np.uint32).tobytes())

    def merge_known_spans(region: dict, passages: list[tuple]) -> list[tuple]:
        return chaining.drop_nested_passages(
            [*passages, *((*span.values(), 900, 955, 1.0) for span in region["cuts"])]
        )

    actual = edited_passages._compare_batch(
        options, pa.array(sources), pa.array([1] * 150), pa.array(regions)
    )
    actual = [
        [tuple(match["passage"].values()) for match in row]
        for row in actual.to_pylist()
    ]
    monkeypatch.setattr(
        edited_passages,
        "_is_alignable",
        lambda _, text, *args: np.ones(len(text) // 4, bool),
    )
    monkeypatch.setattr(
        edited_passages, "_diagonals_left", lambda _, diagonals, *args: diagonals
    )
    n_pruned = 0
    for source, (region,), passages in zip(sources, regions, actual, strict=True):
        unpruned = [
            row[2]
            for row in edited_passages._compare_regions_to_source(
                options, source, 1, pa.array([region])
            )
        ]
        assert merge_known_spans(region, passages) == merge_known_spans(
            region, unpruned
        )
        n_pruned += len(unpruned) - len(passages)
    assert n_pruned and any(actual)


def test_matches_seeds_to_first_occurrence_across_blocks(spark):
    def make_block(ids: list[int], seeds: list[tuple]) -> pa.RecordBatch:
        texts = pa.record_batch({"id": ids, "text_hash": [0] * len(ids)})
        return first_holders.build_seed_block(
            texts, 100 * np.arange(len(ids) + 1), *np.array(seeds).T
        )

    blocks = [
        make_block(
            [9, 2],
            [
                (0, 6, -1, 0),
                (6, 6, 5, 0),
                (40, 6, 5, 0),
                (50, 50, 7, 1),
                (110, 6, -1, 0),
                (116, 6, 5, 0),
            ],
        ),
        make_block([4], [(3, 6, 5, 0), (20, 50, 7, 2), (30, 50, 8, 1)]),
    ]
    matches_df = first_holders.match_first_occurrences(
        spark.createDataFrame(pa.Table.from_batches(blocks))
    )
    assert sorted(
        map(tuple, matches_df.drop("text_hash", "source_hash").collect())
    ) == [
        *((4, 2, 3, 16, 6), (4, 4, 20, 20, 50)),
        *((9, 2, 0, 10, 12), (9, 2, 40, 16, 6), (9, 9, 50, 50, 50)),
    ]
