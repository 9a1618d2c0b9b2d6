from __future__ import annotations

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import replace_random_words, generate_prose
from tillroll.llm.exact_repeats import remove_repeats
from tillroll.llm.suffix_array import compute_permuted_lcp, build_suffix_array

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abaabab"]), max_size=60
).map(b"".join)


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=60) | REPETITIVE_BYTES)
def test_suffix_array_and_lcp_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [text[start:] for start in suffix_array]
    expected = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected


def brute_force_remove_repeats(rows, window):
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[start : start + window]
        for data in encoded_texts
        for start in range(len(data) - window + 1)
    )
    for (doc_id, _), data in zip(rows, encoded_texts):
        removal_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if window_counts[data[start : start + window]] > 1:
                removal_mask[start : start + window] = True
        n_spans = sum(is_removed for is_removed, _ in groupby(removal_mask.tolist()))
        yield doc_id, n_spans, np.frombuffer(data, np.uint8)[~removal_mask].tobytes()


def assert_matches_brute_force(frame, rows, window, **options):
    actual = remove_repeats(
        frame(rows, "doc_id long, text string"), window, **options
    ).collect()
    assert Counter(
        (row.doc_id, len(row.removed_spans), bytes(row.kept_bytes)) for row in actual
    ) == Counter(brute_force_remove_repeats(rows, window))


def test_edge_case_documents_match_brute_force(frame):
    min_length_repeat = "".join(random.Random(0).choices("abcdefgh", k=400))
    text_to_split = generate_prose(2, 150)
    long_text = generate_prose(3, 60_000)
    texts = [
        *(None, "", "short", "short"),
        *(
            f"<{min_length_repeat}>",
            f"[{min_length_repeat}]",
            f"({min_length_repeat[:399]})",
        ),
        *(text_to_split[:300], text_to_split[300:600], text_to_split),
        *(
            "abc" * 134,
            "abc" * 133 + "ab",
            "xyz" * 135,
            "é" * 40_000,
            "q" * 400,
            "r" * 401,
        ),
        *(
            long_text,
            replace_random_words(long_text[:30_000], 40, 1),
            generate_prose(4, 90) + "|" + generate_prose(4, 90),
        ),
    ]
    duplicate_text = generate_prose(5, 100)
    assert_matches_brute_force(
        frame,
        [
            *enumerate(texts),
            (None, generate_prose(6, 100)),
            (None, long_text[9:900]),
            (4, generate_prose(7, 99)),
            (50, duplicate_text),
            (50, duplicate_text),
        ],
        400,
    )


@pytest.mark.parametrize("window", [1, 12])
def test_frequent_passages_match_brute_force_across_shards(
    frame, without_broadcasts, window
):
    rng = random.Random(window)

    def generate_noise():
        return "".join(rng.choices("abcd", k=rng.randint(0, 14)))

    rows = [
        (
            doc_id,
            generate_noise()
            + "the same old passage"
            + generate_noise()
            + chr(0x400 + doc_id // 7),
        )
        for doc_id in range(600)
    ]
    assert_matches_brute_force(frame, [*rows, (600, "~")], window, shard_bytes=1000)


def test_overlapping_passages_do_not_cause_window_self_matches(frame):
    near_duplicates = [
        replace_random_words(generate_prose(i // 5, 300), 12, i) for i in range(100)
    ]
    assert_matches_brute_force(frame, list(enumerate(near_duplicates)), 100)


def test_respects_utf8_boundaries_and_preserves_other_columns(frame):
    rows = [
        (1, "aé-common-äb", "x", "y", 3),
        (2, "cũ-common-öd", "x", "y", 4),
        (3, None, None, None, None),
    ]
    docs = frame(
        rows, "doc_id long, text string, spans string, kept_text string, `a.b` int"
    )
    result_df = remove_repeats(docs, 8).orderBy("doc_id")
    assert result_df.columns == [
        "doc_id",
        "text",
        "spans",
        "a.b",
        "removed_spans",
        "kept_bytes",
        "kept_text",
    ]
    assert [(row.kept_text, row.spans, row["a.b"]) for row in result_df.collect()] == [
        ("ab", "x", 3),
        ("cd", "x", 4),
        (None,) * 3,
    ]


def test_empty_table(frame):
    assert_matches_brute_force(frame, [], 400)
