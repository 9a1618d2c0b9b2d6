from __future__ import annotations

import json
import os
import random
import tracemalloc
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import generate_prose
from tillroll.llm.bpe import (
    CHUNK_BYTES,
    Tokenizer,
    decode_ids,
    encode_texts,
    round_trip,
)

WHITESPACE = [" ", "  ", "\n", "\xa0", "\x85", "\x1c"]
TEXT_FRAGMENTS = [
    *WHITESPACE,
    "'s",
    "'LL",
    "aaa",
    "Σ",
    "İ",
    "e\u0301",
    "ß",
    "12",
    "!!!",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    return Tokenizer.load(request.param), tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{request.param}"
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    tokenizer, reference = both
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(["skipped", *texts], pa.binary())[1:])
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize(
    "pieces",
    [
        "acgt",
        "abcdefghijklmnopqrstuvwxyz",
        ["a" * 301, "o" * 70, "h", "t", "the"],
        ["-" * 333, "=", ".", "!!"],
        "語言模型é",
    ],
)
def test_very_long_words_match_reference_tokenizer(both, pieces):
    tokenizer, reference = both
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(pieces, k=length))[:length]
        for length in (3, 70, 300, 2_000, 200_000)
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert tokenizer.encode(pa.array(texts, pa.binary())).to_pylist() == expected


def test_handles_edge_case_rows_and_column_name_collisions(frame, both):
    tokenizer, reference = both
    texts = [
        None,
        "",
        " ",
        "Twice",
        "Twice",
        "a" * 5001,
        generate_prose(1, 3000).replace(" ", ""),
        generate_prose(2, 100_000),
    ]
    docs = frame(
        [(text, "mine", "old") for text in texts],
        "text string, ids string, token_ids string",
    )
    actual = decode_ids(encode_texts(docs, tokenizer), tokenizer).collect()
    assert Counter((row.text, row.ids) for row in actual) == Counter(
        (text, "mine") for text in texts
    )
    assert sorted(round_trip(docs, tokenizer).collect(), key=str) == sorted(
        actual, key=str
    )
    for row in actual:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded_text == reference.decode(
            row.token_ids, skip_special_tokens=False
        )


def test_skips_unknown_ids_and_handles_empty_input(frame):
    tokenizer = Tokenizer.load("byte_bpe_50k.json")
    ids_df = frame(
        [(1, None), (2, [64, None, -1, 10**6, 65])], "n int, token_ids array<int>"
    )
    assert [
        row.decoded_text for row in decode_ids(ids_df, tokenizer).orderBy("n").collect()
    ] == ["", "ab"]
    assert (
        decode_ids(
            encode_texts(frame([], "text string"), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_unsupported_options_are_rejected():
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    )
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Tokenizer(config)


def test_peak_memory_is_bounded_with_many_distinct_words():
    tokenizer = Tokenizer.load("word_bpe_49k.json")
    reference = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    # Generate synthetic words from random letters so that duplicates are rare.
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("etaoinshrdlu  ", k=4096))
        for _ in range(CHUNK_BYTES // 3 // 4096)
    ]
    text_array = pa.array(texts, pa.binary())
    tracemalloc.start()
    try:
        decoded = tokenizer.decode(ids := tokenizer.encode(text_array))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert ids.to_pylist() == expected
    assert decoded.to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )
    assert peak_bytes < 15 * text_array.nbytes
