"""Tests for the corpus-level queries and the preprocessing pipeline."""

from __future__ import annotations

import inspect
import os
import pkgutil
import re
import subprocess
import sys
from collections import Counter
from hashlib import sha256
from importlib import import_module

import numpy as np
import pytest
import tokenizers
from pyspark import cloudpickle

import corpus_pipeline
from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.llm import test_exact_repeats, test_near_duplicates
from tests.llm.texts import DOCUMENTS_SCHEMA, replace_random_words, generate_prose
from tillroll import llm
from tillroll.llm import queries
from tillroll.llm.corpus import Corpus
from tillroll.sources import scratch
from tillroll.sources.scratch import materialize


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(small) -> list[tuple[int, str]]:
    return (
        connect_duckdb(small).execute("SELECT doc_id, text FROM documents").fetchall()
    )


def test_rule_counts_and_nearest_vectors_match_reference_sql(spark, small):
    rule_results_df = queries.quality_rule_verdicts(spark, small)
    assert_matches_sql(
        rule_results_df.select(rule_results_df.columns[:7]),
        queries.QUALITY_RULE_COUNTS_SQL,
        small,
    )
    assert_matches_sql(
        queries.nearest_vectors(spark, small), queries.NEAREST_VECTORS_SQL, small
    )


def count_repeated_passage_bytes(texts: list[tuple[int, str]]) -> list[int]:
    """Count the bytes in each text's maximal word spans covered by 50-word n-grams that occur more than once."""
    encoded_texts = [text.encode() for _, text in texts]
    doc_ngrams = [
        [b" ".join(words[i : i + 50]) for i in range(len(words) - 49)]
        for words in map(bytes.split, encoded_texts)
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    byte_counts = []
    for data, ngrams in zip(encoded_texts, doc_ngrams):
        covered = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(50)
        }
        words = list(re.finditer(rb"\S+", data))
        starts = [words[i].start() for i in covered if i - 1 not in covered]
        ends = [words[i].end() for i in covered if i + 1 not in covered]
        byte_counts.append(sum(ends) - sum(starts))
    return byte_counts


def test_repeated_bytes_match_brute_force(spark, small, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            n_spans,
            sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, n_spans, kept_bytes) in zip(
            texts, test_exact_repeats.brute_force_remove_repeats(texts, 400)
        )
    ]
    expected = [
        (*row, n_bytes)
        for row, n_bytes in zip(
            expected, count_repeated_passage_bytes(texts), strict=True
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, small), expected)


def test_near_duplicates_match_brute_force(spark, small, texts):
    assert_same_rows(
        queries.near_duplicate_components(spark, small),
        test_near_duplicates.brute_force_duplicate_groups(texts, 2),
    )


def test_token_digests_match_reference_tokenizer(spark, small, texts):
    reference = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )

    def compute_digests(text: str) -> tuple:
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(sha256(payload).hexdigest() for payload in payloads)

    assert_same_rows(
        queries.token_digests(spark, small),
        [(doc_id, *compute_digests(text)) for doc_id, text in texts],
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_have_high_recall_on_holdout_set(spark, data_root, query, label):
    sf_dir = str(data_root / "sf0.1")
    true_labels = dict(
        connect_duckdb(sf_dir).execute(f"SELECT doc_id, {label} FROM labels").fetchall()
    )
    holdout_rows = [
        row
        for row in query(spark, sf_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted) for row in holdout_rows
    )
    # Allow for label noise: 5% of documents labelled toxic are junk text with no abusive words left.
    assert all(
        confusion_matrix[cls, cls] > 15 * confusion_matrix[cls, 1 - cls]
        for cls in (0, 1)
    )


def test_executor_classes_unpickle_without_package_installed(tmp_path):
    executor_classes = [
        member
        for module in pkgutil.iter_modules(llm.__path__, "tillroll.llm.")
        for member in vars(import_module(module.name)).values()
        if getattr(member, "__module__", None) == module.name
        and inspect.isclass(member)
        and member is not Corpus
    ]
    script = "import pickle, sys; sys.modules['tillroll'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_classes),
        cwd=tmp_path,
        check=True,
    )


def write_corpus(frame, sf_dir, docs, labels) -> str:
    frame(docs, DOCUMENTS_SCHEMA).write.parquet(str(sf_dir / "documents.parquet"))
    frame(labels, "doc_id long, quality int, toxic int").write.parquet(
        str(sf_dir / "labels.parquet")
    )
    return str(sf_dir)


def test_repeated_passages_under_400_bytes_are_reported_but_not_removed(
    spark, frame, tmp_path
):
    passage, short_passage = (
        " ".join(f"{letter}{i}" for i in range(n))
        for letter, n in (("é", 50), ("b", 49))
    )
    texts = [
        f"one {passage} two",
        f"three {passage}",
        f"four {short_passage} five",
        f"six {short_passage}",
        "",
        None,
    ]
    sf_dir = write_corpus(
        frame,
        tmp_path,
        [(doc_id, text, None, None, 0) for doc_id, text in enumerate(texts)],
        [],
    )
    expected = [
        (
            doc_id,
            len(data),
            0,
            0,
            sha256(data).hexdigest(),
            len(passage.encode()) * (doc_id < 2),
        )
        for doc_id, data in enumerate((text or "").encode() for text in texts)
    ]
    assert_same_rows(queries.repeated_bytes(spark, sf_dir), expected)


def test_each_pipeline_stage_produces_expected_output(spark, frame, tmp_path):
    passage = generate_prose(1000, 90)
    clean_texts = {doc_id: generate_prose(doc_id, 150) for doc_id in range(60)} | {
        59: generate_prose(59, 30_000)
    }
    clean_texts |= {
        61: clean_texts[1],
        62: replace_random_words(clean_texts[2], 1, 0),
        63: f"{generate_prose(63, 150)}<{passage}",
        64: f"{passage}>{generate_prose(64, 150)}",
    }
    clean_texts |= {65: passage, None: generate_prose(66, 150)}
    # Deliberately corrupt these texts to create low-quality examples.
    noisy_texts = {
        doc_id: generate_prose(doc_id, 150).upper().replace(" ", "!! ")
        for doc_id in range(100, 130)
    }
    rows = [
        (doc_id, text, None, "large" if (doc_id or 0) % 6 else None, 0)
        for doc_id, text in (clean_texts | noisy_texts).items()
    ]
    sf_dir = write_corpus(
        frame,
        tmp_path,
        [],
        [
            (doc_id, int(doc_id in clean_texts), 0)
            for doc_id in clean_texts | noisy_texts
        ],
    )

    docs = frame([*rows, rows[3]], DOCUMENTS_SCHEMA).selectExpr("*", "1 AS kept_text")
    stage_outputs = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, trimmed, mixed, encoded = stage_outputs

    assert all(
        tuple(rows[0].asDict()) == corpus_pipeline.COLUMNS
        for rows in stage_outputs[:-1]
    )
    assert Counter(row.doc_id for row in filtered) == Counter([*clean_texts, 3])
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        clean_texts.keys() - {61, 62}
    )
    trimmed_texts = {
        63: f"{generate_prose(63, 150)}<",
        64: f">{generate_prose(64, 150)}",
    }
    expected = {
        doc_id: (text, len(text))
        for doc_id, text in (clean_texts | trimmed_texts).items()
        if doc_id not in (61, 62, 65)
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in trimmed} == expected
    assert set(mixed) <= set(trimmed) and Counter(mixed) != Counter(trimmed)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)


@pytest.mark.parametrize("n_copies", [0, 2])
def test_pipeline_handles_null_text_empty_text_and_empty_input(
    spark, frame, tmp_path, n_copies
):
    docs = [
        (None,) * 5,
        (1, "", None, None, None),
        (2, "one text", None, None, None),
    ] * n_copies
    result_df = corpus_pipeline.run(spark, write_corpus(frame, tmp_path, docs, []))
    assert [(row.doc_id, row.n_tokens) for row in result_df.collect()] == [
        (2, 2)
    ] * bool(n_copies)


def test_pipeline_removes_repeated_50_word_passages_regardless_of_byte_length(
    spark, frame
):
    passage, short_passage = (
        " ".join(f"{letter}{i}" for i in range(n))
        for letter, n in (("é", 50), ("b", 49))
    )
    long_word = "".join(map(str, range(200)))
    multiline_passage = passage.replace(" ", "\n")
    cases = [
        (f"one {passage} two", "one  two"),
        (f" thrée\t{multiline_passage}", " thrée\t"),
        (f"{passage} four <{long_word}>", " four <>"),
        (f"({long_word})", "()"),
        *(
            (text, text)
            for text in (
                f"five {short_passage} six",
                f"seven {short_passage} eight",
                "",
                None,
            )
        ),
    ]
    rows = [
        (doc_id, text, None, None, 0)
        for doc_id, (text, _) in enumerate([*cases, (passage, "")])
    ]
    actual = (
        corpus_pipeline.cut_repeats(spark, frame(rows, DOCUMENTS_SCHEMA), "")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [expected for _, expected in cases]


def max_python_workers_per_task(node, n_ancestor_workers: int = 0) -> int:
    n_workers = (
        0
        if "Exchange" in node.nodeName()
        else n_ancestor_workers + bool(re.search("Python|InArrow", node.nodeName()))
    )
    children = map(node.children().apply, range(node.children().size()))
    return max(
        [
            n_workers,
            *(max_python_workers_per_task(child, n_workers) for child in children),
        ]
    )


def test_pipeline_uses_at_most_one_python_worker_per_task(
    spark, frame, tmp_path, monkeypatch
):
    worker_counts = []
    original_write = scratch._written

    def write_and_count_workers(df, *args):
        plan = df._jdf.queryExecution().executedPlan()
        worker_counts.append(
            max_python_workers_per_task(
                plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
            )
        )
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "_written", write_and_count_workers)
    docs = [
        (
            doc_id,
            f"{generate_prose(doc_id, 150)} {generate_prose(9, 90)}",
            None,
            None,
            0,
        )
        for doc_id in range(4)
    ]
    assert (
        corpus_pipeline.run(spark, write_corpus(frame, tmp_path, docs, [])).count() == 4
    )
    assert max(worker_counts) == 1
