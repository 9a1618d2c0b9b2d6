from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.texts import generate_prose
from tillroll.llm.quality_rules import filter_documents, evaluate_quality_rules

SCHEMA = "doc_id long, text string, lang string, source string"


def brute_force_quality_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return *counts, len(words) < 50 or 100 * n_repeated > 50 * len(words)


def test_counts_match_brute_force(frame):
    rng = random.Random(1)
    alphabet = [
        "a",
        "b",
        "😀",
        "#",
        "|",
        "\xa0",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\x0c",
        "\t",
    ]
    half_repeated = " ".join(
        [*(f"u{n}" for n in range(30)), *(f"r{n % 15}" for n in range(30))]
    )
    texts = [
        None,
        "",
        " \n \n",
        "a b",
        "a a a a",
        half_repeated,
        generate_prose(1, 49),
        generate_prose(1, 50),
        generate_prose(2, 50_000) + " x" * 9_999,
    ]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 400))) for _ in range(200)]
    rows = [(i % 100 or None, text, None, None) for i, text in enumerate(texts)]
    rows.append(rows[-1])
    actual = evaluate_quality_rules(frame(rows, SCHEMA)).collect()
    assert Counter(tuple(row[:7]) for row in actual) == Counter(
        (row[0], *brute_force_quality_metrics(row[1])) for row in rows
    )
    assert all(row.kept is False for row in actual if row.base_failed)


def test_outlier_thresholds_are_per_source_with_fallback_for_small_groups(
    frame, without_broadcasts
):
    def generate_code(seed):
        return generate_prose(seed, 80).replace(" ", "* ")

    rows = [(n, generate_prose(n, 80), "en", "news") for n in range(200)] + [
        (n, generate_code(n), "en", None) for n in range(200, 240)
    ]
    outliers = [
        (300, generate_code(1), "en", "news"),
        (301, generate_code(2), "en", "tiny"),
        (302, generate_code(3), None, "tiny"),
    ]
    docs_df = frame(
        [*rows, *outliers, (303, generate_prose(4, 80), None, "tiny")], SCHEMA
    ).selectExpr("*", "7 AS kept", "8 AS fences")
    results_df = evaluate_quality_rules(docs_df)
    assert {
        row.doc_id: row.failed_rules for row in results_df.collect() if not row.kept
    } == dict.fromkeys((300, 301, 302), ["symbols"])
    filtered_df = filter_documents(docs_df)
    assert filtered_df.columns == docs_df.columns and Counter(
        (row.kept, row.fences) for row in filtered_df.collect()
    ) == {(7, 8): 241}
    assert not re.search(
        "Python|Arrow|Pandas",
        filtered_df._jdf.queryExecution().optimizedPlan().toString(),
    )


def test_tables_without_an_eligible_document(frame):
    assert evaluate_quality_rules(frame([], SCHEMA)).collect() == []
    assert (
        evaluate_quality_rules(frame([(1, "short", "en", "a")], SCHEMA)).first().kept
        is False
    )
