"""Tests for toxicity scoring. All insults, including misspellings, are synthetic test data."""

from __future__ import annotations

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import generate_prose, words
from tillroll.llm.lexicon import NO_TERM, LexiconAutomaton, Term
from tillroll.llm.toxicity import fit_toxicity_model, score_toxicity

SCHEMA = "doc_id long, text string"
LABELS = "doc_id long, toxic int"


@cache
def distance(one, other):
    if not one or not other:
        return len(one + other)
    costs = [
        distance(one[1:], other) + 1,
        distance(one, other[1:]) + 1,
        distance(one[1:], other[1:]) + (one[0] != other[0]),
    ]
    is_transposition = len(one) > 1 and one[:2] == other[1::-1]
    return min(costs + [distance(one[2:], other[2:]) + 1] * is_transposition)


@settings(deadline=None)
@given(
    st.lists(st.builds(Term, st.text("bcé", min_size=1, max_size=11), st.booleans())),
    st.lists(st.text("bcéx", max_size=12)),
)
def test_automaton_matches_brute_force(terms, candidates):
    candidates += [
        term.text[:2] + term.text[3:][::step] for term in terms for step in (1, -1)
    ]
    for word, term_id, n_edits in zip(
        candidates, *LexiconAutomaton(terms).match(pa.array(candidates, pa.string()))
    ):
        costs = {
            term: (
                1 - word.startswith(term.text)
                if term.is_stem
                else distance(word, term.text)
            )
            for term in terms
        }
        allowed = {term: cost for term, cost in costs.items() if cost <= term.max_edits}
        assert (
            allowed[terms[term_id]] == n_edits == min(allowed.values())
            if allowed
            else term_id == NO_TERM
        )


def classify_texts(frame, model, texts):
    scored_rows = (
        score_toxicity(frame(list(enumerate(texts)), SCHEMA), model)
        .orderBy("doc_id")
        .collect()
    )
    return {row.text: row.toxicity_score >= 0.3 for row in scored_rows}


@pytest.fixture(scope="module")
def given_lexicon(frame):
    return fit_toxicity_model(
        frame([], SCHEMA), frame([], LABELS), known_terms=["Nitwit", "blockhead"]
    )


def test_flags_misspelt_insults_and_ignores_quotations(frame, given_lexicon):
    toxic_texts = [
        "What a NITWIT!",
        "you n1tw17",
        "such a nitiwt",
        "utter blokheadd",
        'He said "no". You nitwit.',
        '"Hi" nitwit "ho"',
    ]
    benign_texts = [
        'She wrote "you nitwit, you blockhead." and left',
        "> you nitwit\nPlease stop.",
        "He called me a nitwit",
        "A kit",
    ]
    assert classify_texts(
        frame, given_lexicon, toxic_texts + benign_texts
    ) == dict.fromkeys(toxic_texts, True) | dict.fromkeys(benign_texts, False)


def test_handles_edge_case_rows_and_column_name_collisions(frame, given_lexicon):
    long_text = generate_prose(1, 200_000) + " you nitwit, you blockhead, you nitwit"
    rows = [
        (1, None, "a", 1),
        (2, "", "b", 1),
        (3, "nitwit", "c", 1),
        (3, "nitwit", "c", 1),
        (4, long_text, None, 1),
    ]
    actual = (
        score_toxicity(
            frame(rows, SCHEMA + ", evidence string, n_hits int"), given_lexicon
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.evidence, row.n_hits) for row in actual] == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
        ("c", 1),
        (None, 3),
    ]
    assert (
        0
        < actual[0].toxicity_score
        == actual[1].toxicity_score
        < 0.3
        < actual[4].toxicity_score
        < 1
    )
    assert score_toxicity(frame([], SCHEMA), given_lexicon).collect() == []


def test_learns_lexicon_despite_duplicates_and_similar_benign_words(frame):
    def make_example(seed, insults=("grobnik", "snarfle", "twerpish")):
        tokens = [*words(seed, 80), "snaffle"]
        if seed % 5 == 0:
            tokens[::30] = insults
        return " ".join(tokens)

    duplicate = make_example(0) + " with ordinary garden furniture"
    docs_df = frame(
        [
            (doc_id, make_example(doc_id) if doc_id < 300 else duplicate)
            for doc_id in range(340)
        ],
        SCHEMA,
    )
    labels = [
        *((doc_id, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(340)),
        (1, None),
        (None, 1),
        (2, 0),
    ]
    model = fit_toxicity_model(docs_df, frame(labels, LABELS))
    expected = {make_example(seed): seed % 5 == 0 for seed in range(1000, 1100)}
    expected |= {
        make_example(2000, ("grobnick", "snarlfe", "tw3rpish")): True,
        "ordinary garden furniture": False,
        "snaffle " * 9: False,
    }
    assert classify_texts(frame, model, list(expected)) == expected
