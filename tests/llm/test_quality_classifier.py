from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import generate_prose
from tillroll.llm.quality_classifier import (
    compute_document_statistics,
    filter_by_quality,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)

SCHEMA = "doc_id long, text string"
LABELS = "doc_id long, quality int"


def make_example(seed):
    """Generate synthetic prose, corrupted in one of three ways when `seed` is odd."""
    text = generate_prose(seed, 60 + seed % 90)
    corrupted = {
        1: text.upper().replace(" ", "!! "),
        3: text.replace(" ", " | "),
        5: (text[:40] + "\n") * 20,
    }
    return corrupted.get(seed % 6, text)


@pytest.fixture(scope="module")
def model(frame):
    docs_df = frame(
        [
            *((doc_id, make_example(doc_id)) for doc_id in range(300)),
            (300, None),
            (None, "x"),
        ],
        SCHEMA,
    )
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(300)),
        (0, 1),
        (1, None),
        (None, 1),
        (300, 0),
        (999, 1),
    ]
    return fit_quality_model(docs_df, frame(labels, LABELS), max_examples=250)


def test_classifies_unseen_documents(frame, model):
    docs_df = frame(
        [(doc_id, make_example(doc_id), "mine") for doc_id in range(1000, 1200)],
        SCHEMA + ", quality_score string",
    )
    filtered_rows = filter_by_quality(docs_df, model, 0.3).collect()
    assert sorted((row.doc_id, row.quality_score) for row in filtered_rows) == [
        (doc_id, "mine") for doc_id in range(1000, 1200, 2)
    ]


def test_edge_case_texts_get_valid_probabilities(frame, model):
    rows = [
        (1, None),
        (2, ""),
        (3, make_example(0)),
        (3, make_example(0)),
        (4, generate_prose(1, 200_000)),
        (5, "\n"),
    ]
    scores = [
        row.quality_score
        for row in score_quality(frame(rows, SCHEMA), model).orderBy("doc_id").collect()
    ]
    assert len(scores) == 6 and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[2] == scores[3] > 0.9 and scores[4] > 0.3


def test_statistics_are_batch_independent():
    texts = pa.array([make_example(seed) for seed in range(12)], pa.binary())
    assert (
        compute_document_statistics(texts)[5:] == compute_document_statistics(texts[5:])
    ).all()


def test_isotonic_regression_pools_adjacent_violators():
    knots, probabilities = fit_isotonic_curve(
        [(0.1, 0, 1), (0.4, 2, 2), (0.6, 1, 2), (0.9, 1, 1)]
    )
    assert np.allclose(knots, [0.1, 0.25, 0.9]) and np.allclose(
        probabilities, [0, 0.75, 1]
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1)], 1.0), ([(1, 1), (1, 0)], 0.5)]
)
def test_predicts_constant_score_with_too_few_labels(frame, labels, score):
    docs_df = frame([(1, make_example(0)), (2, make_example(1))], SCHEMA)
    model = fit_quality_model(docs_df, frame(labels, LABELS))
    assert [row.quality_score for row in score_quality(docs_df, model).collect()] == [
        score
    ] * 2


def test_empty_table(frame):
    docs_df = frame([], SCHEMA)
    assert (
        score_quality(
            docs_df, fit_quality_model(docs_df, frame([(1, 1)], LABELS))
        ).collect()
        == []
    )
