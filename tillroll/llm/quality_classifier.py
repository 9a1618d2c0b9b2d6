"""A quality classifier: kernel ridge regression over document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training solves a linear
system of fixed size. Each task accumulates the normal equations for its partition and Spark sums the results.
Only that system and a histogram of scores are collected, regardless of the number of examples.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import chunk_batches_by_body_size, python_values, text_udf
from tillroll.llm.corpus import Corpus, text_bytes
from tillroll.llm.training import MAX_EXAMPLES, build_training_examples
from tillroll.llm.words import hash_ngrams, mix64, split_words
from tillroll.operators.joins import repartition_if_small
from tillroll.sources.scratch import materialize_with_metrics, release
from tillroll.validation import require_positive_int

# Each class's fraction of a text is a statistic: uppercase, digits, punctuation, "!" and "?", other symbols.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
N_STATISTICS = 8 + len(CHARACTER_CLASSES)
# Repeated words are counted within windows of this size, since any long text repeats most of its words.
WINDOW_WORDS = 100
MIN_SCALE = 0.05
SCORE_BINS = 200


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel, plus an intercept.

    The features are noise far from the training data, so statistics are clipped to [`lowest`, `highest`].
    """

    lowest: np.ndarray
    highest: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (
            np.clip(statistics, self.lowest, self.highest) @ self.frequencies
            + self.phases
        )
        features = np.cos(angles) * np.sqrt(2 / len(self.phases))
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` for the `features`, and an isotonic calibration curve from raw scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        raw_scores = self.features(compute_document_statistics(texts)) @ self.weights
        return pa.array(np.interp(raw_scores, self.knots, self.probabilities))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    n_features: int = 384,
    bandwidth: float = 3.0,
    ridge: float = 0.1,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the model on labeled documents (1 for good, 0 for bad), using at most `max_examples` ids.

    `bandwidth` is the kernel width in standard deviations of the statistics. Null ids and labels are
    ignored, and conflicting labels are averaged. If all labels are equal, every text scores that value;
    if there are no labeled documents, every text scores 0.5.
    """
    require_positive_int("n_features", n_features)
    labeled_texts = build_training_examples(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    statistic_cols = [F.col("statistics")[index] for index in range(N_STATISTICS)]
    examples, metrics = materialize_with_metrics(
        labeled_texts.mapInArrow(
            _compute_example_statistics, "statistics array<double>, label double"
        ),
        lowest=F.array(
            *(F.coalesce(F.min(column), F.lit(0.0)) for column in statistic_cols)
        ),
        highest=F.array(
            *(F.coalesce(F.max(column), F.lit(0.0)) for column in statistic_cols)
        ),
        scale=F.array(
            *(
                F.greatest(F.stddev_pop(column), F.lit(MIN_SCALE))
                for column in statistic_cols
            )
        ),
    )
    rng = np.random.default_rng(seed)
    frequencies = (
        rng.normal(size=(N_STATISTICS, n_features))
        / (bandwidth * np.array(metrics["scale"]))[:, None]
    )
    phases = rng.uniform(0, 2 * np.pi, n_features)
    features = FourierFeatures(
        np.array(metrics["lowest"]), np.array(metrics["highest"]), frequencies, phases
    )

    system = np.zeros((n_features + 1, n_features + 2))
    partial_sums = examples.mapInArrow(
        partial(_compute_normal_equations, features), "place long, values array<double>"
    )
    for index, values in (
        partial_sums.groupBy("place")
        .agg(Summarizer.sum(array_to_vector("values")))
        .collect()
    ):
        system[index] = values.toArray()
    inverse = np.linalg.inv(system[:, :-1] + ridge * np.eye(n_features + 1))
    weights = inverse @ system[:, -1]

    histogram = (
        examples.mapInArrow(
            partial(_leave_one_out_scores, features, weights, inverse),
            "raw double, label double",
        )
        .groupBy(F.floor(F.col("raw") * SCORE_BINS))
        .agg(F.sum("raw"), F.sum("label"), F.count("*"))
        .collect()
    )
    release(examples)
    return QualityModel(
        features, weights, *fit_isotonic_curve(row[1:] for row in sorted(histogram))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace `quality_score`, the probability from 0 to 1 that the text is high quality.

    The score depends only on the full text, so identical texts score the same. Null text is scored as empty.
    All rows are preserved, including duplicates, and nothing is shuffled.
    """
    corpus = Corpus(docs, text=text_col)
    return corpus.restore(_add_quality_score(corpus, model), "quality_score")


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged."""
    corpus = Corpus(docs, text=text_col)
    return corpus.restore(
        _add_quality_score(corpus, model).filter(F.col("quality_score") >= min_score)
    )


def _add_quality_score(corpus: Corpus, model: QualityModel) -> DataFrame:
    return repartition_if_small(corpus.rows).withColumn(
        "quality_score", text_udf(model.score, "double")(text_bytes())
    )


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute `N_STATISTICS` length, repetition and character class statistics for each binary text."""
    words = split_words(texts, lower=True)
    trigrams = hash_ngrams(mix64(words.codes.astype(np.uint64)), 3)
    class_masks = np.array(
        [
            [chr(byte) in char_class for byte in range(256)]
            for char_class in CHARACTER_CLASSES
        ],
        float,
    )
    sizes = np.zeros((len(texts), 3))
    ratios = np.zeros((len(texts), N_STATISTICS - 3))
    for row, text in enumerate(python_values(texts)):
        start, end = words.offsets[row : row + 2].tolist()
        if not (n_words := end - start):
            continue
        codes = words.codes[start:end]
        lines = [line for line in text.split(b"\n") if line.strip()]
        distinct_lines = set(lines)
        sizes[row] = n_words, len(text) / n_words, n_words / len(lines)
        ratios[row, :5] = (
            _count_adjacent_duplicates(codes) / n_words,
            _count_adjacent_duplicates(
                np.sort(np.arange(n_words) // WINDOW_WORDS << 32 | codes)
            )
            / n_words,
            _count_adjacent_duplicates(np.sort(trigrams[start : max(start, end - 2)]))
            / n_words,
            1 - len(distinct_lines) / len(lines),
            1 - sum(map(len, distinct_lines)) / sum(map(len, lines)),
        )
        ratios[row, 5:] = (
            class_masks
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / len(text)
        )
    return np.column_stack([np.log1p(sizes), np.sqrt(ratios)])


def _count_adjacent_duplicates(values: np.ndarray) -> int:
    return np.count_nonzero(values[1:] == values[:-1])


def fit_isotonic_curve(
    bins: Iterable[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm.

    `bins` holds (sum of scores, sum of labels, count) in ascending score order. Returns the mean score and
    mean label of each pool; both are non-decreasing.
    """
    pools: list[np.ndarray] = []
    for sums in bins:
        pool = np.array(sums, float)
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, label_sums, counts = np.array(pools or [(0.0, 0.5, 1.0)]).T
    return score_sums / counts, label_sums / counts


def _compute_example_statistics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches_by_body_size(batches):
        yield pa.record_batch(
            {
                "statistics": _to_list_array(
                    compute_document_statistics(batch["body"])
                ),
                "label": batch["label"],
            }
        )


def _compute_normal_equations(
    features: FourierFeatures, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of the augmented matrix [X'X | X'y] for one partition."""
    system = sum(
        x.T @ np.column_stack([x, y])
        for x, y in _iter_design_matrices(features, batches)
    )
    if np.ndim(system):
        yield pa.record_batch(
            {"place": np.arange(len(system)), "values": _to_list_array(system)}
        )


def _leave_one_out_scores(
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each example's leave-one-out score, so that calibration does not use overfitted scores."""
    for x, y in _iter_design_matrices(features, batches):
        leverage = np.einsum("ij,ij->i", x @ inverse, x)
        yield pa.record_batch(
            {
                "raw": np.clip((x @ weights - leverage * y) / (1 - leverage), 0, 1),
                "label": y,
            }
        )


def _iter_design_matrices(
    features: FourierFeatures, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        yield features(
            batch["statistics"].flatten().to_numpy().reshape(-1, N_STATISTICS)
        ), batch["label"].to_numpy()


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
