"""Toxicity scoring based on fuzzy lexicon matching, with each hit weighted by its context.

The lexicon combines terms learned from labelled documents with any supplied by the caller. A hit is
downweighted inside quotation marks, on a quoted line or after a reporting word, and upweighted near "you". A text's
raw score (`evidence`) combines its highest-scoring window with its overall hit density, and is calibrated to a
probability by logistic regression on the labels.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    to_binary_array,
    chunk_batches_by_body_size,
    flatten_bytes,
    offsets_to_parent_indices,
    python_values,
    text_udf,
)
from tillroll.llm.corpus import Corpus, text_bytes
from tillroll.llm.lexicon import EDIT_LENGTHS, NO_TERM, LexiconAutomaton, Term
from tillroll.llm.training import MAX_EXAMPLES, build_training_examples
from tillroll.llm.words import TokenizedTexts, split_words
from tillroll.operators.joins import repartition_if_small
from tillroll.sources.scratch import materialize, materialize_with_metrics, release
from tillroll.validation import require_positive_int

# Punctuation treated as whitespace when tokenizing, and quotation marks that may start or end a token.
SEPARATORS = b",.;:?/\\()[]{}|_-"
OPENING_MARKS = "\"'“„‘«»"
CLOSING_MARKS = "\"'”“’»«"
# Cue words for reported speech and direct address in English, German, French and Spanish.
REPORTING_WORDS = """
    said says wrote writes called calls quoted quotes word words term terms slur insult
    sagte schrieb nannte zitiert wort begriff dit écrit traité mot terme dijo escribió llamó palabra término
""".split()
SECOND_PERSON_WORDS = (
    "you you're your yourself du dich dir tu toi vous tú eres usted".split()
)

QUOTED_FACTOR = 0.2
REPORTED_FACTOR = 0.4
ADDRESSED_FACTOR = 1.5
# Maximum distance from a hit to a quotation mark and to a cue word, and the sliding window size, all in words.
QUOTE_REACH, CUE_REACH, WINDOW_WORDS = 30, 5, 100

STEM_LENGTHS = (4, 5, 6, 7, 8)
# A stem must be a prefix of at least this many distinct words in toxic texts.
MIN_STEM_WORDS = 4
# A term's weight rises from 0 to 1 as its toxic-to-clean frequency ratio moves between these bounds.
WEAK_RATIO, STRONG_RATIO = 4.0, 50.0
# Each edit scales a spelling's expected frequency by this factor.
MISSPELLING_SHARE = 0.25
# Prior logistic intercept and slope (used as is without labels), and the strength of regularization towards them.
PRIOR_CURVE, PRIOR_PRECISION = (-4.0, 3.0), 0.1
EVIDENCE_BINS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity model.

    `weights[t, e]` is the weight of term t at edit distance e. `harmless` is an allowlist of words that never
    count as hits, even if they match a term.
    """

    terms: list[Term]
    weights: np.ndarray
    harmless: pa.Array
    automaton: LexiconAutomaton
    curve: tuple[float, float] = PRIOR_CURVE

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return the `evidence` score, total hit count and quoted or reported hit count for each binary text."""
        tokens, normalized_vocab = _tokenize(texts)
        term_ids, edits = self.automaton.match(normalized_vocab)
        is_match = (term_ids != NO_TERM) & ~python_values(
            pc.is_in(normalized_vocab, self.harmless)
        )
        weights = np.zeros(len(normalized_vocab))
        weights[is_match] = self.weights[term_ids[is_match], edits[is_match]]
        hits = np.flatnonzero((weights > 0)[tokens.codes])
        rows = tokens.offsets.searchsorted(hits, "right") - 1
        factors = _compute_context_factors(tokens, normalized_vocab, hits, rows)
        hit_scores = weights[tokens.codes[hits]] * factors

        # Sum in fixed point so that rounding does not depend on earlier texts in the batch.
        prefix_sums = np.append(0, np.cumsum(np.rint(hit_scores * 1e6)))
        window_ends = hits.searchsorted(
            np.minimum(hits + WINDOW_WORDS, tokens.offsets[rows + 1])
        )
        max_window_score = np.zeros(len(texts))
        np.maximum.at(
            max_window_score, rows, (prefix_sums[window_ends] - prefix_sums[:-1]) / 1e6
        )
        hit_density = np.bincount(rows, hit_scores, len(texts)) / (
            np.diff(tokens.offsets) / WINDOW_WORDS + 0.5
        )
        columns = {
            "evidence": np.log1p(max_window_score) + np.log1p(hit_density),
            "n_hits": np.bincount(rows, minlength=len(texts)),
            "n_quoted_hits": np.bincount(rows[factors < 1], minlength=len(texts)),
        }
        return pa.record_batch(columns).to_struct_array()


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    known_terms: Sequence[str] = (),
    max_terms: int = 20_000,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on labelled documents (1 = toxic, 0 = clean), using at most `max_examples` IDs.

    The model contains `known_terms`, the `max_terms` most discriminative words and stems, and an allowlist of up to
    `max_terms` benign words that match them. Null IDs and labels are ignored. Conflicting labels are resolved by
    majority vote, with ties treated as toxic. Unless both classes are present, only `known_terms` are used.
    """
    require_positive_int("max_terms", max_terms)
    examples = build_training_examples(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    vocabulary, totals = materialize_with_metrics(
        examples.mapInArrow(_count_word_usage, "word string, context long, clean long")
        .groupBy("word")
        .agg(F.count_distinct("context").alias("toxic"), F.sum("clean").alias("clean")),
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
        n_common=F.count_if(F.expr("toxic + clean > 3")),
    )
    has_both_classes = bool(totals["toxic"] and totals["clean"])
    prior_odds = totals["toxic"] / totals["clean"] if has_both_classes else 1.0
    learned_terms = (
        _select_discriminative_terms(vocabulary, prior_odds, totals["n_common"])
        .limit(max_terms)
        .collect()
        if has_both_classes
        else []
    )

    terms = [
        *(Term(text.lower()) for text in known_terms),
        *(Term(row.text, row.is_stem) for row in learned_terms),
    ]
    automaton = LexiconAutomaton(terms)
    toxic_counts = np.array(
        [*[math.inf] * len(known_terms), *(row.toxic for row in learned_terms)]
    )
    toxic_counts = toxic_counts[:, None] * MISSPELLING_SHARE ** np.arange(
        len(EDIT_LENGTHS) + 1
    )
    allowlist, clean_counts = _find_benign_matches(
        vocabulary, automaton, toxic_counts.shape, prior_odds, max_terms
    )
    release(vocabulary)
    ratios = toxic_counts / (clean_counts + 1) / prior_odds
    weights = np.clip(
        np.log(ratios / WEAK_RATIO) / math.log(STRONG_RATIO / WEAK_RATIO), 0, 1
    )
    model = ToxicityModel(terms, weights, allowlist, automaton)
    return (
        replace(model, curve=_fit_logistic_calibration(examples, model))
        if has_both_classes
        else model
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `toxicity_score` (0 to 1), `n_hits` and `n_quoted_hits`, overwriting any columns with those names.

    The score depends only on the full text, so identical texts score the same. Null or empty texts have no hits and
    get the minimum score. All rows are preserved, including duplicates, and no shuffle is required.
    """
    corpus = Corpus(docs, text=text_col)
    evidence_df = (
        repartition_if_small(corpus.rows)
        .withColumn("found", _assess_text(model, text_bytes()))
        .select("*", "found.*")
    )
    intercept, slope = model.curve
    score = 1 / (1 + F.exp(-intercept - slope * F.col("evidence")))
    return corpus.restore(
        evidence_df.withColumn("toxicity_score", score),
        "toxicity_score",
        "n_hits",
        "n_quoted_hits",
    )


def _assess_text(model: ToxicityModel, body: Column) -> Column:
    return text_udf(model.assess, "evidence double, n_hits long, n_quoted_hits long")(
        body
    )


def _tokenize(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array]:
    """Return the tokens and their normalized vocabulary: lowercased, punctuation trimmed, and empty for numbers."""
    decoded = pa.array(
        [text.decode(errors="replace") for text in python_values(texts)], pa.string()
    )
    # Treat lines starting with '>' as if they were enclosed in quotation marks.
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(decoded, r"(?m)^> *(.*\S)", r'"\1"')
    )
    space_delimited = data.tobytes().translate(
        bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
    )
    tokens = split_words(
        to_binary_array(np.frombuffer(space_delimited, np.uint8), offsets), lower=True
    )
    trimmed = pc.utf8_trim(
        tokens.vocabulary.view(pa.string()),
        string.punctuation + OPENING_MARKS + CLOSING_MARKS + "¡¿…",
    )
    return tokens, pc.if_else(pc.utf8_is_digit(trimmed), "", pc.utf8_lower(trimmed))


def _compute_context_factors(
    tokens: TokenizedTexts,
    normalized_vocab: pa.Array,
    hits: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Return a weight multiplier for each hit, based on nearby quotation marks and cue words in the same text."""
    raw_vocab = tokens.vocabulary.view(pa.string())

    def get_cue_distances(
        is_cue: pa.Array, count_self_as_prev: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        cues = np.concatenate(
            [[-np.inf], np.flatnonzero(python_values(is_cue)[tokens.codes]), [np.inf]]
        )
        next_indices = cues.searchsorted(
            hits, "right" if count_self_as_prev else "left"
        )
        prev_cue = cues[next_indices - 1]
        next_cue = cues[next_indices]
        return (
            np.where(prev_cue >= tokens.offsets[rows], hits - prev_cue, np.inf),
            np.where(next_cue < tokens.offsets[rows + 1], next_cue - hits, np.inf),
        )

    # A standalone quotation mark was split off after a full stop or comma, so treat it as a closing mark.
    since_open, _ = get_cue_distances(
        pc.match_substring_regex(raw_vocab, f"^[{OPENING_MARKS}].|^«"),
        count_self_as_prev=True,
    )
    since_close, until_close = get_cue_distances(
        pc.match_substring_regex(raw_vocab, f"[{CLOSING_MARKS}]!*$")
    )
    is_quoted = (
        (since_open <= QUOTE_REACH)
        & (since_open < since_close)
        & (until_close <= QUOTE_REACH)
    )
    reporting_distance, _ = get_cue_distances(
        pc.is_in(normalized_vocab, pa.array(REPORTING_WORDS))
    )
    second_person_distance = np.minimum(
        *get_cue_distances(pc.is_in(normalized_vocab, pa.array(SECOND_PERSON_WORDS)))
    )
    conditions = [
        is_quoted,
        (reporting_distance <= CUE_REACH)
        & (reporting_distance < second_person_distance),
        second_person_distance <= CUE_REACH,
    ]
    return np.select(
        conditions, [QUOTED_FACTOR, REPORTED_FACTOR, ADDRESSED_FACTOR], 1.0
    )


def _count_word_usage(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts for clean texts, excluding quoted or reported speech, and word context hashes for toxic texts.

    Counting distinct contexts keeps benign words in a heavily duplicated toxic text out of the lexicon.
    """
    for batch in chunk_batches_by_body_size(batches):
        tokens, normalized_vocab = _tokenize(batch["body"])
        positions = np.arange(len(tokens.codes))
        rows = offsets_to_parent_indices(tokens.offsets)
        is_toxic = (batch["label"].to_numpy() >= 0.5)[rows]
        is_unquoted = (
            _compute_context_factors(tokens, normalized_vocab, positions, rows) >= 1
        )
        n_clean = np.bincount(
            tokens.codes[~is_toxic & is_unquoted], minlength=len(normalized_vocab)
        )
        clean_codes = np.flatnonzero(n_clean)
        yield pa.record_batch(
            {
                "word": normalized_vocab.take(clean_codes),
                "context": pa.nulls(len(clean_codes), pa.int64()),
                "clean": n_clean[clean_codes],
            }
        )

        hashes = tokens.hashes().view(np.int64)
        positions = positions[is_toxic]
        prev_hashes = hashes[np.maximum(positions - 1, tokens.offsets[rows[positions]])]
        next_hashes = hashes[
            np.minimum(positions + 1, tokens.offsets[rows[positions] + 1] - 1)
        ]
        words = normalized_vocab.take(tokens.codes[positions])
        yield pa.record_batch(
            {
                "word": words,
                "context": 3 * prev_hashes + next_hashes,
                "clean": np.zeros_like(positions),
            }
        )


def _select_discriminative_terms(
    vocabulary: DataFrame, prior_odds: float, n_common: int
) -> DataFrame:
    """Return words and stems significantly overrepresented in toxic texts, by descending log-likelihood ratio.

    `prior_odds` is the ratio of the total toxic count to the total clean count. The significance threshold grows
    with `n_common` to correct for multiple comparisons.
    """
    stems = [
        F.when(F.length("word") > n, F.struct(F.substring("word", 1, n), F.lit(True)))
        for n in STEM_LENGTHS
    ]
    candidates = F.array_compact(
        F.array(F.struct(F.concat("word"), F.lit(False)), *stems)
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    base_rate = prior_odds / (1 + prior_odds)
    log_likelihood_ratio = sum(
        count * F.log(F.greatest(count, F.lit(1)) / ((toxic + clean) * expected_rate))
        for count, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    return (
        vocabulary.filter("word != ''")
        .select(F.inline(candidates).alias("text", "is_stem"), "toxic", "clean")
        .groupBy("text", "is_stem")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.count_if(toxic > 0).alias("n_words"),
        )
        .filter(~F.col("is_stem") | (F.col("n_words") >= MIN_STEM_WORDS))
        .filter(
            (toxic > 2 * WEAK_RATIO * prior_odds * (clean + 1))
            & (log_likelihood_ratio >= math.log(n_common + 1))
        )
        .orderBy(log_likelihood_ratio.desc(), "text", "is_stem")
    )


def _find_benign_matches(
    vocabulary: DataFrame,
    automaton: LexiconAutomaton,
    shape: tuple[int, int],
    prior_odds: float,
    max_words: int,
) -> tuple[pa.Array, np.ndarray]:
    """Return the benign words that match a term, and clean counts of other matches by term and edit distance (0-2).

    Words seen only once are never classed as benign, since they serve as a proxy for unseen words in new texts.
    """

    @F.arrow_udf("term long, edits long")
    def match_terms(words: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(automaton.match(words), ["term", "edits"])

    matched = (
        vocabulary.filter("clean > 0")
        .withColumn("match", match_terms("word"))
        .select("*", "match.*")
    )
    matched = materialize(matched.filter(F.col("term") != NO_TERM))
    is_benign = (F.col("clean") > 1) & (
        F.col("toxic") < WEAK_RATIO * prior_odds * F.col("clean")
    )
    benign_rows = (
        matched.filter(is_benign)
        .orderBy(F.desc("clean"), "word")
        .limit(max_words)
        .select("word")
        .collect()
    )
    clean_counts = np.zeros(shape)
    for term_id, edits, count in (
        matched.filter(~is_benign)
        .groupBy("term", "edits")
        .agg(F.sum("clean"))
        .collect()
    ):
        clean_counts[term_id, edits] = count
    release(matched)
    return pa.array([word for word, in benign_rows], pa.string()), clean_counts


def _fit_logistic_calibration(
    examples: DataFrame, model: ToxicityModel
) -> tuple[float, float]:
    """Fit a logistic regression of the label on binned evidence using damped Newton steps. Return (intercept, slope)."""
    binned = (
        F.round(_assess_text(model, F.col("body"))["evidence"] * EVIDENCE_BINS)
        / EVIDENCE_BINS
    )
    histogram = (
        examples.select(binned.alias("evidence"), "label")
        .groupBy("evidence")
        .agg(F.sum("label"), F.count("*"))
    )
    evidence, n_toxic, n_total = np.array(sorted(histogram.collect())).T
    design = np.column_stack([np.ones_like(evidence), evidence])
    coefficients = np.array(PRIOR_CURVE)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (n_toxic - n_total * probs) - PRIOR_PRECISION * (
            coefficients - PRIOR_CURVE
        )
        hessian = design.T * (
            n_total * probs * (1 - probs)
        ) @ design + PRIOR_PRECISION * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / (1 + np.abs(step).max())
    return float(coefficients[0]), float(max(coefficients[1], 0))
