"""Predefined queries that run the corpus operators over full tables and return reports that are easy to compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe,
    exact_repeats,
    fuzzy_passages,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    top_k,
    toxicity,
)
from tillroll.llm.corpus import text_bytes
from tillroll.llm.tables import read_corpus_table
from tillroll.llm.training import in_fold

TOKENIZER_FILE = "word_bpe_49k.json"
# Classification threshold: scores at or above this predict label 1.
MIN_SCORE = 0.3
# (number of folds, index of the held-out fold)
QUALITY_HOLDOUT = (5, 0)
TOXICITY_HOLDOUT = (4, 2)
# A repeated span of at least this many words counts as a passage, regardless of its length in bytes.
PASSAGE_WORDS = 50


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, with a digest of the rest.

    A repeated 50-word passage may be too short to remove, so `n_passage_bytes` counts the bytes in all such passages.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    cleaned = exact_repeats.remove_repeats(
        docs, min_words=PASSAGE_WORDS, cut_words=False
    )
    n_passage_bytes = F.aggregate(
        "word_spans",
        F.lit(0),
        lambda total, span: total + (span["end"] - span["start"]),
    )
    n_bytes = F.length(text_bytes()).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        n_passage_bytes.cast("long").alias("n_passage_bytes"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents by word bigram Jaccard similarity of at least 0.8, and flag the one to keep in each group."""
    settings = near_duplicates.NearDuplicateSettings(shingle_words=2)
    return near_duplicates.find_near_duplicate_groups(
        read_corpus_table(spark, sf_dir, "documents"), settings
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have an exact or near duplicate in an earlier document."""
    cleaned = fuzzy_passages.remove_fuzzy_passages(
        read_corpus_table(spark, sf_dir, "documents")
    )
    n_passages = F.size("passages").cast("long").alias("n_passages")
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed_words",
        n_passages,
        "passages",
        F.col("kept_text").alias("text"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the corpus at its original size with smoothed source weights, returning one row per sample."""
    mixed = mixing.mix_sources(read_corpus_table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "source", *mixing.MIX_COLUMNS)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbors of every 50th embedding by inner product, quantizing vectors in steps of 1/256."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings").withColumn(
        "vector", top_k.quantise("embedding", 256)
    )
    return top_k.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT asked.vec_id AS query_id, vectors.vec_id, list_dot_product(asked.vector, vectors.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) asked JOIN vectors ON asked.vec_id != vectors.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word, symbol and repeat counts, and whether it passes its language and source's rules."""
    return quality_rules.evaluate_quality_rules(
        read_corpus_table(spark, sf_dir, "documents")
    )


QUALITY_RULE_COUNTS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS gram
    FROM placed WINDOW w AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, place FROM windows WHERE gram IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_id, gram) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_id)
"""


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and of the decoded text."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return bpe.round_trip(docs, bpe.Tokenizer.load(TOKENIZER_FILE), packed=True).select(
        "doc_id",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    model = quality_classifier.fit_quality_model(
        docs, read_training_labels(spark, sf_dir, QUALITY_HOLDOUT)
    )
    return _select_predictions(
        quality_classifier.score_quality(docs, model), "quality_score", QUALITY_HOLDOUT
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on 75% of the labels."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, read_training_labels(spark, sf_dir, TOXICITY_HOLDOUT)
    )
    scored = toxicity.score_toxicity(docs, model)
    return _select_predictions(
        scored, "toxicity_score", TOXICITY_HOLDOUT, "n_hits", "n_quoted_hits"
    )


def read_training_labels(
    spark: SparkSession, sf_dir: str, holdout: tuple[int, int]
) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_corpus_table(spark, sf_dir, "labels").filter(
        ~in_fold(F.col("doc_id"), *holdout)
    )


def _select_predictions(
    scored: DataFrame, score_col: str, holdout: tuple[int, int], *extra_cols: str
) -> DataFrame:
    return scored.select(
        "doc_id",
        in_fold(F.col("doc_id"), *holdout).alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= MIN_SCORE).cast("int").alias("predicted"),
        *extra_cols,
    )
