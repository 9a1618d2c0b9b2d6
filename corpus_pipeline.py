"""Corpus preprocessing: quality filtering, near and exact substring deduplication, source mixing and tokenisation.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except
the last return only `COLUMNS`. Document IDs may be null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, exact_repeats, mixing, near_duplicates, quality_classifier
from tillroll.llm.queries import (
    MIN_SCORE,
    PASSAGE_WORDS,
    QUALITY_HOLDOUT,
    TOKENIZER_FILE,
    read_training_labels,
)
from tillroll.llm.tables import read_corpus_table
from tillroll.sources.scratch import materialize_step, release, release_shuffles

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the corpus's quality labels. Keep all rows if no labels exist."""
    model = quality_classifier.fit_quality_model(
        docs, read_training_labels(spark, sf_dir, QUALITY_HOLDOUT)
    )
    return quality_classifier.filter_by_quality(docs.select(*COLUMNS), model, MIN_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group (80% five-word shingle overlap). Texts without words are never grouped."""
    return near_duplicates.drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every occurrence of repeated 400-byte substrings and 50-word sequences, and update `n_chars`.

    Rows whose entire text is removed are dropped. Null and empty texts pass through unchanged.
    """
    cleaned_df = exact_repeats.remove_repeats(
        docs.select(*COLUMNS), min_words=PASSAGE_WORDS
    )
    first_span = F.get("removed_spans", 0)
    is_fully_removed = (
        first_span["end"] - first_span["start"] == F.octet_length("text")
    ).eqNullSafe(True)
    updated_columns = {
        "text": F.col("kept_text"),
        "n_chars": F.length("kept_text").cast("long"),
    }
    return (
        cleaned_df.filter(~is_fully_removed)
        .withColumns(updated_columns)
        .select(*COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones to match the target weights. Drop rows without words."""
    return mixing.mix_sources(docs.select(*COLUMNS)).select(*COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids`, token count and SHA-256 of the decoded text. Null text produces no tokens."""
    tokenizer = bpe.Tokenizer.load(TOKENIZER_FILE)
    return bpe.round_trip(docs.select(*COLUMNS), tokenizer).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing each stage to shared storage for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        previous_df = docs
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
        release(previous_df)
        release_shuffles(spark)
    return docs
