"""Select labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import Corpus, text_bytes
from tillroll.operators.joins import repartition_if_small
from tillroll.sources.scratch import materialize
from tillroll.validation import require_positive_int

MAX_EXAMPLES = 500_000


def in_fold(doc_id: Column, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ID as a string, modulo `n_folds`, equals `fold`. Null IDs belong to no fold."""
    return (F.crc32(doc_id.cast("string")) % n_folds).eqNullSafe(fold)


def build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return the UTF-8 `body` and `label` (0 to 1) of each labelled document.

    Null labels are ignored, and multiple labels for an ID are averaged. At most `max_examples` IDs are sampled,
    lowest hashes first. This bounds the size of the broadcast join, which avoids shuffling the document text.
    """
    require_positive_int("max_examples", max_examples)
    sampled_labels = materialize(
        Corpus(labels, doc_id=id_col, label=label_col)
        .rows.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    corpus_df = Corpus(docs, doc_id=id_col, text=text_col).rows
    return repartition_if_small(
        corpus_df.join(F.broadcast(sampled_labels), "doc_id").select(
            text_bytes().alias("body"), "label"
        )
    )
