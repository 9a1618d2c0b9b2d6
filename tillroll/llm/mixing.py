"""Temperature mixing: weight sources by a power of their token shares, then sample documents to match the weights.

The exponent is found by bisection, and each source gets a quota of the token budget. A source's documents are
hash-partitioned into blocks, which are consumed in a new random order each epoch until the quota is met.
Running sums across a source use only block totals and are computed range by range, so a task only needs one
block's documents together. All ordering is hash-based, so reruns sample the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import text_udf
from tillroll.llm.corpus import Corpus, text_bytes
from tillroll.llm.words import count_words
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import with_running_sums
from tillroll.sources.scratch import materialize, release
from tillroll.validation import require_positive_int, require_fraction

BISECTION_STEPS = 50
MIX_COLUMNS = ("mix_tokens", "mix_weight", "mix_epoch", "mix_position")


@dataclass(frozen=True)
class MixSettings:
    """Mixing parameters. Weights are flattened until their normalized entropy reaches `target_entropy`, provided
    no source is used more than `max_epochs` times. `budget_tokens` defaults to the corpus size. All sources have
    the same number of blocks, chosen so that the largest source has about `block_tokens` tokens per block.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        require_fraction("target_entropy", self.target_entropy)
        require_positive_int("block_tokens", self.block_tokens)
        if self.budget_tokens is not None:
            require_positive_int("budget_tokens", self.budget_tokens)


def mix_sources(
    docs: DataFrame,
    settings: MixSettings = MixSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    tokens_col: str | None = None,
) -> DataFrame:
    """Resample documents to match the source weights, returning each row zero or more times.

    Token counts come from `tokens_col` if given, otherwise from the word count. Every source meets its quota to
    within half a document. Adds these columns, replacing any with the same name:

    - `mix_tokens`, `mix_weight`: the row's token count and its source's share of the budget
    - `mix_epoch`: the zero-based repetition index of the row
    - `mix_position`: a sort key from 0 to 1; reading in this order maintains the source weights throughout

    A null source is treated as its own source. Rows without tokens, such as null or blank texts, are dropped.
    Duplicate rows count separately, IDs may be null, and sources of equal size get equal weights. Input without
    tokens returns an empty result; a budget above `max_epochs` times the corpus size raises `ValueError`.
    """
    optional_cols = {"tokens": tokens_col} if tokens_col else {}
    corpus = Corpus(
        docs, doc_id=id_col, text=text_col, source=source_col, **optional_cols
    )
    # Mark the UDF as nondeterministic so Spark does not evaluate it again for the filter.
    n_words = text_udf(count_words, "long").asNondeterministic()(text_bytes())
    nonempty_docs = corpus.rows.withColumns(
        {
            # Wrap the join key in a struct to make the join null-safe.
            "origin": F.struct("source"),
            "draw": F.xxhash64(F.lit(settings.seed), "doc_id", "text"),
            "mix_tokens": F.col("tokens").cast("long") if tokens_col else n_words,
        }
    ).filter("mix_tokens > 0")
    doc_sizes = materialize(nonempty_docs.select("origin", "draw", "mix_tokens"))
    quotas, n_blocks = _compute_quotas(
        materialize(doc_sizes.groupBy("origin").agg(F.sum("mix_tokens").alias("size"))),
        settings,
    )
    block_id = F.pmod("draw", F.lit(n_blocks))
    schedule = materialize(
        _schedule_blocks(doc_sizes.withColumn("block", block_id), quotas, settings.seed)
    )
    release(doc_sizes)

    cumulative_window = (
        Window.partitionBy("origin", "block")
        .orderBy("draw", "mix_tokens")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = F.col("block_start") + F.col("upto") - F.col("mix_tokens") / 2
    sampled_docs = (
        nonempty_docs.withColumn("block", block_id)
        .withColumn("upto", F.sum("mix_tokens").over(cumulative_window))
        .join(schedule, ["origin", "block"])
        .filter(midpoint < F.col("quota"))
        .withColumn("mix_position", midpoint / F.col("quota"))
    )
    return corpus.restore(sampled_docs, *MIX_COLUMNS)


def find_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, budget: int, settings: MixSettings
) -> float:
    """Find the weight exponent, from 0 (uniform) to 1 (proportional). `n_sources[i]` sources have `sizes[i]` tokens."""

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (n_sources @ sizes**exponent)

    def meets_target_entropy(exponent: float) -> bool:
        entropy = -n_sources @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy >= settings.target_entropy * math.log(n_sources.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= settings.max_epochs

    if budget > settings.max_epochs * (n_sources @ sizes):
        raise ValueError(
            f"{budget} tokens are more than {settings.max_epochs} epochs of the corpus"
        )
    return max(
        _bisect(meets_target_entropy, holds_at=0.0, towards=1.0),
        _bisect(is_within_max_epochs, holds_at=1.0, towards=0.0),
    )


def _bisect(
    predicate: Callable[[float], bool], holds_at: float, towards: float
) -> float:
    """Return the value closest to `towards` that satisfies a monotonic predicate."""
    if predicate(towards):
        return towards
    for _ in range(BISECTION_STEPS):
        midpoint = (holds_at + towards) / 2
        holds_at, towards = (
            (midpoint, towards) if predicate(midpoint) else (holds_at, midpoint)
        )
    return holds_at


def _compute_quotas(sources: DataFrame, settings: MixSettings) -> tuple[DataFrame, int]:
    """Return the sources with `mix_weight` and `quota` added, and the number of blocks per source."""
    # Safe to collect: sources totaling n tokens have fewer than sqrt(2n) distinct sizes, however many there are.
    histogram = sources.groupBy("size").count().toArrow()
    if not len(histogram):
        return sources.withColumns({"mix_weight": F.lit(0.0), "quota": F.lit(0)}), 1
    sizes, n_sources = (column.to_numpy() for column in histogram.columns)
    budget = settings.budget_tokens or int(n_sources @ sizes)
    exponent = find_exponent(sizes, n_sources, budget, settings)
    weight = F.pow("size", exponent) / float(n_sources @ sizes**exponent)
    quotas = sources.withColumns(
        {"mix_weight": weight, "quota": F.round(weight * budget).cast("long")}
    )
    return quotas, math.ceil(sizes.max() / settings.block_tokens)


def _schedule_blocks(doc_sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Return one row per sampled block and epoch, with its source's running token count before it (`block_start`)."""
    blocks = doc_sizes.groupBy("origin", "block").agg(
        F.sum("mix_tokens").alias("block_size")
    )
    block_epochs = (
        lookup_join(blocks, quotas, ["origin"])
        .filter("quota > 0")
        .withColumn(
            "mix_epoch",
            F.explode(F.sequence(F.lit(0), F.expr("int((quota - 1) div size)"))),
        )
    )
    sort_keys = [F.xxhash64(F.lit(seed), "origin", "mix_epoch", "block"), "block"]
    return (
        with_running_sums(
            block_epochs, ["origin", "mix_epoch"], sort_keys, upto=F.col("block_size")
        )
        .withColumn("block_start", F.expr("mix_epoch * size + upto - block_size"))
        .filter("block_start < quota")
        .select("origin", "block", "block_start", "quota", "mix_weight", "mix_epoch")
    )
