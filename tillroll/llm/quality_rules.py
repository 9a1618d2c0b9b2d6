"""Quality rules whose thresholds adapt to each language and source. Only built-in Spark functions are used.

Text counts are computed in one pass. Mergeable quantile sketches (Greenwald and Khanna, 2001) then give the
quartiles of each signal per language and source. Each task sketches its own rows and only the sketches are
shuffled, so a dominant source causes no skew. A document fails a rule if its signal is outside its group's
outlier bounds (Tukey's fences). Unlike a fixed percentile, these bounds drop nothing from a clean source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.evaluation import evaluate_once
from tillroll.llm.corpus import Corpus
from tillroll.llm.words import SPACES
from tillroll.operators.joins import lookup_join, repartition_if_small
from tillroll.sources.scratch import materialize, release

SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_shouts",
)
SKETCH_ACCURACY = 10_000
# Enough bits for any array index.
START_BITS = 31


@dataclass(frozen=True)
class Rule:
    """An outlier rule on the ratio of two counts.

    Each bound is at least `slack` from its quartile, since a group's interquartile range may be zero.
    """

    name: str
    count: str
    per: str
    slack: float
    two_sided: bool = False

    def signal(self) -> Column:
        return F.col(self.count) / F.greatest(F.col(self.per), F.lit(1))


RULES = (
    Rule("word_length", "word_chars", "n_words", slack=1.5, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", slack=0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", slack=0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", slack=0.3),
    Rule("shouting", "n_shouts", "word_chars", slack=0.2),
)


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds for the quality rules.

    `min_words` and `max_repeat_percent` define the fixed base rules. `reach` is the IQR multiplier for the
    outlier bounds. Groups smaller than `min_group_docs` fall back to their language's bounds, then the corpus's.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 3.0
    min_group_docs: int = 30


def evaluate_quality_rules(
    docs: DataFrame,
    settings: RuleSettings = RuleSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Return `doc_id`, the `COUNT_COLUMNS`, `base_failed`, `kept` and the `failed_rules` names for each input row.

    Null or empty text has no words and fails the base rules. A null language or source forms its own group.
    Duplicate rows are counted individually, bounds are inclusive, and texts are never truncated. Extra
    columns are ignored, and empty input returns no rows.
    """
    rows = Corpus(
        docs, doc_id=id_col, text=text_col, lang=lang_col, source=source_col
    ).rows
    counts = materialize(
        _with_counts(repartition_if_small(rows)).select(
            "doc_id", "lang", "source", *COUNT_COLUMNS
        )
    )
    with_bounds = _join_outlier_bounds(
        counts, fit_outlier_bounds(counts, settings), spread_by="doc_id"
    )
    return _with_rule_results(with_bounds, settings).select(
        "doc_id",
        *COUNT_COLUMNS[:5],
        "base_failed",
        "kept",
        "failed_rules",
        *COUNT_COLUMNS[5:],
    )


def filter_documents(
    docs: DataFrame,
    settings: RuleSettings = RuleSettings(),
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Return the rows that pass `evaluate_quality_rules`, unchanged.

    Counts are computed twice to avoid shuffling the texts.
    """
    corpus = Corpus(docs, text=text_col, lang=lang_col, source=source_col)
    rows = repartition_if_small(corpus.rows)
    with_bounds = _join_outlier_bounds(
        rows, fit_outlier_bounds(_with_counts(rows), settings), spread_by="text"
    )
    return corpus.restore(
        _with_rule_results(_with_counts(with_bounds), settings).filter("kept")
    )


def fit_outlier_bounds(counts: DataFrame, settings: RuleSettings) -> DataFrame:
    """Compute and materialize the outlier bounds for each `group` of language and source.

    `fences` holds one (`low`, `high`) struct per rule. Documents that fail the base rules do not affect the bounds.
    """
    eligible = ~_fails_base_rules(settings)
    quartiles = [
        F.percentile_approx(rule.name, [0.25, 0.75], SKETCH_ACCURACY).alias(rule.name)
        for rule in RULES
    ]
    rollup_bounds = materialize(
        counts.select(
            "lang",
            "source",
            *(F.when(eligible, rule.signal()).alias(rule.name) for rule in RULES),
        )
        .rollup("lang", "source")
        .agg(
            F.grouping_id().alias("level"),
            F.count(RULES[0].name).alias("n_docs"),
            *quartiles,
        )
        .select(
            "level",
            "lang",
            "source",
            F.when(
                (F.col("n_docs") >= settings.min_group_docs) | (F.col("level") == 3),
                F.struct(
                    *(_compute_iqr_bounds(rule, settings.reach) for rule in RULES)
                ),
            ).alias("fences"),
        )
    )
    # Struct join keys make the joins null-safe on language and source.
    language_key = F.struct("lang").alias("language")
    group_bounds = rollup_bounds.filter("level = 0").select(
        F.struct("lang", "source").alias("group"), language_key, "fences"
    )
    language_bounds = rollup_bounds.filter("level = 1").select(
        language_key, F.col("fences").alias("of_language")
    )
    corpus_bounds = rollup_bounds.filter("level = 3").select("fences").scalar()
    bounds = materialize(
        lookup_join(group_bounds, language_bounds, ["language"], "left").select(
            "group", F.coalesce("fences", "of_language", corpus_bounds).alias("fences")
        )
    )
    release(rollup_bounds)
    return bounds


def _compute_iqr_bounds(rule: Rule, iqr_multiplier: float) -> Column:
    q1, q3 = F.col(rule.name)[0], F.col(rule.name)[1]
    margin = F.greatest(iqr_multiplier * (q3 - q1), F.lit(rule.slack))
    low = q1 - margin if rule.two_sided else F.lit(0.0)
    return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(rule.name)


def _join_outlier_bounds(df: DataFrame, bounds: DataFrame, spread_by: str) -> DataFrame:
    return lookup_join(
        df.withColumn("group", F.struct("lang", "source")),
        bounds,
        ["group"],
        "left",
        [spread_by],
    )


def _fails_base_rules(settings: RuleSettings) -> Column:
    n_words = F.col("n_words")
    return (n_words < settings.min_words) | (
        100 * F.col("n_repeat_words") > settings.max_repeat_percent * n_words
    )


def _with_rule_results(df: DataFrame, settings: RuleSettings) -> DataFrame:
    def name_if_failed(rule: Rule) -> Column:
        bounds = F.col("fences")[rule.name]
        return F.when(
            ~rule.signal().between(bounds["low"], bounds["high"]), F.lit(rule.name)
        )

    return df.withColumns(
        {
            "base_failed": _fails_base_rules(settings),
            "failed_rules": F.array_compact(F.array(*map(name_if_failed, RULES))),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def _with_counts(df: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS`.

    `n_lines` counts non-blank lines; `n_shouts` counts uppercase letters and exclamation marks.
    """
    text = F.coalesce("text", F.lit(""))
    words, lines = F.col("_words"), F.col("_lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_trigrams(F.col("_windows")),
        "n_lines": F.size(lines),
        "n_shouts": F.regexp_count(text, F.lit(r"[\p{Lu}!]")),
    }
    return (
        df.withColumn(
            "_words", evaluate_once(F.array_remove(F.split(text, f"[{SPACES}]"), ""))
        )
        .withColumn(
            "_lines",
            F.filter(
                F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(SPACES)) != ""
            ),
        )
        .withColumn("_keys", _sorted_trigram_keys(words))
        .withColumn("_windows", _sorted_duplicate_candidates(words, F.col("_keys")))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
    )


def _sorted_trigram_keys(words: Column) -> Column:
    """Return sorted keys that pack each word trigram's hash into the high bits and its start into the low bits."""

    def encode_key(first_word: Column, start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(first_word, words[start + 1], words[start + 2]), START_BITS
        ).bitwiseOR(start)

    return F.sort_array(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), encode_key
        )
    )


def _sorted_duplicate_candidates(words: Column, keys: Column) -> Column:
    """Return (`gram`, `start`) for the few trigrams that share a hash, sorted so that duplicates are adjacent."""

    def has_duplicate_hash(key: Column, index: Column) -> Column:
        prev_xor, next_xor = (
            key.bitwiseXOR(F.get(keys, index + offset)) for offset in (-1, 1)
        )
        return (F.shiftright(prev_xor, START_BITS) == 0) | (
            F.shiftright(next_xor, START_BITS) == 0
        )

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**START_BITS - 1).cast("int")
        gram = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(gram.alias("gram"), start.alias("start"))

    return F.sort_array(F.transform(F.filter(keys, has_duplicate_hash), decode_key))


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, index: Column) -> Column:
        prev_gram, next_gram = (
            F.get(trigrams, index + offset)["gram"] for offset in (-1, 1)
        )
        return (trigram["gram"] == prev_gram) | (trigram["gram"] == next_gram)

    starts = F.filter(trigrams, is_duplicate)["start"]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
            )
        )
    )
