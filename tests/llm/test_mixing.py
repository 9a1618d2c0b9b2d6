from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import generate_prose
from tillroll.llm.mixing import MixSettings, find_exponent, mix_sources

SIZES = np.array([100_000, 9_000, 1_000])
ONE_EACH = np.ones(3, int)
SCHEMA = "doc_id long, text string, source string"


def compute_mix_weights(**options):
    powers = SIZES ** find_exponent(
        SIZES, ONE_EACH, SIZES.sum(), MixSettings(**options)
    )
    return powers / powers.sum()


def test_exponent_reaches_target_entropy_or_max_epochs():
    weights = compute_mix_weights(target_entropy=0.9, max_epochs=100)
    assert -weights @ np.log(weights) == pytest.approx(0.9 * np.log(3))
    assert (
        compute_mix_weights(target_entropy=0.9, max_epochs=3) * SIZES.sum() / SIZES
    ).max() == pytest.approx(3)
    assert compute_mix_weights(target_entropy=0) == pytest.approx(SIZES / SIZES.sum())
    with pytest.raises(ValueError):
        find_exponent(SIZES, ONE_EACH, 5 * SIZES.sum(), MixSettings())


def test_fills_quotas_with_full_epochs_and_one_partial_epoch(frame, without_broadcasts):
    sources = ["hot"] * 16 + ["small", "small", None, "twin"]
    rows = [
        (doc_id, generate_prose(doc_id, 10 + doc_id // 20 % 9), sources[doc_id % 20])
        for doc_id in range(2000)
    ]
    settings = MixSettings(budget_tokens=20_000, block_tokens=200)
    mixed_rows = mix_sources(frame(rows, SCHEMA), settings).collect()

    weights = {row.source: row.mix_weight for row in mixed_rows}
    assert (
        sum(weights.values()) == pytest.approx(1) and weights[None] == weights["twin"]
    )
    assert -sum(
        weight * np.log(weight) for weight in weights.values()
    ) == pytest.approx(0.95 * np.log(4))
    sample_counts = Counter(row.doc_id for row in mixed_rows)
    for source, weight in weights.items():
        source_rows = [row for row in mixed_rows if row.source == source]
        assert sum(row.mix_tokens for row in source_rows) == pytest.approx(
            weight * 20_000, abs=10
        )
        assert sum(
            row.mix_tokens for row in source_rows if row.mix_position < 0.25
        ) == pytest.approx(weight * 5_000, abs=10)
        assert (
            np.ptp(
                [
                    sample_counts[doc_id]
                    for doc_id, _, doc_source in rows
                    if doc_source == source
                ]
            )
            == 1
        )
    assert Counter(
        mix_sources(frame(rows[::-1], SCHEMA).repartition(5), settings).collect()
    ) == Counter(mixed_rows)


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    rows = [
        (1, None, "a", 1),
        (2, " ", "a", 2),
        (None, "x y", "a", 3),
        (4, "z", "a", 4),
        (4, "z", "a", 4),
        (5, "w " * 99_999, "a", None),
    ]
    mixed_rows = mix_sources(frame(rows, SCHEMA + ", block int")).collect()
    assert Counter(
        (row.block, row.mix_tokens, row.mix_epoch) for row in mixed_rows
    ) == {(3, 2, 0): 1, (4, 1, 0): 2, (None, 99_999, 0): 1}


def test_uses_precomputed_token_counts(frame):
    docs_df = frame(
        [(1, "", "a", 30), (2, "", "b", 10), (3, "x", "b", None)], SCHEMA + ", n int"
    )
    mixed_df = mix_sources(
        docs_df, MixSettings(target_entropy=1, budget_tokens=60), tokens_col="n"
    )
    assert sorted((row.doc_id, row.mix_epoch) for row in mixed_df.collect()) == [
        (1, 0),
        (2, 0),
        (2, 1),
        (2, 2),
    ]


def test_empty_table(frame):
    assert mix_sources(frame([], SCHEMA)).collect() == []
