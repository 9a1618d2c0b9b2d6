from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.texts import replace_random_words, generate_prose, words
from tillroll.llm import near_duplicates, setsketch
from tillroll.llm.batches import lengths_to_offsets
from tillroll.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillroll.llm.words import mix64


def compute_registers(*sets, n_registers=288):
    elements = mix64(
        np.array([element for values in sets for element in values], np.uint64)
    )
    return setsketch.sketch(
        elements, lengths_to_offsets([len(values) for values in sets]), n_registers
    )


def test_registers_are_mergeable_and_batch_independent():
    left, right, union, empty = compute_registers(
        range(3), range(2, 5000), range(5000), []
    )
    assert (setsketch.merge(left, right) == union).all()
    assert (setsketch.merge(left, empty) == compute_registers(range(3))[0]).all()


@pytest.mark.parametrize(
    "shift, size", [(0, 1000), (100, 1000), (0, 800), (400, 1500), (1000, 700)]
)
def test_joint_estimate_approximates_jaccard_similarity(shift, size):
    left_set = set(range(1000))
    right_set = set(range(shift, shift + size))
    left, right = compute_registers(left_set, right_set, n_registers=4096)
    counts = (
        (left > right).sum(),
        (left < right).sum(),
        (left == right).sum(),
        1000 / (1000 + size),
    )
    similarity = len(left_set & right_set) / len(left_set | right_set)
    assert setsketch.estimate_similarity(*counts) == pytest.approx(
        similarity, abs=0.025
    )
    assert setsketch.may_reach_threshold(0.8, *counts, 1e-7) == (similarity >= 0.8)


def brute_force_duplicate_groups(rows, width):
    sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        sets.append(
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    components = [{idx} for idx in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            for idx in (merged := components[i] | components[j]):
                components[idx] = merged
    for (doc_id, _), shingles, members in zip(rows, sets, components):
        canonical_id = min(
            (rows[idx][0] for idx in members if rows[idx][0] is not None), default=None
        )
        yield doc_id, len(shingles), canonical_id, doc_id == canonical_id


def assert_matches_brute_force(frame, rows, settings):
    actual = find_near_duplicate_groups(
        frame(rows, "doc_id long, text string"), settings
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force_duplicate_groups(rows, settings.shingle_words)
    )


def test_edge_case_documents_match_brute_force(frame):
    long_text = generate_prose(1, 80_000)
    tokens = words(2, 700)
    texts = [
        *(None, "", " \n", "", "one", "ONE ", "É", "é", "a b", "a\tb", "a\xa0b"),
        *("p q r s t", "p q r s t u", "k l m n", "k l m n o"),
        *(long_text, replace_random_words(long_text, 500, 1), "x " * 900, "x x"),
        *(" ".join(tokens[start : start + 100]) for start in range(0, 600, 10)),
    ]
    duplicate = generate_prose(3, 40)
    id_edge_cases = [
        (None, generate_prose(4, 30)),
        (None, long_text),
        (900, duplicate),
        (900, duplicate),
        (900, generate_prose(5, 30)),
        (-3, "one"),
    ]
    assert_matches_brute_force(
        frame,
        [*enumerate(texts), *id_edge_cases],
        NearDuplicateSettings(shingle_words=2),
    )


def test_large_groups_near_threshold_match_brute_force(frame, without_broadcasts):
    base = generate_prose(1, 200)
    passage = generate_prose(2, 100)
    copies = [replace_random_words(base, i % 9, i) for i in range(150)]
    shared_prefix_texts = [
        f"{passage} {generate_prose(i, 9 + i % 17)}" for i in range(10, 130)
    ]
    assert_matches_brute_force(
        frame,
        list(enumerate([*copies, *shared_prefix_texts, "a b c", "a b b c"])),
        NearDuplicateSettings(block_nodes=16),
    )


def test_keeps_one_row_per_group_and_preserves_columns(frame):
    text = generate_prose(1, 200)
    rows = [
        (5, text, "a"),
        (5, text, "a"),
        (7, replace_random_words(text, 1, 1), "b"),
        (8, None, "c"),
        (9, None, None),
        (None, "x", "d"),
    ]
    deduplicated_df = drop_near_duplicates(
        frame(rows, "doc_id long, text string, place string")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "place"]
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        [rows[0], *rows[3:]]
    )


def test_empty_table(frame):
    assert_matches_brute_force(frame, [], NearDuplicateSettings())


def test_deduplicates_edges_between_components_across_tiles(frame, monkeypatch):
    original_relabel = near_duplicates.relabel_connected
    edges_by_round = []

    def spy_relabel(df, label, edges_df):
        edges_by_round.append(list(map(tuple, edges_df.collect())))
        return original_relabel(df, label, frame(edges_by_round[-1], edges_df.schema))

    monkeypatch.setattr(near_duplicates, "relabel_connected", spy_relabel)
    copies = [
        replace_random_words(generate_prose(1, 200), i % 6, i) for i in range(150)
    ]
    assert_matches_brute_force(
        frame, list(enumerate(copies)), NearDuplicateSettings(block_nodes=8)
    )
    assert any(edges_by_round) and all(
        len(edges) == len(set(map(frozenset, edges))) for edges in edges_by_round
    )
