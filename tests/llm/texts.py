"""Synthetic text generators for tests."""

from __future__ import annotations

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa ze lä mé".split()


def words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words with synthetic tokens."""
    tokens = text.split(" ")
    for pos in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[pos] = f"edit{seed}x{pos}"
    return " ".join(tokens)
