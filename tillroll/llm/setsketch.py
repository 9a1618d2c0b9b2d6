"""SetSketch (Ertl, 2021): compact registers that support merging, LSH banding and similarity estimation.

Register i of a set is floor(1 - log_b x), clipped to 16 bits, where x is the minimum of the exponential
values drawn for i by the set's elements. With a base this close to 1, the probability that two sets match
in a register equals their Jaccard similarity to three decimal places.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.batches import offsets_to_parent_indices
from tillroll.llm.words import GOLDEN_GAMMA, mix64

BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")


def sketch(elements: np.ndarray, offsets: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute one row of registers for each set of 64-bit hashes elements[offsets[i]:offsets[i + 1]].

    Each element generates increasing, exponentially spaced points, each assigned to a random register. It
    stops once its points exceed every register minimum of its set, so most elements of a large set need
    only one draw. Empty sets produce all zeros.
    """
    n_sets = len(offsets) - 1
    minima = np.full((n_sets, n_registers), np.inf)
    set_indices = offsets_to_parent_indices(offsets)
    state = elements
    last_point = np.zeros(len(elements))
    while len(set_indices):
        n_draws = max(1, n_sets * n_registers // (2 * len(set_indices)))
        states = (
            state + GOLDEN_GAMMA * np.arange(1, n_draws + 1, dtype=np.uint64)[:, None]
        )
        bits = mix64(states).view(np.int64)
        points = -np.log(((bits >> 24 & 2**40 - 1) + 0.5) * 2.0**-40)
        points[0] += last_point
        np.cumsum(points, axis=0, out=points)
        slots = set_indices * n_registers + ((bits & 2**24 - 1) * n_registers >> 24)
        np.minimum.at(minima.ravel(), slots.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
        set_indices = set_indices[active]
        state = states[-1][active]
        last_point = points[-1][active]
    registers = np.floor(1 - np.log(minima / (n_registers * RATE)) / np.log(BASE))
    return np.clip(registers, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def compute_band_keys(registers: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one LSH key per band for each row of registers. A key modulo `n_bands` is its band index."""
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for column in np.moveaxis(registers.reshape(len(registers), n_bands, -1), 2, 0):
        keys = mix64(keys + column)
    return (keys >> np.uint64(2)).view(np.int64) // n_bands * n_bands + np.arange(
        n_bands
    )


def estimate_similarity(
    n_greater: np.ndarray,
    n_less: np.ndarray,
    n_equal: np.ndarray,
    size_fraction: np.ndarray,
) -> np.ndarray:
    """Return the maximum likelihood estimate of the Jaccard similarity for pairs of sets A and B.

    `n_greater`, `n_less` and `n_equal` count the registers of A that are greater than, less than and equal
    to those of B. `size_fraction` is |A| / (|A| + |B|). Uses the closed form for a base close to 1.
    """
    left_term = size_fraction**2 * (n_equal + n_less)
    right_term = (1 - size_fraction) ** 2 * (n_equal + n_greater)
    product = size_fraction * (1 - size_fraction)
    root = np.sqrt((left_term - right_term) ** 2 + 4 * n_greater * n_less * product**2)
    return (left_term + right_term - root) / (
        2 * (n_greater + n_less + n_equal) * product
    )


def may_reach_threshold(
    threshold: float,
    n_greater: np.ndarray,
    n_less: np.ndarray,
    n_equal: np.ndarray,
    size_fraction: np.ndarray,
    miss_rate: float,
) -> np.ndarray:
    """Return whether the similarity could be at least `threshold` according to a likelihood ratio test.

    The false negative rate is approximately `miss_rate`.
    """

    def log_likelihood(similarity: np.ndarray | float) -> np.ndarray:
        probabilities = (
            size_fraction - (1 - size_fraction) * similarity,
            1 - size_fraction - size_fraction * similarity,
            similarity,
        )
        return sum(
            n * np.log(np.maximum(p, 1e-12))
            for n, p in zip((n_greater, n_less, n_equal), probabilities)
        )

    estimate = estimate_similarity(n_greater, n_less, n_equal, size_fraction)
    return (estimate >= threshold) | (
        log_likelihood(threshold) - log_likelihood(estimate) >= np.log(miss_rate)
    )
