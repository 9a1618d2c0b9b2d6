"""Vectorized word tokenization, rolling hashes and minimizers for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    python_values,
)

# Words are delimited by ASCII whitespace.
SPACES = " \t\n\v\f\r"

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. The words of text i are vocabulary[codes[offsets[i]:offsets[i + 1]]]."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word, in order. Hashes are stable across batches."""
        vocab_hashes = map(xxhash.xxh3_64_intdigest, python_values(self.vocabulary))
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]


def split_words(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    """Split non-null binary texts on ASCII whitespace. `lower` lowercases ASCII letters only."""
    # Arrow lowercases correctly only if the offsets start at zero.
    strings = to_binary_array(*flatten_bytes(texts)).view(pa.string())
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(strings) if lower else strings)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    vocabulary = encoded.dictionary.view(pa.binary())
    return TokenizedTexts(
        vocabulary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace (`SPACES`)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each non-null binary text."""
    data, offsets = flatten_bytes(texts)
    is_whitespace = is_space(data)
    can_start_word = np.append(True, is_whitespace)
    can_start_word[offsets] = True
    return pa.array(
        np.diff(
            np.flatnonzero(can_start_word[:-1] & ~is_whitespace).searchsorted(offsets)
        )
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Return a hash of each full window hashes[i:i + k].

    The span doubles with each pass and the final two halves may overlap, so hashes are only comparable for the same k.
    """
    span = 1
    while span < k:
        step = min(span, k - span)
        combined = hashes[:-step] * FIRST_MULTIPLIER
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each full window values[i:i + window_size]."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
