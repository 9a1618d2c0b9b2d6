"""Byte-level BPE encoding and decoding, with merges vectorised across words in NumPy.

Each task splits a batch of texts into chunks at whitespace and deduplicates them. The chunks are normalised
and split into words, and the symbols of all distinct words go into one flat array. Each iteration merges the
lowest-ranked pair of every word; ranks are looked up by binary search in the sorted merge table. The token
ids are then gathered per text. No shuffle is needed. A very long word, such as a gene sequence, also merges
each pair whose rank is a local minimum, so it needs hundreds of iterations rather than one per rank.

Only normalisation and regex pre-tokenization are delegated to the `tokenizers` package. Tokenizer files are
defined against its Unicode tables, and Python's differ from them in some thousand recent code points.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    python_values,
    concat_ranges,
    run_slices,
    run_starts,
    text_udf,
)
from tillroll.llm.corpus import Corpus, text_bytes
from tillroll.llm.words import is_space, sliding_minima
from tillroll.operators.joins import repartition_if_small

# Larger batches contain more duplicate words, and each distinct word is merged only once.
CHUNK_BYTES = 6 << 20
# Approximate number of chunks split, words merged or ids decoded at a time. Bounds memory use beyond the batch itself.
CHUNK_ITEMS = 1 << 15
NO_MERGE = np.iinfo(np.int32).max
# The pre-tokenization regex implied by a ByteLevel step with `use_regex` in a tokenizer file.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of BPE merges: sorted pair `keys`, their `ranks`, and the merged id for each rank (`yields`).

    `reach` is the maximum token length in symbols.
    """

    keys: np.ndarray
    ranks: np.ndarray
    yields: np.ndarray
    reach: int

    @classmethod
    def of(cls, merges: np.ndarray) -> MergeTable:
        """Build the table from (left id, right id, merged id) rows ordered by rank."""
        rank_by_id = np.full(merges.max(initial=0) + 1, -1)
        rank_by_id[merges[:, 2]] = np.arange(len(merges))
        if (
            rank_by_id[merges[:, :2]].max(axis=1, initial=-1) >= np.arange(len(merges))
        ).any():
            raise ValueError(
                "every merge must rank after those that make its two parts"
            )
        keys = _pack_pair_keys(merges[:, 0], merges[:, 1])
        order = np.argsort(keys)
        # Append a sentinel key so that binary search always returns a valid index.
        keys = np.append(keys[order], np.iinfo(np.int64).max)
        ranks = np.append(order, NO_MERGE)
        token_lengths = [1] * len(rank_by_id)
        for left, right, merged in merges.tolist():
            token_lengths[merged] = max(
                token_lengths[merged], token_lengths[left] + token_lengths[right]
            )
        return cls(
            keys,
            ranks.astype(np.int32),
            merges[:, 2].astype(np.int32),
            max(token_lengths),
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = _pack_pair_keys(left, right)
        indices = np.searchsorted(self.keys, pair_keys)
        return np.where(self.keys[indices] == pair_keys, self.ranks[indices], NO_MERGE)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to each word symbols[offsets[i]:offsets[i + 1]] and return the token ids and offsets."""
        word_ids = offsets_to_parent_indices(offsets).astype(np.int32)
        ranks = np.full(len(symbols), NO_MERGE, np.int32)
        stale = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        done_symbols = [symbols[:0]]
        done_word_ids = [word_ids[:0]]
        while len(symbols):
            ranks[stale] = self.rank(symbols[stale], symbols[stale + 1])
            starts = run_starts(word_ids)
            lengths = np.diff(starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            active_mask = min_ranks != NO_MERGE
            done = np.flatnonzero(~active_mask)
            done_symbols.append(symbols[done])
            done_word_ids.append(word_ids[done])

            merge_mask = active_mask & (ranks == min_ranks)
            if lengths.max() > 2 * self.reach:
                merge_mask |= self._lowest_nearby(ranks)
            left_indices = _drop_overlapping_pairs(np.flatnonzero(merge_mask))
            symbols[left_indices] = self.yields[ranks[left_indices]]
            ranks[left_indices] = -1
            active_mask[left_indices + 1] = False
            active = np.flatnonzero(active_mask)
            symbols = symbols[active]
            word_ids = word_ids[active]
            ranks = ranks[active]

            merged = ranks < 0
            ranks[merged] = NO_MERGE
            stale = np.flatnonzero(
                (merged[:-1] | merged[1:]) & (word_ids[:-1] == word_ids[1:])
            )
        word_ids = np.concatenate(done_word_ids)
        lengths = np.bincount(word_ids, minlength=len(offsets) - 1)
        return np.concatenate(done_symbols)[
            np.argsort(word_ids, kind="stable")
        ], lengths_to_offsets(lengths)

    def _lowest_nearby(self, ranks: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that are safe to merge early because no pair within `reach` ranks lower.

        An earlier merge could affect such a pair only by building one token that spans all symbols between them.
        """
        window_minima = sliding_minima(
            np.pad(ranks, self.reach, constant_values=NO_MERGE), 2 * self.reach + 1
        )
        # Which pairs of a run such as 'aaaa' merge depends on where it starts, so the entire run must qualify.
        starts = run_starts(ranks)
        mergeable = np.logical_and.reduceat(ranks == window_minima, starts) & (
            ranks[starts] != NO_MERGE
        )
        return np.repeat(mergeable, np.diff(starts, append=len(ranks)))


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(left_indices: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in runs of overlapping pairs such as 'aaaa'."""
    positions = np.arange(len(left_indices))
    run_start = np.maximum.accumulate(
        np.where(np.diff(left_indices, prepend=-2) == 1, 0, positions)
    )
    return left_indices[(positions - run_start) & 1 == 0]


class Tokenizer:
    """A byte-level BPE tokenizer built from a parsed `tokenizer.json`. Unsupported options are rejected.

    Neither the normaliser nor the word pattern may match across a word and its trailing whitespace.
    """

    def __init__(self, description: dict) -> None:
        model = description["model"]
        added_tokens = description.get("added_tokens") or []
        _require_supported(model["type"] == "BPE", "a model other than BPE")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            _require_supported(not model.get(option), option)
        for token in added_tokens:
            is_plain = not any(
                token.get(option)
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
            _require_supported(
                is_plain and not re.search(r"\s", token["content"]),
                f"the added token {token['content']!r}",
            )
        decoder = (description.get("decoder") or {}).get("type")
        _require_supported(decoder in (None, "ByteLevel"), f"the decoder {decoder}")

        vocabulary = model["vocab"]
        alphabet = _build_byte_alphabet()
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        suffix = model.get("end_of_word_suffix") or ""
        self._merges = MergeTable.of(np.array(merges, np.int64).reshape(-1, 3))
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocabulary[char + suffix] for char in alphabet], np.int32
        )
        self._normaliser = tokenizers.Tokenizer.from_str(
            json.dumps(description)
        ).normalizer
        pattern = tokenizers.Regex(
            _get_word_pattern(description.get("pre_tokenizer") or {})
        )
        self._splitter = tokenizers.pre_tokenizers.Split(
            pattern, "removed", invert=True
        )
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._added).items()
        }
        char_to_byte = (
            {char: byte for byte, char in enumerate(alphabet)} if decoder else {}
        )
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token_id, token in id_to_token.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._separator = b"" if decoder else b" "

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Tokenizer:
        """Load a tokenizer file. A relative name is resolved against `directory`, by default `$TOKENIZER_DIR`."""
        return cls(
            json.loads(
                Path(directory or os.environ.get("TOKENIZER_DIR", ""), name).read_text(
                    "utf-8"
                )
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each non-null binary text as a list of token ids."""
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = _chunk_offsets(data, text_offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        words_by_chunk = _map_in_chunks(self._split_chunks, chunks.dictionary)
        words = words_by_chunk.values.dictionary_encode()

        ids = _map_in_chunks(self._encode_words, words.dictionary)
        ids = _gather(ids, words.indices, words_by_chunk.offsets.to_numpy())
        return _gather(
            ids, chunks.indices, np.searchsorted(chunk_offsets, text_offsets)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        batch_ids = (
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())[:-1]
            // CHUNK_ITEMS
        )
        return pa.chunked_array(
            [self._spell(ids[batch]) for batch in run_slices(batch_ids)], pa.string()
        ).combine_chunks()

    def _spell(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        unknown = np.flatnonzero(python_values(token_bytes.is_null()))
        tokens = pa.ListArray.from_arrays(
            offsets - np.searchsorted(unknown, offsets), token_bytes.drop_null()
        )
        texts = python_values(pc.binary_join(tokens, self._separator))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _split_chunks(self, chunks: pa.Array) -> pa.Array:
        return pa.array(
            list(map(self._words, python_values(chunks))), pa.list_(pa.string())
        )

    def _words(self, chunk: bytes) -> tuple[str, ...]:
        words = []
        # Splitting leaves the added tokens at odd indices. They are not normalised.
        for index, part in enumerate(
            self._added_pattern.split(chunk.decode("utf-8", "replace"))
        ):
            if index % 2:
                words.append(part)
            else:
                normalised = (
                    part
                    if self._normaliser is None
                    else self._normaliser.normalize_str(part)
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalised)
                ]
        return tuple(words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        symbols = self._byte_ids[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._last_byte_ids[data[last_indices]]
        lengths = np.diff(offsets)
        for token, token_id in self._added.items():
            if (index := pc.index(words, token).as_py()) >= 0:
                symbols[offsets[index]], lengths[index] = token_id, 1
        ids, offsets = self._merges.merge(
            symbols[concat_ranges(offsets[:-1], lengths)], lengths_to_offsets(lengths)
        )
        return pa.ListArray.from_arrays(offsets, ids)


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add or replace the `token_ids` column, without adding special tokens or truncating.

    A null or empty text produces no ids. All rows are preserved, including duplicates.
    """
    corpus = Corpus(docs, text=text_col)
    # Mark the UDF nondeterministic, or Spark would re-encode the text for every expression that reads the ids.
    ids = text_udf(tokenizer.encode, "array<int>", CHUNK_BYTES).asNondeterministic()(
        text_bytes()
    )
    return corpus.restore(
        repartition_if_small(corpus.rows).withColumn("token_ids", ids), "token_ids"
    )


def decode_ids(
    encoded_df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace the `decoded_text` column, keeping special tokens.

    A null or empty list decodes to an empty string. If the tokenizer has no decoder, tokens are joined by spaces.
    """

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    corpus = Corpus(encoded_df, ids=ids_col)
    return corpus.restore(
        corpus.rows.withColumn("decoded_text", decode("ids")), "decoded_text"
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, packed: bool = False, text_col: str = "text"
) -> DataFrame:
    """Run the equivalent of `encode_texts` and `decode_ids` in one Python worker instead of two.

    With `packed`, `token_ids` is a single binary value of little-endian unsigned 32-bit integers.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        output_ids = (
            to_binary_array(ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy())
            if packed
            else ids
        )
        return pa.StructArray.from_arrays(
            [output_ids, tokenizer.decode(ids)], ["token_ids", "decoded_text"]
        )

    corpus = Corpus(docs, text=text_col)
    schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded_text string"
    result_struct = text_udf(encode_and_decode, schema, CHUNK_BYTES)(text_bytes())
    result_df = (
        repartition_if_small(corpus.rows)
        .withColumn("both", result_struct)
        .select("*", "both.*")
    )
    return corpus.restore(result_df, "token_ids", "decoded_text")


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets at text boundaries and before ASCII whitespace that follows known non-whitespace."""
    # Visible ASCII, or the last byte of a two-byte character at or above U+00C0.
    is_visible_end = (data > 0x20) & (data < 0x7F)
    is_visible_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0) & (data[1:] >= 0x80)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space(data[1:]) & is_visible_end[:-1]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _map_in_chunks(func: Callable[[pa.Array], pa.Array], items: pa.Array) -> pa.Array:
    starts = range(0, max(len(items), 1), CHUNK_ITEMS)
    return pa.concat_arrays([func(items.slice(start, CHUNK_ITEMS)) for start in starts])


def _gather(ids: pa.Array, indices: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the id lists selected by each slice indices[offsets[i]:offsets[i + 1]]."""
    selected = ids.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next unused code point from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible else next(fallback_code_points))
        for byte in range(256)
    ]


def _get_word_pattern(pre_tokenizer: dict) -> str:
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"the pre-tokenizer {pre_tokenizer} is not supported")


def _require_supported(supported: bool, feature: str) -> None:
    if not supported:
        raise ValueError(f"{feature} is not supported")
