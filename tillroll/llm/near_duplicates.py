"""Near-duplicate detection: LSH banding of SetSketch registers, likelihood screening and exact verification.

Documents with identical shingle sets collapse into one *node*. Nodes that match on a band of registers share
an LSH *bucket*. Candidate pairs are never materialized. Instead, nodes are compared in *tiles* of bounded
size. Each tile is screened on the registers, full shingle sets are built only for the nodes that pass, and
the tile emits no more edges than it has nodes. There are two passes:

1. Nodes are compared with others that have the same *leader*, the smallest node in any of their buckets.
   At linear cost, this connects nearly all of any duplicate cluster, however large.
2. In each bucket that still spans several connected components, nodes outside the largest one are compared
   with all others, tile by tile. This covers every candidate pair that could still merge two components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import setsketch
from tillroll.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_slices,
    run_starts,
    text_udf,
    rebatch_by_group,
)
from tillroll.llm.corpus import ROW_KEY, Corpus, text_bytes
from tillroll.llm.words import hash_ngrams, split_words
from tillroll.operators.graph.components import relabel_connected
from tillroll.operators.joins import lookup_join, repartition_if_small
from tillroll.sources.scratch import (
    materialize,
    release,
    release_shuffles,
    materialize_and_release,
)
from tillroll.validation import require_positive_int, require_fraction

# Allowed false negative rate when screening a pair that is exactly at the threshold.
SCREEN_MISS_RATE = 1e-7
# Approximate maximum number of shingles per block, so tiles of long documents hold fewer nodes.
BLOCK_SHINGLES = 500_000
# Chunk sizes that bound a task's working arrays; larger inputs are processed in several chunks.
SETS_AT_ONCE = 256
PAIRS_AT_ONCE = 2048
MATRIX_CELLS = 4 << 20
# Sentinel band for tiles that do not correspond to a bucket.
ANY_BAND = -1


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    Documents match if the Jaccard similarity of their shingle sets (`shingle_words` words per shingle) is at
    least `threshold`. LSH misses a pair of similarity s with probability (1 - s ** band_registers) ** n_bands:
    5e-7 at s = 0.8 with the defaults. A block, which is one side of a tile, holds about `block_nodes` nodes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 48
    band_registers: int = 6
    block_nodes: int = 256

    def __post_init__(self) -> None:
        require_fraction("threshold", self.threshold)
        for name in ("shingle_words", "n_bands", "band_registers", "block_nodes"):
            require_positive_int(name, getattr(self, name))

    def reached(self, part: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Return whether part / total is at least the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator()
        return ratio.denominator * part >= ratio.numerator * total


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true for rows with that
    id. Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts as
    one shingle; a null or blank text has none and matches nothing. Duplicate rows get the same result. Null
    ids sort last. Extra columns are ignored, and empty input returns no rows.
    """
    groups = _assign_groups(Corpus(docs, doc_id=id_col, text=text_col), settings)
    return groups.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per `find_near_duplicate_groups` group: the one with the smallest id.

    Ties on id are broken by the hash of the text, then by the hash of the remaining columns.
    """
    corpus = Corpus(docs, doc_id=id_col, text=text_col)
    canonical_keys = materialize(
        _assign_groups(corpus, settings)
        .select("first.id", "first.text_hash")
        .distinct()
    )
    release_shuffles(docs.sparkSession)
    other_cols = [name for name in corpus.rows.columns if name != "text"]
    row_number = F.row_number().over(
        Window.partitionBy(*ROW_KEY).orderBy(
            F.xxhash64(F.to_json(F.struct(*other_cols)))
        )
    )
    return corpus.restore(
        corpus.join(canonical_keys, "left_semi")
        .withColumn("place", row_number)
        .filter("place = 1")
    )


def _assign_groups(corpus: Corpus, settings: NearDuplicateSettings) -> DataFrame:
    """Return each row's `doc_id` and `n_shingles`, with the key and id of its group's canonical row as `first`."""
    sketch_udf = text_udf(
        partial(_sketch_texts, settings),
        "digest binary, n_shingles long, registers binary",
    )
    row_key = F.struct(*ROW_KEY, "doc_id").alias("first")
    rows = repartition_if_small(
        corpus.keyed().select(row_key, text_bytes().alias("body"))
    )
    sketches = materialize(
        rows.select("first", sketch_udf("body").alias("sketch")).select(
            "first", "sketch.*"
        )
    )
    # Materialize so that the nondeterministic node ids are stable before anything reads them.
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min("first").alias("first"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = _find_node_components(corpus, nodes, settings)
    labeled_nodes = nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    canonical_keys = materialize(
        labeled_nodes.groupBy("component").agg(
            F.min("first").alias("first"), F.count("*").alias("n_nodes")
        )
    )
    assignments = lookup_join(
        labeled_nodes.select("digest", "n_rows", "component"),
        canonical_keys,
        ["component"],
        counted_in="n_nodes",
    )
    assignments = materialize_and_release(
        assignments.select("digest", "n_rows", "first"),
        nodes,
        components,
        canonical_keys,
    )

    rows = sketches.select(
        "first.doc_id", "n_shingles", "digest", F.col("first").alias("own")
    )
    grouped_rows = lookup_join(
        rows.filter("n_shingles > 0"), assignments, ["digest"], counted_in="n_rows"
    )
    blank_rows = rows.filter("n_shingles = 0").select("doc_id", "n_shingles", "own")
    return grouped_rows.select("doc_id", "n_shingles", "first").union(blank_rows)


def _find_node_components(
    corpus: Corpus, nodes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the connected `component` of each `node` that shares a bucket with another node."""
    buckets_udf = text_udf(partial(_compute_lsh_buckets, settings), "array<long>")
    node_buckets = nodes.select(
        "node", F.explode(buckets_udf("registers")).alias("bucket")
    )
    shared_buckets = materialize(
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("n_nodes"))
        .filter("n_nodes > 1")
    )
    members = materialize(
        lookup_join(
            node_buckets, shared_buckets, ["bucket"], counted_in="n_nodes"
        ).drop("n_nodes")
    )
    release_shuffles(nodes.sparkSession)

    leaders = members.groupBy("node").agg(F.min("leader").alias("leader"))
    candidates = nodes.join(leaders, "node").select(
        "first.id", "first.text_hash", "node", "leader", "n_shingles", "registers"
    )
    # Fraction of a block's capacity that the node uses.
    load = (1 / settings.block_nodes + F.col("n_shingles") / BLOCK_SHINGLES).alias(
        "load"
    )
    node_details = materialize(
        corpus.join(candidates, "inner")
        .dropDuplicates(ROW_KEY)
        .select(
            "node",
            "leader",
            load,
            "n_shingles",
            "registers",
            text_bytes().alias("body"),
        )
    )
    release_shuffles(nodes.sparkSession)

    singletons = node_details.selectExpr("node", "load", "node AS component")
    partial_components = relabel_connected(
        singletons,
        "component",
        _find_verified_edges(_build_leader_tiles(node_details), node_details, settings),
    )
    remaining_edges = _find_verified_edges(
        _build_bucket_tiles(members, partial_components, settings),
        node_details,
        settings,
    )
    components = relabel_connected(partial_components, "component", remaining_edges)
    release(shared_buckets, members, node_details, partial_components)
    return components


def _build_leader_tiles(node_details: DataFrame) -> DataFrame:
    """Assign each leader and the nodes that share it to tiles.

    If a group spans several tiles, each node is hashed to up to two of them so that the overlap connects them.
    """
    members = node_details.select(
        "node",
        "load",
        F.explode(F.array_distinct(F.array("leader", "node"))).alias("leader"),
    )
    group_sizes = materialize(
        members.groupBy("leader")
        .agg(F.ceil(F.sum("load")).alias("n_blocks"), F.count("*").alias("n_nodes"))
        .filter("n_nodes > 1")
    )
    tile_ids = [
        F.xxhash64("leader", F.pmod(F.xxhash64("node", F.lit(salt)), "n_blocks"))
        for salt in range(2)
    ]
    return lookup_join(members, group_sizes, ["leader"], counted_in="n_nodes").select(
        F.explode(F.array_distinct(F.array(*tile_ids))).alias("tile"),
        F.lit(ANY_BAND).alias("band"),
        "node",
        F.col("node").alias("component"),
    )


def _build_bucket_tiles(
    members: DataFrame, components: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Build tiles covering every pair of nodes in a bucket, except pairs within its largest (`main`) component."""
    labeled_members = members.join(components, "node").select(
        "bucket", "node", "component", "load"
    )
    unresolved_buckets = materialize(
        labeled_members.groupBy("bucket", "component")
        .agg(F.sum("load").alias("load"), F.count("*").alias("n_nodes"))
        .groupBy("bucket")
        .agg(
            F.max_by("component", "load").alias("main"),
            F.ceil(F.max("load")).alias("main_blocks"),
            F.ceil(F.sum("load") - F.max("load")).alias("other_blocks"),
            F.sum("n_nodes").alias("n_nodes"),
        )
        .filter("other_blocks > 0")
    )
    is_main = F.expr("component = main")
    n_main = F.col("main_blocks")
    n_other = F.col("other_blocks")
    block = F.when(is_main, n_other + F.pmod(F.xxhash64("node"), n_main)).otherwise(
        F.pmod(F.xxhash64("node"), n_other)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_main, n_other).otherwise(n_other + n_main) - 1
    )
    return (
        lookup_join(
            labeled_members, unresolved_buckets, ["bucket"], counted_in="n_nodes"
        )
        .select(
            "bucket",
            "node",
            "component",
            block.alias("block"),
            F.explode(partner_blocks).alias("partner"),
        )
        .filter("block != partner")
        .select(
            F.xxhash64(
                "bucket", F.least("block", "partner"), F.greatest("block", "partner")
            ).alias("tile"),
            (F.col("bucket") % settings.n_bands).alias("band"),
            "node",
            "component",
        )
    )


def _find_verified_edges(
    tiles: DataFrame, node_details: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return (`src`, `dst`) edges between components that connect all verified matches within each tile.

    Edges are deduplicated, since two large components can match in many tiles and through many nodes.
    """

    def join_details_by_tile(members: DataFrame, *columns: str) -> DataFrame:
        with_details = members.join(node_details.select("node", *columns), "node")
        return with_details.repartition("tile").sortWithinPartitions(
            "tile", "component"
        )

    screen = partial(_screen_tiles, settings)
    verify = partial(_verify_tiles, settings)
    candidates = join_details_by_tile(tiles, "n_shingles", "registers").mapInArrow(
        screen, "tile long, node long, component long"
    )
    return (
        join_details_by_tile(candidates, "body")
        .mapInArrow(verify, "src long, dst long")
        .distinct()
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of the distinct shingles in each binary text."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    shingles = hash_ngrams(hashes, shingle_words)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < shingle_words:
            sets.append(
                hash_ngrams(hashes[start:end], end - start) + np.uint64(end - start)
            )
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            sets.append(sorted_shingles[run_starts(sorted_shingles)])
    return sets


def _sketch_texts(settings: NearDuplicateSettings, texts: pa.Array) -> pa.Array:
    sets = compute_shingle_sets(texts, settings.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    n_registers = settings.n_bands * settings.band_registers
    chunks = (
        slice(start, start + SETS_AT_ONCE)
        for start in range(0, len(sets), SETS_AT_ONCE)
    )
    registers = [
        setsketch.sketch(
            np.concatenate(sets[chunk]), lengths_to_offsets(sizes[chunk]), n_registers
        )
        for chunk in chunks
    ]
    columns = {
        "digest": pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        ),
        "n_shingles": pa.array(sizes),
        "registers": to_binary_array(
            np.concatenate(registers).ravel(), np.arange(len(sets) + 1) * n_registers
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _unpack_registers(packed: pa.Array) -> np.ndarray:
    return (
        flatten_bytes(packed)[0].view(setsketch.REGISTER_DTYPE).reshape(len(packed), -1)
    )


def _compute_lsh_buckets(settings: NearDuplicateSettings, packed: pa.Array) -> pa.Array:
    keys = setsketch.compute_band_keys(_unpack_registers(packed), settings.n_bands)
    return pa.ListArray.from_arrays(
        np.arange(len(keys) + 1) * settings.n_bands, keys.ravel()
    )


def _screen_tiles(
    settings: NearDuplicateSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes whose registers indicate a possible match in another component of the same tile.

    A pair that shares several buckets is considered only in the bucket of its first matching band.
    """
    n_registers = settings.n_bands * settings.band_registers
    # By Hoeffding's inequality, pairs with fewer equal registers can be rejected without the likelihood test.
    min_equal = n_registers * settings.threshold - np.sqrt(
        -n_registers * np.log(SCREEN_MISS_RATE) / 2
    )
    for batch in rebatch_by_group(batches, "tile"):
        tile, component, band, size = (
            batch[name].to_numpy()
            for name in ("tile", "component", "band", "n_shingles")
        )
        registers = _unpack_registers(batch["registers"])
        is_candidate = np.zeros(len(batch), bool)
        for left, right in _pairs_across_components(tile, component):
            matches = registers[left] == registers[right]
            n_equal = np.bitwise_count(np.packbits(matches, axis=1)).sum(
                axis=1, dtype=np.int64
            )
            min_size = np.minimum(size[left], size[right])
            max_size = np.maximum(size[left], size[right])
            prefiltered = np.flatnonzero(
                (n_equal >= min_equal) & settings.reached(min_size, max_size)
            )
            left = left[prefiltered]
            right = right[prefiltered]
            n_equal = n_equal[prefiltered]
            first_band = (
                matches[prefiltered]
                .reshape(-1, settings.n_bands, settings.band_registers)
                .all(axis=2)
                .argmax(axis=1)
            )
            should_test = (band[left] == ANY_BAND) | (band[left] == first_band)
            left = left[should_test]
            right = right[should_test]
            n_equal = n_equal[should_test]
            n_greater = np.count_nonzero(registers[left] > registers[right], axis=1)
            counts = (n_greater, n_registers - n_equal - n_greater, n_equal)
            size_fraction = size[left] / (size[left] + size[right])
            passed = setsketch.may_reach_threshold(
                settings.threshold, *counts, size_fraction, SCREEN_MISS_RATE
            )
            is_candidate[left[passed]] = is_candidate[right[passed]] = True
        yield batch.select(["tile", "node", "component"]).filter(is_candidate)


def _pairs_across_components(
    tile: np.ndarray, component: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of indices pairing each row with every row of an earlier component in its tile.

    Rows must be sorted by tile and component.
    """
    row_indices = np.arange(len(tile))
    tile_starts = run_starts(tile)
    row_tile_start, row_component_start = (
        np.repeat(starts, np.diff(starts, append=len(tile)))
        for starts in (tile_starts, np.union1d(tile_starts, run_starts(component)))
    )
    n_pairs = row_component_start - row_tile_start
    for chunk in run_slices(np.cumsum(n_pairs) // PAIRS_AT_ONCE):
        yield np.repeat(row_indices[chunk], n_pairs[chunk]), concat_ranges(
            row_tile_start[chunk], n_pairs[chunk]
        )


def _verify_tiles(
    settings: NearDuplicateSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify matches by exact Jaccard similarity and yield the resulting edges.

    Each edge runs from a node's component to the component of the first node it is connected to in the tile.
    """
    for batch in rebatch_by_group(batches, "tile"):
        component = batch["component"].to_numpy()
        roots = np.arange(len(batch))
        for tile in run_slices(batch["tile"].to_numpy()):
            sets = compute_shingle_sets(batch["body"][tile], settings.shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            intersections = _intersection_sizes(sets)
            roots[tile] = tile.start + _label_components(
                settings.reached(intersections, sizes[:, None] + sizes - intersections)
            )
        src, dst = np.unique(np.stack([component, component[roots]]), axis=1)
        yield pa.record_batch({"src": src, "dst": dst}).filter(src != dst)


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. The diagonal excludes elements unique to a set."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    starts = run_starts(elements[order])
    counts = np.diff(starts, append=len(order))
    starts, counts = starts[counts > 1], counts[counts > 1]
    set_indices = offsets_to_parent_indices(
        lengths_to_offsets([len(shingles) for shingles in sets])
    )[order]
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    chunk_size = max(1, MATRIX_CELLS // len(sets))
    for chunk in (
        slice(offset, offset + chunk_size)
        for offset in range(0, len(starts), chunk_size)
    ):
        incidence = np.zeros((len(sets), len(starts[chunk])), np.float32)
        incidence[
            set_indices[concat_ranges(starts[chunk], counts[chunk])],
            offsets_to_parent_indices(lengths_to_offsets(counts[chunk])),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        labels
        != (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = min_labels[min_labels]
    return labels
