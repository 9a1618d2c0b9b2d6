"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cooccurrence import symmetrize_pairs
from tillroll.operators.graph.property_graph import Graph
from tillroll.operators.joins import fits_broadcast, lookup_join
from tillroll.sources.scratch import (
    materialize,
    materialize_with_count,
    release,
    materialize_and_release,
)

CONTRACTION_RADIUS = 4


def connected_components(graph: Graph) -> DataFrame:
    """Label each vertex with its component's smallest ID (`component_id`) and size, ignoring edge direction."""
    labels = relabel_connected(
        graph.vertices.selectExpr("id", "id AS leader"),
        "leader",
        graph.neighbour_pairs(),
    )
    components = labels.groupBy("leader").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(
        labels, materialize(components), ["leader"], counted_in="component_size"
    ).drop("leader")


def relabel_connected(rows: DataFrame, label: str, links: DataFrame) -> DataFrame:
    """Map labels connected by `links` (`src`, `dst`) to one representative and materialize the relabelled `rows`.

    Each iteration merges every vertex into the nearby vertex with the lowest hash and keeps only the edges
    between different merged vertices. The graph shrinks by a constant factor per iteration regardless of
    topology, so a path of a million edges takes about ten iterations rather than a million.
    """
    edges, n_edges = materialize_with_count(links.select("src", "dst"))
    mappings = []
    while n_edges:
        mappings.append(_find_local_representatives(edges, seed=len(mappings)))
        contracted = _relabel_vertices(
            _relabel_vertices(edges, "src", mappings[-1]), "dst", mappings[-1]
        ).filter("src != dst")
        previous_edges = edges
        edges, n_edges = materialize_with_count(
            contracted.selectExpr(
                "least(src, dst) AS src", "greatest(src, dst) AS dst"
            ).distinct()
        )
        release(previous_edges)

    # Compose the mappings in reverse order, smallest first, so that each table is joined only once.
    while len(mappings) > 1:
        later, earlier = mappings.pop(), mappings.pop()
        mappings.append(
            materialize_and_release(
                _relabel_vertices(earlier, "leader", later), later, earlier
            )
        )
    return materialize_and_release(
        _relabel_vertices(rows, label, mappings[0]) if mappings else rows,
        edges,
        *mappings,
    )


def _relabel_vertices(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each ID in `column` with its representative from `mapping`, leaving unmatched IDs unchanged."""
    return (
        lookup_join(rows, mapping.toDF(column, "_leader"), [column], "left")
        .withColumn(column, F.coalesce("_leader", column))
        .select(*rows.columns)
    )


def _find_local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex in `edges` to the vertex with the lowest hash within `CONTRACTION_RADIUS` hops."""
    can_broadcast = fits_broadcast(edges)
    directed_edges = symmetrize_pairs(edges, "src", "dst").toDF("id", "neighbour")
    vertex_hash, neighbour_hash, leader_hash = (
        F.xxhash64(column, F.lit(seed)) for column in ("id", "neighbour", "leader")
    )
    min_hash_leader = F.min_by("leader", leader_hash).alias("leader")

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        return messages.groupBy(F.col("neighbour").alias("id")).agg(
            min_hash_leader, F.count("*").alias("n_offers")
        )

    # Each edge first sends its lower-hash endpoint. Later, a vertex receives its own leader back from its neighbours.
    min_hash_endpoint = F.when(vertex_hash < neighbour_hash, F.col("id")).otherwise(
        F.col("neighbour")
    )
    leaders = aggregate_messages(directed_edges.withColumn("leader", min_hash_endpoint))
    materialized_tables = []
    for _ in range(CONTRACTION_RADIUS - 1):
        if can_broadcast:
            messages = leaders.join(F.broadcast(directed_edges), "id")
        else:
            materialized_tables.append(materialize(leaders))
            messages = lookup_join(
                directed_edges, materialized_tables[-1], ["id"], counted_in="n_offers"
            )
        leaders = aggregate_messages(messages)
    return materialize_and_release(leaders.select("id", "leader"), *materialized_tables)
