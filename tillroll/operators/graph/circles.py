"""Common-neighbour algorithms: triangle counting and friend suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cooccurrence import Cooccurrence, symmetrize_pairs
from tillroll.operators.graph.property_graph import Graph
from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.scratch import materialize


def count_triangles(graph: Graph) -> DataFrame:
    """Compute each vertex's neighbour count, triangle count and local `clustering` coefficient, ignoring direction.

    Edges are oriented from lower to higher degree. With m edges, this bounds every adjacency list by
    sqrt(2m), even for hubs. Each triangle is found exactly once by intersecting two adjacency lists.
    """
    edges = materialize(graph.neighbour_pairs())
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    degrees = broadcast_if_small(
        materialize(endpoints.groupBy("id").agg(F.count("*").alias("n_neighbours")))
    )
    adjacency = materialize(
        edges.join(degrees.toDF("src", "src_degree"), "src")
        .join(degrees.toDF("dst", "dst_degree"), "dst")
        .selectExpr(
            "if(src_degree <= dst_degree, src, dst) AS low",
            "if(src_degree <= dst_degree, dst, src) AS up",
        )
        .groupBy("low")
        .agg(F.collect_list("up").alias("above_low"))
    )
    triangle_counts = (
        adjacency.withColumn("middle", F.explode("above_low"))
        .join(broadcast_if_small(adjacency).toDF("middle", "above_middle"), "middle")
        .select(
            "low",
            "middle",
            F.explode(F.array_intersect("above_low", "above_middle")).alias("high"),
        )
        .select(F.explode(F.array("low", "middle", "high")).alias("id"))
        .groupBy("id")
        .agg(F.count("*").alias("n_triangles"))
    )
    return (
        graph.vertices.select("id")
        .join(degrees, "id", "left")
        .join(triangle_counts, "id", "left")
        .fillna(0, ["n_neighbours", "n_triangles"])
        .withColumn(
            "clustering",
            F.expr("try_divide(n_triangles, n_neighbours * (n_neighbours - 1D) / 2)"),
        )
    )


def suggest_friends(graph: Graph, k: int = 5, label: str = "friend") -> DataFrame:
    """Return each vertex's top `k` non-friends by mutual friend count, breaking ties by ascending ID.

    A friendship is an edge with the given label in either direction. Each vertex's friends form a group, so
    mutual friends are counted as co-occurrences, without enumerating all pairs of a high-degree vertex's friends.
    """
    friends = materialize(
        symmetrize_pairs(graph.with_relationship(label).neighbour_pairs(), "src", "dst")
    )
    return (
        Cooccurrence(friends, "src", "dst")
        .top_partners(k, excluded=friends.toDF("member", "partner"))
        .selectExpr(
            "member AS id",
            "position",
            "partner AS candidate_id",
            "n_shared AS n_common",
        )
    )
