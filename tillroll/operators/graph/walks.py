"""Enumeration of fixed-length walks in a directed graph."""

from __future__ import annotations

from itertools import pairwise
from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.graph.property_graph import Graph
from tillroll.operators.joins import many_to_many_join, repartition_if_small
from tillroll.sources.scratch import materialize


def find_walks(
    graph: Graph, hops: int = 3, label: str | None = None, at_least: int = 0
) -> DataFrame:
    """Return all walks of `hops` edges, as vertex structs `a`, `b`, ... and edge structs `ab`, `bc`, ...

    Vertices and edges may repeat. If `label` is given, `n_labelled` counts a walk's edges with that
    relationship, and only walks with `n_labelled` >= `at_least` are returned. Partial walks are pruned as
    soon as they cannot reach that minimum. Attributes are joined to the edges once, so that the complete
    walks, which far outnumber the edges, are never shuffled.
    """
    if not 1 <= hops < len(ascii_lowercase):
        raise ValueError(
            f"hops must be from 1 to {len(ascii_lowercase) - 1}, not {hops!r}"
        )
    is_labelled = (
        F.lit(False) if label is None else F.col("edge.relationship").eqNullSafe(label)
    )
    triplets = materialize(
        graph.triplets().withColumn("n_labelled", is_labelled.cast("int"))
    )

    def prune_walks(partial_walks: DataFrame, length: int) -> DataFrame:
        return (
            partial_walks.filter(F.col("n_labelled") + (hops - length) >= at_least)
            if at_least
            else partial_walks
        )

    walks = repartition_if_small(
        prune_walks(triplets.toDF("a", "ab", "b", "n_labelled"), 1)
    )
    walk_cols = ["a", "ab", "b"]
    for length, (src_col, dst_col) in enumerate(
        pairwise(ascii_lowercase[1 : hops + 1]), start=2
    ):
        next_edges = triplets.select("src.id", "edge", "dst", "n_labelled").toDF(
            "via", src_col + dst_col, dst_col, "n_more"
        )
        extended = many_to_many_join(
            walks.withColumn("via", F.col(f"{src_col}.id")), next_edges, ["via"]
        )
        walk_cols += [src_col + dst_col, dst_col]
        walks = prune_walks(
            extended.select(*walk_cols, F.expr("n_labelled + n_more AS n_labelled")),
            length,
        )
    return walks if label is not None else walks.drop("n_labelled")
