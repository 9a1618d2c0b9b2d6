"""PageRank with a fixed number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.graph.property_graph import Graph
from tillroll.operators.joins import materialize_lookup, fits_broadcast
from tillroll.sources.scratch import materialize, materialize_with_metrics
from tillroll.validation import require_positive_int, require_fraction

CHECKPOINT_INTERVAL = 10
ARCS_PER_SALT_BUCKET = 100_000


def pagerank(
    graph: Graph,
    reset: float = 0.01,
    iterations: int = 20,
    arcs_per_lane: int = ARCS_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute the `pagerank` of every vertex, normalized to sum to the number of vertices.

    Ranks start at 1. Each iteration sets a rank to `reset` plus (1 - `reset`) times the sum of its incoming
    contributions. A vertex splits its rank equally among its outgoing edges, including parallel edges and
    self-loops. The rank of sinks is not redistributed.

    Each iteration is one join and one sum. Map-side aggregation handles vertices with a high in-degree.
    Arcs of vertices with a high out-degree are salted, and the rank is replicated to each salt bucket.
    """
    require_fraction("reset", reset)
    require_positive_int("iterations", iterations)
    transitions, metrics = materialize_with_metrics(
        _build_transitions(graph, arcs_per_lane), has_lanes=F.max("dst_lanes") > 1
    )
    ranks = transitions.filter("dst_lanes IS NOT NULL").selectExpr(
        "id", "dst_lanes AS n_lanes", "1D AS rank"
    )
    can_broadcast = fits_broadcast(transitions)
    join_keys = ["id", "lane"] if metrics["has_lanes"] else ["id"]
    new_rank = reset + (1 - reset) * F.expr("sum(rank * share)")
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks)
        if metrics["has_lanes"]:
            ranks = ranks.selectExpr("*", "explode(sequence(0L, n_lanes - 1)) AS lane")
        # A shuffle hash join built on the ranks streams the transitions instead of sorting them in every iteration.
        contributions = (
            ranks.join(F.broadcast(transitions), join_keys)
            if can_broadcast
            else transitions.join(ranks.hint("shuffle_hash"), join_keys)
        )
        ranks = (
            contributions.groupBy("dst")
            .agg(F.max("dst_lanes"), new_rank)
            .toDF("id", "n_lanes", "rank")
        )

    ranks, rank_metrics = materialize_with_metrics(
        ranks.select("id", "rank"), mean=F.avg("rank")
    )
    return ranks.select(
        "id", (F.col("rank") / (rank_metrics["mean"] or 1.0)).alias("pagerank")
    )


def _build_transitions(graph: Graph, arcs_per_lane: int) -> DataFrame:
    """Build the transition table: the `share` of rank sent from `id` to `dst`, with its salt bucket in `lane`.

    Every vertex also gets a zero-weight self-loop, which carries its salt bucket count (`dst_lanes`) and
    keeps it in the result of each iteration without an outer join.
    """
    arcs = materialize(graph.arcs().withColumnRenamed("src", "id"))
    out_degrees = materialize_lookup(
        arcs.groupBy("id").agg(
            F.sum("n").alias("degree"),
            F.ceil(F.count("*") / arcs_per_lane).alias("n_lanes"),
        )
    )
    outgoing = arcs.join(out_degrees, "id").selectExpr(
        "id", "dst", "n / degree AS share", "pmod(xxhash64(dst), n_lanes) AS lane"
    )
    self_loops = (
        graph.vertices.select("id")
        .join(out_degrees, "id", "left")
        .selectExpr(
            "id",
            "id AS dst",
            "0D AS share",
            "0L AS lane",
            "coalesce(n_lanes, 1) AS dst_lanes",
        )
    )
    return outgoing.unionByName(self_loops, allowMissingColumns=True)
