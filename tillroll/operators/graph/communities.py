"""Community detection on weighted graphs using the Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    materialize_and_release,
)

# Modularity must increase by more than this to count as an improvement.
TOLERANCE = 1e-3
# Assume convergence after this many consecutive sweeps without improvement.
MAX_STALLED_SWEEPS = 3


def detect_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign a `community`, labelled by a vertex ID, to each vertex `id` that has an edge.

    `edges` is a materialized table of `src`, `dst` and a positive `weight`, with each edge in both directions.
    Vertices move between communities until modularity converges. Each community is then collapsed into a vertex,
    and the process repeats until there is no further gain. A higher `resolution` gives smaller communities.
    """
    singletons, metrics = materialize_with_metrics(
        _init_singleton_communities(edges), total=F.sum("degree")
    )
    labels = materialize(singletons.select("id", "community"))
    level_edges = edges.select("src", "dst", "weight")
    while (
        assignments := _optimize_modularity(
            level_edges, singletons, metrics["total"] or 1, resolution
        )
    ) is not None:
        labels = materialize_and_release(
            _map_to_communities(labels, "community", assignments), labels
        )
        contracted = _map_to_communities(
            _map_to_communities(level_edges, "src", assignments), "dst", assignments
        )
        level_edges = materialize_and_release(
            contracted.groupBy("src", "dst").agg(F.sum("weight").alias("weight")),
            level_edges,
            assignments,
        )
        singletons = materialize_and_release(
            _init_singleton_communities(level_edges), singletons
        )
    release(level_edges, singletons)
    return labels


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    vertices = edges.groupBy(F.col("src").alias("id")).agg(
        F.sum("weight").alias("degree"), F.count("*").alias("n_links")
    )
    return vertices.withColumn("community", F.col("id"))


def _map_to_communities(
    df: DataFrame, column: str, assignments: DataFrame
) -> DataFrame:
    mapping = assignments.select("id", "community").toDF(column, "_name")
    return (
        lookup_join(df, mapping, [column])
        .withColumn(column, F.col("_name"))
        .drop("_name")
    )


def _optimize_modularity(
    edges: DataFrame, singletons: DataFrame, total_weight: float, resolution: float
) -> DataFrame | None:
    """Run the local moving phase and return the best assignments, or None if they don't improve on `singletons`.

    Updates are synchronous, so two vertices could swap communities indefinitely. A sweep therefore allows only
    moves to higher-volume communities. If that brings no improvement, a random half of the vertices may move
    in any direction.
    """
    assignments, best, best_modularity, n_stalled, materialized_tables = (
        singletons,
        singletons,
        -math.inf,
        0,
        [],
    )
    for sweep in count():
        can_move = (
            F.xxhash64("id", F.lit(sweep)) > 0 if n_stalled else F.col("is_heavier")
        )
        updated, metrics = materialize_with_metrics(
            _move_vertices(edges, assignments, resolution / total_weight, can_move),
            modularity=F.coalesce(F.sum("own_gain") / total_weight, F.lit(0.0)),
            n_restless=F.count_if(F.expr("best_gain > own_gain")),
        )
        materialized_tables.append(updated)
        n_stalled = (
            0 if metrics["modularity"] > best_modularity + TOLERANCE else n_stalled + 1
        )
        if metrics["modularity"] > best_modularity + 1e-12:
            best, best_modularity = assignments, metrics["modularity"]
        converged = not metrics["n_restless"] or n_stalled == MAX_STALLED_SWEEPS
        release(
            *(
                table
                for table in materialized_tables
                if table is not best and (converged or table is not updated)
            )
        )
        if converged:
            return None if best is singletons else best
        assignments = updated


def _move_vertices(
    edges: DataFrame, assignments: DataFrame, penalty: float, can_move: Column
) -> DataFrame:
    """Move each vertex to the allowed community with the highest modularity gain.

    `own_gain` is the gain for the vertex's community before the move.
    """
    assignments = assignments.select("id", "degree", "n_links", "community")
    volumes = assignments.groupBy("community").agg(
        F.sum("degree").alias("volume"), F.sum("n_links").alias("n_ends")
    )
    neighbours = assignments.selectExpr("id AS dst", "community AS option", "n_links")
    community_weights = (
        lookup_join(
            edges.filter("src != dst"), neighbours, ["dst"], counted_in="n_links"
        )
        .selectExpr("src AS id", "option", "weight")
        .unionByName(assignments.selectExpr("id", "community AS option", "0 AS weight"))
        .groupBy("id", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    candidates = lookup_join(
        community_weights, assignments, ["id"], counted_in="n_links"
    )
    candidates = lookup_join(
        candidates, volumes, ["community"], counted_in="n_ends"
    ).drop("n_ends")
    candidates = lookup_join(
        candidates,
        volumes.toDF("option", "option_volume", "n_ends"),
        ["option"],
        counted_in="n_ends",
    )

    is_current = F.col("option") == F.col("community")
    volume_excluding_self = F.col("option_volume") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    gain = F.col("weight") - F.col("degree") * penalty * volume_excluding_self
    return (
        candidates.withColumn(
            "is_heavier",
            F.expr(
                "option_volume > volume OR (option_volume = volume AND option < community)"
            ),
        )
        .groupBy("id", "degree", "n_links")
        .agg(
            F.max_by(
                "option",
                F.when(is_current | can_move, F.struct(gain, is_current, "option")),
            ).alias("community"),
            F.max(F.when(is_current, gain)).alias("own_gain"),
            F.max(gain).alias("best_gain"),
        )
    )
