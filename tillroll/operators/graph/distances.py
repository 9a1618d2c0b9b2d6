"""Shortest path lengths, in hops, to a set of landmark vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.graph.property_graph import Graph
from tillroll.operators.joins import (
    KeySalter,
    materialize_lookup,
    broadcast_if_small,
    fits_broadcast,
    many_to_many_join,
)
from tillroll.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_and_release,
)
from tillroll.validation import require_positive_int

STEPS_PER_WRITE = 8
MAX_UNMERGED_TABLES = 8
UNUSUAL_DEPTH = 24
# Path doubling may generate as many rows as the initial path table has, or this many if that is larger.
MIN_DOUBLING_BUDGET = 1_000_000


def hops_to_hubs(graph: Graph, n_hubs: int = 3) -> DataFrame:
    """Return the `hops` from each `id` to each reachable `hub_id`, one of the top `n_hubs` vertices by in-degree."""
    require_positive_int("n_hubs", n_hubs)
    arcs = materialize(graph.arcs())
    hubs = (
        arcs.groupBy("dst")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "dst")
        .limit(n_hubs)
    )
    return shortest_path_lengths(arcs, hubs.select("dst")).withColumnRenamed(
        "landmark", "hub_id"
    )


def shortest_path_lengths(arcs: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Return the minimum `hops` along (`src`, `dst`) arcs from each `id` to each `landmark`, with no depth limit.

    Runs a reverse breadth-first search from all landmarks at once, expanding only the frontier.
    An unusually deep search indicates long chains, so it then doubles its stride (path doubling)
    as long as the estimated cost stays within budget.
    """
    frontier = materialize(
        landmarks.toDF("id").selectExpr("id", "id AS landmark", "0 AS hops").distinct()
    )
    # Zero-length self-loops retain discovered vertices without an outer join, whose hot keys could not be split.
    self_loops = arcs.select("src").distinct().selectExpr("src", "src", "0")
    paths, n_paths = materialize_with_count(
        arcs.selectExpr("src", "dst", "1 AS length").union(self_loops)
    )
    visited = frontier
    visited_tables = [frontier]
    depth = 0
    stride = 1
    while True:
        depths = range(depth, depth + STEPS_PER_WRITE * stride, stride)
        discovered, metrics = materialize_with_metrics(
            _expand_frontier(frontier, paths, visited, depths), farthest=F.max("hops")
        )
        visited = visited.unionByName(discovered)
        depth = depths.stop
        if metrics["farthest"] != depth:
            return visited
        visited_tables.append(discovered)
        if len(visited_tables) > MAX_UNMERGED_TABLES:
            visited = materialize_and_release(visited, *visited_tables)
            visited_tables = [visited]
        frontier = visited_tables[-1].filter(F.col("hops") == depth)
        if depth >= UNUSUAL_DEPTH:
            paths = materialize_and_release(
                _prune_steps(paths, visited, frontier), paths
            )
            if _estimate_doubling_cost(paths, stride) <= max(
                n_paths, MIN_DOUBLING_BUDGET
            ):
                paths = materialize_and_release(_double_paths(paths, stride), paths)
                stride = 2 * stride


def _expand_frontier(
    frontier: DataFrame, paths: DataFrame, visited: DataFrame, depths: range
) -> DataFrame:
    """Expand the frontier once from each of `depths` and return the newly discovered vertices per landmark."""
    visited_keys = broadcast_if_small(visited.select("id", "landmark"))
    discovered = frontier
    paths = paths.withColumnRenamed("dst", "id")
    salter = (
        None
        if fits_broadcast(paths)
        else KeySalter(paths.groupBy("id").count(), ["id"])
    )
    paths = salter.deal(paths) if salter else F.broadcast(paths)
    for depth in depths:
        expanded = (
            salter.copy(discovered).join(paths, ["id", "_lane"])
            if salter
            else discovered.join(paths, "id")
        )
        discovered = (
            expanded.filter(f"length = 0 OR hops = {depth}")
            .selectExpr("src AS id", "landmark", "hops + length AS hops")
            .groupBy("id", "landmark")
            .agg(F.min("hops").alias("hops"))
            .join(visited_keys, ["id", "landmark"], "left_anti")
        )
    return discovered


def _prune_steps(
    paths: DataFrame, visited: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Drop paths whose source vertex has already been visited by every active search."""
    active_landmarks = frontier.select("landmark").distinct()
    visit_counts = (
        visited.join(active_landmarks, "landmark")
        .groupBy(F.col("id").alias("src"))
        .count()
    )
    settled = visit_counts.filter(
        F.col("count") == active_landmarks.select(F.count("*")).scalar()
    )
    return paths.join(materialize_lookup(settled), "src", "left_anti")


def _estimate_doubling_cost(paths: DataFrame, stride: int) -> float:
    """Estimate how many paths `_double_paths` would generate, using only vertex degrees."""
    in_degrees = (
        paths.filter(F.col("length") == stride)
        .groupBy("dst")
        .count()
        .toDF("via", "n_in")
    )
    out_degrees = paths.groupBy("src").count().toDF("via", "n_out")
    return (
        in_degrees.join(out_degrees, "via")
        .selectExpr("sum(double(n_in) * n_out)")
        .first()[0]
        or 0
    )


def _double_paths(paths: DataFrame, stride: int) -> DataFrame:
    """Extend the shortest paths of up to `stride` arcs to those of up to `2 * stride` arcs."""
    prefixes = paths.filter(F.col("length") == stride).toDF(
        "src", "via", "first_length"
    )
    extended = many_to_many_join(prefixes, paths.toDF("via", "dst", "length"), ["via"])
    all_paths = paths.union(extended.selectExpr("src", "dst", "first_length + length"))
    return all_paths.groupBy("src", "dst").agg(F.min("length").alias("length"))
