"""A directed property graph whose vertices and edges may have arbitrary attribute columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import KeySalter, fits_broadcast
from tillroll.validation import require_columns


@dataclass(frozen=True)
class Graph:
    """A directed multigraph of `vertices` with a unique `id` and `edges` from `src` to `dst`.

    Parallel edges and self-loops are allowed. The algorithms ignore edges with an endpoint missing from `vertices`.
    """

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self) -> None:
        require_columns("vertices", self.vertices, "id")
        require_columns("edges", self.edges, "src", "dst")

    def with_relationship(self, label: str) -> Graph:
        """Return a graph with the same vertices and only the edges whose `relationship` equals `label`."""
        return Graph(self.vertices, self.edges.filter(F.col("relationship") == label))

    def triplets(self) -> DataFrame:
        """Return each edge between known vertices as three structs: `src`, `edge` and `dst`."""
        vertex_structs = self.vertices.select("id", F.struct("*"))
        edges = self.edges.select("src", "dst", F.struct("*").alias("edge"))
        joined = self._join_ends(
            edges,
            vertex_structs.toDF("src", "src_vertex"),
            vertex_structs.toDF("dst", "dst_vertex"),
            "inner",
        )
        return joined.selectExpr("src_vertex AS src", "edge", "dst_vertex AS dst")

    def arcs(self) -> DataFrame:
        """Return the distinct (`src`, `dst`) pairs between known vertices, with their edge count `n`."""
        return self._between_vertices(
            self.edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
        )

    def neighbour_pairs(self) -> DataFrame:
        """Return the distinct undirected edges as `src` < `dst`, excluding self-loops."""
        undirected = self.edges.filter("src != dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        return self._between_vertices(undirected.distinct())

    def _between_vertices(self, pairs: DataFrame) -> DataFrame:
        ids = self.vertices.select("id")
        return self._join_ends(
            pairs, ids.toDF("src"), ids.toDF("dst"), "left_semi"
        ).select(*pairs.columns)

    def _join_ends(
        self, df: DataFrame, src_vertices: DataFrame, dst_vertices: DataFrame, how: str
    ) -> DataFrame:
        """Join edge-derived rows to the vertices at both endpoints, broadcasting the vertices or salting hot keys."""
        if fits_broadcast(src_vertices):
            return df.join(F.broadcast(src_vertices), "src", how).join(
                F.broadcast(dst_vertices), "dst", how
            )
        for endpoint, vertices in (("src", src_vertices), ("dst", dst_vertices)):
            salter = KeySalter(
                self.edges.select(F.explode(F.array("src", "dst")).alias(endpoint))
                .groupBy(endpoint)
                .count(),
                [endpoint],
            )
            df = (
                salter.deal(df, ["src", "dst"])
                .join(salter.copy(vertices), [endpoint, "_lane"], how)
                .drop("_lane")
            )
        return df


def in_degrees(edges: DataFrame) -> DataFrame:
    """Return the in-degree of each `id` with at least one incoming edge."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))


def count_edges(edges: DataFrame, label: str) -> DataFrame:
    """Return a single row with the number of edges whose `relationship` equals `label`."""
    return edges.filter(F.col("relationship") == label).agg(
        F.count("*").alias("n_edges")
    )
