from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tillroll.operators.graph import Graph, distances
from tillroll.operators.graph.circles import suggest_friends, count_triangles
from tillroll.operators.graph.components import connected_components
from tillroll.operators.graph.pagerank import pagerank
from tillroll.operators.graph.property_graph import count_edges, in_degrees
from tillroll.operators.graph.walks import find_walks


@pytest.fixture
def lettered(frame):
    """Return a graph factory that takes single-letter vertex IDs and two-letter friend and follow edges."""

    def make_graph(vertices: str, friends: str, follows: str) -> Graph:
        edges = [(*edge, "friend") for edge in friends.split()] + [
            (*edge, "follow") for edge in follows.split()
        ]
        return Graph(
            frame(vertices, "id string"),
            frame(edges, "src string, dst string, relationship string"),
        )

    return make_graph


@pytest.fixture
def numbered(frame):
    def make_graph(ids, edges) -> Graph:
        labelled_edges = [(*edge, "friend") for edge in edges]
        return Graph(
            frame(zip(ids), "id bigint"),
            frame(labelled_edges, "src bigint, dst bigint, relationship string"),
        )

    return make_graph


def test_graph_requires_key_columns(frame):
    vertices_df = frame([], "id int")
    edges_df = frame([], "src int, dst int")
    for args in [
        (edges_df, edges_df),
        (vertices_df, edges_df.drop("src")),
        (vertices_df, edges_df.drop("dst")),
    ]:
        with pytest.raises(ValueError, match="must have one column"):
            Graph(*args)


def test_walks_may_revisit_vertices(lettered, without_broadcasts):
    graph = lettered("abcdefg", friends="ab ae da ed", follows="bc cb ef fc")

    def format_walks(walks_df) -> list[str]:
        return sorted(
            "".join(row[vertex].id for vertex in "abcd") for row in walks_df.collect()
        )

    assert (
        format_walks(find_walks(graph))
        == "abcb aeda aefc bcbc cbcb dabc daed daef edab edae efcb fcbc".split()
    )
    assert (
        format_walks(find_walks(graph, label="friend", at_least=2))
        == "aeda dabc daed daef edab edae".split()
    )


def test_parallel_self_loops_multiply_walks_of_any_length(lettered):
    graph = lettered("a", friends="aa ax", follows="aa")
    assert [find_walks(graph, hops).count() for hops in (1, 4)] == [2, 16]


def test_in_degrees_edge_count_and_pagerank_on_small_graph(lettered):
    graph = lettered("abc", friends="ab", follows="bc cb")
    assert_same_rows(in_degrees(graph.edges), [("b", 2), ("c", 1)])
    assert collect_rows(count_edges(graph.edges, "follow")) == [(2,)]
    # These ranks still oscillate, so an off-by-one error in the iteration count would fail the assertion.
    assert dict(pagerank(graph).collect()) == pytest.approx(
        {"a": 0.01, "b": 1.090589, "c": 1.899411}, abs=1e-6
    )


def test_pagerank_handles_sinks_and_salted_source_vertex(numbered, without_broadcasts):
    rng = random.Random(0)
    edges = (
        [(rng.randrange(30), rng.randrange(40)) for _ in range(80)]
        + [(0, dst) for dst in range(40)]
        + [(1, 0)] * 9
    )
    out_degree, ranks = Counter(src for src, _ in edges), [1.0] * 45
    for _ in range(12):
        ranks = [
            0.15
            + 0.85 * sum(ranks[src] / out_degree[src] for src, dst in edges if dst == v)
            for v in range(45)
        ]
    ranks_df = pagerank(
        numbered(range(45), [*edges, (0, 99), (99, 0)]),
        reset=0.15,
        iterations=12,
        arcs_per_lane=4,
    )
    assert_same_rows(
        ranks_df, [(v, rank * 45 / sum(ranks)) for v, rank in enumerate(ranks)]
    )


def test_connected_components_of_long_chain_star_and_isolated_vertices(
    numbered, without_broadcasts
):
    chain = list(pairwise(range(3000)))
    star = [(leaf, 3999) for leaf in range(3000, 3999)]
    components_df = connected_components(
        numbered(range(4002), [*chain, *star, (4000, 4000), (4000, -1), (-1, 4001)])
    )
    expected = [(v, 0, 3000) for v in range(3000)] + [
        (v, 3000, 1000) for v in range(3000, 4000)
    ]
    assert_same_rows(components_df, [*expected, (4000, 4000, 1), (4001, 4001, 1)])


def test_hops_to_hubs_follows_edge_direction_without_depth_limit(numbered, monkeypatch):
    monkeypatch.setattr(distances, "MAX_UNMERGED_TABLES", 2)
    chain_to_hub = [(v + 1, v) for v in range(30)]
    graph = numbered(
        range(33), [*chain_to_hub, (0, 0), (0, 0), (6, 0), (0, 31), (12, 20)]
    )
    expected = [(v, 0, v if v < 6 else v - 5) for v in range(31)]
    assert_same_rows(distances.hops_to_hubs(graph, n_hubs=1), expected)


def test_shortest_paths_over_1000_hops_match_reference_bfs(frame):
    rng = random.Random(0)
    chain_edges = [(n + 1, n) for n in range(1200)]
    reverse_edges = [(n, n + 1) for n in range(400, 700)]
    shortcuts = [(n + rng.randrange(2, 9), n) for n in rng.sample(range(1100), 40)]
    edges = sorted({*chain_edges, *reverse_edges, *shortcuts})
    landmarks = [0, 650, 1195]

    expected = []
    for landmark in landmarks:
        hops, frontier = {}, {landmark}
        while frontier:
            hops |= dict.fromkeys(frontier, len(set(hops.values())))
            frontier = {
                src for src, dst in edges if dst in frontier and src not in hops
            }
        expected += [(v, landmark, n) for v, n in hops.items()]
    assert max(n for *_, n in expected) > 1000
    assert_same_rows(
        distances.shortest_path_lengths(
            frame(edges, "src int, dst int"), frame(zip(landmarks), "id int")
        ),
        expected,
    )


def test_triangle_counts_and_friend_suggestions_handle_supernode(numbered):
    n = 5000
    graph = numbered(
        range(n + 1), [(v, 0) for v in range(1, n + 1)] + [(1, 2), (2, 1), (2, 900)]
    )

    triangles_df = count_triangles(graph).filter("id <= 3")
    assert_same_rows(
        triangles_df,
        [(0, n, 2, 4 / n / (n - 1)), (1, 2, 1, 1.0), (2, 3, 2, 2 / 3), (3, 1, 0, None)],
    )
    suggestions = suggest_friends(graph, k=2).collect()
    assert len(suggestions) == 2 * n
    expected = [(1, 1, 900, 2), (1, 2, 3, 1), (2, 1, 3, 1), (2, 2, 4, 1)]
    assert_same_rows([row for row in suggestions if row.id <= 2], expected)


def test_skewed_hub_edges_are_spread_across_partitions(
    numbered, without_broadcasts, uncoalesced
):
    spokes = range(1, 6_000, 3)
    graph = numbered(
        range(6_002),
        [edge for n in spokes for edge in ((n, 0), (n + 1, n), (n + 2, n + 1))],
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in graph.arcs()
        .filter("dst = 0")
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert len(partition_sizes) > 3

    hop_counts_df = (
        distances.hops_to_hubs(graph, n_hubs=1).groupBy("hub_id", "hops").count()
    )
    assert_same_rows(
        hop_counts_df, [(0, 0, 1), (0, 1, 2_000), (0, 2, 2_000), (0, 3, 2_000)]
    )
    assert_same_rows(
        connected_components(graph).drop("id").distinct(), [(0, 6_001), (6_001, 1)]
    )
