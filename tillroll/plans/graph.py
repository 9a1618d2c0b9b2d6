"""Queries on the customers' social graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.graph import (
    Graph,
    circles,
    components,
    distances,
    pagerank,
    property_graph,
    walks,
)
from tillroll.plans import sql_parts as sql
from tillroll.sources.dataset import read_table

_WALK_COLUMNS = [
    f"{alias}.{field} AS {alias}_{field}"
    for alias in ("a", "ab", "b", "bc", "c", "cd", "d")
    for field in (("id", "name", "age") if len(alias) == 1 else ("relationship",))
]

_NEIGHBOURS = """neighbours AS (
    SELECT src AS id, dst AS other FROM links WHERE src <> dst UNION SELECT dst, src FROM links WHERE src <> dst)"""


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with the name and age of its source and destination vertices."""
    src_cols, dst_cols = (
        [f"edge.{v}", f"{v}.name AS {v}_name", f"{v}.age AS {v}_age"]
        for v in ("src", "dst")
    )
    return (
        _read_people_graph(spark, data_dir)
        .triplets()
        .selectExpr(*src_cols, "edge.relationship", *dst_cols)
    )


GRAPH_TRIPLETS_SQL = """
SELECT src, a.name AS src_name, a.age AS src_age, relationship, dst, b.name AS dst_name, b.age AS dst_age
FROM people_links JOIN people a ON src = a.id JOIN people b ON dst = b.id"""


def graph_chain_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all directed walks of length three."""
    return walks.find_walks(_read_people_graph(spark, data_dir)).selectExpr(
        *_WALK_COLUMNS
    )


GRAPH_CHAIN_WALKS_SQL = """
SELECT a.id AS a_id, a.name AS a_name, a.age AS a_age, ab.relationship AS ab_relationship,
       b.id AS b_id, b.name AS b_name, b.age AS b_age, bc.relationship AS bc_relationship,
       c.id AS c_id, c.name AS c_name, c.age AS c_age, cd.relationship AS cd_relationship,
       d.id AS d_id, d.name AS d_name, d.age AS d_age
FROM people_links ab JOIN people_links bc ON ab.dst = bc.src JOIN people_links cd ON bc.dst = cd.src
JOIN people a ON a.id = ab.src JOIN people b ON b.id = bc.src
JOIN people c ON c.id = cd.src JOIN people d ON d.id = cd.dst"""


def graph_friend_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directed walks of length three with at least two `friend` edges."""
    friend_walks = walks.find_walks(
        _read_people_graph(spark, data_dir), label="friend", at_least=2
    )
    return friend_walks.selectExpr(*_WALK_COLUMNS, "n_labelled AS n_friend")


GRAPH_FRIEND_CHAINS_SQL = f"""
SELECT *, len([kind FOR kind IN [ab_relationship, bc_relationship, cd_relationship] IF kind = 'friend'])::INTEGER
    AS n_friend
FROM ({GRAPH_CHAIN_WALKS_SQL}) WHERE n_friend >= 2"""


def graph_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree of each vertex with at least one incoming edge."""
    return property_graph.in_degrees(read_table(spark, data_dir, "people_links"))


GRAPH_IN_DEGREES_SQL = (
    "SELECT dst AS id, count(*) AS in_degree FROM people_links GROUP BY dst"
)


def graph_follow_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the `follow` edges."""
    return property_graph.count_edges(
        read_table(spark, data_dir, "people_links"), "follow"
    )


GRAPH_FOLLOW_COUNT_SQL = (
    "SELECT count(*) AS n_edges FROM people_links WHERE relationship = 'follow'"
)


def graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's PageRank with 20 iterations and reset probability 0.01."""
    return pagerank.pagerank(_read_people_graph(spark, data_dir))


GRAPH_PAGERANK_SQL = f"WITH RECURSIVE {sql.EDGES_CTE}, vertices AS (FROM people), {sql.PAGERANK_CTE} SELECT * FROM ranked"


def graph_friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five new friends per person, ranked by mutual friend count."""
    return circles.suggest_friends(_read_people_graph(spark, data_dir))


GRAPH_FRIEND_SUGGESTIONS_SQL = f"""
WITH {sql.EDGES_CTE}, links AS (FROM edges WHERE relationship = 'friend'), {_NEIGHBOURS},
candidates AS (
    SELECT mine.id, theirs.other, count(*) AS n_common
    FROM neighbours mine JOIN neighbours theirs ON mine.other = theirs.id AND mine.id <> theirs.other GROUP BY ALL)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY n_common DESC, other)::INTEGER AS "position",
       other AS candidate_id, n_common
FROM candidates ANTI JOIN neighbours USING (id, other) QUALIFY "position" <= 5"""


def graph_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's triangle count and local clustering coefficient."""
    return circles.count_triangles(_read_people_graph(spark, data_dir))


GRAPH_TRIANGLE_COUNTS_SQL = f"""
WITH {sql.EDGES_CTE}, links AS (FROM edges), {_NEIGHBOURS},
corners AS (
    SELECT one.id FROM neighbours one
    JOIN neighbours closing ON closing.id = one.other AND closing.other > one.other
    JOIN neighbours two ON two.id = one.id AND two.other = closing.other),
counts AS (
    SELECT id, (SELECT count(*) FROM neighbours WHERE neighbours.id = people.id) AS n_neighbours,
           (SELECT count(*) FROM corners WHERE corners.id = people.id) AS n_triangles
    FROM people)
SELECT *, n_triangles / nullif(n_neighbours * (n_neighbours - 1) // 2, 0) AS clustering FROM counts"""


def graph_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the social graph."""
    return components.connected_components(_read_people_graph(spark, data_dir))


GRAPH_CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.EDGES_CTE}, links AS (FROM edges), {_NEIGHBOURS},
labels (id, component_id) USING KEY (id) AS (
    SELECT id, id FROM people
    UNION
    SELECT other, min(changed.component_id)
    FROM labels changed JOIN neighbours USING (id) JOIN recurring.labels known ON known.id = other
    WHERE changed.component_id < known.component_id GROUP BY other)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels"""


def graph_hops_to_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest path lengths from each person to the three vertices with the highest in-degree."""
    return distances.hops_to_hubs(_read_people_graph(spark, data_dir))


GRAPH_HOPS_TO_HUBS_SQL = f"""
WITH RECURSIVE {sql.EDGES_CTE},
hubs AS (SELECT dst FROM edges GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 3),
reached (id, hub_id, hops) USING KEY (id, hub_id) AS (
    SELECT dst, dst, 0 FROM hubs
    UNION
    SELECT DISTINCT src, hub_id, hops + 1
    FROM reached latest JOIN edges ON dst = latest.id
    WHERE NOT EXISTS (FROM recurring.reached known WHERE known.id = src AND known.hub_id = latest.hub_id))
SELECT * FROM reached"""


def _read_people_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph(
        read_table(spark, data_dir, "people"),
        read_table(spark, data_dir, "people_links"),
    )
