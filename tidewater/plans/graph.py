"""Property-graph jobs over ``graph_nodes`` and ``graph_edges``, and co-appearance
degrees from ``appearance_lines``.

Update jobs write the new node and edge tables below the shared checkpoint
folder (plain Parquet has no in-place update) and return the rows they
matched or created.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import WHITESPACE_CLASS
from tidewater.operators import graph as gr
from tidewater.session import checkpointed, work_path
from tidewater.sources import load_table

HOT_PERSON = "Oskar Venhold"
SECOND_PERSON = "Mira Kastelan"
HOT_FILM = "Hollow Meridian"


def _graph(spark: SparkSession, base: str) -> gr.Graph:
    return gr.Graph(load_table(spark, base, "graph_nodes"), load_table(spark, base, "graph_edges"))


def _write_graph(spark: SparkSession, name: str, g: gr.Graph, nodes: bool = True, edges: bool = True) -> str:
    out = work_path(spark, name)
    if nodes:
        g.nodes.write.parquet(os.path.join(out, "graph_nodes"))
    if edges:
        g.edges.write.parquet(os.path.join(out, "graph_edges"))
    return out


def node_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Co-appearance degree per first id of the adjacency lines."""
    return gr.node_degrees(load_table(spark, base, "appearance_lines"))


_DEGREES = f"""
deg AS (SELECT p[1]::BIGINT AS node_id, sum(len(p) - 1)::BIGINT AS degree
        FROM (SELECT regexp_extract_all(value, '[^{WHITESPACE_CLASS}]+') AS p
              FROM appearance_lines)
        WHERE len(p) > 0 GROUP BY 1)
"""

NODE_DEGREES_SQL = f"WITH {_DEGREES} SELECT * FROM deg"


def most_connected(spark: SparkSession, base: str) -> DataFrame:
    """The id with the largest degree (ties to the smaller id) and its name."""
    return gr.most_connected(node_degrees(spark, base), load_table(spark, base, "graph_nodes"))


MOST_CONNECTED_SQL = f"""
WITH {_DEGREES}, top AS (SELECT * FROM deg ORDER BY degree DESC, node_id LIMIT 1)
SELECT top.node_id, n.name, top.degree FROM top LEFT JOIN graph_nodes n ON n.node_id = top.node_id
"""


def least_connected(spark: SparkSession, base: str) -> DataFrame:
    """Every named id at the smallest positive degree."""
    return gr.least_connected(node_degrees(spark, base), load_table(spark, base, "graph_nodes"))


LEAST_CONNECTED_SQL = f"""
WITH {_DEGREES}
SELECT d.node_id, n.name, d.degree FROM deg d JOIN graph_nodes n ON n.node_id = d.node_id
WHERE d.degree = (SELECT min(degree) FROM deg WHERE degree > 0)
"""


def scan_nodes(spark: SparkSession, base: str, label: str = "Movie", limit: int = 10) -> DataFrame:
    """Up to 10 movie nodes."""
    return gr.scan_nodes(_graph(spark, base), label, limit).select("node_id", "labels", "title", "released")


def film_cast(spark: SparkSession, base: str, title: str = HOT_FILM) -> DataFrame:
    """People who acted in a film, one row per credit, by name."""
    m = gr.match_edges(_graph(spark, base), "ACTED_IN", "Person", "Movie", dst_where=F.col("title") == title)
    return m.select(F.col("dst_title").alias("title"), F.col("src_name").alias("name")).orderBy("name")


_ACTED = """
acted AS (SELECT s.name AS name, s.node_id AS src_id, d.title AS title, d.node_id AS dst_id, e.earnings
          FROM graph_edges e JOIN graph_nodes s ON e.src = s.node_id JOIN graph_nodes d ON e.dst = d.node_id
          WHERE e.type = 'ACTED_IN' AND list_contains(s.labels, 'Person') AND list_contains(d.labels, 'Movie'))
"""

FILM_CAST_SQL = f"WITH {_ACTED} SELECT title, name FROM acted WHERE title = '{HOT_FILM}' ORDER BY name"


def actor_films(spark: SparkSession, base: str, name: str = HOT_PERSON) -> DataFrame:
    """Films a person acted in, one row per credit."""
    m = gr.match_edges(_graph(spark, base), "ACTED_IN", "Person", "Movie", src_where=F.col("name") == name)
    return m.select(F.col("src_name").alias("name"), F.col("dst_title").alias("title"))


ACTOR_FILMS_SQL = f"WITH {_ACTED} SELECT name, title FROM acted WHERE name = '{HOT_PERSON}'"


def actor_film_count(spark: SparkSession, base: str, name: str = HOT_PERSON) -> DataFrame:
    """Number of a person's acting credits (0 when none)."""
    m = gr.match_edges(_graph(spark, base), "ACTED_IN", "Person", "Movie", src_where=F.col("name") == name)
    return gr.count_matches(m)


ACTOR_FILM_COUNT_SQL = f"WITH {_ACTED} SELECT count(*)::BIGINT AS n FROM acted WHERE name = '{HOT_PERSON}'"


def films_of_either_actor(spark: SparkSession, base: str,
                          names: tuple[str, str] = (HOT_PERSON, SECOND_PERSON)) -> DataFrame:
    """Films of either person, one row per credit."""
    m = gr.match_edges(_graph(spark, base), "ACTED_IN", "Person", "Movie",
                       src_where=F.col("name").isin(list(names)))
    return m.select(F.col("dst_title").alias("title"), F.col("src_name").alias("name"))


FILMS_OF_EITHER_ACTOR_SQL = (f"WITH {_ACTED} SELECT title, name FROM acted "
                             f"WHERE name IN ('{HOT_PERSON}', '{SECOND_PERSON}')")


def average_earnings(spark: SparkSession, base: str) -> DataFrame:
    """Mean earnings over acting credits from a Person to a Movie."""
    return gr.edge_average(_graph(spark, base), "ACTED_IN", "earnings", "Person", "Movie", "avg_earnings")


AVERAGE_EARNINGS_SQL = f"WITH {_ACTED} SELECT avg(earnings)::DOUBLE AS avg_earnings FROM acted"


def contacts_high_earning_roles(spark: SparkSession, base: str, start: str = HOT_PERSON,
                                min_born: int = 1960, min_earnings: int = 10000000) -> DataFrame:
    """A person's contacts born in or after 1960 and their roles paid at least 10,000,000."""
    paths = gr.match_two_hop(_graph(spark, base), "Person", F.col("name") == start, "HAS_CONTACT", "Person",
                             "ACTED_IN", "Movie", mid_where=F.col("born") >= min_born,
                             second_where=F.col("earnings") >= min_earnings)
    return (paths.select(F.col("mid_name").alias("contact_name"), F.col("mid_born").alias("contact_born"),
                         F.col("e2_earnings").alias("earnings"))
                 .orderBy(F.col("earnings").desc()))


CONTACTS_HIGH_EARNING_ROLES_SQL = f"""
SELECT c.name AS contact_name, c.born AS contact_born, e2.earnings
FROM graph_nodes s
JOIN graph_edges e1 ON e1.src = s.node_id AND e1.type = 'HAS_CONTACT'
JOIN graph_nodes c ON c.node_id = e1.dst
JOIN graph_edges e2 ON e2.src = c.node_id AND e2.type = 'ACTED_IN'
JOIN graph_nodes m ON m.node_id = e2.dst
WHERE s.name = '{HOT_PERSON}' AND list_contains(s.labels, 'Person') AND list_contains(c.labels, 'Person')
  AND list_contains(m.labels, 'Movie') AND c.born >= 1960 AND e2.earnings >= 10000000
ORDER BY e2.earnings DESC
"""


def contact_film_paths(spark: SparkSession, base: str, start: str = HOT_PERSON,
                       min_born: int = 1960, min_earnings: int = 10000000) -> DataFrame:
    """A person, their contacts born in or after 1960, and the films of those contacts' well-paid roles."""
    paths = gr.match_two_hop(_graph(spark, base), "Person", F.col("name") == start, "HAS_CONTACT", "Person",
                             "ACTED_IN", "Movie", mid_where=F.col("born") >= min_born,
                             second_where=F.col("earnings") >= min_earnings)
    columns = {"start_node_id": "person_id", "start_name": "person_name", "start_born": "person_born",
               "mid_node_id": "contact_id", "mid_name": "contact_name", "mid_born": "contact_born",
               "end_node_id": "movie_id", "end_title": "movie_title", "end_released": "movie_released"}
    return paths.select(*[F.col(c).alias(name) for c, name in columns.items()])


CONTACT_FILM_PATHS_SQL = f"""
SELECT s.node_id AS person_id, s.name AS person_name, s.born AS person_born, c.node_id AS contact_id,
       c.name AS contact_name, c.born AS contact_born, m.node_id AS movie_id, m.title AS movie_title,
       m.released AS movie_released
FROM graph_nodes s
JOIN graph_edges e1 ON e1.src = s.node_id AND e1.type = 'HAS_CONTACT'
JOIN graph_nodes c ON c.node_id = e1.dst
JOIN graph_edges e2 ON e2.src = c.node_id AND e2.type = 'ACTED_IN'
JOIN graph_nodes m ON m.node_id = e2.dst
WHERE s.name = '{HOT_PERSON}' AND list_contains(s.labels, 'Person') AND list_contains(c.labels, 'Person')
  AND list_contains(m.labels, 'Movie') AND c.born >= 1960 AND e2.earnings >= 10000000
"""


def create_linked_movie(spark: SparkSession, base: str, name: str = HOT_PERSON,
                        title: str = "Lantern Road") -> DataFrame:
    """A new film and an acting credit to it for every person with the name; writes the graph."""
    g = _graph(spark, base)
    new_graph, created = gr.create_linked(g, "Person", F.col("name") == name, "Movie", {"title": title},
                                          "ACTED_IN")
    _write_graph(spark, "create_linked_movie", new_graph)
    return created


def set_node_property(spark: SparkSession, base: str, name: str = HOT_PERSON,
                      born_state: str = "Kanada") -> DataFrame:
    """Set born_state on the persons with the name; writes and returns the node table."""
    g = gr.set_property(_graph(spark, base), "Person", F.col("name") == name, "born_state", born_state)
    out = _write_graph(spark, "set_node_property", g, edges=False)
    return spark.read.parquet(os.path.join(out, "graph_nodes"))


SET_NODE_PROPERTY_SQL = f"""
SELECT node_id, labels, name, born,
       CASE WHEN list_contains(labels, 'Person') AND name = '{HOT_PERSON}' THEN 'Kanada' ELSE born_state END
         AS born_state, title, released
FROM graph_nodes
"""


def label_rich_actors(spark: SparkSession, base: str, minimum: int = 50000000, label: str = "Rich") -> DataFrame:
    """Persons whose acting earnings sum to at least the minimum, labelled Rich; writes the nodes."""
    new_graph, labelled = gr.label_by_total(_graph(spark, base), "ACTED_IN", "earnings", minimum, label)
    _write_graph(spark, "label_rich_actors", new_graph, edges=False)
    return labelled


LABEL_RICH_ACTORS_SQL = """
WITH tot AS (SELECT e.src AS node_id, sum(e.earnings)::BIGINT AS total_earnings
             FROM graph_edges e JOIN graph_nodes d ON e.dst = d.node_id
             WHERE e.type = 'ACTED_IN' AND list_contains(d.labels, 'Movie') GROUP BY e.src)
SELECT n.node_id,
       CASE WHEN list_contains(n.labels, 'Rich') THEN n.labels ELSE list_append(n.labels, 'Rich') END AS labels,
       t.total_earnings
FROM tot t JOIN graph_nodes n ON n.node_id = t.node_id
WHERE list_contains(n.labels, 'Person') AND t.total_earnings >= 50000000
"""


DEFAULT_MERGE_ROWS = [("Person", "name", HOT_PERSON), ("Movie", "title", "Paper Harbour")]


def merge_nodes(spark: SparkSession, base: str,
                rows: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Match nodes by label and key property or create them; writes the node table."""
    new_graph, result = gr.merge_nodes(_graph(spark, base), rows or DEFAULT_MERGE_ROWS)
    _write_graph(spark, "merge_nodes", new_graph, edges=False)
    return result.select("node_id", "labels", "name", "title", "created")


def merge_viewed_edges(spark: SparkSession, base: str,
                       pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Add views of films by people to VIEWED counters, creating missing ones; writes the edges."""
    new_graph, report = gr.merge_edge_counter(_graph(spark, base), pairs or [(HOT_PERSON, "Salt Over Lindow")])
    _write_graph(spark, "merge_viewed_edges", new_graph, nodes=False)
    return report


MERGE_VIEWED_EDGES_SQL = f"""
WITH p AS (SELECT s.node_id AS src, m.node_id AS dst, 1 AS n FROM graph_nodes s, graph_nodes m
           WHERE list_contains(s.labels, 'Person') AND s.name = '{HOT_PERSON}'
             AND list_contains(m.labels, 'Movie') AND m.title = 'Salt Over Lindow'),
e AS (SELECT src, dst, view_count FROM graph_edges WHERE type = 'VIEWED')
SELECT e.src, e.dst, (e.view_count + p.n)::BIGINT AS view_count, false AS created FROM e JOIN p USING (src, dst)
UNION ALL
SELECT p.src, p.dst, p.n::BIGINT AS view_count, true AS created FROM p
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.src = p.src AND e.dst = p.dst)
"""


def degrees_of_separation(spark: SparkSession, base: str, start: int | None = None) -> DataFrame:
    """Fewest co-appearances between everyone and ``start`` (default: the best-connected person)."""
    lines, nodes = load_table(spark, base, "appearance_lines"), load_table(spark, base, "graph_nodes")
    if start is None:
        first = gr.most_connected(gr.node_degrees(lines), nodes).select(F.col("node_id").alias("id"))
    else:
        first = spark.createDataFrame([(start,)], "id long")
    reached = gr.steps_from(checkpointed(gr.co_appearances(lines)), first)
    return (reached.withColumnRenamed("id", "node_id").join(nodes.select("node_id", "name"), "node_id", "left")
                   .select("node_id", "name", "steps"))


DEGREES_OF_SEPARATION_SQL = f"""
WITH RECURSIVE {_DEGREES},
pairs AS (SELECT p[1]::BIGINT AS a, unnest(p)::BIGINT AS b
          FROM (SELECT regexp_extract_all(value, '[^{WHITESPACE_CLASS}]+') AS p FROM appearance_lines) WHERE len(p) > 0),
links AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
walk(node_id, steps) USING KEY (node_id) AS (
    (SELECT node_id, 0 FROM deg ORDER BY degree DESC, node_id LIMIT 1)
    UNION
    (SELECT l.b, min(w.steps) + 1 FROM walk w JOIN links l ON l.a = w.node_id
     WHERE l.b NOT IN (SELECT node_id FROM recurring.walk) GROUP BY l.b))
SELECT w.node_id, n.name, w.steps FROM walk w LEFT JOIN graph_nodes n ON n.node_id = w.node_id
"""


def close_knit_people(spark: SparkSession, base: str) -> DataFrame:
    """For everyone with two co-stars or more, how many of these also appear with one another."""
    lines, nodes = load_table(spark, base, "appearance_lines"), load_table(spark, base, "graph_nodes")
    found = gr.closeness(checkpointed(gr.co_appearances(lines))).withColumnRenamed("id", "node_id")
    return found.join(nodes.select("node_id", "name"), "node_id", "left").select(
        "node_id", "name", "n_links", "n_triangles", "closeness")


CLOSE_KNIT_PEOPLE_SQL = f"""
WITH pairs AS (SELECT p[1]::BIGINT AS a, unnest(p)::BIGINT AS b
               FROM (SELECT regexp_extract_all(value, '[^{WHITESPACE_CLASS}]+') AS p FROM appearance_lines) WHERE len(p) > 0),
links AS (SELECT a, b FROM pairs WHERE a <> b UNION SELECT b, a FROM pairs WHERE a <> b),
found AS (SELECT x.a, count(*) AS n FROM links x JOIN links y ON y.a = x.a AND x.b < y.b
          JOIN links z ON z.a = x.b AND z.b = y.b GROUP BY x.a),
sizes AS (SELECT a, count(*) AS n FROM links GROUP BY a HAVING count(*) > 1)
SELECT s.a AS node_id, g.name, s.n AS n_links, coalesce(f.n, 0) AS n_triangles,
       coalesce(f.n, 0) / (s.n * (s.n - 1) / 2) AS closeness
FROM sizes s LEFT JOIN found f ON f.a = s.a LEFT JOIN graph_nodes g ON g.node_id = s.a
"""
