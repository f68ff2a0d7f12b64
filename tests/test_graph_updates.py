"""Graph updates on a small made-up graph: creates, merges, labels and property sets."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators import graph as gr

NODES = "node_id long, labels array<string>, name string, born int, born_state string, title string, released int"
EDGES = "edge_id long, src long, dst long, type string, earnings long, view_count long"


@pytest.fixture()
def g(spark):
    nodes = spark.createDataFrame([
        (1, ["Person"], "Ann", 1970, "Ohio", None, None),
        (2, ["Person", "Director"], "Bob", 1950, None, None, None),
        (3, ["Person"], "Ann", 1980, None, None, None),          # a namesake
        (10, ["Movie"], None, None, None, "Film A", 2000),
        (11, ["Movie"], None, None, None, "Film B", 2001),
    ], NODES)
    edges = spark.createDataFrame([
        (100, 1, 10, "ACTED_IN", 30, None),
        (101, 1, 10, "ACTED_IN", 40, None),                      # parallel edge
        (102, 2, 11, "ACTED_IN", None, None),                    # NULL earnings
        (103, 3, 11, "ACTED_IN", 50, None),
        (104, 1, 11, "VIEWED", None, 2),
        (105, 2, 11, "VIEWED", None, None),                      # NULL counter
        (106, 1, 2, "HAS_CONTACT", None, None),
    ], EDGES)
    return gr.Graph(nodes, edges)


def test_create_linked_twice_adds_new_ids(g):
    g1, created1 = gr.create_linked(g, "Person", F.col("name") == "Ann", "Movie", {"title": "New"}, "ACTED_IN")
    g2, created2 = gr.create_linked(g1, "Person", F.col("name") == "Ann", "Movie", {"title": "New"}, "ACTED_IN")
    assert created1.count() == 2 and created2.count() == 2
    ids = [r["node_id"] for r in g2.nodes.collect()]
    assert len(ids) == len(set(ids)) == 9
    eids = [r["edge_id"] for r in g2.edges.collect()]
    assert len(eids) == len(set(eids)) == 11
    assert g2.edges.filter("dst > 11 and type = 'ACTED_IN' and earnings is null").count() == 4


def test_set_property_is_idempotent(g):
    once = gr.set_property(g, "Person", F.col("name") == "Ann", "born_state", "Kanada")
    twice = gr.set_property(once, "Person", F.col("name") == "Ann",
                            "born_state", "Kanada")
    rows = {r["node_id"]: r["born_state"] for r in twice.nodes.collect()}
    assert rows == {1: "Kanada", 2: None, 3: "Kanada", 10: None, 11: None}


def test_label_by_total(g):
    g1, labelled = gr.label_by_total(g, "ACTED_IN", "earnings", 50, "Rich")
    assert sorted((r["node_id"], r["total_earnings"]) for r in labelled.collect()) == [(1, 70), (3, 50)]
    g2, _ = gr.label_by_total(g1, "ACTED_IN", "earnings", 50, "Rich")
    labels = {r["node_id"]: r["labels"] for r in g2.nodes.collect()}
    assert labels[1] == ["Person", "Rich"] and labels[2] == ["Person", "Director"]


def test_merge_nodes_creates_once(g):
    rows = [("Person", "name", "Ann"), ("Movie", "title", "Film C")]
    g1, res1 = gr.merge_nodes(g, rows)
    got1 = sorted(((r["name"], r["title"], r["created"]) for r in res1.collect()), key=repr)
    assert got1 == sorted([(None, "Film C", True), ("Ann", None, False), ("Ann", None, False)], key=repr)
    g2, res2 = gr.merge_nodes(g1, rows)
    assert res2.filter("created").count() == 0
    assert g2.nodes.count() == 6


def test_merge_edge_counter(g):
    pairs = [("Ann", "Film B"), ("Ann", "Film B"), ("Bob", "Film B"), ("Bob", "Film A")]
    g1, report = gr.merge_edge_counter(g, pairs)
    got = sorted(((r["src"], r["dst"], r["view_count"], r["created"]) for r in report.collect()), key=repr)
    assert got == sorted([(1, 11, 4, False), (2, 10, 1, True), (2, 11, None, False), (3, 11, 2, True)], key=repr)
    assert g1.edges.count() == 9
    untouched = g1.edges.filter("type <> 'VIEWED'").orderBy("edge_id").collect()
    assert untouched == g.edges.filter("type <> 'VIEWED'").orderBy("edge_id").collect()
    g2, report2 = gr.merge_edge_counter(g1, pairs)
    assert report2.filter("created").count() == 0


def test_degrees_from_lines(spark):
    lines = spark.createDataFrame([(1, "5 6 7"), (2, "5  6 "), (3, "   "), (4, "8"), (5, "5\t6")],
                                  "line_no long, value string")
    got = {r["node_id"]: r["degree"] for r in gr.node_degrees(lines).collect()}
    assert got == {5: 4, 8: 0}


def test_scan_nodes_on_tables(spark, sf001):
    from tidewater.plans import graph as plans
    got = plans.scan_nodes(spark, sf001).collect()
    movies = spark.read.parquet(f"{sf001}/graph_nodes.parquet").filter(F.array_contains("labels", "Movie")).count()
    assert len(got) == min(10, movies)
    assert all("Movie" in r["labels"] for r in got)


def test_fresh_ids_skip_taken_ones(spark):
    rows = spark.createDataFrame([("Movie", "title", "X"), ("Person", "name", "Y")], "label string, key string, value string")
    first = {r["value"]: r["_id"] for r in gr.with_fresh_ids(rows, ["label", "key", "value"],
                                                             spark.createDataFrame([(1,)], "node_id long"),
                                                             "node_id", "_id").collect()}
    # Pretend the first choice for X is already used by an existing node.
    taken = spark.createDataFrame([(first["X"],)], "node_id long")
    second = {r["value"]: r["_id"] for r in gr.with_fresh_ids(rows, ["label", "key", "value"], taken,
                                                              "node_id", "_id").collect()}
    assert second["Y"] == first["Y"] and second["X"] != first["X"] and second["X"] >= 0


def test_match_by_source(g):
    found = gr.match_edges(g, "ACTED_IN", "Person", "Movie", src_where=F.col("name") == "Ann")
    assert sorted((r["src_node_id"], r["edge_id"], r["dst_title"]) for r in found.collect()) == [
        (1, 100, "Film A"), (1, 101, "Film A"), (3, 103, "Film B")]


def test_linked_nodes_of_merged_people(g):
    names = [f"New {i}" for i in range(8)]
    merged, _ = gr.merge_nodes(g, [("Person", "name", n) for n in names])
    linked, created = gr.create_linked(merged, "Person", F.col("name").isin(names), "Movie", {"title": "T"}, "ACTED_IN")
    assert len({r["movie_id"] for r in created.collect()}) == 8
    assert linked.nodes.select("node_id").distinct().count() == linked.nodes.count() == 21


def test_new_row_without_a_free_id_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(gr, "ID_SALTS", 1)
    rows = spark.createDataFrame([("a",)], "part string")
    taken = rows.select(gr.derived_id(F.col("part")).alias("id"))
    with pytest.raises(Exception, match="no free id"):
        gr.with_fresh_ids(rows, ["part"], taken, "id", "new_id").collect()


def test_two_hop_paths_repeat_for_parallel_edges(spark, g, scratch):
    from tidewater.plans import graph as plans
    # A contact with two parallel credits for one film, and a contact born too early.
    more = spark.createDataFrame([(200, 3, 1, "HAS_CONTACT", None, None), (201, 3, 2, "HAS_CONTACT", None, None)], EDGES)
    g.nodes.write.parquet(scratch + "/graph_nodes.parquet")
    g.edges.union(more).write.parquet(scratch + "/graph_edges.parquet")
    found = plans.contact_film_paths(spark, scratch, "Ann", min_earnings=30).collect()
    assert [tuple(r) for r in found] == [(3, "Ann", 1980, 1, "Ann", 1970, 10, "Film A", 2000)] * 2


def test_graph_update_jobs_on_tables(spark, sf001):
    from tidewater.plans import graph as plans
    nodes = spark.read.parquet(f"{sf001}/graph_nodes.parquet")
    edges = spark.read.parquet(f"{sf001}/graph_edges.parquet")
    persons = {r["node_id"] for r in nodes.filter("name = 'Oskar Venhold' and array_contains(labels, 'Person')")
               .collect()}
    created = plans.create_linked_movie(spark, sf001).collect()
    assert {r["person_id"] for r in created} == persons
    existing = {r[0] for r in nodes.select("node_id").collect()} | {r[0] for r in edges.select("edge_id").collect()}
    new_ids = [r["movie_id"] for r in created]
    assert len(set(new_ids)) == len(new_ids) and not set(new_ids) & existing
    merged = plans.merge_nodes(spark, sf001).collect()
    matched = {r["node_id"] for r in merged if not r["created"]}
    assert persons <= matched
    films = nodes.filter("title = 'Paper Harbour' and array_contains(labels, 'Movie')").count()
    assert sum(1 for r in merged if r["created"]) == (0 if films else 1)
