"""A property graph as two DataFrames, with pattern matches and set-wise updates.

``nodes(node_id, labels array<string>, <properties>...)`` and
``edges(edge_id, src, dst, type, <properties>...)``.  Matches are bags:
parallel edges give repeated rows.  Updates never modify data in place; they
return a new ``Graph`` whose tables a job writes to a new location.

Joins start from the filtered side (a named person, a titled film) and let
adaptive execution pick broadcast or sort-merge from measured sizes; joins of
all edges to all nodes rely on adaptive skew handling for hot nodes.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import ws_tokens
from tidewater.session import checkpointed, work_path

LONG_MAX = 9223372036854775807


@dataclass(frozen=True)
class Graph:
    nodes: DataFrame
    edges: DataFrame


def with_label(nodes: DataFrame, label: str | None) -> DataFrame:
    """Nodes whose labels contain ``label`` (all nodes when None)."""
    return nodes if label is None else nodes.filter(F.array_contains("labels", label))


def _side(nodes: DataFrame, label: str | None, where: Column | None, prefix: str) -> DataFrame:
    picked = with_label(nodes, label)
    if where is not None:
        picked = picked.filter(where)
    return picked.select(*[F.col(c).alias(f"{prefix}{c}") for c in nodes.columns])


def match_edges(g: Graph, edge_type: str, src_label: str | None = None, dst_label: str | None = None,
                src_where: Column | None = None, dst_where: Column | None = None,
                edge_where: Column | None = None) -> DataFrame:
    """Rows of (src node, edge, dst node) for edges of ``edge_type``.

    Node columns come back prefixed ``src_`` and ``dst_``; predicates are written
    on the unprefixed node columns.  Joins start at a filtered side; adaptive
    execution broadcasts it when it turns out small.
    """
    edges = g.edges.filter(F.col("type") == edge_type)
    if edge_where is not None:
        edges = edges.filter(edge_where)
    src = _side(g.nodes, src_label, src_where, "src_")
    dst = _side(g.nodes, dst_label, dst_where, "dst_")
    if src_where is not None or dst_where is None:
        joined = src.join(edges, src["src_node_id"] == edges["src"]).join(dst, edges["dst"] == dst["dst_node_id"])
    else:
        joined = dst.join(edges, dst["dst_node_id"] == edges["dst"]).join(src, edges["src"] == src["src_node_id"])
    return joined


def scan_nodes(g: Graph, label: str | None = None, limit: int = 10) -> DataFrame:
    """Up to ``limit`` nodes carrying ``label``; which ones is not fixed."""
    return with_label(g.nodes, label).limit(limit)


def count_matches(matches: DataFrame, name: str = "n") -> DataFrame:
    """Number of matched rows; one row with 0 when nothing matches."""
    return matches.agg(F.count(F.lit(1)).cast("long").alias(name))


def edge_average(g: Graph, edge_type: str, prop: str, src_label: str, dst_label: str,
                 name: str | None = None) -> DataFrame:
    """Mean of an edge property over edges between labelled endpoints (NULLs skipped)."""
    edges = g.edges.filter(F.col("type") == edge_type).select("src", "dst", prop)
    src_ids = with_label(g.nodes, src_label).select(F.col("node_id").alias("src"))
    dst_ids = with_label(g.nodes, dst_label).select(F.col("node_id").alias("dst"))
    kept = edges.join(src_ids, "src", "left_semi").join(dst_ids, "dst", "left_semi")
    return kept.agg(F.avg(F.col(prop).cast("double")).alias(name or f"avg_{prop}"))


def match_two_hop(g: Graph, start_label: str, start_where: Column, first_type: str, mid_label: str,
                  second_type: str, end_label: str, mid_where: Column | None = None,
                  second_where: Column | None = None) -> DataFrame:
    """(start)-[first]->(mid)-[second]->(end) paths, one row per path.

    Columns: ``start_*``, ``mid_*``, ``end_*`` node columns and ``e1_*``/``e2_*``
    edge columns.  The chain starts at the filtered start node.
    """
    start = _side(g.nodes, start_label, start_where, "start_")
    mid = _side(g.nodes, mid_label, mid_where, "mid_")
    end = _side(g.nodes, end_label, None, "end_")
    first_edges = g.edges.filter(F.col("type") == first_type)
    e1 = first_edges.select(*[F.col(c).alias(f"e1_{c}") for c in g.edges.columns])
    e2 = g.edges.filter(F.col("type") == second_type)
    if second_where is not None:
        e2 = e2.filter(second_where)
    e2 = e2.select(*[F.col(c).alias(f"e2_{c}") for c in g.edges.columns])
    return (start.join(e1, F.col("start_node_id") == F.col("e1_src"))
                 .join(mid, F.col("e1_dst") == F.col("mid_node_id"))
                 .join(e2, F.col("mid_node_id") == F.col("e2_src"))
                 .join(end, F.col("e2_dst") == F.col("end_node_id")))


def create_linked(g: Graph, src_label: str, src_where: Column, label: str, props: dict,
                  edge_type: str, edge_props: dict | None = None) -> tuple[Graph, DataFrame]:
    """For every matched source node, create a new node and an edge to it.

    New ids are hashes of the source's id and a value new to each call, checked
    against all node and edge ids.  Not idempotent: every call creates further
    copies.  Returns the new graph and ``(person_id, movie_id, <props>)`` for the
    created pairs.
    """
    run = uuid.uuid4().hex
    sources = (with_label(g.nodes, src_label).filter(src_where)
               .select(F.col("node_id").alias("person_id"), F.lit(run).alias("_run"), F.lit("edge").alias("_kind")))
    taken = g.nodes.select("node_id").union(g.edges.select("edge_id"))
    created = checkpointed(
        with_fresh_ids(with_fresh_ids(sources, ["person_id", "_run"], taken, "node_id", "movie_id"),
                       ["person_id", "_run", "_kind"], taken, "node_id", "edge_id")
        .select("person_id", "movie_id", "edge_id", *[F.lit(v).alias(k) for k, v in props.items()]))
    node_cols = {c: F.lit(None).cast(t) for c, t in g.nodes.dtypes}
    node_cols.update({"node_id": F.col("movie_id"), "labels": F.array(F.lit(label))})
    for k in props:
        node_cols[k] = F.col(k).cast(dict(g.nodes.dtypes)[k])
    new_nodes = created.select(*[v.alias(c) for c, v in node_cols.items()])
    edge_cols = {c: F.lit(None).cast(t) for c, t in g.edges.dtypes}
    edge_cols.update({"edge_id": F.col("edge_id"), "src": F.col("person_id"), "dst": F.col("movie_id"),
                      "type": F.lit(edge_type)})
    for k, v in (edge_props or {}).items():
        edge_cols[k] = F.lit(v).cast(dict(g.edges.dtypes)[k])
    new_edges = created.select(*[v.alias(c) for c, v in edge_cols.items()])
    graph = Graph(g.nodes.unionByName(new_nodes), g.edges.unionByName(new_edges))
    return graph, created.select("person_id", "movie_id", *props.keys())


def set_property(g: Graph, label: str, where: Column, name: str, value) -> Graph:
    """Set (add or overwrite) a node property on nodes with ``label`` matching ``where``."""
    hit = F.array_contains("labels", label) & F.coalesce(where, F.lit(False))
    dtype = dict(g.nodes.dtypes).get(name, "string")
    cols = [F.when(hit, F.lit(value).cast(dtype)).otherwise(F.col(c)).alias(c) if c == name else F.col(c)
            for c in g.nodes.columns]
    if name not in g.nodes.columns:
        cols.append(F.when(hit, F.lit(value)).alias(name))
    return Graph(g.nodes.select(*cols), g.edges)


def add_label(labels: Column, label: str) -> Column:
    """``labels`` with ``label`` appended unless already present."""
    return F.when(F.array_contains(labels, label), labels).otherwise(F.concat(labels, F.array(F.lit(label))))


def label_by_total(g: Graph, edge_type: str, prop: str, minimum: int, label: str,
                   src_label: str = "Person", dst_label: str = "Movie",
                   total_name: str = "total_earnings") -> tuple[Graph, DataFrame]:
    """Sum ``prop`` per source node and add ``label`` to those at or above ``minimum``.

    Nodes whose edges all have NULL ``prop`` have no total and are not
    labelled.  Idempotent.  Returns the new graph and
    ``(node_id, labels, total)`` of the labelled nodes.
    """
    edges = g.edges.filter(F.col("type") == edge_type).select("src", "dst", prop)
    src_ids = with_label(g.nodes, src_label).select(F.col("node_id").alias("src"))
    dst_ids = with_label(g.nodes, dst_label).select(F.col("node_id").alias("dst"))
    totals = checkpointed(edges.join(dst_ids, "dst", "left_semi")
                               .groupBy("src").agg(F.sum(prop).alias(total_name))
                               .join(src_ids, "src", "left_semi")
                               .filter(F.col(total_name) >= minimum)
                               .select(F.col("src").alias("node_id"), total_name))
    marked = g.nodes.join(totals.select("node_id", F.lit(True).alias("_hit")), "node_id", "left")
    new_nodes = marked.select(*[
        F.when(F.col("_hit"), add_label(F.col("labels"), label)).otherwise(F.col("labels")).alias("labels")
        if c == "labels" else F.col(c) for c in g.nodes.columns])
    labelled = (with_label(g.nodes, src_label).join(totals, "node_id")
                .select("node_id", add_label(F.col("labels"), label).alias("labels"), total_name))
    return Graph(new_nodes, g.edges), labelled


def derived_id(*parts: Column) -> Column:
    """A stable non-negative id from a hash of ``parts`` (a rerun derives the same id)."""
    return F.pmod(F.xxhash64(*parts), F.lit(LONG_MAX))


ID_SALTS = 4


def with_fresh_ids(rows: DataFrame, parts: list[str], existing: DataFrame, id_col: str, out: str) -> DataFrame:
    """Give each of ``rows`` an id derived from ``parts`` that is not in
    ``existing.<id_col>``.

    The id is the hash of the parts; should it be taken, the hash of the parts
    with a salt 1, 2, ... is used instead, so ids stay stable across reruns and
    never collide.  If all of a row's candidates are taken, the job stops with an
    error.
    """
    salts = F.array(*[F.lit(i) for i in range(ID_SALTS)])
    candidates = rows.select(*parts, F.explode(salts).alias("_salt")).select(
        *parts, "_salt", F.when(F.col("_salt") == 0, derived_id(*[F.col(p) for p in parts]))
                          .otherwise(derived_id(*[F.col(p) for p in parts], F.col("_salt"))).alias("_id"))
    free = candidates.join(existing.select(F.col(id_col).alias("_id")), "_id", "left_anti")
    chosen = free.groupBy(*parts).agg(F.min_by("_id", "_salt").alias(out))
    numbered = rows.join(chosen, parts, "left")
    checked = F.coalesce(F.col(out), F.raise_error(F.lit("no free id for a new row")).cast("long"))
    return numbered.withColumn(out, checked)


def merge_nodes(g: Graph, rows: list[tuple[str, str, str]]) -> tuple[Graph, DataFrame]:
    """Match nodes by (label, key property, value) or create them.

    ``rows`` is a list of ``(label, key, value)``.  Every matching node comes
    back with ``created`` false; a missing one is created with labels
    ``[label]``, only that property set, and an id derived from label, key and
    value (see ``with_fresh_ids``), so a rerun creates nothing more.  Returns the new graph and the
    matched or created nodes.
    """
    spark = g.nodes.sparkSession
    wanted = spark.createDataFrame(sorted(set(rows)), "label string, key string, value string")
    matched_parts = []
    node_types = dict(g.nodes.dtypes)
    for key in sorted({k for _, k, _ in rows}):
        values = sorted({v for _, k, v in rows if k == key})
        prop = F.col(key) if node_types[key] == "string" else F.col(key).cast("string")
        # The parameter list is small and bounded, so broadcasting it is safe;
        # the value filter reaches the scan for string properties.
        side = F.broadcast(wanted.filter(F.col("key") == key))
        hit = g.nodes.filter(prop.isin(values)).join(
            side, (prop == F.col("value")) & F.expr("array_contains(labels, label)"))
        matched_parts.append(hit.select(*g.nodes.columns, "label", "key", "value"))
    matched = matched_parts[0]
    for part in matched_parts[1:]:
        matched = matched.unionByName(part)
    matched = checkpointed(matched)
    missing = wanted.join(matched.select("label", "key", "value").distinct(), ["label", "key", "value"],
                          "left_anti")
    new_cols = []
    for c, t in g.nodes.dtypes:
        if c == "node_id":
            new_cols.append(F.col("_new_id").alias(c))
        elif c == "labels":
            new_cols.append(F.array(F.col("label")).alias(c))
        else:
            new_cols.append(F.when(F.col("key") == c, F.col("value").cast(node_types[c]))
                             .otherwise(F.lit(None).cast(t)).alias(c))
    created = checkpointed(
        with_fresh_ids(missing, ["label", "key", "value"], g.nodes, "node_id", "_new_id").select(*new_cols))
    result = (matched.select(*g.nodes.columns, F.lit(False).alias("created"))
                     .unionByName(created.select(*g.nodes.columns, F.lit(True).alias("created"))))
    return Graph(g.nodes.unionByName(created), g.edges), result


def merge_edge_counter(g: Graph, pairs: list[tuple[str, str]], edge_type: str = "VIEWED",
                       counter: str = "view_count", src_label: str = "Person", src_key: str = "name",
                       dst_label: str = "Movie", dst_key: str = "title") -> tuple[Graph, DataFrame]:
    """Add the number of times each (source key, target key) pair is listed to a counter edge.

    Existing edges between matched nodes get ``counter + n`` (a NULL counter
    stays NULL); pairs without an edge get a new one with ``counter = n`` and an
    id derived from its endpoints.  Other edges are untouched.  Returns the new
    graph and ``(src, dst, counter, created)`` for the edges between matched nodes.
    """
    spark = g.nodes.sparkSession
    listed = (spark.createDataFrame(pairs, "src_value string, dst_value string")
                   .groupBy("src_value", "dst_value").agg(F.count(F.lit(1)).alias("_n")))
    # Filtering by the listed values lets the node scans skip everything else.
    srcs = (with_label(g.nodes, src_label).filter(F.col(src_key).isin(sorted({a for a, _ in pairs})))
            .select(F.col("node_id").alias("src"), F.col(src_key).alias("src_value")))
    dsts = (with_label(g.nodes, dst_label).filter(F.col(dst_key).isin(sorted({b for _, b in pairs})))
            .select(F.col("node_id").alias("dst"), F.col(dst_key).alias("dst_value")))
    wanted = checkpointed(F.broadcast(listed).join(srcs, "src_value").join(dsts, "dst_value")
                                             .groupBy("src", "dst").agg(F.sum("_n").alias("_n")))
    typed = F.col("type") == edge_type
    keyed = g.edges.join(wanted, ["src", "dst"], "left")
    hit = typed & F.col("_n").isNotNull()
    updated = keyed.select(*[
        F.when(hit, F.col(counter) + F.col("_n")).otherwise(F.col(counter)).alias(counter)
        if c == counter else F.col(c) for c in g.edges.columns], hit.alias("_hit"))
    existing_pairs = g.edges.filter(typed).select("src", "dst").distinct()
    missing = with_fresh_ids(wanted.join(existing_pairs, ["src", "dst"], "left_anti")
                             .withColumn("_type", F.lit(edge_type)),
                             ["src", "dst", "_type"], g.edges, "edge_id", "_new_id")
    edge_types = dict(g.edges.dtypes)
    new_cols = []
    for c, t in g.edges.dtypes:
        if c == "edge_id":
            new_cols.append(F.col("_new_id").alias(c))
        elif c in ("src", "dst"):
            new_cols.append(F.col(c))
        elif c == "type":
            new_cols.append(F.lit(edge_type).alias(c))
        elif c == counter:
            new_cols.append(F.col("_n").cast(edge_types[c]).alias(c))
        else:
            new_cols.append(F.lit(None).cast(t).alias(c))
    created = checkpointed(missing.select(*new_cols))
    new_edges = updated.drop("_hit").unionByName(created)
    report = (updated.filter("_hit").select("src", "dst", counter, F.lit(False).alias("created"))
              .unionByName(created.select("src", "dst", counter, F.lit(True).alias("created"))))
    return Graph(g.nodes, new_edges), report


def node_degrees(lines: DataFrame, value: str = "value") -> DataFrame:
    """Degree per first id of adjacency-list lines: the number of ids after it, summed.

    Lines split on any run of white space; blank lines are skipped and a lone id
    has degree 0.  Ids seen only as neighbours get no row.
    """
    # A one-element generator computes the split once; a plain alias would be
    # inlined into each of the three references below.
    pieces = ws_tokens(value)
    return (lines.select(F.explode(F.array(pieces)).alias("_p"))
                 .filter(F.size("_p") > 0)
                 .select(F.get("_p", 0).cast("long").alias("node_id"), (F.size("_p") - 1).alias("_d"))
                 .groupBy("node_id").agg(F.sum("_d").cast("long").alias("degree")))


def most_connected(degrees: DataFrame, nodes: DataFrame, name: str = "name") -> DataFrame:
    """The id with the largest degree (ties to the smaller id) and its name, if any."""
    top = degrees.orderBy(F.col("degree").desc(), F.col("node_id").asc()).limit(1)
    # A right join keeps the one row and lets it be the broadcast side.
    return (nodes.select("node_id", name).join(F.broadcast(top), "node_id", "right")
                 .select("node_id", name, "degree"))


def least_connected(degrees: DataFrame, nodes: DataFrame, name: str = "name") -> DataFrame:
    """Every named id whose degree equals the smallest positive degree."""
    positive = degrees.filter(F.col("degree") > 0)
    lowest = positive.agg(F.min("degree").alias("degree"))
    at_min = positive.join(F.broadcast(lowest), "degree", "left_semi")
    return at_min.join(nodes.select("node_id", name), "node_id").select("node_id", name, "degree")


def co_appearances(lines: DataFrame, value: str = "value") -> DataFrame:
    """Distinct links ``(src, dst)`` in both directions between a line's first id and the others."""
    pair = (lines.select(F.explode(F.array(ws_tokens(value))).alias("_p"))
                 .select(F.get("_p", F.lit(0)).cast("long").alias("a"), F.explode("_p").alias("b"))
                 .select("a", F.col("b").cast("long").alias("b")).filter("a != b"))
    return pair.union(pair.select("b", "a")).toDF("src", "dst").distinct()


def steps_from(links: DataFrame, start: DataFrame) -> DataFrame:
    """``(id, steps)``: the fewest links from any ``start`` id to every id that can be reached.

    ``links`` holds ``(src, dst)`` and is read in every round, so it should be
    stored; ``start`` holds ``id``.  A round follows the links of the ids found
    last and is written to shared storage; rounds end when nothing new is found.
    """
    spark = links.sparkSession
    out = work_path(spark, "steps")
    found = start.select("id").distinct()
    schema = f"id {found.schema['id'].dataType.simpleString()}, steps int"
    steps = 0
    while True:
        found.write.parquet(os.path.join(out, f"steps={steps}"))
        reached = spark.read.schema(schema).parquet(out)
        last = reached.filter(F.col("steps") == steps).select(F.col("id").alias("src"))
        if last.isEmpty():
            return reached
        found = (links.join(last, "src").select(F.col("dst").alias("id")).distinct()
                      .join(reached.select("id"), "id", "left_anti"))
        steps += 1


def link_importance(ids: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``(id, importance)``, where an id passes its importance on to those it links to in equal parts.

    ``ids`` holds distinct ``id`` values and ``links`` distinct ``(src, dst)``
    among them.  What ids without links hold is shared by all, and the mean is
    one.  Rounds end when no value changes by more than ``tolerance`` of itself.
    """
    fanout = links.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("fanout"))
    state = checkpointed(ids.select("id").join(fanout, "id", "left")
                            .select("id", "fanout", F.lit(1.0).alias("importance")))
    unlinked = F.avg(F.when(F.col("fanout").isNull(), F.col("importance")).otherwise(0.0))
    shared = state.agg(unlinked).first()[0]
    while shared is not None:
        passed = (links.join(state, links["src"] == state["id"])
                       .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("importance") / F.col("fanout")).alias("passed")))
        value = 1 - damping + damping * (F.coalesce("passed", F.lit(0.0)) + shared)
        state = checkpointed(state.join(passed, "id", "left").select(
            "id", "fanout", value.alias("importance"), F.abs(value / F.col("importance") - 1).alias("change")))
        change, shared = state.agg(F.max("change"), unlinked).first()
        if change <= tolerance:
            break
    return state.select("id", "importance")


def closeness(links: DataFrame) -> DataFrame:
    """How many of the ids linked to an id are linked to each other, for ids with two links or more.

    ``links`` holds distinct ``(src, dst)`` in both directions and should be
    stored.  Triangles are found from their end with the fewest links: each link
    is kept at that end only, where even a hub has at most as many as the root
    of all links, so pairs of links never grow with the square of a hub's.
    """
    sizes = links.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("n_links"))
    ends = (links.join(sizes.toDF("src", "n_src"), "src").join(sizes.toDF("dst", "n_dst"), "dst")
                 .select(F.struct(F.col("n_src").alias("n"), F.col("src").alias("id")).alias("a"),
                         F.struct(F.col("n_dst").alias("n"), F.col("dst").alias("id")).alias("b")))
    upward = checkpointed(ends.filter("a < b"))
    corners = upward.join(upward.toDF("a", "c"), "a").filter("b < c")
    closed = corners.join(upward.toDF("b", "c"), ["b", "c"], "left_semi")
    triangles = (closed.select(F.explode(F.array("a.id", "b.id", "c.id")).alias("id"))
                       .groupBy("id").agg(F.count("*").alias("n_triangles")))
    found = F.coalesce("n_triangles", F.lit(0).cast("long"))
    pairs = F.col("n_links") * (F.col("n_links") - 1) / 2
    return sizes.filter("n_links > 1").join(triangles, "id", "left").select(
        "id", "n_links", found.alias("n_triangles"), (found / pairs).alias("closeness"))
