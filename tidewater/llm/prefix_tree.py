"""A prefix tree of conversations and what a shared computation of prefixes saves.

A node is a distinct beginning of conversations.  It is found by hashing: every
turn is hashed with its place, and the sum of the hashes up to a turn, twice 64
bits wide, stands for the beginning.  A node is named by its depth and the
smallest conversation that starts with it.

Totals over subtrees come from an Euler tour.  Each node has an arc that enters
it and one that leaves it; each arc knows the next one.  Pointer jumping gives
every arc its place in the tour: a round doubles the distance that an arc sees, so
the rounds are the logarithm of the number of arcs.  Sums over the arcs
before each place, computed in blocks, then give a subtree's total as the difference
between leaving and entering its top.

Only hashes and numbers are shuffled.  Children of one node are chained in
buckets, so that a node with very many children is not one task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stored

BUCKETS = 4096
BLOCK = 1 << 16


def prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every beginning of every conversation: ``conv_id``, ``depth``, two sums, those one turn before, ``length``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, at most one row per
    conversation and turn number; null turn numbers come first, null roles and
    texts count as empty.  ``ids`` are all conversations, also those without turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "_a", "_b")
    flat = turns.select("conv_id", "turn", F.char_length(text).cast("long").alias("length"),
                        F.xxhash64(role, text).alias("_a"), F.xxhash64(text, role, F.lit(1)).alias("_b"))
    placed = flat.withColumn("depth", F.row_number().over(order).cast("long"))

    def beginning(name: str, earlier: int) -> Column:
        hashed = F.xxhash64("depth", "_a", "_b", F.lit(name)).cast("decimal(20)")
        return F.coalesce(F.sum(hashed).over(order.rowsBetween(Window.unboundedPreceding, -earlier)), F.lit(0))

    sums = {name: beginning(name[0], int(name[1])).cast("decimal(38)") for name in ("a0", "b0", "a1", "b1")}
    started = placed.select("conv_id", "depth", *[c.alias(name) for name, c in sums.items()], "length")
    zero = F.lit(0).cast("decimal(38)")
    roots = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), zero.alias("a0"), zero.alias("b0"),
                       F.lit(None).cast("decimal(38)").alias("a1"), F.lit(None).cast("decimal(38)").alias("b1"),
                       F.lit(0).cast("long").alias("length"))
    return started.union(roots)


def nodes_of(beginnings: DataFrame) -> DataFrame:
    """Store the nodes of all beginnings: number, name, sums, ``n_convs``, ``length`` of the last turn, and parent."""
    found = stored(beginnings.groupBy("depth", "a0", "b0").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("length").alias("length"),
        F.max("a1").alias("a1"), F.max("b1").alias("b1")).withColumn("node", F.monotonically_increasing_id()), "nodes")
    above = found.select((F.col("depth") + 1).alias("depth"), F.col("a0").alias("a1"), F.col("b0").alias("b1"),
                         F.col("conv_id").alias("parent_conv_id"), F.col("node").alias("parent"))
    return stored(found.join(above, ["depth", "a1", "b1"], "left").select(
        "node", "conv_id", "depth", "a0", "b0", "n_convs", "length", "parent", "parent_conv_id"), "linked-nodes")


def siblings(nodes: DataFrame) -> DataFrame:
    """The ``next`` child of the same parent for every child but the last, and the parent's ``first`` child.

    Children are ordered by bucket and number.
    """
    child = nodes.filter("parent IS NOT NULL").select("parent", "node", F.pmod(F.xxhash64("node"), F.lit(BUCKETS))
                                                      .alias("_bucket"))
    within = child.withColumn("_next", F.lead("node").over(Window.partitionBy("parent", "_bucket").orderBy("node")))
    heads = child.groupBy("parent", "_bucket").agg(F.min("node").alias("_head"))
    across = Window.partitionBy("parent").orderBy("_bucket")
    heads = heads.select("parent", "_bucket", F.lead("_head").over(across).alias("_after"),
                         F.first("_head").over(across).alias("first"))
    return within.join(heads, ["parent", "_bucket"]).select(
        "parent", "node", F.coalesce("_next", "_after").alias("next"), "first")


def tour(nodes: DataFrame) -> DataFrame:
    """Arcs in tour order by ``next``: arc 2n enters node n and arc 2n + 1 leaves it; the last has no next."""
    family = stored(siblings(nodes), "siblings")
    first = family.groupBy("parent").agg(F.min("first").alias("first")).withColumnRenamed("parent", "node")
    linked = (nodes.select("node", "parent").join(first, "node", "left")
                   .join(family.select("node", "next"), "node", "left"))
    enter = F.struct((2 * F.col("node")).alias("arc"),
                     F.coalesce(2 * F.col("first"), 2 * F.col("node") + 1).alias("next"))
    leave = F.struct((2 * F.col("node") + 1).alias("arc"),
                     F.coalesce(2 * F.col("next"), 2 * F.col("parent") + 1).alias("next"))
    return linked.select(F.explode(F.array(enter, leave)).alias("a")).select("a.*")


def rank(arcs: DataFrame) -> DataFrame:
    """``left``, the number of arcs from an arc to the end of its list, itself included."""
    current = stored(arcs.select("arc", "next", F.lit(1).cast("long").alias("left")), "arcs")
    while not current.filter("next IS NOT NULL").isEmpty():
        ahead = current.select(F.col("arc").alias("next"), F.col("next").alias("_next"), F.col("left").alias("_left"))
        current = stored(current.join(ahead, "next", "left").select(
            "arc", F.col("_next").alias("next"), (F.col("left") + F.coalesce("_left", F.lit(0))).alias("left")), "arcs")
    return current.select("arc", "left")


def sums_before(values: DataFrame, place: str, names: list[str]) -> DataFrame:
    """Replace ``names`` by their sums over smaller places; places are distinct numbers without large gaps."""
    blocks = values.withColumn("_block", F.floor(F.col(place) / BLOCK))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of 65,536 places, so this window stays small.
    ahead = (blocks.groupBy("_block").agg(*[F.sum(n).alias(n) for n in names])
                   .select("_block", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias("_" + n) for n in names]))
    inside = Window.partitionBy("_block").orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    others = [c for c in values.columns if c not in names]
    return (blocks.select(*others, "_block", *[F.coalesce(F.sum(n).over(inside), F.lit(0)).alias(n) for n in names])
                  .join(ahead, "_block").select(*others, *[(F.col(n) + F.col("_" + n)).alias(n) for n in names]))


def subtree_totals(nodes: DataFrame, names: list[str]) -> DataFrame:
    """``node`` and the sums of ``names``, which are not negative, over its subtree."""
    ranked = rank(tour(nodes)).withColumn("node", F.shiftright("arc", 1))
    values = ranked.join(nodes.select("node", *names), "node").select(
        "node", (-F.col("left")).alias("place"),
        *[F.when(F.col("arc") % 2 == 0, F.col(n)).otherwise(0).alias(n) for n in names])
    return sums_before(values, "place", names).groupBy("node").agg(
        *[(F.max(n) - F.min(n)).cast("long").alias(n) for n in names])


def prefix_tree(nodes: DataFrame) -> DataFrame:
    """One row per node, with totals over its subtree, from the rows of ``nodes_of``.

    ``conv_id`` is the smallest conversation that starts with it; ``n_convs``
    counts them, ``n_children`` the nodes right below, ``n_leaves`` the childless
    nodes of its subtree.  ``saved`` is the number of characters that need not be
    processed again if every node of the subtree is processed once.
    """
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    counted = stored(nodes.join(children, "node", "left").select(
        "node", "conv_id", "depth", "n_convs", "parent", "parent_conv_id",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("length")).alias("saved")), "counted-nodes")
    totals = subtree_totals(counted, ["n_leaves", "saved"])
    return counted.drop("n_leaves", "saved").join(totals, "node").drop("parent")


def ends(beginnings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every conversation as ``member`` and the ``node`` that holds all of its turns."""
    last = beginnings.groupBy(F.col("conv_id").alias("member")).agg(F.max(F.struct("depth", "a0", "b0")).alias("_last"))
    return last.select("member", "_last.*").join(nodes.select("node", "depth", "a0", "b0"), ["depth", "a0", "b0"]).select(
        "member", "node")
