"""The tree of conversations against one built turn by turn.  All turns are made up for the tests."""

import hashlib
import random

from tidewater.llm import jobs


def plain_tree(convs):
    """The report by a plain walk over all beginnings."""
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = {}
    for start, ids in members.items():
        below = [m for m in members if m[:len(start)] == start]
        ended = sorted(c for c in ids if len(convs[c]) == len(start))
        out[min(ids), len(start)] = {
            "conv_id": min(ids), "depth": len(start), "n_convs": len(ids),
            "parent_conv_id": min(members[start[:-1]]) if start else None,
            "n_children": sum(len(m) == len(start) + 1 for m in below),
            "n_leaves": sum(not any(len(o) > len(m) and o[:len(m)] == m for o in below) for m in below),
            "saved_tokens": sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
            "ends_sha256": hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest()}
    return out


def test_plain_tree(spark):
    rng = random.Random(6)
    convs = {c: [(rng.choice(["user", ""]), rng.choice(["Hi.", "Yes é😀", ""])) for _ in range(rng.randint(0, 5))]
             for c in range(150)}
    convs[200] = convs[201] = [("user", "x")] * 40
    rows = [(c, None if n == 0 else n, role or None, text or None, "clash", 0)
            for c, turns in convs.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string, next long")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = {(r["conv_id"], r["depth"]): r.asDict() for r in jobs.tree_of_conversations(turns.repartition(5), ids).collect()}
    assert found == plain_tree(convs)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert jobs.tree_of_conversations(turns, turns.select("conv_id")).count() == 0
