"""Cheapest repairs against a search over all edits.  All turns are made up for the tests."""

import heapq
import random
import re

import pytest

from tidewater.llm import dialogue, jobs

SCHEMA = "conv_id long, turn long, role string, text string, row string, hash string"
SOUND = re.compile("(s?(ua)+)?")


def all_edits(initials, faults, costs):
    """Cheapest edits by trying all of them, cheapest and first letters first."""
    queue = [(0, "", "", 0)]
    while True:
        cost, letters, roles, at = heapq.heappop(queue)
        if at == len(initials) and SOUND.fullmatch(roles):
            return cost, letters
        if cost > costs.delete * len(initials):
            continue
        options = [("I", costs.insert, r, 0) for r in "ua"]
        if at < len(initials):
            options.append(("D", costs.delete, "", 1))
            if faults[at] not in (1, 2):
                stays = costs.truncated * (faults[at] == 3)
                options += [("K", stays, initials[at], 1)] + [("R", costs.rerole + stays, r, 1) for r in "ua"]
        for letter, extra, role, step in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + extra, letters + letter, roles + role, at + step))


@pytest.mark.parametrize("costs", [dialogue.Costs(), dialogue.Costs(2, 4, 1, 1), dialogue.Costs(1, 1, 1, 0),
                                   dialogue.Costs(0, 3, 2, 3)])
def test_all_edits(costs):
    rng = random.Random(4)
    for _ in range(400):
        size = rng.randint(0, 5)
        initials = "".join(rng.choices("suax", (2, 5, 5, 1), k=size))
        faults = bytes(rng.choices(range(4), (8, 1, 1, 2), k=size))
        assert dialogue.cheapest_edits(initials, faults, costs) == all_edits(initials, faults, costs)


def row_by_row(turns):
    """Report of one conversation in plain Python."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0))
    faults, seen = [], set()
    for _, role, text in turns:
        last = text.rstrip(dialogue.SPACES)[-1:]
        faults.append(1 if not last else 2 if (role, text) in seen else 0 if last in ".!?" else 3)
        seen.add((role, text))
    initials = "".join((role or " ")[0] for _, role, _ in turns)
    cost, letters = all_edits(initials, faults, dialogue.Costs())
    numbers = [t[0] for t in turns if t[0] is not None]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{name: faults.count(i + 1) for i, name in enumerate(dialogue.FAULTS)},
            "illegal": sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(turns) - 1)),
            "cost": cost, "audit": letters}


def test_reports_and_repaired_texts(spark):
    rng = random.Random(8)
    convs = {c: [(rng.choice([None, *range(6)]) if c % 3 == 0 else i, rng.choice(["system", "user", "assistant", ""]),
                  rng.choice(["Yes.", "No!", "Why", " \t", "", "é? \n"])) for i in range(rng.randint(1, 6))]
             for c in range(60)}
    # Turns of one number have no order of their own here.
    convs = {c: list({t[0]: t for t in turns}.values()) for c, turns in convs.items()}
    rows = [(c, n, role or None, text or None, "clash", "clash") for c, turns in convs.items() for n, role, text in turns]
    turns = dialogue.number_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))
    edits = dialogue.plan_edits(turns)
    found = {r["conv_id"]: r.asDict() for r in dialogue.report(turns, edits).collect()}
    assert {c: {"conv_id": c} | row_by_row(t) for c, t in convs.items()} == found
    texts = {}
    for r in dialogue.repaired(turns, edits).orderBy("conv_id", "step").collect():
        texts.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert all(SOUND.fullmatch("".join(role[0] for role, _ in t)) for t in texts.values())


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    ids = spark.createDataFrame([(1,)], "conv_id long")
    row = jobs.repair_conversations(none, ids).first()
    assert (row["cost"], row["audit"], row["repaired_sha256"][:8]) == (0, "", "e3b0c442")


def test_long_conversation(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(3000)]
    turns = dialogue.number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = dialogue.report(turns, dialogue.plan_edits(turns)).first()
    assert row["cost"] == 4 and row["audit"] == "D" + "K" * 2998 + "D"
