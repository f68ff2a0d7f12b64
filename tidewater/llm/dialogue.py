"""Repair of the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation, ending with the assistant.  Each turn is kept,
gets another role, or is deleted, and empty turns may be inserted anywhere.  Of
all cheapest ways the one whose edits, written as letters in order, sort first is
taken.

Both goals are one number: its high digits are the cost and its low digits, as
many as a conversation can have edits, are the letters from left to right, with
zeros after the last.  The smallest number over all paths through the turns and
the four states of the grammar, found from the last turn to the first, is the
answer, and the edits are read from its digits.

Only roles, flags and hashes of turns are brought together by conversation; texts
stay where they are.  A conversation is one task's work; its numbers have a few
bits per turn, so its time grows with the square of its length, slowly: 10,000
turns take seconds.

Null roles and texts count as empty.  Turns are taken in order, those without a
turn number first; ties go by role and text hash.  Rows without a conversation
id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored

SPACES = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")
#: Digits of the edits: deleted, inserted, kept, given another role.  Zero fills up the end.
LETTERS = " DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
DIGIT = 3
#: States of the grammar, named for the turn before: none, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = (None, "system", "user", "assistant")
SOUND_PAIRS = frozenset({"su", "ua", "au"})
EDITS = ("conv long, step long, edit string, row long, role string, fault string, cost long, illegal long")


class Costs(NamedTuple):
    """Costs of the edits; ``truncated`` is added for a truncated turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


@lru_cache(maxsize=50_000)
def cheapest_edits(initials: str, faults: bytes, costs: Costs = Costs()) -> tuple[int, str]:
    """Least cost and edit letters for turns given by role initials and faults.

    A fault is 0 for none, or one more than its place in ``FAULTS``; blank and
    duplicate turns must go.
    """
    if min(costs) < 0 or costs.insert < 1:
        raise ValueError("costs must not be negative, and insertions not free")
    count = len(initials)
    # Deleting every turn and two insertions lead to an end from any state, which bounds the insertions.
    width = DIGIT * (count + costs.delete * count // costs.insert + 6)
    low = (1 << width) - 1

    def edit(after: int | None, cost: int, letter: int) -> list[int]:
        """The number of a path that starts with this edit."""
        if after is None:
            return []
        return [((after >> width) + cost << width) | letter << width - DIGIT | (after & low) >> DIGIT]

    def with_insertions(best: list[int | None]) -> list[int | None]:
        for _ in range(2):  # More insertions in a row come back to a state seen before.
            best = [min([*([] if own is None else [own]), *edit(best[NEXT[state]], costs.insert, INSERT)],
                        default=None) for state, own in enumerate(best)]
        return best

    best = with_insertions([0, None, None, 0])
    for initial, fault in zip(reversed(initials), reversed(faults)):
        stays = costs.truncated if fault == 3 else 0
        before = []
        for state, own in enumerate(best):
            ways = edit(own, costs.delete, DELETE)
            if fault not in (1, 2):
                following = best[NEXT[state]]
                ways += edit(following, costs.rerole + stays, REROLE)
                if initial == ROLES[NEXT[state]][0]:
                    ways += edit(following, stays, KEEP)
                elif state == START and initial == "s":
                    ways += edit(best[SYSTEM], stays, KEEP)
            before.append(min(ways, default=None))
        best = with_insertions(before)
    digits = best[START] & low
    letters = (LETTERS[digits >> at & 7] for at in range(width - DIGIT, -1, -DIGIT))
    return best[START] >> width, "".join(letters).rstrip()


def _edits(conv: int, initials: str, marks: np.ndarray, hashes: np.ndarray, rows: np.ndarray,
           costs: Costs) -> dict[str, list]:
    """Columns of ``EDITS`` for one conversation."""
    first = np.zeros(len(rows), bool)
    first[np.unique(hashes, return_index=True)[1]] = True
    faults = np.where(marks == 1, 1, np.where(first, marks, 2)).astype(np.uint8)
    _, letters = cheapest_edits(initials, faults.tobytes(), costs)
    out: dict[str, list] = {name.split()[0]: [] for name in EDITS.split(", ")}
    at, state = 0, START
    for step, letter in enumerate(letters):
        turn = None if letter == "I" else at
        at += letter != "I"
        cost = {"D": costs.delete, "I": costs.insert, "K": 0, "R": costs.rerole}[letter]
        if letter != "D":
            state = SYSTEM if letter == "K" and initials[turn] == "s" else NEXT[state]
            cost += costs.truncated if turn is not None and faults[turn] == 3 else 0
        values = (conv, step, letter, None if turn is None else int(rows[turn]),
                  None if letter == "D" else ROLES[state],
                  None if turn is None or not faults[turn] else FAULTS[faults[turn] - 1], cost,
                  int(turn is not None and turn > 0 and initials[turn - 1:turn + 1] not in SOUND_PAIRS))
        for column, value in zip(out.values(), values):
            column.append(value)
    return out


def number_turns(turns: DataFrame) -> DataFrame:
    """Store ``conv_id``, ``turn``, ``role`` and ``text``, without nulls in the last two, and number the rows."""
    return stored(turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row")), "turns")


def plan_edits(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The cheapest edits of every conversation, one row each, from the rows of ``number_turns``.

    ``step`` counts a conversation's edits from 0; ``row`` is the turn's number,
    null for an insertion; ``role`` is the new role, null if deleted; ``fault``
    is the turn's first fault; ``illegal`` is 1 if its role may not follow that of
    the turn before, as found.
    """
    text = F.rtrim("text", F.lit(SPACES))
    flags = turns.select(
        "conv_id", F.rpad(F.left("role", F.lit(1)), 1, " ").alias("initial"),
        F.when(text == "", 1).when(~F.right(text, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0).alias("mark"),
        F.xxhash64("role", "text").alias("hash"), "row", "turn", "role")
    ordered = (flags.repartition("conv_id")
                    .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "hash", "row")
                    .select("conv_id", "initial", "mark", "hash", "row"))

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def out(last: bool) -> Iterator[pa.RecordBatch]:
            """Edits of the conversations held, but for the last one, which may go on."""
            nonlocal held
            table = pa.Table.from_batches(held).combine_chunks()
            conv = table.column(0).to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], conv[1:] != conv[:-1]))).tolist()
            ends = [*starts[1:], len(conv)]
            whole = len(starts) if last else len(starts) - 1
            initials = table.column(1).to_pylist()
            mark, hashes, rows = (table.column(i).to_numpy() for i in (2, 3, 4))
            done: dict[str, list] = {name.split()[0]: [] for name in EDITS.split(", ")}
            for a, b in zip(starts[:whole], ends):
                found = _edits(int(conv[a]), "".join(initials[a:b]), mark[a:b], hashes[a:b], rows[a:b], costs)
                for name, values in found.items():
                    done[name] += values
            held = [] if last else table.slice(starts[-1]).to_batches()
            types = {"long": pa.int64(), "string": pa.string()}
            yield pa.RecordBatch.from_arrays([pa.array(done[n], types[t]) for n, t in map(str.split, EDITS.split(", "))],
                                             list(done))

        for batch in batches:
            if batch.num_rows:
                goes_on = held and held[0].column(0)[0] == batch.column(0)[-1]
                held.append(batch)
                if not goes_on:
                    yield from out(last=False)
        if held:
            yield from out(last=True)

    return ordered.mapInArrow(planned, EDITS).withColumnRenamed("conv", "conv_id")


def repaired(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The sound conversations: ``conv_id``, ``step`` (ascending, with gaps), ``role`` and ``text``."""
    return (edits.filter("role IS NOT NULL").select("conv_id", "step", "role", "row")
                 .join(turns.select("row", "text"), "row", "left")
                 .select("conv_id", "step", "role", F.coalesce("text", F.lit("")).alias("text")))


def report(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, counts of faults and illegal roles, cost and edit letters."""
    gaps = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    letters = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("step", "edit"))), lambda x: x["edit"]), "")
    counted = edits.groupBy("conv_id").agg(
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS],
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), letters.alias("audit"))
    return gaps.join(counted, "conv_id")
