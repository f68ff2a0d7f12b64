"""Positions of regular-expression matches, in Spark SQL functions only.

A span is a struct ``(start, end, value, before)``: code points counted from 0
with ``end`` exclusive, the matched string, and up to 80 characters of the text
between the previous match and this one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.llm.common import let

SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def _running(numbers: Column) -> Column:
    """Sums of all prefixes, by blocks of about the root of the length.

    A plain fold that appends to an array copies it at every step; with blocks
    a text with very many matches costs n * sqrt(n) additions.
    """
    def with_width(s: Column, w: Column) -> Column:
        last = F.floor((F.size(s) - 1) / w).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: _total(F.slice(s, b * w + 1, w)))

        def with_blocks(t: Column) -> Column:
            ahead = F.transform(t, lambda _, b: _total(F.slice(t, F.lit(1), b)))
            return let(ahead, lambda a: F.transform(
                s, lambda _, i: F.get(a, F.floor(i / w).cast("int"))
                + _total(F.slice(s, i - i % w + 1, i % w + 1))))

        return let(blocks, with_blocks)

    return let(numbers, lambda s: let(F.ceil(F.sqrt(F.size(s))).cast("int"), lambda w: with_width(s, w)))


def find(text: Column, pattern: str, needs: str | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern``.

    The text is split at the matches; the lengths of gaps and matches add up to
    positions.  ``needs`` is a cheaper pattern that every text with a match of
    interest contains; other texts are not searched.
    """
    expression = F.lit(pattern)

    def placed(gaps: Column, hits: Column) -> Column:
        steps = F.transform(hits, lambda _, i: F.char_length(F.get(gaps, i))
                            + F.coalesce(F.char_length(F.get(hits, i - 1)), F.lit(0)))
        return let(_running(steps), lambda at: F.transform(hits, lambda hit, i: F.struct(
            F.get(at, i).alias("start"),
            (F.get(at, i) + F.char_length(hit)).alias("end"),
            hit.alias("value"),
            F.substring(F.get(gaps, i), -80, 80).alias("before"))))

    found = let(F.split(text, pattern, -1), lambda gaps: let(
        F.regexp_extract_all(text, expression, F.lit(0)), lambda hits: placed(gaps, hits)))
    return (F.when(F.regexp_like(text, F.lit(needs or pattern)) & F.regexp_like(text, expression), found)
             .otherwise(F.array().cast(SPANS)))


def labelled(spans: Column, order: int, kind: str) -> Column:
    """Add the kind's name and its place among the kinds to every span."""
    return F.transform(spans, lambda s: F.struct(
        F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["start"].alias("start"),
        s["end"].alias("end"), s["value"].alias("value"), s["before"].alias("before")))


def digest_text(spans: Column) -> Column:
    """``kind:start:end`` of the spans as they come, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
