"""Shards and mixes: their laws hold on every row."""

import math
import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidewater.llm import mixing, sharding

SCHEDULE = ((4.0, 2.0), (0.5, 1.5), (2.0, 2.0))


def test_shards(spark):
    df = spark.range(20000).withColumnRenamed("id", "doc_id")
    rows = sharding.shard_records(df, [1.0, 2.0, 1.0]).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(20000))
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert abs(len(slots[1]) - 10000) < 300
    assert abs(sum(r["grown_shard"] == 3 for r in rows) - 4000) < 300


def test_shards_of_odd_documents(odd_documents, no_documents):
    sized = sharding.sized(odd_documents.select("doc_id", "text"))
    rows = sharding.shard_records(sized, [1.0] * 8).collect()
    assert len(rows) == odd_documents.count()
    for r in rows:
        body = (r["text"] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(body) + 1, zlib.crc32(body))
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows)
    assert sharding.shard_records(sharding.sized(no_documents), [1.0] * 8).count() == 0


def plain_targets(sizes, weights, share=1.5, passes=2):
    """Hand out by weight, stop sources at their limit, and hand the excess out again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    while left > 1e-6:
        free = [s for s in names if target[s] < passes * sizes[s]]
        total, left_now, left = sum(weight[s] for s in free), left, 0.0
        for s in free:
            target[s] += left_now * weight[s] / total
            left += max(0.0, target[s] - passes * sizes[s])
            target[s] = min(target[s], passes * sizes[s])
    return target


def check_mix(docs):
    rows = mixing.mix(docs, SCHEDULE, size="words").collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r["source"]] += r["words"]
        got = sum(c["words"] for c in r["copies"])
        taken[r["source"]] += got
        assert got <= 2 * r["words"]
        assert all(0 <= c["position"] <= 1 for c in r["copies"])
    expected = plain_targets(sizes, (3, 1, 2))
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert math.isclose(r["target"], expected[r["source"]], rel_tol=1e-9, abs_tol=1e-6)
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    return rows


def test_mix(spark):
    random.seed(5)
    rows = [(i, random.choice(["a", "b", "b", "b", "c", "Ž", None]), random.choice([0, 1, 7, 50, 3000])) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    mixed = check_mix(docs)
    again = mixing.mix(docs.repartition(7), SCHEDULE, size="words").collect()
    assert sorted(mixed, key=lambda r: r["doc_id"]) == sorted(again, key=lambda r: r["doc_id"])


def test_schedule_shapes_the_order(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], 10) for i in range(4000)], "doc_id long, source string, size long")
    ordered = mixing.training_order(mixing.mix(docs, ((4.0, 0.0), (0.0, 4.0)), share=1.0)).collect()
    positions = [r["position"] for r in ordered]
    assert positions == sorted(positions)
    early = Counter(r["source"] for r in ordered[:1000])
    assert early["a"] > 800


def test_mix_of_odd_documents(odd_documents, no_documents):
    docs = odd_documents.select("doc_id", "source", mixing.word_count("text").alias("words"))
    assert len(check_mix(docs)) == odd_documents.count()
    assert check_mix(docs.limit(0)) == []
    assert check_mix(docs.withColumn("words", F.lit(0).cast("long"))) is not None


def test_whole_documents_come_near_the_targets(spark):
    """Sources of made-up documents give about what the exact mix takes, and copies keep their order."""
    rows = [(i, "big" if i % 3 else None if i % 2 else "small", i % 40) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    schedule = ((4.0, 2.0), (0.5, 1.5), (2.0, 2.0))

    def taken(mixed):
        copies = mixing.training_order(mixed)
        assert copies.filter("position < 0 OR position > 1 OR size = 0").count() == 0
        return {r["source"]: r["words"] for r in copies.groupBy("source").agg(F.sum("taken").alias("words")).collect()}

    exact, near = taken(mixing.mix(docs, schedule)), taken(mixing.mix_whole(docs, schedule))
    assert exact.keys() == near.keys() == {"big", "small", None}
    assert all(abs(near[s] - exact[s]) < 0.02 * exact[s] for s in exact)
    assert mixing.mix_whole(docs.limit(0), schedule).count() == 0
