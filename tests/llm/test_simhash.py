"""Fingerprints and links against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from tidewater.llm import simhash
from tidewater.llm.components import components


def plain_fingerprint(text, shingle=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate({i: 32 for i in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits=4):
    """Smallest reachable id of each id, by comparing all pairs."""
    ids = list(prints)
    label = {i: i for i in ids}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    values = np.array([prints[i] for i in ids], np.uint64)
    for n, i in enumerate(ids):
        for m in np.flatnonzero(np.bitwise_count(values[n + 1:] ^ values[n]) <= bits):
            a, b = root(i), root(ids[n + 1 + m])
            label[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def check(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    rows = simhash.near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    expected = plain_components(prints)
    for r in rows:
        assert r["fingerprint"] % (1 << 64) == prints[r["doc_id"]]
        assert r["component"] == expected[r["doc_id"]]
    return rows


def test_stored_documents(spark, sf001):
    check(spark.read.parquet(f"{sf001}/documents.parquet"))


def test_odd_documents(odd_documents, no_documents):
    assert len(check(odd_documents)) == odd_documents.count()
    assert check(no_documents) == []


def test_every_close_pair_shares_an_anchor(spark):
    random.seed(3)
    pairs = []
    for bits in range(5):
        for _ in range(200):
            a = random.getrandbits(64)
            b = a ^ sum(1 << p for p in random.sample(range(64), bits))
            pairs.append(tuple(x - (1 << 64) if x >> 63 else x for x in (a, b)))
    df = spark.createDataFrame(pairs, "a long, b long")
    meets = df.select(simhash.anchors(df.a).alias("x"), simhash.anchors(df.b).alias("y")).selectExpr("arrays_overlap(x, y) AS m")
    assert meets.filter("m").count() == len(pairs)


def test_large_and_small_buckets_link_alike():
    rng = np.random.default_rng(1)
    base = rng.integers(-1 << 63, 1 << 63, 30, dtype=np.int64, endpoint=False)
    prints = np.unique(np.concatenate([base ^ (1 << int(b)) for b in rng.integers(0, 63, 12)] + [base]))
    ids = np.arange(len(prints))
    keys = np.sort(rng.integers(0, 12, len(prints)))
    a, b = simhash.bucket_links(keys, prints, ids, 4)
    linked = {i: {i} for i in ids.tolist()}
    for x, y in zip(a.tolist(), b.tolist()):
        union = linked[x] | linked[y]
        for i in union:
            linked[i] = union
    for k in range(12):
        inside = {int(i): int(prints[i]) % (1 << 64) for i in ids[keys == k]}
        assert {i: min(linked[i]) for i in inside} == plain_components(inside)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(139, 200), (7, 7), (None, 3)]
    found = {r["u"]: r["v"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in [*range(101, 140), 200]}}


def test_one_document_of_a_group_stays(odd_documents):
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert 0 in ids and 1 not in ids and 8 in ids and 9 not in ids
