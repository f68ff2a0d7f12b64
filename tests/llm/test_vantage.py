"""Nearest vectors against a comparison with all of them."""

import numpy as np

from tidewater.llm import vantage


def plain_nearest(ids, vectors, queries, count=5):
    out = {}
    norms = np.sqrt((vectors * vectors).sum(1))
    for q in queries:
        at = ids.tolist().index(q)
        scores = (vectors * vectors[at]).sum(1) / (norms * norms[at])
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:count]
        out[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_exact_and_relaxed_search(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = vectors.collect()
    expected = plain_nearest(np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float),
                             [r["vec_id"] for r in rows if r["vec_id"] % 5 == 0])
    queries = vectors.filter("vec_id % 5 = 0")
    exact = found(vantage.nearest(vectors, queries, shard_rows=200))
    assert {q: [i for i, _ in n] for q, n in exact.items()} == {q: [i for i, _ in n] for q, n in expected.items()}
    assert all(np.allclose([s for _, s in exact[q]], [s for _, s in expected[q]], rtol=0, atol=1e-12) for q in exact)
    relaxed = found(vantage.nearest(vectors, queries, factor=0.9))
    hits = sum(len({i for i, _ in relaxed[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.9 * sum(map(len, expected.values()))


def test_copies_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(400)] + [(400 + i, [1.0, 2.0, 3.0 + i]) for i in range(1, 5)]
    rows += [(500, None), (501, [0.0, 0.0, 0.0]), (502, [1.0, None, 1.0]), (503, [1.0, float("nan"), 1.0]),
             (504, [float("inf"), 1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    result = found(vantage.nearest(vectors, vectors.filter("vec_id % 50 = 0"), shard_rows=150))
    assert set(result) == {0, 50, 100, 150, 200, 250, 300, 350}
    assert [i for i, _ in result[0]] == [1, 2, 3, 4, 5]
    assert [i for i, _ in result[300]] == [0, 1, 2, 3, 4]


def test_few_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert found(vantage.nearest(vectors, vectors)) == {0: [(1, 0.0)], 1: [(0, 0.0)]}
    assert vantage.nearest(vectors.limit(0), vectors.limit(0)).count() == 0
    assert vantage.nearest(vectors.limit(1), vectors.limit(1)).count() == 0
