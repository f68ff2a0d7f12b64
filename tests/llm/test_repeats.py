"""Repeated passages against a search of all 13-word windows."""

import random
import time

import numpy as np
import pyarrow as pa

from tidewater.llm import repeats


def plain_removal(texts):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][s:s + 13]), i)
    out = {}
    for i, row in words.items():
        gone = {s + k for s in range(len(row) - 12) if first[tuple(row[s:s + 13])] < i for k in range(13)}
        out[i] = (len(row), len(gone), b" ".join(w for k, w in enumerate(row) if k not in gone).decode())
    return out


def check(docs):
    expected = plain_removal({r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()})
    rows = repeats.remove_repeats(docs).collect()
    for r in rows:
        assert (r["n_words"], r["n_removed"], r["kept"]) == expected[r["doc_id"]], r["doc_id"]
    return rows


def test_stored_documents(spark, sf001):
    rows = check(spark.read.parquet(f"{sf001}/documents.parquet"))
    assert sum(r["n_removed"] for r in rows) > 0


def test_passages_cut_and_joined_at_random(spark):
    random.seed(11)
    pool = [random.choices("abcdefgh", k=random.randint(5, 40)) for _ in range(30)]
    texts = [(i, " ".join(sum(random.choices(pool, k=random.randint(0, 6)), []))) for i in range(300)]
    check(spark.createDataFrame(texts, "doc_id long, text string").repartition(5))


def test_surroundings_that_differ_stay(spark):
    """Made-up texts that share six words; the hashes of what surrounds these agree in 32 bits."""
    texts = ["w805 w439 w568 w201 w192 w873 w523 w230 w730 w961 "
             "w554 w711 w364 w110 w603 w440 w87 w686 w270 w169",
             "w139 w525 w708 w259 w108 w408 w432 w230 w730 w961 "
             "w554 w711 w364 w582 w438 w747 w98 w532 w745 w727"]
    rows = check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["n_removed"] for r in rows] == [0, 0]


def test_odd_documents(odd_documents, no_documents):
    assert len(check(odd_documents)) == odd_documents.count()
    assert check(no_documents) == []


def test_words_of_bytes():
    """Any white space parts words, and texts; each word has one hash."""
    texts = ["", None, " a\tb\x0b\r\nc ", "a", "a\x00 \x00a a b", "é x   \x1c ab", "  ", "b a"] * 3
    column = pa.array(texts).slice(1, 20)
    found = repeats.Texts(column)
    words = [(t or "").encode().split() for t in column.to_pylist()]
    assert found.lengths.tolist() == [len(w) for w in words]
    flat = sum(words, [])
    pairs = {*zip(flat, found.hashes().tolist())}
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})
    stays = np.arange(len(flat)) % 3 > 0
    left = iter(stays.tolist())
    assert found.joined(stays).to_pylist() == [b" ".join([w for w in row if next(left)]).decode() for row in words]


def test_time_of_texts_with_many_words():
    """Finding anchors takes little longer than splitting the texts, also if hardly any word comes twice."""
    random.seed(3)
    texts = [" ".join(f"w{random.getrandbits(40)}" for _ in range(400)) for _ in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["_id", "_text"])

    def seconds(work):
        taken = []
        for _ in range(3):
            start = time.process_time()
            work()
            taken.append(time.process_time() - start)
        return min(taken)

    def anchors():
        for _, _, sequences in repeats._documents(iter([batch]), 1):
            sequences.anchors()

    assert seconds(anchors) < 8 * seconds(lambda: [t.encode().split() for t in texts])
