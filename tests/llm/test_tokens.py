"""Encoding, decoding and token counts against the libraries and a plain search."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import bpe, unigram


@pytest.fixture(scope="module")
def path(tokenizers):
    return f"{tokenizers}/word_bpe_49k.json"


def plain(path, texts):
    tokenizer = Tokenizer.from_file(path)
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    return ids, [tokenizer.decode(i, skip_special_tokens=False) for i in ids]


def check(docs, path):
    rows = bpe.decode(bpe.encode(docs.select("doc_id", "text"), path), path).join(docs, "doc_id").collect()
    ids, texts = plain(path, [r["text"] for r in rows])
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == ids
    assert [r["decoded"] for r in rows] == texts


def test_stored_documents(spark, sf001, path):
    check(spark.read.parquet(f"{sf001}/documents.parquet"), path)


def test_odd_documents(odd_documents, no_documents, path):
    check(odd_documents, path)
    assert bpe.encode(no_documents, path).count() == 0


@pytest.mark.parametrize("letters", ["a", "ab", "theinr", "the1'!?s", "aé́ß漢😀", "<|endoftext|>a"])
def test_halves_of_unsplit_text(path, letters):
    random.seed(7)
    encoder = bpe.Encoder(path, piece=48)
    texts = ["".join(random.choices(letters, k=random.randint(49, 1500))) for _ in range(40)]
    texts += ["x" * 20 + "<|endoftext|>" * 40, "the" * 300]
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(texts)] == plain(path, texts)[0]


def best_split(costs, word):
    """Cheapest split of a word by trying every piece at every end."""
    byte, best = np.log(len(costs) + 2), [(0.0, 0)]
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        ways = [(best[end - 1][0] + size * byte, best[end - 1][1] + size)]
        ways += [(best[s][0] + costs[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in costs]
        best.append(min(ways))
    return best[-1][1]


def test_unigram_counts(spark, sf001, tokenizers, odd_documents, no_documents):
    model = f"{tokenizers}/piece_bpe_32k.model"
    costs = unigram.piece_costs(model)
    for docs in (spark.read.parquet(f"{sf001}/documents.parquet").filter("doc_id < 40"), odd_documents):
        texts = {r["doc_id"]: r["text"] for r in docs.collect()}
        for r in unigram.token_counts(docs, model).collect():
            words = (texts[r["doc_id"]] or "").encode().split()
            assert r["n_words"] == len(words)
            assert r["n_tokens"] == sum(best_split(costs, "▁" + w.decode()) for w in words if len(w) < 1000) or any(
                len(w) >= 1000 for w in words)
    assert unigram.token_counts(no_documents, model).count() == 0


def test_long_words_and_new_tries(monkeypatch):
    costs = {"▁": 1.0, "a": 2.0, "ab": 2.5, "aba": 4.0, "b": 2.0}
    counter = unigram.TokenCounter(costs)
    monkeypatch.setattr(unigram, "MAX_NODES", 50)
    random.seed(2)
    for _ in range(100):
        word = "".join(random.choices("abc", k=random.randint(1, 200)))
        assert counter.totals([word]) == [(1, best_split(costs, "▁" + word))]
