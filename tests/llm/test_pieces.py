"""Tokens found by backtracking, and their texts, against the SentencePiece library."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tidewater.llm import pieces


@pytest.fixture(scope="module")
def path(tokenizers):
    return f"{tokenizers}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def check(docs, path, library):
    found = pieces.decode(pieces.encode(docs.select("doc_id", "text"), path), path)
    rows = found.join(docs.select("doc_id", "text").distinct(), "doc_id").collect()
    for r in rows:
        ids = library.encode(r["text"] or "")
        assert r["ids"] == ids
        assert r["decoded"] == library.decode(ids)


def test_stored_documents(spark, sf001, path, library):
    check(spark.read.parquet(f"{sf001}/documents.parquet"), path, library)


def test_odd_documents(odd_documents, no_documents, path, library):
    check(odd_documents, path, library)
    assert pieces.encode(no_documents, path).count() == 0


@pytest.mark.parametrize("letters", [" ", " a", "ab", "theinr ", "the1'!?s\n ", "aé́ß漢😀▁ ", "<s>0xA", "aaaab", "=- \t"])
def test_random_texts(path, library, letters):
    random.seed(11)
    encoder, decoder = pieces.PieceEncoder(path), pieces.PieceDecoder(path)
    texts = ["".join(random.choices(letters, k=random.randint(1, 400))) for _ in range(150)]
    texts += [" " * n + letters[-1] for n in range(80)]
    ids = [np.frombuffer(row, "<i4").tolist() for row in encoder.encode(texts)]
    assert ids == library.encode(texts)
    assert [decoder.decode(row) for row in ids] == library.decode(ids)


def test_long_text_without_spaces(path, library):
    text = "".join(random.Random(3).choices("theinrsao", k=200_000))
    assert np.frombuffer(pieces.PieceEncoder(path).encode([text])[0], "<i4").tolist() == library.encode(text)


def test_ids_that_no_text_gives(path, library):
    decoder = pieces.PieceDecoder(path)
    rng = random.Random(5)
    for _ in range(500):
        ids = [rng.choice([rng.randrange(3), rng.randrange(3, 259), rng.randrange(259, 32000)]) for _ in range(6)]
        assert decoder.decode(ids) == library.decode(ids)
