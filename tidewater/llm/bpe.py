"""BPE encoding of whole corpora and decoding, equal to a tokenizer file's own.

Words (between ASCII white space) are encoded once per worker and remembered.  A
long text without white space cannot be split like that.  It is cut into halves
again and again; the pieces are encoded in parallel and concatenated as a tree:
around every join a growing window is encoded anew, until its tokens agree with
both sides over several tokens in a row, and replaces what lies between.  A
window that never agrees grows into the whole text, so the result is exact.

This holds for tokenizers that split at white space and drop it, which is checked
when the file is loaded.  Null and blank texts have no tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.session import limit_arrow_batches

PIECE = 4096
#: Tokens in a row on which a window and a side have to agree.
AGREE = 8
WINDOW = 128
MEMO_WORDS = 300_000
#: Words encoded at once; the library's result for a word takes about a kilobyte.
CHUNK = 4096

#: (id, start, end): a token and its characters.
Token = tuple[int, int, int]


@contextmanager
def _threads(on: bool) -> Iterator[None]:
    """Let the tokenizers library use threads or not; each thread keeps memory of its own."""
    name = "TOKENIZERS_PARALLELISM"
    before = os.environ.get(name)
    os.environ[name] = "true" if on else "false"
    try:
        yield
    finally:
        if before is None:
            del os.environ[name]
        else:
            os.environ[name] = before


def _run_in_common(a: list[Token], b: list[Token], last: bool) -> tuple[int, int] | None:
    """Where ``AGREE`` tokens in a row are the same in both: their places in ``a`` and ``b``."""
    places = {t: i for i, t in enumerate(b)}
    order = range(len(a) - AGREE, -1, -1) if last else range(len(a) - AGREE + 1)
    for i in order:
        j = places.get(a[i])
        if j is not None and a[i:i + AGREE] == b[j:j + AGREE] and a[i][1] < a[i][2]:
            return i, j
    return None


class Encoder:
    """Encodes texts with a tokenizer file."""

    def __init__(self, path: str, piece: int = PIECE):
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = self._ids(["a b", "a", "b", " \t\na\x0b\x0c\r"])
        if probe[0] != probe[1] + probe[2] or probe[3] != probe[1]:
            raise ValueError("the tokenizer keeps white space; words cannot be encoded apart")
        self.piece = piece
        self.known: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        with _threads(False):
            return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _tokens(self, texts: list[str], starts: list[int]) -> list[list[Token]]:
        with _threads(len(texts) > 1):
            found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [[(i, a + at, b + at) for i, (a, b) in zip(e.ids, e.offsets)] for e, at in zip(found, starts)]

    def _join(self, text: str, left: list[Token], right: list[Token], low: int, cut: int, high: int) -> list[Token]:
        """Tokens of text[low:high] from those of its halves."""
        width = min(WINDOW, self.piece)
        while True:
            start, end = max(low, cut - width), min(high, cut + width)
            window = self._tokens([text[start:end]], [start])[0]
            before = (0, 0) if start == low else _run_in_common(left, window, last=True)
            after = (len(right), len(window)) if end == high else _run_in_common(right, window, last=False)
            if before and after and before[1] <= after[1]:
                return left[:before[0]] * (start > low) + window[before[1]:after[1]] + right[after[0]:]
            width *= 2

    def encode_long(self, text: str) -> list[int]:
        """Tokens of a text by halves."""
        bounds = [0, len(text)]
        while max(np.diff(bounds)) > self.piece:
            bounds = [*sum(([a, (a + b) // 2] for a, b in zip(bounds, bounds[1:])), []), bounds[-1]]
        parts = self._tokens([text[a:b] for a, b in zip(bounds, bounds[1:])], bounds[:-1])
        while len(parts) > 1:
            parts = [self._join(text, parts[i], parts[i + 1], bounds[i], bounds[i + 1], bounds[i + 2])
                     for i in range(0, len(parts), 2)]
            bounds = bounds[::2]
        return [t[0] for t in parts[0]]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        words = [(t or "").encode().split() for t in texts]
        if len(self.known) > MEMO_WORDS:
            self.known.clear()
        new = [(w, w.decode()) for w in set().union(*words).difference(self.known)]
        short = [w for w in new if len(w[1]) <= self.piece]
        for at in range(0, len(short), CHUNK):
            chunk = short[at:at + CHUNK]
            for (word, _), ids in zip(chunk, self._ids([w for _, w in chunk])):
                self.known[word] = np.array(ids, "<u4").tobytes()
        # Long words are not kept beyond the batch: they seldom come again.
        long = {w: np.array(self.encode_long(t), "<u4").tobytes() for w, t in new if len(t) > self.piece}
        known = self.known | long if long else self.known
        return [b"".join(map(known.__getitem__, row)) for row in words]


class Decoder:
    """Decodes token ids with a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        # Without a decoder of its own, a tokenizer joins the tokens by spaces.
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = None if self.tokenizer.decoder else [self.tokenizer.id_to_token(i) for i in range(size)]

    def decode(self, rows: list[bytes]) -> list[str]:
        ids = [np.frombuffer(row, "<u4").tolist() for row in rows]
        if self.tokens is None:
            return self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        return [" ".join(map(self.tokens.__getitem__, row)) for row in ids]


# A worker process runs many tasks; it loads a tokenizer and learns words once.
@lru_cache(maxsize=1)
def _encoder(path: str, piece: int) -> Encoder:
    return Encoder(path, piece)


@lru_cache(maxsize=1)
def _decoder(path: str) -> Decoder:
    return Decoder(path)


def encode(docs: DataFrame, tokenizer: str, text: str = "text", piece: int = PIECE) -> DataFrame:
    """Replace ``text`` by ``ids``, a binary column of little-endian unsigned 32-bit token ids."""
    limit_arrow_batches(docs.sparkSession)
    others = [c for c in docs.columns if c != text]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer, piece)
        for batch in batches:
            ids = pa.array(encoder.encode(batch.column(len(others)).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], [*others, "ids"])

    source = docs.select(*others, text)
    return source.mapInArrow(encoded, docs.select(*others, F.lit(b"").alias("ids")).schema)


def decode(docs: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of the token ids."""
    names = docs.columns

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(tokenizer)
        for batch in batches:
            texts = pa.array(decoder.decode(batch.column(names.index(ids)).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*names, "decoded"])

    return docs.mapInArrow(decoded, docs.withColumn("decoded", F.lit("")).schema)
