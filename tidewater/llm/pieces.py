"""SentencePiece encoding of merge-type (BPE) models by backtracking, and decoding.

Merging pairs until none is left gives the same tokens as this search: a token
sequence is the encoding of its text exactly if every two neighbours are the
encoding of their own concatenation.  An Aho-Corasick automaton finds the longest
piece at every position.  The search takes it if it goes with the token before,
which is tested by merging the two texts anew, and tries shorter pieces
otherwise.  A position from which no piece leads on is marked and never tried
again, so the search takes time in proportion to the text.

No piece holds a space mark elsewhere than at its front, or letters and digits
together with other characters, which is checked.  So a text falls apart before
every run of spaces and around every word; these parts are encoded once per worker
and remembered.  Null and empty texts have no
tokens; characters without a piece become their UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidewater.session import limit_arrow_batches

SPACE = "▁"
MEMO_PARTS = 300_000
MEMO_PAIRS = 500_000
#: Longer parts seldom come again and are not remembered.
MEMO_LENGTH = 64
#: Score of a pair that makes no piece.
NEVER = float("-inf")
#: Letters and digits; pieces join the two left out with punctuation marks.
WORD = r"[^\W_²]"
OTHER = rf"(?:(?!{WORD})[^ ▁])"
PARTS = re.compile(f" *{WORD}+| *{OTHER}+| +")


def _load(path: str) -> SentencePieceProcessor:
    with open(path, "rb") as file:
        return SentencePieceProcessor(model_proto=file.read())


class PieceEncoder:
    """Encodes texts with a merge-type SentencePiece model."""

    def __init__(self, path: str):
        model = _load(path)
        size = model.vocab_size()
        self.text = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {self.text[i]: i for i in plain}
        self.score = {self.text[i]: model.get_score(i) for i in plain}
        self.characters = frozenset("".join(self.ids))
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if (not all(re.fullmatch(f"{SPACE}*({WORD}*|{OTHER}*)", piece) for piece in self.ids)
                or not self.characters <= self.ids.keys() or not model.is_byte(self.bytes[0])
                or model.normalize(" A  é\n") != "▁▁A▁▁é\n"):
            raise ValueError("the model changes texts, or its pieces reach beyond words")
        self.automaton = ahocorasick.Automaton()
        for piece, number in self.ids.items():
            self.automaton.add_word(piece, (number, len(piece) - 1))
        self.automaton.make_automaton()
        #: The longest piece that a piece starts with, itself left out.
        self.shorter = {i: next((self.ids[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), -1)
                        for p, i in self.ids.items()}
        self.size = [len(piece) for piece in self.text]
        self.known: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text, by merging the best pair, the first of equals, again and again."""
        pieces, score = list(text), self.score.get
        scores = [score(a + b, NEVER) for a, b in zip(pieces, pieces[1:])]
        while scores and (best := max(scores)) > NEVER:
            at = scores.index(best)
            pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(pieces[at - 1] + pieces[at], NEVER)
            if at < len(scores):
                scores[at] = score(pieces[at] + pieces[at + 1], NEVER)
        return pieces

    def _goes_with(self, before: int, piece: int) -> bool:
        """Whether two tokens stay apart and whole when their texts are merged anew; ``before`` may be -1."""
        known = self.pairs.get((before, piece))
        if known is None:
            if len(self.pairs) >= MEMO_PAIRS:
                self.pairs.clear()
            pair = [self.text[piece]] if before < 0 else [self.text[before], self.text[piece]]
            known = self.pairs[before, piece] = self.merged("".join(pair)) == pair
        return known

    def search(self, part: str) -> list[int]:
        """Tokens of a text whose characters all have pieces."""
        longest = [-1] * (len(part) + 1)
        for end, (piece, back) in self.automaton.iter(part):
            longest[end - back] = piece  # Ends ascend, so the longest piece of a start comes last.
        size, shorter, pairs = self.size, self.shorter, self.pairs
        failed = bytearray(len(part) + 1)
        tokens: list[int] = []
        at, before, piece = 0, -1, longest[0]
        while at < len(part):
            while piece >= 0:
                end = at + size[piece]
                if not failed[end] and (pairs.get((before, piece)) or self._goes_with(before, piece)):
                    tokens.append(piece)
                    at, before, piece = end, piece, longest[end]
                    break
                piece = shorter[piece]
            else:
                failed[at] = 1
                piece = tokens.pop()
                at -= size[piece]
                before = tokens[-1] if tokens else -1
        return tokens

    def _encode_part(self, part: str) -> bytes:
        part = part.replace(" ", SPACE)
        if self.characters.issuperset(part):
            return np.array(self.search(part), "<i4").tobytes()
        tokens: list[int] = []
        for has_pieces, run in groupby(part, self.characters.__contains__):
            text = "".join(run)
            tokens += self.search(text) if has_pieces else [self.bytes[b] for b in text.encode()]
        return np.array(tokens, "<i4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit integers."""
        rows = [PARTS.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.known) > MEMO_PARTS:
            self.known.clear()
        known, long = self.known, {}
        for part in set().union(*rows).difference(known):
            (known if len(part) <= MEMO_LENGTH else long)[part] = self._encode_part(part)
        found = known | long if long else known
        return [b"".join(map(found.__getitem__, row)) for row in rows]


class PieceDecoder:
    """Decodes token ids with a SentencePiece model."""

    def __init__(self, path: str):
        self.model = _load(path)

        def text(i: int) -> bytes:
            if self.model.is_control(i) or self.model.is_unknown(i) or self.model.id_to_piece(i) == "<0x20>":
                return b"\xff"  # Never valid, so the library decodes the row.
            piece = self.model.id_to_piece(i)
            return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(SPACE, " ").encode()

        self.text = [text(i) for i in range(self.model.vocab_size())]

    def decode(self, ids: list[int]) -> str:
        joined = b"".join(map(self.text.__getitem__, ids))
        try:
            return (joined[1:] if joined[:1] == b" " else joined).decode()
        except UnicodeDecodeError:
            return self.model.decode(ids)


# A worker process runs many tasks; it loads a model and learns words once.
@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


@lru_cache(maxsize=1)
def _decoder(path: str) -> PieceDecoder:
    return PieceDecoder(path)


def encode(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``ids``, an array of token ids; other columns stay."""
    limit_arrow_batches(docs.sparkSession)
    others = [c for c in docs.columns if c != text]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            rows = encoder.encode(batch.column(len(others)).to_pylist())
            offsets = np.cumsum([0, *map(len, rows)]) // 4
            ids = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(np.frombuffer(b"".join(rows), "<i4")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids.cast(pa.list_(pa.int32()))], [*others, "ids"])

    none = F.array().cast("array<int>")
    return docs.select(*others, text).mapInArrow(encoded, docs.select(*others, none.alias("ids")).schema)


def decode(docs: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of the token ids."""
    names = docs.columns

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(model)
        for batch in batches:
            column = batch.column(names.index(ids))
            ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
            values = column.flatten().to_numpy(zero_copy_only=False).tolist()
            texts = [decoder.decode(values[a:b]) for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, "decoded"])

    return docs.mapInArrow(decoded, docs.withColumn("decoded", F.lit("")).schema)
