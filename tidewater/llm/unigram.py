"""Token counts under a unigram model, computed once per shared word beginning.

A unigram tokenizer splits a word into the pieces whose costs add up to the least.
The least cost of a word's beginning is the same for every word that starts so.
Each worker puts the distinct words it meets into a trie; a node holds the least cost
and the number of pieces of its prefix, computed from the nodes above it, and a
word's count is read at its last node.  A document's count is the sum over its
words.  Workers share nothing, so nothing is shuffled.

Characters outside the vocabulary count one token per UTF-8 byte.  Null and blank
texts have no tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import limit_arrow_batches

WORD_START = "▁"
#: Nodes and words after which a task starts anew.
MAX_NODES = 500_000
MAX_WORDS = 500_000
#: Longer words are scored without storing their prefixes.
MAX_DEPTH = 64


def piece_costs(model: str) -> dict[str, float]:
    """Costs of a SentencePiece vocabulary's pieces.

    A piece of rank r gets the probability 1 / (r + 2), as word frequencies fall
    with rank; its cost is the negative logarithm.
    """
    from sentencepiece import SentencePieceProcessor

    with open(model, "rb") as file:
        vocabulary = SentencePieceProcessor(model_proto=file.read())
    plain = [i for i in range(vocabulary.get_piece_size())
             if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    ranked = sorted(plain, key=lambda i: (-vocabulary.get_score(i), i))
    return {vocabulary.id_to_piece(i): math.log(rank + 2) for rank, i in enumerate(ranked)}


class TokenCounter:
    """Counts the pieces of words with a trie of their prefixes."""

    def __init__(self, costs: dict[str, float]):
        self.costs = costs
        self.longest = max(map(len, costs), default=0)
        self.byte_cost = math.log(len(costs) + 2)
        # Lengths of the pieces by their last two characters, so that few ends are looked up in vain.
        sizes: dict[str, set[int]] = {}
        for piece in costs:
            sizes.setdefault(piece[-2:], set()).add(len(piece))
        self.sizes = {end: sorted(found) for end, found in sizes.items()}
        self.counts: dict[bytes, int] = {}
        self.clear()

    def clear(self) -> None:
        # A node: (least cost of the prefix, pieces, next nodes by character).
        self.root: tuple = (0.0, 0, {})
        self.nodes = 0

    def _score(self, word: str, end: int, path: list[tuple]) -> tuple:
        """The node of word[:end] from the nodes of shorter prefixes, ``path[-1]`` the last."""
        before = path[-1]
        octets = len(word[end - 1].encode("utf-8", "surrogatepass"))
        least, pieces = before[0] + octets * self.byte_cost, before[1] + octets
        for size in (*self.sizes.get(word[end - 1], ()), *self.sizes.get(word[max(end - 2, 0):end], ())):
            if size <= end and (cost := self.costs.get(word[end - size:end])) is not None:
                node = path[-size]
                total = node[0] + cost
                if total < least or total == least and node[1] + 1 < pieces:
                    least, pieces = total, node[1] + 1
        return least, pieces, {}

    def count(self, word: str) -> int:
        """Number of pieces of the cheapest split; among equal costs, the fewest."""
        word = WORD_START + word
        path = [self.root]
        for end, char in enumerate(word, 1):
            node = path[-1][2].get(char)
            if node is None:
                node = self._score(word, end, path)
                if end <= MAX_DEPTH:
                    path[-1][2][char] = node
                    self.nodes += 1
            path.append(node)
            if end > MAX_DEPTH:
                del path[:-self.longest - 1]
        return path[-1][1]

    def totals(self, texts: list[str | None]) -> list[tuple[int, int]]:
        """Words and tokens of each text."""
        if self.nodes > MAX_NODES:
            self.clear()
        if len(self.counts) > MAX_WORDS:
            self.counts.clear()
        words = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
        for word in set().union(*words).difference(self.counts):
            self.counts[word] = self.count(word.decode("utf-8", "surrogatepass"))
        return [(len(row), sum(map(self.counts.__getitem__, row))) for row in words]


@lru_cache(maxsize=1)
def _counter(model: str) -> TokenCounter:
    """The counter of a worker process, kept from task to task."""
    return TokenCounter(piece_costs(model))


def token_counts(docs: DataFrame, model: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, ``n_words`` and ``n_tokens`` of every document; ``model`` is a SentencePiece file."""
    limit_arrow_batches(docs.sparkSession)
    source = docs.select(*keep, F.col(text).alias("_text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in batches:
            totals = counter.totals(batch.column(len(keep)).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *[pa.array([t[i] for t in totals], pa.int64()) for i in range(2)]],
                [*keep, "n_words", "n_tokens"])

    zero = F.lit(0).cast("long")
    return source.mapInArrow(counted, docs.select(*keep, zero.alias("n_words"), zero.alias("n_tokens")).schema)
