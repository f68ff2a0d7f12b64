"""Passages that repeat across documents, by seed and extend.

The first document (by key) that holds a passage keeps it; every word of a later
one that lies in a repeated run of ``length`` words or more is removed.

* Seeds: of every ``length`` consecutive words, the six-word sequence with the
  smallest hash is an anchor (winnowing), so equal passages share anchors.
  Documents meet on anchors in one shuffle of small numbers.
* Extend: a match that spans a passage of ``length`` words reaches at most seven
  words to the left and right of its anchor.  Where an earlier document has the
  anchor with the same surroundings, all of it repeats.  Where surroundings
  differ, the ends of the match lie close, and the few passages there are
  compared one by one.  Overlapping matches join to maximal repeats.

Of copies, only the first takes part in the second comparison, so a passage in a
third of all documents costs one short row each.  Null texts are empty; texts
below ``length`` words stay as they are; rows that repeat a key are one document
for the comparison and each return a row; rows without a key are left whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored
from tidewater.session import limit_arrow_batches

LENGTH = 13
SEED_WORDS = 6
REACH = LENGTH - SEED_WORDS
#: Bytes of text hashed at once, but for a text or word that is longer.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


#: A value for each byte, and whether it is white space.
_BYTES = np.array([xxhash.xxh64_intdigest(bytes([i])) for i in range(256)], np.uint64)
_SPACE = np.array([i == 0x20 or 0x09 <= i <= 0x0D for i in range(256)])


class Runs:
    """Hashes of runs of values, which do not depend on where a run lies."""

    def __init__(self, values: np.ndarray):
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(np.full(len(values), _BASE)))))
        self.scale = np.cumprod(np.full(len(values) + 1, _INVERSE))

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.scale[start]
        return (value ^ value >> np.uint64(32)) * _MIX


class Texts:
    """The words of several texts: where they start and end in the bytes, and their number in each text."""

    def __init__(self, column: pa.Array):
        texts = column.fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        self.bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)[self.bounds[0]:self.bounds[-1]]
        self.bounds = self.bounds - self.bounds[0]
        # A place between two bytes is open where white space or another text lies beyond.
        space = _SPACE[self.data]
        opens = np.zeros(len(space) + 1, bool)
        opens[self.bounds] = True
        self.start = np.flatnonzero(~space & (opens[:-1] | np.append(True, space[:-1])[:len(space)]))
        self.end = np.flatnonzero(~space & (opens[1:] | np.append(space[1:], True)[:len(space)])) + 1
        self.lengths = np.diff(np.searchsorted(self.start, self.bounds))

    def hashes(self) -> np.ndarray:
        """A hash of each word, some bytes at a time, since their values take much more memory."""
        found = np.empty(len(self.start), np.uint64)
        cuts = np.unique(np.append(np.searchsorted(self.start, np.arange(0, len(self.data), SLICE_BYTES)), len(found)))
        for a, b in zip(cuts, cuts[1:]):
            first, last = self.start[a], self.end[b - 1]
            found[a:b] = Runs(_BYTES[self.data[first:last]]).hash(self.start[a:b] - first, self.end[a:b] - first)
        return found

    def joined(self, stays: np.ndarray) -> pa.Array:
        """The words of each text that stay, joined by one space."""
        start, end = self.start[stays], self.end[stays]
        text = np.repeat(np.arange(len(self.lengths)), self.lengths)[stays]
        edges = np.zeros(len(self.data) + 1, np.int8)
        edges[start] += 1
        edges[end] -= 1
        inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
        # White space follows every word but a text's last.
        between = end[:-1][text[1:] == text[:-1]]
        inside[between] = True
        data = self.data.copy()
        data[between] = 0x20
        bounds = np.concatenate((np.zeros(1, np.int64), np.cumsum(inside)))[self.bounds]
        return pa.LargeStringArray.from_buffers(
            len(self.lengths), pa.py_buffer(bounds), pa.py_buffer(data[inside])).cast(pa.string())


class Sequences(Runs):
    """Hashes of runs of words in several documents, whose words follow each other in one array.

    No run crosses from one document into the next.
    """

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray):
        super().__init__(hashes)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.lengths = lengths

    def runs(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Document and start of every run of ``words`` words."""
        counts = np.maximum(self.lengths - words + 1, 0)
        doc = np.repeat(np.arange(len(counts)), counts)
        return doc, np.arange(len(doc)) + (self.starts - np.cumsum(counts) + counts)[doc]

    def passages(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, start and hash of every passage."""
        doc, start = self.runs(LENGTH)
        return doc, start, self.hash(start, start + LENGTH).view(np.int64)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Document, start and end of each anchor's surroundings, their key, and the anchor's hash.

        The key hashes all words of the surroundings and the anchor's place in them.
        """
        doc, start = self.runs(LENGTH)
        at = np.arange(max(len(self.sums) - SEED_WORDS, 0))
        grams = self.hash(at, at + SEED_WORDS)
        # The first of the smallest in each passage, by halves: 2, 4 and 8 sequences.
        least, place = grams, at
        for step in (1, 2, 4):
            later = least[step:] < least[:-step]
            least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        chosen = place[start]
        new = np.ones(len(chosen), bool)
        new[1:] = chosen[1:] != chosen[:-1]  # Later passages never choose an earlier place.
        doc, at = doc[new], chosen[new]
        left, right = np.maximum(at - REACH, self.starts[doc]), np.minimum(at + LENGTH, self.ends[doc])
        around = self.hash(left, right) + (at - left).astype(np.uint64) * _BASE
        return doc, left, right, around.view(np.int64), grams[at].view(np.int64)


def _within(docs: np.ndarray, values: np.ndarray, listed: list[np.ndarray]) -> np.ndarray:
    """Which values are listed for their own document."""
    wanted = np.concatenate(listed)
    if not len(wanted):
        return np.zeros(len(values), bool)
    _, code = np.unique(np.concatenate((values, wanted)), return_inverse=True)
    owner = np.repeat(np.arange(len(listed)), [len(x) for x in listed])
    pair = code * len(listed) + np.concatenate((docs, owner))
    return np.isin(pair[:len(values)], pair[len(values):])


def _documents(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[pa.RecordBatch, Texts, Sequences]]:
    """Slices of the batches with their words and sequences.

    Many short texts are hashed at once, since every step has a fixed cost.
    """
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES, append=-1)) + 1
        for first, end in zip([0, *cuts.tolist()], cuts.tolist()):
            part = batch.slice(first, end - first)
            texts = Texts(part.column(text))
            yield part, texts, Sequences(texts.hashes(), texts.lengths)


def _rows(columns: tuple[str, ...], values: Callable[[pa.RecordBatch, Sequences], tuple[np.ndarray, ...]], text: int):
    """Rows (values, document), one per distinct first value of each document; ``values`` begin with the document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, sequences in _documents(batches, text):
            doc, *found = values(batch, sequences)
            order = np.lexsort((found[0], doc))
            same = (np.diff(doc[order]) == 0) & (np.diff(found[0][order]) == 0)
            once = order[np.concatenate((np.ones(min(len(order), 1), bool), ~same))]
            ids = batch.column(0).to_numpy()[doc[once]]
            yield pa.RecordBatch.from_arrays([*[pa.array(v[once]) for v in found], pa.array(ids, pa.int64())], columns)

    return rows


def compare_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read (anchor, key, document) sorted, and return what each document has to know.

    ``repeated`` keys occur in an earlier document.  The others return if their
    anchor occurs with other surroundings, for a closer look.  Only the first
    document of the current key, and of the current anchor, are remembered.
    """
    anchor_now = key_now = first_now = waiting = None
    several = False
    for batch in batches:
        anchors, keys, docs = (c.to_numpy() for c in batch.columns)
        if not len(keys):
            continue
        new = np.concatenate(([anchors[0] != anchor_now or keys[0] != key_now],
                              (anchors[1:] != anchors[:-1]) | (keys[1:] != keys[:-1])))
        group = np.cumsum(new)
        firsts = np.concatenate(([0 if first_now is None else first_now], docs[new]))
        repeated = ~new & (docs > firsts[group])
        # First documents of keys, with the one that waits for a second key of its anchor.
        anchor, k, d = anchors[new], keys[new], docs[new]
        same_as_before = bool(len(k)) and anchor_now is not None and anchor[0] == anchor_now
        if waiting is not None and len(k):
            anchor, k, d = (np.append(held, now) for held, now in zip(waiting, (anchor, k, d)))
        mate = np.zeros(len(k), bool)
        mate[1:] = anchor[1:] == anchor[:-1]
        mate[:-1] |= mate[1:]
        if same_as_before and several:
            mate |= anchor == anchor[0]
        if len(k):
            several = bool(mate[-1])
            waiting = None if several else (anchor[-1], k[-1], d[-1])
        anchor_now, key_now, first_now = anchors[-1], keys[-1], firsts[group[-1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(docs[repeated], d[mate])), pa.array(np.append(keys[repeated], k[mate])),
             pa.array(np.arange(repeated.sum() + mate.sum()) < repeated.sum())], ["_id", "key", "repeated"])


def _listed(df: DataFrame, value: str, name: str) -> DataFrame:
    return df.groupBy("_id").agg(F.collect_list(value).alias(name))


def _seeds(_: pa.RecordBatch, sequences: Sequences) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    docs, _, _, keys, anchors = sequences.anchors()
    return docs, keys, anchors


def _arrays(batch: pa.RecordBatch, column: int) -> list[np.ndarray]:
    return [value.values.to_numpy() if value.is_valid else np.zeros(0, np.int64) for value in batch.column(column)]


def _open_passages(batch: pa.RecordBatch, sequences: Sequences) -> tuple[np.ndarray, np.ndarray]:
    """Passages around the anchors that need a closer look."""
    docs, left, right, keys, _ = sequences.anchors()
    look = _within(docs, keys, _arrays(batch, 2))
    near = _covered(len(sequences.sums), left[look], right[look] - LENGTH + 1)
    doc, start, passages = sequences.passages()
    return doc[near[start]], passages[near[start]]


def _covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges."""
    return np.cumsum(np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:size] > 0


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove covered words; columns are _id, text, repeated keys, repeated passages and those to keep."""
    for batch, texts, sequences in _documents(batches, 1):
        docs, left, right, keys, _ = sequences.anchors()
        hit = _within(docs, keys, _arrays(batch, 2))
        docs, start, passages = sequences.passages()
        start = start[_within(docs, passages, _arrays(batch, 3))]
        gone = _covered(len(texts.start), np.append(left[hit], start), np.append(right[hit], start + LENGTH))
        before = np.concatenate((np.zeros(1, np.int64), np.cumsum(gone)))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[4:], pa.array(texts.lengths, pa.int64()),
             pa.array(before[sequences.ends] - before[sequences.starts], pa.int64()), texts.joined(~gone)],
            [*batch.schema.names[4:], "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id",
                   keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by spaces.

    Passages have 13 words.  ``key`` is a whole number.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"))
    known = texts.filter("_id IS NOT NULL")
    seeds = (known.mapInArrow(_rows(("key", "anchor", "_id"), _seeds, 1),
                              "key long, anchor long, _id long").select("anchor", "key", "_id"))
    # Dealing by the anchor keeps all its surroundings together.
    met = (seeds.repartition("anchor").sortWithinPartitions("anchor", "key", "_id")
                .mapInArrow(compare_anchors, "_id long, key long, repeated boolean"))
    met = stored(met, "shared-anchors")
    look = _listed(met.filter("NOT repeated"), "key", "_keys")
    passages = (known.join(look, "_id").select("_id", "_text", "_keys")
                     .mapInArrow(_rows(("passage", "_id"), _open_passages, 1), "passage long, _id long"))
    passages = stored(passages, "open-passages")
    first = passages.groupBy("passage").agg(F.min("_id").alias("first"), F.max("_id").alias("last"))
    again = passages.join(first.filter("first < last"), "passage").filter("_id > first")
    found = _listed(met.filter("repeated"), "key", "_keys").join(
        _listed(again, "passage", "_passages"), "_id", "full")
    kept = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"),
                       *[F.col(c).alias(f"_keep_{c}") for c in keep])
    marked = kept.join(found, "_id", "left").select("_id", "_text", "_keys", "_passages",
                                                    *[F.col(f"_keep_{c}").alias(c) for c in keep])
    counts = [F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"),
              F.lit("").alias("kept")]
    return marked.mapInArrow(_kept, docs.select(*keep, *counts).schema)
