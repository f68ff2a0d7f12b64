"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

Links are found by covering.  A covering code is a set of anchors such that
every bit string lies within a small radius of one.  Two fingerprints within
four bits agree on one half of 32 bits up to two.  For a half, the anchors are
the words of the perfect Hamming code of length 31 (radius one) with either
value of the last bit: one lies within a bit of the midpoint of the two halves,
so within the radius plus half the threshold, two bits, of both.  Each distinct
fingerprint is sent to the 17 anchors (for one half in 32 to 2) within two bits
of either half, and compared with the others there over all 64 bits.  An anchor
returns links that connect its fingerprints, not all pairs.

Null texts count as empty; an empty text has fingerprint zero and is linked like
any other.  Copies share a fingerprint and are linked through it.  Documents
without an id belong to the component of their fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import keyed, stored
from tidewater.llm.components import components
from tidewater.session import limit_arrow_batches

SEED = 42
MAX_BITS = 4
#: Buckets up to this size are compared at fixed offsets, all buckets at once.
SMALL = 16
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the text's word shingles, repeats included, as a signed 64-bit number."""
    # bytes.lower() changes A-Z only and bytes.split() splits at ASCII white space.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[at:at + CHUNK], ends[at:at + CHUNK])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4,
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and the ``fingerprint`` of every document."""
    limit_arrow_batches(docs.sparkSession)
    source = docs.select(*keep, F.col(text).alias("_text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(len(keep))], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], prints], [*keep, "fingerprint"])

    schema = source.select(*keep, F.lit(0).cast("long").alias("fingerprint")).schema
    return source.mapInArrow(hashed, schema)


def _near_codewords() -> list[list[int]]:
    """By syndrome, the changes of up to two bits that turn a 32-bit half into an anchor.

    The syndrome is the exclusive or of the numbers (from 1) of the set bits
    among the first 31; the last bit is free.
    """
    free = 1 << 31
    out = [[0, free]]
    for syndrome in range(1, 32):
        pairs = [(1 << a - 1) | (1 << (a ^ syndrome) - 1) for a in range(1, 32) if a < a ^ syndrome]
        out.append([1 << syndrome - 1, (1 << syndrome - 1) | free, *pairs])
    return out


def anchors(fingerprint: Column) -> Column:
    """Anchors of both halves within two bits, as numbers that tell the halves apart."""
    changes = F.array(*[F.array(*[F.lit(c).cast("long") for c in row]) for row in _near_codewords()])

    def of(half: Column, number: int) -> Column:
        syndrome = F.lit(0)
        for j in range(5):
            mask = sum(1 << p for p in range(31) if (p + 1) >> j & 1)
            syndrome = syndrome + F.bit_count(half.bitwiseAND(F.lit(mask).cast("long"))) % 2 * (1 << j)
        return F.transform(F.get(changes, syndrome.cast("int")),
                           lambda c: half.bitwiseXOR(c) + F.lit(number << 32).cast("long"))

    return F.concat(of(fingerprint.bitwiseAND(F.lit(0xFFFFFFFF).cast("long")), 0),
                    of(F.shiftrightunsigned(fingerprint, 32), 1))


def _spanning(prints: np.ndarray, ids: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the fingerprints of one large bucket."""
    links = []
    while len(prints):
        front, prints, ids = [(prints[0], ids[0])], prints[1:], ids[1:]
        while front and len(prints):
            value, own = front.pop()
            near = np.bitwise_count(prints ^ value) <= bits
            if near.any():
                links.append((np.full(near.sum(), own), ids[near]))
                front.extend(zip(prints[near], ids[near]))
                prints, ids = prints[~near], ids[~near]
    return links


def bucket_links(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the buckets of sorted ``keys``."""
    prints = prints.view(np.uint64)  # numpy counts the bits of a signed number's absolute value
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(first, len(keys)))
    links = []
    small = np.repeat(sizes <= SMALL, sizes)
    k, p, i = keys[small], prints[small], ids[small]
    for step in range(1, SMALL):
        near = (k[step:] == k[:-step]) & (np.bitwise_count(p[step:] ^ p[:-step]) <= bits)
        links.append((i[:-step][near], i[step:][near]))
    for at, size in zip(first[sizes > SMALL], sizes[sizes > SMALL]):
        links += _spanning(prints[at:at + size], ids[at:at + size], bits)
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def _links(bits: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def out() -> pa.RecordBatch:
            a, b = bucket_links(*[np.concatenate(c) for c in zip(*held)], bits)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(columns[0]):
                continue
            # The last bucket may go on in the next batch.
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            if cut or (held and held[-1][0][-1] != columns[0][0]):
                held.append([c[:cut] for c in columns])
                yield out()
                held = []
            held.append([c[cut:] for c in columns])
        if held:
            yield out()

    return linked


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 4,
                    bits: int = MAX_BITS) -> DataFrame:
    """``key``, ``fingerprint`` and ``component``, the smallest key reachable by links.

    ``bits`` is at most four.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"the anchors cover up to {MAX_BITS} bits")
    prints = stored(with_fingerprints(docs, text, shingle, (key,)), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("id")), "distinct-fingerprints")
    at_anchors = (distinct.filter("id IS NOT NULL")
                  .select(F.explode(anchors(F.col("fingerprint"))).alias("anchor"), "fingerprint", "id")
                  .repartition("anchor").sortWithinPartitions("anchor"))
    links = at_anchors.mapInArrow(_links(bits), "a long, b long")
    roots = components(links)
    labelled = distinct.join(roots, distinct["id"] == roots["u"], "left").select(
        "fingerprint", F.coalesce("v", "id").alias("component"))
    return prints.join(labelled, "fingerprint").select(key, "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """The document with the smallest key of each component, and one of repeated rows.

    Keys may be null, which comes last, or repeated: rows are told apart by key and text.
    """
    rows = keyed(docs, key, text).withColumn("_key", F.col("_key.a"))
    found = near_duplicates(rows.select("_key", F.col("_row")[text].alias("_text")), "_text", "_key", **options)
    # Repeated rows meet here, before they are joined.
    found = found.groupBy("_key").agg(F.min("component").alias("component"), F.count("*").alias("copies"))
    own = F.col("_row")[key]
    ids = rows.groupBy("_key").agg(F.min(F.struct(own.isNull().alias("none"), own.alias("id"))).alias("id"))
    named = stored(found.join(ids, "_key").withColumn("id", F.struct("id", "_key")), "components")
    first = named.groupBy("component").agg(F.min("id").alias("first"))
    judged = named.join(first, "component").withColumn("kept", F.col("id") == F.col("first"))
    others = stored(judged.filter("NOT kept OR copies > 1").select("_key", "kept"), "copies")
    # Only rows that repeat have to meet.
    again = rows.join(others.filter("kept").select("_key"), "_key", "left_semi").dropDuplicates(["_key"])
    return rows.join(others, "_key", "left_anti").union(again).select("_row.*")
