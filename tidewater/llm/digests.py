"""Digests of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_sha256(rows: DataFrame, key: str, order: str, part: str, separator: str, name: str) -> DataFrame:
    """SHA-256 of each key's ``part`` strings in ``order``, joined by ``separator``, in lower-case hex.

    Rows are sorted by Spark and read one after another, so a task holds one
    state of the digest and never a whole group.  ``key`` is a long and not null.
    """
    mark = separator.encode()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            keys, digests = [], []
            for value, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if value == current:
                    state.update(mark)
                else:
                    if current is not None:
                        keys.append(current)
                        digests.append(state.hexdigest())
                    current, state = value, hashlib.sha256()
                state.update(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(digests, pa.string())], [key, name])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()])],
                                             [key, name])

    ordered = rows.select(key, F.coalesce(part, F.lit("")).alias("_part"), F.col(order).alias("_order"))
    return (ordered.repartition(key).sortWithinPartitions(key, "_order").select(key, "_part")
                   .mapInArrow(digests, f"{key} long, {name} string"))
