"""Spark session defaults and the shared work folder.

The library relies on a UTC session time zone: calendar parts (year, month,
weekday, hour) of instants are taken in UTC.  Outputs that jobs write (article
tables, quarantine tables, crawl state, stream checkpoints) go below the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``.  Only a local
session without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Parts into which a stream of one file per trigger deals its rows and its state.
TRIGGER_PARTS = 12

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stored pages are up to tens of kilobytes each; smaller Arrow batches keep
    # the HTML pass's Python memory bounded.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    # Streaming state lives in RocksDB, which spills to local disk instead of
    # holding every key of a long-running aggregation on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tidewater",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every calendar operator assumes."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB with changelog checkpoints, unless the session
    already chose a provider.  A query restarted from a checkpoint keeps the
    provider recorded in it, so this only affects new queries."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        # Counting state rows costs a lookup per update; it only feeds a metric.
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


@contextmanager
def small_triggers(spark: SparkSession, partitions: int = TRIGGER_PARTS) -> Iterator[None]:
    """Streams started inside keep their state in at most ``partitions`` parts.

    Every trigger opens and commits all parts of the state, however few rows it
    takes.  A stream that takes one file per trigger spends nearly all its time
    on that if the parts are as many as a large batch job needs.  A stream keeps
    the number of parts it began with, also after a restart.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(partitions, int(before))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def limit_arrow_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Cap the rows per Arrow batch sent to Python workers (for wide rows such as
    stored HTML), keeping a smaller cap the session already has."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = spark.conf.get(key, None)
    if current is None or int(current) <= 0 or int(current) > rows:
        spark.conf.set(key, str(rows))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets its own fresh folder, which is
    then registered as the checkpoint folder; a cluster session without it is
    an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tidewater-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept below the checkpoint root, for several uses."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, "tidewater", f"{name}-{uuid.uuid4().hex[:12]}")
