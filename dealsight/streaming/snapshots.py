"""Versioned table snapshots for micro-batch jobs.

Batch ``n`` always reads the newest committed snapshot older than ``n`` and
writes snapshot ``n`` with overwrite, so a batch that Structured Streaming
replays after a failure rewrites the same output instead of applying twice.
A snapshot counts as committed once its ``_SUCCESS`` marker exists. Listing uses
the Hadoop file system API, so the folder may live on any shared storage.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_BATCH = re.compile(r"batch_id=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    """Batch ids of the committed snapshots of ``table``, ascending."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        m = _BATCH.search(status.getPath().getName())
        if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(m.group(1)))
    return sorted(ids)


def snapshot_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def latest_before(spark: SparkSession, table: str, batch_id: int | None = None) -> int | None:
    """The newest committed batch id below ``batch_id`` (any, when ``batch_id`` is None)."""
    ids = [i for i in committed_batches(spark, table) if batch_id is None or i < batch_id]
    return ids[-1] if ids else None


def read_latest(spark: SparkSession, table: str, initial: DataFrame, batch_id: int | None = None) -> DataFrame:
    """The newest committed snapshot below ``batch_id``, or ``initial`` when there is none."""
    prev = latest_before(spark, table, batch_id)
    return initial if prev is None else spark.read.parquet(snapshot_path(table, prev))


def write_snapshot(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(snapshot_path(table, batch_id))


def read_all(spark: SparkSession, table: str, initial: DataFrame, upto: int | None = None) -> DataFrame:
    """``initial`` plus every committed append-partition up to ``upto`` (an append-only table)."""
    out = initial
    for i in committed_batches(spark, table):
        if upto is None or i <= upto:
            out = out.unionByName(spark.read.parquet(snapshot_path(table, i)))
    return out
