"""Stored objects: documents kept many to a file under kind and industry folders, and files read back whole."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OBJECT_SCHEMA = "object_key string, content string, kind string, industry string, document_id string"
STORED_SCHEMA = f"{OBJECT_SCHEMA}, size_bytes long, stored_at long"


def store_objects(objects: DataFrame, folder: str) -> None:
    """Add documents to the archive at ``folder``; a document stored again replaces its earlier version.

    Nothing stored before is read or rewritten: new files are added, and readers take the latest version of each
    document. Files hold many documents, sorted by id, with a Bloom filter that lets a lookup by id skip the others.
    """
    rows = objects.select("kind", "industry", "document_id", "object_key", "content",
                          F.octet_length("content").cast("long").alias("size_bytes"), F.lit(time.time_ns()).alias("stored_at"))
    rows.hint("rebalance", "kind", "industry").sortWithinPartitions("kind", "industry", "document_id") \
        .write.mode("append").partitionBy("kind", "industry") \
        .option("parquet.bloom.filter.enabled#document_id", "true").parquet(folder)


def list_objects(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every stored document: its key and UTF-8 size. Contents are not read."""
    versions = spark.read.schema(STORED_SCHEMA).parquet(folder)
    latest = versions.groupBy("kind", "industry", "document_id").agg(
        F.max(F.struct("stored_at", "object_key", "size_bytes")).alias("last"))
    return latest.select("document_id", "last.object_key", "last.size_bytes")


def read_object(spark: SparkSession, folder: str, document_id: str) -> DataFrame:
    """The latest version of one document in each kind and industry: kind, industry, object_key and content."""
    versions = spark.read.schema(STORED_SCHEMA).parquet(folder).filter(F.col("document_id") == document_id)
    return versions.groupBy("kind", "industry").agg(F.max(F.struct("stored_at", "object_key", "content")).alias("last")) \
        .select("kind", "industry", "last.object_key", "last.content")


def scan_text_objects(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Whole files under ``folder`` as UTF-8 text, one row per file, keeping the file name.

    Uses the binary file source, so a file is never split or trimmed and a file of
    zero bytes gives an empty string.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern) \
        .option("recursiveFileLookup", "true").load(folder)
    return files.select(F.regexp_extract("path", "[^/]*\\z", 0).alias("file_name"),
                        F.decode("content", "UTF-8").alias("content"))


def read_documents(spark: SparkSession, manifest: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the files a manifest names as bytes; returns (documents, skipped entries).

    ``manifest`` has ``name``, ``industry`` and ``file_name``; entries whose file is
    not in ``folder`` are returned as skipped instead of failing the job.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder) \
        .select(F.regexp_extract("path", "[^/]*\\z", 0).alias("file_name"), "content", "length")
    docs = manifest.join(files, "file_name", "inner").select("name", "industry", "file_name", "content", "length")
    skipped = manifest.join(files.select("file_name"), "file_name", "left_anti")
    return docs, skipped
