"""Sharding through fixed virtual slots and a stored slot map that rebalancing edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import job_folder
from .common import numbered, read, stored

# A record's slot never changes. Only the map from slots to shards does.
SLOTS = 4096
SHARDS = 8


def slot_of(key: str):
    """The virtual slot of a record, from its key alone; records without a key share one slot."""
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def first_slot_map(spark: SparkSession, shards: int) -> DataFrame:
    """Version 1 of a slot map (version, slot, shard): the slots are dealt in turn."""
    return spark.range(SLOTS).select(F.lit(1).alias("version"), F.col("id").cast("int").alias("slot"),
                                     (F.col("id") % shards).cast("int").alias("shard"))


def rebalance(slot_map: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """The next version of ``slot_map``, which gives ``shards`` shards nearly equal bytes.

    ``slot_bytes`` holds slot and bytes; a missing slot is empty. A slot stays where it is while its
    shard's larger slots and itself fit a fair share. The others, and those of shards that are no
    more, go one by one, the largest first, to the shard that holds the least. Only such slots move.
    """
    slots = slot_map.join(slot_bytes, "slot", "left").select(
        "version", "slot", "shard", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot")
    fair = F.sum("bytes").over(Window.partitionBy("version")) / shards
    slots = slots.withColumn("fair", fair).withColumn(
        "stays", (F.col("shard") < shards) & (F.sum("bytes").over(largest_first) <= F.col("fair")))
    moved = slots.groupBy("version").agg(
        F.collect_list(F.when(F.col("stays"), F.struct("shard", "bytes"))).alias("kept"),
        F.sort_array(F.collect_list(F.when(~F.col("stays"), F.struct("bytes", "slot"))), asc=False).alias("movers"),
    ).selectExpr("explode(aggregate(movers, named_struct("
                 f"  'load', transform(sequence(0, {shards - 1}), s -> aggregate("
                 "     filter(kept, k -> k.shard = s), 0L, (total, k) -> total + k.bytes)),"
                 "   'dealt', cast(array() as array<struct<slot: int, target: int>>)), (now, m) -> named_struct("
                 "  'load', transform(now.load, (l, s) -> if("
                 "     s + 1 = array_position(now.load, array_min(now.load)), l + m.bytes, l)),"
                 "  'dealt', concat(now.dealt, array(named_struct('slot', m.slot, 'target',"
                 "     cast(array_position(now.load, array_min(now.load)) - 1 as int))))), now -> now.dealt)) AS move")
    return (slots.join(moved.select("move.*"), "slot", "left")
            .select((F.col("version") + 1).alias("version"), "slot", F.coalesce("target", "shard").alias("shard")))


def write_slot_map(slot_map: DataFrame, path: str) -> None:
    """Add a version of a slot map to the table at ``path``; earlier versions stay readable."""
    slot_map.coalesce(1).write.mode("append").partitionBy("version").parquet(path)


def read_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of the slot map at ``path``."""
    return spark.read.schema("slot int, shard int, version int").parquet(path).where(F.col("version") == version)


def write_shards(documents: DataFrame, slot_map: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write whole documents to one folder a shard, as ``slot_map`` has it."""
    shards = slot_map.select(F.col("slot").alias("_slot"), F.col("shard").alias("_shard"))
    (documents.withColumn("_slot", slot_of(key)).join(F.broadcast(shards), "_slot").drop("_slot")
     .write.partitionBy("_shard").parquet(path))


def shard_documents(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Columns: doc_id; size, the text's UTF-8 bytes and one more; text_crc32; law, ``bytes``; shard;
    slot, the document's place in its shard, from 0 without a gap; grown_shard, null, since the map
    follows the bytes; virtual_slot. A null text has size 1 and the checksum of an empty one. Rows
    that repeat a doc_id share its shard. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sizes = stored(read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        slot_of("doc_id").alias("virtual_slot")), "document_sizes")
    path = job_folder(spark, "slot_map")
    write_slot_map(first_slot_map(spark, shards), path)
    slot_bytes = sizes.groupBy(F.col("virtual_slot").alias("slot")).agg(F.sum("size").alias("bytes"))
    write_slot_map(rebalance(read_slot_map(spark, path, 1), slot_bytes, shards), path)
    slot_map = read_slot_map(spark, path, 2).select(F.col("slot").alias("virtual_slot"), "shard")
    placed = stored(sizes.join(F.broadcast(slot_map), "virtual_slot"), "placed_documents")
    return numbered(placed, "shard", "virtual_slot", [F.col("doc_id"), F.col("text_crc32")], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
