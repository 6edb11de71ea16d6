"""Streaming refresh jobs: weekly update cards into staging, status updates into links.

Both read files as a stream with a declared schema, apply each micro-batch with
``foreachBatch`` and end with ``trigger(availableNow=True)``. Progress lives in
the streaming checkpoint, so a restart resumes after the last committed batch;
table state lives in versioned snapshots (see ``snapshots``). Each job also keeps
the last applied sequence number per key, so a file that arrives out of order
never overwrites a newer update.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..operators import companies as C
from ..operators import dealflow as DF
from ..schemas import API_REQUESTS, STAGING_COLUMNS, UPDATE_CARDS
from ..sources import requests as RQ
from . import snapshots as SN


def file_stream(spark: SparkSession, folder: str, schema, pattern: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("pathGlobFilter", pattern) \
        .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_batches(stream: DataFrame, work: str, handler) -> None:
    query = stream.writeStream.foreachBatch(handler) \
        .option("checkpointLocation", os.path.join(work, "checkpoint")) \
        .trigger(availableNow=True).start()
    query.awaitTermination()


def company_refresh(spark: SparkSession, cards_folder: str, staging: DataFrame, directory: DataFrame, work: str,
                    pattern: str = "*.parquet", files_per_batch: int = 1) -> DataFrame:
    """Apply update-card files, as a stream, to staging; refresh the refined table and merged view per batch.

    Writes under ``work``: ``staging`` and ``applied`` snapshots, ``refined``
    increments, the ``view`` and per-batch ``counts``. Returns staging after the
    last committed batch.
    """
    initial = staging.select(*STAGING_COLUMNS)
    # The refined table the stream starts from is read by every batch; keep one copy.
    refined0 = C.refine_companies(initial).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    empty_applied = initial.sparkSession.createDataFrame([], "name_key string, seq long")
    t = {k: os.path.join(work, k) for k in ("staging", "applied", "refined", "view", "counts")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        prev_staging = SN.read_latest(sp, t["staging"], initial, batch_id)
        applied = SN.read_latest(sp, t["applied"], empty_applied, batch_id)
        refined = SN.read_all(sp, t["refined"], refined0, batch_id - 1)
        view = C.company_merged(refined, directory)
        cards = batch.dropDuplicates(["seq"]).withColumn("name_key", F.lower("company"))
        fresh = cards.join(applied.withColumnRenamed("seq", "_done"), "name_key", "left") \
            .filter(F.col("_done").isNull() | (F.col("seq") > F.col("_done"))).drop("_done", "name_key")
        actions = C.classify_updates(prev_staging, fresh, view, directory)
        SN.write_snapshot(actions, os.path.join(work, "actions"), batch_id)
        actions = sp.read.parquet(SN.snapshot_path(os.path.join(work, "actions"), batch_id))
        nxt = C.apply_company_updates(prev_staging, actions)
        SN.write_snapshot(nxt, t["staging"], batch_id)
        nxt = sp.read.parquet(SN.snapshot_path(t["staging"], batch_id))
        SN.write_snapshot(C.refined_increment(C.refine_companies(nxt), refined), t["refined"], batch_id)
        SN.write_snapshot(C.company_merged(SN.read_all(sp, t["refined"], refined0, batch_id), directory),
                          t["view"], batch_id)
        SN.write_snapshot(C.run_outcome_counts(actions, fresh).withColumn("batch_id", F.lit(batch_id)),
                          t["counts"], batch_id)
        new_applied = applied.unionByName(actions.filter(F.col("action") != "skipped").select("name_key", "seq")) \
            .groupBy("name_key").agg(F.max("seq").alias("seq"))
        SN.write_snapshot(new_applied, t["applied"], batch_id)

    try:
        run_batches(file_stream(spark, cards_folder, UPDATE_CARDS, pattern, files_per_batch), work, handle)
    finally:
        refined0.unpersist()
    return SN.read_latest(spark, t["staging"], initial)


def status_update_stream(spark: SparkSession, requests_folder: str, links: DataFrame, work: str,
                         pattern: str = "*.parquet", files_per_batch: int = 1) -> DataFrame:
    """Apply status-update requests, read as a stream, to the startup-investor links.

    Per pair the last valid request (by request_id) wins; rejected requests are
    recorded per batch. Returns the links after the last committed batch.
    """
    t = {k: os.path.join(work, k) for k in ("links", "applied", "rejected")}
    empty_applied = spark.createDataFrame([], "investor_id long, startup_id long, request_id long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        prev = SN.read_latest(sp, t["links"], links, batch_id)
        applied = SN.read_latest(sp, t["applied"], empty_applied, batch_id)
        updates = RQ.route_bodies(batch.dropDuplicates(["request_id"]), RQ.STATUS_UPDATE).drop("_obj")
        checked = DF.status_requests(updates, prev)
        unread = batch.filter((F.col("route") == RQ.STATUS_UPDATE) & P.json_object(F.col("body")).isNull()) \
            .select("request_id", F.lit("rejected").alias("outcome"))
        rejected = checked.filter(F.col("outcome") == "rejected").unionByName(unread, allowMissingColumns=True)
        SN.write_snapshot(rejected, t["rejected"], batch_id)
        newer = checked.join(applied.withColumnRenamed("request_id", "_done"), ["investor_id", "startup_id"],
                             "left").filter(F.col("_done").isNull() | (F.col("request_id") > F.col("_done"))) \
            .drop("_done")
        SN.write_snapshot(DF.apply_status_updates(prev, newer), t["links"], batch_id)
        won = newer.filter(F.col("outcome") == "applied").select("investor_id", "startup_id", "request_id")
        SN.write_snapshot(applied.unionByName(won).groupBy("investor_id", "startup_id")
                          .agg(F.max("request_id").alias("request_id")), t["applied"], batch_id)

    stream = file_stream(spark, requests_folder, API_REQUESTS, pattern, files_per_batch)
    run_batches(stream, work, handle)
    return SN.read_latest(spark, t["links"], links)
