"""Report pages that arrive as files, kept as a corpus of chunk vectors.

A batch adds its pages to a stored table, then builds anew every document that gained a page. Each batch
writes folders of its own and reads only those up to its own number, so one that is run again after a
failure gives the same rows. The corpus is, for each document, what the last batch with it wrote.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text as TX
from ..operators import documents as DOC
from ..operators import inference as INF
from ..operators.model_results import with_result
from ..schemas import REPORT_PAGES
from .refresh import file_stream, run_batches

BUCKETS = 64
STORED_PAGES = T.StructType([*REPORT_PAGES.fields, *(T.StructField(c, T.IntegerType()) for c in ("batch", "bucket"))])
CORPUS_SCHEMA = ("vec_id string, document_id string, title string, industry string, year string, url string, text string, "
                 "embedding array<float>, batch int")


def report_documents(pages: DataFrame) -> DataFrame:
    """Each document's whole text, with the name of its first page and the first URL that a page has."""
    named = pages.groupBy("document_id").agg(
        F.min(F.struct("page_no", "report_name")).alias("_first"),
        F.min(F.when(F.col("url").isNotNull(), F.struct("page_no", "url"))).alias("_url"))
    return DOC.document_content(pages).join(named, "document_id").select(
        "document_id", "content", F.col("_first.report_name").alias("title"), "_url.url",
        F.substring_index("document_id", "_", 1).alias("industry"))


def index_report_pages(spark: SparkSession, pages_folder: str, work: str, summarizer: Callable | None = None,
                       embedder: Callable = INF.hashing_embedder, year: str = "2024", pattern: str = "*.parquet",
                       files_per_batch: int = 1000) -> DataFrame:
    """Index the page files of ``pages_folder`` that no earlier run has seen; returns the corpus.

    Documents are indexed by what ``summarizer`` makes of their text, or by the text itself without one. One that it
    fails on keeps its old chunks. Models see only texts that are new or have changed (see ``model_results``).
    """
    t = {k: os.path.join(work, k) for k in ("pages", "documents", "vectors")}
    results = os.path.join(work, "model_results")
    bucket = F.pmod(F.xxhash64("document_id"), F.lit(BUCKETS)).cast("int").alias("bucket")

    def handle(batch: DataFrame, number: int) -> None:
        sp = batch.sparkSession
        batch.dropDuplicates(["document_id", "page_no"]).select("*", bucket) \
            .write.mode("overwrite").partitionBy("bucket").parquet(f"{t['pages']}/batch={number}")
        # Only the buckets that the new pages fall into are read.
        pages = sp.read.schema(STORED_PAGES).parquet(t["pages"]) \
            .filter(F.col("batch") <= number)
        gained = pages.filter(F.col("batch") == number).select("bucket", "document_id").distinct()
        docs = report_documents(pages.join(gained, ["bucket", "document_id"], "left_semi"))
        if summarizer is not None:
            docs = with_result(docs, "content", "g", INF.generate, summarizer, results).filter("g.text is not null") \
                .withColumn("content", F.col("g.text")).drop("g")
        docs.write.mode("overwrite").parquet(f"{t['documents']}/batch={number}")
        docs = sp.read.schema(docs.schema).parquet(f"{t['documents']}/batch={number}")
        chunks = docs.select("document_id", "title", "industry", F.lit(year).alias("year"), "url",
                             F.posexplode(TX.markdown_chunks(F.col("content"))).alias("n", "text"))
        chunks = chunks.withColumn("vec_id", F.concat("document_id", F.lit("_chunk_"), F.col("n").cast("string"))).drop("n")
        with_result(chunks, "text", "embedding", INF.embed, embedder, results) \
            .write.mode("overwrite").parquet(f"{t['vectors']}/batch={number}")

    run_batches(file_stream(spark, pages_folder, REPORT_PAGES, pattern, files_per_batch), work, handle)
    return report_corpus(spark, work)


def report_corpus(spark: SparkSession, work: str) -> DataFrame:
    """The chunk vectors of all documents indexed under ``work``."""
    last = spark.read.schema("document_id string, batch int").parquet(os.path.join(work, "documents")) \
        .groupBy("document_id").agg(F.max("batch").alias("batch"))
    return spark.read.schema(CORPUS_SCHEMA).parquet(os.path.join(work, "vectors")) \
        .join(last, ["document_id", "batch"], "left_semi").drop("batch")
