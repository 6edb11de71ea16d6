"""Uploaded pitch decks: archived, summarised, indexed and analysed, with the results stored on the startups."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels as LB
from ..operators import documents as DOC
from ..operators import inference as INF
from ..operators import startups as ST
from ..session import job_folder, large, stored
from ..sources import objects as OBJ
from ..sources import search as SRCH
from ..tables import Tables
from . import companies
from .analysis import NOT_READY


def analysed_decks(spark: SparkSession, root: str, summarizer: Callable = INF.whole_text,
                   analyst: Callable = INF.whole_text) -> DataFrame:
    """Every uploaded deck with its key, summary, indexing outcome, competitors and analysis, stored once.

    A deck is a ``failed`` indexing when the startup corpus, or an earlier deck with a summary,
    has its startup's name in any case. A deck without a summary gets neither outcome nor report.
    """
    t = Tables(spark, root)

    def known(column: str):
        return F.when(F.col(column).isNull() | (F.col(column) == ""), "Unknown").otherwise(F.col(column)).alias(column)

    decks = t.deck_texts.select("deck_id", "uploaded_at", known("startup_name"), known("industry"), "linkedin_urls",
                                "original_filename", "text", INF.generate(F.col("text"), summarizer).alias("_s"))
    decks = stored(decks.select("*", F.col("_s.text").alias("summary"), F.lower("startup_name").alias("_k"),
                                F.coalesce("_s.error", F.when(F.col("text").isNull(), "no text")).alias("error"))
                   .drop("_s"), "summarised_decks")
    first = decks.filter("summary is not null").groupBy("_k").agg(F.min(F.struct("uploaded_at", "deck_id")).alias("_first"))
    indexed = t.vector_store.filter(F.col("corpus") == "startup").select(F.lower("startup_name").alias("_k")).distinct() \
        .withColumn("_indexed", F.lit(True))
    as_startups = decks.select(F.col("deck_id").alias("startup_id"), "startup_name", "industry")
    reports = DOC.industry_report_lookup(as_startups, t.industry_reports).withColumnRenamed("startup_id", "deck_id")
    rivals = ST.startup_competitors(as_startups, companies.best_row_per_company(spark, root)) \
        .withColumnRenamed("startup_id", "deck_id")
    new = F.col("_indexed").isNull() & (F.col("_first.deck_id") == F.col("deck_id"))
    ready = F.col("summary").isNotNull() & (F.col("report") != "") & (F.size("competitors") > 0)
    prompt = F.array_join(F.concat(F.array("summary", "report"), F.transform("competitors", lambda x: x["company"])), "\n")
    out = decks.join(first, "_k", "left").join(indexed, "_k", "left").join(large(reports), "deck_id") \
        .join(large(rivals), "deck_id") \
        .withColumn("prompt", F.when(ready, prompt)).withColumn("g", INF.generate(F.col("prompt"), analyst))
    return stored(out.select(
        "deck_id", "uploaded_at", "startup_name", "industry", "linkedin_urls", "original_filename", "summary", "error",
        "competitors", "prompt", "g",
        LB.deck_object_key(F.col("startup_name"), F.col("industry"), F.col("original_filename"), F.col("uploaded_at"))
        .alias("object_key"), F.col("text"),
        F.when(F.col("summary").isNotNull(), F.when(new, "success").otherwise("failed")).alias("embedding_status"),
        F.when(F.col("summary").isNotNull(), F.when(F.col("prompt").isNull(), NOT_READY).otherwise(F.col("g.text")))
        .alias("final_report")), "analysed_decks")


def patched_startups(startups: DataFrame, decks: DataFrame, news: DataFrame | None = None) -> DataFrame:
    """The startups after all decks' results, and ``news`` (``startup_id, news``), are stored on them.

    A deck changes the startups of exactly its name. Of several decks the latest that supplies a
    column gives it: every analysed deck its report and chart series, a newly indexed one its
    summary, link and file name. Nothing is inserted, and all else stays.
    """
    series = ST.series_to_json(ST.competitor_series(decks.select(F.col("deck_id").alias("startup_id"), "competitors"))) \
        .select(F.col("startup_id").alias("deck_id"), F.col("competitor_visualizations").alias("series"))

    def latest(supplies, *values):
        return F.max(F.when(supplies, F.struct("uploaded_at", "deck_id", *values)))

    report, chart = F.col("final_report").isNotNull(), F.col("final_report").isNotNull() & F.col("series").isNotNull()
    found = decks.join(large(series), "deck_id").groupBy("startup_name").agg(
        latest(report, "final_report").alias("_r"), latest(chart, "series").alias("_c"),
        latest(F.col("embedding_status") == "success", "summary", "object_key", "original_filename").alias("_d"))
    out = startups.join(large(found), "startup_name", "left")
    if news is not None:
        out = out.join(large(news), "startup_id", "left").withColumn("news_report", F.coalesce("news", "news_report"))
    indexed = F.col("_d").isNotNull()
    return out.withColumns({
        "analytics_report": F.coalesce("_r.final_report", "analytics_report"),
        "competitor_visualizations": F.coalesce("_c.series", "competitor_visualizations"),
        "summary_report": F.when(indexed, F.col("_d.summary")).otherwise(F.col("summary_report")),
        "pitch_deck_link": F.when(indexed, F.col("_d.object_key")).otherwise(F.col("pitch_deck_link")),
        "pitch_deck_filename": F.when(indexed, F.col("_d.original_filename")).otherwise(F.col("pitch_deck_filename")),
    }).select(*startups.columns)


def pitch_deck_analysis(spark: SparkSession, root: str, summarizer: Callable = INF.whole_text,
                        analyst: Callable = INF.whole_text, embedder: Callable = INF.hashing_embedder,
                        out_dir: str | None = None) -> DataFrame:
    """Archive, summarise, index and analyse every uploaded deck; returns each deck's outcome.

    Writes ``objects``, ``startup_vectors``, ``startups``, ``model_log`` and, for decks without a
    summary, ``rejects``.
    """
    out = out_dir or job_folder(spark, "pitch_deck_analysis")
    decks = analysed_decks(spark, root, summarizer, analyst)
    OBJ.store_objects(decks.select(F.lit("pitchdecks").alias("kind"), "industry", "object_key",
                                   F.col("deck_id").cast("string").alias("document_id"), F.col("text").alias("content")),
                      os.path.join(out, "objects"))
    at = F.col("uploaded_at")
    decks.filter(F.col("embedding_status") == "success").select(
        LB.summary_vector_id(F.col("startup_name"), at).alias("vec_id"), F.lit("startup").alias("corpus"),
        INF.embed(F.col("summary"), embedder).alias("embedding"), F.col("summary").alias("text"), "industry",
        "startup_name", F.array_join(LB.url_list(F.col("linkedin_urls")), "|").alias("linkedin_urls"),
        "original_filename", F.col("object_key").alias("s3_location"), LB.iso_time(at).alias("upload_timestamp"),
        F.lit("no").alias("invested")).write.mode("append").parquet(os.path.join(out, "startup_vectors"))
    startups = Tables(spark, root).startups
    reports = patched_startups(startups, decks).select("startup_id", F.col("analytics_report").alias("_a"))
    startups.join(large(reports), "startup_id").withColumn("analytics_report", F.col("_a")).drop("_a") \
        .write.mode("overwrite").parquet(os.path.join(out, "startups"))
    decks.filter(F.col("prompt").isNotNull()).select(
        at.alias("timestamp"), "startup_name", "industry", F.col("g.model").alias("model"), "prompt",
        F.col("g.text").alias("response"), F.col("g.latency_ms").alias("response_time_ms"),
        F.col("g.tokens").alias("tokens_used"), LB.report_session_id(F.col("startup_name"), at).alias("session_id")) \
        .write.mode("append").parquet(os.path.join(out, "model_log"))
    decks.filter(F.col("summary").isNull()).select("deck_id", "error").write.mode("overwrite") \
        .parquet(os.path.join(out, "rejects"))
    return decks.select("deck_id", "object_key", "embedding_status", "final_report")


def patch_startup_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store summaries, analyses, deck links, chart series and news on the startups they belong to."""
    path = os.path.join(out_dir or job_folder(spark, "patch_startup_reports"), "startups")
    t = Tables(spark, root)
    patched_startups(t.startups, analysed_decks(spark, root), SRCH.latest_news(t.search_responses)) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("startup_id", "summary_report", "analytics_report", "news_report",
                                           "pitch_deck_link", "pitch_deck_filename")
