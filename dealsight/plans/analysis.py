"""Analysis jobs with caller-supplied models: summaries, embeddings, analyses, answers and indexing.

Every job takes model factories (see ``operators.inference``); the defaults are
offline deterministic models. Model output is written once before it feeds more
than one result, so a model is called at most once per row per run. Jobs with a parameter
``results`` take a folder that keeps model results from run to run; with it, a
model sees only new and changed texts (see ``operators.model_results``).
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import formats as FMT
from ..functions import labels as LB
from ..functions import text as TX
from ..functions.parsing import strip_ws
from ..operators import documents as DOC
from ..operators import inference as INF
from ..operators import startups as ST
from ..operators import vector_index as IX
from ..operators import vectors as VEC
from ..operators.model_results import with_result
from ..schemas import VECTOR_STORE
from ..session import job_folder, large, stored
from ..sources import objects as OBJ
from ..sources import search as SRCH
from ..tables import Tables
from . import companies, retrieval
from .dealflow import as_of_column

NOT_READY = "Unable to generate report: Missing required data"
ANSWER_FALLBACK = "I'm sorry, I could not generate an answer right now. Please try again later."

PROMPT_HEAD = ("You are an investment analyst. Assess the startup below against its industry and its largest "
               "competitors, and give a recommendation.")


def _nonempty(c):
    return c.isNotNull() & (c != "")


def analysis_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Per startup: the summary to use, the industry report text and the competitor list."""
    t = Tables(spark, root)
    own = ["startup_name", "industry", "summary_report", "created_at"]
    rivals = ST.startup_competitors(t.startups, companies.best_row_per_company(spark, root), keep=own)
    return DOC.industry_report_lookup(rivals, t.industry_reports, keep=[*own, "competitors"])


def prompt_column():
    """The analysis prompt: startup, summary, industry report and one line per competitor."""
    line = F.transform(F.col("competitors"), lambda x: F.concat(
        F.lit("- "), F.coalesce(x["company"], F.lit("None")), F.lit(": "),
        F.coalesce(x["short_description"], F.lit("No description")), F.lit(" | revenue "),
        FMT.money_display(x["revenue"]), F.lit(" | growth "), FMT.percent_display(x["emp_growth_percent"])))
    return F.concat(
        F.lit(PROMPT_HEAD + "\nStartup: "), F.coalesce("startup_name", F.lit("")),
        F.lit("\nIndustry: "), F.coalesce("industry", F.lit("")),
        F.lit(INF.INSTRUCTIONS_END + "Startup summary:\n"), F.coalesce("summary_report", F.lit("")),
        F.lit("\n\nIndustry report:\n"), F.coalesce("report", F.lit("")),
        F.lit("\n\nTop competitors:\n"), F.array_join(line, "\n"))


def analysis_prompt(spark: SparkSession, root: str) -> DataFrame:
    """Every startup's analysis prompt."""
    return analysis_inputs(spark, root).select("startup_id", prompt_column().alias("prompt"))


def _ready():
    return _nonempty(F.col("summary_report")) & _nonempty(F.col("report")) & (F.size("competitors") > 0)


def run_analysis(spark: SparkSession, root: str, out: str, model: Callable = INF.analyst,
                 as_of: dt.datetime | None = None, results: str | None = None) -> DataFrame:
    """Generate and store analyses; writes ``analysis`` and ``model_log`` under ``out``."""
    ready = F.coalesce(_ready(), F.lit(False))
    inputs = analysis_inputs(spark, root).withColumn("ready", ready).withColumn("prompt", F.when(ready, prompt_column()))
    gen = with_result(inputs, "prompt", "g", INF.generate, model, results)
    gen.select("startup_id", "startup_name", "industry", "created_at", "ready", "prompt", "g", "competitors") \
        .write.mode("overwrite").parquet(os.path.join(out, "analysis"))
    done = spark.read.parquet(os.path.join(out, "analysis"))
    at = as_of_column(as_of)
    done.filter(F.col("ready")).select(
        at.alias("timestamp"), "startup_name", "industry", F.col("g.model").alias("model"), "prompt",
        F.col("g.text").alias("response"), F.col("g.latency_ms").alias("response_time_ms"),
        F.col("g.tokens").alias("tokens_used"),
        LB.report_session_id(F.col("startup_name"), at).alias("session_id"),
        F.to_date(at).alias("log_date")) \
        .write.mode("append").partitionBy("log_date").parquet(os.path.join(out, "model_log"))
    return done


def generate_analysis(spark: SparkSession, root: str, model: Callable = INF.analyst,
                      out_dir: str | None = None, results: str | None = None) -> DataFrame:
    """An investment analysis for every ready startup, a fixed message for the others."""
    out = out_dir or job_folder(spark, "generate_analysis")
    done = run_analysis(spark, root, out, model, results=results)
    result = done.select("startup_id", "ready",
                         F.when(F.col("ready"), F.col("g.text")).otherwise(F.lit(NOT_READY)).alias("analysis"))
    patched = Tables(spark, root).startups.join(large(result.select("startup_id", "analysis")), "startup_id", "left") \
        .withColumn("analytics_report", F.coalesce("analysis", "analytics_report")).drop("analysis")
    patched.write.mode("overwrite").parquet(os.path.join(out, "startups"))
    return result


def model_log_append(spark: SparkSession, root: str, model: Callable = INF.analyst) -> DataFrame:
    """The audit rows appended for one run of analysis generation."""
    out = job_folder(spark, "model_log_append")
    run_analysis(spark, root, out, model)
    return spark.read.parquet(os.path.join(out, "model_log"))


def startup_analysis(spark: SparkSession, root: str, model: Callable = INF.analyst, out_dir: str | None = None) -> DataFrame:
    """Summary, report, competitors, chart series, analysis and latest news for every startup, stored as one patch."""
    out = out_dir or job_folder(spark, "startup_analysis")
    done = run_analysis(spark, root, out, model)
    series = ST.series_to_json(ST.competitor_series(done.select("startup_id", "competitors")))
    news = SRCH.latest_news(Tables(spark, root).search_responses)
    patch = done.select("startup_id", F.when(F.col("ready"), F.col("g.text")).otherwise(F.lit(NOT_READY))
                        .alias("analytics_report")) \
        .join(large(series), "startup_id", "left").join(large(news), "startup_id", "left")
    startups = Tables(spark, root).startups
    nxt = startups.join(large(patch.withColumnsRenamed({"analytics_report": "_a", "competitor_visualizations": "_v"})),
                        "startup_id", "left") \
        .withColumn("analytics_report", F.coalesce("_a", "analytics_report")) \
        .withColumn("news_report", F.coalesce("news", "news_report")) \
        .withColumn("competitor_visualizations", F.coalesce("_v", "competitor_visualizations")) \
        .drop("_a", "_v", "news")
    nxt.write.mode("overwrite").parquet(os.path.join(out, "startups"))
    return spark.read.parquet(os.path.join(out, "startups")).select(
        "startup_id", "summary_report", "analytics_report", "news_report", "competitor_visualizations")


def summarize_documents(spark: SparkSession, root: str, report_model: Callable = INF.report_summarizer,
                        deck_model: Callable = INF.deck_summarizer, results: str | None = None) -> DataFrame:
    """Summaries of every report document (six sections) and startup deck text (eleven sections)."""
    t = Tables(spark, root)
    reports = DOC.document_content(t.report_pages).select(
        F.lit("report").alias("kind"), F.col("document_id").alias("doc_id"), "content")
    decks = t.startups.filter(F.col("pitch_deck_filename").isNotNull()).select(
        F.lit("deck").alias("kind"), F.col("startup_id").cast("string").alias("doc_id"),
        F.col("summary_report").alias("content"))
    r = with_result(reports, "content", "g", INF.generate, report_model, results)
    d = with_result(decks, "content", "g", INF.generate, deck_model, results)
    return r.unionByName(d).select("kind", "doc_id", F.col("g.text").alias("summary"),
                                   F.coalesce(F.col("g.error"), F.when(F.col("content").isNull(),
                                                                       F.lit("no content"))).alias("error"))


def embed_text(spark: SparkSession, root: str, model: Callable = INF.hashing_embedder, results: str | None = None) -> DataFrame:
    """Embeddings of every vector-store text and every question; a NULL text counts as empty."""
    t = Tables(spark, root)
    texts = t.vector_store.select(F.lit("vector_store").alias("source"), F.col("vec_id").alias("id"), "text") \
        .unionByName(t.questions.select(F.lit("questions").alias("source"),
                                        F.col("query_id").cast("string").alias("id"), "text"))
    texts = texts.withColumn("text", F.coalesce("text", F.lit("")))
    return with_result(texts, "text", "embedding", INF.embed, model, results).drop("text")


def _answers(spark: SparkSession, root: str, model: Callable) -> DataFrame:
    r = retrieval.question_retrieval(spark, root)
    prompt = F.concat(F.lit("Answer the question from the context.\nQuestion: "), F.col("_q"),
                      F.lit(INF.INSTRUCTIONS_END), F.col("context"))
    q = Tables(spark, root).questions.select("query_id", F.col("text").alias("_q"))
    return r.join(q, "query_id").withColumn(
        "g", F.when(F.col("outcome") == "ok", INF.generate(prompt, model)))


def answer_questions(spark: SparkSession, root: str, model: Callable = INF.answerer) -> DataFrame:
    """An answer for every ready question, or the fixed fallback when the model fails."""
    a = _answers(spark, root, model).filter(F.col("outcome") == "ok")
    return a.select("query_id", F.coalesce(F.col("g.text"), F.lit(ANSWER_FALLBACK)).alias("answer"),
                    F.col("g.error").alias("error"))


def question_answering(spark: SparkSession, root: str, model: Callable = INF.answerer,
                       out_dir: str | None = None) -> DataFrame:
    """Every question answered from its eight best hits, with source counts and display text."""
    out = out_dir or job_folder(spark, "question_answering")
    a = _answers(spark, root, model)
    answer = F.when(F.col("outcome") == "ok", F.coalesce(F.col("g.text"), F.lit(ANSWER_FALLBACK))) \
        .otherwise(F.col("reply"))
    res = a.select("query_id", "outcome", answer.alias("answer"), "results_count", "startup_count", "report_count")
    res.write.mode("overwrite").parquet(os.path.join(out, "answers"))
    res = spark.read.parquet(os.path.join(out, "answers"))
    return res.withColumn("display", TX.to_plain_text(F.col("answer")))


def upsert_chunk_vectors(spark: SparkSession, root: str, model: Callable = INF.hashing_embedder,
                         out_dir: str | None = None, results: str | None = None, index: str | None = None) -> DataFrame:
    """Replace the report chunk vectors of every re-indexed report with its new summary chunks.

    A stored ``index`` of the vectors (see ``operators.vector_index``) is brought up to date.
    """
    out = out_dir or job_folder(spark, "upsert_chunk_vectors")
    t = Tables(spark, root)
    latest = DOC.latest_reports(t.industry_reports).select("id", "industry_name")
    chunks = DOC.summary_chunks(t.industry_reports).join(latest, "id").select(
        F.col("id").alias("document_id"), "chunk_no", "chunk", F.col("industry_name").alias("industry"),
        F.lit("2024").alias("year"))
    chunks = stored(with_result(chunks, "chunk", "embedding", INF.embed, model, results), "embedded_chunks")
    target = t.vector_store.filter(F.col("corpus") == "report")
    nxt, rejected = VEC.upsert_chunk_vectors(target, chunks)
    nxt.write.mode("overwrite").parquet(os.path.join(out, "report_vectors"))
    rejected.write.mode("overwrite").parquet(os.path.join(out, "rejected"))
    written = spark.read.parquet(os.path.join(out, "report_vectors"))
    if index:
        changed = chunks.select("document_id").distinct().join(rejected, "document_id", "left_anti")
        IX.update_index(spark, index, written.join(changed, "document_id", "left_semi").withColumn("source", F.lit("report")),
                        target.join(changed, "document_id", "left_semi"))
    return written.select(*VEC.REPORT_COLUMNS)


def index_new_startups(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                       model: Callable = INF.hashing_embedder, out_dir: str | None = None,
                       index: str | None = None) -> DataFrame:
    """Index one summary vector per startup not yet in the startup corpus; a stored ``index`` gets them too."""
    out = out_dir or job_folder(spark, "index_new_startups")
    t = Tables(spark, root)
    decided = VEC.classify_new_startups(t.startups, t.vector_store, as_of_column(as_of))
    decided.write.mode("overwrite").parquet(os.path.join(out, "decisions"))
    decided = spark.read.parquet(os.path.join(out, "decisions"))
    new = stored(startup_vectors(decided, t.startups, as_of_column(as_of), model).select(*VECTOR_STORE.names), "new_vectors")
    new.write.mode("append").parquet(os.path.join(out, "startup_vectors"))
    if index:
        IX.update_index(spark, index, new.withColumnRenamed("corpus", "source"))
    return decided.select("startup_id", "outcome", "vec_id", "text", "invested")


def startup_vectors(decided: DataFrame, startups: DataFrame, at: Column, model: Callable) -> DataFrame:
    """The inserted rows of ``decided`` with all columns of the vector table, and the startup_id."""
    decks = startups.select("startup_id", F.col("pitch_deck_filename").alias("original_filename"),
                            F.col("pitch_deck_link").alias("s3_location"))
    absent = [F.lit(None).cast("string").alias(c) for c in ("year", "document_id", "linkedin_urls")]
    return decided.filter(F.col("outcome") == "inserted").join(decks, "startup_id").select(
        "startup_id", "vec_id", F.lit("startup").alias("corpus"), "startup_name", "industry", "original_filename",
        "s3_location", LB.iso_time(at).alias("upload_timestamp"), "invested", "text",
        INF.embed(F.col("text"), model).alias("embedding"), *absent)


def summary_vectors(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 1, 1),
                    model: Callable = INF.character_counter, out_dir: str | None = None) -> DataFrame:
    """The vectors that indexing adds to the startup corpus, with their metadata; appended to the vector table."""
    path = os.path.join(out_dir or job_folder(spark, "summary_vectors"), "startup_vectors")
    t = Tables(spark, root)
    at = as_of_column(as_of)
    decided = VEC.classify_new_startups(t.startups, t.vector_store, at)
    startup_vectors(decided, t.startups, at, model).write.mode("append").parquet(path)
    return spark.read.parquet(path).drop("corpus", "year", "document_id", "linkedin_urls")


def manifest_report_indexing(spark: SparkSession, root: str, summarizer: Callable = INF.whole_text,
                             embedder: Callable = INF.hashing_embedder, as_of: dt.datetime | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Collect, store, summarise and index the report files that a manifest names; returns the next report corpus.

    A file that is missing, failed, blank or not valid UTF-8 is skipped, as is one that the
    model can't summarise; ``skipped`` lists their manifest entries. Of several files for one
    name the last entry counts. A document's new chunks replace all its old ones.
    """
    out = out_dir or job_folder(spark, "manifest_report_indexing")
    t = Tables(spark, root)
    text = F.col("content").cast("string")
    files = t.report_files.filter((F.col("status") == 200) & F.is_valid_utf8(text) & (strip_ws(text) != "")) \
        .select("url", text.alias("content"))
    name = F.when(F.col("kind") == "direct", F.col("report_name")) \
        .otherwise(F.concat("report_name", F.lit("_"), F.col("url_no").cast("string")))
    found = t.report_manifest.withColumn("name", name).join(files, "url")
    last = found.groupBy("name").agg(F.max("entry_id").alias("entry_id"))
    docs = stored(found.join(last, ["name", "entry_id"], "left_semi").select(
        "entry_id", F.col("name").alias("document_id"), F.substring_index("name", "_", 1).alias("industry"), "content",
        INF.generate(F.col("content"), summarizer).alias("g")), "collected_reports")
    done = docs.filter(F.col("g.text").isNotNull())
    t.report_manifest.join(files, "url", "left_anti").select("entry_id", "url", F.lit("no usable file").alias("error")) \
        .unionByName(docs.filter(F.col("g.text").isNull()).join(t.report_manifest.select("entry_id", "url"), "entry_id")
                     .select("entry_id", "url", F.col("g.error").alias("error"))) \
        .write.mode("overwrite").parquet(os.path.join(out, "skipped"))
    OBJ.store_objects(docs.select(
        F.lit("pdfs").alias("kind"), "industry", "document_id", "content",
        F.concat(F.lit("pdfs/"), "industry", F.lit("/"), "document_id", F.lit(".pdf")).alias("object_key")),
        os.path.join(out, "objects"))
    at = as_of_column(as_of)
    done.select(F.col("document_id").alias("id"), F.col("industry").alias("industry_name"),
                F.col("g.text").alias("report_summary"), at.alias("created_at"), at.alias("updated_at")) \
        .write.mode("append").parquet(os.path.join(out, "industry_reports"))
    chunks = done.select("document_id", "industry", F.posexplode(TX.markdown_chunks(F.col("g.text"))).alias("n", "text")) \
        .select(F.concat("document_id", F.lit("_chunk_"), F.col("n").cast("string")).alias("vec_id"), "document_id",
                "text", "industry", F.lit("2024").alias("year"), INF.embed(F.col("text"), embedder).alias("embedding"))
    nxt = VEC.replace_documents(t.vector_store.filter(F.col("corpus") == "report"), done.select("document_id"),
                                stored(chunks, "report_chunks"))
    nxt.write.mode("overwrite").parquet(os.path.join(out, "report_vectors"))
    return spark.read.parquet(os.path.join(out, "report_vectors")).select(*VEC.REPORT_COLUMNS)


def report_indexing(spark: SparkSession, root: str, summarizer: Callable = INF.report_summarizer,
                    embedder: Callable = INF.hashing_embedder, as_of: dt.datetime | None = None,
                    out_dir: str | None = None, results: str | None = None) -> DataFrame:
    """Weekly report job: summarise documents, store and archive summaries, chunk, embed, upsert vectors.

    Returns the run's counts per stage and outcome.
    """
    out = out_dir or job_folder(spark, "report_indexing")
    t = Tables(spark, root)
    pages = t.report_pages
    docs = DOC.document_content(pages).join(
        pages.groupBy("document_id").agg(F.max("report_name").alias("report_name"),
                                         F.max("industry").alias("industry")), "document_id")
    summ = with_result(docs, "content", "g", INF.generate, summarizer, results)
    summ.select("document_id", "report_name", "industry", "content", F.col("g.text").alias("summary"),
                F.col("g.error").alias("error")).write.mode("overwrite").parquet(os.path.join(out, "summaries"))
    summ = spark.read.parquet(os.path.join(out, "summaries"))
    ok = summ.filter(F.col("summary").isNotNull())
    summ.filter(F.col("summary").isNull()).select("document_id", F.lit("summarize").alias("stage"), "error") \
        .write.mode("overwrite").parquet(os.path.join(out, "rejects"))
    at = as_of_column(as_of)
    ok.select(F.col("document_id").alias("id"), LB.industry_key(F.col("report_name")).alias("industry_name"),
              F.col("summary").alias("report_summary"), at.alias("created_at"), at.alias("updated_at")) \
        .write.mode("append").parquet(os.path.join(out, "industry_reports"))
    OBJ.store_objects(DOC.archive_objects(pages.join(ok.select("document_id"), "document_id", "left_semi")),
                      os.path.join(out, "objects"))
    chunks = ok.select("document_id", "industry", F.posexplode(TX.markdown_chunks(F.col("summary")))
                       .alias("chunk_no", "chunk")) \
        .select("document_id", "chunk_no", "chunk", "industry", F.lit("2024").alias("year"))
    chunks = stored(with_result(chunks, "chunk", "embedding", INF.embed, embedder, results), "embedded_chunks")
    nxt, rejected = VEC.upsert_chunk_vectors(t.vector_store.filter(F.col("corpus") == "report"), chunks)
    nxt.write.mode("overwrite").parquet(os.path.join(out, "report_vectors"))
    vectors = spark.read.parquet(os.path.join(out, "report_vectors"))
    stage_counts = [
        summ.agg(F.count(F.lit(1)).alias("count")).select(F.lit("summarize").alias("stage"),
                                                          F.lit("documents").alias("outcome"), "count"),
        ok.agg(F.count(F.lit(1)).alias("count")).select(F.lit("summarize").alias("stage"),
                                                        F.lit("summarized").alias("outcome"), "count"),
        vectors.join(ok.select("document_id"), "document_id", "left_semi").agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit("upsert").alias("stage"), F.lit("chunk_vectors").alias("outcome"), "count"),
        rejected.agg(F.count(F.lit(1)).alias("count")).select(F.lit("upsert").alias("stage"),
                                                              F.lit("rejected_documents").alias("outcome"), "count"),
    ]
    res = stage_counts[0]
    for x in stage_counts[1:]:
        res = res.unionByName(x)
    return res


# ---------------------------------------------------------------- DuckDB reference SQL

INDEX_NEW_STARTUPS_SQL = (
    "WITH s AS (SELECT * FROM startups WHERE coalesce(summary_report, '') <> '' AND coalesce(startup_name, '') <> ''), "
    "idx AS (SELECT DISTINCT lower(startup_name) AS k FROM vector_store WHERE corpus = 'startup' "
    "AND startup_name IS NOT NULL), f AS (SELECT lower(startup_name) AS k, min(startup_id) AS m FROM s GROUP BY 1), "
    "o AS (SELECT s.*, lower(s.startup_name) IN (SELECT k FROM idx) OR s.startup_id > f.m AS dup "
    "FROM s JOIN f ON f.k = lower(s.startup_name)) "
    "SELECT startup_id, CASE WHEN dup THEN 'duplicate' ELSE 'inserted' END AS outcome, "
    "CASE WHEN NOT dup THEN replace(startup_name, ' ', '_') || '_2026-01-06T00:00:00' END AS vec_id, "
    "CASE WHEN NOT dup THEN summary_report END AS text, CASE WHEN NOT dup THEN 'no' END AS invested FROM o")
