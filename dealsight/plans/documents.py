"""Report and conversation jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels as LB
from ..functions import text as TX
from ..operators import documents as DOC
from ..session import job_folder
from ..sources import objects as OBJ
from ..tables import Tables
from .dealflow import as_of_column


def markdown_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Every report page split at markdown headers."""
    return DOC.markdown_chunks(Tables(spark, root).report_pages)


def assemble_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every report document's pages assembled into one text without markdown markers."""
    return DOC.assemble_pages(Tables(spark, root).report_pages)


def summary_chunks(spark: SparkSession, root: str) -> DataFrame:
    """The latest summary of every industry report, chunked at markdown headers."""
    return DOC.summary_chunks(Tables(spark, root).industry_reports)


def industry_key(spark: SparkSession, root: str) -> DataFrame:
    """The industry key of every report name."""
    t = Tables(spark, root)
    names = t.industry_reports.select(F.col("id").alias("name")) \
        .unionByName(t.report_pages.select(F.col("report_name").alias("name")))
    return DOC.industry_keys(names)


def industry_report_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The latest industry report summary for every startup's industry."""
    t = Tables(spark, root)
    return DOC.industry_report_lookup(t.startups, t.industry_reports)


def report_manifest_union(spark: SparkSession, root: str) -> DataFrame:
    """The report manifest built from the source URLs of every report."""
    return DOC.report_manifest(Tables(spark, root).report_pages)


def document_archive(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store every report document's markdown under kind and industry folders; list the stored keys."""
    out = out_dir or job_folder(spark, "document_archive")
    objects = DOC.archive_objects(Tables(spark, root).report_pages)
    OBJ.store_objects(objects, out)
    return OBJ.list_objects(spark, out)


def report_summary_append(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Append the week's report summaries (the latest of each id) with the run time, without key checks."""
    out = out_dir or job_folder(spark, "report_summary_append")
    table = os.path.join(out, "industry_reports")
    reports = Tables(spark, root).industry_reports
    reports.write.mode("overwrite").parquet(table)
    new = DOC.latest_reports(reports).select("id", "industry_name", "report_summary",
                                             as_of_column(as_of).alias("created_at"),
                                             as_of_column(as_of).alias("updated_at"))
    new.write.mode("append").parquet(table)
    return spark.read.parquet(table)


def to_plain_text(spark: SparkSession, root: str) -> DataFrame:
    """Every assistant answer as plain display text."""
    c = Tables(spark, root).conversations.filter(F.col("role") == "assistant")
    return c.select("conv_id", "turn", TX.to_plain_text(F.col("text")).alias("plain"))


def clean_answer(spark: SparkSession, root: str) -> DataFrame:
    """Every assistant answer through the second clean-up."""
    c = Tables(spark, root).conversations.filter(F.col("role") == "assistant")
    return c.select("conv_id", "turn", TX.clean_answer(F.col("text")).alias("answer"))


def no_answer_flag(spark: SparkSession, root: str) -> DataFrame:
    """Flag assistant answers saying the database holds no information on the question."""
    c = Tables(spark, root).conversations.filter(F.col("role") == "assistant")
    return c.select("conv_id", "turn", LB.no_answer(F.col("text")).alias("no_answer"))


# ---------------------------------------------------------------- DuckDB reference SQL

ASSEMBLE_PAGES_SQL = (
    "WITH d AS (SELECT DISTINCT document_id, page_no, text FROM report_pages) "
    "SELECT document_id, CAST(count(DISTINCT page_no) AS INT) AS pages, "
    "string_agg(translate(text, '#*_', ''), chr(10) || chr(10) ORDER BY page_no) AS text FROM d GROUP BY document_id")

INDUSTRY_KEY_SQL = (
    "WITH n AS (SELECT id AS name FROM industry_reports UNION SELECT report_name FROM report_pages) "
    "SELECT name, CASE WHEN split_part(name, '_', 1) = '' THEN 'Unknown' ELSE split_part(name, '_', 1) END "
    "AS industry FROM n WHERE name IS NOT NULL")

INDUSTRY_REPORT_LOOKUP_SQL = (
    "WITH b AS (SELECT industry_name, arg_max_null(report_summary, (created_at, id)) AS summary "
    "FROM industry_reports WHERE industry_name IS NOT NULL GROUP BY industry_name) "
    "SELECT s.startup_id, CASE WHEN s.industry IS NULL OR s.industry = '' "
    "THEN 'No industry report available - industry not specified' "
    "WHEN b.industry_name IS NULL THEN 'No report found.' ELSE b.summary END AS report "
    "FROM startups s LEFT JOIN b ON b.industry_name = s.industry")

REPORT_MANIFEST_UNION_SQL = (
    "WITH u AS (SELECT DISTINCT report_name, url FROM report_pages WHERE url IS NOT NULL), "
    "r AS (SELECT report_name, url, row_number() OVER (PARTITION BY report_name ORDER BY url) AS i, "
    "count(*) OVER (PARTITION BY report_name) AS n FROM u) "
    "SELECT CASE WHEN n >= 2 THEN report_name || '_' || i ELSE report_name END AS name, url, "
    "CASE WHEN n >= 2 THEN 'page' ELSE 'direct' END AS kind FROM r")

DOCUMENT_ARCHIVE_SQL = (
    "WITH d AS (SELECT DISTINCT document_id, page_no, text FROM report_pages), "
    "c AS (SELECT document_id, string_agg(text, chr(10) || chr(10) ORDER BY page_no) AS content FROM d "
    "GROUP BY document_id), i AS (SELECT document_id, max(industry) AS ind FROM report_pages GROUP BY document_id) "
    "SELECT c.document_id, 'markdown/' || CASE WHEN coalesce(ind, '') = '' THEN 'Unknown' ELSE ind END || '/' "
    "|| c.document_id || '.md' AS object_key, CAST(strlen(content) AS BIGINT) AS size_bytes "
    "FROM c JOIN i USING (document_id)")

REPORT_SUMMARY_APPEND_SQL = (
    "SELECT id, industry_name, report_summary, created_at, updated_at FROM industry_reports UNION ALL "
    "SELECT id, arg_max_null(industry_name, (created_at, updated_at)), arg_max_null(report_summary, (created_at, updated_at)), "
    "TIMESTAMP '2026-01-06 00:00:00', TIMESTAMP '2026-01-06 00:00:00' FROM industry_reports GROUP BY id")

NO_ANSWER_FLAG_SQL = (
    "SELECT conv_id, turn, coalesce(contains(lower(text), 'don''t have') AND contains(lower(text), 'information') "
    "AND contains(lower(text), 'database'), false) AS no_answer FROM conversations WHERE role = 'assistant'")
