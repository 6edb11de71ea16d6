"""Streaming jobs over a folder of tables: a table's files are the stream's source files.

A table may be one file or a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import STAGING_COLUMNS
from ..session import job_folder
from ..streaming import refresh as RF
from ..streaming import reports as RP
from ..tables import Tables, table_path

FILES_PER_BATCH = 1000


def company_refresh(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Staging after applying the update cards of ``root``, read as a stream."""
    t = Tables(spark, root)
    work = work or job_folder(spark, "company_refresh")
    return RF.company_refresh(spark, table_path(root, "update_cards"), t.staged_listings.select(*STAGING_COLUMNS), t.org_directory, work,
                              files_per_batch=FILES_PER_BATCH)


def status_update_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Links after applying the status-update requests of ``root``'s request log, read as a stream."""
    t = Tables(spark, root)
    work = work or job_folder(spark, "status_update_stream")
    return RF.status_update_stream(spark, table_path(root, "api_requests"), t.deal_links, work,
                                   files_per_batch=FILES_PER_BATCH)


def report_page_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The report corpus after all page files of ``root``, read as a stream; run again with ``work`` it goes on from there."""
    work = work or job_folder(spark, "report_page_stream")
    return RP.index_report_pages(spark, table_path(root, "report_pages"), work, files_per_batch=FILES_PER_BATCH) \
        .select("vec_id", "document_id", "title", "industry", "year", "url", "text")


REPORT_PAGE_STREAM_SQL = (
    "WITH d AS (SELECT DISTINCT ON (document_id, page_no) * FROM report_pages), "
    "w AS (SELECT document_id, arg_min(report_name, page_no) AS title, "
    "arg_min(url, page_no) FILTER (url IS NOT NULL) AS url, "
    "string_agg(text, chr(10) || chr(10) ORDER BY page_no) AS whole FROM d GROUP BY document_id), "
    # Headers are marked with a character that texts don't hold, then the text is cut at the marks.
    "c AS (SELECT *, CASE WHEN regexp_matches(whole, '(?m)^#{1,6}\\s') THEN list_filter(list_transform(string_split("
    "regexp_replace(whole, '(?m)^(#{1,6}\\s+.*)', chr(1) || '\\1', 'g'), chr(1)), "
    "lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '') "
    "ELSE [regexp_replace(whole, '^\\s+|\\s+$', '', 'g')] END AS chunks FROM w), "
    "n AS (SELECT *, unnest(chunks) AS text, generate_subscripts(chunks, 1) - 1 AS i FROM c) "
    "SELECT document_id || '_chunk_' || i AS vec_id, document_id, title, split_part(document_id, '_', 1) AS industry, "
    "'2024' AS year, url, text FROM n")
