"""Industry reports and their pages: assembly, chunking, manifests and lookups.

Per-document assembly gathers a document's pages into one row (the document is
one object). The gather sorts only ``(page_no, text)`` pairs of that document,
so its size is bounded by the document itself, never by the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import labels as LB
from ..functions import text as TX
from .companies import desc_nulls_last_key, pick_first

NO_INDUSTRY = "No industry report available - industry not specified"
NO_REPORT = "No report found."
PAGE_SEPARATOR = "\n\n"


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Each distinct (document_id, page_no, text) once; repeated page rows count once."""
    return pages.select("document_id", "page_no", "text").distinct()


def ordered_concat(df: DataFrame, key: str, pos: str, text_col, sep: str, name: str) -> DataFrame:
    """Per ``key``: texts joined by ``sep`` in ``pos`` order."""
    gathered = F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"), text_col.alias("t"))))
    return df.groupBy(key).agg(F.array_join(F.transform(gathered, lambda x: x["t"]), sep).alias(name))


def assemble_pages(pages: DataFrame) -> DataFrame:
    """One text per document: markers ``#*_`` deleted from every page, pages joined in order."""
    d = distinct_pages(pages)
    text = ordered_concat(d, "document_id", "page_no", TX.remove_markers(F.col("text")), PAGE_SEPARATOR, "text")
    counts = d.groupBy("document_id").agg(F.countDistinct("page_no").cast("int").alias("pages"))
    return text.join(counts, "document_id").select("document_id", "pages", "text")


def document_content(pages: DataFrame) -> DataFrame:
    """One markdown text per document: its distinct pages joined in page order, unchanged."""
    d = distinct_pages(pages)
    return ordered_concat(d, "document_id", "page_no", F.col("text"), PAGE_SEPARATOR, "content")


def markdown_chunks(pages: DataFrame) -> DataFrame:
    """Chunks of every distinct page, numbered from 0 within the page."""
    d = distinct_pages(pages)
    return d.select("document_id", "page_no", F.posexplode(TX.markdown_chunks(F.col("text"))).alias("c", "chunk")) \
        .select("document_id", "page_no", F.col("c").cast("int").alias("chunk_no"), "chunk")


def latest_reports(reports: DataFrame) -> DataFrame:
    """Per report id, its latest row by created_at, then updated_at."""
    order = desc_nulls_last_key("_c") + desc_nulls_last_key("_u")
    keyed = reports.withColumn("_c", F.unix_micros(F.to_timestamp("created_at"))) \
        .withColumn("_u", F.unix_micros(F.to_timestamp("updated_at")))
    return pick_first(keyed, ["id"], order, ["industry_name", "report_summary", "created_at", "updated_at"])


def summary_chunks(reports: DataFrame) -> DataFrame:
    """Chunks of the latest summary of each report, with vector ids ``{id}_chunk_{n}``."""
    latest = latest_reports(reports).filter(F.col("report_summary").isNotNull())
    return latest.select("id", F.posexplode(TX.markdown_chunks(F.col("report_summary"))).alias("c", "chunk")) \
        .select("id", F.col("c").cast("int").alias("chunk_no"),
                F.concat(F.col("id"), F.lit("_chunk_"), F.col("c").cast("string")).alias("vec_id"), "chunk")


def industry_keys(names: DataFrame) -> DataFrame:
    """Industry key of every distinct report name."""
    return names.filter(F.col("name").isNotNull()).distinct() \
        .select("name", LB.industry_key(F.col("name")).alias("industry"))


def industry_report_lookup(startups: DataFrame, reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The latest report summary for each startup's exact industry, or a fixed message.

    The columns ``keep`` of the startups stay, which saves a join of all summaries back to the startups.
    """
    keyed = reports.filter(F.col("industry_name").isNotNull()) \
        .withColumn("_c", F.unix_micros(F.to_timestamp("created_at")))
    # Latest created_at, then the largest id: the max of (created_at, id, summary).
    best = keyed.groupBy("industry_name").agg(
        F.max(F.struct(F.col("_c"), F.col("id"), F.col("report_summary"))).alias("_b"))
    lookup = best.select(F.col("industry_name").alias("industry"), F.col("_b.report_summary").alias("_summary"),
                         F.lit(True).alias("_hit"))
    out = startups.select("startup_id", "industry", *(c for c in keep if c != "industry")).join(lookup, "industry", "left")
    ind = F.col("industry")
    report = F.when(ind.isNull() | (ind == ""), F.lit(NO_INDUSTRY)) \
        .when(F.col("_hit").isNull(), F.lit(NO_REPORT)).otherwise(F.col("_summary"))
    return out.select("startup_id", *keep, report.alias("report"))


def report_manifest(pages: DataFrame) -> DataFrame:
    """Manifest entries: a report with several URLs gets ``{name}_{i}`` page entries, one URL a direct entry."""
    urls = pages.filter(F.col("url").isNotNull()).select("report_name", "url").distinct() \
        .groupBy("report_name").agg(F.array_sort(F.collect_list("url")).alias("urls"))
    exploded = urls.select("report_name", F.size("urls").alias("n"), F.posexplode("urls").alias("i", "url"))
    several = F.col("n") >= 2
    return exploded.select(
        F.when(several, F.concat(F.col("report_name"), F.lit("_"), (F.col("i") + 1).cast("string")))
        .otherwise(F.col("report_name")).alias("name"),
        "url",
        F.when(several, F.lit("page")).otherwise(F.lit("direct")).alias("kind"))


def archive_objects(pages: DataFrame, kind: str = "markdown") -> DataFrame:
    """Objects to store per document: kind, industry folder, object key and content."""
    content = document_content(pages)
    industry = pages.groupBy("document_id").agg(F.max("industry").alias("_ind"))
    ind = F.when(F.col("_ind").isNull() | (F.col("_ind") == ""), F.lit("Unknown")).otherwise(F.col("_ind"))
    return content.join(industry, "document_id").select(
        "document_id", F.lit(kind).alias("kind"), ind.alias("industry"),
        F.concat(F.lit(kind + "/"), ind, F.lit("/"), F.col("document_id"), F.lit(".md")).alias("object_key"),
        "content")
