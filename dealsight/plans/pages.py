"""Listing-site jobs: stored pages → staging rows, update cards, page checks, initial load."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import companies as C
from ..schemas import STAGING_COLUMNS
from ..session import job_folder
from ..sources import csv_stage as CSV
from ..sources import pages as PG
from ..tables import Tables


def parsed_pages(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Pages of one kind, read and parsed once, with their crawl metadata."""
    pages = Tables(spark, root).listing_pages.filter(F.col("kind") == kind)
    return PG.parse_pages(pages.select("page_id", "crawl_id", "page_no", "kind", "fetched_at", "html"))


def listing_rows(parsed: DataFrame, *more: str) -> DataFrame:
    """One row per listing table row with nine cells: page, position, the nine staging strings and columns ``more``."""
    rows = parsed.select("page_id", *more, F.posexplode("rows").alias("i", "r"))

    def cell(i: int):
        return F.col("r.cells")[i]

    return rows.select(
        "page_id", (F.col("i") + 1).cast("int").alias("row_no"),
        cell(0).alias("rank"),
        PG.slug_name(F.col("r.company_href"), cell(1)).alias("company"),
        cell(2).alias("city"), cell(3).alias("country"), cell(4).alias("funding"),
        PG.slug_name(F.col("r.industry_href"), cell(5)).alias("industry"),
        cell(6).alias("employees"), cell(7).alias("revenue"), cell(8).alias("emp_growth_percent"), *more)


def html_table_extract(spark: SparkSession, root: str) -> DataFrame:
    """Staging text rows extracted from every stored listing page."""
    return listing_rows(parsed_pages(spark, root, "listing"))


def slug_to_name(spark: SparkSession, root: str) -> DataFrame:
    """The company link, cell text and derived company name of every listing row."""
    rows = parsed_pages(spark, root, "listing").select("page_id", F.posexplode("rows").alias("i", "r"))
    return rows.select("page_id", (F.col("i") + 1).cast("int").alias("row_no"),
                       F.col("r.company_href").alias("href"), F.col("r.cells")[1].alias("cell_text"),
                       PG.slug_name(F.col("r.company_href"), F.col("r.cells")[1]).alias("name"))


def kept_pages(parsed: DataFrame) -> DataFrame:
    """Listing pages whose first body row does not repeat an earlier page's first row in the same crawl."""
    with_rows = parsed.filter(F.col("has_table") & (F.col("body_rows") > 0))
    first = with_rows.groupBy("crawl_id", "first_row").agg(F.min(F.struct("page_no", "page_id")).alias("_f"))
    return with_rows.join(first, ["crawl_id", "first_row"]) \
        .filter((F.col("page_no") == F.col("_f.page_no")) & (F.col("page_id") == F.col("_f.page_id"))) \
        .select("page_id", "crawl_id", "page_no")


def dedupe_pages(spark: SparkSession, root: str) -> DataFrame:
    """Listing pages kept after dropping pages whose first row repeats an earlier page of the crawl."""
    return kept_pages(parsed_pages(spark, root, "listing"))


def last_page_number(spark: SparkSession, root: str) -> DataFrame:
    """Each crawl's start page and its last page from the start page's pagination labels."""
    pages = Tables(spark, root).listing_pages.filter(F.col("kind") == "listing")
    start = pages.groupBy("crawl_id").agg(F.min(F.struct("page_no", "page_id")).alias("_s"))
    start_pages = pages.join(start, "crawl_id").filter(
        (F.col("page_no") == F.col("_s.page_no")) & (F.col("page_id") == F.col("_s.page_id")))
    parsed = PG.parse_pages(start_pages.select("crawl_id", "page_no", "kind", "html"))
    numbers = F.filter(F.col("labels"), lambda x: x.rlike("^[0-9]+\\z"))
    biggest = F.array_max(F.transform(numbers, lambda x: x.try_cast("decimal(38,0)")))
    return parsed.select("crawl_id", F.col("page_no").alias("start_page"),
                         F.coalesce(biggest.try_cast("int"), F.col("page_no")).alias("last_page"))


def html_card_extract(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One update record per well-formed card of every stored update page; malformed cards quarantined."""
    out = out_dir or job_folder(spark, "html_card_extract")
    cards = parsed_pages(spark, root, "updates").select("page_id", F.posexplode("cards").alias("i", "c")) \
        .select("page_id", (F.col("i") + 1).cast("int").alias("card_no"), "c.*")
    # Pages are parsed once: well-formed cards and the quarantine are two partitions of one write.
    cards.write.mode("overwrite").partitionBy("ok").parquet(os.path.join(out, "cards"))
    stored = spark.read.schema(cards.schema).parquet(os.path.join(out, "cards"))
    return stored.filter(F.col("ok")).select("page_id", "card_no", "company", "funding", "valuation", "revenue",
                                             "growth")


def page_stages(parsed: DataFrame) -> DataFrame:
    """The first failing stage of each page, or ``done``."""
    full_rows = F.size(F.col("rows")) > 0
    good_cards = F.size(F.filter(F.col("cards"), lambda c: c["ok"])) > 0
    listing = F.col("kind") == "listing"
    error = F.when(listing & ~F.col("has_table"), "no table").when(listing & ~full_rows, "no rows") \
        .when((F.col("kind") == "updates") & ~good_cards, "no cards")
    stage = F.when(error == "no table", "table").when(error == "no rows", "rows") \
        .when(error == "no cards", "cards").otherwise("done")
    return parsed.select("page_id", "kind", stage.alias("stage"), error.alias("error"),
                         error.isNull().alias("kept"))


def stage_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Split stored pages into survivors and rejects with the first failing stage; write both."""
    out = out_dir or job_folder(spark, "stage_quarantine")
    stages = page_stages(PG.parse_pages(Tables(spark, root).listing_pages.select("page_id", "kind", "html")))
    stages.write.mode("overwrite").partitionBy("kept").parquet(os.path.join(out, "stages"))
    return spark.read.schema(stages.schema).parquet(os.path.join(out, "stages")).select(
        "page_id", "kind", "stage", "error", "kept")


def webpage_text_extract(spark: SparkSession, root: str) -> DataFrame:
    """Title and visible text of every stored web page."""
    return PG.page_text(Tables(spark, root).pages.select("page_id", "url", "html"))


def company_initial_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Listing pages → staging rows (also landed as CSV) → refined table → merged company view.

    Pages are parsed once; repeated pages are dropped and pages without a listing
    table quarantined. The staging rows land as CSV under load-date and page-range
    folders and are refined, deduplicated and joined to the directory.
    """
    out = out_dir or job_folder(spark, "company_initial_load")
    t = Tables(spark, root)
    parsed_pages(spark, root, "listing").write.mode("overwrite").parquet(os.path.join(out, "parsed_pages"))
    parsed = spark.read.parquet(os.path.join(out, "parsed_pages"))
    parsed.filter(~F.col("has_table")).select("page_id", "crawl_id", "page_no") \
        .write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    kept = kept_pages(parsed).select("page_id")
    rows = listing_rows(parsed.join(kept, "page_id", "left_semi"), "page_no", "fetched_at")
    block = F.floor((F.col("page_no") - 1) / 50)
    staged = rows.select(*STAGING_COLUMNS, F.to_date("fetched_at").alias("load_date"),
                         F.format_string("%05d_%05d", block * 50 + 1, block * 50 + 50).alias("page_range"))
    csv_dir = os.path.join(out, "staging_csv")
    CSV.export_staging(staged, csv_dir)
    # The extracted strings themselves are the staging data: an empty cell stays an empty
    # string here, while the CSV copy (read back by position) turns empty fields into NULL.
    refined = C.refine_companies(staged.select(*STAGING_COLUMNS)).distinct()
    refined.write.mode("overwrite").parquet(os.path.join(out, "company_refined"))
    refined = spark.read.parquet(os.path.join(out, "company_refined"))
    merged = C.company_merged(refined, t.org_directory)
    merged.write.mode("overwrite").parquet(os.path.join(out, "company_merged"))
    view = spark.read.parquet(os.path.join(out, "company_merged"))
    view.createOrReplaceTempView("company_merged")
    return view


def csv_batch_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write staged listing rows as CSV under load-date and page-range folders; count rows per folder."""
    out = out_dir or job_folder(spark, "csv_batch_export")
    staged = Tables(spark, root).staged_listings
    CSV.export_staging(staged, out)
    return CSV.folder_counts(spark, out)


def csv_stage_load(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows read back from CSV folders written by ``csv_batch_export``."""
    return CSV.load_staging(spark, folder)


# ---------------------------------------------------------------- DuckDB reference SQL

CSV_BATCH_EXPORT_SQL = (
    "SELECT strftime(load_date, '%Y%m%d') AS load_date, page_range, count(*) AS rows FROM staged_listings "
    "GROUP BY ALL")
