"""Stored data stays whole: folder tables, archives, old schemas, deep pages and odd numbers."""

import json
import os

from pyspark.sql import functions as F

from dealsight.functions import html
from dealsight.operators import dealflow as DF
from dealsight.operators import inference as INF
from dealsight.plans import dealflow, pages, streams
from dealsight.sources import objects as OBJ
from dealsight.sources import requests as RQ
from helpers import spark_rows


def _folder_copy(spark, source, target, *tables):
    """``tables`` of ``source`` in folder ``target``, each as a folder of part files."""
    for name in tables:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_streams_read_tables_stored_as_folders(spark, small, tmp_path):
    copy = _folder_copy(spark, small, tmp_path / "t", "api_requests", "deal_links", "update_cards", "staged_listings",
                        "org_directory")
    changed = spark_rows(streams.status_update_stream(spark, copy))
    assert changed == spark_rows(streams.status_update_stream(spark, small))
    assert changed != spark_rows(spark.read.parquet(f"{small}/deal_links.parquet"))
    assert spark_rows(streams.company_refresh(spark, copy)) == spark_rows(streams.company_refresh(spark, small))


def test_unreadable_status_requests_are_recorded(spark, small, tmp_path):
    work = str(tmp_path / "work")
    streams.status_update_stream(spark, small, work)
    cut_short = spark.read.parquet(f"{small}/api_requests.parquet").filter(F.col("route") == RQ.STATUS_UPDATE) \
        .filter(F.expr("try_parse_json(body) is null")).select("request_id").distinct()
    rejected = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(work, "rejected"))
    assert cut_short.join(rejected, "request_id", "left_anti").count() == 0


def test_storing_a_document_keeps_the_others(spark, tmp_path):
    def store(*rows):
        OBJ.store_objects(spark.createDataFrame(rows, OBJ.OBJECT_SCHEMA), str(tmp_path / "archive"))

    store(("k/a", "one", "report", "AI", "1"))
    store(("k/b", "three", "report", "AI", "2"))
    store(("k/a", "seven", "report", "AI", "1"))
    got = {(r.document_id, r.object_key, r.size_bytes) for r in OBJ.list_objects(spark, str(tmp_path / "archive")).collect()}
    assert got == {("1", "k/a", 5), ("2", "k/b", 5)}


def test_many_small_documents_share_files(spark, tmp_path):
    folder = str(tmp_path / "archive")
    rows = spark.range(20_000).selectExpr("concat('k/', id) object_key", "concat('text ', id) content", "'report' kind",
                                          "if(id % 3 = 0, 'AI', 'Bio') industry", "string(id) document_id")
    OBJ.store_objects(rows, folder)
    OBJ.store_objects(rows.filter("document_id = '17'").withColumn("content", F.lit("new")), folder)
    files = [f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    assert len(files) < 20
    assert OBJ.list_objects(spark, folder).count() == 20_000
    assert [tuple(r) for r in OBJ.read_object(spark, folder, "17").collect()] == [("report", "Bio", "k/17", "new")]
    assert OBJ.read_object(spark, folder, "18").first().content == "text 18"


def test_migration_sees_the_stored_schema(spark, small, tmp_path):
    copy = _folder_copy(spark, small, tmp_path / "t", "deal_links")
    old = spark.read.parquet(f"{small}/startups.parquet").drop("equity_offered").withColumn("valuation_ask", F.lit(1.0))
    old.write.parquet(f"{copy}/startups.parquet")
    report = {r.table_name: (r.added, r.dropped) for r in dealflow.migrate_startup_schema(spark, copy).collect()}
    assert report["startups"] == (["equity_offered"], ["valuation_ask"])


def test_upsert_keeps_every_stored_column(spark, small, tmp_path):
    dealflow.upsert_startups(spark, small, out_dir=str(tmp_path))
    before = spark.read.parquet(f"{small}/startups.parquet").filter("competitor_visualizations is not null")
    after = spark.read.parquet(str(tmp_path / "startups"))
    assert before.join(after, ["startup_id", "competitor_visualizations"], "left_anti").count() == 0


def test_no_update_pages_give_no_cards(spark, small, tmp_path):
    spark.read.parquet(f"{small}/listing_pages.parquet").filter("kind = 'listing'").write.parquet(
        str(tmp_path / "listing_pages.parquet"))
    assert pages.html_card_extract(spark, str(tmp_path)).count() == 0


def test_founder_counts_are_read_as_numbers(spark):
    # Made-up submissions for the test.
    people = {"founder_names": ["A", "B", "C"], "founder_linkedins": ["https://p/a", "https://p/b", "https://p/c"]}
    rows = [(i, RQ.SUBMISSION, json.dumps({"founder_count": n, **people})) for i, n in enumerate([2.0, 7.5, 3_000_000_000, "x"])]
    requests = spark.createDataFrame(rows, "request_id long, route string, body string")
    subs = RQ.route_bodies(requests, RQ.SUBMISSION)
    errors = {r.request_id: r.errors for r in DF.validate_submissions(subs).collect()}
    assert errors == {0: [], 1: ["founder_count"], 2: ["founder_count"], 3: []}
    founders = [r.request_id for r in DF.founder_rows(subs).collect()]
    assert sorted(founders) == [0, 0, 1, 1, 1, 2, 2, 2]
    assert {r.request_id: r.ok for r in RQ.ingest_requests(requests).collect()}[2] is False


def test_deep_and_malformed_pages_keep_their_text():
    assert html.page_text("<body>" + "<b>x" * 10_000 + "</body>end") == ("", "x" * 10_000)
    assert "b" in html.page_text("a<![foo bar>b")[1] and html.page_text("a<![foo bar>b")[1].startswith("a")


def test_summaries_reach_the_end_of_a_text():
    text = " ".join(f"Filler sentence number {n}." for n in range(60))
    text += "".join(f" Revenue fell in region {n}." for n in range(8))
    assert "Revenue fell" in INF.report_summarizer()(text)


def test_a_model_is_built_once_for_each_worker(spark, tmp_path):
    folder = str(tmp_path)

    def factory():
        open(os.path.join(folder, f"{os.getpid()}-{os.urandom(4).hex()}"), "w").close()
        return lambda prompt: prompt

    rows = spark.range(400).repartition(16).select(INF.generate(F.col("id").cast("string"), factory).alias("g"))
    assert rows.filter("g.text is null").count() == 0
    loads = os.listdir(folder)
    assert loads and len(loads) == len({name.split("-")[0] for name in loads})
