"""Streaming jobs: several files, a stop and a restart equal one batch of everything."""

import os

from pyspark.sql import functions as F

from dealsight.plans import companies, dealflow
from dealsight.schemas import STAGING_COLUMNS
from dealsight.streaming import refresh as RF
from dealsight.tables import Tables
from helpers import spark_rows


def _split(df, folder, key, edges):
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        df.filter((F.col(key) >= lo) & (F.col(key) < hi)).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"part{i:02d}"))


def test_company_refresh_resumes_and_equals_one_batch(spark, small, tmp_path):
    t = Tables(spark, small)
    cards = t.update_cards
    top = cards.agg(F.max("seq")).first()[0] + 1
    landing = tmp_path / "landing"
    edges = [0, top // 3, 2 * top // 3, top]
    # Write the last third first, so files also arrive out of sequence order.
    _split(cards, str(landing / "a"), "seq", [edges[2], edges[3]])
    work = str(tmp_path / "work")
    staging = t.staged_listings.select(*STAGING_COLUMNS)
    RF.company_refresh(spark, str(landing), staging, t.org_directory, work, pattern="*.parquet")
    _split(cards, str(landing / "b"), "seq", edges[:3])
    # Cards re-delivered with a seq already applied: nothing changes.
    cards.filter(F.col("seq") < edges[1]).coalesce(1).write.parquet(str(landing / "c"))
    final = RF.company_refresh(spark, str(landing), staging, t.org_directory, work, pattern="*.parquet")
    assert spark_rows(final) == spark_rows(companies.upsert_company_updates(spark, small))
    counts = spark.read.parquet(os.path.join(work, "counts"))
    assert counts.select("batch_id").distinct().count() >= 3


def test_status_stream_resumes(spark, small, tmp_path):
    t = Tables(spark, small)
    req = t.api_requests
    top = req.agg(F.max("request_id")).first()[0] + 1
    landing = tmp_path / "landing"
    _split(req, str(landing / "a"), "request_id", [0, top // 2])
    work = str(tmp_path / "work")
    RF.status_update_stream(spark, str(landing), t.deal_links, work, pattern="*.parquet")
    _split(req, str(landing / "b"), "request_id", [top // 2, top])
    final = RF.status_update_stream(spark, str(landing), t.deal_links, work, pattern="*.parquet")
    from helpers import duck, sql_rows

    _, expected = sql_rows(duck(small), dealflow.STATUS_UPDATE_STREAM_SQL)
    assert spark_rows(final) == expected
