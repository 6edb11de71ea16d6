"""Long texts that grow with the data are never gathered on one machine for a join."""

import os
import re

from pyspark.sql import functions as F

from dealsight.plans import analysis, investors
from dealsight.session import large


def _plan(df):
    return df._jdf.queryExecution().toString()


def test_reports_and_competitors_are_looked_up_by_industry(spark, small):
    for job in (analysis.analysis_prompt, investors.startup_pages):
        assert not re.search(r"Join.*startup_id", _plan(job(spark, small)))


def test_large_side_is_not_broadcast(spark):
    left = spark.range(5)
    right = left.withColumn("text", F.lit("same text"))
    assert "BroadcastHashJoin" in _plan(left.join(right, "id", "left"))
    joined = left.join(large(right), "id", "left")
    assert "BroadcastHashJoin" not in _plan(joined) and joined.count() == 5


def test_every_startup_keeps_its_row_in_the_stored_analyses(spark, small, tmp_path):
    done = analysis.run_analysis(spark, small, str(tmp_path))
    startups = spark.read.parquet(os.path.join(small, "startups.parquet"))
    assert done.count() == startups.count() == done.join(startups, ["startup_id", "startup_name", "created_at"]).count()
    log = spark.read.parquet(str(tmp_path / "model_log"))
    assert log.count() == done.filter("ready").count() > 0
