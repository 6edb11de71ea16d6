"""Work reaches tasks and Python workers in portions that don't grow with the tables."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from dealsight.operators import matches, retrieval
from dealsight.session import ensure_workers_import


def test_long_texts_reach_workers_in_small_batches(spark):
    ensure_workers_import(spark)
    texts = spark.range(0, 600, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    sizes = texts.mapInPandas(lambda frames: (f.assign(n=len(f))[["n"]].head(1) for f in frames), "n long").collect()
    assert sum(r.n for r in sizes) == 600 and max(r.n for r in sizes) <= 200


def _vectors(spark, n, name):
    values = np.random.default_rng(n).normal(size=(n, 4)).tolist()
    rows = [(i if name == "query_id" else f"v{i:03d}", "report", None, v) for i, v in enumerate(values)]
    kind = "long" if name == "query_id" else "string"
    return spark.createDataFrame(rows, f"{name} {kind}, source string, industry string, embedding array<float>")


def test_search_spreads_pieces_of_one_part(spark, monkeypatch):
    questions, vectors = _vectors(spark, 30, "query_id"), _vectors(spark, 100, "vec_id")
    whole = retrieval.exact_top_k(questions, vectors, 3).orderBy("query_id", "rank").collect()
    monkeypatch.setattr(retrieval, "QUESTIONS_PER_TASK", 8)
    monkeypatch.setattr(retrieval, "VECTORS_PER_TASK", 16)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = retrieval.exact_top_k(questions, vectors, 3)
        plan = cut._jdf.queryExecution().toString()
        assert "SortMergeJoin" not in plan and "REPARTITION_BY_NUM" in plan
        assert cut.orderBy("query_id", "rank").collect() == whole
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_task_scales_a_few_questions_at_a_time(monkeypatch):
    values = list(np.random.default_rng(1).normal(size=(40, 4)))
    questions = pd.DataFrame({"query_id": range(40), "industry": None, "embedding": values})
    vectors = pd.DataFrame({"vec_id": [f"v{i}" for i in range(10)], "source": "report", "industry": None, "embedding": values[:10]})
    whole = retrieval._best_of_piece(3)(questions, vectors)
    scaled, unit_rows = [], retrieval.unit_rows
    monkeypatch.setattr(retrieval, "SCORES_AT_ONCE", 20)
    monkeypatch.setattr(retrieval, "unit_rows", lambda rows: scaled.append(len(rows)) or unit_rows(rows))
    pd.testing.assert_frame_equal(retrieval._best_of_piece(3)(questions, vectors), whole)
    assert max(scaled) == 10 and len(whole) == 120


def test_a_vector_is_scaled_in_one_pass(spark):
    startups = spark.createDataFrame([(1, "Acme")], "startup_id long, startup_name string")
    store = spark.createDataFrame([("startup", "Acme", [3.0, 4.0])], "corpus string, startup_name string, embedding array<float>")
    unit = matches.startup_vectors(startups, store, 2)
    assert unit.first().embedding == [0.6, 0.8]
    assert "aggregate(" not in unit._jdf.queryExecution().optimizedPlan().toString()
