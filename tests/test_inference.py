"""Caller-supplied models: failures are recorded per row, and the offline defaults are deterministic."""

import numpy as np
from pyspark.sql import functions as F

from dealsight.operators import inference as INF


def test_failures_are_recorded_not_raised(spark):
    def factory():
        # A made-up model for the test: it fails on prompts mentioning "boom" and returns nothing for "empty".
        def model(prompt):
            if "boom" in prompt:
                raise RuntimeError("model unavailable")
            return "" if "empty" in prompt else prompt.upper()
        return model

    df = spark.createDataFrame([("ok text",), ("boom",), ("empty",), (None,)], "p string")
    rows = df.select("p", INF.generate(F.col("p"), factory).alias("g")).collect()
    got = {r.p: (r.g.text, r.g.error) for r in rows}
    assert got["ok text"] == ("OK TEXT", None)
    assert got["boom"][0] is None and "model unavailable" in got["boom"][1]
    assert got["empty"] == (None, "empty response")
    assert got[None] == (None, None)


def test_default_embedder_is_deterministic_unit_length(spark):
    df = spark.createDataFrame([("Acme builds robots",), ("acme BUILDS robots",), ("",)], "t string")
    vecs = [np.asarray(r.e, dtype=np.float64) for r in df.select(INF.embed(F.col("t")).alias("e")).collect()]
    assert all(len(v) == INF.EMBEDDING_DIM for v in vecs)
    assert np.allclose(vecs[0], vecs[1]) and abs(np.linalg.norm(vecs[0]) - 1) < 1e-6
    assert not vecs[2].any()


def test_answers_fall_back_when_the_model_fails(spark, small):
    from dealsight.plans import analysis

    def factory():
        def model(prompt):
            raise ValueError("made-up failure for the test")
        return model

    rows = analysis.answer_questions(spark, small, factory).collect()
    assert rows and all(r.answer == analysis.ANSWER_FALLBACK and r.error for r in rows)
