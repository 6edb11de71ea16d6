"""Vector search against brute force, tie rules, and approximate recall."""

import numpy as np

from dealsight.operators import retrieval as R
from dealsight.operators import vector_index as IX
from dealsight.plans import retrieval as PR
from dealsight.tables import Tables
from helpers import spark_rows


def test_startups_win_exact_ties(spark):
    q = spark.createDataFrame([(1, None, [1.0, 0.0])], "query_id long, industry string, embedding array<float>")
    c = spark.createDataFrame([("s1", "startup", None, [0.9, 0.43588989]), ("s2", "startup", None, [0.5, 0.8660254]),
                               ("r1", "report", None, [0.9, 0.43588989]), ("r2", "report", None, [0.7, 0.71414284]),
                               ("z", "report", None, [0.0, 0.0]), ("w", "report", None, [1.0, 0.0, 0.0])],
                              "vec_id string, source string, industry string, embedding array<float>")
    got = [(r.rank, r.vec_id) for r in R.exact_top_k(q, c, 2).orderBy("rank").collect()]
    assert got == [(1, "s1"), (2, "r1")]


def test_exact_matches_brute_force(spark, medium):
    t = Tables(spark, medium)
    qs = t.questions.collect()
    vs = t.vector_store.collect()
    got = {}
    for r in PR.federated_top_k(spark, medium, 8).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    for q in qs:
        if q.embedding is None:
            assert q.query_id not in got
            continue
        qv = np.asarray(q.embedding, dtype=np.float64)
        scored = []
        for v in vs:
            if len(v.embedding) != len(qv) or (q.industry is not None and v.industry != q.industry):
                continue
            vv = np.asarray(v.embedding, dtype=np.float64)
            if np.linalg.norm(vv) == 0 or np.linalg.norm(qv) == 0:
                continue
            s = float(qv @ vv / (np.linalg.norm(qv) * np.linalg.norm(vv)))
            scored.append((-s, 0 if v.corpus == "startup" else 1, v.vec_id))
        expected = [x[2] for x in sorted(scored)[:8]]
        assert [v for _, v in sorted(got.get(q.query_id, []))] == expected


def test_pieces_give_the_same_result(spark, small, monkeypatch):
    t = Tables(spark, small)
    q = t.questions.select("query_id", "industry", "embedding")
    c = R.corpus_vectors(t.vector_store)
    one = spark_rows(R.exact_top_k(q, c, 5))
    monkeypatch.setattr(R, "QUESTIONS_PER_TASK", 2)
    monkeypatch.setattr(R, "VECTORS_PER_TASK", 3)
    monkeypatch.setattr(R, "SCORES_AT_ONCE", 1)
    assert one and spark_rows(R.exact_top_k(q, c, 5)) == one


def test_vectors_without_a_direction_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    q = spark.createDataFrame([(1, None, [1.0, 0.0]), (2, None, [0.0, 0.0]), (3, None, None), (4, None, [nan, 1.0])],
                              "query_id long, industry string, embedding array<float>")
    c = spark.createDataFrame([("a", "report", None, [1.0, 1.0]), ("b", "report", None, [None, 1.0]),
                               ("c", "report", None, [inf, 1.0]), ("d", "report", None, []),
                               ("e", "report", None, None)],
                              "vec_id string, source string, industry string, embedding array<float>")
    for search in (R.exact_top_k, IX.approx_top_k):
        assert [(r.query_id, r.vec_id) for r in search(q, c, 3).collect()] == [(1, "a")]
        assert search(q, c.limit(0), 3).count() == 0
        assert search(q.limit(0), c, 3).count() == 0


def test_approximate_recall(spark, medium):
    exact = {}
    for r in PR.federated_top_k(spark, medium).collect():
        exact.setdefault(r.query_id, set()).add(r.vec_id)
    approx = {}
    for r in PR.approx_vector_top_k(spark, medium).collect():
        approx.setdefault(r.query_id, set()).add(r.vec_id)
    recall = np.mean([len(exact[q] & approx.get(q, set())) / len(exact[q]) for q in exact])
    assert recall >= 0.9
    assert all(len(approx[q]) == len(exact[q]) for q in exact)
