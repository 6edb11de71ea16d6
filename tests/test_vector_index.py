"""The stored vector index against exact search, before and after updates, on invented vectors in clear clusters."""

import numpy as np
import pytest

from dealsight.operators import retrieval as R
from dealsight.operators import vector_index as IX
from dealsight.plans import analysis, retrieval
from dealsight.tables import Tables
from helpers import spark_rows

VECTORS = "vec_id string, source string, industry string, embedding array<float>"
QUESTIONS = "query_id long, industry string, embedding array<float>"


def clustered(seed, n, groups=30, spread=0.05, dim=24):
    random = np.random.default_rng(seed)
    middles = np.random.default_rng(0).normal(size=(groups, dim))
    return (middles[random.integers(0, groups, n)] + random.normal(size=(n, dim)) * spread) * random.uniform(1, 9, (n, 1))


def rows(vectors, first=0):
    return [(f"v{first + i}", ("startup", "report")[i % 2], ("AI", "Bio", None)[i % 3], v.tolist()) for i, v in enumerate(vectors)]


@pytest.fixture(scope="module")
def questions(spark):
    asked = [(i, (None, "AI")[i % 2], v.tolist()) for i, v in enumerate(clustered(5, 40))]
    return spark.createDataFrame([*asked, (90, "none such", asked[0][2]), (91, None, [1.0, 2.0]), (92, None, None)], QUESTIONS).cache()


def test_searches_of_an_index_before_and_after_updates(spark, questions, tmp_path):
    old = rows(clustered(1, 900)) + [("short", "report", None, [2.0, 1.0]), ("zero", "report", None, [0.0] * 24)]
    new = rows(clustered(2, 300), 800) + rows(clustered(3, 100, groups=60), 2000)  # ids from v800 are replaced
    gone = spark.createDataFrame([(f"v{i}",) for i in range(50)], "vec_id string")
    folder = str(tmp_path / "index")
    IX.build_index(spark.createDataFrame(old, VECTORS), folder)
    names = {r[0] for r in new} | {f"v{i}" for i in range(50)}
    for corpus in (old, [r for r in old if r[0] not in names] + new):
        if corpus is not old:
            IX.update_index(spark, folder, spark.createDataFrame(new, VECTORS), gone)
        exact = spark_rows(R.exact_top_k(questions, spark.createDataFrame(corpus, VECTORS), 5))
        assert spark_rows(IX.search_index(questions, folder, 5)) == exact
        found = spark_rows(IX.search_index(questions, folder, 5, exact=False))
        assert len(found) == len(exact)
        hits = [{(r[0], r[3]) for r in some} for some in (found, exact)]
        assert len(hits[0] & hits[1]) >= 0.9 * len(exact)


def test_exact_search_skips_clusters_that_cannot_hold_a_hit(spark, questions, tmp_path):
    folder = str(tmp_path / "index")
    IX.build_index(spark.createDataFrame(rows(clustered(1, 900)), VECTORS), folder)
    centers = IX._centers(spark, folder)
    radii = np.zeros(len(centers))
    for r in IX.indexed_vectors(spark, folder).groupBy("part").agg({"angle": "max"}).collect():
        radii[r[0]] = r[1]
    asked = questions.filter("query_id < 40").selectExpr("*", "double(0.95) as least")
    assert IX.clusters_in_reach(asked, centers, radii, 0).count() < 0.2 * 40 * len(centers)


def test_an_empty_index_finds_nothing(spark, questions, tmp_path):
    IX.build_index(spark.createDataFrame([], VECTORS), str(tmp_path / "index"))
    assert IX.search_index(questions, str(tmp_path / "index"), 5).count() == 0


def test_indexing_jobs_keep_the_index_up_to_date(spark, small, tmp_path):
    folder, out = str(tmp_path / "index"), str(tmp_path / "out")
    t = Tables(spark, small)
    IX.build_index(R.corpus_vectors(t.vector_store), folder)
    analysis.upsert_chunk_vectors(spark, small, out_dir=out, index=folder)
    analysis.index_new_startups(spark, small, out_dir=out, index=folder)
    reports = spark.read.parquet(f"{out}/report_vectors").selectExpr("vec_id", "'report' source", "industry", "embedding")
    startups = t.vector_store.filter("corpus = 'startup'").unionByName(spark.read.parquet(f"{out}/startup_vectors"))
    now = reports.unionByName(R.corpus_vectors(startups))
    exact = spark_rows(R.exact_top_k(t.questions, now, 8))
    assert exact and spark_rows(retrieval.federated_top_k(spark, small, index=folder)) == exact
    found = retrieval.approx_vector_top_k(spark, small, index=folder).collect()
    assert len({(r.query_id, r.vec_id) for r in found} & {(r[0], r[3]) for r in exact}) >= 0.9 * len(exact)
