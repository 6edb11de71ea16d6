"""Searches and near copies among embeddings, against brute force over small invented vectors."""

import numpy as np
import pytest

from dealsight.llm import near_vectors, top_scores

SCHEMA = "vec_id long, embedding array<float>, label int, size string"


@pytest.fixture(scope="module")
def table():
    """300 vectors with near and exact copies, and rows that can't be compared."""
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 24)).astype("f4")
    vectors[200:260] = vectors[0] + random.normal(size=(60, 24)).astype("f4") * 0.3
    vectors[260:280] = vectors[1]
    vectors[299] = 0
    good = [(i, v.tolist(), i % 2 if i < 200 else 0, "x") for i, v in enumerate(vectors)]
    bad = [(300, None, 0, "x"), (301, [None] * 24, 0, "x"), (302, [float("nan")] * 24, 1, "x"), (303, [], 0, "x"),
           (304, [float("inf")] * 24, 0, None)]
    return vectors, good, bad


def test_top_scores_equal_brute_force(spark, table):
    vectors, good, bad = table
    whole = top_scores.scaled(spark.createDataFrame(good + bad, SCHEMA))
    index = top_scores.build_index(whole, block=64)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in
           top_scores.top_scores(whole.where("vec_id % 20 = 0"), index, 5, tile=4).collect()}
    scaled = np.floor(256 * vectors.astype(float)).astype("i8")
    for query in range(0, 300, 20):
        scores = scaled @ scaled[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        assert [got[query, n + 1] for n in range(5)] == [(i, scores[i]) for i in best]
    assert len(got) == 75


def test_search_of_an_empty_table(spark, table):
    none = top_scores.scaled(spark.createDataFrame(table[2], SCHEMA))
    assert top_scores.top_scores(none, top_scores.build_index(none), 5).count() == 0


def test_near_vectors_equal_brute_force(spark, table):
    vectors, good, bad = table
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(good + bad, SCHEMA), block=32).collect()}
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    unit = vectors / np.where(norms == 0, 1, norms)[:, None]
    labels = np.array([r[2] for r in good])
    near = (unit @ unit.T >= near_vectors.THRESHOLD) & (labels[:, None] == labels) & ~np.eye(300, dtype=bool)
    group = np.arange(300)
    while (new := np.minimum(group, np.where(near, group, 300).min(axis=1))).tolist() != group.tolist():
        group = new
    assert near.sum() > 300
    for i in range(300):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum(), group[i], group[i] == i)
    assert all((got[r[0]].n_links, got[r[0]].component_id) == (0, r[0]) for r in bad)


def test_vectors_without_a_label_link_with_nothing(spark):
    rows = [(1, [1.0, 2.0], None, "x"), (2, [1.0, 2.0], None, "x"), (None, [1.0, 2.0], 1, "x")]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.n_links for r in got} == {0} and len(got) == 3
    assert near_vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
