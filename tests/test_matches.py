"""Startup recommendations, grouped submissions and the options of searches and rankings."""

import json

import numpy as np
import pytest

from dealsight.operators import matches
from dealsight.plans import companies, dealflow, retrieval
from dealsight.schemas import TABLES


def test_matches_in_many_pieces_equal_brute_force(spark, monkeypatch):
    """Small pieces, repeated links and vectors, a startup with many vectors, and vectors that can't be compared."""
    monkeypatch.setattr(matches, "QUESTIONS_PER_TASK", 7)
    monkeypatch.setattr(matches, "VECTORS_PER_TASK", 20)
    random = np.random.default_rng(3)
    owner = [*range(40), *[5] * 30, *random.integers(0, 40, 30).tolist()]
    vectors = random.integers(-8, 9, (len(owner), 384)).astype(float)
    owner.append(owner[3])
    vectors = np.vstack([vectors, vectors[3]])
    store = [("startup", f"s{o}", v) for o, v in zip(owner, vectors.tolist())]
    store += [("report", None, [9.0] * 384), ("startup", "s1", [0.0] * 384), ("startup", "s1", [None] + [1.0] * 383),
              ("startup", "s2", [1.0]), ("startup", "s2", None), ("startup", "s3", [float("nan")] * 384)]
    links = [(int(i), int(s), str(status)) for i, s, status in
             zip(random.integers(0, 30, 300), random.integers(0, 44, 300), random.choice(["Funded", "New", "Rejected"], 300))]
    rows = matches.investor_matches(
        spark.createDataFrame(links + links[:20] + [(None, 1, "Funded"), (77, None, "Funded"), (78, 99, "Funded")],
                              "investor_id long, startup_id long, status string"),
        spark.createDataFrame([(n, f"s{n}") for n in [*range(40), 0]], "startup_id long, startup_name string"),
        spark.createDataFrame(store, "corpus string, startup_name string, embedding array<float>"), n=3).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for investor in {i for i, _, _ in links}:
        funded = {s for i, s, status in links if (i, status) == (investor, "Funded")}
        profile = sum((u for o, u in zip(owner, units) if o in funded), np.zeros(384))
        if profile.any():
            known = {s for i, s, _ in links if i == investor}
            cosines = units @ profile / np.linalg.norm(profile)
            scores = {s: max(c for o, c in zip(owner, cosines) if o == s) for s in set(owner) - known}
            best = sorted((-round(c, 6), s) for s, c in scores.items())[:3]
            expected += [(investor, rank, s, -c) for rank, (c, s) in enumerate(best, 1)]
    assert sorted(map(tuple, rows)) == [(i, r, s, pytest.approx(c)) for i, r, s, c in sorted(expected)]


def test_a_chain_of_names_and_founders_is_one_group(spark, tmp_path):
    def body(name, *profiles):
        return json.dumps({"startup_name": name, "founder_count": len(profiles), "founder_names": ["Ann"] * len(profiles),
                           "founder_linkedins": list(profiles)})

    sent = [body("Acme"), body("ACME", "https://p.example/ann"), body("Nova", " HTTPS://p.example/Ann "), body("nova"),
            body("unknown", "p.example/bo"), body("Unknown", "p.example/bo"), body(None), body(""), body("Acme ")]
    rows = [(n, None, "/add-startup-info", text) for n, text in enumerate([*sent, "{broken"], 1)]
    spark.createDataFrame(rows + rows[:1], TABLES["api_requests"]).write.parquet(str(tmp_path / "api_requests.parquet"))
    got = {tuple(r) for r in dealflow.venture_groups(spark, str(tmp_path)).collect()}
    assert got == {(n, 1, 4, 2) for n in range(1, 5)} | {(n, n, 1, 0) for n in range(5, 9)} | {(9, 9, 1, 1)}


def test_hits_below_a_score_are_left_out(spark, small):
    for search in (retrieval.vector_top_k, retrieval.federated_top_k):
        hits = [tuple(r) for r in search(spark, small).collect()]
        least = float(np.median([h[-1] for h in hits]))
        got = [tuple(r) for r in search(spark, small, min_score=least).collect()]
        assert len(got) < len(hits) and {h[:2] for h in got} == {h[:2] for h in hits if h[-1] >= least}


def test_unknown_revenue_can_lead_the_ranking(spark, small):
    best = companies.best_row_per_company(spark, small).toPandas()
    unknown = best[best["revenue"].isna()].groupby("industry").size()
    top = companies.top_competitors(spark, small, nulls_first=True).toPandas()
    for industry, rows in top.groupby("industry"):
        missing = min(10, unknown.get(industry, 0))
        assert rows.sort_values("position")["revenue"].isna().tolist() == [True] * missing + [False] * (len(rows) - missing)
    assert len(unknown)
