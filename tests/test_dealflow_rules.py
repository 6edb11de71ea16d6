"""Deal-flow rules on hand-built submissions and sign-ups, and the serial sign-up replay."""

import json

from pyspark.sql import functions as F

from dealsight.operators import dealflow as DF
from dealsight.plans import dealflow as PD
from dealsight.sources import requests as RQ


def _requests(spark, bodies, route):
    rows = [(i + 1, "2025-01-01 00:00:00", route, b if isinstance(b, str) else json.dumps(b))
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id long, received_at string, route string, body string") \
        .withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))


BASE = {"startup_name": "Acme", "email_address": "a@b.co", "website_url": "https://a.co", "industry": "AI",
        "funding_amount_requested": 100.0, "equity_offered": 10, "pre_money_valuation": 100.0,
        "founder_count": 2, "founder_names": ["Ann", " ", "Cy"], "founder_linkedins": ["https://www.linkedin.com/x"],
        "investor_usernames": ["ann"], "linkedin_urls": "", "deck_filename": "d.pdf"}


def test_validation(spark):
    bodies = [BASE, dict(BASE, funding_amount_requested="0"), dict(BASE, email_address="a@b@c.d"),
              dict(BASE, equity_offered=120, pre_money_valuation=50.0, founder_count=9, website_url="x.co"),
              '{"startup_name": "trunc']
    subs = RQ.route_bodies(_requests(spark, bodies, RQ.SUBMISSION), RQ.SUBMISSION)
    got = {r.request_id: (r.missing, r.errors, r.warnings) for r in DF.validate_submissions(subs).collect()}
    assert got == {
        1: ([], [], []),
        2: (["funding_amount_requested"], [], []),
        3: ([], [], ["email_address"]),
        4: ([], ["equity_offered", "pre_money_valuation", "founder_count"], ["website_url"]),
    }


def test_founder_rows_cut_and_pad(spark):
    subs = RQ.route_bodies(_requests(spark, [BASE, dict(BASE, founder_count=5)], RQ.SUBMISSION), RQ.SUBMISSION)
    got = sorted((r.request_id, r.position, r.founder_name) for r in DF.founder_rows(subs).collect())
    assert got == [(1, 1, "Ann"), (2, 1, "Ann")]


def test_ingest_types(spark):
    bodies = [{"investor_id": 1, "startup_id": "2", "status": "New"}, {"investor_id": "x", "status": None},
              "not json", [1, 2]]
    got = {r.request_id: (r.ok, r.missing) for r in RQ.ingest_requests(
        _requests(spark, bodies, RQ.STATUS_UPDATE)).collect()}
    assert got == {1: (True, []), 2: (False, None), 3: (False, None), 4: (False, None)}


def _serial_py(signups, emails, users):
    emails, users, out = set(emails), set(users), {}
    for r in sorted(signups, key=lambda r: r["request_id"]):
        if any(not r.get(k) for k in ("first_name", "last_name", "username", "email")):
            out[r["request_id"]] = "missing_field"
        elif not __import__("re").fullmatch(r"[a-zA-Z][a-zA-Z0-9_]*", r["username"]):
            out[r["request_id"]] = "bad_username"
        elif r["email"] in emails:
            out[r["request_id"]] = "email_taken"
        elif r["username"] in users:
            out[r["request_id"]] = "username_taken"
        else:
            out[r["request_id"]] = "accepted"
            emails.add(r["email"])
            users.add(r["username"])
    return out


def test_serial_signups_match_a_replay(spark, medium):
    # Chains of shared emails and usernames, made up for the test.
    made_up = [{"first_name": "A", "last_name": "B", "username": u, "email": e} for u, e in [
        ("ann", "a@x"), ("ann", "b@x"), ("bob", "b@x"), ("bob", "c@x"), ("cy", "c@x"), ("Ann", "a@x"),
        ("1ann", "d@x"), ("ann-lee", "e@x"), ("dee", "")]]
    inv = spark.createDataFrame([(1, "F", "L", "z@x", "zed", None)],
                                "investor_id long, first_name string, last_name string, email_address string, "
                                "username string, created_at timestamp_ntz")
    signups = RQ.route_bodies(_requests(spark, made_up, RQ.SIGNUP), RQ.SIGNUP).drop("_obj")
    got = {r.request_id: r.outcome for r in DF.register_investors_serial(signups, inv).collect()}
    expected = _serial_py([dict(m, request_id=i + 1) for i, m in enumerate(made_up)], ["z@x"], ["zed"])
    assert got == expected

    full = PD.register_investors_serial(spark, medium).collect()
    reqs = spark.read.parquet(f"{medium}/api_requests.parquet").filter(F.col("route") == RQ.SIGNUP).collect()
    bodies = []
    for r in reqs:
        try:
            b = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(b, dict):
            bodies.append(dict(b, request_id=r.request_id))
    invs = spark.read.parquet(f"{medium}/investors.parquet").collect()
    expected = _serial_py(bodies, [i.email_address for i in invs], [i.username for i in invs])
    assert {r.request_id: r.outcome for r in full} == expected


def test_new_ids_are_unique_and_above_the_maximum(spark, small):
    ids = PD.assign_surrogate_ids(spark, small).collect()
    top = spark.read.parquet(f"{small}/investors.parquet").agg(F.max("investor_id")).first()[0]
    assert len({r.investor_id for r in ids}) == len(ids) and all(r.investor_id > top for r in ids)


def test_upsert_startups_is_case_sensitive(spark):
    startups = spark.createDataFrame([(1, "Acme", "AI")], "startup_id long, startup_name string, industry string")
    for c in DF.STARTUP_COLUMNS:
        if c not in startups.columns:
            startups = startups.withColumn(c, F.lit(None).cast("timestamp_ntz" if c == "created_at" else
                                                               "double" if "valuation" in c or c in (
                                                                   "funding_amount_requested", "equity_offered")
                                                               else "string"))
    subs = RQ.route_bodies(_requests(spark, [dict(BASE, industry="Fintech"), dict(BASE, startup_name="ACME")],
                                     RQ.SUBMISSION), RQ.SUBMISSION)
    out = DF.upsert_startups(startups, subs, F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")).collect()
    got = sorted((r.startup_id, r.startup_name, r.industry) for r in out)
    assert got == [(1, "Acme", "Fintech"), (3, "ACME", "AI")]


def test_migration_reports_counts_and_purges_only_when_asked(spark, small):
    kept = {r.table_name: (r.rows_before, r.rows_after, r.added, r.dropped)
            for r in PD.migrate_startup_schema(spark, small).collect()}
    purged = {r.table_name: (r.rows_before, r.rows_after)
              for r in PD.migrate_startup_schema(spark, small, purge=True).collect()}
    assert kept["startups"][0] == kept["startups"][1] > 0 and kept["startups"][2:] == ([], [])
    assert purged == {"startups": (kept["startups"][0], 0), "deal_links": (kept["deal_links"][0], 0)}


def test_migration_adds_and_drops_columns(spark):
    old = spark.createDataFrame([(1, "A", 5.0)], "startup_id long, startup_name string, valuation_ask double")
    table, added, dropped = DF.migrate_startup_schema(old, PD.FUNDING_COLUMNS, PD.RETIRED_COLUMNS)
    assert added == [c for c, _ in PD.FUNDING_COLUMNS] and dropped == ["valuation_ask"]
    assert table.columns == ["startup_id", "startup_name"] + added


def test_replayed_links_add_nothing(spark, small):
    from dealsight.tables import Tables

    t = Tables(spark, small)
    subs = PD.submissions(spark, small)
    pairs, _ = DF.requested_links(subs, t.startups, t.investors)
    first = DF.new_links(pairs, t.deal_links)
    assert first.count() > 0
    after = t.deal_links.select("startup_id", "investor_id").unionByName(first.select("startup_id", "investor_id"))
    assert DF.new_links(pairs, after).count() == 0
