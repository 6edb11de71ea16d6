"""News, startup pages and complete tables for onboarding, on small invented tables."""

import datetime as dt
import json

import pytest

from dealsight.plans import analysis, dealflow, investors
from dealsight.schemas import DEAL_LINKS, FOUNDERS, STARTUPS, TABLES, VECTOR_STORE

MONDAY = dt.datetime(2025, 3, 3)


def write(spark, root, name, rows):
    """Rows given as dictionaries, with all other columns NULL."""
    schema = TABLES[name]
    spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema) \
        .write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def search(number, startup, day, *items, num=None, body=None):
    items = [dict(zip(("title", "link"), i)) for i in items]
    return dict(search_id=number, startup_id=startup, searched_at=MONDAY + dt.timedelta(days=day), num=num,
                body=body or json.dumps({"items": items}))


@pytest.fixture
def folder(spark, tmp_path):
    root = str(tmp_path / "tables")
    write(spark, root, "startups", [
        dict(startup_id=1, startup_name="Acme", industry="AI", created_at=MONDAY, funding_amount_requested=1234.5,
             equity_offered=12.5, pre_money_valuation=-5.0, post_money_valuation=float("nan"), summary_report="Robots"),
        dict(startup_id=2, startup_name="Zeta", industry=None, created_at=MONDAY, news_report="", round_type="Seed")])
    write(spark, root, "search_responses", [
        search(1, 1, 0, ("A", "a"), ("B", "b"), ("no link", ""), ("C", "c"), num=4),
        search(2, 1, 6, ("A again", "a"), (None, "d")), search(3, 2, 7, ("Z", "a"), ("Z2", "z"), num=1),
        search(4, 2, 8, body='{"error": "quota"}'), search(5, 1, 9, body='{"items": [{"ti'), search(6, 99, 0, ("lost", "x"))])
    write(spark, root, "deal_links", [
        dict(map_id=n, startup_id=s, investor_id=i, created_at=MONDAY) for n, (s, i) in enumerate([(1, 7), (1, 7), (2, 7), (1, 8)])])
    write(spark, root, "staged_listings", [
        dict(company="Rival", country="United States", industry="AI", revenue="$5M", employees="1200", emp_growth_percent="5%",
             city=None, load_date=MONDAY.date(), page_range="1")])
    write(spark, root, "org_directory", [dict(name="Rival", updated_at=MONDAY)])
    return root


def test_an_article_is_news_once_for_each_startup(spark, folder):
    got = {(r.investor_id, str(r.week)): (r.articles, r.digest) for r in investors.weekly_investor_news(spark, folder).collect()}
    first = "Acme - A: a\nAcme - B: b\nAcme - C: c\nAcme - : d"
    assert got == {(7, "2025-03-03"): (4, first), (8, "2025-03-03"): (4, first), (7, "2025-03-10"): (1, "Zeta - Z: a")}


def test_news_comes_from_the_latest_search(spark, folder):
    write(spark, folder, "search_responses", [search(1, 1, 0, ("Old", "o")), search(2, 1, 1, ("A", "a"), (None, "b"), num=12)])
    assert [tuple(r) for r in investors.news_digest(spark, folder).collect()] == [(1, "A: a\n: b")]
    write(spark, folder, "industry_reports", [])
    stored = {r.startup_id: r.news_report for r in analysis.startup_analysis(spark, folder).collect()}
    assert stored == {1: "A: a\n: b", 2: ""}
    flat = investors.search_results_flatten(spark, folder).collect()
    assert sorted((r.search_id, r.position, r.title or "", r.link) for r in flat) == [(1, 1, "Old", "o"), (2, 1, "A", "a"), (2, 2, "", "b")]


def test_startup_pages_are_display_text(spark, folder):
    one, two = sorted(investors.startup_pages(spark, folder).collect())
    rival = ("Rival", "$5,000,000.00", "5.0%", "1,200", "N/A, United States")
    assert tuple(one)[:9] == (1, "$1,234.50", "12.50%", "$-5.00", "$0.00", "N/A", "Robots",
                              "No market analysis data available for this startup.", "No news data available for this startup.")
    assert [tuple(c) for c in one.competitors] == [rival]
    assert two[1:6] == ("$0.00", "0.00%", "$0.00", "$0.00", "Seed") and two.competitors == []
    assert two[6:9] == ("No summary available for this startup.", *one[7:9])


def test_onboarding_writes_rows_that_fit_their_tables(spark, small, tmp_path):
    outcomes = dealflow.startup_onboarding(spark, small, out_dir=str(tmp_path)).filter("outcome = 'accepted'")
    for name, table in (("startups", STARTUPS), ("deal_links", DEAL_LINKS), ("founders", FOUNDERS)):
        added = spark.read.parquet(str(tmp_path / f"{name}_appended"))
        assert [(f.name, f.dataType) for f in added.schema] == [(f.name, f.dataType) for f in table]
        key = table.names[0]
        assert added.select(key).distinct().count() == added.count() > 0
        if name in TABLES:
            old = spark.read.parquet(f"{small}/{name}.parquet")
            assert old.join(added, key, "left_semi").count() == 0
        if name == "founders":
            assert added.count() == outcomes.agg({"founders_added": "sum"}).first()[0]


def test_indexed_startups_have_the_metadata_of_the_vector_table(spark, small, tmp_path):
    decided = analysis.index_new_startups(spark, small, out_dir=str(tmp_path)).filter("outcome = 'inserted'")
    vectors = spark.read.parquet(str(tmp_path / "startup_vectors"))
    assert vectors.columns == VECTOR_STORE.names and vectors.count() == decided.count() > 0
    assert vectors.filter("upload_timestamp is null or corpus <> 'startup' or size(embedding) <> 384").count() == 0
    decks = spark.read.parquet(f"{small}/startups.parquet").join(decided.select("startup_id"), "startup_id") \
        .filter("pitch_deck_link is not null")
    assert vectors.filter("s3_location is not null").count() == decks.count()
