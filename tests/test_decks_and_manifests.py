"""Pitch decks, report manifests and new summary vectors on small tables that the tests build."""

import datetime as dt

import pytest

from dealsight.plans import analysis, decks
from dealsight.schemas import TABLES

DAY = dt.datetime(2025, 3, 1, 10, 0, 0)
LATER = dt.datetime(2025, 3, 2, 10, 0, 0)
ONES = [1.0] * 384


def write(spark, root, name, rows):
    """Rows given as dictionaries, with all other columns NULL."""
    schema = TABLES[name]
    spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema) \
        .write.mode("overwrite").parquet(f"{root}/{name}.parquet")


@pytest.fixture
def folder(spark, tmp_path):
    root = str(tmp_path / "tables")
    write(spark, root, "startups", [
        dict(startup_id=1, startup_name="Acme", industry="AI", summary_report="old", news_report="old news", created_at=DAY),
        dict(startup_id=2, startup_name="acme", industry="AI", summary_report="small", created_at=DAY),
        dict(startup_id=3, startup_name="Zeta", industry="AI", summary_report=" aab", pitch_deck_filename="z.pdf",
             created_at=DAY)])
    write(spark, root, "vector_store", [
        dict(vec_id="s", corpus="startup", embedding=ONES, startup_name="ZETA2"),
        dict(vec_id="R_a_chunk_0", corpus="report", embedding=ONES, document_id="R_a", text="gone"),
        dict(vec_id="R_a_chunk_7", corpus="report", embedding=ONES, document_id="R_a", text="gone"),
        dict(vec_id="R_b_1_chunk_0", corpus="report", embedding=ONES, text="id taken"),
        dict(vec_id="k", corpus="report", embedding=ONES, text="kept")])
    write(spark, root, "industry_reports", [dict(id="r", industry_name="AI", report_summary="AI grows", created_at=DAY)])
    write(spark, root, "staged_listings", [
        dict(rank="1", company="Rival", country="United States", industry="AI", revenue="$5M", employees="10",
             emp_growth_percent="5%", city="Boston", load_date=DAY.date(), page_range="1")])
    write(spark, root, "org_directory", [dict(name="Rival", short_description="A rival", updated_at=DAY)])
    write(spark, root, "deck_texts", [
        dict(deck_id=2, uploaded_at=LATER, startup_name="Acme", industry="AI", original_filename="b.pdf", text="second"),
        dict(deck_id=1, uploaded_at=DAY, startup_name="Acme", industry="AI", original_filename="a.pdf", text=" first "),
        dict(deck_id=3, uploaded_at=DAY, startup_name="Zeta2", industry="Bio", text="indexed before"),
        dict(deck_id=4, uploaded_at=DAY, startup_name="Zeta", industry="AI", text="  "),
        dict(deck_id=5, uploaded_at=DAY, startup_name=None, industry="", text=None),
        dict(deck_id=6, uploaded_at=DAY, startup_name="New", industry="AI", text="not a startup yet")])
    write(spark, root, "search_responses", [
        dict(search_id=1, startup_id=1, searched_at=DAY, num=5, body='{"items": [{"title": "Old", "link": "o"}]}'),
        dict(search_id=2, startup_id=1, searched_at=LATER, num=5, body='{"items": [{"title": "T", "link": "u"}, {}]}')])
    write(spark, root, "report_manifest", [
        dict(entry_id=1, report_name="R_a", kind="direct", url_no=1, url="a"),
        dict(entry_id=2, report_name="R_b", kind="page", url_no=1, url="b1"),
        dict(entry_id=3, report_name="R_b", kind="page", url_no=2, url="missing"),
        dict(entry_id=4, report_name="R_b", kind="page", url_no=3, url="b3"),
        dict(entry_id=5, report_name="R_b_1", kind="direct", url_no=1, url="again"),
        dict(entry_id=6, report_name="R_c", kind="direct", url_no=1, url="broken"),
        dict(entry_id=7, report_name="R_d", kind="direct", url_no=1, url="blank"),
        dict(entry_id=8, report_name="R_e", kind="direct", url_no=1, url="down")])
    write(spark, root, "report_files", [
        dict(url=u, fetched_at=DAY, status=s, content=bytearray(c)) for u, s, c in [
            ("a", 200, b"alpha"), ("b1", 200, b"replaced"), ("b3", 200, b"third"), ("again", 200, "café".encode()),
            ("broken", 200, b"\xff\xfe text"), ("blank", 200, b" \n"), ("down", 503, b"try later")]])
    return root


def test_decks_are_analysed_and_stored(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    got = {r.deck_id: (r.embedding_status, r.final_report) for r in
           decks.pitch_deck_analysis(spark, folder, out_dir=out).collect()}
    assert got == {1: ("success", " first \nAI grows\nRival"), 2: ("failed", "second\nAI grows\nRival"),
                   3: ("failed", analysis.NOT_READY), 4: (None, None), 5: (None, None),
                   6: ("success", "not a startup yet\nAI grows\nRival")}
    read = spark.read.parquet
    assert sorted(r.startup_name for r in read(f"{out}/startup_vectors").collect()) == ["Acme", "New"]
    assert {r.deck_id for r in read(f"{out}/rejects").collect()} == {4, 5}
    assert read(f"{out}/model_log").count() == 3
    assert read(f"{out}/objects").count() == 6
    stored = {r.startup_id: r for r in read(f"{out}/startups").collect()}
    assert stored[1].analytics_report == "second\nAI grows\nRival" and stored[1].summary_report == "old"
    assert stored[2].analytics_report is None


def test_results_are_stored_by_exact_name(spark, folder):
    got = {r.startup_id: tuple(r)[1:] for r in decks.patch_startup_reports(spark, folder).collect()}
    assert set(got) == {1, 2, 3}
    summary, report, news, link, name = got[1]
    assert (summary, report, news, name) == (" first ", "second\nAI grows\nRival", "T: u\n: ", "a.pdf")
    assert link == "pitchdecks/AI/Acme_AI_a_20250301_100000.pdf"
    assert got[2] == ("small", None, None, None, None)
    assert got[3] == (" aab", None, None, None, "z.pdf")


def test_manifest_reports_replace_their_old_chunks(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    got = sorted(tuple(r) for r in analysis.manifest_report_indexing(spark, folder, out_dir=out).collect())
    assert got == [("R_a_chunk_0", "R_a", "alpha", "R", "2024"), ("R_b_1_chunk_0", "R_b_1", "café", "R", "2024"),
                   ("R_b_3_chunk_0", "R_b_3", "third", "R", "2024"), ("k", None, "kept", None, None)]
    assert {r.entry_id for r in spark.read.parquet(f"{out}/skipped").collect()} == {3, 6, 7, 8}
    assert {r.object_key for r in spark.read.parquet(f"{out}/objects").collect()} == \
        {"pdfs/R/R_a.pdf", "pdfs/R/R_b_1.pdf", "pdfs/R/R_b_3.pdf"}


def test_new_summary_vectors_count_characters(spark, folder):
    got = {r.startup_id: r for r in analysis.summary_vectors(spark, folder).collect()}
    assert set(got) == {1, 3}
    vector = got[3].embedding
    assert (vector[97], vector[98], vector[32], sum(vector), len(vector)) == (2, 1, 1, 4, 384)
    assert (got[3].vec_id, got[3].original_filename) == ("Zeta_2026-01-01T00:00:00", "z.pdf")
