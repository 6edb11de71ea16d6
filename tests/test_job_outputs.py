"""Jobs write the tables they promise, next to the result they return."""

import os

from pyspark.sql import functions as F

from dealsight.plans import analysis, dealflow, documents, pages


def _read(spark, *parts):
    return spark.read.parquet(os.path.join(*parts))


def test_request_log_tables(spark, small, tmp_path):
    out = str(tmp_path)
    res = dealflow.request_log_ingest(spark, small, out_dir=out)
    typed = _read(spark, out, "typed", "add-startup-info")
    assert {"request_id", "startup_name", "founder_names", "funding_amount_requested"} <= set(typed.columns)
    assert dict(typed.dtypes)["founder_names"] == "array<string>"
    bad = _read(spark, out, "checked").filter(F.col("ok") == F.lit("false").cast("boolean"))
    assert bad.count() == res.filter(~F.col("ok")).count() and "body" in bad.columns


def test_links_and_investors_appended_with_new_ids(spark, small, tmp_path):
    out = str(tmp_path / "links")
    new = dealflow.link_investors(spark, small, out_dir=out)
    appended = _read(spark, out, "deal_links_appended")
    top = _read(spark, small, "deal_links.parquet").agg(F.max("map_id")).first()[0]
    ids = [r.map_id for r in appended.collect()]
    assert len(ids) == len(set(ids)) == new.count() and all(i > top for i in ids)
    assert _read(spark, out, "unknown_usernames").columns == ["request_id", "username"]

    out = str(tmp_path / "inv")
    decided = dealflow.register_investors(spark, small, out_dir=out)
    inv = _read(spark, out, "investors_appended")
    assert inv.count() == decided.filter(F.col("outcome") == "accepted").count()


def test_status_and_startup_tables(spark, small, tmp_path):
    out = str(tmp_path / "status")
    dealflow.update_status(spark, small, out_dir=out)
    assert _read(spark, out, "deal_links").count() == _read(spark, small, "deal_links.parquet").count()

    out = str(tmp_path / "onboard")
    res = dealflow.startup_onboarding(spark, small, out_dir=out)
    assert _read(spark, out, "startups_appended").count() == res.filter(F.col("outcome") == "accepted").count()
    assert _read(spark, out, "rejected").count() == res.filter(F.col("outcome") != "accepted").count()


def test_document_and_report_tables(spark, small, tmp_path):
    out = str(tmp_path / "archive")
    listed = documents.document_archive(spark, small, out_dir=out)
    folders = [d for d in os.listdir(os.path.join(out, "kind=markdown"))]
    assert folders and all(d.startswith("industry=") for d in folders) and listed.count() > 0

    out = str(tmp_path / "reports")
    table = documents.report_summary_append(spark, small, out_dir=out)
    before = _read(spark, small, "industry_reports.parquet")
    assert table.count() == before.count() + before.select("id").distinct().count()


def test_model_outputs(spark, small, tmp_path):
    out = str(tmp_path / "analysis")
    res = analysis.generate_analysis(spark, small, out_dir=out)
    log = _read(spark, out, "model_log")
    assert log.count() == res.filter("ready").count()
    assert _read(spark, out, "startups").filter(F.col("analytics_report") == analysis.NOT_READY).count() == \
        res.filter(~F.col("ready")).count()

    out = str(tmp_path / "vectors")
    decided = analysis.index_new_startups(spark, small, out_dir=out)
    vecs = _read(spark, out, "startup_vectors")
    assert vecs.count() == decided.filter(F.col("outcome") == "inserted").count()
    assert vecs.select(F.size("embedding")).distinct().collect()[0][0] == 384


def test_card_quarantine(spark, small, tmp_path):
    # A made-up page for the test: its second card lacks two spans.
    spans = ["Funding $1M", "Valuation: $5M", "Revenue $2M", "Growth 10%"]
    cards = "".join(f'<div class="recent-card-maping"><h4><a>{name}</a></h4>' + "".join(f"<span>{x}</span>" for x in some) + "</div>"
                    for name, some in (("Acme", spans), ("Bolt", spans[:2])))
    _read(spark, small, "listing_pages.parquet").limit(1).withColumns({"kind": F.lit("updates"), "html": F.lit(cards)}) \
        .write.parquet(str(tmp_path / "listing_pages.parquet"))
    good = pages.html_card_extract(spark, str(tmp_path), out_dir=str(tmp_path / "out")).collect()
    assert [(r.card_no, r.company, r.funding) for r in good] == [(1, "Acme", "$1M")]
    bad = _read(spark, str(tmp_path), "out", "cards").filter("not ok").collect()
    assert [(r.card_no, r.company) for r in bad] == [(2, "Bolt")]


def test_chunk_vectors_replace_whole_documents(spark, small, tmp_path):
    from dealsight.plans import documents as PD

    out = str(tmp_path / "chunks")
    nxt = {r.vec_id: (r.document_id, r.text, r.year) for r in analysis.upsert_chunk_vectors(spark, small, out_dir=out)
           .collect()}
    chunks = PD.summary_chunks(spark, small).collect()
    new_docs = {c.id for c in chunks}
    old = _read(spark, small, "vector_store.parquet").filter(F.col("corpus") == "report").collect()
    expected = {r.vec_id: (r.document_id, r.text, r.year) for r in old if r.document_id not in new_docs}
    expected.update({c.vec_id: (c.id, c.chunk, "2024") for c in chunks})
    assert nxt == expected
    assert _read(spark, out, "rejected").count() == 0
    again = analysis.upsert_chunk_vectors(spark, small, out_dir=str(tmp_path / "again"))
    assert {r.vec_id for r in again.collect()} == set(nxt)


def test_wrong_length_document_is_rejected_whole(spark):
    from dealsight.operators import vectors as VEC

    target = spark.createDataFrame(
        [("a_chunk_0", "a", "old a", "AI", "2023", [1.0, 0.0]), ("b_chunk_0", "b", "old b", "AI", "2023", [0.0, 1.0]),
         ("c_chunk_0", "c", "old c", "AI", "2023", [1.0, 1.0])],
        "vec_id string, document_id string, text string, industry string, year string, embedding array<float>")
    chunks = spark.createDataFrame(
        [("a", 0, "new a0", "AI", "2024", [0.5, 0.5]), ("a", 1, "new a1", "AI", "2024", [0.1, 0.9]),
         ("b", 0, "new b0", "AI", "2024", [0.5, 0.5]), ("b", 1, "bad b1", "AI", "2024", [0.1, 0.2, 0.3])],
        "document_id string, chunk_no int, chunk string, industry string, year string, embedding array<float>")
    nxt, rejected = VEC.upsert_chunk_vectors(target, chunks)
    assert sorted((r.vec_id, r.text) for r in nxt.collect()) == [
        ("a_chunk_0", "new a0"), ("a_chunk_1", "new a1"), ("b_chunk_0", "old b"), ("c_chunk_0", "old c")]
    assert [r.document_id for r in rejected.collect()] == ["b"]
