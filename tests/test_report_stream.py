"""Report pages read as a stream: a stop, a restart and repeated files give the same corpus as one batch."""

import os

from dealsight.operators import inference as INF
from dealsight.schemas import REPORT_PAGES
from dealsight.streaming.reports import index_report_pages
from helpers import spark_rows

# Made-up pages: A_1 has a section that runs over two pages, and one page without a URL.
PAGES = [("A_1", 1, "A", "AI", None, "# One\nfirst"), ("A_1", 2, "A", "AI", "u2", "goes on\n# Two\nsecond"),
         ("A_1", 4, "A", "AI", "u4", ""), ("B_x_2", 3, "B_x", None, "b", "plain"), ("C", 1, "C", "AI", "c", "# Only\nkept")]


def deliver(spark, folder, name, pages):
    spark.createDataFrame(pages, REPORT_PAGES).coalesce(1).write.parquet(os.path.join(str(folder), name))


def index(spark, folder, work, **options):
    rows = index_report_pages(spark, str(folder), str(work), files_per_batch=1, **options)
    return spark_rows(rows.select("vec_id", "document_id", "title", "industry", "year", "url", "text"))


def test_pages_in_any_order_give_the_corpus_of_one_batch(spark, tmp_path):
    deliver(spark, tmp_path / "whole", "all", PAGES)
    whole = index(spark, tmp_path / "whole", tmp_path / "work0")
    assert whole == sorted([
        ("A_1_chunk_0", "A_1", "A", "A", "2024", "u2", "# One\nfirst\n\ngoes on"),
        ("A_1_chunk_1", "A_1", "A", "A", "2024", "u2", "# Two\nsecond"),
        ("B_x_2_chunk_0", "B_x_2", "B_x", "B", "2024", "b", "plain"),
        ("C_chunk_0", "C", "C", "C", "2024", "c", "# Only\nkept")], key=repr)
    parts = tmp_path / "parts"
    deliver(spark, parts, "1", [PAGES[1], PAGES[4]])
    deliver(spark, parts, "2", [PAGES[2], PAGES[3]])
    first = index(spark, parts, tmp_path / "work1")
    assert [r[-1] for r in first if r[1] == "A_1"] == ["goes on", "# Two\nsecond"]
    deliver(spark, parts, "3", [PAGES[0], PAGES[1]])  # a late page, and one that came before
    deliver(spark, parts, "4", [PAGES[4]])
    assert index(spark, parts, tmp_path / "work1") == whole
    assert index(spark, parts, tmp_path / "work1") == whole


def test_a_batch_that_is_run_again_replaces_what_it_wrote(spark, tmp_path):
    deliver(spark, tmp_path / "pages", "1", PAGES[:2])
    before = index(spark, tmp_path / "pages", tmp_path / "work")
    # As after a failure between the last write and the commit: the batch has written, but counts as open.
    os.rename(tmp_path / "work" / "checkpoint" / "commits", tmp_path / "lost_commits")
    assert index(spark, tmp_path / "pages", tmp_path / "work") == before


def test_documents_can_be_indexed_by_their_summaries(spark, tmp_path):
    deliver(spark, tmp_path / "pages", "1", PAGES[3:])
    rows = index(spark, tmp_path / "pages", tmp_path / "work", summarizer=INF.report_summarizer)
    assert {r[1] for r in rows} == {"B_x_2", "C"} and len(rows) == 2 * len(INF.REPORT_SECTIONS)
