"""Stored-page extraction on hand-built pages with malformed markup."""

from pyspark.sql import functions as F

from dealsight.functions import html as H
from dealsight.plans import pages as PL
from dealsight.sources import pages as PG

ROW = "<tr><td>{r}</td><td>{c}</td><td>City</td><td>USA</td><td>$1M</td><td>{i}</td><td>5</td><td>$2M</td><td>3%"

LISTING = (
    "<html><head><title>List</title><script>var t='</p>';</script></head><body><nav>Home &middot; x</nav>"
    "<table class='other'><tbody><tr><td>not this one</td></tr></tbody></table>"
    "<table class='big cstm-table'><thead><tr><th>Rank</th></tr></thead><tbody>\n"
    + ROW.format(r="1", c="<a href='/company/Acme_Labs'>Acme Labs</a>", i="<a href='/industry/AI'>AI</a>")
    + "</td></tr>\n"
    + ROW.format(r=" 2 ", c="<a href='/company/'> Bare &amp; Co </a>", i="<a href='#'>Fin&nbsp;tech</a>")
    # the next row has no closing td / tr tags
    + "\n" + ROW.format(r="3", c="<a href='/company/Zeta_%C3%A9'>Z</a>", i="Retail ")
    + "\n<tr><td>short row</td></tr>"
    "</tbody></table><ul class='pagination x'><li><a>&laquo;</a></li><li><a>7</a></li><li><a> 12 </a></li>"
    "<li><a>…</a></li><li><a>Next</a></li></ul></body></html>"
)

UPDATES = (
    "<html><body><div class='recent-card-maping'><h4><a href='/company/A'> Alpha </a></h4>"
    "<span>\n Funding $3K </span><span>Valuation:  </span><span>Revenue $8&amp;K</span><span> Growth 4% </span></div>"
    "<div class='recent-card-maping'><h4><a>Beta</a></h4><span>Funding $1</span><span>Revenue $2</span></div>"
    "<div class='recent-card-maping'><h4>No link</h4><span>a</span><span>b</span><span>c</span><span>d</span></div>"
    "</body></html>"
)


def _pages(spark):
    rows = [(1, 9, "listing", 1, LISTING), (2, 9, "listing", 2, LISTING), (3, 9, "listing", 3, "<html>Error</html>"),
            (4, 10, "updates", 1, UPDATES)]
    return spark.createDataFrame(rows, "page_id long, crawl_id long, kind string, page_no int, html string")


def test_listing_rows_and_slugs(spark):
    pages = _pages(spark).filter(F.col("page_id") == 1)
    parsed = PG.parse_pages(pages)
    rows = PL.listing_rows(parsed).orderBy("row_no").collect()
    assert [(r.row_no, r.rank, r.company, r.industry, r.emp_growth_percent) for r in rows] == [
        (1, "1", "Acme Labs", "AI", "3%"),
        (2, "2", "Bare & Co", "Fin\xa0tech", "3%"),
        (3, "3", "Zeta %C3%A9", "Retail", "3%"),
    ]


def test_duplicate_pages_and_stages(spark):
    pages = _pages(spark)
    parsed = PG.parse_pages(pages)
    assert sorted(r.page_id for r in PL.kept_pages(parsed).collect()) == [1]
    stages = {r.page_id: (r.stage, r.error, r.kept) for r in PL.page_stages(parsed).collect()}
    assert stages == {1: ("done", None, True), 2: ("done", None, True), 3: ("table", "no table", False),
                      4: ("done", None, True)}


def test_cards():
    cards = H.update_cards(H.parse(UPDATES))
    assert [c["ok"] for c in cards] == [True, False, False]
    assert (cards[0]["company"], cards[0]["funding"], cards[0]["valuation"], cards[0]["revenue"],
            cards[0]["growth"]) == ("Alpha", "$3K", "Valuation:", "$8&K", "4%")


def test_pagination_labels():
    assert H.pagination_labels(H.parse(LISTING)) == ["«", "7", "12", "…", "Next"]


def test_page_text_drops_scripts_and_joins_pieces():
    html = ("<html><head><title> A &amp; B </title><style>p{}</style></head><body><script>x='</p>'</script>"
            "<p>a</p><p>b</p><!-- c --><div>d \n e<br>f &#233;</div><p>unclosed<span>g</body></html>")
    assert H.page_text(html) == ("A & B", "abd ef éunclosedg")
    assert H.page_text("<p>no body</p><title>T</title>") == ("T", "no bodyT")


def test_initial_load_end_to_end(spark, tmp_path):
    """Pages → staging CSV → refined → merged view, with a repeated page and an error page."""
    rows = [(1, 9, "listing", 1, "https://x/1", "2025-03-04 05:00:00", LISTING),
            (2, 9, "listing", 2, "https://x/2", "2025-03-04 05:01:00", LISTING),
            (3, 9, "listing", 3, "https://x/3", "2025-03-04 05:02:00", "<html>Error</html>")]
    pages = spark.createDataFrame(rows, "page_id long, crawl_id long, kind string, page_no int, url string, "
                                        "fetched_at string, html string") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    directory = spark.createDataFrame(
        [("ACME LABS", "d1", None, None, None, "2025-01-01 00:00:00", "Austin", "USA"),
         ("acme labs", "d2", None, None, None, "2025-01-01 00:00:00", None, "usa")],
        "name string, short_description string, homepage_url string, linkedin_url string, cb_url string, "
        "updated_at string, city string, country_code string").withColumn("updated_at",
                                                                          F.col("updated_at").cast("timestamp_ntz"))
    root = tmp_path / "tables"
    pages.write.parquet(str(root / "listing_pages.parquet"))
    directory.write.parquet(str(root / "org_directory.parquet"))
    view = PL.company_initial_load(spark, str(root), out_dir=str(tmp_path / "out"))
    got = sorted((r.company, r.short_description, r.revenue, r.emp_growth_percent) for r in view.collect())
    assert got == [("Acme Labs", "d1", 2e6, 3.0), ("Acme Labs", "d2", 2e6, 3.0)]
    quarantined = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert [r.page_id for r in quarantined] == [3]
    staged = spark.read.option("header", "true").csv(str(tmp_path / "out" / "staging_csv"))
    assert staged.count() == 3 and set(staged.columns) >= {"load_date", "page_range"}
