"""What investors see: news on their startups, startup pages and how startups are valued."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import companies as C
from ..operators import matches as M
from ..operators import startups as ST
from ..sources import search as SRCH
from ..tables import Tables
from . import companies


def search_results_flatten(spark: SparkSession, root: str) -> DataFrame:
    """The title, link and snippet of every used result of the stored web searches."""
    return SRCH.flatten_results(Tables(spark, root).search_responses, "search_id", "startup_id")


def news_digest(spark: SparkSession, root: str) -> DataFrame:
    """Each startup's news from its latest stored search."""
    return SRCH.latest_news(Tables(spark, root).search_responses)


def weekly_investor_news(spark: SparkSession, root: str) -> DataFrame:
    """A digest for every investor and week with new articles about their startups."""
    t = Tables(spark, root)
    return SRCH.weekly_news(t.search_responses, t.startups, t.deal_links)


def startup_pages(spark: SparkSession, root: str) -> DataFrame:
    """The detail page of every startup as display text."""
    return ST.startup_pages(Tables(spark, root).startups, companies.best_row_per_company(spark, root))


def valuation_check(spark: SparkSession, root: str) -> DataFrame:
    """Where every startup's pre-money valuation stands among the listed companies of its industry."""
    t = Tables(spark, root)
    return ST.valuation_check(t.startups, C.latest_valuations(t.update_cards), t.staged_listings)


def investor_matches(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` startups to recommend to every investor: closest to those they funded, and not linked to them yet."""
    t = Tables(spark, root)
    return M.investor_matches(t.deal_links, t.startups, t.vector_store, n)


INVESTOR_MATCHES_SQL = (
    "WITH v AS (SELECT startup_name, embedding::DOUBLE[] AS e FROM vector_store WHERE corpus = 'startup' AND len(embedding) = 384 "
    "AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0 AND list_dot_product(embedding, embedding) > 0), "
    "u AS (SELECT startup_id, list_transform(e, lambda x: x / sqrt(list_dot_product(e, e))) AS e "
    "FROM (SELECT DISTINCT startup_id, startup_name FROM startups) JOIN v USING (startup_name)), "
    "f AS (SELECT DISTINCT investor_id, startup_id FROM deal_links WHERE status = 'Funded' AND investor_id IS NOT NULL), "
    "x AS (SELECT investor_id, i, sum(e[i]) AS value FROM f JOIN u USING (startup_id), range(1, 385) t(i) GROUP BY ALL), "
    "p AS (SELECT investor_id, list(value ORDER BY i) AS e FROM x GROUP BY 1), "
    "s AS (SELECT investor_id, startup_id, round(max(list_cosine_similarity(p.e, u.e)), 6) AS score FROM p, u "
    "WHERE list_dot_product(p.e, p.e) > 0 GROUP BY ALL), "
    "c AS (SELECT * FROM s ANTI JOIN deal_links USING (investor_id, startup_id)) "
    "SELECT investor_id, CAST(row_number() OVER (PARTITION BY investor_id ORDER BY score DESC, startup_id) AS INT) AS rank, "
    "startup_id, score FROM c QUALIFY rank <= 10")

VALUATION_CHECK_SQL = (
    f"WITH t AS ({companies.COMPANY_TRENDS_SQL}), "
    "v AS (SELECT company_key, arg_max(valuation_usd, month) AS value FROM t WHERE valuation_usd IS NOT NULL GROUP BY 1), "
    "i AS (SELECT DISTINCT lower(company) AS company_key, lower(trim(industry)) AS industry FROM staged_listings "
    "WHERE trim(industry) <> ''), p AS (SELECT industry, value FROM i JOIN v USING (company_key)), "
    "s AS (SELECT startup_id, pre_money_valuation AS own, lower(trim(CASE industry WHEN 'Renewable Energy' "
    "THEN 'Renewable Ener...' ELSE industry END)) AS industry FROM startups) "
    "SELECT startup_id, count(value) AS peers, median(value) AS median_valuation, "
    "CASE WHEN NOT isnan(any_value(own)) THEN avg(CASE WHEN value < own THEN 1.0 WHEN value IS NOT NULL THEN 0.0 END) END "
    "AS share_below FROM s LEFT JOIN p USING (industry) GROUP BY startup_id")
