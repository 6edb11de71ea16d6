"""Stored web-search responses → result rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RESULTS = 10
RESPONSE_SCHEMA = "struct<items:array<struct<title:string,link:string,snippet:string>>>"


def flatten_results(responses: DataFrame, *keys: str) -> DataFrame:
    """One row per result item, at most the requested ``num`` (5 if NULL) and never more than ten.

    ``responses`` has ``keys``, ``num`` and ``body`` (the JSON response text). A body without items gives no row.
    """
    items = F.from_json(F.col("body"), RESPONSE_SCHEMA)["items"]
    n = F.least(F.coalesce(F.col("num"), F.lit(5)), F.lit(MAX_RESULTS))
    kept = F.when(n > 0, F.slice(F.coalesce(items, F.array()), 1, n)).otherwise(F.array())
    return responses.select(*keys, F.posexplode(kept).alias("i", "item")).select(
        *keys, (F.col("i") + 1).cast("int").alias("position"), F.col("item.title").alias("title"),
        F.col("item.link").alias("link"), F.col("item.snippet").alias("snippet"))


def news_digest(results: DataFrame, key: str = "startup_id") -> DataFrame:
    """One ``title: url`` line per result, in position order; missing fields are empty."""
    line = F.concat(F.coalesce("title", F.lit("")), F.lit(": "), F.coalesce("link", F.lit("")))
    gathered = F.array_sort(F.collect_list(F.struct(F.col("position").alias("p"), line.alias("l"))))
    return results.groupBy(key).agg(F.array_join(F.transform(gathered, lambda x: x["l"]), "\n").alias("news"))


def latest_news(responses: DataFrame) -> DataFrame:
    """Each startup's news digest from its latest stored search."""
    last = responses.groupBy("startup_id").agg(F.max(F.struct("searched_at", "search_id", "num", "body")).alias("_r"))
    return news_digest(flatten_results(last.select("startup_id", "_r.num", "_r.body"), "startup_id"))


def weekly_news(responses: DataFrame, startups: DataFrame, links: DataFrame) -> DataFrame:
    """Per investor and week: the articles that are new about the startups linked to them, one line each.

    An article is a link; for each startup it is news once, where the earliest search holds it first. Weeks begin on
    Monday. Lines are in order of startup, search and place.
    """
    found = flatten_results(responses, "startup_id", "searched_at", "search_id").filter(F.col("link") != "")
    first = found.groupBy("startup_id", "link").agg(
        F.min(F.struct("searched_at", "search_id", "position", "title")).alias("at"))
    line = F.concat("startup_name", F.lit(" - "), F.coalesce("at.title", F.lit("")), F.lit(": "), "link")
    news = first.join(startups.select("startup_id", "startup_name"), "startup_id").select(
        "startup_id", F.to_date(F.date_trunc("week", "at.searched_at")).alias("week"),
        F.struct("startup_id", "at.searched_at", "at.search_id", "at.position", line.alias("line")).alias("item"))
    return news.join(links.select("startup_id", "investor_id").distinct(), "startup_id").groupBy("investor_id", "week").agg(
        F.count(F.lit(1)).alias("articles"),
        F.array_join(F.transform(F.array_sort(F.collect_list("item")), lambda x: x["line"]), "\n").alias("digest"))
