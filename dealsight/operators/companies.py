"""Company ETL and competitor ranking.

Staging rows (all text) are refined into typed rows in US dollars, joined to the
organisation directory on the lower-cased name, reduced to one best row per
company and ranked within each industry.

Scale notes:

- "Best row per key" is a grouped ``min`` over a struct whose leading fields
  encode the sort order. It runs as a partial (map-side) aggregate, so a company
  that holds a third of all rows is reduced inside each task before the shuffle.
- Top n per industry is ``row_number() <= n`` over the industry; Spark plans a
  partial ``WindowGroupLimit`` before the exchange, so each task ships at most n
  rows per industry however skewed the industries are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..schemas import STAGING_COLUMNS
from ..session import stored

MERGED_COLUMNS = ["company", "short_description", "industry", "revenue", "employees", "emp_growth_percent", "city",
                  "country", "homepage_url", "linkedin_url", "cb_url", "updated_at"]

COMPETITOR_COLUMNS = ["industry", "company", "emp_growth_percent", "revenue", "short_description", "employees",
                      "city", "country", "homepage_url", "linkedin_url"]

# Tie-breakers after revenue and growth, ascending with NULLs last.
TIE_BREAK_COLUMNS = ["short_description", "employees", "city", "country", "homepage_url", "linkedin_url"]


def desc_nulls_last_key(col: str) -> list[Column]:
    """Struct fields that make ``min`` pick the largest value, NULLs last."""
    return [F.col(col).isNull(), -F.col(col)]


def asc_nulls_last_key(col: str) -> list[Column]:
    """Struct fields that make ``min`` pick the smallest value, NULLs last."""
    return [F.col(col).isNull(), F.col(col)]


def pick_first(df: DataFrame, keys: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the payload of the row that sorts first by ``order``.

    ``order`` is a list of struct fields compared left to right (build them with
    ``desc_nulls_last_key`` / ``asc_nulls_last_key``). Runs as a partial aggregate.
    """
    fields = [c.alias(f"_k{i}") for i, c in enumerate(order)] + [F.col(c).alias(c) for c in payload]
    best = F.min(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


# ---------------------------------------------------------------- trends

def company_trends(cards: DataFrame) -> DataFrame:
    """Per company and month: valuation, revenue and growth of its last card, and the change in revenue.

    ``revenue_ratio`` compares with the company's previous month that has cards. The last
    card of a month is found by a partial aggregate, so repeated cards change nothing.
    """
    last = F.max(F.struct("scraped_at", "seq", "valuation", "revenue", "growth")).alias("_c")
    months = cards.filter(F.col("company").isNotNull()) \
        .groupBy(F.lower("company").alias("company_key"), F.trunc("scraped_at", "month").alias("month")).agg(last) \
        .select("company_key", "month", P.funding_to_usd(F.col("_c.valuation")).alias("valuation_usd"),
                P.revenue_to_usd(F.col("_c.revenue")).alias("revenue_usd"),
                P.growth_value(F.col("_c.growth")).cast("double").alias("growth"))
    before = F.lag("revenue_usd").over(Window.partitionBy("company_key").orderBy("month"))
    return months.withColumn("_before", before) \
        .withColumn("revenue_ratio", F.when(F.col("_before") != 0, F.col("revenue_usd") / F.col("_before"))) \
        .drop("_before")


def latest_valuations(cards: DataFrame) -> DataFrame:
    """Per company_key: the valuation in US dollars of the last month that has one."""
    months = company_trends(cards).filter(F.col("valuation_usd").isNotNull())
    return months.groupBy("company_key").agg(F.max(F.struct("month", "valuation_usd")).alias("_m")) \
        .select("company_key", "_m.valuation_usd")


# ---------------------------------------------------------------- refine

def refine_companies(staging: DataFrame) -> DataFrame:
    """Staging text → typed company row in US dollars; bad values become NULL, no row is dropped."""
    return staging.select(
        P.rank_value(F.col("rank")).alias("rank"),
        "company", "city", "country",
        P.funding_to_usd(F.col("funding")).alias("funding"),
        "industry",
        P.employees_value(F.col("employees")).alias("employees"),
        P.revenue_to_usd(F.col("revenue")).alias("revenue"),
        P.growth_value(F.col("emp_growth_percent")).alias("emp_growth_percent"),
    )


def refined_increment(new_refined: DataFrame, existing_refined: DataFrame) -> DataFrame:
    """Distinct refined rows not yet in the existing table, comparing all columns with NULL equal to NULL.

    ``subtract`` is SQL ``EXCEPT DISTINCT``: Catalyst plans it as a null-safe anti
    join plus a distinct, both hash-partitioned on the whole row.
    """
    return new_refined.subtract(existing_refined)


# ---------------------------------------------------------------- merged view

def company_merged(refined: DataFrame, directory: DataFrame) -> DataFrame:
    """Distinct refined rows joined many-to-many to directory rows on lower-cased name."""
    r = refined.distinct().withColumn("_key", F.lower("company"))
    o = directory.select(F.lower("name").alias("_key"), "short_description", "homepage_url", "linkedin_url",
                         "cb_url", "updated_at")
    return r.join(o, "_key", "inner").select(*MERGED_COLUMNS)


def best_candidates(refined: DataFrame) -> DataFrame:
    """Distinct refined rows that can still be the best row of their (industry, company).

    All rows of one company share its join key, so only rows reaching the
    company's best (revenue, growth) can win after the directory join. Reducing
    versions before the join keeps the many-to-many join small. The per-company
    best key is a partial aggregate whose small result is joined back (broadcast
    when adaptive execution measures it small); repeats are removed afterwards,
    on the reduced rows only.
    """
    r = refined.filter(F.col("industry").isNotNull())
    key = F.struct(F.col("revenue").isNull().alias("a"), F.coalesce(-F.col("revenue"), F.lit(0.0)).alias("b"),
                   F.col("emp_growth_percent").isNull().alias("c"),
                   F.coalesce(-F.col("emp_growth_percent"), F.lit(0.0)).alias("d"))
    keyed = r.withColumn("_key", key)
    best = keyed.groupBy("industry", "company").agg(F.min("_key").alias("_best"))
    return keyed.join(best, ["industry", "company"]).filter(F.col("_key") == F.col("_best")) \
        .drop("_key", "_best")


def best_row_per_company(merged: DataFrame) -> DataFrame:
    """One merged row per exact (industry, company): highest revenue, then growth, NULLs last."""
    order = desc_nulls_last_key("revenue") + desc_nulls_last_key("emp_growth_percent")
    for c in TIE_BREAK_COLUMNS:
        order += asc_nulls_last_key(c)
    payload = [c for c in COMPETITOR_COLUMNS if c not in ("industry", "company")]
    return pick_first(merged.filter(F.col("industry").isNotNull()), ["industry", "company"], order, payload) \
        .select(*COMPETITOR_COLUMNS)


def competitor_order(nulls_first: bool = False) -> list[Column]:
    """Ranking within an industry: revenue, growth (descending, NULLs last unless ``nulls_first``), company, tie-breakers."""
    down = Column.desc_nulls_first if nulls_first else Column.desc_nulls_last
    return [down(F.col("revenue")), down(F.col("emp_growth_percent")), F.col("company").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in TIE_BREAK_COLUMNS]


def top_competitors(best_rows: DataFrame, n: int | Column = 10, nulls_first: bool = False) -> DataFrame:
    """The top ``n`` companies of every industry, numbered by ``position`` from 1."""
    w = Window.partitionBy("industry").orderBy(*competitor_order(nulls_first))
    ranked = best_rows.withColumn("position", F.row_number().over(w))
    return ranked.filter(F.col("position") <= n).select("industry", "position", *COMPETITOR_COLUMNS[1:])


def city_distribution(top: DataFrame) -> DataFrame:
    """Count the top competitors of each industry by exact, non-empty city."""
    return top.filter(F.col("city").isNotNull() & (F.col("city") != "")) \
        .groupBy("industry", "city").agg(F.count(F.lit(1)).alias("companies"))


# ---------------------------------------------------------------- company updates

def latest_cards(cards: DataFrame) -> DataFrame:
    """Per lower-cased company, the card with the largest seq (copies of a seq are identical)."""
    latest = F.max(F.struct("seq", "funding", "revenue", "growth")).alias("_c")
    return cards.filter(F.col("company").isNotNull()) \
        .groupBy(F.lower("company").alias("name_key")).agg(latest) \
        .select("name_key", "_c.seq", "_c.funding", "_c.revenue", "_c.growth")


def resolve_company(names: DataFrame, merged: DataFrame, directory: DataFrame) -> DataFrame:
    """Resolve each ``name_key`` to one US company row: the merged view first, then the directory.

    Every output column comes from one whole row of one source, never mixed.
    """
    view_order = desc_nulls_last_key("revenue") + desc_nulls_last_key("emp_growth_percent")
    # The last two keys only make the pick deterministic when all earlier keys tie.
    for c in ("short_description", "employees", "city", "company", "industry"):
        view_order += asc_nulls_last_key(c)
    # Only rows whose lower-cased name is asked for matter; the semi-joins restrict
    # both sources to those keys before any ranking.
    keys = names.select("name_key").distinct()
    view_hits = pick_first(
        merged.filter(F.col("country") == "USA").withColumn("name_key", F.lower("company"))
        .join(keys, "name_key", "left_semi"),
        ["name_key"], view_order, ["company", "city", "country", "industry", "employees"])
    dir_order = desc_nulls_last_key("_t") + asc_nulls_last_key("name") + asc_nulls_last_key("city")
    dir_hits = pick_first(
        directory.filter(F.col("country_code") == "USA")
        .withColumn("name_key", F.lower("name")).join(keys, "name_key", "left_semi")
        .withColumn("_t", F.unix_micros(F.to_timestamp(F.col("updated_at")))),
        ["name_key"], dir_order, ["name", "city", "country_code"])
    v = view_hits.select("name_key", *[F.col(c).alias(f"v_{c}") for c in
                                       ["company", "city", "country", "industry", "employees"]],
                         F.lit(True).alias("v_hit"))
    d = dir_hits.select("name_key", F.col("name").alias("d_company"), F.col("city").alias("d_city"),
                        F.col("country_code").alias("d_country"), F.lit(True).alias("d_hit"))
    joined = names.join(v, "name_key", "left").join(d, "name_key", "left")
    from_view = F.col("v_hit").isNotNull()
    from_dir = F.col("d_hit").isNotNull()

    def pick(view_col: Column, dir_col: Column) -> Column:
        return F.when(from_view, view_col).when(from_dir, dir_col)

    return joined.select(
        "name_key",
        F.when(from_view, F.lit("view")).when(from_dir, F.lit("directory")).alias("source"),
        pick(F.col("v_company"), F.col("d_company")).alias("company"),
        pick(F.col("v_city"), F.col("d_city")).alias("city"),
        pick(F.col("v_country"), F.col("d_country")).alias("country"),
        pick(F.col("v_industry"), F.lit(None).cast("string")).alias("industry"),
        pick(F.col("v_employees"), F.lit(None).cast("long")).alias("employees"),
    )


def classify_updates(staging: DataFrame, cards: DataFrame, merged: DataFrame, directory: DataFrame) -> DataFrame:
    """Per lower-cased company of the batch: its latest card, resolution and action.

    ``action`` is ``updated`` (resolved and staged), ``inserted_view`` or
    ``inserted_directory`` (resolved, not staged) or ``skipped`` (not resolved).
    """
    changes = stored(latest_cards(cards), "latest_cards")  # one row per company, read by several joins
    resolved = resolve_company(changes.select("name_key"), merged, directory)
    staged_keys = staging.select(F.lower("company").alias("name_key")).filter(F.col("name_key").isNotNull()) \
        .distinct().withColumn("staged", F.lit(True))
    out = changes.join(resolved, "name_key", "left").join(staged_keys, "name_key", "left")
    action = F.when(F.col("source").isNull(), "skipped") \
        .when(F.col("staged").isNotNull(), "updated") \
        .when(F.col("source") == "view", "inserted_view").otherwise("inserted_directory")
    return out.withColumn("action", action)


def apply_company_updates(staging: DataFrame, actions: DataFrame) -> DataFrame:
    """Next staging table from ``classify_updates`` output.

    Updated keys overwrite funding, revenue and growth on every staging row with
    that lower-cased company (NULL overwrites too); inserted keys add one row.
    """
    staging = staging.select(*STAGING_COLUMNS)
    upd = actions.filter(F.col("action") == "updated") \
        .select("name_key", F.col("funding").alias("_f"), F.col("revenue").alias("_r"),
                F.col("growth").alias("_g"), F.lit(True).alias("_hit"))
    hit = F.col("_hit").isNotNull()
    replaced = {"funding": "_f", "revenue": "_r", "emp_growth_percent": "_g"}
    updated = staging.withColumn("name_key", F.lower("company")).join(upd, "name_key", "left").select(
        *[F.when(hit, F.col(replaced[c])).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c)
          for c in STAGING_COLUMNS])
    inserted = actions.filter(F.col("action").startswith("inserted")).select(
        F.lit(None).cast("string").alias("rank"), "company", "city", "country", "funding", "industry",
        F.col("employees").cast("string").alias("employees"), "revenue",
        F.col("growth").alias("emp_growth_percent"))
    return updated.unionByName(inserted)


def upsert_company_updates(staging: DataFrame, cards: DataFrame, merged: DataFrame,
                           directory: DataFrame) -> DataFrame:
    """Apply one batch of update cards to staging: update staged, insert resolvable, skip the rest."""
    return apply_company_updates(staging, classify_updates(staging, cards, merged, directory))


def run_outcome_counts(actions: DataFrame, cards: DataFrame) -> DataFrame:
    """Count distinct companies per action, plus cards without a company as ``invalid``."""
    per_action = actions.groupBy(F.col("action").alias("outcome")).agg(F.count(F.lit(1)).alias("count"))
    # A re-delivered copy carries the same seq: it is the same card and counts once.
    invalid = cards.filter(F.col("company").isNull()).agg(F.countDistinct("seq").alias("count")) \
        .filter(F.col("count") > 0).select(F.lit("invalid").alias("outcome"), "count")
    return per_action.unionByName(invalid).select(F.lit("company_update").alias("stage"), "outcome", "count")
