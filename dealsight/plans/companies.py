"""Company jobs over a folder of tables: parse, merge, rank and update companies.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import formats as FMT
from ..functions import parsing as P
from ..operators import companies as C
from ..schemas import STAGING_COLUMNS
from ..session import stored
from ..tables import Tables


def staging(spark: SparkSession, root: str) -> DataFrame:
    """The nine staging text columns of ``staged_listings``."""
    return Tables(spark, root).staged_listings.select(*STAGING_COLUMNS)


def refined(spark: SparkSession, root: str) -> DataFrame:
    """Every staging row as a typed company row, repeats kept."""
    return C.refine_companies(staging(spark, root))


def merged_view(spark: SparkSession, root: str) -> DataFrame:
    """The merged company view over the distinct refined rows and the directory."""
    return C.company_merged(refined(spark, root), Tables(spark, root).org_directory)


def refine_companies(spark: SparkSession, root: str) -> DataFrame:
    """Typed company rows in US dollars; bad values become NULL, no row is dropped."""
    return refined(spark, root)


def funding_to_usd(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct funding text with its value in US dollars."""
    f = Tables(spark, root).staged_listings.select("funding").filter(F.col("funding").isNotNull()).distinct()
    return f.select("funding", P.funding_to_usd(F.col("funding")).alias("funding_usd"))


def revenue_to_usd(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct revenue text with its value in US dollars (dollar amounts only)."""
    r = Tables(spark, root).staged_listings.select("revenue").filter(F.col("revenue").isNotNull()).distinct()
    return r.select("revenue", P.revenue_to_usd(F.col("revenue")).alias("revenue_usd"))


def lenient_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (rank, employees, growth) text triple with its parsed numbers."""
    t = Tables(spark, root).staged_listings.select("rank", "employees", "emp_growth_percent").distinct()
    return t.select("rank", "employees", "emp_growth_percent",
                    P.rank_value(F.col("rank")).alias("rank_value"),
                    P.employees_value(F.col("employees")).alias("employees_value"),
                    P.growth_value(F.col("emp_growth_percent")).alias("growth_value"))


def refined_increment(spark: SparkSession, root: str) -> DataFrame:
    """Refined rows the latest load adds to a table refined from all earlier loads."""
    listings = Tables(spark, root).staged_listings
    latest = listings.agg(F.max("load_date").alias("_latest"))
    earlier = listings.join(latest, F.col("load_date") < F.col("_latest"), "left_semi")
    existing = C.refine_companies(earlier.select(*STAGING_COLUMNS)).distinct()
    return C.refined_increment(C.refine_companies(listings.select(*STAGING_COLUMNS)), existing)


def company_merged(spark: SparkSession, root: str) -> DataFrame:
    """Refined companies joined to the organisation directory on lower-cased name."""
    return merged_view(spark, root)


def best_row_per_company(spark: SparkSession, root: str) -> DataFrame:
    """One merged row per (industry, company): highest revenue, then growth.

    Company versions that cannot win are dropped before the directory join.
    """
    candidates = C.best_candidates(refined(spark, root))
    return C.best_row_per_company(C.company_merged(candidates, Tables(spark, root).org_directory))


def top_competitors(spark: SparkSession, root: str, n: int = 10, nulls_first: bool = False) -> DataFrame:
    """The top ``n`` companies of every industry by revenue, then growth; unknown values last, or first if so asked."""
    return C.top_competitors(best_row_per_company(spark, root), n, nulls_first)


def city_distribution(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Count the top ``n`` competitors of each industry by city."""
    return C.city_distribution(top_competitors(spark, root, n))


def display_formats(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Display strings for revenue, growth and employees of the top competitors."""
    top = top_competitors(spark, root, n)
    return top.select("industry", "position",
                      FMT.money_display(F.col("revenue")).alias("revenue_display"),
                      FMT.percent_display(F.col("emp_growth_percent")).alias("growth_display"),
                      FMT.count_display(F.col("employees")).alias("employees_display"))


def resolve_company(spark: SparkSession, root: str) -> DataFrame:
    """Resolve each lower-cased company of the update cards to one US company row."""
    t = Tables(spark, root)
    names = t.update_cards.select(F.lower("company").alias("name_key")).filter(F.col("name_key").isNotNull()) \
        .distinct()
    return C.resolve_company(names, merged_view(spark, root), t.org_directory)


def _update_actions(spark: SparkSession, root: str) -> DataFrame:
    """What each company's latest card does, worked out once and stored, as several results follow from it."""
    t = Tables(spark, root)
    return stored(C.classify_updates(staging(spark, root), t.update_cards, merged_view(spark, root), t.org_directory),
                  "update_actions")


def upsert_company_updates(spark: SparkSession, root: str) -> DataFrame:
    """Staging after applying all update cards as one batch."""
    return C.apply_company_updates(staging(spark, root), _update_actions(spark, root))


def run_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """What one update run over all cards did: updated, inserted, skipped and invalid counts."""
    return C.run_outcome_counts(_update_actions(spark, root), Tables(spark, root).update_cards)


def company_trends(spark: SparkSession, root: str) -> DataFrame:
    """Every company's valuation, revenue and growth month by month."""
    return C.company_trends(Tables(spark, root).update_cards)


# ---------------------------------------------------------------- DuckDB reference SQL
# Each constant states in plain SQL what the job of the same name returns; tests
# run it with DuckDB over the same tables and compare.

_NUM = "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'"
_DEC = "'[+-]?[0-9]+(\\.[0-9]+)?'"


def _money_sql(col: str, prefixes: list[tuple[str, str]]) -> str:
    pre = "CASE " + " ".join(f"WHEN starts_with(upper({col}), '{p}') THEN '{p}'" for p, _ in prefixes) + " END"
    rate = "CASE " + " ".join(f"WHEN starts_with(upper({col}), '{p}') THEN {r}::DOUBLE" for p, r in prefixes) + " END"
    scale = f"CASE right(upper({col}), 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 END"
    body = (f"CASE WHEN {pre} IS NULL THEN {col} WHEN {scale} IS NOT NULL "
            f"THEN replace(replace({col}, {pre}, ''), right(upper({col}), 1), '') ELSE replace({col}, {pre}, '') END")
    value = f"CASE WHEN regexp_full_match({body}, {_NUM}) THEN TRY_CAST({body} AS DOUBLE) END"
    return (f"CASE WHEN {pre} IS NULL THEN {value} WHEN {scale} IS NOT NULL THEN {value} * {scale} * {rate} "
            f"ELSE {value} * {rate} END")


def _int_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, {_DEC}) "
            f"THEN TRY_CAST(round(TRY_CAST({col} AS DECIMAL(38,10)), 0) AS BIGINT) END")


FUNDING_SQL = _money_sql("funding", [("$", "1.0"), ("€", "1.1"), ("CA$", "0.73"), ("CN¥", "0.14")])
REVENUE_SQL = _money_sql("revenue", [("$", "1.0")])
GROWTH_SQL = (f"CASE WHEN regexp_full_match(replace(emp_growth_percent, '%', ''), {_DEC}) "
              f"THEN TRY_CAST(replace(emp_growth_percent, '%', '') AS DOUBLE) END")

REFINED_SELECT_SQL = (f"SELECT {_int_sql('rank')} AS rank, company, city, country, {FUNDING_SQL} AS funding, industry, "
                      f"{_int_sql('employees')} AS employees, {REVENUE_SQL} AS revenue, "
                      f"{GROWTH_SQL} AS emp_growth_percent FROM staged_listings")

FUNDING_TO_USD_SQL = (f"SELECT funding, {FUNDING_SQL} AS funding_usd "
                      "FROM (SELECT DISTINCT funding FROM staged_listings WHERE funding IS NOT NULL)")
REVENUE_TO_USD_SQL = (f"SELECT revenue, {REVENUE_SQL} AS revenue_usd "
                      "FROM (SELECT DISTINCT revenue FROM staged_listings WHERE revenue IS NOT NULL)")
LENIENT_NUMBERS_SQL = (f"SELECT rank, employees, emp_growth_percent, {_int_sql('rank')} AS rank_value, "
                       f"{_int_sql('employees')} AS employees_value, {GROWTH_SQL} AS growth_value "
                       "FROM (SELECT DISTINCT rank, employees, emp_growth_percent FROM staged_listings)")
REFINE_COMPANIES_SQL = REFINED_SELECT_SQL
COMPANY_TRENDS_SQL = (
    "WITH last AS (SELECT lower(company) AS company_key, CAST(date_trunc('month', scraped_at) AS DATE) AS month, "
    "valuation AS funding, revenue, growth AS emp_growth_percent FROM update_cards WHERE company IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY lower(company), "
    "date_trunc('month', scraped_at) ORDER BY scraped_at DESC, seq DESC) = 1), "
    f"v AS (SELECT company_key, month, {FUNDING_SQL} AS valuation_usd, {REVENUE_SQL} AS revenue_usd, "
    f"{GROWTH_SQL} AS growth FROM last) "
    "SELECT *, revenue_usd / nullif(lag(revenue_usd) OVER (PARTITION BY company_key ORDER BY month), 0) "
    "AS revenue_ratio FROM v")

REFINED_INCREMENT_SQL = (
    f"WITH all_rows AS ({REFINED_SELECT_SQL}), "
    f"earlier AS ({REFINED_SELECT_SQL} WHERE load_date < (SELECT max(load_date) FROM staged_listings)) "
    "SELECT * FROM all_rows EXCEPT SELECT * FROM earlier")

COMPANY_MERGED_SQL = (
    f"WITH r AS (SELECT DISTINCT * FROM ({REFINED_SELECT_SQL})) "
    "SELECT r.company, o.short_description, r.industry, r.revenue, r.employees, r.emp_growth_percent, r.city, "
    "r.country, o.homepage_url, o.linkedin_url, o.cb_url, o.updated_at "
    "FROM r JOIN org_directory o ON lower(r.company) = lower(o.name)")

BEST_ROW_PER_COMPANY_SQL = (
    f"WITH m AS ({COMPANY_MERGED_SQL}) "
    "SELECT industry, company, emp_growth_percent, revenue, short_description, employees, city, country, "
    "homepage_url, linkedin_url FROM ("
    "SELECT *, row_number() OVER (PARTITION BY industry, company ORDER BY revenue DESC NULLS LAST, "
    "emp_growth_percent DESC NULLS LAST, short_description ASC NULLS LAST, employees ASC NULLS LAST, "
    "city ASC NULLS LAST, country ASC NULLS LAST, homepage_url ASC NULLS LAST, linkedin_url ASC NULLS LAST) AS rn "
    "FROM m WHERE industry IS NOT NULL) WHERE rn = 1")

_TOP_RANKED_SQL = (
    f"WITH b AS ({BEST_ROW_PER_COMPANY_SQL}) "
    "SELECT industry, CAST(row_number() OVER (PARTITION BY industry ORDER BY revenue DESC NULLS LAST, "
    "emp_growth_percent DESC NULLS LAST, company ASC, short_description ASC NULLS LAST, employees ASC NULLS LAST, "
    "city ASC NULLS LAST, country ASC NULLS LAST, homepage_url ASC NULLS LAST, linkedin_url ASC NULLS LAST) AS INT) "
    "AS position, company, emp_growth_percent, revenue, short_description, employees, city, country, homepage_url, "
    "linkedin_url FROM b")

TOP_COMPETITORS_SQL = f"SELECT * FROM ({_TOP_RANKED_SQL}) WHERE position <= 10"

CITY_DISTRIBUTION_SQL = (f"SELECT industry, city, count(*) AS companies FROM ({TOP_COMPETITORS_SQL}) "
                         "WHERE city IS NOT NULL AND city <> '' GROUP BY industry, city")

DISPLAY_FORMATS_SQL = (
    "SELECT industry, position, "
    "CASE WHEN revenue IS NULL OR revenue = 0 THEN 'N/A' ELSE '$' || format('{:,.2f}', revenue) END AS revenue_display, "
    "CASE WHEN emp_growth_percent IS NULL OR emp_growth_percent = 0 THEN 'N/A' "
    "ELSE format('{:.1f}', emp_growth_percent) || '%' END AS growth_display, "
    "CASE WHEN employees IS NULL OR employees = 0 THEN 'N/A' ELSE format('{:,}', employees) END AS employees_display "
    f"FROM ({TOP_COMPETITORS_SQL})")


# ---------------------------------------------------------------- startup competitor analytics

def startup_competitors(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Every startup with the top ten companies of its industry."""
    from ..operators import startups as ST

    return ST.startup_competitors(Tables(spark, root).startups, best_row_per_company(spark, root), n)


def competitor_series(spark: SparkSession, root: str) -> DataFrame:
    """Chart-ready competitor arrays for every startup."""
    from ..operators import startups as ST

    return ST.competitor_series(startup_competitors(spark, root))


def series_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Stored competitor chart series read back from JSON text."""
    from ..operators import startups as ST

    s = Tables(spark, root).startups.filter(F.col("competitor_visualizations").isNotNull())
    return s.select("startup_id", ST.series_from_json(F.col("competitor_visualizations")).alias("s")) \
        .select("startup_id", "s.valid", "s.companies", "s.revenue", "s.growth")


def industry_competitors_route(spark: SparkSession, root: str) -> DataFrame:
    """Answer every competitor request in the log with display strings and city counts."""
    from ..operators import startups as ST
    from ..sources import requests as RQ

    reqs = RQ.route_bodies(Tables(spark, root).api_requests, RQ.COMPETITORS) \
        .select("request_id", "industry", F.coalesce(F.col("limit"), F.lit(5)).alias("limit"))
    top = reqs.agg(F.max("limit").alias("m")).first()["m"]
    return ST.competitors_route(reqs, best_row_per_company(spark, root), int(top or 0))

STARTUP_COMPETITOR_ARRAYS_SQL = (
    f"WITH t AS ({_TOP_RANKED_SQL}), l AS (SELECT industry, list({{'company': company, 'industry': industry, "
    "'emp_growth_percent': emp_growth_percent, 'revenue': revenue, 'short_description': short_description} "
    "ORDER BY position) AS competitors FROM t WHERE position <= 10 GROUP BY industry), "
    "s AS (SELECT startup_id, CASE WHEN coalesce(startup_name, '') <> '' AND coalesce(industry, '') <> '' THEN "
    "CASE WHEN industry = 'Renewable Energy' THEN 'Renewable Ener...' ELSE industry END END AS k FROM startups) ")

COMPETITOR_SERIES_SQL = (
    STARTUP_COMPETITOR_ARRAYS_SQL +
    "SELECT startup_id, list_transform(competitors, lambda x: coalesce(x.company, 'None')) AS companies, "
    "list_transform(competitors, lambda x: coalesce(x.revenue, 0.0)) AS revenue, "
    "list_transform(competitors, lambda x: coalesce(x.emp_growth_percent, 0.0)) AS growth, "
    "list_transform(competitors, lambda x: greatest(0.1, coalesce(x.revenue, 0.0))) AS bubble_size "
    "FROM s LEFT JOIN l ON l.industry = s.k")

INDUSTRY_COMPETITORS_ROUTE_SQL = (
    f"WITH t AS ({_TOP_RANKED_SQL}), r AS (SELECT request_id, j ->> '$.industry' AS industry, "
    "coalesce(CASE WHEN json_type(j, '$.limit') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.limit')::INT END, 5) "
    "AS lim FROM (SELECT request_id, route, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' "
    "THEN body::JSON END AS j FROM api_requests) WHERE route = '/get-industry-competitors' AND j IS NOT NULL), "
    "x AS (SELECT r.request_id, t.* FROM r JOIN t ON t.industry = r.industry AND t.position <= r.lim) "
    "SELECT request_id, position, company, city, "
    "CASE WHEN revenue IS NULL OR revenue = 0 THEN 'N/A' ELSE '$' || format('{:,.2f}', revenue) END AS revenue_display, "
    "CASE WHEN emp_growth_percent IS NULL OR emp_growth_percent = 0 THEN 'N/A' "
    "ELSE format('{:.1f}', emp_growth_percent) || '%' END AS growth_display, "
    "CASE WHEN employees IS NULL OR employees = 0 THEN 'N/A' ELSE format('{:,}', employees) END AS employees_display, "
    "CASE WHEN coalesce(city, '') <> '' THEN count(*) OVER (PARTITION BY request_id, city) END AS city_count FROM x")

RESOLVE_COMPANY_SQL = (
    f"WITH m AS ({COMPANY_MERGED_SQL}), "
    "n AS (SELECT DISTINCT lower(company) AS name_key FROM update_cards WHERE company IS NOT NULL), "
    "v AS (SELECT lower(company) AS k, company, city, country, industry, employees, row_number() OVER ("
    "PARTITION BY lower(company) ORDER BY revenue DESC NULLS LAST, emp_growth_percent DESC NULLS LAST, "
    "short_description ASC NULLS LAST, employees ASC NULLS LAST, city ASC NULLS LAST, company ASC NULLS LAST, "
    "industry ASC NULLS LAST) AS rn FROM m WHERE country = 'USA'), "
    "d AS (SELECT lower(name) AS k, name, city, country_code, row_number() OVER (PARTITION BY lower(name) "
    "ORDER BY updated_at DESC, name ASC NULLS LAST, city ASC NULLS LAST) AS rn FROM org_directory "
    "WHERE country_code = 'USA') "
    "SELECT n.name_key, CASE WHEN v.k IS NOT NULL THEN 'view' WHEN d.k IS NOT NULL THEN 'directory' END AS source, "
    "CASE WHEN v.k IS NOT NULL THEN v.company ELSE d.name END AS company, "
    "CASE WHEN v.k IS NOT NULL THEN v.city ELSE d.city END AS city, "
    "CASE WHEN v.k IS NOT NULL THEN v.country ELSE d.country_code END AS country, "
    "v.industry AS industry, v.employees AS employees "
    "FROM n LEFT JOIN v ON v.k = n.name_key AND v.rn = 1 LEFT JOIN d ON d.k = n.name_key AND d.rn = 1")

_UPDATE_ACTIONS_SQL = (
    f"WITH r AS ({RESOLVE_COMPANY_SQL}), "
    "c AS (SELECT lower(company) AS k, arg_max_null(funding, seq) AS f, arg_max_null(revenue, seq) AS rv, "
    "arg_max_null(growth, seq) AS g FROM update_cards WHERE company IS NOT NULL GROUP BY 1), "
    "keys AS (SELECT DISTINCT lower(company) AS k FROM staged_listings WHERE company IS NOT NULL), "
    "act AS (SELECT c.*, r.source, r.company AS rc, r.city AS rcity, r.country AS rcountry, r.industry AS rind, "
    "r.employees AS remp, c.k IN (SELECT k FROM keys) AS staged FROM c JOIN r ON r.name_key = c.k) ")

UPSERT_COMPANY_UPDATES_SQL = (
    _UPDATE_ACTIONS_SQL +
    "SELECT s.rank, s.company, s.city, s.country, CASE WHEN a.k IS NOT NULL THEN a.f ELSE s.funding END AS funding, "
    "s.industry, s.employees, CASE WHEN a.k IS NOT NULL THEN a.rv ELSE s.revenue END AS revenue, "
    "CASE WHEN a.k IS NOT NULL THEN a.g ELSE s.emp_growth_percent END AS emp_growth_percent FROM staged_listings s "
    "LEFT JOIN (SELECT * FROM act WHERE staged AND source IS NOT NULL) a ON a.k = lower(s.company) "
    "UNION ALL SELECT NULL, rc, rcity, rcountry, f, rind, CAST(remp AS VARCHAR), rv, g FROM act "
    "WHERE source IS NOT NULL AND NOT staged")

COMPANY_REFRESH_SQL = UPSERT_COMPANY_UPDATES_SQL

RUN_OUTCOME_COUNTS_SQL = (
    _UPDATE_ACTIONS_SQL +
    "SELECT 'company_update' AS stage, outcome, count(*) AS count FROM (SELECT CASE WHEN source IS NULL "
    "THEN 'skipped' WHEN staged THEN 'updated' WHEN source = 'view' THEN 'inserted_view' "
    "ELSE 'inserted_directory' END AS outcome FROM act) GROUP BY outcome "
    "UNION ALL SELECT 'company_update', 'invalid', count(DISTINCT seq) FROM update_cards WHERE company IS NULL "
    "HAVING count(*) > 0")

STARTUP_COMPETITORS_SQL = (
    STARTUP_COMPETITOR_ARRAYS_SQL +
    "SELECT startup_id, coalesce(competitors, []) AS competitors FROM s LEFT JOIN l ON l.industry = s.k")

SERIES_JSON_ROUNDTRIP_SQL = (
    "WITH s AS (SELECT startup_id, CASE WHEN json_valid(competitor_visualizations) "
    "THEN competitor_visualizations::JSON END AS j FROM startups WHERE competitor_visualizations IS NOT NULL), "
    "v AS (SELECT startup_id, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS c, "
    "coalesce(json_type(j) = 'OBJECT', false) AS valid FROM s) "
    "SELECT startup_id, valid, "
    "CASE WHEN json_type(c, '$.companies') = 'ARRAY' THEN json_extract_string(c, '$.companies[*]') END AS companies, "
    "CASE WHEN json_type(c, '$.revenue') = 'ARRAY' THEN TRY_CAST(json_extract(c, '$.revenue[*]') AS DOUBLE[]) END "
    "AS revenue, "
    "CASE WHEN json_type(c, '$.growth') = 'ARRAY' THEN TRY_CAST(json_extract(c, '$.growth[*]') AS DOUBLE[]) END "
    "AS growth FROM v")
