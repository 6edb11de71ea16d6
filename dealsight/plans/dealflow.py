"""Deal-flow jobs over a folder of tables: submissions, investors, links and statuses.

Jobs that change a table write their result under ``out_dir`` (a fresh folder
under the shared checkpoint root when not given) and return the result the
caller asked for.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import labels as LB
from ..operators import dealflow as DF
from ..schemas import DEAL_LINKS, FOUNDERS, STARTUPS
from ..session import job_folder, stored
from ..sources import requests as RQ
from ..tables import Tables, table_path

# Run time used when a job is not given one, so that repeated runs agree.
DEFAULT_AS_OF = dt.datetime(2026, 1, 6, 0, 0, 0)

FUNDING_COLUMNS = [("round_type", "string"), ("funding_amount_requested", "double"), ("equity_offered", "double"),
                   ("pre_money_valuation", "double"), ("post_money_valuation", "double")]
RETIRED_COLUMNS = ["valuation_ask"]


def as_of_column(as_of: dt.datetime | None) -> Column:
    return F.lit(as_of or DEFAULT_AS_OF).cast("timestamp_ntz")


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or job_folder(spark, job)


def submissions(spark: SparkSession, root: str) -> DataFrame:
    """Startup submissions whose body is a JSON object, typed."""
    return RQ.route_bodies(Tables(spark, root).api_requests, RQ.SUBMISSION)


def _signups(spark: SparkSession, root: str) -> DataFrame:
    return RQ.route_bodies(Tables(spark, root).api_requests, RQ.SIGNUP).drop("_obj")


def request_log_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Check every logged request against its route schema; write typed tables and a quarantine."""
    out = _out(spark, "request_log_ingest", out_dir)
    requests = Tables(spark, root).api_requests
    # One pass checks every body; the result is stored by (ok, route) so that each typed
    # table reads only its own accepted partition, and the quarantine is the ok=false part.
    checked_dir = os.path.join(out, "checked")
    RQ.ingest_requests(requests).join(requests.select("request_id", "received_at"), "request_id") \
        .withColumn("route_key", F.regexp_replace("route", "[^A-Za-z0-9_-]", "")) \
        .write.mode("overwrite").partitionBy("ok", "route_key").parquet(checked_dir)
    checked = spark.read.schema("request_id long, route string, body string, missing array<string>, received_at "
                                "timestamp_ntz, ok boolean, route_key string").parquet(checked_dir)
    for route in RQ.ROUTE_SCHEMAS:
        key = route.strip("/")
        accepted = checked.filter(F.col("ok") & (F.col("route_key") == key)) \
            .select("request_id", "received_at", "route", "body")
        RQ.typed_route_table(accepted, route).write.mode("overwrite").parquet(os.path.join(out, "typed", key))
    return checked.select("request_id", "route", "ok", "missing")


def validate_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Missing fields, blocking errors and warnings of every startup submission."""
    return DF.validate_submissions(submissions(spark, root))


def founder_rows(spark: SparkSession, root: str) -> DataFrame:
    """Founder rows of every submission, padded or cut to its founder count."""
    return DF.founder_rows(submissions(spark, root))


def venture_groups(spark: SparkSession, root: str) -> DataFrame:
    """Submissions grouped by shared startup names and founders, to reveal ventures sent in again under other names."""
    return DF.venture_groups(submissions(spark, root))


def url_list_parse(spark: SparkSession, root: str) -> DataFrame:
    """The profile URL field of every submission as a list and as stored text."""
    return DF.profile_urls(submissions(spark, root))


def entity_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Investors by exact username for every username named in submissions."""
    keys = submissions(spark, root).select(F.explode("investor_usernames").alias("username")) \
        .filter(F.col("username").isNotNull()).distinct()
    return DF.entity_lookup(keys, Tables(spark, root).investors)


def startup_column(spark: SparkSession, root: str, column_name: str = "industry") -> DataFrame:
    """One caller-named column of every startup, as text."""
    return DF.startup_column(Tables(spark, root).startups, column_name)


def name_exists(spark: SparkSession, root: str) -> DataFrame:
    """Answer every startup existence check in the request log."""
    checks = RQ.route_bodies(Tables(spark, root).api_requests, RQ.EXISTS_CHECK).drop("_obj")
    return DF.name_exists(checks, Tables(spark, root).startups)


def portfolio_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Startups linked to every investor, by stored status."""
    t = Tables(spark, root)
    return DF.portfolio_by_status(t.deal_links, t.startups)


def portfolio_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every investor link with its startup's industry, funding request and round."""
    t = Tables(spark, root)
    return DF.portfolio_cards(t.deal_links, t.startups)


def link_investors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """New links from the investor usernames named in submissions; appends them and reports unknown names."""
    out = _out(spark, "link_investors", out_dir)
    t = Tables(spark, root)
    pairs, unknown = DF.requested_links(submissions(spark, root), t.startups, t.investors)
    links = DF.new_links(pairs, t.deal_links)
    unknown.write.mode("overwrite").parquet(os.path.join(out, "unknown_usernames"))
    appended = DF.fresh_ids(links, t.deal_links, "map_id").withColumn("created_at", as_of_column(None))
    appended.write.mode("overwrite").parquet(os.path.join(out, "deal_links_appended"))
    return spark.read.parquet(os.path.join(out, "deal_links_appended")) \
        .select("startup_id", "investor_id", "status", "invested_amount")


def upsert_startups(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """The next startups table after applying every submission as an upsert by exact name."""
    out = _out(spark, "upsert_startups", out_dir)
    t = Tables(spark, root)
    nxt = DF.upsert_startups(t.startups, submissions(spark, root), as_of_column(as_of))
    nxt.write.mode("overwrite").parquet(os.path.join(out, "startups"))
    return spark.read.parquet(os.path.join(out, "startups")).select(*DF.STARTUP_COLUMNS)


def patch_startup_columns(spark: SparkSession, root: str) -> DataFrame:
    """Patch deck link and filename of existing startups from archived deck records."""
    t = Tables(spark, root)
    return DF.patch_startup_columns(t.startups, t.vector_store)


def status_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every status value seen in links or update requests, mapped to the stored and displayed vocabulary."""
    t = Tables(spark, root)
    updates = RQ.route_bodies(t.api_requests, RQ.STATUS_UPDATE).select("status")
    values = t.deal_links.select("status").unionByName(updates).filter(F.col("status").isNotNull()).distinct()
    stored = LB.stored_status(F.col("status"))
    return values.select("status", stored.alias("stored"), LB.display_status(stored).alias("display"),
                         stored.isNotNull().alias("valid"))


def _status_checks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    updates = RQ.route_bodies(t.api_requests, RQ.STATUS_UPDATE).drop("_obj")
    return DF.status_requests(updates, t.deal_links)


def update_status(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Check every status update request and write the next links table."""
    out = _out(spark, "update_status", out_dir)
    checked = _status_checks(spark, root)
    checked.write.mode("overwrite").parquet(os.path.join(out, "checked"))
    checked = spark.read.parquet(os.path.join(out, "checked"))
    DF.apply_status_updates(Tables(spark, root).deal_links, checked) \
        .write.mode("overwrite").parquet(os.path.join(out, "deal_links"))
    return checked


def register_investors(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Decide every investor sign-up and append the accepted investors with new ids."""
    out = _out(spark, "register_investors", out_dir)
    t = Tables(spark, root)
    signups = _signups(spark, root)
    decided = DF.register_investors(signups, t.investors)
    decided.write.mode("overwrite").parquet(os.path.join(out, "decisions"))
    decided = spark.read.parquet(os.path.join(out, "decisions"))
    accepted = signups.join(decided.filter(F.col("outcome") == "accepted").select("request_id"), "request_id")
    new = DF.assign_investor_ids(accepted, t.investors, as_of_column(as_of)).join(
        accepted.select("request_id", "first_name", "last_name", F.col("email").alias("email_address"),
                        "username"), "request_id")
    new.select("investor_id", "first_name", "last_name", "email_address", "username", "created_at") \
        .write.mode("overwrite").parquet(os.path.join(out, "investors_appended"))
    return decided


def register_investors_serial(spark: SparkSession, root: str) -> DataFrame:
    """Replay investor sign-ups one at a time in request order."""
    return DF.register_investors_serial(_signups(spark, root), Tables(spark, root).investors)


def assign_surrogate_ids(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """New unique investor ids and creation time for every accepted sign-up."""
    t = Tables(spark, root)
    decided = DF.register_investors(_signups(spark, root), t.investors)
    return DF.assign_investor_ids(decided.filter(F.col("outcome") == "accepted"), t.investors, as_of_column(as_of))


def migrate_startup_schema(spark: SparkSession, root: str, purge: bool = False,
                           out_dir: str | None = None) -> DataFrame:
    """Bring the startup table to the funding schema, optionally purge both tables, report row counts."""
    out = _out(spark, "migrate_startup_schema", out_dir)
    t = Tables(spark, root)
    # The stored columns count here, not those that the table should have.
    startups, links = spark.read.parquet(table_path(root, "startups")), t.deal_links
    migrated, added, dropped = DF.migrate_startup_schema(startups, FUNDING_COLUMNS, RETIRED_COLUMNS)
    if purge:
        migrated = spark.createDataFrame([], migrated.schema)
        links_next = spark.createDataFrame([], links.schema)
    else:
        links_next = links
    migrated.write.mode("overwrite").parquet(os.path.join(out, "startups"))
    links_next.write.mode("overwrite").parquet(os.path.join(out, "deal_links"))
    after_s = spark.read.parquet(os.path.join(out, "startups")).agg(F.count(F.lit(1)).alias("rows_after"))
    after_l = spark.read.parquet(os.path.join(out, "deal_links")).agg(F.count(F.lit(1)).alias("rows_after"))

    def report(name: str, before: DataFrame, after: DataFrame, add: list[str], drop: list[str]) -> DataFrame:
        counts = before.agg(F.count(F.lit(1)).alias("rows_before"))
        return counts.select(F.lit(name).alias("table_name"), "rows_before",
                             after.select("rows_after").scalar().alias("rows_after"),
                             F.array(*[F.lit(c) for c in add]).cast("array<string>").alias("added"),
                             F.array(*[F.lit(c) for c in drop]).cast("array<string>").alias("dropped"))

    return report("startups", startups, after_s, added, dropped).unionByName(
        report("deal_links", links, after_l, [], []))


def investor_labels(spark: SparkSession, root: str) -> DataFrame:
    """The ``username (First Last)`` label of every investor and the username parsed back."""
    inv = Tables(spark, root).investors
    label = LB.investor_label(F.col("username"), F.col("first_name"), F.col("last_name"))
    return inv.select("investor_id", label.alias("label")) \
        .withColumn("parsed_username", LB.username_from_label(F.col("label")))


def post_money_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Post-money valuation as pre-money plus the request, and whether it matches the stored value."""
    s = Tables(spark, root).startups
    pre, req, stored = F.col("pre_money_valuation"), F.col("funding_amount_requested"), \
        F.col("post_money_valuation")
    post = F.when(pre.isNotNull() & req.isNotNull() & ~F.isnan(pre) & ~F.isnan(req), pre + req)
    diff = F.abs(F.col("post_money") - stored)
    scale = F.greatest(F.abs(F.col("post_money")), F.abs(stored))
    consistent = F.when(F.col("post_money").isNotNull() & stored.isNotNull() & ~F.isnan(stored),
                        diff <= scale * F.lit(1e-9))
    return s.select("startup_id", post.alias("post_money"), stored).select(
        "startup_id", "post_money", consistent.alias("consistent"))


def deal_flow_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """How each industry's startups fare with investors."""
    t = Tables(spark, root)
    return DF.deal_flow_by_industry(t.startups, t.deal_links)


DEAL_FLOW_BY_INDUSTRY_SQL = (
    "WITH l AS (SELECT * FROM deal_links QUALIFY row_number() OVER (PARTITION BY startup_id, investor_id "
    "ORDER BY created_at DESC, map_id DESC) = 1), "
    "j AS (SELECT s.startup_id, coalesce(nullif(s.industry, ''), 'Unknown') AS industry, l.status, l.invested_amount "
    "FROM startups s LEFT JOIN l USING (startup_id)), "
    "n AS (SELECT coalesce(nullif(industry, ''), 'Unknown') AS industry, count(*) AS startups, "
    "sum(CASE WHEN funding_amount_requested::VARCHAR = 'nan' THEN 0 ELSE coalesce(funding_amount_requested, 0) END) AS requested "
    "FROM startups GROUP BY 1) "
    "SELECT industry, any_value(startups) AS startups, any_value(requested) AS requested, "
    "count(*) FILTER (status IN ('New', 'Not Viewed')) AS not_viewed, "
    "count(*) FILTER (status IN ('Reviewed', 'Decision Pending')) AS decision_pending, "
    "count(*) FILTER (status = 'Funded') AS funded, count(*) FILTER (status = 'Rejected') AS rejected, "
    "count(DISTINCT startup_id) FILTER (status = 'Funded') AS startups_funded, "
    "CAST(coalesce(sum(invested_amount) FILTER (status = 'Funded'), 0) AS DECIMAL(28,2)) AS invested "
    "FROM j JOIN n USING (industry) GROUP BY industry")


def document_key(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The sanitised, timestamped storage key of every startup's pitch deck."""
    s = Tables(spark, root).startups
    key = LB.deck_object_key(F.col("startup_name"), F.col("industry"), F.col("pitch_deck_filename"),
                             as_of_column(as_of))
    return s.select("startup_id", key.alias("object_key"))


def record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Summary vector id and report session id of every startup."""
    s = Tables(spark, root).startups
    return s.select("startup_id",
                    LB.summary_vector_id(F.col("startup_name"), F.col("created_at")).alias("vector_id"),
                    LB.report_session_id(F.col("startup_name"), F.col("created_at")).alias("session_id"))


# ---------------------------------------------------------------- DuckDB reference SQL

_REQ_SQL = ("SELECT request_id, received_at, route, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' "
            "THEN body::JSON END AS j FROM api_requests")


def _num_sql(key: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.{key}')::DOUBLE "
            f"WHEN json_type(j, '$.{key}') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.{key}')), "
            f"'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN trim(json_extract_string(j, '$.{key}'))::DOUBLE END")


def _int_sql(key: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{key}') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.{key}')::BIGINT "
            f"WHEN json_type(j, '$.{key}') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.{key}'), "
            f"'[+-]?[0-9]+') THEN json_extract_string(j, '$.{key}')::BIGINT END")


def _arr_sql(key: str) -> str:
    return f"CASE WHEN json_type(j, '$.{key}') = 'ARRAY' THEN json_extract_string(j, '$.{key}[*]') END"


SUBMISSIONS_SQL = (
    f"SELECT request_id, json_extract_string(j, '$.startup_name') AS startup_name, "
    "json_extract_string(j, '$.email_address') AS email_address, json_extract_string(j, '$.website_url') AS website_url, "
    "json_extract_string(j, '$.industry') AS industry, json_extract_string(j, '$.deck_filename') AS deck_filename, "
    f"{_num_sql('funding_amount_requested')} AS amount, {_num_sql('equity_offered')} AS equity, "
    f"{_num_sql('pre_money_valuation')} AS pre, {_int_sql('founder_count')} AS founder_count, "
    f"{_arr_sql('founder_names')} AS founder_names, {_arr_sql('founder_linkedins')} AS founder_linkedins, "
    f"{_arr_sql('investor_usernames')} AS investor_usernames, json_extract_string(j, '$.linkedin_urls') AS linkedin_urls "
    f"FROM ({_REQ_SQL}) WHERE route = '/add-startup-info' AND j IS NOT NULL")

VALIDATE_SUBMISSIONS_SQL = (
    f"WITH s AS ({SUBMISSIONS_SQL}) SELECT request_id, "
    "list_filter([CASE WHEN coalesce(startup_name, '') = '' THEN 'startup_name' END, "
    "CASE WHEN coalesce(email_address, '') = '' THEN 'email_address' END, "
    "CASE WHEN amount IS NULL OR amount = 0 THEN 'funding_amount_requested' END, "
    "CASE WHEN coalesce(industry, '') = '' THEN 'industry' END, "
    "CASE WHEN coalesce(deck_filename, '') = '' THEN 'deck_filename' END, "
    "CASE WHEN coalesce(website_url, '') = '' THEN 'website_url' END], lambda x: x IS NOT NULL) AS missing, "
    "list_filter([CASE WHEN equity > 100 THEN 'equity_offered' END, "
    "CASE WHEN pre < amount THEN 'pre_money_valuation' END, "
    "CASE WHEN amount < 0 OR equity < 0 OR pre < 0 THEN 'negative_amount' END, "
    "CASE WHEN founder_count < 1 OR founder_count > 5 THEN 'founder_count' END], lambda x: x IS NOT NULL) AS errors, "
    "list_filter([CASE WHEN coalesce(email_address, '') <> '' AND (NOT contains(email_address, '@') "
    "OR NOT contains(coalesce(split_part(email_address, '@', 2), ''), '.')) THEN 'email_address' END, "
    "CASE WHEN coalesce(website_url, '') <> '' AND NOT (starts_with(website_url, 'http://') "
    "OR starts_with(website_url, 'https://')) THEN 'website_url' END, "
    "CASE WHEN len(list_filter(coalesce(founder_linkedins, []), lambda x, i: i <= coalesce(founder_count, 0) "
    "AND coalesce(x, '') <> '' AND NOT starts_with(x, 'https://www.linkedin.com/'))) > 0 "
    "THEN 'founder_linkedin' END], lambda x: x IS NOT NULL) AS warnings FROM s")

FOUNDER_ROWS_SQL = (
    f"WITH s AS ({SUBMISSIONS_SQL}), p AS (SELECT request_id, startup_name, coalesce(founder_count, 0) AS c, "
    "coalesce(founder_names, []) AS n, coalesce(founder_linkedins, []) AS l FROM s), "
    "e AS (SELECT request_id, startup_name, i, n[i] AS founder_name, l[i] AS founder_linkedin "
    "FROM p, range(1, least(c, len(n), len(l)) + 1) t(i)) "
    "SELECT request_id, CAST(i AS INT) AS position, startup_name, founder_name, founder_linkedin FROM e "
    "WHERE trim(founder_name) <> '' AND trim(founder_linkedin) <> ''")

VENTURE_GROUPS_SQL = (
    f"WITH RECURSIVE s AS ({SUBMISSIONS_SQL}), f AS ({FOUNDER_ROWS_SQL}), "
    "k AS (SELECT DISTINCT request_id, 'name' AS kind, lower(startup_name) AS value FROM s "
    "WHERE lower(startup_name) NOT IN ('', 'unknown') UNION SELECT request_id, 'profile', lower(trim(founder_linkedin)) FROM f "
    "WHERE starts_with(lower(trim(founder_linkedin)), 'https://')), "
    "e AS (SELECT DISTINCT a.request_id AS a, b.request_id AS b FROM k a JOIN k b USING (kind, value)), "
    "r AS (SELECT DISTINCT request_id, request_id AS other FROM s UNION SELECT r.request_id, e.b FROM r JOIN e ON e.a = r.other), "
    "g AS (SELECT request_id, min(other) AS group_id, count(*) AS requests FROM r GROUP BY 1) "
    "SELECT request_id, any_value(group_id) AS group_id, any_value(requests) AS requests, count(DISTINCT k.value) AS startup_names "
    "FROM g JOIN r USING (request_id) LEFT JOIN k ON k.request_id = r.other AND k.kind = 'name' GROUP BY request_id")

ENTITY_LOOKUP_SQL = (
    f"WITH s AS ({SUBMISSIONS_SQL}), k AS (SELECT DISTINCT unnest(investor_usernames) AS username FROM s) "
    "SELECT k.username, i.username IS NOT NULL AS found, i.investor_id, i.first_name, i.last_name, i.email_address "
    "FROM k LEFT JOIN investors i ON i.username = k.username WHERE k.username IS NOT NULL")

NAME_EXISTS_SQL = (
    f"WITH c AS (SELECT request_id, json_extract_string(j, '$.startup_name') AS startup_name FROM ({_REQ_SQL}) "
    "WHERE route = '/check-startup-exists' AND j IS NOT NULL), "
    "n AS (SELECT DISTINCT lower(startup_name) AS k FROM startups) "
    "SELECT request_id, startup_name, CASE WHEN startup_name IS NULL OR startup_name = '' "
    "OR lower(startup_name) = 'unknown' THEN false ELSE lower(startup_name) IN (SELECT k FROM n) END AS exists FROM c")

PORTFOLIO_BY_STATUS_SQL = (
    "SELECT l.investor_id, l.status, l.startup_id, s.startup_name FROM deal_links l "
    "JOIN startups s ON s.startup_id = l.startup_id WHERE l.status IS NOT NULL")

PORTFOLIO_CARDS_SQL = (
    "SELECT l.map_id, l.investor_id, l.status, l.startup_id, s.startup_name, "
    "CASE WHEN s.startup_id IS NULL THEN 'N/A' ELSE s.industry END AS industry, "
    "CASE WHEN s.startup_id IS NULL THEN 0.0 ELSE s.funding_amount_requested END AS funding_amount_requested, "
    "CASE WHEN s.startup_id IS NULL THEN 'N/A' ELSE s.round_type END AS round_type "
    "FROM deal_links l LEFT JOIN startups s ON s.startup_id = l.startup_id WHERE l.status IS NOT NULL")

_STORED_SQL = ("CASE {c} WHEN 'New' THEN 'Not Viewed' WHEN 'Not Viewed' THEN 'Not Viewed' "
               "WHEN 'Reviewed' THEN 'Decision Pending' WHEN 'Decision Pending' THEN 'Decision Pending' "
               "WHEN 'Funded' THEN 'Funded' WHEN 'Rejected' THEN 'Rejected' END")

STATUS_LABELS_SQL = (
    f"WITH v AS (SELECT status FROM deal_links UNION SELECT json_extract_string(j, '$.status') FROM ({_REQ_SQL}) "
    "WHERE route = '/update-startup-status' AND j IS NOT NULL), "
    f"m AS (SELECT DISTINCT status, {_STORED_SQL.format(c='status')} AS stored FROM v WHERE status IS NOT NULL) "
    "SELECT status, stored, CASE stored WHEN 'Not Viewed' THEN 'New' WHEN 'Decision Pending' THEN 'Reviewed' "
    "ELSE stored END AS display, stored IS NOT NULL AS valid FROM m")

UPDATE_STATUS_SQL = (
    f"WITH u AS (SELECT request_id, {_int_sql('investor_id')} AS investor_id, {_int_sql('startup_id')} AS startup_id, "
    f"{_STORED_SQL.format(c=chr(106) + ' ->> ' + chr(39) + '$.status' + chr(39))} AS stored_status "
    f"FROM ({_REQ_SQL}) WHERE route = '/update-startup-status' AND j IS NOT NULL), "
    "v AS (SELECT *, stored_status IS NOT NULL AND investor_id IS NOT NULL AND startup_id IS NOT NULL AS ok FROM u), "
    "last AS (SELECT investor_id, startup_id, max(request_id) AS m FROM v WHERE ok GROUP BY ALL), "
    "pairs AS (SELECT DISTINCT investor_id, startup_id FROM deal_links) "
    "SELECT v.request_id, v.investor_id, v.startup_id, v.stored_status, "
    "CASE WHEN NOT v.ok THEN 'rejected' WHEN p.investor_id IS NULL THEN 'no_link' "
    "WHEN v.request_id < last.m THEN 'superseded' ELSE 'applied' END AS outcome FROM v "
    "LEFT JOIN pairs p ON p.investor_id = v.investor_id AND p.startup_id = v.startup_id "
    "LEFT JOIN last ON last.investor_id = v.investor_id AND last.startup_id = v.startup_id")

REGISTER_INVESTORS_SQL = (
    "WITH s AS (SELECT request_id, j ->> '$.first_name' AS first_name, j ->> '$.last_name' AS last_name, "
    f"j ->> '$.username' AS username, j ->> '$.email' AS email FROM ({_REQ_SQL}) "
    "WHERE route = '/investor-signup-auth' AND j IS NOT NULL), "
    "r1 AS (SELECT *, CASE WHEN coalesce(first_name, '') = '' OR coalesce(last_name, '') = '' "
    "OR coalesce(username, '') = '' OR coalesce(email, '') = '' THEN 'missing_field' "
    "WHEN NOT regexp_full_match(username, '[a-zA-Z][a-zA-Z0-9_]*') THEN 'bad_username' END AS o FROM s), "
    "r2 AS (SELECT *, CASE WHEN o IS NOT NULL THEN o WHEN email IN (SELECT email_address FROM investors) "
    "OR request_id > min(request_id) FILTER (WHERE o IS NULL) OVER (PARTITION BY email) THEN 'email_taken' END AS o2 "
    "FROM r1), "
    "r3 AS (SELECT *, CASE WHEN o2 IS NOT NULL THEN o2 WHEN username IN (SELECT username FROM investors) "
    "OR request_id > min(request_id) FILTER (WHERE o2 IS NULL) OVER (PARTITION BY username) THEN 'username_taken' "
    "ELSE 'accepted' END AS outcome FROM r2) SELECT request_id, username, outcome FROM r3")

INVESTOR_LABELS_SQL = (
    "SELECT investor_id, username || ' (' || coalesce(first_name, 'None') || ' ' || coalesce(last_name, 'None') || ')' "
    "AS label, split_part(label, ' (', 1) AS parsed_username FROM investors")

POST_MONEY_VALUATION_SQL = (
    "WITH p AS (SELECT startup_id, post_money_valuation AS stored, CASE WHEN NOT contains(lower(pre_money_valuation::VARCHAR), 'nan') "
    "AND NOT contains(lower(funding_amount_requested::VARCHAR), 'nan') THEN pre_money_valuation + funding_amount_requested END AS post_money "
    "FROM startups) SELECT startup_id, post_money, CASE WHEN post_money IS NOT NULL AND stored IS NOT NULL "
    "AND NOT contains(lower(stored::VARCHAR), 'nan') THEN abs(post_money - stored) <= greatest(abs(post_money), abs(stored)) * 1e-9 END "
    "AS consistent FROM p")

RECORD_IDS_SQL = (
    "SELECT startup_id, replace(startup_name, ' ', '_') || '_' || strftime(created_at, '%Y-%m-%dT%H:%M:%S') || "
    "CASE WHEN strftime(created_at, '%f') <> '000000' THEN '.' || strftime(created_at, '%f') ELSE '' END AS vector_id, "
    "'report-' || startup_name || '-' || strftime(created_at, '%Y%m%d%H%M%S') AS session_id FROM startups")

DOCUMENT_KEY_SQL = (
    "WITH s AS (SELECT startup_id, startup_name AS n, industry AS i, pitch_deck_filename AS f, "
    "CASE WHEN coalesce(pitch_deck_filename, '') = '' THEN 'pitch_deck' ELSE regexp_replace("
    "regexp_extract(pitch_deck_filename, '[^/]*$', 0), '(?s)^(\\.*[^.].*)\\.[^.]*$', '\\1') END AS stem FROM startups) "
    "SELECT startup_id, 'pitchdecks/' || coalesce(i, 'None') || '/' || "
    "CASE WHEN coalesce(n, '') <> '' AND lower(n) <> 'unknown' THEN regexp_replace(n, '[^\\pL\\pN]', '_', 'g') || '_' "
    "ELSE '' END || CASE WHEN coalesce(i, '') <> '' AND lower(i) <> 'unknown' "
    "THEN regexp_replace(i, '[^\\pL\\pN]', '_', 'g') || '_' ELSE '' END || "
    "regexp_replace(stem, '[^\\pL\\pN]', '_', 'g') || '_20260106_000000.pdf' AS object_key FROM s")

STATUS_UPDATE_STREAM_SQL = (
    f"WITH u AS (SELECT request_id, {_int_sql('investor_id')} AS investor_id, {_int_sql('startup_id')} AS startup_id, "
    f"{_STORED_SQL.format(c=chr(106) + ' ->> ' + chr(39) + '$.status' + chr(39))} AS st "
    f"FROM ({_REQ_SQL}) WHERE route = '/update-startup-status' AND j IS NOT NULL), "
    "last AS (SELECT investor_id, startup_id, arg_max(st, request_id) AS st FROM u WHERE st IS NOT NULL "
    "AND investor_id IS NOT NULL AND startup_id IS NOT NULL GROUP BY ALL) "
    "SELECT l.map_id, l.startup_id, l.investor_id, coalesce(last.st, l.status) AS status, l.invested_amount, "
    "l.created_at FROM deal_links l LEFT JOIN last USING (investor_id, startup_id)")


def _append_rows(rows: DataFrame, table: StructType, out: str, name: str) -> None:
    """Write ``rows`` with exactly the columns of ``table``, so that they can be appended to it; absent ones are NULL."""
    rows.select(*((F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in table)) \
        .write.mode("overwrite").parquet(os.path.join(out, name))


def startup_onboarding(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Process every startup submission: validate, refuse taken names, insert, link investors and founders.

    Writes under ``out_dir``: ``startups_appended`` (new ids, post-money = pre-money +
    request), ``deal_links_appended`` and ``founders_appended``, each with all columns of its
    table, and ``rejected`` submissions with their messages. Returns one outcome row per submission.
    """
    out = _out(spark, "startup_onboarding", out_dir)
    t = Tables(spark, root)
    subs = stored(submissions(spark, root), "submissions")  # the log is parsed once
    checks = DF.validate_submissions(subs)
    founders = DF.founder_rows(subs)
    outcomes = DF.onboarding_outcomes(subs, checks, t.startups, t.investors, founders)
    outcomes.write.mode("overwrite").parquet(os.path.join(out, "outcomes"))
    outcomes = spark.read.parquet(os.path.join(out, "outcomes"))
    accepted = subs.join(outcomes.filter(F.col("outcome") == "accepted").select("request_id"), "request_id")
    at = as_of_column(as_of)
    new_startups = stored(DF.with_new_ids(accepted, t.startups, "startup_id").withColumns({
        "post_money_valuation": F.col("pre_money_valuation") + F.col("funding_amount_requested"), "created_at": at}),
        "new_startups")
    _append_rows(new_startups, STARTUPS, out, "startups_appended")
    wanted = accepted.select("request_id", F.explode("investor_usernames").alias("username")) \
        .filter(F.col("username").isNotNull()).distinct()
    inv = t.investors.select(F.lower("username").alias("_u"), "investor_id")
    pairs = wanted.join(inv, F.lower("username") == F.col("_u")).join(
        new_startups.select("request_id", "startup_id"), "request_id")
    links = DF.fresh_ids(DF.new_links(pairs, t.deal_links), t.deal_links, "map_id").withColumn("created_at", at)
    _append_rows(links, DEAL_LINKS, out, "deal_links_appended")
    # A founder's id comes from the request and the position: ids are unique, and the same whenever a log is processed.
    most = subs.agg(F.max(F.coalesce(F.size("founder_names"), F.lit(0))) + 1).scalar()
    _append_rows(founders.join(accepted.select("request_id"), "request_id", "left_semi").withColumns({
        "map_id": F.col("request_id") * most + F.col("position"), "created_at": at}), FOUNDERS, out, "founders_appended")
    outcomes.filter(F.col("outcome") != "accepted").join(checks, "request_id") \
        .write.mode("overwrite").parquet(os.path.join(out, "rejected"))
    return outcomes


STARTUP_ONBOARDING_SQL = (
    f"WITH v AS ({VALIDATE_SUBMISSIONS_SQL}), s AS ({SUBMISSIONS_SQL}), f AS ({FOUNDER_ROWS_SQL}), "
    "names AS (SELECT DISTINCT lower(startup_name) AS k FROM startups), "
    "x AS (SELECT s.request_id, s.startup_name, s.investor_usernames, lower(s.startup_name) AS k, "
    "len(v.missing) > 0 OR len(v.errors) > 0 AS bad, "
    "lower(s.startup_name) IN (SELECT k FROM names) AND lower(s.startup_name) <> 'unknown' AS in_table "
    "FROM s JOIN v USING (request_id)), "
    "fst AS (SELECT k, min(request_id) AS m FROM x WHERE NOT bad AND NOT in_table GROUP BY k), "
    "o AS (SELECT x.*, CASE WHEN bad THEN 'invalid' WHEN in_table THEN 'exists' "
    "WHEN x.k <> 'unknown' AND x.request_id > fst.m THEN 'exists' ELSE 'accepted' END AS outcome "
    "FROM x LEFT JOIN fst USING (k)), "
    "l AS (SELECT request_id, CAST(count(DISTINCT u) AS INT) AS n FROM (SELECT request_id, "
    "unnest(investor_usernames) AS u FROM o WHERE outcome = 'accepted') "
    "WHERE lower(u) IN (SELECT lower(username) FROM investors) GROUP BY request_id), "
    "fa AS (SELECT request_id, CAST(count(*) AS INT) AS n FROM f GROUP BY request_id) "
    "SELECT o.request_id, o.startup_name, o.outcome, "
    "CASE WHEN outcome = 'accepted' THEN coalesce(l.n, 0) ELSE 0 END AS investors_linked, "
    "CASE WHEN outcome = 'accepted' THEN coalesce(fa.n, 0) ELSE 0 END AS founders_added "
    "FROM o LEFT JOIN l USING (request_id) LEFT JOIN fa USING (request_id)")

PATCH_STARTUP_COLUMNS_SQL = (
    "WITH d AS (SELECT startup_name, arg_max(s3_location, (upload_timestamp IS NOT NULL, "
    "coalesce(upload_timestamp, ''), vec_id)) AS loc, arg_max_null(original_filename, (upload_timestamp IS NOT NULL, "
    "coalesce(upload_timestamp, ''), vec_id)) AS fn FROM vector_store WHERE corpus = 'startup' "
    "AND coalesce(startup_name, '') <> '' AND coalesce(s3_location, '') <> '' GROUP BY startup_name) "
    "SELECT s.startup_id, d.startup_name IS NOT NULL AS patched, "
    "CASE WHEN d.startup_name IS NOT NULL THEN d.loc ELSE s.pitch_deck_link END AS pitch_deck_link, "
    "CASE WHEN d.startup_name IS NOT NULL AND coalesce(d.fn, '') <> '' THEN d.fn ELSE s.pitch_deck_filename END "
    "AS pitch_deck_filename FROM startups s LEFT JOIN d USING (startup_name)")

LINK_INVESTORS_SQL = (
    f"WITH s AS ({SUBMISSIONS_SQL}), w AS (SELECT DISTINCT request_id, startup_name, "
    "unnest(investor_usernames) AS username FROM s), "
    "p AS (SELECT DISTINCT st.startup_id, i.investor_id FROM w JOIN startups st ON lower(st.startup_name) = "
    "lower(w.startup_name) JOIN investors i ON lower(i.username) = lower(w.username) WHERE w.username IS NOT NULL) "
    "SELECT startup_id, investor_id, 'Not Viewed' AS status, CAST(NULL AS DECIMAL(18,2)) AS invested_amount FROM p "
    "WHERE (startup_id, investor_id) NOT IN (SELECT (startup_id, investor_id) FROM deal_links)")

_CHANGES_SQL = (
    "SELECT request_id, j ->> '$.startup_name' AS startup_name, j ->> '$.email_address' AS email_address, "
    "j ->> '$.website_url' AS website_url, j ->> '$.industry' AS industry, "
    f"{_num_sql('funding_amount_requested')} AS funding_amount_requested, j ->> '$.round_type' AS round_type, "
    f"{_num_sql('equity_offered')} AS equity_offered, {_num_sql('pre_money_valuation')} AS pre_money_valuation, "
    f"{_num_sql('post_money_valuation')} AS post_money_valuation FROM ({_REQ_SQL}) "
    "WHERE route = '/add-startup-info' AND j IS NOT NULL")

UPSERT_STARTUPS_SQL = (
    f"WITH c AS (SELECT * FROM ({_CHANGES_SQL}) WHERE coalesce(startup_name, '') <> '' "
    "QUALIFY row_number() OVER (PARTITION BY startup_name ORDER BY request_id DESC) = 1) "
    "SELECT t.startup_id, t.startup_name, "
    + ", ".join(f"CASE WHEN c.request_id IS NOT NULL THEN c.{x} ELSE t.{x} END AS {x}" for x in [
        "industry", "email_address", "website_url", "funding_amount_requested", "round_type", "equity_offered",
        "pre_money_valuation", "post_money_valuation"]) +
    ", t.summary_report, t.analytics_report, t.news_report, t.pitch_deck_link, t.pitch_deck_filename, t.created_at "
    "FROM startups t LEFT JOIN c USING (startup_name) UNION ALL "
    "SELECT (SELECT max(startup_id) FROM startups) + request_id, startup_name, industry, email_address, website_url, "
    "funding_amount_requested, round_type, equity_offered, pre_money_valuation, post_money_valuation, NULL, NULL, "
    "NULL, NULL, NULL, TIMESTAMP '2026-01-06 00:00:00' FROM c WHERE startup_name NOT IN "
    "(SELECT startup_name FROM startups)")

URL_LIST_PARSE_SQL = (
    f"WITH s AS ({SUBMISSIONS_SQL}), u AS (SELECT request_id, CASE WHEN coalesce(linkedin_urls, '') = '' "
    "THEN []::VARCHAR[] WHEN json_valid(linkedin_urls) AND json_type(linkedin_urls) = 'ARRAY' "
    "THEN json_extract_string(linkedin_urls, '$[*]') ELSE [linkedin_urls] END AS urls FROM s) "
    "SELECT request_id, urls, array_to_string(urls, '|') AS stored FROM u")
