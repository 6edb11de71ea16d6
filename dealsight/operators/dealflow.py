"""Deal flow: startup submissions, investors, links between them and their status.

Each mutation is a pure function ``(table, changes) → next table``; writing the
result is left to the job. Lookups that an interactive API answers one key at a
time are joins over all keys here, so a single request is a filter of the result.

New surrogate ids are ``current maximum + request_id``: request ids are unique
and positive, so the ids are unique, above every existing id and independent of
partitioning, with no global window over rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import labels as LB
from ..functions import parsing as P
from ..session import stored
from .companies import desc_nulls_last_key, pick_first
from .groups import components

NOT_VIEWED = "Not Viewed"
USERNAME_RE = "^[a-zA-Z][a-zA-Z0-9_]*\\z"
DEFAULT_PROFILE_PREFIX = "https://www.linkedin.com/"

PROFILE_COLUMNS = ["email_address", "website_url", "industry", "funding_amount_requested", "round_type",
                   "equity_offered", "pre_money_valuation", "post_money_valuation"]

STARTUP_COLUMNS = ["startup_id", "startup_name", "industry", "email_address", "website_url",
                   "funding_amount_requested", "round_type", "equity_offered", "pre_money_valuation",
                   "post_money_valuation", "summary_report", "analytics_report", "news_report", "pitch_deck_link",
                   "pitch_deck_filename", "created_at"]


def _blank(col: Column) -> Column:
    return col.isNull() | (col == "")


# ---------------------------------------------------------------- submissions

def validate_submissions(subs: DataFrame, profile_prefix: str = DEFAULT_PROFILE_PREFIX) -> DataFrame:
    """Missing fields, blocking errors and warnings of each submission, each in a fixed order."""
    amount, equity, pre = F.col("funding_amount_requested"), F.col("equity_offered"), F.col("pre_money_valuation")
    count = F.col("founders")
    email, site = F.col("email_address"), F.col("website_url")
    missing = F.array_compact(F.array(
        F.when(_blank(F.col("startup_name")), F.lit("startup_name")),
        F.when(_blank(email), F.lit("email_address")),
        F.when(amount.isNull() | (amount == 0), F.lit("funding_amount_requested")),
        F.when(_blank(F.col("industry")), F.lit("industry")),
        F.when(_blank(F.col("deck_filename")), F.lit("deck_filename")),
        F.when(_blank(site), F.lit("website_url"))))
    errors = F.array_compact(F.array(
        F.when(equity > 100, F.lit("equity_offered")),
        F.when(pre < amount, F.lit("pre_money_valuation")),
        F.when((amount < 0) | (equity < 0) | (pre < 0), F.lit("negative_amount")),
        F.when((count < 1) | (count > 5), F.lit("founder_count"))))
    email_parts = F.split(email, "@")
    bad_email = ~email.contains("@") | ~F.coalesce(F.try_element_at(email_parts, F.lit(2)), F.lit("")).contains(".")
    bad_site = ~(site.startswith("http://") | site.startswith("https://"))
    profiles = F.coalesce(F.col("founder_linkedins"), F.array().cast("array<string>"))
    bad_profiles = F.filter(profiles, lambda x, i: (i < F.coalesce(count, F.lit(0))) & x.isNotNull() & (x != "")
                            & ~x.startswith(profile_prefix))
    warnings = F.array_compact(F.array(
        F.when(~_blank(email) & bad_email, F.lit("email_address")),
        F.when(~_blank(site) & bad_site, F.lit("website_url")),
        F.when(F.size(bad_profiles) > 0, F.lit("founder_linkedin"))))
    return subs.select("request_id", missing.alias("missing"), errors.alias("errors"), warnings.alias("warnings"))


def founder_rows(subs: DataFrame) -> DataFrame:
    """Founder name and profile lists, cut or padded to the founder count, paired by position.

    A pair is kept only when both values are non-empty after trimming; padding is
    never materialised because padded entries are always empty.
    """
    c = F.floor(F.coalesce(F.col("founders"), F.lit(0.0)))
    pairs = F.arrays_zip(F.coalesce(F.col("founder_names"), F.array().cast("array<string>")).alias("n"),
                         F.coalesce(F.col("founder_linkedins"), F.array().cast("array<string>")).alias("l"))
    kept = F.filter(pairs, lambda x, i: i < c)
    return subs.select("request_id", "startup_name", F.posexplode(kept).alias("pos", "pair")) \
        .select("request_id", (F.col("pos") + 1).cast("int").alias("position"), "startup_name",
                F.col("pair.n").alias("founder_name"), F.col("pair.l").alias("founder_linkedin")) \
        .filter((P.strip_ws(F.col("founder_name")) != "") & (P.strip_ws(F.col("founder_linkedin")) != ""))


def venture_groups(subs: DataFrame) -> DataFrame:
    """Submissions that belong together: request_id, group_id, requests and startup_names.

    Two submissions are related when they share a startup name or a founder's profile, whatever the
    case of its letters. A group is all that a chain of relations connects, named by its smallest
    request_id. Empty and ``unknown`` names and profiles that are no web address relate nothing.
    """
    name = F.lower("startup_name")
    names = subs.filter((name != "") & (name != "unknown")).select("request_id", F.lit("name").alias("kind"), name.alias("value"))
    profile = F.lower(P.strip_ws(F.col("founder_linkedin")))
    profiles = founder_rows(subs).filter(profile.startswith("https://")).select("request_id", F.lit("profile"), profile)
    shared = stored(names.union(profiles).distinct(), "venture_names")
    # Each name links its submissions to the first one that has it, so links grow with rows, not with pairs.
    first = shared.groupBy("kind", "value").agg(F.min("request_id").alias("b"))
    groups = components(shared.join(first, ["kind", "value"]).select(F.col("request_id").alias("a"), "b"), "venture_links")
    members = subs.select("request_id").distinct().join(groups.withColumnRenamed("node", "request_id"), "request_id", "left") \
        .select("request_id", F.coalesce("component", "request_id").alias("group_id"))
    members = stored(members, "venture_members")
    sizes = members.groupBy("group_id").agg(F.count("*").alias("requests"))
    different = members.join(shared.filter("kind = 'name'"), "request_id").select("group_id", "value").distinct() \
        .groupBy("group_id").agg(F.count("*").alias("startup_names"))
    return members.join(sizes, "group_id").join(different, "group_id", "left") \
        .select("request_id", "group_id", "requests", F.coalesce("startup_names", F.lit(0)).alias("startup_names"))


def profile_urls(subs: DataFrame) -> DataFrame:
    """Profile URL field of each submission as a list and as stored text joined by ``|``."""
    urls = LB.url_list(F.col("linkedin_urls"))
    return subs.select("request_id", urls.alias("urls")).withColumn("stored", F.array_join("urls", "|"))


# ---------------------------------------------------------------- lookups

def entity_lookup(keys: DataFrame, investors: DataFrame) -> DataFrame:
    """Investors by exact username for each key; a key with no investor gives one ``found = false`` row."""
    inv = investors.select(F.col("username").alias("_u"), "investor_id", "first_name", "last_name", "email_address")
    joined = keys.join(inv, keys["username"] == inv["_u"], "left")
    return joined.select("username", F.col("_u").isNotNull().alias("found"), "investor_id", "first_name",
                         "last_name", "email_address")


def startup_column(startups: DataFrame, column_name: str) -> DataFrame:
    """One caller-named column of every startup as text; only names in the schema are accepted."""
    allowed = {c.lower(): c for c in startups.columns if c != "startup_id"}
    if not isinstance(column_name, str) or column_name.lower() not in allowed:
        raise ValueError(f"unknown startup column: {column_name!r}")
    name = allowed[column_name.lower()]
    dtype = dict(startups.dtypes)[name]
    col = F.col(name)
    if dtype == "double":
        value = double_text(col)
    elif dtype.startswith("timestamp"):
        frac = F.date_format(col, "SSSSSS")
        value = F.concat(F.date_format(col, "yyyy-MM-dd HH:mm:ss"),
                         F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")))
    else:
        value = col.cast("string")
    return startups.select("startup_id", value.alias("value"))


def double_text(col: Column) -> Column:
    """Shortest round-trip decimal text of a double, without exponent notation (``10000000.0``)."""
    text = col.cast("string")
    plain = F.regexp_replace(col.cast("decimal(38,18)").cast("string"), "0+\\z", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    return F.when(text.contains("E") & col.between(-1e20, 1e20) & (F.abs(col) >= 1e-18), plain).otherwise(text)


def name_exists(checks: DataFrame, startups: DataFrame) -> DataFrame:
    """Case-insensitive existence of each checked startup name; empty and ``unknown`` never exist."""
    names = startups.select(F.lower("startup_name").alias("_k")).filter(F.col("_k").isNotNull()).distinct() \
        .withColumn("_hit", F.lit(True))
    name = F.col("startup_name")
    invalid = name.isNull() | (name == "") | (F.lower(name) == "unknown")
    out = checks.withColumn("_k", F.lower("startup_name")).join(names, "_k", "left")
    return out.select("request_id", "startup_name",
                      F.when(invalid, F.lit(False)).otherwise(F.col("_hit").isNotNull()).alias("exists"))


def portfolio_by_status(links: DataFrame, startups: DataFrame) -> DataFrame:
    """Startups linked to each investor with each stored status (exact match)."""
    s = startups.select("startup_id", "startup_name")
    return links.filter(F.col("status").isNotNull()).join(s, "startup_id", "inner") \
        .select("investor_id", "status", "startup_id", "startup_name")


def portfolio_cards(links: DataFrame, startups: DataFrame) -> DataFrame:
    """Every link with the startup's industry, funding request and round; defaults when the startup is missing."""
    s = startups.select("startup_id", "startup_name", "industry", "funding_amount_requested", "round_type",
                        F.lit(True).alias("_hit"))
    hit = F.col("_hit").isNotNull()
    out = links.filter(F.col("status").isNotNull()).join(s, "startup_id", "left")
    return out.select("map_id", "investor_id", "status", "startup_id", "startup_name",
                      F.when(hit, F.col("industry")).otherwise(F.lit("N/A")).alias("industry"),
                      F.when(hit, F.col("funding_amount_requested")).otherwise(F.lit(0.0))
                      .alias("funding_amount_requested"),
                      F.when(hit, F.col("round_type")).otherwise(F.lit("N/A")).alias("round_type"))


# ---------------------------------------------------------------- mutations

def requested_links(subs: DataFrame, startups: DataFrame, investors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve the (startup, username) pairs of each submission, ignoring case on both sides.

    Returns ``(pairs, unknown)``: resolved ``(request_id, startup_id, investor_id)``
    and the ``(request_id, username)`` entries that match no investor.
    """
    wanted = subs.select("request_id", "startup_name", F.explode("investor_usernames").alias("username")) \
        .filter(F.col("username").isNotNull()).distinct()
    st = startups.select(F.lower("startup_name").alias("_s"), "startup_id")
    inv = investors.select(F.lower("username").alias("_u"), "investor_id")
    w = wanted.withColumn("_s", F.lower("startup_name")).withColumn("_u", F.lower("username"))
    pairs = w.join(st, "_s", "inner").join(inv, "_u", "inner").select("request_id", "startup_id", "investor_id")
    unknown = w.join(inv, "_u", "left_anti").select("request_id", "username")
    return pairs, unknown


def new_links(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct resolved pairs not yet linked, as new ``Not Viewed`` links with no amount."""
    existing = links.select("startup_id", "investor_id")
    fresh = pairs.select("startup_id", "investor_id").distinct().join(existing, ["startup_id", "investor_id"],
                                                                      "left_anti")
    return fresh.select("startup_id", "investor_id", F.lit(NOT_VIEWED).alias("status"),
                        F.lit(None).cast("decimal(18,2)").alias("invested_amount"))


def link_investors(subs: DataFrame, startups: DataFrame, investors: DataFrame, links: DataFrame) -> DataFrame:
    """New startup-to-investor links requested by submissions."""
    pairs, _ = requested_links(subs, startups, investors)
    return new_links(pairs, links)


def with_new_ids(rows: DataFrame, current: DataFrame, id_col: str, key_col: str = "request_id") -> DataFrame:
    """Add ``id_col`` = maximum of ``current.id_col`` + ``key_col`` (a unique positive key)."""
    top = current.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    return rows.withColumn(id_col, top + F.col(key_col))


def fresh_ids(rows: DataFrame, current: DataFrame, id_col: str) -> DataFrame:
    """Add ``id_col`` = maximum of ``current.id_col`` + 1 + a per-task increasing id (unique, unordered)."""
    top = current.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    return rows.withColumn(id_col, top + 1 + F.monotonically_increasing_id())


def upsert_startups(startups: DataFrame, subs: DataFrame, as_of: Column) -> DataFrame:
    """Overwrite profile and funding columns of startups whose exact name was submitted; insert the rest.

    The result has every column of ``startups``.
    """
    named = subs.filter(~_blank(F.col("startup_name")))
    latest = pick_first(named, ["startup_name"], desc_nulls_last_key("request_id"),
                        ["request_id"] + PROFILE_COLUMNS)
    columns = startups.columns
    base = startups
    change = latest.select("startup_name", *[F.col(c).alias(f"_n_{c}") for c in PROFILE_COLUMNS + ["request_id"]])
    joined = base.join(change, "startup_name", "left")
    hit = F.col("_n_request_id").isNotNull()
    updated = joined.select(*[F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) if c in PROFILE_COLUMNS
                              else F.col(c) for c in columns])
    fresh = latest.join(base.select("startup_name"), "startup_name", "left_anti")
    fresh = with_new_ids(fresh, startups, "startup_id")
    inserted = fresh.select(*[
        F.col(c) if c in PROFILE_COLUMNS + ["startup_id", "startup_name"]
        else (as_of.alias(c) if c == "created_at" else F.lit(None).cast(startups.schema[c].dataType).alias(c))
        for c in columns])
    return updated.unionByName(inserted)


def patch_startup_columns(startups: DataFrame, archived: DataFrame) -> DataFrame:
    """Patch deck link and filename of startups by exact name from archived deck records; never insert."""
    decks = archived.filter((F.col("corpus") == "startup") & ~_blank(F.col("startup_name"))
                            & ~_blank(F.col("s3_location")))
    latest = _latest_deck(decks)
    s = startups.select("startup_id", "startup_name", "pitch_deck_link", "pitch_deck_filename")
    out = s.join(latest, "startup_name", "left")
    hit = F.col("_hit").isNotNull()
    return out.select("startup_id", hit.alias("patched"),
                      F.when(hit, F.col("s3_location")).otherwise(F.col("pitch_deck_link")).alias("pitch_deck_link"),
                      F.when(hit & ~_blank(F.col("original_filename")), F.col("original_filename"))
                      .otherwise(F.col("pitch_deck_filename")).alias("pitch_deck_filename"))


def _latest_deck(decks: DataFrame) -> DataFrame:
    """Per startup name, the record with the largest upload time text, then the largest vec_id."""
    best = F.max(F.struct(F.col("upload_timestamp").isNotNull().alias("a"), F.col("upload_timestamp").alias("b"),
                          F.col("vec_id").alias("c"), "s3_location", "original_filename")).alias("_m")
    return decks.groupBy("startup_name").agg(best).select(
        "startup_name", "_m.s3_location", "_m.original_filename", F.lit(True).alias("_hit"))


def deal_flow_by_industry(startups: DataFrame, links: DataFrame) -> DataFrame:
    """Per industry: startups, funding requested, investor links by status, startups funded, money invested.

    Of repeated links of one investor to one startup the latest counts. Links are counted
    per startup before they meet the startups, so no industry is gathered.
    """
    latest = links.groupBy("startup_id", "investor_id").agg(
        F.max(F.struct("created_at", "map_id", "status", "invested_amount")).alias("_l"))
    status = LB.stored_status(F.col("_l.status"))
    counts = {"not_viewed": "Not Viewed", "decision_pending": "Decision Pending", "funded": "Funded",
              "rejected": "Rejected"}
    invested = F.sum(F.when(status == "Funded", F.col("_l.invested_amount"))).alias("invested")
    per_startup = latest.groupBy("startup_id").agg(
        *[F.count_if(status == value).alias(name) for name, value in counts.items()], invested)
    industry = F.when(F.col("industry") == "", None).otherwise(F.col("industry"))
    asked = F.coalesce(F.nanvl("funding_amount_requested", F.lit(0.0)), F.lit(0.0))
    return startups.select("startup_id", F.coalesce(industry, F.lit("Unknown")).alias("industry"), asked.alias("_asked")) \
        .join(per_startup, "startup_id", "left").groupBy("industry").agg(
            F.count("*").alias("startups"), F.sum("_asked").alias("requested"),
            *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in counts],
            F.count_if(F.col("funded") > 0).alias("startups_funded"),
            F.coalesce(F.sum("invested"), F.lit(0)).cast("decimal(28,2)").alias("invested"))


def status_requests(updates: DataFrame, links: DataFrame) -> DataFrame:
    """Check each status update: stored status and ``rejected``, ``no_link``, ``superseded`` or ``applied``."""
    stored = LB.stored_status(F.col("status"))
    req = updates.select("request_id", "investor_id", "startup_id", stored.alias("stored_status"))
    valid = F.col("stored_status").isNotNull() & F.col("investor_id").isNotNull() & F.col("startup_id").isNotNull()
    pairs = links.select("investor_id", "startup_id").distinct().withColumn("_link", F.lit(True))
    last = req.filter(valid).groupBy("investor_id", "startup_id").agg(F.max("request_id").alias("_last"))
    out = req.join(pairs, ["investor_id", "startup_id"], "left").join(last, ["investor_id", "startup_id"], "left")
    outcome = F.when(~valid, "rejected").when(F.col("_link").isNull(), "no_link") \
        .when(F.col("request_id") < F.col("_last"), "superseded").otherwise("applied")
    return out.select("request_id", "investor_id", "startup_id", "stored_status", outcome.alias("outcome"))


def apply_status_updates(links: DataFrame, checked: DataFrame) -> DataFrame:
    """Set the status of every link of a pair to the pair's applied request; nothing else changes."""
    applied = checked.filter(F.col("outcome") == "applied") \
        .select("investor_id", "startup_id", F.col("stored_status").alias("_new"))
    out = links.join(applied, ["investor_id", "startup_id"], "left")
    return out.select("map_id", "startup_id", "investor_id", F.coalesce("_new", "status").alias("status"),
                      "invested_amount", "created_at")


def migrate_startup_schema(startups: DataFrame, funding_columns: list[tuple[str, str]],
                           dropped_columns: list[str]) -> tuple[DataFrame, list[str], list[str]]:
    """Add absent funding columns as NULL and drop retired ones; returns (table, added, dropped)."""
    added = [c for c, _ in funding_columns if c not in startups.columns]
    dropped = [c for c in dropped_columns if c in startups.columns]
    out = startups.withColumns({c: F.lit(None).cast(t) for c, t in funding_columns if c in added}).drop(*dropped)
    return out, added, dropped


# ---------------------------------------------------------------- investors

def signup_rules(signups: DataFrame) -> DataFrame:
    """Rules that need no other row: ``missing_field`` and ``bad_username`` (NULL when both pass)."""
    fields = [F.col(c) for c in ("first_name", "last_name", "username", "email")]
    missing = F.lit(False)
    for f in fields:
        missing = missing | _blank(f)
    early = F.when(missing, "missing_field").when(~F.col("username").rlike(USERNAME_RE), "bad_username")
    return signups.withColumn("_early", early)


def register_investors(signups: DataFrame, investors: DataFrame) -> DataFrame:
    """Decide each sign-up; the first failing rule wins.

    ``email_taken``: the email exists, or an earlier request still standing after
    the first two rules has it. ``username_taken`` likewise after three rules.
    Per-key minima are partial aggregates, so a repeated key costs no skew.
    """
    df = signup_rules(signups)
    emails = investors.select(F.col("email_address").alias("email")).distinct().withColumn("_ee", F.lit(True))
    users = investors.select("username").distinct().withColumn("_ue", F.lit(True))
    stand2 = df.filter(F.col("_early").isNull())
    first_email = stand2.groupBy("email").agg(F.min("request_id").alias("_fe"))
    df = df.join(emails, "email", "left").join(first_email, "email", "left")
    email_taken = F.col("_early").isNull() & (F.col("_ee").isNotNull() | (F.col("request_id") > F.col("_fe")))
    df = df.withColumn("_mid", F.when(F.col("_early").isNotNull(), F.col("_early"))
                       .when(email_taken, F.lit("email_taken")))
    stand3 = df.filter(F.col("_mid").isNull())
    first_user = stand3.groupBy("username").agg(F.min("request_id").alias("_fu"))
    df = df.join(users, "username", "left").join(first_user, "username", "left")
    user_taken = F.col("_ue").isNotNull() | (F.col("request_id") > F.col("_fu"))
    outcome = F.when(F.col("_mid").isNotNull(), F.col("_mid")).when(user_taken, "username_taken") \
        .otherwise("accepted")
    return df.select("request_id", "username", outcome.alias("outcome"))


def register_investors_serial(signups: DataFrame, investors: DataFrame, checkpoint=None) -> DataFrame:
    """Replay sign-ups in request order, each checked against existing and earlier accepted investors.

    Runs in rounds. In each round a request is rejected when its email (then its
    username) is taken by an existing or already accepted investor, and accepted
    when it is the earliest undecided request for both its email and username;
    the earliest undecided request is always decided, so the rounds end. Rounds
    touch only requests that share a key with another undecided one.
    Each round refers to the previous one several times, so lineage is cut
    every round: by ``checkpoint`` (DataFrame → DataFrame) when given, else by a
    reliable checkpoint under the session's checkpoint folder.
    """
    if checkpoint is None:
        from ..session import checkpoint_root

        checkpoint_root(signups.sparkSession)

        def checkpoint(d: DataFrame) -> DataFrame:
            return d.checkpoint(eager=True)
    cut = checkpoint
    df = signup_rules(signups).select("request_id", "username", "email", "_early")
    decided = [df.filter(F.col("_early").isNotNull()).select("request_id", "username",
                                                             F.col("_early").alias("outcome"))]
    ex_emails = investors.select(F.col("email_address").alias("email")).distinct().withColumn("_ee", F.lit(True))
    ex_users = investors.select("username").distinct().withColumn("_ue", F.lit(True))
    undecided = cut(df.filter(F.col("_early").isNull()).select("request_id", "username", "email")
                    .join(ex_emails, "email", "left").join(ex_users, "username", "left")
                    .select("request_id", "username", "email", F.col("_ee").isNotNull().alias("_ee"),
                            F.col("_ue").isNotNull().alias("_ue")))
    acc_emails = None
    acc_users = None
    while True:
        cand = undecided
        if acc_emails is not None:
            cand = cand.join(acc_emails, "email", "left").join(acc_users, "username", "left")
            ea, ua = F.col("_ea").isNotNull(), F.col("_ua").isNotNull()
        else:
            ea, ua = F.lit(False), F.lit(False)
        first_e = undecided.groupBy("email").agg(F.min("request_id").alias("_me"))
        first_u = undecided.groupBy("username").agg(F.min("request_id").alias("_mu"))
        cand = cand.join(first_e, "email").join(first_u, "username")
        is_first_e = F.col("request_id") == F.col("_me")
        decision = F.when(ea | F.col("_ee"), "email_taken") \
            .when(is_first_e & (ua | F.col("_ue")), "username_taken") \
            .when(is_first_e & (F.col("request_id") == F.col("_mu")), "accepted")
        step = cut(cand.select("request_id", "username", "email", "_ee", "_ue", decision.alias("outcome")))
        done = step.filter(F.col("outcome").isNotNull())
        decided.append(done.select("request_id", "username", "outcome"))
        accepted = done.filter(F.col("outcome") == "accepted")
        new_e = accepted.select("email").withColumn("_ea", F.lit(True))
        new_u = accepted.select("username").withColumn("_ua", F.lit(True))
        acc_emails = cut(new_e if acc_emails is None else acc_emails.unionByName(new_e))
        acc_users = cut(new_u if acc_users is None else acc_users.unionByName(new_u))
        undecided = step.filter(F.col("outcome").isNull()).drop("outcome")
        if undecided.isEmpty():
            break
    out = decided[0]
    for d in decided[1:]:
        out = out.unionByName(d)
    return out


def assign_investor_ids(accepted: DataFrame, investors: DataFrame, as_of: Column) -> DataFrame:
    """A new unique investor id above the current maximum and the creation time for each accepted request."""
    return with_new_ids(accepted.select("request_id"), investors, "investor_id") \
        .select("request_id", "investor_id", as_of.alias("created_at"))


# ---------------------------------------------------------------- onboarding

def onboarding_outcomes(subs: DataFrame, checks: DataFrame, startups: DataFrame, investors: DataFrame,
                        founders: DataFrame) -> DataFrame:
    """Outcome of each submission: ``invalid``, ``exists`` or ``accepted``, with link and founder counts.

    Invalid: any missing field or blocking error. Exists: the lower-cased name is
    a startup already, or belongs to an earlier accepted submission (the earliest
    valid new submission of a name is accepted). ``unknown`` never exists.
    """
    names = startups.select(F.lower("startup_name").alias("_k")).filter(F.col("_k").isNotNull()).distinct() \
        .withColumn("_in_table", F.lit(True))
    invalid = (F.size("missing") > 0) | (F.size("errors") > 0)
    base = subs.select("request_id", "startup_name", "investor_usernames").join(checks, "request_id") \
        .withColumn("_k", F.lower("startup_name")).withColumn("_invalid", invalid) \
        .join(names, "_k", "left").withColumn("_in_table", F.col("_in_table").isNotNull() & (F.col("_k") != "unknown"))
    first = base.filter(~F.col("_invalid") & ~F.col("_in_table")).groupBy("_k").agg(F.min("request_id").alias("_first"))
    base = base.join(first, "_k", "left")
    outcome = F.when(F.col("_invalid"), "invalid").when(F.col("_in_table"), "exists") \
        .when((F.col("_k") != "unknown") & (F.col("request_id") > F.col("_first")), "exists").otherwise("accepted")
    base = base.withColumn("outcome", outcome)
    inv = investors.select(F.lower("username").alias("_u")).distinct()
    linked = base.filter(F.col("outcome") == "accepted") \
        .select("request_id", F.explode("investor_usernames").alias("username")).filter(F.col("username").isNotNull()) \
        .distinct().join(inv, F.lower("username") == F.col("_u"), "left_semi") \
        .groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("_linked"))
    added = founders.groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("_added"))
    accepted = F.col("outcome") == "accepted"
    return base.join(linked, "request_id", "left").join(added, "request_id", "left").select(
        "request_id", "startup_name", "outcome",
        F.when(accepted, F.coalesce("_linked", F.lit(0))).otherwise(F.lit(0)).alias("investors_linked"),
        F.when(accepted, F.coalesce("_added", F.lit(0))).otherwise(F.lit(0)).alias("founders_added"))
