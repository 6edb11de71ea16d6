"""The raw API request log: one declared body schema per route.

Bodies are JSON text. They are parsed once into a variant; every field is then
read with an explicit type rule, so a truncated body, a number sent as a string
or a missing key never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parsing as P

STRING, NUMBER, INTEGER, LONG, STRINGS = "string", "double", "int", "long", "array<string>"

# Declared body schema of each route, in field order.
ROUTE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "/add-startup-info": [
        ("startup_name", STRING), ("email_address", STRING), ("website_url", STRING), ("industry", STRING),
        ("funding_amount_requested", NUMBER), ("round_type", STRING), ("equity_offered", NUMBER),
        ("pre_money_valuation", NUMBER), ("post_money_valuation", NUMBER), ("founder_count", INTEGER),
        ("founder_names", STRINGS), ("founder_linkedins", STRINGS), ("investor_usernames", STRINGS),
        ("linkedin_urls", STRING), ("deck_filename", STRING)],
    "/investor-signup-auth": [("first_name", STRING), ("last_name", STRING), ("username", STRING),
                              ("email", STRING)],
    "/update-startup-status": [("investor_id", LONG), ("startup_id", LONG), ("status", STRING)],
    "/check-startup-exists": [("startup_name", STRING)],
    "/get-industry-competitors": [("industry", STRING), ("limit", INTEGER)],
}

SUBMISSION = "/add-startup-info"
SIGNUP = "/investor-signup-auth"
STATUS_UPDATE = "/update-startup-status"
EXISTS_CHECK = "/check-startup-exists"
COMPETITORS = "/get-industry-competitors"

_NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def read_field(obj: Column, key: str, kind: str) -> Column:
    """Read ``obj.key`` under the type rule of ``kind``; values of another type are NULL."""
    if kind == STRING:
        return P.json_string(obj, key)
    if kind == NUMBER:
        return P.json_number(obj, key)
    if kind in (INTEGER, LONG):
        value = P.json_integer(obj, key)
        return value.try_cast("int") if kind == INTEGER else value
    if kind == STRINGS:
        return P.json_string_array(obj, key)
    raise ValueError(kind)


def holds_type(obj: Column, key: str, kind: str) -> Column:
    """True when ``obj.key`` is absent, JSON null, or holds a value of ``kind``.

    A string holding a plain number counts as a number.
    """
    t = P.json_type(obj, key)
    text = P.json_string(obj, key)
    absent = t.isNull() | (t == "VOID")
    if kind == STRING:
        ok = t == "STRING"
    elif kind == NUMBER:
        ok = t.isin(*_NUMERIC_KINDS) | t.startswith("DECIMAL") | ((t == "STRING") & text.rlike(P.NUMBER_RE))
    elif kind in (INTEGER, LONG):
        ok = read_field(obj, key, kind).isNotNull()
    else:
        ok = t.isin("ARRAY<STRING>", "ARRAY<VOID>")
    return absent | ok


def route_bodies(requests: DataFrame, route: str, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Requests of ``route`` whose body is a JSON object, with the body's fields typed.

    The column ``_obj`` keeps the parsed variant for further checks, and ``founders`` the founder count
    of a submission as the number it is, whole or not.
    """
    obj = P.json_object(F.col("body"))
    parsed = requests.filter(F.col("route") == route).select(*keep, obj.alias("_obj")) \
        .filter(F.col("_obj").isNotNull())
    fields = [read_field(F.col("_obj"), k, t).alias(k) for k, t in ROUTE_SCHEMAS[route]]
    if route == SUBMISSION:
        fields.append(P.json_number(F.col("_obj"), "founder_count").alias("founders"))
    return parsed.select(*keep, "_obj", *fields)


def ingest_requests(requests: DataFrame) -> DataFrame:
    """Check every request against its route schema.

    ``ok`` is true when the body is a JSON object of a known route whose present
    keys all hold values of their declared type; ``missing`` lists the route's
    keys that are absent or JSON null, in schema order (NULL when not ok).
    """
    obj = P.json_object(F.col("body"))
    df = requests.select("request_id", "route", "body", obj.alias("_obj"))
    ok = F.lit(False)
    missing = F.lit(None).cast("array<string>")
    for route, schema in ROUTE_SCHEMAS.items():
        typed = F.lit(True)
        for key, kind in schema:
            typed = typed & holds_type(F.col("_obj"), key, kind)
        absent = F.array_compact(F.array(*[
            F.when(P.json_type(F.col("_obj"), k).isNull() | (P.json_type(F.col("_obj"), k) == "VOID"), F.lit(k))
            for k, _ in schema]))
        is_route = F.col("route") == route
        ok = F.when(is_route, F.col("_obj").isNotNull() & typed).otherwise(ok)
        missing = F.when(is_route, absent).otherwise(missing)
    ok = F.coalesce(ok, F.lit(False))
    return df.select("request_id", "route", "body", ok.alias("ok"), F.when(ok, missing).alias("missing"))


def typed_route_table(requests: DataFrame, route: str) -> DataFrame:
    """Typed rows of one route: request metadata plus the declared body fields."""
    return route_bodies(requests, route, ("request_id", "received_at")).drop("_obj", "founders")
