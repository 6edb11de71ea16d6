"""Vocabularies, labels, keys and identifiers as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status vocabulary: what a link table stores for each accepted input value.
STORED_STATUS = {
    "New": "Not Viewed",
    "Not Viewed": "Not Viewed",
    "Reviewed": "Decision Pending",
    "Decision Pending": "Decision Pending",
    "Funded": "Funded",
    "Rejected": "Rejected",
}
# Dashboard label of each stored status.
DISPLAY_STATUS = {
    "Not Viewed": "New",
    "Decision Pending": "Reviewed",
    "Funded": "Funded",
    "Rejected": "Rejected",
}


def _lookup(mapping: dict[str, str], col: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]), col)


def stored_status(col: Column) -> Column:
    """Status as stored (``New`` → ``Not Viewed``, ``Reviewed`` → ``Decision Pending``); NULL when invalid."""
    return _lookup(STORED_STATUS, col)


def display_status(col: Column) -> Column:
    """Dashboard label of a stored status; NULL for anything else."""
    return _lookup(DISPLAY_STATUS, col)


def investor_label(username: Column, first: Column, last: Column) -> Column:
    """``username (First Last)``, with a missing name part written ``None``."""
    return F.concat(username, F.lit(" ("), F.coalesce(first, F.lit("None")), F.lit(" "),
                    F.coalesce(last, F.lit("None")), F.lit(")"))


def username_from_label(label: Column) -> Column:
    """The label up to the first `` (``."""
    return F.substring_index(label, " (", 1)


def sanitize(col: Column) -> Column:
    """Every character that is not a Unicode letter or digit becomes ``_``."""
    return F.regexp_replace(col, "[^\\p{L}\\p{N}]", "_")


def file_stem(filename: Column) -> Column:
    """Base name after the last ``/`` without its last extension (leading dots are not extensions)."""
    base = F.regexp_extract(filename, "[^/]*\\z", 0)
    return F.regexp_replace(base, "(?s)^(\\.*[^.].*)\\.[^.]*\\z", "$1")


def _usable(col: Column) -> Column:
    return col.isNotNull() & (col != "") & (F.lower(col) != "unknown")


def deck_object_key(name: Column, industry: Column, filename: Column, at: Column) -> Column:
    """Storage key ``pitchdecks/{industry}/[{name}_][{industry}_]{stem}_{yyyyMMdd_HHmmss}.pdf``."""
    stem = F.when(filename.isNull() | (filename == ""), F.lit("pitch_deck")).otherwise(file_stem(filename))
    prefix = F.concat(F.when(_usable(name), F.concat(sanitize(name), F.lit("_"))).otherwise(F.lit("")),
                      F.when(_usable(industry), F.concat(sanitize(industry), F.lit("_"))).otherwise(F.lit("")))
    return F.concat(F.lit("pitchdecks/"), F.coalesce(industry, F.lit("None")), F.lit("/"), prefix, sanitize(stem),
                    F.lit("_"), F.date_format(at, "yyyyMMdd_HHmmss"), F.lit(".pdf"))


def iso_time(t: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus ``.ffffff`` only when the microseconds are not zero."""
    frac = F.date_format(t, "SSSSSS")
    return F.concat(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"),
                    F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")))


def summary_vector_id(name: Column, t: Column) -> Column:
    """Vector id of a startup summary: name with spaces as ``_``, then ``_`` and the ISO time."""
    return F.concat(F.replace(name, F.lit(" "), F.lit("_")), F.lit("_"), iso_time(t))


def report_session_id(name: Column, t: Column) -> Column:
    """``report-{name}-{yyyyMMddHHmmss}``."""
    return F.concat(F.lit("report-"), name, F.lit("-"), F.date_format(t, "yyyyMMddHHmmss"))


def url_list(raw: Column) -> Column:
    """Profile URL field → array: empty → ``[]``, JSON array text → its elements, other text → ``[text]``."""
    parsed = F.try_parse_json(raw)
    as_array = F.when(F.schema_of_variant(parsed).startswith("ARRAY"),
                      F.transform(F.try_variant_get(parsed, "$", "array<string>"),
                                  lambda x: F.coalesce(x, F.lit("null"))))
    return F.when(raw.isNull() | (raw == ""), F.array().cast("array<string>")) \
        .otherwise(F.coalesce(as_array, F.array(raw)))


def no_answer(text: Column) -> Column:
    """True when the lower-cased answer says the database holds no information on it."""
    low = F.lower(text)
    flag = low.contains("don't have") & low.contains("information") & low.contains("database")
    return F.coalesce(flag, F.lit(False))


def industry_key(name: Column) -> Column:
    """Text before the first ``_``; an empty result becomes ``Unknown``."""
    key = F.substring_index(name, "_", 1)
    return F.when(key == "", F.lit("Unknown")).otherwise(key)
