"""Lenient parsing of scraped text into numbers, as native column expressions.

Nothing here is a Python UDF: every function returns a ``Column`` that Spark
evaluates inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts; ``strip_ws`` removes exactly these.
WS_CLASS = "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"

# A plain number: optional sign, digits, optional fraction, optional exponent.
NUMBER_RE = "^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?\\z"
# A plain decimal: optional sign, digits, optional fraction.
DECIMAL_RE = "^[+-]?[0-9]+(\\.[0-9]+)?\\z"

# Currency prefixes, tried in this order, and their fixed rates to US dollars.
FUNDING_RATES = (("$", 1.0), ("€", 1.1), ("CA$", 0.73), ("CN¥", 0.14))
# Revenue is only understood in dollars.
REVENUE_RATES = (("$", 1.0),)
# Magnitude suffixes.
SUFFIX_SCALE = (("K", 1e3), ("M", 1e6), ("B", 1e9))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode, as Python's str.strip)."""
    return F.regexp_replace(col, f"^{WS_CLASS}+|{WS_CLASS}+\\z", "")


def read_number(col: Column) -> Column:
    """Text that is exactly a plain number, as a double; anything else NULL."""
    return F.when(col.rlike(NUMBER_RE), col.try_cast("double"))


def read_integer(col: Column) -> Column:
    """Text that is exactly a plain decimal, rounded half away from zero to a long."""
    return F.when(col.rlike(DECIMAL_RE), col.try_cast("decimal(38,0)").try_cast("long"))


def read_decimal(col: Column) -> Column:
    """Text that is exactly a plain decimal (no exponent), as a double."""
    return F.when(col.rlike(DECIMAL_RE), col.try_cast("double"))


def money_to_usd(col: Column, rates=FUNDING_RATES) -> Column:
    """Convert money text such as ``$12M`` or ``€1.5B`` to US dollars.

    The first prefix that the upper-cased text starts with decides the rate. When
    the upper-cased text also ends with K, M or B, every occurrence of the prefix
    and of that letter is removed from the original text (case-sensitive), the rest
    is read and scaled, then converted. Text without a known prefix is read whole.
    Unreadable text is NULL.
    """
    upper = F.upper(col)
    last = F.substring(upper, -1, 1)
    scale = F.lit(None).cast("double")
    for letter, factor in reversed(SUFFIX_SCALE):
        scale = F.when(last == letter, F.lit(factor)).otherwise(scale)
    result = read_number(col)
    for prefix, rate in reversed(rates):
        without_prefix = F.replace(col, F.lit(prefix), F.lit(""))
        scaled = read_number(F.replace(without_prefix, last, F.lit(""))) * scale * F.lit(rate)
        plain = read_number(without_prefix) * F.lit(rate)
        result = F.when(upper.startswith(prefix), F.when(scale.isNotNull(), scaled).otherwise(plain)) \
            .otherwise(result)
    return result


def funding_to_usd(col: Column) -> Column:
    """Funding text in four currencies to US dollars."""
    return money_to_usd(col, FUNDING_RATES)


def revenue_to_usd(col: Column) -> Column:
    """Revenue text to US dollars; only the dollar sign is understood."""
    return money_to_usd(col, REVENUE_RATES)


def rank_value(col: Column) -> Column:
    """Listing rank: ``N/A`` and anything unreadable are NULL; ``12.5`` rounds to 13."""
    return read_integer(col)


def employees_value(col: Column) -> Column:
    """Employee count: empty or unreadable (``1,200``) is NULL."""
    return read_integer(col)


def growth_value(col: Column) -> Column:
    """Growth percentage: every ``%`` removed, read as a number, not divided by 100."""
    return read_decimal(F.replace(col, F.lit("%"), F.lit("")))


def json_object(body: Column) -> Column:
    """The body parsed as a variant when it is a JSON object, else NULL."""
    parsed = F.try_parse_json(body)
    return F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)


def json_type(obj: Column, key: str) -> Column:
    """Variant type name of ``obj.key``: STRING, BIGINT, DOUBLE, DECIMAL(..), ARRAY<..>, OBJECT<..>, VOID."""
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{key}", "variant"))


def json_string(obj: Column, key: str) -> Column:
    """``obj.key`` as text: strings as they are, numbers and booleans as their JSON text."""
    return F.try_variant_get(obj, f"$.{key}", "string")


def json_number(obj: Column, key: str) -> Column:
    """``obj.key`` as a double when it is a JSON number or a string holding a plain number."""
    kind = json_type(obj, key)
    as_text = json_string(obj, key)
    is_num = kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")
    return F.when(is_num, F.try_variant_get(obj, f"$.{key}", "double")) \
        .when(kind == "STRING", read_number(strip_ws(as_text)))


def json_integer(obj: Column, key: str) -> Column:
    """``obj.key`` as a long when it is an integral JSON number or a string of digits."""
    kind = json_type(obj, key)
    as_text = json_string(obj, key)
    return F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(obj, f"$.{key}", "long")) \
        .when((kind == "STRING") & as_text.rlike("^[+-]?[0-9]+\\z"), as_text.try_cast("long"))


def json_string_array(obj: Column, key: str) -> Column:
    """``obj.key`` as an array of strings when it is a JSON array (elements as text), else NULL."""
    return F.when(json_type(obj, key).startswith("ARRAY"), F.try_variant_get(obj, f"$.{key}", "array<string>"))
