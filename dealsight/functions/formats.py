"""Display strings for dashboards, as native column expressions.

``format_number`` rounds the exact binary value half to even (2.675 → 2.67),
the same as Python's format specifiers; ``format_string`` does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def _missing(col: Column) -> Column:
    return col.isNull() | (col == 0)


def money_display(col: Column) -> Column:
    """``$1,234.50``; NULL or zero gives ``N/A``."""
    return F.when(_missing(col), F.lit(NOT_AVAILABLE)).otherwise(F.concat(F.lit("$"), F.format_number(col, 2)))


def percent_display(col: Column) -> Column:
    """``12.3%`` with one decimal and no grouping; NULL or zero gives ``N/A``."""
    return F.when(_missing(col), F.lit(NOT_AVAILABLE)).otherwise(F.concat(F.call_function("format_number", col, F.lit("0.0")), F.lit("%")))


def amount_display(col: Column) -> Column:
    """``$1,234.50`` for any amount; one that is NULL or not finite reads as 0."""
    return F.concat(F.lit("$"), _two_decimals(col))


def share_display(col: Column) -> Column:
    """``12.50%`` for any share; one that is NULL or not finite reads as 0."""
    return F.concat(_two_decimals(col), F.lit("%"))


def _two_decimals(col: Column) -> Column:
    return F.format_number(F.when(F.abs(col) < float("inf"), col).otherwise(0.0), 2)


def place_display(city: Column, country: Column) -> Column:
    """``Boston, United States``; a NULL part is ``N/A``."""
    return F.concat_ws(", ", *(F.coalesce(c, F.lit(NOT_AVAILABLE)) for c in (city, country)))


def count_display(col: Column) -> Column:
    """``12,000``; NULL or zero gives ``N/A``."""
    return F.when(_missing(col), F.lit(NOT_AVAILABLE)).otherwise(F.format_number(col, 0))
