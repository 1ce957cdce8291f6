"""Column expressions that parse, clean and format numbers without raising errors."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    regexp_extract,
    when,
)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or null."""
    return when(denominator != 0, numerator / denominator).otherwise(0.0)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``. Return 0 instead of null if no rows match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null.

    Unlike ``dropna``, separate null checks can be pushed below joins and turn outer joins into inner joins.
    """
    return reduce(and_, (col(name).isNotNull() for name in column_names))


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and fraction as a double, returning null for invalid input."""
    return when(text.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z"), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse text such as ``4`` or ``4.0`` as a 32-bit integer, returning null for invalid input."""
    return regexp_extract(text, r"\A(-?[0-9]+)(?:\.0+)?\z", 1).try_cast("int")


def format_integer(value: Column) -> Column:
    """Round half away from zero and format as an integer string without scientific notation."""
    truncated = value.try_cast("bigint")
    # Twice the fraction truncates to 1 or -1 once its magnitude reaches 0.5. This avoids round()'s decimal arithmetic.
    rounded = truncated + ((value - truncated) * 2).cast("bigint")
    return when(F.abs(value) < 2.0**63, rounded.cast("string")).otherwise(
        format_string("%.0f", value)
    )
