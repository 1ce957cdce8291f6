"""Parsing and date arithmetic for timezone-naive timestamps."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring, trim, trunc, when

SECONDS_PER_DAY = 86_400

# An ISO date with an optional time component.
_DATE_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)
# Years fully representable as nanosecond timestamps. Others, such as 0000 and 9999, are sentinel values.
_FIRST_YEAR, _LAST_YEAR = "1678", "2261"
_FORMAT_FIELD = "yyyy|MM|dd|HH|mm|ss"


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional ``HH:mm:ss`` as ``timestamp_ntz``, returning null for invalid input."""
    trimmed = trim(text)
    is_valid = trimmed.rlike(_DATE_PATTERN) & substring(trimmed, 1, 4).between(
        _FIRST_YEAR, _LAST_YEAR
    )
    return when(is_valid, trimmed.try_cast("timestamp_ntz"))


def to_iso_string(text: Column, date_format: str) -> Column:
    """Convert text from ``date_format`` to ISO format for :func:`parse_timestamp`, or null if it does not match.

    The format requires ``yyyy``, ``MM`` and ``dd``, and may contain ``HH``, ``mm``, ``ss`` and literal text.
    """
    if not all(field in date_format for field in ("yyyy", "MM", "dd")):
        raise ValueError(
            f"The date format {date_format!r} needs the fields yyyy, MM and dd"
        )
    regex = re.sub(
        _FORMAT_FIELD,
        lambda m: f"(?<{m[0]}>[0-9]{{{len(m[0])}}})",
        re.escape(date_format),
    )
    replacement = re.sub(
        _FORMAT_FIELD,
        lambda m: f"${{{m[0]}}}" if m[0] in date_format else "00",
        "yyyy-MM-dd HH:mm:ss",
    )
    pattern = rf"\A *{regex} *\z"
    return when(text.rlike(pattern), regexp_replace(text, pattern, replacement))


def days_between(start: Column, end: Column) -> Column:
    """Return signed, fractional days from ``start`` to ``end``, independent of the session time zone."""
    return (end - start).cast("bigint") / SECONDS_PER_DAY


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    return trunc(timestamp.cast("date"), "week")
