"""Column expressions for parsing CSV text into records and fields.

Spark's CSV reader maps columns by position across all files and cannot distinguish a short record from one with
empty fields. These expressions support a different header in each file.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Field values treated as null, whether quoted or not.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
)

# An opening quote only matches at the start of a field, so a stray quote cannot consume subsequent records.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+[^,\r\n]*+"
_RECORD = rf"(?:\A\uFEFF)?+(?=[^\r\n])({_FIELD}(?:,{_FIELD})*+)"


def extract_csv_records(text: Column) -> Column:
    """Extract all records from a file, including the header. Skip the byte-order mark and empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 1)


def extract_csv_header(text: Column) -> Column:
    """Extract the first record from a file, or an empty string if there is none."""
    return regexp_extract(text, _RECORD, 1)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def parse_csv_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def missing_as_null(text: Column) -> Column:
    return when(~text.isin(*NULL_VALUES), text)
