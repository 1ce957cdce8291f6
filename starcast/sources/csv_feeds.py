"""Parse raw CSV exports into typed records and report rejected files and records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from starcast.columns import DATE_STRING_COLUMNS
from starcast.functions.csv_text import (
    parse_csv_fields,
    extract_csv_header,
    extract_csv_records,
    missing_as_null,
)
from starcast.functions.dates import to_iso_string
from starcast.functions.evaluation import with_pushdown_barrier
from starcast.functions.numbers import parse_decimal, parse_integer
from starcast.sources.csv_lines import records_from_lines
from starcast.sources.exports import FEEDS, Exports
from starcast.storage.scratch import materialize

REVIEW_FEED = "shop_reviews"
JOIN_KEYS = ("order_id", "customer_id", "product_id", "seller_id")
LOADED = "loaded"

_NUMBER_PARSERS = {"int": parse_integer, "double": parse_decimal}
_FILE_COLUMNS = ("file_id", "feed", "status", "at", "width")

Feeds = Mapping[str, Mapping[str, str]]


@dataclass(frozen=True)
class CsvOptions:
    """Options for locating and reading CSV exports.

    * ``feed_paths`` maps each feed to a file or directory relative to the input directory, overriding the naming rules.
    * ``date_format`` is the only accepted format for order dates, such as ``dd/MM/yyyy HH:mm:ss``. Defaults to ISO.
    * ``split_files`` splits each file across tasks, removing the file size limit. This materializes the lines and
      requires balanced quotes. Otherwise one task reads each file, and an unbalanced quote affects only its own record.
    """

    feed_paths: Mapping[str, str] | None = None
    date_format: str | None = None
    split_files: bool = False


DEFAULT_CSV = CsvOptions()


def _with_header_metadata(
    files: DataFrame, feeds: Feeds, columns: Sequence[str]
) -> DataFrame:
    """Add each file's ``status``, column positions (``at``) and column count (``width``) from its ``header_text``."""
    required = coalesce(
        *(
            when(col("feed") == feed, lit(list(schema)))
            for feed, schema in feeds.items()
        )
    )
    status = (
        when(~col("feed").isin(*feeds), "unknown_feed")
        .when(coalesce("header_text", lit("")) == "", "empty")
        .when(size(array_except(required, "header")) > 0, "missing_column")
        .otherwise(LOADED)
    )
    positions = struct(
        *(array_position("header", name).cast("int").alias(name) for name in columns)
    )
    return files.withColumn("header", parse_csv_fields(col("header_text"))).withColumns(
        {"status": status, "at": positions, "width": size("header")}
    )


def _records_from_whole_files(
    raw: DataFrame, feeds: Feeds, columns: Sequence[str]
) -> DataFrame:
    """Explode whole files into one row per record. A file with no records yields one placeholder row."""
    files = _with_header_metadata(
        raw.withColumn("header_text", extract_csv_header(col("csv_text"))),
        feeds,
        columns,
    )
    records = when(col("status") == LOADED, extract_csv_records(col("csv_text")))
    body = posexplode_outer(F.slice("records", 2, greatest(size("records"), lit(0))))
    return files.withColumn("records", records).select(
        *_FILE_COLUMNS, body.alias("index", "record")
    )


def _records_from_split_files(
    exports: Exports, feeds: Feeds, columns: Sequence[str]
) -> DataFrame:
    """Read files in splits and return one row per record, plus one placeholder row per file."""
    records = records_from_lines(exports.lines())
    headers = records.filter(col("number") == 1).select(
        "file_id", col("record").alias("header_text")
    )
    files = _with_header_metadata(
        exports.files().join(headers, "file_id", "left"), feeds, columns
    ).select(*_FILE_COLUMNS)
    files = materialize(files)
    body = records.filter(col("number") > 1).select(
        "file_id", (col("number") - 2).alias("index"), "record"
    )
    # Broadcast the headers regardless of the session threshold: shuffling by file would send a whole file to one task.
    loaded_files = broadcast(files.filter(col("status") == LOADED))
    return body.join(loaded_files, "file_id").unionByName(
        files, allowMissingColumns=True
    )


def parse_exports(
    exports: Exports,
    options: CsvOptions = DEFAULT_CSV,
    optional_columns: Sequence[str] = (),
    as_stream: bool = False,
) -> DataFrame:
    """Parse exports into one row per record, matching columns by header name.

    Unsplit files are parsed in a single pass with no shuffle. In addition to the typed columns of the requested
    feeds and the string ``optional_columns``, each row has:

    * ``status``: the file status, one of ``loaded``, ``unknown_feed``, ``empty`` or ``missing_column``;
    * ``outcome``: ``loaded``, ``malformed`` (too many fields) or ``null_key``; null in the placeholder row
      for a file with no records;
    * ``bad_number``: whether a numeric value failed to parse and was set to null;
    * ``record_no`` and ``record``: the record's position after the header, and its raw text.
    """
    feeds = {feed: FEEDS[feed] for feed in exports.wanted}
    types = {name: dtype for schema in feeds.values() for name, dtype in schema.items()}
    numbers = {
        name: _NUMBER_PARSERS[dtype](col(name))
        for name, dtype in types.items()
        if dtype != "string"
    }

    def any_feed_column_matches(conditions: Mapping[str, Column]) -> Column:
        feeds_by_column = {
            name: [feed for feed in feeds if name in feeds[feed]] for name in conditions
        }
        predicates = (
            col("feed").isin(feeds_by_column[name]) & condition
            for name, condition in conditions.items()
        )
        return reduce(or_, predicates, lit(False))

    has_null_key = any_feed_column_matches(
        {key: col(key).isNull() for key in JOIN_KEYS if key in types}
    )
    has_bad_number = any_feed_column_matches(
        {name: col(name).isNotNull() & numbers[name].isNull() for name in numbers}
    )
    outcome = (
        when(col("record").isNull(), None)
        .when(size("fields") > col("width"), "malformed")
        .when(has_null_key, "null_key")
        .otherwise(LOADED)
    )
    columns = [*types, *optional_columns]
    date_columns = DATE_STRING_COLUMNS if options.date_format else ()
    typed_columns = numbers | {
        name: to_iso_string(col(name), options.date_format) for name in date_columns
    }
    if options.split_files and not as_stream:
        records = _records_from_split_files(exports, feeds, columns)
    else:
        records = _records_from_whole_files(
            exports.stream() if as_stream else exports.texts(), feeds, columns
        )
    parsed = records.select(
        "*",
        with_pushdown_barrier(
            fields=transform(parse_csv_fields(col("record")), missing_as_null)
        ),
    )
    return parsed.withColumns(
        {name: get("fields", col("at")[name] - 1) for name in columns}
    ).select(
        "file_id",
        "feed",
        "status",
        outcome.alias("outcome"),
        has_bad_number.alias("bad_number"),
        (col("index") + 1).cast("bigint").alias("record_no"),
        "record",
        *(
            typed_columns[name].alias(name) if name in typed_columns else name
            for name in types
        ),
        *optional_columns,
    )


def parse_reviews(
    spark: SparkSession, data_dir: str, options: CsvOptions, as_stream: bool = False
) -> DataFrame:
    """Run :func:`parse_exports` on the review files, including comments, and on files that match no feed."""
    return parse_exports(
        Exports(spark, data_dir, options.feed_paths, [REVIEW_FEED]),
        options,
        ["review_comment"],
        as_stream,
    )


def is_loaded() -> Column:
    return col("outcome") == LOADED


def route_records(records: DataFrame) -> DataFrame:
    """Add the target ``table`` for loaded records. Only rejected records keep their raw text."""
    return records.withColumns(
        {
            "table": when(is_loaded(), col("feed")),
            "record": when(~is_loaded(), col("record")),
        }
    )


def select_feed_records(routed: DataFrame, feed: str) -> DataFrame:
    """Return the loaded records of one feed, with its declared columns."""
    return routed.filter(col("table") == feed).select(*FEEDS[feed])


def select_quarantined(routed: DataFrame) -> DataFrame:
    """Return one row per rejected file or record, with the rejection reason."""
    return (
        routed.filter(col("table").isNull())
        .select(
            "file_id",
            "feed",
            coalesce("outcome", "status").alias("reason"),
            "record_no",
            "record",
        )
        .filter(col("reason") != LOADED)
    )


def build_load_report(records: DataFrame) -> DataFrame:
    """Return each file's status and record counts by outcome."""
    return records.groupBy("file_id", "feed", "status").agg(
        count_if(is_loaded()).alias("n_loaded"),
        count_if(col("outcome") == "malformed").alias("n_malformed"),
        count_if(col("outcome") == "null_key").alias("n_null_key"),
        count_if(is_loaded() & col("bad_number")).alias("n_bad_number"),
    )
