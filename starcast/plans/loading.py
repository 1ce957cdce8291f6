"""Jobs that ingest raw CSV exports.

``data_dir`` is a directory of CSV files, or a directory with a ``csv_files`` table that holds one file per row.
``csv`` holds the :class:`~starcast.sources.csv_feeds.CsvOptions` for exports with non-default names, dates or sizes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.columns import SCORE
from starcast.operators.cleaning import build_cohort, class_counts
from starcast.sources import csv_feeds
from starcast.sources.csv_feeds import DEFAULT_CSV, CsvOptions
from starcast.sources.exports import FEEDS, Exports
from starcast.sources.shop import SHOP_TABLES, Shop
from starcast.storage.scratch import materialize, releases_intermediates
from starcast.storage.tables import output_folder, write_reports, write_tables

__all__ = [
    "csv_quarantine",
    "csv_review_scan",
    "csv_source_load",
    "csv_to_labelled_cohort",
]


def _read_routed_records(
    spark: SparkSession, data_dir: str, csv: CsvOptions
) -> DataFrame:
    return csv_feeds.route_records(
        csv_feeds.parse_exports(Exports(spark, data_dir, csv.feed_paths), csv)
    )


def load_exports(
    spark: SparkSession, data_dir: str, csv: CsvOptions = DEFAULT_CSV
) -> dict[str, DataFrame]:
    """Parse all exports once and return one table per feed, plus ``quarantine`` and ``load_report``."""
    records = materialize(
        _read_routed_records(spark, data_dir, csv),
        partition_by=("table",),
        compact=True,
    )
    tables = {feed: csv_feeds.select_feed_records(records, feed) for feed in FEEDS}
    return tables | {
        "quarantine": csv_feeds.select_quarantined(records),
        "load_report": csv_feeds.build_load_report(records),
    }


def deduplicate_sources(tables: dict[str, DataFrame]) -> Shop:
    """Deduplicate the loaded feeds early to avoid join fan-out from duplicates that would be dropped later anyway."""
    return Shop(*(tables[feed].distinct() for feed in SHOP_TABLES))


def csv_review_scan(
    spark: SparkSession, data_dir: str, csv: CsvOptions = DEFAULT_CSV
) -> DataFrame:
    """Read the review exports, matching columns by header name and supporting multi-line comments.

    Missing fields are padded with nulls, records with extra fields are skipped, and records with null keys are kept.
    """
    records = csv_feeds.parse_reviews(spark, data_dir, csv)
    return records.filter(col("outcome") != "malformed").select(
        "file_id", "order_id", SCORE, "review_comment"
    )


@releases_intermediates
def csv_source_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv: CsvOptions = DEFAULT_CSV,
) -> DataFrame:
    """Load the six feeds into typed tables, quarantine invalid input, and return a report of all files and records.

    Each table is fully overwritten, so rerunning an interrupted load neither loses nor duplicates records.
    """
    return write_tables(
        output_folder(spark, out_dir), **load_exports(spark, data_dir, csv)
    )["load_report"]


def csv_quarantine(
    spark: SparkSession, data_dir: str, csv: CsvOptions = DEFAULT_CSV
) -> DataFrame:
    """List the files and records that a load would reject, with the reason and raw text, for the data provider."""
    return csv_feeds.select_quarantined(_read_routed_records(spark, data_dir, csv))


@releases_intermediates
def csv_to_labelled_cohort(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv: CsvOptions = DEFAULT_CSV,
) -> DataFrame:
    """Build the labelled cohort from raw exports and write it, along with a quarantine table and the class counts."""
    out = output_folder(spark, out_dir)
    tables = load_exports(spark, data_dir, csv)
    stored = write_tables(
        out,
        cohort=build_cohort(deduplicate_sources(tables)),
        quarantine=tables["quarantine"],
    )
    write_reports(out, class_balance=class_counts(stored["cohort"]))
    return stored["cohort"]
