"""Streaming ingestion of review CSV exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starcast.columns import LABEL, SCORE
from starcast.operators.cleaning import positive_label
from starcast.session import run_concurrently
from starcast.sources import csv_feeds
from starcast.storage.scratch import releases_intermediates
from starcast.storage.tables import SummaryTable, Table, output_folder
from starcast.streaming.micro_batches import run_stream

__all__ = ["csv_review_file_stream"]


@releases_intermediates
def csv_review_file_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Label and append valid records from new review files, quarantine invalid ones, and update counts per score.

    Files from other known feeds are skipped. Files from unknown feeds are quarantined.
    """
    out = output_folder(spark, out_dir)
    reviews = Table(out / "labelled_reviews")
    quarantine = Table(out / "review_quarantine")
    counts = SummaryTable(out / "review_counts", [SCORE, LABEL], {"n_reviews": F.sum})

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(csv_feeds.is_loaded())
        labelled_df = valid_df.select(
            "file_id",
            "order_id",
            SCORE,
            "review_comment",
            positive_label().alias(LABEL),
        )
        writes = [
            partial(reviews.append, labelled_df, batch_id),
            partial(
                quarantine.append, csv_feeds.select_quarantined(batch_df), batch_id
            ),
            partial(
                counts.upsert, labelled_df.withColumn("n_reviews", lit(1)), batch_id
            ),
        ]
        run_concurrently(spark, writes)

    stream_df = csv_feeds.route_records(
        csv_feeds.parse_reviews(spark, data_dir, csv_feeds.DEFAULT_CSV, as_stream=True)
    )
    run_stream(
        stream_df, write_batch, out / "checkpoints" / "labelled_reviews", interval
    )
    return counts.read()
