"""Streaming jobs that process prediction requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starcast.columns import CUSTOMER
from starcast.models.published import ReviewModel
from starcast.operators.encoding import is_ready
from starcast.operators.feedback import (
    REVIEW_TOTALS,
    review_changes,
    with_latest_review,
)
from starcast.operators.targeting import (
    is_selected,
    mean_probability,
    to_summable_decimal,
)
from starcast.plans.features import prepare
from starcast.plans.scoring import load_or_publish_model, request_inputs
from starcast.sources.shop import stream_table
from starcast.storage.files import Location
from starcast.storage.scratch import releases_intermediates, scratch_space
from starcast.storage.tables import SummaryTable, Table, output_folder
from starcast.streaming.micro_batches import run_stream, deduplicate_stream

__all__ = [
    "campaign_audience_stream",
    "request_coverage_stream",
    "request_label_stream",
    "score_request_stream",
]

ANSWER_COLUMNS = (
    "request_id",
    "requested_at",
    CUSTOMER,
    "status",
    "probability",
    "prediction",
)


def _stream_unique_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_stream(
        request_inputs(stream_table(spark, data_dir, "score_requests")), "request_id"
    )


@releases_intermediates
def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score each request once as it arrives. Requests that cannot be scored get a status but no prediction."""
    out = output_folder(spark, out_dir)
    model = load_or_publish_model(data_dir, out, model_dir)
    predictions = Table(out / "request_predictions")

    def append_predictions(requests_df: DataFrame, batch_id: int) -> None:
        predictions.append(
            model.score_batch(requests_df).select(*ANSWER_COLUMNS), batch_id
        )

    run_stream(
        _stream_unique_requests(spark, data_dir),
        append_predictions,
        out / "checkpoints" / "request_predictions",
        interval,
    )
    return predictions.read()


def _audience_totals(out: Location) -> SummaryTable:
    aggregations = {
        "n_requests": F.sum,
        "last_requested_at": F.max,
        "probability_sum": F.sum,
    }
    return SummaryTable(out / "request_audience", [CUSTOMER], aggregations)


def current_audience(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the customers scored so far by :func:`campaign_audience_stream`, with a ``selected`` flag."""
    probability = mean_probability(col("probability_sum"), col("n_requests"))
    customers_df = (
        _audience_totals(Location(spark, out_dir))
        .read()
        .withColumn("probability", probability)
    )
    return customers_df.withColumn("selected", is_selected()).drop("probability_sum")


@releases_intermediates
def campaign_audience_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming requests and update audience membership from each customer's running mean probability."""
    out = output_folder(spark, out_dir)
    model = load_or_publish_model(data_dir, out, model_dir)
    totals = _audience_totals(out)

    def upsert_audience(requests_df: DataFrame, batch_id: int) -> None:
        scored_df = model.score_batch(requests_df).filter(is_ready())
        updates_df = scored_df.select(
            CUSTOMER,
            lit(1).alias("n_requests"),
            col("requested_at").alias("last_requested_at"),
            to_summable_decimal(col("probability")).alias("probability_sum"),
        )
        # Materialize to avoid skew: aggregating right after the customer lookup would keep a hot key in one task.
        with scratch_space(spark) as scratch:
            totals.upsert(scratch.store(updates_df), batch_id)

    run_stream(
        _stream_unique_requests(spark, data_dir),
        upsert_audience,
        out / "checkpoints" / "request_audience",
        interval,
    )
    return current_audience(spark, out.path)


def _coverage_totals(out: Location) -> SummaryTable:
    aggregations = {
        "n_requests": F.sum,
        "first_requested_at": F.min,
        "last_requested_at": F.max,
    }
    return SummaryTable(
        out / "request_coverage", ["request_day", "status"], aggregations
    )


@releases_intermediates
def request_coverage_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count requests by day and status. The status marks a request as scorable or gives the reason it is not."""
    out = output_folder(spark, out_dir)
    encoding = (
        ReviewModel.load(Location(spark, model_dir))
        if model_dir
        else prepare(spark, data_dir)
    ).encoding
    totals = _coverage_totals(out)

    def upsert_coverage(requests_df: DataFrame, batch_id: int) -> None:
        updates_df = (
            encoding.for_batch(requests_df)
            .with_status(requests_df)
            .select(
                col("requested_at").cast("date").alias("request_day"),
                "status",
                lit(1).alias("n_requests"),
                col("requested_at").alias("first_requested_at"),
                col("requested_at").alias("last_requested_at"),
            )
        )
        totals.upsert(updates_df, batch_id)

    run_stream(
        _stream_unique_requests(spark, data_dir),
        upsert_coverage,
        out / "checkpoints" / "request_coverage",
        interval,
    )
    return totals.read()


def _label_totals(out: Location) -> SummaryTable:
    aggregations = {"requested_at": F.max, CUSTOMER: F.max, **REVIEW_TOTALS}
    return SummaryTable(out / "request_labels", ["request_id"], aggregations)


def current_labels(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the requests processed so far by :func:`request_label_stream`, each with its latest review, if any."""
    return with_latest_review(
        _label_totals(Location(spark, out_dir))
        .read()
        .filter(col("requested_at").isNotNull())
    )


@releases_intermediates
def request_label_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update request labels from requests and reviews that may arrive out of order or arbitrarily late.

    Both streams upsert into one aggregate per request, so an early review is retained until its request arrives.
    """
    out = output_folder(spark, out_dir)
    requests_df = stream_table(spark, data_dir, "score_requests").select(
        "request_id", "requested_at", CUSTOMER
    )
    reviews_df = review_changes(
        deduplicate_stream(
            stream_table(spark, data_dir, "request_reviews"), "feedback_id"
        )
    )
    updates_df = requests_df.unionByName(reviews_df, allowMissingColumns=True)
    run_stream(
        updates_df,
        _label_totals(out).upsert,
        out / "checkpoints" / "request_labels",
        interval,
    )
    return current_labels(spark, out.path)
