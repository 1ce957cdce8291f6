"""Point-in-time mean scores as of each order's carrier hand-off."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    try_divide,
    when,
)

from starcast.columns import SCORE
from starcast.functions.dates import SECONDS_PER_DAY
from starcast.operators.encoding import MEAN_COLUMN_BY_KEY
from starcast.operators.facts import with_durations
from starcast.storage.scratch import materialize


def with_known_time(
    clean: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Add ``carrier_at``, the hand-off time, and ``known_at``, the later of that and the score's first submission."""
    first_answers = reviews.groupBy("order_id", SCORE).agg(
        F.min("answered_at").alias("answered_at")
    )
    known_at = when(
        col("answered_at").isNotNull(), greatest("answered_at", "carrier_at")
    ).alias("known_at")
    times = first_answers.join(with_durations(orders), "order_id").select(
        "order_id", SCORE, "carrier_at", known_at
    )
    return clean.join(times, ["order_id", SCORE])


def _to_epoch_seconds(timestamp_col: str) -> Column:
    """Convert to seconds since 1600-01-01. Hand-offs are whole seconds, so finer precision cannot affect results."""
    return (
        (col(timestamp_col) - lit("1600-01-01").cast("timestamp_ntz"))
        .cast("bigint")
        .alias("second")
    )


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window) - col(column)


def with_history(
    df: DataFrame, events: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Add the count and mean score of the ``events`` with the same ``key`` that were known before the hand-off.

    ``df`` must be a subset of ``events``. A window partitioned by key alone would put a large state in one task, so
    running sums are computed over days per key and over seconds per key and day. Both stay small even for hot keys.
    """
    known_scores = events.select(
        key, _to_epoch_seconds("known_at"), col(SCORE).alias("score")
    )
    lookup_times = events.select(key, _to_epoch_seconds("carrier_at"))
    per_second = materialize(
        known_scores.unionByName(lookup_times, allowMissingColumns=True)
        .dropna(subset=[key, "second"])
        .groupBy(key, "second")
        .agg(count("score").alias("n"), coalesce(F.sum("score"), lit(0)).alias("score"))
        .withColumn("day", floor(col("second") / SECONDS_PER_DAY))
    )
    by_day = Window.partitionBy(key).orderBy("day")
    by_second = Window.partitionBy(key, "day").orderBy("second")
    per_day = (
        per_second.groupBy(key, "day")
        .agg(F.sum("n").alias("n"), F.sum("score").alias("score"))
        .select(
            key,
            "day",
            _exclusive_running_sum("n", by_day).alias("n_earlier"),
            _exclusive_running_sum("score", by_day).alias("score_earlier"),
        )
    )
    n_known, score_sum = (
        col(f"{name}_earlier") + _exclusive_running_sum(name, by_second)
        for name in ("n", "score")
    )
    history = per_second.join(per_day, [key, "day"]).select(
        key,
        "second",
        n_known.alias(count_col),
        try_divide(score_sum, n_known).alias(MEAN_COLUMN_BY_KEY[key]),
    )
    joined = df.withColumn("second", _to_epoch_seconds("carrier_at")).join(
        history, [key, "second"], "left"
    )
    return joined.fillna({count_col: 0}).drop("second")
