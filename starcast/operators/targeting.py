"""Campaign audience selection and targeting metrics based on predicted probabilities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    least,
    lit,
    rint,
)

from starcast.columns import CUSTOMER, LABEL
from starcast.functions.numbers import safe_divide, total
from starcast.operators.ranking import with_position

AUDIENCE_THRESHOLD = 0.5

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def to_summable_decimal(probability: Column) -> Column:
    """Cast a probability to decimal so that sums do not depend on row order or batching."""
    return probability.cast("decimal(28,20)")


def mean_probability(probability_sum: Column, n_rows: Column) -> Column:
    return probability_sum.cast("double") / n_rows


def is_selected(threshold: float = AUDIENCE_THRESHOLD) -> Column:
    return col("probability") >= threshold


def audience_candidates(scored_items: DataFrame) -> DataFrame:
    """Return the scored item count, distinct order count and mean probability for each customer."""
    return scored_items.groupBy(CUSTOMER).agg(
        count("*").alias("n_rows"),
        count_distinct("order_id").alias("n_orders"),
        mean_probability(
            F.sum(to_summable_decimal(col("probability"))), count("*")
        ).alias("probability"),
    )


def threshold_curve(scored: DataFrame) -> DataFrame:
    """Compute reach, precision and recall at each probability threshold from 0% to 100%, in 1% steps."""
    rounded_pct = rint(col("probability") * 100).cast("int")
    max_threshold_met = rounded_pct - (col("probability") < rounded_pct / 100).cast(
        "int"
    )
    all_thresholds = scored.sparkSession.range(0, 101, numPartitions=1).select(
        col("id").cast("int"), lit(None)
    )
    threshold_window = Window.orderBy(desc("threshold_pct"))
    return (
        scored.select(max_threshold_met.alias("threshold_pct"), LABEL)
        .union(all_thresholds)
        .groupBy("threshold_pct")
        .agg(count(LABEL).alias("n_here"), total(LABEL).alias("n_positive_here"))
        .select(
            "threshold_pct",
            F.sum("n_here")
            .over(threshold_window.rowsBetween(*_UNBOUNDED_FRAME))
            .alias("n_rows"),
            F.sum("n_positive_here")
            .over(threshold_window.rowsBetween(*_UNBOUNDED_FRAME))
            .alias("n_positive"),
            F.sum("n_here").over(threshold_window).alias("n_selected"),
            F.sum("n_positive_here").over(threshold_window).alias("tp"),
        )
        .withColumn("precision", safe_divide(col("tp"), col("n_selected")))
        .withColumn("recall", safe_divide(col("tp"), col("n_positive")))
    )


def gain_deciles(scored: DataFrame) -> DataFrame:
    """Compute positives, cumulative gain and lift per decile of descending probability, breaking ties by hash."""
    ranked = with_position(
        scored.select("row_hash", "probability", LABEL),
        [desc("probability"), "row_hash"],
    )
    decile_window = Window.orderBy("decile")
    total_rows = F.sum("n_rows").over(decile_window.rowsBetween(*_UNBOUNDED_FRAME))
    total_positive = F.sum("n_positive").over(
        decile_window.rowsBetween(*_UNBOUNDED_FRAME)
    )
    return (
        ranked.groupBy(
            expr("1 + (10 * position) DIV group_size").cast("int").alias("decile")
        )
        .agg(
            count("*").alias("n_rows"),
            F.sum(LABEL).alias("n_positive"),
            avg(to_summable_decimal(col("probability")))
            .cast("double")
            .alias("mean_probability"),
        )
        .withColumn(
            "cumulative_gain",
            safe_divide(F.sum("n_positive").over(decile_window), total_positive),
        )
        .withColumn(
            "lift",
            safe_divide(col("n_positive") / col("n_rows"), total_positive / total_rows),
        )
    )


def calibration(scored: DataFrame) -> DataFrame:
    """Compare the mean predicted probability with the observed positive rate in each 10% probability bin."""
    bin_start_pct = least(floor(col("probability") * 10) * 10, lit(90)).cast("int")
    return (
        scored.groupBy(bin_start_pct.alias("from_pct"))
        .agg(
            count("*").alias("n_rows"),
            F.sum(LABEL).alias("n_positive"),
            avg(to_summable_decimal(col("probability")))
            .cast("double")
            .alias("mean_probability"),
            avg(LABEL).alias("positive_share"),
        )
        .withColumn("overestimate", col("mean_probability") - col("positive_share"))
    )
