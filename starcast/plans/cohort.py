"""Jobs that build and profile the repeat-customer cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, floor

from starcast.columns import CUSTOMER, DURATION_COLUMNS, LABEL, SCORE, STATE
from starcast.operators.cleaning import (
    build_cohort,
    class_counts,
    clean_rows,
    rejection_reason,
)
from starcast.operators.facts import fact_rows
from starcast.sources.shop import read_shop
from starcast.storage.scratch import releases_intermediates
from starcast.storage.tables import Table, output_folder

__all__ = [
    "class_balance",
    "clean_order_rows",
    "labelled_cohort",
    "positive_share_by_delay",
    "rejected_fact_rows",
    "repeat_customer_profile",
    "state_positive_reviews",
]


def clean_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, complete, deduplicated rows for all customers, each with its original fact row count."""
    return clean_rows(read_shop(spark, data_dir))


@releases_intermediates
def rejected_fact_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every fact row that cleaning discards, with the first check it fails."""
    rejected = (
        fact_rows(read_shop(spark, data_dir), timed=True)
        .select(
            "order_id",
            "product_id",
            SCORE,
            "price",
            *DURATION_COLUMNS,
            rejection_reason().alias("reason")
        )
        .filter(col("reason").isNotNull())
    )
    return Table(output_folder(spark, out_dir) / "rejected_facts").replace(rejected)


@releases_intermediates
def labelled_cohort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the training cohort: the cleaned rows of repeat customers, labelled positive at four or more stars."""
    return Table(output_folder(spark, out_dir) / "cohort").replace(
        build_cohort(read_shop(spark, data_dir))
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cohort's rows per label to check for class imbalance."""
    return class_counts(build_cohort(read_shop(spark, data_dir)))


def state_positive_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and rate of positive reviews from repeat customers in each state."""
    cohort = build_cohort(read_shop(spark, data_dir))
    return cohort.groupBy(STATE).agg(
        count("*").alias("n_rows"),
        F.sum(LABEL).alias("n_positive"),
        count_distinct(CUSTOMER).alias("n_customers"),
        avg(LABEL).alias("positive_share"),
        avg(SCORE).alias("mean_score"),
    )


def repeat_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each repeat customer, and flag those whose rows all come from a single order."""
    return (
        build_cohort(read_shop(spark, data_dir), with_order=True)
        .filter(col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("order_id").alias("n_orders"),
            count_distinct("product_id").alias("n_products"),
            count_distinct(STATE).alias("n_states"),
            F.sum(LABEL).alias("n_positive"),
            avg(SCORE).alias("mean_score"),
        )
        .withColumn("single_order", col("n_orders") == 1)
    )


def positive_share_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews by whole days to carrier handoff and whether it was after the estimated delivery date."""
    handling_days = floor("days_pay_delivery").cast("int").alias("handling_days")
    past_estimate = (col("days_expec_del_vs_actual_del") < 0).alias("past_estimate")
    cohort = build_cohort(read_shop(spark, data_dir))
    return cohort.groupBy(handling_days, past_estimate).agg(
        count("*").alias("n_rows"),
        F.sum(LABEL).alias("n_positive"),
        avg(LABEL).alias("positive_share"),
        avg(SCORE).alias("mean_score"),
    )
