"""Target encoding of customers and states by mean review score."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, get, lit, when

from starcast.columns import (
    CUSTOMER,
    MEAN_FEATURES,
    ORDER_FEATURES,
    SCORE,
    STATE,
    TRAIN,
)
from starcast.functions.numbers import all_not_null
from starcast.operators.narrowing import with_lookup_hint, prefilter_for_join
from starcast.operators.splitting import N_FOLDS, in_split
from starcast.session import run_concurrently
from starcast.storage.files import Location
from starcast.storage.scratch import materialize

# Maps each key column to its encoded feature column.
MEAN_COLUMN_BY_KEY = {CUSTOMER: "mean_by_customer", STATE: "mean_by_state"}
READY = "ready"


def mean_scores(df: DataFrame, key: str) -> DataFrame:
    """Compute ``n_rows``, ``score_sum`` and the unsmoothed mean of the raw score for each non-null key."""
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("n_rows"), F.sum(SCORE).alias("score_sum"))
        .withColumn(MEAN_COLUMN_BY_KEY[key], col("score_sum") / col("n_rows"))
    )


def merge_scores(lookup: DataFrame, new_rows: DataFrame, key: str) -> DataFrame:
    """Merge new rows into a :func:`mean_scores` lookup, adding ``previous_mean`` and the upsert ``outcome``."""
    mean_col = MEAN_COLUMN_BY_KEY[key]
    existing = lookup.select(
        key, "n_rows", "score_sum", col(mean_col).alias("previous_mean")
    )
    combined = existing.unionByName(
        mean_scores(new_rows, key).drop(mean_col), allowMissingColumns=True
    )
    outcome = when(count("previous_mean") == 0, "inserted").when(
        count("*") > 1, "updated"
    )
    return combined.groupBy(key).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("score_sum").alias("score_sum"),
        (F.sum("score_sum") / F.sum("n_rows")).alias(mean_col),
        F.max("previous_mean").alias("previous_mean"),
        outcome.otherwise("kept").alias("outcome"),
    )


def has_means() -> Column:
    return all_not_null(MEAN_FEATURES)


def scoring_status() -> Column:
    """Return ``ready`` if an encoded row has all its features, otherwise the first reason it cannot be scored."""
    return (
        when(~all_not_null(ORDER_FEATURES), "incomplete")
        .when(col("mean_by_customer").isNull(), "unseen_customer")
        .when(col("mean_by_state").isNull(), "unseen_state")
        .otherwise(READY)
    )


def is_ready() -> Column:
    return col("status") == READY


@dataclass(frozen=True)
class MeanEncoding:
    """Customer and state lookups fitted on training rows, kept as DataFrames because they grow with the data."""

    customers: DataFrame
    states: DataFrame

    @classmethod
    def fit(cls, train: DataFrame) -> "MeanEncoding":
        write_jobs = [
            partial(materialize, mean_scores(train, key), compact=True)
            for key in (CUSTOMER, STATE)
        ]
        return cls(*run_concurrently(train.sparkSession, write_jobs))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the customer and state means. Null or unseen keys get null, with no fallback to a global mean."""
        for key, lookup in ((CUSTOMER, self.customers), (STATE, self.states)):
            df = df.join(
                with_lookup_hint(lookup.select(key, MEAN_COLUMN_BY_KEY[key])),
                key,
                "left",
            )
        return df

    def with_status(self, df: DataFrame) -> DataFrame:
        """Add both means and the :func:`scoring_status` to unlabelled rows."""
        return self.apply(df).withColumn("status", scoring_status())

    def for_batch(self, batch: DataFrame) -> "MeanEncoding":
        """Return an encoding that gives ``batch`` the same means but is cheaper to apply if the batch is small."""
        return replace(
            self, customers=prefilter_for_join(self.customers, batch, CUSTOMER)
        )

    def save(self, folder: Location) -> None:
        self.customers.write.parquet((folder / "customer_means").path)
        self.states.write.parquet((folder / "state_means").path)

    @classmethod
    def load(cls, folder: Location) -> "MeanEncoding":
        read_parquet = folder.spark.read.parquet
        return cls(
            read_parquet((folder / "customer_means").path),
            read_parquet((folder / "state_means").path),
        )


def _out_of_fold_means(train: DataFrame, key: str, n_folds: int) -> DataFrame:
    """Compute an array of mean scores per key, where element i excludes fold i and the last uses all folds."""
    means = [avg(when(col("fold") != fold, col(SCORE))) for fold in range(n_folds)]
    return (
        train.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(array(*means, avg(SCORE)).alias("means"))
    )


def encode_out_of_fold(df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add both means, computed out of fold for training rows and from the full training set for test rows."""
    train = df.filter(in_split(TRAIN))
    write_jobs = [
        partial(materialize, _out_of_fold_means(train, key, n_folds))
        for key in MEAN_COLUMN_BY_KEY
    ]
    out_of_fold_mean = get("means", coalesce("fold", lit(n_folds)))
    for key, lookup in zip(
        MEAN_COLUMN_BY_KEY, run_concurrently(df.sparkSession, write_jobs)
    ):
        df = (
            df.join(lookup, key, "left")
            .withColumn(MEAN_COLUMN_BY_KEY[key], out_of_fold_mean)
            .drop("means")
        )
    return df
