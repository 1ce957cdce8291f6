"""Jobs that split, encode and scale the cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    stddev_pop,
    try_divide,
    when,
)

from starcast.columns import CUSTOMER, FEATURES, LABEL, STATE, TEST, TRAIN
from starcast.functions.hashing import dataset_fingerprint
from starcast.operators.cleaning import build_cohort
from starcast.operators.encoding import (
    encode_out_of_fold,
    has_means,
    mean_scores,
    merge_scores,
)
from starcast.operators.preparation import Preparation
from starcast.operators.quantiles import unpivot_features
from starcast.operators.scaling import scale_stats
from starcast.operators.splitting import (
    in_split,
    split_by_order,
    with_order_folds,
    with_stratified_folds,
)
from starcast.sources.shop import read_shop
from starcast.storage.scratch import releases_intermediates
from starcast.storage.tables import Table, log_report, output_folder, write_tables

__all__ = [
    "approx_scale_stats",
    "customer_mean_scores",
    "customer_mean_upsert",
    "feature_label_profile",
    "holdout_split",
    "mean_encoded_rows",
    "model_feature_table",
    "order_grouped_split",
    "out_of_fold_encoding",
    "robust_scale_stats",
    "split_sizes",
    "state_mean_scores",
    "stratified_folds",
    "train_scaled_test_rows",
]


def prepare(spark: SparkSession, data_dir: str) -> Preparation:
    """Build the cohort from the source tables in ``data_dir`` and wrap it in a ``Preparation``."""
    return Preparation(build_cohort(read_shop(spark, data_dir)))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cohort's rows 80/20 into train and test sets, pseudo-randomly but deterministically."""
    return prepare(spark, data_dir).rows


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report train and test row counts, including the rows excluded for unseen customers or states."""
    return prepare(spark, data_dir).split_sizes()


def customer_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of mean review score per customer from the training set."""
    return mean_scores(
        holdout_split(spark, data_dir).filter(in_split(TRAIN)), CUSTOMER
    ).drop("score_sum")


def state_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of mean review score per state from the training set."""
    return mean_scores(
        holdout_split(spark, data_dir).filter(in_split(TRAIN)), STATE
    ).drop("score_sum")


def mean_encoded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the training set's customer and state means to every row, and flag the rows that have both."""
    encoded = prepare(spark, data_dir).encoded
    return encoded.select(
        "row_hash",
        "split",
        CUSTOMER,
        STATE,
        *FEATURES,
        LABEL,
        has_means().alias("usable")
    )


def robust_scale_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and scaling divisor of each feature, separately for train and test."""
    return scale_stats(prepare(spark, data_dir).usable, ["split"])


def approx_scale_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the scaling statistics with quantile sketches to avoid shuffling feature values."""
    return scale_stats(
        prepare(spark, data_dir).encoded.filter(has_means()), ["split"], exact=False
    )


@releases_intermediates
def model_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write model-ready train and test sets, along with their lookup tables, scaling statistics and row counts."""
    prepared = prepare(spark, data_dir)
    stored = write_tables(
        output_folder(spark, out_dir),
        train_features=prepared.features.filter(in_split(TRAIN)),
        test_features=prepared.features.filter(in_split(TEST)),
        customer_means=prepared.encoding.customers,
        state_means=prepared.encoding.states,
        scale_stats=prepared.scale_stats(),
        split_sizes=prepared.split_sizes(),
    )
    log_report("Rows with and without means", stored["split_sizes"])
    return stored["train_features"].unionByName(stored["test_features"])


def train_scaled_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale test rows with training statistics, as in production, and measure the shift from test-fitted scaling."""
    prepared = prepare(spark, data_dir)
    train_scaler = prepared.scaling(TRAIN)
    test_scaler = prepared.scaling(TEST)
    max_shift = greatest(
        *(
            F.abs(train_scaler.scaled(name) - test_scaler.scaled(name))
            for name in FEATURES
        )
    )
    return train_scaler.apply(
        prepared.usable.filter(in_split(TEST)).withColumn("max_shift", max_shift)
    ).drop("split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the usable training rows to five cross-validation folds, stratified by label."""
    # A training row has both means if and only if both keys are non-null, so encoding can be skipped.
    is_usable = col(CUSTOMER).isNotNull() & col(STATE).isNotNull()
    train = holdout_split(spark, data_dir).filter(in_split(TRAIN) & is_usable)
    return with_stratified_folds(train.select("row_hash", LABEL))


def order_grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cohort by order, so that rows sharing a review are always in the same split."""
    return split_by_order(build_cohort(read_shop(spark, data_dir), with_order=True))


def out_of_fold_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-encode customers and states out of fold to prevent target leakage from a row's own order."""
    encoded = encode_out_of_fold(with_order_folds(order_grouped_split(spark, data_dir)))
    return encoded.select(
        "order_id", "split", "fold", CUSTOMER, STATE, *FEATURES, LABEL
    )


def feature_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's range and label correlation on the training set, to check importances and leakage."""
    train = prepare(spark, data_dir).encoded.filter(in_split(TRAIN) & has_means())
    value, label = col("value"), col(LABEL)
    has_variance = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    correlation = try_divide(
        covar_pop(value, label), stddev_pop(value) * stddev_pop(label)
    )
    return (
        unpivot_features(train, FEATURES, keep=[LABEL])
        .groupBy("feature")
        .agg(
            count("*").alias("n_rows"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(when(label == 1, value)).alias("mean_if_positive"),
            avg(when(label == 0, value)).alias("mean_if_negative"),
            when(has_variance, correlation).alias("correlation"),
        )
    )


def upsert_customer_means(lookup: Table, batch_df: DataFrame, batch: int) -> DataFrame:
    """Upsert a batch of review scores into the customer lookup table, skipping batch IDs already applied."""
    if batch > lookup.last_batch():
        lookup.replace(
            merge_scores(lookup.read(), batch_df, CUSTOMER),
            batch=batch,
            stamp=lookup.stamp(),
        )
    return lookup.read()


@releases_intermediates
def customer_mean_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the training set's customer means to a lookup table, then upsert the holdout review scores."""
    split_df = holdout_split(spark, data_dir)
    lookup = Table(output_folder(spark, out_dir) / "customer_means")
    fingerprint = split_df.agg(dataset_fingerprint("row_hash")).first()[0]
    if lookup.stamp() != fingerprint:
        lookup.replace(
            mean_scores(split_df.filter(in_split(TRAIN)), CUSTOMER), stamp=fingerprint
        )
    return upsert_customer_means(lookup, split_df.filter(in_split(TEST)), batch=1).drop(
        "score_sum"
    )
