"""Deterministic train/test splits and cross-validation folds with exact sizes."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from starcast.columns import COHORT_COLUMNS, CUSTOMER, LABEL, SCORE, STATE, TEST, TRAIN
from starcast.functions.dates import SECONDS_PER_DAY
from starcast.functions.hashing import hash_bucket, seeded_hash
from starcast.functions.numbers import format_integer
from starcast.operators.ranking import in_lowest_hash_fraction, with_position
from starcast.storage.scratch import materialize

TEST_SHARE = Fraction(1, 5)
SPLIT_SEED = 4567
N_FOLDS = 5
FOLD_SEED = 2015


def in_split(split: str) -> Column:
    return col("split") == split


def _with_split(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def row_hash(seed: int) -> Column:
    """Hash a cohort row. Prices are converted to cents and durations to seconds to avoid formatting floats."""
    return seeded_hash(
        seed,
        *map(col, (CUSTOMER, "customer_city", STATE, "seller_id", "product_id", SCORE)),
        format_integer(col("price") * 100),
        format_integer(col("days_pay_delivery") * SECONDS_PER_DAY),
        format_integer(col("days_pay_expect") * SECONDS_PER_DAY),
    )


def split_by_row(
    cohort: DataFrame, test_fraction: Fraction = TEST_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``row_hash`` and ``split``, assigning the ``test_fraction`` of rows with the lowest hashes to test."""
    hashed = materialize(cohort.withColumn("row_hash", row_hash(seed)), compact=True)
    return _with_split(
        hashed,
        in_lowest_hash_fraction(hashed, "row_hash", COHORT_COLUMNS, test_fraction),
    )


def split_by_order(
    cohort: DataFrame, test_fraction: Fraction = TEST_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``split``, keeping all rows of an ``order_id`` in the same split because they share its review."""
    order_hash = seeded_hash(seed, col("order_id"))
    hashed = materialize(cohort, compact=True).withColumn("order_hash", order_hash)
    orders = hashed.select("order_id").distinct().withColumn("order_hash", order_hash)
    return _with_split(
        hashed,
        in_lowest_hash_fraction(orders, "order_hash", ["order_id"], test_fraction),
    ).drop("order_hash")


def with_stratified_folds(train: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add ``fold``, assigning the rows of each class round-robin in hash order."""
    ranked = with_position(train, ["row_hash"], within=[LABEL])
    return ranked.select(
        *train.columns, (col("position") % n_folds).cast("int").alias("fold")
    )


def with_order_folds(
    df: DataFrame, n_folds: int = N_FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Add ``fold``, keeping an order's training rows in the same fold. Test rows get null."""
    return df.withColumn(
        "fold", when(in_split(TRAIN), hash_bucket(seed, col("order_id"), n_folds))
    )
