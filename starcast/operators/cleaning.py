"""Clean fact rows and build the labelled cohort of repeat customers."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, when

from starcast.columns import (
    CLEAN_COLUMNS,
    COHORT_COLUMNS,
    CUSTOMER,
    DURATION_COLUMNS,
    LABEL,
    SCORE,
    STATE,
)
from starcast.functions.numbers import all_not_null
from starcast.operators.facts import weighted_fact_rows
from starcast.operators.narrowing import should_bloom_filter, split_by_bloom_filter
from starcast.sources.shop import Shop
from starcast.storage.scratch import materialize

MIN_POSITIVE_SCORE = 4

# A row is incomplete if any of these is null. Customer, city and state are nullable.
REQUIRED_COLUMNS = (
    SCORE,
    "product_photos_qty",
    "seller_id",
    "price",
    "product_category_name",
    "product_id",
)
# How each extra column is aggregated when fact rows are deduplicated.
_DEDUP_AGGREGATES = {"order_id": F.min, "n_copies": F.sum}
# Prefiltering duplicates with a Bloom filter saves disk but adds scans, so it is only used for large shuffles.
_DUPLICATE_PREFILTER_COST = 8


@dataclass(frozen=True)
class OutlierBounds:
    """Exclusive bounds, in days, outside which a duration is an outlier."""

    min_pay_expect: float = -40
    max_pay_delivery: float = 50
    min_expec_del_vs_actual_del: float = -80

    def contain_row(self) -> Column:
        return (
            (col("days_pay_expect") > self.min_pay_expect)
            & (col("days_pay_delivery") < self.max_pay_delivery)
            & (col("days_expec_del_vs_actual_del") > self.min_expec_del_vs_actual_del)
        )


DEFAULT_BOUNDS = OutlierBounds()


def is_chronological() -> Column:
    """Check that payment was approved strictly before both the carrier hand-off and the estimated delivery date."""
    return (col("days_pay_expect") < 0) & (col("days_pay_delivery") > 0)


def is_complete() -> Column:
    return all_not_null(REQUIRED_COLUMNS)


def positive_label() -> Column:
    """Return 1 for a review score of four or more, 0 for a lower score, and null for a missing score."""
    return (col(SCORE) >= MIN_POSITIVE_SCORE).cast("int")


def rejection_reason(bounds: OutlierBounds = DEFAULT_BOUNDS) -> Column:
    """Return the first validation check a fact row fails, or null if it passes them all."""
    return (
        when(~all_not_null(DURATION_COLUMNS), "missing_date")
        .when(~is_chronological(), "chronology")
        .when(~bounds.contain_row(), "outlier")
        .when(~is_complete(), "incomplete")
    )


def _valid_rows(shop: Shop, bounds: OutlierBounds, by: Sequence[str] = ()) -> DataFrame:
    return weighted_fact_rows(shop, by).filter(
        is_chronological() & bounds.contain_row() & is_complete()
    )


def _dedup_aggregations(columns: Iterable[str]) -> list[Column]:
    return [_DEDUP_AGGREGATES[name](name).alias(name) for name in columns]


def clean_rows(
    shop: Shop, bounds: OutlierBounds = DEFAULT_BOUNDS, by: Sequence[str] = ()
) -> DataFrame:
    """Return valid, complete, deduplicated fact rows with their minimum ``order_id`` and total ``n_copies``.

    ``by`` lists extra review columns to include in the deduplication key.
    """
    return (
        _valid_rows(shop, bounds, by)
        .groupBy(*CLEAN_COLUMNS, *by)
        .agg(*_dedup_aggregations(_DEDUP_AGGREGATES))
    )


def with_salt(df: DataFrame) -> DataFrame:
    """Add the ``salt`` column that the singleton filters use to spread a key's rows across partitions."""
    return df.withColumn("salt", F.hash(*CLEAN_COLUMNS))


def find_singleton_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key``, including null, that occur in exactly one row, with that row's salt."""
    counts = df.groupBy(key).agg(
        count("*").alias("n_rows"), F.min("salt").alias("lone_salt")
    )
    return counts.filter(col("n_rows") == 1).select(
        col(key).alias("lone_key"), "lone_salt"
    )


def singleton_join_condition(key: str) -> Column:
    """Build the condition for joining salted rows to the output of :func:`find_singleton_keys`.

    Joining on the salt as well as the key avoids skew by spreading a hot key's rows evenly across tasks.
    """
    return col(key).eqNullSafe(col("lone_key")) & (col("salt") == col("lone_salt"))


def drop_singleton_states(df: DataFrame) -> DataFrame:
    """Keep the salted rows whose state occurs at least twice. Scans ``df`` twice."""
    # Singleton states are rare. Materializing them gives Spark size statistics, so it can join without a shuffle.
    return df.join(
        materialize(find_singleton_keys(df, STATE)),
        singleton_join_condition(STATE),
        "left_anti",
    )


def _anti_join_singleton_customers(df: DataFrame, singletons: DataFrame) -> DataFrame:
    # Singleton keys are narrow, unique and evenly distributed. A hash join avoids sorting and spilling the wide rows.
    return df.join(
        singletons.hint("shuffle_hash"), singleton_join_condition(CUSTOMER), "left_anti"
    )


def drop_singleton_customers(df: DataFrame) -> DataFrame:
    """Keep the salted rows whose customer occurs at least twice. Scans ``df`` twice, or three times if it is large."""
    singletons = find_singleton_keys(df, CUSTOMER)
    if not should_bloom_filter(df):
        return _anti_join_singleton_customers(df, singletons)
    singletons = materialize(singletons, compact=True)
    candidates, repeat_rows = split_by_bloom_filter(
        df, singletons.select(col("lone_salt").alias("salt")), "salt"
    )
    return _anti_join_singleton_customers(candidates, singletons).union(repeat_rows)


def materialize_clean_rows(
    shop: Shop, bounds: OutlierBounds = DEFAULT_BOUNDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Materialize the salted clean rows, plus the ``keep`` columns, so the sources are joined only once.

    Duplicates share a salt, so for a large shop only the salts are shuffled, followed by the candidate duplicates.
    """
    if not should_bloom_filter(shop.items, _DUPLICATE_PREFILTER_COST):
        return materialize(
            with_salt(clean_rows(shop, bounds).select(*CLEAN_COLUMNS, *keep)),
            compact=True,
        )
    # Adding zero normalizes a price of -0.0 to 0.0, matching groupBy.
    valid = _valid_rows(shop, bounds).withColumn("price", col("price") + 0.0)
    salted = materialize(with_salt(valid.select(*CLEAN_COLUMNS, *keep)), compact=True)
    candidates, unique = split_by_bloom_filter(
        salted, salted.groupBy("salt").count().filter(col("count") > 1), "salt"
    )
    deduplicated = candidates.groupBy(*CLEAN_COLUMNS).agg(
        *_dedup_aggregations(keep), F.min("salt").alias("salt")
    )
    return unique.unionByName(materialize(deduplicated, compact=True))


def build_cohort_from_clean_rows(
    clean: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the same cohort as :func:`build_cohort` from the output of :func:`materialize_clean_rows`."""
    cohort = drop_singleton_customers(drop_singleton_states(clean))
    return cohort.withColumn(LABEL, positive_label()).select(*COHORT_COLUMNS, *keep)


def build_cohort(
    shop: Shop, bounds: OutlierBounds = DEFAULT_BOUNDS, with_order: bool = False
) -> DataFrame:
    """Label the clean rows left after dropping singleton states, then customers, optionally keeping ``order_id``.

    Each filter runs once. Two distinct rows from the same order are enough to count as a repeat customer.
    """
    extra_columns = ["order_id"] if with_order else []
    return build_cohort_from_clean_rows(
        materialize_clean_rows(shop, bounds, extra_columns), extra_columns
    )


def class_counts(cohort: DataFrame) -> DataFrame:
    """Return the row count, share and size rank of each class present in the cohort."""
    size_window = Window.orderBy(desc("n_rows"), LABEL)
    n_total = F.sum("n_rows").over(
        size_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        cohort.groupBy(LABEL)
        .agg(count("*").alias("n_rows"))
        .withColumns(
            {
                "share": col("n_rows") / n_total,
                "size_rank": row_number().over(size_window),
            }
        )
    )
