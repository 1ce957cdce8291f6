"""Refresh the cohort incrementally as review loads arrive, without a full rebuild."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, xxhash64

from starcast.columns import CLEAN_COLUMNS, CUSTOMER, LABEL, SCORE, STATE
from starcast.functions.numbers import total
from starcast.operators.cleaning import (
    clean_rows,
    singleton_join_condition,
    positive_label,
    with_salt,
)
from starcast.operators.narrowing import is_broadcastable, prefilter_for_join
from starcast.sources.shop import Shop, read_shop, read_table
from starcast.storage.files import Location
from starcast.storage.scratch import (
    Scratch,
    materialize,
    releases_intermediates,
    scratch_space,
)
from starcast.storage.tables import Table, output_folder

__all__ = ["cohort_incremental_refresh"]

# Start dates of the second and third loads.
LOAD_STARTS = ("2023-01-01", "2023-07-01")

_FILE_IDENTITY = ["file_path", "file_size", "file_modification_time"]


def _prefilter_sources(shop: Shop, scratch: Scratch) -> Shop:
    """Reduce shuffle by filtering the sources to reviewed orders when the reviews are small enough to broadcast."""
    if is_broadcastable(shop.items):
        return shop
    reviews = scratch.store(shop.reviews.select("order_id", SCORE, "seen_load"))
    if not is_broadcastable(reviews):
        return shop._replace(reviews=reviews)
    orders, items = (
        scratch.store(prefilter_for_join(df, reviews, "order_id"))
        for df in (shop.orders, shop.items)
    )
    customers = prefilter_for_join(shop.customers, orders, "customer_id")
    products = prefilter_for_join(shop.products, items, "product_id")
    return Shop(orders, customers, reviews, items, products)


def _filter_new_rows(df: DataFrame, history: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the salted rows of ``df`` that are not already in ``history``.

    Hashes are matched first, so full rows are shuffled only if a load duplicates many existing rows.
    """
    key = xxhash64("salt", CUSTOMER).alias("key")
    matched_keys = scratch.store(
        history.select(key).join(df.select(key), "key", "left_semi")
    )
    if is_broadcastable(matched_keys):
        history = scratch.store(
            history.select(*CLEAN_COLUMNS, key).join(matched_keys, "key", "left_semi")
        )
    join_condition = [
        col(f"new.{name}").eqNullSafe(col(f"old.{name}")) for name in CLEAN_COLUMNS
    ]
    return df.alias("new").join(history.alias("old"), join_condition, "left_anti")


def _singleton_key_candidates(df: DataFrame, key: str, n_rows: Column) -> DataFrame:
    """Return keys with exactly one row before or after this load, along with that row's salt and customer ID."""
    return (
        df.groupBy(col(key).alias("lone_key"))
        .agg(
            total(n_rows).alias("n_now"),
            total(n_rows, where=~col("is_new")).alias("n_before"),
            min_by("salt", "is_new").alias("lone_salt"),
            min_by(CUSTOMER, "is_new").alias("person"),
        )
        .filter((col("n_now") == 1) | (col("n_before") == 1))
    )


def _filter_repeated_keys(df: DataFrame, key: str, singletons: DataFrame) -> DataFrame:
    """Drop rows whose key occurs only once, and mark former singleton rows as new."""
    return (
        df.join(singletons, singleton_join_condition(key), "left")
        .filter(~col("n_now").eqNullSafe(1))
        .withColumn("is_new", col("is_new") | col("n_now").isNotNull())
        .select(*df.columns)
    )


def _count_states(df: DataFrame) -> DataFrame:
    """Count rows per state and load, keeping the salt and customer ID to identify singleton rows."""
    id_columns = (F.min(name).alias(name) for name in ("salt", CUSTOMER))
    return df.groupBy(STATE, "seen_load").agg(count("*").alias("n_rows"), *id_columns)


def _newly_eligible_rows(
    history: DataFrame, state_counts: DataFrame, load: int, scratch: Scratch
) -> DataFrame:
    """Return the clean rows that first pass both repeated-key filters (state and customer) in ``load``.

    Customer counts use only IDs and salts. Rows from earlier loads are fetched in full only if they become eligible.
    """
    df, counts = (
        table.withColumn("is_new", col("seen_load") == load)
        for table in (history, state_counts)
    )
    state_singletons = scratch.store(
        _singleton_key_candidates(counts, STATE, col("n_rows"))
    )
    customers_to_recheck = state_singletons.filter(col("n_now") > 1).select("person")
    affected_customers = scratch.store(
        customers_to_recheck.union(df.filter("is_new").select(CUSTOMER)).distinct()
    )
    df = _filter_repeated_keys(df, STATE, state_singletons)
    affected = df.join(
        affected_customers, col(CUSTOMER).eqNullSafe(col("person")), "left_semi"
    )
    customer_singletons = scratch.store(
        _singleton_key_candidates(affected, CUSTOMER, lit(1)).select(
            "lone_key", "lone_salt", "n_now"
        )
    )
    eligible_salts = scratch.store(
        customer_singletons.filter(col("n_now") > 1).select(
            col("lone_salt").alias("salt")
        )
    )
    candidates = df.filter("is_new").unionByName(
        prefilter_for_join(df.filter(~col("is_new")), eligible_salts, "salt")
    )
    newly_eligible = _filter_repeated_keys(
        candidates, CUSTOMER, customer_singletons
    ).filter("is_new")
    return newly_eligible.select(
        *CLEAN_COLUMNS, positive_label().alias(LABEL), lit(load).alias("entered_load")
    )


class StoredCohort:
    """An append-only cohort, stored with the history of all clean rows so excluded rows can qualify later.

    Each load writes only new rows and counts. From the history, it shuffles keys and only a few full rows.
    """

    def __init__(self, folder: Location):
        self._seen = Table(folder / "clean_rows")
        self._state_counts = Table(folder / "state_counts")
        self._cohort = Table(folder / "growing_cohort")

    def read(self) -> DataFrame:
        return self._cohort.read()

    def apply_load(self, shop: Shop, load: int) -> None:
        """Merge ``shop.reviews`` as load number ``load``, unless that load is already committed."""
        self.apply_loads(shop, [load], lit(load))

    def apply_loads(self, shop: Shop, loads: Sequence[int], load_expr: Column) -> None:
        """Merge the pending ``loads`` in ascending order, joining the other sources once for all of them."""
        last_committed = self._cohort.last_batch()
        last_started = self._seen.last_batch()
        pending = sorted(load for load in loads if load > last_committed)
        if not pending:
            return
        if last_started not in (last_committed, pending[0]):
            raise ValueError(
                f"Load {last_started} was stopped midway and must be applied before load {pending[0]}"
            )
        reviews = shop.reviews.withColumn("seen_load", load_expr).filter(
            col("seen_load").isin(pending)
        )
        with scratch_space(reviews.sparkSession) as scratch:
            cleaned = clean_rows(
                _prefilter_sources(shop._replace(reviews=reviews), scratch),
                by=["seen_load"],
            )
            salted = scratch.store(
                with_salt(cleaned.select(*CLEAN_COLUMNS, "seen_load")), compact=True
            )
            for load in pending:
                self._merge(
                    salted.filter(col("seen_load") == load).drop("seen_load"), load
                )

    def _merge(self, df: DataFrame, load: int) -> None:
        with scratch_space(df.sparkSession) as scratch:
            if load > self._seen.last_batch():
                if self._seen.exists():
                    df = _filter_new_rows(df, self._seen.read(), scratch)
                self._seen.append(df.withColumn("seen_load", lit(load)), load)
            history = self._seen.read()
            self._state_counts.append(
                _count_states(history.filter(col("seen_load") == load)), load
            )
            self._cohort.append(
                _newly_eligible_rows(history, self._state_counts.read(), load, scratch),
                load,
            )


@releases_intermediates
def cohort_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_starts: Sequence[str] = LOAD_STARTS,
) -> DataFrame:
    """Merge reviews into the stored cohort one period at a time, recording the load that added each row.

    Reviews with a null timestamp are assigned to the last period. Each subsequent run with the same ``out_dir``
    merges new or modified review files as one additional load, and is a no-op if there are none.
    """
    out = output_folder(spark, out_dir)
    shop = read_shop(spark, data_dir)
    cohort = StoredCohort(out)
    manifest = Table(out / "review_files")
    reviews = read_table(spark, data_dir, "shop_reviews", answered_at="timestamp_ntz")
    reviews = reviews.select(
        "*", *(col("_metadata")[name].alias(name) for name in _FILE_IDENTITY)
    )
    files = reviews.select(*_FILE_IDENTITY).distinct()
    n_periods = len(load_starts) + 1

    def register_files(new_files: DataFrame, load: int) -> None:
        # Record a load's files before it starts, so an interrupted load resumes with the same files.
        manifest.append(new_files.withColumn("load", lit(load)), load)

    def apply_files(load: int) -> None:
        load_files = manifest.read().filter(col("load") == load)
        cohort.apply_load(
            shop._replace(
                reviews=reviews.join(load_files, _FILE_IDENTITY, "left_semi")
            ),
            load,
        )

    is_first_run = not manifest.exists()
    register_files(files, n_periods)
    start_conditions = [
        col("answered_at") >= lit(start).cast("timestamp_ntz") for start in load_starts
    ]
    period = sum(
        (coalesce(condition, lit(True)).cast("int") for condition in start_conditions),
        lit(1),
    )
    cohort.apply_loads(shop._replace(reviews=reviews), range(1, n_periods + 1), period)
    if not is_first_run:
        last_load = manifest.last_batch()
        apply_files(last_load)
        new_files = materialize(
            files.join(manifest.read(), _FILE_IDENTITY, "left_anti")
        )
        if not new_files.isEmpty():
            register_files(new_files, last_load + 1)
            apply_files(last_load + 1)
    return cohort.read()
