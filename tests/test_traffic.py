"""Check how often jobs shuffle and write their largest tables, using a synthetic shop planned like a large one."""

from fractions import Fraction
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, date_add, lit, md5, udf

from starcast.columns import CLEAN_COLUMNS, DATE_STRING_COLUMNS
from starcast.models.training import FIT_SEED, cache_training_rows
from starcast.operators import cleaning, narrowing
from starcast.operators.cleaning import (
    build_cohort,
    clean_rows,
    materialize_clean_rows,
    with_salt,
)
from starcast.operators.facts import weighted_fact_rows
from starcast.operators.ranking import in_lowest_hash_fraction
from starcast.operators.sampling import bounded_sample
from starcast.plans.baseline import split_leakage_audit
from starcast.plans.campaigns import campaign_audience
from starcast.plans.cohort_sql import LABELLED_COHORT
from starcast.plans.loading import load_exports
from starcast.plans.scoring import read_unreviewed_items, score_unreviewed_orders
from starcast.sources.csv_feeds import CsvOptions
from starcast.sources.shop import SCHEMAS, read_shop
from starcast.streaming.cohort_refresh import cohort_incremental_refresh
from starcast.streaming.cohort_refresh_sql import COHORT_INCREMENTAL_REFRESH
from starcast.streaming.items import score_order_item_stream
from tests.support import (
    assert_same_rows,
    make_labelled_features,
    collect_sorted,
    run_sql,
    session_settings,
    capture_io_metrics,
)

N_ORDERS, N_REVIEWS, N_ITEMS = 2000, 1800, 3001


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("shop")
    row_id = col("id")

    def make_key(cardinality: int):
        return md5((row_id % cardinality).cast("string"))

    def write_table(name: str, n_rows: int, **columns) -> None:
        df = spark.range(n_rows, numPartitions=2).select(
            *(lit(value).alias(column) for column, value in columns.items())
        )
        df.write.parquet(f"{data_dir}/shop_{name}.parquet")

    order_key = make_key(N_ORDERS)
    product_key = make_key(50)
    dates = dict(zip(DATE_STRING_COLUMNS, ("2022-01-01", "2022-01-03", "2022-01-09")))
    answered_at = date_add(lit("2022-07-01"), (row_id % 500).cast("int")).cast(
        "timestamp_ntz"
    )
    write_table("orders", N_ORDERS, order_id=order_key, customer_id=order_key, **dates)
    write_table(
        "customers",
        N_ORDERS,
        customer_id=order_key,
        customer_unique_id=make_key(700),
        customer_city="a",
        customer_state="SP",
    )
    write_table(
        "reviews",
        N_REVIEWS + 90,
        order_id=make_key(N_REVIEWS),
        review_score=5,
        answered_at=answered_at,
    )
    item_columns = {
        "item_no": row_id.cast("int"),
        "seller_id": "s",
        "price": row_id / 4,
    }
    write_table(
        "order_items",
        N_ITEMS,
        order_id=order_key,
        product_id=product_key,
        **item_columns,
    )
    write_table(
        "products",
        50,
        product_id=product_key,
        product_category_name="toys",
        product_photos_qty=1,
    )
    for name in ("score_requests", "request_reviews"):
        columns = [
            lit(None).cast(data_type).alias(column)
            for column, data_type in SCHEMAS[name].items()
        ]
        spark.range(0).select(*columns).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_incremental_loads_reuse_one_items_join(spark, shop_dir):
    with capture_io_metrics(spark) as metrics:
        cohort_df = cohort_incremental_refresh(spark, shop_dir)
    assert (
        metrics.shuffled_rows.count(N_ITEMS) == 2
    ), "once by product and once by order"
    assert_same_rows(cohort_df, run_sql(shop_dir, COHORT_INCREMENTAL_REFRESH))


def test_mean_encoding_streamed_items_adds_no_shuffle_or_write(
    spark, shop_dir, published, monkeypatch
):
    def run_one_batch(stream_df, process_batch, *_):
        process_batch(
            spark.read.parquet(f"{shop_dir}/shop_order_items.parquet").select(
                *stream_df.columns
            ),
            1,
        )

    monkeypatch.setattr("starcast.streaming.items.run_stream", run_one_batch)
    with capture_io_metrics(spark) as metrics:
        score_order_item_stream(spark, shop_dir, model_dir=published.folder)
    assert (
        metrics.shuffled_rows.count(N_ITEMS),
        metrics.written_rows.count(N_ITEMS),
    ) == (2, 1)


def test_leakage_audit_reuses_cohort_for_both_splits(spark, shop_dir):
    with capture_io_metrics(spark) as metrics:
        split_leakage_audit(spark, shop_dir).collect()
    n_rows = run_sql(shop_dir, LABELLED_COHORT).num_rows
    assert (
        metrics.shuffled_rows.count(n_rows) == 4
    ), "for copies, for lone people, and twice for lone states"


@pytest.mark.parametrize("job", [campaign_audience, score_unreviewed_orders])
def test_items_of_reviewed_orders_are_shuffled_only_once(
    spark, shop_dir, published, job
):
    with capture_io_metrics(spark) as metrics:
        job(spark, shop_dir, model_dir=published.folder)
    assert metrics.shuffled_rows.count(N_ITEMS) == 1


def test_split_csv_records_are_not_shuffled_by_file(spark, tmp_path):
    (tmp_path / "export").write_text(
        "order_id,review_score\n"
        + "".join(f"{order_id},5\n" for order_id in range(N_REVIEWS))
    )
    csv_options = CsvOptions({"shop_reviews": "export"}, split_files=True)
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "4kb"}
    ), capture_io_metrics(spark) as metrics:
        reviews_df = load_exports(spark, str(tmp_path), csv_options)["shop_reviews"]
    assert sorted(int(row.order_id) for row in reviews_df.collect()) == list(
        range(N_REVIEWS)
    )
    assert max(metrics.shuffled_rows) < 10, "only the totals of the pieces"


def test_split_csv_load_has_low_write_amplification(spark, tmp_path):
    order_ids = [sha256(str(i).encode()).hexdigest() for i in range(20_000)]
    n_bytes = (tmp_path / "export").write_text(
        "order_id,review_score\n" + "".join(f"{order_id},5\n" for order_id in order_ids)
    )
    with capture_io_metrics(spark) as metrics:
        tables = load_exports(
            spark,
            str(tmp_path),
            CsvOptions({"shop_reviews": "export"}, split_files=True),
        )
    assert collect_sorted(tables["shop_reviews"]) == [
        (order_id, 5) for order_id in sorted(order_ids)
    ]
    assert metrics.written_bytes < 1.4 * n_bytes


def test_split_reads_tiebreaker_columns_only_when_cutoff_is_tied(spark):
    sorted_rows = [("aaa0", 9), ("aaa1", 1), ("aaa1", 2), ("aaa2", 0)]
    df = spark.createDataFrame(sorted_rows, "hash string, tie int")
    assert (
        collect_sorted(
            df.filter(in_lowest_hash_fraction(df, "hash", ["tie"], Fraction(2, 4)))
        )
        == sorted_rows[:2]
    )
    hashes_df = spark.createDataFrame([row[:1] for row in sorted_rows], "hash string")
    selected_df = hashes_df.filter(
        in_lowest_hash_fraction(df, "hash", ["tie"], Fraction(3, 4))
    )
    assert collect_sorted(selected_df) == [row[:1] for row in sorted_rows[:3]]


def test_sampling_training_rows_computes_features_once(spark):
    n_calls = spark.sparkContext.accumulator(0)

    @udf("double")
    def count_calls(price: float) -> float:
        n_calls.add(1)
        return price

    train_df = make_labelled_features(spark, 2000)
    with cache_training_rows(
        train_df.withColumn("price", count_calls.asNondeterministic()("price")), 100
    ) as training:
        sampled_rows = training.rows.collect()
    assert n_calls.value == 2000
    with cache_training_rows(
        bounded_sample(train_df, sorted(train_df.columns), 100, FIT_SEED), None
    ) as expected:
        assert sampled_rows == expected.rows.collect()


def test_scoring_unreviewed_orders_prefilters_large_tables_before_shuffle(
    spark, shop_dir, published, monkeypatch
):
    expected_df = score_unreviewed_orders(spark, shop_dir, model_dir=published.folder)
    monkeypatch.setattr(narrowing, "MIN_SIEVED_BYTES", 0)
    with capture_io_metrics(spark) as metrics:
        scored_df = score_unreviewed_orders(spark, shop_dir, model_dir=published.folder)
    assert metrics.shuffled_rows.count(N_ITEMS) == 0
    assert (
        metrics.shuffled_rows.count(N_ORDERS) == 1
    ), "the orders, and not their customers"
    assert_same_rows(scored_df, expected_df)


@pytest.mark.parametrize("n_words", [1, narrowing.SIEVE_WORDS])
def test_bloom_filter_preserves_results_even_when_saturated(
    spark, odd_dir, monkeypatch, n_words
):
    unreviewed_df = read_unreviewed_items(spark, odd_dir)
    monkeypatch.setattr(narrowing, "MIN_SIEVED_BYTES", 0)
    monkeypatch.setattr(narrowing, "SIEVE_WORDS", n_words)
    assert_same_rows(read_unreviewed_items(spark, odd_dir), unreviewed_df)
    assert_same_rows(
        build_cohort(read_shop(spark, odd_dir)), run_sql(odd_dir, LABELLED_COHORT)
    )


def test_deduplication_shuffles_only_salts_and_candidate_duplicates(
    spark, shop_dir, monkeypatch
):
    shop = read_shop(spark, shop_dir)
    with capture_io_metrics(spark) as join_metrics:
        weighted_fact_rows(shop).dropna().select(*CLEAN_COLUMNS).collect()
    with capture_io_metrics(spark) as baseline_metrics:
        expected_df = materialize_clean_rows(shop)
    monkeypatch.setattr(narrowing, "MIN_SIEVED_BYTES", 0)
    with capture_io_metrics(spark) as prefilter_metrics:
        clean_df = materialize_clean_rows(shop)
    assert (
        prefilter_metrics.shuffled_bytes - join_metrics.shuffled_bytes
        < (baseline_metrics.shuffled_bytes - join_metrics.shuffled_bytes) / 2
    )
    assert_same_rows(clean_df, expected_df)


@pytest.mark.parametrize("keep", [(), ("order_id", "n_copies")])
@pytest.mark.parametrize("n_salts", [3, 2**31])
def test_deduplication_is_exact_when_salts_collide(
    spark, odd_dir, monkeypatch, keep, n_salts
):
    shop = read_shop(spark, odd_dir)
    negative_zero_df = shop.items.withColumn("price", lit(-0.0)).distinct()
    shop = shop._replace(items=shop.items.union(shop.items).union(negative_zero_df))
    monkeypatch.setattr(narrowing, "MIN_SIEVED_BYTES", 0)
    monkeypatch.setattr(
        cleaning,
        "with_salt",
        lambda df: with_salt(df).withColumn("salt", col("salt") % n_salts),
    )
    clean_df = materialize_clean_rows(shop, keep=keep).drop("salt")
    assert_same_rows(clean_df, clean_rows(shop).select(*CLEAN_COLUMNS, *keep))
    assert {
        str(price) for (price,) in collect_sorted(clean_df, "price") if price == 0
    } == {"0.0"}
