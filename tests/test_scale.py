"""Check query plans and partition sizes to verify that jobs scale to large, skewed data."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, md5, reverse, spark_partition_id, when

from starcast.columns import DATE_STRING_COLUMNS, FEATURES
from starcast.models.classifier import Classifier
from starcast.models.published import INPUT_COLUMNS, ReviewModel
from starcast.models.settings import ForestSetting
from starcast.operators import narrowing
from starcast.operators.cleaning import build_cohort, clean_rows
from starcast.operators.encoding import MeanEncoding
from starcast.operators.facts import (
    fact_rows,
    join_customers,
    join_products,
    unreviewed_items,
)
from starcast.operators.narrowing import prefilter_for_join
from starcast.operators.scaling import RobustScaling
from starcast.sources.shop import Shop, read_shop
from starcast.storage.files import Location
from starcast.storage.scratch import materialize
from starcast.streaming.cohort_refresh import StoredCohort
from tests.support import assert_same_rows, session_settings

N_ORDERS, N_ITEMS = 20_000, 60_000

# Lower the thresholds so that Spark plans these small tables like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "8kb",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8kb",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16kb",
}


@pytest.fixture(scope="module")
def skewed(spark) -> Shop:
    """Build a shop with one hot customer, order and product key, each covering a third of its table's rows."""
    row_id = col("id")

    def make_key(name: str, value, is_hot=lit(False)):
        return md5(when(is_hot, 0).otherwise(value).cast("string")).alias(name)

    def make_table(n_rows: int, *keys, **columns) -> DataFrame:
        df = spark.range(0, n_rows, numPartitions=8)
        return materialize(
            df.select(
                *keys, *(lit(value).alias(name) for name, value in columns.items())
            )
        )

    dates = dict(zip(DATE_STRING_COLUMNS, ("2023-01-01", "2023-01-03", "2023-01-09")))
    customer_key = make_key("customer_unique_id", row_id, row_id % 3 == 1)
    item_keys = make_key("order_id", row_id % N_ORDERS, row_id % 3 == 0), make_key(
        "product_id", row_id % 5000, row_id % 3 == 1
    )
    return Shop(
        orders=make_table(
            N_ORDERS,
            make_key("order_id", row_id),
            make_key("customer_id", row_id),
            **dates,
        ),
        customers=make_table(
            N_ORDERS,
            make_key("customer_id", row_id),
            customer_key,
            customer_city="town",
            customer_state="SP",
        ),
        reviews=make_table(N_ORDERS, make_key("order_id", row_id), review_score=5),
        items=make_table(N_ITEMS, *item_keys, seller_id="s", price=row_id / 7),
        products=make_table(
            5000,
            make_key("product_id", row_id),
            product_category_name="toys",
            product_photos_qty=1,
        ),
    )


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


def final_plan(df: DataFrame) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def skew_join_keys(df: DataFrame) -> set[str]:
    joins = [line for line in final_plan(df).splitlines() if "Join(skew=true)" in line]
    return {line.partition("[")[2].partition("#")[0] for line in joins}


@pytest.mark.parametrize("build", [fact_rows, clean_rows])
def test_hot_order_and_product_keys_use_skew_joins(skewed, as_if_large, build):
    assert skew_join_keys(build(skewed)) == {"order_id", "product_id"}


def test_unreviewed_items_use_skew_joins_for_hot_keys(skewed, as_if_large):
    unreviewed_shop = skewed._replace(
        reviews=skewed.reviews.withColumn("order_id", reverse("order_id"))
    )
    assert skew_join_keys(unreviewed_items(unreviewed_shop)) == {
        "order_id",
        "product_id",
    }


def test_repeat_customer_filter_and_encoding_handle_customer_skew(skewed, as_if_large):
    cohort_df = build_cohort(skewed)
    partition_sizes = [
        size for _, size in cohort_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 32

    materialized_df = materialize(cohort_df)
    assert skew_join_keys(MeanEncoding.fit(materialized_df).apply(materialized_df)) == {
        "customer_unique_id"
    }


def test_publish_verification_uses_skew_joins_in_both_scoring_passes(
    skewed, as_if_large
):
    df = materialize(clean_rows(skewed))
    unit_stats = dict.fromkeys(FEATURES, 1.0)
    skew_keys = []
    model = ReviewModel(
        Classifier(ForestSetting(), []),
        MeanEncoding.fit(df),
        RobustScaling(unit_stats, unit_stats),
    )

    def spy_store(first_pass_df: DataFrame) -> DataFrame:
        skew_keys.append(skew_join_keys(first_pass_df))
        return materialize(first_pass_df)

    second_pass_df = model.disagreements(
        model, df.select(*INPUT_COLUMNS), SimpleNamespace(store=spy_store)
    )
    assert [*skew_keys, skew_join_keys(second_pass_df)] == [{"customer_unique_id"}] * 2


def test_lookup_uses_sort_merge_join_only_when_too_large_for_hash_join(
    skewed, as_if_large, monkeypatch
):
    encoding = MeanEncoding.fit(skewed.customers.withColumn("review_score", lit(5)))

    def build_joins() -> list[DataFrame]:
        items_df = join_products(skewed.items, skewed.products)
        orders_df = join_customers(skewed.orders, skewed.customers)
        return [items_df, orders_df, encoding.apply(skewed.customers)]

    hash_join_dfs = build_joins()
    assert ["SortMergeJoin" in final_plan(df) for df in hash_join_dfs] == [False] * 3
    assert "hashpartitioning" not in final_plan(
        join_products(skewed.items, materialize(skewed.products.limit(10)))
    )
    monkeypatch.setattr(narrowing, "MAX_HASHED_BYTES", 100)
    for hash_join_df, sort_merge_df in zip(hash_join_dfs, build_joins()):
        assert "SortMergeJoin" in final_plan(sort_merge_df)
        assert_same_rows(hash_join_df, sort_merge_df)


def test_prefilter_broadcasts_small_batches_and_skips_large_ones(skewed, as_if_large):
    batch_df = materialize(skewed.reviews.limit(10))
    plan = final_plan(prefilter_for_join(skewed.items, batch_df, "order_id"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert prefilter_for_join(skewed.items, skewed.reviews, "order_id") is skewed.items


def test_small_and_large_incremental_loads_match_full_rebuild(
    spark, skewed, as_if_large, tmp_path
):
    cohort = StoredCohort(Location(spark, str(tmp_path)))
    is_late = col("order_id") < "004"
    cohort.apply_load(skewed._replace(reviews=skewed.reviews.filter(~is_late)), 1)
    cohort.apply_load(
        skewed._replace(
            reviews=skewed.reviews.filter(col("order_id") < "006").coalesce(1)
        ),
        2,
    )
    assert_same_rows(cohort.read().drop("entered_load"), build_cohort(skewed))


def test_cleaning_pushes_down_filters_prunes_columns_and_avoids_python_udfs(
    spark, medium_dir
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(clean_rows(read_shop(spark, medium_dir)))
    assert "IsNotNull(review_score)" in plan and "IsNotNull(product_photos_qty)" in plan
    assert plan.count("RLIKE") == len(DATE_STRING_COLUMNS)
    assert plan.count("LeftOuter") == 1, "only the customer may be missing"
    for unwanted in (
        "review_comment",
        "freight_value",
        "Union",
        "Python",
        "Window",
        "NestedLoop",
    ):
        assert unwanted not in plan
