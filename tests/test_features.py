from collections import Counter

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import raise_error

from starcast.columns import CUSTOMER, FEATURES, STATE
from starcast.operators.cleaning import build_cohort
from starcast.operators.encoding import MeanEncoding, encode_out_of_fold, mean_scores
from starcast.operators.preparation import Preparation
from starcast.operators.scaling import QUARTILES, RobustScaling
from starcast.operators.splitting import split_by_row, with_stratified_folds
from starcast.plans import features, features_sql
from starcast.session import create_local_df
from starcast.sources.shop import read_shop
from starcast.storage.files import Location
from starcast.storage.scratch import materialize
from starcast.storage.tables import Table
from tests.support import (
    assert_near_quantile,
    assert_same_rows,
    make_labelled_features,
    collect_sorted,
    run_sql,
)

SCORED_SCHEMA = f"{CUSTOMER} string, {STATE} string, review_score int"


@pytest.fixture(scope="module")
def cohort(spark, odd_dir):
    return materialize(build_cohort(read_shop(spark, odd_dir)))


def test_split_depends_on_seed_but_not_partitioning(cohort):
    split_df = split_by_row(cohort)
    assert_same_rows(split_by_row(cohort.repartition(7)), split_df)
    assert collect_sorted(
        split_by_row(cohort, seed=1).drop("row_hash")
    ) != collect_sorted(split_df.drop("row_hash"))


def test_fold_sizes_differ_by_at_most_one_per_class(spark):
    sizes = Counter(
        collect_sorted(
            with_stratified_folds(make_labelled_features(spark, 503)),
            "positive",
            "fold",
        )
    )
    for label in (0, 1):
        fold_sizes = [sizes[label, fold] for fold in range(5)]
        assert max(fold_sizes) - min(fold_sizes) <= 1
    assert sizes.total() == 503


def test_mean_encoding_is_null_for_unseen_and_null_keys(spark):
    train_rows = [
        ("u1", "SP", 5),
        ("u1", "SP", 3),
        ("u2", "SP", 1),
        ("u3", "RJ", 4),
        (None, None, 2),
    ]
    test_df = create_local_df(
        spark,
        [("u1", "RJ", 1), ("u9", "SP", 1), ("u2", "AC", 1), (None, None, 1)],
        SCORED_SCHEMA,
    )
    encoded_df = MeanEncoding.fit(
        create_local_df(spark, train_rows, SCORED_SCHEMA)
    ).apply(test_df)
    means = set(collect_sorted(encoded_df, "mean_by_customer", "mean_by_state"))
    assert means == {(4.0, 4.0), (None, 3.0), (1.0, None), (None, None)}


def test_out_of_fold_means_exclude_current_fold_and_test_rows(spark):
    rows = [
        ("u", "SP", 1, "train", 0),
        ("u", "SP", 2, "train", 0),
        ("u", "SP", 5, "train", 3),
    ]
    rows += [("u", "SP", 99, "test", None), ("alone", "SP", 4, "train", 3)]
    encoded_df = encode_out_of_fold(
        create_local_df(spark, rows, f"{SCORED_SCHEMA}, split string, fold int")
    )
    means = dict(collect_sorted(encoded_df, "review_score", "mean_by_customer"))
    assert means == {1: 5.0, 2: 5.0, 5: 1.5, 99: 8 / 3, 4: None}


@pytest.mark.parametrize(
    ("train", "values", "expected"),
    [
        ([1, 2, 3, 4, 5, 100], [1, 4, 100], [-1, 0.2, 38.6]),
        ([7, 7, 7, 7, 7, 9], [7, 9], [0, 2]),
        ([1, 2, 3, 4, 5, 100], [10, 20, 30], [2.6, 6.6, 10.6]),
    ],
)
def test_robust_scaling(spark, train, values, expected):
    def make_features_df(feature_values):
        schema = ", ".join(f"{name} int" for name in FEATURES)
        return create_local_df(
            spark, [[value] * len(FEATURES) for value in feature_values], schema
        )

    scaled_df = RobustScaling.fit(make_features_df(train)).apply(
        make_features_df(values)
    )
    assert [price for (price,) in collect_sorted(scaled_df, "price")] == pytest.approx(
        expected
    )


def test_scales_test_rows_with_train_statistics(cohort, odd_dir):
    scaled_df = (
        Preparation(cohort, refit_on_test=False)
        .features.filter("split = 'test'")
        .drop("split")
    )
    assert_same_rows(
        scaled_df,
        run_sql(odd_dir, features_sql.TRAIN_SCALED_TEST_ROWS).drop_columns("max_shift"),
    )


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_approx_scale_stats_are_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    usable_rows = run_sql(data_dir, features_sql.MEAN_ENCODED_ROWS).filter(
        pc.field("usable")
    )
    estimates = features.approx_scale_stats(spark, data_dir).collect()
    assert len(estimates) == 14
    for row in estimates:
        values = usable_rows.filter(pc.field("split") == row.split)[
            row.feature
        ].to_pylist()
        assert row.n_rows == len(values)
        assert row.divisor == (row.q3 - row.q1 or 1)
        for name, probability in QUARTILES.items():
            assert_near_quantile(row[name], values, probability)


def test_customer_means_upsert_is_atomic_and_idempotent(spark, tmp_path):
    lookup = Table(Location(spark, str(tmp_path)))
    lookup.replace(
        mean_scores(
            create_local_df(
                spark, [("a", "", 1), ("a", "", 2), ("b", "", 5)], SCORED_SCHEMA
            ),
            CUSTOMER,
        )
    )
    batch_df = create_local_df(
        spark, [("a", "", 6), ("c", "", 4), (None, "", 1)], SCORED_SCHEMA
    )

    with pytest.raises(Exception, match="stopped"):
        features.upsert_customer_means(
            lookup, batch_df.withColumn("review_score", raise_error("stopped")), 1
        )
    assert collect_sorted(lookup.read(), CUSTOMER, "mean_by_customer") == [
        ("a", 1.5),
        ("b", 5.0),
    ]

    for _ in range(2):
        merged = collect_sorted(
            features.upsert_customer_means(lookup, batch_df, 1),
            CUSTOMER,
            "mean_by_customer",
            "outcome",
        )
        assert merged == [
            ("a", 3.0, "updated"),
            ("b", 5.0, "kept"),
            ("c", 4.0, "inserted"),
        ]
