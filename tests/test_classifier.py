import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, when

from starcast.models import classifier as classifier_module
from starcast.models import training
from starcast.models.classifier import fit_and_save, fit_classifier, load_latest_setting
from starcast.models.settings import BoostingSetting, ForestSetting
from starcast.storage.files import Location
from tests.support import make_labelled_features, collect_sorted

FOREST = ForestSetting(n_trees=25, max_depth=4)
BOOSTING = BoostingSetting(n_stages=4, max_depth=3)
parametrize_model_kinds = pytest.mark.parametrize(
    "setting", [FOREST, BOOSTING], ids=lambda setting: setting.kind
)


@pytest.fixture(scope="module")
def train(spark):
    return make_labelled_features(spark, 1500)


@pytest.fixture(scope="module")
def held_out(spark):
    return make_labelled_features(spark, 500, seed=2)


@parametrize_model_kinds
def test_fit_is_accurate_and_independent_of_partitioning(
    train, held_out, monkeypatch, setting
):
    monkeypatch.setattr(training, "PARTITION_UNIT_ROWS", 500)
    model = fit_classifier(train, setting)
    scored_rows = collect_sorted(
        model.score(held_out), "row_hash", "positive", "probability", "prediction"
    )
    assert sum(
        label == prediction for _, label, _, prediction in scored_rows
    ) > 0.82 * len(scored_rows)
    assert all(
        0 <= probability <= 1 and prediction == (probability > 0.5)
        for _, _, probability, prediction in scored_rows
    )

    importances = model.importances()
    assert math.isclose(sum(importances.values()), 1)
    assert max(importances, key=importances.get) == "mean_by_customer"

    refitted_model = fit_classifier(train.orderBy("price").repartition(5), setting)
    assert (
        collect_sorted(
            refitted_model.score(held_out),
            "row_hash",
            "positive",
            "probability",
            "prediction",
        )
        == scored_rows
    )


@parametrize_model_kinds
@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_set_always_predicts_that_class(
    train, held_out, setting, label
):
    model = fit_classifier(train.withColumn("positive", lit(label)), setting)
    assert set(collect_sorted(model.score(held_out), "prediction")) == {(label,)}
    assert set(model.importances().values()) == {0}


def test_empty_training_set_predicts_negative_and_propagates_nulls(train, held_out):
    model = fit_classifier(train.limit(0), FOREST)
    source_df = held_out.withColumn("price", when(col("price") > 3, col("price")))
    scored_df = model.score(source_df).select(
        col("price").isNull(), "probability", "prediction"
    )
    assert set(collect_sorted(scored_df)) == {(False, 0.0, 0), (True, None, None)}


def fit_trees(train_df, n_trees: int) -> list:
    return [
        tree
        for submodel in fit_classifier(train_df, ForestSetting(n_trees=n_trees)).parts
        for tree in submodel.trees
    ]


def test_forest_submodels_contain_requested_number_of_distinct_trees(train):
    assert (
        len({tree.toDebugString.partition("\n")[2] for tree in fit_trees(train, 23)})
        == 23
    )


@pytest.mark.parametrize(
    ("setting", "leaf_rows"),
    [(ForestSetting(1, 1), 1), (ForestSetting(1, 1, 11), 6), (BOOSTING, 1)],
)
def test_min_leaf_size_depends_only_on_setting(spark, setting, leaf_rows):
    (submodel,) = fit_classifier(make_labelled_features(spark, 70_000), setting).parts
    assert submodel.getMinInstancesPerNode() == leaf_rows


def test_training_sample_respects_limit_and_is_independent_of_partitioning(train):
    def collect_sample(df, max_rows) -> list:
        with training.cache_training_rows(df, max_rows) as training_data:
            return sorted(map(str, training_data.rows.collect()))

    assert collect_sample(train, 100) == collect_sample(
        train.orderBy("price").repartition(3), 100
    )
    assert [len(collect_sample(train, max_rows)) for max_rows in (100, 1499, None)] == [
        100,
        1499,
        1500,
    ]


@parametrize_model_kinds
def test_loads_saved_model_instead_of_refitting(
    spark, train, held_out, tmp_path, monkeypatch, setting
):
    model_dir = Location(spark, str(tmp_path))
    model = fit_and_save(train, setting, model_dir)
    assert load_latest_setting(model_dir) == setting

    monkeypatch.setattr(
        classifier_module, "fit_classifier", lambda *_: pytest.fail("fitted again")
    )
    assert collect_sorted(
        fit_and_save(train, setting, model_dir).score(held_out)
    ) == collect_sorted(model.score(held_out))
    with pytest.raises(pytest.fail.Exception, match="fitted again"):
        fit_and_save(held_out, setting, model_dir)
