import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from starcast.models import classifier, stored_forest
from starcast.models.classifier import Classifier, fit_classifier, fit_on
from starcast.models.settings import ForestSetting
from starcast.models.stored_forest import StoredForest
from starcast.models.training import TrainingRows
from starcast.storage.files import Location
from tests.support import make_labelled_features, collect_sorted


@pytest.fixture(scope="module")
def forest(spark) -> Classifier:
    """Fit a classifier with one large and one small sub-forest on random labels."""
    noisy_df = make_labelled_features(spark, 12_000, n_values=50).withColumn(
        "positive", pmod(F.hash("row_hash"), lit(2))
    )
    return fit_classifier(noisy_df, ForestSetting(n_trees=21))


def test_only_large_subforests_are_offloaded_from_jvm_heap(forest):
    assert [
        (isinstance(part, StoredForest), part.getNumTrees) for part in forest.parts
    ] == [(True, 20), (False, 1)]


@pytest.mark.parametrize("n_rows, n_at_once", [(1000, 5), (10**9, 3)])
def test_subforest_fit_concurrency_is_limited_by_heap_size(
    spark, monkeypatch, n_rows, n_at_once
):
    active_fits = []

    def count_active_fits(estimator, _) -> int:
        active_fits.append(estimator)
        time.sleep(1)
        n_active = len(active_fits)
        active_fits.remove(estimator)
        return n_active

    monkeypatch.setattr(classifier, "_fit_part", count_active_fits)
    assert (
        max(fit_on(TrainingRows(spark.range(0), n_rows), ForestSetting()).parts)
        == n_at_once
    )


def test_stored_forest_predictions_match_mllib_exactly(
    spark, forest, tmp_path, monkeypatch
):
    folder = Location(spark, str(tmp_path))
    forest.save(folder)
    loaded_model = Classifier.load(folder)
    monkeypatch.setattr(stored_forest, "MAX_INLINE_NODES", 10**9)
    mllib_model = Classifier.load(folder)
    assert [
        isinstance(model.parts[0], StoredForest)
        for model in (loaded_model, mllib_model)
    ] == [True, False]

    price = col("price")
    edge_case_price = (
        when(price == 1, float("nan"))
        .when(price == 2, float("inf"))
        .when(price > 2, price / 2)
    )
    df = make_labelled_features(spark, 2000, seed=2, n_values=50).withColumn(
        "price", edge_case_price
    )
    expected = collect_sorted(
        mllib_model.score(df), "row_hash", "probability", "prediction"
    )
    for model in (forest, loaded_model):
        assert (
            collect_sorted(model.score(df), "row_hash", "probability", "prediction")
            == expected
        )
        assert model.importances() == pytest.approx(mllib_model.importances())
    assert collect_sorted(forest.score(df.filter("row_hash = ''"))) == []


def test_scoring_memory_scales_with_features_not_thresholds(forest):
    n_rows = 10_000
    nodes = forest.parts[0].nodes.value
    feature_matrix = np.random.default_rng(3).uniform(
        0, 50, (len(forest.features), n_rows)
    )
    tracemalloc.start()
    try:
        probabilities = nodes.probability(feature_matrix)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * feature_matrix.nbytes
    assert (
        probabilities[:7].tolist() == nodes.probability(feature_matrix[:, :7]).tolist()
    )


def test_scoring_packs_bins_into_one_word_per_row(forest):
    nodes = forest.parts[0].nodes.value
    feature_matrix = np.full((len(forest.features), 10_000), 25.0)
    tracemalloc.start()
    try:
        probabilities = nodes.probability(feature_matrix)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * feature_matrix.nbytes
    assert set(probabilities) == set(nodes.probability(feature_matrix[:, :1]))


def test_stored_forest_matches_mllib_with_high_bin_count(spark, monkeypatch):
    df = make_labelled_features(spark, 3000, n_values=1000)
    setting = ForestSetting(n_trees=5, max_depth=10)
    monkeypatch.setattr("starcast.models.settings.N_BINS", 100)
    mllib_model = fit_classifier(df, setting)
    monkeypatch.setattr(stored_forest, "MAX_INLINE_NODES", 0)
    stored_model = fit_classifier(df, setting)
    assert min(map(len, stored_model.parts[0].nodes.value.thresholds)) > 32
    assert collect_sorted(stored_model.score(df)) == collect_sorted(
        mllib_model.score(df)
    )
