"""A fitted MLlib tree ensemble that predicts positive reviews."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import and_

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from starcast.columns import FEATURES
from starcast.models.settings import (
    ForestSetting,
    Setting,
    setting_from_json,
    setting_to_json,
)
from starcast.models.stored_forest import StoredForest, is_large_forest
from starcast.models.training import (
    FIT_SEED,
    TrainingRows,
    feature_vector,
    training_fingerprint,
    cache_training_rows,
)
from starcast.session import MAX_CONCURRENT_ACTIONS, run_concurrently
from starcast.storage.files import Location
from starcast.storage.scratch import temporary_folder
from starcast.storage.tables import VersionLog

DECISION_THRESHOLD = 0.5
# MLlib's per-node bookkeeping is single-threaded per fit, so forests are split into parts that are fitted concurrently.
TREES_PER_PART = 20
# Fitting or loading a part holds all its nodes on the driver heap, so concurrency is limited.
MAX_CONCURRENT_PARTS = 3
# Heap budget per tree and training row, which together bound the node count. A larger heap allows more concurrent fits.
HEAP_BYTES_PER_TREE_AND_ROW = 400


@dataclass(frozen=True)
class Classifier:
    """Averages the sub-models in ``parts``, weighted by tree count. With no training rows it is empty and predicts 0."""

    setting: Setting
    parts: Sequence[Model | StoredForest]
    features: Sequence[str] = FEATURES

    def score(
        self, rows: DataFrame, feature_expr: Callable[[str], Column] = col
    ) -> DataFrame:
        """Add ``probability`` and ``prediction`` columns. Both are null if any feature is null.

        ``feature_expr`` maps a feature name to its input expression and defaults to the column of that name.
        """
        feature_cols = [feature_expr(name) for name in self.features]
        has_all_features = reduce(and_, (column.isNotNull() for column in feature_cols))
        # Vectors cannot hold nulls, so fill them with zeros and mask the result afterwards.
        feature_cols = [coalesce(column, lit(0.0)) for column in feature_cols]
        scored_df = rows.withColumn("features", feature_vector(feature_cols))
        weighted_sum, n_trees = lit(0.0), 0
        for i, part in enumerate(self.parts):
            output_col = f"probability_{i}"
            if isinstance(part, StoredForest):
                part_probability = part.probability(feature_cols)
            else:
                output_params = {
                    part.probabilityCol: output_col,
                    part.rawPredictionCol: "",
                    part.predictionCol: "",
                }
                scored_df = part.transform(scored_df, output_params)
                part_probability = vector_to_array(col(output_col))[1]
            weighted_sum += part_probability * part.getNumTrees
            n_trees += part.getNumTrees
        probability = when(has_all_features, weighted_sum / max(n_trees, 1)).alias(
            "probability"
        )
        prediction = (col("probability") > DECISION_THRESHOLD).cast("int")
        return scored_df.select(*rows.columns, probability).withColumn(
            "prediction", prediction
        )

    def importances(self) -> dict[str, float]:
        """Return normalized impurity-based feature importances, or all zeros if the trees have no splits."""
        weighted_sums = dict.fromkeys(self.features, 0.0)
        for part in self.parts:
            for name, importance in zip(
                self.features, part.featureImportances.toArray().tolist()
            ):
                weighted_sums[name] += importance * part.getNumTrees
        total = sum(weighted_sums.values()) or 1.0
        return {name: value / total for name, value in weighted_sums.items()}

    def save(self, folder: Location) -> None:
        save_actions = [
            partial(part.save, (folder / f"trees-{i}").path)
            for i, part in enumerate(self.parts)
        ]
        run_concurrently(folder.spark, save_actions)
        (folder / "classifier.json").create_json(
            {
                "setting": setting_to_json(self.setting),
                "features": self.features,
                "n_parts": len(self.parts),
            }
        )

    @classmethod
    def load(cls, folder: Location) -> "Classifier":
        metadata = (folder / "classifier.json").read_json()
        setting = setting_from_json(metadata["setting"])
        load_actions = [
            partial(_load_part, setting, folder / f"trees-{i}")
            for i in range(metadata["n_parts"])
        ]
        return cls(
            setting,
            run_concurrently(folder.spark, load_actions, MAX_CONCURRENT_PARTS),
            tuple(metadata["features"]),
        )


def _load_part(setting: Setting, folder: Location) -> Model | StoredForest:
    model = setting.model_class.load(folder.path)
    return StoredForest.of(model, folder) if is_large_forest(model) else model


def _fit_part(estimator: Estimator, rows: DataFrame) -> Model | StoredForest:
    model = estimator.fit(rows)
    if not is_large_forest(model):
        return model
    folder = temporary_folder(rows.sparkSession)
    model.save(folder.path)
    return StoredForest.of(model, folder)


def _part_settings(setting: Setting) -> list[Setting]:
    if not isinstance(setting, ForestSetting):
        return [setting]
    offsets = range(0, setting.n_trees, TREES_PER_PART)
    return [
        replace(setting, n_trees=min(TREES_PER_PART, setting.n_trees - offset))
        for offset in offsets
    ]


def _max_heap_bytes(spark: SparkSession) -> int:
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def _get_fit_parallelism(training: TrainingRows) -> int:
    """Return how many parts to fit concurrently. Each uses only a few cores, so this scales with the driver heap."""
    part_bytes = training.n_rows * TREES_PER_PART * HEAP_BYTES_PER_TREE_AND_ROW
    return min(
        max(
            _max_heap_bytes(training.rows.sparkSession) // part_bytes,
            MAX_CONCURRENT_PARTS,
        ),
        MAX_CONCURRENT_ACTIONS,
    )


def fit_on(
    training: TrainingRows, setting: Setting, in_parts: bool = True
) -> Classifier:
    """Fit one classifier. ``in_parts`` has no benefit for callers that already run many fits concurrently."""
    if training.n_rows == 0:
        return Classifier(setting, [], training.features)
    # MLlib adds the partition index to the seed, so space the parts' seeds far apart to avoid overlap.
    estimators = [
        part_setting.estimator(len(training.features), seed=FIT_SEED + (i << 32))
        for i, part_setting in enumerate(
            _part_settings(setting) if in_parts else [setting]
        )
    ]
    fit_actions = [
        partial(_fit_part, estimator, training.rows) for estimator in estimators
    ]
    parts = run_concurrently(
        training.rows.sparkSession, fit_actions, _get_fit_parallelism(training)
    )
    return Classifier(setting, parts, training.features)


def fit_classifier(train: DataFrame, setting: Setting) -> Classifier:
    with cache_training_rows(train, setting.max_fit_rows) as training:
        return fit_on(training, setting)


def fit_and_save(train: DataFrame, setting: Setting, folder: Location) -> Classifier:
    """Fit and save a classifier in ``folder``, or reuse the latest one if its setting and training data match."""
    version_log = VersionLog(folder)
    metadata = {
        "stamp": training_fingerprint(train),
        "setting": setting_to_json(setting),
    }
    if version_log.latest_note() == metadata:
        return Classifier.load(version_log.latest())
    classifier = fit_classifier(train, setting)
    version_log.commit(classifier.save, **metadata)
    return classifier


def load_latest_setting(folder: Location) -> Setting:
    """Load the hyperparameters of the latest classifier that :func:`fit_and_save` saved in ``folder``."""
    return setting_from_json(
        (VersionLog(folder).latest() / "classifier.json").read_json()["setting"]
    )
