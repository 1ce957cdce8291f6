"""Hyperparameters and search spaces for the random forest and gradient boosting classifiers."""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from random import Random
from typing import Any, ClassVar, TypeVar

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)

K = TypeVar("K")

SEARCH_SEED = 2015
N_TRIALS = 20
# Fully grown trees scale with the training data, and every scoring task needs a copy of the model. Training rows are
# therefore capped, sampled by a seeded hash. A setting can override the cap or disable it with None.
MAX_FIT_ROWS = 100_000
# MLlib's maximum tree depth. Larger values are clamped to it.
MAX_DEPTH = 30
# Number of quantile bins per feature used to find split candidates.
N_BINS = 32
# Summing equal gradients leaves a residual variance of about 1e-16, on which MLlib would keep splitting.
_FLOAT_TOLERANCE = 1e-12

# Candidate features per split, passed as explicit counts because MLlib rounds "sqrt" and "log2" up.
_CANDIDATE_FEATURES = {
    "sqrt": math.isqrt,
    "log2": lambda n_features: int(math.log2(n_features)),
    "all": int,
}


@dataclass(frozen=True)
class ForestSetting:
    """Random forest hyperparameters (bootstrap sampling, Gini impurity). The defaults define the untuned model."""

    kind: ClassVar[str] = "forest"
    model_class: ClassVar[type] = RandomForestClassificationModel
    schema: ClassVar[str] = (
        "n_trees int, max_depth int, min_split int, max_features string"
    )

    n_trees: int = 100
    max_depth: int = MAX_DEPTH
    min_split: int = 2
    max_features: str = "sqrt"
    max_fit_rows: int | None = MAX_FIT_ROWS

    @classmethod
    def draw(cls, rng: Random) -> "ForestSetting":
        return cls(
            n_trees=rng.randint(1, 99),
            max_depth=rng.randint(2, 39),
            min_split=rng.randint(10, 29),
            max_features=rng.choice(list(_CANDIDATE_FEATURES)),
        )

    @property
    def n_levels(self) -> int:
        """Upper bound on the total number of tree levels, used as a proxy for training cost."""
        return self.n_trees * min(self.max_depth, MAX_DEPTH)

    def estimator(self, n_features: int, seed: int) -> RandomForestClassifier:
        """Build the estimator. MLlib constrains child size rather than parent size, so ``min_split`` is halved."""
        return RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=min(self.max_depth, MAX_DEPTH),
            minInstancesPerNode=math.ceil(self.min_split / 2),
            featureSubsetStrategy=str(
                _CANDIDATE_FEATURES[self.max_features](n_features)
            ),
            impurity="gini",
            bootstrap=True,
            maxBins=N_BINS,
            cacheNodeIds=True,
            seed=seed,
        )


@dataclass(frozen=True)
class BoostingSetting:
    """Gradient boosting hyperparameters (log loss, no subsampling). The defaults define the untuned model."""

    kind: ClassVar[str] = "boosting"
    model_class: ClassVar[type] = GBTClassificationModel
    schema: ClassVar[str] = (
        "n_stages int, learning_rate double, max_depth int, criterion string"
    )

    n_stages: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    criterion: str = "friedman_mse"
    max_fit_rows: int | None = MAX_FIT_ROWS

    @classmethod
    def draw(cls, rng: Random) -> "BoostingSetting":
        return cls(
            n_stages=rng.randint(20, 99),
            learning_rate=rng.uniform(0.1, 0.2),
            max_depth=rng.randint(2, 49),
            criterion=rng.choice(["friedman_mse", "squared_error"]),
        )

    @property
    def n_levels(self) -> int:
        return self.n_stages * min(self.max_depth, MAX_DEPTH)

    def estimator(self, n_features: int, seed: int) -> GBTClassifier:
        """Build the estimator. ``criterion`` is unused: both options rank splits by variance reduction, like MLlib."""
        return GBTClassifier(
            maxIter=self.n_stages,
            stepSize=self.learning_rate,
            maxDepth=min(self.max_depth, MAX_DEPTH),
            minInfoGain=_FLOAT_TOLERANCE,
            lossType="logistic",
            featureSubsetStrategy="all",
            # Each job serializes all trees built since the last checkpoint, so checkpoint deep trees more often.
            checkpointInterval=min(10, max(1, MAX_DEPTH // self.max_depth)),
            maxBins=N_BINS,
            seed=seed,
        )


Setting = ForestSetting | BoostingSetting

DEFAULT_SETTINGS = {
    "default_forest": ForestSetting(),
    "default_boosting": BoostingSetting(),
}

# Moderate hyperparameters from within the search space, for jobs that run without tuning results.
PRESET_SETTINGS = {
    "tuned_forest": ForestSetting(
        n_trees=40, max_depth=8, min_split=20, max_features="sqrt"
    ),
    "tuned_boosting": BoostingSetting(
        n_stages=30, learning_rate=0.15, max_depth=3, criterion="squared_error"
    ),
}


def sample_trials(
    setting_cls: type[Setting], n_trials: int = N_TRIALS, seed: int = SEARCH_SEED
) -> dict[int, Setting]:
    """Sample settings uniformly and reproducibly from the search space, keyed by 1-based trial number."""
    rng = Random(seed)
    return {trial: setting_cls.draw(rng) for trial in range(1, n_trials + 1)}


def with_max_fit_rows(
    settings: Mapping[K, Setting], max_fit_rows: int | None
) -> dict[K, Setting]:
    return {
        key: replace(setting, max_fit_rows=max_fit_rows)
        for key, setting in settings.items()
    }


def setting_to_json(setting: Setting) -> dict[str, Any]:
    return {"kind": setting.kind, **asdict(setting)}


def setting_from_json(data: dict[str, Any]) -> Setting:
    setting_cls = {
        setting_cls.kind: setting_cls
        for setting_cls in (ForestSetting, BoostingSetting)
    }[data["kind"]]
    return setting_cls(
        **{name: value for name, value in data.items() if name != "kind"}
    )
