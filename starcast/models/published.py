"""The deployable model: a classifier bundled with the encodings and scaling it was trained with."""

from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starcast.columns import CUSTOMER, ORDER_FEATURES, STATE, TRAIN
from starcast.models.classifier import Classifier, fit_classifier
from starcast.models.settings import Setting
from starcast.operators.encoding import MeanEncoding, scoring_status
from starcast.operators.preparation import Preparation
from starcast.operators.scaling import RobustScaling
from starcast.operators.splitting import in_split
from starcast.session import run_concurrently
from starcast.storage.files import Location
from starcast.storage.scratch import Scratch, scratch_space
from starcast.storage.tables import VersionLog

# The only columns required for scoring.
INPUT_COLUMNS = (CUSTOMER, STATE, *ORDER_FEATURES)


class VerificationError(RuntimeError):
    """Raised when a saved model's predictions differ from those of the fitted model."""


@dataclass(frozen=True)
class ReviewModel:
    classifier: Classifier
    encoding: MeanEncoding
    scaling: RobustScaling

    @classmethod
    def fit(cls, prepared: Preparation, setting: Setting) -> "ReviewModel":
        classifier = fit_classifier(prepared.features.filter(in_split(TRAIN)), setting)
        return cls(classifier, prepared.encoding, prepared.scaling(TRAIN))

    def score(self, df: DataFrame) -> DataFrame:
        """Add both mean encodings, ``status``, ``probability`` and ``prediction`` to unscaled rows.

        Every row is kept and scored independently. The last two columns are null unless the status is ``ready``.
        """
        return self.score_encoded(self.encoding.apply(df))

    def score_encoded(self, df: DataFrame) -> DataFrame:
        """Like :meth:`score`, for rows that already have this model's mean encodings."""
        return self.classifier.score(
            df.withColumn("status", scoring_status()), self.scaling.scaled
        )

    def score_batch(self, df: DataFrame) -> DataFrame:
        """Like :meth:`score`, for a materialized batch that may be small relative to the number of known customers."""
        return replace(self, encoding=self.encoding.for_batch(df)).score(df)

    def disagreements(
        self, other: "ReviewModel", df: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return the rows for which ``other`` and this model predict different probabilities."""
        # Spark cannot split skewed keys across two consecutive joins on customer, so materialize the first result.
        expected_df = scratch.store(
            self.score(df).select(*INPUT_COLUMNS, col("probability").alias("expected"))
        )
        return other.score(expected_df).filter(
            ~col("probability").eqNullSafe(col("expected"))
        )

    def publish(self, folder: Location, proof: DataFrame, **note: Any) -> "ReviewModel":
        """Save this model in ``folder``, reload it, and return the reloaded copy.

        The new version is committed only if it scores the verification rows in ``proof`` exactly as this model does.
        """

        def save_and_verify(version_dir: Location) -> "ReviewModel":
            run_concurrently(
                folder.spark,
                [
                    partial(stage.save, version_dir)
                    for stage in (self.classifier, self.encoding)
                ],
            )
            (version_dir / "scaling.json").create_json(asdict(self.scaling))
            reloaded = self._read(version_dir)
            with scratch_space(folder.spark) as scratch:
                n_mismatches = self.disagreements(reloaded, proof, scratch).count()
            if n_mismatches:
                raise VerificationError(
                    f"The model saved in {version_dir.path} differs on {n_mismatches} rows"
                )
            return reloaded

        return VersionLog(folder).commit(save_and_verify, **note)

    @classmethod
    def load(cls, folder: Location) -> "ReviewModel":
        """Load the latest model published in ``folder``. Does not require the source tables."""
        return cls._read(VersionLog(folder).latest())

    @classmethod
    def _read(cls, version_dir: Location) -> "ReviewModel":
        stages = run_concurrently(
            version_dir.spark,
            [partial(stage.load, version_dir) for stage in (Classifier, MeanEncoding)],
        )
        return cls(*stages, RobustScaling(**(version_dir / "scaling.json").read_json()))
