"""Prepare model-ready training and test sets from the labelled cohort."""

from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from starcast.columns import COHORT_COLUMNS, FEATURES, LABEL, SPLITS, TEST, TRAIN
from starcast.operators.encoding import MeanEncoding, has_means
from starcast.operators.metrics import fill_missing_groups
from starcast.operators.scaling import RobustScaling, scale_stats
from starcast.operators.splitting import in_split, split_by_row
from starcast.session import create_local_df
from starcast.storage.scratch import materialize

_STATS_SCHEMA = "split string, feature string, n_rows bigint, q1 double, median double, q3 double, divisor double"


class Preparation:
    """Split, encode and scale a cohort. Each step runs at most once, when its result is first used.

    This follows the study's protocol, whose data leakage inflates model metrics: a training row's means include its
    own score, and one order can span both splits. ``plans.evaluation.leak_free_model_metrics`` measures the effect.
    """

    def __init__(
        self, cohort: DataFrame, exact_scaling: bool = True, refit_on_test: bool = True
    ):
        self._cohort = cohort
        self._exact_scaling = exact_scaling
        self._refit_on_test = refit_on_test

    @cached_property
    def rows(self) -> DataFrame:
        """The cohort with ``row_hash`` and ``split`` columns added."""
        return split_by_row(self._cohort)

    @cached_property
    def encoding(self) -> MeanEncoding:
        return MeanEncoding.fit(self.rows.filter(in_split(TRAIN)))

    @cached_property
    def encoded(self) -> DataFrame:
        """All rows with their customer and state means from the training set, where available."""
        return self.encoding.apply(self.rows)

    @cached_property
    def usable(self) -> DataFrame:
        """The unscaled features and label of the rows that have both means."""
        return materialize(
            self.encoded.filter(has_means()).select(
                "row_hash", "split", *FEATURES, LABEL
            ),
            compact=True,
        )

    @cached_property
    def _stats(self) -> list[Row]:
        return scale_stats(self.usable, ["split"], self._exact_scaling).collect()

    def scale_stats(self) -> DataFrame:
        """Return the scaling statistics for each split and feature."""
        return create_local_df(self._cohort.sparkSession, self._stats, _STATS_SCHEMA)

    def scaling(self, split: str) -> RobustScaling:
        return RobustScaling.from_stats(
            row for row in self._stats if row.split == split
        )

    @cached_property
    def features(self) -> DataFrame:
        """The scaled usable rows. The test split uses its own statistics only if ``refit_on_test`` is set."""
        train = self.scaling(TRAIN)
        test = self.scaling(TEST if self._refit_on_test else TRAIN)
        is_train = in_split(TRAIN)
        return self.usable.withColumns(
            {
                name: when(is_train, train.scaled(name)).otherwise(test.scaled(name))
                for name in FEATURES
            }
        )

    def split_sizes(self) -> DataFrame:
        """Return each split's size and the number of rows dropped because a mean is missing."""
        counts = self.encoded.groupBy("split").agg(
            count("*").alias("n_rows"),
            F.sum(LABEL).alias("n_positive"),
            count_if(col("mean_by_customer").isNull()).alias("n_no_customer_mean"),
            count_if(col("mean_by_state").isNull()).alias("n_no_state_mean"),
            count_if(has_means()).alias("n_usable"),
        )
        return fill_missing_groups(counts, split=SPLITS).select(
            "split",
            "n_rows",
            lit(len(COHORT_COLUMNS)).alias("n_columns"),
            "n_positive",
            "n_no_customer_mean",
            "n_no_state_mean",
            "n_usable",
        )
