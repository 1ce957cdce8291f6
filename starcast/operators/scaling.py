"""Robust scaling: subtract each feature's median and divide by its interquartile range (IQR).

MLlib's ``RobustScaler`` neither interpolates quantiles nor preserves a feature whose IQR is zero.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, when

from starcast.columns import FEATURES
from starcast.operators.quantiles import approx_quantiles, exact_quantiles

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def scale_stats(df: DataFrame, by: Sequence[str] = (), exact: bool = True) -> DataFrame:
    """Compute ``n_rows``, the quartiles and the ``divisor`` (the IQR, or 1 if it is zero) per group and feature."""
    quantiles = (exact_quantiles if exact else approx_quantiles)(
        df, FEATURES, list(QUARTILES.values()), by
    )
    quartiles = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    iqr = col("q3") - col("q1")
    stats = quantiles.select(*by, "feature", "n_rows", *quartiles)
    return stats.withColumn("divisor", when(iqr == 0, 1.0).otherwise(iqr))


@dataclass(frozen=True)
class RobustScaling:
    """A scaler holding each feature's median and divisor. If fitted on empty input, it scales every value to null."""

    medians: dict[str, float]
    divisors: dict[str, float]

    @classmethod
    def from_stats(cls, stats: Iterable[Row]) -> "RobustScaling":
        """Build a scaler from the :func:`scale_stats` rows of a single group."""
        stats = list(stats)
        return cls(
            {row.feature: row.median for row in stats},
            {row.feature: row.divisor for row in stats},
        )

    @classmethod
    def fit(cls, df: DataFrame, exact: bool = True) -> "RobustScaling":
        return cls.from_stats(scale_stats(df, exact=exact).collect())

    def scaled(self, feature: str) -> Column:
        return (
            (col(feature) - self.medians.get(feature)) / self.divisors.get(feature)
        ).cast("double")

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns({feature: self.scaled(feature) for feature in FEATURES})
