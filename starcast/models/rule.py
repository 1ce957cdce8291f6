"""Rule-based baseline that every model should match: predict from the customer's mean review score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

RULE_CUTOFF = 3.5
LOWEST_SCORE, HIGHEST_SCORE = 1, 5


def with_rule_prediction(
    df: DataFrame, cutoff: Column | float = RULE_CUTOFF
) -> DataFrame:
    """Predict a positive review where the unscaled ``mean_by_customer`` is at least ``cutoff``."""
    return df.withColumn("prediction", (col("mean_by_customer") >= cutoff).cast("int"))


def rule_probability() -> Column:
    """Min-max scale the raw ``mean_by_customer`` over the review score range, clipped to [0, 1]."""
    scaled = (col("mean_by_customer") - LOWEST_SCORE) / (HIGHEST_SCORE - LOWEST_SCORE)
    return when(scaled < 0, 0.0).when(scaled > 1, 1.0).otherwise(scaled)
