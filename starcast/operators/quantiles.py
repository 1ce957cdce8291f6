"""Exact and approximate quantiles of several columns per group.

Both variants return one row per group and column that has values: the group keys, ``feature`` (the column
name), ``n_rows`` (its non-null count) and ``quantiles`` (an array in the same order as the probabilities).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    lit,
    log,
    map_from_entries,
    percentile_approx,
    signum,
    struct,
    transform,
)

from starcast.operators.ranking import bucket_offsets
from starcast.storage.scratch import materialize

# Buckets have a relative width of about 0.2%, so fewer than a million cover the full range of doubles.
BUCKETS_PER_LOG_UNIT = 512
# The rank error of an approximate quantile is at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def unpivot_features(
    rows: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named columns into ``feature`` and ``value``, with one row per input row and column."""
    numeric_df = rows.select(*keep, *(col(name).cast("double") for name in names))
    return numeric_df.unpivot(list(keep), list(names), "feature", "value")


def _bucket(value: Column) -> Column:
    """Return a bucket index that is non-decreasing in ``value``. It is non-nullable, so joins add no null check."""
    return coalesce(
        floor(signum(value) * log(1 + F.abs(value)) * BUCKETS_PER_LOG_UNIT), lit(0)
    )


def _quantile_positions_in_range(
    probabilities: Column, start: Column, size: Column
) -> Column:
    """Return the floor and ceiling of each quantile position, restricted to ``[start, start + size)``."""
    positions = transform(probabilities, lambda p: p * (col("group_size") - 1))
    neighbours = flatten(transform(positions, lambda pos: array(floor(pos), ceil(pos))))
    return F.filter(
        array_distinct(neighbours), lambda pos: (pos >= start) & (pos < start + size)
    )


def _interpolate(value_by_position: Column, position: Column) -> Column:
    lower = value_by_position[floor(position)]
    upper = value_by_position[ceil(position)]
    return lower + (upper - lower) * (position - floor(position))


def exact_quantiles(
    rows: DataFrame,
    names: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Linearly interpolate each quantile p at position p(n-1) of the n sorted values. Group keys must be non-null.

    Spark's built-in ``percentile`` collects a group's values in one task. Here a first pass over ``rows`` counts the
    values per narrow bucket, and a second shuffles only the distinct values of the buckets containing a quantile.
    """
    group_keys = [*by, "feature"]
    probs = lit([float(p) for p in probabilities])
    values = (
        unpivot_features(rows, names, by)
        .filter(col("value").isNotNull())
        .withColumn("bucket", _bucket(col("value")))
    )
    buckets = materialize(
        bucket_offsets(values, group_keys)
        .withColumn(
            "wanted",
            _quantile_positions_in_range(
                probs, col("bucket_start"), col("bucket_size")
            ),
        )
        .filter(F.size("wanted") > 0)
    )
    end = col("bucket_start") + F.sum("n_equal").over(
        Window.partitionBy(*group_keys, "bucket").orderBy("value")
    )
    order_statistics = (
        values.join(buckets, [*group_keys, "bucket"])
        .groupBy(*buckets.columns, "value")
        .agg(count("*").alias("n_equal"))
        .withColumn("end", end)
        .withColumn("position", explode("wanted"))
        .filter(col("position").between(col("end") - col("n_equal"), col("end") - 1))
        .groupBy(*group_keys, col("group_size").alias("n_rows"))
        .agg(
            map_from_entries(collect_list(struct("position", "value"))).alias(
                "value_at"
            )
        )
    )
    quantiles = transform(
        probs, lambda p: _interpolate(col("value_at"), p * (col("n_rows") - 1))
    )
    return order_statistics.select(*group_keys, "n_rows", quantiles.alias("quantiles"))


def approx_quantiles(
    rows: DataFrame,
    names: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate quantiles in a single pass using per-partition sketches."""
    return (
        unpivot_features(rows, names, by)
        .filter(col("value").isNotNull())
        .groupBy(*by, "feature")
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("value", list(probabilities), SKETCH_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
