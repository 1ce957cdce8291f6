"""Exact row ranking without sorting the whole table in a single task."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, struct, substring

from starcast.storage.scratch import materialize

# Three hex digits give 4,096 buckets, which bounds the rows each prefix search step collects to the driver.
PREFIX_DIGITS = 3
MAX_CANDIDATES = 10_000


def bucket_offsets(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Compute the start offset, bucket size and group size for each group and ``bucket``."""
    group_window = Window.partitionBy(*within)
    bucket_end = F.sum("bucket_size").over(group_window.orderBy("bucket"))
    return (
        df.groupBy(*within, "bucket")
        .agg(count("*").alias("bucket_size"))
        .withColumn("bucket_start", bucket_end - col("bucket_size"))
        .withColumn("group_size", F.sum("bucket_size").over(group_window))
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the ``group_size``. Group keys must be non-null.

    Rows are range-partitioned about evenly and numbered within each partition; only the partition sizes are
    combined in one task. Range boundaries are sampled, so the partitions are materialized first to keep them stable.
    """
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        "bucket", spark_partition_id()
    )
    materialized = materialize(partitioned)
    offsets = materialize(bucket_offsets(materialized, within))
    row_number = F.row_number().over(
        Window.partitionBy(*within, "bucket").orderBy(*order_by)
    )
    return materialized.join(offsets, [*within, "bucket"]).select(
        *df.columns,
        (col("bucket_start") + row_number - 1).alias("position"),
        "group_size",
    )


def _prefix_counts(df: DataFrame, hash_col: str, prefix: str) -> list[tuple[str, int]]:
    extended_prefix = substring(hash_col, 1, len(prefix) + PREFIX_DIGITS)
    counts = (
        df.filter(col(hash_col).startswith(prefix)).groupBy(extended_prefix).count()
    )
    return sorted(map(tuple, counts.collect()))


def _locate_prefix(
    counts: list[tuple[str, int]], position: int
) -> tuple[str, int, int]:
    """Return the prefix whose bucket contains ``position``, its row count, and the offset within that bucket."""
    for prefix, size in counts:
        if position < size:
            return prefix, size, position
        position -= size
    raise RuntimeError("The rows changed while they were being ranked")


def in_lowest_hash_fraction(
    df: DataFrame, hash_col: str, tiebreakers: Sequence[str], share: Fraction
) -> Column:
    """Build a predicate that matches exactly the first ``ceil(share * n)`` of n distinct rows.

    Rows are ordered by a hex hash and then by ``tiebreakers``, nulls first. Counting rows per hash prefix locates
    the cutoff row, and the predicate compares against that row, so the table is never shuffled.
    """
    counts = _prefix_counts(df, hash_col, "")
    n_selected = math.ceil(share * sum(size for _, size in counts))
    if n_selected == 0:
        return lit(False)

    previous_prefix = ""
    prefix, size, position = _locate_prefix(counts, n_selected - 1)
    while size > MAX_CANDIDATES and prefix != previous_prefix:
        previous_prefix = prefix
        prefix, size, position = _locate_prefix(
            _prefix_counts(df, hash_col, prefix), position
        )

    sort_keys = [hash_col, *tiebreakers]
    candidates = df.filter(col(hash_col).startswith(prefix)).select(*sort_keys)
    if size <= MAX_CANDIDATES:
        cutoff_row, *next_rows = candidates.orderBy(*sort_keys).take(position + 2)[
            position:
        ]
        # Unless the cutoff falls between equal hashes, the hash is enough and later scans can skip the tiebreakers.
        if all(row[hash_col] != cutoff_row[hash_col] for row in next_rows):
            sort_keys = [hash_col]
    else:
        cutoff_row = (
            with_position(candidates, sort_keys)
            .filter(col("position") == position)
            .first()
        )
    upper_bound = [
        lit(cutoff_row[key]).cast(candidates.schema[key].dataType).alias(key)
        for key in sort_keys
    ]
    return struct(*sort_keys) <= struct(*upper_bound)
