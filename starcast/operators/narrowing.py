"""Join hints and prefilters that avoid a full shuffle or sort of a large table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from starcast.storage.scratch import materialize

# Maximum Bloom filter size in 64-bit words, regardless of key count. A saturated filter matches every row.
SIEVE_WORDS = 1 << 19
# Below this size, shuffling the table is cheaper than building a Bloom filter.
MIN_SIEVED_BYTES = 8 << 20
# Maximum on-disk lookup bytes per hash join task. The hash table is several times larger in memory and cannot spill.
MAX_HASHED_BYTES = 8 << 20


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark's size estimate (file size for materialized data) is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def should_bloom_filter(table: DataFrame, cost_factor: int = 1) -> bool:
    """Check whether a table is large enough to justify extra scans costing ``cost_factor`` basic Bloom filters."""
    return _estimated_bytes(
        table
    ) >= cost_factor * MIN_SIEVED_BYTES and not is_broadcastable(table)


def with_lookup_hint(table: DataFrame) -> DataFrame:
    """Hint a materialized ``table`` with one row per key so that a join does not have to sort its other side.

    Spark broadcasts a small lookup. A larger one gets a shuffle hash hint, unless its partitions are also too large.
    """
    n_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    use_shuffle_hash = (
        not is_broadcastable(table)
        and _estimated_bytes(table) <= n_partitions * MAX_HASHED_BYTES
    )
    return table.hint("shuffle_hash") if use_shuffle_hash else table


def _bloom_word_and_mask(key: str) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    bit_positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (52, 58)
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    return key_hash.bitwiseAND(SIEVE_WORDS - 1), first_bit.bitwiseOR(second_bit)


def split_by_bloom_filter(
    table: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows whose ``key`` may be in ``keys`` and rows whose key definitely is not.

    A Bloom filter built from ``keys``, nulls included, is applied during the scan. Only possible matches need a join.
    """
    word_index, mask = _bloom_word_and_mask(key)
    keys = keys.select(col(key).cast(table.schema[key].dataType))
    bloom = materialize(
        keys.groupBy(word_index.alias("sieve_word")).agg(
            bit_or(mask).alias("sieve_bits")
        ),
        compact=True,
    )
    matches = (word_index == col("sieve_word")) & (
        col("sieve_bits").bitwiseAND(mask) == mask
    )
    return table.join(broadcast(bloom), matches, "left_semi"), table.join(
        broadcast(bloom), matches, "left_anti"
    )


def bloom_prefilter(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Bloom-filter a large ``table`` by the join keys of a materialized ``batch``, if they cannot be broadcast."""
    return (
        split_by_bloom_filter(table, batch, key)[0]
        if should_bloom_filter(table) and not is_broadcastable(batch.select(key))
        else table
    )


def prefilter_for_join(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter ``table`` for a join with ``batch`` on ``key``.

    A left join cannot broadcast its left side, so even a tiny batch would shuffle the whole table. If only the
    batch's keys can be broadcast, a semi join filters the table during the scan. Otherwise it is returned unchanged.
    """
    keys = batch.select(key)
    return (
        table.join(keys, key, "left_semi")
        if is_broadcastable(keys) and not is_broadcastable(table)
        else table
    )
