"""Deterministic hashing of row content, independent of input order, partitioning and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    md5,
    substring,
    xxhash64,
)


def seeded_hash(seed: int, *values: Column) -> Column:
    """Return the hex MD5 of ``seed:first|second|...``. Nulls become empty strings to preserve field positions."""
    strings = [coalesce(value.cast("string"), lit("")) for value in values]
    return md5(concat(lit(f"{seed}:"), concat_ws("|", *strings)))


def hash_bucket(seed: int, value: Column, n_buckets: int) -> Column:
    """Return a deterministic, uniformly distributed bucket id from 0 to ``n_buckets - 1``."""
    hash_prefix = substring(seeded_hash(seed, value), 1, 8)
    return (conv(hash_prefix, 16, 10).cast("bigint") % n_buckets).cast("int")


def dataset_fingerprint(*column_names: str) -> Column:
    """Return an aggregate expression that computes an order-independent fingerprint of the rows."""
    checksum = F.sum(xxhash64(*column_names).cast("decimal(38,0)"))
    return md5(concat_ws(":", count("*").cast("string"), checksum.cast("string")))
