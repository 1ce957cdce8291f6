"""Deterministic sampling with a bounded sample size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from starcast.storage.scratch import materialize

# Extra rows expected to pass the prefilter on top of twice the sample size, so small samples get enough candidates.
_OVERSAMPLE_ROWS = 100


def bounded_sample(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int | None,
    seed: int,
    stored: bool = False,
) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest seeded hash of ``keys``, or all rows if ``max_rows`` is None.

    Rows with equal keys are kept or dropped together. The result is a filter on ``df``, so it needs no shuffle
    and does not depend on row order or partitioning. With ``stored``, it filters a materialized table of about twice
    ``max_rows`` candidates instead, so using the sample does not rescan and rehash the full input.
    """
    if max_rows is None or (n_rows := df.count()) <= max_rows:
        return df
    key_hash = shiftrightunsigned(xxhash64(lit(seed), *keys), 2)
    fraction = min(1.0, (2 * max_rows + _OVERSAMPLE_ROWS) / n_rows)
    candidates = df.filter(key_hash <= int(fraction * 2**62))
    if stored:
        df = candidates = materialize(candidates, compact=True)
    candidate_hashes = candidates.select(key_hash.alias("draw"))
    cutoff_hash = (
        candidate_hashes.orderBy("draw")
        .limit(max_rows + 1)
        .agg(F.max("draw"))
        .first()[0]
    )
    return df.filter(key_hash < lit(cutoff_hash))
