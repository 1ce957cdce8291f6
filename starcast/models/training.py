"""Deterministic partitioning and caching of training data for reproducible fits."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from starcast.columns import FEATURES, LABEL
from starcast.functions.hashing import dataset_fingerprint
from starcast.operators.sampling import bounded_sample
from starcast.storage.scratch import ensure_checkpoint_folder

FIT_SEED = 4567
PARTITION_UNIT_ROWS = 50_000

# Declaring both classes saves MLlib a pass over the data and keeps it working when only one class is present.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def partition_count(n_rows: int) -> int:
    """Return a partition count that grows sublinearly, because every partition sends a histogram per tree node.

    A million rows get 8 partitions; a hundred billion get 16,000 of six million rows each.
    """
    return 1 + round((n_rows / PARTITION_UNIT_ROWS) ** (2 / 3))


def feature_vector(features: Iterable[Column | str]) -> Column:
    return array_to_vector(array(*features))


def training_fingerprint(train: DataFrame) -> str:
    """Return a content hash of the training data, used to match saved results to their input."""
    return train.agg(dataset_fingerprint("row_hash", *FEATURES, LABEL)).first()[0]


@dataclass(frozen=True)
class TrainingRows:
    """Cached training data with MLlib's ``features`` and ``label`` columns."""

    rows: DataFrame
    n_rows: int
    features: Sequence[str] = FEATURES


@contextmanager
def cache_training_rows(
    train: DataFrame,
    max_fit_rows: int | None,
    features: Sequence[str] = FEATURES,
    keep: Sequence[str] = (),
) -> Iterator[TrainingRows]:
    """Cache at most ``max_fit_rows`` rows of ``train`` for fitting, passing through the extra columns in ``keep``.

    Bootstrap samples depend on each row's partition and position. Both are derived from row content alone, so the
    samples are unaffected by input partitioning, cluster size or executor loss.
    """
    ensure_checkpoint_folder(train.sparkSession)
    train = bounded_sample(
        train,
        sorted(set(train.columns) - set(keep)),
        max_fit_rows,
        FIT_SEED,
        stored=True,
    )
    n_rows = train.count()
    sort_cols = [*features, LABEL, *keep]
    cached_df = (
        train.repartition(partition_count(n_rows), *sorted(train.columns))
        .sortWithinPartitions(*sort_cols)
        .select(
            feature_vector(features).alias("features"),
            col(LABEL).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
            *keep,
        )
        .persist()
    )
    try:
        cached_df.count()
        yield TrainingRows(cached_df, n_rows, features)
    finally:
        cached_df.unpersist()
