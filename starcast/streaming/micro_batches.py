"""Helpers for processing a stream in micro-batches with ``foreachBatch``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from starcast.session import create_local_df
from starcast.storage.files import Location
from starcast.storage.scratch import scratch_space

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use RocksDB to keep streaming state off the heap, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE, None):
        yield
        return
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Keep the first row per numeric ``key_col``. Duplicates can arrive arbitrarily late, so state is never evicted.

    Spark does not deduplicate a stream before the shuffle, so a retry storm would send all its duplicates to one
    task. To avoid that skew, each Arrow batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key_col]), batch[key_col]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key_col]
    )


def run_stream(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: Location,
    interval: str | None = None,
) -> None:
    """Call ``handler`` with each micro-batch and its 1-based ID. An uncommitted batch is replayed on restart.

    Each batch is materialized first, so it is computed only once. This also lets joins against it use accurate
    size statistics and adaptive skew handling, which are unavailable inside a stateful stream.
    """
    spark = checkpoint.spark
    n_batches = 0

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal n_batches
        with scratch_space(spark) as scratch:
            handler(scratch.store(batch_df, compact=True), batch_id + 1)
        n_batches += 1

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_rocksdb_state_store(spark):
        query = (
            stream_df.writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint.path)
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if n_batches == 0:
        # An empty batch 0, which precedes all real batch IDs, creates the tables if no input has ever arrived.
        handler(create_local_df(spark, [], stream_df.schema), 0)
