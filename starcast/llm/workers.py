"""Arrow batch sizing and caching for the Python workers on executors."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

from starcast.llm.text import BATCH_BYTES

T = TypeVar("T")

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at the size of one text batch, unless the session already configures a limit.

    Spark's default is ten times larger, and both the JVM and the worker hold several off-heap copies of each batch.
    """
    if not spark.conf.get(_ARROW_BATCH_BYTES, None):
        # Leave headroom: Spark closes a batch only after the row that exceeds the limit.
        spark.conf.set(_ARROW_BATCH_BYTES, int(0.95 * BATCH_BYTES))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that calls ``factory(*args)`` once per worker and caches the result across a job's tasks."""
    cache = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in cache.value:
            cache.value["built"] = factory(*cache.value["arguments"])
        return cache.value["built"]

    return get_or_create
