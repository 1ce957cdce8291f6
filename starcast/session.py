"""Spark session setup, and helpers that work with any session."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # A job compiles more stages than the default codegen cache holds; streams and hyperparameter searches rerun them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "starcast", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; master and memory come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (overrides or {}))
        .getOrCreate()
    )


def iter_concurrent_results(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> Iterator[T]:
    """Run independent Spark actions concurrently and yield their results in input order.

    The threads inherit the caller's context and job group, so cancelling the caller cancels their jobs too.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        for future in futures:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    return list(iter_concurrent_results(spark, actions, max_workers))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so that the optimizer knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
