"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materializing a reused result truncates its lineage and protects it from executor loss. It also gives
the planner accurate size statistics: the result is broadcast only if it is small. Otherwise Spark uses
a regular shuffle join, where adaptive query execution can split skewed partitions.
"""

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starcast.storage.files import Location

_current_scratch: ContextVar["Scratch | None"] = ContextVar("temporary", default=None)


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starcast-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    # MLlib truncates lineage between iterations only if the directory is also set on the SparkContext.
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


class Scratch:
    """A uniquely named scratch directory that is deleted on release or application exit."""

    def __init__(self, spark: SparkSession):
        self.folder = (
            Location(spark, ensure_checkpoint_folder(spark)) / f"starcast-{uuid4().hex}"
        )
        self._system, self._path = self.folder.hadoop()
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def store(
        self, rows: DataFrame, partition_by: tuple[str, ...] = (), compact: bool = False
    ) -> DataFrame:
        """Write ``rows`` to this directory as Parquet and return the stored table.

        ``compact`` enables zstd. Use it for large tables of IDs and hashes, which the default codec compresses poorly.
        """
        path = (self.folder / uuid4().hex).path
        rows.write.partitionBy(*partition_by).parquet(
            path, compression="zstd" if compact else None
        )
        return self.folder.spark.read.schema(rows.schema).parquet(path)

    def release(self) -> None:
        """Delete the scratch directory and all tables in it."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a scratch directory that is deleted when the ``with`` block exits."""
    scratch = Scratch(spark)
    try:
        yield scratch
    finally:
        scratch.release()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Scope tables created by :func:`materialize` to the ``with`` block, deleting them on exit."""
    with scratch_space(spark) as scratch:
        token = _current_scratch.set(scratch)
        try:
            yield
        finally:
            _current_scratch.reset(token)


def releases_intermediates(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run within :func:`temporary_tables`. Its result must depend only on its stored outputs."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with temporary_tables(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def temporary_folder(spark: SparkSession) -> Location:
    """Return a new temporary location with the same lifetime as tables created by :func:`materialize`."""
    return (_current_scratch.get() or Scratch(spark)).folder / uuid4().hex


def materialize(
    rows: DataFrame, partition_by: tuple[str, ...] = (), compact: bool = False
) -> DataFrame:
    """Compute ``rows`` once and store them until the enclosing :func:`temporary_tables` or the application exits."""
    return (_current_scratch.get() or Scratch(rows.sparkSession)).store(
        rows, partition_by, compact
    )
