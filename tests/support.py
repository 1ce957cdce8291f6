"""Helpers to compare results with each other and with DuckDB."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starcast.columns import FEATURES
from starcast.sources.shop import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> list:
    exact = [
        value for value in row if not isinstance(value, float) and value is not None
    ]
    rounded = [round(value, 7) for value in row if isinstance(value, float)]
    return [[value is None for value in row], exact, rounded]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def macro_precision(tn: int, fp: int, fn: int, tp: int) -> float:
    return (tn / (tn + fn) + tp / (tp + fp)) / 2


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def capture_io_metrics(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Capture shuffle write and output metrics for the Spark jobs run inside the block.

    The yielded namespace is populated on exit. ``shuffled_rows`` and ``written_rows`` list the
    non-zero row counts per stage; ``shuffled_bytes`` and ``written_bytes`` are totals across stages.
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
        if tracker.getStageInfo(stage_id)
    ]
    metrics.shuffled_rows = [
        n_rows for stage in stages if (n_rows := stage.shuffleWriteRecords())
    ]
    metrics.written_rows = [
        n_rows for stage in stages if (n_rows := stage.outputRecords())
    ]
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.written_bytes = sum(stage.outputBytes() for stage in stages)


def make_labelled_features(
    spark: SparkSession, n_rows: int, seed: int = 1, n_values: int = 8
) -> DataFrame:
    """Generate feature rows labelled by a noisy function of ``mean_by_customer`` and ``days_pay_delivery``."""
    rng = np.random.default_rng(seed)
    values = rng.integers(0, n_values, (n_rows, len(FEATURES))).astype(float)
    columns = dict(zip(FEATURES, values.T))
    signal = (
        2 * columns["mean_by_customer"]
        - columns["days_pay_delivery"]
        + rng.normal(0, n_values / 4, n_rows)
    )
    hashes = [f"{value:016x}" for value in rng.integers(0, 2**63, n_rows)]
    label = pa.array(signal > n_values / 4).cast("int32")
    return spark.createDataFrame(
        pa.table({"row_hash": hashes, **columns, "positive": label})
    )


def assert_near_quantile(
    estimate: float | None, values: list[float], probability: float
) -> None:
    """Assert that the estimate is within a rank error of 0.1% of the exact quantile."""
    if not values:
        assert estimate is None
        return
    values, n = sorted(values), len(values)
    min_rank = math.floor((probability - 0.001) * n)
    max_rank = math.ceil((probability + 0.001) * n + 1)
    assert values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]
