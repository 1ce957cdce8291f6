"""Job outputs with atomic commits, so an interrupted job never exposes a partial result.

Every write goes to a new subfolder and becomes visible when a commit entry referencing it appears in ``_log``.
Nothing is overwritten or deleted. Each output assumes a single writer at a time.
"""

import logging
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any, TypeVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.session import run_concurrently
from starcast.storage.files import Location
from starcast.storage.scratch import Scratch

T = TypeVar("T")

# Tiered compaction merges this many parts at the same level into one, so n batches yield O(log n) parts.
PARTS_PER_MERGE = 8

log = logging.getLogger(__name__)


class VersionLog:
    """Commit log for one output folder, with versions numbered consecutively from 1."""

    def __init__(self, folder: Location):
        self.folder = folder

    def count(self) -> int:
        """Count committed versions, using exponential search to avoid listing the log directory."""
        limit = 1
        while self._entry(limit).exists():
            limit *= 2
        return bisect_left(
            range(1, limit),
            True,
            limit // 2,
            key=lambda version: not self._entry(version).exists(),
        )

    def newest(self) -> tuple[str | None, dict[str, Any]]:
        """Return the latest version's subfolder name and metadata, or ``(None, {})`` before the first commit."""
        entry = (
            self._entry(version).read_json()
            if (version := self.count())
            else {"folder": None, "note": {}}
        )
        return entry["folder"], entry["note"]

    def latest_note(self) -> dict[str, Any]:
        return self.newest()[1]

    def latest(self) -> Location:
        name, _ = self.newest()
        if not name:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.path}")
        return self.folder / name

    def commit(self, write_fn: Callable[[Location], T], **note: Any) -> T:
        """Call ``write_fn`` on a new subfolder and, on success, commit it with ``note`` as its metadata."""
        version = self.count() + 1
        name = f"{version:010d}-{uuid4().hex[:8]}"
        result = write_fn(self.folder / name)
        self._entry(version).create_json({"folder": name, "note": note})
        return result

    def _entry(self, version: int) -> Location:
        return self.folder / "_log" / f"{version:010d}.json"


class Table:
    """A Parquet table that supports atomic overwrites and idempotent appends keyed by batch ID."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._versions = VersionLog(folder)

    def exists(self) -> bool:
        return self._versions.count() > 0

    def read(self) -> DataFrame:
        parts, metadata = self._parts()
        if not parts:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}")
        return self._read(parts, StructType.fromJson(metadata["schema"]))

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return self._versions.latest_note().get("batch", -1)

    def stamp(self) -> str | None:
        """Return the identifier of the input the table was built from, if the writer recorded one."""
        return self._versions.latest_note().get("stamp")

    def replace(self, df: DataFrame, **note: Any) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored table."""
        self._commit(df, earlier=[], rank=None, **note)
        return self.read()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df``, unless this batch or a later one has already been committed."""
        parts, metadata = self._parts()
        if batch_id <= metadata.get("batch", -1):
            return
        n_retained, level, n_to_merge = len(parts), 0, PARTS_PER_MERGE - 1
        while [part_level for _, part_level in parts[:n_retained][-n_to_merge:]] == [
            level
        ] * n_to_merge:
            n_retained, level = n_retained - n_to_merge, level + 1
        if level:
            df = df.unionByName(self._read(parts[n_retained:], df.schema)).hint(
                "rebalance"
            )
        self._commit(df, earlier=parts[:n_retained], rank=level, batch=batch_id)

    def _parts(self) -> tuple[list[list], dict[str, Any]]:
        """Return the active parts as ``[subfolder, compaction level]`` pairs, and the latest commit metadata."""
        name, metadata = self._versions.newest()
        return (
            [*metadata["earlier"], [name, metadata["rank"]]] if name else []
        ), metadata

    def _read(self, parts: Sequence[list], schema: StructType) -> DataFrame:
        return self.folder.spark.read.schema(schema).parquet(
            *((self.folder / name).path for name, _ in parts)
        )

    def _commit(self, df: DataFrame, **note: Any) -> None:
        schema = df.schema.jsonValue()
        self._versions.commit(
            lambda part: df.write.parquet(part.path), schema=schema, **note
        )


class SummaryTable:
    """A merge-on-read table of running aggregates, with one row per key.

    An upsert writes partial aggregates only for the keys in its batch, and reads merge them with earlier ones.
    The table is compacted every ``compact_every`` batches to keep reads fast.
    """

    def __init__(
        self,
        folder: Location,
        key_cols: Sequence[str],
        aggregations: Mapping[str, Callable[[str], Column]],
        compact_every: int = 50,
    ):
        self._table = Table(folder)
        self._keys = key_cols
        self._combine = aggregations
        self._compact_every = compact_every

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._fold(self._table.read())

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Merge ``df`` into the per-key aggregates, unless this batch or a later one has already been committed."""
        if batch_id <= self._table.last_batch():
            return
        updates_df = self._fold(df)
        if (batch_id + 1) % self._compact_every == 0 and self.exists():
            self._table.replace(
                self._fold(self._table.read().unionByName(updates_df)), batch=batch_id
            )
        else:
            self._table.append(updates_df, batch_id)

    def _fold(self, df: DataFrame) -> DataFrame:
        agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in self._combine.items()]
        return df.groupBy(*self._keys).agg(*agg_exprs)


def output_folder(spark: SparkSession, out_dir: str | None) -> Location:
    """Return the job's output location: ``out_dir`` if set, otherwise an application-scoped scratch folder."""
    return Location(spark, out_dir) if out_dir else Scratch(spark).folder


def write_tables(folder: Location, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite tables under ``folder`` concurrently and return the stored DataFrames by name."""
    writes = [partial(Table(folder / name).replace, df) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(folder.spark, writes), strict=True))


def ensure_tables(
    folder: Location,
    stamp: str,
    names: Sequence[str],
    build: Callable[[], Mapping[str, DataFrame]],
) -> dict[str, DataFrame]:
    """Return the named tables for the input identified by ``stamp``, writing only those missing or stale."""
    tables = {name: Table(folder / name) for name in names}
    outdated = [name for name, table in tables.items() if table.stamp() != stamp]
    if outdated:
        dfs = build()
        run_concurrently(
            folder.spark,
            [
                partial(tables[name].replace, dfs[name], stamp=stamp)
                for name in outdated
            ],
        )
    return {name: table.read() for name, table in tables.items()}


def log_report(name: str, df: DataFrame, max_rows: int = 50) -> None:
    """Log the first ``max_rows`` rows of a small stored report at INFO level."""
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s:\n%s", name, "\n".join(str(row.asDict()) for row in df.take(max_rows))
        )


def write_reports(folder: Location, **reports: DataFrame) -> dict[str, DataFrame]:
    """Write small report tables with :func:`write_tables` and log a preview of each."""
    stored = write_tables(folder, **reports)
    for name, df in stored.items():
        log_report(name, df)
    return stored


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of a job's output table."""
    return Table(Location(spark, path)).read()
