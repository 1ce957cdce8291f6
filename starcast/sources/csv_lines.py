"""Reassemble CSV records from file splits read in parallel, supporting multiline quoted fields.

A line starts a record if an even number of quotes precedes it. A task cannot know the quote parity at the start of
its split, so it counts records for both cases. The per-split totals then determine which case applies, and only the
lines of multiline records are shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    octet_length,
    replace,
    rtrim,
    struct,
    when,
)

from starcast.storage.scratch import materialize

_FILE_SPLIT_KEYS = ["file_id", "piece"]
_COUNTERS = ("line_no", "n_flips", "n_starts_if_closed", "n_starts_if_open")


def _with_running_counts(lines: DataFrame) -> DataFrame:
    """Add running counts within each file split, in read order and including the current line."""

    def add_counters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            is_new_split = pc.or_(
                *(
                    pc.not_equal(batch[key][1:], batch[key][:-1])
                    for key in _FILE_SPLIT_KEYS
                )
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(is_new_split) + 1), len(batch)]
            ):
                rows = batch[start:end]
                split_key = tuple(rows[key][0].as_py() for key in _FILE_SPLIT_KEYS)
                offsets = totals.get(split_key, np.zeros((len(_COUNTERS), 1), np.int64))
                odd_quotes = np.asarray(rows["flips"])
                is_nonempty = np.asarray(rows["is_filled"])
                odd_before = (offsets[1] + np.cumsum(odd_quotes) - odd_quotes) % 2 == 1
                increments = [
                    np.ones(len(rows), bool),
                    odd_quotes,
                    is_nonempty & ~odd_before,
                    is_nonempty & odd_before,
                ]
                counters = offsets + np.cumsum(increments, axis=1)
                totals[split_key] = counters[:, -1:].copy()
                yield pa.record_batch(
                    [*rows.columns, *counters], [*rows.column_names, *_COUNTERS]
                )

    line = make_valid_utf8("line")
    n_quotes = octet_length("line") - octet_length(replace("line", lit('"')))
    flagged = lines.withColumns(
        {"line": line, "flips": n_quotes % 2 == 1, "is_filled": ~line.isin("", "\r")}
    )
    return flagged.mapInArrow(
        add_counters,
        flagged.withColumns(dict.fromkeys(_COUNTERS, lit(None).cast("bigint"))).schema,
    )


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Return each ``record`` with its ``file_id`` and ``number`` in the file (header = 1), skipping empty lines."""
    counted = materialize(_with_running_counts(lines), compact=True)
    preceding = (
        Window.partitionBy("file_id")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_starts = when(col("starts_open"), col("n_starts_if_open")).otherwise(
        col("n_starts_if_closed")
    )
    splits = materialize(
        counted.groupBy(*_FILE_SPLIT_KEYS)
        .agg(*(F.max(name).alias(name) for name in _COUNTERS))
        .withColumn(
            "starts_open", coalesce(F.sum("n_flips").over(preceding), lit(0)) % 2 == 1
        )
        .select(
            *_FILE_SPLIT_KEYS,
            "starts_open",
            coalesce(F.sum(n_starts).over(preceding), lit(0)).alias("n_earlier")
        )
    )
    # Broadcast the splits to avoid shuffling the lines. This is safe: Spark already lists every split to plan the scan.
    numbered = counted.join(broadcast(splits), _FILE_SPLIT_KEYS).withColumn(
        "number", col("n_earlier") + n_starts
    )
    is_single_line = ~col("flips") & (col("starts_open") == (col("n_flips") % 2 == 1))
    joined_lines = array_join(
        array_sort(collect_list(struct("piece", "line_no", "line")))["line"], "\n"
    )
    return (
        numbered.filter(is_single_line & col("is_filled"))
        .select("file_id", "number", "line")
        .union(
            numbered.filter(~is_single_line)
            .groupBy("file_id", "number")
            .agg(joined_lines)
        )
        .select("file_id", "number", rtrim("line", lit("\r")).alias("record"))
    )
