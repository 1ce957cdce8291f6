"""NumPy steps for the ragged and grouped arrays that tasks work on."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Integers scrambled one-to-one into unsigned 64-bit hashes, by the finaliser of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where segments of these lengths start, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of segments with these lengths, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment of ``values`` along the first axis; 0 for an empty one."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal consecutive rows."""
    is_edge = np.zeros(len(columns[0]) + 1, bool)
    is_edge[[0, -1]] = True
    for column in columns:
        is_edge[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_edge)


def row_keys(*columns: np.ndarray) -> np.ndarray:
    """One integer per row of non-negative integers, which compares with the others as the row does."""
    keys = columns[0]
    for column in columns[1:]:
        span = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * span >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * span + column
    return keys


def group_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the rows, and the offsets of the groups of equal rows in that order."""
    keys = row_keys(*columns)
    order = np.argsort(keys)
    return order, run_offsets(keys[order])


def sum_by(keys: Sequence[np.ndarray], *values: np.ndarray) -> list[np.ndarray]:
    """The columns of the distinct rows of ``keys``, sorted, followed by each row's sums of ``values``."""
    order, offsets = group_rows(*keys)
    firsts = order[offsets[:-1]]
    return [key[firsts] for key in keys] + [
        segment_sums(value[order], offsets) for value in values
    ]


def find_rows(table: Sequence[np.ndarray], wanted: Sequence[np.ndarray]) -> np.ndarray:
    """Where each wanted row is in a table of distinct, sorted rows; -1 if it is not there."""
    keys = row_keys(*(np.concatenate(pair) for pair in zip(table, wanted, strict=True)))
    known, sought = np.split(keys, [len(table[0])])
    # Searching in ascending order keeps the search inside the processor's cache.
    order = np.argsort(sought)
    places = np.empty(len(sought), np.int64)
    places[order] = np.searchsorted(known, sought[order])
    return np.where(np.append(known, -1)[places] == sought, places, -1)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """The groups of a partition that is sorted by integer ``keys``. Each must fit into memory."""
    unfinished = None
    for batch in batches:
        rows = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        starts = run_offsets(*(rows[key].to_numpy() for key in keys))[:-1].tolist() or [
            0
        ]
        for start, end in zip(starts, starts[1:]):
            yield rows.slice(start, end - start)
        unfinished = rows.slice(starts[-1])
    if unfinished:
        yield unfinished
