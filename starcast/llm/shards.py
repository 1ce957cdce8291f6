"""Block-compressed shuffles for workloads that emit one small record per word of a corpus.

As individual Spark rows, these records would be several times the size of the corpus. Instead, each task packs its
records for a shard into a single row of compressed integer columns, and Spark shuffles those rows. The shard count
scales with the corpus, so shard size stays constant.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    floor,
    lit,
    sequence,
    try_divide,
)

from starcast.llm.arrays import splitmix64_mix, run_offsets
from starcast.llm.corpus import Corpus
from starcast.llm.text import BATCH_BYTES

# ``load`` is the block's record count or, for a lookup table block, its expected number of lookups.
BLOCKS_SCHEMA = "shard int, kind int, load bigint, block binary"
CHUNK_RECORDS = 700_000
FANOUT = 512
_MAX_SHARDS_PER_TASK = 16

Columns = Sequence[np.ndarray]


def encode_block(columns: Columns) -> bytes:
    """Compress equal-length integer columns, delta-encoding ascending ones and dropping unused high bytes."""
    header = [len(columns), len(columns[0])]
    planes = []
    for column in columns:
        column = column.astype(np.int64, copy=False)
        base = column.min() if len(column) else 0
        values = column - base
        is_ascending = bool((column[1:] >= column[:-1]).all())
        if is_ascending:
            values[1:] = column[1:] - column[:-1]
        width = (int(values.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        header += [is_ascending, base, width]
        planes.extend(
            np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T)
        )
    parts = [np.array(header, np.int64), *planes]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(part.nbytes for part in parts)
    )
    # Byte planes have different distributions, so flush after each to entropy-code it separately.
    compressed = [
        stream.compress(part) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join([*compressed, stream.flush()])


def decode_block(block: bytes) -> list[np.ndarray]:
    data = np.frombuffer(zstandard.decompress(block), np.uint8)
    n_columns, n_records = data[:16].view(np.int64).tolist()
    offset, columns = 16 + 24 * n_columns, []
    for is_ascending, base, width in (
        data[16:offset].view(np.int64).reshape(-1, 3).tolist()
    ):
        values = np.zeros(n_records, np.int64)
        for plane in range(width):
            values.view(np.uint8)[plane::8] = data[offset : offset + n_records]
            offset += n_records
        columns.append((values.cumsum() if is_ascending else values) + base)
    return columns


def block_row(
    shard: int, kind: int, columns: Columns, load: int | None = None
) -> pa.RecordBatch:
    """Pack records into a single block row for the given shard."""
    return _block_rows(
        [shard],
        kind,
        [len(columns[0]) if load is None else load],
        [encode_block(columns)],
    )


def _block_rows(
    shard_ids: Sequence[int], kind: int, loads: Sequence[int], blocks: Sequence[bytes]
) -> pa.RecordBatch:
    schema = pa.schema(
        {
            "shard": pa.int32(),
            "kind": pa.int32(),
            "load": pa.int64(),
            "block": pa.binary(),
        }
    )
    return pa.record_batch([shard_ids, [kind] * len(blocks), loads, blocks], schema)


class _Block(NamedTuple):
    shard: int
    lane: int
    kind: int
    data: bytes


class ShardReader:
    """Streaming reader for one shard's records. Record kinds must be read in ascending order."""

    def __init__(self, shard: int, blocks: Iterator[_Block]):
        self.shard = shard
        self._blocks = blocks
        self._next = next(blocks, None)

    @property
    def next_kind(self) -> int | None:
        return self._next and self._next.kind

    def chunks(
        self, kind: int, min_records: float = CHUNK_RECORDS
    ) -> Iterator[Columns]:
        """Yield records of the given kind in chunks of bounded size."""
        while self.next_kind == kind:
            yield self._take(kind, min_records)

    def read(self, kind: int, n_columns: int) -> Columns:
        """Read all records of the given kind."""
        return self._take(kind, math.inf) or [np.zeros(0, np.int64)] * n_columns

    def _take(self, kind: int, min_records: float) -> Columns:
        blocks, n_records = [], 0
        while self.next_kind == kind and n_records < min_records:
            blocks.append(decode_block(self._next.data))
            n_records += len(blocks[-1][0])
            self._next = next(self._blocks, None)
        return [np.concatenate(column) for column in zip(*blocks)]


ShardProcessor = Callable[[ShardReader], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class Shards:
    """Partitions records into ``count`` shards, processed by ``n_tasks`` tasks.

    A batch is split at most ``fanout`` ways, since smaller blocks would not be worth their overhead. With more
    shards than that, records are routed through multiple shuffle stages, each narrowing the shard range.
    """

    count: int
    n_tasks: int
    fanout: int

    @classmethod
    def for_corpus(cls, corpus: Corpus) -> "Shards":
        """Size the shards so that each receives about as many words as one text batch."""
        n_partitions = int(corpus.spark.conf.get("spark.sql.shuffle.partitions"))
        n_batches = math.ceil((corpus.n_bytes + corpus.n_documents) / BATCH_BYTES)
        n_shards = max(n_batches, corpus.spark.sparkContext.defaultParallelism)
        return cls(
            n_shards,
            min(n_shards, max(n_partitions, n_shards // _MAX_SHARDS_PER_TASK)),
            FANOUT,
        )

    def of(self, *keys: np.ndarray) -> np.ndarray:
        """Hash each row of the integer ``keys`` columns to a shard id."""
        hashes = splitmix64_mix(keys[0])
        for key in keys[1:]:
            hashes = splitmix64_mix(hashes.view(np.int64) + key)
        return (
            (hashes >> np.uint64(32)) * np.uint64(self.count) >> np.uint64(32)
        ).view(np.int64)

    def send(
        self, kind: int, shard_ids: np.ndarray, columns: Columns
    ) -> pa.RecordBatch:
        """Pack records into :data:`BLOCKS_SCHEMA` rows that route each record to its shard in ``shard_ids``."""
        return self._split(self._strides()[0], kind, shard_ids, columns)

    def reduce(
        self,
        blocks: DataFrame,
        process_shard: ShardProcessor,
        schema: str = BLOCKS_SCHEMA,
    ) -> DataFrame:
        """Shuffle ``blocks`` to their shards and call ``process_shard`` on each non-empty shard."""
        return self._gather(
            self._relay(blocks).withColumn("lane", lit(0)), process_shard, schema
        )

    def look_up(
        self, table: DataFrame, requests: DataFrame, process_shard: ShardProcessor
    ) -> DataFrame:
        """Like :meth:`reduce`, but each shard reads its blocks of the stored ``table`` before its ``requests``.

        Skew is handled by salting: if a hot key puts a shard's expected lookups far above average, its table
        blocks are replicated across several salt values (``lane``). Each replica serves a subset of the requests
        in a separate task.
        """
        loads = table.groupBy("shard").agg(F.sum("load").alias("load"))
        load_ratio = floor(try_divide("load", loads.agg(avg("load")).scalar())).cast(
            "int"
        )
        # The broadcast is bounded: at most half of the shards can have twice the mean load.
        hot_shards = broadcast(
            loads.select("shard", load_ratio.alias("n_lanes")).filter(
                col("n_lanes") > 1
            )
        )
        n_salts = coalesce("n_lanes", lit(1))
        replicas = table.join(hot_shards, "shard", "left").withColumn(
            "lane", explode(sequence(lit(0), n_salts - 1))
        )
        salted = (
            self._relay(requests)
            .join(hot_shards, "shard", "left")
            .withColumn("lane", crc32("block") % n_salts)
        )
        return self._gather(replicas.unionByName(salted), process_shard, BLOCKS_SCHEMA)

    def _strides(self) -> list[int]:
        """Return the number of shards that share a block at each shuffle stage."""
        strides = [1]
        while strides[0] * self.fanout < self.count:
            strides.insert(0, strides[0] * self.fanout)
        return strides

    @staticmethod
    def _split(
        stride: int, kind: int, targets: np.ndarray, columns: Columns
    ) -> pa.RecordBatch:
        if stride > 1:
            targets, columns = targets // stride, [targets, *columns]
        order = np.argsort(targets.astype(np.uint16), kind="stable")
        offsets = run_offsets(targets[order])
        blocks = [
            encode_block([column[order[start:end]] for column in columns])
            for start, end in pairwise(offsets)
        ]
        return _block_rows(
            targets[order[offsets[:-1]]] * stride, kind, np.diff(offsets), blocks
        )

    def _split_further(
        self, stride: int, reader: ShardReader
    ) -> Iterator[pa.RecordBatch]:
        while (kind := reader.next_kind) is not None:
            for shard_ids, *columns in reader.chunks(kind):
                yield self._split(stride, kind, shard_ids, columns)

    def _relay(self, blocks: DataFrame) -> DataFrame:
        for stride, next_stride in pairwise(self._strides()):
            salted = blocks.withColumn("lane", crc32("block") % stride)
            blocks = self._gather(
                salted, partial(self._split_further, next_stride), BLOCKS_SCHEMA
            )
        return blocks

    def _gather(
        self, blocks: DataFrame, process_shard: ShardProcessor, schema: str
    ) -> DataFrame:
        def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_Block]:
            for batch in batches:
                for row in zip(*batch.columns):
                    yield _Block(*(value.as_py() for value in row))

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (shard, _), shard_blocks in groupby(
                iter_blocks(batches), lambda block: (block.shard, block.lane)
            ):
                yield from process_shard(ShardReader(shard, shard_blocks))

        # Sort by content so that a retried task sees the same chunks regardless of input order.
        return (
            blocks.select(
                "shard", "lane", "kind", "block", crc32("block").alias("checksum")
            )
            .repartitionById(self.n_tasks, (col("shard") + col("lane")).cast("int"))
            .sortWithinPartitions("shard", "lane", "kind", "checksum", "block")
            .drop("checksum")
            .mapInArrow(process_partition, schema)
        )


def filter_by_kind(blocks: DataFrame, *kinds: int) -> DataFrame:
    return blocks.filter(col("kind").isin(*kinds))


def free_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of completed shuffles' files instead of waiting for Spark's 30-minute periodic GC."""
    # The scheduler references its last job until another one runs, and some references take multiple GC passes.
    for _ in range(2):
        spark.range(0, 1, 1, 1).collect()
        spark._jvm.System.gc()
