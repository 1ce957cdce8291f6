"""Pack tokenised documents into training sequences, using first-fit decreasing bin packing within random groups.

Each document is encoded as its token ids followed by an EOS id, and is split into pieces only if it exceeds the
sequence length. Pieces are partitioned by a seeded hash into groups of a few thousand, which are packed independently.

Null or empty text encodes to just the EOS id. Rows with a null ``doc_id`` are dropped, duplicate ids count once (see
:class:`~starcast.llm.corpus.Corpus`), other columns are ignored, and empty input gives empty output. Pieces of equal
length are placed in document order.
"""

import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64
from tokenizers import Tokenizer

from starcast.llm.arrays import (
    list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from starcast.llm.corpus import Corpus
from starcast.llm.text import CachedEncoder, Words, text_batches, utf8_bytes
from starcast.llm.workers import cache_per_worker

_WORDS_PER_CALL = 500
_SEPARATOR = "^"
# Used to detect whether whitespace or neighbouring words affect a word's token ids.
_PROBE_TEXT = "It's  a\ttest,\n\n 12 times (or so). "
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, doc_ids array<bigint>, starts array<bigint>, lengths array<bigint>, "
    "token_ids array<int>"
)


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, longest first, to the first bin they fit in, and return each item's bin and offset.

    The bins are the leaves of a tournament tree whose nodes store the maximum free space in their subtree, so
    finding the first fit takes a single root-to-leaf traversal.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < n_leaves:
            node = 2 * node if free_space[2 * node] >= length else 2 * node + 1
        bins[item], offsets[item] = node - n_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _encode_word_batch(
    tokenizer: Tokenizer, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids and each token's word index. The fast path encodes the joined words in one call."""
    sep, joined = tokenizer.encode_batch_fast(
        [_SEPARATOR, f" {_SEPARATOR} ".join(words)], add_special_tokens=False
    )
    ids = np.array(joined.ids, np.int32)
    is_separator = np.isin(ids, sep.ids)
    if len(sep.ids) == 1 and np.count_nonzero(is_separator) == len(words) - 1:
        return ids[~is_separator], np.cumsum(is_separator)[~is_separator]
    encoding = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    return np.array(encoding.ids, np.int32), np.array(encoding.word_ids, np.intp)


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [np.zeros(0, np.int32)]
    lengths = np.zeros(len(words), np.int64)
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL].to_pylist()
        batch_ids, word_idx = _encode_word_batch(tokenizer, batch)
        ids.append(batch_ids)
        lengths[start : start + len(batch)] = np.bincount(
            word_idx, minlength=len(batch)
        )
    return np.concatenate(ids), lengths


class _TextEncoder:
    """A tokenizer wrapper that encodes only distinct words when the tokenizer discards whitespace."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = CachedEncoder(partial(_encode_words, self._tokenizer))
        probe = pa.array([_PROBE_TEXT])
        self._splits = np.array_equal(
            self._by_word.encode(Words.split(probe))[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._by_word.encode(Words.split(texts))
            if self._splits
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            np.array(list(map(len, ids)))
        )


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents using the ``tokenizers`` file at ``tokenizer_path``, which is read only on the driver.

    Each group holds about ``group_documents`` documents or ``group_bytes`` of text, whichever is smaller.
    """

    tokenizer_path: str
    sequence_length: int = 2048
    end_id: int = 1
    pad_id: int = 0
    group_documents: int = 4096
    group_bytes: int = 8_000_000
    seed: int = 0

    def place(self, documents: DataFrame, **extra_cols: Column) -> DataFrame:
        """Return one row per piece, with its span in the document and its assigned ``sequence_id`` and ``offset``.

        ``extra_cols`` defines additional columns derived from ``ids``, the piece's little-endian 32-bit token ids.
        The ids themselves are not shuffled unless one of these columns contains them.
        """
        corpus = Corpus.of(documents)
        pieces = (
            self._pieces(corpus)
            .withColumns(extra_cols)
            .select("doc_id", "start", "length", *extra_cols, "doc_tokens")
        )
        schema = (
            pieces.select("*").schema.add("sequence_id", "long").add("offset", "long")
        )
        return self._groups(corpus, pieces).applyInArrow(
            lambda group: self._place(group), schema
        )

    def pack(self, documents: DataFrame) -> DataFrame:
        """Return one row per sequence, with its ``token_ids`` and the document id, start and length of each piece.

        The first ``n_tokens`` ids are content. The sequence is padded to full length unless ``n_tokens`` is a power
        of two.
        """
        corpus = Corpus.of(documents)
        groups = self._groups(corpus, self._pieces(corpus))
        return groups.applyInArrow(
            lambda group: self._assemble(self._place(group)), _SEQUENCES_SCHEMA
        )

    def _pieces(self, corpus: Corpus) -> DataFrame:
        get_encoder = cache_per_worker(
            corpus.spark,
            _TextEncoder,
            Path(self.tokenizer_path).read_text(encoding="utf-8"),
        )

        def encode_and_split(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in text_batches(batches):
                yield self._cut(batch["doc_id"], *get_encoder().encode(batch["text"]))

        return corpus.texts.mapInArrow(encode_and_split, _PIECES_SCHEMA)

    def _cut(
        self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        ids = np.insert(ids, offsets[1:], self.end_id).astype("<u4")
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // self.sequence_length)
        doc_idx = segment_ids(n_pieces)
        start = concat_ranges(0, n_pieces) * self.sequence_length
        length = np.minimum(doc_tokens[doc_idx] - start, self.sequence_length)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(length * ids.itemsize)),
            pa.py_buffer(ids),
        ]
        piece_ids = pa.Array.from_buffers(pa.large_binary(), len(length), buffers).cast(
            pa.binary()
        )
        columns = [doc_ids.take(doc_idx), start, length, doc_tokens[doc_idx], piece_ids]
        return pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )

    def _groups(self, corpus: Corpus, pieces: DataFrame) -> GroupedData:
        n_groups = math.ceil(
            max(
                corpus.n_documents / self.group_documents,
                corpus.n_bytes / self.group_bytes,
                1,
            )
        )
        group_id = pmod(xxhash64(lit(self.seed), "doc_id", "start"), lit(n_groups))
        return pieces.withColumn("group", group_id).groupBy("group")

    def _place(self, group: pa.Table) -> pa.Table:
        pieces = group.drop_columns("group").sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        )
        bins, offsets = first_fit_decreasing(
            pieces["length"].to_numpy(), self.sequence_length
        )
        sequence_ids = (group["group"][0].as_py() << 32) + bins
        return pieces.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    def _assemble(self, placements: pa.Table) -> pa.Table:
        pieces = placements.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        sequence_ids = pieces["sequence_id"].to_numpy()
        bounds = run_offsets(sequence_ids)
        n_tokens = segment_sums(pieces["length"].to_numpy(), bounds)
        offsets = lengths_to_offsets(
            np.where(n_tokens & (n_tokens - 1), self.sequence_length, n_tokens)
        )
        token_ids = np.full(offsets[-1], self.pad_id, np.int32)
        token_ids[concat_ranges(offsets[:-1], n_tokens)] = utf8_bytes(
            pieces["ids"].combine_chunks()
        )[0].view("<u4")
        return pa.table(
            {
                "sequence_id": sequence_ids[bounds[:-1]],
                "n_tokens": n_tokens,
                **{
                    f"{name}s": list_array(pieces[name].to_numpy(), bounds)
                    for name in ("doc_id", "start", "length")
                },
                "token_ids": list_array(token_ids, offsets),
            }
        )
