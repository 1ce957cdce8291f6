"""Cross-document substring deduplication using de Bruijn graph path compaction.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a walk along
these edges. An edge's source is its first occurrence in the corpus, ordered by ``doc_id`` and then by position.

1. Group edges by fingerprint and map each occurrence in a later document to its source.
2. Merge duplicate edges at their shared node wherever the document does not diverge from its source.
   This produces maximal non-branching paths, each with its source location.
3. Verify each full path against the words at that location, so fingerprint collisions do not remove text.

Words are split on ASCII whitespace and compared exactly. Texts that are null, empty or shorter than one window are
left unchanged. Repeats within a single document are ignored. Rows without a ``doc_id`` are dropped, duplicate ids
are counted once (see :class:`~starcast.llm.corpus.Corpus`), and empty input produces empty output.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    isnull,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from starcast.llm.arrays import (
    group_rows,
    list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from starcast.llm.corpus import Corpus, document_id
from starcast.llm.shards import (
    BLOCKS_SCHEMA,
    Columns,
    ShardReader,
    Shards,
    free_shuffle_files,
)
from starcast.llm.text import (
    Words,
    text_batches,
    text_slices,
    utf8_bytes,
    window_hashes,
)
from starcast.storage.scratch import Scratch, materialize, scratch_space

WINDOW_WORDS = 50
# Maximum distinct spans hashed per read of a source document. Heavily referenced sources are read multiple times.
_SPANS_PER_READ = 10_000

_FRAGMENT, _EDGE = range(2)
# Within a path, document positions equal source positions plus a constant shift.
_PATH_KEYS = ("doc_id", "source_id", "shift")
_SPAN_TYPE = (
    "struct<start: bigint, end: bigint, source_id: bigint, source_start: bigint>"
)
_DEDUP_RESULT_SCHEMA = (
    f"text string, n_words bigint, n_removed bigint, spans array<{_SPAN_TYPE}>"
)


def _trace_to_sources(
    edges: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, Columns]:
    """Return a mask of the edges that also occur in an earlier document, and the path fragments they form."""
    order, offsets = group_rows(edges)
    sizes = np.diff(offsets)
    dup_rows = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    group_starts = lengths_to_offsets(sizes)[:-1]
    source_ids = doc_ids.copy()
    source_positions = positions.copy()
    source_ids[dup_rows] = np.repeat(
        np.minimum.reduceat(doc_ids[dup_rows], group_starts), sizes
    )
    candidates = np.where(
        doc_ids[dup_rows] == source_ids[dup_rows],
        positions[dup_rows],
        np.iinfo(np.int64).max,
    )
    source_positions[dup_rows] = np.repeat(
        np.minimum.reduceat(candidates, group_starts), sizes
    )

    is_duplicate = source_ids < doc_ids
    doc_ids = doc_ids[is_duplicate]
    source_ids = source_ids[is_duplicate]
    positions = positions[is_duplicate]
    shifts = positions - source_positions[is_duplicate]
    run_bounds = run_offsets(
        doc_ids, source_ids, shifts, positions - np.arange(len(positions))
    )
    starts = run_bounds[:-1]
    return is_duplicate, [
        doc_ids[starts],
        source_ids[starts],
        shifts[starts],
        positions[starts],
        np.diff(run_bounds),
    ]


def _emit_edges(
    shards: Shards, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit edges, resolving duplicates map-side so a shard receives a hot edge from only one document per batch."""
    for batch in text_batches(batches):
        words = Words.split(batch["text"])
        n_edges = np.maximum(words.lengths - window + 1, 0)
        edges = window_hashes(words.hashes(), window)[
            concat_ranges(words.offsets[:-1], n_edges)
        ].view(np.int64)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), n_edges)
        positions = concat_ranges(0, n_edges)
        is_duplicate, fragments = _trace_to_sources(edges, doc_ids, positions)
        yield shards.send(_FRAGMENT, shards.of(fragments[0]), fragments)
        edges = edges[~is_duplicate]
        doc_ids = doc_ids[~is_duplicate]
        positions = positions[~is_duplicate]
        yield shards.send(_EDGE, shards.of(edges), [edges, doc_ids, positions])


def _find_fragments(inbox: ShardReader) -> Iterator[pa.RecordBatch]:
    column_names = [*_PATH_KEYS, "start", "n_edges"]
    for fragments in inbox.chunks(_FRAGMENT):
        yield pa.record_batch(fragments, column_names)
    yield pa.record_batch(_trace_to_sources(*inbox.read(_EDGE, 3))[1], column_names)


def _merge_fragments(fragments: DataFrame, window: int) -> DataFrame:
    """Merge fragments into maximal paths by joining on shared nodes. Unmatched nodes are the path endpoints."""
    outgoing = fragments.select(
        col("start").alias("node"), *_PATH_KEYS, lit(True).alias("is_left")
    )
    end = col("start") + col("n_edges")
    incoming = fragments.select(
        end.alias("node"), *_PATH_KEYS, lit(True).alias("is_entered")
    )
    # Lead with a hash key, because Spark sorts fastest when the first sort key is nearly unique.
    outgoing, incoming = (
        nodes.withColumn("key", xxhash64("node", *_PATH_KEYS))
        for nodes in (outgoing, incoming)
    )
    endpoints = outgoing.join(incoming, ["key", "node", *_PATH_KEYS], "full").filter(
        isnull("is_left") | isnull("is_entered")
    )
    last_node = lead("node").over(Window.partitionBy(*_PATH_KEYS).orderBy("node"))
    return (
        endpoints.withColumn("n_words", last_node - col("node") + window - 1)
        .filter("is_left")
        .withColumns({"start": col("node"), "source_start": col("node") - col("shift")})
        .select("doc_id", "start", "n_words", "source_id", "source_start")
    )


class _WordOffsets:
    """UTF-8 byte offsets of the words in a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = utf8_bytes(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        mid_word = np.zeros(len(in_word) + 1, bool)
        mid_word[1:-1] = in_word[1:] & in_word[:-1]
        mid_word[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~mid_word[:-1])
        self.ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        self.word_offsets = np.searchsorted(self.starts, self.text_offsets)

    def digests(self, span_starts: np.ndarray, n_words: np.ndarray) -> pa.Array:
        """Return a 128-bit digest of each word span, with whitespace normalised."""
        data = self.data.tobytes()
        byte_ranges = zip(
            self.starts[span_starts].tolist(),
            self.ends[span_starts + n_words - 1].tolist(),
        )
        return pa.array(
            [
                xxhash.xxh3_128_digest(b" ".join(data[a:b].split()))
                for a, b in byte_ranges
            ],
            pa.binary(),
        )

    def without(self, is_removed: np.ndarray) -> pa.Array:
        """Return the texts with the flagged words and their trailing whitespace removed."""
        text_ends = np.repeat(self.text_offsets[1:], np.diff(self.word_offsets))[
            is_removed
        ]
        starts = self.starts[is_removed]
        lengths = (
            np.minimum(
                np.append(self.starts, len(self.data))[1:][is_removed], text_ends
            )
            - starts
        )
        deltas = np.zeros(len(self.data) + 1, np.int8)
        deltas[starts] += 1
        deltas[starts + lengths] -= 1
        retained_bytes = self.data[np.cumsum(deltas[:-1], dtype=np.int8) == 0]
        offsets = (
            self.text_offsets
            - lengths_to_offsets(lengths)[np.searchsorted(starts, self.text_offsets)]
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(retained_bytes)]
        return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(
            pa.string()
        )


def _span_row_indices(spans: pa.ListArray) -> np.ndarray:
    return segment_ids(spans.value_lengths().fill_null(0).to_numpy())


def _hash_source_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        word_index = _WordOffsets(batch["text"])
        row_indices = _span_row_indices(batch["spans"])
        start, n_words = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        digests = word_index.digests(
            word_index.word_offsets[row_indices] + start, n_words
        )
        columns = [batch["doc_id"].take(row_indices), start, n_words, digests]
        yield pa.record_batch(
            columns, ["source_id", "source_start", "n_words", "digest"]
        )


def _with_source_digests(
    paths: DataFrame, corpus: Corpus, scratch: Scratch
) -> DataFrame:
    join_keys = ["source_id", "source_start", "n_words"]
    row_number = F.row_number().over(
        Window.partitionBy("source_id").orderBy("source_start", "n_words")
    )
    span_batches = (
        paths.select(*join_keys)
        .distinct()
        .withColumn("reading", floor(row_number / _SPANS_PER_READ))
        .groupBy(col("source_id").alias("doc_id"), "reading")
        .agg(collect_list(struct("source_start", "n_words")).alias("spans"))
    )
    schema = "source_id bigint, source_start bigint, n_words bigint, digest binary"
    digests = scratch.store(
        span_batches.join(corpus.texts, "doc_id").mapInArrow(_hash_source_spans, schema)
    )
    return paths.join(digests, join_keys)


def _paths_by_document(corpus: Corpus, window: int) -> DataFrame:
    """Collect the ``paths`` of each document with duplicates. A document's path count is at most its word count."""
    shards = Shards.for_corpus(corpus)
    edges = corpus.ordered_texts.mapInArrow(
        partial(_emit_edges, shards, window), BLOCKS_SCHEMA
    )
    schema = (
        "doc_id bigint, source_id bigint, shift bigint, start bigint, n_edges bigint"
    )
    with scratch_space(corpus.spark) as scratch:
        fragments = scratch.store(shards.reduce(edges, _find_fragments, schema))
        free_shuffle_files(corpus.spark)
        paths = scratch.store(_merge_fragments(fragments, window))
        free_shuffle_files(corpus.spark)
        path_struct = struct("start", "n_words", "source_id", "source_start", "digest")
        by_document = _with_source_digests(paths, corpus, scratch).groupBy("doc_id")
        document_paths = materialize(
            by_document.agg(collect_list(path_struct).alias("paths"))
        )
    free_shuffle_files(corpus.spark)
    return document_paths


def _verify_and_remove_spans(texts: pa.Array, paths: pa.ListArray) -> pa.StructArray:
    word_index = _WordOffsets(texts)
    row_indices = _span_row_indices(paths)
    *span_fields, source_digests = paths.flatten().flatten()
    start, n_words, source_id, source_start = (
        field.to_numpy() for field in span_fields
    )
    span_starts = word_index.word_offsets[row_indices] + start
    is_verified = np.asarray(
        pc.equal(word_index.digests(span_starts, n_words), source_digests)
    )

    n_bins = len(word_index.starts) + 1
    n_starts, n_ends = (
        np.bincount(bounds[is_verified], minlength=n_bins)
        for bounds in (span_starts, span_starts + n_words)
    )
    is_removed = np.cumsum(n_starts - n_ends)[:-1] > 0
    fields = {
        "start": start,
        "end": start + n_words,
        "source_id": source_id,
        "source_start": source_start,
    }
    spans = pa.record_batch(fields).to_struct_array().filter(is_verified)
    result = {
        "text": word_index.without(is_removed),
        "n_words": np.diff(word_index.word_offsets),
        "n_removed": np.diff(lengths_to_offsets(is_removed)[word_index.word_offsets]),
        "spans": list_array(
            spans,
            lengths_to_offsets(
                np.bincount(row_indices[is_verified], minlength=len(texts))
            ),
        ),
    }
    return pa.record_batch(result).to_struct_array()


def _compute_dedup_results(documents: DataFrame, window: int) -> DataFrame:
    """Return each document as a ``row`` struct, with its deduplication result in ``cut``."""
    if window < 1:
        raise ValueError("A window has at least one word")

    def deduplicate(texts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _verify_and_remove_spans(texts[rows], paths[rows])
                for rows in text_slices(texts)
            ]
        )

    corpus = Corpus.of(documents)
    rows = corpus.rows.select(document_id(), struct("*").alias("row"))
    text = coalesce(col("row.text").cast("string"), lit(""))
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for every filter on its result.
    dedup_udf = arrow_udf(deduplicate, _DEDUP_RESULT_SCHEMA).asNondeterministic()
    return rows.join(_paths_by_document(corpus, window), "doc_id", "left").withColumn(
        "cut", dedup_udf(text, "paths")
    )


def find_repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return one row per verified span that duplicates text from an earlier document.

    The words of ``doc_id`` from ``start`` to ``end`` (exclusive) also occur in ``source_id`` at ``source_start``.
    Spans within a document may overlap.
    """
    return _compute_dedup_results(documents, window).select(
        "doc_id", inline("cut.spans")
    )


def remove_repeated_spans(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Windows are matched against the original input. Remaining words keep their whitespace, and all other columns are
    preserved. ``n_words`` and ``n_removed`` count input words and overwrite existing columns with those names.
    """
    row = col("row").withField(
        "text", when(col("row.text").isNotNull(), col("cut.text"))
    )
    for name in ("n_words", "n_removed"):
        row = row.withField(name, col(f"cut.{name}"))
    return (
        _compute_dedup_results(documents, window)
        .select(row.alias("row"))
        .select("row.*")
    )
