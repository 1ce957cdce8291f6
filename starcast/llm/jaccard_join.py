"""Exact Jaccard similarity self-join of documents on word n-grams, using prefix filtering and prefix trees.

1. Shingles are ordered globally by document frequency, then by fingerprint.
2. Two similar sets must share a shingle in their prefixes under that order. Most prefixes contain only unique
   shingles, so those documents are pruned. Identical sets are deduplicated to one representative.
3. Sets that share a prefix shingle are grouped into a prefix tree (:mod:`~starcast.llm.set_trie`), which finds the
   similar pairs.

Each document is represented by its distinct word n-grams, tokenized on ASCII whitespace with A-Z lowercased; shingles
are compared by 56-bit fingerprints. A text with fewer than n words yields one shingle. A null or empty text yields an
empty set and matches nothing, not even another empty text. Rows with a null ``doc_id`` are dropped, duplicate ids
count once (see :class:`~starcast.llm.corpus.Corpus`), other columns are ignored, and empty input gives empty output.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode

from starcast.llm.arrays import (
    group_rows,
    list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from starcast.llm.components import connected_components_by_key, merge_labels
from starcast.llm.corpus import Corpus, exclude_documents
from starcast.llm.set_trie import SetTrie
from starcast.llm.shards import BLOCKS_SCHEMA, ShardReader, Shards, free_shuffle_files
from starcast.llm.text import Words, text_batches, utf8_bytes, window_hashes
from starcast.storage.scratch import Scratch, materialize, scratch_space

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Document frequency is capped at this value. A shingle that reaches the cap within one batch is ranked locally,
# which avoids the skew of shuffling every occurrence of a hot shingle to one shard.
COMMON_DOCUMENTS = 32
SHINGLES_PER_PART = 128_000

# A token packs document frequency (high bits) and fingerprint (low bits), so sorting tokens gives the global order.
_FINGERPRINT_BITS = 56
_SIZE, _TOKEN, _COMMON, _OCCURRENCE = range(4)
_SETS_SCHEMA = "doc_id bigint, n_shingles bigint, set_digest binary, prefix array<bigint>, tokens binary"


def _distinct_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle fingerprint, text index) pairs, sorted by fingerprint."""
    words = Words.split(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than n_words still yields a shingle.
    starts = lengths_to_offsets(words.lengths + n_words - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.lengths)] = words.hashes()
    n_shingles = np.maximum(words.lengths - n_words + 1, words.lengths > 0)
    hashes = window_hashes(padded, n_words)[concat_ranges(starts[:-1], n_shingles)]
    shingles, ranks = np.unique(
        (hashes >> np.uint64(64 - _FINGERPRINT_BITS)).view(np.int64),
        return_inverse=True,
    )
    pairs = np.sort(ranks * len(texts) + segment_ids(n_shingles))
    ranks, text_idx = np.divmod(pairs[run_offsets(pairs)[:-1]], len(texts))
    return shingles[ranks], text_idx


def _emit_shingles(
    shards: Shards, n_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        doc_ids = batch["doc_id"].to_numpy()
        shingles, text_idx = _distinct_shingles(batch["text"], n_words)
        yield shards.send(
            _SIZE,
            shards.of(doc_ids),
            [doc_ids, np.bincount(text_idx, minlength=len(doc_ids))],
        )

        doc_freq = np.diff(run_offsets(shingles))
        is_common = np.repeat(doc_freq >= COMMON_DOCUMENTS, doc_freq)
        common = shingles[is_common]
        common_docs = doc_ids[text_idx[is_common]]
        yield shards.send(
            _TOKEN,
            shards.of(common_docs),
            [common_docs, COMMON_DOCUMENTS << _FINGERPRINT_BITS | common],
        )
        common = common[run_offsets(common)[:-1]]
        yield shards.send(_COMMON, shards.of(common), [common])
        rare = shingles[~is_common]
        yield shards.send(
            _OCCURRENCE, shards.of(rare), [rare, doc_ids[text_idx[~is_common]]]
        )


def _rank_shingles(shards: Shards, inbox: ShardReader) -> Iterator[pa.RecordBatch]:
    """Emit a token for each occurrence of a shingle found in multiple documents, partitioned by document id."""
    for kind in (_SIZE, _TOKEN):
        for records in inbox.chunks(kind):
            yield shards.send(kind, shards.of(records[0]), records)
    (common,) = inbox.read(_COMMON, 1)
    fingerprints, doc_ids = inbox.read(_OCCURRENCE, 2)
    order, offsets = group_rows(fingerprints)
    shingles = fingerprints[order[offsets[:-1]]]
    n_occurrences = np.diff(offsets)
    doc_freq = np.where(
        np.isin(shingles, common),
        COMMON_DOCUMENTS,
        np.minimum(n_occurrences, COMMON_DOCUMENTS),
    )
    is_shared = doc_freq > 1
    tokens = np.repeat(
        (doc_freq << _FINGERPRINT_BITS | shingles)[is_shared], n_occurrences[is_shared]
    )
    token_doc_ids = doc_ids[order[np.repeat(is_shared, n_occurrences)]]
    yield shards.send(_TOKEN, shards.of(token_doc_ids), [token_doc_ids, tokens])


def _order_sets(threshold: Fraction, inbox: ShardReader) -> Iterator[pa.RecordBatch]:
    """Yield each document's shared tokens in global order, omitting them if too few to reach the threshold."""
    doc_ids, sizes = inbox.read(_SIZE, 2)
    doc_order = np.argsort(doc_ids)
    doc_ids, sizes = doc_ids[doc_order], sizes[doc_order]
    token_doc_ids, tokens = inbox.read(_TOKEN, 2)
    token_order = np.argsort(token_doc_ids)
    starts = np.append(
        np.searchsorted(token_doc_ids[token_order], doc_ids), len(token_doc_ids)
    )

    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    n_prefix = np.maximum(np.diff(starts) - min_overlap + 1, 0)
    n_tokens = np.where(n_prefix > 0, np.diff(starts), 0)
    tokens, offsets = tokens[
        token_order[concat_ranges(starts[:-1], n_tokens)]
    ], lengths_to_offsets(n_tokens)
    sets = [tokens[start:end] for start, end in pairwise(offsets.tolist())]
    for token_set in sets:
        token_set.sort()
    # A set can only have an exact duplicate if all of its shingles are shared.
    digests = [
        xxhash.xxh3_128_digest(s) if 0 < size == len(s) else None
        for s, size in zip(sets, sizes.tolist())
    ]
    yield pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "set_digest": pa.array(digests, pa.binary()),
            "prefix": list_array(
                tokens[concat_ranges(offsets[:-1], n_prefix)],
                lengths_to_offsets(n_prefix),
            ),
            "tokens": pa.array(
                [s.tobytes() if len(s) else None for s in sets], pa.binary()
            ),
        }
    )


def _build_ordered_sets(
    corpus: Corpus, n_words: int, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    shards = Shards.for_corpus(corpus)
    shingles = corpus.ordered_texts.mapInArrow(
        partial(_emit_shingles, shards, n_words), BLOCKS_SCHEMA
    )
    tokens = shards.reduce(shingles, partial(_rank_shingles, shards))
    sets = scratch.store(
        shards.reduce(tokens, partial(_order_sets, threshold), _SETS_SCHEMA)
    )
    free_shuffle_files(corpus.spark)
    return sets


def _link_sets(
    threshold: Fraction, tile: pa.RecordBatch, labels: np.ndarray
) -> np.ndarray:
    data, offsets = utf8_bytes(tile["tokens"])
    trie = SetTrie(
        data.view(np.int64), np.diff(offsets) // 8, tile["n_shingles"].to_numpy()
    )
    for set_idx, matches in trie.similar_sets(threshold):
        merge_labels(labels, np.append(matches, set_idx))
    return labels


def similarity_components(
    documents: DataFrame,
    n_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents are connected if their Jaccard similarity is greater than or equal to ``min_similarity``.
    """
    return _compute_components(Corpus.of(documents), n_words, min_similarity)


def _compute_components(
    corpus: Corpus, n_words: int, min_similarity: float
) -> DataFrame:
    if n_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "A shingle has at least one word, and the similarity lies above 0 and at most at 1"
        )
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    with scratch_space(corpus.spark) as scratch:
        sets = _build_ordered_sets(corpus, n_words, threshold, scratch)
        digests = sets.select("doc_id", "set_digest").dropna()
        representatives = scratch.store(
            digests.groupBy("set_digest").agg(F.min("doc_id").alias("original"))
        )
        duplicates = digests.join(representatives, "set_digest").filter(
            col("doc_id") != col("original")
        )
        duplicates = scratch.store(duplicates.select("doc_id", "original"))

        candidates = sets.filter(F.size("prefix") > 0).join(
            duplicates, "doc_id", "left_anti"
        )
        share = (col("n_shingles") / SHINGLES_PER_PART).alias("share")
        prefix_keys = candidates.select(explode("prefix").alias("key"), "doc_id", share)
        token_sets = sets.select("doc_id", "n_shingles", "tokens").dropna()
        components = connected_components_by_key(
            prefix_keys, token_sets, partial(_link_sets, threshold), scratch
        )
        return materialize(
            sets.join(duplicates, "doc_id", "left")
            .withColumn("original", coalesce("original", "doc_id"))
            .join(
                components.withColumnRenamed("doc_id", "original"), "original", "left"
            )
            .select(
                "doc_id",
                "n_shingles",
                coalesce("component_id", "original").alias("component_id"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    n_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`similarity_components`, preserving all columns."""
    corpus = Corpus.of(documents)
    components = _compute_components(corpus, n_words, min_similarity)
    return exclude_documents(
        corpus.rows, components.filter(col("doc_id") != col("component_id"))
    )
