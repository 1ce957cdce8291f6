"""Encode a corpus as exact word ids, so n-grams can be counted without hashing or shuffling strings.

Text is tokenized on ASCII whitespace with A-Z lowercased, and each document ends with one end token. The vocabulary
stays distributed as a DataFrame and is joined only to each batch's distinct words, not to every token.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from starcast.llm.arrays import list_array, lengths_to_offsets
from starcast.llm.corpus import Corpus, document_id, document_text
from starcast.llm.shards import Shards, decode_block, encode_block, free_shuffle_files
from starcast.llm.text import Words, text_batches
from starcast.operators.ranking import with_position
from starcast.storage.scratch import Scratch, materialize, scratch_space

# BOUNDARY is both the end-of-document token and the padding before a document's first word.
UNKNOWN, BOUNDARY, FIRST_WORD = range(3)


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded training counts by word id: run ``i`` covers ``sizes[i]`` ids with count ``counts[i]``.

    Ids are frequency ranks, and N tokens yield at most sqrt(2 N) distinct counts, so this stays small enough to send
    with each task regardless of vocabulary size.
    """

    counts: np.ndarray
    sizes: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.counts @ self.sizes)

    @property
    def n_distinct(self) -> int:
        return int(self.sizes[self.counts > 0].sum())

    def of(self, word_ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(np.cumsum(self.sizes), word_ids, "right")]


@dataclass(frozen=True)
class Vocabulary:
    """The training vocabulary: a lookup table from ``word`` to ``word_id``, plus word counts."""

    words: DataFrame
    counts: WordCounts


class TokenBatch(NamedTuple):
    """A batch of documents with their word ids flattened into ``tokens``, including end tokens."""

    doc_ids: np.ndarray
    is_training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray


@dataclass(frozen=True)
class EncodedCorpus:
    """Materialized document batches, which tasks decode with :func:`token_batches`."""

    batches: DataFrame
    vocabulary: Vocabulary
    shards: Shards


def token_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBatch]:
    for batch in batches:
        for documents, tokens in zip(batch["documents"], batch["tokens"]):
            doc_ids, is_training, n_words = decode_block(documents.as_py())
            yield TokenBatch(
                doc_ids,
                is_training.astype(bool),
                n_words + 1,
                *decode_block(tokens.as_py())
            )


def _split_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        words = Words.split(pc.ascii_lower(batch["text"]))
        is_training = np.asarray(batch["is_training"])
        n_distinct = len(words.distinct)
        counts = np.bincount(
            words.codes[np.repeat(is_training, words.lengths)], minlength=n_distinct
        )
        yield pa.record_batch(
            {
                "words": list_array(words.distinct, [0, n_distinct]),
                "counts": list_array(counts, [0, n_distinct]),
                "n_training": [np.count_nonzero(is_training)],
                "documents": [
                    encode_block(
                        [batch["doc_id"].to_numpy(), is_training, words.lengths]
                    )
                ],
                "codes": [encode_block([words.codes])],
            }
        )


def _remap_word_ids(batch: pa.Table, known: pa.Table) -> pa.Table:
    """Replace batch-local dictionary codes with the global word ids in ``known`` and insert end tokens."""
    (codes,), (_, _, n_words) = (
        decode_block(batch[name][0].as_py()) for name in ("codes", "documents")
    )
    code_to_id = np.full(codes.max(initial=0) + 1, UNKNOWN)
    code_to_id[known["code"].to_numpy()] = known["word_id"].to_numpy()
    tokens = np.insert(code_to_id[codes], lengths_to_offsets(n_words)[1:], BOUNDARY)
    return pa.table(
        {"documents": batch["documents"], "tokens": [encode_block([tokens])]}
    )


def _learn_vocabulary(batches: DataFrame, scratch: Scratch) -> Vocabulary:
    counts_df = batches.select(inline(arrays_zip("words", "counts"))).filter(
        col("counts") > 0
    )
    totals_df = scratch.store(
        counts_df.groupBy(col("words").alias("word")).agg(
            F.sum("counts").alias("n_tokens")
        )
    )
    ranked_df = with_position(totals_df, [desc("n_tokens"), "word"])
    words_df = materialize(
        ranked_df.select("word", (col("position") + FIRST_WORD).alias("word_id"))
    )

    n_documents = batches.agg(F.sum("n_training")).first()[0] or 0
    runs = [
        (0, 1),
        (n_documents, 1),
        *sorted(
            map(tuple, totals_df.groupBy("n_tokens").count().collect()), reverse=True
        ),
    ]
    return Vocabulary(words_df, WordCounts(*np.array(runs).T))


def encode_corpus(
    documents: DataFrame,
    is_training: Column | bool = True,
    vocabulary: Vocabulary | None = None,
) -> EncodedCorpus:
    """Encode all documents with ``vocabulary``, which by default is built from the rows matching ``is_training``.

    Null text is treated as empty. Rows without a ``doc_id`` are dropped and the rest are deduplicated by id
    (see :class:`~starcast.llm.corpus.Corpus`).
    """
    corpus = Corpus.of(documents)
    training_flag = coalesce(lit(is_training), lit(False)).alias("is_training")
    schema = "words array<string>, counts array<bigint>, n_training bigint, documents binary, codes binary"
    tokenized_df = corpus.rows.select(
        document_id(), document_text(), training_flag
    ).mapInArrow(_split_words, schema)
    with scratch_space(corpus.spark) as scratch:
        batches = scratch.store(
            tokenized_df.withColumn("batch", monotonically_increasing_id())
        )
        vocabulary = vocabulary or _learn_vocabulary(batches, scratch)
        free_shuffle_files(corpus.spark)
        words_df = batches.select(
            col("batch").alias("owner"), posexplode("words").alias("code", "word")
        )
        matched_df = scratch.store(
            words_df.join(vocabulary.words, "word").select("owner", "code", "word_id")
        )
        free_shuffle_files(corpus.spark)
        cogrouped = (
            batches.select("batch", "documents", "codes")
            .groupBy("batch")
            .cogroup(matched_df.groupBy("owner"))
        )
        encoded_df = materialize(
            cogrouped.applyInArrow(_remap_word_ids, "documents binary, tokens binary")
        )
    free_shuffle_files(corpus.spark)
    return EncodedCorpus(encoded_df, vocabulary, Shards.for_corpus(corpus))
