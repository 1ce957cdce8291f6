"""A distributed trigram language model with Katz backoff, stored in sharded tables.

    P(w | u, v) = c*(u, v, w) / c(u, v)   if the trigram was seen, else   backoff(u, v) P(w | v)
    P(w | v)    = c*(v, w) / c(v)         if the bigram was seen, else    backoff(v) P(w)
    P(w)        = c*(w) / N               if the word was seen, else      all the mass left over from discounting

c* is the Good-Turing discounted count. A backoff weight is the context's leftover probability mass, divided by the
lower-order mass of the words unseen in that context. Each context's probabilities therefore sum to exactly 1 over the
training vocabulary, the end token and a single unknown word. An unseen context has weight 1. No n-grams are
pruned.

Tokenization follows :mod:`~starcast.llm.vocabulary`, so a null or empty text consists of only the end token. With an
empty training set, every token is the unknown word and has probability 1.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from starcast.functions.numbers import total
from starcast.llm.arrays import (
    find_rows,
    group_rows,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    segment_sums,
    sum_by,
)
from starcast.llm.shards import (
    BLOCKS_SCHEMA,
    Columns,
    ShardReader,
    Shards,
    block_row,
    decode_block,
    encode_block,
    free_shuffle_files,
    filter_by_kind,
)
from starcast.llm.vocabulary import (
    BOUNDARY,
    EncodedCorpus,
    TokenBatch,
    Vocabulary,
    WordCounts,
    token_batches,
)
from starcast.storage.scratch import Scratch, materialize, scratch_space

# Counts above this are considered reliable and get no Good-Turing discount.
MAX_DISCOUNTED_COUNT = 5
# Fallback for counts with no Good-Turing discount, so that every context reserves probability mass for backoff.
MIN_DISCOUNT = 0.01
# The trigram table is built and queried in multiple passes to reduce peak shuffle disk usage.
TRIGRAM_PASSES = 3

# Log probabilities are shuffled as fixed-point multiples of this unit, so their sum is order-independent.
_LOG_UNIT = 2.0**-32
_CONTEXTS, _BIGRAMS, _TRIGRAMS, _QUESTIONS, _TERMS = range(5)
_COUNTS_SCHEMA = "shard int, load bigint, bigrams binary, predecessors binary, frequencies array<array<bigint>>"

# Maps query tokens to this order's probability factors and a mask of the queries that back off to the next order.
LookupFn = Callable[..., tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class GoodTuring:
    """Good-Turing discounts to subtract, indexed by count; the last entry also applies to all larger counts."""

    discounts: np.ndarray

    @classmethod
    def fit(cls, count_of_counts: Mapping[int, int]) -> "GoodTuring":
        """Fit discounts with Katz's formula, where the total discount on small counts equals the singleton mass.

        Falls back to :data:`MIN_DISCOUNT` where sparse data gives an invalid discount.
        """
        n = [count_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)]
        discounts = np.array([0.0] + [MIN_DISCOUNT] * (MAX_DISCOUNTED_COUNT + 1))
        correction = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[1] if n[1] else 1.0
        for count in range(1, MAX_DISCOUNTED_COUNT + 1):
            if n[count] and correction < 1:
                discount_ratio = (
                    (count + 1) * n[count + 1] / (count * n[count]) - correction
                ) / (1 - correction)
                if 0 < discount_ratio < 1:
                    discounts[count] = count * (1 - discount_ratio)
        return cls(discounts)

    def freed(self, counts: np.ndarray) -> np.ndarray:
        return self.discounts.take(counts, mode="clip")

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return counts - self.freed(counts)


@dataclass(frozen=True)
class KatzParameters:
    """Model parameters small enough to send to every task: word counts and the discounts for each n-gram order."""

    words: WordCounts
    unigrams: GoodTuring
    bigrams: GoodTuring
    trigrams: GoodTuring

    def unigram_probability(self, w: np.ndarray) -> np.ndarray:
        if not self.words.n_tokens:
            return np.ones(len(w))
        counts = self.words.of(w)
        unknown_mass = self.unigrams.freed(self.words.counts) @ self.words.sizes
        return (
            np.where(counts > 0, self.unigrams.kept(counts), unknown_mass)
            / self.words.n_tokens
        )

    def bigram_probability(self, v: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Return P(w | v) for seen bigrams. Every token has a successor, so context counts equal unigram counts."""
        return self.bigrams.kept(count) / self.words.of(v)


def _extract_trigrams(batch: TokenBatch) -> Columns:
    """Return ``(u, v, w)`` columns holding each token ``w`` and its two preceding tokens."""
    starts = lengths_to_offsets(batch.lengths)[:-1]
    # Each text ends with the boundary token, so one already precedes the first word of the next text.
    u = np.roll(batch.tokens, 2)
    v = np.roll(batch.tokens, 1)
    u[starts] = BOUNDARY
    return u, v, batch.tokens


def _emit_counts(
    shards: Shards, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in token_batches(batches):
        is_training = np.repeat(batch.is_training, batch.lengths)
        u, v, w = (tokens[is_training] for tokens in _extract_trigrams(batch))
        v, w, u, count = sum_by([v, w, u], np.ones(len(w), bool))
        yield shards.send(_TRIGRAMS, shards.of(v, w), [v, w, u, count])


def _aggregate_counts(inbox: ShardReader) -> Iterator[pa.RecordBatch]:
    """Sum a shard's trigram counts. Partitioning by the last two words also gives it the backoff bigram counts."""
    totals = [np.zeros(0, np.int64)] * 4
    for chunk in inbox.chunks(_TRIGRAMS):
        *keys, count = map(np.concatenate, zip(totals, chunk))
        totals = sum_by(keys, count)
    v, w, u, count = totals
    offsets = run_offsets(v, w)
    bigram_count = segment_sums(count, offsets)
    n_bins = MAX_DISCOUNTED_COUNT + 2
    yield pa.record_batch(
        {
            "shard": pa.array([inbox.shard], pa.int32()),
            "load": [count.sum()],
            "bigrams": [encode_block([v[offsets[:-1]], w[offsets[:-1]], bigram_count])],
            "predecessors": [encode_block([segment_ids(np.diff(offsets)), u, count])],
            "frequencies": [
                [
                    np.bincount(c[c < n_bins], minlength=n_bins)
                    for c in (bigram_count, count)
                ]
            ],
        }
    )


def _estimate_parameters(words: WordCounts, counts: DataFrame) -> KatzParameters:
    small_counts = range(MAX_DISCOUNTED_COUNT + 2)
    unigrams = [words.sizes[words.counts == count].sum() for count in small_counts]
    sums = (
        array(*(total(col("frequencies")[order][count]) for count in small_counts))
        for order in range(2)
    )
    return KatzParameters(
        words,
        *(
            GoodTuring.fit(dict(enumerate(hist)))
            for hist in (unigrams, *counts.agg(*sums).first())
        )
    )


def _indices_for_pass(shards: Shards, part: int, shard_ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(shard_ids * TRIGRAM_PASSES // shards.count == part)


def _emit_trigrams(
    shards: Shards, part: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Repartition this pass's trigrams by context, attaching the count of each one's backoff bigram."""
    for batch in batches:
        for blocks in zip(batch["bigrams"], batch["predecessors"]):
            (v, w, bigram_count), (bigram_idx, u, count) = (
                decode_block(block.as_py()) for block in blocks
            )
            shard_ids = shards.of(u, v[bigram_idx])
            rows = _indices_for_pass(shards, part, shard_ids)
            idx = bigram_idx[rows]
            yield shards.send(
                _TRIGRAMS,
                shard_ids[rows],
                [u[rows], v[idx], w[idx], count[rows], bigram_count[idx]],
            )


def _build_trigram_table(
    estimates: KatzParameters, inbox: ShardReader
) -> Iterator[pa.RecordBatch]:
    columns = inbox.read(_TRIGRAMS, 5)
    order, _ = group_rows(*columns[:3])
    u, v, w, count, bigram_count = columns = [column[order] for column in columns]
    offsets = run_offsets(u, v)
    leftover_mass = segment_sums(
        estimates.trigrams.freed(count), offsets
    ) / segment_sums(count, offsets)
    backoff = leftover_mass / (
        1 - segment_sums(estimates.bigram_probability(v, bigram_count), offsets)
    )
    contexts = [
        u[offsets[:-1]],
        v[offsets[:-1]],
        np.diff(offsets),
        backoff.view(np.int64),
    ]
    yield block_row(inbox.shard, _CONTEXTS, contexts, load=0)
    yield block_row(inbox.shard, _TRIGRAMS, [w, count], load=count.sum())


def _emit_word_sums(
    shards: Shards, estimates: KatzParameters, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate by context word. A frequent word's bigrams span all shards, so only partial sums are shuffled."""
    for v, w, count in (
        decode_block(block.as_py()) for batch in batches for block in batch["block"]
    ):
        v, discount, seen_mass = sum_by(
            [v], estimates.bigrams.freed(count), estimates.unigram_probability(w)
        )
        yield shards.send(
            _CONTEXTS,
            shards.of(v),
            [v, discount.view(np.int64), seen_mass.view(np.int64)],
        )


def _build_word_table(
    estimates: KatzParameters, inbox: ShardReader
) -> Iterator[pa.RecordBatch]:
    v, discount, seen_mass = inbox.read(_CONTEXTS, 3)
    v, discount, seen_mass = sum_by(
        [v], discount.view(np.float64), seen_mass.view(np.float64)
    )
    count = estimates.words.of(v)
    yield block_row(
        inbox.shard,
        _CONTEXTS,
        [v, (discount / count / (1 - seen_mass)).view(np.int64)],
        load=count.sum(),
    )


def _make_trigram_lookup(estimates: KatzParameters, table: ShardReader) -> LookupFn:
    *contexts, n_words, backoff = table.read(_CONTEXTS, 4)
    words, counts = table.read(_TRIGRAMS, 2)
    entries = [np.repeat(np.arange(1, len(n_words) + 1), n_words), words]
    totals = np.repeat(segment_sums(counts, lengths_to_offsets(n_words)), n_words)
    # Lookup misses return index -1, so append a neutral factor of 1.0 as a sentinel.
    probability = np.append(estimates.trigrams.kept(counts) / totals, 1.0)
    backoff = np.append(backoff.view(np.float64), 1.0)

    def lookup(
        u: np.ndarray, v: np.ndarray, w: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        context_idx = find_rows(contexts, [u, v])
        entry_idx = find_rows(entries, [context_idx + 1, w])
        return (
            np.where(entry_idx < 0, backoff[context_idx], probability[entry_idx]),
            entry_idx < 0,
        )

    return lookup


def _make_bigram_lookup(estimates: KatzParameters, table: ShardReader) -> LookupFn:
    *bigrams, counts = table.read(_BIGRAMS, 3)
    probability = np.append(estimates.bigram_probability(bigrams[0], counts), 1.0)

    def lookup(v: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entry_idx = find_rows(bigrams, [v, w])
        return probability[entry_idx], entry_idx < 0

    return lookup


def _make_word_lookup(estimates: KatzParameters, table: ShardReader) -> LookupFn:
    words, backoff = table.read(_CONTEXTS, 2)
    backoff = np.append(backoff.view(np.float64), 1.0)

    def lookup(v: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return backoff[find_rows([words], [v])] * estimates.unigram_probability(
            w
        ), np.zeros(len(w), bool)

    return lookup


def _emit_trigram_queries(
    shards: Shards, part: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in token_batches(batches):
        u, v, w = _extract_trigrams(batch)
        shard_ids = shards.of(u, v)
        rows = _indices_for_pass(shards, part, shard_ids)
        doc_ids = np.repeat(batch.doc_ids, batch.lengths)
        yield shards.send(
            _QUESTIONS, shard_ids[rows], [column[rows] for column in (doc_ids, u, v, w)]
        )


def _resolve_queries(
    shards: Shards,
    open_table: Callable[[ShardReader], LookupFn],
    n_next_keys: int,
    inbox: ShardReader,
) -> Iterator[pa.RecordBatch]:
    """Emit per-document score terms for this order, and forward the queries that back off to the next table."""
    lookup = open_table(inbox)
    for doc_ids, *tokens in inbox.chunks(_QUESTIONS):
        factor, needs_backoff = lookup(*tokens)
        terms = sum_by(
            [doc_ids], np.rint(np.log10(factor) / _LOG_UNIT).astype(np.int64)
        )
        yield shards.send(_TERMS, shards.of(terms[0]), terms)
        if needs_backoff.any():
            doc_ids, *bigram = (
                column[needs_backoff] for column in (doc_ids, *tokens[-2:])
            )
            yield shards.send(
                _QUESTIONS, shards.of(*bigram[:n_next_keys]), [doc_ids, *bigram]
            )


def _sum_score_terms(inbox: ShardReader) -> Iterator[pa.RecordBatch]:
    for doc_ids, terms in inbox.chunks(_TERMS):
        yield pa.record_batch(sum_by([doc_ids], terms * _LOG_UNIT), ["doc_id", "score"])


def _compute_word_statistics(
    words: WordCounts, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in token_batches(batches):
        counts = words.of(batch.tokens)
        offsets = lengths_to_offsets(batch.lengths)
        baseline = np.log10((counts + 1) / (words.n_tokens + words.n_distinct + 1))
        columns = [
            batch.doc_ids,
            batch.lengths,
            segment_sums(counts > 0, offsets),
            segment_sums(baseline, offsets),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_tokens", "n_known", "base_score"])


@dataclass(frozen=True)
class KatzModel:
    """A model stored as sharded tables. ``trigrams`` (one table per pass) and ``words`` hold the backoff weights."""

    vocabulary: Vocabulary
    estimates: KatzParameters
    shards: Shards
    trigrams: Sequence[DataFrame]
    bigrams: DataFrame
    words: DataFrame

    @classmethod
    def fit(cls, corpus: EncodedCorpus) -> "KatzModel":
        """Fit the model by counting all n-grams in the corpus's training documents."""
        spark = corpus.batches.sparkSession
        shards = corpus.shards
        partial_counts = corpus.batches.mapInArrow(
            partial(_emit_counts, shards), BLOCKS_SCHEMA
        )
        with scratch_space(spark) as scratch:
            counts = scratch.store(
                shards.reduce(partial_counts, _aggregate_counts, _COUNTS_SCHEMA)
            )
            estimates = _estimate_parameters(corpus.vocabulary.counts, counts)
            trigram_tables = []
            for part in range(TRIGRAM_PASSES):
                free_shuffle_files(spark)
                trigrams = counts.mapInArrow(
                    partial(_emit_trigrams, shards, part), BLOCKS_SCHEMA
                )
                trigram_tables.append(
                    materialize(
                        shards.reduce(
                            trigrams, partial(_build_trigram_table, estimates)
                        )
                    )
                )
            kind = lit(_BIGRAMS).alias("kind")
            block = col("bigrams").alias("block")
            bigrams = materialize(counts.select("shard", kind, "load", block))
        word_sums = bigrams.mapInArrow(
            partial(_emit_word_sums, shards, estimates), BLOCKS_SCHEMA
        )
        words = materialize(
            shards.reduce(word_sums, partial(_build_word_table, estimates))
        )
        return cls(corpus.vocabulary, estimates, shards, trigram_tables, bigrams, words)

    def score(self, corpus: EncodedCorpus) -> DataFrame:
        """Return each document's log10 probability ``score``, ``n_tokens``, and ``n_known`` (tokens seen in training).

        ``base_score`` is the log10 probability under an add-one unigram model, a baseline for how much context helps.
        """
        if corpus.vocabulary is not self.vocabulary:
            raise ValueError("Encode the documents with the model's vocabulary")
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double"
        statistics = corpus.batches.mapInArrow(
            partial(_compute_word_statistics, self.vocabulary.counts), schema
        )
        with scratch_space(corpus.batches.sparkSession) as scratch:
            results = [
                self._consult_trigrams(corpus, part, scratch)
                for part in range(TRIGRAM_PASSES)
            ]
            lower_orders = [
                (self.bigrams, _make_bigram_lookup),
                (self.words, _make_word_lookup),
            ]
            terms = self._back_off(
                reduce(DataFrame.unionByName, results), lower_orders, scratch
            )
            scores = self.shards.reduce(
                terms, _sum_score_terms, "doc_id bigint, score double"
            )
            return materialize(
                statistics.join(
                    scores.groupBy("doc_id").agg(F.sum("score").alias("score")),
                    "doc_id",
                )
            )

    def _consult_trigrams(
        self, corpus: EncodedCorpus, part: int, scratch: Scratch
    ) -> DataFrame:
        queries = corpus.batches.mapInArrow(
            partial(_emit_trigram_queries, self.shards, part), BLOCKS_SCHEMA
        )
        return self._consult(
            self.trigrams[part], _make_trigram_lookup, queries, 2, scratch
        )

    def _back_off(
        self, results: DataFrame, lower_orders: Sequence[tuple], scratch: Scratch
    ) -> DataFrame:
        """Union the score terms in ``results`` with those from recursively backing off its unresolved queries."""
        terms = filter_by_kind(results, _TERMS)
        if not lower_orders:
            return terms
        (table, open_table), *remaining = lower_orders
        lower_results = self._consult(
            table,
            open_table,
            filter_by_kind(results, _QUESTIONS),
            len(remaining),
            scratch,
        )
        return terms.unionByName(self._back_off(lower_results, remaining, scratch))

    def _consult(
        self,
        table: DataFrame,
        open_table: Callable,
        queries: DataFrame,
        next_order: int,
        scratch: Scratch,
    ) -> DataFrame:
        free_shuffle_files(table.sparkSession)
        resolve = partial(
            _resolve_queries,
            self.shards,
            partial(open_table, self.estimates),
            next_order,
        )
        return scratch.store(self.shards.look_up(table, queries, resolve), ("kind",))
