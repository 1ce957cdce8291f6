import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from starcast.llm.katz import MIN_DISCOUNT, GoodTuring, KatzModel
from starcast.llm.queries import language_model_scores
from starcast.llm.vocabulary import encode_corpus
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_column,
    with_edge_case_ids,
    split_words,
)

START, END, UNSEEN = " start", " end", " unseen"


def extract_trigrams(text: str | None) -> list[tuple[str, str, str]]:
    tokens = [START, START, *split_words(text, lower=True), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceKatz:
    """Reference trigram model that implements the standard Katz backoff recursion with dictionaries."""

    def __init__(self, texts):
        self.followers = defaultdict(Counter)
        for text in texts:
            for trigram in extract_trigrams(text):
                for start in range(3):
                    self.followers[trigram[start:2]][trigram[2]] += 1
        self.n_with = Counter(
            (len(context), n)
            for context, counts in self.followers.items()
            for n in counts.values()
        )
        self.seen, self.backoff = cache(self._seen), cache(self._backoff)

    def discounted(self, order, count):
        n = [self.n_with[order, frequency] for frequency in range(7)]
        if count <= 5 and 6 * n[6] < n[1]:
            good_turing_count = (count + 1) * n[count + 1] / n[count]
            katz_count = (good_turing_count - count * 6 * n[6] / n[1]) / (
                1 - 6 * n[6] / n[1]
            )
            if 0 < katz_count < count:
                return katz_count
        return count - MIN_DISCOUNT

    def _seen(self, context):
        counts = self.followers[context]
        total = counts.total()
        return {
            word: self.discounted(len(context), count) / total
            for word, count in counts.items()
        }

    def _backoff(self, context):
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in self.seen(context))
            if context
            else 0
        )
        return (1 - sum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text):
        return sum(
            math.log10(self.probability((u, v), w))
            for u, v, w in extract_trigrams(text)
        )


def zipf_text(rng: Random) -> str:
    return " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(40)))


def test_low_count_discounts_sum_to_singleton_mass():
    count_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36}
    discounts = GoodTuring.fit(count_of_counts).freed(np.arange(1, 8))
    assert discounts[:5] @ list(count_of_counts.values())[:5] == pytest.approx(1000)
    assert discounts[5:].tolist() == [MIN_DISCOUNT] * 2


def test_scores_match_normalized_reference_model(spark):
    rng = Random(1)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS[:-1],
                *EDGE_CASE_TEXTS,
                *(zipf_text(rng) for _ in range(300)),
            ]
        )
    )
    reference = ReferenceKatz(text for doc_id, text in texts.items() if doc_id % 4)
    for context in [
        (START, START),
        ("w1", "w1"),
        ("w2", "w1"),
        ("two", "words"),
        (UNSEEN, "w3"),
        (UNSEEN, UNSEEN),
    ]:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.followers[()], UNSEEN]
        ) == pytest.approx(1)

    corpus = encode_corpus(
        make_documents(spark, with_edge_case_ids(texts)), col("doc_id") % 4 > 0
    )
    model = KatzModel.fit(corpus)
    scores = model.score(corpus).collect()
    assert sorted(row.doc_id for row in scores) == list(texts)
    assert [row.score for row in scores] == pytest.approx(
        [reference.score(texts[row.doc_id]) for row in scores], rel=1e-8
    )

    unseen_df = make_documents(spark, [(1, "w1 w2 never-seen w1 w1")])
    (row,) = model.score(
        encode_corpus(unseen_df, vocabulary=model.vocabulary)
    ).collect()
    assert (row.n_tokens, row.n_known, row.score) == (
        6,
        5,
        pytest.approx(reference.score("w1 w2 never-seen w1 w1")),
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "a b")], [(1, 3, 0, 0.0, 0.0)])]
)
def test_all_tokens_are_out_of_vocabulary_without_training_data(spark, rows, expected):
    corpus = encode_corpus(make_documents(spark, rows), is_training=False)
    assert list(map(tuple, KatzModel.fit(corpus).score(corpus).collect())) == expected


def test_language_model_scores_match_reference(spark, small_dir):
    texts = read_column(small_dir, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatz(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    unigram_counts = reference.followers[()]
    rows = language_model_scores(spark, small_dir).collect()
    n_tokens = unigram_counts.total()
    assert len(rows) == len(texts)
    for row in rows:
        counts = np.array(
            [unigram_counts[w] for *_, w in extract_trigrams(texts[row.doc_id])]
        )
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(counts),
            np.count_nonzero(counts),
            n_tokens,
        )
        assert row.base_score == pytest.approx(
            np.log10((counts + 1) / (n_tokens + len(unigram_counts) + 1)).sum(),
            rel=1e-12,
        )
        assert row.score == pytest.approx(reference.score(texts[row.doc_id]), rel=1e-8)
