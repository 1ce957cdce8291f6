"""Per-language text likelihoods from a naive Bayes model over within-word character n-grams."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, trim

from starcast.llm.arrays import splitmix64_mix, segment_sums
from starcast.llm.corpus import SAMPLE_SEED, document_text
from starcast.llm.text import (
    BATCH_BYTES,
    Words,
    code_points,
    map_code_points,
    text_batches,
)
from starcast.operators.sampling import bounded_sample

MAX_FIT_ROWS = 20_000
MAX_ORDER = 3
N_HASH_BUCKETS = 1 << 18
# Any word may be a name or a loanword, so this mixture weight caps the evidence from a single word.
FOREIGN_WORD_SHARE = 0.1
_SMOOTHING = 0.1
_SPACE = ord(" ")


def _hash_char_ngrams(
    words: pa.Array,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the hash bucket of the n-gram ending at each position (per order), a letter mask, and word offsets.

    A space is appended to each word, and non-letters are treated as spaces. N-grams never cross a space, and bucket 0
    means no n-gram.
    """
    chars, offsets = code_points(pc.utf8_lower(words))
    chars = np.insert(
        np.where(map_code_points(chars, str.isalpha), chars, _SPACE),
        offsets[1:],
        _SPACE,
    )
    is_letter = chars != _SPACE
    after_letter = np.roll(is_letter, 1)
    hashes = np.zeros(len(chars), np.uint64)
    buckets_by_order = []
    for is_valid in (is_letter, is_letter | after_letter, after_letter):
        hashes = splitmix64_mix(np.roll(hashes, 1) + chars)
        buckets_by_order.append(
            np.where(is_valid, hashes & np.uint64(N_HASH_BUCKETS - 1), 0).astype(
                np.int32
            )
        )
    return buckets_by_order, is_letter, offsets + np.arange(len(offsets))


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        for language in pc.unique(batch["language"]).to_pylist():
            words = Words.split(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            buckets_by_order, _, offsets = _hash_char_ngrams(words.distinct)
            word_freqs = np.repeat(
                np.bincount(words.codes, minlength=len(words.distinct)),
                np.diff(offsets),
            )
            counts = sum(
                np.bincount(idx, word_freqs, N_HASH_BUCKETS) for idx in buckets_by_order
            ).astype(np.int64)
            idx = np.flatnonzero(counts[1:]) + 1
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(idx)),
                    "cell": idx,
                    "n": counts[idx],
                }
            )


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log probabilities of hashed n-grams; 0 for n-grams not seen in any language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @property
    def batch_bytes(self) -> int:
        """Batch size in bytes for scoring, scaled down because each word needs one score per language."""
        return BATCH_BYTES // (1 + len(self.languages) // 8)

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language log likelihood, up to a constant, and its fraction of known letters."""
        words = Words.split(texts)
        buckets_by_order, is_letter, offsets = _hash_char_ngrams(words.distinct)
        scores = [
            segment_sums(sum(logp[idx] for idx in buckets_by_order), offsets)
            for logp in self.log_probabilities
        ]
        # All n-gram orders cover the same letters, so average them to avoid overcounting.
        word_scores = np.column_stack(scores) / MAX_ORDER
        likelihoods = np.exp(word_scores - word_scores.max(axis=1, keepdims=True))
        mixture = (
            1 - FOREIGN_WORD_SHARE
        ) * likelihoods + FOREIGN_WORD_SHARE * likelihoods.mean(axis=1, keepdims=True)

        is_known = self.log_probabilities.any(axis=0)[buckets_by_order[0]]
        n_known, n_letters = (
            words.sums(segment_sums(mask, offsets)) for mask in (is_known, is_letter)
        )
        return words.sums(np.log(mixture).astype(np.float32)), n_known / np.maximum(
            n_letters, 1
        )


def fit_profiles(
    documents: DataFrame, label: str = "lang", max_fit_rows: int = MAX_FIT_ROWS
) -> LanguageProfiles:
    """Fit n-gram profiles on at most ``max_fit_rows`` documents that have a language in the ``label`` column."""
    labelled = documents.select(
        "doc_id", lower(trim(label)).alias("language"), document_text()
    )
    sample = bounded_sample(
        labelled.filter(col("language") != ""), ["doc_id"], max_fit_rows, SAMPLE_SEED
    )
    partial_counts = sample.mapInArrow(
        _count_ngrams, "language string, cell bigint, n bigint"
    )
    totals = (
        partial_counts.groupBy("language", "cell").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = tuple(sorted(pc.unique(totals["language"]).to_pylist()))
    counts = np.zeros((len(languages), N_HASH_BUCKETS), np.float32)
    language_idx = pc.index_in(totals["language"], pa.array(languages, pa.string()))
    counts[language_idx.to_numpy(), totals["cell"].to_numpy()] = totals["n"].to_numpy()
    is_seen = counts.any(axis=0)
    smoothed = counts[:, is_seen] + _SMOOTHING
    counts[:, is_seen] = np.log(smoothed / (smoothed.sum(axis=1, keepdims=True) + 1))
    return LanguageProfiles(languages, counts)
