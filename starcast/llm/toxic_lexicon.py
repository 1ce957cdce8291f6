"""Abusive word lexicons: a static English list, and graded lexicons learned from labelled documents in any language."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col

from starcast.llm.arrays import segment_ids, run_offsets
from starcast.llm.text import Words, text_batches

# Common English insults and obscenities.
ABUSIVE_WORDS = (
    "asshole",
    "bastard",
    "bitch",
    "bullshit",
    "cretin",
    "dickhead",
    "dumbass",
    "fuck",
    "fucker",
    "fucking",
    "idiot",
    "idiots",
    "imbecile",
    "jackass",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "prick",
    "scum",
    "scumbag",
    "shit",
    "slut",
    "stupid",
    "twat",
    "wanker",
    "whore",
)

N_FOLDS = 4
# Stem words by truncating them to this length, so that inflected forms map to the same term.
STEM_LENGTH = 5
# A stem counts once per distinct inflection in a document, capped so that one document cannot mark it as abusive.
MAX_STEM_VOTES = 3
# Minimum log-likelihood ratio for each grade, comparing a term's document labels under an abusive term vs. any term.
GRADE_THRESHOLDS = (4, 12, 40)
MAX_TERMS = 50_000
_TOXIC_SHARE_OF_ABUSE = 0.95
_STRIP_CHARACTERS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”„‘’…–—"
_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(N_FOLDS)
]


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation and symbols."""
    return pc.utf8_trim(pc.utf8_lower(words), _STRIP_CHARACTERS)


def stems(normalized_words: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(normalized_words, 0, STEM_LENGTH)


def _distinct_pairs(
    term_ids: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (term, text) pairs and their occurrence counts."""
    pairs = np.sort(term_ids.astype(np.int64) * n_texts + text_ids)
    offsets = run_offsets(pairs)
    return *np.divmod(pairs[offsets[:-1]], n_texts), np.diff(offsets)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's word and stem counts by label and fold, capping each document's contribution."""
    for batch in text_batches(batches):
        words = Words.split(batch["text"])
        bins = (
            batch["label"].to_numpy().astype(np.int64) * N_FOLDS
            + batch["fold"].to_numpy()
        )
        word_forms = normalize_words(words.distinct).dictionary_encode()
        term_ids = words.codes
        text_ids = segment_ids(words.lengths)
        # Deduplicate word forms within each document, then aggregate those forms by stem.
        for is_stem, terms in enumerate(
            [word_forms, stems(word_forms.dictionary).dictionary_encode()]
        ):
            term_ids, text_ids, pair_counts = _distinct_pairs(
                terms.indices.to_numpy()[term_ids], text_ids, len(batch)
            )
            weights = np.minimum(pair_counts, MAX_STEM_VOTES if is_stem else 1)
            n_terms = len(terms.dictionary)
            counts = np.bincount(
                bins[text_ids] * n_terms + term_ids,
                weights,
                len(_COUNT_COLUMNS) * n_terms,
            ).astype(np.int64)
            columns = [
                terms.dictionary,
                np.full(n_terms, bool(is_stem)),
                *counts.reshape(len(_COUNT_COLUMNS), n_terms),
            ]
            yield pa.record_batch(columns, ["term", "is_stem", *_COUNT_COLUMNS])


@dataclass(frozen=True)
class GradedTerms:
    """Terms and how many :data:`GRADE_THRESHOLDS` each meets: one column per held-out fold, then one for all data."""

    terms: pa.Array
    grades: np.ndarray

    def of(self, terms: pa.Array) -> np.ndarray:
        default_grades = np.zeros((1, N_FOLDS + 1), np.int8)
        return np.vstack([self.grades, default_grades])[
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        ]


@dataclass(frozen=True)
class Lexicons:
    given: Sequence[str]
    words: GradedTerms
    stems: GradedTerms

    @classmethod
    def learn(
        cls,
        labelled_df: DataFrame,
        toxic_share: float,
        static_words: Sequence[str] = ABUSIVE_WORDS,
    ) -> "Lexicons":
        """Learn the top :data:`MAX_TERMS` terms for predicting toxicity from ``text``, ``label`` and ``fold``.

        Out-of-fold grades are also computed, so that a document's own label does not leak into its words' grades.
        """
        toxic_prior = min(max(toxic_share, 0.001), 0.5)
        weights = {
            "toxic": math.log(_TOXIC_SHARE_OF_ABUSE / toxic_prior),
            "clean": math.log((1 - _TOXIC_SHARE_OF_ABUSE) / (1 - toxic_prior)),
        }
        schema = ", ".join(
            [
                "term string, is_stem boolean",
                *(f"{name} bigint" for name in _COUNT_COLUMNS),
            ]
        )
        fold_scores = [
            sum(F.sum(f"{label}_{fold}") * weights[label] for label in weights)
            for fold in range(N_FOLDS)
        ]
        log_likelihood_ratios = array(
            *(sum(fold_scores) - held_out for held_out in fold_scores), sum(fold_scores)
        )
        top_terms = (
            labelled_df.mapInArrow(_count_terms, schema)
            .groupBy("term", "is_stem")
            .agg(log_likelihood_ratios.alias("evidence"))
            .filter(
                (array_max("evidence") >= GRADE_THRESHOLDS[0]) & (col("term") != "")
            )
            .orderBy(array_max("evidence").desc(), "term", "is_stem")
            .limit(MAX_TERMS)
            .toArrow()
        )

        def grade_terms(table: pa.Table) -> GradedTerms:
            grades = np.searchsorted(
                GRADE_THRESHOLDS, pc.list_flatten(table["evidence"]).to_numpy(), "right"
            )
            return GradedTerms(
                table["term"].combine_chunks(),
                grades.astype(np.int8).reshape(-1, N_FOLDS + 1),
            )

        return cls(
            static_words,
            grade_terms(top_terms.filter(pc.invert(top_terms["is_stem"]))),
            grade_terms(top_terms.filter(top_terms["is_stem"])),
        )
