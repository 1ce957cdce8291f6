"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

A document's score is the expected fraction of its characters that are in good lines. Null, empty or blank text
scores 0. Scores depend only on the text, so duplicate rows get the same score and other columns are ignored.
A model fitted without any labels gives every line a probability of 0.5.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from starcast.llm.arrays import (
    list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from starcast.llm.chain_crf import ChainCrf
from starcast.llm.corpus import (
    SAMPLE_SEED,
    document_id,
    document_text,
    sample_labelled_documents,
)
from starcast.llm.text import Words, count_characters, text_batches
from starcast.operators.sampling import bounded_sample
from starcast.storage.scratch import scratch_space

MAX_FIT_ROWS = 10_000
QUALITY_THRESHOLD = 0.7
# Each training chain concatenates RUNS_PER_CHAIN runs of at most LINES_PER_RUN consecutive lines.
RUNS_PER_CHAIN, LINES_PER_RUN = 4, 8

LINE_FEATURES = (
    "log_words",
    "word_length",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "exclamation_share",
    "symbol_share",
    "letterless_word_share",
    "short_word_share",
    "stutter_share",
    "repeated_word_share",
    "ends_sentence",
    "repeats_previous_line",
)
# Limits memory use: lines can be much shorter than words, and each one needs a feature row.
_BATCH_BYTES = 3_000_000


class _LineFeatures(NamedTuple):
    """Per-line features and non-whitespace character counts for a batch of texts, with each text's line offsets."""

    features: np.ndarray
    n_characters: np.ndarray
    offsets: np.ndarray


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    offsets = lengths_to_offsets(lines_by_text.value_lengths().to_numpy())
    words = Words.split(lines)
    char_counts = count_characters(words.distinct)
    line_idx = segment_ids(words.lengths)
    n_letters = char_counts.capitals + char_counts.other_letters
    n_characters = words.sums(sum(char_counts))
    per_word = 1 / np.maximum(words.lengths, 1)
    per_character = 1 / np.maximum(n_characters, 1)

    def count_repeats(keys: np.ndarray) -> np.ndarray:
        return words.lengths - np.bincount(
            line_idx[run_offsets(keys)[:-1]], minlength=len(lines)
        )

    line_word_keys = line_idx * len(words.distinct) + words.codes
    repeats_previous = np.append(False, pc.equal(lines[1:], lines[:-1]))
    repeats_previous[offsets[:-1]] = False
    last_characters = pc.utf8_slice_codeunits(pc.utf8_rtrim(lines, " \t\r\"')”"), -1)
    features = {
        "log_words": np.log1p(words.lengths),
        "word_length": np.log1p(n_characters * per_word),
        "capital_share": words.sums(char_counts.capitals) * per_character,
        "digit_share": words.sums(char_counts.digits) * per_character,
        "punctuation_share": words.sums(char_counts.punctuation) * per_character,
        "exclamation_share": words.sums(char_counts.exclamations) * per_character,
        "symbol_share": words.sums(char_counts.symbols) * per_character,
        "letterless_word_share": words.sums(n_letters == 0) * per_word,
        "short_word_share": words.sums((n_letters > 0) & (n_letters <= 3)) * per_word,
        "stutter_share": count_repeats(line_word_keys) * per_word,
        "repeated_word_share": count_repeats(np.sort(line_word_keys)) * per_word,
        "ends_sentence": np.asarray(
            pc.is_in(last_characters, pa.array([".", "?", "…", "。"], lines.type))
        ),
        "repeats_previous_line": repeats_previous & (words.lengths > 0),
    }
    return _LineFeatures(
        np.column_stack([features[name] for name in LINE_FEATURES]),
        n_characters,
        offsets,
    )


def _with_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Extend each line's features with those of the previous and next lines in its chain, plus a bias term."""
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    prev_features[offsets[:-1]] = next_features[offsets[1:] - 1] = 0
    return np.column_stack(
        [features, prev_features, next_features, np.ones(len(features))]
    )


def _extract_line_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, _BATCH_BYTES):
        lines = _extract_line_features(batch["text"])
        doc_idx = segment_ids(np.diff(lines.offsets))
        run_idx = concat_ranges(0, np.diff(lines.offsets)) // LINES_PER_RUN
        offsets = run_offsets(doc_idx, run_idx)
        features = list_array(lines.features.ravel(), offsets * len(LINE_FEATURES))
        runs = batch.select(["doc_id", "label"]).take(doc_idx[offsets[:-1]])
        yield runs.append_column("run", pa.array(run_idx[offsets[:-1]])).append_column(
            "features", features
        )


@dataclass(frozen=True)
class QualityModel:
    """A CRF over line features, standardised by ``centre`` (mean) and ``spread`` (smoothed standard deviation)."""

    field: ChainCrf
    centre: np.ndarray
    spread: np.ndarray

    def label_lines(self, documents: DataFrame) -> DataFrame:
        """Return one row per line: 1-based ``line_no``, ``n_characters``, probability ``p_good`` and ``is_good``."""

        def label_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, lines, p_good in self._marginals(batches):
                n_lines = np.diff(lines.offsets)
                columns = [
                    doc_ids.take(segment_ids(n_lines)),
                    concat_ranges(1, n_lines),
                    lines.n_characters,
                    p_good,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "line_no", "n_characters", "p_good"]
                )

        schema = "doc_id bigint, line_no bigint, n_characters bigint, p_good double"
        labelled = documents.select(document_id(), document_text()).mapInArrow(
            label_batches, schema
        )
        return labelled.withColumn("is_good", col("p_good") >= 0.5)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, its lines' length-weighted mean ``p_good``, without a shuffle."""

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, lines, p_good in self._marginals(batches):
                n_good, n_total = (
                    segment_sums(lines.n_characters * weight, lines.offsets)
                    for weight in (p_good, 1)
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids, "score": n_good / np.maximum(n_total, 1)}
                )

        return documents.select(document_id(), document_text()).mapInArrow(
            score_batches, "doc_id bigint, score double"
        )

    def _marginals(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, _LineFeatures, np.ndarray]]:
        for batch in text_batches(batches, _BATCH_BYTES):
            lines = _extract_line_features(batch["text"])
            features = _with_context_features(
                (lines.features - self.centre) / self.spread, lines.offsets
            )
            yield batch["doc_id"], lines, self.field.marginals(features, lines.offsets)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_fit_rows: int = MAX_FIT_ROWS
) -> QualityModel:
    """Fit a model on documents with a 0/1 ``quality`` in ``labels``. Each line inherits its document's label.

    Labels are constant within a document, so runs of lines from different documents are concatenated into chains
    to let the CRF learn label transitions. Features are computed in Spark. The CRF is fitted on at most
    ``max_fit_rows`` runs, sampled from at most that many documents.
    """
    sample = sample_labelled_documents(documents, labels, "quality", max_fit_rows)
    with scratch_space(documents.sparkSession) as scratch:
        schema = "doc_id bigint, label int, run bigint, features array<double>"
        runs = scratch.store(sample.mapInArrow(_extract_line_runs, schema))
        runs = bounded_sample(runs, ["doc_id", "run"], max_fit_rows, SAMPLE_SEED)
        runs = (
            runs.withColumn("draw", xxhash64("run", "doc_id")).toArrow().sort_by("draw")
        )
    features = (
        pc.list_flatten(runs["features"]).to_numpy().reshape(-1, len(LINE_FEATURES))
    )
    run_idx = segment_ids(
        pc.list_value_length(runs["features"]).to_numpy() // len(LINE_FEATURES)
    )
    offsets = run_offsets(run_idx // RUNS_PER_CHAIN)

    mean = features.sum(axis=0) / max(len(features), 1)
    std = np.sqrt((((features - mean) ** 2).sum(axis=0) + 1) / (len(features) + 1))
    chain_features = _with_context_features((features - mean) / std, offsets)
    return QualityModel(
        ChainCrf.fit(chain_features, runs["label"].to_numpy()[run_idx], offsets),
        mean,
        std,
    )
