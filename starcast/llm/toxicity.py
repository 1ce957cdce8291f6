"""Toxicity scoring with gradient-boosted trees on dense document-level features, followed by isotonic calibration.

Null or empty text yields an all-zero feature vector and is scored normally. Scores depend only on the text column,
so duplicate rows get identical scores. A model trained on too few labels, or on a single class, falls back to the
smoothed fraction of toxic labels for every document.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from starcast.llm.arrays import (
    matrix_to_list_array,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
)
from starcast.llm.corpus import (
    document_id,
    document_text,
    sample_labelled_documents,
    exclude_documents,
)
from starcast.llm.text import Words, code_points, count_characters, text_batches
from starcast.llm.toxic_lexicon import (
    ABUSIVE_WORDS,
    GRADE_THRESHOLDS,
    N_FOLDS,
    Lexicons,
    normalize_words,
    stems,
)
from starcast.session import create_local_df
from starcast.storage.scratch import scratch_space

MAX_FIT_ROWS = 30_000
TOXICITY_THRESHOLD = 0.7
# An abusive word within this many words of a second-person pronoun counts as targeting the reader.
PROXIMITY_WORDS = 5
# Sliding window radius, in words, for the peak abuse count. Keeps a long clean text from diluting local abuse.
PASSAGE_WORDS = 50

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "you're",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "ton",
    "tes",
    "vous",
    "votre",
    "tú",
    "tus",
    "usted",
    "ustedes",
    "vosotros",
)
# Maps leetspeak digits and symbols to letters and strips separators inserted between letters.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")

_GBT_PARAMS = {"maxIter": 12, "maxDepth": 3, "maxBins": 128, "stepSize": 0.2, "seed": 1}
_ROWS_PER_PARTITION = 100_000
# Isotonic calibration maps whole score ranges to one value. Blending in the raw score breaks those ties.
_RAW_SCORE_WEIGHT = 0.01


def _is_elongated(words: pa.Array) -> np.ndarray:
    """Return a mask of the words that repeat a character three times in a row."""
    chars, offsets = code_points(words)
    word_idx = segment_ids(np.diff(offsets))
    is_triple = (
        (chars[2:] == chars[1:-1])
        & (chars[2:] == chars[:-2])
        & (word_idx[2:] == word_idx[:-2])
    )
    return np.bincount(word_idx[2:][is_triple], minlength=len(words)) > 0


def _deobfuscate(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return a mask of obfuscated words (``1d1ot``, ``i.d.i.o.t``, ``idiooot``) and their likely plain spellings."""
    non_alpha_idx = np.flatnonzero(~np.asarray(pc.utf8_is_alpha(words)))
    is_obfuscated = _is_elongated(words)
    is_obfuscated[non_alpha_idx] = pc.match_substring_regex(
        words.take(non_alpha_idx), r"\pL[013457@$!._*-]+\pL"
    )
    translated = [
        word.translate(_DEOBFUSCATION_TABLE)
        for word in words.filter(is_obfuscated).to_pylist()
    ]
    return is_obfuscated, pa.array(
        [re.sub(r"(.)\1\1+", r"\1", word) for word in translated], words.type
    )


def _count_nearby(
    words: Words, mask: np.ndarray, positions: np.ndarray, radius: int
) -> np.ndarray:
    """Count the tokens selected by ``mask`` within ``radius`` of each position, without crossing documents."""
    doc_idx = np.searchsorted(words.offsets, positions, "right") - 1
    prefix_sums = lengths_to_offsets(mask)
    start = np.maximum(positions - radius, words.offsets[doc_idx])
    end = np.minimum(positions + radius + 1, words.offsets[doc_idx + 1])
    return prefix_sums[end] - prefix_sums[start]


def toxicity_features(
    texts: pa.Array, lexicons: Lexicons, folds: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the features of each text, keyed by name, using out-of-fold lexicon grades."""
    words = Words.split(texts)
    normalized = normalize_words(words.distinct)
    n_words = np.maximum(words.lengths, 1)
    is_obfuscated, deobfuscated = _deobfuscate(normalized)

    seed_words = pa.array(lexicons.given, normalized.type)
    is_seed_word = np.array(pc.is_in(normalized, seed_words))
    word_grades = lexicons.words.of(normalized)
    is_seed_word[is_obfuscated] |= np.asarray(pc.is_in(deobfuscated, seed_words))
    word_grades[is_obfuscated] = np.maximum(
        word_grades[is_obfuscated], lexicons.words.of(deobfuscated)
    )
    flat_idx = words.codes * (N_FOLDS + 1) + np.repeat(folds, words.lengths)
    grades = {
        "word": word_grades.ravel()[flat_idx],
        "stem": lexicons.stems.of(stems(normalized)).ravel()[flat_idx],
    }

    is_abusive = is_seed_word[words.codes] | (grades["word"] > 1) | (grades["stem"] > 1)
    abuse_positions = np.flatnonzero(is_abusive)
    abuse_doc_idx = np.searchsorted(words.offsets, abuse_positions, "right") - 1
    is_second_person = np.asarray(
        pc.is_in(normalized, pa.array(SECOND_PERSON, normalized.type))
    )
    is_targeted = (
        _count_nearby(
            words, is_second_person[words.codes], abuse_positions, PROXIMITY_WORDS
        )
        > 0
    )
    peak_abuse_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        peak_abuse_counts,
        abuse_doc_idx,
        _count_nearby(words, is_abusive, abuse_positions, PASSAGE_WORDS),
    )

    char_counts = count_characters(words.distinct)
    n_characters = np.maximum(words.sums(sum(char_counts)), 1)
    return {
        "abuse_density": np.bincount(abuse_doc_idx, minlength=len(texts)) / n_words,
        "densest_passage": peak_abuse_counts,
        "given_density": words.sums(is_seed_word) / n_words,
        **{
            f"{name}_density_{grade + 1}": segment_sums(
                token_grades > grade, words.offsets
            )
            / n_words
            for name, token_grades in grades.items()
            for grade in range(len(GRADE_THRESHOLDS))
        },
        "second_person_rate": words.sums(is_second_person) / n_words,
        "aimed_abuse_density": np.bincount(
            abuse_doc_idx[is_targeted], minlength=len(texts)
        )
        / n_words,
        "capital_rate": words.sums(char_counts.capitals) / n_characters,
        "shouted_word_rate": words.sums(
            (char_counts.capitals > 1) & (char_counts.other_letters == 0)
        )
        / n_words,
        "punctuation_rate": words.sums(char_counts.punctuation + char_counts.symbols)
        / n_characters,
        "exclamation_rate": words.sums(char_counts.exclamations) / n_characters,
        "obfuscation_rate": words.sums(is_obfuscated) / n_words,
    }


def _feature_batches(
    lexicons: Lexicons, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        features = toxicity_features(batch["text"], lexicons, batch["fold"].to_numpy())
        yield batch.drop_columns("text").append_column(
            "features", matrix_to_list_array(np.column_stack([*features.values()]))
        )


def _with_features(df: DataFrame, lexicons: Lexicons) -> DataFrame:
    """Replace the ``text`` column with a ``features`` vector. Requires a ``fold`` column."""
    schema = f"{df.drop('text').schema.toNullable().toDDL()}, features array<double>"
    features_df = df.mapInArrow(partial(_feature_batches, lexicons), schema)
    return features_df.withColumn("features", array_to_vector("features"))


def _with_raw_score(
    df: DataFrame, ensembles: Sequence[GBTClassificationModel]
) -> DataFrame:
    """Add ``raw_score``, the mean predicted probability across the ensembles."""
    scored_df = df
    output_cols = [f"probability_{i}" for i in range(len(ensembles))]
    for model, output_col in zip(ensembles, output_cols):
        output_params = {
            model.probabilityCol: output_col,
            model.rawPredictionCol: "",
            model.predictionCol: "",
        }
        scored_df = model.transform(scored_df, output_params)
    raw_score = sum(vector_to_array(output_col)[1] for output_col in output_cols) / len(
        output_cols
    )
    return scored_df.select(*df.columns, raw_score.alias("raw_score"))


def _fit_trees(df: DataFrame, n_rows: int) -> GBTClassificationModel:
    # Each tree level runs a job, so fewer tasks are faster. Sort because MLlib's binning depends on row order.
    sorted_df = df.coalesce(1 + n_rows // _ROWS_PER_PARTITION).sortWithinPartitions(
        "doc_id"
    )
    label = (
        col("label")
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
    )
    # Small leaves would overfit to the punctuation of individual toxic documents.
    estimator = GBTClassifier(
        **_GBT_PARAMS, minInstancesPerNode=math.ceil(math.sqrt(n_rows) / 2)
    )
    return estimator.fit(sorted_df.select("features", label))


def _fit_calibration(scored_df: DataFrame) -> IsotonicRegressionModel:
    # The endpoints anchor the curve when the calibration data is sparse or lacks one class.
    endpoints_df = create_local_df(
        scored_df.sparkSession, [(0.0, 0), (1.0, 1)], "raw_score double, label int"
    )
    points_df = scored_df.select(*endpoints_df.columns).unionByName(endpoints_df)
    # Duplicates have identical scores. Pre-aggregate them so MLlib does not shuffle them all to a single task.
    aggregated_df = points_df.groupBy("raw_score").agg(
        avg("label").alias("label"), count("*").alias("weight")
    )
    return IsotonicRegression(
        featuresCol="raw_score", weightCol="weight", predictionCol="calibrated"
    ).fit(aggregated_df)


@dataclass(frozen=True)
class ToxicityModel:
    toxic_share: float
    lexicons: Lexicons | None = None
    ensembles: Sequence[GBTClassificationModel] = ()
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_fit_rows: int = MAX_FIT_ROWS,
        abusive_words: Sequence[str] = ABUSIVE_WORDS,
    ) -> "ToxicityModel":
        """Fit on at most ``max_fit_rows`` documents that have a 0/1 ``toxic`` label in ``labels``.

        One tree ensemble is fitted per held-out fold. The calibration is fitted on the out-of-fold scores and is
        applied to the mean score of the ensembles.
        """
        fold = pmod(xxhash64("doc_id"), lit(N_FOLDS)).cast("int")
        with scratch_space(documents.sparkSession) as scratch:
            sample_df = scratch.store(
                sample_labelled_documents(
                    documents, labels, "toxic", max_fit_rows
                ).withColumn("fold", fold)
            )
            count_exprs = (
                count("*"),
                count_if(col("label") == 1),
                count_distinct("fold"),
            )
            n_rows, n_toxic, n_folds = sample_df.agg(*count_exprs).first()
            toxic_share = (n_toxic + 1) / (n_rows + 2)
            if n_toxic in (0, n_rows) or n_folds == 1:
                return cls(toxic_share)
            lexicons = Lexicons.learn(sample_df, toxic_share, abusive_words)
            features_df = scratch.store(_with_features(sample_df, lexicons))
            fold_filters = [col("fold") == i for i in range(N_FOLDS)]
            # Fit sequentially: running this many small jobs concurrently would inflate driver heap usage.
            ensembles = [
                _fit_trees(features_df.filter(~in_fold), n_rows)
                for in_fold in fold_filters
            ]
            holdout_dfs = (
                _with_raw_score(features_df.filter(in_fold), [model])
                for in_fold, model in zip(fold_filters, ensembles)
            )
            return cls(
                toxic_share,
                lexicons,
                ensembles,
                _fit_calibration(reduce(DataFrame.unionByName, holdout_dfs)),
            )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the toxicity probability, for each row. Does not shuffle."""
        if not self.ensembles:
            return documents.select(document_id(), lit(self.toxic_share).alias("score"))
        texts_df = documents.select(
            document_id(), document_text(), lit(N_FOLDS).alias("fold")
        )
        scored_df = self.calibration.transform(
            _with_raw_score(_with_features(texts_df, self.lexicons), self.ensembles)
        )
        score = (1 - _RAW_SCORE_WEIGHT) * col("calibrated") + _RAW_SCORE_WEIGHT * col(
            "raw_score"
        )
        return scored_df.select("doc_id", score.alias("score"))

    def drop_toxic(
        self, documents: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Keep documents scoring below ``threshold``, with all columns. Rows sharing an id are dropped together."""
        return exclude_documents(
            documents, self.score(documents).filter(col("score") >= threshold)
        )
