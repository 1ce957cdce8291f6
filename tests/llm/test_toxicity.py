from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm.corpus import sample_labelled_documents
from starcast.llm.queries import toxicity_scores
from starcast.llm.toxic_lexicon import N_FOLDS, Lexicons
from starcast.llm.toxicity import ToxicityModel, _fit_calibration, toxicity_features
from starcast.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_column,
    with_edge_case_ids,
)
from tests.support import collect_sorted

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def training(spark):
    # The insults in this module are synthetic test data; "grobnak" is not in any lexicon and must be learned.
    rng = Random(1)
    texts = {
        doc_id: random_text(rng, 60) + " grobnak" * 2 * (doc_id % 5 == 0)
        for doc_id in range(400)
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=1001))
    labels = [(doc_id, int(doc_id % 5 == 0 and doc_id < 400)) for doc_id in texts] + [
        (0, 1),
        (3, None),
        (None, 1),
    ]
    return make_documents(spark, with_edge_case_ids(texts)), create_local_df(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return ToxicityModel.fit(*training)


def test_features_match_hand_computed_values(model):
    texts = pa.array(
        ["YOU are an 1d1ot!", "a b c d e f g Grobnak, stuuupid you", "you", "moron", ""]
    )
    features = toxicity_features(texts, model.lexicons, np.full(len(texts), N_FOLDS))
    assert features["given_density"].tolist() == [1 / 4, 1 / 10, 0, 1, 0]
    assert features["word_density_3"].tolist() == [0, 1 / 10, 0, 0, 0]
    assert features["aimed_abuse_density"].tolist() == [1 / 4, 2 / 10, 0, 0, 0]
    assert features["densest_passage"].tolist() == [1, 2, 0, 1, 0]
    assert features["obfuscation_rate"].tolist() == [1 / 4, 1 / 10, 0, 0, 0]
    assert (features["capital_rate"][0], features["exclamation_rate"][0]) == (
        3 / 14,
        1 / 14,
    )


def test_inflections_count_toward_stem_with_limited_per_document_contribution(spark):
    def inflect(stem: str, suffixes: str) -> str:
        return " ".join(stem + suffix for suffix in suffixes)

    toxic_texts = [
        inflect("grobn", "abc"),
        inflect("grobn", "def"),
        inflect("grobn", "ghi"),
        inflect("lonel", "abcdefghijkl"),
    ]
    rows = [
        (f"{text} {inflect('samew', 'aaa')}", 1, fold)
        for fold, text in enumerate(toxic_texts)
    ] + [("", 0, 0)]
    lexicons = Lexicons.learn(
        create_local_df(spark, rows, "text string, label int, fold int"),
        toxic_share=0.1,
    )
    assert lexicons.stems.of(pa.array(["grobn", "lonel", "samew"]))[
        :, N_FOLDS
    ].tolist() == [2, 1, 1]
    assert lexicons.stems.of(pa.array(["lonel"]))[0, 3] == 0
    assert not lexicons.words.of(pa.array(["grobna"])).any()


def test_calibration_weights_tied_scores_by_row_count(spark):
    rows = [(0.2, 1), (0.2, 0), (0.4, 1), *[(0.4, 0)] * 7, *[(0.8, 1)] * 3, (0.8, 0)]
    calibration = _fit_calibration(
        create_local_df(spark, rows, "raw_score double, label int")
    )
    assert [calibration.predict(score) for score in (0.2, 0.4, 0.8)] == pytest.approx(
        [2 / 10, 2 / 10, 3 / 4]
    )


def test_detects_learned_toxic_terms_and_scores_edge_case_rows(spark, model):
    toxic_text = random_text(Random(7), 50) + " Grobnak! gr0bnak"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, toxic_text),
        (50, toxic_text),
        (None, "word"),
    ]
    scores = model.score(make_documents(spark, rows)).collect()
    assert len(scores) == len(rows)
    assert all(
        0.7 <= score <= 1 if doc_id == 50 else 0 <= score < 0.3
        for doc_id, score in scores
    )
    non_toxic_df = model.drop_toxic(make_documents(spark, rows))
    assert collect_sorted(non_toxic_df, "score") == [("own score",)] * (len(rows) - 2)
    assert model.score(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    source_df = make_documents(spark, [(1, "a"), (2, None)])
    scores_df = ToxicityModel.fit(
        source_df, create_local_df(spark, labels, LABELS_SCHEMA)
    ).score(source_df)
    assert collect_sorted(scores_df) == [(1, share), (2, share)]


def test_labelled_sample_respects_row_limit(training):
    assert 49 <= sample_labelled_documents(*training, "toxic", 50).count() <= 50


def test_held_out_precision_recall_and_calibration(spark, large_dir):
    true_labels = read_column(large_dir, "labels", "doc_id", "toxic")
    rows = toxicity_scores(spark, large_dir).collect()
    assert len(rows) == len(read_column(large_dir, "documents", "doc_id", "lang"))
    eval_rows = [
        (true_labels[row.doc_id], row.predicted, row.score)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    y_true, y_pred, y_score = np.array(eval_rows).T
    assert y_true[y_pred == 1].mean() > 0.95
    assert y_pred[y_true == 1].mean() > 0.9
    assert y_score.mean() == pytest.approx(y_true.mean(), abs=0.02)
