from itertools import product
from random import Random

import numpy as np
import pytest

from starcast.llm.chain_crf import ChainCrf
from starcast.llm.quality import fit_quality_model
from starcast.llm.queries import quality_scores
from starcast.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_column,
    with_edge_case_ids,
)
from tests.support import collect_sorted

LABELS_SCHEMA = "doc_id bigint, quality int"


def enumerate_labellings(
    crf: ChainCrf, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all possible label sequences for one chain and their probabilities."""
    labels = np.array(list(product((0, 1), repeat=len(features))))
    potentials = np.exp(
        labels @ features @ crf.weights
        + crf.transitions[labels[:, :-1], labels[:, 1:]].sum(axis=1)
    )
    return labels, potentials / potentials.sum()


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(14, 3))
    offsets = np.array([0, 3, 4, 10, 14])
    chains = (
        enumerate_labellings(crf, chain) for chain in np.split(features, offsets[1:-1])
    )
    expected = np.concatenate(
        [probabilities @ labels for labels, probabilities in chains]
    )
    assert crf.marginals(features, offsets) == pytest.approx(expected)


def test_crf_fit_recovers_true_marginals():
    rng = np.random.default_rng(2)
    true_crf = ChainCrf(np.array([1.5, -0.5]), np.array([[1.0, -1], [0, 0.5]]))
    features = rng.normal(size=(3000, 4, 2))
    labels = [
        rng.choice(sequences, p=probs)
        for sequences, probs in (
            enumerate_labellings(true_crf, chain) for chain in features
        )
    ]
    chains = features.reshape(-1, 2), np.arange(3001) * 4
    fitted_crf = ChainCrf.fit(chains[0], np.concatenate(labels), chains[1])
    assert fitted_crf.marginals(*chains) == pytest.approx(
        true_crf.marginals(*chains), abs=0.05
    )


def test_labels_each_line_and_weights_document_score_by_line_length(spark):
    rng = Random(1)

    def make_lines(is_good: int, count: int) -> list[str]:
        return [
            (
                random_text(rng, 12) + "."
                if is_good
                else random_text(rng, 6).replace(" ", " | ")
            )
            for _ in range(count)
        ]

    texts = {
        doc_id: "\n".join(make_lines(doc_id % 2, 5)) for doc_id in range(200)
    } | dict(enumerate(EDGE_CASE_TEXTS, start=200))
    labels_df = create_local_df(
        spark,
        [*((doc_id, doc_id % 2) for doc_id in texts), (5, None), (None, 1)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(
        make_documents(spark, with_edge_case_ids(texts)), labels_df
    )

    mixed_text = "\n".join(make_lines(1, 3) + make_lines(0, 3) + make_lines(1, 2))
    source_df = make_documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (50, mixed_text),
            (None, mixed_text),
            (3, "word"),
        ],
    )
    labelled_lines = (
        model.label_lines(source_df).filter("doc_id = 50").orderBy("line_no").collect()
    )
    assert [line.is_good for line in labelled_lines] == [True] * 3 + [False] * 3 + [
        True
    ] * 2
    rows = model.score(source_df).collect()
    scores = dict(rows)
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    expected = np.average(
        [line.p_good for line in labelled_lines],
        weights=[line.n_characters for line in labelled_lines],
    )
    assert [scores[50], scores[None]] == pytest.approx([expected] * 2)
    assert [scores[0], scores[1], scores[2]] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores.values())


def test_model_fitted_without_labels_returns_neutral_score(spark):
    model = fit_quality_model(
        make_documents(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted(model.score(make_documents(spark, [(1, "a\nb")]))) == [
        (1, pytest.approx(0.5))
    ]
    assert model.score(make_documents(spark, [])).collect() == []


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    true_labels = read_column(large_dir, "labels", "doc_id", "quality")
    rows = quality_scores(spark, large_dir).filter("held_out").collect()
    y_true, y_pred = np.array(
        [
            (true_labels[row.doc_id], row.predicted)
            for row in rows
            if row.doc_id in true_labels
        ]
    ).T
    assert y_pred[y_true == 1].mean() > 0.98
    assert y_pred[y_true == 0].mean() < 0.05
