from random import Random

import pytest
from starcast.operators.metrics import (
    class_report,
    confusion_counts,
    with_macro_metrics,
)
from starcast.operators.targeting import calibration, gain_deciles, threshold_curve
from starcast.session import create_local_df
from tests.support import collect_sorted


def make_confusion_counts(spark, tn: int, fp: int, fn: int, tp: int):
    rows = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
    return confusion_counts(
        create_local_df(spark, rows, "positive int, prediction int")
    )


def test_class_report(spark):
    report = {
        name: metrics
        for name, *metrics in collect_sorted(
            class_report(make_confusion_counts(spark, 3, 1, 2, 4))
        )
    }
    assert report == {
        "class_0": pytest.approx([0.6, 0.75, 2 / 3, 4]),
        "class_1": pytest.approx([0.8, 2 / 3, 8 / 11, 6]),
        "accuracy": pytest.approx([0.7, 0.7, 0.7, 10]),
        "macro_avg": pytest.approx([0.7, 0.708333, 0.696970, 10], abs=1e-6),
        "weighted_avg": pytest.approx([0.72, 0.7, 0.703030, 10], abs=1e-6),
    }


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        ((0, 4, 0, 6), (0.3, 0.5, 0.375)),
        ((0, 0, 0, 6), (1, 1, 1)),
        ((0, 0, 2, 0), (0, 0, 0)),
        ((0, 0, 0, 0), (0, 0, 0)),
    ],
)
def test_macro_metrics_average_over_observed_classes(spark, cells, expected):
    (metrics,) = collect_sorted(
        with_macro_metrics(make_confusion_counts(spark, *cells)),
        "macro_precision",
        "macro_recall",
        "macro_f1",
    )
    assert metrics == pytest.approx(expected)


@pytest.fixture(params=[0, 3, 257])
def scored_rows(request) -> list[tuple]:
    """Return (hash, probability, label) rows; about a third tie on probability and many fall exactly on a threshold."""
    rng = Random(request.param)
    probabilities = [
        rng.choice([1.0, rng.randrange(101) / 100, rng.random()])
        for _ in range(request.param)
    ]
    return [
        (f"{rng.getrandbits(32):08x}", p, int(rng.random() < p)) for p in probabilities
    ]


@pytest.fixture
def scored(spark, scored_rows):
    return create_local_df(
        spark, scored_rows, "row_hash string, probability double, positive int"
    )


def test_threshold_curve(scored, scored_rows):
    curve = {row.threshold_pct: row for row in threshold_curve(scored).collect()}
    n_positive = sum(label for _, _, label in scored_rows)
    assert sorted(curve) == list(range(101))
    for pct, row in curve.items():
        labels = [
            label for _, probability, label in scored_rows if probability >= pct / 100
        ]
        precision_recall = (
            sum(labels) / max(len(labels), 1),
            sum(labels) / max(n_positive, 1),
        )
        assert row[1:] == (
            len(scored_rows),
            n_positive,
            len(labels),
            sum(labels),
            *precision_recall,
        )


def test_gain_deciles(scored, scored_rows):
    sorted_rows = sorted(scored_rows, key=lambda row: (-row[1], row[0]))
    deciles = [
        1 + 10 * position // len(sorted_rows) for position in range(len(sorted_rows))
    ]
    result = gain_deciles(scored).orderBy("decile").collect()
    assert [row.decile for row in result] == sorted(set(deciles))
    total_positives = sum(label for _, _, label in sorted_rows)
    cumulative_positives = 0
    for row in result:
        _, probabilities, labels = zip(
            *(
                record
                for record, decile in zip(sorted_rows, deciles)
                if decile == row.decile
            )
        )
        cumulative_positives += sum(labels)
        lift = sum(labels) / len(labels) / (total_positives / len(sorted_rows))
        expected = (
            len(labels),
            sum(labels),
            sum(probabilities) / len(labels),
            cumulative_positives / total_positives,
            lift,
        )
        assert row[1:] == pytest.approx(expected)


def test_calibration(scored, scored_rows):
    result = calibration(scored).collect()
    assert sum(row.n_rows for row in result) == len(scored_rows)
    for row in result:
        _, probabilities, labels = zip(
            *(
                record
                for record in scored_rows
                if min(int(record[1] * 10), 9) * 10 == row.from_pct
            )
        )
        expected = sum(probabilities) / len(labels)
        observed = sum(labels) / len(labels)
        assert row[1:] == pytest.approx(
            (len(labels), sum(labels), expected, observed, expected - observed)
        )
