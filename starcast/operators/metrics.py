"""Binary classification metrics, all derived from confusion matrix counts computed in a single pass."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from starcast.columns import LABEL
from starcast.functions.numbers import safe_divide, total
from starcast.session import create_local_df

# Maps (true label, prediction) to the column name of that confusion matrix cell.
CONFUSION_CELLS = {(0, 0): "tn", (0, 1): "fp", (1, 0): "fn", (1, 1): "tp"}
METRIC_NAMES = ("precision", "recall", "f1")


def confusion_counts(
    predictions: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute ``n_rows``, ``n_positive`` and the confusion matrix per group, optionally weighted by ``weight``."""
    row_weight = col(weight) if weight else lit(1)
    cells = [
        total(
            row_weight, (col(LABEL) == label) & (col("prediction") == prediction)
        ).alias(name)
        for (label, prediction), name in CONFUSION_CELLS.items()
    ]
    n_positive = total(row_weight, col(LABEL) == 1).alias("n_positive")
    return predictions.groupBy(*by).agg(
        total(row_weight).alias("n_rows"), n_positive, *cells
    )


def fill_missing_groups(counts: DataFrame, **expected: Sequence[str]) -> DataFrame:
    """Add a row of zeros to a small counts table for each expected key combination that is missing."""
    schema = ", ".join(f"{key} string" for key in expected)
    keys = create_local_df(counts.sparkSession, product(*expected.values()), schema)
    sums = [total(name).alias(name) for name in counts.columns if name not in expected]
    return (
        counts.unionByName(keys, allowMissingColumns=True).groupBy(*expected).agg(*sums)
    )


class _ClassMetrics(NamedTuple):
    """Metric expressions for one class, derived from a row of confusion counts."""

    figures: dict[str, Column]
    support: Column
    occurs: Column


def _class_metrics(label: int) -> _ClassMetrics:
    correct = col(CONFUSION_CELLS[label, label])
    support = correct + col(CONFUSION_CELLS[label, 1 - label])
    predicted = correct + col(CONFUSION_CELLS[1 - label, label])
    metrics = {
        "precision": safe_divide(correct, predicted),
        "recall": safe_divide(correct, support),
        "f1": safe_divide(2 * correct, predicted + support),
    }
    return _ClassMetrics(metrics, support, occurs=predicted + support > 0)


def _macro_metrics(
    negative: _ClassMetrics, positive: _ClassMetrics
) -> dict[str, Column]:
    n_classes = negative.occurs.cast("int") + positive.occurs.cast("int")
    return {
        name: safe_divide(negative.figures[name] + positive.figures[name], n_classes)
        for name in METRIC_NAMES
    }


def with_macro_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1, macro-averaged over the classes present in the labels or predictions."""
    metrics = _macro_metrics(_class_metrics(0), _class_metrics(1))
    return counts.withColumns(
        {f"macro_{name}": metric for name, metric in metrics.items()}
    )


def class_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a classification report per group: each class present, then accuracy and macro and weighted averages."""
    negative = _class_metrics(0)
    positive = _class_metrics(1)
    n_rows = col("n_rows")
    accuracy = dict.fromkeys(METRIC_NAMES, safe_divide(col("tn") + col("tp"), n_rows))
    weighted = {
        name: safe_divide(
            sum(
                metrics.figures[name] * metrics.support
                for metrics in (negative, positive)
            ),
            n_rows,
        )
        for name in METRIC_NAMES
    }
    report_lines = {
        "class_0": negative,
        "class_1": positive,
        "accuracy": _ClassMetrics(accuracy, n_rows, n_rows > 0),
        "macro_avg": _ClassMetrics(
            _macro_metrics(negative, positive), n_rows, n_rows > 0
        ),
        "weighted_avg": _ClassMetrics(weighted, n_rows, n_rows > 0),
    }
    structs = [
        struct(
            lit(name).alias("line"),
            *(line.figures[metric].alias(metric) for metric in METRIC_NAMES),
            line.support.alias("support"),
            line.occurs.alias("occurs"),
        )
        for name, line in report_lines.items()
    ]
    return counts.select(*by, inline(array(*structs))).filter("occurs").drop("occurs")


def confusion_cells(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the confusion matrix to one row per group, true label and prediction, with the label's ``support``."""
    cells = [
        struct(
            lit(label).alias(LABEL),
            lit(prediction).alias("prediction"),
            col(name).alias("n_rows"),
            (col(CONFUSION_CELLS[label, 0]) + col(CONFUSION_CELLS[label, 1])).alias(
                "support"
            ),
        )
        for (label, prediction), name in CONFUSION_CELLS.items()
    ]
    return counts.select(*by, inline(array(*cells)))
