"""Large fitted forests, stored as files and flat arrays instead of JVM objects.

MLlib allocates several objects per tree node and copies them all into every scoring task. Fully grown forests have
millions of nodes. In array form a node takes 12 bytes, and the arrays are broadcast once to each executor.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.linalg import Vector
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    get,
    greatest,
    lit,
    try_divide,
)

from starcast.storage.files import Location

# Up to this node count, copying a forest into tasks is cheaper than storing it. Predictions are identical either way.
MAX_INLINE_NODES = 50_000
# Number of tree levels to traverse before filtering out the rows that have reached a leaf.
_LEVELS_PER_PASS = 5
# Bit width of a bin index, and of its offset within a packed row.
_FIELD_BITS = 8
_FIELD_MAX = (1 << _FIELD_BITS) - 1
_BIN_FIELD = _FIELD_MAX << _FIELD_BITS
# Capacity of a packed 64-bit row. MLlib computes thresholds on a sample and may return a few more than requested.
_MAX_FEATURES = 64 // _FIELD_BITS - 1
_MAX_BINS = _FIELD_MAX // 2


def is_large_forest(model: Model) -> bool:
    return (
        isinstance(model, RandomForestClassificationModel)
        and model.totalNumNodes > MAX_INLINE_NODES
        and model.numFeatures <= _MAX_FEATURES
        and model.getMaxBins() <= _MAX_BINS
    )


class _Nodes(NamedTuple):
    """A forest's nodes as flat arrays. Roots come first, and each right child directly follows its left sibling.

    Each ``steps`` entry packs, from high to low bits: the left child index, the complement of the last bin that goes
    left, and the shift that aligns the split feature's bin with that field. Adding the bin carries into the child
    index if and only if the row goes right. A leaf points to itself. A row's bins are packed into one 64-bit word,
    so each level needs a single lookup.
    """

    n_trees: int
    steps: np.ndarray
    thresholds: list[np.ndarray]
    share_of: np.ndarray
    shares: np.ndarray

    def probability(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        n_rows = len(columns[0])
        packed_bins = np.zeros(n_rows, np.int64)
        for field, bins in enumerate(
            map(np.searchsorted, self.thresholds, columns), start=1
        ):
            packed_bins |= bins << field * _FIELD_BITS
        votes = np.zeros(n_rows, complex)
        leaf_idx = np.empty(n_rows, np.int64)
        for root in range(self.n_trees):
            active_rows = np.arange(n_rows)
            bins = packed_bins
            step = np.full(n_rows, self.steps[root])
            while len(active_rows):
                for _ in range(_LEVELS_PER_PASS):
                    node_idx = step & _FIELD_MAX
                    np.right_shift(bins, node_idx, out=node_idx)
                    node_idx &= _BIN_FIELD
                    node_idx += step
                    node_idx >>= 2 * _FIELD_BITS
                    # All indices are in range, and "wrap" has the cheapest bounds check.
                    step = self.steps.take(node_idx, mode="wrap")
                leaf_idx[active_rows] = node_idx
                unfinished = np.flatnonzero((step & _BIN_FIELD) != 0)
                if len(unfinished) < len(active_rows):
                    active_rows = active_rows.take(unfinished)
                    bins = bins.take(unfinished)
                    step = step.take(unfinished)
            votes += self.shares.take(self.share_of.take(leaf_idx))
        return votes.imag / (votes.real + votes.imag)


def _load_nodes(folder: Location) -> _Nodes:
    """Load a saved forest's nodes, dictionary-encoding the per-feature thresholds and the class probabilities."""
    raw_df = folder.spark.read.parquet((folder / "data").path).select(
        "treeID", "nodeData.*"
    )
    class_counts = [col("impurityStats")[label] for label in (0, 1)]
    nodes_df = raw_df.select(
        "treeID",
        "id",
        *(
            greatest(col(child) - col("id"), lit(0))
            for child in ("leftChild", "rightChild")
        ),
        greatest("split.featureIndex", lit(0)),
        coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0)),
        *(
            coalesce(try_divide(count, class_counts[0] + class_counts[1]), lit(0.0))
            for count in class_counts
        ),
    )
    table = nodes_df.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, ids, left_offsets, right_offsets, features, thresholds, neg_probs, pos_probs = (
        column.to_numpy() for column in table.columns
    )
    roots = np.flatnonzero(ids == 0)
    internal = np.flatnonzero(left_offsets)
    order = np.concatenate(
        [
            roots,
            (
                internal[:, None]
                + np.column_stack([left_offsets, right_offsets])[internal]
            ).ravel(),
        ]
    )
    steps = np.argsort(order)[np.arange(len(ids)) + left_offsets] << 2 * _FIELD_BITS
    distinct_thresholds = []
    for feature in range(features.max() + 1):
        split_nodes = internal[features[internal] == feature]
        distinct, last_left_bin = np.unique(
            thresholds[split_nodes], return_inverse=True
        )
        steps[split_nodes] |= (
            (_FIELD_MAX - last_left_bin) << _FIELD_BITS
        ) | feature * _FIELD_BITS
        distinct_thresholds.append(distinct)
    # Pack each probability pair into a complex number, which sorts and sums much faster than a two-element row.
    class_probs, prob_idx = np.unique(neg_probs + 1j * pos_probs, return_inverse=True)
    return _Nodes(
        len(roots),
        steps[order],
        distinct_thresholds,
        prob_idx[order].astype(np.int32),
        class_probs,
    )


@dataclass(frozen=True)
class StoredForest:
    """Array-backed replacement for the MLlib forest saved in ``folder``. Shared members keep MLlib's names."""

    folder: Location
    getNumTrees: int
    featureImportances: Vector
    nodes: Broadcast

    @classmethod
    def of(
        cls, model: RandomForestClassificationModel, folder: Location
    ) -> "StoredForest":
        nodes = folder.spark.sparkContext.broadcast(_load_nodes(folder))
        return cls(folder, model.getNumTrees, model.featureImportances, nodes)

    def save(self, path: str) -> None:
        self.folder.copy_to(Location(self.folder.spark, path))

    def probability(self, feature_cols: list[Column]) -> Column:
        """Return the class 1 probability for non-null features, summed in MLlib's order to match it exactly."""
        nodes = self.nodes

        @arrow_udf("double")
        def predict_probability(*columns: pa.Array) -> pa.Array:
            return pa.array(
                nodes.value.probability([column.to_numpy() for column in columns])
            )

        return predict_probability(
            *(feature_col.cast("double") for feature_col in feature_cols)
        )
