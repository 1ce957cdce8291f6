"""Approximate nearest neighbour search by Euclidean distance, using a forest of random-projection trees.

The split hyperplanes are fitted on a bounded sample, and every row is then assigned to a leaf in each tree. Queries
select leaves to probe (:mod:`~starcast.llm.projection_forest`) and are shuffled by leaf, where the candidates are
reranked by exact distance. The number of leaves to probe depends on the data, so it is calibrated against a
brute-force search when the index is built.

Input rows have a ``vec_id`` and an ``embedding``. Rows are dropped if the id is null, or if the vector is null, is all
zeros, has a null or non-finite component, or does not have the most common dimension. Duplicate ids count once, using
the nearest vector. Ties are broken by the smaller id, other columns are ignored, and empty input gives empty output.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    forall,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from starcast.llm.arrays import (
    matrix_to_list_array,
    concat_ranges,
    run_offsets,
    iter_sorted_groups,
)
from starcast.llm.projection_forest import ProjectionForest
from starcast.operators.sampling import bounded_sample
from starcast.storage.scratch import materialize

N_NEIGHBOURS = 10
# To limit skew, large leaves are split into tiles of about this many rows by this many queries.
TILE_ROWS = 2048
_DISTANCES_PER_BATCH = 2_000_000
_MAX_PENDING_PAIRS = 200_000
_PAIRS_SCHEMA = "query_id bigint, vec_id bigint, score double"

Points = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building the index and calibrating its search effort.

    The forest is fitted on at most ``max_fit_rows`` rows, with at most ``leaf_size`` of them per leaf. Up to
    ``n_trial_queries`` rows are searched by brute force to find the effort needed to reach ``target_recall``.
    """

    n_trees: int = 8
    leaf_size: int = 32
    max_fit_rows: int = 32_768
    n_trial_queries: int = 200
    target_recall: float = 0.98
    seed: int = 1


DEFAULT_SETTINGS = IndexSettings()


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_nonzero = exists(vector, lambda value: value != 0)
    return df.select(col("vec_id").cast("bigint"), vector).filter(
        isnotnull("vec_id") & is_finite & is_nonzero
    )


def _to_points(rows: pa.RecordBatch | pa.Table) -> Points:
    values = pc.list_flatten(rows["embedding"]).to_numpy().astype(np.float64)
    return rows["vec_id"].to_numpy(), values.reshape(
        len(rows), len(values) // max(len(rows), 1)
    )


def _merge_top_k_pairs(
    k: int, pairs: list[tuple[np.ndarray, ...]]
) -> tuple[np.ndarray, ...]:
    """Merge batches of (query id, row id, distance), keeping the ``k`` nearest distinct rows per query."""
    query_ids, row_ids, distances = map(np.concatenate, zip(*pairs))
    order = np.lexsort((distances, row_ids, query_ids))
    order = order[run_offsets(query_ids[order], row_ids[order])[:-1]]
    order = order[np.lexsort((distances[order], query_ids[order]))]
    top_k = order[concat_ranges(0, np.diff(run_offsets(query_ids[order]))) < k]
    return query_ids[top_k], row_ids[top_k], distances[top_k]


def _find_candidate_pairs(
    k: int, queries: Points, rows: Points
) -> Iterator[tuple[np.ndarray, ...]]:
    """Select top-``k`` candidates by matrix product, allowing for rounding error, and yield their exact distances."""
    (query_ids, query_vectors), (row_ids, vectors) = queries, rows
    squared_norms = (vectors**2).sum(axis=1)
    batch_size = max(1, _DISTANCES_PER_BATCH // len(row_ids))
    kth = min(k + len(row_ids) - len(np.unique(row_ids)), len(row_ids) - 1)
    for start in range(0, len(query_ids), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        batch_vectors = query_vectors[start : start + batch_size]
        approx_scores = squared_norms - 2 * batch_vectors @ vectors.T
        tolerance = 1e-12 * (squared_norms.max() + (batch_vectors**2).sum(axis=1))
        is_candidate = (
            approx_scores
            <= (np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance)[:, None]
        )
        pairs = np.argwhere(is_candidate & (batch_ids[:, None] != row_ids))
        for chunk in np.array_split(
            pairs, 1 + len(pairs) * vectors.shape[1] // _DISTANCES_PER_BATCH
        ):
            query, row = chunk.T
            yield batch_ids[query], row_ids[row], np.sqrt(
                ((batch_vectors[query] - vectors[row]) ** 2).sum(axis=1)
            )


def _rerank(k: int, tiles: Iterable[tuple[Points, Points]]) -> Iterator[pa.RecordBatch]:
    """Yield the top-``k`` pairs from a task's tiles, merging across tiles to reduce shuffle volume."""
    pending, n_pending = [], 0
    for queries, rows in tiles:
        for pairs in _find_candidate_pairs(k, queries, rows):
            pending.append(pairs)
            n_pending += len(pairs[0])
            if n_pending > _MAX_PENDING_PAIRS:
                yield pa.record_batch(
                    list(_merge_top_k_pairs(k, pending)),
                    ["query_id", "vec_id", "score"],
                )
                pending, n_pending = [], 0
    if pending:
        yield pa.record_batch(
            list(_merge_top_k_pairs(k, pending)), ["query_id", "vec_id", "score"]
        )


def _rank_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    distinct_pairs = pairs.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return distinct_pairs.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _measure_search_efforts(
    rows: DataFrame, forest: ProjectionForest, trial_queries: Points, k: int
) -> list[int]:
    """Return the search effort needed to reach each true (brute-force) neighbour of the trial queries."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rerank(
            k, ((trial_queries, _to_points(batch)) for batch in batches if batch)
        )

    exact = rows.join(
        broadcast(_rank_neighbours(rows.mapInArrow(scan, _PAIRS_SCHEMA), k)), "vec_id"
    ).toArrow()
    neighbour_leaves = forest.leaves_of(_to_points(exact)[1])
    query_ids = exact["query_id"].to_numpy()
    efforts = []
    for query_id, query in zip(*trial_queries):
        remaining = [
            set(leaves) for leaves in neighbour_leaves[query_ids == query_id].tolist()
        ]
        for leaf, effort in forest.visit(query):
            efforts += [effort for leaves in remaining if leaf in leaves]
            if not (
                remaining := [leaves for leaves in remaining if leaf not in leaves]
            ):
                break
    return efforts


def _assign_leaves(
    forest: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "leaves",
            matrix_to_list_array(
                ProjectionForest(**forest.value).leaves_of(_to_points(batch)[1])
            ),
        )


def _probe_leaves(
    forest: Broadcast, effort: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    visit = ProjectionForest(**forest.value).visit
    for batch in batches:
        traversals = (
            takewhile(lambda step: step[1] <= effort, visit(query))
            for query in _to_points(batch)[1]
        )
        leaves = [
            np.array([leaf for leaf, _ in steps], np.int64) for steps in traversals
        ]
        yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Points, Points]]:
    for tile in iter_sorted_groups(batches, ["leaf", "row_part", "query_part"]):
        n_rows = tile["is_query"].false_count
        if 0 < n_rows < len(tile):
            yield _to_points(tile[n_rows:]), _to_points(tile[:n_rows])


def _parts(is_salted: Column, n_parts: str) -> Column:
    """Build a salt column that hashes one side of a leaf into buckets and replicates the other side to all of them."""
    salt = array(pmod(xxhash64("vec_id"), col(n_parts)))
    return explode(when(is_salted, salt).otherwise(sequence(lit(0), col(n_parts) - 1)))


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of materialized ``rows`` and their leaves. ``effort`` is the search budget per query, in fitted rows."""

    rows: DataFrame
    forest: Broadcast
    n_dimensions: int
    k: int
    effort: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = N_NEIGHBOURS,
        settings: IndexSettings = DEFAULT_SETTINGS,
    ) -> "NeighbourIndex":
        rows = _filter_valid_vectors(vectors)
        length_counts = rows.groupBy(size("embedding").alias("length")).count()
        n_dimensions = (
            length_counts.agg(max_by("length", struct("count", "length"))).first()[0]
            or 0
        )
        rows = rows.filter(size("embedding") == n_dimensions)

        def sample_points(max_rows: int, seed: int) -> Points:
            return _to_points(
                bounded_sample(rows, ["vec_id"], max_rows, seed)
                .toArrow()
                .sort_by("vec_id")
            )

        train_vectors = sample_points(settings.max_fit_rows, settings.seed)[1]
        forest = ProjectionForest.fit(
            train_vectors, settings.n_trees, settings.leaf_size, settings.seed
        )
        efforts = _measure_search_efforts(
            rows, forest, sample_points(settings.n_trial_queries, settings.seed + 1), k
        )
        # Each row appears once per tree, so the lower bound guarantees k candidates besides the query itself.
        effort = max(
            np.quantile(efforts or [0], settings.target_recall, method="higher"),
            settings.n_trees * (k + 1),
        )

        broadcast_forest = vectors.sparkSession.sparkContext.broadcast(vars(forest))
        schema = f"{rows.schema.toNullable().toDDL()}, leaves array<bigint>"
        indexed_rows = rows.mapInArrow(
            partial(_assign_leaves, broadcast_forest), schema
        )
        return cls(
            materialize(indexed_rows), broadcast_forest, n_dimensions, k, int(effort)
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query, excluding rows with the query's own id.

        The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the exact distance).
        """
        queries = _filter_valid_vectors(queries).filter(
            size("embedding") == self.n_dimensions
        )
        schema = f"{queries.schema.toNullable().toDDL()}, leaves array<bigint>"
        probes = materialize(
            queries.mapInArrow(partial(_probe_leaves, self.forest, self.effort), schema)
        )
        is_query = col("is_query")
        tagged = self.rows.withColumn("is_query", lit(False)).unionByName(
            probes.withColumn("is_query", lit(True))
        )
        tagged = tagged.select(
            explode("leaves").alias("leaf"), is_query, "vec_id", "embedding"
        )
        bucket_counts = tagged.groupBy("leaf").agg(
            ceil(count_if(~is_query) / TILE_ROWS).alias("n_row_parts"),
            ceil(count_if(is_query) / TILE_ROWS).alias("n_query_parts"),
        )
        # Safe to broadcast: the number of leaves is bounded by trees times fitted rows.
        tiles = (
            tagged.join(
                broadcast(
                    bucket_counts.filter(least("n_row_parts", "n_query_parts") > 0)
                ),
                "leaf",
            )
            .withColumn("row_part", _parts(~is_query, "n_row_parts"))
            .withColumn("query_part", _parts(is_query, "n_query_parts"))
            .drop("n_row_parts", "n_query_parts")
            .repartition("leaf", "row_part", "query_part")
            .sortWithinPartitions("leaf", "row_part", "query_part", is_query)
        )
        k = self.k
        return _rank_neighbours(
            tiles.mapInArrow(
                lambda batches: _rerank(k, _iter_tiles(batches)), _PAIRS_SCHEMA
            ),
            k,
        )
