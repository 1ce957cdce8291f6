import numpy as np
import pytest
from pyspark.sql.functions import lit

from starcast.llm import neighbours
from starcast.llm.neighbours import IndexSettings, NeighbourIndex
from starcast.llm.projection_forest import ProjectionForest
from starcast.llm.queries import nearest_embeddings
from starcast.session import create_local_df
from tests.llm.support import read_column
from tests.support import collect_sorted


def make_embeddings(spark, rows):
    df = create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    return df.withColumns(
        {name: lit("own") for name in ("leaf", "leaves", "score", "query_id", "rank")}
    )


def recall(results: list[tuple], vectors: np.ndarray, query_ids: range) -> float:
    """Check each query's ranks, ordering and exact distances, then return recall@10."""
    n_hits = 0
    for query_id in query_ids:
        distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1))
        distances[query_id] = np.inf
        ranks, ids, scores = zip(*(row[1:] for row in results if row[0] == query_id))
        assert ranks == tuple(range(1, 11))
        assert scores == pytest.approx(distances[list(ids)], rel=1e-14)
        assert list(zip(scores, ids)) == sorted(set(zip(scores, ids)))
        n_hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return n_hits / (10 * len(query_ids))


def test_search_starts_at_query_leaves_and_visits_each_leaf_once():
    points = np.random.default_rng(1).normal(size=(300, 5))
    forest = ProjectionForest.fit(points, n_trees=3, leaf_size=8, seed=1)
    leaves = forest.leaves_of(points)
    assert np.array_equal(np.bincount(leaves.ravel()), forest.leaf_sizes)
    visited = [leaf for leaf, _ in forest.visit(points[0])]
    assert set(visited[:3]) == set(leaves[0])
    assert sorted(visited) == list(range(len(forest.leaf_sizes)))


def test_sampled_index_has_high_recall_and_low_search_cost_on_skewed_data(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 16)
    vectors = np.random.default_rng(2).normal(size=(6000, 4))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    index = NeighbourIndex.build(
        embeddings_df, settings=IndexSettings(max_fit_rows=2000, leaf_size=16)
    )
    assert index.rows.count() == 6000
    assert index.effort < 400
    assert (
        recall(
            collect_sorted(index.search(embeddings_df.filter("vec_id % 50 = 0"))),
            vectors,
            range(0, 6000, 50),
        )
        > 0.95
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("inf"), 1],
        [1, 2, 3],
    ]
    valid_vector_rows = [
        (1, [1, 0]),
        (2, [1, 1]),
        (2, [1, 1]),
        (3, [1, -1]),
        (None, [1, 0]),
    ]
    embeddings_df = make_embeddings(
        spark, [*valid_vector_rows, *enumerate(invalid_vectors, start=10)]
    )
    assert collect_sorted(
        NeighbourIndex.build(embeddings_df).search(embeddings_df)
    ) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (2, 1, 1, 1.0),
        (2, 2, 3, 2.0),
        (3, 1, 1, 1.0),
        (3, 2, 2, 2.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    assert (
        NeighbourIndex.build(make_embeddings(spark, []))
        .search(make_embeddings(spark, [(1, [1.0])]))
        .collect()
        == []
    )


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, large_dir):
    vectors_by_id = read_column(large_dir, "embeddings", "vec_id", "embedding")
    vectors = np.array([vectors_by_id[vec_id] for vec_id in range(len(vectors_by_id))])
    assert (
        recall(
            collect_sorted(nearest_embeddings(spark, large_dir)),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.9
    )
