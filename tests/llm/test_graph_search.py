"""Tests for graph-based nearest neighbor search, validated against exact distances."""

import numpy as np
import pyarrow as pa
import pytest

from ruckmart.llm.graph_search import GraphIndex
from ruckmart.llm.pruned_graph import NO_NODE, GraphConfig, robust_prune
from tests.comparing import rows
from tests.llm.corpora import table


def make_embeddings_df(spark, vectors):
    return table(spark, vectors, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


@pytest.mark.parametrize(("alpha", "kept"), [(1.0, [1, 4, NO_NODE]), (1.2, [1, 4, 3])])
def test_pruning_keeps_diverse_edges_and_higher_alpha_keeps_long_edges(alpha, kept):
    points = np.array([[0.0], [1], [2], [10], [-3]])
    neighbors = robust_prune(
        points,
        np.array([0]),
        np.array([[3, 2, NO_NODE, 1, 4]]),
        GraphConfig(degree=3, alpha=alpha),
    )
    assert neighbors.tolist() == [kept]


def test_recall_with_one_third_of_vectors_in_dense_cluster(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4500, 48))
    vectors[::3] = vectors[0] + rng.normal(size=(1500, 48)) / 100
    vectors = vectors.astype(np.float32).astype(float)
    df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = GraphIndex.build(df, shard_size=1500)
    results = rows(
        index.search(df.where("vec_id % 20 = 0"), block_size=100),
        "query_id",
        "vec_id",
        "score",
    )

    assert (
        index.shards == 3
        and index.nodes.count() == len(vectors)
        and len(results) == 2250
    )
    distances = {
        query: np.linalg.norm(vectors - vectors[query], axis=1)
        for query in range(0, len(vectors), 20)
    }
    assert all(
        score == pytest.approx(distances[query][neighbor], rel=1e-12)
        for query, neighbor, score in results
    )
    exact_neighbors = {
        query: set(np.argsort(values)[1:11]) for query, values in distances.items()
    }
    assert (
        np.mean([neighbor in exact_neighbors[query] for query, neighbor, _ in results])
        >= 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = [
        (1, [1, 0]),
        (9, [1, 0]),
        (9, [1, 0]),
        (4, [1, 1]),
        (3, [1, -1]),
        (5, [1, 0, 0]),
        (6, [3, 0, 0]),
    ]
    invalid = [
        (10, None),
        (11, []),
        (12, [0, -0.0]),
        (13, [1, None]),
        (14, [np.nan, 1]),
        (15, [np.inf, 1]),
        (None, [1, 0]),
    ]
    df = make_embeddings_df(spark, valid + invalid)
    result_df = GraphIndex.build(df).search(df.where("vec_id IS NULL OR vec_id >= 6"))
    assert rows(result_df) == [
        (6, 1, 5, 2.0),
        (9, 1, 1, 0.0),
        (9, 2, 3, 1.0),
        (9, 3, 4, 1.0),
    ]


def test_duplicate_vectors_return_smallest_ids(spark):
    df = make_embeddings_df(spark, [(vec_id, [1, 2]) for vec_id in range(900)])
    result_df = GraphIndex.build(df, shard_size=400).search(df.where("vec_id = 1"), k=3)
    assert rows(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_empty_index_returns_no_rows(spark):
    assert (
        GraphIndex.build(make_embeddings_df(spark, []))
        .search(make_embeddings_df(spark, [(1, [1])]))
        .collect()
        == []
    )
