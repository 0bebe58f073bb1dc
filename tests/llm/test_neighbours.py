"""Tests for the nearest-neighbour graph index against exact inner product search."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tarnhouse.llm import queries
from tarnhouse.llm.neighbours import build_index, nearest_neighbours
from tarnhouse.llm.pruned_graph import build_graph, robust_prune
from tarnhouse.runtime.literals import create_literal_dataframe
from tests.llm import brute
from tests.support import assert_same_rows


def _create_embeddings_df(spark, rows):
    return create_literal_dataframe(
        spark,
        [(*row, "extra") for row in rows],
        "vec_id BIGINT, embedding ARRAY<FLOAT>, shard STRING",
    )


def _validate_and_compute_recall(
    neighbours_df, vectors: dict, query_ids: list[int], k: int = 20
) -> float:
    """Validate each query's ranks, scores and ordering, then return recall@k."""
    rows_by_query = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        assert row.score == pytest.approx(
            math.sumprod(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12
        )
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == query_ids
    for rows in rows_by_query.values():
        assert [
            row.rank for row in sorted(rows, key=lambda row: (-row.score, row.vec_id))
        ] == list(range(1, k + 1))
    exact_top_k = brute.find_top_k_by_inner_product(vectors, query_ids, k)
    return np.mean(
        [
            row.vec_id in exact_top_k[query_id]
            for query_id, rows in rows_by_query.items()
            for row in rows
        ]
    )


def test_pruning_keeps_one_edge_per_direction_and_higher_alpha_keeps_long_edges():
    points = np.float32([[0, 0], [1, 0], [1.5, 0], [0, 2], [20, 0]])
    candidates = np.array([[4, 3, 2, 1, 5]])
    neighbours = [
        robust_prune(points, np.array([0]), candidates, 3, alpha)[0].tolist()
        for alpha in (1, 1.2)
    ]
    assert neighbours == [[1, 3, 5], [1, 3, 4]]


def test_all_points_are_reachable_in_sparse_graph():
    points = np.random.default_rng(0).normal(size=(300, 16)).astype(np.float32)
    graph = build_graph(points, degree=2, width=8, alpha=1.2)
    assert sorted(graph.search(points[:1], width=300)[0]) == list(range(300))


def test_recall_on_sample(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    vectors = dict(
        zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist(), strict=True)
    )
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 20 == 0)
    assert (
        _validate_and_compute_recall(
            queries.embedding_neighbours(spark, sample_dir), vectors, query_ids
        )
        >= 0.98
    )


def test_recall_with_skewed_norms_and_duplicates_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(6000, 32)) * rng.lognormal(sigma=0.4, size=(6000, 1))
    ).astype(np.float32)
    matrix[::3], matrix[1] = 2 * matrix[0], 1e9 * matrix[1]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = _create_embeddings_df(spark, vectors.items())
    index_df = build_index(embeddings_df, shard_rows=1000)
    assert (
        index_df.count() == 6000
        and index_df.groupBy("octave", "shard").count().agg({"count": "max"}).first()[0]
        < 1200
    )
    neighbours_df = nearest_neighbours(
        index_df, embeddings_df.filter("vec_id % 50 = 0"), queries_per_block=50
    )
    assert (
        _validate_and_compute_recall(neighbours_df, vectors, list(range(0, 6000, 50)))
        >= 0.98
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (3, [2, 1]),
        (2, [2, -1]),
        (2, [2, -1]),
        (4, [-1, 0]),
        (5, [1, 1, 1]),
    ]
    invalid_rows = [
        (6, None),
        (7, []),
        (8, [0, 0]),
        (9, [1, None]),
        (10, [math.nan, 1]),
        (11, [-math.inf, 1]),
        (None, [9, 9]),
    ]
    embeddings_df = _create_embeddings_df(spark, valid_rows + invalid_rows)
    neighbours_df = nearest_neighbours(
        build_index(embeddings_df), embeddings_df.filter("vec_id = 0 OR vec_id > 4")
    )
    assert_same_rows(neighbours_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, -1.0)])


def test_empty_index_returns_no_neighbours(spark):
    assert (
        nearest_neighbours(
            build_index(_create_embeddings_df(spark, [])),
            _create_embeddings_df(spark, [(0, [1.0])]),
        ).count()
        == 0
    )
