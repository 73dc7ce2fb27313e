"""Tests for graph-based nearest neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from tests.llm.corpora import with_clashing_columns
from txnrisk.llm.neighbours import GraphIndex
from txnrisk.llm.vector_graph import NO_NODE, build_graph, search_graph
from txnrisk.storage.intermediate import create_small_table


def create_embeddings_df(spark, rows):
    return create_small_table(spark, rows, "vec_id long, embedding array<double>")


def collect_rankings(result_df):
    rankings = {}
    for row in sorted(result_df.collect()):
        rankings.setdefault(row.query_id, []).append(row.vec_id)
        assert row.rank == len(rankings[row.query_id])
    return rankings


@pytest.mark.parametrize("spread", [0, 10], ids=["uniform", "tight clusters"])
def test_recall_and_exact_scores_across_shards_and_blocks(
    spark, like_a_cluster, spread
):
    rng = np.random.default_rng(spread)
    vectors = rng.normal(size=(6000, 64)) + spread * rng.choice(
        rng.normal(size=(20, 64)), 6000
    )
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = GraphIndex.build(embeddings_df, shard_rows=2000)
    results = index.search(
        embeddings_df.filter("vec_id % 50 = 0"), block_rows=50
    ).collect()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors[::50] @ unit_vectors.T
    exact_neighbours = np.argsort(-similarities, axis=1)[:, 1:6]
    assert index.nodes.count() == len(vectors) and len(results) == exact_neighbours.size
    assert (
        np.mean([row.vec_id in exact_neighbours[row.query_id // 50] for row in results])
        >= 0.95
    )
    expected = [similarities[row.query_id // 50, row.vec_id] for row in results]
    assert [row.score for row in results] == pytest.approx(expected, abs=1e-14)


def test_reported_recall_matches_brute_force_calculation(spark):
    vectors = np.random.default_rng(2).normal(size=(1200, 32))
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    queries_df = embeddings_df.filter("vec_id % 4 = 0")
    sparse_index = GraphIndex.build(embeddings_df, shard_rows=600, degree=4, beam=8)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_neighbours = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:6]
    results = sparse_index.search(queries_df, beam=8).collect()
    expected = np.mean(
        [row.vec_id in exact_neighbours[row.query_id] for row in results]
    )
    assert 0 < expected < 0.9
    assert sparse_index.recall(queries_df, beam=8) == pytest.approx(expected)
    assert sparse_index.recall(queries_df.limit(0)) is None


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 16))
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = GraphIndex.build(embeddings_df, shard_rows=400).search(
        embeddings_df.filter("vec_id IN (3, 900)")
    )
    assert collect_rankings(result_df) == {3: [0, 6, 9, 12, 15], 900: [0, 3, 6, 9, 12]}


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
        (3, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
    ]
    embeddings_df = with_clashing_columns(create_embeddings_df(spark, rows))
    assert collect_rankings(GraphIndex.build(embeddings_df).search(embeddings_df)) == {
        1: [2, 3],
        2: [1, 3],
        3: [2, 1],
    }


def test_empty_index_or_queries_return_no_results(spark):
    empty_df = create_embeddings_df(spark, [])
    non_empty_df = create_embeddings_df(spark, [(1, [1.0]), (2, [2.0])])
    assert GraphIndex.build(empty_df).search(non_empty_df).collect() == []
    assert GraphIndex.build(non_empty_df).search(empty_df).collect() == []


@pytest.mark.parametrize(("count", "degree"), [(1, 4), (2, 1), (300, 1), (300, 8)])
def test_graph_degree_is_bounded_and_wide_beam_reaches_all_nodes(count, degree):
    points = np.random.default_rng(count).normal(size=(count, 12)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = build_graph(points, degree, beam=16, alpha=1.2)
    assert graph.shape == (count, degree + 1)
    for neighbours in graph:
        assert len(set(neighbours) - {NO_NODE}) == np.count_nonzero(
            neighbours != NO_NODE
        )

    for query, beam in zip(
        points[:5], search_graph(points, graph, points[:5], count), strict=True
    ):
        assert sorted(beam) == list(range(count))
        assert (np.diff(points[beam] @ query) < 1e-6).all()
