"""Tests for exact top-k inner product search."""

import numpy as np
import pytest

from tests.llm.support import run_corpus_sql, table, with_conflicting_columns
from tests.support import assert_same_rows
from ticketmill.llm.ball_tree import NO_SCORE, Search
from ticketmill.llm.queries import nearest_vectors
from ticketmill.llm.queries_sql import NEAREST_VECTORS
from ticketmill.llm.search import ShardingConfig, find_top_inner_products

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(query_ids, points, k):
    for query_id in query_ids:
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate((points @ points[query_id]).tolist())
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def run_search(points, n_queries, floors=NO_SCORE):
    search = Search(
        np.arange(n_queries), points[:n_queries], np.full(n_queries, floors), 5
    )
    search.run(np.arange(len(points)), points, leaf_rows=8, skip_own_id=True)
    return search


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        nearest_vectors(spark, corpus_dir), run_corpus_sql(corpus_dir, NEAREST_VECTORS)
    )


def test_sharded_search_breaks_ties_like_brute_force(spark, many_partitions):
    points = np.random.default_rng(0).integers(-2, 3, (600, 3))
    points[::3] = 2
    vectors = with_conflicting_columns(
        table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    )
    result = find_top_inner_products(
        vectors.filter("vec_id < 60"), vectors, 7, sharding=ShardingConfig(30, 25, 4)
    )
    assert sorted(result.collect()) == list(brute_force_top_k(range(60), points, 7))


def test_handles_fewer_than_k_candidates_and_malformed_rows(spark):
    rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [-3]),
        (2, [5]),
        (None, [9, 9]),
        (3, None),
        (4, [1, None]),
    ]
    vectors = table(spark, rows, VECTORS_SCHEMA)
    result = find_top_inner_products(vectors, vectors, 5, skip_own_id=False)
    assert sorted(result.collect()) == [
        (1, 1, 1, 5),
        (1, 2, 2, -6),
        (2, 1, 2, 9),
        (2, 2, 1, -6),
    ]
    assert find_top_inner_products(vectors, vectors.limit(0), 5).isEmpty()


def test_rejects_non_integer_embeddings(spark):
    vectors = table(spark, [(1, [0.5])], "vec_id long, embedding array<double>")
    with pytest.raises(TypeError, match="whole numbers"):
        find_top_inner_products(vectors, vectors, 1)


@pytest.mark.parametrize("scale", [1, 300_001])
def test_ball_tree_pruning_preserves_exact_results(scale):
    rng = np.random.default_rng(1)
    points = rng.integers(-999, 999, (20, 8))[
        np.arange(2000) % 20
    ] * scale + rng.integers(-20, 20, (2000, 8))
    search = run_search(points, 40)
    expected = np.reshape(list(brute_force_top_k(range(40), points, 5)), (40, 5, 4))
    assert (search.ids == expected[:, :, 2]).all() and (
        search.scores == expected[:, :, 3]
    ).all()
    assert search.n_scored < 0.5 * 40 * len(points)
    bounded_search = run_search(points, 40, floors=search.floors)
    assert (bounded_search.ids == search.ids).all()
    assert bounded_search.n_scored < search.n_scored


def test_raises_on_int64_score_overflow():
    with pytest.raises(OverflowError):
        run_search(np.full((9, 2), 1 << 40), 1)
