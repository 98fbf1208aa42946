"""Tests for near-duplicate detection on embeddings."""

import math

import numpy as np
import pytest

from tests.llm.support import (
    find_components,
    read_corpus,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column_by_key
from ticketmill.llm import embedding_dedup
from ticketmill.llm.embedding_dedup import (
    VectorDedupConfig,
    find_near_duplicate_vectors,
)
from ticketmill.llm.linking import in_tiles
from ticketmill.llm.quantisation import (
    SIGNATURE_BITS,
    fit_index,
    hamming_distances,
    compute_bucket_keys,
    learn_rotation,
)
from ticketmill.llm.queries import embedding_duplicates
from ticketmill.llm.vectors import normalise_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_duplicates(vectors):
    valid = {
        key: v
        for key, v in vectors.items()
        if v and None not in v and np.isfinite(v).all() and any(v)
    }
    ids = np.array(list(valid), int)
    n_dims = max(map(len, valid.values()), default=1)
    unit_vectors = np.reshape(
        [np.pad(v, (0, n_dims - len(v))) / math.hypot(*v) for v in valid.values()],
        (-1, n_dims),
    )
    edges = [
        (a, b)
        for a, b in ids[np.argwhere(unit_vectors @ unit_vectors.T >= 0.9)].tolist()
        if a != b
    ]
    return [
        {
            "vec_id": key,
            "n_links": sum(a == key for a, _ in edges),
            "component_id": component_id,
            "kept": key == component_id,
        }
        for key, component_id in find_components(vectors, edges).items()
    ]


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.normal(size=unit_vectors.shape)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * normalise_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(1, keepdims=True)
    )


def test_query_matches_brute_force(spark, corpus_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_corpus(corpus_dir, "embeddings")
    }
    assert_same_rows(
        embedding_duplicates(spark, corpus_dir), brute_force_duplicates(vectors)
    )


@pytest.mark.parametrize("shift", [0, 0.7])
def test_finds_pairs_just_above_threshold_and_none_below(spark, shift):
    rng = np.random.default_rng(0)
    unit_vectors = normalise_rows(rng.normal(size=(2000, 64)) + shift)
    vectors = np.vstack(
        [
            unit_vectors,
            make_vectors_at_cosine(unit_vectors[:1000], 0.9001, rng),
            3 * make_vectors_at_cosine(unit_vectors[1000:], 0.8999, rng),
        ]
    )
    result = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
        VectorDedupConfig(bucket_rows=16),
    )
    n_links = column_by_key(result, "n_links", "vec_id")
    assert np.mean([n_links[vec_id] for vec_id in range(1000)]) >= 0.95
    assert not any(n_links[vec_id] for vec_id in range(1000, 2000))
    assert max(n_links.values()) == 1


def test_large_buckets_are_fully_searched_without_double_counting(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(300, 32))
    cluster = random_vectors[0] + rng.normal(size=(150, 32)) * rng.choice(
        [0.02, 0.02, 0.2], (150, 1)
    )
    vectors = dict(
        enumerate(
            rng.permutation(
                np.vstack([random_vectors, cluster, cluster[:20], random_vectors[:9]])
            ).tolist()
        )
    )
    df = with_conflicting_columns(table(spark, vectors.items(), VECTORS_SCHEMA))
    assert_same_rows(
        find_near_duplicate_vectors(
            df, VectorDedupConfig(bucket_rows=16, slice_rows=40)
        ),
        brute_force_duplicates(vectors),
    )


def test_large_dense_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    def in_tiles_with_size_check(entries, is_inner):
        tiles = in_tiles(entries, is_inner)
        assert tiles.count() < 2 * entries.count()
        return tiles

    monkeypatch.setattr(embedding_dedup, "in_tiles", in_tiles_with_size_check)
    embedding_expr = "transform(sequence(1, 32), at -> hash(IF(id % 3 = 0, id, 1), at) + hash(at, id) / 1e3) AS embedding"
    result = find_near_duplicate_vectors(
        spark.range(6_000).selectExpr("id AS vec_id", embedding_expr),
        VectorDedupConfig(slice_rows=128),
    )
    assert result.filter("n_links > 0").groupBy(
        "component_id", "n_links"
    ).count().collect() == [(1, 3_999, 4_000)]


def test_vectors_are_fetched_only_for_tiles_in_which_they_have_a_candidate(
    spark, monkeypatch
):
    candidate_dfs = []
    original_candidates = embedding_dedup._candidates

    def spy_candidates(*args):
        candidate_dfs.append(original_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(embedding_dedup, "_candidates", spy_candidates)
    rng = np.random.default_rng(4)
    unit_vectors = normalise_rows(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [unit_vectors, make_vectors_at_cosine(unit_vectors[:50], 0.99, rng)]
    )
    result = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    )
    assert result.filter("n_links = 1").count() == 100
    assert candidate_dfs[0].count() < 150


@pytest.mark.parametrize("n_pairs", [1, 70])
def test_finds_all_near_duplicates_in_small_tables(spark, n_pairs):
    rng = np.random.default_rng(n_pairs)
    unit_vectors = normalise_rows(rng.normal(size=(n_pairs, 64)))
    vectors = dict(
        enumerate(
            np.vstack(
                [unit_vectors, make_vectors_at_cosine(unit_vectors, 0.98, rng)]
            ).tolist()
        )
    )
    assert_same_rows(
        find_near_duplicate_vectors(table(spark, vectors.items(), VECTORS_SCHEMA)),
        brute_force_duplicates(vectors),
    )


def test_signatures_encode_leading_bucket_keys_and_give_hamming_distances():
    unit_vectors = normalise_rows(np.random.default_rng(5).normal(size=(400, 64)))
    index = fit_index(unit_vectors, 14, 0.9, 0.98, seed=0)
    signatures = index.signatures(unit_vectors)
    bits = np.unpackbits(signatures.view(np.uint8), axis=1)
    assert index.n_tables > SIGNATURE_BITS // 14
    assert np.array_equal(
        compute_bucket_keys(bits, 14, index.n_tables),
        index.keys(unit_vectors)[:, : SIGNATURE_BITS // 14],
    )
    assert np.array_equal(
        hamming_distances(signatures[:9, None], signatures),
        (bits[:9, None] != bits).sum(axis=2),
    )


@pytest.mark.parametrize("n_factors", [16, 48, 200, 512])
def test_recall_holds_for_high_dimensional_low_rank_data(n_factors):
    rng = np.random.default_rng(6)
    basis = np.linalg.qr(rng.normal(size=(512, n_factors)))[0].T
    factors = normalise_rows(rng.normal(size=(6000, n_factors)))
    index = fit_index(factors[:4000] @ basis, 10, 0.9, 0.98, seed=0)
    unit_vectors = factors[4000:] @ basis
    neighbours = make_vectors_at_cosine(factors[4000:], 0.9, rng) @ basis
    shares_key = (index.keys(unit_vectors) == index.keys(neighbours)).any(axis=1)
    within_radius = (
        hamming_distances(index.signatures(unit_vectors), index.signatures(neighbours))
        <= index.radius
    )
    assert np.mean(shares_key & within_radius) >= 0.95


def test_handles_null_ids_duplicate_rows_and_extreme_magnitudes(spark):
    rows = [
        (None, [1.0, 1.0]),
        (4, [1e300, 1e300]),
        (4, [1e300, 1e300]),
        (3, [1e-300, 1e-300]),
    ]
    result = (
        find_near_duplicate_vectors(table(spark, rows, VECTORS_SCHEMA))
        .orderBy("vec_id")
        .collect()
    )
    assert result == [
        (None, 0, None, True),
        (3, 2, 3, True),
        (4, 2, 3, False),
        (4, 2, 3, False),
    ]


def test_rotation_is_orthogonal_and_reduces_quantisation_error():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(1000, 8)) * np.geomspace(3, 0.1, 8)
    rotation = learn_rotation(points, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(8))
    errors = [
        np.square(np.sign(coords) - coords).sum()
        for coords in (points @ rotation, points)
    ]
    assert errors[0] < 0.7 * errors[1]


def test_bits_are_balanced_for_vectors_with_nonzero_mean():
    unit_vectors = normalise_rows(np.random.default_rng(3).normal(size=(2000, 16)) + 1)
    keys = fit_index(unit_vectors, 4, 0.9, 0.95, seed=0).keys(unit_vectors)
    assert all(
        (keys >> bit & 1).mean(axis=0) == pytest.approx(0.5, abs=0.06)
        for bit in range(4)
    )
