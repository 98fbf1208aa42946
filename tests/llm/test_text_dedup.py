"""Tests for near-duplicate text detection and the underlying sketch and graph algorithms."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.support import (
    find_components,
    documents,
    replace_random_words,
    generate_text,
    run_corpus_sql,
    shingles_of,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column_by_key
from ticketmill.llm import setsketch
from ticketmill.llm.arrays import lengths_to_offsets
from ticketmill.llm.components import connected_components
from ticketmill.llm.linking import link_within_groups
from ticketmill.llm.queries import text_duplicates
from ticketmill.llm.queries_sql import TEXT_DUPLICATES
from ticketmill.llm.text_dedup import (
    TextDedupConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def sketch(sets, n_registers=128):
    return setsketch.sketch_sets(
        np.concatenate(sets),
        lengths_to_offsets([len(elements) for elements in sets]),
        n_registers,
    )


def random_sets(n_sets, size):
    return np.random.default_rng(size).integers(0, 1 << 64, (n_sets, size), np.uint64)


def brute_force_components(texts):
    shingles = dict(enumerate(map(shingles_of, texts)))
    return find_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if 100 * len(shingles[a] & shingles[b])
            >= 75 * len(shingles[a] | shingles[b])
        ],
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        text_duplicates(spark, corpus_dir), run_corpus_sql(corpus_dir, TEXT_DUPLICATES)
    )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    words = generate_text(0, 404, 10**9).split()
    other_words = generate_text(1, 405, 10**9).split()
    texts = [
        " ".join(doc_words)
        for doc_words in (
            words[:229],
            words[:304],
            words,
            other_words[:304],
            other_words,
        )
    ]
    groups = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts))
    )
    assert column_by_key(groups, "component_id", "doc_id") == {
        0: 0,
        1: 0,
        2: 0,
        3: 3,
        4: 4,
    }


def test_groups_much_larger_than_slice_size_match_brute_force(spark, many_partitions):
    base_text = generate_text(0, 150)
    shared_prefix = generate_text(1, 60)
    variants = [replace_random_words(base_text, i, i % 8) for i in range(240)]
    derived_variants = [
        replace_random_words(variants[i], -i, 3) for i in range(7, 240, 8)
    ]
    texts = (
        variants
        + derived_variants
        + [f"{shared_prefix} {generate_text(i, 8 + i % 9)}" for i in range(2, 120)]
    )
    random.Random(0).shuffle(texts)
    groups = find_near_duplicate_groups(
        documents(spark, texts), TextDedupConfig(slice_rows=30)
    )
    expected = brute_force_components(texts)
    assert column_by_key(groups, "component_id", "doc_id") == expected
    assert 20 < len(set(expected.values())) < 250


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (5, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (7, "c"),
        (7, "d"),
        (None, "a b"),
        (None, "a b"),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(None, "a b"), (None, "a b"), (2, "A  b"), (7, "c"), (8, None), (9, "")]
    assert deduplicated.select("doc_id", "text").orderBy("doc_id").collect() == expected
    groups = (
        find_near_duplicate_groups(docs)
        .filter("doc_id IS NULL OR doc_id < 6")
        .orderBy("doc_id")
    )
    assert groups.collect() == [(None, 1, None, True)] * 2 + [(2, 1, 2, True)] * 2 + [
        (5, 1, 2, False)
    ]


def test_sliced_and_tiled_linking_matches_all_pairs_components(spark, many_partitions):
    def make_comparator(batch):
        batch_positions = batch["place"].to_numpy()
        return (
            lambda left, right: np.abs(batch_positions[left] - batch_positions[right])
            <= 3
        )

    rng = random.Random(0)
    positions = {item_id: rng.randrange(900) for item_id in range(500)}
    groups = [
        range(300),
        range(280, 420),
        range(420, 430),
        range(430, 432),
        range(499, 500),
    ]
    members = [
        (group_id, item_id, 1)
        for group_id, item_ids in enumerate(groups)
        for item_id in item_ids
    ]
    items = table(spark, positions.items(), "id long, place long")
    edges = link_within_groups(
        table(spark, members, "group long, id long, weight long"),
        items,
        make_comparator,
        40,
    )
    expected_edges = [
        (a, b)
        for item_ids in groups
        for a, b in combinations(item_ids, 2)
        if abs(positions[a] - positions[b]) <= 3
    ]
    assert find_components(positions, edges.collect()) == find_components(
        positions, expected_edges
    )


@pytest.mark.parametrize("portion_links", [1, 60, 10_000])
def test_connected_components_of_path_and_star_graphs(
    spark, many_partitions, portion_links
):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    star_edges = [(nodes[150], node) for node in nodes[150:380]]
    edges = [*pairwise(nodes[:150]), *star_edges, *zip(nodes[380:390], nodes[390:])]
    components = connected_components(
        table(spark, edges + edges[:5], "id long, other long"), portion_links
    )
    assert column_by_key(components, "component_id", "id") == find_components(
        nodes, edges
    )


@pytest.mark.parametrize("size", [2, 40, 5000])
def test_merged_sketches_equal_sketch_of_union(size):
    (elements,) = random_sets(1, size)
    union, left, right, empty = sketch(
        [elements, elements[: size // 2], elements[size // 3 :], elements[:0]]
    )
    assert (setsketch.merge(left, right) == union).all()
    assert not empty.any()


@pytest.mark.parametrize("size", [1, 300])
def test_registers_hold_truncated_exponential_minima(size):
    minima = setsketch.BASE ** (1.0 - sketch(list(random_sets(200, size))))
    scaled = minima * setsketch.RATE * size
    assert (scaled.mean(), scaled.std()) == pytest.approx((1, 1), abs=0.04)


@pytest.mark.parametrize(
    "sizes", [(350, 350, 300), (300, 400, 300), (100, 500, 50), (4, 3, 3), (50, 50, 0)]
)
def test_jaccard_estimate_is_accurate_and_maximises_likelihood(sizes):
    n_left, n_right, n_common = sizes
    sets = random_sets(300, n_left + n_right - n_common)
    left = sketch(list(sets[:, :n_left]))
    right = sketch(list(sets[:, -n_right:]))
    estimates = setsketch.estimate_jaccard(left, right, n_left, n_right)
    assert estimates.mean() == pytest.approx(n_common / sets.shape[1], abs=0.01)
    assert estimates.std() <= (left == right).mean(axis=1).std() + 1e-9
    left_fraction = n_left / (n_left + n_right)
    grid = np.linspace(0, min(sizes[:2]) / max(sizes[:2]), 2001)[1:-1]
    log_probs = np.log(
        [
            left_fraction - (1 - left_fraction) * grid,
            1 - left_fraction - left_fraction * grid,
            grid,
        ]
    )
    outcome_counts = np.stack([left > right, left < right, left == right]).sum(axis=2).T
    assert estimates == pytest.approx(
        grid[(outcome_counts @ log_probs).argmax(axis=1)], abs=0.002
    )
