"""Tests for hierarchical token budget allocation and document sampling."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import explode, expr, lit

from tests.llm.support import read_corpus, table, with_conflicting_columns, split_words
from tests.support import get_physical_plan, records
from ticketmill.llm import mixing
from ticketmill.llm.corpus import TRAINING_MIXTURE
from ticketmill.llm.mixing import Mixture, Tier, compute_leaf_budgets, mix_sources
from ticketmill.llm.queries import training_mixture

DOCS_SCHEMA = "doc_id long, domain string, lang string, source string, n long"
TIERS = (
    Tier("domain", {"web": 3, "books": 1, "spam": 0}),
    Tier("lang"),
    Tier("source", {"a": 3}),
)
LEAF_SIZES = {
    "web en a": 100,
    "web en b": 5000,
    "web de a": 50,
    "web de b": 100,
    "books en a": 5000,
    "spam en a": 5000,
}


@pytest.mark.parametrize(
    ("total", "max_epochs", "expected"),
    [
        (160, 1, [45, 15, 45, 15, 40, 0]),
        (320, 1, [90, 30, 50, 70, 80, 0]),
        (4000, 1, [100, 2750, 50, 100, 1000, 0]),
        (4000, 2.5, [250, 2375, 125, 250, 1000, 0]),
        (8000, 1, [100, 5000, 50, 100, 2750, 0]),
        (99_999, 1, [100, 5000, 50, 100, 5000, 0]),
    ],
)
def test_redistributes_unfilled_budget_to_siblings_before_ancestors(
    spark, total, max_epochs, expected
):
    docs = table(
        spark,
        [(i, *leaf.split(), n) for i, (leaf, n) in enumerate(LEAF_SIZES.items())],
        DOCS_SCHEMA,
    )
    budgets = compute_leaf_budgets(
        docs, Mixture(TIERS, total, max_epochs=max_epochs, tokens="n")
    )
    assert {" ".join(row["path"]): row["budget"] for row in records(budgets)} == dict(
        zip(LEAF_SIZES, expected)
    )


def test_samples_shortest_prefix_of_seeded_order_that_fills_each_leaf_budget(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(mixing, "BITS_PER_PASS", 3)
    rng = random.Random(0)
    leaves = [("web", "en", "b")] * 12 + [
        ("web", "en", "a"),
        ("web", None, "a"),
        ("books", "en", None),
        (None,) * 3,
    ]
    rows = [(i, *rng.choice(leaves), rng.randint(1, 90)) for i in range(800)]
    docs = table(spark, rows, DOCS_SCHEMA)
    mixture = Mixture(TIERS, corpus_share=0.9, max_epochs=3, tokens="n")
    epochs = docs.withColumn("epoch", explode(lit([0, 1, 2]).cast("array<long>")))
    remaining_budget = {
        tuple(row["path"]): row["budget"]
        for row in records(compute_leaf_budgets(docs, mixture))
    }
    expected = set()
    for doc_id, *leaf, n, epoch in epochs.orderBy(
        "epoch", expr("xxhash64(1, epoch, doc_id)")
    ).collect():
        if remaining_budget[tuple(leaf)] > 0:
            expected.add((doc_id, epoch))
            remaining_budget[tuple(leaf)] -= n
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert sorted(
        mix_sources(docs, mixture).select("doc_id", "epoch").collect()
    ) == sorted(expected)
    assert (
        set(
            mix_sources(docs, replace(mixture, seed=2))
            .select("doc_id", "epoch")
            .collect()
        )
        != expected
    )


def test_preserves_input_rows_and_sets_epoch(spark):
    rows = [
        (None, "web", "en", "a", 3),
        (1, "web", "en", "a", None),
        (1, "web", "en", "a", None),
        (2, *[None] * 3, 0),
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCS_SCHEMA))
    sampled = mix_sources(
        docs, Mixture(TIERS, corpus_share=2, max_epochs=2, tokens="n")
    )
    expected = [
        (*row, epoch) for row in docs.drop("epoch").collect() for epoch in (0, 1)
    ]
    assert Counter(map(tuple, sampled.collect())) == Counter(expected)


def test_weights_must_not_be_negative():
    with pytest.raises(ValueError, match="negative"):
        Tier("lang", {"en": -1})


def test_query_fills_token_budget_within_max_epochs(spark, corpus_dir):
    doc_tokens = {
        row["doc_id"]: len(split_words(row["text"])) + 1
        for row in read_corpus(corpus_dir, "documents")
    }
    sampled = [
        (row["doc_id"], row["epoch"])
        for row in records(training_mixture(spark, corpus_dir))
    ]
    assert len(set(sampled)) == len(sampled)
    assert {epoch for _, epoch in sampled} <= {0, 1}
    assert sum(doc_tokens[doc_id] for doc_id, _ in sampled) >= 0.8 * sum(
        doc_tokens.values()
    )


def test_query_matches_domain_weights_without_python_udfs_or_document_shuffle(
    spark, sample_dir
):
    doc_tokens = {
        row["doc_id"]: len(split_words(row["text"])) + 1
        for row in read_corpus(sample_dir, "documents")
    }
    sampled = training_mixture(spark, sample_dir)
    domain_tokens = defaultdict(int)
    for row in records(sampled):
        assert row["n_tokens"] == doc_tokens[row["doc_id"]]
        domain_tokens[row["domain"]] += row["n_tokens"]
    shares = {
        domain: n / sum(domain_tokens.values()) for domain, n in domain_tokens.items()
    }
    assert shares == pytest.approx(TRAINING_MIXTURE.tiers[0].weights, abs=0.03)
    assert not any(
        operator in get_physical_plan(sampled)
        for operator in ("Python", "Arrow", "hashpartitioning", "rangepartitioning")
    )
