"""Tests for the quality classifier."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_corpus,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import column_by_key, records
from ticketmill.llm.quality import Features, FtrlConfig, train_quality_model
from ticketmill.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_every_document_gets_a_score_and_prediction(spark, corpus_dir):
    rows = records(quality_scores(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in rows) == [
        row["doc_id"] for row in read_corpus(corpus_dir, "documents")
    ]
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)


def test_held_out_recall_meets_minimum_for_both_classes(spark, sample_dir):
    predicted = column_by_key(
        quality_scores(spark, sample_dir).filter("held_out"), "predicted", "doc_id"
    )
    labels = [
        row for row in read_corpus(sample_dir, "labels") if row["doc_id"] in predicted
    ]
    for quality, min_recall in ((0, 0.7), (1, 0.97)):
        assert (
            np.mean(
                [
                    predicted[row["doc_id"]] == quality
                    for row in labels
                    if row["quality"] == quality
                ]
            )
            >= min_recall
        )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    def compute_scores(held_out_label):
        labels = [
            (doc_id, held_out_label if is_held_out(doc_id) else doc_id % 2)
            for doc_id in range(60)
        ]
        docs = [(doc_id, generate_text(doc_id, 20, 50)) for doc_id in range(60)]
        corpus_path = write_corpus(
            tmp_path_factory.mktemp("labels"), documents=docs, labels=labels
        )
        return column_by_key(quality_scores(spark, corpus_path), "score", "doc_id")

    assert compute_scores(0) == compute_scores(1)


def test_sharded_training_learns_word_order(spark):
    texts = [
        f"{generate_text(i, 2)} {['bites dog man', 'dog bites man'][i % 2]} {generate_text(-i, 2)}"
        for i in range(500)
    ]
    docs = documents(spark, texts)
    labels = table(spark, [(i, i % 2) for i in range(400)], LABELS_SCHEMA)
    model = train_quality_model(
        with_conflicting_columns(docs),
        with_conflicting_columns(labels),
        FtrlConfig(shard_examples=100),
    )
    scored = docs.filter("doc_id >= 400").withColumn("score", model.score(col("text")))
    assert all(
        round(score) == doc_id % 2
        for doc_id, score in column_by_key(scored, "score", "doc_id").items()
    )
    repartitioned_model = train_quality_model(
        docs.repartition(7), labels.repartition(2), FtrlConfig(shard_examples=100)
    )
    assert repartitioned_model.weights == pytest.approx(model.weights, abs=1e-9)


def test_weight_updates_match_reference_ftrl(spark):
    config = FtrlConfig(hash_bits=6, epochs=3)
    text = "a b a C!"
    model = train_quality_model(
        documents(spark, [text]), table(spark, [(0, 1)], LABELS_SCHEMA), config
    )
    indices, values = Features.of(pa.array([text]), 64).vector(0)
    weights, grad_sum, proximal_sum, grad_sq_sum = np.zeros((4, len(indices)))
    for _ in range(config.epochs):
        gradient = (1 / (1 + math.exp(-weights @ values)) - 1) * values
        proximal_sum += (
            (np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum))
            / config.alpha
            * weights
        )
        grad_sum = grad_sum + gradient
        grad_sq_sum = grad_sq_sum + gradient**2
        soft_thresholded = (
            proximal_sum
            - grad_sum
            - np.clip(proximal_sum - grad_sum, -config.l1, config.l1)
        )
        weights = soft_thresholded / (
            (config.beta + np.sqrt(grad_sq_sum)) / config.alpha + config.l2
        )
    assert model.weights[indices] == pytest.approx(weights)
    assert np.count_nonzero(model.weights) == len(indices)


def test_scoring_and_training_use_same_feature_vectors():
    features = Features.of(pa.array(EDGE_CASE_TEXTS), 16)
    weights = np.random.default_rng(0).normal(size=16)
    vectors = map(features.vector, range(len(EDGE_CASE_TEXTS)))
    assert features.dot(weights) == pytest.approx(
        [weights[indices] @ values for indices, values in vectors]
    )
    unbatched_scores = [
        Features.of(pa.array([text], pa.string()), 16).dot(weights)[0]
        for text in EDGE_CASE_TEXTS
    ]
    assert features.dot(weights) == pytest.approx(unbatched_scores)


def test_training_ignores_invalid_labels(spark):
    docs = table(
        spark,
        [(None, "a"), (1, "b"), (2, "c"), (3, "d"), (3, "d")],
        "doc_id long, text string",
    )
    labels = table(
        spark, [(None, 1), (1, None), (2, 7), (3, 0), (3, 1), (4, 1)], LABELS_SCHEMA
    )
    assert {
        row[0]
        for row in docs.select(
            train_quality_model(docs, labels).score(col("text"))
        ).collect()
    } == {0.5}


def test_training_respects_max_examples(spark):
    docs = documents(spark, [f"word{i}" for i in range(50)])
    labels = table(spark, enumerate([1] * 50), LABELS_SCHEMA)
    weights_3, weights_5 = (
        train_quality_model(
            docs, labels, FtrlConfig(max_examples=n, l1=0, epochs=1)
        ).weights
        for n in (3, 5)
    )
    assert np.count_nonzero(weights_5) - np.count_nonzero(weights_3) == 4
