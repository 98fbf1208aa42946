"""A quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

Features are the relative frequencies of unigrams and bigrams, hashed once by spelling and once by word shape, so
that patterns of capitalisation, symbols and repetition generalise to unseen words. A bias term and a log-scale
length bucket complete the feature vector.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from ticketmill.llm.arrays import (
    GOLDEN,
    mix64,
    offsets_to_row_indices,
    split_batches,
    slice_by_bytes,
)
from ticketmill.llm.words import Words
from ticketmill.session import materialize

# Map letters and digits to their character class; other ASCII characters are unchanged.
_BYTE_CLASSES = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class FtrlConfig:
    """Training settings; `alpha`, `beta`, `l1` and `l2` are FTRL-Proximal hyperparameters (McMahan et al., 2013).

    The model has 2^`hash_bits` weights. It trains on at most `max_examples` labels, sampled by a seeded hash of
    their ids, with about `shard_examples` per task.
    """

    hash_bits: int = 18
    alpha: float = 1.0
    beta: float = 0.3
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 4
    max_examples: int = 50_000
    shard_examples: int = 4_000
    seed: int = 1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the adjusted gradient sums `z` and the sums of squared gradients `n`."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )


@dataclass(frozen=True)
class Features:
    """Sparse feature vectors for a batch of texts, stored as columns of feature indices.

    Each entry has the value 1 in `of_texts` and 1 / word count in `of_words`.
    """

    of_texts: np.ndarray
    of_words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_weights: int) -> "Features":
        words = Words.of(texts)
        unigrams = words.hashes()
        previous_unigrams = _previous_word_hashes(unigrams, words.offsets)
        bigrams = mix64(previous_unigrams * GOLDEN + unigrams)
        is_repeated_bigram = pd.Index(
            bigrams + offsets_to_row_indices(words.offsets).view(np.uint64)
        ).duplicated()
        repetition = np.where(
            unigrams == previous_unigrams, np.uint8(2), is_repeated_bigram
        )
        byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASSES), np.uint8)
        shape_classes = [
            byte_classes[pos]
            for pos in (words.starts, (words.starts + words.ends) // 2, words.ends - 1)
        ]
        shapes = mix64(
            np.column_stack([*shape_classes, repetition]).view("<u4").ravel() + GOLDEN
        )
        word_features = np.stack(
            [
                unigrams,
                bigrams,
                shapes,
                mix64(_previous_word_hashes(shapes, words.offsets) * GOLDEN + shapes),
            ]
        )
        length_buckets = np.frexp(words.counts)[1].astype(np.uint64)
        text_features = mix64(
            np.stack([np.zeros_like(length_buckets), length_buckets + 1])
        )
        return cls(
            text_features.view(np.int64) & (n_weights - 1),
            word_features.view(np.int64) & (n_weights - 1),
            words.offsets,
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's feature vector with `weights`."""
        word_counts = np.diff(self.offsets)
        totals = np.bincount(
            offsets_to_row_indices(self.offsets),
            weights[self.of_words].sum(axis=0),
            len(word_counts),
        )
        return weights[self.of_texts].sum(axis=0) + totals / np.maximum(word_counts, 1)

    def vector(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's sparse vector as unique feature indices and their values."""
        start, end = self.offsets[row : row + 2]
        indices = np.append(self.of_texts[:, row], self.of_words[:, start:end])
        unique_indices, counts = np.unique(indices, return_counts=True)
        scale = 1 / max(end - start, 1)
        values = counts * scale
        np.add.at(
            values, np.searchsorted(unique_indices, self.of_texts[:, row]), 1 - scale
        )
        return unique_indices, values


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. The number of weights is independent of the corpus."""

    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Predict the probability of label 1 from the full text alone. Null text is scored as an empty string."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margins = [
                Features.of(texts[chunk], len(self.weights)).dot(self.weights)
                for chunk in slice_by_bytes(texts)
            ]
            return pa.array(_sigmoid(np.concatenate(margins)))

        return quality_score(text.cast("string"))


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: FtrlConfig = FtrlConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train the classifier on documents labelled 0 or 1.

    In each epoch, every task runs online updates over its shard of the examples, starting from the shared state,
    and the resulting states are averaged. Sharding and order depend on the ids, not on the input partitioning.

    Null ids, other label values, ids with conflicting labels and labels without a document are dropped. Null text is
    treated as empty, duplicate documents count as separate examples, and other columns are ignored. With no examples,
    all scores are 0.5.
    """
    raw_labels_df = labels_df.select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("label")
    )
    mean_labels_df = (
        raw_labels_df.where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    valid_labels_df = mean_labels_df.where("label IN (0, 1)").withColumn(
        "draw", xxhash64("id", lit(settings.seed))
    )
    sampled_df = materialize(
        valid_labels_df.orderBy("draw", "id").limit(settings.max_examples)
    )
    n_shards = max(1, math.ceil(sampled_df.count() / settings.shard_examples))
    texts_df = docs_df.select(
        col(id_column).alias("id"), col(text_column).cast("string").alias("text")
    )
    sharded_df = (
        texts_df.join(broadcast(sampled_df), "id")
        .repartition(n_shards, "draw")
        .sortWithinPartitions("draw", "text")
    )
    examples_df = materialize(sharded_df.select("text", "label"))
    state = np.zeros((2, 1 << settings.hash_bits))
    for _ in range(settings.epochs):
        updates_df = examples_df.mapInArrow(
            partial(_train_partition, settings, state.copy()),
            "number long, z double, n double",
        )
        averaged = (
            updates_df.groupBy("number")
            .agg(avg("z").alias("z"), avg("n").alias("n"))
            .toArrow()
        )
        state[:, averaged["number"].to_numpy()] = (
            averaged["z"].to_numpy(),
            averaged["n"].to_numpy(),
        )
    return QualityModel(settings.weights(*state))


def _train_partition(
    settings: FtrlConfig, state: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    z, n = state.copy()
    for batch in split_batches(batches):
        features = Features.of(batch["text"], len(z))
        for row, label in enumerate(batch["label"].to_pylist()):
            indices, values = features.vector(row)
            old_n = n[indices]
            weights = settings.weights(z[indices], old_n)
            gradient = (_sigmoid(np.sum(weights * values)) - label) * values
            n[indices] = new_n = old_n + gradient**2
            z[indices] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / settings.alpha * weights
            )
    updated_indices = np.flatnonzero(n != state[1])
    yield pa.record_batch(
        {"number": updated_indices, "z": z[updated_indices], "n": n[updated_indices]}
    )


def _previous_word_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the hash of the preceding word for each word, or 1 for the first word of a text."""
    shifted = np.concatenate([np.zeros(1, np.uint64), hashes])
    shifted[offsets] = 1
    return shifted[:-1]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
