"""Language-model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended. The root is a unigram model
with add-one smoothing; its vocabulary grows with the corpus and is kept as a table. Deeper nodes are contexts of
the last few tokens. A context is retained if its next-token distribution diverges from that of its suffix, and each
token is predicted from the longest retained context that precedes it.

A node lists its frequent successors with discounted counts, and backs off to its suffix to distribute the remaining
probability mass over all other tokens. Counts, nodes and the fitted weights are all tables that grow with the
corpus, so they use shuffle joins and are never broadcast in full.

A token's key is its hash. A longer sequence's key is a hash of the keys of its two parts: its context (all but the
last token) and its suffix (all but the first). There are about as many sequences as tokens, so they are shuffled as
arrays, one row per hash bucket. The number of buckets grows with the corpus while their size stays constant.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketmill.functions.sql import double, named_columns
from ticketmill.llm.arrays import (
    GOLDEN,
    MAX_PENDING_KEYS,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_batches,
    slice_by_bytes,
    concat_ranges,
    find_run_offsets,
    count_keys,
)
from ticketmill.llm.key_filter import KeyFilter, build_key_filter
from ticketmill.llm.staging import (
    MAX_SALTED_KEYS,
    Counted,
    find_broadcast_threshold,
    salted_join,
    short_lived_shuffles,
)
from ticketmill.llm.words import Words
from ticketmill.session import stage

# Key of the end-of-text token. As a context it represents the start of a text.
BOUNDARY = 0
# Maximum number of sequence weights to broadcast; the rest are joined. Does not affect scores.
MAX_SENT_WEIGHTS = 1 << 20
TOKENS_PER_BUCKET = 1 << 20
# Texts are scored in chunks of about this size, and the weights are partitioned into one bucket per chunk.
CHUNK_BYTES = 16 << 20
# Sequences with the same suffix share a bucket, unless they would fill more than 1 / _PARTS_PER_BUCKET of it.
_PARTS_PER_BUCKET = 16
# Number of passes in which a task sorts its buffered sequences. Each covers a subset of buckets to limit peak memory.
_TURNS = 8
_BYTES_PER_TEXT = 48
_HALF_BITS, _ORDER_BITS = 32, 22
_CANDIDATE_SCHEMA = (
    "bucket long, contexts array<long>, suffixes array<long>, counts array<int>"
)
_SEQUENCE_SCHEMA = "key long, n long, context long, suffix long, n_suffix long"
_SUM_SCHEMA = """chunk long, texts array<int>, gain array<double>, known_texts array<int>, n_known array<int>,
    log_counts array<double>, ids array<long>, n_tokens array<long>, n_buckets long"""
_WALK_SCHEMA = f"bucket long, keys array<long>, {_SUM_SCHEMA}"
_SCORED_SCHEMA = "id long, n_tokens long, n_known long, log_counts double, gain double"


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Hyperparameters for fitting the tree from exact counts over all training texts.

    A sequence is frequent if it occurs at least `min_count` times among the N tokens. A context of up to `max_depth`
    tokens is retained if twice its count times its Kullback-Leibler divergence from its suffix exceeds
    `penalty` * ln N per listed successor. A penalty of 1 gives the Bayesian information criterion.
    """

    max_depth: int = 3
    min_count: int = 3
    penalty: float = 1.0
    discount: float = 0.75


@dataclass(frozen=True)
class Level:
    """The retained contexts of one length, and the frequent sequences that are one token longer."""

    contexts: Counted
    successors: DataFrame

    @property
    def n_contexts(self) -> int:
        return self.contexts.count

    def gains(self) -> DataFrame:
        """Return `key, n, gain`, where `gain` is the log10 probability each occurrence adds relative to the suffix model.

        A context contributes the backoff gain for unlisted tokens, and a listed successor replaces that with its own.
        """
        nodes = self.contexts.rows.select("context", "listed")
        successors = salted_join(self.successors, nodes, ["context"], spread_by="key")
        return successors.selectExpr(
            "key", "n", "log10(mass / suffix_mass) + listed AS gain"
        ).union(self.contexts.rows.select("context", "n_context", "unlisted"))


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    `weights` has the `key`, the count `n` and the `gain` of every training token, retained context and listed
    sequence. `log_count` is log10(n + 1) for a single token, and otherwise 0.
    """

    weights: Counted
    n_tokens: int
    n_distinct: int
    levels: Sequence[Level]

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return one row per document with its id, `n_tokens`, `n_known`, `base_score` and `score`.

        Both scores are log10 probabilities of the whole text: `base_score` uses only the root and `score` the full tree.
        A null text is treated as empty, and an empty text has only the end token. Rows with null or duplicate ids are
        scored normally. Other columns are ignored, and empty input gives an empty result.

        The weights of the most frequent tokens and sequences are broadcast, so only rare ones need a join.
        Each bucket returns partial sums per text, which are then aggregated per chunk of texts.
        """
        texts = docs.select(
            col(id_column).cast("long").alias("id"),
            col(text_column).cast("string").alias("text"),
        )
        n_bytes = texts.selectExpr(
            f"nvl(sum(octet_length(text)), 0) + {_BYTES_PER_TEXT} * count(*)"
        ).first()[0]
        n_buckets = 1 + max(
            n_bytes // CHUNK_BYTES, self.weights.count // TOKENS_PER_BUCKET
        )
        keyed_texts = texts.withColumn(
            "row_key", xxhash64("id", "text", monotonically_increasing_id())
        )
        weights = self.weights.rows
        with short_lived_shuffles(docs.sparkSession):
            key_filter = build_key_filter(self.weights)
            is_broadcast = col("n") > find_broadcast_threshold(
                weights.groupBy("n").count(), MAX_SENT_WEIGHTS
            )
        rare_weights = weights.where(~is_broadcast).selectExpr(
            f"pmod(key, {n_buckets}L) AS bucket", "* EXCEPT (n)"
        )
        partial_schema, sum_schema = (
            to_arrow_schema(StructType.fromDDL(ddl))
            for ddl in (_WALK_SCHEMA, _SUM_SCHEMA)
        )
        score_batches = partial(
            _compute_partial_scores,
            partial_schema,
            _broadcast_weights(weights.where(is_broadcast)),
            key_filter,
            len(self.levels),
            n_buckets,
        )
        buckets = (
            keyed_texts.mapInArrow(score_batches, _WALK_SCHEMA)
            .groupBy("bucket")
            .cogroup(rare_weights.groupBy("bucket"))
        )
        sums = buckets.applyInArrow(
            lambda scores, bucket_weights: _look_up_weights(
                sum_schema, scores, bucket_weights
            ),
            _SUM_SCHEMA,
        )
        totals = sums.groupBy("chunk").applyInArrow(
            _sum_weights_by_text, _SCORED_SCHEMA
        )
        base_expr = f"log_counts - n_tokens * {double(math.log10(self.n_tokens + self.n_distinct + 1))}"
        return totals.select(
            col("id").alias(id_column),
            "n_tokens",
            "n_known",
            *named_columns(base_score=base_expr, score=f"{base_expr} + gain"),
        )


def fit_suffix_tree(
    docs: DataFrame,
    config: SuffixTreeConfig = SuffixTreeConfig(),
    text_column: str = "text",
) -> SuffixTree:
    """Fit a suffix tree with one counting pass per sequence length, then prune it.

    A sequence is counted only if both its context and its suffix may be frequent. Null texts are treated as empty,
    and duplicates are counted each time. With no training texts, every token has probability 1.
    """
    texts = docs.select(col(text_column).cast("string").alias("text"))
    with short_lived_shuffles(docs.sparkSession):
        vocabulary = stage(_count_tokens(texts), "vocabulary")
        n_tokens, n_distinct = vocabulary.selectExpr(
            "coalesce(sum(n), 0)", "count(*)"
        ).first()
        levels = _prune(
            _count_sequences(texts, vocabulary, n_tokens, config),
            n_tokens,
            n_distinct,
            config,
        )
        root = vocabulary.selectExpr("*", "0D AS gain", "log10(n + 1) AS log_count")
        gains = (level.gains().withColumn("log_count", lit(0.0)) for level in levels)
        partial_weights = reduce(DataFrame.unionByName, gains, root)
        weights = partial_weights.groupBy("key").agg(
            *named_columns(n="max(n)", gain="sum(gain)", log_count="max(log_count)")
        )
        return SuffixTree(Counted.of(weights, "weights"), n_tokens, n_distinct, levels)


def _count_sequences(
    texts: DataFrame, vocabulary: DataFrame, n_tokens: int, config: SuffixTreeConfig
) -> list[Counted]:
    """Return the frequent sequences of each length. A single token has an empty suffix, whose key is null."""
    tokens = vocabulary.where(col("n") >= config.min_count)
    by_length = [
        Counted(
            tokens.select(
                "*", *named_columns(suffix="bigint(NULL)", n_suffix=f"{n_tokens}L")
            ),
            tokens.count(),
        )
    ]
    filters = []
    n_buckets = 1 + n_tokens // TOKENS_PER_BUCKET
    while len(by_length) <= config.max_depth and by_length[-1].count:
        filters.append(build_key_filter(by_length[-1]))
        extensions = _count_extensions(
            texts, filters, by_length[-1].rows, config.min_count, n_buckets
        )
        by_length.append(Counted.of(extensions, "sequences"))
    for key_filter in filters:
        key_filter.cells.destroy()
    return by_length


def _prune(
    by_length: Sequence[Counted],
    n_tokens: int,
    n_distinct: int,
    config: SuffixTreeConfig,
) -> list[Level]:
    """Return, per length, the contexts that pass the divergence test or are the suffix (`parent`) of a retained one.

    Unlisted successors are pooled into one outcome, so a context with no listed successors cannot diverge. A listed
    successor has probability `mass / n_context` given the context and `suffix_mass / parent_mass` given its parent.
    Both denominators depend only on the context, so they are joined after its successors are aggregated.
    """
    aggregations = named_columns(
        n_successors="count(*)",
        n_listed="sum(n)",
        n_suffixes="sum(n_suffix)",
        log_ratios="sum(n * ln(n / n_suffix))",
        mass="sum(mass)",
        suffix_mass="sum(suffix_mass)",
    )
    n_unlisted = "greatest(n_context - n_listed, 1e-9)"
    expected_unlisted = "greatest((n_parent - n_suffixes) / n_parent * n_context, 1e-9)"
    divergence = f"log_ratios + n_listed * ln(n_parent / n_context) + {n_unlisted} * ln({n_unlisted} / {expected_unlisted})"
    backoff_gain = "log10((1 - mass / n_context) / (1 - suffix_mass / parent_mass))"
    gains = named_columns(
        unlisted=backoff_gain, listed=f"log10(parent_mass / n_context) - {backoff_gain}"
    )
    levels = []
    for depth in reversed(range(1, len(by_length))):
        count_adjustment, total_adjustment = (
            (1, n_distinct + 1) if depth == 1 else (-config.discount, 0)
        )
        masses = named_columns(
            mass=f"n - {double(config.discount)}",
            suffix_mass=f"n_suffix + {double(count_adjustment)}",
        )
        successors = by_length[depth].rows.select("*", *masses)
        parent_columns = named_columns(
            parent="suffix",
            n_parent="n_suffix",
            parent_mass=f"n_suffix + {total_adjustment}",
        )
        contexts = by_length[depth - 1].rows.select(
            *named_columns(context="key", n_context="n"), *parent_columns
        )
        nodes = (
            successors.groupBy("context").agg(*aggregations).join(contexts, "context")
        )
        is_retained = f"2 * ({divergence}) > {double(config.penalty * math.log(n_tokens))} * n_successors"
        if levels:
            parents = (
                levels[0]
                .contexts.rows.selectExpr("parent AS context", "true AS is_parent")
                .distinct()
            )
            nodes = nodes.join(parents, "context", "left")
            is_retained = f"{is_retained} OR is_parent"
        retained = nodes.where(is_retained).select(
            "context", "parent", "n_context", *gains
        )
        levels.insert(0, Level(Counted.of(retained, "contexts"), successors))
    return levels


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token keys, with a boundary token at both ends of each text, and the per-text offsets."""
    words = Words.of(texts)
    offsets = lengths_to_offsets(words.counts + 2)
    tokens = np.full(offsets[-1], BOUNDARY, np.int64)
    tokens[concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes().view(
        np.int64
    )
    return tokens, offsets


def _encode_positions(offsets: np.ndarray) -> np.ndarray:
    """Encode token positions with the text index in the upper 32 bits, so positions in different texts are never adjacent."""
    return (offsets_to_row_indices(offsets) << _HALF_BITS) + np.arange(offsets[-1])


def _find_extensions(
    ends: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the end position, context key and suffix key of each sequence formed by two consecutive shorter ones."""
    indices = np.flatnonzero(np.diff(ends) == 1)
    return ends[indices + 1], keys[indices], keys[indices + 1]


def _hash_sequences(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return mix64(
        mix64(contexts.view(np.uint64) + GOLDEN) + suffixes.view(np.uint64)
    ).view(np.int64)


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return the count of each token as `key, n`."""

    def iter_target_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_batches(batches):
            tokens, offsets = _tokenise(batch["text"])
            yield np.delete(tokens, offsets[:-1])

    partial_counts = texts.mapInArrow(
        lambda batches: count_keys(iter_target_tokens(batches)), "key long, n long"
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def _count_extensions(
    texts: DataFrame,
    filters: Sequence[KeyFilter],
    sequences: DataFrame,
    min_count: int,
    n_buckets: int,
) -> DataFrame:
    """Count the frequent sequences that are one token longer than `sequences`, given a filter for each shorter length.

    Sequences are bucketed by suffix, so each is counted and joined to its suffix's count within the same bucket.
    """
    n_salts_expr = (
        f"least(ceil(n * {_PARTS_PER_BUCKET} / {TOKENS_PER_BUCKET}), {n_buckets})"
    )
    suffix_counts = sequences.selectExpr("key", "n", f"{n_salts_expr} AS spread")
    hot_suffixes = (
        suffix_counts.where("spread > 1")
        .orderBy(desc("n"))
        .limit(MAX_SALTED_KEYS)
        .toArrow()
    )

    def iter_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_batches(batches):
            keys, offsets = _tokenise(batch["text"])
            ends = _encode_positions(offsets)
            for key_filter in filters:
                mask = key_filter.admits(keys)
                ends, *parts = _find_extensions(ends[mask], keys[mask])
                keys = _hash_sequences(*parts)
            yield np.stack(parts)

    def find_frequent_sequences(bucket: pa.Table, suffix_lookup: pa.Table) -> pa.Table:
        contexts, suffixes, counts = (
            _flatten_to_numpy(bucket[name])
            for name in ("contexts", "suffixes", "counts")
        )
        keys = _hash_sequences(contexts, suffixes)
        order = np.argsort(keys)
        starts = find_run_offsets(keys[order])[:-1]
        totals = np.zeros(len(keys), np.int64)
        totals[order[starts]] = np.add.reduceat(counts[order], starts, dtype=np.int64)
        frequent = np.flatnonzero(totals >= max(min_count, 1))
        frequent = frequent[np.argsort(suffixes[frequent])]
        n_suffix = suffix_lookup["n"].take(
            pc.index_in(suffixes[frequent], suffix_lookup["key"])
        )
        parts = {"context": contexts[frequent], "suffix": suffixes[frequent]}
        return pa.table(
            {
                "key": keys[frequent],
                "n": totals[frequent],
                **parts,
                "n_suffix": n_suffix,
            }
        )

    pairs = texts.mapInArrow(
        lambda batches: _count_pairs(iter_candidates(batches), hot_suffixes, n_buckets),
        _CANDIDATE_SCHEMA,
    )
    replicated = suffix_counts.selectExpr(
        "key", "n", "explode(sequence(0, spread - 1)) AS salt"
    )
    bucketed = replicated.selectExpr(
        f"pmod(shiftright(key, 1) + salt, {n_buckets}L) AS bucket", "key", "n"
    )
    return (
        pairs.groupBy("bucket")
        .cogroup(bucketed.groupBy("bucket"))
        .applyInArrow(find_frequent_sequences, _SEQUENCE_SCHEMA)
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _to_list_arrays(
    offsets: Sequence[int], **columns: np.ndarray | pa.Array
) -> dict[str, pa.Array]:
    return {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }


def _make_null_padded_batch(
    schema: pa.Schema, n_rows: int, **columns: Sequence
) -> pa.RecordBatch:
    """Build a record batch with `schema`, filling fields missing from `columns` with nulls."""
    return pa.record_batch(
        {name: columns.get(name, pa.nulls(n_rows)) for name in schema.names}
    ).cast(schema)


def _count_pairs(
    chunks: Iterable[np.ndarray], hot_suffixes: pa.Table, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of (context, suffix) pairs per bucket, clustered by suffix to improve shuffle compression.

    Each of the `hot_suffixes` is salted across `spread` buckets.
    """
    index = pd.Index(hot_suffixes["key"].to_numpy())
    n_salts = np.append(hot_suffixes["spread"].to_numpy(), 1)

    def assign_buckets(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        return (
            (suffixes >> 1) + contexts % n_salts[index.get_indexer(suffixes)]
        ) % n_buckets

    def flush_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        contexts, suffixes = np.concatenate(buffer, axis=1)
        buffer.clear()
        buckets = assign_buckets(contexts, suffixes)
        sort_keys = buckets
        for part in (suffixes, contexts):
            sort_keys = (sort_keys << _ORDER_BITS) | (part & ((1 << _ORDER_BITS) - 1))
        order = np.argsort(sort_keys)
        run_offsets = find_run_offsets(contexts[order], suffixes[order])
        first_indices = order[run_offsets[:-1]]
        counts = np.diff(run_offsets).astype(np.int32)
        offsets = find_run_offsets(buckets[first_indices])
        list_columns = _to_list_arrays(
            offsets,
            contexts=contexts[first_indices],
            suffixes=suffixes[first_indices],
            counts=counts,
        )
        return pa.record_batch(
            {"bucket": buckets[first_indices[offsets[:-1]]], **list_columns}
        )

    buffers = [[] for _ in range(_TURNS)]
    n_pending = 0
    for chunk in chunks:
        buffer_ids = assign_buckets(*chunk) % _TURNS
        for buffer_id in np.flatnonzero(np.bincount(buffer_ids)):
            buffers[buffer_id].append(chunk.compress(buffer_ids == buffer_id, axis=1))
        n_pending += chunk.size
        if n_pending >= MAX_PENDING_KEYS:
            yield from map(flush_counts, filter(None, buffers))
            n_pending = 0
    yield from map(flush_counts, filter(None, buffers))


def _find_occurrences(
    tokens: np.ndarray, offsets: np.ndarray, weighted: KeyFilter, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and key of each sequence of up to `depth` + 1 tokens that may have a weight, sorted by text.

    A text's two boundary tokens count as one occurrence: the start contributes the context gain and the end the count.
    """
    ends, keys = _encode_positions(offsets), tokens
    occurrences = [np.delete([ends, keys], offsets[:-1], axis=1)]
    for _ in range(depth):
        ends, *parts = _find_extensions(ends, keys)
        keys = _hash_sequences(*parts)
        mask = weighted.admits(keys)
        occurrences.append([ends[mask], keys[mask]])
    ends, keys = np.concatenate(occurrences, axis=1)
    order = np.argsort(ends >> _HALF_BITS, kind="stable")
    return ends[order] >> _HALF_BITS, keys[order]


def _broadcast_weights(weights: DataFrame) -> Broadcast:
    """Broadcast keys, log counts and gains as arrays for zero-copy access. A trailing 0 is the weight of missing keys."""
    table = weights.select("key", "log_count", "gain").toArrow()
    values = (np.append(table[name].to_numpy(), 0) for name in ("log_count", "gain"))
    return weights.sparkSession.sparkContext.broadcast(
        (table["key"].to_numpy(), *values)
    )


def _compute_partial_scores(
    schema: pa.Schema,
    sent: Broadcast,
    weighted: KeyFilter,
    depth: int,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score each chunk of texts with the broadcast weights (`sent`) and emit lookup requests for the remaining keys.

    Each chunk yields a summary row with its `ids` and partial sums, plus one row of `keys` per bucket to look up.
    The `texts` and `known_texts` lists hold text indices within the chunk.
    """
    # A reused worker's memory pool still holds buffers freed after counting earlier buckets.
    pa.default_memory_pool().release_unused()
    broadcast_keys, log_counts, gains = sent.value
    index = pd.Index(broadcast_keys, copy=False)

    def score_slice(rows: pa.RecordBatch, row_slice: slice) -> tuple[np.ndarray, ...]:
        tokens, token_offsets = _tokenise(rows["text"][row_slice])
        texts, keys = _find_occurrences(tokens, token_offsets, weighted, depth)
        weight_indices = index.get_indexer(keys)
        offsets = np.searchsorted(texts, np.arange(len(token_offsets)))
        is_rare = weight_indices < 0
        is_rare[is_rare] = weighted.admits(keys[is_rare])
        key_log_counts = log_counts[weight_indices]
        sums = (
            np.add.reduceat(values, offsets[:-1])
            for values in (key_log_counts > 0, key_log_counts, gains[weight_indices])
        )
        return (
            keys[is_rare],
            (texts[is_rare] + row_slice.start).astype(np.int32),
            np.diff(token_offsets) - 1,
            *sums,
        )

    for rows in (
        batch[chunk]
        for batch in filter(len, batches)
        for chunk in slice_by_bytes(batch["text"], CHUNK_BYTES)
    ):
        slice_results = [
            score_slice(rows, row_slice) for row_slice in slice_by_bytes(rows["text"])
        ]
        keys, texts, n_tokens, n_known, log_sums, gain = map(
            np.concatenate, zip(*slice_results)
        )
        chunk, all_texts = rows["row_key"].to_numpy().sum(), np.arange(len(rows))
        buckets = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        offsets = find_run_offsets(buckets[order])
        bucket_ids = buckets[order[offsets[:-1]]]
        requests = _to_list_arrays(offsets, keys=keys[order], texts=texts[order])
        yield _make_null_padded_batch(
            schema,
            len(bucket_ids),
            bucket=bucket_ids,
            chunk=np.full(len(bucket_ids), chunk),
            **requests,
        )
        summary = _to_list_arrays(
            [0, len(rows)],
            texts=all_texts,
            gain=gain,
            known_texts=all_texts,
            n_known=n_known,
            log_counts=log_sums,
        )
        summary |= _to_list_arrays([0, len(rows)], ids=rows["id"], n_tokens=n_tokens)
        yield _make_null_padded_batch(
            schema,
            1,
            bucket=[chunk % n_buckets],
            chunk=[chunk],
            n_buckets=[len(bucket_ids)],
            **summary,
        )


def _look_up_weights(
    schema: pa.Schema, partial_scores: pa.Table, weights: pa.Table
) -> pa.Table:
    """Replace the `keys` of one bucket with per-text sums of their weights. Rows without keys pass through."""
    requests, passthrough = (
        partial_scores.filter(predicate(partial_scores["keys"]))
        for predicate in (pc.is_valid, pc.is_null)
    )
    indices = pd.Index(weights["key"].to_numpy()).get_indexer(
        _flatten_to_numpy(requests["keys"])
    )
    rows = offsets_to_row_indices(
        lengths_to_offsets(pc.list_value_length(requests["keys"]).to_numpy())
    )
    rows, texts, indices = (
        values[indices >= 0]
        for values in (rows, _flatten_to_numpy(requests["texts"]), indices)
    )
    log_counts, gains = (
        weights[name].to_numpy()[indices] for name in ("log_count", "gain")
    )

    def sum_by_text(
        index_column: str, mask: np.ndarray, **columns: np.ndarray
    ) -> dict[str, pa.Array]:
        starts = find_run_offsets(rows[mask], texts[mask])[:-1]
        sums = {
            column: np.add.reduceat(values[mask], starts)
            for column, values in columns.items()
        }
        offsets = np.searchsorted(rows[mask][starts], np.arange(len(requests) + 1))
        return _to_list_arrays(offsets, **{index_column: texts[mask][starts]}, **sums)

    unigram_sums = sum_by_text(
        "known_texts", log_counts > 0, n_known=log_counts > 0, log_counts=log_counts
    )
    gain_sums = sum_by_text("texts", gains != 0, gain=gains)
    results = _make_null_padded_batch(
        schema,
        len(requests),
        chunk=requests["chunk"].to_numpy(),
        **unigram_sums,
        **gain_sums,
    )
    return pa.concat_tables(
        [pa.table(results), passthrough.select(schema.names).cast(schema)]
    )


def _sum_weights_by_text(chunk: pa.Table) -> pa.Table:
    """Aggregate a chunk's partial sums into one row per text."""
    summary = chunk.filter(pc.is_valid(chunk["ids"]))
    if summary["n_buckets"].to_pylist() != [len(chunk) - 1]:
        raise RuntimeError(
            "a repeated task read the documents in another order; checkpoint them before scoring"
        )
    ids = pc.list_flatten(summary["ids"])

    def sum_column(name: str, texts: str, dtype: type) -> np.ndarray:
        return np.bincount(
            _flatten_to_numpy(chunk[texts]), _flatten_to_numpy(chunk[name]), len(ids)
        ).astype(dtype)

    return pa.table(
        {
            "id": ids,
            "n_tokens": _flatten_to_numpy(summary["n_tokens"]),
            "n_known": sum_column("n_known", "known_texts", np.int64),
            "log_counts": sum_column("log_counts", "known_texts", float),
            "gain": sum_column("gain", "texts", float),
        }
    )
