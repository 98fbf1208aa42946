"""Tests for the probabilistic suffix tree."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_corpus,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, column_by_key, records, shuffled_rows
from ticketmill.llm import key_filter, staging, suffix_tree
from ticketmill.llm.queries import language_model_scores
from ticketmill.llm.suffix_tree import SuffixTreeConfig, fit_suffix_tree

END = None


class ReferenceSuffixTree:
    """Dictionary-based reference implementation that processes one token at a time."""

    def __init__(self, texts, growth):
        self.growth = growth
        self.successors = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.successors[history[start:]][token] += 1
        divergent_contexts = [
            context for context in self.successors if context and self.diverges(context)
        ]
        self.retained = {
            context[start:]
            for context in divergent_contexts
            for start in range(len(context))
        }

    def events(self, text):
        tokens = (END, *split_words(text), END)
        return [
            (tokens[max(i - self.growth.max_depth, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def listed(self, context):
        return [
            token
            for token, count in self.successors[context].items()
            if count >= self.growth.min_count
        ]

    def diverges(self, context):
        counts = self.successors[context]
        suffix_counts = self.successors[context[1:]]
        frequent_tokens = self.listed(context)
        cells = [(counts[token], suffix_counts[token]) for token in frequent_tokens]
        cells.append(
            (
                counts.total() - sum(a for a, _ in cells),
                suffix_counts.total() - sum(b for _, b in cells),
            )
        )
        g_statistic = 2 * sum(
            a * math.log(a / counts.total() / (b / suffix_counts.total()))
            for a, b in cells
            if a
        )
        return g_statistic > self.growth.penalty * math.log(
            self.successors[()].total()
        ) * max(len(frequent_tokens), 1)

    def chance(self, context, token):
        counts = self.successors.get(context)
        if not context:
            return (counts[token] + 1) / (counts.total() + len(counts) + 1)
        if context not in self.retained:
            return self.chance(context[1:], token)
        discounted_probs = {
            successor: (counts[successor] - self.growth.discount) / counts.total()
            for successor in self.listed(context)
        }
        backoff_weight = (1 - sum(discounted_probs.values())) / (
            1
            - sum(self.chance(context[1:], successor) for successor in discounted_probs)
        )
        return discounted_probs.get(
            token, backoff_weight * self.chance(context[1:], token)
        )

    def score(self, text):
        return sum(math.log10(self.chance(*event)) for event in self.events(text))


def phrases(seed):
    rng = random.Random(seed)
    choices = [
        "red fox runs fast",
        "old fox runs slowly",
        "Red fox sleeps",
        "a",
        "b",
        "c",
        f"rare{rng.random()}",
    ]
    return " ".join(rng.choices(choices, k=rng.randrange(12)))


@pytest.mark.parametrize(
    "growth",
    [SuffixTreeConfig(), SuffixTreeConfig(max_depth=2, min_count=40, penalty=0.1)],
)
def test_scores_match_reference_tree(spark, many_partitions, growth):
    train_texts = [phrases(i) for i in range(300)]
    texts = [*map(phrases, range(280, 340)), *EDGE_CASE_TEXTS]
    tree = fit_suffix_tree(documents(spark, train_texts), growth)
    reference = ReferenceSuffixTree(train_texts, growth)
    scores = column_by_key(tree.score(documents(spark, texts)), "score", "doc_id")
    assert scores == pytest.approx(dict(enumerate(map(reference.score, texts))))
    contexts_per_depth = Counter(map(len, reference.retained))
    assert [level.n_contexts for level in tree.levels] == [
        contexts_per_depth[depth + 1] for depth in range(growth.max_depth)
    ]
    assert len(contexts_per_depth) == growth.max_depth
    for context in reference.retained:
        assert sum(
            reference.chance(context, token)
            for token in [*reference.successors[()], "unseen"]
        ) == pytest.approx(1)


def test_rare_context_is_retained_among_millions_of_tokens(spark):
    train_texts = ["a " * 10_000] * 310 + ["red fox"] * 3
    tree = fit_suffix_tree(documents(spark, train_texts), SuffixTreeConfig(max_depth=1))
    assert tree.n_tokens > 3_000_000
    expected = math.log10(2.25 / len(train_texts)) + 2 * math.log10(2.25 / 3)
    assert tree.score(documents(spark, ["red fox"])).first()["score"] == pytest.approx(
        expected
    )


def test_scores_match_reference_when_tree_is_too_large_to_broadcast(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "MAX_SENT_WEIGHTS", 5)
    monkeypatch.setattr(key_filter, "MAX_CELLS", 1)
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 0)
    train_texts = [phrases(i) for i in range(300)]
    texts = [*map(phrases, range(280, 340)), *EDGE_CASE_TEXTS]
    docs = documents(spark, texts)
    reference = ReferenceSuffixTree(train_texts, SuffixTreeConfig())
    scored = fit_suffix_tree(documents(spark, train_texts)).score(docs.union(docs))
    known_counts = [
        sum(token in reference.successors[()] for _, token in reference.events(text))
        for text in texts
    ]
    expected = [
        {
            "doc_id": doc_id,
            "n_known": known_counts[doc_id],
            "score": reference.score(text),
        }
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(scored.select("doc_id", "n_known", "score"), expected * 2)


def test_scores_match_reference_with_many_buckets_and_chunks(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "MAX_SENT_WEIGHTS", 5)
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_BUCKET", 70)
    monkeypatch.setattr(suffix_tree, "CHUNK_BYTES", 300)
    train_texts = [phrases(i) for i in range(300)]
    texts = [*map(phrases, range(280, 340)), None, "", "unseen"]
    docs = documents(spark, texts)
    reference = ReferenceSuffixTree(train_texts, SuffixTreeConfig())
    scored = fit_suffix_tree(documents(spark, train_texts)).score(docs.union(docs))
    expected = [
        {"doc_id": doc_id, "score": reference.score(text)}
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(scored.select("doc_id", "score"), expected * 2)


def test_does_not_shuffle_one_row_per_token(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "MAX_SENT_WEIGHTS", 5)
    rng = random.Random(0)
    docs = documents(
        spark,
        [" ".join(f"w{rng.randrange(1000)}" for _ in range(500)) for _ in range(200)],
    )
    with shuffled_rows(spark) as rows_per_stage:
        assert (
            sum(row["n_known"] for row in records(fit_suffix_tree(docs).score(docs)))
            == 100_200
        )
    assert 0 < max(rows_per_stage) < 10_000


def test_tree_tables_are_not_broadcast(spark, monkeypatch):
    broadcast_dfs = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    tree = fit_suffix_tree(
        documents(spark, [phrases(i) for i in range(300)]),
        SuffixTreeConfig(max_depth=1),
    )
    assert tree.levels[0].n_contexts
    assert sum(df.count() for df in broadcast_dfs) == 0


def test_task_closures_do_not_capture_filters_or_weights(spark, monkeypatch):
    docs = documents(spark, [" ".join(f"w{i}" for i in range(70_000))] * 3)
    closure_sizes = []
    original_map_in_arrow = type(docs).mapInArrow

    def record_closure_size(df, func, schema):
        closure_sizes.append(len(cloudpickle.dumps(func)))
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", record_closure_size)
    scored = fit_suffix_tree(docs, SuffixTreeConfig(max_depth=1)).score(docs)
    assert [row["n_known"] for row in records(scored)] == [70_001] * 3
    assert max(closure_sizes) < 100_000


def test_multi_block_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(key_filter, "CELLS_PER_BLOCK", 16)
    inserted_keys, absent_keys = np.random.default_rng(0).integers(
        -(2**63), 2**63, (2, 1000)
    )
    keys_df = table(spark, [(key,) for key in inserted_keys.tolist()], "key long")
    membership_filter = key_filter.build_key_filter(
        staging.Counted(keys_df, len(inserted_keys))
    )
    assert membership_filter.admits(inserted_keys).all()
    assert membership_filter.admits(absent_keys).mean() < 0.05


def test_retains_only_predictive_contexts(spark):
    held_out_docs = documents(spark, [phrases(-i) for i in range(1, 100)])
    tree = fit_suffix_tree(documents(spark, [phrases(i + 0.5) for i in range(300)]))
    score, base_score = (
        tree.score(held_out_docs).selectExpr("sum(score)", "sum(base_score)").first()
    )
    assert score > 0.8 * base_score
    noise_tree = fit_suffix_tree(
        documents(spark, [generate_text(i, 200, 8) for i in range(100)])
    )
    assert not any(level.n_contexts for level in noise_tree.levels)


def test_preserves_rows_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "x y"),
        (None, "y y z"),
        (1, "x q"),
        (1, "x q"),
        (1, "z"),
        (2, None),
        (2, ""),
    ]
    docs = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    reference = ReferenceSuffixTree([text for _, text in rows], SuffixTreeConfig())
    expected = [
        {
            "doc_id": doc_id,
            "n_known": len(split_words(text)) + 1,
            "score": reference.score(text),
        }
        for doc_id, text in rows
    ]
    assert_same_rows(
        fit_suffix_tree(docs).score(docs).select("doc_id", "n_known", "score"), expected
    )


def test_empty_training_set_gives_no_known_tokens(spark):
    scored = fit_suffix_tree(documents(spark, [])).score(documents(spark, ["a b"]))
    assert records(scored) == [
        {"doc_id": 0, "n_tokens": 3, "n_known": 0, "base_score": 0, "score": 0}
    ]


def test_query_counts_the_training_fold_only(spark, corpus_dir):
    tokens_by_doc = {
        row["doc_id"]: [*split_words(row["text"]), END]
        for row in read_corpus(corpus_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    expected = [
        {
            "doc_id": doc_id,
            "held_out": doc_id in held_out_ids,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
            "is_probability": True,
        }
        for doc_id, tokens in tokens_by_doc.items()
    ]
    result = language_model_scores(spark, corpus_dir)
    assert_same_rows(
        result.selectExpr(
            "* EXCEPT (score)", "score BETWEEN -1e9 AND 0 AS is_probability"
        ),
        expected,
    )
