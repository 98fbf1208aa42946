"""Queries that run each corpus operator on a full table in a data directory and return easily comparable results."""

import hashlib
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from ticketmill.llm.chat import render_speaker_perspectives
from ticketmill.llm.corpus import (
    DOMAIN_EXPR,
    MIN_QUALITY,
    TRAINING_MIXTURE,
    is_quality_holdout,
    in_fold,
    load_multilingual_codec,
    train_corpus_quality_model,
    read_table,
)
from ticketmill.llm.embedding_dedup import find_near_duplicate_vectors
from ticketmill.llm.identifiers import IDENTIFIER_KINDS
from ticketmill.llm.mixing import mix_sources
from ticketmill.llm.sanitising import sanitise
from ticketmill.llm.search import to_fixed_point, find_top_inner_products
from ticketmill.llm.suffix_tree import fit_suffix_tree
from ticketmill.llm.text_dedup import find_near_duplicate_groups
from ticketmill.llm.warc import (
    pages_to_chunks,
    parse_page_id,
    read_archives,
    write_archives,
    read_manifest,
)
from ticketmill.session import scratch_folder


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. `held_out` documents are excluded from training."""
    docs_df = read_table(spark, data_dir, "documents")
    score = train_corpus_quality_model(docs_df, data_dir).score(col("text"))
    scored_df = docs_df.select(
        "doc_id", is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document identifier counts by kind, a digest of their spans, and all spans, including sensitive terms."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(
            _format_spans(
                filter_spans_by_kind(*IDENTIFIER_KINDS), "kind", "start", "end"
            ),
            256,
        ).alias("base_sha256"),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render one training sample per conversation and participant, with loss masks as `start:end` lists."""
    samples_df = render_speaker_perspectives(
        read_table(spark, data_dir, "conversations")
    )
    n_loss_chars = aggregate(
        "loss_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    spans = _format_spans(col("loss_spans"), "start", "end")
    return samples_df.withColumns({"n_loss_chars": n_loss_chars, "loss_spans": spans})


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and suffix tree models trained on six of seven folds."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 7)
    tree = fit_suffix_tree(docs_df.filter(~is_held_out))
    train_tokens = lit(tree.n_tokens).cast("long").alias("train_tokens")
    return tree.score(docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of neighbours with cosine similarity of at least 0.9, and its connected component."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, a digest of its token ids, and a digest of the decoded bytes."""

    @arrow_udf("string")
    def ids_sha256(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ],
            pa.string(),
        )

    codec = load_multilingual_codec()
    encoded_df = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.encode(col("text")).alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        sha2(codec.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and return one row per record.

    A response's size and digest are computed from the chunks that were read; a revisit's come from its headers.
    """
    archive_dir = scratch_folder(spark, "archives")
    write_archives(
        pages_to_chunks(read_table(spark, data_dir, "pages"), datetime.now(UTC)),
        archive_dir,
    )
    records_df = read_archives(read_manifest(spark, archive_dir)).filter("is_last")
    return records_df.select(
        parse_page_id(col("record_id")).alias("page_id"),
        expr(
            "IF(record_type = 'revisit', payload_bytes, running_bytes) AS payload_bytes"
        ),
        expr(
            "substring_index(IF(record_type = 'revisit', payload_digest, running_digest), ':', -1) payload_digest"
        ),
        "record_type",
        parse_page_id(col("refers_to")).alias("refers_to"),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose five-word shingles have Jaccard similarity >= 0.75."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled for the training mixture, with one row per epoch in which each appears."""
    sampled_df = mix_sources(read_table(spark, data_dir, "documents"), TRAINING_MIXTURE)
    n_tokens_expr = f"bigint(greatest({TRAINING_MIXTURE.tokens}, 1)) AS n_tokens"
    return sampled_df.selectExpr(
        "doc_id", "epoch", f"{DOMAIN_EXPR} AS domain", "lang", "source", n_tokens_expr
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each vector whose id is divisible by 50.

    Embeddings are first quantised to fixed point with a scale of 256.
    """
    vectors_df = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", to_fixed_point(col("embedding"), 256)
    )
    return find_top_inner_products(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with colons between each span's fields."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
