"""Convert raw documents to token ids: filter by quality, drop near-duplicates, redact PII, mix sources and encode.

Every stage takes `(spark, docs, sf_dir)` and processes all rows of `docs`. Columns outside the `documents` schema are
dropped, regardless of name. Texts are never truncated, and an empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from ticketmill.llm.corpus import (
    DOCUMENT_COLUMNS,
    MIN_QUALITY,
    TRAINING_MIXTURE,
    load_multilingual_codec,
    train_corpus_quality_model,
    read_table,
    limit_arrow_batch_size,
)
from ticketmill.llm.mixing import mix_sources
from ticketmill.llm.sanitising import sanitise
from ticketmill.llm.text_dedup import drop_near_duplicates
from ticketmill.session import build_session, stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`.

    The score depends only on the text, with null treated as empty, so duplicate rows are kept or dropped together.
    If there are no labels, all rows are kept.
    """
    docs = _select_document_columns(spark, docs)
    return docs.filter(
        train_corpus_quality_model(docs, sf_dir).score(col("text")) >= MIN_QUALITY
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping exactly one row with the smallest id from each near-duplicate cluster.

    Null and empty texts never match other documents, and rows with a null id are kept.
    """
    return drop_near_duplicates(_select_document_columns(spark, docs))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and terms that reveal them, and recompute `n_chars` for modified texts.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    sanitised = sanitise(_select_document_columns(spark, docs))
    return sanitised.withColumn(
        "n_chars", expr("IF(size(spans) > 0, length(text), n_chars)")
    ).drop("spans")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the training mixture. A document from an upsampled source appears once per epoch that includes it.

    A null language or source forms its own group, and a null or empty text counts as one token. Within a source, rows
    with the same id (including null) are sampled together.
    """
    return mix_sources(_select_document_columns(spark, docs), TRAINING_MIXTURE).drop(
        "epoch"
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute `token_ids` and `n_tokens` for every row, including duplicates. A null or empty text has no tokens."""
    token_ids = load_multilingual_codec().encode(col("text")).alias("token_ids")
    encoded = _select_document_columns(spark, docs).select(
        "doc_id", "lang", "source", token_ids
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_copy),
    ("pii", remove_personal_data),
    ("mixing", mix_to_target_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, staging each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in PIPELINE_STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    limit_arrow_batch_size(spark)
    return docs.select(*DOCUMENT_COLUMNS)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
