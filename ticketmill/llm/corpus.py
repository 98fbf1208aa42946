"""Corpus table access, and the settings shared by the queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from ticketmill.llm.bpe import BytePairCodec
from ticketmill.llm.mixing import Mixture, Tier
from ticketmill.llm.quality import QualityModel, train_quality_model

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# With Spark's default, a single batch of long texts can use much of a Python worker's memory.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

MIN_QUALITY = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Documents have no domain column, so derive it from the source. Unlisted sources default to web.
DOMAIN_EXPR = """CASE WHEN source IN ('src1', 'src2', 'src3') THEN 'books'
    WHEN source IN ('src4', 'src5') THEN 'science'
    WHEN source IN ('src6', 'src7', 'src8', 'src9') THEN 'news' ELSE 'web' END"""
TRAINING_MIXTURE = Mixture(
    tiers=(
        Tier(DOMAIN_EXPR, {"web": 0.5, "books": 0.2, "news": 0.15, "science": 0.15}),
        Tier(
            "lang", {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}, default_weight=0.05
        ),
        Tier("source"),
    ),
    corpus_share=0.8,
    max_epochs=2,
)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets it. Does not affect results."""
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet`: `documents`, `labels`, `embeddings`, `pages` or `conversations`."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def is_quality_holdout() -> Column:
    """Return whether a document is in the 20% holdout whose labels are excluded from quality model training."""
    return in_fold(0, 5)


def train_corpus_quality_model(docs_df: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on `docs_df` using the non-holdout labels in `data_dir`."""
    return train_quality_model(
        docs_df,
        read_table(docs_df.sparkSession, data_dir, "labels").filter(
            ~is_quality_holdout()
        ),
    )


def load_multilingual_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the `RANK_FILE` vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return BytePairCodec.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
