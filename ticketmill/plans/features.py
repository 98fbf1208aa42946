"""Queries that build, encode and split training examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unwrap_udt

from ticketmill.functions.tickets import is_complete
from ticketmill.jobs.features import build_features, refresh_examples, write_split
from ticketmill.jobs.ingest import load
from ticketmill.operators.encoding import (
    Scaler,
    encode,
    learn_vocabulary,
    with_feature_vector,
)
from ticketmill.operators.examples import DAYS_SPEC, EXAMPLE_KEY, examples, explode_tags
from ticketmill.operators.ordinals import with_contiguous_folds
from ticketmill.operators.splits import train_test_split, with_validation_batches
from ticketmill.plans.inputs import copy_store_to_scratch, new_ticket_tags
from ticketmill.session import materialize, scratch_folder
from ticketmill.sources.dataset import read_table
from ticketmill.sources.tables import Table
from ticketmill.sources.ticket_table import read_tickets


def ticket_features_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the stored tickets: one encoded row per tag, labelled with hours to resolution."""
    store_df = read_tickets(spark, f"{data_dir}/ticket_store.parquet")
    return build_features(store_df, scratch_folder(spark, "features")).features.read()


def ticket_features_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the full export: encoded categories and the reopen count, labelled with whole days."""
    dump_df = read_table(spark, data_dir, "ticket_dump")
    return build_features(
        dump_df, scratch_folder(spark, "features"), DAYS_SPEC
    ).features.read()


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours feature table as a sparse matrix: one row per non-zero entry, with its label."""
    vectors_df = with_feature_vector(ticket_features_hours(spark, data_dir))
    # MLlib stores mostly non-zero vectors in dense format, where size and indices are null.
    return (
        vectors_df.withColumn("vector", unwrap_udt("features"))
        .selectExpr("*", "posexplode(vector.values) AS (entry, value)")
        .filter("value <> 0")
        .selectExpr(
            *EXAMPLE_KEY,
            "coalesce(vector.size, size(vector.values)) AS n_features",
            "coalesce(vector.indices[entry], entry) AS feature_index",
            "value",
            "duration AS label",
        )
    )


def explode_ticket_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the full export into one row per problem tag, for both open and completed tickets."""
    tags_df = explode_tags(
        read_table(spark, data_dir, "ticket_dump").filter(is_complete(["type"]))
    )
    return tags_df.selectExpr(
        "row_id", "type_pos", "type", "ticket_id", "district", "state"
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the one-hot encoding vocabulary and return each category's feature name, index and frequency."""
    return learn_vocabulary(examples(read_table(spark, data_dir, "ticket_store")))


def encode_new_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode extract rows with the vocabulary saved from the stored tickets; unseen categories set no indicator."""
    vocabulary_path = scratch_folder(spark, "vocabulary")
    Table(spark, vocabulary_path).replace(category_vocabulary(spark, data_dir))
    return encode(
        new_ticket_tags(spark, data_dir), Table(spark, vocabulary_path).read()
    ).drop("district", "province")


def standard_scale_reopens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the examples' reopen counts to zero mean and unit variance."""
    examples_df = examples(read_table(spark, data_dir, "ticket_dump"), DAYS_SPEC)
    reopen_counts_df = materialize(
        examples_df.selectExpr("row_id", "type_pos", "count_reopen")
    )
    return Scaler.learn(reopen_counts_df, "count_reopen").apply(reopen_counts_df)


def preprocess_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and scale the training and test sets, fitting the vocabulary and scaler on the training set only."""
    split = train_test_split(
        materialize(
            examples(read_table(spark, data_dir, "ticket_dump"), DAYS_SPEC).drop(
                "duration"
            )
        )
    )
    encoded_df = encode(split.rows, learn_vocabulary(split.train)).drop("n_indicators")
    return Scaler.learn(split.train, "count_reopen").apply(encoded_df)


def split_tickets_for_testing(
    spark: SparkSession, data_dir: str, share: float = 0.3, seed: int = 2023
) -> DataFrame:
    """Split the examples into training and test sets of exact size, with no ticket in both."""
    examples_df = examples(read_table(spark, data_dir, "ticket_store")).selectExpr(
        *EXAMPLE_KEY, "type"
    )
    return write_split(examples_df, scratch_folder(spark, "split"), share, seed).read()


def validation_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the full export's examples, hold out 10% for validation and divide both sets into batches of 32."""
    examples_df = examples(
        read_table(spark, data_dir, "ticket_dump"), DAYS_SPEC
    ).selectExpr("row_id", "type_pos", "type")
    return with_validation_batches(materialize(examples_df), ["row_id", "type_pos"])


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the examples from 0 in key order and assign them to five contiguous folds."""
    keys_df = examples(read_table(spark, data_dir, "ticket_store")).selectExpr(
        *EXAMPLE_KEY
    )
    return with_contiguous_folds(materialize(keys_df), EXAMPLE_KEY)


def incremental_example_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracts, refresh the example table and return the resulting inserts, updates and deletes."""
    ticket_table = copy_store_to_scratch(spark, data_dir)
    examples_path = scratch_folder(spark, "examples")
    refresh_examples(ticket_table, examples_path)
    load(ticket_table, read_table(spark, data_dir, "ticket_deltas"))
    return refresh_examples(ticket_table, examples_path)
