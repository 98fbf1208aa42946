"""Jobs that build and refresh the feature and training example tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators.encoding import encode, learn_vocabulary
from ticketmill.operators.examples import (
    EXAMPLE_KEY,
    HOURS_SPEC,
    STAGE_COUNTS,
    ExampleSpec,
    diff_examples,
    examples,
    examples_from_labelled,
    explode_tags,
    label_tickets,
)
from ticketmill.operators.splits import train_test_split
from ticketmill.schema import TICKET_FIELDS, require_columns
from ticketmill.session import materialize, observe_metrics
from ticketmill.sources.keyed import KeyedTable
from ticketmill.sources.tables import OutcomePartitionedTable, Table
from ticketmill.sources.ticket_table import TicketTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureTables:
    """Outputs of `build_features`. Quarantined rows in `graded` record why each unused ticket was excluded."""

    features: Table
    names: Table
    graded: OutcomePartitionedTable
    row_counts: dict[str, int]


def build_features(
    tickets_df: DataFrame, path: str, spec: ExampleSpec = HOURS_SPEC
) -> FeatureTables:
    """Write one encoded, labelled row per example, along with the ordered feature names.

    The tickets are scanned once; later steps use only the few columns retained after labelling.
    """
    spark = tickets_df.sparkSession
    require_columns(
        tickets_df, [*spec.identifiers, *TICKET_FIELDS], "the input of the feature job"
    )
    observed_df, get_row_counts = observe_metrics(
        label_tickets(tickets_df, spec), **STAGE_COUNTS
    )
    labelled_table = OutcomePartitionedTable(spark, f"{path}/graded").replace(
        observed_df
    )
    log.info("rows after each stage: %s", get_row_counts())
    examples_df = examples_from_labelled(labelled_table.read(), spec)
    vocabulary_df = learn_vocabulary(examples_df)
    names_table = Table(spark, f"{path}/names").replace(
        _build_feature_names(vocabulary_df, spec)
    )
    numeric_columns = ", ".join([*spec.numbers, "duration"])
    encoded_df = encode(examples_df, vocabulary_df).selectExpr(
        f"* EXCEPT ({numeric_columns})", *spec.numbers, "duration"
    )
    feature_table = Table(spark, f"{path}/features")
    feature_table.replace(
        encoded_df,
        names_version=names_table.version.number,
        row_counts=get_row_counts(),
    )
    return FeatureTables(feature_table, names_table, labelled_table, get_row_counts())


def _build_feature_names(vocabulary_df: DataFrame, spec: ExampleSpec) -> DataFrame:
    """Return the indexed feature names: one-hot features first, then numeric features."""
    names_df = vocabulary_df.select("feature_index", "feature_name")
    for offset, column in enumerate(spec.numbers):
        names_df = names_df.union(
            vocabulary_df.selectExpr(f"CAST(count(*) + {offset} AS INT)", f"'{column}'")
        )
    return names_df


def write_split(
    examples_df: DataFrame, path: str, test_fraction: float = 0.3, seed: int = 2023
) -> Table:
    """Write the examples to train and test partitions, with no ticket in both."""
    split = train_test_split(materialize(examples_df), share=test_fraction, seed=seed)
    return Table(examples_df.sparkSession, path, partition_by="split").replace(
        split.rows
    )


def get_example_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `refresh_examples`."""
    return KeyedTable(spark, path, EXAMPLE_KEY)


def refresh_examples(ticket_table: TicketTable, path: str) -> DataFrame:
    """Incrementally refresh the example table at `path` from the ticket table and return the merged changes.

    The first call for a ticket table writes all examples. Later calls parse only the tickets written since the
    previous refresh, and read just the ID and tags of the rest.
    """
    example_table = get_example_table(ticket_table.spark, path)
    current_version = ticket_table.version.number
    if example_table.notes.get("tickets_path") != ticket_table.path:
        example_table.replace(
            examples(ticket_table.read()),
            tickets_path=ticket_table.path,
            tickets_version=current_version,
        )
        return diff_examples(example_table.read().limit(0), example_table.read())
    if example_table.notes["tickets_version"] == current_version:
        return diff_examples(example_table.read(), example_table.read()).limit(0)
    before_df, after_df = ticket_table.changed_since(
        example_table.notes["tickets_version"]
    )
    changes_df = materialize(
        diff_examples(
            example_table.rows_for(explode_tags(before_df)), examples(after_df)
        )
    )
    example_table.upsert(
        changes_df, delete_if="change = 'delete'", tickets_version=current_version
    )
    return changes_df
