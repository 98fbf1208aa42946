"""Streaming jobs that clean and load extracts as they arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketmill.jobs.ingest import LoadRules, load
from ticketmill.operators.cleaning import validate_rows, with_coordinates
from ticketmill.schema import CLEAN, string_schema
from ticketmill.sources.dataset import SCHEMAS
from ticketmill.sources.ticket_table import TicketTable
from ticketmill.streaming.schedule import Schedule

_ADDED_COLUMNS = ("raw", "outcome", "first_bad_field", "longitude", "latitude", "area")
_CLEANING_OUTPUT_SCHEMA = f"{SCHEMAS['ticket_deltas']}, {string_schema(_ADDED_COLUMNS)}"


def start_cleaning(
    extracts_df: DataFrame, path: str, schedule: Schedule
) -> StreamingQuery:
    """Stream valid rows to `<path>/area=clean` and rejected rows, with their reason, to `<path>/area=quarantine`.

    Both areas are partitioned by extract date and share one file sink, so each batch commits to both atomically.
    """
    is_clean = f"outcome = '{CLEAN}'"
    output_df = with_coordinates(validate_rows(extracts_df)).selectExpr(
        "* EXCEPT (longitude, latitude)",
        f"IF({is_clean}, longitude, NULL) AS longitude",
        f"IF({is_clean}, latitude, NULL) AS latitude",
        f"IF({is_clean}, '{CLEAN}', 'quarantine') AS area",
    )
    return (
        schedule.writer(output_df)
        .partitionBy("area", "extract_date")
        .start(path, format="parquet")
    )


def read_cleaning_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed clean and quarantined rows.

    Filter on `area` to select one; reading a partition folder directly may include uncommitted files.
    """
    return spark.read.schema(_CLEANING_OUTPUT_SCHEMA).parquet(path)


def start_ingest(
    extracts_df: DataFrame,
    table_path: str,
    schedule: Schedule,
    rules: LoadRules = LoadRules(),
    after_load: Callable[[TicketTable], None] | None = None,
) -> StreamingQuery:
    """Load each micro-batch into the ticket table. A replayed batch is skipped, but `after_load` still runs."""

    def load_batch(batch_df: DataFrame, batch_name: str) -> None:
        table = TicketTable(batch_df.sparkSession, table_path)
        if table.notes.get("last_batch") != batch_name:
            load(table, batch_df, rules, last_batch=batch_name)
        if after_load:
            after_load(table)

    return schedule.for_each_batch(extracts_df, load_batch)
