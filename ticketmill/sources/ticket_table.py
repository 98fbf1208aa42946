"""The ticket table, holding the current state of each ticket and the load history."""

from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators.latest import get_latest_per_key
from ticketmill.schema import STORED_COLUMNS, require_columns
from ticketmill.sources.current import NULL_LINEAGE_COLUMNS, CurrentStateTable
from ticketmill.sources.tables import OutcomePartitionedTable


class TicketTable(CurrentStateTable):
    """Stores each ticket's 18 string columns plus the lineage columns `extract_date`, `row_id` and `loaded_by_run`."""

    @property
    def runs(self) -> int:
        """The number of completed ingest runs."""
        return self.notes.get("runs", 0)

    def tickets(self, *extra_columns: str) -> DataFrame:
        """Return the current tickets with the stored columns and any `extra_columns`."""
        return self.read().selectExpr(*STORED_COLUMNS, *extra_columns)

    def seed(self, source_df: DataFrame, expected_bytes: int | None = None) -> Self:
        """Create the table from `source_df` if it doesn't exist. The source must have one row per ticket ID.

        With loose keys, IDs that normalise to the same key are deduplicated, keeping the greatest `ticket_id`.
        """
        if self.exists:
            return self
        require_columns(source_df, STORED_COLUMNS, "the table to copy")
        df = source_df.selectExpr(*STORED_COLUMNS)
        if self.loose_keys:
            df = get_latest_per_key(self.with_keys(df), self.key, ["ticket_id"])
        return self.replace(
            df.selectExpr("*", *NULL_LINEAGE_COLUMNS, "0 AS loaded_by_run"),
            expected_bytes,
        )

    def received(self, run: int) -> OutcomePartitionedTable:
        """Return the table of all rows received by `run`, both clean and quarantined."""
        return OutcomePartitionedTable(
            self.spark, f"{self.path}/received/run-{run:06d}"
        )

    def quarantine(self, first_run: int = 1) -> DataFrame:
        """Return the rows quarantined by committed runs from `first_run` onwards, with their `reason` and `run`."""
        tables_by_run = {
            run: table
            for run in range(first_run, self.runs + 1)
            if (table := self.received(run)).exists
        }
        if not tables_by_run:
            raise FileNotFoundError(
                f"nothing has been loaded into {self.path} since run {first_run}"
            )
        quarantine_dfs = (
            table.quarantine().selectExpr("*", f"{run} AS run")
            for run, table in tables_by_run.items()
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            quarantine_dfs,
        )


def read_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Read tickets from a ticket table or plain Parquet at `path`, validating the required columns."""
    table = TicketTable(spark, path)
    df = table.read() if table.exists else spark.read.parquet(path)
    require_columns(df, STORED_COLUMNS, path)
    return df.selectExpr(*STORED_COLUMNS)
