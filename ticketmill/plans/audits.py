"""Queries that audit daily loads for changes to the stored tickets and for data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators import load_audit
from ticketmill.schema import TICKET_FIELDS
from ticketmill.sources.dataset import read_table


def _read_store_and_extracts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ticket_store"), read_table(
        spark, data_dir, "ticket_deltas"
    )


def load_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped, superseded, inserted, unchanged and updated rows in each daily load."""
    return load_audit.change_counts(*_read_store_and_extracts(spark, data_dir))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving rows that overwrite a newer version of their ticket under last-write-wins."""
    return load_audit.find_stale_overwrites(*_read_store_and_extracts(spark, data_dir))


def lost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets that are stale in the table because cleaning dropped their latest row."""
    return load_audit.find_dropped_updates(*_read_store_and_extracts(spark, data_dir))


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incremental fetch resume date after each load and the number of rows that resuming would miss."""
    return load_audit.compute_high_water_marks(
        *_read_store_and_extracts(spark, data_dir)
    )


def reconcile_store_with_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets that differ between the stored table and a fresh full export."""
    stored = read_table(spark, data_dir, "ticket_store")
    dump = read_table(spark, data_dir, "ticket_dump")
    return load_audit.diff_store_with_dump(stored, dump)


def store_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the export and the extracts that violate the table's key or column width constraints."""
    dump, extracts = (
        read_table(spark, data_dir, name).selectExpr(
            f"'{name}' AS source_table", "row_id", *TICKET_FIELDS
        )
        for name in ("ticket_dump", "ticket_deltas")
    )
    return load_audit.find_constraint_violations(dump.unionByName(extracts))
