"""Queries that profile the data and summarize ticket resolution times."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.sql import named_columns
from ticketmill.functions.text import number
from ticketmill.functions.tickets import ELAPSED_MICROS
from ticketmill.functions.times import hours
from ticketmill.operators import profiling, resolution
from ticketmill.operators.conversion import validate_coordinates
from ticketmill.operators.examples import (
    DAYS_SPEC,
    HOURS_SPEC,
    STAGE_COUNTS,
    label_tickets,
)
from ticketmill.sources.dataset import read_table
from ticketmill.sources.wine import WINE_FIELDS, parse_wine_samples


def resolution_hours_by_type_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the resolution hours of completed tickets by problem tag and district."""
    return resolution.hours_by_type_and_district(
        read_table(spark, data_dir, "ticket_store")
    )


def duration_quartiles_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of resolution hours for each district."""
    return resolution.quartiles_by_district(read_table(spark, data_dir, "ticket_store"))


def duration_quantiles_by_type_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of resolution hours for each problem tag."""
    return resolution.tail_quantiles_by_type(
        read_table(spark, data_dir, "ticket_store")
    )


def incomplete_ticket_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping incomplete rows affects each district's sample size and mean resolution time."""
    return resolution.cleaning_bias(read_table(spark, data_dir, "ticket_dump"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage of the two feature jobs, scanning each table once."""
    store_counts_df, dump_counts_df = (
        label_tickets(read_table(spark, data_dir, table), spec).agg(
            *named_columns(source_table=f"'{table}'", **STAGE_COUNTS)
        )
        for table, spec in (("ticket_store", HOURS_SPEC), ("ticket_dump", DAYS_SPEC))
    )
    return store_counts_df.unionByName(dump_counts_df).unpivot(
        "source_table", list(STAGE_COUNTS), "stage", "n_rows"
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, value types and string lengths of each column in the full export."""
    return profiling.profile_text(read_table(spark, data_dir, "ticket_dump"))


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the combinations of missing fields in the full export to explain why cleaning drops rows."""
    return profiling.missing_patterns(read_table(spark, data_dir, "ticket_dump"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the full export's ratings, reopen counts and elapsed hours."""
    measures = {
        "star": number("star"),
        "count_reopen": number("count_reopen"),
        "duration_hours": hours(ELAPSED_MICROS),
    }
    return profiling.describe_measures(
        read_table(spark, data_dir, "ticket_dump"), measures
    )


def describe_wine_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the wine samples, with approximate quartiles."""
    samples_df = parse_wine_samples(read_table(spark, data_dir, "wine_lines"))
    return profiling.describe_measures(
        samples_df, {field: f"`{field}`" for field in WINE_FIELDS}, exact=False
    )


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's approximate distinct count across the full export and the extracts."""
    deltas_df = read_table(spark, data_dir, "ticket_deltas").drop("extract_date")
    return profiling.estimate_distinct(
        read_table(spark, data_dir, "ticket_dump").unionByName(deltas_df)
    )


def check_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the full export's coordinates and flag malformed, out-of-range or swapped (latitude-first) pairs."""
    validated_df = validate_coordinates(read_table(spark, data_dir, "ticket_dump"))
    return validated_df.selectExpr(
        "row_id", "ticket_id", "longitude", "latitude", "status"
    )
