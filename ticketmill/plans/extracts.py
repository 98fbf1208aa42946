"""Queries that read, filter and convert raw input."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.tickets import IS_COMPLETED, is_complete
from ticketmill.jobs import exports
from ticketmill.operators.latest import get_latest_per_key
from ticketmill.operators.profiling import preview
from ticketmill.operators.windows import (
    REQUEST_CAP,
    filter_active_between,
    filter_created_between,
    get_oldest_changes,
)
from ticketmill.schema import ARRIVAL_ORDER, TICKET_FIELDS
from ticketmill.session import scratch_folder
from ticketmill.sources.dataset import read_table
from ticketmill.sources.downloads import audit_downloads, infer_types


def clean_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the complete daily extract rows to CSV with their coordinates split, and read them back."""
    return exports.export_clean_csv(
        read_table(spark, data_dir, "ticket_deltas"), scratch_folder(spark, "clean")
    ).read()


def json_feed_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tickets in the feed's JSON responses to CSV and read them back."""
    return exports.export_feed_csv(
        read_table(spark, data_dir, "feed_responses"), scratch_folder(spark, "feed")
    ).read()


def scan_csv_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read well-formed records from the raw CSV downloads as strings, mapping columns by each file's header."""
    files_df = read_table(spark, data_dir, "extract_files")
    return (
        exports.export_download_records(files_df, scratch_folder(spark, "records"))
        .clean()
        .drop("raw")
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each download to detect schema drift in the feed."""
    return infer_types(read_table(spark, data_dir, "extract_files"))


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the downloads for header problems, malformed records and duplicate files before loading."""
    return audit_downloads(read_table(spark, data_dir, "extract_files"))


def scan_wine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the wine samples into a numeric table, replacing non-numeric values with null."""
    lines_df = read_table(spark, data_dir, "wine_lines")
    return (
        exports.export_wine_table(lines_df, scratch_folder(spark, "wine"))
        .clean()
        .drop("raw")
    )


def typed_ticket_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored tickets with parsed timestamps and numbers, plus their duration in hours and days."""
    store_df = read_table(spark, data_dir, "ticket_store")
    return exports.export_typed_tickets(store_df, scratch_folder(spark, "typed")).read()


def tickets_active_since(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 4, 24)
) -> DataFrame:
    """Derive a delta from the full export by selecting rows with activity on or after `first_day`."""
    return filter_active_between(read_table(spark, data_dir, "ticket_dump"), first_day)


def tickets_active_between(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 6, 10),
    last_day: date = date(2024, 6, 20),
) -> DataFrame:
    """Return the extract rows with activity in an inclusive date range, as in a cursor-based incremental fetch."""
    return filter_active_between(
        read_table(spark, data_dir, "ticket_deltas"), first_day, last_day
    )


def tickets_created_since(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 4, 1)
) -> DataFrame:
    """Return the full export's rows for tickets opened on or after `first_day`."""
    return filter_created_between(read_table(spark, data_dir, "ticket_dump"), first_day)


def capped_delta(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 5, 1),
    cap: int = REQUEST_CAP,
) -> DataFrame:
    """Simulate one feed request: return the oldest `cap` changes since `first_day` and the omitted row count."""
    changes_df = get_oldest_changes(
        read_table(spark, data_dir, "ticket_deltas"), first_day, cap
    )
    return changes_df.selectExpr(
        "row_id", "ticket_id", "state", "activity_at", "n_left_out"
    )


def paged_delta_export(
    spark: SparkSession, data_dir: str, page_size: int = REQUEST_CAP
) -> DataFrame:
    """Export all changes as pages in activity order and return each change's page number and position."""
    deltas_df = read_table(spark, data_dir, "ticket_deltas")
    pages = exports.export_pages(deltas_df, scratch_folder(spark, "pages"), page_size)
    return pages.read().selectExpr(
        "row_id", "ticket_id", "activity_at", "page_no", "page_pos"
    )


def preview_tickets(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return the first `size` completed tickets in the full export, ordered by `row_id`."""
    return preview(
        read_table(spark, data_dir, "ticket_dump").filter(IS_COMPLETED), "row_id", size
    )


def last_row_per_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the extracts to the latest row per ticket, with each ticket's row and extract counts."""
    deltas_df = read_table(spark, data_dir, "ticket_deltas").filter(
        is_complete(["ticket_id"])
    )
    # collect_set avoids a second shuffle, and its size is bounded by the number of dates, not the number of rows.
    count_exprs = {
        "n_rows": "count(*)",
        "n_extracts": "bigint(size(collect_set(extract_date)))",
    }
    return get_latest_per_key(
        deltas_df.selectExpr(*TICKET_FIELDS, "row_id", "extract_date"),
        "ticket_id",
        ARRIVAL_ORDER,
        **count_exprs
    )
