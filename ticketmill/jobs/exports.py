"""Jobs that export raw input as files for downstream consumers. Each run replaces the previous output."""

from pyspark.sql import DataFrame

from ticketmill.functions.tickets import ACTIVITY_AT, is_complete
from ticketmill.operators.cleaning import with_coordinates
from ticketmill.operators.conversion import cast_ticket_columns
from ticketmill.operators.ordinals import with_pagination
from ticketmill.operators.windows import REQUEST_CAP, filter_active_between
from ticketmill.schema import delivery_order
from ticketmill.sources.downloads import parse_download_records
from ticketmill.sources.json_bodies import parse_feed_records
from ticketmill.sources.tables import CsvTable, OutcomePartitionedTable, Table
from ticketmill.sources.wine import WINE_FIELDS, validate_wine_lines


def export_clean_csv(df: DataFrame, path: str) -> CsvTable:
    """Write rows with no missing fields as CSV, splitting their coordinates into separate columns."""
    return CsvTable(df.sparkSession, path).replace(
        with_coordinates(df.filter(is_complete()))
    )


def export_feed_csv(responses_df: DataFrame, path: str) -> CsvTable:
    """Write tickets from the feed's JSON responses as CSV. Rejected responses are quarantined in `<path>/received`."""
    spark = responses_df.sparkSession
    received_table = OutcomePartitionedTable(spark, f"{path}/received").replace(
        parse_feed_records(responses_df)
    )
    return CsvTable(spark, path).replace(received_table.clean().drop("raw"))


def export_download_records(files_df: DataFrame, path: str) -> OutcomePartitionedTable:
    """Write records from raw CSV downloads, quarantining invalid files and malformed records."""
    return OutcomePartitionedTable(files_df.sparkSession, path).replace(
        parse_download_records(files_df.select("file_id", "body"))
    )


def export_pages(df: DataFrame, path: str, page_size: int = REQUEST_CAP) -> Table:
    """Paginate rows with a valid activity timestamp in timestamp order and write one partition per page."""
    changes_df = filter_active_between(df).selectExpr(
        "*", f"{ACTIVITY_AT} AS activity_at"
    )
    paginated_df = with_pagination(
        changes_df, ["activity_at", "row_id", *delivery_order(df)], page_size
    )
    return Table(df.sparkSession, path, partition_by="page_no").replace(paginated_df)


def export_typed_tickets(tickets_df: DataFrame, path: str) -> Table:
    """Write the stored tickets with string columns cast to their target types."""
    return Table(tickets_df.sparkSession, path).replace(cast_ticket_columns(tickets_df))


def export_wine_table(lines_df: DataFrame, path: str) -> OutcomePartitionedTable:
    """Write wine samples as doubles with snake_case column names, quarantining lines without 12 fields."""
    column_mapping = {field: field.lower().replace(" ", "_") for field in WINE_FIELDS}
    typed_df = validate_wine_lines(lines_df, allow_gaps=True).withColumnsRenamed(
        column_mapping
    )
    return OutcomePartitionedTable(lines_df.sparkSession, path).replace(typed_df)
