"""Jobs that ingest raw ticket rows into the ticket table."""

import logging
from dataclasses import dataclass
from datetime import date, datetime, time
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ticketmill.functions.tickets import ACTIVITY_AT, is_loadable
from ticketmill.operators.cleaning import (
    nullify_missing_values,
    validate_rows,
    with_coordinates,
)
from ticketmill.operators.latest import get_latest_per_key, drop_superseded
from ticketmill.operators.windows import filter_active_between
from ticketmill.schema import (
    CLEAN,
    FILE_POSITION_COLUMNS,
    STORED_COLUMNS,
    TICKET_FIELDS,
    delivery_order,
)
from ticketmill.session import create_local_dataframe, observe_metrics
from ticketmill.sources.csv_files import read_csv_files
from ticketmill.sources.current import NULL_LINEAGE_COLUMNS, EXTRACT_DATE_RANGE_EXPRS
from ticketmill.sources.database import TicketDatabase
from ticketmill.sources.dataset import SCHEMAS
from ticketmill.sources.downloads import parse_download_records
from ticketmill.sources.landing import Landing
from ticketmill.sources.tables import Table
from ticketmill.sources.ticket_table import TicketTable

log = logging.getLogger(__name__)

# The minimum set of fields that the models need from a ticket.
REQUIRED_FIELDS = (
    "ticket_id",
    "type",
    "district",
    "province",
    "timestamp",
    "state",
    "last_activity",
)


@dataclass(frozen=True)
class LoadRules:
    """Required fields and deduplication order for a load. By default, each ticket's last row to arrive is kept."""

    required: tuple[str, ...] = TICKET_FIELDS
    newest_activity_wins: bool = False

    def order(self, df: DataFrame) -> list[str]:
        """Return the sort expressions used to select the latest row per ticket."""
        return (
            [ACTIVITY_AT, *delivery_order(df)]
            if self.newest_activity_wins
            else delivery_order(df)
        )


@dataclass(frozen=True)
class LoadReport:
    """Run number and row counts for one committed load."""

    run: int
    received: int
    quarantined: int


def load(
    table: TicketTable,
    raw_df: DataFrame,
    rules: LoadRules = LoadRules(),
    **metadata: Any,
) -> LoadReport:
    """Clean raw rows, quarantine invalid ones and upsert the latest row per ticket.

    The input is scanned once, and the rows and `metadata` are committed atomically. Loads are idempotent, and the
    resulting table doesn't depend on the order in which rows are loaded.
    """
    run_number = table.runs + 1
    optional_fields = [field for field in TICKET_FIELDS if field not in rules.required]
    validated_df, get_metrics = observe_metrics(
        validate_rows(
            with_coordinates(nullify_missing_values(raw_df, optional_fields)),
            rules.required,
        ),
        received="count(*)",
        quarantined=f"count_if(outcome <> '{CLEAN}')",
        **EXTRACT_DATE_RANGE_EXPRS,
    )
    received_table = table.received(run_number).replace(validated_df)
    metrics = get_metrics()
    valid_df = table.with_keys(
        received_table.clean().selectExpr(*STORED_COLUMNS, *delivery_order(raw_df))
    )
    latest_df = get_latest_per_key(valid_df, table.key, rules.order(valid_df))
    changes_df = latest_df.drop(*FILE_POSITION_COLUMNS).selectExpr(
        "*", f"{run_number} AS loaded_by_run"
    )
    metadata |= {
        "runs": run_number,
        "last_load": run_number,
        "last_day": max(metrics["last_day"], table.last_day),
    }
    if not table.exists:
        table.replace(changes_df, received_table.size_bytes(), **metadata)
    elif rules.newest_activity_wins:
        table.upsert(
            drop_superseded(
                changes_df,
                table.rows_for(changes_df),
                table.key,
                rules.order(changes_df),
            ),
            **metadata,
        )
    else:
        table.upsert(
            table.unless_overtaken(changes_df, metrics["first_day"]), **metadata
        )
    report = LoadReport(run_number, metrics["received"], metrics["quarantined"])
    log.info("%s: %s", table.path, report)
    return report


def load_dump(
    table: TicketTable, landing: Landing, rules: LoadRules = LoadRules()
) -> LoadReport | None:
    """Create the table from the full export in the landing zone. No-op if the table exists."""
    return None if table.exists else load(table, landing.read_dump(), rules)


def load_extracts(
    table: TicketTable, landing: Landing, rules: LoadRules = LoadRules()
) -> LoadReport | None:
    """Load extracts that are new or have changed size since they were last loaded. No-op if there are none."""
    loaded_sizes = table.notes.get("extracts", {})
    pending_sizes = {
        day: size
        for day, size in landing.extract_sizes().items()
        if loaded_sizes.get(day) != size
    }
    if not pending_sizes:
        return None
    return load(
        table,
        landing.read_extracts(pending_sizes),
        rules,
        extracts=loaded_sizes | pending_sizes,
    )


def load_dump_or_extracts(
    table: TicketTable, landing: Landing, rules: LoadRules = LoadRules()
) -> LoadReport | None:
    """Run the scheduled ingest: a full load on the first run, and incremental loads after that.

    A run with no new data changes no rows but increments the run counter, so run numbers follow the schedule.
    """
    if not table.exists:
        return load_dump(table, landing, rules)
    report = load_extracts(table, landing, rules)
    if report is None:
        table.annotate(runs=table.runs + 1)
    return report


def load_dump_file(
    table: TicketTable, path: str, rules: LoadRules = LoadRules()
) -> LoadReport | None:
    """Create the table from one CSV file of any size, keeping each ticket's last record. No-op if the table exists."""
    return None if table.exists else load_files(table, path, rules)


def load_files(
    table: TicketTable, path: str, rules: LoadRules = LoadRules()
) -> LoadReport:
    """Load the CSV files at or under `path` in file name and record order, mapping columns by each file's header.

    The files have no extract date, so their rows sort at the end of the table's latest extract and overwrite
    existing rows with the same key.
    """
    arrival_exprs = (
        f"DATE'{table.last_day}' AS extract_date",
        f"{2**63 - 1}L AS row_id",
    )
    raw_df = read_csv_files(table.spark, [path]).selectExpr(
        "*", *(arrival_exprs if table.last_day else NULL_LINEAGE_COLUMNS)
    )
    return load(table, raw_df, rules)


def load_downloads(
    table: TicketTable, files_df: DataFrame, rules: LoadRules = LoadRules()
) -> LoadReport:
    """Load raw CSV downloads in fetch order, quarantining invalid files and records."""
    micros_since_midnight = "timestampdiff(MICROSECOND, CAST(date(fetched_at) AS TIMESTAMP_NTZ), fetched_at)"
    arrival_exprs = (
        "date(fetched_at) AS extract_date",
        f"{micros_since_midnight} AS row_id",
    )
    return load(
        table, parse_download_records(files_df).selectExpr("*", *arrival_exprs), rules
    )


def load_from_cursor(
    table: TicketTable,
    raw_df: DataFrame,
    cursor: Table,
    run_date: date,
    rules: LoadRules = LoadRules(),
) -> LoadReport:
    """Load rows with activity from the cursor date through `run_date`, advancing the cursor only on success."""
    start_date = (
        cursor.read().selectExpr("date(max(last_update))").first()[0]
        if cursor.exists
        else None
    )
    report = load(table, filter_active_between(raw_df, start_date, run_date), rules)
    cursor_row = {"last_update": datetime.combine(run_date, time())}
    cursor.replace(
        create_local_dataframe(cursor.spark, [cursor_row], SCHEMAS["ingest_cursor"])
    )
    return report


def load_into_database(
    database: TicketDatabase, raw_df: DataFrame, loose_keys: bool = False
) -> None:
    """Upsert the latest valid row per ticket into a SQL table, trimming the trailing ID spaces that its key ignores.

    If the table doesn't exist yet, `loose_keys` also makes its key case- and accent-insensitive.
    """
    valid_df = raw_df.filter(is_loadable()).withColumn(
        "ticket_id", expr("rtrim(ticket_id)")
    )
    database.create_if_absent(loose_keys)
    database.upsert(
        with_coordinates(
            get_latest_per_key(valid_df, database.key, delivery_order(raw_df))
        )
    )
