"""Dry-run audits of how loading extracts would affect the ticket table.

`stored` has one row per ticket. `extracts` has the ticket fields, `extract_date` and `row_id`. When the two are
unioned, stored rows get a null date, which sorts before every extract.
"""

from pyspark.sql import DataFrame

from ticketmill.functions.sql import listed, column_name_at, named_columns
from ticketmill.functions.text import is_missing
from ticketmill.functions.tickets import (
    ACTIVITY_AT,
    FIELD_FINGERPRINTS,
    FINGERPRINT,
    fits_widths,
    is_loadable,
)
from ticketmill.functions.times import hours, micros_between, utc_date, utc_date_text
from ticketmill.operators.cleaning import validate_rows
from ticketmill.operators.latest import get_latest_per_key
from ticketmill.operators.ordinals import with_previous_row
from ticketmill.schema import ARRIVAL_ORDER, CLEAN, TICKET_FIELDS, WIDTHS
from ticketmill.session import materialize


def change_counts(stored: DataFrame, extracts: DataFrame) -> DataFrame:
    """Count each extract's rows by load outcome, along with the table's row count after the load.

    Rows are first aggregated per ticket and extract, so no window partition has more rows than there are days.
    """
    is_clean = f"outcome = '{CLEAN}'"
    incoming = (
        validate_rows(extracts)
        .selectExpr(
            *ARRIVAL_ORDER,
            "outcome",
            f"IF({is_clean}, ticket_id, NULL) AS ticket_id",
            f"IF({is_clean}, {FINGERPRINT}, NULL) AS content",
        )
        .groupBy("ticket_id", "extract_date", "outcome")
        .agg(*named_columns(copies="count(*)", content="max_by(content, row_id)"))
    )
    initial = stored.selectExpr(
        "ticket_id", f"'{CLEAN}' AS outcome", f"{FINGERPRINT} AS content"
    )
    history = incoming.unionByName(initial, allowMissingColumns=True).selectExpr(
        "*",
        "lag(content) OVER (PARTITION BY ticket_id ORDER BY extract_date) AS replaced",
    )
    counts = named_columns(
        received="sum(copies)",
        incomplete="sum(IF(outcome = 'incomplete', copies, 0))",
        too_wide="sum(IF(outcome = 'too_wide', copies, 0))",
        superseded=f"sum(IF({is_clean}, copies - 1, 0))",
        inserted=f"count_if({is_clean} AND replaced IS NULL)",
        unchanged="count_if(content = replaced)",
        updated="count_if(content <> replaced)",
    )
    return (
        history.groupBy("extract_date")
        .agg(*counts)
        .selectExpr("*", "sum(inserted) OVER (ORDER BY extract_date) AS table_rows")
        .filter("extract_date IS NOT NULL")
    )


def find_stale_overwrites(stored: DataFrame, extracts: DataFrame) -> DataFrame:
    """Find loadable rows that overwrite a version with a more recent activity timestamp."""
    version_columns = ("ticket_id", "state", f"{ACTIVITY_AT} AS activity_at")
    incoming = extracts.filter(is_loadable()).selectExpr(
        *version_columns, *ARRIVAL_ORDER
    )
    history = materialize(
        incoming.unionByName(
            stored.selectExpr(*version_columns), allowMissingColumns=True
        )
    )
    return (
        with_previous_row(history, "ticket_id", ARRIVAL_ORDER)
        .filter("activity_at < previous.activity_at")
        .selectExpr(
            "row_id",
            "ticket_id",
            "extract_date",
            "previous.row_id AS replaced_row_id",
            "state",
            "previous.state AS replaced_state",
            f"{hours(micros_between('activity_at', 'previous.activity_at'))} AS hours_back",
        )
    )


def find_dropped_updates(stored: DataFrame, extracts: DataFrame) -> DataFrame:
    """Find tickets whose latest incoming row fails validation, along with the older row that the table retains."""
    arrival_key = f"struct({listed(ARRIVAL_ORDER)})"
    latest_row_aggregates = named_columns(
        lost=f"max_by(struct(row_id, state, outcome, first_bad_field), {arrival_key})",
        loaded=f"max_by(struct(row_id, state), {arrival_key}) FILTER (WHERE outcome = '{CLEAN}')",
    )
    outdated = (
        validate_rows(extracts.filter(f"NOT {is_missing('ticket_id')}"))
        .groupBy("ticket_id")
        .agg(*latest_row_aggregates)
        .filter(f"lost.outcome <> '{CLEAN}'")
    )
    initial = stored.selectExpr(
        "ticket_id", "struct(CAST(NULL AS BIGINT) AS row_id, state) AS initial"
    )
    return (
        outdated.join(initial, "ticket_id", "left")
        .selectExpr("*", "coalesce(loaded, initial) AS kept")
        .filter("kept IS NOT NULL")
        .selectExpr(
            "ticket_id",
            "lost.row_id AS lost_row_id",
            "kept.row_id AS kept_row_id",
            "lost.state AS lost_state",
            "kept.state AS kept_state",
            "lost.outcome AS reason",
            "lost.first_bad_field",
        )
    )


def compute_high_water_marks(stored: DataFrame, extracts: DataFrame) -> DataFrame:
    """Compute the activity high-water mark after each extract and count the rows the previous mark would miss.

    Rows are aggregated by extract and activity date, so data size after the scan is bounded by the number of dates.
    """
    incoming = extracts.selectExpr(
        "extract_date", f"IF({is_loadable()}, {ACTIVITY_AT}, NULL) AS activity_at"
    )
    activity = incoming.unionByName(
        stored.selectExpr(f"{ACTIVITY_AT} AS activity_at"), allowMissingColumns=True
    )
    daily_activity = materialize(
        activity.groupBy(
            "extract_date", *named_columns(day=utc_date("activity_at"))
        ).agg(*named_columns(size="count(activity_at)", latest="max(activity_at)"))
    )
    high_water_marks = (
        daily_activity.groupBy("extract_date")
        .agg(*named_columns(latest="max(latest)"))
        .selectExpr(
            "extract_date",
            "max(latest) OVER (ORDER BY extract_date) AS mark",
            "max(latest) OVER (ORDER BY extract_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_mark",
        )
    )
    aggregates = named_columns(
        n_rows="sum(size)",
        high_water_mark="max(mark)",
        resume_date=utc_date_text("max(mark)"),
        n_behind=f"sum(IF(day < {utc_date('earlier_mark')}, size, 0))",
    )
    return (
        daily_activity.join(high_water_marks, "extract_date")
        .groupBy("extract_date")
        .agg(*aggregates)
    )


def diff_store_with_dump(stored: DataFrame, dump: DataFrame) -> DataFrame:
    """Return the tickets that differ between the table and a full dump, with the mismatched fields."""
    dump_fingerprints = dump.filter(is_loadable()).selectExpr(
        "ticket_id", "row_id", f"{FIELD_FINGERPRINTS} AS theirs"
    )
    differing_fields = listed(
        f"IF(ours[{i}] = theirs[{i}], NULL, '{field}')"
        for i, field in enumerate(TICKET_FIELDS)
    )
    return (
        stored.selectExpr("ticket_id", f"{FIELD_FINGERPRINTS} AS ours")
        .join(
            get_latest_per_key(dump_fingerprints, "ticket_id", ["row_id"]),
            "ticket_id",
            "full",
        )
        .filter("ours IS DISTINCT FROM theirs")
        .selectExpr(
            "ticket_id",
            """CASE WHEN ours IS NULL THEN 'only_dump'
                    WHEN theirs IS NULL THEN 'only_store'
                    ELSE 'differs' END AS status""",
            f"IF(ours IS NULL OR theirs IS NULL, NULL, concat_ws(',', {differing_fields})) AS differing_fields",
            "row_id AS dump_row_id",
        )
    )


def find_constraint_violations(df: DataFrame) -> DataFrame:
    """Return one row per missing key or over-length value, preserving columns that aren't ticket fields."""
    id_columns = [column for column in df.columns if column not in TICKET_FIELDS]
    is_key_missing = is_missing("ticket_id")
    lengths = listed(f"length({field})" for field in TICKET_FIELDS)
    widths = listed(str(WIDTHS[field]) for field in TICKET_FIELDS)
    return (
        df.filter(f"{is_key_missing} OR NOT {fits_widths()}")
        .selectExpr(
            *id_columns,
            f"{is_key_missing} AS no_key",
            f"posexplode(array({lengths})) AS (position, size)",
        )
        .selectExpr(
            "*",
            f"{column_name_at(TICKET_FIELDS, 'position')} AS column_name",
            f"array({widths})[position] AS width",
        )
        .filter("size > width OR (no_key AND column_name = 'ticket_id')")
        .selectExpr(
            *id_columns,
            "column_name",
            "IF(size > width, 'too_wide', 'missing_key') AS violation",
            "IF(size > width, size, NULL) AS value_length",
            "IF(size > width, width, NULL) AS max_length",
        )
    )
