"""DuckDB SQL for the expected results of the ingest queries."""

from ticketmill.plans import common_sql as sql
from ticketmill.schema import TICKET_FIELDS

_SELECT_STORED_COLUMNS = f"SELECT {sql.FIELDS}, latitude, longitude"
_DUMP_AND_DELTAS = f"(SELECT * FROM {sql.LOADABLE_DUMP} UNION ALL BY NAME SELECT * FROM {sql.LOADABLE_DELTAS})"
_CANDIDATES = sql.union_with_store(sql.LOADABLE_DELTAS)

INITIAL_DUMP_LOAD = f"{_SELECT_STORED_COLUMNS} FROM {sql.latest_per_key(sql.with_coordinates(sql.LOADABLE_DUMP))}"

DAILY_TICKET_INGEST = f"{_SELECT_STORED_COLUMNS} FROM {sql.CURRENT_TICKETS}"

FULL_OR_DELTA_INGEST = f"""{_SELECT_STORED_COLUMNS},
    CASE WHEN extract_date IS NULL THEN 1 WHEN extract_date <= DATE '2024-05-31' THEN 2 ELSE 3 END AS loaded_by_run
FROM {sql.latest_per_key(sql.with_coordinates(_DUMP_AND_DELTAS))}"""

_SINCE_CURSOR = f"""(SELECT * FROM {sql.LOADABLE_DELTAS} WHERE {sql.ACTIVITY_AT}::DATE
    BETWEEN (SELECT coalesce(max(last_update)::DATE, DATE '-infinity') FROM ingest_cursor) AND DATE '2024-06-20')"""
CURSOR_INCREMENTAL_INGEST = f"{_SELECT_STORED_COLUMNS} FROM {sql.latest_per_key(sql.union_with_store(_SINCE_CURSOR))}"

UPSERT_NEWEST_ACTIVITY = f"""{_SELECT_STORED_COLUMNS}
FROM {sql.latest_per_key(_CANDIDATES, f"{sql.ACTIVITY_AT} DESC NULLS LAST, {sql.LAST_ARRIVAL_ORDER}")}"""

_COLLATED_KEY = "lower(strip_accents(rtrim(ticket_id, ' ')))"
UPSERT_COLLATED_KEYS = f"""{_SELECT_STORED_COLUMNS}
FROM {sql.latest_per_key(_CANDIDATES, f"{sql.LAST_ARRIVAL_ORDER}, ticket_id DESC", _COLLATED_KEY)}"""

_NULLIFIED_FIELDS = ", ".join(
    f"""IF({sql.is_missing(f'"{field}"')}, NULL, "{field}") AS "{field}" """
    for field in TICKET_FIELDS
)
_HAS_REQUIRED_FIELDS = sql.all_present(
    ["ticket_id", "type", "district", "province", "timestamp", "state", "last_activity"]
)
_RELAXED_DELTAS = f"""(SELECT extract_date, row_id, {_NULLIFIED_FIELDS}
    FROM (SELECT * FROM ticket_deltas WHERE {_HAS_REQUIRED_FIELDS} AND {sql.FIRST_TOO_WIDE} IS NULL))"""
INGEST_KEEP_UNRATED = f"{_SELECT_STORED_COLUMNS} FROM {sql.latest_per_key(sql.union_with_store(_RELAXED_DELTAS))}"

_TRIMMED_KEYS = (
    f"(SELECT * REPLACE (rtrim(ticket_id, ' ') AS ticket_id) FROM {_DUMP_AND_DELTAS})"
)
DATABASE_TICKET_UPSERT = f"{_SELECT_STORED_COLUMNS} FROM {sql.latest_per_key(sql.with_coordinates(_TRIMMED_KEYS))}"

EXAMPLES_AFTER_EACH_COLLATED_LOAD = " UNION ALL ".join(
    f"SELECT {load_no} AS load_no, * FROM {sql.explode_tags(sql.resolved_tickets(sql.latest_per_key(relation, key=_COLLATED_KEY)))}"
    for load_no, relation in enumerate(
        [f"(FROM {_TRIMMED_KEYS} WHERE extract_date IS NULL)", _TRIMMED_KEYS], 1
    )
)
