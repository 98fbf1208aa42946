"""DuckDB SQL for the expected results of the exact profiling queries."""

from ticketmill.plans import common_sql as sql
from ticketmill.schema import TICKET_FIELDS


def _quartiles(expr: str) -> str:
    return ", ".join(
        f"quantile_cont({expr}, 0.{percentile}) AS q{percentile}"
        for percentile in (25, 50, 75)
    )


RESOLUTION_HOURS_BY_TYPE_DISTRICT = f"""
SELECT type, district, count(*) AS n_examples, count(DISTINCT ticket_id) AS n_tickets,
    avg(duration) AS mean_hours, min(duration) AS min_hours, max(duration) AS max_hours
FROM {sql.HOUR_EXAMPLES} GROUP BY ALL"""

DURATION_QUARTILES_BY_DISTRICT = f"""
SELECT district, count(*) AS n_tickets, avg(duration) AS mean_hours, {_quartiles("duration")}
FROM {sql.resolved_tickets("ticket_store")} GROUP BY ALL"""

INCOMPLETE_TICKET_BIAS = f"""
SELECT district, count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_dropped,
    avg((NOT kept)::INT) AS dropped_share,
    avg(duration) FILTER (kept) AS mean_hours_kept, avg(duration) FILTER (NOT kept) AS mean_hours_dropped
FROM (SELECT *, {sql.all_present()} AS kept, {sql.DURATION_HOURS} AS duration FROM ticket_dump)
WHERE {sql.IS_COMPLETED} AND duration IS NOT NULL AND NOT {sql.is_missing("district")}
GROUP BY district"""


def _stage_counts(
    table: str, completeness_predicate: str, required_expr: str, examples_sql: str
) -> str:
    completed_sql = f"{table} WHERE {sql.IS_COMPLETED}"
    stages = {
        "read": table,
        "completed": completed_sql,
        "complete": f"{completed_sql} AND {completeness_predicate}",
        "valid": f"{completed_sql} AND {completeness_predicate} AND {required_expr} IS NOT NULL",
        "exploded": examples_sql,
    }
    return " UNION ALL ".join(
        f"SELECT '{table}' AS source_table, '{stage}' AS stage, count(*) AS n_rows FROM {relation}"
        for stage, relation in stages.items()
    )


_FIELDS_NOT_NULL = " AND ".join(
    f'"{field}" IS NOT NULL' for field in TICKET_FIELDS if field != "coords"
)
STAGE_ROW_COUNTS = f"""
{_stage_counts("ticket_store", _FIELDS_NOT_NULL, sql.DURATION_MICROS, sql.HOUR_EXAMPLES)}
UNION ALL
{_stage_counts("ticket_dump", sql.all_present(), f"{sql.DURATION_MICROS} + {sql.number('count_reopen')}", sql.DAY_EXAMPLES)}"""

PROFILE_COLUMNS = f"""
WITH columns AS (
    SELECT unnest({sql.FIELD_NAMES}) AS column_name, generate_subscripts({sql.FIELD_NAMES}, 1)::INT AS column_no),
cells AS (SELECT unnest({sql.FIELD_NAMES}) AS column_name, unnest([{sql.FIELDS}]) AS cell FROM ticket_dump)
SELECT column_name, column_no, count(cell) AS n_present,
    (SELECT count(*) FROM ticket_dump) - count(cell) AS n_missing,
    count({sql.number("cell")}) AS n_numbers, count({sql.parse_utc_timestamp("cell")}) AS n_times,
    min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length
FROM columns LEFT JOIN (SELECT * FROM cells WHERE NOT {sql.is_missing("cell")}) USING (column_name)
GROUP BY column_name, column_no"""

_MISSING_FLAGS = ", ".join(sql.is_missing(f'"{field}"') for field in TICKET_FIELDS)
MISSING_VALUE_PATTERNS = f"""
SELECT coalesce(array_to_string(gaps, ','), '') AS missing_fields, len(gaps)::INT AS n_fields, count(*) AS n_rows,
    count(*) FILTER ({sql.IS_COMPLETED}) AS n_completed, count(*) / (SELECT count(*) FROM ticket_dump) AS row_share
FROM (SELECT state, list_where({sql.FIELD_NAMES}, [{_MISSING_FLAGS}]) AS gaps FROM ticket_dump)
GROUP BY gaps"""

_MEASURES = {
    "star": sql.number("star"),
    "count_reopen": sql.number("count_reopen"),
    "duration_hours": sql.DURATION_HOURS,
}
DESCRIBE_NUMERIC = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
        min(x) AS min_value, {_quartiles("x")}, max(x) AS max_value
    FROM (SELECT {expr} AS x FROM ticket_dump)"""
    for name, expr in _MEASURES.items()
)

CHECK_COORDINATES = f"""
SELECT row_id, ticket_id, pieces[1] AS longitude, pieces[2] AS latitude,
    CASE WHEN len(pieces) <> 2 OR list_count(pieces) <> 2 THEN 'malformed'
        WHEN longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 THEN 'ok'
        WHEN latitude BETWEEN -180 AND 180 AND longitude BETWEEN -90 AND 90 THEN 'swapped'
        ELSE 'out_of_range' END AS status
FROM (
    SELECT *, list_transform(string_split(coords, ','), lambda piece: {sql.number("trim(piece, ' ')")}) AS pieces
    FROM ticket_dump WHERE NOT {sql.is_missing("coords")})"""
