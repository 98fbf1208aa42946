"""DuckDB reference queries that compute the expected results of the load audits."""

from ticketmill.plans import common_sql as sql
from ticketmill.schema import TICKET_FIELDS, WIDTHS

LOAD_CHANGE_COUNTS = f"""
WITH screened AS {sql.VALIDATED_DELTAS},
entering AS {sql.latest_per_key("(SELECT * FROM screened WHERE outcome = 'clean')", key="ticket_id, extract_date")},
compared AS (
    SELECT row_id, [{sql.FIELDS}] AS content,
        lag(content) OVER (PARTITION BY ticket_id ORDER BY extract_date NULLS FIRST) AS earlier
    FROM {sql.union_with_store("entering")}),
classed AS (
    SELECT extract_date, CASE WHEN outcome <> 'clean' THEN outcome
        WHEN content IS NULL THEN 'superseded'
        WHEN earlier IS NULL THEN 'inserted'
        WHEN earlier IS NOT DISTINCT FROM content THEN 'unchanged'
        ELSE 'updated' END AS class
    FROM screened LEFT JOIN compared USING (row_id))
SELECT extract_date, count(*) AS received,
    count(*) FILTER (class = 'incomplete') AS incomplete, count(*) FILTER (class = 'too_wide') AS too_wide,
    count(*) FILTER (class = 'superseded') AS superseded, count(*) FILTER (class = 'inserted') AS inserted,
    count(*) FILTER (class = 'unchanged') AS unchanged, count(*) FILTER (class = 'updated') AS updated,
    ((SELECT count(*) FROM ticket_store) + sum(inserted) OVER (ORDER BY extract_date))::BIGINT AS table_rows
FROM classed GROUP BY extract_date"""

STALE_OVERWRITES = f"""
SELECT row_id, ticket_id, extract_date, lag(row_id) OVER history AS replaced_row_id,
    state, lag(state) OVER history AS replaced_state,
    (lag(activity) OVER history - activity) / 3600000000 AS hours_back
FROM (SELECT *, epoch_us({sql.ACTIVITY_AT}) AS activity FROM {sql.union_with_store(sql.LOADABLE_DELTAS)})
WINDOW history AS (PARTITION BY ticket_id ORDER BY extract_date NULLS FIRST, row_id)
QUALIFY hours_back > 0"""

LOST_UPDATES = f"""
SELECT ticket_id, lost.row_id AS lost_row_id, kept.row_id AS kept_row_id, lost.state AS lost_state,
    kept.state AS kept_state, outcome AS reason, first_bad_field
FROM {sql.latest_per_key(sql.VALIDATED_DELTAS)} lost JOIN {sql.CURRENT_TICKETS} kept USING (ticket_id)
WHERE outcome <> 'clean' AND NOT {sql.is_missing("ticket_id")}"""

HIGH_WATER_MARKS = f"""
WITH counted AS MATERIALIZED (
    SELECT extract_date AS day, {sql.ACTIVITY_AT} AS activity FROM {sql.union_with_store(sql.LOADABLE_DELTAS)}),
marks AS (
    SELECT extract_date,
        (SELECT max(activity) FROM counted WHERE day IS NULL OR day <= extract_date) AS high_water_mark,
        (SELECT max(activity) FROM counted WHERE day IS NULL OR day < extract_date) AS earlier
    FROM (SELECT DISTINCT extract_date FROM ticket_deltas))
SELECT extract_date, count(activity) AS n_rows, high_water_mark, strftime(high_water_mark, '%Y-%m-%d') AS resume_date,
    count(*) FILTER (activity::DATE < earlier::DATE) AS n_behind
FROM marks LEFT JOIN counted ON day = extract_date
GROUP BY extract_date, high_water_mark"""

_DIFFERING_FIELDS = ", ".join(
    f"""IF(s."{field}" IS DISTINCT FROM d."{field}", '{field}', NULL)"""
    for field in TICKET_FIELDS
)
RECONCILE_STORE_WITH_DUMP = f"""
SELECT coalesce(s.ticket_id, d.ticket_id) AS ticket_id,
    CASE WHEN s.ticket_id IS NULL THEN 'only_dump' WHEN d.ticket_id IS NULL THEN 'only_store'
        ELSE 'differs' END AS status,
    IF(status = 'differs', concat_ws(',', {_DIFFERING_FIELDS}), NULL) AS differing_fields, d.row_id AS dump_row_id
FROM ticket_store s FULL JOIN {sql.latest_per_key(sql.LOADABLE_DUMP)} d ON s.ticket_id = d.ticket_id
WHERE differing_fields IS DISTINCT FROM ''"""

STORE_CONSTRAINT_VIOLATIONS = f"""
WITH delivered AS (
    SELECT 'ticket_dump' AS source_table, * FROM ticket_dump
    UNION ALL BY NAME SELECT 'ticket_deltas' AS source_table, * FROM ticket_deltas),
measured AS (
    SELECT source_table, row_id, unnest({sql.FIELD_NAMES}) AS column_name, 'too_wide' AS violation,
        length(unnest([{sql.FIELDS}]))::INT AS value_length,
        unnest({[WIDTHS[field] for field in TICKET_FIELDS]}) AS max_length
    FROM delivered)
SELECT * FROM measured WHERE value_length > max_length
UNION ALL
SELECT source_table, row_id, 'ticket_id', 'missing_key', NULL, NULL FROM delivered WHERE {sql.is_missing("ticket_id")}"""
