"""DuckDB SQL for the expected results of the raw input queries."""

from ticketmill.plans import common_sql as sql
from ticketmill.schema import TICKET_FIELDS

CLEAN_EXTRACT = f"""
SELECT row_id, extract_date, {sql.FIELDS}, {sql.LONGITUDE} AS longitude, {sql.LATITUDE} AS latitude
FROM ticket_deltas WHERE {sql.all_present()}"""

_FROM_JSON = ", ".join(
    f"""nullif(ticket ->> '$.{field}', '') AS "{field}" """ for field in TICKET_FIELDS
)
JSON_FEED_TO_CSV = f"""
WITH parsed AS (
    SELECT response_id, json_extract(IF(json_valid(body), body, '[]'), '$[*]') AS tickets FROM feed_responses)
SELECT response_id, record_no, {_FROM_JSON}
FROM (
    SELECT response_id, generate_subscripts(tickets, 1)::INT AS record_no, unnest(tickets) AS ticket
    FROM parsed WHERE len(list_filter(tickets, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0)"""

SCAN_WINE_LINES = f"""
SELECT line_id, numbers[1] AS alcohol, numbers[2] AS chlorides, numbers[3] AS citric_acid, numbers[4] AS density,
    numbers[5] AS fixed_acidity, numbers[6] AS free_sulfur_dioxide, numbers[7] AS ph, numbers[8] AS residual_sugar,
    numbers[9] AS sulphates, numbers[10] AS total_sulfur_dioxide, numbers[11] AS volatile_acidity,
    numbers[12] AS quality
FROM {sql.WINE_LINES}"""

_STAR, _REOPENS, _LATITUDE, _LONGITUDE = (
    sql.number(f"trim({column}, ' ')")
    for column in ("star", "count_reopen", "latitude", "longitude")
)
TYPED_TICKET_TABLE = f"""
SELECT ticket_id, type, organization, comment, photo, photo_after, address, subdistrict, district, province,
    {sql.OPENED_AT} AS "timestamp", state, {_STAR} AS star,
    IF({_REOPENS} = floor({_REOPENS}), try_cast({_REOPENS} AS INT), NULL) AS count_reopen,
    {sql.ACTIVITY_AT} AS last_activity, {_LATITUDE} AS latitude, {_LONGITUDE} AS longitude,
    strftime({sql.OPENED_AT}, '%Y-%m-%d') AS opened_on, {sql.DURATION_HOURS} AS duration_hours, {sql.DURATION_DAYS} AS duration_days
FROM ticket_store"""

TICKETS_ACTIVE_SINCE = f"SELECT row_id, {sql.FIELDS} FROM ticket_dump WHERE {sql.ACTIVITY_AT} >= TIMESTAMP '2024-04-24'"

TICKETS_ACTIVE_BETWEEN = f"""
SELECT row_id, extract_date, {sql.FIELDS} FROM ticket_deltas
WHERE {sql.ACTIVITY_AT} >= TIMESTAMP '2024-06-10' AND {sql.ACTIVITY_AT} < TIMESTAMP '2024-06-21'"""

TICKETS_CREATED_SINCE = f"""
SELECT row_id, {sql.FIELDS}, strftime({sql.OPENED_AT}, '%Y-%m-%d') AS opened_on
FROM ticket_dump WHERE {sql.OPENED_AT} >= TIMESTAMP '2024-04-01'"""

CAPPED_DELTA = f"""
SELECT row_id, ticket_id, state, {sql.ACTIVITY_AT} AS activity_at, greatest(count(*) OVER () - 25000, 0) AS n_left_out
FROM ticket_deltas WHERE activity_at >= TIMESTAMP '2024-05-01'
ORDER BY activity_at, row_id LIMIT 25000"""

PAGED_DELTA_EXPORT = f"""
SELECT row_id, ticket_id, activity_at, place // 25000 AS page_no, (place % 25000)::INT AS page_pos
FROM (
    SELECT *, row_number() OVER (ORDER BY activity_at, row_id) - 1 AS place
    FROM (SELECT *, {sql.ACTIVITY_AT} AS activity_at FROM ticket_deltas) WHERE activity_at IS NOT NULL)"""

PREVIEW_TICKETS = f"SELECT row_id, {sql.FIELDS} FROM ticket_dump WHERE {sql.IS_COMPLETED} ORDER BY row_id LIMIT 20"

LAST_ROW_PER_TICKET = f"""
SELECT {sql.FIELDS}, row_id, extract_date,
    count(*) OVER ticket AS n_rows, count(DISTINCT extract_date) OVER ticket AS n_extracts
FROM ticket_deltas WHERE NOT {sql.is_missing("ticket_id")}
WINDOW ticket AS (PARTITION BY ticket_id)
QUALIFY row_number() OVER (ticket ORDER BY {sql.LAST_ARRIVAL_ORDER}) = 1"""
