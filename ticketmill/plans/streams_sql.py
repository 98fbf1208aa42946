"""DuckDB SQL for the expected output of each streaming job once all input has been processed."""

from ticketmill.plans import common_sql as sql
from ticketmill.plans.ingest_sql import DAILY_TICKET_INGEST

STREAM_INGEST_UPSERT = DAILY_TICKET_INGEST

STREAM_CLEAN_EXTRACTS = f"""
SELECT row_id, extract_date, ticket_id, outcome, first_bad_field,
    IF(outcome = 'clean', {sql.LONGITUDE}, NULL) AS longitude, IF(outcome = 'clean', {sql.LATITUDE}, NULL) AS latitude
FROM {sql.VALIDATED_DELTAS}"""

STREAM_RESOLUTION_SUMMARY = f"""
SELECT type, district, count(*) AS n_examples, avg(duration) AS mean_hours
FROM {sql.explode_tags(sql.resolved_tickets(sql.CURRENT_TICKETS))} GROUP BY ALL"""

_SCORABLE = f"(SELECT * FROM ticket_deltas WHERE {sql.all_present(['ticket_id', 'type', 'district', 'province'])})"
STREAM_SCORE_TICKETS = f"""
SELECT ticket_id, type_pos, type, row_id, version_no, predicted
FROM {sql.forest_scores(sql.explode_tags(sql.latest_per_key(_SCORABLE)))}"""

_COMPLETED_ROWS = f"""(
    SELECT type, district, province, {sql.ACTIVITY_AT}::DATE AS activity_date, {sql.DURATION_HOURS} AS duration
    FROM ticket_deltas WHERE {sql.IS_COMPLETED} AND {sql.all_present()} AND duration IS NOT NULL)"""
STREAM_PREDICTION_ERROR = f"""
SELECT activity_date, {sql.ERROR_SUMMARY}
FROM {sql.forest_scores(sql.explode_tags(_COMPLETED_ROWS))} WHERE predicted IS NOT NULL GROUP BY ALL"""
