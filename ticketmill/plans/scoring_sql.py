"""DuckDB SQL for the expected results of the queries that apply registered forests."""

from ticketmill.plans import common_sql as sql

SCORE_WITH_LATEST_MODEL = f"""
SELECT ticket_id, type_pos, type, district, province, version_no, duration, predicted
FROM {sql.forest_scores(sql.HOUR_EXAMPLES)}"""

_OPEN_TICKETS = f"""(SELECT * FROM {sql.latest_per_key("ticket_dump", "row_id DESC")}
    WHERE {sql.all_present(["ticket_id", "state", "type", "district", "province"])} AND NOT {sql.IS_COMPLETED})"""
SCORE_OPEN_TICKETS = f"""
SELECT ticket_id, state, district, count(*)::INT AS n_tags, version_no, avg(predicted) AS predicted_hours
FROM {sql.forest_scores(sql.explode_tags(_OPEN_TICKETS))} GROUP BY ALL"""

PREDICTION_ERROR_BY_SEGMENT = f"""
SELECT dimension, segment, {sql.ERROR_SUMMARY}
FROM (
    SELECT *, unnest(['type', 'district', 'province', 'all']) AS dimension,
        unnest([type, district, province, 'all']) AS segment
    FROM {sql.forest_scores(sql.HOUR_EXAMPLES)} WHERE predicted IS NOT NULL)
GROUP BY ALL"""

COMPARE_MODEL_VERSIONS = f"""
SELECT version_no, version_no = max(version_no) OVER () AS is_latest, count(predicted) AS n_examples,
    avg((predicted - duration) ** 2) AS mse, sqrt(mse) AS rmse, avg(abs(predicted - duration)) AS mae,
    {sql.r2("duration", "predicted")} AS r2
FROM (SELECT version_no FROM {sql.FORESTS})
    LEFT JOIN (FROM {sql.forest_scores(sql.HOUR_EXAMPLES, sql.FORESTS)} WHERE predicted IS NOT NULL) USING (version_no)
GROUP BY version_no"""

UNSEEN_CATEGORIES = f"""
WITH seen AS (
    SELECT row_id, extract_date, 'type_' || type AS feature_name
    FROM {sql.explode_tags(f"(SELECT * FROM ticket_deltas WHERE NOT {sql.is_missing('type')})")}
    UNION SELECT row_id, extract_date, 'district_' || district FROM ticket_deltas WHERE NOT {sql.is_missing("district")}
    UNION SELECT row_id, extract_date, 'province_' || province FROM ticket_deltas WHERE NOT {sql.is_missing("province")})
SELECT feature_name, count(*) AS n_rows, min(extract_date) AS first_seen, max(extract_date) AS last_seen
FROM seen WHERE NOT list_contains((SELECT input_columns FROM {sql.LATEST_FOREST}), feature_name)
GROUP BY feature_name"""
