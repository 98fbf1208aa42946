"""DuckDB SQL for the expected results of the feature queries that involve no randomness."""

from ticketmill.plans import common_sql as sql


def _with_vocabulary(examples_sql: str) -> str:
    return f"""
WITH examples AS MATERIALIZED {examples_sql},
vocabulary AS (
    SELECT column_name, category, column_name || '_' || category AS feature_name,
        row_number() OVER (ORDER BY column_no, category)::INT - 1 AS feature_index, count(*) AS n_examples
    FROM (
        SELECT unnest([1, 2, 3]) AS column_no, unnest(['type', 'district', 'province']) AS column_name,
            unnest([type, district, province]) AS category
        FROM examples)
    GROUP BY column_no, column_name, category)"""


_FEATURE_INDEXES = """
    (SELECT feature_index FROM vocabulary WHERE column_name = 'type' AND category = type) AS type_index,
    (SELECT feature_index FROM vocabulary WHERE column_name = 'district' AND category = district) AS district_index,
    (SELECT feature_index FROM vocabulary WHERE column_name = 'province' AND category = province) AS province_index,
    (SELECT count(*) FROM vocabulary)::INT AS n_indicators"""

TICKET_FEATURES_HOURS = f"""{_with_vocabulary(sql.HOUR_EXAMPLES)}
SELECT ticket_id, type_pos, type, district, province, {_FEATURE_INDEXES}, duration FROM examples"""

TICKET_FEATURES_DAYS = f"""{_with_vocabulary(sql.DAY_EXAMPLES)}
SELECT row_id, type_pos, ticket_id, type, district, province, {_FEATURE_INDEXES}, count_reopen, duration FROM examples"""

FEATURES_AND_LABEL = f"""
SELECT ticket_id, type_pos, n_indicators AS n_features,
    unnest([type_index, district_index, province_index]) AS feature_index, 1::DOUBLE AS value, duration AS label
FROM ({TICKET_FEATURES_HOURS})"""

CATEGORY_VOCABULARY = f"{_with_vocabulary(sql.HOUR_EXAMPLES)} SELECT * FROM vocabulary"

ENCODE_NEW_TICKETS = f"""{_with_vocabulary(sql.HOUR_EXAMPLES)}
SELECT row_id, type_pos, type, {_FEATURE_INDEXES} FROM {sql.NEW_TICKET_TAGS}"""

EXPLODE_TICKET_TAGS = f"""
SELECT row_id, type_pos, type, ticket_id, district, state
FROM {sql.explode_tags(f"(SELECT * FROM ticket_dump WHERE NOT {sql.is_missing('type')})")}"""

STANDARD_SCALE_REOPENS = f"""
SELECT row_id, type_pos, count_reopen,
    coalesce((count_reopen - avg(count_reopen) OVER ()) / nullif(stddev_pop(count_reopen) OVER (), 0), 0) AS scaled
FROM {sql.DAY_EXAMPLES}"""

CONTIGUOUS_FOLDS = f"""
SELECT ticket_id, type_pos, row_number() OVER in_order - 1 AS row_no, (ntile(5) OVER in_order - 1)::INT AS fold_no
FROM {sql.HOUR_EXAMPLES}
WINDOW in_order AS (ORDER BY ticket_id, type_pos)"""

INCREMENTAL_EXAMPLE_REFRESH = f"""
WITH earlier AS {sql.HOUR_EXAMPLES}, later AS {sql.explode_tags(sql.resolved_tickets(sql.CURRENT_TICKETS))}
SELECT ticket_id, type_pos, change, type, district, province, duration FROM (
    SELECT *, 'insert' AS change FROM later ANTI JOIN earlier USING (ticket_id, type_pos)
    UNION ALL
    SELECT *, 'delete' FROM earlier ANTI JOIN later USING (ticket_id, type_pos)
    UNION ALL
    SELECT *, 'update' FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING (ticket_id, type_pos))"""
