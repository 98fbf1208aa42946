"""Shared DuckDB SQL fragments for expected results, implementing the row-level rules independently of Spark."""

from collections.abc import Iterable

from ticketmill.functions.text import MISSING_TOKENS
from ticketmill.schema import COMPLETED, TICKET_FIELDS, WIDTHS
from ticketmill.sources.wine import WINE_FIELDS

FIELDS = ", ".join(f'"{field}"' for field in TICKET_FIELDS)
FIELD_NAMES = str(list(TICKET_FIELDS))
LONGITUDE = "nullif(string_split(coords, ',')[1], '')"
LATITUDE = "nullif(string_split(coords, ',')[2], '')"
IS_COMPLETED = f"state = '{COMPLETED}'"
LAST_ARRIVAL_ORDER = "extract_date DESC NULLS LAST, row_id DESC NULLS LAST"


def is_missing(expr: str) -> str:
    """Build a predicate that is true when `expr` is null or a missing-value token."""
    return f"({expr} IS NULL OR {expr} IN {MISSING_TOKENS})"


def all_present(fields: Iterable[str] = TICKET_FIELDS) -> str:
    """Build a predicate that is true when none of the fields is missing."""
    return (
        "("
        + " AND ".join(f"""NOT {is_missing(f'"{field}"')}""" for field in fields)
        + ")"
    )


def number(expr: str) -> str:
    """Build an expression that parses a decimal string as DOUBLE, yielding null if it is invalid or not finite."""
    pattern = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END)"


def parse_utc_timestamp(expr: str) -> str:
    """Build an expression that parses a string as a timezone-naive UTC timestamp by subtracting its offset."""
    datetime_pattern = (
        r"\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    )
    pattern = rf"^({datetime_pattern})(?:Z|([+-])(\d\d)(?::([0-5]\d))?)?$"
    local_time, sign, hour, minute = (
        f"regexp_extract({expr}, '{pattern}', {group})" for group in (1, 2, 3, 4)
    )
    offset_minutes = f"(coalesce(try_cast({hour} AS INT), 0) * 60 + coalesce(try_cast({minute} AS INT), 0))"
    return f"""(CASE WHEN {expr} NOT LIKE '0000%' AND {offset_minutes} <= 18 * 60
        THEN try_cast({local_time} AS TIMESTAMP) - to_minutes(IF({sign} = '-', -1, 1) * {offset_minutes}) END)"""


def split_tags(expr: str) -> str:
    """Build an expression that splits a tag string into a list of trimmed tags."""
    whitespace = r"[\pZ\x09-\x0d\x1c-\x1f\x{85}]"
    trim_expr = f"regexp_replace(piece, '^{whitespace}+|{whitespace}+$', '', 'g')"
    return f"list_transform(string_split(trim({expr}, '{{}}'), ','), lambda piece: {trim_expr})"


def explode_tags(relation: str) -> str:
    """Build a subquery that explodes `type` into one row per tag, with its zero-based position in `type_pos`."""
    return f"""(SELECT * EXCLUDE (type), unnest({split_tags("type")}) AS type,
        generate_subscripts({split_tags("type")}, 1)::INT - 1 AS type_pos FROM {relation})"""


def latest_per_key(
    relation: str, order_by: str = LAST_ARRIVAL_ORDER, key: str = "ticket_id"
) -> str:
    """Build a subquery that deduplicates on `key`, keeping the first row according to `order_by`."""
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def first_matching_field(conditions: Iterable[str]) -> str:
    """Build an expression for the name of the first ticket field whose condition is true."""
    return f"({FIELD_NAMES})[list_position([{', '.join(conditions)}], true)]"


FIRST_MISSING = first_matching_field(
    is_missing(f'"{field}"') for field in TICKET_FIELDS
)
FIRST_TOO_WIDE = first_matching_field(
    f'length("{field}") > {WIDTHS[field]}' for field in TICKET_FIELDS
)
IS_LOADABLE = f"({all_present()} AND {FIRST_TOO_WIDE} IS NULL)"
OPENED_AT = parse_utc_timestamp('"timestamp"')
ACTIVITY_AT = parse_utc_timestamp("last_activity")
DURATION_MICROS = f"(epoch_us({ACTIVITY_AT}) - epoch_us({OPENED_AT}))"
DURATION_HOURS = f"({DURATION_MICROS} / 3600000000)"
DURATION_DAYS = f"floor({DURATION_MICROS} / 86400000000)::BIGINT"

LOADABLE_DELTAS = f"(SELECT * FROM ticket_deltas WHERE {IS_LOADABLE})"
LOADABLE_DUMP = (
    f"(SELECT *, NULL::DATE AS extract_date FROM ticket_dump WHERE {IS_LOADABLE})"
)
VALIDATED_DELTAS = f"""(
    SELECT *, coalesce(gap, wide) AS first_bad_field,
        CASE WHEN gap IS NOT NULL THEN 'incomplete' WHEN wide IS NOT NULL THEN 'too_wide' ELSE 'clean' END AS outcome
    FROM (SELECT *, {FIRST_MISSING} AS gap, {FIRST_TOO_WIDE} AS wide FROM ticket_deltas))"""


def with_coordinates(relation: str) -> str:
    """Build a subquery that adds `latitude` and `longitude` columns from `coords`."""
    return (
        f"(SELECT *, {LATITUDE} AS latitude, {LONGITUDE} AS longitude FROM {relation})"
    )


def union_with_store(relation: str) -> str:
    """Build a subquery that unions the stored tickets with incoming rows by column name."""
    return f"(SELECT * FROM ticket_store UNION ALL BY NAME SELECT * FROM {with_coordinates(relation)})"


def resolved_tickets(relation: str) -> str:
    """Build a subquery of completed tickets with non-null required fields and a valid duration in hours."""
    fields_not_null = " AND ".join(
        f'"{field}" IS NOT NULL' for field in TICKET_FIELDS if field != "coords"
    )
    return f"""(SELECT ticket_id, type, district, province, {DURATION_HOURS} AS duration FROM {relation}
        WHERE {IS_COMPLETED} AND {fields_not_null} AND duration IS NOT NULL)"""


CURRENT_TICKETS = latest_per_key(union_with_store(LOADABLE_DELTAS))
HOUR_EXAMPLES = explode_tags(resolved_tickets("ticket_store"))
DAY_EXAMPLES = explode_tags(f"""(
    SELECT row_id, ticket_id, type, district, province, {number("count_reopen")} AS count_reopen, {DURATION_DAYS} AS duration
    FROM ticket_dump
    WHERE {IS_COMPLETED} AND {all_present()} AND duration IS NOT NULL
        AND {number("ticket_dump.count_reopen")} IS NOT NULL)""")
NEW_TICKET_TAGS = explode_tags(
    f"(SELECT * FROM ticket_deltas WHERE {all_present(['type', 'district', 'province'])})"
)

WINE_LINES = f"""(
    SELECT line_id, list_transform(texts, lambda text: {number("text")}) AS numbers
    FROM (SELECT line_id, string_split(line_text, ';') AS texts FROM wine_lines)
    WHERE len(texts) = {len(WINE_FIELDS)} AND texts[1] NOT IN ('alcohol', '"alcohol"'))"""
WINE_SAMPLES = (
    f"(SELECT * FROM {WINE_LINES} WHERE list_count(numbers) = {len(WINE_FIELDS)})"
)

FORESTS = "(SELECT * FROM model_versions WHERE model_name = 'resolution_forest')"
LATEST_FOREST = f"(SELECT * FROM {FORESTS} ORDER BY version_no DESC LIMIT 1)"


def forest_scores(relation: str, forests: str = LATEST_FOREST) -> str:
    """Build a subquery that adds each forest's `version_no` and `predicted` by evaluating every leaf's conditions."""
    return f"""(
    WITH input AS MATERIALIZED (
        SELECT *, 'resolution_forest' AS model_name,
            ['type_' || type, 'district_' || district, 'province_' || province] AS indicators
        FROM {relation}),
    leaves AS (SELECT model_name, version_no, unnest(leaves) AS leaf FROM {forests}),
    predictions AS (
        SELECT indicators, version_no, avg(leaf.leaf_value) AS predicted
        FROM (SELECT DISTINCT model_name, indicators FROM input) JOIN leaves USING (model_name)
        WHERE list_has_all(indicators, coalesce(leaf.ones, []))
            AND NOT list_has_any(indicators, coalesce(leaf.zeros, []))
        GROUP BY ALL)
    SELECT * FROM input
        JOIN (SELECT model_name, version_no FROM {forests}) USING (model_name)
        LEFT JOIN predictions USING (indicators, version_no))"""


def r2(actual: str, predicted: str) -> str:
    """Build an R-squared aggregate expression. `actual` must be null wherever `predicted` is null."""
    mse = f"avg(({predicted} - {actual}) ** 2)"
    return f"CASE WHEN count(DISTINCT {actual}) = 1 THEN ({mse} = 0)::DOUBLE ELSE 1 - {mse} / var_pop({actual}) END"


ERROR_SUMMARY = """count(*) AS n_examples, avg(predicted - duration) AS bias, avg(abs(predicted - duration)) AS mae,
    sqrt(avg((predicted - duration) ** 2)) AS rmse"""
