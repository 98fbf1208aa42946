"""Table previews and single-scan column profiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ticketmill.functions.sql import listed, column_name_at, named_columns
from ticketmill.functions.text import is_missing, number, null_if_missing
from ticketmill.functions.tickets import IS_COMPLETED
from ticketmill.functions.times import parse_timestamp
from ticketmill.operators.quantiles import describe_approximately, describe_exactly
from ticketmill.schema import TICKET_FIELDS

# Log2 of the number of hashes a theta sketch keeps. Distinct counts are exact up to that size, within about 1% beyond.
SKETCH_BITS = 14


def _unpivot(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """Unpivot to one row per input row and expression, with the expression's list `position` and `value`."""
    return df.selectExpr(
        f"posexplode(array({listed(expressions)})) AS (position, value)"
    )


def _attach_column_names(
    statistics: DataFrame, names: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Left-join column names to their statistics by position, filling nulls in `count_columns` with 0."""
    columns = statistics.sparkSession.range(0, len(names), numPartitions=1).selectExpr(
        "CAST(id AS INT) AS position", f"{column_name_at(names, 'id')} AS column_name"
    )
    return columns.join(statistics, "position", "left").fillna(0, list(count_columns))


def preview(df: DataFrame, order_by: str, limit: int) -> DataFrame:
    """Return the first `limit` rows by a unique column. The cutoff is found first, so only they are read in full."""
    (cutoff,) = (
        df.select(order_by)
        .orderBy(order_by)
        .limit(limit)
        .selectExpr(f"max({order_by})")
        .first()
    )
    return df.filter(col(order_by) <= cutoff).orderBy(order_by).limit(limit)


def profile_text(df: DataFrame, columns: Sequence[str] = TICKET_FIELDS) -> DataFrame:
    """Count each text column's present, missing, numeric and timestamp values, and report min and max length."""
    values = _unpivot(df, columns).selectExpr(
        "position", f"{null_if_missing('value')} AS value"
    )
    counts = {
        "n_present": "count(value)",
        "n_missing": "count_if(value IS NULL)",
        "n_numbers": f"count({number('value')})",
        "n_times": f"count({parse_timestamp('value')})",
    }
    lengths = {"min_length": "min(length(value))", "max_length": "max(length(value))"}
    statistics = values.groupBy("position").agg(*named_columns(**counts, **lengths))
    return _attach_column_names(statistics, columns, list(counts)).selectExpr(
        "column_name", "position + 1 AS column_no", *counts, *lengths
    )


def estimate_distinct(
    df: DataFrame, columns: Sequence[str] = TICKET_FIELDS
) -> DataFrame:
    """Return each column's exact `n_present` and an `approx_distinct` that is unaffected by duplicates or row order."""
    aggregates = {
        "n_present": "count(*)",
        "approx_distinct": f"theta_sketch_estimate(theta_sketch_agg(xxhash64(value), {SKETCH_BITS}))",
    }
    values = _unpivot(df, columns).filter(f"NOT {is_missing('value')}")
    statistics = values.groupBy("position").agg(*named_columns(**aggregates))
    return _attach_column_names(statistics, columns, list(aggregates)).drop("position")


def describe_measures(
    df: DataFrame, measures: Mapping[str, str], exact: bool = True
) -> DataFrame:
    """Compute count, mean, stddev, min, max and quartiles for each named numeric expression in `measures`."""
    describe = describe_exactly if exact else describe_approximately
    statistics = describe(_unpivot(df, list(measures.values())), "position", "value")
    return _attach_column_names(statistics, list(measures), ["n"]).drop("position")


def missing_patterns(df: DataFrame) -> DataFrame:
    """Count total and completed rows for each combination of missing fields.

    Rows are grouped by a bitmask of their 16 fields, so the `row_share` window sees at most 65,536 rows.
    """
    bits = {field: 1 << position for position, field in enumerate(TICKET_FIELDS)}
    mask = " | ".join(
        f"IF({is_missing(field)}, {bit}, 0)" for field, bit in bits.items()
    )
    missing_fields = listed(
        f"IF(mask & {bit} > 0, '{field}', NULL)" for field, bit in bits.items()
    )
    patterns = df.groupBy(*named_columns(mask=mask)).agg(
        *named_columns(n_rows="count(*)", n_completed=f"count_if({IS_COMPLETED})")
    )
    return patterns.selectExpr(
        f"concat_ws(',', {missing_fields}) AS missing_fields",
        "bit_count(mask) AS n_fields",
        "n_rows",
        "n_completed",
        "n_rows / sum(n_rows) OVER () AS row_share",
    )
