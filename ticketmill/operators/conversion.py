"""Type conversions for ticket rows stored as strings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ticketmill.functions.text import is_missing, number, split_part, to_exact_int
from ticketmill.functions.tickets import ACTIVITY_AT, OPENED_AT
from ticketmill.functions.times import hours, micros_between, utc_date_text, whole_days


def cast_ticket_columns(tickets_df: DataFrame) -> DataFrame:
    """Cast timestamp and numeric columns, and add the opening date and durations. Unparseable values become null."""
    numeric_casts = {
        column: number(f"trim({column})")
        for column in ("star", "count_reopen", "latitude", "longitude")
    }
    conversions = {
        "timestamp": OPENED_AT,
        "last_activity": ACTIVITY_AT,
        **numeric_casts,
    }
    elapsed_micros = micros_between("`timestamp`", "last_activity")
    return (
        tickets_df.drop("coords")
        .withColumns(
            {column: expr(conversion) for column, conversion in conversions.items()}
        )
        .withColumn("count_reopen", expr(to_exact_int("count_reopen")))
        .selectExpr(
            "*",
            f"{utc_date_text('`timestamp`')} AS opened_on",
            f"{hours(elapsed_micros)} AS duration_hours",
            f"{whole_days(elapsed_micros)} AS duration_days",
        )
    )


def validate_coordinates(df: DataFrame) -> DataFrame:
    """Return the rows that have `coords`, adding numeric `longitude` and `latitude` and a validation `status`.

    The status is `malformed`, `ok`, `swapped` (valid only when read latitude first) or `out_of_range`.
    """
    longitude, latitude = (
        f"trim({split_part('coords', position)})" for position in (1, 2)
    )
    return (
        df.filter(f"NOT {is_missing('coords')}")
        .selectExpr("*", f"{longitude} AS longitude", f"{latitude} AS latitude")
        .withColumns(
            {column: expr(number(column)) for column in ("longitude", "latitude")}
        )
        .selectExpr(
            "*",
            """CASE WHEN size(split(coords, ',')) <> 2 OR longitude IS NULL OR latitude IS NULL THEN 'malformed'
                    WHEN abs(longitude) <= 180 AND abs(latitude) <= 90 THEN 'ok'
                    WHEN abs(latitude) <= 180 AND abs(longitude) <= 90 THEN 'swapped'
                    ELSE 'out_of_range' END AS status""",
        )
    )
