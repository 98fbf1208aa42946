"""Resolution time statistics for completed tickets."""

from pyspark.sql import DataFrame

from ticketmill.functions.sql import named_columns
from ticketmill.functions.text import is_missing, parse_tags
from ticketmill.functions.tickets import ELAPSED_MICROS, IS_COMPLETED, is_complete
from ticketmill.functions.times import hours
from ticketmill.operators.examples import HOURS_SPEC, examples
from ticketmill.operators.quantiles import (
    QUARTILES,
    describe_approximately,
    describe_exactly,
)

TAIL_QUANTILES = {"q50": 0.5, "q90": 0.9, "q99": 0.99}


def _durations(tickets: DataFrame) -> DataFrame:
    """Compute `duration` in hours for completed tickets with all required fields. Invalid timestamps yield null."""
    return tickets.filter(f"{IS_COMPLETED} AND {HOURS_SPEC.complete}").selectExpr(
        "type", "district", f"{hours(ELAPSED_MICROS)} AS duration"
    )


def hours_by_type_and_district(tickets: DataFrame) -> DataFrame:
    """Compute counts and mean, min and max resolution hours per tag and district. Expects one row per ticket.

    A ticket is counted only at each tag's first occurrence, which avoids a distinct count over all ticket IDs.
    """
    exploded = (
        _durations(tickets)
        .selectExpr("district", "duration", f"{parse_tags('type')} AS tags")
        .selectExpr(
            "*", "posexplode(IF(duration IS NULL, NULL, tags)) AS (type_pos, type)"
        )
    )
    statistics = named_columns(
        n_examples="count(*)",
        n_tickets="count_if(array_position(tags, type) = type_pos + 1)",
        mean_hours="avg(duration)",
        min_hours="min(duration)",
        max_hours="max(duration)",
    )
    return exploded.groupBy("type", "district").agg(*statistics)


def quartiles_by_district(tickets: DataFrame) -> DataFrame:
    """Compute the ticket count, mean resolution hours and exact quartiles per district."""
    return describe_exactly(_durations(tickets), "district", "duration").selectExpr(
        "district", "n AS n_tickets", "mean AS mean_hours", *QUARTILES
    )


def tail_quantiles_by_type(tickets: DataFrame) -> DataFrame:
    """Compute the example count and approximate p50, p90 and p99 resolution hours per tag."""
    return describe_approximately(
        examples(tickets), "type", "duration", TAIL_QUANTILES
    ).selectExpr("type", "n AS n_examples", *TAIL_QUANTILES)


def cleaning_bias(raw: DataFrame) -> DataFrame:
    """Compare the count and mean resolution hours of completed rows kept and dropped by cleaning, per district."""
    durations = raw.filter(
        f"{IS_COMPLETED} AND NOT {is_missing('district')}"
    ).selectExpr(
        "district",
        f"{is_complete()} AS complete",
        f"{hours(ELAPSED_MICROS)} AS duration",
    )
    kept_hours = "IF(complete, duration, NULL)"
    dropped_hours = "IF(complete, NULL, duration)"
    statistics = named_columns(
        n_kept=f"count({kept_hours})",
        n_dropped=f"count({dropped_hours})",
        dropped_share=f"try_divide(count({dropped_hours}), count(duration))",
        mean_hours_kept=f"avg({kept_hours})",
        mean_hours_dropped=f"avg({dropped_hours})",
    )
    return (
        durations.groupBy("district").agg(*statistics).filter("n_kept + n_dropped > 0")
    )
