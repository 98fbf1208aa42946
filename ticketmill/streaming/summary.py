"""Mean resolution hours by tag and district, updated incrementally as tickets are completed, corrected and reopened.

Streaming aggregations cannot retract rows, so each ticket's contribution is stored in a keyed table. The summary
is updated with the delta between the old and new contributions of the changed tickets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketmill.functions.sql import named_columns
from ticketmill.functions.tickets import ELAPSED_MICROS, IS_COMPLETED, is_loadable
from ticketmill.functions.times import hours
from ticketmill.operators.examples import HOURS_SPEC, explode_tags
from ticketmill.schema import delivery_order
from ticketmill.sources.current import NULL_LINEAGE_COLUMNS, CurrentStateTable
from ticketmill.sources.tables import Table
from ticketmill.streaming.schedule import Schedule


def _compute_contributions(tickets: DataFrame) -> DataFrame:
    """Compute each row's contribution to the summary. `micros` is null for rows excluded from the aggregation."""
    micros_expr = (
        f"IF({IS_COMPLETED} AND {HOURS_SPEC.complete}, {ELAPSED_MICROS}, NULL)"
    )
    return tickets.selectExpr(
        "ticket_id",
        *delivery_order(tickets),
        "type",
        "district",
        f"{micros_expr} AS micros",
    )


def _to_signed_deltas(contributions: DataFrame, sign: int) -> DataFrame:
    """Convert contributions to per-tag deltas, with `sign` 1 to add them or -1 to retract them.

    Totals are integer microseconds, so retractions introduce no rounding error.
    """
    return explode_tags(contributions, only_if="micros IS NOT NULL").selectExpr(
        "type",
        "district",
        f"{sign}L AS n_examples",
        f"CAST({sign} * micros AS DECIMAL(38, 0)) AS total_micros",
    )


def _apply_pending_changes(summary: Table, contributions: CurrentStateTable) -> None:
    """Apply pending contribution changes to the summary, including any left by an interrupted batch."""
    current_version = contributions.version.number
    if not summary.exists:
        totals = _to_signed_deltas(contributions.read(), 1)
    elif summary.notes["contributions_version"] < current_version:
        before, after = contributions.changed_since(
            summary.notes["contributions_version"]
        )
        totals = (
            summary.read()
            .unionByName(_to_signed_deltas(before, -1))
            .unionByName(_to_signed_deltas(after, 1))
        )
    else:
        return
    agg_exprs = named_columns(
        n_examples="sum(n_examples)", total_micros="sum(total_micros)"
    )
    updated_summary = (
        totals.groupBy("type", "district").agg(*agg_exprs).filter("n_examples > 0")
    )
    summary.replace(updated_summary, contributions_version=current_version)


def _get_summary_tables(
    spark: SparkSession, path: str
) -> tuple[Table, CurrentStateTable]:
    return Table(spark, f"{path}/summary"), CurrentStateTable(
        spark, f"{path}/contributions"
    )


def start_resolution_summary(
    extracts: DataFrame, initial_tickets: DataFrame, path: str, schedule: Schedule
) -> StreamingQuery:
    """Update the summary at `path` after each micro-batch. `initial_tickets` is read only once, to bootstrap it."""
    summary, contributions = _get_summary_tables(initial_tickets.sparkSession, path)
    if not contributions.exists:
        contributions.replace(
            _compute_contributions(
                initial_tickets.selectExpr("*", *NULL_LINEAGE_COLUMNS)
            )
        )
    _apply_pending_changes(summary, contributions)

    def apply_batch(batch: DataFrame, _batch_key: str) -> None:
        summary, contributions = _get_summary_tables(batch.sparkSession, path)
        _apply_pending_changes(summary, contributions.absorb(batch))

    return schedule.for_each_batch(
        _compute_contributions(extracts.filter(is_loadable())), apply_batch
    )


def read_resolution_summary(spark: SparkSession, path: str) -> DataFrame:
    """Return the current `n_examples` and `mean_hours` for each tag and district."""
    mean_hours_expr = f"{hours('double(total_micros)')} / n_examples AS mean_hours"
    return (
        Table(spark, f"{path}/summary")
        .read()
        .selectExpr("type", "district", "n_examples", mean_hours_expr)
    )
