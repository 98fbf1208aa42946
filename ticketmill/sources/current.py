"""Current-state tables that track each ticket's latest row despite duplicate or out-of-order delivery."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators.latest import get_latest_per_key, drop_superseded
from ticketmill.schema import ARRIVAL_ORDER, FILE_POSITION_COLUMNS, delivery_order
from ticketmill.session import materialize, observe_metrics
from ticketmill.sources.keyed import KeyedTable

# Null lineage columns for rows that predate the first delivery.
NULL_LINEAGE_COLUMNS = (
    "CAST(NULL AS DATE) AS extract_date",
    "CAST(NULL AS BIGINT) AS row_id",
)

# Aggregates for the minimum and maximum extract date as ISO strings, which are empty if no row has a date.
EXTRACT_DATE_RANGE_EXPRS = {
    "first_day": "nvl(string(min(extract_date)), '')",
    "last_day": "nvl(string(max(extract_date)), '')",
}


class CurrentStateTable(KeyedTable):
    """A table keyed by `ticket_id`, in which each row carries the `extract_date` and `row_id` of its source row."""

    def __init__(self, spark: SparkSession, path: str, loose_keys: bool = False):
        super().__init__(spark, path, ["ticket_id"], loose_keys)

    @property
    def key(self) -> str:
        """The key column used to match ticket ids; see `with_keys`."""
        return self.keys[0]

    @property
    def last_day(self) -> str:
        """The latest extract date loaded into the table, or an empty string if there is none."""
        return self.notes.get("last_day", "")

    def unless_overtaken(self, changes_df: DataFrame, first_day: str) -> DataFrame:
        """Drop changes superseded by a stored row that was delivered later. No change may predate `first_day`.

        In-order extracts don't require a table scan. For out-of-order ones, Parquet statistics let the scan skip
        files from earlier extracts.
        """
        if not self.exists or first_day > self.last_day:
            return changes_df
        stored_df = self.read().filter(
            f"extract_date >= DATE'{first_day}'"
            if first_day
            else "extract_date IS NOT NULL"
        )
        return drop_superseded(changes_df, stored_df, self.key, ARRIVAL_ORDER)

    def absorb(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> Self:
        """Take the latest row per ticket in `df`, drop superseded rows, apply `transform` and upsert the result."""
        latest_df = get_latest_per_key(
            self.with_keys(df), self.key, delivery_order(df)
        ).drop(*FILE_POSITION_COLUMNS)
        observed_df, get_date_range = observe_metrics(
            latest_df, **EXTRACT_DATE_RANGE_EXPRS
        )
        latest_df = materialize(observed_df)
        changes_df = self.unless_overtaken(latest_df, get_date_range()["first_day"])
        return self.upsert(
            transform(changes_df),
            last_day=max(get_date_range()["last_day"], self.last_day),
        )
