"""Filter tickets by creation date or last activity date."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from ticketmill.functions.sql import all_of
from ticketmill.functions.tickets import ACTIVITY_AT, OPENED_AT
from ticketmill.functions.times import parse_timestamp, utc_date, utc_date_text
from ticketmill.operators.ordinals import take_first_rows

# Maximum number of rows the feed returns per request.
REQUEST_CAP = 25_000


def filter_active_between(
    df: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Keep rows whose last activity falls in the inclusive UTC date range. Either bound may be omitted."""
    return df.filter(_in_date_range("last_activity", start_date, end_date))


def filter_created_between(
    df: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Keep rows created in the inclusive UTC date range, adding the creation date as `opened_on`."""
    return df.filter(_in_date_range("`timestamp`", start_date, end_date)).selectExpr(
        "*", f"{utc_date_text(OPENED_AT)} AS opened_on"
    )


def _in_date_range(column: str, start_date: date | None, end_date: date | None) -> str:
    """Build a predicate that matches valid timestamp strings in the date range.

    A timestamp starts with its local date, which is within a day of the UTC date, so a string comparison runs first.
    It is pushed down to the scan, where it skips whole files, and it avoids parsing most other out-of-range rows.
    """
    prefilters = []
    exact_filters = []
    date_expr = utc_date(parse_timestamp(column))
    if start_date:
        prefilters.append(f"{column} >= '{start_date - timedelta(days=1)}'")
        exact_filters.append(f"{date_expr} >= DATE'{start_date}'")
    if end_date:
        prefilters.append(f"{column} < '{end_date + timedelta(days=2)}'")
        exact_filters.append(f"{date_expr} <= DATE'{end_date}'")
    return all_of(prefilters + exact_filters or [f"{date_expr} IS NOT NULL"])


def get_oldest_changes(
    df: DataFrame, start_date: date, cap: int = REQUEST_CAP
) -> DataFrame:
    """Return the `cap` oldest changes since `start_date`, with `activity_at` and the overflow count `n_left_out`."""
    changes = filter_active_between(df, start_date).selectExpr(
        "*", f"{ACTIVITY_AT} AS activity_at"
    )
    oldest, total = take_first_rows(
        changes, ["unix_micros(activity_at)", "row_id"], cap
    )
    return oldest.selectExpr("*", f"{max(total - cap, 0)}L AS n_left_out")
