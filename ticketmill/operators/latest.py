"""Deduplicate records by keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ticketmill.functions.sql import listed, named_columns


def get_latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the latest row per key by `order_by` (nulls sort first), plus any additional `aggregates`.

    Uses an aggregate rather than a window, so each task shuffles at most one row for a hot key.
    """
    columns = df.columns
    latest_expr = f"max_by(struct({listed(column for column in columns if column != key)}), struct({listed(order_by)}))"
    latest = df.groupBy(*named_columns(_key=key)).agg(
        *named_columns(_last=latest_expr, **aggregates)
    )
    # If the key is a plain column, reuse the grouping column so a later join on it avoids a second shuffle.
    select_exprs = (
        f"_key AS {column}" if column == key else f"_last.{column}"
        for column in columns
    )
    return latest.selectExpr(*select_exprs, *aggregates)


def drop_superseded(
    changes: DataFrame, stored: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Drop the `changes` whose key already has a newer row in `stored`, according to `order_by`."""
    sort_key = f"struct({listed(order_by)})"
    stored_versions = stored.select(
        *named_columns(_stored_key=key, _stored_rank=sort_key)
    )
    return changes.join(
        stored_versions,
        expr(f"{key} = _stored_key AND {sort_key} < _stored_rank"),
        "left_anti",
    )
