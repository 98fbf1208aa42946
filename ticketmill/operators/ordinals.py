"""Global row numbering without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ticketmill.functions.sql import listed, named_columns
from ticketmill.session import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> tuple[DataFrame, int]:
    """Add a 0-based row number by `order_by`, which must have no ties. Return the DataFrame and its row count.

    The sort creates balanced range partitions, each numbered locally. Only per-partition summaries are
    collected. The sort is materialized because its partition boundaries come from a sample.
    """
    ordered = df.orderBy(*map(expr, order_by))
    partitioned = materialize(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total = 0
    for partition_id, first_id, size in partition_stats:
        offsets[partition_id] = total - first_id
        total += size
    row_number_expr = (
        f"_serial + array({listed(f'{offset}L' for offset in offsets)})[_slice]"
    )
    return (
        partitioned.selectExpr(
            "* EXCEPT (_slice, _serial)", f"{row_number_expr} AS {output_column}"
        ),
        total,
    )


def take_first_rows(
    df: DataFrame, order_by: Sequence[str], limit: int
) -> tuple[DataFrame, int]:
    """The first `count` rows by `order`, which must be whole numbers without ties, and the number of all rows.

    Spark's own top-k sends `count` rows of every partition to a single task. So the counting pass also deals the
    rows into `count` piles and finds the first of each. The result can't reach past the last of those, and only
    about `count * ln(count)` rows come before it, however large the table is.
    """
    sort_key = f"array({listed(order_by)})"
    buckets = df.groupBy(
        expr(f"pmod(xxhash64({listed(order_by)}), {max(limit, 1)})")
    ).agg(*named_columns(size="count(*)", head=f"min({sort_key})"))
    total, n_buckets, upper_bound = buckets.selectExpr(
        "coalesce(sum(size), 0)", "count(*)", "max(head)"
    ).first()
    if n_buckets and n_buckets == limit:
        df = df.filter(
            f"{sort_key} <= array({listed(f'{value}L' for value in upper_bound)})"
        )
    return df.orderBy(*map(expr, order_by)).limit(limit), total


def with_contiguous_folds(
    df: DataFrame, order_by: Sequence[str], n_folds: int = 5
) -> DataFrame:
    """Add `row_no` and `fold_no`, assigning sorted rows to contiguous folds of near-equal size, larger folds first."""
    numbered, total = with_row_number(df, order_by, "row_no")
    size, remainder = divmod(total, n_folds)
    fold_expr = f"IF(row_no < {remainder * (size + 1)}, row_no DIV {size + 1}, (row_no - {remainder}) DIV {max(size, 1)})"
    return numbered.selectExpr("*", f"CAST({fold_expr} AS INT) AS fold_no")


def contiguous_fold_expr(df: DataFrame, key: str, n_folds: int = 5) -> str:
    """Build a SQL expression mapping a unique integer key to its contiguous fold. Only the keys are sorted."""
    key_folds = with_contiguous_folds(df.select(key), [key], n_folds)
    fold_starts = (
        key_folds.filter("fold_no > 0").groupBy("fold_no").agg(F.min(key)).collect()
    )
    return " + ".join(
        ["int(0)", *(f"int({key} >= {start}L)" for _, start in fold_starts)]
    )


def with_pagination(
    df: DataFrame, order_by: Sequence[str], page_size: int
) -> DataFrame:
    """Add 0-based `page_no` and `page_pos` columns. Only the last page may be partial."""
    numbered, _ = with_row_number(df, order_by, "_ordinal")
    return numbered.selectExpr(
        "* EXCEPT (_ordinal)",
        f"_ordinal DIV {page_size} AS page_no",
        f"CAST(_ordinal % {page_size} AS INT) AS page_pos",
    )


def with_previous_row(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a `previous` struct holding the preceding row for the same key. Each key's first row is dropped.

    `lag` would sort a hot key's whole history in one task. This uses a self-join on row numbers instead,
    which are unique and therefore evenly distributed.
    """
    numbered, _ = with_row_number(df, [key, *order_by], "_ordinal")
    previous = numbered.selectExpr(
        key, "_ordinal + 1 AS _ordinal", f"struct({listed(df.columns)}) AS previous"
    )
    return numbered.join(previous, [key, "_ordinal"]).drop("_ordinal")
