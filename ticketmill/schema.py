"""Column names, widths and constants shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Ticket fields, in feed order.
TICKET_FIELDS = (
    "ticket_id",
    "type",
    "organization",
    "comment",
    "coords",
    "photo",
    "photo_after",
    "address",
    "subdistrict",
    "district",
    "province",
    "timestamp",
    "state",
    "star",
    "count_reopen",
    "last_activity",
)
STORED_COLUMNS = (*TICKET_FIELDS, "latitude", "longitude")

# Maximum length of each stored column, in code points.
WIDTHS = dict.fromkeys(STORED_COLUMNS, 255) | {
    "organization": 1_000,
    "comment": 10_000,
    "address": 1_000,
}

# The state of a completed ticket.
COMPLETED = "เสร็จสิ้น"

# Sort columns that put extract rows in delivery order.
ARRIVAL_ORDER = ("extract_date", "row_id")

# Columns that sources add to break ties in `ARRIVAL_ORDER`.
FILE_POSITION_COLUMNS = ("file_id", "record_no")

# Categorical features, in the order used to index their indicators.
CATEGORICAL_COLUMNS = ("type", "district", "province")

# The `outcome` of a row that passed validation. Any other outcome is a rejection reason.
CLEAN = "clean"


def delivery_order(df: DataFrame) -> list[str]:
    """Return the columns of `df` that define delivery order, most significant first."""
    return [
        column
        for column in (*ARRIVAL_ORDER, *FILE_POSITION_COLUMNS)
        if column in df.columns
    ]


def string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema that declares each of `columns` as a string."""
    return ", ".join(f"`{name}` string" for name in columns)


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise a ValueError listing the `columns` missing from `df`, if any."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"{dataset_name} lacks the columns: {', '.join(missing)}")
