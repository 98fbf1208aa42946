"""Small helpers for composing SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg` from `name="SQL expression"` arguments."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def listed(expressions: Iterable[str]) -> str:
    """Join expressions into a comma-separated argument list."""
    return ", ".join(expressions)


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return f"({' OR '.join(conditions) or 'false'})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return f"({' AND '.join(conditions) or 'true'})"


def double(value: float | None) -> str:
    """Format a Python float as a SQL DOUBLE literal without losing precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def column_name_at(names: Iterable[str], index: str) -> str:
    """Look up the column name at the zero-based `index` in `names`."""
    return f"array({listed(map(repr, names))})[{index}]"
