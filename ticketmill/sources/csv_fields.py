"""SQL expressions that split a CSV record into fields and map them to columns by header.

A quote opens a quoted value only at the start of a field. Anything after the closing quote is literal field text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ticketmill.functions.sql import listed

QUOTED = r'"(?:[^"]++|"")*+'
_FIELD_IN_RECORD = rf',((?:{QUOTED}(?:"|\z))?+[^,]*+)'
_UNCLOSED = rf"\A{QUOTED}\z"
_ENCLOSED = r'\A"((?:[^"]++|"")*+)"'


def split_fields(record: str) -> str:
    """Split a record into an array of fields, preserving their quotes."""
    return f"regexp_extract_all(concat(',', {record}), r'{_FIELD_IN_RECORD}', 1)"


def with_header(df: DataFrame, record: str, columns: Sequence[str]) -> DataFrame:
    """Add the header `record`'s `width`, the 1-based `positions` of `columns`, and `is_usable` (each occurs once)."""
    required_names = f"array({listed(map(repr, columns))})"
    return df.selectExpr(
        "*", f"transform({split_fields(record)}, name -> {_unquote('name')}) AS header"
    ).selectExpr(
        "* EXCEPT (header)",
        f"forall({required_names}, name -> size(array_remove(header, name)) = size(header) - 1) AS is_usable",
        "size(header) AS width",
        f"transform({required_names}, name -> CAST(array_position(header, name) AS INT)) AS positions",
    )


def is_well_formed(fields: str) -> str:
    """Check that a record has no unclosed quote and the same field count as its header."""
    return f"(size({fields}) = width AND element_at({fields}, -1) NOT RLIKE r'{_UNCLOSED}')"


def select_field_values(fields: str) -> str:
    """Select and unquote the values at the header's `positions` in a well-formed record. Empty values become null."""
    selected = f"transform(positions, position -> element_at({fields}, position))"
    return f"""transform({selected}, field -> IF(field IN ('', '""'), NULL, {_unquote("field")}))"""


def split_on_quoted_delimiter(record: str) -> str:
    """Split a record on `","`. This is much cheaper than `split_fields`, and sufficient if `is_plainly_quoted`."""
    return f"""split(concat('",', {record}, ',"'), '","')"""


def is_plainly_quoted(tokens: str) -> str:
    """Check that a split record has as many fields as its header, all quoted and without embedded quotes."""
    ends_are_empty = f"element_at({tokens}, 1) = '' AND element_at({tokens}, -1) = ''"
    return f"""(size({tokens}) = width + 2 AND {ends_are_empty} AND NOT contains(concat_ws('', {tokens}), '"'))"""


def select_plain_values(tokens: str) -> str:
    """Select values as `select_field_values` does, for a record that passes `is_plainly_quoted`."""
    return f"transform(positions, position -> IF({tokens}[position] = '', NULL, {tokens}[position]))"


def _unquote(field: str) -> str:
    """Unquote a field, skipping the regex in the common case where it contains exactly two quotes."""
    stripped = f"""replace({field}, '"', '')"""
    unescaped = f"""replace(regexp_extract({field}, r'{_ENCLOSED}', 1), '""', '"')"""
    return f"""CASE WHEN NOT startswith({field}, '"') THEN {field}
                    WHEN octet_length({stripped}) = octet_length({field}) - 2 THEN {stripped}
                    ELSE concat({unescaped}, regexp_replace({field}, r'{_ENCLOSED}', '')) END"""
