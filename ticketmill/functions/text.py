"""Expressions for parsing missing values, numbers, tag sets and coordinates from strings."""

from ticketmill.functions.sql import listed

# Missing-value tokens produced by spreadsheets and CSV exporters.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NUMBER_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
# Matches leading and trailing whitespace, and whitespace around commas.
_PADDING_PATTERN = f"(?<![^,]){_WHITESPACE_PATTERN}++|{_WHITESPACE_PATTERN}++(?![^,])"


def is_missing(text: str) -> str:
    """Check for null or a missing-value token, without trimming. Never evaluates to null."""
    return f"(coalesce({text}, '') IN ({listed(map(repr, MISSING_TOKENS))}))"


def null_if_missing(text: str) -> str:
    """Replace missing-value tokens with null."""
    return f"IF({is_missing(text)}, NULL, {text})"


def is_finite(value: str) -> str:
    """Check that a double is neither NaN nor infinite. Evaluates to null for null input."""
    return f"(abs({value}) < CAST('Infinity' AS DOUBLE))"


def number(text: str) -> str:
    """Parse an unpadded, finite decimal number in ASCII digits as a double; return null for anything else."""
    value = f"try_cast({text} AS DOUBLE)"
    return (
        f"IF({text} RLIKE r'{_NUMBER_PATTERN}' AND {is_finite(value)}, {value}, NULL)"
    )


def is_integer(text: str) -> str:
    """Check for an optionally signed integer of at most 18 digits, which always fits in 64 bits."""
    return f"({text} RLIKE r'{_INTEGER_PATTERN}')"


def to_exact_int(value: str) -> str:
    """Cast a double to a 32-bit integer, or return null if it has a fractional part or overflows."""
    return f"IF({value} = rint({value}), try_cast({value} AS INT), NULL)"


def parse_tags(text: str) -> str:
    """Parse a set such as `{a, b}` into an array of trimmed tags, preserving order, duplicates and empty tags."""
    inner = f"btrim({text}, '{{}}')"
    trimmed = f"regexp_replace({inner}, r'{_PADDING_PATTERN}', '')"
    return f"split(IF({text} RLIKE r'{_WHITESPACE_PATTERN}', {trimmed}, {inner}), ',')"


def split_part(text: str, position: int) -> str:
    """Return the untrimmed comma-separated part at the one-based `position`, or null if absent or empty."""
    return f"nullif(split_part({text}, ',', {position}), '')"


def indicator(column: str) -> str:
    """Build the one-hot feature name for a column's value, such as `district_North`."""
    return f"concat('{column}_', {column})"
