"""Row-level expressions and validation rules for tickets.

Each rule is repeated for 16 fields within one generated method, and the JVM does not JIT-compile methods larger than
8,000 bytes. The checks are therefore kept as short as possible; `tests/test_plans.py` enforces the limit.
"""

from collections import defaultdict
from collections.abc import Collection

from ticketmill.functions.sql import any_of, listed
from ticketmill.functions.text import is_missing
from ticketmill.functions.times import parse_timestamp, micros_between
from ticketmill.schema import COMPLETED, TICKET_FIELDS, WIDTHS

IS_COMPLETED = f"(state = '{COMPLETED}')"
OPENED_AT = parse_timestamp("`timestamp`")
ACTIVITY_AT = parse_timestamp("last_activity")
ELAPSED_MICROS = micros_between(OPENED_AT, ACTIVITY_AT)

# Row and per-field hashes for detecting changes between two versions of a ticket
# without shuffling long comments. The collision probability for a pair is 1 in 2^64.
FINGERPRINT = f"xxhash64({listed(TICKET_FIELDS)})"
FIELD_FINGERPRINTS = f"array({listed(f'xxhash64({field})' for field in TICKET_FIELDS)})"


def is_complete(fields: Collection[str] = TICKET_FIELDS) -> str:
    """Check that none of the fields is missing."""
    return f"(NOT {any_of(map(is_missing, fields))})"


def fits_widths() -> str:
    """Check that no field exceeds its column width in code points. Never evaluates to null."""
    return f"(({_exceeds_max_width('octet_length')} AND {_exceeds_max_width('length')}) IS NOT TRUE)"


def _exceeds_max_width(length_func: str) -> str:
    """Check whether any field exceeds its column width, as measured by `length_func`.

    Counting code points scans the whole string, so callers check byte length first, which rules out most rows.
    """
    lengths_by_width = defaultdict(list)
    for field in TICKET_FIELDS:
        lengths_by_width[WIDTHS[field]].append(f"{length_func}({field})")
    return any_of(
        f"greatest(0, {listed(lengths_by_width[width])}) > {width}"
        for width in lengths_by_width
    )


def is_loadable() -> str:
    """Check that no field is missing or exceeds its column width."""
    return f"({is_complete()} AND {fits_widths()})"


def first_missing_field(fields: Collection[str] = TICKET_FIELDS) -> str:
    """Return the name of the first missing field among `fields`, in feed order, or null if there is none."""
    cases = (
        f"WHEN {is_missing(field)} THEN '{field}'"
        for field in TICKET_FIELDS
        if field in fields
    )
    return f"CASE {' '.join(cases)} END"


def first_oversized_field() -> str:
    """Return the name of the first field that exceeds its column width, or null if there is none."""
    cases = (
        f"WHEN length({field}) > {WIDTHS[field]} THEN '{field}'"
        for field in TICKET_FIELDS
    )
    return f"IF({_exceeds_max_width('octet_length')}, CASE {' '.join(cases)} END, NULL)"
