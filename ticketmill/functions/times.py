"""Expressions for parsing timestamps and computing durations."""

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATETIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}(?::[0-9]{2})?)"


def parse_timestamp(text: str) -> str:
    """Parse an ISO timestamp, or return null if it is invalid. The time zone defaults to UTC.

    The regex rejects the lenient formats that a cast accepts, and the cast rejects invalid calendar dates.
    """
    with_timezone = (
        rf"CASE WHEN {text} RLIKE r'{_DATETIME_PATTERN}{_TIMEZONE_PATTERN}\z' THEN {text}"
        rf" WHEN {text} RLIKE r'{_DATETIME_PATTERN}\z' THEN concat({text}, 'Z') END"
    )
    return f"try_cast({with_timezone} AS TIMESTAMP_LTZ)"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds between two timestamps; negative if `end` is before `start`."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def hours(micros: str) -> str:
    """Convert microseconds to fractional hours."""
    return f"({micros} / {MICROS_PER_HOUR}D)"


def whole_days(micros: str) -> str:
    """Convert microseconds to days, rounding down: -30 minutes becomes -1."""
    return f"(({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return (
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400D) AS INT))"
    )


def utc_date_text(timestamp: str) -> str:
    """Format the UTC date of a timestamp as `YYYY-MM-DD`."""
    return f"CAST({utc_date(timestamp)} AS STRING)"
