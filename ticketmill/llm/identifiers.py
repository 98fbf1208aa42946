"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers.

For each kind, the leftmost non-overlapping matches are validated, and invalid ones are dropped without retrying
shorter matches. The patterns never rescan a run of characters, so they run in linear time on any input.
"""

import re
from typing import NamedTuple

_NOT_DIGITS = re.compile("[^0-9]+")


class Span(NamedTuple):
    """A text span with zero-based, end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


def _has_domain(match: str) -> bool:
    return "@" in match


def _has_valid_octets(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _passes_luhn(match: str) -> bool:
    digits = _NOT_DIGITS.sub("", match)
    products = (int(digit) << (pos % 2) for pos, digit in enumerate(reversed(digits)))
    return (
        16 <= len(digits) <= 19
        and sum(product // 10 + product % 10 for product in products) % 10 == 0
    )


def _has_phone_length(match: str) -> bool:
    return 8 <= len(_NOT_DIGITS.sub("", match)) <= 15


# Maps each kind to (prefilter characters, pattern, validator). A valid match contains at least one prefilter
# character. The email pattern also consumes local parts with no domain, which its validator then rejects.
_IDENTIFIER_RULES = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        _has_domain,
    ),
    "ip": (
        "0123456789",
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _has_valid_octets,
    ),
    "card": ("0123456789", re.compile(r"[0-9](?:[ -]?[0-9]++)+"), _passes_luhn),
    "phone": ("+", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _has_phone_length),
}
IDENTIFIER_KINDS = tuple(_IDENTIFIER_RULES)


def find_identifiers(text: str) -> list[Span]:
    """Return all identifier spans, ordered by kind and then start offset. Spans of different kinds may overlap."""
    return [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _IDENTIFIER_RULES.items()
        if any(char in text for char in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def normalise_entity(text: str, span: Span) -> str:
    """Return the span's canonical `kind:value` form: digits only for card and phone numbers, otherwise lowercase."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_NOT_DIGITS.sub('', value) if span.kind in ('card', 'phone') else value.lower()}"
