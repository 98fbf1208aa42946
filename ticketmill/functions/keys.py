"""Key normalisation that ignores case, accents and trailing spaces, like a typical SQL collation."""

import unicodedata

# The Unicode blocks for accented Latin letters and for combining diacritical marks.
_LATIN_CODE_POINTS = (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))
_COMBINING_ACCENTS = r"[\u0300-\u036F]"

_BASE_LETTERS = {
    letter: base
    for letter in map(chr, _LATIN_CODE_POINTS)
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
} | {"ς": "σ"}


def normalise_key(key: str) -> str:
    """Lowercase a key and strip accents and trailing spaces. Unlike a collation, this can be stored and bucketed."""
    unaccented = f"translate(lower({key}), '{''.join(_BASE_LETTERS)}', '{''.join(_BASE_LETTERS.values())}')"
    return f"rtrim(regexp_replace({unaccented}, r'{_COMBINING_ACCENTS}', ''))"
