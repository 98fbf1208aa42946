"""The CSV dialect used by the feed and all exports.

Quotes are escaped by doubling, values may span lines and nothing is trimmed, so a round trip is lossless.
"""

READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    # This defaults to NUL, which the reader would then drop next to a quote or a line break.
    "charToEscapeQuoteEscaping": '"',
    # Fail on a header that doesn't match the schema instead of shifting values between columns.
    "enforceSchema": False,
}

# Limit the records per file, because Spark's built-in reader processes each multiline file in a single task.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 200_000,
}
