"""Parse JSON feed responses and model scoring requests, stored as one `body` per row."""

from pyspark.sql import DataFrame

from ticketmill.functions.text import is_finite
from ticketmill.schema import CLEAN, TICKET_FIELDS, string_schema

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"


def _parse_json_body(df: DataFrame, data_type: str) -> DataFrame:
    """Parse `body` into a `document` column, which is null unless the body is exactly one JSON value of `data_type`.

    `from_json` ignores trailing text and coerces a single object to a one-element array. Wrapping the body in an
    envelope prevents both: the final sentinel key is only reached if the body terminates correctly. A body could
    close the envelope and inject that key, but not for both a square bracket and a brace, so both forms are checked.
    """
    envelope_schema = f"content array<{data_type}>, closed boolean, broken string"
    array_envelope = f"""from_json(concat('{{"content":[', body, '],"closed":true}}'), '{envelope_schema}', {_STRICT_JSON_OPTIONS})"""
    object_envelope = f"""from_json(concat('{{"content":', body, ',"closed":true}}'), 'closed boolean', {_STRICT_JSON_OPTIONS})"""
    is_valid = f"_parsed.broken IS NULL AND _parsed.closed AND size(_parsed.content) = 1 AND {object_envelope}.closed"
    return df.selectExpr("*", f"{array_envelope} AS _parsed").selectExpr(
        "* EXCEPT (_parsed)", f"IF({is_valid}, _parsed.content[0], NULL) AS document"
    )


def parse_feed_records(responses_df: DataFrame) -> DataFrame:
    """Return one `clean` row per ticket, with a 1-based `record_no` and the 16 fields. Empty strings become null.

    A body that isn't an array of objects produces one `malformed_response` row, with the original text in `raw`.
    """
    all_objects = "forall(document, ticket -> ticket IS NOT NULL)"
    return (
        _parse_json_body(
            responses_df.select("response_id", "body"),
            f"array<struct<{string_schema(TICKET_FIELDS)}>>",
        )
        .selectExpr("*", f"coalesce({all_objects}, false) AS accepted")
        .selectExpr(
            "response_id", "accepted", "document", "IF(accepted, NULL, body) AS raw"
        )
        .selectExpr(
            "*", "posexplode(IF(accepted, document, array(NULL))) AS (position, ticket)"
        )
        .selectExpr(
            "response_id",
            "IF(accepted, position + 1, NULL) AS record_no",
            *(f"nullif(ticket.{field}, '') AS {field}" for field in TICKET_FIELDS),
            "raw",
            f"IF(accepted, '{CLEAN}', 'malformed_response') AS outcome",
        )
    )


def parse_scoring_requests(requests_df: DataFrame) -> DataFrame:
    """Parse each scoring request into `columns` and `data`. Both are null if the body is invalid.

    A valid body has string column names and exactly one finite number per column in every data row.
    """
    # Parse column names as variants because a string type would also accept numbers and objects.
    parsed_df = _parse_json_body(
        requests_df, "struct<columns array<variant>, data array<array<double>>>"
    )
    is_valid = f"""forall(document.columns, name -> schema_of_variant(name) = 'STRING')
        AND forall(document.data, line -> size(line) = size(document.columns))
        AND forall(flatten(document.data), x -> {is_finite("x")})"""
    return parsed_df.selectExpr(
        "* EXCEPT (document)", f"IF({is_valid}, document, NULL) AS request"
    ).selectExpr(
        "* EXCEPT (request)",
        "transform(request.columns, name -> string(name)) AS columns",
        "request.data",
    )
