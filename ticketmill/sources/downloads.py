"""Parse raw CSV downloads (one `body` per row) with inconsistent headers and possibly malformed records.

Spark's CSV reader applies one column order to all files and can't report which record of which file was malformed.
Instead, two regular expressions split bodies into records and fields, and columns are mapped by each file's header.
"""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.sql import listed, column_name_at, named_columns
from ticketmill.functions.text import is_integer, number, null_if_missing
from ticketmill.operators.lookup import Lookup
from ticketmill.schema import CLEAN, TICKET_FIELDS
from ticketmill.session import materialize
from ticketmill.sources.csv_fields import (
    QUOTED,
    select_field_values,
    split_fields,
    is_well_formed,
    with_header,
)

# Matches quoted fields, unquoted text, stray quotes and carriage returns that aren't line endings.
# An unclosed quote consumes the rest of the input.
_RECORD_PATTERN = rf'(?:(?<![^,\n]){QUOTED}(?:"|\z)|[^"\r\n]++|"|\r(?!\n|\z))++'


def read_download_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under `path` as `file_id` (the file path), `fetched_at` (UTC) and `body`."""
    fetched_at = "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.selectExpr(
        "path AS file_id", f"{fetched_at} AS fetched_at", "string(content) AS body"
    )


def _parse_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's `status`, data `records`, header `width` and the `positions` of the 16 fields."""
    body_without_bom = (
        r"IF(startswith(body, '\uFEFF'), substring(body, 2), coalesce(body, ''))"
    )
    lines_df = files_df.selectExpr(
        "*", f"regexp_extract_all({body_without_bom}, r'{_RECORD_PATTERN}', 0) AS lines"
    )
    return with_header(lines_df, "get(lines, 0)", TICKET_FIELDS).selectExpr(
        *files_df.columns,
        "CASE WHEN size(lines) = 0 THEN 'empty' WHEN is_usable THEN 'ok' ELSE 'bad_header' END AS status",
        "slice(lines, 2, size(lines)) AS records",
        "width",
        "positions",
    )


def parse_download_records(files_df: DataFrame) -> DataFrame:
    """Return one row per record, with a 1-based `record_no` and the 16 fields, plus one row per invalid file.

    `outcome` is `clean`, `malformed_record`, `bad_header` or `empty`. Rejected rows have null fields and keep
    their original text in `raw`. Input columns other than `body` are passed through.
    """
    passthrough_columns = [column for column in files_df.columns if column != "body"]
    return (
        _parse_headers(files_df)
        .selectExpr(
            "*",
            "posexplode(IF(status = 'ok', records, array(body))) AS (record_pos, record)",
        )
        .selectExpr("*", f"IF(status = 'ok', {split_fields('record')}, NULL) AS fields")
        .selectExpr(
            "*",
            f"""CASE WHEN status <> 'ok' THEN status
                     WHEN {is_well_formed("fields")} THEN '{CLEAN}'
                     ELSE 'malformed_record' END AS outcome""",
        )
        .selectExpr(
            "*",
            f"IF(outcome = '{CLEAN}', {select_field_values('fields')}, NULL) AS ticket",
        )
        .selectExpr(
            *passthrough_columns,
            "IF(status = 'ok', record_pos + 1, NULL) AS record_no",
            *(
                f"ticket[{position}] AS {field}"
                for position, field in enumerate(TICKET_FIELDS)
            ),
            f"IF(outcome = '{CLEAN}', NULL, record) AS raw",
            "outcome",
        )
    )


def audit_downloads(files_df: DataFrame) -> DataFrame:
    """Report each file's status, header differences, valid and malformed record counts, and the file it duplicates."""
    valid_count = f"size(filter(transform(records, line -> {split_fields('line')}), cut -> {is_well_formed('cut')}))"
    audit_df = materialize(
        _parse_headers(files_df).selectExpr(
            "file_id",
            "status",
            "IF(status = 'empty', NULL, size(filter(positions, position -> position = 0))) AS absent_fields",
            "IF(status = 'ok', positions <> sort_array(positions), NULL) AS reordered",
            f"IF(status = 'ok', bigint({valid_count}), NULL) AS n_well_formed",
            "size(records) AS n_records",
            "IF(status = 'empty', NULL, sha2(body, 256)) AS digest",
        )
    )
    duplicates_df = (
        audit_df.groupBy(*named_columns(key="digest"))
        .agg(*named_columns(first_id="min(file_id)", copies="count(digest)"))
        .filter("copies > 1")
    )
    return (
        Lookup.of(duplicates_df)
        .attach(audit_df, "digest", first_id="first_id")
        .selectExpr(
            "* EXCEPT (n_records, digest, first_id)",
            "n_records - n_well_formed AS n_malformed",
            "nullif(first_id, file_id) AS repeat_of",
        )
    )


def infer_types(files_df: DataFrame) -> DataFrame:
    """Infer the type (`integer`, `double` or `string`) and count missing values for each field of each valid file.

    Integer columns with missing values are inferred as doubles, as in data frames without nullable integers.
    """
    ticket_expr = f"IF(outcome = '{CLEAN}', array({listed(TICKET_FIELDS)}), NULL)"
    values_df = (
        parse_download_records(files_df)
        .selectExpr("file_id", f"posexplode({ticket_expr}) AS (position, text)")
        .selectExpr("file_id", "position", f"{null_if_missing('text')} AS value")
    )
    aggregations = named_columns(
        column_name=column_name_at(TICKET_FIELDS, "position"),
        inferred_type=f"""CASE WHEN count_if({is_integer("value")}) = count(*) THEN 'integer'
                               WHEN count({number("value")}) = count(value) THEN 'double'
                               ELSE 'string' END""",
        n_present="count(value)",
        n_missing="count_if(value IS NULL)",
    )
    return values_df.groupBy("file_id", "position").agg(*aggregations).drop("position")
