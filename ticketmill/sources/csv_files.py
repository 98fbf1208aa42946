"""Reader for CSV files of any size that resolves columns from each file's own header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.sql import all_of, named_columns
from ticketmill.operators.lookup import Lookup
from ticketmill.schema import CLEAN, TICKET_FIELDS
from ticketmill.sources.csv_fields import (
    select_field_values,
    split_on_quoted_delimiter,
    split_fields,
    is_plainly_quoted,
    is_well_formed,
    select_plain_values,
    with_header,
)
from ticketmill.sources.csv_records import assemble_records


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str] = TICKET_FIELDS,
    whole_numbers: Sequence[str] = (),
) -> DataFrame:
    """Read the CSV files at or under `paths` into one row per record, with `columns`, `file_id` and `record_no`.

    Columns are matched by name and read as strings, or as BIGINT if in `whole_numbers`. Extra columns are ignored and
    empty values become null. `outcome` is `clean`, or `malformed_record` if a record has an unclosed quote, a different
    field count from its header or an invalid integer. A file whose header doesn't contain each column exactly once
    yields a single `bad_header` row. Invalid rows have null columns and keep their original text in `raw`.
    """
    records_df, first_records_df = assemble_records(
        spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    )
    headers_df = with_header(first_records_df, "record", columns).selectExpr(
        "file_id AS key", "* EXCEPT (file_id, record)"
    )
    joined_df = Lookup.of(headers_df).attach(
        records_df,
        "file_id",
        header_no="record_no",
        is_usable="is_usable",
        width="width",
        positions="positions",
    )
    text_exprs = {name: f"texts[{position}]" for position, name in enumerate(columns)}
    value_exprs = text_exprs | {
        name: f"try_cast({text_exprs[name]} AS BIGINT)" for name in whole_numbers
    }
    is_clean = all_of(
        [
            "texts IS NOT NULL",
            *(
                f"isnull({text_exprs[n]}) = isnull({value_exprs[n]})"
                for n in whole_numbers
            ),
        ]
    )
    fields = f"IF({is_plainly_quoted('cut')}, NULL, {split_fields('record')})"
    parsed = f"""CASE WHEN is_usable AND fields IS NULL THEN {select_plain_values("cut")}
                      WHEN is_usable AND {is_well_formed("fields")} THEN {select_field_values("fields")} END"""
    outcome = f"CASE WHEN is_clean THEN '{CLEAN}' WHEN is_usable THEN 'malformed_record' ELSE 'bad_header' END"
    # Single-element explodes block filter pushdown, which would repeat the parsing for every column a filter tests.
    return (
        joined_df.filter("is_usable = (record_no > header_no)")
        .selectExpr(
            "*", f"explode(array({split_on_quoted_delimiter('record')})) AS cut"
        )
        .selectExpr("*", f"explode(array({fields})) AS fields")
        .selectExpr("*", f"explode(array({parsed})) AS texts")
        .selectExpr("*", f"{is_clean} AS is_clean")
        .selectExpr("* EXCEPT (texts)", "IF(is_clean, texts, NULL) AS texts")
        .select(
            *named_columns(
                **value_exprs, raw="IF(is_clean, NULL, record)", outcome=outcome
            ),
            "file_id",
            "record_no",
        )
    )
