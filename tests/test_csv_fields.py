"""Tests for the parsing fast path for fully quoted CSV records. The malformed records are synthetic."""

from itertools import product

from tests import brute_force
from ticketmill.session import create_local_dataframe
from ticketmill.sources.csv_fields import (
    split_on_quoted_delimiter,
    is_plainly_quoted,
    select_plain_values,
)


def test_quoted_fast_path_matches_reference_parser(spark):
    raw_records = (
        "".join(chars)
        for length in range(1, 10)
        for chars in product('",é', repeat=length)
    )
    df = create_local_dataframe(
        spark, ({"record": text} for text in raw_records), "record string"
    )
    split_df = df.selectExpr(
        "*",
        "2 AS width",
        "array(2, 1) AS positions",
        f"{split_on_quoted_delimiter('record')} AS cut",
    )
    parsed = dict(
        split_df.filter(is_plainly_quoted("cut"))
        .selectExpr("record", select_plain_values("cut"))
        .collect()
    )
    assert parsed['"é,é",""'] == [None, "é,é"]
    for record, values in parsed.items():
        assert brute_force.csv_records(record) == [
            [value or "" for value in reversed(values)]
        ]
