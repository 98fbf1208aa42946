"""Example-based tests for the row-level SQL expression helpers."""

import math
import sys

import pytest

from ticketmill.functions.metrics import deterministic_sum
from ticketmill.functions.text import (
    is_missing,
    number,
    split_part,
    parse_tags,
    to_exact_int,
)
from ticketmill.functions.times import (
    hours,
    parse_timestamp,
    micros_between,
    utc_date_text,
    whole_days,
)
from ticketmill.session import create_local_dataframe


@pytest.fixture
def check(spark):
    def assert_evaluates_to(expression, expected):
        df = create_local_dataframe(
            spark, [{"x": value} for value in expected], "x string"
        )
        assert dict(df.selectExpr("x", expression).collect()) == expected

    return assert_evaluates_to


def test_missing_tokens_are_not_trimmed(check):
    check(
        is_missing("x"),
        {
            None: True,
            "": True,
            "N/A": True,
            "#N/A N/A": True,
            " ": False,
            "Na": False,
            "NA ": False,
        },
    )


def test_number_parsing(check):
    check(number("x"), {"5": 5, "-0.5": -0.5, "+1E3": 1000})
    check(number("x"), dict.fromkeys(["5.", " 5", "5\n", "1e999", "1f", "๕", None]))


def test_to_exact_int_rejects_fractions_and_overflow(check):
    check(
        to_exact_int(number("x")),
        {"2.0": 2, "-2147483648": -(2**31), "2.5": None, "2147483648": None},
    )


def test_parse_tags_preserves_order_duplicates_and_empty_tags(check):
    check(
        parse_tags("x"),
        {
            "{a, b}": ["a", "b"],
            "{}": [""],
            "{{a,a,}}": ["a", "a", ""],
            "a b": ["a b"],
            "{a} ": ["a}"],
        },
    )


def test_parse_tags_trims_all_unicode_whitespace(check):
    whitespace = "".join(filter(str.isspace, map(chr, range(sys.maxunicode))))
    check(
        parse_tags("x"),
        {f"{{{whitespace}a{whitespace},{whitespace},​b{whitespace}}}": ["a", "", "​b"]},
    )


def test_split_part_is_untrimmed_and_null_when_empty(check):
    check(split_part("x", 2), {"1, 2,3": " 2", "1,": None, "1": None, None: None})


def test_dates_are_in_utc(check):
    expected = {
        "2024-04-24 03:00:00+07": "2024-04-23",
        "2024-04-24 00:00:00": "2024-04-24",
    }
    check(
        utc_date_text(parse_timestamp("x")),
        expected
        | {"2023-02-29 00:00:00": None, "1969-12-31T23:59:59.9Z": "1969-12-31"},
    )


def test_durations_round_down_to_days(check):
    elapsed = micros_between(
        parse_timestamp("'2024-05-01 10:00:00+07'"), parse_timestamp("x")
    )
    check(
        f"struct({hours(elapsed)}, {whole_days(elapsed)})",
        {
            "2024-05-01 04:30:00": (1.5, 0),
            "2024-05-03T02:00:00Z": (47, 1),
            "2024-05-01 02:30:00+00": (-0.5, -1),
        },
    )


def test_deterministic_sum_is_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("exp(id % 13) * sin(id) AS x")
    sums = {
        df.repartition(n_partitions).selectExpr(deterministic_sum("x")).first()[0]
        for n_partitions in (1, 3, 7)
    }
    assert list(sums) == [
        pytest.approx(math.fsum(row.x for row in df.collect()), abs=1e-8)
    ]
