"""Tests for the scalable alternatives to single-task windows, sorts and broadcasts, run on many partitions."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    column_by_key,
    make_extract_row,
    create_input_df,
    get_physical_plan,
    records,
    run_sql,
    make_ticket,
)
from ticketmill.operators import lookup, splits
from ticketmill.operators.cleaning import with_coordinates
from ticketmill.operators.encoding import Scaler, encode, learn_vocabulary
from ticketmill.operators.examples import examples
from ticketmill.operators.ordinals import (
    contiguous_fold_expr,
    take_first_rows,
    with_contiguous_folds,
    with_row_number,
    with_previous_row,
)
from ticketmill.operators.profiling import estimate_distinct
from ticketmill.operators.quantiles import describe_exactly
from ticketmill.operators.splits import train_test_split, with_validation_batches
from ticketmill.operators.windows import get_oldest_changes
from ticketmill.plans import scoring, scoring_sql
from ticketmill.session import create_local_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_row_numbers_are_contiguous_and_skewed_key_spans_partitions(spark):
    df = spark.range(3_000).selectExpr("id", "IF(id % 4 > 0, 50, id % 97) AS key")
    numbered_df, total = with_row_number(df, ["key", "id"], "place")
    sorted_rows = sorted(records(numbered_df), key=lambda row: (row["key"], row["id"]))
    assert [row["place"] for row in sorted_rows] == list(range(total))
    partition_sizes = Counter(
        row[0] for row in numbered_df.selectExpr("spark_partition_id()").collect()
    )
    assert total == 3_000 and max(partition_sizes.values()) < 1_200


@pytest.mark.parametrize(
    "size, expected", [(12, [3, 3, 2, 2, 2]), (10, [2] * 5), (3, [1, 1, 1]), (0, [])]
)
def test_contiguous_folds_assign_larger_folds_first(spark, size, expected):
    folds = column_by_key(
        with_contiguous_folds(spark.range(size), ["id"]), "fold_no", "id"
    )
    assert [folds[key] for key in range(size)] == [
        fold for fold, count in enumerate(expected) for _ in range(count)
    ]
    assert (
        dict(
            spark.range(size)
            .selectExpr("id", contiguous_fold_expr(spark.range(size), "id"))
            .collect()
        )
        == folds
    )


@pytest.mark.parametrize(
    "size, count", [(20_000, 40), (45, 40), (3, 40), (0, 40), (9, 0)]
)
def test_take_first_rows_is_exact_with_skewed_sort_key(spark, size, count):
    df = spark.range(size).selectExpr("id", "IF(id % 3 = 1, -7, id % 101) AS time")
    first_df, total = take_first_rows(df, ["time", "-id"], count)
    assert (first_df.collect(), total) == (
        sorted(df.collect(), key=lambda row: (row.time, -row.id))[:count],
        size,
    )


def test_with_previous_row_matches_lag_across_partitions(spark):
    df = spark.range(900).selectExpr("id", "IF(id % 3 > 0, 0, id % 7) AS key")
    expected = df.selectExpr(
        "id", "lag(id) OVER (PARTITION BY key ORDER BY id) AS before"
    ).dropna()
    assert_same_rows(
        with_previous_row(df, "key", ["id"]).selectExpr("id", "previous.id AS before"),
        records(expected),
    )


def test_quantiles_are_exact_for_group_spanning_partitions(spark):
    rng = random.Random(1)
    groups = {
        "hot": [1e9 + round(rng.gauss(0, 9), 1) for _ in range(2_001)],
        "four": [1, 2, 3, 4],
        "equal": [5, 5],
    }
    rows = [
        {"name": name, "x": x}
        for name, values in groups.items()
        for x in [*values, None]
    ]
    expected = [
        {
            "name": name,
            "n": len(x),
            "mean": float(np.mean(x)),
            "stddev": float(np.std(x, ddof=1)),
        }
        | dict(
            zip(
                ["min_value", "q25", "q50", "q75", "max_value"],
                np.quantile(x, [0, 0.25, 0.5, 0.75, 1]).tolist(),
            )
        )
        for name, x in groups.items()
    ]
    assert_same_rows(
        describe_exactly(
            create_local_dataframe(spark, rows, "name string, x double"), "name", "x"
        ),
        expected,
        1e-12,
    )


def get_held_out_keys(df, **options):
    return {row.key for row in train_test_split(df, "key", **options).test.collect()}


@pytest.mark.parametrize(
    "keys, share, expected",
    [(15, 0.3, 5), (10, 0.3, 3), (100, 0.07, 7), (1, 0.3, 1), (9, 0, 0)],
)
def test_holdout_size_rounds_up_without_float_error(spark, keys, share, expected):
    split = train_test_split(
        spark.range(3 * keys).selectExpr(f"id % {keys} AS key"), "key", share
    )
    assert (split.test_keys, split.train_keys, split.test.count()) == (
        expected,
        keys - expected,
        3 * expected,
    )


def test_split_depends_only_on_seed_and_keys(spark, monkeypatch):
    df = spark.range(2_000).selectExpr("concat('T', id) AS key")
    held_out_keys = get_held_out_keys(df)
    assert (
        get_held_out_keys(df.union(df).repartition(7))
        == held_out_keys
        != get_held_out_keys(df, seed=1)
    )

    monkeypatch.setattr(splits, "BITS_PER_PASS", 3)
    monkeypatch.setattr(splits, "MAX_FINALISTS", 5)
    assert get_held_out_keys(df) == held_out_keys


def test_validation_batches_preserve_order_without_seed(spark):
    batched_rows = sorted(
        with_validation_batches(
            spark.range(25), ["id"], batch_size=10, seed=None
        ).collect()
    )
    assert Counter((row.split, row.batch_no) for row in batched_rows) == {
        ("valid", 0): 2,
        ("train", 0): 10,
        ("train", 1): 10,
        ("train", 2): 3,
    }
    assert all(row.id == row.shuffle_pos for row in batched_rows)


def test_lookup_above_broadcast_threshold_uses_equivalent_salted_join(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 10)
    joined_df = lookup.Lookup.of(spark.range(3).selectExpr("id AS key")).attach(
        spark.range(99), "id % 4", found="key"
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert column_by_key(joined_df, "found", "id") == {
        key: key % 4 if key % 4 < 3 else None for key in range(99)
    }

    expected = run_sql(awkward_dir, scoring_sql.SCORE_OPEN_TICKETS)
    assert_same_rows(scoring.score_open_tickets(spark, awkward_dir), expected)
    expected = run_sql(awkward_dir, scoring_sql.COMPARE_MODEL_VERSIONS)
    assert_same_rows(scoring.compare_model_versions(spark, awkward_dir), expected)


def test_examples_inherit_duration_from_source_ticket(spark):
    tickets = [
        make_ticket("A", type="{x,y}", last_activity="2024-05-01 10:00:00"),
        make_ticket("B", type="{z}", last_activity="2024-05-01 20:00:00"),
    ]
    durations = column_by_key(
        examples(create_input_df(spark, "ticket_store", tickets)), "duration", "type"
    )
    assert durations == {"x": 10, "y": 10, "z": 20}


def test_encoding_orders_by_code_point_and_ignores_unknown_values(spark):
    train_df = examples(
        create_input_df(spark, "ticket_store", [make_ticket(type="{🚧,ｗ,,a}")])
    )
    test_df = examples(
        create_input_df(spark, "ticket_store", [make_ticket(type="{a,,z,ｗ,🚧}")])
    )
    indices = column_by_key(
        encode(test_df, learn_vocabulary(train_df)), "type_index", "type"
    )
    assert indices == {"": 0, "a": 1, "ｗ": 2, "🚧": 3, "z": None}


def test_constant_column_scales_to_zero(spark):
    df = spark.range(7).selectExpr("0.1D AS x")
    assert {row.scaled for row in Scaler.learn(df, "x").apply(df).collect()} == {0}


def test_distinct_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    df = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "string(id) AS many", "string(id % 20000) AS some"
    )
    estimates = column_by_key(
        estimate_distinct(df, df.columns), "approx_distinct", "column_name"
    )
    assert math.isclose(estimates["many"], 200_000, rel_tol=0.03)
    assert math.isclose(estimates["some"], 20_000, rel_tol=0.03)
    estimates_with_duplicates = estimate_distinct(
        df.union(df).repartition(5), df.columns
    )
    assert (
        column_by_key(estimates_with_duplicates, "approx_distinct", "column_name")
        == estimates
    )


def test_capped_request_returns_oldest_changes_and_counts_omitted_rows(spark):
    timestamps = [
        "2024-05-03 00:00:00",
        "2024-05-02 07:00:00+07",
        "2024-05-02 00:00:00",
        "2024-04-30 23:59:59",
        "never",
    ]
    rows = [
        make_extract_row(row_id, 1, last_activity=timestamp)
        for row_id, timestamp in enumerate(timestamps)
    ]
    changes_df = get_oldest_changes(
        create_input_df(spark, "ticket_deltas", rows), rows[0]["extract_date"], cap=1
    )
    assert column_by_key(changes_df, "n_left_out", "row_id") == {1: 2}


def test_with_coordinates_supports_latitude_first(spark):
    (row,) = with_coordinates(
        create_input_df(spark, "ticket_dump", [make_ticket(coords="13.7,100.5")]),
        latitude_first=True,
    ).collect()
    assert (row.longitude, row.latitude) == ("100.5", "13.7")
