"""Tests for randomised, approximate and model-fitting queries, using brute-force references and holdout accuracy."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    column_by_key,
    records,
    run_sql,
    make_ticket,
    write_tables,
)
from ticketmill.plans import common_sql as sql
from ticketmill.plans import features, profiles, training
from ticketmill.plans.catalog import named_queries
from ticketmill.plans.ingest_sql import EXAMPLES_AFTER_EACH_COLLATED_LOAD
from ticketmill.schema import CATEGORICAL_COLUMNS, TICKET_FIELDS
from ticketmill.sources.wine import WINE_FEATURES, WINE_FIELDS

HOUR_EXAMPLES_SQL = f"SELECT ticket_id, type_pos, type, district, province, duration FROM {sql.HOUR_EXAMPLES}"
DAY_EXAMPLES_SQL = f"""
    SELECT row_id, type_pos, ticket_id, type, district, province, count_reopen, duration FROM {sql.DAY_EXAMPLES}"""


def values(rows, column):
    return np.array([row[column] for row in rows])


def side(rows, split):
    return [row for row in rows if row["split"] == split]


def wine(data_dir):
    samples = run_sql(data_dir, f"SELECT * FROM {sql.WINE_SAMPLES} ORDER BY line_id")
    matrix = values(samples, "numbers")
    return values(samples, "line_id"), matrix[:, :-1], matrix[:, -1]


def assert_matches_examples(rows, examples):
    common_columns = [name for name in examples[0] if name in rows[0]]
    assert_same_rows(
        *(
            [{name: row[name] for name in common_columns} for row in table]
            for table in (rows, examples)
        )
    )


def assert_split_by_ticket(rows):
    train_ids, test_ids = (
        set(values(side(rows, split), "ticket_id")) for split in ("train", "test")
    )
    assert not train_ids & test_ids and len(test_ids) == math.ceil(
        3 * len(train_ids | test_ids) / 10
    )


def assert_good_predictions(rows, column="predicted", inputs=CATEGORICAL_COLUMNS):
    y_train = values(side(rows, "train"), "duration")
    test_rows = side(rows, "test")
    y_test = values(test_rows, "duration")
    mse, baseline_mse = (
        np.mean((y_test - y_pred) ** 2)
        for y_pred in (values(test_rows, column), y_train.mean())
    )
    assert mse < 0.9 * baseline_mse
    assert (
        y_train.min() <= values(rows, column).min()
        and values(rows, column).max() <= y_train.max()
    )
    combinations = {tuple(row[name] for name in (*inputs, column)) for row in rows}
    assert len(combinations) == len({combination[:-1] for combination in combinations})


def get_best_candidate(rows, n_tickets, metrics, n_trees=(100, 200)):
    assert [(row["max_depth"], row["min_leaf"], row["n_trees"]) for row in rows] == [
        *product((2, 3, 6), (2, 5, 10), n_trees)
    ]
    (best,) = [row for row in rows if row["is_best"]]
    assert best is min(rows, key=lambda row: row["cv_mse"])
    assert (best["test_tickets"], best["train_tickets"]) == (
        math.ceil(3 * n_tickets / 10),
        7 * n_tickets // 10,
    )
    assert all(
        (row[metric] is None) != row["is_best"] for row in rows for metric in metrics
    )
    return best


def test_forest_training(spark, sample_dir):
    n_tickets = len(set(values(run_sql(sample_dir, HOUR_EXAMPLES_SQL), "ticket_id")))
    rows = records(training.train_resolution_forest(spark, sample_dir))
    best = get_best_candidate(rows, n_tickets, ["rmse", "mae", "r2", "baseline_rmse"])
    assert best["mae"] <= best["rmse"] < 0.95 * best["baseline_rmse"]


def test_forest_predictions(spark, sample_dir):
    rows = records(training.forest_holdout_predictions(spark, sample_dir))
    assert_matches_examples(rows, run_sql(sample_dir, HOUR_EXAMPLES_SQL))
    assert_split_by_ticket(rows)
    assert_good_predictions(rows)


def test_boosting_predictions(spark, sample_dir):
    rows = records(training.boosting_holdout_predictions(spark, sample_dir))
    assert_matches_examples(rows, run_sql(sample_dir, DAY_EXAMPLES_SQL))
    assert_split_by_ticket(rows)
    assert_good_predictions(rows, inputs=[*CATEGORICAL_COLUMNS, "count_reopen"])


@pytest.mark.parametrize(
    "query",
    [training.forest_holdout_predictions, training.boosting_holdout_predictions],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path, query):
    rows = [
        make_ticket(
            f"T{n}",
            row_id=n,
            type=f"{{t{n % 3}}}",
            last_activity=f"2024-05-{10 + 5 * (n % 3) + n % 4} 00:00:00",
        )
        for n in range(120)
    ]
    original_df = query(
        spark, write_tables(tmp_path / "first", ticket_store=rows, ticket_dump=rows)
    )
    splits = column_by_key(original_df, "split")
    label_override = {"last_activity": "2030-01-01 00:00:00"}
    modified_rows = [
        row | label_override if splits[row["ticket_id"]] == "test" else row
        for row in reversed(rows)
    ]
    modified_df = query(
        spark,
        write_tables(
            tmp_path / "second", ticket_store=modified_rows, ticket_dump=modified_rows
        ),
    )
    assert column_by_key(original_df, "predicted") == column_by_key(
        modified_df, "predicted"
    )


def test_daily_cycle(spark, sample_dir):
    rows = records(training.ingest_retrain_score(spark, sample_dir))
    assert_matches_examples(
        rows,
        run_sql(
            sample_dir,
            f"FROM {sql.explode_tags(sql.resolved_tickets(sql.CURRENT_TICKETS))}",
        ),
    )
    assert_split_by_ticket(rows)
    assert_good_predictions(rows)


def test_training_and_scoring_reflect_each_database_load(spark, sample_dir):
    rows = records(training.database_train_and_score(spark, sample_dir))
    assert_matches_examples(
        rows, run_sql(sample_dir, EXAMPLES_AFTER_EACH_COLLATED_LOAD)
    )
    assert all((row["split"] is None) == (row["load_no"] == 2) for row in rows)
    assert_split_by_ticket(rows)
    assert_good_predictions(rows)


def test_boosting_error_by_round(spark, sample_dir):
    rows = records(training.boosting_error_by_round(spark, sample_dir))
    assert values(rows, "round_no").tolist() == list(range(1, 201))
    assert all(
        mse <= previous_mse for previous_mse, mse in pairwise(values(rows, "train_mse"))
    )
    (best,) = [row for row in rows if row["is_best"]]
    assert best["test_mse"] == values(rows, "test_mse").min() < rows[0]["test_mse"]


def assert_selected_by_median(rows):
    importances = values(rows, "importance")
    assert importances.min() >= 0 and importances.sum() == pytest.approx(1)
    assert (values(rows, "selected") == (importances >= np.median(importances))).all()


def test_forest_importances(spark, sample_dir):
    rows = records(training.select_important_features(spark, sample_dir))
    examples = run_sql(sample_dir, HOUR_EXAMPLES_SQL)
    (feature_names, x), y = brute_force.one_hot_encode(examples), values(
        examples, "duration"
    )
    assert {row["feature_name"]: row["n_examples"] for row in rows} == dict(
        zip(feature_names, x.sum(axis=0))
    )
    assert_selected_by_median(rows)
    best_single_split = feature_names[
        np.argmax([abs(np.corrcoef(column, y)[0, 1]) for column in x.T])
    ]
    assert best_single_split in values(
        sorted(rows, key=lambda row: row["importance"])[-5:], "feature_name"
    )


def test_boosting_importances(spark, sample_dir):
    rows = records(training.select_boosting_features(spark, sample_dir))
    feature_names, _ = brute_force.one_hot_encode(run_sql(sample_dir, DAY_EXAMPLES_SQL))
    assert sorted(values(rows, "feature_name")) == ["count_reopen", *feature_names]
    assert_selected_by_median(rows)
    assert "count_reopen" in values(
        sorted(rows, key=lambda row: row["importance"])[-5:], "feature_name"
    )


def test_refit_uses_only_selected_features(spark, sample_dir):
    rows = records(training.refit_on_selected_features(spark, sample_dir))
    for row in rows:
        row["kept"] = tuple(
            f"{column}_{row[column]}"
            for column in CATEGORICAL_COLUMNS
            if row[f"{column}_kept"]
        )
    assert_good_predictions(rows, "predicted_all")
    assert_good_predictions(rows, "predicted_selected", inputs=["kept"])
    selected_features, (train_features, _) = {
        name for row in rows for name in row["kept"]
    }, brute_force.one_hot_encode(side(rows, "train"))
    assert (
        selected_features <= set(train_features)
        and len(selected_features) >= len(train_features) / 2
    )


def test_reloaded_forest_reproduces_predictions(spark, sample_dir):
    rows = records(training.publish_and_reload_model(spark, sample_dir))
    assert_matches_examples(rows, run_sql(sample_dir, f"FROM {sql.NEW_TICKET_TAGS}"))
    assert set(values(rows, "version_no")) == {2}
    assert values(rows, "predicted") == pytest.approx(
        values(rows, "predicted_before"), abs=1e-9
    )


@pytest.mark.parametrize("data_dir", ["sample_dir", "awkward_dir"], indirect=True)
class TestWine:
    def test_coefficients(self, spark, data_dir):
        intercept, weights = brute_force.elastic_net(*wine(data_dir)[1:])
        coefficients = column_by_key(
            training.elastic_net_coefficients(spark, data_dir), "coefficient", "term"
        )
        assert coefficients == pytest.approx(
            {"intercept": intercept, **dict(zip(WINE_FEATURES, weights))}, abs=1e-7
        )

    def test_training(self, spark, data_dir):
        ids, x, y = wine(data_dir)
        rows = sorted(
            records(training.train_wine_elastic_net(spark, data_dir)),
            key=lambda row: row["line_id"],
        )
        test_mask = values(rows, "split") == "test"
        assert (values(rows, "line_id") == ids).all() and test_mask.sum() == math.ceil(
            len(ids) / 4
        )
        intercept, weights = brute_force.elastic_net(x[~test_mask], y[~test_mask])
        assert values(rows, "predicted") == pytest.approx(
            intercept + x @ weights, abs=1e-7
        )
        expected = brute_force.errors(
            y[test_mask], values(rows, "predicted")[test_mask]
        )
        assert {name: rows[0][name] for name in expected} == pytest.approx(expected)

    def test_grid_search(self, spark, data_dir):
        (_, x, y), rows = wine(data_dir), records(
            training.elastic_net_grid_search(spark, data_dir)
        )
        assert [(row["alpha"], row["l1_ratio"]) for row in rows] == [
            *product((0.1, 0.5, 1.0), (0.1, 0.5, 0.9))
        ]
        for row in rows:
            fold_mses = []
            for fold in np.array_split(np.arange(len(y)), 5):
                train_data = np.delete(x, fold, axis=0), np.delete(y, fold)
                intercept, weights = brute_force.elastic_net(
                    *train_data, row["alpha"], row["l1_ratio"]
                )
                fold_mses.append(
                    np.mean((intercept + x[fold] @ weights - y[fold]) ** 2)
                )
            assert row["cv_mse"] == pytest.approx(np.mean(fold_mses), rel=1e-7)
        assert np.flatnonzero(values(rows, "is_best")).tolist() == [
            values(rows, "cv_mse").argmin()
        ]

    def test_description(self, spark, data_dir):
        columns = dict(zip(WINE_FIELDS, np.column_stack(wine(data_dir)[1:]).T))
        rows = records(profiles.describe_wine_approx(spark, data_dir))
        assert sorted(values(rows, "column_name")) == sorted(WINE_FIELDS)
        for row in rows:
            x = columns[row["column_name"]]
            exact_stats = [
                row[name] for name in ("n", "mean", "stddev", "min_value", "max_value")
            ]
            assert exact_stats == pytest.approx(
                [len(x), x.mean(), x.std(ddof=1), x.min(), x.max()]
            )
            assert_approx_quantiles(row, x, (25, 50, 75))


def assert_approx_quantiles(row, samples, percentiles):
    sorted_samples = sorted(samples)
    rank_tolerance = 0.001 * len(samples) + 1
    for percentile in percentiles:
        min_rank = bisect_left(sorted_samples, row[f"q{percentile}"]) + 1
        max_rank = bisect_right(sorted_samples, row[f"q{percentile}"])
        assert (
            min_rank <= max_rank
            and min_rank - rank_tolerance
            <= percentile / 100 * len(sorted_samples)
            <= max_rank + rank_tolerance
        )


def test_approx_duration_quantiles_by_type(spark, data_dir):
    durations = defaultdict(list)
    for example in run_sql(data_dir, HOUR_EXAMPLES_SQL):
        durations[example["type"]].append(example["duration"])
    rows = records(profiles.duration_quantiles_by_type_approx(spark, data_dir))
    assert {row["type"]: row["n_examples"] for row in rows} == {
        tag: len(hours) for tag, hours in durations.items()
    }
    for row in rows:
        assert_approx_quantiles(row, durations[row["type"]], (50, 90, 99))


def test_distinct_counts_are_exact_on_small_tables(spark, data_dir):
    count_queries = (
        f"""SELECT '{field}' AS column_name, count(x) AS n_present, count(DISTINCT x) AS approx_distinct
        FROM (SELECT "{field}" AS x FROM ticket_dump UNION ALL SELECT "{field}" FROM ticket_deltas)
        WHERE NOT {sql.is_missing("x")}"""
        for field in TICKET_FIELDS
    )
    assert_same_rows(
        profiles.distinct_counts_approx(spark, data_dir),
        run_sql(data_dir, " UNION ALL ".join(count_queries)),
    )


def test_ticket_hours_elastic_net_matches_reference(spark, sample_dir):
    examples = run_sql(sample_dir, HOUR_EXAMPLES_SQL)
    feature_names, x = brute_force.one_hot_encode(examples)
    intercept, weights = brute_force.elastic_net(x, values(examples, "duration"))
    coefficients = column_by_key(
        training.elastic_net_ticket_hours(spark, sample_dir), "coefficient", "term"
    )
    assert coefficients == pytest.approx(
        {"intercept": intercept, **dict(zip(feature_names, weights))}, abs=1e-4
    )


def test_backtest(spark, sample_dir):
    new_tickets_sql = (
        f"(FROM {sql.CURRENT_TICKETS} ANTI JOIN ticket_store USING (ticket_id))"
    )
    train_rows = run_sql(sample_dir, HOUR_EXAMPLES_SQL)
    test_rows = run_sql(
        sample_dir, f"FROM {sql.explode_tags(sql.resolved_tickets(new_tickets_sql))}"
    )
    feature_names, x_train = brute_force.one_hot_encode(train_rows)
    intercept, weights = brute_force.elastic_net(
        x_train, values(train_rows, "duration")
    )
    _, x_test = brute_force.one_hot_encode(test_rows, feature_names)
    predictions = {
        "mean": values(train_rows, "duration").mean(),
        "elastic_net": intercept + x_test @ weights,
    }

    metrics_by_family = {
        row["model_family"]: row
        for row in records(training.backtest_model_families(spark, sample_dir))
    }

    assert {(row["n_train"], row["n_test"]) for row in metrics_by_family.values()} == {
        (len(train_rows), len(test_rows))
    }
    for family, y_pred in predictions.items():
        expected = brute_force.errors(values(test_rows, "duration"), y_pred)
        assert {
            name: metrics_by_family[family][name] for name in expected
        } == pytest.approx(expected, rel=1e-7)
    assert (
        max(metrics_by_family["forest"]["rmse"], metrics_by_family["boosting"]["rmse"])
        < metrics_by_family["mean"]["rmse"]
    )


def test_split_is_uniform_across_ticket_ids(spark, sample_dir):
    rows = records(features.split_tickets_for_testing(spark, sample_dir))
    assert_matches_examples(rows, run_sql(sample_dir, HOUR_EXAMPLES_SQL))
    assert_split_by_ticket(rows)
    test_mask = [
        split == "test"
        for _, split in sorted({(row["ticket_id"], row["split"]) for row in rows})
    ]
    assert 0.24 < np.mean(test_mask[: len(test_mask) // 2]) < 0.36


@pytest.mark.parametrize("data_dir", ["sample_dir", "awkward_dir"], indirect=True)
def test_preprocessing_is_fitted_on_training_split_only(spark, data_dir):
    rows = records(features.preprocess_by_column(spark, data_dir))
    assert_matches_examples(rows, run_sql(data_dir, DAY_EXAMPLES_SQL))
    assert_split_by_ticket(rows)
    train_rows = side(rows, "train")
    vocabulary = [
        (column, value)
        for column in CATEGORICAL_COLUMNS
        for value in sorted({row[column] for row in train_rows})
    ]
    category_indices = {category: index for index, category in enumerate(vocabulary)}
    reopen_counts = values(train_rows, "count_reopen")
    assert all(
        row[f"{column}_index"] == category_indices.get((column, row[column]))
        for row in rows
        for column in CATEGORICAL_COLUMNS
    )
    assert values(rows, "scaled") == pytest.approx(
        (values(rows, "count_reopen") - reopen_counts.mean()) / reopen_counts.std()
    )


def test_validation_batches(spark, sample_dir):
    rows = sorted(
        records(features.validation_batches(spark, sample_dir)),
        key=lambda row: row["shuffle_pos"],
    )
    assert_matches_examples(rows, run_sql(sample_dir, DAY_EXAMPLES_SQL))
    assert values(rows, "shuffle_pos").tolist() == list(range(len(rows)))
    assert (
        abs(np.corrcoef(values(rows, "row_id"), values(rows, "shuffle_pos"))[0, 1])
        < 0.15
    )
    split_sizes = Counter(valid=len(rows) // 10, train=len(rows) - len(rows) // 10)
    expected = [
        (split, position // 32)
        for split, size in split_sizes.items()
        for position in range(size)
    ]
    assert [(row["split"], row["batch_no"]) for row in rows] == expected


TRAINING_QUERIES = [
    name
    for name, query in named_queries().items()
    if query.__module__ == training.__name__
]


@pytest.mark.parametrize("size", [0, 1, 2])
@pytest.mark.parametrize(
    "name",
    [
        *TRAINING_QUERIES,
        "preprocess_by_column",
        "split_tickets_for_testing",
        "validation_batches",
    ],
)
def test_insufficient_data_does_not_raise_or_return_nan(spark, tmp_path, name, size):
    rows = [
        make_ticket(f"T{n}", row_id=n, last_activity=f"2024-05-0{n + 2} 00:00:00")
        for n in range(size)
    ]
    lines = [{"line_id": n, "line_text": ";".join([str(n)] * 12)} for n in range(size)]
    result_df = named_queries()[name](
        spark,
        write_tables(tmp_path, ticket_store=rows, ticket_dump=rows, wine_lines=lines),
    )
    assert all(
        math.isfinite(value)
        for row in records(result_df)
        for value in row.values()
        if isinstance(value, float)
    )
