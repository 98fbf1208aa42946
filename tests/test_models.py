"""Tests for the estimators, model registry and run log on small synthetic datasets."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from tests import brute_force
from tests.support import SimulatedCrash, column_by_key, records, stop
from ticketmill.jobs.cycle import run_daily_cycle
from ticketmill.models.forest import fit_forest
from ticketmill.models.linear import LinearModel, Moments, Penalty, fit_on_indicators
from ticketmill.models.mllib import parse_leaves, with_indicator_vector
from ticketmill.models.pool import Pool
from ticketmill.models.registry import Registry, load_linear
from ticketmill.models.selection import median_importance
from ticketmill.models.terms import EnsembleScorer
from ticketmill.schema import CATEGORICAL_COLUMNS
from ticketmill.session import create_local_dataframe
from ticketmill.sources.dataset import read_table
from ticketmill.sources.files import Folder
from ticketmill.sources.tables import Table

DAY = date(2024, 7, 1)


def make_examples(n_rows=400):
    rng = random.Random(5)
    rows = [
        {
            "ticket_id": f"T{i}",
            "type": rng.choice(["road", "road", "flood", "", "it's 🚧"]),
            "district": (
                rng.choice(["North", "North", "South", "East "]) if i else "Only once"
            ),
            "province": rng.choice(["Capital"] * 5 + ["Coast"]),
            "count_reopen": float(rng.choice([0, 0, 0, 1, 2, 41])),
        }
        for i in range(n_rows)
    ]
    for row in rows:
        flood_effect = (
            60 * (row["type"] == "flood") * (1 + (row["district"] == "South"))
        )
        row["duration"] = (
            flood_effect + 15 * min(row["count_reopen"], 2) + rng.gauss(0, 8)
        )
    return rows


EXAMPLES = make_examples()
LABELS = np.array([row["duration"] for row in EXAMPLES])


@pytest.fixture
def examples(spark):
    schema = "ticket_id string, type string, district string, province string, count_reopen double, duration double"
    return create_local_dataframe(spark, EXAMPLES, schema)


def make_examples_df(spark, n_rows, tag_expr, duration_expr, reopen_expr="0"):
    """Build examples with a fixed district and province, deriving the other columns from SQL expressions over `id`."""
    feature_exprs = (
        f"{tag_expr} AS type",
        "'North' AS district",
        "'Capital' AS province",
        f"double({reopen_expr}) AS count_reopen",
    )
    df = spark.range(n_rows).selectExpr("id", "string(id) AS ticket_id", *feature_exprs)
    return df.selectExpr("*", f"double({duration_expr}) AS duration")


def predictions(scored_df):
    predictions_by_ticket = column_by_key(scored_df, "predicted")
    return [predictions_by_ticket[row["ticket_id"]] for row in EXAMPLES]


def test_parsed_leaves_reproduce_mllib_forest_predictions(spark, examples):
    feature_names, _ = brute_force.one_hot_encode(EXAMPLES)
    features_df = with_indicator_vector(examples, feature_names)
    model = RandomForestRegressor(
        labelCol="duration", numTrees=12, maxDepth=6, seed=1
    ).fit(features_df)
    actual_df = EnsembleScorer(spark, parse_leaves(model, feature_names)).leaf_mean(
        examples, "predicted"
    )
    expected_df = model.transform(features_df).selectExpr(
        "ticket_id", "prediction AS predicted"
    )
    assert predictions(actual_df) == pytest.approx(predictions(expected_df), abs=1e-9)


def test_forest_rejects_input_missing_a_signature_column(examples):
    with pytest.raises(ValueError, match="province"):
        fit_forest(Pool.of(examples.limit(3))).predict(examples.drop("province"))


@pytest.mark.parametrize("n_features", range(3, 9))
def test_median_importance_treats_missing_features_as_zero(n_features):
    importances = {"a": 0.1, "b": 0.3, "c": 0.6}
    assert median_importance(importances, n_features) == np.median(
        [0.1, 0.3, 0.6] + [0] * (n_features - 3)
    )


def test_elastic_net_converges_on_skewed_high_cardinality_features(spark):
    df = make_examples_df(
        spark,
        19_000,
        "IF(id % 3 = 0, 'road', string(id % 4211))",
        "pmod(hash(type), 900)",
    )
    model = fit_on_indicators(Pool.of(df))
    rows = records(df)
    feature_names, feature_indices = np.unique(
        [[f"{name}_{row[name]}" for name in CATEGORICAL_COLUMNS] for row in rows],
        return_inverse=True,
    )
    intercept, weights = brute_force.fit_sparse_elastic_net(
        feature_indices, np.array([row["duration"] for row in rows])
    )
    assert len(model.input_columns) > 4_096 and np.abs(weights).max() > 10
    assert dict(zip(model.input_columns, model.weights)) == pytest.approx(
        dict(zip(feature_names, weights)), abs=0.005
    )
    assert model.intercept == pytest.approx(intercept, abs=0.005)


@pytest.mark.parametrize(
    "alpha, l1_ratio", [(0.5, 0.5), (0.05, 0.9), (2.0, 0.0), (5.0, 0.8), (900.0, 0.5)]
)
def test_sparse_and_dense_elastic_nets_match_reference(
    spark, examples, alpha, l1_ratio
):
    sparse_model = fit_on_indicators(Pool.of(examples), Penalty(alpha, l1_ratio))
    feature_names, x = brute_force.one_hot_encode(EXAMPLES)
    columns = [f"c{i}" for i in range(x.shape[1] + 1)]
    rows = [dict(zip(columns, values)) for values in np.column_stack([x, LABELS])]
    df = create_local_dataframe(
        spark, rows, ", ".join(f"{column} double" for column in columns)
    )
    dense_model = Moments.of(df, columns).fit(Penalty(alpha, l1_ratio))
    intercept, weights = brute_force.elastic_net(x, LABELS, alpha, l1_ratio)
    assert [dense_model.intercept, *dense_model.weights] == pytest.approx(
        [intercept, *weights], abs=1e-7
    )
    weights_by_feature = dict.fromkeys(feature_names, 0.0) | dict(
        zip(sparse_model.input_columns, sparse_model.weights)
    )
    assert [sparse_model.intercept, *weights_by_feature.values()] == pytest.approx(
        [intercept, *weights], abs=1e-4
    )


@pytest.mark.parametrize(
    "alpha, l1_ratio", [(0.5, 0.5), (0.1, 0.9), (0.3, 1.0), (0.0, 0.0)]
)
@pytest.mark.parametrize("noise", [0, 1e-3, 1])
def test_elastic_net_is_optimal_on_collinear_features(alpha, l1_ratio, noise):
    penalty = Penalty(alpha, l1_ratio)
    for rng in map(np.random.default_rng, range(20)):
        x = 30 * rng.normal(size=(50, 1)) + noise * rng.normal(size=(50, 11))
        matrix = np.column_stack([x, np.ones(50), x @ rng.normal(size=11)])
        moments = Moments(
            [f"c{n}" for n in range(13)],
            50,
            matrix.mean(axis=0),
            np.cov(matrix.T, bias=True),
        )
        weights = np.array(moments.fit(penalty).weights)
        negative_gradient = (
            moments.covariances[:-1] @ [*-weights, 1] - penalty.l2 * weights
        )
        assert negative_gradient[weights != 0] == pytest.approx(
            penalty.l1 * np.sign(weights[weights != 0]), abs=1e-6
        )
        assert np.abs(negative_gradient).max() <= penalty.l1 + 1e-6


def test_registry_numbers_versions_per_model_and_ignores_partial_writes(
    spark, tmp_path, monkeypatch
):
    registry = Registry(spark, str(tmp_path))
    models = [LinearModel(["x"], float(n), [1.0]) for n in range(3)]
    assert [
        registry.publish(name, model, DAY) for name, model in zip("aba", models)
    ] == [1, 1, 2]
    monkeypatch.setattr(Folder, "create_text", stop)
    with pytest.raises(SimulatedCrash):
        registry.publish("a", models[0], DAY)
    latest = load_linear(Registry(spark, str(tmp_path)).versions(), "a")
    assert (latest.version_no, latest.model) == (2, models[2])
    assert sorted(row.intercept for row in registry.versions().collect()) == [0, 1, 2]
