"""Tests for JSON scoring requests, using Python's JSON parser as the reference."""

import json
import math
from datetime import datetime

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_same_rows, create_input_df, records, run_sql
from ticketmill.models.linear import LinearModel
from ticketmill.models.requests import score_requests
from ticketmill.plans.common_sql import WINE_SAMPLES
from ticketmill.plans.scoring import (
    check_request_signatures,
    score_json_requests,
    score_with_chosen_run,
)
from ticketmill.plans.streams import stream_score_requests
from ticketmill.sources.dataset import read_table
from ticketmill.sources.wine import WINE_FEATURES

LATEST_MODEL_SQL = "SELECT * FROM model_versions WHERE model_name = 'wine_elastic_net' ORDER BY version_no DESC LIMIT 1"


def parse_request(body):
    """Return the columns and data rows of a request body, or None if it is malformed."""
    try:
        request = json.loads(body)
        columns = request["columns"]
        data = request["data"]
    except (TypeError, ValueError, KeyError):
        return None
    if not (
        isinstance(columns, list)
        and isinstance(data, list)
        and all(isinstance(name, str) for name in columns)
    ):
        return None
    if not all(isinstance(row, list) and len(row) == len(columns) for row in data):
        return None
    all_numeric = all(
        type(value) in (int, float) and math.isfinite(value)
        for row in data
        for value in row
    )
    return (columns, data) if all_numeric else None


def validate_request(body, model):
    if not (parsed := parse_request(body)):
        return {
            "status": "malformed",
            "missing_columns": None,
            "n_extra": None,
            "n_rows": None,
        }, []
    (columns, data), signature = parsed, model["input_columns"]
    missing = sorted(set(signature) - set(columns))
    status = (
        "duplicate_column"
        if len(set(columns)) < len(columns)
        else "missing_column" if missing else "ok"
    )
    terms = list(zip(signature, model["weights"]))
    predictions = [
        model["intercept"]
        + sum(weight * row[columns.index(name)] for name, weight in terms)
        for row in data
        if status == "ok"
    ]
    n_extra = len(set(columns) - set(signature))
    return {
        "status": status,
        "missing_columns": ",".join(missing),
        "n_extra": n_extra,
        "n_rows": len(data),
    }, predictions


def get_expected_request_results(data_dir):
    return [
        (request, model, *validate_request(request["body"], model))
        for model in run_sql(data_dir, LATEST_MODEL_SQL)
        for request in run_sql(data_dir, "SELECT DISTINCT * FROM score_requests")
    ]


def test_signature_validation_matches_reference(spark, data_dir):
    results = get_expected_request_results(data_dir)
    expected = [
        {"request_id": request["request_id"], **validation}
        for request, _, validation, _ in results
    ]
    assert_same_rows(check_request_signatures(spark, data_dir), expected)


def test_batch_predictions_match_reference(spark, data_dir):
    expected = [
        {
            "request_id": request["request_id"],
            "row_pos": position,
            "version_no": model["version_no"],
            "predicted": value,
        }
        for request, model, _, predictions in get_expected_request_results(data_dir)
        for position, value in enumerate(predictions)
    ]
    assert_same_rows(score_json_requests(spark, data_dir), expected)


def test_scores_with_model_selected_by_run_or_version(spark, data_dir):
    samples = np.array(
        [row["numbers"] for row in run_sql(data_dir, f"FROM {WINE_SAMPLES}")]
    )
    expected = []
    for chosen_by, version_no, alpha in (
        [("run", 1, 0.42), ("version", 2, 0.5)] if len(samples) else []
    ):
        x, y = samples[:, :-1], samples[:, -1]
        intercept, weights = brute_force.elastic_net(x, y, alpha)
        model = {
            "input_columns": WINE_FEATURES,
            "intercept": intercept,
            "weights": weights,
        }
        rmse = brute_force.errors(y, intercept + x @ weights)["rmse"]
        expected += [
            {
                "chosen_by": chosen_by,
                "request_id": request["request_id"],
                "row_pos": position,
            }
            | {
                "version_no": version_no,
                "alpha": alpha,
                "train_rmse": rmse,
                "predicted": value,
            }
            for request in run_sql(data_dir, "SELECT DISTINCT * FROM score_requests")
            for position, value in enumerate(
                validate_request(request["body"], model)[1]
            )
        ]
    assert_same_rows(score_with_chosen_run(spark, data_dir), expected)


def test_streaming_predictions_match_reference(spark, data_dir):
    expected = [
        {
            "request_id": request["request_id"],
            "row_pos": position,
            "received_on": request["received_at"].date(),
            "accepted": position >= 0,
            "predicted": value,
        }
        for request, _, validation, predictions in get_expected_request_results(
            data_dir
        )
        for position, value in (
            enumerate(predictions) if validation["status"] == "ok" else [(-1, None)]
        )
    ]
    assert_same_rows(stream_score_requests(spark, data_dir), expected)


@pytest.mark.parametrize(
    "intercept, weights",
    [(None, [1.0, 1.0]), (1.0, [1.0, None]), (1.0, [1.0]), (1.0, [])],
)
def test_model_with_missing_coefficient_predicts_null(spark, intercept, weights):
    body = '{"columns": ["a", "b"], "data": [[1, 2]]}'
    requests_df = create_input_df(
        spark,
        "score_requests",
        [{"request_id": 1, "received_at": datetime(2024, 5, 1), "body": body}],
    )
    (response,) = records(
        score_requests(requests_df, LinearModel(["a", "b"], intercept, weights))
    )
    assert (response["status"], response["predictions"]) == ("ok", [None])
