"""Monitoring for registered forests: per-segment errors, version comparison and unseen categories."""

from pyspark.sql import DataFrame

from ticketmill.functions.metrics import regression_metrics
from ticketmill.functions.sql import listed, named_columns
from ticketmill.functions.text import indicator, null_if_missing, parse_tags
from ticketmill.models.forest import Forest
from ticketmill.models.terms import predict_with_each_version
from ticketmill.schema import CATEGORICAL_COLUMNS
from ticketmill.session import create_local_dataframe, materialize

_METRICS = regression_metrics("duration", "predicted")

# Aggregates over scored examples. A positive bias means that the model overestimates.
ERROR_SUMMARY = {
    "n_examples": _METRICS["n"],
    **{name: _METRICS[name] for name in ("bias", "mae", "rmse")},
}


def errors_by_segment(scored_df: DataFrame) -> DataFrame:
    """Compute error metrics per tag, district and province, and overall, in a single pass."""
    segments = listed(
        [*(f"'{column}', {column}" for column in CATEGORICAL_COLUMNS), "'all', 'all'"]
    )
    stacked_df = scored_df.selectExpr(
        "*",
        f"stack({len(CATEGORICAL_COLUMNS) + 1}, {segments}) AS (dimension, segment)",
    )
    return (
        stacked_df.groupBy("dimension", "segment")
        .agg(*named_columns(**ERROR_SUMMARY))
        .filter("n_examples > 0")
    )


def errors_by_version(examples_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Evaluate every version of a forest on the same examples."""
    metrics_df = (
        predict_with_each_version(materialize(examples_df), versions_df)
        .groupBy("version_no")
        .agg(*named_columns(**_METRICS))
    )
    latest_version = versions_df.selectExpr("max(version_no)").scalar()
    return (
        versions_df.select("version_no", latest_version.alias("latest"))
        .join(metrics_df, "version_no", "left")
        .selectExpr(
            "version_no",
            "version_no = latest AS is_latest",
            "nvl(n, 0) AS n_examples",
            "mse",
            "rmse",
            "mae",
            "r2",
        )
    )


def find_unknown_indicators(extracts_df: DataFrame, forest: Forest) -> DataFrame:
    """Return indicators found in the extracts but not in the forest, with row counts and first and last extract dates."""
    tag_names = f"transform(coalesce(array_distinct({parse_tags('type')}), array()), type -> {indicator('type')})"
    feature_names = (
        f"concat({tag_names}, array({indicator('district')}, {indicator('province')}))"
    )
    observed_df = (
        extracts_df.selectExpr(
            "extract_date",
            *(
                f"{null_if_missing(column)} AS {column}"
                for column in CATEGORICAL_COLUMNS
            ),
        )
        .selectExpr("extract_date", f"explode({feature_names}) AS feature_name")
        .filter("feature_name IS NOT NULL")
        .groupBy("feature_name")
        .agg(
            *named_columns(
                n_rows="count(*)",
                first_seen="min(extract_date)",
                last_seen="max(extract_date)",
            )
        )
    )
    known_features = ({"feature_name": name} for name in forest.input_columns)
    return observed_df.join(
        create_local_dataframe(
            extracts_df.sparkSession, known_features, "feature_name string"
        ),
        "feature_name",
        "left_anti",
    )
