"""Scoring and monitoring queries for registered models. They return no rows if the named model doesn't exist."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticketmill.jobs import scoring
from ticketmill.jobs.wine import publish_wine_models
from ticketmill.models import monitoring
from ticketmill.models.linear import Penalty
from ticketmill.models.registry import (
    FOREST_NAME,
    LATEST,
    WINE_NAME,
    Choice,
    load_forest,
    load_linear,
    get_model_versions,
)
from ticketmill.models.requests import score_requests
from ticketmill.operators.examples import examples
from ticketmill.operators.lookup import Lookup
from ticketmill.plans.inputs import create_scratch_model_home
from ticketmill.schema import CATEGORICAL_COLUMNS
from ticketmill.session import scratch_folder, run_concurrently
from ticketmill.sources.dataset import read_table
from ticketmill.sources.wine import parse_wine_samples


def _read_table_and_versions(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, table), read_table(
        spark, data_dir, "model_versions"
    )


def score_with_latest_model(
    spark: SparkSession, data_dir: str, name: str = FOREST_NAME
) -> DataFrame:
    """Score every example with the latest forest and return the predicted and actual hours."""
    store_df, versions_df = _read_table_and_versions(spark, data_dir, "ticket_store")
    return scoring.score_completed(
        store_df, versions_df, scratch_folder(spark, "predictions"), name
    ).read()


def score_open_tickets(
    spark: SparkSession, data_dir: str, name: str = FOREST_NAME
) -> DataFrame:
    """Predict resolution hours for the tickets that are still open in the full export."""
    dump_df, versions_df = _read_table_and_versions(spark, data_dir, "ticket_dump")
    return scoring.score_open(
        dump_df, versions_df, scratch_folder(spark, "predictions"), name
    ).read()


def score_json_requests(
    spark: SparkSession, data_dir: str, name: str = WINE_NAME
) -> DataFrame:
    """Apply the latest linear model to each data row of the requests that match its signature."""
    requests_df, versions_df = _read_table_and_versions(
        spark, data_dir, "score_requests"
    )
    return scoring.score_requests(
        requests_df, versions_df, scratch_folder(spark, "answers"), name
    ).read()


def score_with_chosen_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three models, score the requests with the first run's model and version 2, and attach run metadata."""
    model_home = create_scratch_model_home(spark)
    requests_df = read_table(spark, data_dir, "score_requests")
    samples_df = parse_wine_samples(read_table(spark, data_dir, "wine_lines"))
    runs = publish_wine_models(
        samples_df,
        model_home,
        date.today(),
        [Penalty(alpha) for alpha in (0.42, 0.5, 1.0)],
    )
    run_selector, version_selector = (
        (Choice(run_id=runs[0].run_id), Choice(version_no=2))
        if runs
        else (LATEST, LATEST)
    )

    def score_with_selector(chosen_by: str, selector: Choice) -> DataFrame:
        output_path = scratch_folder(spark, "answers")
        predictions_table = scoring.score_requests(
            requests_df, model_home.registry.versions(), output_path, choice=selector
        )
        return predictions_table.read().selectExpr(f"'{chosen_by}' AS chosen_by", "*")

    by_run_df, by_version_df = run_concurrently(
        spark,
        lambda: score_with_selector("run", run_selector),
        lambda: score_with_selector("version", version_selector),
    )
    metadata_exprs = {
        "alpha": "double(parameters.alpha)",
        "train_rmse": "metrics.train_rmse",
    }
    lineage_lookup = Lookup.of(
        model_home.lineage().withColumnRenamed("version_no", "key")
    )
    enriched_df = lineage_lookup.attach(
        by_run_df.union(by_version_df), "version_no", **metadata_exprs
    )
    return enriched_df.select(
        "chosen_by", "request_id", "row_pos", "version_no", *metadata_exprs, "predicted"
    )


def check_request_signatures(
    spark: SparkSession, data_dir: str, name: str = WINE_NAME
) -> DataFrame:
    """Validate each scoring request against the latest linear model's signature."""
    requests_df, versions_df = _read_table_and_versions(
        spark, data_dir, "score_requests"
    )
    latest_version = load_linear(versions_df, name)
    validated_df = latest_version.stamp(
        score_requests(requests_df, latest_version.model)
    )
    return validated_df.selectExpr(
        "request_id", "status", "missing_columns", "n_extra", "n_rows"
    ).distinct()


def prediction_error_by_segment(
    spark: SparkSession, data_dir: str, name: str = FOREST_NAME
) -> DataFrame:
    """Compute the latest forest's error metrics by problem tag, by district, by province and overall."""
    store_df, versions_df = _read_table_and_versions(spark, data_dir, "ticket_store")
    return monitoring.errors_by_segment(
        load_forest(versions_df, name).predict(examples(store_df))
    )


def compare_model_versions(
    spark: SparkSession, data_dir: str, name: str = FOREST_NAME
) -> DataFrame:
    """Evaluate every registered forest on the stored tickets to show whether the latest version performs best."""
    store_df, versions_df = _read_table_and_versions(spark, data_dir, "ticket_store")
    return monitoring.errors_by_version(
        examples(store_df).select(*CATEGORICAL_COLUMNS, "duration"),
        get_model_versions(versions_df, name),
    )


def unseen_categories(
    spark: SparkSession, data_dir: str, name: str = FOREST_NAME
) -> DataFrame:
    """Find tags and locations in the extracts that are unseen by the latest forest, which signal a need to retrain."""
    deltas_df, versions_df = _read_table_and_versions(spark, data_dir, "ticket_deltas")
    latest_version = load_forest(versions_df, name)
    return latest_version.stamp(
        monitoring.find_unknown_indicators(deltas_df, latest_version.model)
    ).drop("version_no")
