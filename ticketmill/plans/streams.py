"""Queries that replay a table through a streaming job, with stops and restarts, and return the job's output."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.models.registry import load_forest, load_linear
from ticketmill.plans.inputs import copy_store_to_scratch, create_scratch_model_home
from ticketmill.session import scratch_folder
from ticketmill.sources.dataset import read_table
from ticketmill.sources.files import TemporaryFolder
from ticketmill.sources.tables import Table
from ticketmill.sources.ticket_table import TicketTable
from ticketmill.streaming import ingest, scoring, summary
from ticketmill.streaming.replay import replay_batches, replay
from ticketmill.streaming.schedule import Schedule, process_available

_PREDICTION_COLUMNS = (
    "ticket_id",
    "type_pos",
    "type",
    "row_id",
    "version_no",
    "predicted",
)


def stream_ingest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of extracts into the ticket store and return the resulting tickets."""
    extracts_df = read_table(spark, data_dir, "ticket_deltas")
    path = copy_store_to_scratch(spark, data_dir).path
    replay(
        extracts_df,
        lambda stream, schedule: ingest.start_ingest(stream, path, schedule),
    )
    return TicketTable(spark, path).tickets()


def stream_clean_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every streamed row exactly once, whether clean or quarantined, with its validation outcome."""
    extracts_df = read_table(spark, data_dir, "ticket_deltas")
    path = scratch_folder(spark, "sorted")
    replay(
        extracts_df,
        lambda stream, schedule: ingest.start_cleaning(stream, path, schedule),
    )
    return ingest.read_cleaning_output(spark, path).selectExpr(
        "row_id",
        "extract_date",
        "ticket_id",
        "outcome",
        "first_bad_field",
        "longitude",
        "latitude",
    )


def stream_resolution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean resolution hours by tag and district after streamed rows complete, correct and reopen tickets."""
    stored_df = read_table(spark, data_dir, "ticket_store")
    extracts_df = read_table(spark, data_dir, "ticket_deltas")
    path = scratch_folder(spark, "summary")
    replay(
        extracts_df,
        lambda stream, schedule: summary.start_resolution_summary(
            stream, stored_df, path, schedule
        ),
    )
    return summary.read_resolution_summary(spark, path)


def stream_score_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the current row of every streamed ticket with the latest forest."""
    extracts_df = read_table(spark, data_dir, "ticket_deltas")
    path = scratch_folder(spark, "predictions")
    model = load_forest(read_table(spark, data_dir, "model_versions"))
    replay(
        extracts_df,
        lambda stream, schedule: scoring.start_ticket_scoring(
            stream, lambda: model, path, schedule
        ),
    )
    return (
        scoring.get_prediction_table(spark, path)
        .read()
        .selectExpr(*_PREDICTION_COLUMNS)
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per streamed scoring request, despite retries and late arrivals."""
    requests_df = read_table(spark, data_dir, "score_requests")
    path = scratch_folder(spark, "answers")
    model = load_linear(read_table(spark, data_dir, "model_versions"))
    replay(
        requests_df,
        lambda stream, schedule: scoring.start_request_scoring(
            stream, model, path, schedule
        ),
        "received_at",
    )
    return scoring.answer_table(spark, path).read()


def stream_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forest's prediction error on streamed tickets, by completion date."""
    extracts_df = read_table(spark, data_dir, "ticket_deltas")
    path = scratch_folder(spark, "errors")
    model = load_forest(read_table(spark, data_dir, "model_versions"))
    replay(
        extracts_df,
        lambda stream, schedule: scoring.start_error_tracking(
            stream, model, path, schedule
        ),
    )
    return Table(spark, path).read()


def stream_retrain_and_publish(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Score each streamed ticket with the model version that was the latest when its row arrived.

    Version 1 is trained on the stored tickets. One scoring stream runs throughout. After it scores a batch of
    extracts, a second stream ingests that batch and publishes the next version. This avoids data leakage: no row is
    scored by a forest that was trained on it.
    """
    table = copy_store_to_scratch(spark, data_dir)
    model_home = create_scratch_model_home(spark)
    path = scratch_folder(spark, "predictions")
    scoring.retrain_on_table(table, model_home)
    with TemporaryFolder(spark, "replay") as folder:
        scoring_schedule = Schedule(f"{folder.path}/scoring", "200 milliseconds")
        training_schedule = Schedule(f"{folder.path}/training")
        scoring_query = None
        try:
            for stream in replay_batches(
                read_table(spark, data_dir, "ticket_deltas"), folder, waves=waves
            ):
                scoring_query = scoring_query or scoring.start_ticket_scoring(
                    stream,
                    lambda: load_forest(model_home.registry.versions()),
                    path,
                    scoring_schedule,
                )
                process_available(scoring_query)
                scoring.start_retraining(
                    stream, table.path, model_home, training_schedule
                ).awaitTermination()
        finally:
            if scoring_query:
                scoring_query.stop()
    return (
        scoring.get_prediction_table(spark, path)
        .read()
        .selectExpr(*_PREDICTION_COLUMNS)
    )
