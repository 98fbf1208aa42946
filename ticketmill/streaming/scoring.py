"""Streaming jobs for ticket and request scoring, error tracking and model retraining."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketmill.functions.sql import named_columns
from ticketmill.functions.tickets import (
    ACTIVITY_AT,
    IS_COMPLETED,
    OPENED_AT,
    is_complete,
)
from ticketmill.functions.times import hours, micros_between, utc_date
from ticketmill.jobs.cycle import retrain
from ticketmill.jobs.features import get_example_table, refresh_examples
from ticketmill.models.forest import Forest
from ticketmill.models.home import ModelHome
from ticketmill.models.linear import LinearModel
from ticketmill.models.monitoring import ERROR_SUMMARY
from ticketmill.models.parameters import FOREST, TreeParameters
from ticketmill.models.registry import FOREST_NAME, Registered
from ticketmill.models.requests import score_requests
from ticketmill.operators.examples import explode_tags
from ticketmill.operators.splits import train_test_split
from ticketmill.schema import CATEGORICAL_COLUMNS, delivery_order
from ticketmill.session import materialize
from ticketmill.sources.current import CurrentStateTable
from ticketmill.sources.tables import DatePartitionedTable, Table
from ticketmill.sources.ticket_table import TicketTable
from ticketmill.streaming.ingest import start_ingest
from ticketmill.streaming.schedule import Schedule


def get_prediction_table(spark: SparkSession, path: str) -> CurrentStateTable:
    """Return the output table of `start_ticket_scoring`, with one row per tag of each ticket's latest record."""
    return CurrentStateTable(spark, path)


def start_ticket_scoring(
    extracts: DataFrame,
    get_latest_model: Callable[[], Registered[Forest]],
    path: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Start a query that replaces all predictions for the tickets changed in each micro-batch.

    `get_latest_model` is called for every batch, so a newly published version is picked up without a restart.
    """
    active_model = None

    def score_batch(batch: DataFrame, _batch_key: str) -> None:
        nonlocal active_model
        latest = get_latest_model()
        # Swap models only when the version changes, to reuse the cached lookup table.
        if active_model is None or latest.version_no != active_model.version_no:
            active_model = latest
        get_prediction_table(batch.sparkSession, path).absorb(
            batch, lambda changed: active_model.predict(explode_tags(changed))
        )

    input_columns = ("ticket_id", *CATEGORICAL_COLUMNS)
    scorable = extracts.filter(is_complete(input_columns)).select(
        *input_columns, *delivery_order(extracts)
    )
    return schedule.for_each_batch(scorable, score_batch)


def answer_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the output table of `start_request_scoring`, partitioned by the date each request was received."""
    return DatePartitionedTable(spark, path, "received_on")


def start_request_scoring(
    requests: DataFrame, latest: Registered[LinearModel], path: str, schedule: Schedule
) -> StreamingQuery:
    """Start a query that scores requests and appends each response once.

    An accepted request produces one row per input row; a rejected request produces one row with `row_pos` -1.
    Requests are deduplicated against the output table, so arbitrarily late retries are detected without
    accumulating streaming state.
    """

    def score_batch(batch: DataFrame, _batch_key: str) -> None:
        table = answer_table(batch.sparkSession, path)
        table.append(
            score_requests(
                _filter_unscored_requests(batch.dropDuplicates(["request_id"]), table),
                latest.model,
            )
            .selectExpr(
                "*", f"status = 'ok' AND {latest.version_no is not None} AS accepted"
            )
            .selectExpr(
                "*",
                "posexplode(IF(accepted, predictions, array(NULL))) AS (position, predicted)",
            )
            .selectExpr(
                "request_id",
                "IF(accepted, position, -1) AS row_pos",
                "date(received_at) AS received_on",
                "accepted",
                "predicted",
            )
        )

    return schedule.for_each_batch(requests, score_batch)


def _filter_unscored_requests(
    requests: DataFrame, response_table: DatePartitionedTable
) -> DataFrame:
    """Return the requests that have no stored response.

    A retry has the same `received_at` as the original request, so only the batch's date partitions are read.
    """
    if not response_table.exists:
        return requests
    requests = materialize(requests)
    existing_responses = response_table.days_of(
        requests.selectExpr("date(received_at) AS received_on")
    )
    return requests.join(
        existing_responses.filter("row_pos <= 0"), "request_id", "left_anti"
    )


def start_error_tracking(
    extracts: DataFrame, latest: Registered[Forest], path: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain a table of the forest's error metrics by ticket completion date. Streaming state is one row per day."""
    completed = (
        extracts.filter(f"{IS_COMPLETED} AND {is_complete()}")
        .selectExpr(
            *CATEGORICAL_COLUMNS,
            f"{OPENED_AT} AS opened_at",
            f"{ACTIVITY_AT} AS activity_at",
        )
        .selectExpr(
            *CATEGORICAL_COLUMNS,
            f"{utc_date('activity_at')} AS activity_date",
            f"{hours(micros_between('opened_at', 'activity_at'))} AS duration",
        )
    )
    scored = latest.model.predict(
        explode_tags(completed, only_if="duration IS NOT NULL")
    )

    def write_metrics(daily_metrics: DataFrame, _batch_key: str) -> None:
        Table(daily_metrics.sparkSession, path).replace(
            daily_metrics.filter("n_examples > 0")
        )

    return schedule.for_each_batch(
        scored.groupBy("activity_date").agg(*named_columns(**ERROR_SUMMARY)),
        write_metrics,
        "complete",
    )


def retrain_on_table(
    table: TicketTable, model_home: ModelHome, parameters: TreeParameters = FOREST
) -> None:
    """Retrain and publish a forest for the table's current load, dated by its latest extract (or today if none).

    Training data comes from an example table in `model_home`, which is refreshed incrementally: only tickets that
    changed since the last call are parsed.
    """
    as_of_date = date.fromisoformat(table.last_day) if table.last_day else date.today()
    path = f"{model_home.inputs_path(FOREST_NAME)}/examples"
    refresh_examples(table, path)
    with get_example_table(table.spark, path).merged() as examples:
        retrain(table, train_test_split(examples), model_home, as_of_date, parameters)


def start_retraining(
    extracts: DataFrame,
    table_path: str,
    model_home: ModelHome,
    schedule: Schedule,
    parameters: TreeParameters = FOREST,
) -> StreamingQuery:
    """Load each micro-batch into the ticket table and publish exactly one new forest version per batch."""
    return start_ingest(
        extracts,
        table_path,
        schedule,
        after_load=lambda table: retrain_on_table(table, model_home, parameters),
    )
