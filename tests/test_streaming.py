"""Tests for streaming jobs with replayed micro-batches, lost checkpoints and out-of-order rows."""

import os
import re
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    column_by_key,
    make_extract_row,
    executed_plans,
    create_input_df,
    make_ticket,
    write_csv,
)
from ticketmill.jobs.ingest import load, load_extracts
from ticketmill.models.forest import Forest
from ticketmill.models.linear import LinearModel
from ticketmill.models.registry import Registered
from ticketmill.plans.streams import stream_retrain_and_publish
from ticketmill.schema import TICKET_FIELDS
from ticketmill.sources.dataset import SCHEMAS, read_table
from ticketmill.sources.landing import Landing
from ticketmill.sources.tables import Table
from ticketmill.sources.ticket_table import TicketTable
from ticketmill.streaming import ingest, scoring, summary
from ticketmill.streaming.intake import start_landing_stream
from ticketmill.streaming.schedule import Schedule, process_available


def make_constant_model(hours):
    return Registered(
        1, Forest([], [{"tree_no": 0, "ones": [], "zeros": [], "leaf_value": hours}])
    )


class BatchReplayHarness:
    """Run a job on one delivery at a time, replaying its last micro-batch to simulate a crash before the commit."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.output = str(folder / "output")
        self.landing = Landing(spark, str(folder / "landing"))

    def run(self, start_query, checkpoint="checkpoint"):
        schedule = Schedule(str(self.folder / checkpoint))
        start_query(schedule).awaitTermination()
        for commits_dir in (self.folder / checkpoint).rglob("commits"):
            latest_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
            )
            latest_commit.unlink()
            (commits_dir / f".{latest_commit.name}.crc").unlink()
        start_query(schedule).awaitTermination()

    def deliver(self, start_query, *rows, checkpoint="checkpoint"):
        self.landing.land_extracts(create_input_df(self.spark, "ticket_deltas", rows))
        self.run(
            lambda schedule: start_landing_stream(self.landing, start_query, schedule),
            checkpoint,
        )


@pytest.fixture
def rehearsal(spark, tmp_path):
    return BatchReplayHarness(spark, tmp_path)


def test_ingest(spark, rehearsal):
    def start_query(stream, schedule):
        return ingest.start_ingest(stream, rehearsal.output, schedule)

    rehearsal.deliver(
        start_query,
        make_extract_row(5, 3, star="3"),
        make_extract_row(6, 3, "X", star=""),
    )
    rehearsal.deliver(
        start_query,
        make_extract_row(1, 1, star="1"),
        make_extract_row(4, 3, star="2"),
        make_extract_row(2, 1, "B"),
    )
    table = TicketTable(spark, rehearsal.output)
    assert column_by_key(table.tickets(), "star") == {"A": "3", "B": "5"}
    assert (table.runs, table.quarantine().count()) == (2, 1)


def test_ingest_with_new_checkpoint_does_not_skip_rows(spark, rehearsal):
    def start_query(stream, schedule):
        return ingest.start_ingest(stream, rehearsal.output, schedule)

    rehearsal.deliver(start_query, make_extract_row(1, 1))
    rehearsal.deliver(start_query, make_extract_row(2, 2, "B"), checkpoint="another")
    assert set(
        column_by_key(TicketTable(spark, rehearsal.output).tickets(), "star")
    ) == {"A", "B"}


def test_unnumbered_files_are_ordered_by_date_filename_and_line(spark, rehearsal):
    landing_dir = rehearsal.folder / "plain"
    scores_path = str(rehearsal.folder / "scores")
    write_csv(
        landing_dir / "extracts/extract_date=2024-05-02/b.csv",
        [make_ticket(type="{b}"), make_ticket(type="{last}")],
    )
    write_csv(
        landing_dir / "extracts/extract_date=2024-05-02/a.csv",
        [make_ticket(type="{a}")] * 9,
    )
    landing = Landing(spark, str(landing_dir), numbered=False)

    def start_ingest_query(stream, schedule):
        return ingest.start_ingest(stream, rehearsal.output, schedule)

    def start_scoring_query(stream, schedule):
        return scoring.start_ticket_scoring(
            stream, lambda: make_constant_model(1.0), scores_path, schedule
        )

    for late_ticket in (make_ticket("B", type="{new}"), make_ticket(type="{old}")):
        write_csv(
            landing_dir
            / f"extracts/extract_date=2024-05-01/{late_ticket['ticket_id']}.csv",
            [late_ticket],
        )
        rehearsal.run(
            lambda schedule: start_landing_stream(landing, start_ingest_query, schedule)
        )
        rehearsal.run(
            lambda schedule: start_landing_stream(
                landing, start_scoring_query, schedule
            ),
            "s",
        )
    assert column_by_key(TicketTable(spark, rehearsal.output).tickets(), "type") == {
        "A": "{last}",
        "B": "{new}",
    }
    assert column_by_key(
        scoring.get_prediction_table(spark, scores_path).read(), "type"
    ) == {"A": "last", "B": "new"}


def test_running_stream_matches_batch_load_on_schema_drift_and_malformed_files(
    spark, tmp_path
):
    landing = Landing(spark, str(tmp_path / "landing"), numbered=False)
    path = str(tmp_path / "streamed")
    staging_dir = tmp_path / "waiting"
    write_csv(
        staging_dir / "reversed [1] 5%.csv",
        [make_ticket("A", comment='two\nlines, "quoted"')],
        TICKET_FIELDS[::-1],
    )
    write_csv(
        staging_dir / "extra{}.csv",
        [make_ticket("B") | {"note": "x"}],
        ["note", *TICKET_FIELDS],
        "utf-8-sig",
    )
    write_csv(staging_dir / "lacking.csv", [make_ticket("C")], TICKET_FIELDS[:-1])
    # This malformed record is synthetic test data.
    (staging_dir / "ragged.csv").write_text(f'{",".join(TICKET_FIELDS)}\nD,5" pipe\n')
    (staging_dir / "empty.csv").touch()
    for file in staging_dir.iterdir():
        os.utime(file, (1e9, 1e9))

    def start_query(stream, schedule):
        return ingest.start_ingest(stream, path, schedule)

    write_csv(
        tmp_path / "landing/extracts/extract_date=2024-05-02/a.csv", [make_ticket("E")]
    )
    query = start_landing_stream(
        landing, start_query, Schedule(f"{path}-at", "100 milliseconds")
    )
    try:
        process_available(query)
        staging_dir.rename(tmp_path / "landing/extracts/extract_date=2024-05-01")
        process_available(query)
    finally:
        query.stop()

    stream_table = TicketTable(spark, path)
    batch_table = TicketTable(spark, str(tmp_path / "loaded"))
    load_extracts(batch_table, landing)
    assert set(column_by_key(stream_table.tickets(), "star")) == {"A", "B", "E"}
    assert sorted(stream_table.tickets().collect()) == sorted(
        batch_table.tickets().collect()
    )
    assert sorted(row.reason for row in stream_table.quarantine().collect()) == [
        "bad_header",
        "malformed_record",
    ]


def test_backlog_is_batched_and_processed_exactly_once_after_failure(spark, tmp_path):
    landing = Landing(spark, str(tmp_path / "landing"), numbered=False)
    path = str(tmp_path / "sorted")
    for ticket_id in "AB":
        write_csv(
            tmp_path / f"landing/extracts/extract_date=2024-05-01/{ticket_id}.csv",
            [make_ticket(ticket_id)],
        )
    start_calls = []

    def start_query(stream, schedule):
        start_calls.append(schedule)
        if len(start_calls) == 2:
            raise RuntimeError("the job is down")
        return ingest.start_cleaning(stream, path, schedule)

    with pytest.raises(StreamingQueryException, match="the job is down"):
        start_landing_stream(
            landing, start_query, Schedule(f"{path}-at"), max_batch_bytes=1
        ).awaitTermination()
    assert ingest.read_cleaning_output(spark, path).count() == 1
    start_landing_stream(
        landing, start_query, Schedule(f"{path}-at"), max_batch_bytes=1
    ).awaitTermination()
    assert sorted(
        row.ticket_id for row in ingest.read_cleaning_output(spark, path).collect()
    ) == ["A", "B"]


def test_cleaning(spark, rehearsal):
    def start_query(stream, schedule):
        return ingest.start_cleaning(stream, rehearsal.output, schedule)

    rehearsal.deliver(
        start_query, make_extract_row(1, 2), make_extract_row(2, 2, star="NA")
    )
    rehearsal.deliver(start_query, make_extract_row(3, 1))
    output_df = ingest.read_cleaning_output(spark, rehearsal.output)
    assert column_by_key(output_df, "area", "row_id") == {
        1: "clean",
        2: "quarantine",
        3: "clean",
    }
    assert column_by_key(output_df, "star", "row_id") == {1: "5", 2: "NA", 3: "5"}


def test_summary_retracts_reopened_and_corrected_tickets(spark, rehearsal):
    stored_df = create_input_df(
        spark, "ticket_store", [make_ticket("A", type="{tree}"), make_ticket("B")]
    )

    def start_query(stream, schedule):
        return summary.start_resolution_summary(
            stream, stored_df, rehearsal.output, schedule
        )

    rehearsal.deliver(
        start_query,
        make_extract_row(5, 3, state="reopened"),
        make_extract_row(6, 3, "C"),
    )
    rehearsal.deliver(
        start_query,
        make_extract_row(1, 1, type="{tree}"),
        make_extract_row(7, 4, "C", last_activity="2024-05-03 00:00:00"),
    )
    assert summary.read_resolution_summary(spark, rehearsal.output).collect() == [
        ("road", "North", 2, 36.0)
    ]


def test_ticket_scoring_uses_latest_record(spark, rehearsal):
    def start_query(stream, schedule):
        return scoring.start_ticket_scoring(
            stream, lambda: make_constant_model(7.0), rehearsal.output, schedule
        )

    rehearsal.deliver(
        start_query,
        make_extract_row(2, 2, type="{a,b,c}"),
        make_extract_row(3, 2, "B", type="{new}"),
    )
    rehearsal.deliver(
        start_query,
        make_extract_row(4, 3, type="{d}"),
        make_extract_row(1, 1, "B", type="{old,older}"),
    )
    assert column_by_key(
        scoring.get_prediction_table(spark, rehearsal.output).read(), "type"
    ) == {"A": "d", "B": "new"}


def test_late_ticket_is_aggregated_by_event_date(spark, rehearsal):
    def start_query(stream, schedule):
        return scoring.start_error_tracking(
            stream, make_constant_model(30.0), rehearsal.output, schedule
        )

    rehearsal.deliver(
        start_query,
        make_extract_row(1, 2),
        make_extract_row(2, 2, last_activity="2025-05-01 00:00:00"),
    )
    rehearsal.deliver(
        start_query, make_extract_row(3, 30, last_activity="2024-05-02 08:00:00")
    )
    first_day_metrics, _ = sorted(Table(spark, rehearsal.output).read().collect())
    assert (
        first_day_metrics.n_examples,
        first_day_metrics.bias,
        first_day_metrics.mae,
    ) == (2, 2.0, 4.0)


def test_retried_requests_are_deduplicated_across_batches(spark, rehearsal):
    requests_path = str(rehearsal.folder / "requests")
    model = Registered(1, LinearModel(["x"], 1.0, [2.0]))
    bodies = {
        1: '{"columns": ["x"], "data": [[3]]}',
        2: "not json",
        3: '{"columns": ["x"], "data": [[4]]}',
    }
    for request_ids in ([1, 2, 2], [1, 2, 3]):
        requests = [
            {
                "request_id": key,
                "received_at": datetime(2024, 5, 9 - key),
                "body": bodies[key],
            }
            for key in request_ids
        ]
        create_input_df(spark, "score_requests", requests).write.parquet(
            requests_path, mode="append"
        )
        stream = spark.readStream.schema(SCHEMAS["score_requests"]).parquet(
            requests_path
        )
        rehearsal.run(
            lambda schedule: scoring.start_request_scoring(
                stream, model, rehearsal.output, schedule
            )
        )
    responses_df = scoring.answer_table(spark, rehearsal.output).read()
    assert column_by_key(responses_df, "predicted", "request_id") == {
        1: 7.0,
        2: None,
        3: 9.0,
    }


def test_late_retry_scans_only_matching_date_partition(spark, tmp_path):
    requests_path = str(tmp_path / "requests")
    path = str(tmp_path / "answers")
    model = Registered(1, LinearModel([], 1.0, []))
    for days in ([1, 2, 3, 4], [2, 9]):
        requests = [
            {"request_id": day, "received_at": datetime(2024, 5, day)} for day in days
        ]
        create_input_df(spark, "score_requests", requests).write.parquet(
            requests_path, mode="append"
        )
        stream = spark.readStream.schema(SCHEMAS["score_requests"]).parquet(
            requests_path
        )
        with executed_plans(spark) as plans:
            scoring.start_request_scoring(
                stream, model, path, Schedule(f"{path}-at")
            ).awaitTermination()
    assert set(re.findall("day=([0-9-]+)", "".join(plans))) == {"2024-05-02"}
    assert sorted(
        row.request_id for row in scoring.answer_table(spark, path).read().collect()
    ) == [1, 2, 3, 4, 9]


def test_scoring_stream_switches_to_each_new_model_version(spark, awkward_dir):
    scored_df = stream_retrain_and_publish(spark, awkward_dir)
    joined_df = scored_df.join(
        read_table(spark, awkward_dir, "ticket_deltas").select(
            "row_id", "extract_date"
        ),
        "row_id",
    )
    assert set(
        joined_df.selectExpr("version_no", "extract_date > DATE'2024-05-30'").collect()
    ) == {(1, False), (2, True)}
    assert scored_df.filter("predicted IS NULL").isEmpty() and not spark.streams.active
