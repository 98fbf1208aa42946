"""Tests that tables large enough to be bucketed are shuffled only once, on the initial write."""

import pytest

from tests.support import (
    make_extract_row,
    executed_plans,
    create_input_df,
    get_physical_plan,
    find_shuffled_scans,
    make_ticket,
)
from ticketmill.jobs.ingest import load
from ticketmill.sources import keyed
from ticketmill.sources.landing import Landing
from ticketmill.sources.ticket_table import TicketTable
from ticketmill.streaming.intake import start_landing_stream
from ticketmill.streaming.schedule import Schedule
from ticketmill.streaming.summary import (
    read_resolution_summary,
    start_resolution_summary,
)


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch, many_partitions):
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 700)


@pytest.mark.parametrize("loose_keys", [False, True])
def test_initial_load_shuffles_once_and_reads_do_not_shuffle_snapshot(
    spark, tmp_path, loose_keys
):
    table = TicketTable(spark, str(tmp_path), loose_keys)
    with executed_plans(spark) as plans:
        load(
            table,
            create_input_df(
                spark,
                "ticket_deltas",
                [make_extract_row(n, 1, f"T{n % 50}") for n in range(99)],
            ).coalesce(1),
        )
    assert table.version.buckets > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert "".join(plans).count("Exchange") == 1 and "partial_max_by" in "".join(plans)

    load(
        table, create_input_df(spark, "ticket_deltas", [make_extract_row(1, 2, "t7 ")])
    )

    assert table.tickets().count() == (50 if loose_keys else 51)
    (shuffled_scan,) = find_shuffled_scans(get_physical_plan(table.tickets()))
    assert "Bucketed" not in shuffled_scan and "Bucketed: true" in get_physical_plan(
        table.tickets()
    )


def test_summary_batch_does_not_shuffle_stored_contributions(spark, tmp_path):
    landing = Landing(spark, str(tmp_path / "landing"))
    path = str(tmp_path / "summary")
    stored_df = create_input_df(
        spark, "ticket_store", [make_ticket(f"T{n}") for n in range(99)]
    ).coalesce(1)
    landing.land_extracts(
        create_input_df(
            spark, "ticket_deltas", [make_extract_row(1, 1, "T7", state="reopened")]
        )
    )

    def start_query(stream, schedule):
        return start_resolution_summary(stream, stored_df, path, schedule)

    with executed_plans(spark) as plans:
        start_landing_stream(
            landing, start_query, Schedule(f"{path}-at")
        ).awaitTermination()
    assert read_resolution_summary(spark, path).collect() == [
        ("road", "North", 98, 24.0)
    ]
    assert any("Bucketed: true" in plan for plan in plans)
    assert not any(
        "Bucketed" in scan for plan in plans for scan in find_shuffled_scans(plan)
    )
