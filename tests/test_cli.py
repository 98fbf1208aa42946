"""End-to-end CLI tests that chain commands as a scheduler would, from landed files to predictions."""

import json
import shlex
import uuid
from datetime import datetime

import pytest

from tests.support import (
    column_by_key,
    make_extract_row,
    create_input_df,
    make_ticket,
    write_csv,
)
from ticketmill.cli import COMMANDS, main
from ticketmill.sources.landing import Landing
from ticketmill.sources.tables import CsvTable, Table
from ticketmill.sources.ticket_table import read_tickets
from ticketmill.sources.wine import WINE_FEATURES
from ticketmill.streaming.ingest import read_cleaning_output
from ticketmill.streaming.scoring import answer_table


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding `@` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)]
    )


@pytest.fixture
def count(spark, tmp_path):
    return (
        lambda name, table_factory=Table: table_factory(spark, str(tmp_path / name))
        .read()
        .count()
    )


@pytest.fixture
def landed(spark, tmp_path):
    """Populate the landing zone with a full export of ten tickets (one open) and a two-row extract."""
    landing = Landing(spark, str(tmp_path / "landing"))
    dump_rows = [
        *(make_extract_row(n, 1, f"T{n}") for n in range(9)),
        make_extract_row(9, 1, "open", state="open"),
    ]
    landing.land_dump(create_input_df(spark, "ticket_deltas", dump_rows))
    landing.land_extracts(
        create_input_df(
            spark,
            "ticket_deltas",
            [make_extract_row(1, 2, "T0", star="1"), make_extract_row(2, 2, "new")],
        )
    )


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert name in capsys.readouterr().out


def test_unnumbered_files_load_in_filename_and_line_order(spark, run, tmp_path):
    write_csv(
        tmp_path / "landing/dump/2.csv", [make_ticket(star="2"), make_ticket(star="3")]
    )
    write_csv(
        tmp_path / "landing/dump/1.csv",
        [*[make_ticket(star="1")] * 5, make_ticket("B")],
    )
    write_csv(
        tmp_path / "landing/extracts/extract_date=2024-05-02/a.csv",
        [make_ticket("B", star="4")],
    )
    write_csv(tmp_path / "downloads/a.csv", [make_ticket("C")])
    for _ in range(2):
        run("load --landing @landing --unnumbered --table @tickets")
    run("load-downloads --files @downloads --table @tickets")
    run("compact --table @tickets")
    assert column_by_key(read_tickets(spark, str(tmp_path / "tickets")), "star") == {
        "A": "3",
        "B": "4",
        "C": "5",
    }


@pytest.mark.usefixtures("landed")
def test_pipeline_from_landed_files_to_predictions(run, count):
    run("load-dump --landing @landing --table @tickets")
    run(
        "load-from-cursor --landing @landing --table @tickets --cursor @cursor --date 2024-05-02"
    )
    run("train-forest --table @tickets --models @models --date 2024-05-02")
    run("daily-cycle --landing @landing --table @tickets --models @models")
    run("train-boosting --landing @landing --models @models")
    run("score --table @tickets --registry @models/registry --output @scores")
    run("score-open --landing @landing --registry @models/registry --output @open")
    assert [
        count(name) for name in ("models/registry", "models/runs", "scores", "open")
    ] == [2, 3, 10, 1]

    for name in ("stream-score", "stream-errors"):
        run(
            f"{name} --landing @landing --registry @models/registry --output @{name} --checkpoint @{name}-progress"
        )
    assert (count("stream-score"), count("stream-errors")) == (2, 1)


@pytest.mark.usefixtures("landed")
def test_streaming_export_and_feature_commands(spark, run, count, tmp_path):
    run("stream-load --landing @landing --table @tickets --checkpoint @progress/load")
    run("import-parquet --source @tickets --table @copy")
    run(
        "stream-retrain --landing @landing --table @copy --models @models --checkpoint @progress/retrain"
    )
    run(
        "stream-summary --landing @landing --table @tickets --output @hours --checkpoint @progress/summary"
    )
    run("stream-clean --landing @landing --output @sorted --checkpoint @progress/clean")
    assert (count("models/registry"), count("hours/summary")) == (1, 1)
    assert read_cleaning_output(spark, str(tmp_path / "sorted")).count() == 2

    for name in ("export-clean", "export-pages", "features-days"):
        run(f"{name} --landing @landing --output @{name}")
    for name in ("export-typed", "features-hours", "refresh-examples"):
        run(f"{name} --table @tickets --output @{name}")
    assert (
        count("export-clean", CsvTable),
        count("export-pages"),
        count("features-days/features"),
    ) == (2, 2, 9)
    assert (
        count("export-typed"),
        count("features-hours/features"),
        count("refresh-examples"),
    ) == (11, 10, 10)


@pytest.mark.usefixtures("landed")
def test_database_pipeline_runs_without_leaking_password(
    spark, run, count, tmp_path, caplog, capsys
):
    # Dummy password; the in-memory database does not authenticate.
    jdbc_config = {
        "url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        "properties": {"password": "made-up-word"},
    }
    (tmp_path / "connection.json").write_text(json.dumps(jdbc_config))
    run("load-database --landing @landing --dump --connection @connection.json")
    run(
        "load-database --landing @landing --days 2024-05-02 --connection @connection.json"
    )
    run("import-database --connection @connection.json --table @tickets")
    stars = column_by_key(read_tickets(spark, str(tmp_path / "tickets")), "star")
    assert (len(stars), stars["T0"]) == (11, "1")
    with pytest.raises(FileExistsError):
        run("import-database --connection @connection.json --table @tickets")
    run("features-hours --connection @connection.json --output @features")
    run("train-forest --connection @connection.json --models @models")
    run(
        "score --connection @connection.json --registry @models/registry --version 1 --output @scores"
    )
    assert count("features/features") == count("scores") == 10
    assert "made-up-word" not in caplog.text + "".join(capsys.readouterr())


def test_wine_pipeline_from_sample_files_to_scored_requests(
    spark, run, count, tmp_path, capsys
):
    (tmp_path / "samples.csv").write_text(
        "\n".join(";".join([str(n)] * 12) for n in range(20))
    )
    body = json.dumps({"columns": WINE_FEATURES, "data": [[1] * 11, [2] * 11]})
    request = {"request_id": 1, "received_at": datetime(2024, 5, 1), "body": body}
    create_input_df(spark, "score_requests", [request]).write.parquet(
        str(tmp_path / "requests")
    )
    run("train-wine --files @samples.csv --models @models --alpha 0.1")
    run("tune-wine --files @samples.csv --models @models")
    run(
        "score-requests --requests @requests --registry @models/registry --output @answers"
    )
    run(
        "stream-requests --requests @requests --registry @models/registry --output @streamed --checkpoint @progress"
    )
    assert (
        count("answers")
        == count("streamed", answer_table)
        == count("models/registry")
        == 2
    )

    run("list-runs --models @models")
    first_run, _ = map(json.loads, capsys.readouterr().out.splitlines())
    run(
        f"score-requests --requests @requests --registry @models/registry --run {first_run['run_id']} --output @answers"
    )
    assert {
        row.version_no
        for row in Table(spark, str(tmp_path / "answers")).read().collect()
    } == {1}


def test_feed_export_and_named_query(run, count, tmp_path, awkward_dir):
    (tmp_path / "response.json").write_text(
        json.dumps([make_ticket("A"), make_ticket("B")])
    )
    run("export-feed --files @response.json --output @feed")
    run(f"query --name profile_columns --data {awkward_dir} --output @profile")
    assert (count("feed", CsvTable), count("profile")) == (2, 16)
