"""Command-line interface with one subcommand per job, taking its input and output paths."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketmill.jobs import cycle, exports, features, ingest, scoring, training, wine
from ticketmill.models.forest import Forest
from ticketmill.models.home import ModelHome
from ticketmill.models.linear import Penalty
from ticketmill.models.registry import (
    FOREST_NAME,
    WINE_NAME,
    Choice,
    Registered,
    load_forest,
    load_linear,
    read_versions,
)
from ticketmill.operators.examples import DAYS_SPEC
from ticketmill.plans.catalog import named_queries
from ticketmill.schema import TICKET_FIELDS
from ticketmill.session import build_session
from ticketmill.sources.database import TicketDatabase
from ticketmill.sources.dataset import SCHEMAS
from ticketmill.sources.downloads import read_download_folder
from ticketmill.sources.files import Folder
from ticketmill.sources.landing import Landing
from ticketmill.sources.tables import Table
from ticketmill.sources.ticket_table import TicketTable, read_tickets
from ticketmill.sources.wine import read_wine_files, parse_wine_samples
from ticketmill.streaming import ingest as stream_ingest
from ticketmill.streaming import scoring as stream_scoring
from ticketmill.streaming.intake import StartJob, start_landing_stream
from ticketmill.streaming.schedule import Schedule
from ticketmill.streaming.summary import start_resolution_summary

OPTIONS = {
    "landing": {
        "required": True,
        "help": "folder with dump/ and extracts/extract_date=*/",
    },
    "unnumbered": {
        "action": "store_true",
        "help": "the landed files have no row_id column",
    },
    "table": {"required": True, "help": "folder of the ticket table"},
    "source": {"required": True, "help": "Parquet with the 18 stored columns"},
    "file": {"required": True, "help": "one CSV file with a header"},
    "files": {"required": True, "help": "folder of raw files"},
    "requests": {
        "required": True,
        "help": "Parquet folder with request_id, received_at and body",
    },
    "cursor": {"required": True, "help": "folder in which the cursor is kept"},
    "connection": {
        "required": True,
        "type": Path,
        "help": "JSON file with url, and optionally table and properties",
    },
    "models": {
        "required": True,
        "help": "folder of the registry, the run log and the reports",
    },
    "registry": {
        "required": True,
        "help": "<models>/registry, or a Parquet export of a registry",
    },
    "model-name": {"help": "the registered name to score with"},
    "version": {"type": int, "help": "the version to score with (default: the latest)"},
    "run": {
        "type": int,
        "help": "score with the version that this run published; see list-runs",
    },
    "output": {"required": True, "help": "folder to publish the result in"},
    "date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "the day of the run (default: today)",
    },
    "days": {"nargs": "+", "help": "the extract dates to read (default: all)"},
    "dump": {
        "action": "store_true",
        "help": "read the full export instead of extracts",
    },
    "required": {
        "nargs": "+",
        "choices": TICKET_FIELDS,
        "default": TICKET_FIELDS,
        "help": "fields a row must have",
    },
    "newest-activity-wins": {
        "action": "store_true",
        "help": "instead of the last row to arrive",
    },
    "loose-keys": {
        "action": "store_true",
        "help": "a new table's key ignores case, accents and trailing spaces",
    },
    "alpha": {
        "type": float,
        "default": Penalty.alpha,
        "help": "strength of the penalty",
    },
    "l1-ratio": {
        "type": float,
        "default": Penalty.l1_ratio,
        "help": "share of the penalty that is L1",
    },
    "checkpoint": {
        "required": True,
        "help": "shared folder in which the stream keeps its progress",
    },
    "interval": {
        "help": 'keep running, e.g. "5 minutes" (default: stop when caught up)'
    },
    "batch-bytes": {
        "type": int,
        "help": "cut a backlog of extracts into batches of about this size",
    },
    "name": {
        "required": True,
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {
        "required": True,
        "help": "folder that holds each input table as <name>.parquet",
    },
}
LANDING_OPTIONS = ("landing", "unnumbered")
LOAD_OPTIONS = ("table", "loose-keys", "required", "newest-activity-wins")
STREAMING_OPTIONS = ("checkpoint", "interval", "batch-bytes")
# Options grouped in a list are mutually exclusive.
TICKET_SOURCE_OPTIONS = ["table", "connection"]
MODEL_OPTIONS = ("registry", "model-name", ["version", "run"])

Handler = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[str, tuple[Handler, Sequence[str | list[str]]]] = {}


def command(*options: str | list[str]) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand named after it, using its docstring as the help text."""

    def register(handler: Handler) -> Handler:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


def _get_landing(spark: SparkSession, args: Namespace) -> Landing:
    return Landing(spark, args.landing, numbered=not args.unnumbered)


def _get_table(spark: SparkSession, args: Namespace) -> TicketTable:
    return TicketTable(spark, args.table, args.loose_keys)


def _get_new_table(spark: SparkSession, args: Namespace) -> TicketTable:
    if (table := _get_table(spark, args)).exists:
        raise FileExistsError(f"{table.path} already holds a ticket table")
    return table


def _get_load_rules(args: Namespace) -> ingest.LoadRules:
    return ingest.LoadRules(tuple(args.required), args.newest_activity_wins)


def _get_database(spark: SparkSession, args: Namespace) -> TicketDatabase:
    return TicketDatabase(spark, **json.loads(args.connection.read_text()))


def _read_tickets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the current rows from the ticket table or the SQL table."""
    return (
        _get_database(spark, args).read()
        if args.connection
        else read_tickets(spark, args.table)
    )


def _get_model_selection(args: Namespace, default_name: str) -> tuple[str, Choice]:
    return args.model_name or default_name, Choice(args.version, args.run)


def _run_landing_stream(
    spark: SparkSession, args: Namespace, start_query: StartJob
) -> None:
    start_landing_stream(
        _get_landing(spark, args), start_query, _get_schedule(args), args.batch_bytes
    ).awaitTermination()


def _get_schedule(args: Namespace) -> Schedule:
    return Schedule(args.checkpoint, args.interval)


@command(*LANDING_OPTIONS, *LOAD_OPTIONS)
def load(spark: SparkSession, args: Namespace) -> None:
    """Load the full export if the table does not exist; otherwise load new extracts incrementally."""
    ingest.load_dump_or_extracts(
        _get_table(spark, args), _get_landing(spark, args), _get_load_rules(args)
    )


@command(*LANDING_OPTIONS, *LOAD_OPTIONS)
def load_dump(spark: SparkSession, args: Namespace) -> None:
    """Create the ticket table from the full export, unless the table already exists."""
    ingest.load_dump(
        _get_table(spark, args), _get_landing(spark, args), _get_load_rules(args)
    )


@command("file", *LOAD_OPTIONS)
def load_dump_file(spark: SparkSession, args: Namespace) -> None:
    """Create the ticket table from one large CSV file, unless the table already exists."""
    ingest.load_dump_file(_get_table(spark, args), args.file, _get_load_rules(args))


@command("files", *LOAD_OPTIONS)
def load_files(spark: SparkSession, args: Namespace) -> None:
    """Load a directory of CSV files in file name order, mapping columns by each file's header."""
    ingest.load_files(_get_table(spark, args), args.files, _get_load_rules(args))


@command("files", *LOAD_OPTIONS)
def load_downloads(spark: SparkSession, args: Namespace) -> None:
    """Load small raw CSV downloads in fetch order, tolerating schema differences."""
    ingest.load_downloads(
        _get_table(spark, args),
        read_download_folder(spark, args.files),
        _get_load_rules(args),
    )


@command(*LANDING_OPTIONS, "cursor", "date", *LOAD_OPTIONS)
def load_from_cursor(spark: SparkSession, args: Namespace) -> None:
    """Load rows with activity from the saved cursor through the run date, then advance the cursor."""
    raw_df = _get_landing(spark, args).read_extracts()
    ingest.load_from_cursor(
        _get_table(spark, args),
        raw_df,
        Table(spark, args.cursor),
        args.date,
        _get_load_rules(args),
    )


@command(*LANDING_OPTIONS, "dump", "days", "connection", "loose-keys")
def load_database(spark: SparkSession, args: Namespace) -> None:
    """Upsert rows from the landing zone into a SQL table."""
    landing = _get_landing(spark, args)
    raw_df = landing.read_dump() if args.dump else landing.read_extracts(args.days)
    ingest.load_into_database(_get_database(spark, args), raw_df, args.loose_keys)


@command("source", "table", "loose-keys")
def import_parquet(spark: SparkSession, args: Namespace) -> None:
    """Create the ticket table as a copy of a Parquet dataset."""
    _get_new_table(spark, args).seed(
        read_tickets(spark, args.source), Folder(spark, args.source).size_of()
    )


@command("connection", "table", "loose-keys")
def import_database(spark: SparkSession, args: Namespace) -> None:
    """Create the ticket table from a SQL table, which feature, training and scoring jobs can also read directly."""
    _get_new_table(spark, args).seed(_get_database(spark, args).read())


@command("table")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the ticket table's change sets into its snapshot and print the unreferenced directories."""
    print(*TicketTable(spark, args.table).compact().unused_locations(), sep="\n")


@command(*LANDING_OPTIONS, "days", "output")
def export_clean(spark: SparkSession, args: Namespace) -> None:
    """Export extract rows with no missing fields as CSV."""
    extracts_df = _get_landing(spark, args).read_well_formed(args.days)
    print(*exports.export_clean_csv(extracts_df, args.output).locations())


@command("files", "output")
def export_feed(spark: SparkSession, args: Namespace) -> None:
    """Export tickets from saved JSON responses as CSV."""
    responses_df = read_download_folder(spark, args.files).withColumnRenamed(
        "file_id", "response_id"
    )
    print(*exports.export_feed_csv(responses_df, args.output).locations())


@command(*LANDING_OPTIONS, "days", "output")
def export_pages(spark: SparkSession, args: Namespace) -> None:
    """Export extract rows, sorted by activity time and paginated."""
    extracts_df = _get_landing(spark, args).read_well_formed(args.days)
    print(*exports.export_pages(extracts_df, args.output).locations())


@command(TICKET_SOURCE_OPTIONS, "output")
def export_typed(spark: SparkSession, args: Namespace) -> None:
    """Export tickets with timestamp and numeric columns cast from strings."""
    print(
        *exports.export_typed_tickets(
            _read_tickets(spark, args), args.output
        ).locations()
    )


@command(TICKET_SOURCE_OPTIONS, "output")
def features_hours(spark: SparkSession, args: Namespace) -> None:
    """Build the feature table, labelled in hours, from the stored tickets."""
    features.build_features(_read_tickets(spark, args), args.output)


@command(*LANDING_OPTIONS, "output")
def features_days(spark: SparkSession, args: Namespace) -> None:
    """Build the feature table, labelled in days, from the full export."""
    features.build_features(
        _get_landing(spark, args).read_dump(), args.output, DAYS_SPEC
    )


@command("table", "output")
def refresh_examples(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the training example table from the ticket table."""
    features.refresh_examples(TicketTable(spark, args.table), args.output)


@command(TICKET_SOURCE_OPTIONS, "models", "date")
def train_forest(spark: SparkSession, args: Namespace) -> None:
    """Tune, evaluate and publish the random forest."""
    training.train_forest(
        _read_tickets(spark, args), ModelHome(spark, args.models), args.date
    )


@command(*LANDING_OPTIONS, "models", "date")
def train_boosting(spark: SparkSession, args: Namespace) -> None:
    """Tune and evaluate boosted trees on the full export."""
    training.train_boosting(
        _get_landing(spark, args).read_dump(), ModelHome(spark, args.models), args.date
    )


@command("files", "models", "date", "alpha", "l1-ratio")
def train_wine(spark: SparkSession, args: Namespace) -> None:
    """Fit, evaluate and publish the elastic net on wine samples."""
    penalty = Penalty(args.alpha, args.l1_ratio)
    wine.train_wine_model(
        read_wine_files(spark, args.files),
        ModelHome(spark, args.models),
        args.date,
        penalty,
    )


@command("files", "models", "date")
def tune_wine(spark: SparkSession, args: Namespace) -> None:
    """Tune the elastic net's penalties by cross-validation and publish the best model."""
    samples_df = parse_wine_samples(read_wine_files(spark, args.files))
    wine.tune_wine_model(samples_df, ModelHome(spark, args.models), args.date)


@command("models")
def list_runs(spark: SparkSession, args: Namespace) -> None:
    """Print one JSON line per training run with its ID, parameters, metrics and published model version."""
    runs_df = (
        ModelHome(spark, args.models)
        .lineage()
        .orderBy("model_name", "version_no", "run_name")
    )
    for run in runs_df.toLocalIterator():
        print(json.dumps(run.asDict()))


@command(TICKET_SOURCE_OPTIONS, *MODEL_OPTIONS, "output")
def score(spark: SparkSession, args: Namespace) -> None:
    """Predict resolution hours for completed tickets with a registered random forest and show ten rows."""
    tickets_df = _read_tickets(spark, args)
    versions = read_versions(spark, args.registry)
    scoring.score_completed(
        tickets_df, versions, args.output, *_get_model_selection(args, FOREST_NAME)
    ).read().show(10)


@command(*LANDING_OPTIONS, *MODEL_OPTIONS, "output")
def score_open(spark: SparkSession, args: Namespace) -> None:
    """Predict resolution hours for open tickets in the full export with a registered random forest."""
    raw_df = _get_landing(spark, args).read_dump()
    versions = read_versions(spark, args.registry)
    scoring.score_open(
        raw_df, versions, args.output, *_get_model_selection(args, FOREST_NAME)
    )


@command("requests", *MODEL_OPTIONS, "output")
def score_requests(spark: SparkSession, args: Namespace) -> None:
    """Score logged JSON requests with a registered linear model."""
    requests_df = spark.read.schema(SCHEMAS["score_requests"]).parquet(args.requests)
    scoring.score_requests(
        requests_df,
        read_versions(spark, args.registry),
        args.output,
        *_get_model_selection(args, WINE_NAME),
    )


@command(*LANDING_OPTIONS, "table", "loose-keys", "models", "date")
def daily_cycle(spark: SparkSession, args: Namespace) -> None:
    """Ingest, rebuild the features, retrain, publish and score."""
    cycle.run_daily_cycle(
        _get_table(spark, args),
        _get_landing(spark, args),
        ModelHome(spark, args.models),
        args.date,
    )


@command(*LANDING_OPTIONS, *LOAD_OPTIONS, *STREAMING_OPTIONS)
def stream_load(spark: SparkSession, args: Namespace) -> None:
    """Upsert extracts into the ticket table as they arrive, bootstrapping it from the full export if needed."""
    ingest.load_dump(
        _get_table(spark, args), _get_landing(spark, args), _get_load_rules(args)
    )
    _run_landing_stream(
        spark,
        args,
        lambda df, schedule: stream_ingest.start_ingest(
            df, args.table, schedule, _get_load_rules(args)
        ),
    )


@command(*LANDING_OPTIONS, "output", *STREAMING_OPTIONS)
def stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Route incoming rows to the clean output or to quarantine."""
    _run_landing_stream(
        spark,
        args,
        lambda df, schedule: stream_ingest.start_cleaning(df, args.output, schedule),
    )


@command(*LANDING_OPTIONS, "table", "output", *STREAMING_OPTIONS)
def stream_summary(spark: SparkSession, args: Namespace) -> None:
    """Maintain a running mean of resolution hours by tag and district."""
    stored_df = read_tickets(spark, args.table)
    _run_landing_stream(
        spark,
        args,
        lambda df, schedule: start_resolution_summary(
            df, stored_df, args.output, schedule
        ),
    )


@command(*LANDING_OPTIONS, *MODEL_OPTIONS, "output", *STREAMING_OPTIONS)
def stream_score(spark: SparkSession, args: Namespace) -> None:
    """Update predictions as tickets arrive, always using the latest random forest unless a version is pinned."""

    def load_model() -> Registered[Forest]:
        return load_forest(
            read_versions(spark, args.registry),
            *_get_model_selection(args, FOREST_NAME),
        )

    def start_query(df: DataFrame, schedule: Schedule) -> StreamingQuery:
        return stream_scoring.start_ticket_scoring(
            df, load_model, args.output, schedule
        )

    _run_landing_stream(spark, args, start_query)


@command("requests", *MODEL_OPTIONS, "output", "checkpoint", "interval")
def stream_requests(spark: SparkSession, args: Namespace) -> None:
    """Score each JSON request once as it is logged."""
    requests_df = spark.readStream.schema(SCHEMAS["score_requests"]).parquet(
        args.requests
    )
    registered_model = load_linear(
        read_versions(spark, args.registry), *_get_model_selection(args, WINE_NAME)
    )
    stream_scoring.start_request_scoring(
        requests_df, registered_model, args.output, _get_schedule(args)
    ).awaitTermination()


@command(*LANDING_OPTIONS, *MODEL_OPTIONS, "output", *STREAMING_OPTIONS)
def stream_errors(spark: SparkSession, args: Namespace) -> None:
    """Track a registered random forest's prediction error by completion date."""
    registered_model = load_forest(
        read_versions(spark, args.registry), *_get_model_selection(args, FOREST_NAME)
    )

    def start_query(df: DataFrame, schedule: Schedule) -> StreamingQuery:
        return stream_scoring.start_error_tracking(
            df, registered_model, args.output, schedule
        )

    _run_landing_stream(spark, args, start_query)


@command(*LANDING_OPTIONS, "table", "models", *STREAMING_OPTIONS)
def stream_retrain(spark: SparkSession, args: Namespace) -> None:
    """Upsert extracts as they arrive and publish a new random forest after each micro-batch."""
    model_home = ModelHome(spark, args.models)
    _run_landing_stream(
        spark,
        args,
        lambda df, schedule: stream_scoring.start_retraining(
            df, args.table, model_home, schedule
        ),
    )


@command("name", "data", "output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory, publish its result and show the first rows."""
    Table(spark, args.output).replace(
        named_queries()[args.name](spark, args.data)
    ).read().show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(prog="ticketmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            _add_option(subparser, option)
    return parser


def _add_option(subparser: argparse.ArgumentParser, option: str | list[str]) -> None:
    if isinstance(option, str):
        subparser.add_argument(f"--{option}", **OPTIONS[option])
        return
    group = subparser.add_mutually_exclusive_group(
        required=all(OPTIONS[name].get("required") for name in option)
    )
    for name in option:
        group.add_argument(f"--{name}", **OPTIONS[name] | {"required": False})


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ticketmill").setLevel(logging.INFO)
    args.handler(
        SparkSession.getActiveSession() or build_session(f"ticketmill {args.command}"),
        args,
    )
