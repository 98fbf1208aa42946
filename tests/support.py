"""Test helpers for building small tables and comparing results."""

import csv
import math
import re
import uuid
from contextlib import contextmanager
from datetime import UTC, date, datetime
from itertools import pairwise

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ticketmill.schema import COMPLETED, STORED_COLUMNS, TICKET_FIELDS
from ticketmill.session import create_local_dataframe
from ticketmill.sources.dataset import SCHEMAS

_TICKET_FIELD_TYPES = dict.fromkeys(TICKET_FIELDS, pa.string())
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_LEAF_TYPE = pa.struct(
    {
        "tree_no": _INT,
        "ones": pa.list_(_TEXT),
        "zeros": pa.list_(_TEXT),
        "leaf_value": _DOUBLE,
    }
)
_FILE_SCHEMAS = {
    "ticket_dump": {"row_id": _LONG, **_TICKET_FIELD_TYPES},
    "ticket_deltas": {
        "row_id": _LONG,
        "extract_date": pa.date32(),
        **_TICKET_FIELD_TYPES,
    },
    "ticket_store": dict.fromkeys(STORED_COLUMNS, _TEXT),
    "extract_files": {"file_id": _LONG, "fetched_at": _TIME, "body": _TEXT},
    "dump_lines": {"line_id": _LONG, "line_text": _TEXT},
    "feed_responses": {"response_id": _LONG, "fetched_at": _TIME, "body": _TEXT},
    "ingest_cursor": {"last_update": _TIME},
    "wine_lines": {"line_id": _LONG, "line_text": _TEXT},
    "score_requests": {"request_id": _LONG, "received_at": _TIME, "body": _TEXT},
    "model_versions": {
        "model_id": _LONG,
        "model_name": _TEXT,
        "version_no": _INT,
        "created_at": _TIME,
    }
    | {
        "input_columns": pa.list_(_TEXT),
        "intercept": _DOUBLE,
        "weights": pa.list_(_DOUBLE),
        "leaves": pa.list_(_LEAF_TYPE),
    },
    "model_runs": {
        "run_id": _LONG,
        "search_id": _LONG,
        "candidate_no": _INT,
        "model_name": _TEXT,
        "started_at": _TIME,
    }
    | {
        "criterion": _TEXT,
        "max_depth": _INT,
        "min_samples_leaf": _INT,
        "n_estimators": _INT,
    }
    | {"alpha": _DOUBLE, "l1_ratio": _DOUBLE},
    "run_predictions": {
        "run_id": _LONG,
        "fold_no": _INT,
        "actual": _DOUBLE,
        "predicted": _DOUBLE,
    },
}


def make_ticket(ticket_id="A", **overrides):
    """Build a fully populated ticket that was completed in 24 hours. All test tickets are synthetic."""
    return {
        "ticket_id": ticket_id,
        "type": "{road}",
        "organization": "works office",
        "comment": "pothole",
        "coords": "100.5,13.7",
        "photo": "before.jpg",
        "photo_after": "after.jpg",
        "address": "1 Example Lane",
        "subdistrict": "Dock",
        "district": "North",
        "province": "Capital",
        "timestamp": "2024-05-01 00:00:00+00",
        "state": COMPLETED,
        "star": "5",
        "count_reopen": "0",
        "last_activity": "2024-05-02 00:00:00+00",
    } | overrides


def make_extract_row(row_id, day, ticket_id="A", **overrides):
    """Build a ticket row for the extract of the given day in May 2024."""
    return make_ticket(
        ticket_id, row_id=row_id, extract_date=date(2024, 5, day), **overrides
    )


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from the rows using the named input table's schema."""
    return create_local_dataframe(spark, rows, SCHEMAS[table_name])


def write_tables(folder, **tables):
    """Write each input table as Parquet and return the directory path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in _FILE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_csv(path, rows, header=TICKET_FIELDS, encoding="utf-8", **dialect):
    """Write a CSV file with a trailing blank line, simulating an external producer."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows(
            [header, *([row[name] for name in header] for row in rows), []]
        )


def records(result):
    """Collect a DataFrame or Arrow table as a list of dicts, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def column_by_key(result, column, key="ticket_id"):
    """Map each row's key to its value in `column`, asserting that keys are unique."""
    rows = records(result)
    values = {row[key]: row[column] for row in rows}
    assert len(values) == len(rows)
    return values


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return records(connection.sql(sql).to_arrow_table())


def assert_same_rows(result, expected, tolerance=1e-8):
    """Assert that columns and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual = result if isinstance(result, list) else records(result)
    assert len(actual) == len(expected)

    def sort_key(row):
        return repr([value for value in row.values() if not isinstance(value, float)])

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        within_tolerance = {
            name: expected_row[name]
            for name, value in actual_row.items()
            if isinstance(value, float)
            and expected_row[name] is not None
            and math.isclose(
                value, expected_row[name], rel_tol=tolerance, abs_tol=tolerance
            )
        }
        assert actual_row | within_tolerance == expected_row


@contextmanager
def settings(spark, values):
    """Temporarily set Spark session configs. On exit they revert to their defaults, not their previous values."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the final physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    with settings(
        spark,
        {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": 5_000,
        },
    ):
        yield plans
    descriptions = (
        status_store.execution(i + 1).get().physicalPlanDescription()
        for i in range(previous_id, get_last_execution_id())
    )
    plans += (
        description.partition("== Initial Plan ==")[0] for description in descriptions
    )


def find_shuffled_scans(plan):
    """Return the plan's FileScan lines whose output is shuffled before any join or aggregation."""
    operators = [
        line
        for line in plan.splitlines()
        if re.search("FileScan|Exchange|Join|Aggregate|Union", line)
    ]
    return [
        scan
        for parent, scan in pairwise(operators)
        if "FileScan" in scan and "Exchange hashpartitioning" in parent
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is populated on exit with the shuffle write record count of each stage run in the block."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    record_counts = []
    sc.addJobTag(job_tag)
    try:
        yield record_counts
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    record_counts += (
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )
