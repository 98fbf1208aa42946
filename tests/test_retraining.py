"""Tests for retraining on a ticket table after incremental loads."""

from ticketmill.jobs.features import get_example_table
from ticketmill.jobs.ingest import load
from ticketmill.models.registry import FOREST_NAME
from ticketmill.plans.inputs import copy_store_to_scratch, create_scratch_model_home
from ticketmill.sources.dataset import read_table
from ticketmill.streaming import scoring


def test_retraining_reads_all_examples_without_joining_change_sets(
    spark, awkward_dir, monkeypatch
):
    retrain_calls = []

    def record_retrain_call(_table, split, *_):
        df = split.rows.drop("split")
        retrain_calls.append(
            (df._jdf.queryExecution().optimizedPlan().toString(), sorted(df.collect()))
        )

    monkeypatch.setattr(scoring, "retrain", record_retrain_call)
    table = copy_store_to_scratch(spark, awkward_dir)
    model_home = create_scratch_model_home(spark)
    scoring.retrain_on_table(table, model_home)
    load(table, read_table(spark, awkward_dir, "ticket_deltas"))
    scoring.retrain_on_table(table, model_home)
    (_, rows_before), (plan, rows_after) = retrain_calls
    assert rows_before != rows_after
    assert rows_after == sorted(
        get_example_table(spark, f"{model_home.inputs_path(FOREST_NAME)}/examples")
        .read()
        .collect()
    )
    assert "Join" not in plan
