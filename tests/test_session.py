"""Tests for session defaults, shared scratch storage and concurrent execution."""

import threading
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import SimulatedCrash, stop
from ticketmill.session import materialize, shared_folder, run_concurrently
from ticketmill.sources.files import Folder, TemporaryFolder


def test_explicit_config_overrides_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "8"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock(
        **{
            "sparkContext.master": master,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_temporary_folder_is_deleted_on_failure_without_affecting_siblings(spark):
    shared_dir = Folder(spark, shared_folder(spark))
    shared_dir.create_text("trial.txt", "keep me")
    with pytest.raises(SimulatedCrash), TemporaryFolder(spark, "trial") as temp_dir:
        temp_dir.create_text("a.txt", "text")
        assert len(shared_dir.names("trial-*")) == 1
        stop()
    assert shared_dir.names("trial*") == ["trial.txt"]


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(2, timeout=60)

    def count_rows(size):
        barrier.wait()
        return spark.range(size).count()

    assert run_concurrently(spark, lambda: count_rows(5), lambda: count_rows(2)) == [
        5,
        2,
    ]


def test_run_concurrently_propagates_step_failure(spark):
    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, spark.range(1).count, stop)
