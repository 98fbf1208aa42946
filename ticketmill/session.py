"""Spark session setup, shared scratch storage and reliable checkpointing."""

import atexit
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketmill.functions.sql import named_columns

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A stream would otherwise accumulate the checkpointed results of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and micro-batches repeat the same plans; these two settings let them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These defaults don't affect results, and the cluster configuration takes precedence.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Avoids a sort when writing a few output partitions at once, such as clean and quarantined rows.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

MAX_CONCURRENT_STEPS = 8
STAGED_ROW_GROUP_BYTES = 32 << 20

_SETTING_LOCKS = {}


def build_session(
    app_name: str = "ticketmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster sizing come from `spark-submit` unless set in `settings`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for name, value in SQL_DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder, which goes when the process ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _temporary_folder())
    return sc.getCheckpointDir()


def _temporary_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="ticketmill-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, so that executor loss can't change its contents."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared folder, so that readers benefit from column pruning."""
    path = scratch_folder(df.sparkSession, prefix)
    df.write.option("parquet.block.size", STAGED_ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's or package's functions by value, so that executors don't need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def observe_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Compute `aggregates` during the next action on the returned DataFrame, saving a pass over the data.

    Call the returned function after that action to get their values.
    """
    observation = Observation()
    return (
        df.observe(observation, *named_columns(**aggregates)),
        lambda: observation.get,
    )


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a Spark setting within a `with` block. Other threads overriding the same setting wait for it to exit."""
    with _SETTING_LOCKS.setdefault(name, threading.RLock()):
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small Spark jobs share the cluster, and return their results."""
    shared_folder(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as thread_pool:
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        try:
            return [future.result() for future in futures]
        finally:
            thread_pool.shutdown(cancel_futures=True)


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory records, such as model coefficients. Missing keys become null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
