"""Replay an archived table as a stream, to backfill a streaming job or test checkpoint recovery.

All rows are delivered unchanged, in batches of consecutive dates. `date_column` must name a date or timestamp
column without nulls.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from ticketmill.session import run_concurrently
from ticketmill.sources.files import TemporaryFolder
from ticketmill.streaming.intake import StartJob
from ticketmill.streaming.schedule import Schedule


def replay(
    archive_df: DataFrame, start_job: StartJob, date_column: str = "extract_date"
) -> None:
    """Replay the archive, restarting the job from its checkpoint after each batch and waiting for it to finish."""
    with TemporaryFolder(archive_df.sparkSession, "replay") as folder:
        for stream_df in replay_batches(archive_df, folder, date_column):
            start_job(
                stream_df, Schedule(f"{folder.path}/checkpoint")
            ).awaitTermination()


def replay_batches(
    archive_df: DataFrame,
    folder: TemporaryFolder,
    date_column: str = "extract_date",
    waves: int = 3,
) -> Iterator[DataFrame]:
    """Land the archive in `folder` in `waves` batches, yielding a stream over all landed data after each one."""
    spark = archive_df.sparkSession
    epoch_day = f"unix_date(date({date_column}))"
    min_day, max_day = archive_df.selectExpr(
        f"nvl(min({epoch_day}), 0)", f"nvl(max({epoch_day}), 0)"
    ).first()
    boundaries = [
        min_day + math.ceil(i * (max_day - min_day + 1) / waves)
        for i in range(waves + 1)
    ]

    def stage_batch(batch_index: int, start: int, end: int) -> None:
        batch_df = archive_df.filter(
            f"{date_column} >= date_from_unix_date({start}) AND {date_column} < date_from_unix_date({end})"
        )
        batch_df.write.parquet(f"{folder.path}/waiting-{batch_index}")

    run_concurrently(
        spark,
        *(
            partial(stage_batch, i, *bounds)
            for i, bounds in enumerate(pairwise(boundaries))
        ),
    )
    for batch_index in range(waves):
        folder.rename(f"waiting-{batch_index}", f"landed-{batch_index}")
        yield spark.readStream.schema(archive_df.schema).parquet(
            f"{folder.path}/landed-*"
        )
