"""Stream extracts from the landing zone into a downstream job.

Spark's CSV streaming source reads each file in a single task and resolves columns by position. Instead, only the paths
of new files are streamed. Each micro-batch is parsed with the batch reader, and the job streams the resulting rows.

    <checkpoint>/files      checkpoint tracking the processed files
    <checkpoint>/rows       parsed rows as Parquet, one folder per batch
    <checkpoint>/job        the downstream job's checkpoint and state
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ticketmill.sources.dataset import SCHEMAS
from ticketmill.sources.files import Folder
from ticketmill.sources.landing import Landing
from ticketmill.streaming.schedule import Schedule

StartJob = Callable[[DataFrame, Schedule], StreamingQuery]

_ROW_SCHEMA = f"{SCHEMAS['ticket_deltas']}, raw string, outcome string, file_id string, record_no bigint"


def start_landing_stream(
    landing: Landing,
    start_job: StartJob,
    schedule: Schedule,
    max_batch_bytes: int | None = None,
) -> StreamingQuery:
    """Stream existing and new extracts to a job, running it until it catches up after each batch of files.

    Batches are staged atomically and idempotently, so the job sees each row exactly once across restarts.
    Malformed input reaches the job as rows with the reason in `outcome`. If the job fails, this stream also fails.
    """
    staging = Folder(landing.spark, f"{schedule.checkpoint}/rows")

    def process_batch(files_df: DataFrame, batch_name: str) -> None:
        batch_dir = f"batch-{batch_name.replace('/', '-')}"
        if not staging.names(batch_dir):
            temp_dir = f"draft-{uuid.uuid4().hex}"
            landing.read_files(
                [file.path for file in files_df.collect()]
            ).write.parquet(f"{staging.path}/{temp_dir}")
            staging.rename(temp_dir, batch_dir)
        stream_df = landing.spark.readStream.schema(_ROW_SCHEMA).parquet(
            f"{staging.path}/batch-*"
        )
        start_job(stream_df, Schedule(f"{schedule.checkpoint}/job")).awaitTermination()

    file_schedule = Schedule(f"{schedule.checkpoint}/files", schedule.interval)
    return file_schedule.for_each_batch(
        landing.stream_files(max_batch_bytes), process_batch
    )
