"""Trigger and checkpoint configuration for streaming queries."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticketmill.sources.files import Folder


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    With an `interval` such as "5 minutes", the query keeps running on a processing-time trigger. Without one, it
    processes the available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def writer(
        self, stream: DataFrame, output_mode: str = "append"
    ) -> DataStreamWriter:
        """Return a writer with the output mode, trigger and checkpoint configured. The caller must set the sink."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint)

    def for_each_batch(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `batch_handler` with each micro-batch and a unique key that is stable on replay.

        Batch IDs reset with a new checkpoint, so the key also includes the query ID from the checkpoint metadata.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_metadata = json.loads(
                Folder(batch.sparkSession, self.checkpoint).read_text("metadata")
            )
            batch_handler(batch, f"{query_metadata['id']}/{batch_id}")

        return self.writer(stream, output_mode).foreachBatch(process_batch).start()


def process_available(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available data."""
    # The first call may return early if a file listing started just before the latest files arrived.
    query.processAllAvailable()
    query.processAllAvailable()
