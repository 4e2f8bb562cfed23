"""Base class for streaming jobs, with checkpointing and exactly-once micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pannier.runtime.scratch import materialize

#: The table version for data written before the first batch.
INITIAL_VERSION = 0


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and its tables under one ``folder``.

    Each batch writes the table version derived from its batch id and reads only earlier versions.
    When Spark replays a batch after a restart, published writes are skipped and the rest see the
    same state as on the first attempt, so no input is lost or double-counted.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume with the trigger interval ``every``, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan."""

    @abstractmethod
    def store(self, batch_df: DataFrame, version: int) -> None:
        """Update the stored tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all input processed so far."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(materialize(batch_df), INITIAL_VERSION + 1 + batch_id)
