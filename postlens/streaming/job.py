"""Base class and helpers for streaming jobs.

No job uses a watermark, so late posts are never dropped. All writes are keyed by batch ID or
idempotent, so replaying a micro-batch after a restart does not change the output.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables in `folder`."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        With a trigger `interval` such as '1 minute', it runs until stopped. Otherwise it stops after
        processing all available input.
        """
        writer = (
            self.plan(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        return start_query(writer, self.folder, interval)

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def plan(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`. Spark manages any state."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch produced by `plan`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""


def start_query(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint in `folder`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def consume_replayed_batch(batch: DataFrame) -> None:
    """Send an already written micro-batch to the noop sink, because Spark only commits state for consumed data."""
    batch.write.format("noop").mode("append").save()
