"""Base class and feed reader shared by the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from papertwine.schema import FEED_SCHEMA


def stream_feed(spark: SparkSession, folder: str, max_files: int = 10_000) -> DataFrame:
    """Stream deliveries from the Parquet files in ``folder``, oldest file first."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and output tables in ``folder``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Writes are
    therefore idempotent: each job either upserts by key or writes with the batch label, which a
    table commits only once. A new job instance on the same folder resumes from the checkpoint.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(lambda batch, batch_id: self.write(batch, f"batch{batch_id}"))
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run incrementally with Spark-managed state."""
        return stream

    @abstractmethod
    def write(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of the transformed stream to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""
