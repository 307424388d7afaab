"""Base class for streaming jobs: output directory, checkpointing and micro-batch processing."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from heliotally.sources import schemas
from heliotally.sources.lock import single_writer
from heliotally.sources.tables import Table


class StreamJob(ABC):
    """A streaming job that incrementally updates tables under ``folder``.

    If the job stops partway through a micro-batch, Spark retries that batch with the same id.
    Every :meth:`process` implementation must therefore be idempotent.
    """

    source_schema: ClassVar[StructType] = schemas.TELEMETRY
    output_mode: ClassVar[str] = "append"
    table: Table

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations to the streaming DataFrame ahead of ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, micro_batch_id: int) -> None:
        """Update the tables with one prepared micro-batch. Micro-batch ids start at 0."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its tables."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one.

        ``every`` is a trigger interval such as ``"10 minutes"``. Without it, the query processes
        all available input and stops.
        """

        def process_batch(batch: DataFrame, micro_batch_id: int) -> None:
            with single_writer(self.table):
                self.process(batch, micro_batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )
