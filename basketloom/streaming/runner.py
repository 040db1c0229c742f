"""Shared streaming infrastructure: the file source, checkpointing and micro-batch handling."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketloom.plans.materialize import materialize, scratch_scope
from basketloom.sources.tables import SCHEMAS
from basketloom.sources.versioned import VersionedTable

FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files arriving in a folder as a stream, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFilesPerTrigger=files_per_batch, mode="FAILFAST"
    )
    return reader.format(file_format).load(path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler and the result table it maintains.

    ``on_batch`` receives the batch and its ID. It must use that ID as the write version and read
    only earlier versions, so that replaying a batch after a restart is idempotent.
    """

    stream: DataFrame
    output_mode: str
    on_batch: Callable[[DataFrame, int], object]
    output_dir: str
    result: VersionedTable

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``. Without one, process available input and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._handle
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the result table."""
        self.start().awaitTermination()
        return self.result.read()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs the stateful plan exactly once. Reading it back in the main
        # session restores adaptive query execution, which Spark disables for stateful streams.
        with scratch_scope():
            self.on_batch(materialize(batch, self.stream.sparkSession), batch_id)
