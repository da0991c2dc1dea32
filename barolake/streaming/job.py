"""Shared streaming infrastructure: the file source, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barolake.schemas import TABLE_SCHEMAS
from barolake.sources.versioned import VersionedTable

BYTES_PER_BATCH = 64 * 2**30


def read_stream(
    spark: SparkSession, folder: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def is_new_batch(table: VersionedTable, batch_id: int) -> bool:
    """Return whether a batch is not yet committed. Spark may replay the last batch on restart."""
    last_batch_id = table.mark
    return last_batch_id is None or last_batch_id < batch_id


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``folder``.

    Restarting a job with the same folder neither loses nor duplicates rows, because each table
    commits the batch ID atomically with the batch's data.
    """

    #: Input table names mapped to their required columns, in the order :meth:`start` expects.
    inputs: dict[str, Sequence[str]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as the trigger interval, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        projected_streams = [
            stream.select(*columns)
            for stream, columns in zip(streams, self.inputs.values(), strict=True)
        ]
        return (
            self.prepare(*projected_streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def stored(self, name: str, *partition_by: str) -> VersionedTable:
        """Return the versioned table ``name`` in the job's directory."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", partition_by)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the single stream that :meth:`apply` processes."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's output."""
