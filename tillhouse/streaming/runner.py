"""Helpers for running micro-batch jobs that can restart without losing or duplicating data."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.operators.frames import empty_dataframe
from tillhouse.runtime import folders
from tillhouse.sinks.writers import is_complete, write_once

_MICRO_BATCH_COLUMN = "micro_batch"


def build_foreach_batch_writer(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    folder: str,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` at least once per micro-batch, checkpointed in ``folder``."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", folders.join(folder, "checkpoint"))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the job's checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one partition per micro-batch, each written exactly once."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the rows of all micro-batches."""
        return self._numbered().drop(_MICRO_BATCH_COLUMN)

    def as_stream(self) -> DataFrame:
        """Read all rows as a stream that also picks up later micro-batches."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(folders.escape_glob(self.path))

    def was_begun(self, batch_id: int) -> bool:
        """Return whether a micro-batch's partition exists, even if only partially written."""
        return folders.exists(self.spark, self._partition(batch_id))

    def next_number(self) -> int:
        """Return the id of the first micro-batch that has not been fully written."""
        partition_count = len(folders.list_child_names(self.spark, self.path))
        return (
            partition_count - 1
            if partition_count
            and not is_complete(self.spark, self._partition(partition_count - 1))
            else partition_count
        )

    def of(self, batch_id: int) -> DataFrame:
        """Read one micro-batch, or return an empty DataFrame if it was never written."""
        if not self.was_begun(batch_id):
            return empty_dataframe(self.spark, self.schema)
        return folders.read_parquet(self.spark, self._partition(batch_id), self.schema)

    def among(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given micro-batches, which must exist, without listing the other partitions."""
        paths = (
            folders.escape_glob(self._partition(batch_id)) for batch_id in batch_ids
        )
        return self.spark.read.schema(self.schema).parquet(*paths)

    def before(self, batch_id: int) -> DataFrame:
        """Read the micro-batches before ``batch_id``, so a replay sees the same rows as the first attempt."""
        return (
            self._numbered()
            .filter(col(_MICRO_BATCH_COLUMN) < batch_id)
            .drop(_MICRO_BATCH_COLUMN)
        )

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch unless an earlier attempt completed it, and return the stored rows."""
        if is_complete(self.spark, self._partition(batch_id)):
            # Force evaluation: Spark advances a query's state only if its micro-batch is computed.
            batch_df.write.format("noop").mode("append").save()
        return write_once(
            batch_df.select(*self.schema.names), self._partition(batch_id)
        )

    def _partition(self, batch_id: int) -> str:
        return folders.join(self.path, f"{_MICRO_BATCH_COLUMN}={batch_id}")

    def _numbered(self) -> DataFrame:
        schema = StructType(
            [*self.schema, StructField(_MICRO_BATCH_COLUMN, LongType())]
        )
        if not folders.exists(self.spark, self.path):
            return empty_dataframe(self.spark, schema)
        return folders.read_parquet(self.spark, self.path, schema)
