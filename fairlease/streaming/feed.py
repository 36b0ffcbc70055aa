"""Helpers for streaming Parquet files from a landing directory into an incrementally updated table."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fairlease.session import changed_settings
from fairlease.sources.scratch import scratch_scope
from fairlease.sources.tables import require_path

# Store keyed state off-heap in RocksDB, and checkpoint only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class FileFeed:
    """A streaming file source. Files must appear in the directory atomically. Most jobs expect Parquet.

    With a trigger ``interval`` such as "1 minute", the job keeps polling for new files. Without one, it processes
    the available files and stops, and the next run resumes from the checkpoint.
    """

    folder: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the directory as a streaming DataFrame."""
        require_path(spark, self.folder)
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.folder)
        )

    def start(
        self,
        stream_df: DataFrame,
        output_dir: str,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` on each micro-batch. A restart may replay the last batch."""

        def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{output_dir}/checkpoint"
        ).outputMode(mode)
        with changed_settings(stream_df.sparkSession, _STATE_STORE_SETTINGS):
            return (
                writer.trigger(**trigger).foreachBatch(write_batch_with_cleanup).start()
            )


class StreamingTable(NamedTuple):
    """A streaming query and a function that reads its output table as of the last committed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()
