"""An incremental Parquet table with atomic batch commits, safe to read during writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fairlease.sources import files
from fairlease.sources.tables import create_small_df

_ADDITION, _WHOLE = "batch", "whole"


@dataclass(frozen=True)
class BatchTable:
    """A table with one directory per batch, each visible once its commit marker exists under ``_finished``.

    Write cost scales with batch size, not table size. Writes are idempotent: an interrupted batch is invisible
    and is rewritten on retry, while a committed batch is never rewritten. ``combine`` merges the rows of
    several batches into the table's rows, and must give the same result when applied incrementally. After
    ``compact_after`` batches, and then whenever the batch count doubles, the table is compacted into a full
    snapshot that later reads start from. Older directories are retained for readers that still use them.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame] | None = None
    compact_after: int = 32

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append ``df`` as the given batch, compact the table if needed and return the batch's committed rows."""
        committed_df = self._commit(f"{batch_id}-{_ADDITION}", df)
        if len(self._live_parts(batch_id + 1)) > max(self.compact_after, batch_id // 2):
            self.replace(batch_id, self.read(batch_id + 1))
        return committed_df

    def replace(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as a full snapshot of the table as of the given batch."""
        return self._commit(f"{batch_id}-{_WHOLE}", df)

    def read(self, before: int | None = None, keys: str = "true") -> DataFrame:
        """Read the current table, or its state before the given batch.

        ``keys`` is a SQL predicate on the key columns, applied before ``combine``.
        """
        df = self.read_uncombined(before).filter(keys)
        return self.combine(df).select(self.schema.names) if self.combine else df

    def read_uncombined(self, before: int | None = None) -> DataFrame:
        """Read the table's stored rows without applying ``combine``."""
        return self._read_parts(self._live_parts(before))

    def next_batch_id(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        return max((batch_id + 1 for batch_id, _ in self._finished()), default=0)

    def _commit(self, part_name: str, df: DataFrame) -> DataFrame:
        marker_path = f"{self.path}/_finished/{part_name}"
        writer = df.select(self.schema.names).write.mode("overwrite")
        if files.exists(self.spark, marker_path):
            # A replayed batch must still run, so that a streaming query can commit its own state.
            writer.format("noop").save()
        else:
            writer.parquet(f"{self.path}/{part_name}")
            files.write_note(self.spark, marker_path)
        return self._read_parts([part_name])

    def _finished(self) -> list[tuple[int, str]]:
        markers = (
            name.split("-")
            for name in files.list_dir(self.spark, f"{self.path}/_finished")
        )
        return sorted((int(batch_id), kind) for batch_id, kind in markers)

    def _live_parts(self, before: int | None) -> list[str]:
        commits = [
            commit
            for commit in self._finished()
            if before is None or commit[0] < before
        ]
        snapshot_index = max(
            (index for index, (_, kind) in enumerate(commits) if kind == _WHOLE),
            default=0,
        )
        return [f"{batch_id}-{kind}" for batch_id, kind in commits[snapshot_index:]]

    def _read_parts(self, part_names: list[str]) -> DataFrame:
        if not part_names:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{part_name}" for part_name in part_names]
        )
