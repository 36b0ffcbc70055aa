"""Commit markers that check whether a set of tables, overwritten in place, comes from a single completed run.

A job that fails between two writes leaves a mix of new and stale tables, each of which looks valid on its own. The
downstream job would publish that mix as one version. To prevent this, a marker file next to the tables is cleared
before the first write and set after the last, and readers reject the tables in between. Unlike ``versions``, this
keeps no second copy, which suits large intermediate tables that are not queried while being overwritten.

A run that overwrites a single partition, such as a city, has its own marker. Committing one partition therefore never
marks another as complete, and runs for different partitions write to different markers.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

from fairlease.sources import files
from fairlease.sources.tables import InputError, partition_path

_FINISHED = "finished"


class TableSet(NamedTuple):
    """The tables that ``job`` writes to a directory. Several table sets may share a directory."""

    job: str

    @contextmanager
    def rewriting(
        self, spark: SparkSession, directory: str, partition: str | None = None
    ) -> Iterator[None]:
        """Mark the table set, or one ``partition``, as uncommitted until the block exits without an error."""
        files.write_note(spark, self._note(directory, partition))
        yield
        for marker_path in self._part_notes(spark, directory, partition):
            files.write_note(spark, marker_path, _FINISHED)
        if partition is None:
            files.write_note(spark, self._note(directory), _FINISHED)

    def require_finished(
        self, spark: SparkSession, directory: str, partition: str | None = None
    ) -> None:
        """Raise ``InputError`` if the table set or ``partition`` is uncommitted. Tables without a marker pass."""
        if _is_uncommitted(spark, self._note(directory)):
            raise self.unfinished(directory)
        for marker_path in self._part_notes(spark, directory, partition):
            if _is_uncommitted(spark, marker_path):
                raise self.unfinished(
                    f"{unquote(marker_path.rpartition('=')[2])!r} in {directory}"
                )

    def unfinished(self, location: str) -> InputError:
        """Build the error for an incomplete write, including how to recover."""
        return InputError(
            f"The job {self.job!r} has not finished writing {location}. If it stopped, run it again."
        )

    def _note(self, directory: str, partition: str | None = None) -> str:
        return (
            f"{directory}/_{self.job}_state"
            if partition is None
            else partition_path(self._parts(directory), "part", partition)
        )

    def _parts(self, directory: str) -> str:
        return f"{directory}/_{self.job}_parts"

    def _part_notes(
        self, spark: SparkSession, directory: str, partition: str | None
    ) -> list[str]:
        """Return the marker paths for ``partition``, or for every partition ever written individually."""
        if partition is not None:
            return [self._note(directory, partition)]
        names = files.list_dir(spark, self._parts(directory))
        return [
            f"{self._parts(directory)}/{name}"
            for name in sorted(names)
            if name.startswith("part=")
        ]


def _is_uncommitted(spark: SparkSession, marker_path: str) -> bool:
    return files.read_small_text_file(spark, marker_path) not in (None, _FINISHED)
