"""Atomic multi-table publishing, so that readers see a consistent version even if a writer fails.

A version is staged in a new directory that is not visible to readers. It is published by creating an empty commit
marker whose name references that directory. File creation is atomic on local disks, HDFS and object stores alike,
whereas renaming a directory or rewriting a file is not. Nothing is overwritten or deleted, so a running query keeps
the version it started with, and any earlier version can be read or restored.
"""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from fairlease.schemas import LONG, TEXT, make_schema
from fairlease.session import run_concurrently
from fairlease.sources import files
from fairlease.sources.tables import (
    InputError,
    read_checked,
    read_table,
    require_path,
    create_small_df,
)

# Column that records the version name on every stored row.
VERSION_COLUMN = "version"

_COMMIT_MARKER_PATTERN = re.compile(r"([0-9]+)\.([\w-]*)\.([0-9a-f]{32})")


class Version(NamedTuple):
    """Version metadata: a publish sequence ``number``, a ``label`` describing its contents and a unique ``name``."""

    number: int
    label: str
    name: str


@dataclass(frozen=True)
class VersionedTables:
    """Versioned tables in one directory. If writers publish concurrently, one writer's entire version wins."""

    spark: SparkSession
    folder: str

    def stage(self, tables: dict[str, DataFrame], label: str = "") -> Version:
        """Write the tables as an unpublished version. A label may contain letters, digits and hyphens."""
        version = Version(0, label, uuid.uuid4().hex)
        if not _COMMIT_MARKER_PATTERN.fullmatch(self._mark_name(version)):
            raise ValueError(f"{label!r} cannot label a version.")

        def write_table(name: str) -> None:
            tables[name].withColumn(VERSION_COLUMN, lit(version.name)).write.parquet(
                self.path(version, name)
            )

        run_concurrently(self.spark, *[partial(write_table, name) for name in tables])
        return version

    def publish(self, version: Version) -> Version:
        """Make a staged or earlier version current, assigning it the next version number."""
        version = version._replace(
            number=max((published.number for published in self.history()), default=0)
            + 1
        )
        files.write_note(
            self.spark, f"{self.folder}/_published/{self._mark_name(version)}"
        )
        return version

    def replace(
        self, tables: dict[str, DataFrame], label: str = ""
    ) -> dict[str, DataFrame]:
        """Stage and publish the tables, then read them back."""
        version = self.publish(self.stage(tables, label))
        return {
            name: self.read(version, name, df.schema) for name, df in tables.items()
        }

    def history(self) -> list[Version]:
        """Return all published versions in order, with the current one last."""
        markers = filter(
            None,
            map(
                _COMMIT_MARKER_PATTERN.fullmatch,
                files.list_dir(self.spark, f"{self.folder}/_published"),
            ),
        )
        return sorted(
            Version(int(marker[1]), marker[2], marker[3]) for marker in markers
        )

    def find(self, *selectors: str) -> Version:
        """Return the current version, or the latest one whose label or number is in ``selectors``."""
        matches = [
            v
            for v in self.history()
            if not selectors or v.label in selectors or str(v.number) in selectors
        ]
        if not matches:
            raise InputError(
                f"Version {selectors[0] if selectors else 1} in {self.folder} is missing."
            )
        return matches[-1]

    def path(self, version: Version, table_name: str) -> str:
        """Return the Parquet directory of a table at the given version."""
        return f"{self.folder}/{table_name}/{version.name}"

    def schema(self, version: Version, table_name: str) -> StructType:
        """Return the stored schema of a table at the given version, excluding the version column."""
        require_path(self.spark, self.path(version, table_name))
        return (
            self.spark.read.parquet(self.path(version, table_name))
            .drop(VERSION_COLUMN)
            .schema
        )

    def read(self, version: Version, table_name: str, schema: StructType) -> DataFrame:
        """Read a table at the given version without validation."""
        return read_table(self.spark, self.path(version, table_name), schema)

    def read_together(self, version: Version, **schemas: StructType) -> list[DataFrame]:
        """Read the named tables, checking that the declared columns exist and all rows belong to ``version``."""
        versioned_schemas = {
            name: make_schema(schema, **{VERSION_COLUMN: TEXT})
            for name, schema in schemas.items()
        }
        tables = [
            read_checked(self.spark, self.path(version, name), schema)
            for name, schema in versioned_schemas.items()
        ]
        # Parquet statistics answer this check without scanning any rows.
        row_versions = reduce(
            DataFrame.union, [df.select(VERSION_COLUMN) for df in tables]
        )
        if row_versions.filter(~col(VERSION_COLUMN).eqNullSafe(version.name)).count():
            raise InputError(
                f"Version {version.number} in {self.folder} holds files of another version."
            )
        return [df.drop(VERSION_COLUMN) for df in tables]

    def read_as_stored(
        self, table_names: Iterable[str], selector: str | None = None
    ) -> list[DataFrame]:
        """Call ``read_together`` with the stored schemas of the current version, or the one matching ``selector``."""
        version = self.find(*filter(None, [selector]))
        return self.read_together(
            version, **{name: self.schema(version, name) for name in table_names}
        )

    @staticmethod
    def _mark_name(version: Version) -> str:
        return f"{version.number:06d}.{version.label}.{version.name}"


def list_versions(spark: SparkSession, versions_dir: str) -> DataFrame:
    """List the published versions in a directory, such as a warehouse or a model, with the current one first."""
    history = VersionedTables(spark, versions_dir).history()
    return create_small_df(
        spark, reversed(history), make_schema(number=LONG, label=TEXT, name=TEXT)
    )
