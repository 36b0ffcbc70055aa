"""Publish a version of several tables to the SQL catalog atomically.

A catalog cannot replace two tables atomically, so each name is a view over a table partitioned by version,
and all these views join to a single pointer view that holds the current version. New partitions are invisible
through the views, and altering the pointer switches all of them at once. The optimiser folds the pointer into a
partition filter, so a query scans only the files of the current version.
"""

from collections.abc import Mapping

from pyspark.sql.types import StructType

from fairlease.sources.files import qualify_path
from fairlease.sources.versions import VERSION_COLUMN, Version, VersionedTables


def register_version(
    store: VersionedTables,
    version: Version,
    schemas: Mapping[str, StructType],
    pointer_view: str,
    database: str | None,
) -> None:
    """Expose this version as one view per table in ``schemas``, in ``database`` (default: the current database).

    An external table with a conflicting name is dropped, leaving its files intact. A managed one raises an error.
    """
    spark = store.spark
    database = database or spark.catalog.currentDatabase()

    def quote_location(path: str) -> str:
        return (
            "'"
            + qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
            + "'"
        )

    def get_table_type(name: str) -> str | None:
        exists = spark.catalog.tableExists(f"{database}.{name}")
        return (
            spark.catalog.getTable(f"{database}.{name}").tableType if exists else None
        )

    for name, schema in schemas.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name}_versions ({schema.toDDL()}, {VERSION_COLUMN} STRING) USING parquet "
            f"PARTITIONED BY ({VERSION_COLUMN}) LOCATION {quote_location(f'{store.folder}/{name}')}"
        )
        spark.sql(
            f"ALTER TABLE {database}.{name}_versions ADD IF NOT EXISTS PARTITION ({VERSION_COLUMN} = '{version.name}') "
            f"LOCATION {quote_location(store.path(version, name))}"
        )
    # CREATE OR REPLACE would drop the view first.
    spark.sql(
        f"{'ALTER' if get_table_type(pointer_view) else 'CREATE'} VIEW {database}.{pointer_view} AS SELECT '{version.name}' {VERSION_COLUMN}"
    )

    for name, schema in schemas.items():
        if get_table_type(name) == "EXTERNAL":
            spark.sql(f"DROP TABLE {database}.{name}")
        if get_table_type(name) != "VIEW":
            spark.sql(
                f"CREATE VIEW {database}.{name} AS SELECT {', '.join(schema.names)} "
                f"FROM {database}.{name}_versions JOIN {database}.{pointer_view} USING ({VERSION_COLUMN})"
            )
