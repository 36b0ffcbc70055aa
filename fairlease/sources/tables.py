"""Parquet table I/O: reading with explicit schemas, validating inputs and overwriting outputs."""

import re
from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    replace,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairlease.schemas import INPUT_TABLES, TEXT, make_schema
from fairlease.session import run_concurrently
from fairlease.sources import files

# Characters that Spark escapes as %XX in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class InputError(ValueError):
    """Raised when a job input is missing or invalid."""


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``schemas.INPUT_TABLES``."""
    return read_table(spark, input_path(data_dir, name), INPUT_TABLES[name])


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def ensure_parallelism(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition an input that is small on disk but expensive per row evenly across all cores.

    An input that already has enough partitions, as any large one does, is not shuffled. Hash partitioning by
    ``unique_key`` is cheaper than round-robin because it needs no sort to be deterministic.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *unique_key)
        if df.rdd.getNumPartitions() * 2 <= cores
        else df
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few local rows, such as model coefficients."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``InputError`` if the path does not exist."""
    if not files.exists(spark, path):
        raise InputError(f"Input {path} is missing.")


def require_columns(
    path: str, actual_columns: Sequence[str], schema: StructType
) -> None:
    """Raise ``InputError`` if any column in ``schema`` is missing from ``actual_columns``."""
    missing = [name for name in schema.names if name not in actual_columns]
    if missing:
        raise InputError(f"Input {path} lacks the columns: {', '.join(missing)}.")


def read_checked(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table and check that it has all declared columns; Spark would read missing ones as null."""
    require_path(spark, path)
    df = read_table(spark, path, schema)
    input_files = df._jdf.inputFiles()
    require_columns(
        path,
        files.parquet_columns(spark, input_files[0]) if len(input_files) else [],
        schema,
    )
    return df


def read_checked_inputs(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read the named input tables, validating all of them before processing starts."""
    read_tasks = [
        partial(read_checked, spark, input_path(data_dir, name), INPUT_TABLES[name])
        for name in names
    ]
    return run_concurrently(spark, *read_tasks)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def partition_path(path: str, column: str, value: str) -> str:
    """Return the directory of one table partition."""
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{path}/{column}={escaped or _DEFAULT_PARTITION}"


def partition_value(uri: Column | str, column: str) -> Column:
    """Decode the value of the last ``column=value`` directory in a file URI, or return null if there is none."""
    value = nullif(regexp_extract(uri, f".*/{column}=([^/]+)/", 1), lit(""))
    # The value is escaped twice: once for the directory name and once for the URI.
    for _ in range(2):
        value = url_decode(replace(value, lit("+"), lit("%2B")))
    return replace(value, lit(_DEFAULT_PARTITION))


def partition_writer(
    df: DataFrame, path: str, columns: Sequence[str], partition: str | None = None
) -> DataFrameWriter:
    """Return a writer that overwrites a partitioned table, or only the given top-level ``partition``."""
    if partition is not None:
        df = df.drop(columns[0])
        path = partition_path(path, columns[0], partition)
        columns = columns[1:]
    return (
        df.write.mode("overwrite")
        .options(path=path, partitionOverwriteMode="static")
        .partitionBy(*columns)
    )


def replace_partitions(
    df: DataFrame, path: str, column: str, partition: str | None = None
) -> DataFrame:
    """Overwrite a table partitioned by a non-null string column and read back the written rows.

    If ``partition`` is given, every row must have that value, and other partitions are left unchanged.
    """
    partition_writer(df, path, [column], partition).format("parquet").save()
    return read_partitions(df.sparkSession, path, df.schema, column, partition)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column: str,
    partition: str | None = None,
) -> DataFrame:
    """Read a table written by ``replace_partitions``, optionally filtered to one ``partition``."""
    require_path(spark, path)
    # Partition directory names do not distinguish an empty string from null.
    df = read_table(spark, path, schema).fillna("", column).select(schema.names)
    return df if partition is None else df.where(col(column) == partition)


def read_partition(
    spark: SparkSession, path: str, schema: StructType, column: str, value: str
) -> DataFrame:
    """Read one partition without its partition column. The result is empty if the partition does not exist."""
    df = read_table(spark, path, make_schema(schema, **{column: TEXT}))
    return df.where(coalesce(column, lit("")) == value).drop(column)
