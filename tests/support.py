"""Test helpers for building small input tables and comparing results."""

import json
import math
import os
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fairlease.operators.components import FINISH_EDGES_SETTING
from fairlease.operators.joins import BROADCAST_SETTING
from fairlease.operators.proximity import BROADCAST_STATIONS_SETTING
from fairlease.schemas import INPUT_TABLES

# Disable broadcasts and other small-data optimizations to force every operator onto its large-data code path.
LARGE_DATA_CONF = {
    BROADCAST_SETTING: -1,
    BROADCAST_STATIONS_SETTING: 0,
    FINISH_EDGES_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def generated_data_dir(name: str) -> str:
    """Return the path of a generated dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table])), path
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_input_df(spark, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the schema of the given input table."""
    schema = INPUT_TABLES[table]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_column(df: DataFrame, column: str, order: str = "listing_id") -> list:
    return [row[column] for row in df.orderBy(order).collect()]


def count_shuffled_rows(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Run the action and count the shuffle records written, using an event log. ``log_dir`` must not exist yet."""
    task_metrics = collect_task_metrics(spark, action, log_dir)
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[dict]:
    """Run the action and return each task's metrics from the event log. ``log_dir`` must not exist yet."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_dir.mkdir()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def sql_rows(data_dir: str, sql: str) -> list[dict]:
    return run_sql(data_dir, sql).to_pylist()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert [_type_name(field.type) for field in to_arrow_schema(df.schema)] == [
        _type_name(dtype) for dtype in expected.schema.types
    ]
    assert_same_rows(df, expected.to_pylist())


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows are equal, ignoring order. Doubles are compared to about ten significant digits."""
    actual, expected = (
        sorted(
            collect_dicts(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert found.keys() == wanted.keys()
        mismatches = {
            name: (found[name], wanted[name])
            for name in found
            if not _values_match(found[name], wanted[name])
        }
        assert not mismatches, f"(found, expected) {mismatches} in {found}"
    assert len(actual) == len(expected)


def _type_name(dtype: pa.DataType) -> str:
    return (
        f"list of {_type_name(dtype.value_type)}"
        if pa.types.is_list(dtype)
        else str(dtype)
    )


def _sort_key(row: dict) -> tuple[str, list[str]]:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        value
        for value in values
        if not isinstance(value, float | list) and value is not None
    ]
    return repr(exact_values), [
        f"{value + 0:.6e}" for value in values if isinstance(value, float)
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-11)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return type(found) is type(wanted) and found == wanted
