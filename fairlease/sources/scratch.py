"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once are written to Parquet instead of being cached. They survive
executor loss, support column pruning in later steps, and have a known size, which determines
whether they can be broadcast.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fairlease.session import changed_settings
from fairlease.sources.files import TempDirectory

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temp_dirs: dict[str, TempDirectory] = {}
_lock = threading.Lock()
_scope: ContextVar[TempDirectory | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach."
        )
    return "file://" + tempfile.gettempdir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scratch_scope`` or the application exits."""
    return f"{_current_scratch_dir(spark).path}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit."""
    staging_dir = TempDirectory(spark, _current_scratch_dir(spark).path, "staging")
    token = _scope.set(staging_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        staging_dir.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back to avoid recomputation."""
    return _write_and_reload(rows, scratch_path(rows.sparkSession, label))


def materialize_steps(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate data.

    Intermediate tables are deleted at the end. Shuffle cleanup is temporarily enabled so that Spark deletes
    a step's shuffle files as soon as its table is written, rather than waiting for garbage collection.
    """
    path = scratch_path(spark, label)
    with changed_settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"}), scratch_scope(spark):
        return _write_and_reload(build_df(), path)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _current_scratch_dir(spark: SparkSession) -> TempDirectory:
    if scoped_dir := _scope.get():
        return scoped_dir
    shared_dir = get_shared_dir(spark)
    with _lock:
        if shared_dir not in _temp_dirs:
            _temp_dirs[shared_dir] = TempDirectory(spark, shared_dir, "fairlease")
        return _temp_dirs[shared_dir]
