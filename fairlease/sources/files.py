"""Hadoop file system helpers for paths on HDFS, object stores or local disk."""

import re
import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its own location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the path is rewritten or data is added or removed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{path} files={summary.getFileCount()} bytes={summary.getLength()} modified={modified}"


def parquet_columns(spark: SparkSession, uri: str) -> list[str]:
    """Return a Parquet file's column names, including partition columns, without starting a Spark job."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(uri)
    )
    input_file = getattr(
        jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(hadoop_path, hadoop_conf)
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file
    )
    try:
        schema = reader.getFileMetaData().getSchema()
    finally:
        reader.close()
    return [
        schema.getFieldName(index) for index in range(schema.getFieldCount())
    ] + re.findall(r"/(\w+)=", uri)


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a step's completion marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_small_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()


class TempDirectory:
    """A uniquely named temporary directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)
