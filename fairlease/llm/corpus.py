"""Corpus table readers and column expressions shared by all operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    struct,
    translate,
    when,
    xxhash64,
)

from fairlease.operators.joins import stored_bytes
from fairlease.sources.tables import input_path

WHITE_SPACE = " \t\n\x0b\x0c\r"

_SINGLE_TASK_BYTES = 128 * 1024 * 1024
_SAMPLE_HASH_BUCKETS = 2**62


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``labels``, ``embeddings`` or ``conversations`` from an input directory."""
    return spark.read.parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a corpus of a few small files because processing is expensive per byte."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    if stored_bytes(docs) <= _SINGLE_TASK_BYTES and 2 * len(docs.inputFiles()) <= cores:
        return docs.repartition(cores, "doc_id")
    return docs


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def doc_key() -> Column:
    """Return a document join key that works even when ``doc_id`` is null or shared by different texts."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias("doc")


def wrap_with_doc_key(docs: DataFrame) -> DataFrame:
    """Select the ``doc_key`` as ``doc`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(doc_key(), struct("*").alias("row"))


def ascii_lower(text: Column) -> Column:
    """Lower-case only A to Z. Pure ASCII text uses ``lower``, which is many times faster than ``translate``."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def training_sample(df: DataFrame, size: int, key_column: str) -> DataFrame:
    """Sample about ``size`` training rows by hashing ``key_column``, or return all rows if there are fewer."""
    fraction = min(size / max(df.count(), 1), 1)
    return df.filter(
        pmod(xxhash64(key_column), lit(_SAMPLE_HASH_BUCKETS))
        < int(fraction * _SAMPLE_HASH_BUCKETS)
    )
