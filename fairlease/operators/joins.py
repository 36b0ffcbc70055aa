"""Skew-resistant joins between large DataFrames and lookup tables."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from fairlease.sources.scratch import materialize, materialize_steps
from fairlease.sources.tables import create_small_df

BROADCAST_SETTING = "spark.fairlease.broadcastBytes"
BROADCAST_BYTES = 16 * 1024 * 1024
BROADCAST_ROWS = 2_000_000

_TINY_TABLE_BYTES = 1024 * 1024
_TARGET_PARTITION_BYTES = 4 * 1024 * 1024
_KEY_BUCKETS = 65_536
_SIEVE_WORDS = 1 << 19
_NUM_PASSES = 4


def stored_bytes(table: DataFrame) -> int:
    """Return the total size in bytes of a table's source files."""
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def is_tiny(table: DataFrame) -> bool:
    """Return whether a table's source is so small that repartitioning would cost more than running a single task."""
    return stored_bytes(table) <= min(_TINY_TABLE_BYTES, _broadcast_limit(table))


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table, or a selection or aggregate of one, is small enough to broadcast.

    Its source files must fit within the broadcast limit in total. Because Parquet can compress many rows
    into few bytes, the row count is also checked unless the files are tiny.
    """
    size_bytes = stored_bytes(table)
    if size_bytes > _broadcast_limit(table):
        return False
    return size_bytes <= _TINY_TABLE_BYTES or table.count() <= BROADCAST_ROWS


def lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with few rows per key.

    Uses a broadcast join if the table ``is_broadcastable``, and otherwise a shuffle join
    with hot keys salted. ``how`` is left, inner, left_semi or left_anti.
    """
    if is_broadcastable(table):
        return df.join(broadcast(table), list(keys), how)
    return salted_join(df, table, keys, how)


def sparse_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``lookup`` optimized for a low match rate. Nearly all unmatched rows skip the shuffle.

    ``how`` is left, inner or left_semi.
    """
    if is_broadcastable(table):
        return df.join(broadcast(table), list(keys), how)
    candidates, unmatched = sieve(df, table, keys)
    joined = salted_join(candidates, table, keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def sieve(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match the table and rows that definitely do not.

    The table's keys are broadcast as a bounded, single-hash Bloom filter. More keys only raise the false positive rate.
    """
    key_hash = xxhash64(*[col(key).cast(df.schema[key].dataType) for key in keys])
    word_index = pmod(shiftright(key_hash, 6), lit(_SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap = materialize(
        table.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits")),
        "sieve",
    )
    joined = df.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_set = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(is_set).select(df.columns), joined.filter(~is_set).select(
        df.columns
    )


def materialize_in_passes(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    step: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``step``, which must process each key independently, and materialize the result.

    Large materialized inputs are processed one hash bucket at a time, so only that bucket's shuffle files are on disk.
    """
    if stored_bytes(df) <= _broadcast_limit(df):
        return materialize(step(df), label)
    buckets = [
        df.filter(pmod(xxhash64(*keys), lit(_NUM_PASSES)) == bucket_id)
        for bucket_id in range(_NUM_PASSES)
    ]
    results = [
        materialize_steps(df.sparkSession, label, partial(step, bucket))
        for bucket in buckets
    ]
    return reduce(DataFrame.union, results)


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a table with few rows per key, salting hot keys to reduce skew. Scans ``df`` twice."""
    salted_df, replicated_table, salted_keys = salt_hot_keys(df, table, keys)
    return salted_df.join(replicated_table, salted_keys, how).drop("_salt")


def salt_hot_keys(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys in ``df`` and replicate the table's matching rows for each salt value.

    Returns both sides and the join keys to use.
    """
    # Count by hash bucket to detect hot keys without shuffling the keys themselves.
    cast_keys = [col(key).cast(df.schema[key].dataType.simpleString()) for key in keys]
    bucket = pmod(F.hash(*cast_keys), lit(_KEY_BUCKETS))
    target_splits = min(4 * get_shuffle_partitions(df), _KEY_BUCKETS // 16)
    hot_bucket_entries = (
        df.groupBy(bucket.alias("bucket"))
        .count()
        .selectExpr(
            f"sum(count) div {target_splits} + 1 as share",
            "collect_list(struct(bucket, count)) as sizes",
        )
        .selectExpr(
            "transform(filter(sizes, s -> s.count > share), s -> s.bucket || ', ' || (s.count div share + 1))"
        )
        .first()[0]
    )
    if not hot_bucket_entries:
        return df, table, list(keys)

    num_salts = coalesce(
        try_element_at(expr(f"map({', '.join(hot_bucket_entries)})"), bucket), lit(1)
    )
    # Row values and partition ID are stable across task retries, and the partition ID spreads out duplicate rows.
    atomic_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    salted_df = df.withColumn(
        "_salt",
        pmod(xxhash64(spark_partition_id(), *atomic_columns), num_salts).cast("int"),
    )
    replicated_table = table.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df, replicated_table, [*keys, "_salt"]


def repartition_by_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition materialized data by ``keys`` into partitions small enough to fan out without spilling."""
    default_parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(default_parallelism, stored_bytes(df) // _TARGET_PARTITION_BYTES), *keys
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prune_to_batch_keys(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Pre-filter a large ``history`` by the keys of a materialized ``batch`` before joining the two.

    Filtering on the batch's key range enables file skipping when keys arrive roughly in order.
    If they fit the broadcast limit, 8-byte hashes of the batch keys are also used in a semi join,
    leaving little history to shuffle. Rows that could match are always kept.
    """
    row_count, min_key, max_key = batch.agg(count("*"), F.min(key), F.max(key)).first()
    history = history.filter(col(key).between(min_key, max_key))
    if 8 * row_count > _broadcast_limit(batch):
        return history
    key_hashes = batch.select(xxhash64(key).alias("_hash"))
    return history.join(
        broadcast(key_hashes), xxhash64(key) == col("_hash"), "left_semi"
    )


def materialize_aggregate(agg_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Materialize an aggregate for reuse. Expects one row per ``by`` group, or a single row if ungrouped."""
    if by:
        return materialize(agg_df, "figures")
    return create_small_df(agg_df.sparkSession, agg_df.collect(), agg_df.schema)


def attach(df: DataFrame, agg_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each row to its group's materialized aggregates, or add them as literals if ``by`` is empty."""
    if by:
        return lookup(df, agg_df, by)
    agg_row = agg_df.first()
    return df.withColumns(
        {
            field.name: lit(agg_row[field.name]).cast(field.dataType)
            for field in agg_df.schema
        }
    )


def _broadcast_limit(table: DataFrame) -> int:
    return int(table.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))
