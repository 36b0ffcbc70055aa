"""Tokenize files of any size in parallel, for formats where a delimiter's meaning depends on the preceding input.

A task that starts in the middle of a JSON or CSV file does not know the quote state or nesting depth. Files are
therefore read in two passes, both over Spark's input splits:

1. Scan each split from both possible quote states and record the resulting quote state and depth change.
   Composing these transitions gives the actual start state of each split.
2. Tokenize each split from its start state. Only tokens that cross a batch boundary are shuffled, so that their
   fragments can be merged.

A task holds one batch of bytes at a time, so memory is bounded by the largest token rather than the file size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from fairlease.functions.delimiters import ScanSummary, SplitSyntax
from fairlease.operators.joins import is_broadcastable, lookup, stored_bytes
from fairlease.session import changed_settings
from fairlease.sources.scratch import materialize
from fairlease.sources.tables import require_path

# Approximate maximum split size, regardless of the number of cores.
SPLIT_BYTES = 32 * 1024 * 1024

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_SPLIT_KEYS = ["file", "split"]
_TRANSITIONS_SCHEMA = "file long, split long, size long, courses array<array<long>>"
_START_STATES_SCHEMA = (
    "file long, split long, quoted long, depth long, is_whole boolean"
)
_FRAGMENTS_SCHEMA = "file long, split long, batch long, number long, opened long, at_edge boolean, text binary, closed_by int"
# File extensions that Spark decompresses on read.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zstd?)$"
_BYTE_ORDER_MARK_BYTES = 3


class TokenizedFiles(NamedTuple):
    """Input files and the tokens of the complete ones, with the path hash ``file`` as the join key.

    ``files`` has the columns of ``list_files`` plus ``is_whole``. ``pieces`` has one row per token: its zero-based
    ``number`` in the file, its ``text``, its terminating delimiter (``closed_by``, empty at end of file), and the
    count of earlier tokens terminated by an opening bracket (``opened``).
    """

    files: DataFrame
    pieces: DataFrame


def list_files(
    spark: SparkSession, path: str, chosen: Column | None = None
) -> DataFrame:
    """List the non-empty files under a path as ``file``, ``uri`` and ``modified``, without reading their contents.

    ``chosen`` is a predicate on Spark's ``_metadata`` column.
    """
    require_path(spark, path)
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.filter(lit(True) if chosen is None else chosen).select(
        _file_id(),
        # coalesce drops the metadata marker. Otherwise, once materialized, these would describe the new files.
        coalesce("_metadata.file_path").alias("uri"),
        coalesce("_metadata.file_modification_time").alias("modified"),
    )


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of each empty file under a path. Spark's readers list these but produce no rows."""
    files, jvm = list_files(spark, path), spark._jvm
    uris = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        files._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return (
        DataFrame(uri_dataset.toDF(), spark)
        .select(file_name("value"))
        .exceptAll(files.select(file_name()))
    )


def file_name(uri_col: str = "uri") -> Column:
    """Extract the percent-decoded file name from a URI column."""
    return url_decode(
        replace(substring_index(uri_col, "/", -1), lit("+"), lit("%2B"))
    ).alias("file_name")


def tokenize_files(
    spark: SparkSession, path: str, syntax: SplitSyntax, chosen: Column | None = None
) -> TokenizedFiles:
    """Tokenize the files under a path, optionally filtered by the ``_metadata`` predicate ``chosen``."""
    chosen = lit(True) if chosen is None else chosen
    files = list_files(spark, path, chosen)
    segments = spark.read.text(
        path, lineSep=syntax.anchor, recursiveFileLookup=True
    ).filter(chosen)
    segments = segments.select(
        _file_id(),
        col("_metadata.file_block_start").alias("split"),
        when(
            ~col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN),
            col("_metadata.file_size"),
        ).alias("size"),
        col("value").cast("binary"),
    )
    # Split size depends on the core count. Pin the minimum partition count so both passes use the same splits.
    min_partitions = int(
        spark.conf.get(_MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    )
    min_partitions = max(min_partitions, stored_bytes(segments) // SPLIT_BYTES + 1)
    with changed_settings(spark, {_MIN_PARTITIONS_CONF: str(min_partitions)}):
        transitions = segments.mapInArrow(
            partial(_scan_transitions, syntax), _TRANSITIONS_SCHEMA
        )
        start_states = materialize(
            transitions.groupBy("file").applyInArrow(
                lambda splits: _resolve_start_states(syntax, splits),
                _START_STATES_SCHEMA,
            ),
            "starts",
        )
        with_state = _with_start(
            segments, start_states.filter("is_whole").drop("is_whole")
        )
        fragments = materialize(
            with_state.mapInArrow(partial(_tokenize_splits, syntax), _FRAGMENTS_SCHEMA),
            "fragments",
        )
    file_status = files.join(
        start_states.filter("split = 0").select("file", "is_whole"), "file", "left"
    )
    return TokenizedFiles(
        file_status.fillna(False, "is_whole"), _merge_fragments(fragments)
    )


def _file_id() -> Column:
    return xxhash64("_metadata.file_path").alias("file")


def _with_start(stretches: DataFrame, starts: DataFrame) -> DataFrame:
    """Join each split's text segments to its start state, keeping them contiguous and in order."""
    if is_broadcastable(starts):
        return stretches.join(broadcast(starts), _SPLIT_KEYS)
    numbered = stretches.withColumn("order", monotonically_increasing_id()).join(
        starts, _SPLIT_KEYS
    )
    return (
        numbered.repartition(*_SPLIT_KEYS)
        .sortWithinPartitions(*_SPLIT_KEYS, "order")
        .drop("order")
    )


def _iter_splits(
    batches: Iterator[pa.RecordBatch], anchor: str
) -> Iterator[tuple[dict, Iterator[np.ndarray]]]:
    """Iterate over a task's splits as (metadata, byte chunks) pairs, with the ``anchor`` separators restored."""

    def iter_chunks() -> Iterator[tuple[dict, np.ndarray]]:
        previous_split = None
        for batch in batches:
            keys = np.column_stack([batch[name] for name in _SPLIT_KEYS])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                (split,) = batch.slice(start, 1).drop_columns("value").to_pylist()
                values = pa.ListArray.from_arrays(
                    [start, stop], batch["value"].cast(pa.binary())
                )
                prefix = (
                    b""
                    if split["split"] == 0 and split != previous_split
                    else anchor.encode()
                )
                yield split, np.frombuffer(
                    prefix + pc.binary_join(values, anchor.encode())[0].as_py(),
                    np.uint8,
                )
                previous_split = split

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_chunks(), itemgetter(0))
    )


def _scan_transitions(
    syntax: SplitSyntax, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split, chunks in _iter_splits(batches, syntax.anchor):
        states = [ScanSummary(quoted=0), ScanSummary(quoted=1)]
        for chunk in chunks:
            states = [_advance_state(syntax, state, chunk) for state in states]
        yield pa.RecordBatch.from_pylist(
            [split | {"size": split["size"] or 0, "courses": list(map(list, states))}]
        )


def _advance_state(
    syntax: SplitSyntax, state: ScanSummary, chunk: np.ndarray
) -> ScanSummary:
    return state.then(ScanSummary.of(chunk, syntax.scan(chunk, state.quoted)))


def _resolve_start_states(syntax: SplitSyntax, splits: pa.Table) -> pa.Table:
    """Compute the start state of each split in one file and check whether the file is complete."""
    state, start_states = ScanSummary(quoted=0), []
    for split in splits.sort_by("split").to_pylist():
        start_states.append(
            {
                "file": split["file"],
                "split": split["split"],
                "quoted": state.quoted,
                "depth": state.depth,
            }
        )
        state = state.then(ScanSummary(*split["courses"][state.quoted]))
    # The text reader silently drops a byte order mark and a trailing anchor. Infer both from the file size.
    if splits["size"][0].as_py() - state.n_bytes in (1, 1 + _BYTE_ORDER_MARK_BYTES):
        state = _advance_state(
            syntax, state, np.frombuffer(syntax.anchor.encode(), np.uint8)
        )
    return pa.Table.from_pylist(
        [start | {"is_whole": syntax.is_whole(state)} for start in start_states]
    )


def _tokenize_splits(
    syntax: SplitSyntax, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's tokens, numbered from the start of the split. The first and last may be fragments."""
    for split, chunks in _iter_splits(batches, syntax.anchor):
        quoted = split["quoted"]
        depth = split["depth"]
        n_boundaries = 0
        n_opened = 0
        for batch_index, chunk in enumerate(chunks):
            positions, depth_deltas, quoted = syntax.scan(chunk, quoted)
            is_boundary = (
                depth + np.cumsum(depth_deltas) + (depth_deltas < 0) == syntax.depth
            )
            boundaries, token_indices = positions[is_boundary], np.arange(
                is_boundary.sum() + 1
            )
            opened = n_opened + np.cumsum(np.append(0, depth_deltas[is_boundary] > 0))
            offsets = np.append(
                0, np.append(boundaries, len(chunk)) - token_indices
            ).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(np.delete(chunk, boundaries)),
            ]
            yield pa.record_batch(
                {name: np.full(len(token_indices), split[name]) for name in _SPLIT_KEYS}
                | {
                    "batch": np.full(len(token_indices), batch_index),
                    "number": n_boundaries + token_indices,
                    "opened": opened,
                    "at_edge": (token_indices == 0)
                    | (token_indices == len(boundaries)),
                    "text": pa.Array.from_buffers(
                        pa.binary(), len(token_indices), buffers
                    ),
                    "closed_by": np.append(chunk[boundaries], 0).astype(np.int32),
                }
            )
            depth = depth + depth_deltas.sum()
            n_boundaries = n_boundaries + len(boundaries)
            n_opened = opened[-1]


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Convert per-split token numbers to per-file numbers and concatenate fragments of the same token."""
    counters = ("number", "opened")
    totals = (
        fragments.filter("at_edge")
        .groupBy(*_SPLIT_KEYS)
        .agg(*[F.max(name).alias(name) for name in counters])
    )
    offset_exprs = [
        f"sum({name}) over (partition by file order by split) - {name} as {name}_before"
        for name in counters
    ]
    numbered = lookup(
        fragments,
        materialize(totals.selectExpr(*_SPLIT_KEYS, *offset_exprs), "offsets"),
        _SPLIT_KEYS,
        "inner",
    )
    numbered = numbered.withColumns(
        {name: col(name) + col(f"{name}_before") for name in counters}
    )
    numbered = numbered.withColumn("text", col("text").cast("string"))
    merged = (
        numbered.filter("at_edge")
        .groupBy("file", *counters)
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(split, batch, text))).text, '') as text"
            ),
            expr("max(closed_by) as closed_by"),
        )
    )
    tokens = numbered.filter("not at_edge").select(merged.columns).union(merged)
    return tokens.withColumn(
        "closed_by", expr("if(closed_by = 0, '', char(closed_by))")
    )
