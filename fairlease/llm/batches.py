"""Helpers for passing text to Python workers in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from fairlease.llm.corpus import text_bytes
from fairlease.session import changed_settings

_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 1024 * 1024),
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce batch sizes. Spark's defaults suit short rows and reach tens of megabytes on documents."""
    return changed_settings(spark, _SMALL_BATCH_CONF)


def apply_text_udf(func: Callable[[bytes], Any], result_type: pa.DataType) -> Column:
    """Return a column that applies ``func`` to each document's text, passed as UTF-8 bytes."""

    @arrow_udf(from_arrow_type(result_type))
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], result_type)

    return text_udf(text_bytes())


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices holding about ``target_bytes`` of a binary column each. Values are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // target_bytes
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
