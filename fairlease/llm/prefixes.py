"""Prefix filtering of shingle sets for the Jaccard similarity join.

Under a global shingle ordering, two sufficiently similar sets must share one of their first few shingles:
their *prefixes*. Any ordering gives the same join result, but putting rare shingles first yields the fewest
candidates. Frequencies are estimated with a fixed-size counter table built from all documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fairlease.llm.corpus import text_bytes
from fairlease.llm.shingles import shingle_set

Numbers = TypeVar("Numbers", np.ndarray, Column)

_MAX_FREQUENCY_LEVEL = 127
_COUNTERS_PER_ROW = 4096


@dataclass(frozen=True)
class SimilarityRules:
    """Documents match if their ``shingle_words``-word shingle sets have Jaccard similarity >= ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and min_percent from 1 to 100."
            )

    def prefix(self, shingles: np.ndarray, frequency_levels: np.ndarray) -> np.ndarray:
        """Return the prefix of a non-empty shingle set as ascending bigint tokens.

        Its length is one more than the maximum number of shingles that a matching set can be missing.
        """
        level = frequency_levels[shingles % np.uint64(len(frequency_levels))].astype(
            np.uint64
        )
        tokens = (level << np.uint64(56) | shingles >> np.uint64(8)).view(np.int64)
        return np.sort(tokens)[: len(tokens) * (100 - self.min_percent) // 100 + 1]

    def links(self, size: Numbers, other_size: Numbers, overlap: Numbers) -> Numbers:
        """Check whether sets of these sizes with ``overlap`` shingles in common meet the similarity threshold."""
        return (100 + self.min_percent) * overlap >= self.min_percent * (
            size + other_size
        )

    def sizes_fit(self, size: Numbers, other_size: Numbers) -> Numbers:
        """Check whether sets of these sizes can meet the similarity threshold (length filter)."""
        return (100 * size >= self.min_percent * other_size) & (
            100 * other_size >= self.min_percent * size
        )

    def prefixes_fit(
        self, size: Numbers, other_size: Numbers, overlap: Numbers
    ) -> Numbers:
        """Check whether sets whose prefixes share ``overlap`` tokens can meet the similarity threshold.

        Any other common shingle must sort after the prefix that ends first, and the remaining suffix holds
        less than ``min_percent`` of that set.
        """
        percent = self.min_percent
        deficit = 100 * (percent * (size + other_size) - (100 + percent) * overlap)
        return (deficit < (100 + percent) * percent * size) | (
            deficit < (100 + percent) * percent * other_size
        )


def estimate_shingle_frequency_levels(
    docs: DataFrame, shingle_words: int, n_counters: int
) -> np.ndarray:
    """Return a corpus-wide frequency level from 0 (rare) to 127 for each of ``n_counters`` shingle hash buckets."""

    def serialize_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        downcast_blocks = [
            counts.astype(np.min_scalar_type(counts.max()))
            for counts in blocks.values()
        ]
        return pa.record_batch(
            {
                "first": pa.array(list(blocks), pa.int64()),
                "kind": pa.array(
                    [counts.dtype.str for counts in downcast_blocks], pa.string()
                ),
                "counts": pa.array(
                    [counts.tobytes() for counts in downcast_blocks], pa.binary()
                ),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counters, np.uint32)
        for batch in batches:
            for text in batch[0]:
                counts[
                    shingle_set(text.as_py(), shingle_words) % np.uint64(n_counters)
                ] += 1
        offsets = range(0, n_counters, _COUNTERS_PER_ROW)
        blocks = zip(offsets, np.split(counts, offsets[1:]))
        yield serialize_blocks(
            {offset: block for offset, block in blocks if block.any()}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for offset, dtype, counts in zip(*batch.to_pydict().values()):
                totals[offset] = totals.get(offset, 0) + np.frombuffer(
                    counts, dtype
                ).astype(np.int64)
        yield serialize_blocks(totals)

    schema = "first bigint, kind string, counts binary"
    partial_counts = (
        docs.select(text_bytes().alias("text"))
        .mapInArrow(count_partition, schema)
        .repartition("first")
    )
    total_counts = np.zeros(n_counters, np.float32)
    for offset, dtype, packed in partial_counts.mapInArrow(
        merge_counts, schema
    ).collect():
        total_counts[offset : offset + _COUNTERS_PER_ROW] = np.frombuffer(packed, dtype)
    log_excess = np.log1p(total_counts - total_counts.min())
    return np.rint(
        log_excess * (_MAX_FREQUENCY_LEVEL / max(log_excess.max(), 1))
    ).astype(np.uint8)
