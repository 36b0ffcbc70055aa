"""Run-length encoded bitmaps that mark which lines or words of a document to keep.

A bitmap is a sorted array of the zero-based positions where it toggles between keep and drop. The initial
state is "keep": ``[]`` keeps everything, and ``[2, 5, 9, 10]`` drops items 2, 3, 4 and 9.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    coalesce,
    flatten,
    get,
    lit,
    sort_array,
    transform,
    when,
)

from fairlease.functions.binding import let


def keep_all() -> Column:
    """Return a bitmap that keeps every item."""
    return array().cast("array<int>")


def from_dropped_positions(positions: Column) -> Column:
    """Build a bitmap from an array of distinct positions to drop."""

    def encode_runs(dropped: Column) -> Column:
        def get_run_boundaries(position: Column, index: Column) -> Column:
            is_run_start = ~get(dropped, index - 1).eqNullSafe(position - 1)
            is_run_end = ~get(dropped, index + 1).eqNullSafe(position + 1)
            return array(when(is_run_start, position), when(is_run_end, position + 1))

        return array_compact(flatten(transform(dropped, get_run_boundaries)))

    return let(sort_array(positions), encode_runs)


def count_dropped(bitmap: Column) -> Column:
    """Count the items that the bitmap drops."""
    signed_boundaries = transform(
        bitmap,
        lambda boundary, index: when(index % 2 == 0, -boundary).otherwise(boundary),
    )
    return aggregate(
        signed_boundaries, lit(0).cast("long"), lambda acc, boundary: acc + boundary
    )


def kept(items: Column, bitmap: Column) -> Column:
    """Filter an array to the items that the bitmap keeps, in linear time."""

    def expand_run(boundary: Column, index: Column) -> Column:
        return array_repeat(
            index % 2 == 0, boundary - coalesce(get(bitmap, index - 1), lit(0))
        )

    def apply_mask(mask: Column) -> Column:
        return F.filter(items, lambda _, index: coalesce(get(mask, index), lit(True)))

    return let(flatten(transform(bitmap, expand_run)), apply_mask)
