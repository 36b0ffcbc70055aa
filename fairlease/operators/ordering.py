"""Global row numbers, running totals and top rows, without shuffling a table into a single partition.

For row numbers and totals, the table is range-partitioned by its sort order. Each range is processed
by its own task and then offset by the total of the preceding ranges.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from fairlease.operators.joins import is_tiny
from fairlease.sources.scratch import materialize

_MAX_RANGES = 10_000


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number by ``order``, which must have no ties."""
    if is_tiny(rows):
        return (
            rows.coalesce(1)
            .sortWithinPartitions(*order)
            .withColumn(output_col, monotonically_increasing_id() + 1)
        )
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # This id is the partition id times 2**33 plus the row's index within the partition.
    materialized = materialize(
        sorted_rows.withColumn("_id", monotonically_increasing_id()), "ranges"
    )
    with_range_id = materialized.withColumn("_range", expr(f"int(_id div {2**33})"))
    return with_range_id.withColumn(
        output_col, expr(f"{_range_offset_sql(with_range_id, '1')} + _id % {2**33} + 1")
    ).drop("_id", "_range")


def with_running_total(
    table: DataFrame, key: str, amount_sql: str, output_col: str
) -> DataFrame:
    """Add a running total of the integer ``amount_sql`` to a materialized table, ordered by its unique numeric ``key``.

    Range boundaries are computed from the key column alone, so full rows are read and shuffled only once.
    """
    n_ranges = min(
        4 * int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_RANGES,
    )
    boundaries = table.approxQuantile(
        key, [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
    )
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, 0.0, *boundaries, math.inf}),
        inputCol=key,
        outputCol="_range",
    )
    with_range_id = bucketizer.transform(table).withColumn(
        "_range", expr("int(_range)")
    )
    running_sum_sql = f"sum({amount_sql}) over (partition by _range order by {key} rows unbounded preceding)"
    return with_range_id.withColumn(
        output_col,
        expr(f"{_range_offset_sql(with_range_id, amount_sql)} + {running_sum_sql}"),
    ).drop("_range")


def with_running_count(
    rows: DataFrame, order: Sequence[Column | str], condition: str, output_col: str
) -> DataFrame:
    """Add a running count of rows matching the SQL ``condition``, by ``order``. Shuffles and materializes rows once."""

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            flags = batch[output_col].to_numpy()
            yield batch.set_column(
                batch.schema.get_field_index(output_col),
                output_col,
                pa.array(offset + np.cumsum(flags)),
            )
            offset += flags.sum()

    flag_sql = f"if({condition}, 1L, 0L)"
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_rows = sorted_rows.withColumns(
        {"_range": spark_partition_id(), output_col: expr(flag_sql)}
    )
    partition_counts = materialize(
        sorted_rows.mapInArrow(accumulate_counts, sorted_rows.schema), "ranges"
    )
    return partition_counts.withColumn(
        output_col,
        expr(f"{_range_offset_sql(partition_counts, flag_sql)} + {output_col}"),
    ).drop("_range")


def top_n(
    rows: DataFrame, sort_keys: Sequence[str], n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows in ascending order of the SQL ``sort_keys``, ranked from 1.

    Each task emits only its local top ``n`` rows.
    """
    sort_keys_sql = ", ".join(sort_keys)
    return (
        rows.orderBy(*map(expr, sort_keys))
        .limit(n)
        .selectExpr(
            f"sort_array(collect_list(struct({sort_keys_sql}, struct(*) as row))) as best"
        )
        .selectExpr("posexplode(best)")
        .selectExpr(f"pos + 1 as {rank_col}", "col.row.*")
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, *figures: Column
) -> DataFrame:
    """Return the full row with the lowest ``order`` per key, plus any per-key aggregates in ``figures``.

    Uses an aggregate instead of a window, so each task reduces a hot key to one row before the shuffle.
    """
    value_cols_sql = ", ".join(name for name in rows.columns if name not in keys)
    first_rows = rows.groupBy(*keys).agg(
        expr(f"min_by(struct({value_cols_sql}), {order}) as _first"), *figures
    )
    return first_rows.select(
        *[name if name != "_first" else "_first.*" for name in first_rows.columns]
    )


def _range_offset_sql(rows: DataFrame, amount_sql: str) -> str:
    """Return SQL for the sum of ``amount_sql`` over all preceding ``_range`` values. There are only a few per task."""
    totals = dict(rows.groupBy("_range").agg(expr(f"sum({amount_sql})")).collect())
    offsets = accumulate(
        (totals.get(range_id) or 0 for range_id in range(max(totals, default=0))),
        initial=0,
    )
    return f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
