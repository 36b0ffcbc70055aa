"""Exact order statistics from value counts.

Rows are first counted per group and value. This uses map-side aggregation and spreads a skewed
group across the cluster, so a task only sorts a group's *distinct* values. Rents, rates and
distances are integers or rounded numbers within fixed ranges, which bounds their cardinality at
any row count. Counts are also additive, which is how the streaming jobs keep medians exact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, percentile_approx
from pyspark.sql.types import ArrayType

from fairlease.operators.joins import (
    attach,
    repartition_by_size,
    is_broadcastable,
    materialize_aggregate,
)
from fairlease.sources.scratch import materialize

# Accuracy of the percentile sketch that bounds the median. Its relative rank error is at most 1 / accuracy.
_BRACKET_ACCURACY = 100_000


def value_counts(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Count rows as ``n`` per group, ``measure`` (a column name) and non-null ``value``."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in measures)
    return (
        rows.selectExpr(
            *keys, f"stack({len(measures)}, {stack_args}) as (measure, value)"
        )
        .filter("value is not null")
        .groupBy(*keys, "measure", "value")
        .agg(expr("count(*) as n"))
    )


def get_scalar_keys(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the keys that are not array columns. An array key lists all the groups a row belongs to."""
    return [key for key in keys if not isinstance(rows.schema[key].dataType, ArrayType)]


def explode_array_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each array key into one row per group."""
    for key in keys:
        if not get_scalar_keys(rows, [key]):
            rows = rows.withColumn(key, explode(key))
    return rows


def with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``upto``, the cumulative count in value order, and ``total``, the row count, per group and measure.

    The result is partitioned by ``keys``, so aggregating by them needs no further shuffle. Counts that
    belong to several groups are expanded by ``explode_array_keys`` only after the shuffle.
    """
    window_prefix = f"partition by {', '.join([*keys, 'measure'])} order by value rows between unbounded preceding"
    if scalar_keys := get_scalar_keys(counts, keys):
        counts = (
            counts.repartition(*keys)
            if scalar_keys == list(keys)
            else repartition_by_size(counts, scalar_keys)
        )
    return explode_array_keys(counts, keys).selectExpr(
        "*",
        f"sum(n) over ({window_prefix} and current row) as upto",
        f"sum(n) over ({window_prefix} and unbounded following) as total",
    )


def value_at_rank_sql(measure: str, rank: str) -> str:
    """Return a SQL aggregate over ``with_cumulative_counts`` output for the value at a 1-based rank."""
    return f"min(if(measure = '{measure}' and upto >= {rank}, value, null))"


def median_sql(measure: str) -> str:
    """Return a SQL aggregate over ``with_cumulative_counts`` output for the middle value, or the mean of the middle two."""
    return f"({value_at_rank_sql(measure, '(total + 1) div 2')} * 0.5d + {value_at_rank_sql(measure, 'total div 2 + 1')} * 0.5d)"


def count_sql(measure: str) -> str:
    """Return a SQL aggregate over value counts for the measure's non-null count. It yields null instead of 0."""
    return f"sum(if(measure = '{measure}', n, null))"


def exact_medians(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the exact median of each measure per group, in a column named after the measure."""
    return _medians_from_counts(value_counts(rows, keys, measures), keys, measures)


def high_cardinality_median(
    rows: DataFrame, keys: Sequence[str], measure: str
) -> DataFrame:
    """Compute ``exact_medians`` for a single measure with unbounded cardinality.

    If the value counts are too large to broadcast, approximate percentiles bound the median and values
    are clamped to those bounds. This keeps the median exact and leaves few distinct values to sort.
    """
    counts = materialize(value_counts(rows, keys, [measure]), "value_counts")
    if is_broadcastable(counts):
        return _medians_from_counts(counts, keys, [measure])
    margin = 3 / _BRACKET_ACCURACY
    percentiles = percentile_approx(
        measure, [0.5 - margin, 0.5 + margin], _BRACKET_ACCURACY
    )
    bounds = materialize_aggregate(
        rows.groupBy(*keys).agg(
            percentiles[0].alias("_low"), percentiles[1].alias("_high")
        ),
        keys,
    )
    with_bounds = attach(rows.filter(f"{measure} is not null"), bounds, keys)
    return exact_medians(
        with_bounds.withColumn(
            measure, expr(f"least(greatest({measure}, _low), _high)")
        ),
        keys,
        [measure],
    )


def _medians_from_counts(
    counts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return (
        with_cumulative_counts(counts, keys)
        .groupBy(*keys)
        .agg(*[expr(f"{median_sql(name)} as {name}") for name in measures])
    )
