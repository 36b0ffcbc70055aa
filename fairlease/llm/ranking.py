"""Top-N selection for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from fairlease.operators.joins import get_shuffle_partitions


def top_n_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    Groups are salted first to handle skew, so the final ranking task sees only the top rows of each salt bucket.
    """
    salt = pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(df)))
    ranked = df.withColumn("_lane", salt)
    for partition_keys in ([group_col, "_lane"], [group_col]):
        rank = row_number().over(Window.partitionBy(*partition_keys).orderBy(*order))
        ranked = ranked.withColumn("rank", rank).filter(col("rank") <= n)
    return ranked.drop("_lane")
