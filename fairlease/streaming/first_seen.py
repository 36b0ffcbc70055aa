"""Stateful deduplication that keeps the earliest row per key, regardless of which batch it arrives in."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.types import StructType

from fairlease.operators.joins import lookup
from fairlease.operators.ordering import first_per_key
from fairlease.schemas import BOOLEAN, LONG, make_schema
from fairlease.sources.batch_table import BatchTable
from fairlease.sources.scratch import materialize
from fairlease.sources.tables import create_small_df

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = make_schema(batch_id=LONG, n_new=LONG, n_total=LONG)


@dataclass(frozen=True)
class FirstSeenTable:
    """A table that keeps the row with the lowest ``order`` value for each ``key``.

    The state store retains every key indefinitely, so each batch uses per-key state lookups and never rescans the
    table. Regardless of row width, the state holds two numbers per key: the minimum order value and the row count.
    A key is new if all its rows are in the current batch, so the result does not depend on processing time. Each
    batch writes only the rows that have their key's minimum order value.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    order: str
    compact_after: int = BatchTable.compact_after

    def remembered(self, stream_df: DataFrame) -> DataFrame:
        """Union the input rows, packed as ``row`` structs, with each key's running aggregates. Run in update mode."""
        row = when(
            col(self.order).isNotNull(),
            struct(self.order, *stream_df.drop(self.key, self.order).columns),
        )
        # Both union branches reuse this shuffle, so the source is parsed once. The order column reduces hot-key skew.
        keyed_df = stream_df.select(self.key, row.alias("row")).repartition(
            self.key, f"row.{self.order}"
        )
        state_df = keyed_df.groupBy(self.key).agg(
            expr(f"min(row.{self.order}) lowest"), expr("count(row) n_seen")
        )
        return keyed_df.unionByName(state_df, allowMissingColumns=True)

    def leaders(self, batch_df: DataFrame) -> DataFrame:
        """Filter a ``remembered`` batch to rows that are their key's earliest so far; ``is_new`` flags new keys."""
        per_key_df = batch_df.groupBy(self.key).agg(
            expr("min(row) as row"),
            expr("min(lowest) as lowest"),
            expr("count(row) = max(n_seen) as is_new"),
        )
        return per_key_df.filter(f"row.{self.order} = lowest").select(
            self.key, "row.*", "is_new"
        )

    def add(self, batch_id: int, earliest_df: DataFrame) -> DataFrame:
        """Write the output of ``leaders`` for one batch and return the written rows."""
        return self._rows().add(batch_id, earliest_df)

    def report(self, batch_id: int, added_df: DataFrame) -> None:
        """Record and log the number of new keys in a batch and the running total."""
        previous_counts = (
            self._progress()
            .read(before=batch_id)
            .selectExpr("0L as n_new", "n_new as n_total")
        )
        counts = (
            added_df.filter("is_new")
            .selectExpr("1L as n_new", "1L as n_total")
            .union(previous_counts)
        )
        n_new, n_total = counts.selectExpr(
            "coalesce(sum(n_new), 0)", "coalesce(sum(n_total), 0)"
        ).first()
        self._progress().add(
            batch_id,
            create_small_df(self.spark, [(batch_id, n_new, n_total)], PROGRESS_SCHEMA),
        )
        log.info("Batch %d: %d new listings, %d in total", batch_id, n_new, n_total)

    def read(self) -> DataFrame:
        """Read the current rows. Only late or redelivered rows replace others, so shuffles are small if those are rare."""
        df = self._rows().read_uncombined()
        late_df = materialize(
            first_per_key(df.filter("not is_new"), [self.key], self.order), "late"
        )
        unchanged_df = lookup(
            df.filter("is_new"), late_df.select(self.key), [self.key], "left_anti"
        )
        return unchanged_df.unionByName(late_df).select(self.schema.names)

    def progress(self) -> DataFrame:
        """Return the per-batch metrics recorded by ``report``."""
        return self._progress().read()

    def _rows(self) -> BatchTable:
        schema = make_schema(self.schema, is_new=BOOLEAN)
        deduplicate = partial(first_per_key, keys=[self.key], order=self.order)
        return BatchTable(
            self.spark, f"{self.path}/rows", schema, deduplicate, self.compact_after
        )

    def _progress(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.path}/progress", PROGRESS_SCHEMA, DataFrame.distinct
        )
