"""Streaming jobs that process a feed of raw listings.

None of them uses a watermark: late data is never dropped, and every table converges to the same result
regardless of batch boundaries and arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, lit
from pyspark.sql.types import DateType, StructType

from fairlease.operators import cleaning, dedupe, localities, profiling
from fairlease.operators.joins import lookup, prune_to_batch_keys, materialize_aggregate
from fairlease.operators.ordering import first_per_key
from fairlease.operators.proximity import with_metro_km
from fairlease.schemas import (
    CLEAN_LISTINGS,
    DOUBLE,
    INT,
    LOCALITIES,
    LONG,
    RAW_LISTINGS,
    TEXT,
    TIME,
    make_schema,
    drop_fields,
)
from fairlease.session import run_concurrently
from fairlease.sources.batch_table import BatchTable
from fairlease.sources.scratch import materialize
from fairlease.sources.tables import read_checked_inputs
from fairlease.streaming.feed import FileFeed, StreamingTable
from fairlease.streaming.first_seen import FirstSeenTable

_KEYED_LISTINGS_SCHEMA = make_schema(RAW_LISTINGS, key=TEXT)
_REJECTED_SCHEMA = make_schema(RAW_LISTINGS, rent_per_sqft=DOUBLE, reason=TEXT)
_NUM_BUCKETS = 65_536
_VALUE_COUNTS_SCHEMA = make_schema(
    bucket=INT, locality=TEXT, measure=TEXT, value=DOUBLE, n=LONG
)
_MEDIAN_COLUMN = "median_rent_per_sqft"
_MEDIAN_COUNTS_SCHEMA = make_schema(**{_MEDIAN_COLUMN: DOUBLE}, n=LONG)
_AD_STATES_SCHEMA = make_schema(
    url=TEXT,
    earliest=make_schema(scraped_at=TIME, listing_id=LONG, price=LONG),
    latest=make_schema(
        scraped_at=TIME, listing_id=LONG, locality=TEXT, price=LONG, area_sqft=DOUBLE
    ),
    n_sightings=LONG,
)
_DAILY_STATS_SCHEMA = make_schema(
    city=TEXT,
    crawl_day=DateType(),
    n_rows=LONG,
    n_rejected=LONG,
    min_price=LONG,
    max_price=LONG,
    avg_price=LONG,
)


def deduplicate(spark: SparkSession, feed: FileFeed, output_dir: str) -> StreamingTable:
    """Deduplicate listings, with or without a URL, keeping the record with the lowest ID."""
    table = deduplicated_table(spark, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(batch_id, table.leaders(batch_df))

    stream_df = table.remembered(
        feed.read(spark, RAW_LISTINGS).withColumn("key", dedupe.listing_key())
    )
    return StreamingTable(
        feed.start(stream_df, output_dir, write_batch, "update"),
        lambda: table.read().drop("key"),
    )


def deduplicated_table(spark: SparkSession, output_dir: str) -> FirstSeenTable:
    """Return the output table of ``deduplicate``."""
    return FirstSeenTable(
        spark, output_dir, _KEYED_LISTINGS_SCHEMA, key="key", order="listing_id"
    )


def clean(
    spark: SparkSession, feed: FileFeed, input_dir: str, output_dir: str
) -> StreamingTable:
    """Append each incoming row to either the clean listings table or the quarantine table.

    A missing floor is left null and flagged, because its imputed value depends on rows that have not arrived yet.
    """
    (stations,) = read_checked_inputs(spark, input_dir, "metro_stations")
    listings, quarantine = cleaned_tables(spark, output_dir)

    def write_batch(raw_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            raw_df.sparkSession,
            lambda: listings.add(
                batch_id, with_metro_km(cleaning.filter_and_normalize(raw_df), stations)
            ),
            lambda: quarantine.add(batch_id, cleaning.rejected_listings(raw_df)),
        )

    return StreamingTable(
        feed.start(feed.read(spark, RAW_LISTINGS), output_dir, write_batch),
        listings.read,
    )


def cleaned_tables(
    spark: SparkSession, output_dir: str
) -> tuple[BatchTable, BatchTable]:
    """Return the listings and quarantine output tables of ``clean``."""
    listings = BatchTable(spark, f"{output_dir}/listings", CLEAN_LISTINGS)
    return listings, BatchTable(spark, f"{output_dir}/rejected", _REJECTED_SCHEMA)


def refresh_localities(
    spark: SparkSession, feed: FileFeed, input_dir: str, output_dir: str
) -> StreamingTable:
    """Incrementally update the locality table with exact medians.

    Value counts are stored instead of listings, hash-bucketed by locality. Each batch appends its counts and
    re-aggregates only the affected buckets. Tier thresholds come from a running histogram of the medians, and
    other localities are re-tiered only if a threshold has crossed their median. No other data is shuffled.
    """
    (stations,) = read_checked_inputs(spark, input_dir, "metro_stations")
    counts = BatchTable(
        spark, f"{output_dir}/value_counts", _VALUE_COUNTS_SCHEMA, _sum_counts
    )
    histograms = BatchTable(spark, f"{output_dir}/medians", _MEDIAN_COUNTS_SCHEMA)
    table = locality_table(spark, output_dir)
    summary_columns = drop_fields(LOCALITIES, "tier").names

    def write_batch(raw_df: DataFrame, batch_id: int) -> None:
        batch_counts = localities.locality_counts(
            with_metro_km(cleaning.filter_and_normalize(raw_df), stations)
        )
        affected_filter = _bucket_filter_sql(
            counts.add(batch_id, _with_bucket(batch_counts))
        )
        updated_df = materialize(
            localities.summarize_counts(
                counts.read(batch_id + 1, affected_filter)
            ).select(summary_columns),
            "fresh",
        )
        deltas = updated_df.selectExpr(_MEDIAN_COLUMN, "1L").union(
            table.read(batch_id, affected_filter).selectExpr(_MEDIAN_COLUMN, "-1L")
        )
        previous_histogram = histograms.read(before=batch_id)
        histogram = histograms.replace(
            batch_id, _sum_counts(previous_histogram.union(deltas)).filter("n > 0")
        )
        thresholds = [
            materialize_aggregate(localities.tier_cuts(medians, count="n"), ())
            for medians in (previous_histogram, histogram)
        ]
        retier_filter = _bucket_filter_sql(
            table.read_uncombined(batch_id).filter(_tier_change_filter_sql(*thresholds))
        )
        stale_df = table.read(
            batch_id, f"{retier_filter} and not {affected_filter}"
        ).selectExpr(*summary_columns, "tier as old_tier")
        tiered_df = localities.apply_tier_cuts(
            stale_df.union(updated_df.selectExpr("*", "null")), thresholds[1]
        )
        table.add(
            batch_id,
            _with_batch_id(
                _with_bucket(tiered_df.filter("not tier <=> old_tier")), batch_id
            ),
        )

    query = feed.start(feed.read(spark, RAW_LISTINGS), output_dir, write_batch)
    return StreamingTable(query, lambda: table.read().select(LOCALITIES.names))


def locality_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the output table of ``refresh_localities``; ``batch_id`` is the batch that last wrote the locality."""
    return _open_upsert_table(
        spark,
        f"{output_dir}/localities",
        make_schema(LOCALITIES, bucket=INT),
        ["locality"],
    )


def daily_stats(spark: SparkSession, feed: FileFeed, output_dir: str) -> StreamingTable:
    """Maintain row counts, reject counts and asking price stats per city and day; late rows update their crawl day.

    The running aggregate is held in Spark's state store, with one small entry per city and day.
    """
    table = daily_table(spark, output_dir)

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.add(batch_id, _with_batch_id(updates_df, batch_id))

    stats_df = profiling.daily_crawl_stats(feed.read(spark, RAW_LISTINGS))
    return StreamingTable(
        feed.start(stats_df, output_dir, write_batch, "update"),
        lambda: table.read().drop("batch_id"),
    )


def daily_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the output table of ``daily_stats``; ``batch_id`` is the batch that last updated the day."""
    return _open_upsert_table(
        spark, f"{output_dir}/days", _DAILY_STATS_SCHEMA, ["city", "crawl_day"]
    )


class AdHistory:
    """The current state of every ad, updated incrementally with each batch.

    Processed IDs are tracked so that each record is counted exactly once, even if it is redelivered
    in a later batch. Records without a URL cannot be matched to an ad and go to a separate table.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._states = BatchTable(
            spark, f"{output_dir}/states", _AD_STATES_SCHEMA, dedupe.merge_ad_states
        )
        self._ledger = BatchTable(
            spark,
            f"{output_dir}/applied_ids",
            make_schema(listing_id=LONG),
            DataFrame.distinct,
        )
        self._without_url = BatchTable(spark, f"{output_dir}/without_url", RAW_LISTINGS)

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        """Upsert the ads in a batch. After a failure, retry with the same ``batch_id``."""
        processed_ids = prune_to_batch_keys(
            self._ledger.read_uncombined(before=batch_id), raw_df, "listing_id"
        )
        new_df = lookup(
            raw_df,
            materialize(processed_ids, "applied_ids"),
            ["listing_id"],
            "left_anti",
        )
        run_concurrently(
            raw_df.sparkSession,
            lambda: self._states.add(batch_id, dedupe.build_ad_states(new_df)),
            lambda: self._without_url.add(
                batch_id, new_df.filter(f"not ({dedupe.HAS_URL})").distinct()
            ),
            lambda: self._ledger.add(batch_id, new_df),
        )

    def read(self) -> DataFrame:
        """Return the current state as one row per ad."""
        return dedupe.flatten_ad_states(self._states.read())

    def set_aside(self) -> DataFrame:
        """Return the records that have no URL."""
        return self._without_url.read()


def track_ads(spark: SparkSession, feed: FileFeed, output_dir: str) -> StreamingTable:
    """Maintain each ad's latest values, first price and observation count."""
    history = AdHistory(spark, output_dir)
    return StreamingTable(
        feed.start(feed.read(spark, RAW_LISTINGS), output_dir, history.apply),
        history.read,
    )


def _open_upsert_table(
    spark: SparkSession, path: str, schema: StructType, keys: list[str]
) -> BatchTable:
    """Open a table that upserts on ``keys``, keeping the latest batch's row. Tag rows with ``_with_batch_id``."""
    return BatchTable(
        spark,
        path,
        make_schema(schema, batch_id=LONG),
        lambda df: first_per_key(df, keys, "-batch_id"),
    )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast(LONG))


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.drop("n").columns).agg(expr("sum(n) as n"))


def _with_bucket(df: DataFrame) -> DataFrame:
    """Add the locality's hash ``bucket`` and sort by it, so that scans for a few buckets skip most Parquet pages."""
    return df.withColumn(
        "bucket", expr(f"pmod(hash(locality), {_NUM_BUCKETS})")
    ).sortWithinPartitions("bucket")


def _bucket_filter_sql(df: DataFrame) -> str:
    buckets = df.agg(collect_set("bucket")).first()[0]
    return f"bucket in ({', '.join(map(str, buckets))})" if buckets else "false"


def _tier_change_filter_sql(
    old_thresholds: DataFrame, new_thresholds: DataFrame
) -> str:
    """Build a SQL predicate for medians whose tier may differ between the old and new thresholds."""
    ranges = [
        sorted(pair)
        for pair in zip(old_thresholds.first(), new_thresholds.first())
        if None not in pair and pair[0] != pair[1]
    ]
    return (
        " or ".join(
            f"{_MEDIAN_COLUMN} between {low - 0.01!r}d and {high + 0.01!r}d"
            for low, high in ranges
        )
        or "false"
    )
