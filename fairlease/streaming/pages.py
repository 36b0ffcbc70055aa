"""Streaming jobs that process incoming search result pages."""

from pyspark.sql import DataFrame, SparkSession

from fairlease.jobs.model import load_model
from fairlease.operators import extraction, scoring
from fairlease.schemas import (
    DOUBLE,
    EXTRACTED_LISTINGS,
    INT,
    LONG,
    PAGES,
    TEXT,
    make_schema,
)
from fairlease.sources.batch_table import BatchTable
from fairlease.sources.page_files import HTML_GLOB, stream_page_files
from fairlease.sources.scratch import materialize
from fairlease.sources.tables import read_checked_inputs
from fairlease.streaming.feed import FileFeed, StreamingTable
from fairlease.streaming.first_seen import FirstSeenTable

TRIAGED_SCHEMA = make_schema(
    page_id=LONG,
    url=TEXT,
    locality=TEXT,
    bhk=INT,
    n_listings=LONG,
    actual_rent=LONG,
    predicted_rent=DOUBLE,
    action=TEXT,
)


def ingest(
    spark: SparkSession, feed: FileFeed, input_dir: str, output_dir: str
) -> StreamingTable:
    """Extract listings from incoming pages, deduplicate by URL keeping the lowest page ID, and count new listings."""
    return _ingest(feed.read(spark, PAGES), feed, input_dir, output_dir)


def ingest_files(
    spark: SparkSession,
    feed: FileFeed,
    input_dir: str,
    output_dir: str,
    pattern: str | None = None,
) -> StreamingTable:
    """Extract listings from HTML files as a crawler saves them, and deduplicate by URL keeping the earliest page.

    Files are stored in one directory per city slug and named by crawl sequence number and page number, as in
    1042_page-3.html. Files without a sequence number are ordered by modification time.
    """
    pages = stream_page_files(
        spark, feed.folder, feed.files_per_batch, pattern or HTML_GLOB
    )
    return _ingest(pages, feed, input_dir, output_dir)


def ingested_table(spark: SparkSession, output_dir: str) -> FirstSeenTable:
    """Return the output table of ``ingest``."""
    return FirstSeenTable(
        spark, output_dir, EXTRACTED_LISTINGS, key="url", order="page_id"
    )


def triage(
    spark: SparkSession, feed: FileFeed, input_dir: str, model_dir: str, output_dir: str
) -> StreamingTable:
    """Score and route listings from incoming pages with the saved model. Redelivered pages are deduplicated."""
    cities, stations = read_checked_inputs(spark, input_dir, "cities", "metro_stations")
    model = load_model(spark, model_dir)
    table = triaged_table(spark, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        listings = _to_raw_listings(batch_df, cities)
        table.add(
            batch_id,
            scoring.score_new_listings(listings, stations, model, TRIAGED_SCHEMA.names),
        )

    deduplicated_df = extraction.extract_listings_without_shuffle(
        feed.read(spark, PAGES)
    ).dropDuplicates(["page_id", "url"])
    return StreamingTable(
        feed.start(deduplicated_df, output_dir, write_batch), table.read
    )


def triaged_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the output table of ``triage``."""
    return BatchTable(spark, f"{output_dir}/triaged", TRIAGED_SCHEMA)


def _ingest(
    pages: DataFrame, feed: FileFeed, input_dir: str, output_dir: str
) -> StreamingTable:
    (cities,) = read_checked_inputs(pages.sparkSession, input_dir, "cities")
    table = ingested_table(pages.sparkSession, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.report(
            batch_id,
            table.add(
                batch_id, _to_raw_listings(table.leaders(batch_df), cities, "is_new")
            ),
        )

    stream_df = table.remembered(extraction.extract_listings_without_shuffle(pages))
    return StreamingTable(
        feed.start(stream_df, output_dir, write_batch, "update"), table.read
    )


def _to_raw_listings(
    batch_df: DataFrame, cities: DataFrame, *extra_columns: str
) -> DataFrame:
    """Convert a batch to raw listings with their cities, materializing it first so pages are parsed only once."""
    return extraction.as_raw_listings(
        extraction.with_city(materialize(batch_df, "page_listings"), cities),
        kept=extra_columns,
    )
