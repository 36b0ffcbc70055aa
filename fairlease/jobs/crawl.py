"""Jobs that ingest crawl output: stored pages, CSV exports and recrawls of existing listings."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from fairlease.operators import dedupe, extraction, profiling
from fairlease.schemas import LISTING, LONG, TEXT, make_schema
from fairlease.session import run_concurrently
from fairlease.sources.batch_table import BatchTable
from fairlease.sources.csv_files import parse_lines, write_csv_partitions
from fairlease.sources.scratch import materialize
from fairlease.sources.tables import (
    read_checked_inputs,
    replace_table,
    ensure_parallelism,
)

MERGED_LISTINGS = make_schema(make_schema(origin=TEXT, listing_id=LONG), LISTING)


class ExtractionResult(NamedTuple):
    """Extracted listings, with listing counts, price statistics and bedroom distribution per city slug."""

    listings: DataFrame
    prices: DataFrame
    bedrooms: DataFrame


class CsvImportResult(NamedTuple):
    """All CSV lines with their parse status, and the resulting listing and quarantine tables."""

    lines: DataFrame
    listings: DataFrame
    quarantine: DataFrame


class MergeResult(NamedTuple):
    """The listing table after a merge, with counts of inserted and skipped listings."""

    listings: DataFrame
    n_inserted: int
    n_skipped: int


def extract(
    spark: SparkSession, input_dir: str, output_dir: str, city_slug: str | None = None
) -> ExtractionResult:
    """Extract raw listings from stored result pages to CSV, with one partition per city slug that has listings.

    If ``city_slug`` is set, only that partition is overwritten. All pages are still read, because each URL
    is assigned to the slug of the first page it appears on across all cities.
    """
    pages, cities = read_checked_inputs(spark, input_dir, "listing_pages", "cities")
    listings = extraction.extract_listings(ensure_parallelism(pages), cities)
    if city_slug is not None:
        listings = listings.filter(col("city_slug") == city_slug)
    listings = materialize(listings, "extracted")
    write_csv_partitions(
        listings.drop("page_id"), f"{output_dir}/raw_listings", "city_slug", city_slug
    )
    prices = listings.groupBy("city_slug").agg(
        expr("count(*) as n_listings"), *profiling.price_aggregates()
    )
    return ExtractionResult(
        listings,
        prices.orderBy("city_slug"),
        profiling.bedroom_mix(listings, "city_slug"),
    )


def import_csv(spark: SparkSession, input_dir: str, output_dir: str) -> CsvImportResult:
    """Parse crawl CSV exports into a typed ``listings`` table and write invalid lines to ``quarantine``."""
    (lines,) = read_checked_inputs(spark, input_dir, "listing_csv_lines")
    parsed = materialize(parse_lines(lines.distinct()), "csv_lines")
    valid_rows = parsed.filter("status = 'ok'").select(
        "line_id", "file_name", *LISTING.names
    )
    invalid_rows = parsed.filter("status != 'ok'").select(
        "line_id", "file_name", "line_no", "line", "status"
    )
    output_tables = run_concurrently(
        spark,
        lambda: replace_table(valid_rows, f"{output_dir}/listings"),
        lambda: replace_table(invalid_rows, f"{output_dir}/quarantine"),
    )
    return CsvImportResult(parsed, *output_tables)


def merge_crawl(spark: SparkSession, input_dir: str, table_dir: str) -> MergeResult:
    """Insert listings from stored pages into the listing table, skipping URLs that already exist.

    A new table is initialized from the deduplicated raw listings, keeping the first occurrence of each.
    The table is append-only, so it stays readable if the job is interrupted.
    """
    pages, cities = read_checked_inputs(spark, input_dir, "listing_pages", "cities")
    table = listing_table(spark, table_dir)

    def initialize_table() -> None:
        if table.next_batch_id() == 0:
            (raw,) = read_checked_inputs(spark, input_dir, "raw_listings")
            table.add(
                0, dedupe.deduplicate_listings(raw).withColumn("origin", lit("stored"))
            )

    crawled_listings, _ = run_concurrently(
        spark,
        lambda: materialize(
            extraction.extract_listings(ensure_parallelism(pages), cities), "crawl"
        ),
        initialize_table,
    )
    new_listings = dedupe.find_new_listings(crawled_listings, table.read())
    rows_to_insert = new_listings.selectExpr(
        "'crawl' as origin", "bigint(null) as listing_id", "*"
    )
    inserted = table.add(table.next_batch_id(), rows_to_insert)
    n_inserted, n_crawled = run_concurrently(
        spark, inserted.count, crawled_listings.count
    )
    return MergeResult(table.read(), n_inserted, n_crawled - n_inserted)


def listing_table(spark: SparkSession, table_dir: str) -> BatchTable:
    """Return the listing table maintained by ``merge_crawl``."""
    return BatchTable(spark, table_dir, MERGED_LISTINGS)
