"""Queries over crawl output: stored pages, free text and CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from fairlease.jobs import crawl, workflows
from fairlease.operators import extraction
from fairlease.sources.scratch import scratch_path
from fairlease.sources.tables import read_input, ensure_parallelism


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction job and return one raw listing per URL, from the first stored page that contains it."""
    return crawl.extract(spark, data_dir, scratch_path(spark, "raw_csv")).listings


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract price, locality, bedrooms, area and furnishing from each page's listing cards."""
    return extraction.extract_cards(_read_pages(spark, data_dir))


def extract_jsonld_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's JSON-LD items that describe a residential property."""
    return extraction.extract_items(_read_pages(spark, data_dir))


def project_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract coordinates, floor and fallback fields from the JSON-LD items whose values cast successfully."""
    return extraction.extract_entities(_read_pages(spark, data_dir))


def merge_page_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each page's cards and JSON-LD entities into listings and add the city name."""
    listings = extraction.page_listings(_read_pages(spark, data_dir))
    listings_with_city = extraction.with_city(
        listings, read_input(spark, data_dir, "cities")
    )
    return listings_with_city.select(
        "page_id", "url", "city", *listings.drop("page_id", "url", "city_slug").columns
    )


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count, new listing count and running total for each stored page."""
    return extraction.crawl_progress(_read_pages(spark, data_dir))


def parse_price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse price text into whole rupees and a unit, handling thousand, lakh and crore abbreviations."""
    return extraction.parse_prices(read_input(spark, data_dir, "listing_texts"))


def parse_listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bedrooms, area, floor, total floors and furnishing from each description."""
    return extraction.parse_descriptions(
        ensure_parallelism(read_input(spark, data_dir, "listing_texts"))
    )


def extract_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract building age, lift, parking and balcony from each description."""
    return extraction.parse_amenities(
        ensure_parallelism(read_input(spark, data_dir, "listing_texts"))
    )


def read_listing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV import and return each line of the crawl exports with its status and, if valid, its typed values."""
    return crawl.import_csv(
        spark, data_dir, scratch_path(spark, "csv_import")
    ).lines.drop("line_no", "line")


def merge_new_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge job and return the deduplicated raw listings plus any new listings from the stored pages."""
    return crawl.merge_crawl(
        spark, data_dir, scratch_path(spark, "listing_table")
    ).listings


def pages_to_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow that builds the tiered locality table from stored pages and a map extract."""
    return workflows.pages_to_localities(
        spark, data_dir, scratch_path(spark, "from_pages")
    )


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_input(spark, data_dir, "listing_pages"))
