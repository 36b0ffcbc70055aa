"""Queries that clean, validate, profile and load the raw listings."""

from pyspark.sql import DataFrame, SparkSession

from fairlease.jobs import cleaning as cleaning_jobs
from fairlease.jobs import warehouse
from fairlease.operators import cleaning, floors, profiling
from fairlease.operators.localities import RATE_MEASURES, profile_localities
from fairlease.schemas import LISTING
from fairlease.sources.scratch import scratch_path
from fairlease.sources.tables import read_input


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return valid listings, imputed and normalised, with rent per sqft and metro distance."""
    return cleaning_jobs.clean(spark, data_dir, scratch_path(spark, "clean")).listings


def build_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the locality table: listing count, median rents, mean metro distance and price tier."""
    return cleaning_jobs.rebuild_localities(
        spark, data_dir, scratch_path(spark, "clean")
    )


def city_locality_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job with each city as a separate market and return the per-city locality tables."""
    return cleaning_jobs.clean_by_city(
        spark, data_dir, scratch_path(spark, "clean_by_city")
    ).localities


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit log of the input rows, dropped rows and imputed values at each cleaning step."""
    return cleaning.cleaning_log(read_input(spark, data_dir, "raw_listings"))


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw listings that cleaning drops, each with the first validation rule it failed."""
    rejected = cleaning_jobs.quarantine(
        spark, data_dir, scratch_path(spark, "quarantine")
    )
    return rejected.select(
        "listing_id", "reason", "url", "price", "area_sqft", "rent_per_sqft"
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, export to CSV and load the SQL tables ``listings`` and ``localities``, then return the listings."""
    export_dir = scratch_path(spark, "exports")
    warehouse.export_clean_tables(
        spark, prepare_cleaned_dir(spark, data_dir), export_dir
    )
    return warehouse.load(spark, export_dir, scratch_path(spark, "warehouse")).listings


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the warehouse's key, value, tier and locality constraints, before and after cleaning."""
    raw = read_input(spark, data_dir, "raw_listings")
    clean = cleaning.filter_and_normalize(raw)
    localities = profile_localities(clean, RATE_MEASURES)
    return (
        profiling.check_listings(raw, localities, "raw")
        .union(profiling.check_listings(clean, localities, "clean"))
        .union(profiling.check_localities(localities))
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values in each raw listing column."""
    return profiling.null_profile(
        read_input(spark, data_dir, "raw_listings").select(LISTING.names)
    )


def crawl_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean asking price per city, before cleaning."""
    return profiling.price_summary(read_input(spark, data_dir, "raw_listings"))


def bhk_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw listings by city and number of bedrooms."""
    return profiling.bedroom_mix(read_input(spark, data_dir, "raw_listings"))


def furnishing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per normalised furnishing label."""
    return profiling.furnishing_counts(read_input(spark, data_dir, "raw_listings"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings, localities, single-listing localities and stations with valid coordinates."""
    raw = read_input(spark, data_dir, "raw_listings")
    stations = read_input(spark, data_dir, "metro_stations")
    return profiling.dataset_summary(raw, stations)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of listing URLs and localities per city and source."""
    return profiling.source_coverage(read_input(spark, data_dir, "raw_listings"))


def listing_floor_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each clean listing's floor as low, mid or high, imputing missing total floors by matching coordinates."""
    return floors.floor_bands(read_input(spark, data_dir, "raw_listings"))


def prepare_cleaned_dir(spark: SparkSession, data_dir: str) -> str:
    """Run the cleaning job in a scratch directory and return its path for downstream jobs."""
    clean_dir = scratch_path(spark, "clean")
    cleaning_jobs.clean(spark, data_dir, clean_dir)
    return clean_dir
