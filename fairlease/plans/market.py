"""Queries about the rental market: tiers, rankings, distributions and chart data.

Each query computes only the cleaning steps and locality aggregates it needs.
"""

from pyspark.sql import DataFrame, SparkSession

from fairlease.operators import cleaning, distributions, localities, market
from fairlease.operators.features import prepare_model_listings
from fairlease.operators.localities import (
    RATE_MEASURES,
    RENT_MEASURES,
    profile_localities,
)
from fairlease.operators.proximity import with_metro_km
from fairlease.session import run_concurrently
from fairlease.sources.tables import read_input


def rent_by_tier_bhk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average rent and rent per square foot by locality tier and number of bedrooms."""
    listings = _read_valid_listings(spark, data_dir)
    return market.rent_by_tier_and_bedrooms(
        listings, profile_localities(listings, RATE_MEASURES)
    )


def locality_rank_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most expensive localities with at least two listings, and their gap to the market average."""
    return market.rank_localities_with_gap(
        profile_localities(_read_valid_listings(spark, data_dir), RATE_MEASURES)
    )


def top_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most expensive localities with at least two listings."""
    return market.most_expensive_localities(
        profile_localities(_read_valid_listings(spark, data_dir), RATE_MEASURES)
    )


def metro_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rent per square foot between localities near a metro station and those farther away."""
    return market.metro_premium(
        profile_localities(
            _read_listings_with_metro_km(spark, data_dir), (*RATE_MEASURES, "metro_km")
        )
    )


def locality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all localities by median rent per square foot, highest first."""
    return market.locality_ranking(
        profile_localities(_read_listings_with_metro_km(spark, data_dir))
    )


def approx_locality_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the locality price table using approximate medians."""
    return localities.approximate_localities(_read_valid_listings(spark, data_dir))


def loo_locality_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's leave-one-out median rent per square foot within its locality."""
    listings = _read_valid_listings(spark, data_dir)
    return localities.leave_one_out_medians(
        listings, profile_localities(listings, RATE_MEASURES)
    )


def source_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's median rent per square foot with that of the other sources in the same locality."""
    return market.source_cross_check(_read_valid_listings(spark, data_dir))


def furnishing_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rent and furnishing mix for every combination of the tier and bedroom filters."""
    listings = _read_valid_listings(spark, data_dir)
    return market.furnishing_breakdown(
        listings, profile_localities(listings, RATE_MEASURES)
    )


def rent_area_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of the rent-versus-area scatter plot, with tier and locality medians."""
    listings = _read_valid_listings(spark, data_dir)
    return market.rent_area_points(
        listings, profile_localities(listings, RENT_MEASURES)
    )


def sample_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, uniform sample of 1,000 scatter plot points per tier."""
    listings = _read_valid_listings(spark, data_dir)
    return market.sample_points(
        market.rent_area_points(listings, profile_localities(listings, RATE_MEASURES))
    )


def rent_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of monthly rent and log rent."""
    return distributions.rent_histograms(_read_valid_listings(spark, data_dir))


def rent_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of rent and log rent."""
    return distributions.rent_density(_read_valid_listings(spark, data_dir))


def rent_box_by_bhk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rent quartiles, whiskers and outlier counts by number of bedrooms."""
    return distributions.rent_boxes(_read_valid_listings(spark, data_dir))


def rent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings whose rent falls outside the box plot whiskers."""
    return distributions.rent_outliers(_read_valid_listings(spark, data_dir))


def approx_rent_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate rent quartiles by city and number of bedrooms."""
    return distributions.approximate_quartiles(_read_valid_listings(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between rent, area, bedrooms, floor, metro distance and locality price level."""
    raw = read_input(spark, data_dir, "raw_listings")
    stations = read_input(spark, data_dir, "metro_stations")
    listings, floor_fills = run_concurrently(
        spark,
        lambda: prepare_model_listings(raw, stations),
        lambda: cleaning.compute_floor_fills(raw),
    )
    enriched = localities.with_locality(
        listings, profile_localities(listings, RATE_MEASURES), "median_rent_per_sqft"
    )
    return distributions.correlation_matrix(cleaning.fill_floor(enriched, floor_fills))


def _read_valid_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_and_normalize(read_input(spark, data_dir, "raw_listings"))


def _read_listings_with_metro_km(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_metro_km(
        _read_valid_listings(spark, data_dir),
        read_input(spark, data_dir, "metro_stations"),
    )
