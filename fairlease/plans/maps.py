"""Queries over metro stations, metro lines and wards."""

from pyspark.sql import DataFrame, SparkSession

from fairlease.jobs import cleaning, maps, register
from fairlease.operators import proximity, transit, wards
from fairlease.operators.cleaning import filter_and_normalize
from fairlease.plans.cleaning import prepare_cleaned_dir
from fairlease.sources.scratch import scratch_path
from fairlease.sources.tables import read_input, ensure_parallelism


def filter_transit_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter an OSM extract to the metro routes, stations and entrances of each configured city."""
    elements = read_input(spark, data_dir, "osm_elements")
    cities = read_input(spark, data_dir, "transit_cities")
    return transit.assign_to_cities(elements, cities).select("city_slug", "pos", "type")


def build_metro_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the station job and return each city's metro stations with their lines."""
    return maps.publish_stations(spark, data_dir, scratch_path(spark, "stations"))


def build_metro_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the line job and return each city's metro lines with name, colour, status, opening year and track geometry."""
    return maps.publish_lines(spark, data_dir, scratch_path(spark, "lines"))


def annotate_ward_flood_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ward job and return each boundary with its flood risk, colour, labels and notes."""
    return maps.publish_wards(spark, data_dir, scratch_path(spark, "wards")).wards


def ward_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wards per city and flood risk level, most severe first."""
    boundaries, risks, levels = (
        read_input(spark, data_dir, name)
        for name in ("wards", "ward_risk", "risk_levels")
    )
    return wards.risk_counts(wards.match_ward_risk(boundaries, risks), levels)


def listing_flood_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the containing ward and its flood risk for each clean listing."""
    raw, boundaries, risks = (
        read_input(spark, data_dir, name)
        for name in ("raw_listings", "wards", "ward_risk")
    )
    return wards.listing_flood_risk(
        filter_and_normalize(ensure_parallelism(raw, "listing_id")), boundaries, risks
    )


def assign_locality_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the zone job and return each locality's flood exposure and the ward, if any, containing most of its listings."""
    return register.assign_zones(spark, data_dir, scratch_path(spark, "zones"))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest metro station and its distance for each raw listing."""
    raw = read_input(spark, data_dir, "raw_listings")
    stations = read_input(spark, data_dir, "metro_stations")
    return proximity.nearest_stations(raw, stations)


def refresh_metro_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job, update the stored metro distances from the OSM extract, and return old and new values."""
    return cleaning.refresh_metro_distance(
        spark, data_dir, prepare_cleaned_dir(spark, data_dir)
    )


def station_catchment_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rents within 1.5 km of each metro station."""
    raw = read_input(spark, data_dir, "raw_listings")
    stations = read_input(spark, data_dir, "metro_stations")
    return proximity.catchment_rents(filter_and_normalize(raw), stations)
