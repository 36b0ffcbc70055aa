"""Jobs that write and maintain the clean listing and locality tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairlease.operators import cleaning, spellings, transit
from fairlease.operators.cleaning import DEFAULT_RULES, CleaningRules
from fairlease.operators.joins import lookup
from fairlease.operators.localities import (
    PROFILES,
    build_localities,
    profile_localities,
)
from fairlease.operators.proximity import with_metro_km
from fairlease.schemas import (
    CLEAN_LISTINGS,
    CLEANING_LOG,
    LOCALITIES,
    TEXT,
    make_schema,
)
from fairlease.session import run_concurrently
from fairlease.sources import files
from fairlease.sources.scratch import scratch_scope
from fairlease.sources.table_sets import TableSet
from fairlease.sources.tables import (
    read_checked,
    read_checked_inputs,
    read_partitions,
    read_table,
    replace_partitions,
    replace_table,
)

_CLEANING = TableSet("clean")
_BY_CITY = TableSet("clean-by-city")
_REFRESH = TableSet("refresh-metro")
# Marker file in the clean directory that tracks the progress of the latest metro distance refresh.
_REFRESH_STEP = "_metro_refresh_step"


class CleanTables(NamedTuple):
    """Cleaning outputs, each stored in a subdirectory named after its field.

    ``profiles`` is the locality table with the medians that the model needs for leave-one-out rates.
    """

    listings: DataFrame
    localities: DataFrame
    profiles: DataFrame
    log: DataFrame


class CityTables(NamedTuple):
    """Clean listings and localities, partitioned by city."""

    listings: DataFrame
    localities: DataFrame


def clean(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    merge_spellings: bool = False,
) -> CleanTables:
    """Write the clean listings, the locality table and the cleaning log, treating all cities as one market.

    If ``merge_spellings`` is set, misspelled and abbreviated localities are first mapped to their canonical names.
    """
    raw, stations = read_checked_inputs(
        spark, input_dir, "raw_listings", "metro_stations"
    )
    return write_clean_tables(raw, stations, output_dir, rules, merge_spellings)


def write_clean_tables(
    raw: DataFrame,
    stations: DataFrame,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    merge_spellings: bool = False,
) -> CleanTables:
    """Run the ``clean`` job on the given raw listing and station DataFrames."""

    def write_listings_and_localities() -> tuple[DataFrame, ...]:
        cleaned = cleaning.clean_listings(raw, stations, None, rules, floor_fills)
        if merge_spellings:
            cleaned = spellings.with_canonical_locality(
                cleaned, spellings.merge_spellings(raw)
            )
        listings = replace_table(cleaned, f"{output_dir}/listings")
        return listings, *_write_localities(listings, output_dir)

    with scratch_scope(raw.sparkSession):
        floor_fills = cleaning.compute_floor_fills(raw, rules=rules)
        with _CLEANING.rewriting(raw.sparkSession, output_dir):
            files.write_note(raw.sparkSession, f"{output_dir}/{_REFRESH_STEP}", "none")
            tables, log = run_concurrently(
                raw.sparkSession,
                write_listings_and_localities,
                lambda: replace_table(
                    cleaning.cleaning_log(raw, rules, floor_fills), f"{output_dir}/log"
                ),
            )
    return CleanTables(*tables, log)


def read_clean_tables(spark: SparkSession, clean_dir: str) -> CleanTables:
    """Read the outputs of ``clean``. Raise if an interrupted job may have left them inconsistent."""
    _CLEANING.require_finished(spark, clean_dir)
    if files.read_small_text_file(spark, f"{clean_dir}/{_REFRESH_STEP}") == "replacing":
        raise _REFRESH.unfinished(clean_dir)
    return CleanTables(
        *run_concurrently(
            spark,
            lambda: read_checked(spark, f"{clean_dir}/listings", CLEAN_LISTINGS),
            lambda: read_checked(spark, f"{clean_dir}/localities", LOCALITIES),
            lambda: read_checked(spark, f"{clean_dir}/profiles", PROFILES),
            lambda: read_checked(spark, f"{clean_dir}/log", CLEANING_LOG),
        )
    )


def rebuild_localities(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild only the locality table, directly from the raw listings."""
    raw, stations = read_checked_inputs(
        spark, input_dir, "raw_listings", "metro_stations"
    )
    listings = with_metro_km(cleaning.filter_and_normalize(raw, rules), stations)
    with scratch_scope(spark):
        return replace_table(build_localities(listings), f"{output_dir}/localities")


def quarantine(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the full raw record of each listing rejected by cleaning, along with the first rule it failed."""
    (raw,) = read_checked_inputs(spark, input_dir, "raw_listings")
    return replace_table(
        cleaning.rejected_listings(raw, rules), f"{output_dir}/rejected"
    )


def clean_by_city(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    city: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> CityTables:
    """Clean and tier each city as a separate market. If ``city`` is set, overwrite only its partitions."""
    raw, stations = read_city_inputs(spark, input_dir, city)
    cleaned = cleaning.clean_listings(raw, stations, "city", rules)
    with _BY_CITY.rewriting(spark, output_dir, city):
        listings = replace_partitions(cleaned, f"{output_dir}/listings", "city", city)
        localities = replace_partitions(
            build_localities(listings, ["city"]),
            f"{output_dir}/localities",
            "city",
            city,
        )
    return CityTables(listings, localities)


def read_city_tables(
    spark: SparkSession, clean_dir: str, city: str | None = None
) -> CityTables:
    """Read the ``clean_by_city`` outputs for one or all cities. Raise if an interrupted job left them inconsistent."""
    _BY_CITY.require_finished(spark, clean_dir, city)
    return CityTables(
        read_partitions(spark, f"{clean_dir}/listings", CLEAN_LISTINGS, "city", city),
        read_partitions(
            spark,
            f"{clean_dir}/localities",
            make_schema(make_schema(city=TEXT), LOCALITIES),
            "city",
            city,
        ),
    )


def read_city_inputs(
    spark: SparkSession, input_dir: str, city: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the raw listings for one or all cities, and the stations with ``city`` looked up by slug."""
    raw, stations, cities = read_checked_inputs(
        spark, input_dir, "raw_listings", "metro_stations", "cities"
    )
    city_listings = raw if city is None else raw.filter(col("city") == city)
    return city_listings, lookup(stations, cities, ["city_slug"], "inner")


def refresh_metro_distance(
    spark: SparkSession, input_dir: str, clean_dir: str
) -> DataFrame:
    """Recompute metro distances from a newer map extract and update the clean listing and locality tables.

    Returns each listing's old and new distance. The updated rows are written to a staging table before
    the overwrite, so an interrupted run loses no data: the next run recovers from the staged rows.
    """
    elements, cities = read_checked_inputs(
        spark, input_dir, "osm_elements", "transit_cities"
    )
    listings_path = f"{clean_dir}/listings"
    staging_path = f"{clean_dir}/metro_refresh"
    marker_path = f"{clean_dir}/{_REFRESH_STEP}"

    def overwrite_tables(refreshed: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: replace_table(
                refreshed.select(CLEAN_LISTINGS.names), listings_path
            ),
            lambda: _write_localities(refreshed, clean_dir),
        )

    _CLEANING.require_finished(spark, clean_dir)
    if files.read_small_text_file(spark, marker_path) == "replacing":
        overwrite_tables(read_table(spark, staging_path, CLEAN_LISTINGS))
    files.write_note(spark, marker_path, "measuring")

    listings = read_checked(spark, listings_path, CLEAN_LISTINGS).withColumnRenamed(
        "metro_km", "old_metro_km"
    )
    stations = transit.to_station_table(transit.build_stations(elements, cities))
    refreshed = replace_table(with_metro_km(listings, stations), staging_path)

    files.write_note(spark, marker_path, "replacing")
    overwrite_tables(refreshed)
    files.write_note(spark, marker_path, "done")
    return refreshed.selectExpr(
        "listing_id",
        "old_metro_km",
        "metro_km as new_metro_km",
        "not old_metro_km <=> metro_km as changed",
    )


def _write_localities(listings: DataFrame, clean_dir: str) -> list[DataFrame]:
    """Write the locality and profile tables, computing the listing value counts only once."""
    with scratch_scope(listings.sparkSession):
        profiles = profile_localities(listings)
        return run_concurrently(
            listings.sparkSession,
            lambda: replace_table(
                profiles.select(LOCALITIES.names), f"{clean_dir}/localities"
            ),
            lambda: replace_table(
                profiles.select(PROFILES.names), f"{clean_dir}/profiles"
            ),
        )
