"""Jobs that deduplicate listings into flats and assign localities to wards."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fairlease.operators import localities, matching, register, spellings
from fairlease.operators.cleaning import filter_and_normalize
from fairlease.operators.proximity import with_metro_km
from fairlease.schemas import FLATS
from fairlease.session import run_concurrently
from fairlease.sources.scratch import materialize, scratch_scope
from fairlease.sources.tables import (
    read_checked_inputs,
    replace_table,
    ensure_parallelism,
)
from fairlease.sources.versions import VersionedTables


class FlatRegister(NamedTuple):
    """The flat register, its listing-to-flat and canonical spelling mappings, and locality aggregates over flats."""

    flats: DataFrame
    listing_flats: DataFrame
    spellings: DataFrame
    localities: DataFrame


def build_flat_register(
    spark: SparkSession, input_dir: str, output_dir: str
) -> FlatRegister:
    """Deduplicate listings across portals into one current record per flat, including its best offer.

    Localities use their canonical spelling and are tiered on distinct flats, so duplicate listings count only
    once. The four outputs are published atomically as one version, so an interrupted run replaces none of them.
    """
    raw, stations = read_checked_inputs(
        spark, input_dir, "raw_listings", "metro_stations"
    )
    with scratch_scope(spark):
        listing_flats, canonical_mapping = run_concurrently(
            spark,
            lambda: materialize(
                matching.match_flats(raw).select("listing_id", "flat_id"),
                "listing_flats",
            ),
            lambda: materialize(spellings.merge_spellings(raw), "spellings"),
        )
        listings = spellings.with_canonical_locality(
            filter_and_normalize(raw), canonical_mapping
        ).join(listing_flats, "listing_id")
        flats = materialize(
            with_metro_km(register.get_latest_flat_records(listings), stations), "flats"
        )
        locality_stats = localities.build_localities(flats)
        tiered_flats = localities.with_locality(flats, locality_stats, "tier").select(
            FLATS.names
        )
        outputs = FlatRegister(
            tiered_flats, listing_flats, canonical_mapping, locality_stats
        )._asdict()
        return FlatRegister(**VersionedTables(spark, output_dir).replace(outputs))


def read_flat_register(
    spark: SparkSession, register_dir: str, version: str | None = None
) -> FlatRegister:
    """Read the current outputs of ``build_flat_register``, or a specific ``version`` by number."""
    return FlatRegister(
        *VersionedTables(spark, register_dir).read_as_stored(
            FlatRegister._fields, version
        )
    )


def assign_zones(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the locality table with each locality's ward and flood exposure, where they can be determined from its listings."""
    raw, wards, risks = read_checked_inputs(
        spark, input_dir, "raw_listings", "wards", "ward_risk"
    )
    with scratch_scope(spark):
        listings = filter_and_normalize(ensure_parallelism(raw, "listing_id")).select(
            "locality", "rent_per_sqft", "lat", "lng"
        )
        listings = materialize(listings, "listings")
        tiers = localities.profile_localities(
            listings, localities.RATE_MEASURES
        ).select("locality", "n_listings", "tier")
        return replace_table(
            register.with_locality_zones(listings, tiers, wards, risks),
            f"{output_dir}/locality_zones",
        )
