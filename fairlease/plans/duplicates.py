"""Deduplication and entity resolution queries for listings, flats and localities."""

from pyspark.sql import DataFrame, SparkSession

from fairlease.jobs import register
from fairlease.operators import dedupe, matching, spellings
from fairlease.sources.scratch import scratch_path
from fairlease.sources.tables import read_input


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by URL, or by coordinates and price if the URL is missing, keeping the first record."""
    return dedupe.deduplicate_listings(read_input(spark, data_dir, "raw_listings"))


def same_flat_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings of the same flat across price and URL changes."""
    return matching.same_flat_clusters(read_input(spark, data_dir, "raw_listings"))


def match_flats_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match flats across sources, tolerating small differences in coordinates, area, price and spelling."""
    return matching.match_flats(read_input(spark, data_dir, "raw_listings"))


def merge_locality_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each locality spelling to its canonical name, with the rule that matched it."""
    return spellings.merge_spellings(read_input(spark, data_dir, "raw_listings"))


def build_flat_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consolidation job and return one current record per flat.

    Each record includes the flat's best offer and its locality's tier, computed over deduplicated flats.
    """
    return register.build_flat_register(
        spark, data_dir, scratch_path(spark, "register")
    ).flats
