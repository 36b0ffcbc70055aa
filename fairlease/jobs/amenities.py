"""Jobs that train a rent model with amenity features from stored pages and use it to score listings."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1

from fairlease.jobs.model import load_model
from fairlease.operators import amenity_model, extraction
from fairlease.operators.cleaning import filter_and_normalize
from fairlease.operators.floors import floor_bands
from fairlease.operators.regression import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from fairlease.sources.scratch import materialize, scratch_scope
from fairlease.sources.tables import (
    read_checked_inputs,
    replace_table,
    ensure_parallelism,
)
from fairlease.sources.versions import VersionedTables

# Use a subdirectory of the model directory so the amenity model never overwrites the base model.
_FOLDER = "amenities"
_AMENITY_FEATURES = (amenity_model.AGE, *amenity_model.AMENITIES, "floor_band")


class AmenityModelTables(NamedTuple):
    """Tables in one model version: the model, its training features and its five-fold cross-validation metrics."""

    terms: DataFrame
    localities: DataFrame
    features: DataFrame
    accuracy: DataFrame


def train(spark: SparkSession, input_dir: str, model_dir: str) -> AmenityModelTables:
    """Train a rent model on stored pages, adding building age, lift, parking, balcony and floor band as features.

    The model, its feature table and its accuracy with and without the extra features are published as one
    version, replacing the previous one.
    """
    pages, cities, stations = read_checked_inputs(
        spark, input_dir, "listing_pages", "cities", "metro_stations"
    )
    with scratch_scope(spark):
        result = amenity_model.study_amenities(
            _listings_with_descriptions(pages, cities), stations
        )
        features = result.features.selectExpr(
            "listing_id as url",
            *NUMERIC_FEATURES,
            *CATEGORICAL_FEATURES,
            *_AMENITY_FEATURES,
            LABEL,
        )
        tables = AmenityModelTables(
            result.model.terms, result.model.localities, features, result.accuracy
        )
        return AmenityModelTables(
            **VersionedTables(spark, f"{model_dir}/{_FOLDER}").replace(tables._asdict())
        )


def price_pages(
    spark: SparkSession, input_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Write rent predictions from the saved amenity model for every valid listing in the stored pages."""
    pages, cities, stations = read_checked_inputs(
        spark, input_dir, "listing_pages", "cities", "metro_stations"
    )
    model = load_model(spark, f"{model_dir}/{_FOLDER}")
    with scratch_scope(spark):
        raw = _listings_with_descriptions(pages, cities)
        listings = filter_and_normalize(raw).join(
            floor_bands(raw).select("listing_id", "floor_band"), "listing_id"
        )
        predictions = amenity_model.price(model, listings, stations).withColumn(
            "predicted_rent", expm1("predicted_log")
        )
        return replace_table(
            predictions.select("url", *_AMENITY_FEATURES, "price", "predicted_rent"),
            f"{output_dir}/amenity_prices",
        )


def _listings_with_descriptions(pages: DataFrame, cities: DataFrame) -> DataFrame:
    """Extract listings and their amenities, using the URL as the ID to keep fold assignment stable across crawls."""
    listings = extraction.extract_listings(
        ensure_parallelism(pages), cities, described=True
    )
    enriched = extraction.with_amenities(
        ensure_parallelism(materialize(listings, "extracted"), "url")
    )
    return materialize(enriched.withColumn("listing_id", col("url")), "described")
