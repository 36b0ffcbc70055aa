"""Jobs that train and save the rent model and use it to score listings.

Model directories are versioned (see ``sources.versions``), so scoring never mixes tables from different training runs.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairlease.jobs.cleaning import CleanTables, read_city_inputs, read_clean_tables
from fairlease.operators import extraction, scoring
from fairlease.operators.dedupe import find_new_listings
from fairlease.operators.features import (
    TrainingSet,
    build_training_set,
    training_set_from_raw,
)
from fairlease.operators.joins import materialize_aggregate
from fairlease.operators.scoring import RentModel
from fairlease.schemas import MODEL_LOCALITIES, MODEL_TERMS, TEXT, make_schema
from fairlease.sources.scratch import materialize, scratch_scope
from fairlease.sources.tables import (
    InputError,
    read_checked_inputs,
    replace_table,
    ensure_parallelism,
)
from fairlease.sources.versions import VersionedTables

_ALL_CITIES = "cities"
_PRICING_COLUMNS = (
    "url",
    "locality",
    "tier",
    "bhk",
    "actual_rent",
    "predicted_rent",
    "pricing_flag",
)


def train(spark: SparkSession, clean_dir: str, model_dir: str) -> RentModel:
    """Train the rent model on the stored clean tables and publish it as the current version."""
    with scratch_scope(spark):
        return save_model(
            scoring.train(load_training_set(read_clean_tables(spark, clean_dir))),
            model_dir,
        )


def train_by_city(
    spark: SparkSession, input_dir: str, model_dir: str, city: str | None = None
) -> RentModel:
    """Train and save one model per city from the raw listings. If ``city`` is set, replace only its model."""
    models = scoring.train_per_market(
        training_set_from_raw(*read_city_inputs(spark, input_dir, city), "city")
    )
    # Sort by city to enable data skipping when loading a single city's model.
    sorted_models = RentModel(
        *(
            table.sortWithinPartitions("city")
            for table in (models.terms, models.localities)
        )
    )
    return save_model(
        sorted_models, model_dir, _ALL_CITIES if city is None else _city_label(city)
    )


def load_training_set(tables: CleanTables) -> TrainingSet:
    """Build the training set from the clean tables, using the floor imputation value from the cleaning log."""
    floor_fills = tables.log.filter("step = 'floor'").selectExpr(
        "fill_value as floor_fill"
    )
    return build_training_set(
        tables.listings, tables.profiles, materialize_aggregate(floor_fills, ())
    )


def save_model(
    model: RentModel, model_dir: str, label: str = "", **extra_tables: DataFrame
) -> RentModel:
    """Publish the two model tables needed for scoring, plus any ``extra_tables``, as one version."""
    tables = {"terms": model.terms, "localities": model.localities, **extra_tables}
    published = VersionedTables(model.terms.sparkSession, model_dir).replace(
        tables, label
    )
    return RentModel(published["terms"], published["localities"])


def load_model(
    spark: SparkSession,
    model_dir: str,
    city: str | None = None,
    version: str | None = None,
) -> RentModel:
    """Load the current model, or a ``version`` by number or label. Pass ``city`` for models from ``train_by_city``."""
    store = VersionedTables(spark, model_dir)
    if city is None:
        resolved_version = store.find(*filter(None, [version]))
        return RentModel(
            *store.read_together(
                resolved_version, terms=MODEL_TERMS, localities=MODEL_LOCALITIES
            )
        )
    resolved_version = (
        store.find(version) if version else store.find(_ALL_CITIES, _city_label(city))
    )
    schemas = {
        "terms": make_schema(MODEL_TERMS, city=TEXT),
        "localities": make_schema(MODEL_LOCALITIES, city=TEXT),
    }
    city_tables = [
        table.filter(col("city") == city).drop("city")
        for table in store.read_together(resolved_version, **schemas)
    ]
    if city_tables[0].isEmpty():
        raise InputError(f"In {model_dir}, the model of {city} is missing.")
    return RentModel(*city_tables)


def restore_model(spark: SparkSession, model_dir: str, version: str) -> RentModel:
    """Roll back to an earlier model version, identified by number or label. No data is copied."""
    store = VersionedTables(spark, model_dir)
    target_version = store.find(version)
    restored = RentModel(
        *store.read_together(
            target_version, terms=MODEL_TERMS, localities=MODEL_LOCALITIES
        )
    )
    store.publish(target_version)
    return restored


def estimate_unpriced(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str,
    version: str | None = None,
) -> DataFrame:
    """Write a fair rent estimate from the saved model for every raw listing with no price."""
    raw, stations = read_checked_inputs(
        spark, input_dir, "raw_listings", "metro_stations"
    )
    estimates = scoring.estimate_unpriced(
        raw, stations, load_model(spark, model_dir, version=version)
    )
    return replace_table(estimates, f"{output_dir}/estimates")


def judge_crawl(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str,
    version: str | None = None,
) -> DataFrame:
    """Write the saved model's predictions and pricing flags for crawled listings whose URL is not in the raw listings."""
    pages, cities, raw, stations = read_checked_inputs(
        spark, input_dir, "listing_pages", "cities", "raw_listings", "metro_stations"
    )
    model = load_model(spark, model_dir, version=version)
    crawled_listings = materialize(
        extraction.extract_listings(ensure_parallelism(pages), cities), "crawl"
    )
    predictions = scoring.score_new_listings(
        find_new_listings(crawled_listings, raw), stations, model, _PRICING_COLUMNS
    )
    return replace_table(predictions, f"{output_dir}/verdicts")


def _city_label(city: str) -> str:
    return f"city-{hashlib.sha256(city.encode()).hexdigest()[:32]}"
