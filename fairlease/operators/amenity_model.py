"""A rent model extended with building age, lift, parking, balcony and floor band features.

The added categorical features have a few fixed levels, so they are one-hot encoded into the same least-squares sums.
A single pass over the listings then fits the per-fold and full-data models, with and without the added features.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from fairlease.operators import scoring, validation
from fairlease.operators.features import MarketStats, training_set_from_raw
from fairlease.operators.floors import floor_bands
from fairlease.operators.market import UNKNOWN
from fairlease.operators.quantiles import exact_medians
from fairlease.operators.regression import (
    INDICATOR_FEATURES,
    NUMERIC_FEATURES,
    ModelSet,
)
from fairlease.operators.scoring import RentModel
from fairlease.session import run_concurrently
from fairlease.sources.scratch import materialize

AGE = "building_age_years"
AMENITIES = ("lift", "parking", "balcony")
FEATURE_SETS = {
    "base": NUMERIC_FEATURES,
    "with_amenities": (*NUMERIC_FEATURES, AGE, *INDICATOR_FEATURES),
}


@dataclass(frozen=True)
class AmenityStudy:
    """Per-listing ``features``, the ``model`` fitted on all rows, and the ``accuracy`` of both ``FEATURE_SETS``."""

    features: DataFrame
    model: RentModel
    accuracy: DataFrame


def study_amenities(raw: DataFrame, stations: DataFrame) -> AmenityStudy:
    """Clean raw listings with the ``extraction.with_amenities`` columns, then fit and cross-validate the models.

    Both feature sets use the same five folds. Missing building ages are imputed with the median of the clean listings.
    """
    training, bands = run_concurrently(
        raw.sparkSession,
        lambda: training_set_from_raw(raw, stations),
        lambda: floor_bands(raw).select("listing_id", "floor_band"),
    )
    amenities = raw.select("listing_id", AGE, *[f"has_{name}" for name in AMENITIES])
    enriched = materialize(
        training.features.join(amenities, "listing_id").join(bands, "listing_id"),
        "described",
    )
    age_fill = (
        exact_medians(enriched.selectExpr(f"double({AGE}) as age"), (), ["age"])
        .first()
        .age
        or 0.0
    )
    features = _with_amenity_levels(enriched, age_fill)

    features_with_folds = validation.with_fold(_with_one_hot_flags(features))
    models = validation.fit_feature_sets(features_with_folds, FEATURE_SETS)
    model = _with_age_fill(models["with_amenities"], training.market, age_fill)
    return AmenityStudy(
        features, model, validation.score_feature_sets(features_with_folds, models)
    )


def price(model: RentModel, flats: DataFrame, stations: DataFrame) -> DataFrame:
    """Price flats with a model from ``study_amenities``. The flats need the amenity columns and a ``floor_band``."""
    age_term = model.terms.filter(col("feature") == AGE).first()
    return model.price(
        _with_one_hot_flags(
            _with_amenity_levels(flats, age_term.fill if age_term else 0.0)
        ),
        stations,
    ).drop(*INDICATOR_FEATURES)


def _with_amenity_levels(flats: DataFrame, age_fill: float) -> DataFrame:
    level_sql = (
        "case has_{} when true then 'yes' when false then 'no' else '{}' end".format
    )
    levels = {name: expr(level_sql(name, UNKNOWN)) for name in AMENITIES}
    return flats.withColumns(levels | {AGE: coalesce(AGE, lit(age_fill))})


def _with_one_hot_flags(features: DataFrame) -> DataFrame:
    return features.withColumns(
        {
            flag: (col(name) == level).cast("int")
            for flag, (name, level) in INDICATOR_FEATURES.items()
        }
    )


def _with_age_fill(models: ModelSet, market: MarketStats, age_fill: float) -> RentModel:
    model = scoring.build_rent_model(models.terms(validation.FOLDS), market)
    fill = when(col("variable") == AGE, age_fill).otherwise(col("fill"))
    return RentModel(model.terms.withColumn("fill", fill), model.localities)
