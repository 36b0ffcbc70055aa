"""Queries that build, explain and validate the rent model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import least, lit, unwrap_udt

from fairlease.jobs import amenities, retraining
from fairlease.jobs import model as model_jobs
from fairlease.operators import decisions, regression, validation
from fairlease.operators.cleaning import filter_and_normalize
from fairlease.operators.features import (
    TrainingSet,
    prepare_model_listings,
    training_set_from_raw,
)
from fairlease.plans.cleaning import prepare_cleaned_dir
from fairlease.sources.scratch import scratch_path
from fairlease.sources.tables import read_input


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six numeric features, two categorical features and log-rent label, with missing values imputed."""
    features = load_training_set(spark, data_dir).features
    return features.select(
        "listing_id",
        *regression.NUMERIC_FEATURES,
        *regression.CATEGORICAL_FEATURES,
        regression.LABEL
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design matrix: standardised numeric features, and one-hot encoded furnishing and tier."""
    return regression.design_matrix(load_training_set(spark, data_dir).features)


def encode_sparse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design matrix as MLlib sparse vectors, unpacked into ``size``, ``indices`` and ``values``."""
    encoded = regression.sparse_design_matrix(
        load_training_set(spark, data_dir).features
    ).rows
    vectors = encoded.withColumn("vector", unwrap_udt("features"))
    return vectors.select(
        "listing_id", "vector.size", "vector.indices", "vector.values"
    )


def train_rent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning and training jobs and return the saved model's coefficients and scaling parameters."""
    model = model_jobs.train(
        spark, prepare_cleaned_dir(spark, data_dir), scratch_path(spark, "model")
    )
    return model.terms.select("feature", "mean", "scale", "coef_log")


def train_amenity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the amenity job and return the saved coefficients and in-sample R-squared with and without amenities."""
    model = amenities.train(spark, data_dir, scratch_path(spark, "model"))
    metrics_by_spec = {row.spec: row for row in model.accuracy.collect()}
    r2, base_r2 = (
        lit(metrics_by_spec[spec].in_sample_r2).cast("double")
        for spec in ("with_amenities", "base")
    )
    return model.terms.select(
        "feature",
        "mean",
        "scale",
        "coef_log",
        lit(metrics_by_spec["base"].n_listings).cast("long").alias("n_listings"),
        r2.alias("in_sample_r2"),
        # If the amenity features explain no variance, rounding error must not make the base model look better.
        least(base_r2, r2).alias("base_r2"),
    )


def retrain_model_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a model version per month and return its fit metrics and the previous version's accuracy on that month."""
    return retraining.retrain_monthly(
        spark, data_dir, scratch_path(spark, "monthly_models")
    )


def city_rent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a separate rent model for each city and return their coefficients."""
    models = model_jobs.train_by_city(
        spark, data_dir, scratch_path(spark, "city_models")
    )
    return models.terms.select(
        "city", "feature", "n_listings", "mean", "scale", "coef_log"
    )


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their effect on rent, largest first."""
    return decisions.price_drivers(
        regression.fit(load_training_set(spark, data_dir).features).terms()
    )


def top_price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten strongest price drivers, ordered for the dashboard's bar chart."""
    return decisions.strongest_drivers(price_drivers(spark, data_dir))


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign listings to the five shuffled, deterministic folds shared by all validation queries."""
    return validation.with_fold(
        filter_and_normalize(read_input(spark, data_dir, "raw_listings"))
    ).select("listing_id", "fold")


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold accuracy metrics, with the mean and spread that form the model's uncertainty band."""
    return validation.fold_metrics(
        validation.cross_validate(load_training_set(spark, data_dir).features)
    )


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pooled out-of-fold accuracy with in-sample accuracy."""
    return validation.model_metrics(
        validation.cross_validate(load_training_set(spark, data_dir).features)
    )


def kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight model and dataset KPIs."""
    training_set = load_training_set(spark, data_dir)
    return validation.kpi_table(
        validation.cross_validate(training_set.features), training_set.market.localities
    )


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a feature ablation: repeat the same validation with one feature changed at a time."""
    return validation.compare_feature_sets(load_training_set(spark, data_dir).features)


def leak_free_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict rents with tiers, locality medians and imputed values computed from the training folds only."""
    return validation.leak_free_predictions(
        prepare_model_listings(*_read_inputs(spark, data_dir))
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validated accuracy and its spread across folds for increasing training set sizes."""
    return validation.learning_curve(
        prepare_model_listings(*_read_inputs(spark, data_dir))
    )


def load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Build the training set from all clean listings, treating all cities as one market."""
    return training_set_from_raw(*_read_inputs(spark, data_dir))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "raw_listings"), read_input(
        spark, data_dir, "metro_stations"
    )
