"""Queries that compare asking rents with model predictions and feed the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from fairlease.jobs import model as model_jobs
from fairlease.jobs import reporting, workflows
from fairlease.operators import comparables, decisions, regression, scoring, validation
from fairlease.plans.cleaning import prepare_cleaned_dir
from fairlease.plans.model import kpi_table, load_training_set
from fairlease.sources.scratch import scratch_path
from fairlease.sources.tables import read_input


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's out-of-fold rent prediction and its error in rupees."""
    return decisions.prediction_table(_compute_decisions(spark, data_dir))


def pricing_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning and decision jobs, flagging each listing as above, below or in line with its predicted rent."""
    return reporting.export_decisions(
        spark, prepare_cleaned_dir(spark, data_dir), scratch_path(spark, "exports")
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five listings with the largest absolute prediction error in rupees."""
    return decisions.worst_predictions(_compute_decisions(spark, data_dir))


def verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings priced above, below and in line with their predicted rent."""
    return decisions.verdict_counts(_compute_decisions(spark, data_dir))


def triage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each listing to automatic approval, review, advice or manual pricing."""
    return decisions.triage_table(_compute_decisions(spark, data_dir))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest comparables and a suggested rent for each flat that needs manual pricing."""
    return comparables.comparables_for_manual_pricing(
        read_input(spark, data_dir, "raw_listings")
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down prediction error by flat size and by the locality's listing count."""
    return decisions.error_by_segment(_compute_decisions(spark, data_dir))


def mispricing_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count over- and underpriced listings per map grid cell."""
    return decisions.mispricing_map(_compute_decisions(spark, data_dir))


def mispricing_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected map regions that tend to be over- or underpriced, using a model fitted on all listings."""
    features = load_training_set(spark, data_dir).features
    flagged_listings = decisions.judge(
        regression.with_prediction(features, regression.fit(features))
    )
    return decisions.mispricing_hotspots(decisions.mispricing_map(flagged_listings))


def score_unpriced_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then estimate a fair rent for listings with no price."""
    return model_jobs.estimate_unpriced(
        spark,
        data_dir,
        prepare_model_dir(spark, data_dir),
        scratch_path(spark, "scores"),
    )


def score_new_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then score the unseen listings from the crawled pages."""
    return model_jobs.judge_crawl(
        spark,
        data_dir,
        prepare_model_dir(spark, data_dir),
        scratch_path(spark, "scores"),
    )


def dashboard_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four dashboard tiles: accuracy, typical error, listings priced and localities with few listings."""
    return decisions.dashboard_tiles(kpi_table(spark, data_dir))


def build_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning, decision export and dashboard jobs and return the predicted-versus-actual table."""
    export_dir = scratch_path(spark, "exports")
    reporting.export_decisions(spark, prepare_cleaned_dir(spark, data_dir), export_dir)
    return reporting.build_dashboard(
        spark, export_dir, scratch_path(spark, "dashboard")
    ).predicted_vs_actual


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from raw listings to dashboard tables and return row counts for the published outputs."""
    work_dir = scratch_path(spark, "all_stages")
    workflows.run_all(spark, data_dir, work_dir)
    return workflows.count_published_outputs(spark, work_dir)


def prepare_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Train a model from the raw listings, save it to a scratch directory for downstream jobs and return the path."""
    model_dir = scratch_path(spark, "model")
    model_jobs.save_model(scoring.train(load_training_set(spark, data_dir)), model_dir)
    return model_dir


def _compute_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.judge(
        validation.cross_validate(load_training_set(spark, data_dir).features).scored
    )
