"""Monthly retraining job that versions each model and reports its error on the next month's listings."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType

from fairlease.jobs.model import load_model, save_model
from fairlease.operators import regression, scoring
from fairlease.operators.cleaning import filter_and_normalize
from fairlease.operators.features import training_set_from_raw
from fairlease.operators.scoring import RentModel
from fairlease.schemas import DOUBLE, LONG, make_schema
from fairlease.session import run_concurrently
from fairlease.sources.scratch import scratch_scope
from fairlease.sources.tables import read_checked_inputs, create_small_df
from fairlease.sources.versions import VersionedTables

log = logging.getLogger(__name__)

MONTH_REPORT = make_schema(
    model_month=DateType(),
    n_train=LONG,
    in_sample_r2=DOUBLE,
    n_new=LONG,
    n_unknown_locality=LONG,
    mae_rupees=DOUBLE,
    rmse_rupees=DOUBLE,
)


def retrain_monthly(spark: SparkSession, input_dir: str, model_dir: str) -> DataFrame:
    """Publish a model version for every month that has clean listings and no version yet.

    Each version is labelled by month (e.g. 2025-01) and trained on all listings scraped up to the end of that month.
    Its report evaluates the previous version on that month's listings. Published months are never retrained, so run
    the job only once a month is complete. A restored version stays current until another month is trained.
    Returns the reports for all months.
    """
    raw, stations = read_checked_inputs(
        spark, input_dir, "raw_listings", "metro_stations"
    )
    store = VersionedTables(spark, model_dir)
    months = sorted(
        row[0]
        for row in filter_and_normalize(raw)
        .select(_scrape_month())
        .distinct()
        .collect()
    )
    published_labels = {version.label for version in store.history()}
    for prev_month, month in zip([None, *months], months):
        if _month_label(month) not in published_labels:
            log.info("Training the model of %s", _month_label(month))
            with scratch_scope(spark):
                prev_model = (
                    load_model(spark, model_dir, version=_month_label(prev_month))
                    if prev_month
                    else None
                )
                _publish_month(raw, stations, month, prev_model, model_dir)
    if not months:
        return create_small_df(spark, [], MONTH_REPORT)
    *history, current = store.history()
    latest_by_label = {version.label: version for version in [*history, current]}
    versions = [latest_by_label[_month_label(month)] for month in months]
    was_restored = any(version.name == current.name for version in history)
    if current in versions[:-1] and not was_restored:
        # Late-arriving rows backfilled an earlier month, whose model must not become the current version.
        store.publish(versions[-1])
    return spark.read.schema(MONTH_REPORT).parquet(
        *[store.path(version, "report") for version in versions]
    )


def _publish_month(
    raw: DataFrame,
    stations: DataFrame,
    month: date,
    prev_model: RentModel | None,
    model_dir: str,
) -> None:
    def fit() -> tuple[RentModel, int, float | None]:
        training = training_set_from_raw(raw.filter(_scrape_month() <= month), stations)
        models = regression.fit(training.features)
        return (
            scoring.build_rent_model(models.terms(), training.market),
            models[0].n_rows,
            models[0].r2,
        )

    def evaluate_prev_model() -> tuple:
        new_listings = filter_and_normalize(raw.filter(_scrape_month() == month))
        if prev_model is None:
            return new_listings.count(), None, None, None
        residuals = prev_model.price(new_listings, stations).selectExpr(
            "n_listings", "price - expm1(predicted_log) as miss"
        )
        metric_exprs = (
            "count(*)",
            "count_if(n_listings = 0)",
            "avg(abs(miss))",
            "sqrt(avg(miss * miss))",
        )
        return residuals.selectExpr(*metric_exprs).first()

    (model, *train_metrics), eval_metrics = run_concurrently(
        raw.sparkSession, fit, evaluate_prev_model
    )
    report = create_small_df(
        raw.sparkSession, [(month, *train_metrics, *eval_metrics)], MONTH_REPORT
    )
    save_model(model, model_dir, _month_label(month), report=report)


def _scrape_month() -> Column:
    return expr("trunc(date(scraped_at), 'month')")


def _month_label(month: date) -> str:
    return month.isoformat()[:7]
