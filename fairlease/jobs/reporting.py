"""Jobs that export the model's pricing decisions and build the dashboard tables."""

from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fairlease.jobs.cleaning import read_clean_tables
from fairlease.jobs.model import load_training_set
from fairlease.operators import decisions, market, validation
from fairlease.operators.decisions import DEFAULT_POLICY, PricingPolicy
from fairlease.schemas import DECISIONS, KPIS, LOCALITY_RANKING, PRICE_DRIVERS
from fairlease.session import run_concurrently
from fairlease.sources import catalog
from fairlease.sources.csv_files import read_csv, write_csv
from fairlease.sources.scratch import materialize, scratch_scope
from fairlease.sources.table_sets import TableSet
from fairlease.sources.versions import VersionedTables

EXPORTS = {
    "decisions": DECISIONS,
    "locality_ranking": LOCALITY_RANKING,
    "price_drivers": PRICE_DRIVERS,
    "kpis": KPIS,
}

_DECISION_TABLES = TableSet("decide")
_VERSION_POINTER = "dashboard_version"


class Dashboard(NamedTuple):
    """The tables used by the dashboard."""

    all_listings: DataFrame
    predicted_vs_actual: DataFrame
    tiles: DataFrame
    top_localities: DataFrame
    top_price_drivers: DataFrame


def export_decisions(
    spark: SparkSession,
    clean_dir: str,
    export_dir: str,
    policy: PricingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Score every clean listing out of fold and export the pricing decisions and supporting tables as CSV.

    The five exports are decisions, predictions, locality_ranking, price_drivers and kpis. They share a
    single cross-validation run. Returns the decisions.
    """
    tables = read_clean_tables(spark, clean_dir)
    cv_result = validation.cross_validate(load_training_set(tables).features)
    # Materialize so the listings are joined and scored once; each export then reads only the columns it needs.
    cv_result = replace(cv_result, scored=materialize(cv_result.scored, "scored"))
    classified_listings = decisions.judge(cv_result.scored, policy)
    export_builders = {
        "decisions": lambda: decisions.decision_table(classified_listings),
        "predictions": lambda: decisions.prediction_table(classified_listings),
        "locality_ranking": lambda: market.locality_ranking(tables.localities),
        "price_drivers": lambda: decisions.price_drivers(cv_result.terms),
        "kpis": lambda: validation.kpi_table(cv_result, tables.localities).coalesce(1),
    }

    def write_export(name: str) -> None:
        write_csv(export_builders[name](), f"{export_dir}/{name}")

    with _DECISION_TABLES.rewriting(spark, export_dir):
        run_concurrently(
            spark, *[partial(write_export, name) for name in export_builders]
        )
    return decisions.decision_table(classified_listings)


def read_export(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """Read one of the ``EXPORTS`` from a completed ``export_decisions`` run."""
    _DECISION_TABLES.require_finished(spark, export_dir)
    return read_csv(spark, f"{export_dir}/{name}", EXPORTS[name])


def build_dashboard(
    spark: SparkSession, export_dir: str, output_dir: str, database: str | None = None
) -> Dashboard:
    """Build the dashboard's KPI tiles, rankings, predicted-vs-actual chart data and drill-down table from the exports.

    The five tables are published as one version, so the tiles and the chart always reflect the same listings.
    If ``database`` is set, they are also registered there and switched to the new version in one catalog update.
    """
    pricing_decisions, ranking, drivers, kpis = (
        read_export(spark, export_dir, name) for name in EXPORTS
    )
    store = VersionedTables(spark, output_dir)
    with scratch_scope(spark):
        listings = materialize(pricing_decisions, "verdicts")
        tables = Dashboard(
            all_listings=listings,
            predicted_vs_actual=decisions.predicted_against_actual(listings),
            tiles=decisions.dashboard_tiles(kpis),
            top_localities=market.most_expensive_localities(ranking),
            top_price_drivers=decisions.strongest_drivers(drivers),
        )
        version = store.publish(store.stage(tables._asdict()))
    published = {
        name: store.read(version, name, table.schema)
        for name, table in tables._asdict().items()
    }
    if database:
        catalog.register_version(
            store,
            version,
            {name: table.schema for name, table in published.items()},
            _VERSION_POINTER,
            database,
        )
    return Dashboard(**published)


def read_dashboard(
    spark: SparkSession, dashboard_dir: str, version: str | None = None
) -> Dashboard:
    """Read the current outputs of ``build_dashboard``, or a specific ``version`` by number."""
    return Dashboard(
        *VersionedTables(spark, dashboard_dir).read_as_stored(
            Dashboard._fields, version
        )
    )
