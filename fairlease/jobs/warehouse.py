"""Jobs that load the clean tables into the catalog and run the market analyses on them."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fairlease.jobs.cleaning import read_clean_tables
from fairlease.operators import market, profiling
from fairlease.operators.ordering import with_running_total
from fairlease.schemas import CLEAN_LISTINGS, LOCALITIES, LONG, make_schema
from fairlease.session import run_concurrently
from fairlease.sources import catalog
from fairlease.sources.csv_files import read_csv, write_csv
from fairlease.sources.scratch import materialize, scratch_scope
from fairlease.sources.table_sets import TableSet
from fairlease.sources.tables import InputError
from fairlease.sources.versions import Version, VersionedTables

WAREHOUSE_LISTINGS = make_schema(make_schema(id=LONG), CLEAN_LISTINGS)

_SCHEMAS = {"listings": WAREHOUSE_LISTINGS, "localities": LOCALITIES}
_VERSION_POINTER = "warehouse_version"
_EXPORT_TABLES = TableSet("export")


class Warehouse(NamedTuple):
    """The loaded tables and their row counts."""

    listings: DataFrame
    localities: DataFrame
    counts: DataFrame


class Analyses(NamedTuple):
    """The results of the three standard market analyses."""

    rent_by_tier_bhk: DataFrame
    locality_rank_gap: DataFrame
    metro_premium: DataFrame


def export_clean_tables(spark: SparkSession, clean_dir: str, export_dir: str) -> None:
    """Write the clean listings and localities as CSV, with a header row and columns in schema order."""
    tables = read_clean_tables(spark, clean_dir)
    with _EXPORT_TABLES.rewriting(spark, export_dir):
        run_concurrently(
            spark,
            lambda: write_csv(tables.listings, f"{export_dir}/listings"),
            lambda: write_csv(tables.localities, f"{export_dir}/localities"),
        )


def load(
    spark: SparkSession,
    export_dir: str,
    warehouse_dir: str,
    database: str | None = None,
) -> Warehouse:
    """Load the CSV exports as the SQL tables ``listings`` and ``localities``, stored in ``warehouse_dir``.

    The existing tables are replaced only if the exports pass all key, value and locality checks. The swap is
    atomic: if the job fails at any point, readers see either both old tables or both new ones.
    """
    _EXPORT_TABLES.require_finished(spark, export_dir)
    listings = read_csv(spark, f"{export_dir}/listings", CLEAN_LISTINGS)
    localities = read_csv(spark, f"{export_dir}/localities", LOCALITIES)
    with scratch_scope(spark):
        staged_listings, staged_localities = run_concurrently(
            spark,
            lambda: materialize(listings, "listings"),
            lambda: materialize(localities, "localities"),
        )
        _validate_exports(staged_listings, staged_localities)
        listings_with_id = with_running_total(
            staged_listings, "listing_id", "1", "id"
        ).select(WAREHOUSE_LISTINGS.names)
        store = VersionedTables(spark, warehouse_dir)
        version = store.stage(
            {"listings": listings_with_id, "localities": staged_localities}
        )
    return _publish(store, version, database)


def restore(
    spark: SparkSession, warehouse_dir: str, version: str, database: str | None = None
) -> Warehouse:
    """Roll the warehouse back to the given version number. No data is copied."""
    store = VersionedTables(spark, warehouse_dir)
    target_version = store.find(version)
    store.read_together(target_version, **_SCHEMAS)
    return _publish(store, target_version, database)


def attach(
    spark: SparkSession, warehouse_dir: str, database: str | None = None
) -> Warehouse:
    """Point the SQL tables ``listings`` and ``localities`` at the current version without writing to ``warehouse_dir``.

    Use this to register the warehouse in a new catalog, or to repair a catalog left stale by an interrupted load.
    """
    store = VersionedTables(spark, warehouse_dir)
    current = store.find()
    tables = store.read_together(current, **_SCHEMAS)
    catalog.register_version(store, current, _SCHEMAS, _VERSION_POINTER, database)
    return _with_row_counts(*tables)


def read_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Read the current tables directly from storage, for sessions that do not share the catalog."""
    store = VersionedTables(spark, warehouse_dir)
    return _with_row_counts(*store.read_together(store.find(), **_SCHEMAS))


def analyze(spark: SparkSession, warehouse_dir: str, output_dir: str) -> Analyses:
    """Publish rent by tier and bedrooms, the locality ranking with gaps, and the metro premium, as one version."""
    listings, localities, _ = read_warehouse(spark, warehouse_dir)
    rent_by_tier = market.rent_by_tier_and_bedrooms(listings, localities)
    analyses = Analyses(
        rent_by_tier,
        market.rank_localities_with_gap(localities),
        market.metro_premium(localities),
    )
    return Analyses(**VersionedTables(spark, output_dir).replace(analyses._asdict()))


def read_analyses(
    spark: SparkSession, analyses_dir: str, version: str | None = None
) -> Analyses:
    """Read the outputs of ``analyze`` at the given ``version`` number, defaulting to the current version."""
    return Analyses(
        *VersionedTables(spark, analyses_dir).read_as_stored(Analyses._fields, version)
    )


def _validate_exports(listings: DataFrame, localities: DataFrame) -> None:
    checks = profiling.check_listings(listings, localities, "listings").union(
        profiling.check_localities(localities)
    )
    failed_checks = checks.filter("n_violations > 0").collect()
    violations = [
        f"{check.dataset}.{check.rule} ({check.n_violations})"
        for check in failed_checks
    ]
    if violations:
        raise InputError(
            f"The exports break these rules, so nothing was loaded: {', '.join(violations)}."
        )


def _publish(
    store: VersionedTables, version: Version, database: str | None
) -> Warehouse:
    catalog.register_version(
        store, store.publish(version), _SCHEMAS, _VERSION_POINTER, database
    )
    return _with_row_counts(
        *[store.read(version, name, schema) for name, schema in _SCHEMAS.items()]
    )


def _with_row_counts(listings: DataFrame, localities: DataFrame) -> Warehouse:
    return Warehouse(
        listings,
        localities,
        profiling.table_counts({"localities": localities, "listings": listings}),
    )
