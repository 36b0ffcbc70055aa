"""Pipelines that run several jobs in sequence and resume from the first incomplete stage."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fairlease.jobs import cleaning, model, reporting, warehouse
from fairlease.operators import extraction, profiling, transit
from fairlease.operators.ordering import with_row_number
from fairlease.schemas import (
    LOCALITIES,
    RAW_LISTINGS,
    STATIONS,
    make_schema,
    drop_fields,
)
from fairlease.sources import files
from fairlease.sources.scratch import scratch_scope
from fairlease.sources.tables import (
    InputError,
    input_path,
    read_checked,
    read_checked_inputs,
    read_table,
    replace_table,
    require_path,
    ensure_parallelism,
)

log = logging.getLogger(__name__)

_NUMBERED_LISTINGS = drop_fields(RAW_LISTINGS, "scraped_at")


def run_all(
    spark: SparkSession, input_dir: str, work_dir: str, stage: str | None = None
) -> list[str]:
    """Run the pipeline from raw listings to dashboard tables, or a single stage. Returns the stages that were run.

    The stages are clean, load, analyze, train, decide and dashboard. Each reads the outputs of upstream
    stages from ``work_dir``.
    """
    clean_dir, export_dir, warehouse_dir = (
        f"{work_dir}/{name}" for name in ("clean", "exports", "warehouse")
    )

    def export_and_load() -> None:
        warehouse.export_clean_tables(spark, clean_dir, export_dir)
        warehouse.load(spark, export_dir, warehouse_dir)

    stages = {
        "clean": lambda: cleaning.clean(spark, input_dir, clean_dir),
        "load": export_and_load,
        "analyze": lambda: warehouse.analyze(
            spark, warehouse_dir, f"{work_dir}/analyses"
        ),
        "train": lambda: model.train(spark, clean_dir, f"{work_dir}/model"),
        "decide": lambda: reporting.export_decisions(spark, clean_dir, export_dir),
        "dashboard": lambda: reporting.build_dashboard(
            spark, export_dir, f"{work_dir}/dashboard"
        ),
    }
    input_paths = [
        input_path(input_dir, name) for name in ("raw_listings", "metro_stations")
    ]
    return run_stages(spark, stages, input_paths, work_dir, stage)


def count_published_outputs(spark: SparkSession, work_dir: str) -> DataFrame:
    """Return the row count of each output of a completed ``run_all``, labelled by query name."""

    def read_output(subdir: str) -> DataFrame:
        return read_table(spark, f"{work_dir}/{subdir}", make_schema())

    def read_export(name: str) -> DataFrame:
        return reporting.read_export(spark, f"{work_dir}/exports", name)

    outputs = {
        "clean_listings": read_output("clean/listings"),
        "build_localities": read_output("clean/localities"),
        "cleaning_audit": read_output("clean/log"),
        "load_warehouse": warehouse.read_warehouse(
            spark, f"{work_dir}/warehouse"
        ).listings,
        **warehouse.read_analyses(spark, f"{work_dir}/analyses")._asdict(),
        "train_rent_model": model.load_model(spark, f"{work_dir}/model").terms,
        "pricing_decisions": read_export("decisions"),
        "price_drivers": read_export("price_drivers"),
        "kpi_table": read_export("kpis"),
        "build_dashboard_tables": reporting.read_dashboard(
            spark, f"{work_dir}/dashboard"
        ).predicted_vs_actual,
    }
    return profiling.table_counts(outputs, "output_name")


def pages_to_localities(
    spark: SparkSession, input_dir: str, work_dir: str
) -> DataFrame:
    """Build and return the tiered locality table from stored listing pages and an OSM extract."""
    raw_dir, stations_dir, clean_dir = (
        f"{work_dir}/{name}" for name in ("raw_listings", "stations", "clean")
    )

    def extract() -> None:
        pages, cities = read_checked_inputs(spark, input_dir, "listing_pages", "cities")
        listings = extraction.extract_listings(ensure_parallelism(pages), cities)
        replace_table(
            with_row_number(listings, ["page_id", "url"], "listing_id"), raw_dir
        )

    def build_stations() -> None:
        stations = transit.build_stations(
            *read_checked_inputs(spark, input_dir, "osm_elements", "transit_cities")
        )
        replace_table(transit.to_station_table(stations), stations_dir)

    def clean() -> None:
        raw = read_checked(spark, raw_dir, _NUMBERED_LISTINGS)
        stations = read_checked(spark, stations_dir, STATIONS)
        cleaning.write_clean_tables(raw, stations, clean_dir)

    input_paths = [
        input_path(input_dir, name)
        for name in ("listing_pages", "cities", "osm_elements", "transit_cities")
    ]
    run_stages(
        spark,
        {"extract": extract, "stations": build_stations, "clean": clean},
        input_paths,
        work_dir,
    )
    return read_table(spark, f"{clean_dir}/localities", LOCALITIES)


def run_stages(
    spark: SparkSession,
    stages: Mapping[str, Callable[[], object]],
    input_paths: Sequence[str],
    work_dir: str,
    only_stage: str | None = None,
) -> list[str]:
    """Run the incomplete stages in order, or just ``only_stage`` if given. Returns the stages that were run.

    A stage is complete if its marker file matches the current input fingerprint. The marker is written
    after the stage's outputs and cleared before that stage or any upstream stage starts, so partial or
    stale outputs are never treated as complete.
    """
    for path in input_paths:
        require_path(spark, path)
    fingerprint = "\n".join(files.path_fingerprint(spark, path) for path in input_paths)
    names = list(stages)
    marker_paths = [f"{work_dir}/_stages/{name}" for name in names]
    saved_fingerprints = [
        files.read_small_text_file(spark, marker_path) for marker_path in marker_paths
    ]
    start = next(
        (
            index
            for index, saved in enumerate(saved_fingerprints)
            if saved != fingerprint
        ),
        len(names),
    )
    end = len(names)
    if only_stage is not None:
        if only_stage not in stages:
            raise InputError(
                f"There is no stage {only_stage!r}; the stages are {', '.join(names)}."
            )
        if names.index(only_stage) > start:
            raise InputError(
                f"Stage {only_stage!r} needs stage {names[start]!r}, which is not finished."
            )
        start = names.index(only_stage)
        end = names.index(only_stage) + 1

    for marker_path, saved in zip(marker_paths[start:], saved_fingerprints[start:]):
        if saved:
            files.write_note(spark, marker_path)
    for name, marker_path in zip(names[start:end], marker_paths[start:end]):
        log.info("Running stage %s", name)
        with scratch_scope(spark):
            stages[name]()
        files.write_note(spark, marker_path, fingerprint)
    return names[start:end]
