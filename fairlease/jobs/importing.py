"""Jobs that ingest files from crawlers and map services into tables."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fairlease.operators.ordering import with_row_number
from fairlease.schemas import INPUT_TABLES
from fairlease.sources import csv_files, map_files, page_files, splits
from fairlease.sources.table_sets import TableSet
from fairlease.sources.tables import InputError, input_path, replace_table, require_path

log = logging.getLogger(__name__)

_EXTRACT_TABLES = TableSet("import-map-extract")


class MapExtract(NamedTuple):
    """Elements imported from valid responses, and the ``file_name`` and ``reason`` for each rejected file."""

    elements: DataFrame
    bad_files: DataFrame


def import_files(
    spark: SparkSession, table: str, source_dir: str, output_dir: str
) -> DataFrame:
    """Import a directory of CSV, HTML, JSON or GeoJSON files as one input table, generating new IDs.

    ``table`` is raw_listings (16-column CSV), listing_csv_lines (possibly malformed CSV),
    listing_pages (HTML), metro_stations (JSON arrays), osm_elements (map-service responses) or
    wards (GeoJSON). Unreadable responses are recorded in the ``bad_responses`` table.
    """
    readers = _READERS | {
        "osm_elements": partial(_read_map_elements, output_dir=output_dir)
    }
    if table not in readers:
        raise InputError(
            f"Cannot import {table!r}; the tables are {', '.join(readers)}."
        )
    df = readers[table](spark, source_dir)
    return replace_table(
        df.select(INPUT_TABLES[table].names), input_path(output_dir, table)
    )


def import_map_extract(
    spark: SparkSession, source_dir: str, output_dir: str
) -> MapExtract:
    """Load map responses of any size and layout into an element table, preserving element order.

    Elements are keyed by ``file_name`` and a 1-based ``element_no`` within the file. Files that are not a single
    complete JSON object are skipped and recorded in ``bad_files``. A rerun overwrites both tables.
    """
    elements, files = map_files.read_map_responses(spark, source_dir)
    numbered_elements = elements.selectExpr(
        "file_name", "place + 1 as element_no", "type", "lat", "lon", "tags", "members"
    )
    malformed_files = files.filter("reason is not null").select("file_name", "reason")
    empty_files = splits.list_empty_files(spark, source_dir).selectExpr(
        "file_name", "'empty' as reason"
    )
    with _EXTRACT_TABLES.rewriting(spark, output_dir):
        return MapExtract(
            replace_table(numbered_elements, f"{output_dir}/elements"),
            replace_table(
                malformed_files.union(empty_files), f"{output_dir}/bad_files"
            ),
        )


def read_map_extract(spark: SparkSession, extract_dir: str) -> MapExtract:
    """Read the outputs of ``import_map_extract``. Raise if an incomplete import may have left them inconsistent."""
    _EXTRACT_TABLES.require_finished(spark, extract_dir)
    paths = [f"{extract_dir}/{name}" for name in MapExtract._fields]
    for path in paths:
        require_path(spark, path)
    return MapExtract(*map(spark.read.parquet, paths))


def _stations(spark: SparkSession, folder: str) -> DataFrame:
    stations = map_files.read_stations(spark, folder)
    return with_row_number(stations, stations.columns, "station_id")


def _read_map_elements(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    elements, files = map_files.read_map_responses(spark, folder)
    if n_bad_responses := replace_table(
        files.filter("reason is not null"), input_path(output_dir, "bad_responses")
    ).count():
        log.warning(
            "Set aside %d unreadable responses; see bad_responses in %s",
            n_bad_responses,
            output_dir,
        )
    return with_row_number(elements, ["pos", "response", "place"], "pos")


def _read_wards(spark: SparkSession, folder: str) -> DataFrame:
    wards = map_files.read_wards(spark, folder)
    return with_row_number(wards, wards.columns, "ward_id")


_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "raw_listings": csv_files.read_raw_listings,
    "listing_csv_lines": csv_files.read_lines,
    "listing_pages": page_files.read_page_files,
    "metro_stations": _stations,
    "wards": _read_wards,
}
