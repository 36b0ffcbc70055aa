"""Jobs that publish the map layers: metro stations, metro lines and ward flood risk."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from fairlease.operators import transit, wards
from fairlease.operators.joins import lookup
from fairlease.session import run_concurrently
from fairlease.sources import map_files
from fairlease.sources.scratch import materialize
from fairlease.sources.tables import InputError, read_checked_inputs, replace_partitions


class WardLayer(NamedTuple):
    """Annotated wards, with ward counts by city and risk level."""

    wards: DataFrame
    risk_counts: DataFrame


def publish_stations(
    spark: SparkSession, input_dir: str, output_dir: str, city_slug: str | None = None
) -> DataFrame:
    """Write a JSON array of metro stations for each configured city, or only for ``city_slug`` if set."""
    elements, cities = read_checked_inputs(
        spark, input_dir, "osm_elements", "transit_cities"
    )
    cities = _filter_cities(cities, city_slug)
    stations = materialize(transit.build_stations(elements, cities), "stations")
    map_files.write_stations(
        stations, cities, f"{output_dir}/metro_stations", city_slug
    )
    return stations


def publish_lines(
    spark: SparkSession, input_dir: str, output_dir: str, city_slug: str | None = None
) -> DataFrame:
    """Write a GeoJSON layer of metro lines for each configured city, or only for ``city_slug`` if set."""
    elements, cities, line_metadata = read_checked_inputs(
        spark, input_dir, "osm_elements", "transit_cities", "line_meta"
    )
    cities = _filter_cities(cities, city_slug)
    lines = materialize(transit.build_lines(elements, cities, line_metadata), "lines")
    map_files.write_lines(lines, cities, f"{output_dir}/metro_lines", city_slug)
    return lines


def publish_wards(spark: SparkSession, input_dir: str, output_dir: str) -> WardLayer:
    """Write a GeoJSON layer of ward boundaries with their flood risk for each city."""
    boundaries, risks, levels = read_checked_inputs(
        spark, input_dir, "wards", "ward_risk", "risk_levels"
    )
    annotated = materialize(wards.annotate_wards(boundaries, risks, levels), "wards")
    map_files.write_wards(annotated, f"{output_dir}/ward_flood_risk")
    return WardLayer(annotated, wards.risk_counts(annotated, levels))


def import_transit(
    spark: SparkSession,
    source_dir: str,
    input_dir: str,
    output_dir: str,
    city_slug: str | None = None,
) -> DataFrame:
    """Convert stored map responses to station and line files for each city, or only for ``city_slug`` if set.

    A missing, empty or malformed response produces empty files and a row in ``bad_responses`` without
    affecting other cities. Returns each city's ``status`` and its element, station, line and point counts.
    """
    cities, line_metadata = read_checked_inputs(
        spark, input_dir, "transit_cities", "line_meta"
    )
    cities = _filter_cities(cities, city_slug).select("city_slug")
    responses = map_files.read_map_responses(spark, source_dir, city_slug)
    city_files = cities.join(responses.files, "city_slug", "left")
    bad_responses = city_files.withColumn(
        "reason", expr("if(file_name is null, 'missing or empty', reason)")
    )
    bad_responses = replace_partitions(
        bad_responses.filter("reason is not null"),
        f"{output_dir}/bad_responses",
        "city_slug",
        city_slug,
    )
    valid_cities = materialize(
        cities.join(bad_responses, "city_slug", "left_anti"), "cities"
    )

    elements = lookup(
        responses.elements, valid_cities, ["city_slug"], "left_semi"
    ).withColumn("pos", coalesce("pos", "place"))
    stations, lines = run_concurrently(
        spark,
        lambda: materialize(transit.extract_stations(elements), "stations"),
        lambda: materialize(transit.extract_lines(elements, line_metadata), "lines"),
    )
    run_concurrently(
        spark,
        lambda: map_files.write_stations(
            stations, cities, f"{output_dir}/metro_stations", city_slug
        ),
        lambda: map_files.write_lines(
            lines, cities, f"{output_dir}/metro_lines", city_slug
        ),
    )
    report = cities.join(
        valid_cities.selectExpr("city_slug", "'ok' as status"), "city_slug", "left"
    )
    for counts in (
        elements.groupBy("city_slug").agg(expr("count(*) as n_elements")),
        stations.groupBy("city_slug").agg(expr("count(*) as n_stations")),
        lines.groupBy("city_slug").agg(
            expr("count(*) as n_lines"), expr("sum(size(coordinates)) as n_points")
        ),
    ):
        report = report.join(counts, "city_slug", "left")
    return report.fillna("failed", "status").fillna(0)


def annotate_ward_files(
    spark: SparkSession, source_dir: str, input_dir: str, output_dir: str
) -> DataFrame:
    """Add flood risk to a directory of ward GeoJSON files, preserving all other properties and members.

    Returns the feature properties of the output files, one per row.
    """
    risks, levels = read_checked_inputs(spark, input_dir, "ward_risk", "risk_levels")
    layers = map_files.read_layers(spark, source_dir)
    layer_dir = f"{output_dir}/ward_flood_risk"
    annotated = wards.annotate_wards(
        layers.features.withColumn("ward_id", col("pos")), risks, levels
    )
    map_files.write_layers(
        layers._replace(features=annotated), wards.ANNOTATION_COLUMNS, layer_dir
    )
    return map_files.feature_properties(
        map_files.read_layers(spark, layer_dir).features
    )


def _filter_cities(transit_cities: DataFrame, city_slug: str | None) -> DataFrame:
    if city_slug is None:
        return transit_cities
    filtered_cities = transit_cities.filter(col("city_slug") == city_slug)
    if filtered_cities.isEmpty():
        raise InputError(f"No transit city is configured under the slug {city_slug!r}.")
    return filtered_cities
