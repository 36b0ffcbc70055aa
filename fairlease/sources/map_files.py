"""Read and write JSON and GeoJSON map files: station lists, map-service responses, line layers and ward layers.

All files are read in splits (see ``json_files``), so any size and formatting is supported.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    from_json,
    inline,
    lit,
    nullif,
    regexp_extract,
    struct,
    substr,
    to_json,
    when,
)

from fairlease.functions import json_text
from fairlease.functions.binding import let
from fairlease.functions.json_text import object_or_null
from fairlease.functions.numbers import finite_or_null
from fairlease.operators.joins import lookup
from fairlease.operators.proximity import usable_stations
from fairlease.schemas import (
    LONG,
    MAP_ELEMENTS,
    STATIONS,
    TEXT,
    make_schema,
    drop_fields,
)
from fairlease.sources.json_files import (
    JsonDocuments,
    extract_raw_member,
    read_arrays,
    read_documents,
)
from fairlease.sources.splits import file_name
from fairlease.sources.tables import InputError, partition_value, partition_writer

_KEEP_NULLS = {"ignoreNullFields": "false"}


class Envelope(NamedTuple):
    """The prefix and suffix that wrap a document's comma-separated items."""

    opening: str
    closing: str


JSON_ARRAY = Envelope("[", "]")
MAP_RESPONSE = Envelope('{"elements":[', "]}")
FEATURE_COLLECTION = Envelope('{"type":"FeatureCollection","features":[', "]}")


class MapResponses(NamedTuple):
    """Parsed map-service responses.

    ``elements`` has the elements of the valid responses. ``files`` lists every file with its ``city_slug``,
    ``file_name`` and, if it is invalid, the rejection ``reason``.
    """

    elements: DataFrame
    files: DataFrame


class GeoJsonLayers(NamedTuple):
    """FeatureCollections decomposed into tables from which they can be losslessly rebuilt.

    ``collections`` has each collection's ``city_slug`` and non-feature ``members``. ``features`` has ``city_slug``,
    the struct ``pos`` (``file_name``, ``feature_no``), the ``name`` property, and the ``feature`` as marked JSON.
    """

    collections: DataFrame
    features: DataFrame


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the usable stations from a directory of per-city JSON arrays.

    A malformed file raises an error, because that city's listings would otherwise be matched to another city's
    stations.
    """
    files, items = read_arrays(spark, folder)
    if invalid_file := files.filter("not is_array").first():
        raise InputError(f"{invalid_file.uri} is not one whole JSON array.")
    station = from_json(
        "text", drop_fields(STATIONS, "city_slug"), {"mode": "FAILFAST"}
    )
    stations = _with_file_metadata(items, files).select(
        "city_slug", inline(array(station))
    )
    return usable_stations(stations.select(STATIONS.names))


def read_wards(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of per-city ward FeatureCollections into one row per feature.

    The geometry is kept as raw JSON because polygons and multipolygons have different nesting depths.
    """
    documents = _read_collections(spark, folder)
    features = _with_file_metadata(documents.items, documents.files)
    feature_schema = make_schema(
        properties=make_schema(ward_id=LONG, name=TEXT), geometry=make_schema(type=TEXT)
    )
    return features.withColumn("feature", from_json("text", feature_schema)).select(
        "feature.properties.ward_id",
        "city_slug",
        expr("int(place + 1) as feature_no"),
        "feature.properties.name",
        col("feature.geometry.type").alias("geometry_type"),
        nullif(extract_raw_member("text", "geometry"), lit("null")).alias("geometry"),
    )


def read_map_responses(
    spark: SparkSession, folder: str, city_slug: str | None = None
) -> MapResponses:
    """Read saved map responses, optionally for one city, rejecting any file that is not a complete JSON object.

    Each element includes its ``city_slug``, source ``file_name``, file path (``response``) and index (``place``).
    """
    file_filter = (
        None if city_slug is None else _city_slug("_metadata.file_path") == city_slug
    )
    responses = read_documents(spark, folder, "elements", file_filter)
    elements = _with_file_metadata(responses.items, responses.files).withColumn(
        "element", from_json("text", MAP_ELEMENTS)
    )
    return MapResponses(
        elements.select(
            "element.*", "city_slug", "file_name", "response", "place"
        ).withColumns({"lat": finite_or_null("lat"), "lon": finite_or_null("lon")}),
        responses.files.select(
            _city_slug().alias("city_slug"),
            file_name(),
            expr("if(is_object, null, 'not one whole JSON object') as reason"),
        ),
    )


def read_layers(spark: SparkSession, folder: str) -> GeoJsonLayers:
    """Read a directory of per-city FeatureCollections, preserving all properties and additional members."""
    documents = _read_collections(spark, folder)
    parsed = json_text.normalize_strict_json(json_text.mark_strings("text"))
    name = json_text.members(_properties(), "name")["name"]
    remainders = _with_file_metadata(documents.remainders, documents.files).withColumn(
        "value", parsed
    )
    features = _with_file_metadata(documents.items, documents.files).withColumn(
        "feature", parsed
    )
    return GeoJsonLayers(
        remainders.select(
            "city_slug",
            json_text.members_except(col("value"), "features").alias("members"),
        ),
        features.select(
            "city_slug",
            expr("struct(file_name, int(place + 1) as feature_no) as pos"),
            let(
                name, lambda marked: coalesce(json_text.as_string(marked), marked)
            ).alias("name"),
            "feature",
        ),
    )


def feature_properties(features: DataFrame) -> DataFrame:
    """Explode ``read_layers`` features into one row per ``property``, with its ``value_type`` and string ``value``."""
    value = col("value")
    return features.select(
        "city_slug", "pos.feature_no", inline(json_text.object_entries(_properties()))
    ).select(
        "city_slug",
        "feature_no",
        col("key").alias("property"),
        json_text.type_name(value).alias("value_type"),
        coalesce(json_text.as_string(value), json_text.unmark_strings(value)).alias(
            "value"
        ),
    )


def write_layers(
    layers: GeoJsonLayers, property_cols: Sequence[str], folder: str
) -> None:
    """Write each city's original FeatureCollection with ``property_cols`` merged into the feature properties."""
    original = col("feature")
    rebuilt = format_string(
        '{%s"properties":{%s%s}',
        json_text.members_except(original, "properties"),
        json_text.members_except(_properties(), *property_cols),
        substr(to_json(struct(*property_cols), _KEEP_NULLS), lit(2)),
    )
    item = when(json_text.is_object(original), rebuilt).otherwise(
        json_text.as_json(original)
    )
    opening = format_string('{%s"features":[', F.min("members")).alias("opening")
    cities = layers.collections.groupBy("city_slug").agg(opening)
    write_documents(
        layers.features.select("city_slug", "pos", item.alias("item")),
        cities,
        FEATURE_COLLECTION,
        folder,
    )


def write_stations(
    stations: DataFrame, cities: DataFrame, folder: str, only_city: str | None = None
) -> None:
    """Write one JSON array of stations per city, in extract order."""
    item = to_json(
        struct(
            col("pos").alias("station_id"),
            "name",
            "lat",
            "lng",
            "lines",
            "is_interchange",
        )
    )
    write_documents(
        stations.select("city_slug", "pos", item.alias("item")),
        cities,
        JSON_ARRAY,
        folder,
        only_city,
    )


def write_lines(
    lines: DataFrame, cities: DataFrame, folder: str, only_city: str | None = None
) -> None:
    """Write one FeatureCollection of LineStrings per city, in extract order."""
    geometry = expr("to_json(struct('LineString' as type, coordinates))")
    item = feature(["ref", "name", "color", "status", "open_year"], geometry)
    write_documents(
        lines.select("city_slug", "pos", item.alias("item")),
        cities,
        FEATURE_COLLECTION,
        folder,
        only_city,
    )


def write_wards(wards: DataFrame, folder: str) -> None:
    """Write one FeatureCollection per city, in ``ward_id`` order.

    All columns except ``city_slug`` and ``geometry`` become properties.
    """
    item = feature(
        wards.drop("city_slug", "geometry").columns, object_or_null(col("geometry"))
    )
    items = wards.select("city_slug", col("ward_id").alias("pos"), item.alias("item"))
    write_documents(
        items, wards.select("city_slug").limit(0), FEATURE_COLLECTION, folder
    )


def feature(property_cols: Sequence[str], geometry: Column) -> Column:
    """Build a GeoJSON feature from property columns and geometry JSON, which is copied verbatim."""
    return format_string(
        '{"type":"Feature","properties":%s,"geometry":%s}',
        to_json(struct(*property_cols), _KEEP_NULLS),
        coalesce(geometry, lit("null")),
    )


def write_documents(
    items: DataFrame,
    cities: DataFrame,
    envelope: Envelope,
    folder: str,
    only_city: str | None = None,
) -> None:
    """Write each city's ``item`` strings in ``pos`` order as one document under ``<folder>/city_slug=<slug>``.

    Every slug in ``cities`` gets a document, even if it has no items. An optional ``opening`` column overrides
    the envelope's. The sort can spill to disk and output is streamed line by line, so a city may have any
    number of items. If ``only_city`` is set, only that city's partition is overwritten.
    """
    opening = col("opening") if "opening" in cities.columns else lit(envelope.opening)
    # Add a sentinel row per city. It sorts first and produces an empty document if the city has no items.
    rows = items.unionByName(
        cities.select("city_slug", opening.alias("opening")), allowMissingColumns=True
    )
    window_sql = "over (partition by city_slug order by pos)"
    text = concat(
        when(
            expr(f"lag(true) {window_sql} is null"),
            coalesce("opening", lit(envelope.opening)),
        ).otherwise(""),
        expr(f"if(lag(pos) {window_sql} is null, '', ',')"),
        expr("coalesce(item, '')"),
        when(expr(f"lead(true) {window_sql} is null"), envelope.closing).otherwise(""),
    )
    lines = rows.withColumn("text", text).sortWithinPartitions("city_slug", "pos")
    writer = partition_writer(
        lines.select("city_slug", "text"), folder, ["city_slug"], only_city
    )
    writer.option("maxRecordsPerFile", 0).format("text").save()


def _properties() -> Column:
    return json_text.members(col("feature"), "properties").properties


def _read_collections(spark: SparkSession, folder: str) -> JsonDocuments:
    documents = read_documents(spark, folder, "features")
    if invalid_file := documents.files.filter("not has_array").first():
        raise InputError(f"{invalid_file.uri} is not a GeoJSON FeatureCollection.")
    return documents


def _with_file_metadata(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add the source file's ``city_slug``, ``file_name`` and path (``response``) to each row."""
    file_metadata = files.select(
        "file",
        _city_slug().alias("city_slug"),
        file_name(),
        col("uri").alias("response"),
    )
    return lookup(df, file_metadata, ["file"], "inner")


def _city_slug(uri_col: str = "uri") -> Column:
    """Extract the city slug from the partition path, falling back to a file name like ``wards_<slug>.geojson``."""
    return coalesce(partition_value(uri_col, "city_slug"), _slug_in_file_name(uri_col))


def _slug_in_file_name(uri_col: str) -> Column:
    return regexp_extract(file_name(uri_col), r"([^_.]+)\.", 1)
