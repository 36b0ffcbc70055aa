"""Build metro stations and lines from the elements of an OpenStreetMap extract."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, col, expr, lower, size, split, transform

from fairlease.functions.text import strip
from fairlease.operators.joins import lookup
from fairlease.operators.ordering import first_per_key
from fairlease.sources.scratch import materialize

DEFAULT_LINE_COLOR = "#6366f1"

_CELL_DEGREES = 2

_IS_STOP = "type = 'node' and (tags['station'] = 'subway' or tags['railway'] in ('station', 'subway_entrance'))"
_IS_ROUTE = "type = 'relation' and (contains(tags['route'], 'subway') or contains(tags['route'], 'monorail'))"


def assign_to_cities(elements: DataFrame, transit_cities: DataFrame) -> DataFrame:
    """Return each metro route, station and entrance once per city whose network pattern and bounding box it matches.

    Grid cells are the join key, so an element is compared only with bounding boxes that share a cell with it.
    """
    # Filter out invalid regexes so that one city's pattern cannot fail the job for the others.
    is_valid_regex = (
        "try_reflect('java.util.regex.Pattern', 'compile', network_pattern) is not null"
    )
    bbox_cells = (
        transit_cities.filter(f"south <= north and west <= east and {is_valid_regex}")
        .withColumn(
            "row",
            expr(
                f"explode(sequence({_grid_cell_sql('south')}, {_grid_cell_sql('north')}))"
            ),
        )
        .withColumn(
            "column",
            expr(
                f"explode(sequence({_grid_cell_sql('west')}, {_grid_cell_sql('east')}))"
            ),
        )
    )
    points = "if(type = 'node', array(struct(lat, lon)), flatten(array_compact(members.geometry)))"
    point_to_cell = f"point -> struct({_grid_cell_sql('point.lat')} as row, {_grid_cell_sql('point.lon')} as column)"
    points_in_bbox = f"filter({points}, point -> point.lat between south and north and point.lon between west and east)"
    transit_elements = elements.filter(
        f"(({_IS_STOP}) or ({_IS_ROUTE})) and tags['network'] is not null"
    )
    element_cells = transit_elements.selectExpr(
        "*", f"inline(array_distinct(transform({points}, {point_to_cell})))"
    )
    return (
        lookup(
            element_cells, materialize(bbox_cells, "boxes"), ["row", "column"], "inner"
        )
        # A route can match a city in several cells. Deduplicate by keeping the cell of its first point in the box.
        .filter(
            f"get(transform({points_in_bbox}, {point_to_cell}), 0) = struct(row, column)"
        )
        .filter("tags['network'] rlike network_pattern")
        .select("city_slug", *elements.columns)
    )


def build_stations(elements: DataFrame, transit_cities: DataFrame) -> DataFrame:
    """Assign map elements to the configured cities and return their stations; see ``extract_stations``."""
    return extract_stations(assign_to_cities(elements, transit_cities))


def extract_stations(city_elements: DataFrame) -> DataFrame:
    """Return stations with their lines, keeping the first node per ``city_slug`` and trimmed, case-insensitive name."""
    stops = city_elements.filter("type = 'node'")
    name = expr("coalesce(nullif(tags['name'], ''), nullif(tags['name:en'], ''))")
    named_stations = stops.filter(
        name.isNotNull() & expr("not tags['railway'] <=> 'subway_entrance'")
    ).select(
        "city_slug",
        lower(strip(name)).alias("key"),
        strip(name).alias("name"),
        "pos",
        "lat",
        col("lon").alias("lng"),
        expr("coalesce(tags['line'], tags['lines'], '') as lines"),
    )
    deduplicated = first_per_key(named_stations, ["city_slug", "key"], "pos").drop(
        "key"
    )
    line_names = transform(split("lines", ";"), lambda line: strip(line))
    stations = deduplicated.withColumn("lines", array_remove(line_names, ""))
    return stations.withColumn("is_interchange", size("lines") > 1)


def to_station_table(stations: DataFrame) -> DataFrame:
    """Convert stations to the schema that cleaning expects, using their position in the extract as ``station_id``."""
    return stations.selectExpr(
        "pos as station_id",
        "city_slug",
        "name",
        "lat",
        "lng",
        "lines",
        "is_interchange",
    )


def build_lines(
    elements: DataFrame, transit_cities: DataFrame, line_metadata: DataFrame
) -> DataFrame:
    """Assign map elements to the configured cities and return their lines; see ``extract_lines``."""
    return extract_lines(assign_to_cities(elements, transit_cities), line_metadata)


def extract_lines(city_elements: DataFrame, line_metadata: DataFrame) -> DataFrame:
    """Return one line per ``city_slug`` and ``ref``, with its first relation's geometry and any curated metadata.

    If the first relation has no track geometry, the line is dropped even if a later relation has some.
    """
    coordinates_sql = """flatten(transform(
        filter(members, member -> member.type = 'way' and member.geometry is not null),
        way -> transform(
            filter(way.geometry, point -> abs(point.lat + point.lon) < double('inf')),
            point -> array(point.lon, point.lat)
        )
    )) as coordinates"""
    routes = city_elements.filter("type = 'relation'").selectExpr(
        "city_slug",
        "coalesce(tags['ref'], tags['colour'], '?') as ref",
        "pos",
        "tags['name'] as tagged_name",
        "tags['colour'] as tagged_color",
        coordinates_sql,
    )
    routes_with_geometry = first_per_key(routes, ["city_slug", "ref"], "pos").filter(
        "size(coordinates) > 0"
    )
    return lookup(routes_with_geometry, line_metadata, ["city_slug", "ref"]).selectExpr(
        "city_slug",
        "ref",
        "pos",
        "coalesce(name, tagged_name, concat('Line ', ref)) as name",
        f"coalesce(color, tagged_color, '{DEFAULT_LINE_COLOR}') as color",
        "coalesce(status, 'unknown') as status",
        "open_year",
        "coordinates",
    )


def _grid_cell_sql(degrees: str) -> str:
    return f"floor(least(greatest({degrees}, -180), 180) / {_CELL_DEGREES})"
