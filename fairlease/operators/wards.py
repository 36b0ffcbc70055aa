"""Flood risk lookup for municipal wards, and the spatial join from listings to wards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    least,
    length,
    lit,
    upper,
)

from fairlease.functions.json_text import object_or_null
from fairlease.functions.text import strip
from fairlease.operators.joins import lookup
from fairlease.session import run_concurrently
from fairlease.sources.scratch import materialize

DEFAULT_RISK = "medium"
UNNAMED_WARD_CODE = "NONE"
ANNOTATION_COLUMNS = (
    "flood_risk",
    "flood_color",
    "flood_label",
    "ward_label",
    "flood_notes",
)

_LEVEL_BLOCKS = 16
_RINGS_TYPE = "array<array<array<double>>>"
# Grid rows and columns spanned by a typical polygon. Thin rows keep the edge count per cell low.
_TYPICAL_ROWS, _TYPICAL_COLUMNS = 32, 2
# If a polygon is more than this many times the typical size, the grid is made coarser to match.
_MAX_SIZE_RATIO = 32


def match_ward_risk(wards: DataFrame, ward_risk: DataFrame) -> DataFrame:
    """Look up ``flood_risk``, ``ward_label`` and ``flood_notes`` for each ``ward_id``.

    Within a city, an exact code match takes precedence, then the first entry where either code is a
    prefix of the other. Both sides are exploded into their prefixes so the match runs as an equi-join.
    """
    entry_expr = "struct(lookup_order, risk, label, notes)"
    prefix_index = (
        ward_risk.selectExpr("*", "explode(sequence(0, length(ward))) as size")
        .groupBy("city_slug", expr("left(ward, size) as prefix"))
        .agg(
            expr(f"min(if(size = length(ward), {entry_expr}, null)) as equal"),
            expr(f"min({entry_expr}) as extending"),
        )
    )
    max_code_length = ward_risk.selectExpr("coalesce(max(length(ward)), 0)").scalar()
    codes = wards.select(
        "ward_id",
        "city_slug",
        coalesce(upper(strip("name")), lit(UNNAMED_WARD_CODE)).alias("code"),
    )
    code_prefixes = (
        codes.withColumn("reach", least(length("code"), max_code_length))
        .selectExpr("*", "explode(sequence(0, reach)) as size")
        .withColumn("prefix", expr("left(code, size)"))
    )
    best_match_expr = "coalesce(min(if(prefix = code, equal, null)), min(if(prefix = code, extending, equal))) as best"
    candidates = code_prefixes.join(prefix_index, ["city_slug", "prefix"], "left")
    matched = candidates.groupBy("ward_id", "city_slug", "code").agg(
        expr(best_match_expr)
    )
    return matched.selectExpr(
        "ward_id",
        "city_slug",
        f"coalesce(best.risk, '{DEFAULT_RISK}') as flood_risk",
        "coalesce(best.label, code) as ward_label",
        "coalesce(best.notes, '') as flood_notes",
    )


def annotate_wards(
    wards: DataFrame, ward_risk: DataFrame, risk_levels: DataFrame
) -> DataFrame:
    """Add flood risk, map colour, labels and notes to each ward boundary."""
    legend = risk_levels.selectExpr(
        "risk as flood_risk", "color as flood_color", "label as flood_label"
    )
    annotated = lookup(
        wards.join(match_ward_risk(wards, ward_risk), ["ward_id", "city_slug"]),
        legend,
        ["flood_risk"],
    )
    return annotated.select(*wards.columns, *ANNOTATION_COLUMNS)


def risk_counts(annotated: DataFrame, risk_levels: DataFrame) -> DataFrame:
    """Count wards per city and risk level, most severe first, including levels with no wards."""
    counts = annotated.groupBy("city_slug", col("flood_risk").alias("risk")).agg(
        expr("count(*) as n_wards")
    )
    # Build the cross product of cities and levels with a salted equi-join, so neither side needs to be small.
    cities = counts.selectExpr(
        "city_slug", f"explode(sequence(0, {_LEVEL_BLOCKS - 1})) as block"
    ).distinct()
    city_levels = cities.join(
        risk_levels.withColumn("block", expr(f"pmod(hash(risk), {_LEVEL_BLOCKS})")),
        "block",
    )
    return (
        city_levels.join(counts, ["city_slug", "risk"], "left")
        .selectExpr(
            "city_slug",
            "risk",
            "severity_order",
            "label",
            "coalesce(n_wards, 0) as n_wards",
        )
        .orderBy("city_slug", "severity_order", "risk")
    )


def with_ward(points: DataFrame, wards: DataFrame) -> DataFrame:
    """Add the lowest ``ward_id`` whose polygon contains each point's lat and lng; boundary points count as inside.

    Polygons are indexed by the grid cells they cover, keeping only the edges that overlap the cell's
    latitude range. Each point looks up a single cell and is tested by ray casting in a row-level
    expression, which avoids exploding or aggregating the points.
    """
    polygons = materialize(_parse_polygons(wards), "polygons")
    extent_expr = "greatest(north - south, east - west)"
    median_extent, max_extent = polygons.selectExpr(
        f"percentile_approx({extent_expr}, 0.5)", f"max({extent_expr})"
    ).first()
    grid_scale = max(median_extent, max_extent / _MAX_SIZE_RATIO) if max_extent else 1.0
    cell_height = f"{grid_scale / _TYPICAL_ROWS}d"
    cell_width = f"{grid_scale / _TYPICAL_COLUMNS}d"

    point_cells = points.selectExpr(
        "*",
        f"floor(lng / {cell_width}) as cell_x",
        f"floor(lat / {cell_height}) as cell_y",
    )
    candidates = lookup(
        point_cells,
        materialize(_build_grid_index(polygons, cell_height, cell_width), "ward_cells"),
        ["cell_x", "cell_y"],
    )
    contains_point = f"lng >= shape.west and lng <= shape.east and {_point_in_polygon_sql('shape.rings')}"
    ward_id_expr = f"array_min(transform(shapes, shape -> if({contains_point}, shape.ward_id, null)))"
    return candidates.selectExpr(*points.columns, f"{ward_id_expr} as ward_id")


def listing_flood_risk(
    listings: DataFrame, wards: DataFrame, ward_risk: DataFrame
) -> DataFrame:
    """Return each listing's ward, ward label and flood risk, or nulls if it is outside all wards."""
    listing_wards, risks = run_concurrently(
        wards.sparkSession,
        lambda: with_ward(listings.select("listing_id", "lat", "lng"), wards),
        lambda: materialize(match_ward_risk(wards, ward_risk), "ward_risks"),
    )
    return lookup(listing_wards, risks, ["ward_id"]).select(
        "listing_id", "ward_id", "ward_label", "flood_risk"
    )


def _parse_polygons(wards: DataFrame) -> DataFrame:
    """Parse geometries into one row per well-formed polygon, with its ``rings`` (outer first) and bounding box."""
    # Only the lowest ward_id of a geometry can match, so deduplicate to keep copies from bloating a cell.
    unique_geometries = wards.groupBy("geometry").agg(expr("min(ward_id) as ward_id"))
    parsed = unique_geometries.select(
        "ward_id",
        from_json(
            object_or_null(col("geometry")), "type string, coordinates string"
        ).alias("shape"),
    )
    polygons_expr = f"""case shape.type
        when 'Polygon' then array(from_json(shape.coordinates, '{_RINGS_TYPE}'))
        when 'MultiPolygon' then from_json(shape.coordinates, 'array<{_RINGS_TYPE}>')
    end"""
    is_valid_point = (
        "coalesce(abs(get(point, 0)) + abs(get(point, 1)) < double('inf'), false)"
    )
    xs, ys = (f"transform(rings[0], point -> point[{axis}])" for axis in (0, 1))
    return (
        parsed.selectExpr(
            "ward_id", f"posexplode({polygons_expr}) as (polygon_no, rings)"
        )
        .filter(
            f"size(get(rings, 0)) > 0 and forall(rings, ring -> forall(ring, point -> {is_valid_point}))"
        )
        .selectExpr(
            "*",
            f"array_min({xs}) as west",
            f"array_max({xs}) as east",
            f"array_min({ys}) as south",
            f"array_max({ys}) as north",
        )
    )


def _build_grid_index(
    polygons: DataFrame, cell_height: str, cell_width: str
) -> DataFrame:
    """Return the candidate ``shapes`` for each grid cell, keeping only the ring edges that overlap its grid row."""
    polygon_cols = ["ward_id", "polygon_no", "west", "east"]
    next_vertices = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"
    edges = (
        polygons.selectExpr(
            *polygon_cols, "south", "north", "posexplode(rings) as (ring_no, ring)"
        )
        .selectExpr(
            *polygon_cols,
            "south",
            "north",
            "ring_no",
            f"inline(arrays_zip(ring, {next_vertices})) as (start, end)",
        )
        .selectExpr(
            "*",
            f"explode(sequence(floor(start[1] / {cell_height}), floor(end[1] / {cell_height}))) as cell_y",
        )
        .filter(
            f"cell_y >= floor(south / {cell_height}) and cell_y <= floor(north / {cell_height})"
        )
    )
    return (
        edges.repartition("ward_id", "cell_y")
        .groupBy(*polygon_cols, "cell_y", "ring_no")
        .agg(
            expr(
                "collect_list(struct(start[0] as x1, start[1] as y1, end[0] as x2, end[1] as y2)) as edges"
            )
        )
        .groupBy(*polygon_cols, "cell_y")
        .agg(
            expr(
                "collect_list(struct(if(ring_no = 0, -1, 1) as excluded_side, edges)) as rings"
            )
        )
        .selectExpr(
            "*",
            f"explode(sequence(floor(west / {cell_width}), floor(east / {cell_width}))) as cell_x",
        )
        .groupBy("cell_x", "cell_y")
        .agg(expr("collect_list(struct(ward_id, west, east, rings)) as shapes"))
    )


def _point_in_polygon_sql(rings: str) -> str:
    """Build a SQL predicate that is true unless (lng, lat) is outside the outer ring or inside a hole."""
    cross_product = "((edge.x2 - edge.x1) * (lat - edge.y1) - (edge.y2 - edge.y1) * (lng - edge.x1))"
    # Ray casting: each edge crossed east of the point flips the sign, and an edge through the point
    # fixes it at 0. The result is 1 for inside, 0 for on the boundary and -1 for outside.
    side_expr = f"""aggregate(ring.edges, -1, (side, edge) -> case
        when lat < least(edge.y1, edge.y2) or lat > greatest(edge.y1, edge.y2) then side
        when {cross_product} = 0 then if(lng >= least(edge.x1, edge.x2) and lng <= greatest(edge.x1, edge.x2), 0, side)
        when (edge.y1 > lat) != (edge.y2 > lat) and ({cross_product} > 0) = (edge.y2 > edge.y1) then -side
        else side
    end)"""
    return f"forall({rings}, ring -> {side_expr} != ring.excluded_side)"
