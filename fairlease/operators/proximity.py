"""Nearest-neighbour and radius spatial joins between listings and metro stations."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
)

from fairlease.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from fairlease.functions.kernels import TIE_TOLERANCE, StationFinder
from fairlease.functions.numbers import round_half_even
from fairlease.operators.joins import lookup
from fairlease.operators.quantiles import (
    count_sql,
    median_sql,
    value_counts,
    with_cumulative_counts,
)
from fairlease.schemas import DOUBLE, LONG, make_schema
from fairlease.sources.scratch import materialize

BROADCAST_STATIONS_SETTING = "spark.fairlease.broadcastStations"
BROADCAST_STATIONS = 100_000
WALKING_KM = 1.5

HAS_POSITION = "abs(lat) < double('inf') and abs(lng) < double('inf')"
HAS_VALID_COORDINATES = "abs(lat) <= 90 and abs(lng) <= 180 and lat != 0 and lng != 0"

# Grid resolutions in cells per Earth radius. Cell widths range from about 1,600 km down to 10 cm.
_GRID_STEPS = [4 * 8**level for level in range(9)]
_CANDIDATES_PER_CELL = 32


def usable_stations(stations: DataFrame) -> DataFrame:
    """Keep stations with finite, non-zero coordinates. Zero is a placeholder for an unknown coordinate."""
    return stations.filter(f"{HAS_POSITION} and lat != 0 and lng != 0")


def with_nearest_station(
    points: DataFrame, stations: DataFrame, market_col: str | None = None
) -> DataFrame:
    """Add ``station_id`` and ``metro_km`` for the nearest usable station, with no distance limit.

    Ties go to the lowest id, and both columns are null for a point without coordinates. ``market_col``
    names a string column in both tables, such as the city, on which point and station must match.

    A station table within the size limit is broadcast to avoid shuffling the points. A larger
    table is searched with joins instead. Both strategies are exact.
    """
    market = col(market_col) if market_col else lit("")
    candidates = usable_stations(stations).filter(market.isNotNull())
    candidates = candidates.select(market.alias("_market"), "station_id", "lat", "lng")
    broadcast_limit = int(
        points.sparkSession.conf.get(
            BROADCAST_STATIONS_SETTING, str(BROADCAST_STATIONS)
        )
    )
    collected_stations = candidates.limit(broadcast_limit + 1).toArrow()
    if len(collected_stations) <= broadcast_limit:
        with_nearest = points.withColumn(
            "_nearest",
            _make_nearest_station_udf(collected_stations)(market, "lat", "lng"),
        )
    else:
        with_market = points.withColumn("_market", market)
        with_nearest = lookup(
            with_market,
            _search_with_joins(with_market, candidates),
            ["_market", "lat", "lng"],
        )
    return with_nearest.select(
        *points.columns,
        "_nearest.station_id",
        round_half_even("_nearest.km", 2).alias("metro_km"),
    )


def with_metro_km(
    points: DataFrame, stations: DataFrame, market_col: str | None = None
) -> DataFrame:
    """Add ``metro_km``, the distance to the nearest usable station, rounded to two decimals."""
    return with_nearest_station(points, stations, market_col).drop("station_id")


def nearest_stations(listings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the id, name and distance of each listing's nearest station."""
    nearest = with_nearest_station(
        listings.select("listing_id", "lat", "lng"), stations
    )
    with_names = lookup(
        nearest,
        stations.selectExpr("station_id", "name as station_name"),
        ["station_id"],
    )
    return with_names.select("listing_id", "station_id", "station_name", "metro_km")


def within_radius(
    points: DataFrame, stations: DataFrame, radius_km: float
) -> DataFrame:
    """Return one row per point and ``station_id`` whose distance, rounded to two decimals, is at most the radius.

    Grid cells are one radius wide. Each station is replicated to its own cell and the adjacent
    ones, so points need only an equi-join on their cell.
    """
    cell_width = 2 * math.sin(min((radius_km + 0.006) / EARTH_RADIUS_KM, math.pi) / 2)
    cell_cols = {
        axis: expr(f"floor({value} / {cell_width!r}d)")
        for axis, value in unit_vector("lat", "lng").items()
    }
    station_cells = usable_stations(stations)
    for axis, cell_index in cell_cols.items():
        station_cells = station_cells.withColumn(
            axis, explode(sequence(cell_index - 1, cell_index + 1))
        )
    station_cells = materialize(
        station_cells.selectExpr(
            *cell_cols, "station_id", "lat as station_lat", "lng as station_lng"
        ),
        "circles",
    )
    return (
        lookup(
            points.filter(HAS_POSITION).withColumns(cell_cols),
            station_cells,
            list(cell_cols),
            "inner",
        )
        .withColumn("km", haversine_km("lat", "lng", "station_lat", "station_lng"))
        .filter(round_half_even("km", 2) <= radius_km)
        .select(*points.columns, "station_id")
    )


def catchment_rents(
    listings: DataFrame, stations: DataFrame, radius_km: float = WALKING_KM
) -> DataFrame:
    """Return the listing count and exact median rents around each usable station. Catchments may overlap."""
    nearby = within_radius(
        listings.select("listing_id", "lat", "lng", "price", "rent_per_sqft"),
        stations,
        radius_km,
    )
    counts = value_counts(nearby, ["station_id"], ["price", "rent_per_sqft"])
    rents = (
        with_cumulative_counts(counts, ["station_id"])
        .groupBy("station_id")
        .agg(
            expr(f"{count_sql('price')} as n_listings"),
            expr(f"{median_sql('price')} as median_rent"),
            round_half_even(median_sql("rent_per_sqft"), 2).alias(
                "median_rent_per_sqft"
            ),
        )
    )
    station_details = usable_stations(stations).select(
        "station_id", "name", "is_interchange"
    )
    return station_details.join(rents, "station_id", "left").fillna({"n_listings": 0})


def _make_nearest_station_udf(stations: pa.Table):
    """Build an Arrow UDF that maps market, lat and lng to the nearest of the given stations."""
    stations = stations.sort_by("station_id")
    markets = pc.unique(stations["_market"]).to_pylist()
    station_market_ids = pc.index_in(
        stations["_market"], pa.array(markets, pa.string())
    ).to_numpy()
    station_ids = stations["station_id"].combine_chunks()
    coordinates = np.column_stack(
        [stations["lat"].to_numpy(), stations["lng"].to_numpy()]
    )
    indices_by_market = [
        np.flatnonzero(station_market_ids == market_id)
        for market_id in range(len(markets))
    ]
    finders = [StationFinder(coordinates[indices]) for indices in indices_by_market]

    @arrow_udf(make_schema(km=DOUBLE, station_id=LONG))
    def nearest_station(market: pa.Array, lat: pa.Array, lng: pa.Array) -> pa.Array:
        points = np.column_stack(
            [lat.to_numpy(zero_copy_only=False), lng.to_numpy(zero_copy_only=False)]
        )
        market_ids = (
            pc.index_in(market, pa.array(markets, market.type)).fill_null(-1).to_numpy()
        )
        is_valid = (market_ids >= 0) & np.isfinite(points).all(axis=1)
        km = np.zeros(len(points))
        nearest_indices = np.zeros(len(points), dtype=np.int64)
        for market_id in np.unique(market_ids[is_valid]):
            in_market = is_valid & (market_ids == market_id)
            local_indices, km[in_market] = finders[market_id].nearest(points[in_market])
            nearest_indices[in_market] = indices_by_market[market_id][local_indices]
        result_arrays = [
            km,
            station_ids.take(pa.array(nearest_indices, mask=~is_valid)),
        ]
        return pa.StructArray.from_arrays(
            result_arrays, ["km", "station_id"], mask=pa.array(~is_valid)
        )

    return nearest_station


def _search_with_joins(points: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute ``_nearest`` for each distinct position with a coarse-to-fine grid search.

    Each occupied cell inherits its parent's candidate stations and prunes those that cannot be nearest to
    any point in it, until all cells have only a few left. Distant points cost no more than nearby ones.
    """
    axes = unit_vector("lat", "lng")
    positions = points.filter(HAS_POSITION).select("_market", "lat", "lng").distinct()
    positions = materialize(
        positions.selectExpr(
            "*", *[f"{value} as {axis}" for axis, value in axes.items()]
        ),
        "pins",
    )
    vector_sql = ", ".join(f"{value} as {axis}" for axis, value in axes.items())
    candidates = (
        stations.groupBy("_market", "lat", "lng")
        .agg(expr("min(station_id) as station_id"))
        .selectExpr(
            "_market",
            "'' as cell",
            "station_id",
            f"struct(lat, lng, {vector_sql}) as station",
        )
    )
    cell = lit("")
    for resolution in _GRID_STEPS[_choose_start_level(positions, stations) :]:
        parent, cell = cell, _grid_cell(resolution)
        candidates = _refine_cell_candidates(candidates, positions, parent, cell)
        if (
            candidates.groupBy("_market", "cell")
            .count()
            .filter(f"count > {_CANDIDATES_PER_CELL}")
            .isEmpty()
        ):
            break
    nearest = (
        lookup(
            positions.withColumn("cell", cell), candidates, ["_market", "cell"], "inner"
        )
        .withColumn("km", haversine_km("lat", "lng", "station.lat", "station.lng"))
        .groupBy("_market", "lat", "lng")
        .agg(expr("min(struct(km, station_id)) as _nearest"))
    )
    return materialize(nearest, "nearest")


def _grid_cell(resolution: int) -> Column:
    return expr(
        f"concat_ws(' ', floor(x * {resolution}), floor(y * {resolution}), floor(z * {resolution}))"
    )


def _choose_start_level(positions: DataFrame, stations: DataFrame) -> int:
    """Return the finest level at which cross-joining occupied cells and stations costs no more than the final join."""
    cell_count_exprs = [
        approx_count_distinct(_grid_cell(resolution), 0.2) for resolution in _GRID_STEPS
    ]
    n_positions, *cell_counts = positions.agg(count("*"), *cell_count_exprs).first()
    n_stations = stations.count()
    within_budget = [
        n_cells * n_stations <= _CANDIDATES_PER_CELL * (n_positions + n_stations)
        for n_cells in cell_counts
    ]
    return max([level for level, fits in enumerate(within_budget) if fits], default=0)


def _refine_cell_candidates(
    candidates: DataFrame, positions: DataFrame, parent: Column, cell: Column
) -> DataFrame:
    """Assign each cell its parent's candidates, pruning those always farther than the station nearest its centre."""
    bounding_boxes = positions.groupBy(
        "_market", parent.alias("parent"), cell.alias("cell")
    ).agg(
        *[expr(f"(max({axis}) + min({axis})) / 2 as centre_{axis}") for axis in "xyz"],
        *[expr(f"(max({axis}) - min({axis})) / 2 as reach_{axis}") for axis in "xyz"],
    )
    parent_candidates = candidates.withColumnRenamed("cell", "parent")
    cell_candidates = lookup(
        parent_candidates,
        materialize(bounding_boxes, "boxes"),
        ["_market", "parent"],
        "inner",
    )
    dot_product_sql = " + ".join(f"station.{axis} * centre_{axis}" for axis in "xyz")
    nearest_to_centre = cell_candidates.groupBy("_market", "cell").agg(
        expr(f"max_by(station, {dot_product_sql}) as leader")
    )
    deltas = {axis: f"(station.{axis} - leader.{axis})" for axis in "xyz"}
    max_margin_sql = " + ".join(
        f"{delta} * centre_{axis} + abs({delta}) * reach_{axis}"
        for axis, delta in deltas.items()
    )
    joined = lookup(
        cell_candidates,
        materialize(nearest_to_centre, "leaders"),
        ["_market", "cell"],
        "inner",
    )
    remaining = joined.filter(f"{max_margin_sql} >= -{TIE_TOLERANCE}").select(
        "_market", "cell", "station_id", "station"
    )
    return materialize(remaining, "rivals")
