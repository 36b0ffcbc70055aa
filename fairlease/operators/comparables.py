"""Find the nearest comparable flats for listings that the model cannot price reliably.

This is an exact k-nearest-neighbour join with no fixed radius. Flats are sorted along a space-filling curve within
each city, bedroom count and area band, then split into equal-sized tiles, so a dense building spans many tiles. A
subject's neighbours on the curve are valid comparables, which gives an upper bound on its search radius. Tiles
within that radius are found by traversing a bounding-box tree, so the cost scales with the number of tiles rather
than the number of tile pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from fairlease.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from fairlease.functions.numbers import round_half_even
from fairlease.operators.cleaning import filter_and_normalize
from fairlease.operators.decisions import DEFAULT_POLICY, PricingPolicy
from fairlease.operators.joins import salt_hot_keys, repartition_by_size, lookup
from fairlease.operators.matching import same_flat_clusters
from fairlease.operators.ordering import with_running_count
from fairlease.session import run_concurrently
from fairlease.sources.scratch import materialize, materialize_steps

_MARKET_KEYS = ("city", "bhk")
# Flats that match on all of these keys have the same neighbours.
_SEARCH_POINT_KEYS = (*_MARKET_KEYS, "lat", "lng", "area_sqft")
# Number of children (boxes or tiles) per node of the bounding-box tree.
_FAN_OUT = 16
# Search radius tolerance, because distances are compared after rounding to two decimals.
_ROUNDING_KM = 0.006


@dataclass(frozen=True)
class ComparableRules:
    """Select ``count`` flats within ``1 / area_parts`` of the subject's area. ``tile_size`` only affects performance."""

    count: int = 5
    area_parts: int = 5
    tile_size: int = 64


def comparables_for_manual_pricing(
    raw: DataFrame,
    rules: ComparableRules = ComparableRules(),
    policy: PricingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per manually priced listing and nearest comparable, with the suggested rent.

    A comparable is a different flat with the same city and bedroom count and a similar area. Duplicate listings of a
    flat are reduced to the first. Distance ties are broken by lowest id. Listings without coordinates are excluded.
    """
    geolocated = materialize_steps(
        raw.sparkSession, "pinned", lambda: _geolocated_listings(raw, policy)
    )
    subjects = materialize(
        geolocated.filter("is_manual").select(
            "listing_id", "cluster_id", *_SEARCH_POINT_KEYS
        ),
        "subjects",
    )
    offer_columns = geolocated.drop("is_manual", "is_repeated").columns
    first_per_cluster = (
        geolocated.filter("is_repeated")
        .groupBy("cluster_id")
        .agg(F.min(struct(*offer_columns)).alias("first"))
    )
    offers = (
        geolocated.filter("not is_repeated")
        .select(offer_columns)
        .union(materialize(first_per_cluster.select("first.*"), "firsts"))
    )

    # Fetch one extra neighbour, because the results may include the subject's own flat.
    nearest = _nearest(
        subjects.select(*_SEARCH_POINT_KEYS).distinct(), offers, rules.count + 1, rules
    )
    comparables_sql = f"slice(filter(found, one -> one.cluster_id != cluster_id), 1, {rules.count}) as found"
    rates = "sort_array(found.rent_per_sqft)"
    median_rate = (
        f"(get({rates}, (size(found) - 1) div 2) + get({rates}, size(found) div 2)) / 2"
    )
    return (
        lookup(subjects, nearest, _SEARCH_POINT_KEYS, "inner")
        .selectExpr("listing_id", "area_sqft", comparables_sql)
        .selectExpr(
            "listing_id",
            f"area_sqft * ({median_rate}) as suggested_rent",
            "posexplode(found) as (at, one)",
        )
        .selectExpr(
            "listing_id",
            "at + 1 as place",
            "one.listing_id as comparable_id",
            "one.km as distance_km",
            "one.price as comparable_rent",
            "suggested_rent",
        )
    )


def _geolocated_listings(raw: DataFrame, policy: PricingPolicy) -> DataFrame:
    """Return clean listings that have coordinates, with ``cluster_id``, ``is_repeated`` and ``is_manual``."""
    listings = materialize(
        filter_and_normalize(raw).select(
            "listing_id", *_SEARCH_POINT_KEYS, "locality", "price", "rent_per_sqft"
        ),
        "listings",
    )
    locality_singletons = listings.groupBy("locality").agg(
        expr("min(listing_id) as listing_id"), expr("count(locality) as n")
    )
    locality_singletons = locality_singletons.filter("n = 1").drop("locality")
    geolocated = listings.dropna(subset=["lat", "lng"]).drop("locality")
    return (
        geolocated.join(same_flat_clusters(raw), "listing_id")
        .join(locality_singletons, "listing_id", "left")
        .selectExpr(
            *geolocated.columns,
            "cluster_id",
            "cluster_size > 1 as is_repeated",
            f"bhk >= {policy.manual_bedrooms} or n = 1 as is_manual",
        )
    )


def _nearest(
    search_points: DataFrame, offers: DataFrame, count: int, rules: ComparableRules
) -> DataFrame:
    """Return each search point with ``found``, its ``count`` nearest offers of similar area, sorted by distance."""
    search_points = materialize(
        search_points.withColumn("spot", monotonically_increasing_id()), "spots"
    )
    tiled = _with_tiles(
        search_points.unionByName(
            _prune_dominated_candidates(offers, count, rules), allowMissingColumns=True
        ),
        rules,
    )
    offers, search_points = tiled.filter("listing_id is not null"), tiled.filter(
        "listing_id is null"
    )
    output_columns = ("listing_id", "cluster_id", "price", "rent_per_sqft")

    def join_candidates(probes: DataFrame, *extra_columns: str) -> DataFrame:
        offer = struct(*_SEARCH_POINT_KEYS[2:], *extra_columns).alias("offer")
        tile_offers = offers.select(*_MARKET_KEYS, col("tile").alias("visited"), offer)
        probes, tile_offers, join_keys = salt_hot_keys(
            probes, tile_offers, [*_MARKET_KEYS, "visited"]
        )
        joined = repartition_by_size(probes, join_keys).join(tile_offers, join_keys)
        similar_area = joined.filter(
            f"{rules.area_parts} * abs(offer.area_sqft - area_sqft) <= area_sqft"
        )
        return similar_area.withColumn(
            "km", haversine_km("lat", "lng", "offer.lat", "offer.lng")
        )

    tile_size = rules.tile_size
    span = max(count, rules.tile_size // 2)
    adjacent_tiles = f"sequence(greatest(n_before - {span}, 0) div {tile_size}, (n_before + {span}) div {tile_size})"
    neighbours = join_candidates(
        search_points.withColumn("visited", explode(expr(adjacent_tiles)))
    )
    neighbours = neighbours.select("spot", round_half_even("km", 2).alias("km"))
    search_radii = _limit_per_key(neighbours, ["spot"], ["km"], count).groupBy("spot")
    search_radii = search_radii.agg(
        expr(f"if(count(*) = {count}, max(km), null) + {_ROUNDING_KM} as reach")
    )
    points_with_radius, boxes = run_concurrently(
        tiled.sparkSession,
        lambda: materialize(
            search_points.join(search_radii, "spot", "left").fillna(
                float("inf"), "reach"
            ),
            "seekers",
        ),
        lambda: materialize(_bounding_boxes(offers), "boxes"),
    )

    tile_pairs = _find_candidate_tiles(
        _bounding_boxes(points_with_radius, F.max("reach").alias("widest")),
        boxes,
        rules,
    )
    probes = lookup(
        points_with_radius,
        tile_pairs.select(*_MARKET_KEYS, "tile", "visited", "box"),
        [*_MARKET_KEYS, "tile"],
        "inner",
    )
    candidates = join_candidates(
        probes.filter(_may_hold_comparables("{axis}", "reach", rules)), *output_columns
    ).filter("km <= reach")
    candidates = candidates.select(
        *_SEARCH_POINT_KEYS,
        round_half_even("km", 2).alias("km"),
        *[f"offer.{name}" for name in output_columns],
    )
    closest = _limit_per_key(
        candidates, _SEARCH_POINT_KEYS, ["km", "listing_id"], count
    ).groupBy(*_SEARCH_POINT_KEYS)
    return materialize(
        closest.agg(
            sort_array(collect_list(struct("km", *output_columns))).alias("found")
        ),
        "nearest",
    )


def _area_band(rules: ComparableRules) -> Column:
    """Bucket areas on a log scale so that any two areas in a band are within the area tolerance."""
    return expr(f"floor(ln(area_sqft) / log1p(1 / {rules.area_parts}))")


def _prune_dominated_candidates(
    offers: DataFrame, count: int, rules: ComparableRules
) -> DataFrame:
    """Prune offers in dense buildings, where all distances tie and the lowest ids are selected.

    A subject that matches an offer also matches every offer between it and one end of its area band. An offer with
    ``count`` lower ids on both sides is therefore never selected, which is guaranteed when each of ``count`` hash
    buckets has a lower id on both sides. Buildings whose offers fit in one tile are not pruned.
    """
    with_building = offers.withColumn("building", F.hash(*_MARKET_KEYS, "lat", "lng"))
    dense_buildings = materialize(
        with_building.groupBy("building").count().filter(f"count > {rules.tile_size}"),
        "crowds",
    )
    dense_offers, sparse_offers = (
        lookup(with_building, dense_buildings, ["building"], how).drop("building")
        for how in ("left_semi", "left_anti")
    )
    top_offers = _limit_per_key(
        dense_offers, _SEARCH_POINT_KEYS, ["listing_id"], count
    ).withColumn("share", spark_partition_id())
    # Dominance holds within any subset of a building's offers, so each partition is pruned independently.
    building_window = Window.partitionBy(
        *_MARKET_KEYS, "lat", "lng", _area_band(rules), "share"
    )
    bucket_min_ids = [
        expr(f"min(if(pmod(hash(listing_id), {count}) = {bucket}, listing_id, null))")
        for bucket in range(count)
    ]
    area_windows = [
        building_window.orderBy(direction("area_sqft")) for direction in (asc, desc)
    ]
    is_dominated = reduce(
        and_,
        [
            min_id.over(window) < col("listing_id")
            for window in area_windows
            for min_id in bucket_min_ids
        ],
    )
    flagged = materialize(top_offers, "offers").withColumn("beaten", is_dominated)
    return sparse_offers.union(
        materialize(
            flagged.filter("beaten is not true").select(offers.columns), "offers"
        )
    )


def _limit_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Keep the first ``count`` rows per key. Spark applies the limit per task first, so hot keys shuffle few rows."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(f"_place <= {count}").drop("_place")
    )


def _with_tiles(points: DataFrame, rules: ComparableRules) -> DataFrame:
    """Add each point's running offer count along a Z-order curve, its ``tile`` and its unit vector."""
    # Parsing binary digits as base 4 inserts a zero between adjacent bits, so the axes can be interleaved.
    lat_bits, lng_bits = (
        f"bigint(conv(bin(bigint(pmod({axis}, 360) * 65536)), 4, 10))"
        for axis in ("lat", "lng")
    )
    order = [
        *_MARKET_KEYS,
        _area_band(rules),
        expr(f"2 * {lat_bits} + {lng_bits}"),
        *_SEARCH_POINT_KEYS[2:],
        "listing_id",
    ]
    counted = with_running_count(points, order, "listing_id is not null", "n_before")
    vector = [f"{value} as {axis}" for axis, value in unit_vector("lat", "lng").items()]
    return counted.selectExpr("*", f"n_before div {rules.tile_size} as tile", *vector)


def _bounding_boxes(
    df: DataFrame, *aggregates: Column, ends: str = "{axis}"
) -> DataFrame:
    """Compute each tile's ``box`` over position and area. To merge boxes, pass their bound name template as ``ends``."""
    bounds = [(end, axis) for axis in (*"xyz", "area_sqft") for end in ("min", "max")]
    box = ", ".join(
        f"{end}({ends.format(end=end, axis=axis)}) as {end}_{axis}"
        for end, axis in bounds
    )
    return df.groupBy(*_MARKET_KEYS, "tile").agg(
        expr(f"struct({box}) as box"), *aggregates
    )


def _find_candidate_tiles(
    subject_boxes: DataFrame, offer_boxes: DataFrame, rules: ComparableRules
) -> DataFrame:
    """Traverse the tree top-down to pair each subject ``tile`` with candidate tiles (``visited``) and their ``box``."""
    widths = [1]
    extents = offer_boxes.groupBy(*_MARKET_KEYS).agg(
        expr("max(tile) - min(tile) as extent")
    )
    max_extent = extents.agg(F.max("extent")).first()[0] or 0
    while widths[0] * _FAN_OUT < max_extent:
        widths.insert(0, widths[0] * _FAN_OUT)

    tile_pairs = subject_boxes.withColumnRenamed("box", "home").withColumn(
        "visited", lit(0)
    )
    for width in widths:
        level = _bounding_boxes(
            offer_boxes.withColumn("tile", expr(f"tile div {width}")),
            ends="box.{end}_{axis}",
        )
        parent = "0" if width == widths[0] else f"tile div {_FAN_OUT}"
        children = level.selectExpr(
            *_MARKET_KEYS, f"{parent} as visited", "tile as child", "box"
        )
        expanded = lookup(
            tile_pairs.drop("box"), children, [*_MARKET_KEYS, "visited"], "inner"
        )
        in_range = expanded.filter(
            _may_hold_comparables("home.{end}_{axis}", "widest", rules)
        )
        tile_pairs = materialize(
            in_range.drop("visited").withColumnRenamed("child", "visited"), "routes"
        )
    return tile_pairs


def _may_hold_comparables(
    subject_template: str, radius_column: str, rules: ComparableRules
) -> Column:
    """Check whether ``box`` is within the search radius and area tolerance of the bounds named by ``subject_template``."""
    min_area, max_area = (
        subject_template.format(end=end, axis="area_sqft") for end in ("min", "max")
    )
    too_large = f"{rules.area_parts} * (box.min_area_sqft - {max_area}) > {max_area}"
    too_small = f"{rules.area_parts} * ({min_area} - box.max_area_sqft) > {min_area}"
    return (
        _min_box_distance_km(subject_template, "box.{end}_{axis}") <= col(radius_column)
    ) & ~expr(f"{too_large} or {too_small}")


def _min_box_distance_km(one: str, other: str) -> Column:
    """Return a lower bound on the distance between two boxes, each given as a column name template for its bounds."""

    def gap_sql(min_template: str, max_template: str, axis: str) -> str:
        return f"{min_template.format(end='min', axis=axis)} - {max_template.format(end='max', axis=axis)}"

    squared_gaps = [
        f"pow(greatest({gap_sql(one, other, axis)}, {gap_sql(other, one, axis)}, 0), 2)"
        for axis in "xyz"
    ]
    return expr(f"{EARTH_RADIUS_KM} * sqrt({' + '.join(squared_gaps)})")
