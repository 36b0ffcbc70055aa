"""Entity resolution: cluster listings of the same flat by exact keys or within tolerances.

Rows that share a key are never compared pairwise. Each is linked to the key's lowest ``listing_id``,
its canonical id, and the connected components of the resulting graph are the flats.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    struct,
)

from fairlease.functions.geo import EARTH_RADIUS_KM
from fairlease.functions.numbers import finite_or_null
from fairlease.functions.text import label
from fairlease.operators.components import connected_components
from fairlease.operators.joins import (
    salt_hot_keys,
    repartition_by_size,
    materialize_in_passes,
    is_tiny,
    lookup,
    sieve,
    sparse_lookup,
)
from fairlease.operators.proximity import HAS_POSITION, HAS_VALID_COORDINATES
from fairlease.operators.spellings import normalize_name
from fairlease.session import run_concurrently
from fairlease.sources.scratch import materialize, materialize_steps

_AXES = ("north", "east", "size", "rent")
_GRID_COLUMNS = tuple(f"cell_{axis}" for axis in _AXES)
_CELL_KEYS = ("kind", *_GRID_COLUMNS)
_AXIS_BOUNDS = tuple((bound, axis) for axis in _AXES for bound in ("min", "max"))
# Attributes that must be equal for two listings to match, unless either value is null.
_MATCH_ATTRIBUTES = ("bhk", "floor", "total_floors", "furnishing")
# Adjacent cells are compared in blocks of this many cells per side, on every axis except rent.
_BLOCK_SIZE = 3
# Region width in blocks, per axis. A cell is shuffled once for each region it overlaps.
_REGION_SIZES = {"north": 4, "east": 4, "size": 1}
_REGION_KEYS = ("city", *(f"region_{axis}" for axis in _REGION_SIZES))
# Without coordinates, the best match must be this many times closer in area and rent than any other flat.
_AMBIGUITY_RATIO = 2
# Expanding search radii for that match, in tolerance units. The smaller ones only save comparisons in dense data.
_SEARCH_RADII = (_AMBIGUITY_RATIO / 64, _AMBIGUITY_RATIO / 8, _AMBIGUITY_RATIO)


@dataclass(frozen=True)
class Tolerance:
    """Match thresholds for two listings of one flat: metres north or east, and ratios for area and rent.

    Matches are transitive, so a flat's ads may span up to ``spread_metres`` and ``spread_steps`` such ratios.
    """

    metres: float = 60
    area_factor: float = 1.04
    price_factor: float = 1.15
    spread_metres: float = 500
    spread_steps: float = 4


DEFAULT_TOLERANCE = Tolerance()


def same_flat_clusters(raw: DataFrame) -> DataFrame:
    """Cluster rows that are transitively linked by URL or by identical coordinates and price."""
    rows = raw.selectExpr("listing_id", "nullif(url, '') as url", "lat", "lng", "price")
    spark = raw.sparkSession
    ids = rows.select("listing_id")

    def find_components() -> DataFrame:
        url_edges, location_price_edges = run_concurrently(
            spark,
            lambda: _edges_to_canonical_ids(rows, ["url"]),
            lambda: _edges_to_canonical_ids(
                rows.filter(HAS_POSITION), ["lat", "lng", "price"]
            ),
        )
        return connected_components(
            url_edges.union(location_price_edges)
        ).withColumnRenamed("node", "listing_id")

    labeled = materialize(
        lookup(
            ids, materialize_steps(spark, "linked", find_components), ["listing_id"]
        ),
        "labeled",
    )
    clustered = labeled.selectExpr(
        "listing_id", "coalesce(component, listing_id) as cluster_id"
    )
    sizes = (
        clustered.groupBy("cluster_id")
        .agg(expr("count(*) as cluster_size"))
        .filter("cluster_size > 1")
    )
    with_sizes = lookup(clustered, materialize(sizes, "cluster_sizes"), ["cluster_id"])
    return with_sizes.selectExpr(
        "listing_id", "cluster_id", "coalesce(cluster_size, 1) as cluster_size"
    )


def match_flats(raw: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE) -> DataFrame:
    """Assign each listing a ``flat_id``, with the flat's listing count, source count and price range.

    Listings match if they share a URL, or are within tolerance on coordinates, area and rent with no
    conflict in bedrooms, floors or furnishing; nulls never conflict. A flat without coordinates is
    merged with the closest flat in its locality if that match is within tolerance and unambiguous.
    A cluster is split if it has drifted too far or if a null has linked conflicting values.

    Listings with coordinates are bucketed into grid cells one tolerance wide, so a cell's members all
    match. Adjacent cells are merged if their bounding boxes are within tolerance. A building with many
    ads therefore costs one cell per flat type instead of pairwise comparisons of its ads.
    """
    spark = raw.sparkSession

    def build_matches() -> DataFrame:
        rows = materialize_steps(
            spark,
            "sightings",
            lambda: _project_to_grid(_with_canonical_ad_id(raw), tolerance),
        )
        grid_components = materialize_steps(
            spark, "near", lambda: connected_components(_cell_edges(rows))
        )
        fallback_edges = materialize_steps(
            spark,
            "pinless",
            lambda: _edges_without_coordinates(
                _distinct_cluster_points(rows, grid_components)
            ),
        )
        components = connected_components(
            grid_components.toDF("a", "b").union(fallback_edges)
        )
        ad_clusters = materialize_steps(
            spark,
            "ads",
            lambda: _split_drifted_clusters(
                _with_cluster_id(rows, components, "inner"), tolerance
            ),
        )
        listings = rows.select("listing_id", "source", "price", "ad_head", "ad")
        return _with_cluster_stats(sparse_lookup(listings, ad_clusters, ["ad"]))

    return materialize_steps(spark, "matched", build_matches)


def _with_canonical_ad_id(raw: DataFrame) -> DataFrame:
    raw = raw.withColumn("url", expr("nullif(url, '')"))
    return sparse_lookup(raw, _canonical_ids(raw, ["url"], "ad_head"), ["url"])


def _with_cluster_id(
    rows: DataFrame, components: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``cluster_id``, the connected component of each row's ad. An inner join drops unmatched ads."""
    joined = sparse_lookup(
        rows, components.withColumnRenamed("node", "ad"), ["ad"], how
    )
    return joined.selectExpr(*rows.columns, "coalesce(component, ad) as cluster_id")


def _with_cluster_stats(matched: DataFrame) -> DataFrame:
    """Add per-flat aggregates to each listing. Singleton clusters skip the shuffle."""
    base_cols = ("listing_id", "source", "price")
    is_singleton_sql = "cluster_id is null and ad_head is null as is_alone"
    rows = materialize(
        matched.selectExpr(
            *base_cols, "coalesce(cluster_id, ad) as flat_id", is_singleton_sql
        ),
        "clustered",
    )
    rent_sql = "if(price > 0, price, null)"
    non_singletons = rows.filter("not is_alone")
    flat_stats = non_singletons.groupBy("flat_id").agg(
        expr("count(*) as n_sightings"),
        expr("count(distinct source) as n_sources"),
        expr(f"min({rent_sql}) as lowest_price"),
        expr(f"max({rent_sql}) as highest_price"),
    )
    singletons = rows.filter("is_alone").selectExpr(
        *base_cols, "flat_id", "1L", "bigint(source is not null)", rent_sql, rent_sql
    )
    return (
        lookup(non_singletons, materialize(flat_stats, "flats"), ["flat_id"])
        .select(*base_cols, *flat_stats.columns)
        .union(singletons)
    )


def _canonical_ids(rows: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    """Return the lowest id as ``output_col`` for each duplicated key, ignoring keys that contain nulls."""
    groups = rows.dropna(subset=keys).groupBy(*keys)
    duplicate_keys = groups.agg(
        expr(f"min(listing_id) as {output_col}"), expr("count(*) as n")
    ).filter("n > 1")
    return materialize(duplicate_keys.drop("n"), "heads")


def _edges_to_canonical_ids(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return an edge from each row with a duplicated, non-null key to that key's lowest id."""
    keyed = rows.select("listing_id", *keys).dropna(subset=keys)
    return lookup(keyed, _canonical_ids(keyed, keys, "head"), keys, "inner").selectExpr(
        "listing_id as a", "head as b"
    )


def _project_to_grid(raw: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return each listing's match attributes, four axis values in tolerance units, and locality and ``kind`` hashes.

    Listings of one ``kind`` share all match attributes and, if they lack coordinates, locality, area and rent.
    """
    steps_per_degree = math.radians(1) * EARTH_RADIUS_KM * 1000 / tolerance.metres
    has_price_and_area = "price > 0 and area_sqft > 0 and area_sqft < double('inf')"
    projected = raw.withColumns(
        {
            "ad": coalesce("ad_head", "listing_id"),
            "floor": finite_or_null("floor") + 0,
            "furnishing": nullif(label("furnishing"), lit("")),
            "name": normalize_name("locality"),
            "north": expr(
                f"if({has_price_and_area} and {HAS_VALID_COORDINATES}, lat * {steps_per_degree}d, null)"
            ),
            "east": expr(
                f"if({has_price_and_area} and {HAS_VALID_COORDINATES}, lng * {steps_per_degree}d, null)"
            ),
            "size": expr(
                f"if({has_price_and_area}, ln(area_sqft) / {math.log(tolerance.area_factor)}d, null)"
            ),
            "rent": expr(
                f"if({has_price_and_area}, ln(price) / {math.log(tolerance.price_factor)}d, null)"
            ),
        }
    ).withColumn(
        "quarter",
        expr("if(name != '' and size is not null, xxhash64(city, name), null)"),
    )
    attributes_sql = f"city, {_null_bitmask_sql()}, {', '.join(_MATCH_ATTRIBUTES)}"
    kind_sql = f"""case
        when north is not null then xxhash64({attributes_sql})
        when quarter is not null then xxhash64({attributes_sql}, quarter, area_sqft, price)
    end as kind"""
    base_cols = ("listing_id", "source", "price", "ad_head", "ad", "city", "quarter")
    return projected.selectExpr(*base_cols, *_MATCH_ATTRIBUTES, *_AXES, kind_sql)


def _null_bitmask_sql() -> str:
    """Return SQL for a bitmask with one bit set per null match attribute."""
    return " + ".join(
        f"if({name} is null, {1 << bit}, 0)"
        for bit, name in enumerate(_MATCH_ATTRIBUTES)
    )


def _expand_by_null_pattern(rows: DataFrame) -> DataFrame:
    """Explode each row by its candidates' null bitmasks in ``present``, hashing the attributes non-null in both.

    Two rows are compatible if and only if they have the same ``stated`` hash when each one's ``gaps``
    equals the other's ``partner_gaps``. This turns the pairwise comparison into a group-by.
    """
    shared_attributes = [
        f"if(getbit(gaps | partner_gaps, {bit}) = 0, {name}, null)"
        for bit, name in enumerate(_MATCH_ATTRIBUTES)
    ]
    exploded = rows.withColumn("partner_gaps", explode("present"))
    return exploded.withColumn(
        "stated", expr(f"xxhash64({', '.join(shared_attributes)})")
    ).drop("present", *_MATCH_ATTRIBUTES)


def _cell_edges(rows: DataFrame) -> DataFrame:
    """Return edges between ads in the same grid cell or in adjacent matching cells."""
    cell_exprs = [f"coalesce(floor({axis}), 0) as cell_{axis}" for axis in _AXES]
    rows = rows.filter("kind is not null").selectExpr("*", *cell_exprs)
    cells = materialize_in_passes(rows, _CELL_KEYS, "cells", _aggregate_cells)
    shared_cells = materialize(
        cells.filter("is_shared").select(*_CELL_KEYS, "head"), "shared"
    )
    intra_cell_edges = sparse_lookup(
        rows.select(*_CELL_KEYS, "ad"), shared_cells, _CELL_KEYS, "inner"
    ).selectExpr("ad as a", "head as b")
    return intra_cell_edges.union(
        materialize_in_passes(
            _explode_to_regions(cells), _REGION_KEYS, "touching", _adjacent_cell_edges
        )
    )


def _aggregate_cells(rows: DataFrame) -> DataFrame:
    """Return each cell's lowest ad id, whether it holds multiple ads, and its members' bounds on each axis."""
    return rows.groupBy(*_CELL_KEYS, "city", *_MATCH_ATTRIBUTES).agg(
        expr("min(ad) as head"),
        expr("min(ad) < max(ad) as is_shared"),
        *[expr(f"min({axis}) as min_{axis}") for axis in _AXES],
        # Leave the max null when it equals the min, so the value is stored only once.
        *[expr(f"nullif(max({axis}), min({axis})) as max_{axis}") for axis in _AXES],
    )


def _upper_bound_sql(axis: str) -> str:
    return f"coalesce(max_{axis}, min_{axis})"


def _block_range_sql(axis: str) -> tuple[str, str]:
    """Return SQL for the first and last block a cell overlaps on an axis, padding its bounds by half a tolerance."""
    return (
        f"floor((min_{axis} - 0.5d) / {_BLOCK_SIZE})",
        f"floor(({_upper_bound_sql(axis)} + 0.5d) / {_BLOCK_SIZE})",
    )


def _explode_to_regions(cells: DataFrame) -> DataFrame:
    """Explode each cell that has coordinates into one row per region it overlaps."""
    rows = cells.dropna(subset=["city", "min_north"])
    for axis, width in _REGION_SIZES.items():
        first, last = (f"floor({bound} / {width})" for bound in _block_range_sql(axis))
        rows = rows.withColumn(
            f"region_{axis}", expr(f"explode(sequence({first}, {last}))")
        )
    return rows.drop(*_CELL_KEYS)


def _explode_to_blocks(cells: DataFrame) -> tuple[DataFrame, list[str]]:
    """Explode a region's cells to the blocks they overlap. Return the rows, co-located by block, and the block keys."""
    rows = repartition_by_size(cells, _REGION_KEYS)
    for axis, width in _REGION_SIZES.items():
        (first, last), region_start = _block_range_sql(axis), f"region_{axis} * {width}"
        blocks_sql = f"sequence(greatest({first}, {region_start}), least({last}, {region_start} + {width - 1}))"
        rows = rows.withColumn(axis, explode(expr(blocks_sql)))
    for axis in _AXES:
        rows = rows.withColumns(
            {
                f"cell_{axis}": floor(f"min_{axis}"),
                f"max_{axis}": expr(_upper_bound_sql(axis)),
            }
        )
    return rows, [*_REGION_KEYS, *_REGION_SIZES]


def _adjacent_cell_edges(cells: DataFrame) -> DataFrame:
    """Return edges between compatible cells whose bounds are within one tolerance on every axis.

    Cells that differ only in attributes a candidate lacks, such as the floors of a tower, are ambiguous
    and do not match it. This bounds the number of cells per block, regardless of the listing count.
    """
    blocks, block_keys = _explode_to_blocks(cells)
    block_window = f"over (partition by {', '.join(block_keys)})"
    blocks = blocks.withColumn("gaps", expr(_null_bitmask_sql())).selectExpr(
        "*",
        f"collect_set(gaps) {block_window} as present",
        f"min(head) {block_window} < max(head) {block_window} as has_others",
    )
    bound_cols = [f"{bound}_{axis}" for bound, axis in _AXIS_BOUNDS]
    candidate_groups = (
        _expand_by_null_pattern(blocks.filter("has_others"))
        .groupBy(*block_keys, "stated", "gaps", "partner_gaps", *_GRID_COLUMNS)
        .agg(
            expr("count(*) as n_alike"),
            *[F.min(name).alias(name) for name in ("head", *bound_cols)],
        )
        .filter("n_alike = 1")
        .groupBy(
            "stated",
            *block_keys,
            least("gaps", "partner_gaps"),
            greatest("gaps", "partner_gaps"),
        )
        .agg(
            collect_list(struct("head", "gaps", "partner_gaps", *bound_cols)).alias(
                "cells"
            )
        )
        .filter("size(cells) > 1")
    )
    within_tolerance = " and ".join(
        f"one.min_{axis} - two.max_{axis} <= 1 and two.min_{axis} - one.max_{axis} <= 1"
        for axis in _AXES
    )
    pairs = candidate_groups.selectExpr("cells", "explode(cells) as one").selectExpr(
        "one", "explode(cells) as two"
    )
    matched_pairs = pairs.filter(
        f"one.head < two.head and one.gaps = two.partner_gaps and {within_tolerance}"
    )
    return matched_pairs.selectExpr("one.head as a", "two.head as b")


def _distinct_cluster_points(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Return each cluster's distinct combinations of locality, attributes, area and rent, with a ``has_pin`` flag."""

    def deduplicate_points(batch: DataFrame) -> DataFrame:
        points = _with_cluster_id(batch, components).groupBy(
            "cluster_id", "quarter", *_MATCH_ATTRIBUTES, "size", "rent"
        )
        return points.agg(expr("count(north) > 0 as has_pin"))

    return materialize_in_passes(
        rows, ["quarter", "size", "rent"], "points", deduplicate_points
    )


def _edges_without_coordinates(points: DataFrame) -> DataFrame:
    """Return at most one edge per flat without coordinates, so it can never merge two flats that have them.

    A flat's search stops once it finds two candidates, or one that no flat outside the radius could make
    ambiguous. This equals an exhaustive search of the locality, but compares only the closest flats in dense data.
    """
    targets = points.filter("quarter is not null").drop("has_pin")
    without_coordinates = (
        points.groupBy("cluster_id")
        .agg(expr("any(has_pin) as has_pin"))
        .filter("not has_pin")
    )
    queries = sparse_lookup(
        targets,
        materialize(without_coordinates, "unpinned"),
        ["cluster_id"],
        "left_semi",
    )
    results = []
    for radius in _SEARCH_RADII:
        queries = materialize(queries, "seekers")
        closest = _closest_flats(queries, targets, radius)
        resolved = materialize(
            closest.filter(
                f"next is not null or {_AMBIGUITY_RATIO} * distance <= {radius}d"
            ),
            "settled",
        )
        queries = lookup(
            queries, resolved.selectExpr("a as cluster_id"), ["cluster_id"], "left_anti"
        )
        results.append(resolved)
    is_unambiguous = f"coalesce(next > {_AMBIGUITY_RATIO} * distance, true)"
    return (
        reduce(DataFrame.union, results)
        .filter(f"distance <= 1 and {is_unambiguous}")
        .select("a", "b")
    )


def _closest_flats(queries: DataFrame, targets: DataFrame, radius: float) -> DataFrame:
    """Find each query flat ``a``'s nearest neighbour ``b`` within the radius, its ``distance`` and the ``next`` distance."""
    block_keys = ["quarter", "size_block", "rent_block"]
    for axis in _AXES[2:]:
        block_index = floor(col(axis) / radius)
        queries = queries.withColumn(
            f"{axis}_block", explode(sequence(block_index - 1, block_index + 1))
        )
        targets = targets.withColumn(f"{axis}_block", block_index)
    if not is_tiny(targets):
        targets, _ = sieve(targets, queries, block_keys)
    targets, queries, block_keys = salt_hot_keys(targets, queries, block_keys)
    combined = targets.withColumn("seeks", lit(False)).unionByName(
        queries.withColumn("seeks", lit(True))
    )
    query_null_masks, target_null_masks = (
        f"collect_set(if({side}, gaps, null)) over (partition by {', '.join(block_keys)})"
        for side in ("seeks", "not seeks")
    )
    combined = repartition_by_size(combined, block_keys).withColumn(
        "gaps", expr(_null_bitmask_sql())
    )
    points = _expand_by_null_pattern(
        combined.withColumn(
            "present", expr(f"if(seeks, {target_null_masks}, {query_null_masks})")
        )
    )
    group_keys = [
        *block_keys,
        "stated",
        "if(seeks, gaps, partner_gaps)",
        "if(seeks, partner_gaps, gaps)",
    ]
    # Flats with identical area and rent are equidistant. Keep three, so two remain even if one is the query flat.
    tie_rank_sql = f"dense_rank() over (partition by {', '.join(group_keys)}, seeks, size, rent order by cluster_id)"
    candidates = (
        points.withColumn("tie", expr(tie_rank_sql))
        .filter("seeks or tie <= 3")
        .groupBy(*map(expr, group_keys))
        .agg(
            expr(
                "collect_list(if(seeks, struct(cluster_id, size, rent), null)) as seekers"
            ),
            expr(
                "collect_list(if(seeks, null, struct(cluster_id, size, rent))) as targets"
            ),
        )
        .selectExpr("targets", "explode(seekers) as one")
        .selectExpr("one", "explode(targets) as two")
        .filter("one.cluster_id != two.cluster_id")
        .withColumn(
            "distance",
            expr("greatest(abs(one.size - two.size), abs(one.rent - two.rent))"),
        )
        .filter(col("distance") <= radius)
        .groupBy(expr("one.cluster_id as a"), expr("two.cluster_id as b"))
        .agg(expr("min(distance) as distance"))
    )
    distance_window = "over (partition by a order by distance, b)"
    ranked = candidates.selectExpr(
        "*",
        f"row_number() {distance_window} as place",
        f"lead(distance) {distance_window} as next",
    )
    return ranked.filter("place = 1").drop("place")


def _split_drifted_clusters(clustered: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return each ``ad`` and its ``cluster_id`` after splitting clusters with excess spread or conflicting attributes.

    An ad is never split: it is assigned by its first listing that has both an area and a rent.
    """
    value_cols = (*_AXES, *_MATCH_ATTRIBUTES)
    first_listings = clustered.groupBy("cluster_id", "ad").agg(
        expr(f"min(struct(size is null, listing_id, {', '.join(value_cols)})) as first")
    )
    ads = materialize(
        first_listings.select(
            "cluster_id", "ad", *[f"first.{name}" for name in value_cols]
        ),
        "ads",
    )
    spread_limits = 2 * [tolerance.spread_metres / tolerance.metres] + 2 * [
        tolerance.spread_steps
    ]
    split_conditions = {
        axis: f"max({axis}) - min({axis}) > {limit}"
        for axis, limit in zip(_AXES, spread_limits)
    }
    split_conditions |= {
        name: f"min({name}) != max({name})" for name in _MATCH_ATTRIBUTES
    }
    clusters_to_split = ads.groupBy("cluster_id").agg(
        *[
            expr(f"{condition} as cut_{name}")
            for name, condition in split_conditions.items()
        ]
    )
    clusters_to_split = materialize(
        clusters_to_split.filter(" or ".join(f"cut_{name}" for name in value_cols)),
        "faulty",
    )
    split_keys = [f"if(cut_{axis}, floor({axis}), null)" for axis in _AXES] + [
        f"if(cut_{name}, {name}, null)" for name in _MATCH_ATTRIBUTES
    ]
    subcluster_sql = f"struct(cluster_id, {', '.join(split_keys)}) as part"
    split_ads = lookup(ads, clusters_to_split, ["cluster_id"], "inner").selectExpr(
        "ad", subcluster_sql
    )
    subcluster_ids = materialize(
        split_ads.groupBy("part").agg(expr("min(ad) as head")), "parts"
    )
    reassigned = materialize(
        lookup(split_ads, subcluster_ids, ["part"]).drop("part"), "moved"
    )
    return lookup(ads, reassigned, ["ad"]).selectExpr(
        "ad", "coalesce(head, cluster_id) as cluster_id"
    )
