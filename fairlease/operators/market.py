"""Market analytics queries over cleaned listings and the locality table.

Rates are scaled to integer tenths (or twentieths, for medians) before averaging, so a mean
that falls on a rounding tie does not depend on summation order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_position, col, desc, expr, lit, row_number

from fairlease.functions.numbers import divide_half_away
from fairlease.operators.joins import attach, lookup, materialize_aggregate
from fairlease.operators.localities import TIERS, exact_rate, with_locality
from fairlease.operators.ordering import top_n, with_row_number
from fairlease.operators.proximity import WALKING_KM
from fairlease.operators.quantiles import (
    median_sql,
    value_counts,
    with_cumulative_counts,
)
from fairlease.schemas import LOCALITIES
from fairlease.sources.scratch import materialize

UNKNOWN = "unknown"
UNRESTRICTED = "ALL"

_MEDIAN_IN_TWENTIETHS_SQL = "bigint(rint(median_rent_per_sqft * 20))"
_MOST_EXPENSIVE_FIRST = ("-median_rent_per_sqft", "locality")


def rent_by_tier_and_bedrooms(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Return the mean rent and rate by tier and bedroom count, cheapest tier first."""
    # Pre-aggregate so the join sees only a few rows per locality, regardless of skew.
    locality_totals = listings.groupBy("locality", "bhk").agg(
        expr("count(*) as listings"),
        expr("sum(price) as rupees"),
        expr("sum(bigint(rint(rent_per_sqft * 10))) as tenths"),
    )
    return (
        locality_totals.join(localities.select("locality", "tier"), "locality")
        .groupBy("tier", "bhk")
        .agg(
            expr("sum(listings) as n"),
            divide_half_away("sum(rupees)", "sum(listings)").alias("avg_rent"),
            (divide_half_away("sum(tenths)", "sum(listings)") / 10).alias(
                "avg_rent_psf"
            ),
        )
        .orderBy(array_position(lit(list(TIERS)), col("tier")), "bhk")
    )


def most_expensive_localities(
    localities: DataFrame, limit: int = 15, min_listings: int = 2
) -> DataFrame:
    """Return the most expensive localities with at least ``min_listings`` listings, numbered by ``place``."""
    eligible = localities.filter(f"n_listings >= {min_listings}")
    return top_n(
        eligible.select("locality", "median_rent_per_sqft", "tier"),
        _MOST_EXPENSIVE_FIRST,
        limit,
    )


def rank_localities_with_gap(
    localities: DataFrame, limit: int = 15, min_listings: int = 2
) -> DataFrame:
    """Rank the most expensive localities that meet ``min_listings`` and add their gap to the mean of all that do."""
    eligible = localities.filter(f"n_listings >= {min_listings}")
    market_totals = materialize_aggregate(
        eligible.selectExpr(
            "count(*) as n_solid", f"sum({_MEDIAN_IN_TWENTIETHS_SQL}) as twentieths"
        ),
        (),
    )
    gap_tenths = divide_half_away(
        f"{_MEDIAN_IN_TWENTIETHS_SQL} * n_solid - twentieths", "2 * n_solid"
    )
    top_localities = top_n(
        eligible.select("locality", "tier", "n_listings", "median_rent_per_sqft"),
        _MOST_EXPENSIVE_FIRST,
        limit,
    )
    # Every more expensive locality is also in the top N, so the rank is the minimum row number among ties.
    rank = expr("bigint(min(place) over (partition by median_rent_per_sqft))")
    ranked = attach(top_localities, market_totals, ()).withColumns(
        {"psf_rank": rank, "gap_to_city_avg": gap_tenths / 10}
    )
    return ranked.orderBy("place").drop("place", *market_totals.columns)


def locality_ranking(localities: DataFrame) -> DataFrame:
    """Rank all localities by descending median rate, breaking ties by name."""
    sort_order = [desc("median_rent_per_sqft"), "locality"]
    return with_row_number(localities.select(LOCALITIES.names), sort_order, "psf_rank")


def metro_premium(localities: DataFrame, near_km: float = WALKING_KM) -> DataFrame:
    """Average the median rates of localities near and far from a station, excluding null distances."""
    return (
        localities.filter("avg_metro_km is not null")
        .groupBy(
            expr(f"if(avg_metro_km <= {near_km}, 'near_metro', 'far_metro') as band")
        )
        .agg(
            expr("count(*) as n_localities"),
            (
                divide_half_away(f"sum({_MEDIAN_IN_TWENTIETHS_SQL})", "2 * count(*)")
                / 10
            ).alias("avg_rent_psf"),
        )
        .orderBy(desc("avg_rent_psf"), "band")
    )


def furnishing_breakdown(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Return listing count, rent and furnishing share, cubed by tier, bedroom count and furnishing."""
    tiered = with_locality(
        listings.select("listing_id", "locality", "bhk", "furnishing", "price"),
        localities,
        "tier",
    )
    group_totals = (
        tiered.fillna(UNKNOWN, ["tier", "furnishing"])
        .groupBy("tier", "bhk", "furnishing")
        .agg(expr("count(*) as n"), expr("sum(price) as total_rent"))
    )
    cubed = group_totals.cube("tier", "bhk", "furnishing").agg(
        expr("sum(n) as n"), expr("sum(total_rent) as total_rent")
    )
    return cubed.selectExpr(
        *[
            f"coalesce(string({dimension}), '{UNRESTRICTED}') as {dimension}"
            for dimension in ("tier", "bhk", "furnishing")
        ],
        "n",
        "n / max(n) over (partition by tier, bhk) as share",
        "total_rent",
        "total_rent / n as avg_rent",
    )


def source_cross_check(listings: DataFrame) -> DataFrame:
    """Compare each source's median rate in a locality with the median of all other sources there.

    The other sources' listings are never expanded per source. Their k-th rate is the locality's rate at rank
    k plus the number of the source's own listings that precede it, so the cost stays linear in the
    value counts regardless of the number of sources.
    """
    keys = ["locality", "source"]
    source_counts = materialize(
        value_counts(listings, keys, ["rent_per_sqft"]), "source_counts"
    )
    pooled_counts = with_cumulative_counts(
        source_counts.groupBy("locality", "measure", "value").agg(expr("sum(n) as n")),
        ["locality"],
    )
    pooled_counts = materialize(pooled_counts, "pooled_counts")
    cumulative_source_counts = with_cumulative_counts(
        source_counts.join(
            pooled_counts.selectExpr(
                "locality", "value", "upto - n as pooled_below", "total as pooled_total"
            ),
            ["locality", "value"],
        ),
        keys,
    ).selectExpr(
        "*",
        "pooled_below - (upto - n) as others_below",
        "pooled_total - total as n_other",
    )
    other_median_ranks = ("(n_other + 1) div 2", "n_other div 2 + 1")
    pooled_ranks = [
        f"max({rank}) + sum(if(others_below < {rank}, n, 0))"
        for rank in other_median_ranks
    ]
    source_stats = (
        cumulative_source_counts.filter("n_other > 0")
        .groupBy(*keys)
        .agg(
            expr("max(total) as n_listings"),
            exact_rate(median_sql("rent_per_sqft")).alias("median_rent_per_sqft"),
            expr("max(n_other) as n_other"),
            expr(f"array({', '.join(pooled_ranks)}) as middle_places"),
        )
    )
    # Each cumulative histogram has one entry per distinct rate, so the range allowed by cleaning bounds its size.
    histograms = pooled_counts.groupBy("locality").agg(
        expr("sort_array(collect_list(struct(upto, value))) as ladder")
    )
    low, high = (
        f"filter(ladder, step -> step.upto >= middle_places[{i}])[0].value"
        for i in (0, 1)
    )
    return (
        lookup(source_stats, histograms, ["locality"])
        .withColumn("other_median", exact_rate(f"({low} + {high}) / 2"))
        .withColumn(
            "gap_pct",
            expr("100 * (median_rent_per_sqft - other_median) / other_median"),
        )
        .drop("middle_places", "ladder")
    )


def rent_area_points(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Return one rent-versus-area scatter plot point per listing, with its locality's tier and medians."""
    locality_columns = ("tier", "median_rent", "median_rent_per_sqft")
    points = listings.select("listing_id", "locality", "area_sqft", "price")
    return with_locality(points, localities, *locality_columns).select(
        *points.columns, *locality_columns
    )


def sample_points(
    points: DataFrame, samples_per_tier: int = 1_000, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample stratified by tier; ``weight`` is the number of points each row represents.

    Each tier is sampled uniformly by taking the points with the lowest ID hashes. Points whose hash is far too
    high to be selected are filtered out before the shuffle (the probability of a shortfall is below 1e-40).
    """
    tiered = points.fillna(UNKNOWN, ["tier"]).select(
        "tier", "listing_id", "area_sqft", "price"
    )
    tier_counts = materialize_aggregate(
        tiered.groupBy("tier").agg(expr("count(*) as n_points")), ["tier"]
    )
    candidates = (
        attach(tiered, tier_counts, ["tier"])
        .withColumn(
            "draw", expr(f"xxhash64('sample', {seed}, listing_id) / pow(2, 64) + 0.5")
        )
        .filter(f"draw <= {2 * samples_per_tier + 200} / n_points")
    )
    tier_window = Window.partitionBy("tier")
    ranked = candidates.withColumn(
        "luck", row_number().over(tier_window.orderBy("draw", "listing_id"))
    )
    return ranked.filter(f"luck <= {samples_per_tier}").select(
        "tier",
        row_number().over(tier_window.orderBy("listing_id")).alias("sample_no"),
        "listing_id",
        "area_sqft",
        "price",
        expr(f"n_points / least(n_points, {samples_per_tier}) as weight"),
    )
