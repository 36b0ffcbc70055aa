"""Locality statistics: listing counts, exact medians, price tiers and leave-one-out median rates.

``by`` names the grouping columns, such as the city, that identify separate markets. Locality
cardinality grows with the data, so localities are never collected on a single node.

When markets overlap, as training folds do, the market column holds an array of the listing's markets.
The listing is then shuffled once and exploded to one row per market afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, map_from_entries, struct

from fairlease.functions.numbers import divide_half_even, round_half_even
from fairlease.operators.joins import attach, lookup, salted_join, materialize_aggregate
from fairlease.operators.quantiles import (
    count_sql,
    explode_array_keys,
    median_sql,
    get_scalar_keys,
    value_at_rank_sql,
    value_counts,
    with_cumulative_counts,
)
from fairlease.schemas import DOUBLE, LOCALITIES, make_schema
from fairlease.sources.scratch import materialize

TIERS = ("budget", "mid", "premium")

# Listing columns that a profile can aggregate. Statistics for omitted measures are null.
RATE_MEASURES = ("rent_per_sqft",)
RENT_MEASURES = (*RATE_MEASURES, "price")
RENT_AND_METRO_MEASURES = (*RENT_MEASURES, "metro_km")

# A locality's median rate after excluding one listing below, at or above the median.
LEAVE_ONE_OUT_COLUMNS = ("without_one_below", "without_one_at", "without_one_above")
PROFILES = make_schema(LOCALITIES, **dict.fromkeys(LEAVE_ONE_OUT_COLUMNS, DOUBLE))

# The relative rank error of the approximate medians is at most 1 / accuracy.
_SKETCH_ACCURACY = 1_000


def locality_counts(
    listings: DataFrame,
    measures: Sequence[str] = RENT_AND_METRO_MEASURES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return value counts per locality, which are sufficient to build a profile and additive across batches."""
    return value_counts(listings, [*by, "locality"], measures)


def summarize_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate value counts into one row of statistics per non-null locality, including ``LEAVE_ONE_OUT_COLUMNS``."""
    keys = [*by, "locality"]
    # The two middle rates of the remaining listings are at these ranks, or one higher if the excluded listing is not above them.
    low, low_shifted = (
        value_at_rank_sql("rent_per_sqft", f"total div 2 + {offset}")
        for offset in (0, 1)
    )
    high, high_shifted = (
        value_at_rank_sql("rent_per_sqft", f"(total + 1) div 2 + {offset}")
        for offset in (0, 1)
    )
    middle_sums = [
        f"{low_shifted} + {high_shifted}",
        f"{low} + {high_shifted}",
        f"{low} + {high}",
    ]
    metro_hundredths = (
        "sum(if(measure = 'metro_km', bigint(rint(value * 100)) * n, null))"
    )
    stats = (
        with_cumulative_counts(counts, keys)
        .groupBy(*keys)
        .agg(
            expr(
                "sum(if(measure = 'rent_per_sqft' and locality is not null, n, 0)) as n_listings"
            ),
            expr(f"{median_sql('price')} as median_rent"),
            exact_rate(median_sql("rent_per_sqft")).alias("median_rent_per_sqft"),
            (divide_half_even(metro_hundredths, count_sql("metro_km")) / 100).alias(
                "avg_metro_km"
            ),
            *[
                exact_rate(f"({middle_sum}) * 0.5d").alias(name)
                for name, middle_sum in zip(LEAVE_ONE_OUT_COLUMNS, middle_sums)
            ],
        )
    )
    # A filter on the locality column would be pushed down to the scan and normalize every name twice.
    return stats.filter("n_listings > 0")


def exact_rate(mean_sql: str) -> Column:
    """Round the mean of two one-decimal rates to remove floating-point error, so equal medians compare equal."""
    return round_half_even(mean_sql, 2)


def with_tiers(localities: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assign tiers by tertile of median rate. Equal medians share a tier, so a tier may be empty."""
    localities = materialize(localities, "localities")
    return apply_tier_cuts(
        localities, materialize_aggregate(tier_cuts(localities, by), by), by
    )


def tier_cuts(
    localities: DataFrame, by: Sequence[str] = (), count: str = "1"
) -> DataFrame:
    """Compute the ``budget_cut`` and ``mid_cut`` rate thresholds, weighting each row as ``count`` localities."""
    # Medians are multiples of 0.05 within the range allowed by cleaning, which bounds the percentile's memory use.
    return localities.groupBy(*by).agg(
        expr(f"percentile(median_rent_per_sqft, 1 / 3, {count}) as budget_cut"),
        expr(f"percentile(median_rent_per_sqft, 2 / 3, {count}) as mid_cut"),
    )


def apply_tier_cuts(
    localities: DataFrame, thresholds: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each locality's ``tier`` using precomputed thresholds from ``tier_cuts``."""
    # A threshold equals a median or is at least a third of a 0.05 step below the next one. The tolerance is far
    # smaller than that and far larger than rounding error, so the comparison is exact.
    tier_sql = """case
        when median_rent_per_sqft <= budget_cut + 0.005 then 'budget'
        when median_rent_per_sqft <= mid_cut + 0.005 then 'mid'
        else 'premium'
    end as tier"""
    return attach(localities, materialize_aggregate(thresholds, by), by).selectExpr(
        *localities.columns, tier_sql
    )


def profile_localities(
    listings: DataFrame,
    measures: Sequence[str] = RENT_AND_METRO_MEASURES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return materialized locality statistics with tiers, ready to join back to the listings."""
    return with_tiers(summarize_counts(locality_counts(listings, measures, by), by), by)


def build_localities(listings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the published locality table."""
    return profile_localities(listings, by=by).select(*by, *LOCALITIES.names)


def approximate_localities(listings: DataFrame) -> DataFrame:
    """Compute counts, approximate medians and tiers in a single shuffle, with bounded memory per locality."""
    approx_stats = (
        listings.filter("locality is not null")
        .groupBy("locality")
        .agg(
            expr("count(*) as n_listings"),
            expr(
                f"double(percentile_approx(price, 0.5, {_SKETCH_ACCURACY})) as median_rent"
            ),
            expr(
                f"percentile_approx(rent_per_sqft, 0.5, {_SKETCH_ACCURACY}) as median_rent_per_sqft"
            ),
        )
    )
    return with_tiers(approx_stats)


def with_locality(
    listings: DataFrame, localities: DataFrame, *columns: str, by: Sequence[str] = ()
) -> DataFrame:
    """Left join the given locality ``columns`` to the listings, returning one row per listing and market."""
    keys = [*by, "locality"]
    scalar_keys = get_scalar_keys(listings, keys)
    if scalar_keys == keys:
        return lookup(listings, localities.select(*keys, *columns), keys)
    (market_col,) = set(keys) - set(scalar_keys)
    stats_by_market = map_from_entries(
        collect_list(struct(market_col, struct(*columns)))
    )
    # These maps are many times larger in memory than on disk, so they are not broadcast.
    locality_maps = (
        localities.groupBy(*scalar_keys)
        .agg(stats_by_market.alias("_figures"))
        .hint("merge")
    )
    exploded = explode_array_keys(salted_join(listings, locality_maps, scalar_keys), by)
    return exploded.select(
        *listings.columns,
        *[col("_figures")[col(market_col)][name].alias(name) for name in columns],
    )


def with_leave_one_out_rate(
    listings: DataFrame, profile: DataFrame, *columns: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``median_rps_loo``, the median rate of the *other* listings in the locality, or null if there are none.

    Also adds ``n_listings``, ``median_rent_per_sqft`` and any extra ``columns`` from the profile.
    """
    loo_median_sql = """case
        when n_listings = 1 then null
        when rent_per_sqft < median_rent_per_sqft then without_one_below
        when rent_per_sqft > median_rent_per_sqft then without_one_above
        else without_one_at
    end as median_rps_loo"""
    profile_columns = ("n_listings", "median_rent_per_sqft", *columns)
    enriched = with_locality(
        listings, profile, *profile_columns, *LEAVE_ONE_OUT_COLUMNS, by=by
    )
    return enriched.selectExpr(*listings.columns, *profile_columns, loo_median_sql)


def leave_one_out_medians(listings: DataFrame, profile: DataFrame) -> DataFrame:
    """Return each listing with the count and median rate of the other listings in its locality."""
    rates = listings.select("listing_id", "locality", "rent_per_sqft")
    enriched = with_leave_one_out_rate(rates, profile)
    return enriched.selectExpr(
        *rates.columns, "coalesce(n_listings - 1, 0) as n_others", "median_rps_loo"
    )
