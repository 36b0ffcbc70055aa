"""Statistics for the exploratory charts: histograms, density curves, box plots and correlations.

Rents are whole rupees in a bounded range, so listings are first aggregated to one count per distinct
rent. The cost of later steps is independent of the number of listings.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from fairlease.operators.joins import attach, lookup, materialize_aggregate
from fairlease.operators.quantiles import (
    value_at_rank_sql,
    value_counts,
    with_cumulative_counts,
)
from fairlease.schemas import DOUBLE, INT, LONG, TEXT, make_schema
from fairlease.sources.scratch import materialize
from fairlease.sources.tables import create_small_df, ensure_parallelism


class Histogram(NamedTuple):
    """A histogram series with equal-width bins over rent or ln(1 + rent)."""

    name: str
    bins: int
    logarithmic: bool = False


HISTOGRAMS = (
    Histogram("rent_30", 30),
    Histogram("rent_40", 40),
    Histogram("log_rent_40", 40, logarithmic=True),
)
CORRELATION_COLUMNS = (
    "price",
    "area_sqft",
    "bhk",
    "floor",
    "metro_km",
    "median_rent_per_sqft",
)

_BINS_SCHEMA = make_schema(
    series=TEXT, bin_no=INT, bin_low=DOUBLE, bin_high=DOUBLE, least_price=LONG
)
_LOWER_FENCE = "q1 - 1.5d * (q3 - q1)"
_UPPER_FENCE = "q3 + 1.5d * (q3 - q1)"
# Beyond this many bandwidths the normal density underflows to 0 in double precision.
_KERNEL_CUTOFF = 39
# The relative rank error of the approximate quartiles is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1_000


def rent_histograms(
    listings: DataFrame, histograms: Sequence[Histogram] = HISTOGRAMS
) -> DataFrame:
    """Count listings per bin, including empty bins. Bins are [low, high), except the last, which is [low, high]."""
    counts = materialize(
        listings.groupBy("price").agg(expr("count(*) as n")), "price_counts"
    )
    min_price, max_price = counts.selectExpr("min(price)", "max(price)").first()
    rows = (
        []
        if min_price is None
        else [
            row
            for series in histograms
            for row in _compute_bins(series, min_price, max_price)
        ]
    )
    bins = create_small_df(listings.sparkSession, rows, _BINS_SCHEMA).withColumn(
        "n", lit(0)
    )
    series_names = explode(lit([series.name for series in histograms]))
    prices = counts.select(
        series_names.alias("series"), col("price").alias("least_price"), "n"
    )
    # Sort prices together with each bin's minimum price, then forward-fill the bin number with a running max.
    binned = bins.unionByName(prices, allowMissingColumns=True).withColumn(
        "bin_no", expr("max(bin_no) over (partition by series order by least_price)")
    )
    return binned.groupBy("series", "bin_no").agg(
        expr("max(bin_low) as bin_low"),
        expr("max(bin_high) as bin_high"),
        expr("sum(n) as n"),
    )


def rent_density(listings: DataFrame, num_points: int = 200) -> DataFrame:
    """Estimate Gaussian kernel densities of rent and log rent with Scott's bandwidth, on a grid from min to max."""
    values = (
        listings.groupBy("price")
        .agg(expr("count(*) as n"))
        .selectExpr(
            "stack(2, 'rent', double(price), 'log_rent', log1p(price)) as (series, value)",
            "n",
        )
    )
    values = materialize(values, "price_counts")
    mean = (
        "sum(value * n) over (partition by series) / sum(n) over (partition by series)"
    )
    centred = values.selectExpr("*", f"value - {mean} as gap")
    series_stats = centred.groupBy("series").agg(
        expr("sum(n) as total"),
        expr("min(value) as low"),
        expr("max(value) as high"),
        expr(f"(max(value) - min(value)) / {num_points - 1} as step"),
        expr(
            "sqrt(try_divide(sum(n * gap * gap), sum(n) - 1)) * pow(sum(n), -0.2d) as bandwidth"
        ),
    )
    values_with_stats = lookup(
        ensure_parallelism(values),
        series_stats.filter("high > low"),
        ["series"],
        "inner",
    )
    terms = values_with_stats.selectExpr(
        "*", f"explode(sequence(1, {num_points})) as point_no"
    ).withColumn(
        "x", expr(f"if(point_no = {num_points}, high, low + (point_no - 1) * step)")
    )
    distance = "((x - value) / bandwidth)"
    kernel = (
        f"if(abs({distance}) < {_KERNEL_CUTOFF}, exp(-{distance} * {distance} / 2), 0)"
    )
    return terms.groupBy("series", "point_no").agg(
        expr("max(x) as x"),
        expr(f"sum(n * {kernel}) / max(total * bandwidth * sqrt(2 * pi())) as density"),
    )


def rent_boxes(listings: DataFrame, by: str = "bhk") -> DataFrame:
    """Compute box plot statistics: exact quartiles, whiskers at the furthest rents within 1.5 IQR, and outlier counts."""
    cumulative_counts = with_cumulative_counts(
        value_counts(listings, [by], ["price"]), [by]
    )
    window_sql = f"over (partition by {by}, measure)"

    def quartile_sql(quartile: int) -> str:
        scaled_rank = f"{quartile} * (total - 1)"
        lower, upper = (
            f"{value_at_rank_sql('price', f'({scaled_rank} + {offset}) div 4 + 1')} {window_sql}"
            for offset in (0, 3)
        )
        return f"{lower} + ({upper} - {lower}) * ({scaled_rank} % 4) / 4"

    with_quartiles = cumulative_counts.selectExpr(
        "*",
        f"{quartile_sql(1)} as q1",
        f"{quartile_sql(2)} as median_rent",
        f"{quartile_sql(3)} as q3",
    )
    too_low = f"value < {_LOWER_FENCE}"
    too_high = f"value > {_UPPER_FENCE}"
    return with_quartiles.groupBy(by).agg(
        expr("sum(n) as n"),
        *[expr(f"max({name}) as {name}") for name in ("q1", "median_rent", "q3")],
        expr(f"min(if({too_low}, q1, least(value, q1))) as whisker_low"),
        expr(f"max(if({too_high}, q3, greatest(value, q3))) as whisker_high"),
        expr(f"sum(if({too_low}, n, 0)) as n_low_outliers"),
        expr(f"sum(if({too_high}, n, 0)) as n_high_outliers"),
    )


def rent_outliers(listings: DataFrame, by: str = "bhk") -> DataFrame:
    """Return the listings that ``rent_boxes`` counts as outliers, with the ``side`` and the ``fence`` they exceed."""
    fences = rent_boxes(listings, by).selectExpr(
        by, f"{_LOWER_FENCE} as low", f"{_UPPER_FENCE} as high"
    )
    outliers = attach(listings, materialize_aggregate(fences, [by]), [by]).filter(
        "price < low or price > high"
    )
    return outliers.selectExpr(
        "listing_id",
        by,
        "price",
        "if(price < low, 'low', 'high') as side",
        "if(price < low, low, high) as fence",
    )


def approximate_quartiles(
    listings: DataFrame, by: Sequence[str] = ("city", "bhk")
) -> DataFrame:
    """Compute approximate rent quartiles and the exact count, min and max in a single shuffle."""
    stats = listings.groupBy(*by).agg(
        expr("count(*) as n"),
        expr("min(price) as min_rent"),
        expr(
            f"percentile_approx(double(price), array(0.25d, 0.5d, 0.75d), {_SKETCH_ACCURACY}) as quartiles"
        ),
        expr("max(price) as max_rent"),
    )
    return stats.selectExpr(
        *by,
        "n",
        "min_rent",
        "quartiles[0] as q1",
        "quartiles[1] as median_rent",
        "quartiles[2] as q3",
        "max_rent",
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS
) -> DataFrame:
    """Compute Pearson's r for every ordered pair of ``columns``, dropping rows where any of them is missing."""

    def pearson_sql(col_a: str, col_b: str) -> str:
        col_a, col_b = sorted((col_a, col_b))
        correlation = f"try_divide(covar_pop({col_a}, {col_b}), sqrt(var_pop({col_a}) * var_pop({col_b})))"
        return f"if(var_pop({col_a}) > 0, 1d, null)" if col_a == col_b else correlation

    cells = ", ".join(
        f"struct('{col_a}' as var_a, '{col_b}' as var_b, count(*) as n, {pearson_sql(col_a, col_b)} as r)"
        for col_a, col_b in product(columns, repeat=2)
    )
    return (
        df.select(*columns)
        .dropna()
        .selectExpr(f"array({cells}) as cells")
        .selectExpr("inline(cells)")
    )


def _compute_bins(series: Histogram, min_price: int, max_price: int) -> list[tuple]:
    """Return each bin's edges and minimum integer rent, the latter computed with exact integer arithmetic."""
    num_bins = series.bins
    start, end = (
        (math.log1p(min_price), math.log1p(max_price))
        if series.logarithmic
        else (float(min_price), float(max_price))
    )
    if min_price == max_price:
        start, end = start - 0.5, end + 0.5

    def is_at_or_above_edge(price: int, edge: int) -> bool:
        if min_price == max_price:
            return 2 * edge <= num_bins
        if series.logarithmic:
            return (1 + price) ** num_bins >= (1 + min_price) ** (num_bins - edge) * (
                1 + max_price
            ) ** edge
        return (price - min_price) * num_bins >= edge * (max_price - min_price)

    edges = [start + edge * (end - start) / num_bins for edge in range(num_bins)] + [
        end
    ]
    prices = range(min_price, max_price + 1)
    bin_min_prices = [
        min_price
        + bisect_left(prices, True, key=lambda price: is_at_or_above_edge(price, edge))
        for edge in range(num_bins)
    ]
    return [
        (series.name, edge + 1, edges[edge], edges[edge + 1], bin_min_prices[edge])
        for edge in range(num_bins)
    ]
