"""Clean raw listings: apply range filters, impute missing values, normalise text and log each step."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, isnull

from fairlease.functions.numbers import finite_or_null, round_half_even
from fairlease.functions.text import label, normalize_place_name
from fairlease.operators.joins import attach, materialize_aggregate
from fairlease.operators.proximity import with_metro_km
from fairlease.operators.quantiles import high_cardinality_median
from fairlease.schemas import CLEAN_LISTINGS, CLEANING_LOG
from fairlease.sources.tables import ensure_parallelism


class Band(NamedTuple):
    """An inclusive numeric range."""

    low: float
    high: float

    def holds(self, value: str) -> str:
        """Return a SQL predicate that checks ``value`` is in range. Null and NaN never pass."""
        return f"({value} >= {self.low} and {value} <= {self.high})"


@dataclass(frozen=True)
class CleaningRules:
    """Plausible ranges for a rental listing. Out-of-range rows are invalid records, so they are dropped, not capped."""

    price: Band = Band(5_000, 1_000_000)
    area_sqft: Band = Band(150, 10_000)
    rent_per_sqft: Band = Band(20, 600)
    sqft_per_bedroom: float = 450
    inferred_bedrooms: Band = Band(1, 6)


DEFAULT_RULES = CleaningRules()


def filter_price(
    listings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop listings with a missing or out-of-range price, such as sale prices and placeholder amounts."""
    return listings.filter(rules.price.holds("price"))


def filter_area(listings: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop listings whose area is missing or out of range, which indicates a typo."""
    return listings.filter(rules.area_sqft.holds("area_sqft"))


def filter_price_and_area(
    listings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Apply the price and area filters. The median floor is computed from the remaining rows."""
    return filter_area(filter_price(listings, rules), rules)


def with_rent_per_sqft(listings: DataFrame) -> DataFrame:
    """Add ``rent_per_sqft``, rounded to one decimal, so flats of different sizes can be compared."""
    return listings.withColumn(
        "rent_per_sqft", round_half_even("try_divide(price, area_sqft)", 1)
    )


def normalize(listings: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Apply row-level fixes: infer missing bedroom counts, flag missing floors and normalise text."""
    min_bedrooms, max_bedrooms = rules.inferred_bedrooms
    inferred_bhk = f"int(least(greatest(rint(area_sqft / {rules.sqft_per_bedroom}), {min_bedrooms}), {max_bedrooms}))"
    return listings.withColumns(
        {
            "bhk": expr(f"coalesce(bhk, {inferred_bhk})"),
            "floor": finite_or_null("floor"),
            "floor_missing": isnull(finite_or_null("floor")).cast("int"),
            "furnishing": label("furnishing"),
            "locality": normalize_place_name("locality"),
            "lat": finite_or_null("lat"),
            "lng": finite_or_null("lng"),
        }
    )


def filter_and_normalize(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Run the row-level cleaning steps: all three range filters, then ``normalize``."""
    with_rate = with_rent_per_sqft(filter_price_and_area(raw, rules))
    return normalize(
        with_rate.filter(rules.rent_per_sqft.holds("rent_per_sqft")), rules
    )


def compute_floor_fills(
    raw: DataFrame, by: Sequence[str] = (), rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``floor_fill``, the exact median floor per market, before the rent-per-square-foot filter."""
    floors = filter_price_and_area(raw, rules).select(
        *by, finite_or_null("floor").alias("floor_fill")
    )
    return materialize_aggregate(high_cardinality_median(floors, by, "floor_fill"), by)


def fill_floor(
    listings: DataFrame, fills: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Impute missing floors with the market's value from ``compute_floor_fills``."""
    return (
        attach(listings, fills, by)
        .withColumn("floor", expr("coalesce(floor, floor_fill)"))
        .drop("floor_fill")
    )


def clean_listings(
    raw: DataFrame,
    stations: DataFrame,
    within: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    fills: DataFrame | None = None,
) -> DataFrame:
    """Build the clean listings table. ``within`` names the column that identifies a market, such as the city.

    ``deposit`` and ``total_floors`` are too sparse to use and are dropped. The listings
    themselves are never shuffled. Pass ``fills`` to reuse a result of ``compute_floor_fills``.
    """
    by = [within] if within else []
    filled = fill_floor(
        filter_and_normalize(ensure_parallelism(raw, "listing_id"), rules),
        fills or compute_floor_fills(raw, by, rules),
        by,
    )
    return with_metro_km(filled, stations, within).select(CLEAN_LISTINGS.names)


def with_reject_reason(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``reason`` (the first failed rule, or null) and, where price and area are valid, ``rent_per_sqft``."""
    reason = f"""case
        when price is null then 'price_missing'
        when price < {rules.price.low} then 'price_low'
        when price > {rules.price.high} then 'price_high'
        when area_sqft is null or abs(area_sqft) >= double('inf') then 'area_missing'
        when area_sqft < {rules.area_sqft.low} then 'area_low'
        when area_sqft > {rules.area_sqft.high} then 'area_high'
        when rent_per_sqft < {rules.rent_per_sqft.low} then 'ratio_low'
        when rent_per_sqft > {rules.rent_per_sqft.high} then 'ratio_high'
    end"""
    has_valid_price_and_area = (
        f"{rules.price.holds('price')} and {rules.area_sqft.holds('area_sqft')}"
    )
    return with_rent_per_sqft(raw).withColumns(
        {
            "reason": expr(reason),
            "rent_per_sqft": expr(
                f"if({has_valid_price_and_area}, rent_per_sqft, null)"
            ),
        }
    )


def rejected_listings(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw rows that cleaning drops, with all their columns and the reject ``reason``."""
    return with_reject_reason(raw, rules).filter("reason is not null")


def cleaning_log(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, fills: DataFrame | None = None
) -> DataFrame:
    """Report row counts, value ranges and fill values per cleaning step, from one aggregation over the raw rows."""
    bands_passed = f"""case
        when {rules.price.holds("price")} is not true then 0
        when {rules.area_sqft.holds("area_sqft")} is not true then 1
        when {rules.rent_per_sqft.holds("rent_per_sqft")} is not true then 2
        else 3
    end"""
    staged = with_rent_per_sqft(raw).withColumns(
        {
            "bands_passed": expr(bands_passed),
            "area_sqft": finite_or_null("area_sqft"),
            "floor": finite_or_null("floor"),
        }
    )
    steps = array(
        _log_step("deposit", 0),
        _log_step("price", 0, out_of_band=f"price > {rules.price.high}"),
        _log_step(
            "area_sqft", 1, out_of_band=f"not {rules.area_sqft.holds('area_sqft')}"
        ),
        _log_step("bhk", 2),
        _log_step("total_floors", 2),
        _log_step("floor", 2),
        _log_step(
            "rent_per_sqft",
            2,
            out_of_band=f"not {rules.rent_per_sqft.holds('rent_per_sqft')}",
        ),
    )
    log = (
        staged.agg(steps.alias("steps"))
        .selectExpr("posexplode(steps)")
        .selectExpr("pos + 1 as step_no", "col.*")
    )
    log = attach(log, fills or compute_floor_fills(raw, rules=rules), ())
    return log.withColumn(
        "fill_value", expr("if(step = 'floor', floor_fill, null)")
    ).select(CLEANING_LOG.names)


def _log_step(column: str, bands_before: int, out_of_band: str | None = None) -> Column:
    """Build the log entry for the step that cleans ``column``. Steps with an ``out_of_band`` predicate are filters."""
    input_condition = f"bands_passed >= {bands_before}"
    output_condition = (
        f"bands_passed > {bands_before}" if out_of_band else input_condition
    )
    out_of_band_count = (
        f"count_if({input_condition} and {out_of_band})"
        if out_of_band
        else "bigint(null)"
    )
    return expr(f"""struct(
            '{column}' as step,
            count_if({input_condition}) as rows_in,
            count_if({output_condition}) as rows_out,
            count_if({input_condition} and {column} is null) as n_null,
            {out_of_band_count} as n_out_of_band,
            double(min(if({input_condition}, {column}, null))) as min_value,
            double(max(if({input_condition}, {column}, null))) as max_value
        )""")
