"""Relative floor position. Most listings omit the building height, so it is inferred from others at the same coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fairlease.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    filter_and_normalize,
)
from fairlease.operators.joins import lookup
from fairlease.operators.proximity import HAS_POSITION
from fairlease.sources.scratch import materialize


def building_heights(raw: DataFrame) -> DataFrame:
    """Return ``building_floors`` for coordinates where all reported heights agree, including those of implausible listings."""
    reported = raw.filter(
        f"total_floors >= 1 and {HAS_POSITION} and lat != 0 and lng != 0"
    )
    height_ranges = reported.groupBy("lat", "lng").agg(
        expr("min(total_floors) as lowest"), expr("max(total_floors) as top")
    )
    return height_ranges.filter("lowest = top").selectExpr(
        "lat", "lng", "top as building_floors"
    )


def floor_bands(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return each cleaned listing's unimputed floor, building height, height source and floor band (low, mid or high third)."""
    listings = filter_and_normalize(raw, rules).selectExpr(
        "listing_id",
        "floor",
        "lat",
        "lng",
        "if(total_floors >= 1, total_floors, null) as own_floors",
    )
    heights = lookup(
        listings, materialize(building_heights(raw), "heights"), ["lat", "lng"]
    ).selectExpr(
        "listing_id",
        "floor",
        "coalesce(own_floors, building_floors) as total_floors",
        "case when own_floors > 0 then 'own' when building_floors > 0 then 'building' else 'none' end as height_source",
    )
    band_sql = """case
        when floor_ratio is null then 'unknown'
        when 3 * floor <= total_floors then 'low'
        when 3 * floor <= 2d * total_floors then 'mid'
        else 'high'
    end as floor_band"""
    ratio_sql = "if(floor between 0 and total_floors, floor / total_floors, null) as floor_ratio"
    return heights.selectExpr("*", ratio_sql).selectExpr("*", band_sql)
