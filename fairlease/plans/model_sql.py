"""DuckDB SQL reference implementations of the ``plans.model`` feature queries, not optimised for scale."""

from fairlease.operators.regression import NUMERIC_FEATURES
from fairlease.plans.market_sql import WITH_LEAVE_ONE_OUT

MODEL_FEATURES_SQL = f"""{WITH_LEAVE_ONE_OUT}
    SELECT listing_id, ln(1 + area_sqft) AS log_area, bhk, coalesce(floor, 0) AS floor, floor_missing,
        coalesce(metro_km, median(metro_km) OVER (), 0) AS metro_km,
        coalesce(median_rps_loo, median(median_rps_loo) OVER (), 0) AS median_rps_loo,
        coalesce(furnishing, 'unknown') AS furnishing, coalesce(tier, 'unknown') AS tier, ln(1 + price) AS label
    FROM clean LEFT JOIN others USING (locality, rent_per_sqft) LEFT JOIN localities USING (locality)"""

_Z_SCORES = ", ".join(
    f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS z_{name}"
    for name in NUMERIC_FEATURES
)
DESIGN_MATRIX_SQL = f"""
    WITH features AS MATERIALIZED ({MODEL_FEATURES_SQL})
    SELECT listing_id, {_Z_SCORES},
        list_transform(furnishings, lambda known: (known = furnishing)::INT) AS furnishing_flags,
        list_transform(tiers, lambda known: (known = tier)::INT) AS tier_flags
    FROM (
        SELECT *, (SELECT list_sort(list(DISTINCT furnishing)) FROM features) AS furnishings,
            (SELECT list_sort(list(DISTINCT tier)) FROM features) AS tiers
        FROM features
    )"""

SPARSE_DESIGN_MATRIX_SQL = f"""
    SELECT listing_id, (6 + len(furnishing_flags) + len(tier_flags))::INT AS size,
        (range(6) || [
            5 + list_position(furnishing_flags, 1), 5 + len(furnishing_flags) + list_position(tier_flags, 1)
        ])::INT[] AS indices,
        [z_log_area, z_bhk, z_floor, z_floor_missing, z_metro_km, z_median_rps_loo, 1, 1] AS "values"
    FROM ({DESIGN_MATRIX_SQL})"""
