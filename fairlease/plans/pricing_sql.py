"""DuckDB SQL reference implementations of the ``plans.pricing`` queries that need no model, not optimised for scale."""

from fairlease.plans.cleaning_sql import build_cleaning_ctes, haversine_km_sql
from fairlease.plans.duplicates_sql import SAME_FLAT_CLUSTERS_SQL

COMPARABLES_SQL = f"""{build_cleaning_ctes()}, pinned AS MATERIALIZED (
        SELECT * FROM clean JOIN ({SAME_FLAT_CLUSTERS_SQL}) USING (listing_id) WHERE lat + lng IS NOT NULL
    ), offers AS (
        SELECT * FROM pinned QUALIFY listing_id = min(listing_id) OVER (PARTITION BY cluster_id)
    ), nearest AS (
        SELECT flat.listing_id, flat.area_sqft, offers.listing_id AS comparable_id, offers.price, offers.rent_per_sqft,
            round({haversine_km_sql("flat", "offers")}, 2) AS distance_km,
            row_number() OVER (PARTITION BY flat.listing_id ORDER BY distance_km, offers.listing_id)::INT AS place
        FROM pinned AS flat JOIN offers USING (city, bhk)
        WHERE (bhk >= 4 OR flat.locality IN (SELECT locality FROM localities WHERE n_listings = 1))
            AND flat.cluster_id <> offers.cluster_id AND 5 * abs(offers.area_sqft - flat.area_sqft) <= flat.area_sqft
        QUALIFY place <= 5
    )
    SELECT listing_id, place, comparable_id, distance_km, price AS comparable_rent,
        area_sqft * median(rent_per_sqft) OVER (PARTITION BY listing_id) AS suggested_rent
    FROM nearest"""
