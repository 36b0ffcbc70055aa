"""DuckDB SQL reference implementations of the ``plans.duplicates`` exact-match queries, not optimised for scale."""

from fairlease.schemas import LISTING

DEDUPLICATED_LISTINGS_SQL = f"""
    SELECT listing_id, {", ".join(LISTING.names)}, count(*) OVER listing AS n_seen FROM raw_listings
    WINDOW listing AS (
        PARTITION BY nullif(url, ''), if(url <> '' OR isnan(lat), NULL, lat), if(url <> '' OR isnan(lng), NULL, lng),
            if(url <> '', NULL, price)
    )
    QUALIFY listing_id = min(listing_id) OVER listing"""

SAME_FLAT_CLUSTERS_SQL = """
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT one.listing_id AS here, two.listing_id AS there
        FROM raw_listings AS one JOIN raw_listings AS two USING (url) WHERE url <> ''
        UNION
        SELECT one.listing_id, two.listing_id
        FROM raw_listings AS one JOIN raw_listings AS two USING (lat, lng, price) WHERE isfinite(lat) AND isfinite(lng)
    ), reached AS (
        SELECT listing_id, listing_id AS here FROM raw_listings
        UNION
        SELECT listing_id, there FROM reached JOIN links USING (here)
    )
    SELECT listing_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY listing_id"""
