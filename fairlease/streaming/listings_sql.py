"""DuckDB reference queries for the expected output of ``track_ads`` and ``daily_stats`` over the full feed."""

from fairlease.plans.cleaning_sql import REJECTED_LISTINGS_SQL

AD_STATES_SQL = """
    SELECT url, listing_id, locality, price, area_sqft,
        first_value(price) OVER (ad ORDER BY scraped_at, listing_id) AS first_price,
        min(scraped_at) OVER ad AS first_seen, scraped_at AS last_seen, count(*) OVER ad AS n_sightings
    FROM raw_listings WHERE url <> '' WINDOW ad AS (PARTITION BY url)
    QUALIFY row_number() OVER (ad ORDER BY scraped_at DESC, listing_id DESC) = 1"""

DAILY_STATS_SQL = f"""
    SELECT city, scraped_at::DATE AS crawl_day, count(*) AS n_rows, count(reason) AS n_rejected,
        min(stated) AS min_price, max(stated) AS max_price,
        ((sum(stated) - count(stated) * min(stated)::HUGEINT) // count(stated) + min(stated))::BIGINT AS avg_price
    FROM (SELECT *, nullif(price, 0) AS stated FROM raw_listings)
    LEFT JOIN ({REJECTED_LISTINGS_SQL}) USING (listing_id) GROUP BY ALL"""
