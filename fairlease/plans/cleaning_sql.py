"""DuckDB SQL reference implementations of the ``plans.cleaning`` queries, not optimised for scale."""

from fairlease.schemas import CLEAN_LISTINGS, LISTING

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def trim_sql(text: str) -> str:
    """Build SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def title_case_sql(text: str) -> str:
    """Build SQL that title-cases a name, capitalising each letter not preceded by a cased letter; null if blank."""
    return rf"""list_transform([lower(nullif({trim_sql(text)}, ''))], lambda plain: array_to_string(list_transform(
        range(1, length(plain) + 1),
        lambda i: if(i > 1 AND regexp_matches(plain[i - 1], '[\p{{Ll}}\p{{Lu}}\p{{Lt}}]'), plain[i], upper(plain[i]))
    ), ''))[1]"""


def haversine_km_sql(from_alias: str, to_alias: str) -> str:
    """Build SQL for the haversine distance in km between two table aliases with lat and lng columns."""
    return f"""2 * 6371 * asin(sqrt(
        sin(radians({to_alias}.lat - {from_alias}.lat) / 2) ** 2
        + cos(radians({from_alias}.lat)) * cos(radians({to_alias}.lat)) * sin(radians({to_alias}.lng - {from_alias}.lng) / 2) ** 2
    ))"""


def build_cleaning_ctes(listing_market: str = "''", station_market: str = "''") -> str:
    """Build the CTEs for every step up to ``clean`` and ``localities``, partitioned by the given market expressions."""
    return f"""
    WITH raw AS (
        SELECT * REPLACE (
            if(isfinite(area_sqft), area_sqft, NULL) AS area_sqft, if(isfinite(floor), floor, NULL) AS floor,
            if(isfinite(lat), lat, NULL) AS lat, if(isfinite(lng), lng, NULL) AS lng
        ), {listing_market} AS market FROM raw_listings
    ), stations AS MATERIALIZED (
        SELECT *, {station_market} AS market FROM metro_stations
        WHERE isfinite(lat) AND isfinite(lng) AND lat <> 0 AND lng <> 0
    ), priced AS (
        SELECT * FROM raw WHERE price BETWEEN 5000 AND 1000000
    ), sized AS MATERIALIZED (
        SELECT * REPLACE ({title_case_sql("locality")} AS locality, lower(nullif({trim_sql("furnishing")}, '')) AS furnishing),
            round_even(price / area_sqft * 10, 0) / 10 AS rent_per_sqft
        FROM priced WHERE area_sqft BETWEEN 150 AND 10000
    ), clean AS MATERIALIZED (
        SELECT * REPLACE (
            coalesce(bhk, least(greatest(round_even(area_sqft / 450, 0), 1), 6)::INT) AS bhk,
            coalesce(floor, (SELECT median(floor) FROM sized WHERE market = flat.market)) AS floor
        ), (floor IS NULL)::INT AS floor_missing, (
            SELECT round(min({haversine_km_sql("flat", "stations")}), 2) FROM stations WHERE market = flat.market
        ) AS metro_km
        FROM sized AS flat WHERE rent_per_sqft BETWEEN 20 AND 600
    ), figures AS (
        SELECT market, locality, count(*) AS n_listings, median(price) AS median_rent,
            median(round(rent_per_sqft * 10)) / 10 AS median_rent_per_sqft,
            round_even(sum(round(metro_km * 100)) / count(metro_km), 0) / 100 AS avg_metro_km
        FROM clean WHERE locality IS NOT NULL GROUP BY ALL
    ), localities AS MATERIALIZED (
        SELECT *, CASE
            WHEN 3 * (rank() OVER cheapest - 1) <= count(*) OVER (PARTITION BY market) - 1 THEN 'budget'
            WHEN 3 * (rank() OVER cheapest - 1) <= 2 * (count(*) OVER (PARTITION BY market) - 1) THEN 'mid'
            ELSE 'premium'
        END AS tier
        FROM figures WINDOW cheapest AS (PARTITION BY market ORDER BY median_rent_per_sqft)
    )"""


def _audit_step_sql(
    step_no: int,
    column: str,
    input_table: str,
    output_table: str,
    out_of_range_predicate: str = "",
) -> str:
    out_of_range_count = (
        f"count(*) FILTER ({out_of_range_predicate})"
        if out_of_range_predicate
        else "NULL::BIGINT"
    )
    return f"""
        SELECT {step_no} AS step_no, '{column}' AS step, count(*) AS rows_in,
            (SELECT count(*) FROM {output_table}) AS rows_out,
            count(*) - count({column}) AS n_null, {out_of_range_count} AS n_out_of_band,
            min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value,
            if('{column}' = 'floor', median(floor), NULL) AS fill_value
        FROM {input_table}"""


def _constraint_check_sql(
    dataset: str, table: str, rule: str, violation_count_expr: str
) -> str:
    return f"""
        SELECT '{dataset}' AS dataset, '{rule}' AS rule, count(*) AS n_rows, {violation_count_expr} AS n_violations
        FROM {table}"""


WITH_CLEAN = build_cleaning_ctes()

CLEAN_LISTINGS_SQL = f"{WITH_CLEAN} SELECT {', '.join(CLEAN_LISTINGS.names)} FROM clean"

LOCALITIES_SQL = f"{WITH_CLEAN} SELECT * EXCLUDE market FROM localities"

CITY_LOCALITIES_SQL = f"""
    {build_cleaning_ctes("city", "(SELECT city FROM cities WHERE city_slug = metro_stations.city_slug)")}
    SELECT market AS city, * EXCLUDE market FROM localities"""

CLEANING_AUDIT_SQL = WITH_CLEAN + " UNION ALL ".join(
    [
        _audit_step_sql(1, "deposit", "raw", "raw"),
        _audit_step_sql(2, "price", "raw", "priced", "price > 1000000"),
        _audit_step_sql(
            3, "area_sqft", "priced", "sized", "area_sqft NOT BETWEEN 150 AND 10000"
        ),
        _audit_step_sql(4, "bhk", "sized", "sized"),
        _audit_step_sql(5, "total_floors", "sized", "sized"),
        _audit_step_sql(6, "floor", "sized", "sized"),
        _audit_step_sql(
            7, "rent_per_sqft", "sized", "clean", "rent_per_sqft NOT BETWEEN 20 AND 600"
        ),
    ]
)

REJECTED_LISTINGS_SQL = f"""{WITH_CLEAN}
    SELECT listing_id, CASE
        WHEN given.price IS NULL THEN 'price_missing'
        WHEN given.price < 5000 THEN 'price_low'
        WHEN given.price > 1000000 THEN 'price_high'
        WHEN isfinite(given.area_sqft) IS NOT TRUE THEN 'area_missing'
        WHEN given.area_sqft < 150 THEN 'area_low'
        WHEN given.area_sqft > 10000 THEN 'area_high'
        WHEN rent_per_sqft < 20 THEN 'ratio_low'
        ELSE 'ratio_high'
    END AS reason, given.url, given.price, given.area_sqft, rent_per_sqft
    FROM raw_listings AS given LEFT JOIN sized USING (listing_id) ANTI JOIN clean USING (listing_id)"""

WAREHOUSE_LISTINGS_SQL = f"""
    SELECT row_number() OVER (ORDER BY listing_id) AS id, * REPLACE (
        nullif(source, '') AS source, nullif(city, '') AS city, nullif(price_unit, '') AS price_unit,
        nullif(url, '') AS url, nullif(scraped_locality, '') AS scraped_locality
    ) FROM ({CLEAN_LISTINGS_SQL})"""

_UNKNOWN_LOCALITY_COUNT = "count(*) FILTER (locality IS NOT NULL AND locality NOT IN (SELECT locality FROM localities))"
CONSTRAINT_VIOLATIONS_SQL = WITH_CLEAN + " UNION ALL ".join(
    [
        _constraint_check_sql(
            "raw", "raw", "id_unique", "count(*) - count(DISTINCT listing_id)"
        ),
        _constraint_check_sql(
            "raw", "raw", "price_not_null", "count(*) - count(price)"
        ),
        _constraint_check_sql("raw", "raw", "locality_known", _UNKNOWN_LOCALITY_COUNT),
        _constraint_check_sql(
            "clean", "clean", "id_unique", "count(*) - count(DISTINCT listing_id)"
        ),
        _constraint_check_sql(
            "clean", "clean", "price_not_null", "count(*) - count(price)"
        ),
        _constraint_check_sql(
            "clean", "clean", "locality_known", _UNKNOWN_LOCALITY_COUNT
        ),
        _constraint_check_sql(
            "localities",
            "localities",
            "locality_unique",
            "count(*) - count(DISTINCT locality)",
        ),
        _constraint_check_sql(
            "localities",
            "localities",
            "n_listings_not_null",
            "count(*) - count(n_listings)",
        ),
        _constraint_check_sql(
            "localities",
            "localities",
            "tier_allowed",
            "count(*) FILTER (tier NOT IN ('budget', 'mid', 'premium'))",
        ),
    ]
)

_BLANK_PREDICATES = {"string": "value = ''", "double": "isnan(value)"}
_MISSING_PER_COLUMN = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, count(*) AS n_rows,
        count(*) FILTER (value IS NULL OR {_BLANK_PREDICATES.get(field.dataType.typeName(), "false")}) AS n_missing
    FROM (SELECT {field.name} AS value FROM raw_listings)""" for field in LISTING
)
NULL_PROFILE_SQL = f"""
    SELECT column_name, n_missing, round_even(100 * n_missing / nullif(n_rows, 0), 0)::INT AS null_pct
    FROM ({_MISSING_PER_COLUMN})"""

PRICE_SUMMARY_SQL = """
    SELECT city, count(*) AS n_priced, min(price) AS min_price, max(price) AS max_price,
        ((sum(price) - count(*) * min(price)::HUGEINT) // count(*) + min(price))::BIGINT AS avg_price
    FROM raw_listings WHERE price <> 0 GROUP BY city"""

BEDROOM_MIX_SQL = """
    SELECT city, if(bhk <> 0, bhk::VARCHAR, '?') AS bhk_label, count(*) AS n FROM raw_listings GROUP BY ALL"""

FURNISHING_COUNTS_SQL = f"""{WITH_CLEAN}
    SELECT furnishing, count(*) AS n FROM sized WHERE furnishing IS NOT NULL GROUP BY ALL"""

DATASET_SUMMARY_SQL = f"""{WITH_CLEAN}
    SELECT (SELECT count(*) FROM raw) AS n_raw, (SELECT count(*) FROM clean) AS n_listings,
        (SELECT count(DISTINCT locality) FROM sized) AS n_localities_seen,
        (SELECT count(*) FROM localities) AS n_localities,
        (SELECT count(*) FROM localities WHERE n_listings = 1) AS n_solo,
        (SELECT count(*) FROM stations) AS n_stations"""

# Exact counts used to check the estimates from approx_distinct_counts.
EXACT_DISTINCT_COUNTS_SQL = f"""
    SELECT city, source, count(*) AS n_rows, count(DISTINCT nullif(url, '')) AS n_urls,
        count(DISTINCT {title_case_sql("locality")}) AS n_localities
    FROM raw_listings GROUP BY ALL"""

FLOOR_BANDS_SQL = f"""{build_cleaning_ctes()}, heights AS (
        SELECT listing_id, if(floor_missing = 1, NULL, floor) AS floor, (
            SELECT if(count(DISTINCT total_floors) = 1, min(total_floors), NULL) FROM raw
            WHERE lat = clean.lat AND lng = clean.lng AND lat <> 0 AND lng <> 0 AND total_floors >= 1
        ) AS building, if(total_floors >= 1, total_floors, NULL) AS own
        FROM clean
    )
    SELECT listing_id, floor, height AS total_floors,
        if(own IS NOT NULL, 'own', if(building IS NOT NULL, 'building', 'none')) AS height_source,
        if(floor >= 0 AND floor <= height, floor / height, NULL) AS floor_ratio,
        if(floor_ratio IS NULL, 'unknown', if(3 * floor <= height, 'low', if(1.5 * floor <= height, 'mid', 'high')))
            AS floor_band
    FROM (SELECT *, coalesce(own, building) AS height FROM heights)"""
