"""DuckDB SQL reference implementations of the ``plans.crawl`` text and card queries, not optimised for scale."""

from fairlease.plans.cleaning_sql import WHITESPACE_PATTERN, trim_sql


def _parse_bedrooms_sql(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, '(\d+){WHITESPACE_PATTERN}*(BHK|bhk|bed)', 1) AS INT)"


def _parse_area_sql(text: str) -> str:
    digits = rf"regexp_extract({text}, '(?i)(\d[\d,]*){WHITESPACE_PATTERN}*(sq\.?{WHITESPACE_PATTERN}*ft|square feet)', 1)"
    return f"nullif(try_cast(replace({digits}, ',', '') AS DOUBLE), 'inf')"


def _parse_furnishing_sql(text: str) -> str:
    return f"""CASE
        WHEN {text} ILIKE '%semi%' THEN 'semi-furnished'
        WHEN {text} ILIKE '%unfurnished%' THEN 'unfurnished'
        WHEN {text} ILIKE '%furnished%' THEN 'furnished'
    END"""


def _data_attribute_sql(name: str) -> str:
    return f"""split_part(list_filter(pairs, lambda pair: starts_with(pair, 'data-{name}='))[-1], '"', 2)"""


PRICES_FROM_TEXT_SQL = f"""
    SELECT text_id, try_cast(trunc(try_cast(regexp_extract(plain, '[0-9.]+') AS DOUBLE) * CASE
            WHEN plain LIKE '%cr%' THEN 10000000
            WHEN plain LIKE '%lakh%' OR plain LIKE '% l%' AND plain NOT LIKE '%floor%' THEN 100000
            WHEN plain LIKE '%k%' THEN 1000
            ELSE 1
        END) AS BIGINT) AS price,
        if(price IS NOT NULL AND plain LIKE '%cr%', 'total', 'per_month') AS price_unit
    FROM (SELECT DISTINCT text_id, lower({trim_sql("translate(price_text, ',₹', '')")}) AS plain FROM listing_texts)"""

FIELDS_FROM_TEXT_SQL = rf"""
    SELECT DISTINCT text_id, {_parse_bedrooms_sql("description")} AS bhk, {_parse_area_sql("description")} AS area_sqft,
        try_cast(if(
            pair.floor <> '', pair.floor, regexp_extract(description, '(?i)(\d+){WHITESPACE_PATTERN}*(st|nd|rd|th)?{WHITESPACE_PATTERN}*floor', 1)
        ) AS INT) AS floor,
        try_cast(pair.total AS INT) AS total_floors, {_parse_furnishing_sql("description")} AS furnishing
    FROM (
        SELECT *, regexp_extract(description, '(\d+){WHITESPACE_PATTERN}*(?:of|/){WHITESPACE_PATTERN}*(\d+)', ['floor', 'total']) AS pair
        FROM listing_texts
    )"""

CARDS_SQL = rf"""
    SELECT page_id, {trim_sql(_data_attribute_sql("url"))} AS url,
        try_cast(regexp_extract({_data_attribute_sql("price")}, '^\d+$') AS BIGINT) AS price,
        nullif({trim_sql(f"split_part({_data_attribute_sql('sublocalityname')}, ',', 1)")}, '') AS locality,
        {_parse_bedrooms_sql(_data_attribute_sql("unittype"))} AS bhk, {_parse_area_sql(_data_attribute_sql("area"))} AS area_sqft,
        {_parse_furnishing_sql(_data_attribute_sql("propstatus"))} AS furnishing
    FROM (
        SELECT page_id, generate_subscripts(cards, 1) AS place,
            regexp_extract_all(unnest(cards), 'data-[\pL\pN_-]+="[^"]*"') AS pairs
        FROM (
            SELECT page_id, regexp_extract_all(html, '(?i)<div class="favorite-btn[^"]*"([^>]*)>', 1) AS cards
            FROM listing_pages
        )
    ) WHERE url <> ''
    QUALIFY row_number() OVER (PARTITION BY page_id, url ORDER BY place DESC) = 1"""
