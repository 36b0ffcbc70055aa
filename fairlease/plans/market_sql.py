"""DuckDB SQL reference implementations of the ``plans.market`` queries, not optimised for scale."""

from fairlease.plans.cleaning_sql import WITH_CLEAN

_CORRELATION_COLUMNS_SQL = (
    "price, area_sqft, bhk, floor, metro_km, median_rent_per_sqft"
)
_CORRELATION_COLUMNS = _CORRELATION_COLUMNS_SQL.split(", ")

RENT_BY_TIER_AND_BEDROOMS_SQL = f"""{WITH_CLEAN}
    SELECT tier, bhk, count(*) AS n, round(sum(price) / count(*))::BIGINT AS avg_rent,
        round(sum(round(rent_per_sqft * 10)) / count(*)) / 10 AS avg_rent_psf
    FROM clean JOIN localities USING (locality) GROUP BY ALL"""

RANK_AND_GAP_SQL = f"""{WITH_CLEAN}
    SELECT locality, tier, n_listings, median_rent_per_sqft,
        rank() OVER (ORDER BY median_rent_per_sqft DESC) AS psf_rank,
        round((twentieths * count(*) OVER () - sum(twentieths) OVER ()) / (2 * count(*) OVER ())) / 10
            AS gap_to_city_avg
    FROM (SELECT *, round(median_rent_per_sqft * 20) AS twentieths FROM localities WHERE n_listings >= 2)
    ORDER BY psf_rank, locality LIMIT 15"""

MOST_EXPENSIVE_LOCALITIES_SQL = f"""{WITH_CLEAN}
    SELECT row_number() OVER (ORDER BY median_rent_per_sqft DESC, locality)::INT AS place,
        locality, median_rent_per_sqft, tier
    FROM localities WHERE n_listings >= 2 ORDER BY place LIMIT 15"""

METRO_PREMIUM_SQL = f"""{WITH_CLEAN}
    SELECT if(avg_metro_km <= 1.5, 'near_metro', 'far_metro') AS band, count(*) AS n_localities,
        round(sum(round(median_rent_per_sqft * 20)) / (2 * count(*))) / 10 AS avg_rent_psf
    FROM localities WHERE avg_metro_km IS NOT NULL GROUP BY ALL"""

LOCALITY_RANKING_SQL = f"""{WITH_CLEAN}
    SELECT * EXCLUDE market, row_number() OVER (ORDER BY median_rent_per_sqft DESC, locality) AS psf_rank
    FROM localities"""

WITH_LEAVE_ONE_OUT = f"""{WITH_CLEAN}, left_out AS (
        SELECT locality, rent_per_sqft, min(listing_id) AS listing_id FROM clean GROUP BY ALL
    ), others AS (
        SELECT own.locality, own.rent_per_sqft, count(*) AS n_others,
            median(round(other.rent_per_sqft * 10)) / 10 AS median_rps_loo
        FROM left_out AS own JOIN clean AS other ON other.locality = own.locality AND other.listing_id <> own.listing_id
        GROUP BY ALL
    )"""

LEAVE_ONE_OUT_MEDIANS_SQL = f"""{WITH_LEAVE_ONE_OUT}
    SELECT listing_id, locality, rent_per_sqft, coalesce(n_others, 0) AS n_others, median_rps_loo
    FROM clean LEFT JOIN others USING (locality, rent_per_sqft)"""

SOURCE_CROSS_CHECK_SQL = f"""{WITH_CLEAN}
    SELECT own.locality, own.source,
        count(*) FILTER (clean.source = own.source) AS n_listings,
        median(round(rent_per_sqft * 10)) FILTER (clean.source = own.source) / 10 AS median_rent_per_sqft,
        count(*) FILTER (clean.source <> own.source) AS n_other,
        median(round(rent_per_sqft * 10)) FILTER (clean.source <> own.source) / 10 AS other_median,
        100 * (median_rent_per_sqft - other_median) / other_median AS gap_pct
    FROM (SELECT DISTINCT locality, source FROM clean) AS own JOIN clean USING (locality)
    GROUP BY own.locality, own.source HAVING n_other > 0"""

FURNISHING_BREAKDOWN_SQL = f"""{WITH_CLEAN}, cuts AS (
        SELECT coalesce(tier, 'ALL') AS tier, coalesce(bhk::VARCHAR, 'ALL') AS bhk,
            coalesce(furnishing, 'ALL') AS furnishing, count(*) AS n, sum(price)::BIGINT AS total_rent
        FROM (
            SELECT coalesce(tier, 'unknown') AS tier, bhk, coalesce(furnishing, 'unknown') AS furnishing, price
            FROM clean LEFT JOIN localities USING (locality)
        ) GROUP BY CUBE (tier, bhk, furnishing) HAVING n > 0
    )
    SELECT tier, bhk, cuts.furnishing, cuts.n, cuts.n / whole.n AS share, cuts.total_rent,
        cuts.total_rent / cuts.n AS avg_rent
    FROM cuts JOIN cuts AS whole USING (tier, bhk) WHERE whole.furnishing = 'ALL'"""

RENT_AREA_POINTS_SQL = f"""{WITH_CLEAN}
    SELECT listing_id, locality, area_sqft, price, tier, median_rent, median_rent_per_sqft
    FROM clean LEFT JOIN localities USING (locality)"""

RENT_HISTOGRAMS_SQL = f"""{WITH_CLEAN}, observed AS (
        SELECT 'rent_30' AS series, 30 AS bins, price::DOUBLE AS x FROM clean
        UNION ALL SELECT 'rent_40', 40, price FROM clean
        UNION ALL SELECT 'log_rent_40', 40, ln(1 + price) FROM clean
    ), spans AS (
        SELECT series, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
        FROM observed GROUP BY ALL
    ), counted AS (
        SELECT series, least(floor((x - low) * bins / (high - low) + 1e-12) + 1, bins) AS bin_no, count(*) AS n
        FROM observed JOIN spans USING (series, bins) GROUP BY ALL
    )
    SELECT series, bin_no::INT AS bin_no, low + (bin_no - 1) * (high - low) / bins AS bin_low,
        low + bin_no * (high - low) / bins AS bin_high, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(1, bins + 1)) AS bin_no FROM spans) LEFT JOIN counted USING (series, bin_no)"""

RENT_DENSITY_SQL = f"""{WITH_CLEAN}, observed AS (
        SELECT 'rent' AS series, price::DOUBLE AS centre FROM clean
        UNION ALL SELECT 'log_rent', ln(1 + price) FROM clean
    ), grid AS (
        SELECT series, unnest(range(1, 201))::INT AS point_no, low, high, h FROM (
            SELECT series, min(centre) AS low, max(centre) AS high, stddev_samp(centre) * count(*) ** -0.2 AS h
            FROM observed GROUP BY series HAVING high > low
        )
    )
    SELECT series, point_no, x, avg(exp(-(((x - centre) / h) ** 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM (SELECT *, low + (point_no - 1) * (high - low) / 199 AS x FROM grid)
    JOIN observed USING (series) GROUP BY ALL"""

RENT_BOX_PLOTS_SQL = f"""{WITH_CLEAN}, quartiles AS (
        SELECT bhk, count(*) AS n, quantile_cont(price, 0.25) AS q1, median(price) AS median_rent,
            quantile_cont(price, 0.75) AS q3
        FROM clean GROUP BY bhk
    )
    SELECT quartiles.*,
        least(min(price) FILTER (price >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
        greatest(max(price) FILTER (price <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high,
        count(*) FILTER (price < q1 - 1.5 * (q3 - q1)) AS n_low_outliers,
        count(*) FILTER (price > q3 + 1.5 * (q3 - q1)) AS n_high_outliers
    FROM quartiles JOIN clean USING (bhk) GROUP BY quartiles.bhk, n, q1, median_rent, q3"""

RENT_OUTLIERS_SQL = f"""{WITH_CLEAN}
    SELECT listing_id, bhk, price, if(price < q1, 'low', 'high') AS side,
        if(price < q1, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) AS fence
    FROM clean JOIN ({RENT_BOX_PLOTS_SQL}) USING (bhk) WHERE price NOT BETWEEN whisker_low AND whisker_high"""

CORRELATION_MATRIX_SQL = f"""{WITH_CLEAN}, complete AS (
        SELECT * FROM (SELECT listing_id, {_CORRELATION_COLUMNS_SQL} FROM clean JOIN localities USING (locality))
        WHERE COLUMNS(*) IS NOT NULL
    ), observed AS (
        SELECT listing_id, unnest({_CORRELATION_COLUMNS}) AS name, unnest([{_CORRELATION_COLUMNS_SQL}]) AS x FROM complete
    ), paired AS (
        SELECT one.name AS var_a, two.name AS var_b, count(*) AS n, nullif(corr(one.x, two.x), 'nan') AS r
        FROM observed AS one JOIN observed AS two USING (listing_id) GROUP BY ALL
    )
    SELECT var_a, var_b, coalesce(n, 0) AS n, r
    FROM (SELECT *, unnest({_CORRELATION_COLUMNS}) AS var_b FROM (SELECT unnest({_CORRELATION_COLUMNS}) AS var_a))
    LEFT JOIN paired USING (var_a, var_b)"""
