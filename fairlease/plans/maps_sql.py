"""DuckDB SQL reference implementations of the ``plans.maps`` queries, not optimised for scale."""

from fairlease.plans.cleaning_sql import WITH_CLEAN, haversine_km_sql, trim_sql

_CITY_TRANSIT_SQL = """
    SELECT city_slug, element.* FROM osm_elements AS element
    JOIN transit_cities ON try(regexp_matches(tags['network'], network_pattern))
    WHERE CASE type
        WHEN 'node' THEN (tags['station'] = 'subway' OR tags['railway'] IN ('station', 'subway_entrance'))
            AND lat BETWEEN south AND north AND lon BETWEEN west AND east
        WHEN 'relation' THEN regexp_matches(tags['route'], 'subway|monorail') AND len(list_filter(
            flatten(list_transform(members, lambda part: part.geometry)),
            lambda spot: spot.lat BETWEEN south AND north AND spot.lon BETWEEN west AND east
        )) > 0
    END"""

TRANSIT_ELEMENTS_SQL = f"SELECT city_slug, pos, type FROM ({_CITY_TRANSIT_SQL})"

METRO_STATIONS_SQL = f"""
    SELECT city_slug, {trim_sql("given")} AS name, pos, lat, lon AS lng, lines, len(lines) > 1 AS is_interchange
    FROM (
        SELECT *, if(tags['name'] <> '', tags['name'], tags['name:en']) AS given, list_filter(
            list_transform(split(coalesce(tags['line'], tags['lines'], ''), ';'), lambda piece: {trim_sql("piece")}),
            lambda piece: piece <> ''
        ) AS lines
        FROM ({_CITY_TRANSIT_SQL}) WHERE type = 'node' AND tags['railway'] IS DISTINCT FROM 'subway_entrance'
    ) WHERE given <> ''
    QUALIFY row_number() OVER (PARTITION BY city_slug, lower(name) ORDER BY pos) = 1"""

METRO_LINES_SQL = f"""
    SELECT city_slug, ref, pos, coalesce(name, tags['name'], 'Line ' || ref) AS name,
        coalesce(color, tags['colour'], '#6366f1') AS color, coalesce(status, 'unknown') AS status,
        open_year, coordinates
    FROM (
        SELECT *, coalesce(tags['ref'], tags['colour'], '?') AS ref, [
            [spot.lon, spot.lat] FOR spot IN flatten([part.geometry FOR part IN members IF part.type = 'way'])
            IF isfinite(spot.lon) AND isfinite(spot.lat)
        ] AS coordinates
        FROM ({_CITY_TRANSIT_SQL}) WHERE type = 'relation'
        QUALIFY row_number() OVER (PARTITION BY city_slug, ref ORDER BY pos) = 1
    ) LEFT JOIN line_meta USING (city_slug, ref) WHERE len(coordinates) > 0"""

ANNOTATED_WARDS_SQL = f"""
    SELECT ward_id, coded.city_slug, name, geometry, coalesce(entry.risk, 'medium') AS flood_risk,
        legend.color AS flood_color, legend.label AS flood_label,
        coalesce(entry.label, code) AS ward_label, coalesce(notes, '') AS flood_notes
    FROM (SELECT *, coalesce(upper({trim_sql("name")}), 'NONE') AS code FROM wards) AS coded
    LEFT JOIN ward_risk AS entry ON entry.city_slug = coded.city_slug
        AND (starts_with(code, ward) OR starts_with(ward, code))
    LEFT JOIN risk_levels AS legend ON legend.risk = coalesce(entry.risk, 'medium')
    QUALIFY row_number() OVER (PARTITION BY ward_id ORDER BY ward <> code, lookup_order) = 1"""

WARD_RISK_COUNTS_SQL = f"""
    WITH annotated AS MATERIALIZED ({ANNOTATED_WARDS_SQL})
    SELECT *, (SELECT count(*) FROM annotated WHERE city_slug = cell.city_slug AND flood_risk = risk) AS n_wards
    FROM (
        SELECT city_slug,
            unnest((SELECT list(struct_pack(risk, severity_order, label)) FROM risk_levels), recursive := true)
        FROM (SELECT DISTINCT city_slug FROM wards)
    ) AS cell"""

NEAREST_STATIONS_SQL = f"""{WITH_CLEAN}
    SELECT listing_id, nearest.station_id, nearest.name AS station_name, round(nearest.km, 2) AS metro_km
    FROM (
        SELECT listing_id, (
            SELECT min(struct_pack(km := {haversine_km_sql("raw", "stations")}, station_id, name))
            FROM stations WHERE raw.lat + raw.lng IS NOT NULL
        ) AS nearest FROM raw
    )"""

CATCHMENT_RENTS_SQL = f"""{WITH_CLEAN}
    SELECT station_id, name, is_interchange, count(price) AS n_listings, median(price) AS median_rent,
        median(round(rent_per_sqft * 10)) / 10 AS median_rent_per_sqft
    FROM stations LEFT JOIN clean ON round({haversine_km_sql("clean", "stations")}, 2) <= 1.5 GROUP BY ALL"""

REFRESHED_METRO_DISTANCES_SQL = f"""{WITH_CLEAN}, rebuilt AS MATERIALIZED ({METRO_STATIONS_SQL})
    SELECT *, old_metro_km IS DISTINCT FROM new_metro_km AS changed FROM (
        SELECT listing_id, metro_km AS old_metro_km, (
            SELECT round(min({haversine_km_sql("clean", "rebuilt")}), 2) FROM rebuilt WHERE lat <> 0 AND lng <> 0
        ) AS new_metro_km FROM clean
    )"""
