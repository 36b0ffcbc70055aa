"""Tests that every query expressible in SQL matches its reference SQL on typical, edge-case and empty tables."""

import pytest

from fairlease.operators.comparables import (
    ComparableRules,
    comparables_for_manual_pricing,
)
from fairlease.operators.components import FINISH_EDGES_SETTING
from fairlease.plans import (
    cleaning,
    cleaning_sql,
    crawl,
    crawl_sql,
    duplicates,
    duplicates_sql,
    maps,
    maps_sql,
    market,
    market_sql,
    model,
    model_sql,
    pricing,
    pricing_sql,
)
from fairlease.sources.tables import read_input
from tests.support import LARGE_DATA_CONF, assert_matches_sql

SQL_BY_QUERY = {
    crawl.parse_price_text: crawl_sql.PRICES_FROM_TEXT_SQL,
    crawl.parse_listing_text: crawl_sql.FIELDS_FROM_TEXT_SQL,
    crawl.extract_cards: crawl_sql.CARDS_SQL,
    cleaning.clean_listings: cleaning_sql.CLEAN_LISTINGS_SQL,
    cleaning.build_localities: cleaning_sql.LOCALITIES_SQL,
    cleaning.city_locality_tiers: cleaning_sql.CITY_LOCALITIES_SQL,
    cleaning.cleaning_audit: cleaning_sql.CLEANING_AUDIT_SQL,
    cleaning.rejected_listings: cleaning_sql.REJECTED_LISTINGS_SQL,
    cleaning.load_warehouse: cleaning_sql.WAREHOUSE_LISTINGS_SQL,
    cleaning.check_constraints: cleaning_sql.CONSTRAINT_VIOLATIONS_SQL,
    cleaning.null_profile: cleaning_sql.NULL_PROFILE_SQL,
    cleaning.crawl_price_summary: cleaning_sql.PRICE_SUMMARY_SQL,
    cleaning.bhk_mix: cleaning_sql.BEDROOM_MIX_SQL,
    cleaning.furnishing_counts: cleaning_sql.FURNISHING_COUNTS_SQL,
    cleaning.dataset_summary: cleaning_sql.DATASET_SUMMARY_SQL,
    duplicates.dedupe_listings: duplicates_sql.DEDUPLICATED_LISTINGS_SQL,
    duplicates.same_flat_clusters: duplicates_sql.SAME_FLAT_CLUSTERS_SQL,
    maps.filter_transit_elements: maps_sql.TRANSIT_ELEMENTS_SQL,
    maps.build_metro_stations: maps_sql.METRO_STATIONS_SQL,
    maps.build_metro_lines: maps_sql.METRO_LINES_SQL,
    maps.annotate_ward_flood_risk: maps_sql.ANNOTATED_WARDS_SQL,
    maps.ward_risk_counts: maps_sql.WARD_RISK_COUNTS_SQL,
    maps.nearest_station: maps_sql.NEAREST_STATIONS_SQL,
    maps.station_catchment_rents: maps_sql.CATCHMENT_RENTS_SQL,
    maps.refresh_metro_distance: maps_sql.REFRESHED_METRO_DISTANCES_SQL,
    market.rent_by_tier_bhk: market_sql.RENT_BY_TIER_AND_BEDROOMS_SQL,
    market.locality_rank_gap: market_sql.RANK_AND_GAP_SQL,
    market.top_localities: market_sql.MOST_EXPENSIVE_LOCALITIES_SQL,
    market.metro_premium: market_sql.METRO_PREMIUM_SQL,
    market.locality_ranking: market_sql.LOCALITY_RANKING_SQL,
    market.loo_locality_median: market_sql.LEAVE_ONE_OUT_MEDIANS_SQL,
    market.source_cross_check: market_sql.SOURCE_CROSS_CHECK_SQL,
    market.furnishing_cuts: market_sql.FURNISHING_BREAKDOWN_SQL,
    market.rent_area_scatter: market_sql.RENT_AREA_POINTS_SQL,
    market.rent_histograms: market_sql.RENT_HISTOGRAMS_SQL,
    market.rent_density_curve: market_sql.RENT_DENSITY_SQL,
    market.rent_box_by_bhk: market_sql.RENT_BOX_PLOTS_SQL,
    market.rent_outliers: market_sql.RENT_OUTLIERS_SQL,
    market.correlation_matrix: market_sql.CORRELATION_MATRIX_SQL,
    model.model_features: model_sql.MODEL_FEATURES_SQL,
    model.encode_features: model_sql.DESIGN_MATRIX_SQL,
    model.encode_sparse_features: model_sql.SPARSE_DESIGN_MATRIX_SQL,
    cleaning.listing_floor_bands: cleaning_sql.FLOOR_BANDS_SQL,
    pricing.comparable_listings: pricing_sql.COMPARABLES_SQL,
}
QUERIES_WITH_LARGE_DATA_PATH = [
    cleaning.city_locality_tiers,
    duplicates.same_flat_clusters,
    maps.build_metro_lines,
    maps.nearest_station,
    maps.station_catchment_rents,
    market.loo_locality_median,
    market.source_cross_check,
    market.furnishing_cuts,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize(
    "query", QUERIES_WITH_LARGE_DATA_PATH, ids=lambda query: query.__name__
)
def test_large_data_path_matches_sql(spark, awkward_dir, settings, query):
    settings(LARGE_DATA_CONF)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, SQL_BY_QUERY[query])


def test_comparables_match_sql_with_small_tiles(spark, sample_dir, settings):
    settings(LARGE_DATA_CONF | {FINISH_EDGES_SETTING: 10_000})
    result = comparables_for_manual_pricing(
        read_input(spark, sample_dir, "raw_listings"), ComparableRules(tile_size=2)
    )
    assert_matches_sql(result, sample_dir, pricing_sql.COMPARABLES_SQL)
