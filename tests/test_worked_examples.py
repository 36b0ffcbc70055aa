"""Tests on small synthetic inputs with hand-computed results, to catch bugs shared by a query and its reference SQL."""

from datetime import date, timedelta

import pytest

from fairlease.operators import profiling
from fairlease.plans import cleaning, duplicates, maps, market, model, pricing
from fairlease.streaming.listings import AdHistory
from tests.awkward import START, make_listing, make_station
from tests.support import make_input_df, write_tables


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects the named columns (default: all) as sorted tuples."""

    def run_query(query, *columns: str, **tables: list[dict]) -> list[tuple]:
        result_df = query(spark, write_tables(tmp_path, **tables))
        return [
            tuple(row)
            for row in result_df.select(*columns or "*")
            .orderBy(*columns or result_df.columns)
            .collect()
        ]

    return run_query


def flats(*row_overrides: dict) -> list[dict]:
    return [
        make_listing(listing_id, **overrides)
        for listing_id, overrides in enumerate(row_overrides, start=1)
    ]


# Two rows pass validation; the others fail on price (two rows), area and rent per square foot.
DIRTY_FLATS = flats(
    {
        "locality": " lake side",
        "floor": None,
        "bhk": None,
        "furnishing": " FURNISHED\t",
    },
    {"locality": "Hill", "floor": 2.0, "furnishing": ""},
    {"price": 2_000_000, "url": ""},
    {"price": None},
    {"area_sqft": 100.0},
    {"locality": "Marsh", "price": 10_000, "floor": 7.0, "furnishing": "Bare"},
)
CITY = {
    "city_slug": "alder",
    "network_pattern": "^Alder",
    "south": 9.0,
    "west": 69.0,
    "north": 10.0,
    "east": 70.0,
}


def stop(pos: int, lat: float = 9.5, **tags: str) -> dict:
    tags = {"network": "Alder", "railway": "station"} | tags
    return {"pos": pos, "type": "node", "lat": lat, "lon": 70.0, "tags": tags}


def make_route(pos: int, member_type: str, lats: list[float], **tags: str) -> dict:
    members = [
        {"type": member_type, "geometry": [{"lat": lat, "lon": 69.5} for lat in lats]}
    ]
    return {
        "pos": pos,
        "type": "relation",
        "tags": {"network": "Alder", "route": "subway"} | tags,
        "members": members,
    }


def test_average_rents_round_halves_away_from_zero(answer):
    rows = flats(
        {"price": 50_000},
        {"price": 50_101},
        {"price": 70_000, "bhk": 3},
        {"locality": None},
    )
    assert answer(market.rent_by_tier_bhk, raw_listings=rows) == [
        ("budget", 2, 2, 50_051, 50.1),
        ("budget", 3, 1, 70_000, 70.0),
    ]


def test_cleaning_audit(answer):
    assert answer(cleaning.cleaning_audit, raw_listings=DIRTY_FLATS) == [
        (1, "deposit", 6, 6, 6, None, None, None, None),
        (2, "price", 6, 4, 1, 1, 10_000, 2_000_000, None),
        (3, "area_sqft", 4, 3, 0, 1, 100, 1_000, None),
        (4, "bhk", 3, 3, 1, None, 2, 2, None),
        (5, "total_floors", 3, 3, 3, None, None, None, None),
        (6, "floor", 3, 3, 1, None, 2, 7, 4.5),
        (7, "rent_per_sqft", 3, 2, 0, 1, 10, 50, None),
    ]


def test_check_constraints_reports_violations(answer):
    violations = [
        row
        for row in answer(cleaning.check_constraints, raw_listings=DIRTY_FLATS)
        if row[-1]
    ]
    assert violations == [
        ("raw", "locality_known", 6, 2),
        ("raw", "price_not_null", 6, 1),
    ]


def test_profiling_queries(answer):
    null_stats = {
        name: stats
        for name, *stats in answer(
            cleaning.null_profile, raw_listings=DIRTY_FLATS + flats({}, {})
        )
    }
    assert [null_stats[name] for name in ("url", "furnishing", "deposit", "city")] == [
        [1, 12],
        [1, 12],
        [8, 100],
        [0, 0],
    ]
    stations = [
        make_station(1, 10.0, 70.0),
        make_station(2, 0.0, 70.0),
        make_station(3, None, 70.0),
    ]
    assert answer(
        cleaning.dataset_summary, raw_listings=DIRTY_FLATS, metro_stations=stations
    ) == [(6, 2, 3, 2, 2, 1)]
    assert answer(cleaning.furnishing_counts, raw_listings=DIRTY_FLATS) == [
        ("bare", 1),
        ("furnished", 1),
    ]


def test_furnishing_breakdown(answer):
    breakdown = answer(
        market.furnishing_cuts,
        raw_listings=flats({}, {"furnishing": None, "price": 30_000}),
    )
    expected_stats = [
        ("ALL", 2, 1.0, 80_000, 40_000),
        ("furnished", 1, 0.5, 50_000, 50_000),
        ("unknown", 1, 0.5, 30_000, 30_000),
    ]
    assert breakdown == [
        (tier, bhk, *row)
        for tier in ("ALL", "budget")
        for bhk in ("2", "ALL")
        for row in expected_stats
    ]


def test_source_cross_check(answer):
    rows = flats(
        {"price": 30_000},
        {},
        {"source": "portal_b", "price": 80_000},
        {"locality": "One Source"},
    )
    assert answer(market.source_cross_check, raw_listings=rows) == [
        ("Lake Side", "portal_a", 2, 40, 1, 80, -50),
        ("Lake Side", "portal_b", 1, 80, 2, 40, 100),
    ]


def test_station_catchments_filter_on_rounded_distance(answer):
    # The last two listings are 1.501 and 1.512 km north of the first station.
    rows = flats({"price": 40_000}, {"lat": 10.0135}, {"lat": 10.0136})
    stations = [make_station(1, 10.0, 70.0), make_station(2, 11.0, 70.0)]
    assert answer(
        maps.station_catchment_rents, raw_listings=rows, metro_stations=stations
    ) == [
        (1, "Stop 1", False, 2, 45_000, 45),
        (2, "Stop 2", False, 0, None, None),
    ]


def test_outliers_are_strictly_outside_iqr_bounds(answer):
    rows = flats(
        *[{"price": price} for price in (25_000, 40_000, 45_000, 50_000, 65_001)]
    )
    assert answer(market.rent_outliers, raw_listings=rows) == [
        (5, 2, 65_001, "high", 65_000)
    ]


def test_design_matrix(answer):
    rows = flats({"bhk": 1, "furnishing": "unfurnished"}, {"bhk": 3, "price": 60_000})
    assert answer(model.encode_features, raw_listings=rows) == [
        (1, 0, -1, 0, 0, 0, 1, [0, 1], [1]),
        (2, 0, 1, 0, 0, 0, -1, [1, 0], [1]),
    ]


def test_transit_elements_and_stations(answer):
    elements = [
        stop(1, lat=10.0, name=" Mill ", line="1; ;2"),
        stop(2, name="MILL"),
        stop(3, name="", **{"name:en": "Dock"}),
        stop(4, name="Gate", railway="subway_entrance"),
        stop(5, lat=10.01, name="Outside"),
        stop(6, name="Foreign", network="New Alder"),
        make_route(7, "way", [20.0, 9.1, 10.0]),
        make_route(8, "way", [9.5], route="bus"),
    ]
    tables = {"osm_elements": elements, "transit_cities": [CITY]}
    assert answer(maps.filter_transit_elements, "pos", **tables) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (7,),
    ]
    assert answer(maps.build_metro_stations, **tables) == [
        ("alder", "Dock", 3, 9.5, 70, [], False),
        ("alder", "Mill", 1, 10, 70, ["1", "2"], True),
    ]


def test_metro_line_deduplication_picks_first_relation_even_if_empty(answer):
    elements = [
        make_route(1, "node", [9.5], ref="1"),
        make_route(2, "way", [9.5], ref="1"),
        make_route(3, "way", [9.2, 9.1], ref="2"),
    ]
    assert answer(
        maps.build_metro_lines, osm_elements=elements, transit_cities=[CITY]
    ) == [
        (
            "alder",
            "2",
            3,
            "Line 2",
            "#6366f1",
            "unknown",
            None,
            [[69.5, 9.2], [69.5, 9.1]],
        )
    ]


def test_ward_lookup_prefers_exact_match_then_first_prefix_match(answer):
    risks = [("K/W", "high"), ("K", "low"), ("K/E", "low")]
    tables = {
        "wards": [
            {"ward_id": ward_id, "city_slug": "alder", "name": name}
            for ward_id, name in enumerate([" k ", "K/", "K/E", "K/East", "Z", None])
        ],
        "ward_risk": [
            {
                "lookup_order": order,
                "city_slug": "alder",
                "ward": code,
                "risk": risk,
                "label": code.lower(),
            }
            for order, (code, risk) in enumerate(risks)
        ],
        "risk_levels": [
            {"risk": risk, "severity_order": order}
            for order, risk in enumerate(["dire", "high", "low"])
        ],
    }
    assert answer(
        maps.annotate_ward_flood_risk, "ward_id", "ward_label", "flood_risk", **tables
    ) == [
        *[(0, "k", "low"), (1, "k/w", "high"), (2, "k/e", "low")],
        *[(3, "k", "low"), (4, "Z", "medium"), (5, "NONE", "medium")],
    ]
    assert answer(maps.ward_risk_counts, "risk", "n_wards", **tables) == [
        ("dire", 0),
        ("high", 1),
        ("low", 3),
    ]


def test_dedupe_listings_keeps_first_occurrence(answer):
    without_url = [{"url": ""}, {"url": None}, {"url": "", "lat": None}]
    rows = flats({"url": "a"}, {"url": "a", "price": 1}, {"url": "A"}, *without_url)
    deduplicated = answer(
        duplicates.dedupe_listings, "listing_id", "n_seen", raw_listings=rows
    )
    assert deduplicated == [(1, 2), (3, 1), (4, 2), (6, 1)]


def test_late_record_updates_first_seen_and_preserves_latest_values(spark, tmp_path):
    history = AdHistory(spark, str(tmp_path))
    later_ts = START + timedelta(days=3)
    newer = make_listing(1, url="a", scraped_at=later_ts, price=60_000)
    older = make_listing(2, url="a")
    for batch_id, rows in enumerate([[newer], [older, newer]]):
        history.apply(make_input_df(spark, "raw_listings", rows), batch_id)
    assert tuple(history.read().first()) == (
        "a",
        1,
        "Lake Side",
        60_000,
        1_000,
        50_000,
        START,
        later_ts,
        2,
    )


def test_daily_crawl_stats(spark):
    rows = flats(
        {},
        {"price": 0},
        {"price": 3},
        {"price": None, "scraped_at": START + timedelta(days=1)},
    )
    assert sorted(
        map(
            tuple,
            profiling.daily_crawl_stats(
                make_input_df(spark, "raw_listings", rows)
            ).collect(),
        )
    ) == [
        ("Alder", date(2025, 1, 1), 3, 2, 3, 50_000, 25_001),
        ("Alder", date(2025, 1, 2), 1, 1, None, None, None),
    ]


def test_floor_bands(answer):
    rows = flats(
        {"total_floors": 9, "price": None},
        {"total_floors": 0},
        {"floor": 6.0},
        {"floor": 10.0},
        {"lat": 11.0, "total_floors": 4},
        {"lat": 11.0, "total_floors": 5, "floor": None},
        {"lat": 11.0},
    )
    assert answer(cleaning.listing_floor_bands, raw_listings=rows) == [
        (2, 3, 9, "building", 3 / 9, "low"),
        (3, 6, 9, "building", 6 / 9, "mid"),
        (4, 10, 9, "building", None, "unknown"),
        (5, 3, 4, "own", 0.75, "high"),
        (6, None, 5, "own", None, "unknown"),
        (7, 3, None, "none", None, "unknown"),
    ]


def test_comparables_exclude_same_flat_and_different_sizes(answer):
    rows = flats(
        {"locality": "Solo"},
        {"url": "https://ads.example/1", "price": 55_000},
        {"lat": 11.0, "area_sqft": 1_200.0, "price": 48_000},
        {"lat": 10.01, "price": 70_000},
        {"area_sqft": 1_201.0, "price": 51_000},
        {"bhk": 3, "price": 52_000},
    )
    assert answer(pricing.comparable_listings, raw_listings=rows) == [
        (1, 1, 4, 1.11, 70_000, 55_000),
        (1, 2, 3, 111.19, 48_000, 55_000),
    ]
