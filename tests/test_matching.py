"""Test flat and locality name matching against known ground truth. All flats and names are synthetic."""

import math
import random
from itertools import combinations

import pytest

from fairlease.jobs import cleaning
from fairlease.operators import matching, spellings
from fairlease.operators.cleaning import filter_and_normalize
from fairlease.plans import duplicates
from fairlease.sources.tables import read_input
from tests.awkward import make_listing
from tests.by_hand.graphs import lowest_connected
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    make_input_df,
)

DEGREES_PER_METRE = 1 / 111_195


def pairs_within_groups(group_by_id: dict[int, int]) -> set[tuple[int, int]]:
    return {
        (left, right)
        for left, right in combinations(sorted(group_by_id), 2)
        if group_by_id[left] == group_by_id[right]
    }


def test_matches_duplicates_across_portals(spark):
    rng, rows, ground_truth = random.Random(8), [], {}
    for flat_id in range(600):
        lat = 10 + rng.uniform(0, 3_000) * DEGREES_PER_METRE
        lng = 70 + rng.uniform(0, 3_000) * DEGREES_PER_METRE
        area = rng.uniform(400, 2_000)
        price = rng.uniform(20_000, 200_000)
        floor = float(rng.randrange(10))
        for source in rng.sample(
            ["portal_a", "portal_b", "portal_c"], rng.randint(1, 3)
        ):
            coords = {
                "lat": lat + rng.uniform(-25, 25) * DEGREES_PER_METRE,
                "lng": lng + rng.uniform(-25, 25) * DEGREES_PER_METRE,
            }
            area_and_price = {
                "area_sqft": area * rng.uniform(0.985, 1.015),
                "price": round(price * rng.uniform(0.95, 1.05)),
            }
            ground_truth[len(rows)] = flat_id
            rows.append(
                make_listing(
                    len(rows),
                    source=source,
                    floor=floor,
                    locality=rng.choice(["Lake Side", "Lakesde"]),
                    **coords,
                    **area_and_price,
                )
            )
    matched = matching.match_flats(make_input_df(spark, "raw_listings", rows))
    actual = pairs_within_groups(
        dict(matched.select("listing_id", "flat_id").collect())
    )
    expected = pairs_within_groups(ground_truth)
    assert expected <= actual
    assert len(expected) / len(actual) > 0.98


def test_matches_duplicates_with_missing_fields_or_coordinates(spark):
    rng = random.Random(10)
    rows = []
    ground_truth = {}
    for flat_id in range(900):
        lat = 10 + rng.uniform(0, 3_000) * DEGREES_PER_METRE
        lng = 70 + rng.uniform(0, 3_000) * DEGREES_PER_METRE
        area = rng.uniform(400, 2_000)
        price = rng.uniform(20_000, 200_000)
        attributes = {
            "bhk": rng.randint(1, 4),
            "floor": float(rng.randrange(10)),
            "total_floors": rng.randint(10, 30),
        }
        for source in rng.sample(
            ["portal_a", "portal_b", "portal_c"], rng.randint(1, 3)
        ):
            coords = {
                "lat": lat + rng.uniform(-25, 25) * DEGREES_PER_METRE,
                "lng": lng + rng.uniform(-25, 25) * DEGREES_PER_METRE,
            }
            area_and_price = {
                "area_sqft": area * rng.uniform(0.985, 1.015),
                "price": round(price * rng.uniform(0.95, 1.05)),
            }
            null_rates = {
                "total_floors": 0.6,
                "floor": 0.09,
                "bhk": 0.05,
                "lat": 0.05,
                "furnishing": 0.03,
            }
            null_fields = {
                name: None for name, rate in null_rates.items() if rng.random() < rate
            }
            ground_truth[len(rows)] = flat_id
            listing = make_listing(
                len(rows),
                source=source,
                locality=f"Quarter {flat_id % 3}",
                **attributes,
                **coords,
                **area_and_price,
            )
            rows.append(listing | null_fields)
    matched = matching.match_flats(make_input_df(spark, "raw_listings", rows))
    actual = pairs_within_groups(
        dict(matched.select("listing_id", "flat_id").collect())
    )
    expected = pairs_within_groups(ground_truth)
    assert len(actual & expected) / len(expected) >= 0.95
    assert len(actual & expected) / len(actual) >= 0.98


def test_price_chains_and_null_floors_do_not_merge_distinct_flats(spark):
    price_chain = [
        make_listing(step, price=round(20_000 * 1.12**step)) for step in range(20)
    ]
    floor_cases = [
        make_listing(30 + i, lat=11.0, floor=floor)
        for i, floor in enumerate([3.0, None, 4.0, 4.0])
    ]
    floor_cases += [
        make_listing(40, lat=12.0, price=46_000),
        make_listing(41, lat=12.0, floor=None),
        make_listing(42, lat=12.0, floor=9.0),
    ]
    matched = matching.match_flats(
        make_input_df(spark, "raw_listings", price_chain + floor_cases)
    )
    assert matched.filter("highest_price > 1.15 * lowest_price").isEmpty()
    assert collect_column(matched, "flat_id")[20:] == [30, 31, 32, 32, 40, 41, 42]


def test_matches_all_pairs_within_tolerance_in_dense_area(spark):
    rng = random.Random(9)
    rows = [
        make_listing(
            i,
            lat=10 + rng.uniform(0, 500) * DEGREES_PER_METRE,
            lng=-70 + rng.uniform(0, 500) * DEGREES_PER_METRE,
            area_sqft=rng.uniform(700, 1_300),
            price=rng.randrange(30_000, 90_000),
        )
        for i in range(500)
    ]
    edges = [
        (left["listing_id"], right["listing_id"])
        for left, right in combinations(rows, 2)
        if max(abs(left["lat"] - right["lat"]), abs(left["lng"] - right["lng"]))
        <= 60 * DEGREES_PER_METRE
        if abs(math.log(left["area_sqft"] / right["area_sqft"])) <= math.log(1.04)
        if abs(math.log(left["price"] / right["price"])) <= math.log(1.15)
    ]
    expected = pairs_within_groups(lowest_connected(range(500), edges))
    actual = pairs_within_groups(
        dict(
            matching.match_flats(make_input_df(spark, "raw_listings", rows))
            .select("listing_id", "flat_id")
            .collect()
        )
    )
    assert expected <= actual
    assert len(expected) / len(actual) > 0.9


def test_match_rules_link_only_duplicate_listings(spark):
    rows = [
        make_listing(1),
        make_listing(
            2, source="portal_b", lat=10.0003, price=54_000, furnishing=" Furnished"
        ),
        make_listing(3, url="https://ads.example/2", lat=None, price=None),
        make_listing(4, floor=4.0),
        make_listing(5, price=90_000),
        make_listing(6, lat=None, locality="Lake Side (W)"),
        make_listing(7, lat=None, locality="lake side west", source="portal_c"),
        make_listing(8, lat=None, locality=None),
        make_listing(9, lat=None, locality=None),
    ]
    matched = matching.match_flats(make_input_df(spark, "raw_listings", rows))
    assert collect_column(matched, "flat_id") == [1, 1, 1, 4, 5, 6, 6, 8, 9]
    assert matched.filter("listing_id = 3").first()[-4:] == (3, 2, 50_000, 54_000)


def test_matching_without_coordinates_considers_all_candidates_regardless_of_id(spark):
    rows = [
        make_listing(1, price=50_010),
        make_listing(2, lat=11.0),
        make_listing(3, lat=None),
    ]
    ambiguous = [
        make_listing(4 + i, lat=lat, locality="Hill Top")
        for i, lat in enumerate([12.0, 13.0, None])
    ]
    ambiguous += [
        make_listing(7 + i, lat=lat, locality="Old Mill")
        for i, lat in enumerate([None, 14.0, 15.0])
    ]
    matched = matching.match_flats(
        make_input_df(spark, "raw_listings", rows + ambiguous)
    )
    assert collect_column(matched, "flat_id") == [1, 2, 2, 4, 5, 6, 7, 8, 9]


def test_matching_without_coordinates_agrees_with_brute_force(spark):
    rng, rows, edges = random.Random(11), [], []
    for spread in (10, 100, 1_000, 5_000):
        for price_offset in rng.sample(range(100 * spread), 200):
            area_and_price = {
                "area_sqft": 1_000 + rng.uniform(0, spread / 2),
                "price": 50_000 + price_offset,
            }
            lat = 10 + len(rows) / 100 if rng.random() < 0.8 else None
            rows.append(
                make_listing(
                    len(rows), locality=f"Sector {spread}", lat=lat, **area_and_price
                )
            )

    def distance(left: dict, right: dict) -> float:
        tolerances = {"area_sqft": 1.04, "price": 1.15}
        return max(
            abs(math.log(left[name] / right[name], max_ratio))
            for name, max_ratio in tolerances.items()
        )

    for listing in (row for row in rows if row["lat"] is None):
        candidates = [
            row
            for row in rows
            if row["locality"] == listing["locality"] and row is not listing
        ]
        (best_distance, best_id), (second_distance, _), *_ = sorted(
            (distance(listing, row), row["listing_id"]) for row in candidates
        )
        if best_distance <= 1 and second_distance > 2 * best_distance:
            edges.append((listing["listing_id"], best_id))
    matched = matching.match_flats(make_input_df(spark, "raw_listings", rows))
    assert len(edges) > 20
    assert dict(matched.select("listing_id", "flat_id").collect()) == lowest_connected(
        range(len(rows)), edges
    )


@pytest.mark.parametrize(
    ("cluster", "size"),
    [
        (matching.same_flat_clusters, "cluster_size"),
        (matching.match_flats, "n_sightings"),
    ],
)
def test_clustering_handles_heavily_skewed_duplicates(spark, cluster, size):
    template_df = make_input_df(spark, "raw_listings", [make_listing(0)]).drop(
        "listing_id", "url", "lat"
    )
    skewed_df = template_df.selectExpr(
        "*", "explode(sequence(0L, 149999)) as listing_id"
    ).selectExpr(
        "*",
        "string(listing_id) as url",
        "if(listing_id % 3 = 0, 85d, listing_id / 1e3 - 80) as lat",
    )
    assert dict(cluster(skewed_df).groupBy(size).count().collect()) == {
        50_000: 50_000,
        1: 100_000,
    }


def test_matching_preserves_rows_and_is_independent_of_physical_plan(
    spark, data_dir, settings
):
    matched = duplicates.match_flats_across_sources(spark, data_dir)
    assert_matches_sql(
        matched.select("listing_id", "source", "price"),
        data_dir,
        "SELECT listing_id, source, price FROM raw_listings",
    )
    settings(LARGE_DATA_CONF)
    assert_same_rows(duplicates.match_flats_across_sources(spark, data_dir), matched)


def test_merges_spelling_variants_but_not_similarly_named_localities(spark):
    cases = {
        "Maranpur West": (40, 10.0, "Maranpur West", "kept"),
        "Maranpur (W)": (3, 10.0, "Maranpur West", "format"),
        "Maranpur  West": (1, None, "Maranpur West", "format"),
        'Maranpur West, Behind "Gate 4"': (1, 10.0, "Maranpur West", "format"),
        "Maranpur West Near The Tower": (1, 10.0, "Maranpur West", "format"),
        "Marnpur West": (2, 10.0, "Maranpur West", "typo"),
        "Maranpru West": (1, None, "Maranpur West", "typo"),
        "Maranpur East": (2, 10.0, "Maranpur East", "kept"),
        "Karanpur West": (1, 10.5, "Karanpur West", "kept"),
        "Baranpur West": (20, 10.0, "Baranpur West", "kept"),
        "Cité Mill & Dock Road": (4, 10.0, "Cité Mill & Dock Road", "kept"),
        "Cite Mill And Dock Rd.": (1, 10.0, "Cité Mill & Dock Road", "format"),
        "Sector 15": (30, 10.0, "Sector 15", "kept"),
        "Sector 16": (1, 10.0, "Sector 16", "kept"),
        "Sector 5, Alpha Town": (2, 10.0, "Sector 5, Alpha Town", "kept"),
        "Sector 5, Beta Town": (9, 10.4, "Sector 5, Beta Town", "kept"),
        "Sector 5, Gamma Town": (1, None, "Sector 5, Gamma Town", "kept"),
        "Sec 5 Beta Town": (1, None, "Sector 5, Beta Town", "format"),
        "Garden Block A": (30, 10.0, "Garden Block A", "kept"),
        "Garden Block B": (1, 10.0, "Garden Block B", "kept"),
        "Tovikel": (1, 10.0, "Tovikhel", "typo"),
        "Tovikhel": (1, 10.0, "Tovikhel", "kept"),
        "???": (1, 10.0, "???", "kept"),
    }
    locations = [
        (name, lat) for name, (count, lat, _, _) in cases.items() for _ in range(count)
    ]
    rows = [
        make_listing(i, locality=name.lower(), lat=lat)
        for i, (name, lat) in enumerate(locations)
    ]
    rows += [
        make_listing(900, locality=None),
        make_listing(901, locality="Marnpur West", city="Birch"),
    ]
    mapping = spellings.merge_spellings(
        make_input_df(spark, "raw_listings", rows)
    ).collect()
    assert {
        row.locality: (row.n_listings, row.canonical_locality, row.rule)
        for row in mapping
        if row.city == "Alder"
    } == {
        name: (count, canonical, rule)
        for name, (count, _, canonical, rule) in cases.items()
    }
    assert [row.rule for row in mapping if row.city == "Birch"] == ["kept"]
    assert {
        row.canonical_n_listings
        for row in mapping
        if row.canonical_locality == "Maranpur West"
    } == {49}


@pytest.mark.parametrize("distant", ["Ramnagar", "Rajnagar, Hill Side"])
def test_prefers_nearby_name_over_more_frequent_distant_name(spark, distant):
    locations = (
        [("Ratnagar", 10.0)] + [("Rajnagar", 10.0)] * 10 + [(distant, 10.4)] * 30
    )
    rows = [
        make_listing(i, locality=name, lat=lat)
        for i, (name, lat) in enumerate(locations)
    ]
    mapping = spellings.merge_spellings(
        make_input_df(spark, "raw_listings", rows)
    ).select("locality", "canonical_locality")
    assert dict(mapping.collect()) == {
        "Ratnagar": "Rajnagar",
        "Rajnagar": "Rajnagar",
        distant: distant,
    }


def test_merging_spellings_reduces_single_listing_localities(
    spark, typical_dir, tmp_path
):
    listings = filter_and_normalize(read_input(spark, typical_dir, "raw_listings"))
    canonicalized = cleaning.clean(
        spark, typical_dir, str(tmp_path), merge_spellings=True
    ).listings
    before, after = (
        df.groupBy("locality").count().filter("count = 1").count()
        for df in (listings, canonicalized)
    )
    assert canonicalized.count() == listings.count()
    assert after < 0.85 * before
