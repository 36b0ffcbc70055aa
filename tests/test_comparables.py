"""Tests that the comparables search matches an all-pairs search and scales near-linearly. All flats are synthetic."""

import random

import numpy as np

from fairlease.operators import comparables
from fairlease.operators.comparables import (
    ComparableRules,
    comparables_for_manual_pricing,
)
from tests.awkward import make_listing
from tests.support import make_input_df


def make_large_flats(count: int) -> list[dict]:
    """Generate flats of widely varying area, with a third at the same coordinates and a few spatial outliers."""
    rng, flats = random.Random(count), []
    for i in range(count):
        spread_deg = 0 if i % 3 == 0 else 2 if i % 200 == 1 else 0.1
        area = min(max(round(rng.lognormvariate(7.3, 0.4)), 400), 9_000)
        coords = {
            "lat": 10 + spread_deg * rng.random(),
            "lng": 70 + spread_deg * rng.random(),
        }
        flats.append(
            make_listing(i, bhk=4, area_sqft=area, price=200_000 + i, **coords)
        )
    return flats


def brute_force_nearest_neighbors(flats: list[dict]) -> list[tuple]:
    lat, lng = np.radians([[flat[axis] for flat in flats] for axis in ("lat", "lng")])
    area = np.array([flat["area_sqft"] for flat in flats])
    expected = []
    for i in range(len(flats)):
        hav_lat, hav_lng = np.sin([(lat - lat[i]) / 2, (lng - lng[i]) / 2]) ** 2
        haversine = hav_lat + np.cos(lat) * np.cos(lat[i]) * hav_lng
        distance_km = np.round(2 * 6371 * np.arcsin(np.sqrt(haversine)), 2)
        candidates = np.flatnonzero(
            (5 * np.abs(area - area[i]) <= area[i]) & (np.arange(len(flats)) != i)
        )
        nearest = candidates[np.argsort(distance_km[candidates], kind="stable")[:5]]
        expected += [
            (i, rank, neighbor, distance_km[neighbor])
            for rank, neighbor in enumerate(nearest, 1)
        ]
    return expected


def test_comparables_match_brute_force_and_route_count_scales_near_linearly(
    spark, monkeypatch
):
    materialized_dfs = {}
    original_materialize = comparables.materialize
    route_counts = []

    def materialize_and_capture(df, label):
        materialized_dfs[label] = original_materialize(df, label)
        return materialized_dfs[label]

    monkeypatch.setattr(comparables, "materialize", materialize_and_capture)
    for flats in (make_large_flats(1_000), make_large_flats(10_000)):
        actual_df = comparables_for_manual_pricing(
            make_input_df(spark, "raw_listings", flats), ComparableRules(tile_size=8)
        )
        assert sorted(
            row[:4] for row in actual_df.collect()
        ) == brute_force_nearest_neighbors(flats)
        route_counts.append(materialized_dfs["routes"].count())
    assert route_counts[1] < 15 * route_counts[0]
