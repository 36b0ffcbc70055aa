"""Boundary tests for the business rules, with manually calculated expected values."""

import math

import numpy as np
import pandas as pd
import pytest

from fairlease.operators import cleaning, distributions, localities, market, regression
from fairlease.operators.features import prepare_model_listings
from fairlease.schemas import INT, LOCALITIES, LONG, make_schema
from fairlease.sources.tables import create_small_df
from tests.awkward import make_listing, make_station
from tests.support import collect_column, make_input_df


def raw(spark, *row_overrides: dict):
    return make_input_df(
        spark,
        "raw_listings",
        [make_listing(i, **overrides) for i, overrides in enumerate(row_overrides)],
    )


def make_listings_with_rates(spark, rates_by_locality: dict[str, list[float]]):
    """Build cleaned listings of 1,000 square feet with the given rents per square foot for each locality."""
    row_overrides = [
        {"locality": name, "price": round(rate * 1_000)}
        for name, rates in rates_by_locality.items()
        for rate in rates
    ]
    return cleaning.filter_and_normalize(raw(spark, *row_overrides))


def prices(spark, *values: int):
    return create_small_df(
        spark, [(2, value) for value in values], make_schema(bhk=INT, price=LONG)
    )


def test_range_checks_are_inclusive_and_use_rounded_rate(spark):
    cases = {
        (5_000, 150): None,
        (1_000_000, 10_000): None,
        (19_960, 1_000): None,
        (19_940, 1_000): "ratio_low",
        (600_060, 1_000): "ratio_high",
        (4_999, None): "price_low",
        (None, 10): "price_missing",
        (5_000, math.nan): "area_missing",
    }
    raw_df = raw(spark, *[{"price": price, "area_sqft": area} for price, area in cases])
    assert collect_column(cleaning.with_reject_reason(raw_df), "reason") == list(
        cases.values()
    )
    assert collect_column(cleaning.filter_and_normalize(raw_df), "rent_per_sqft") == [
        33.3,
        100.0,
        20.0,
    ]


def test_only_inferred_bedrooms_are_rounded_and_clipped(spark):
    raw_df = raw(
        spark,
        *[{"bhk": None, "area_sqft": area} for area in (200, 675, 1_125, 5_000)],
        {"bhk": 8},
    )
    assert collect_column(cleaning.normalize(raw_df), "bhk") == [1, 2, 2, 6, 8]


def test_floor_median_is_computed_before_rate_filter(spark):
    raw_df = raw(
        spark,
        {"floor": 2},
        {"floor": 5, "price": 5_000},
        {"floor": 40, "price": 1},
        {"floor": None, "lng": None},
    )
    clean_df = cleaning.clean_listings(
        raw_df, make_input_df(spark, "metro_stations", [make_station(1, 10.0, 70.0)])
    ).orderBy("listing_id")
    assert [
        (row.floor, row.floor_missing, row.metro_km) for row in clean_df.collect()
    ] == [(2.0, 0, 0.0), (3.5, 1, None)]


@pytest.mark.parametrize(
    ("rates", "tiers"),
    [
        (
            [[21], [22], [22], [22], [25], [26]],
            "budget budget budget budget premium premium",
        ),
        ([[20], [20.1], [20.1, 20.2], [20.2]], "budget budget mid premium"),
        ([[20.1, 20.3], [20.2], [600]], "budget budget premium"),
        ([[20], [20, 20.1]], "budget premium"),
    ],
)
def test_equal_medians_share_a_tier(spark, rates, tiers):
    profile_df = localities.profile_localities(
        make_listings_with_rates(spark, dict(zip("ABCDEF", rates))),
        localities.RATE_MEASURES,
    )
    assert collect_column(profile_df, "tier", "locality") == tiers.split()


def test_leave_one_out_medians(spark):
    listings_df = make_listings_with_rates(
        spark,
        {
            "A": [70],
            "B": [21, 23],
            "C": [21, 22, 29],
            "D": [21, 22, 23, 24],
            "": [50, 60],
        },
    )
    medians_df = localities.leave_one_out_medians(
        listings_df,
        localities.profile_localities(listings_df, localities.RATE_MEASURES),
    )
    assert collect_column(medians_df, "median_rps_loo") == [
        None,
        23,
        21,
        25.5,
        25,
        21.5,
        23,
        23,
        22,
        22,
        None,
        None,
    ]


def test_ranking_ties_and_walking_distance_boundary(spark):
    rows = [
        ("B", 2, None, 200.0, 1.5, "mid"),
        ("A", 2, None, 200.0, 1.51, "mid"),
        ("C", 2, None, 99.95, None, "mid"),
    ]
    localities_df = create_small_df(
        spark, [*rows, ("D", 1, None, 300.1, 0.0, "mid")], LOCALITIES
    )
    gaps = [
        (row.locality, row.psf_rank, row.gap_to_city_avg)
        for row in market.rank_localities_with_gap(localities_df).collect()
    ]
    assert gaps == [("A", 1, 33.4), ("B", 1, 33.4), ("C", 3, -66.7)]
    assert collect_column(
        market.locality_ranking(localities_df), "locality", "psf_rank"
    ) == ["D", "A", "B", "C"]
    assert list(map(tuple, market.metro_premium(localities_df).collect())) == [
        ("near_metro", 2, 250.1),
        ("far_metro", 1, 200.0),
    ]


def test_rent_on_bin_edge_falls_in_upper_bin(spark):
    def get_nonempty_bins(*values: int) -> list[tuple[str, int]]:
        return sorted(
            row[:2]
            for row in distributions.rent_histograms(prices(spark, *values))
            .where("n > 0")
            .collect()
        )

    assert [bin_no for _, bin_no in get_nonempty_bins(9_999, 19_999, 39_999)] == [
        1,
        21,
        40,
        1,
        11,
        30,
        1,
        14,
        40,
    ]
    assert get_nonempty_bins(7_000, 7_000) == [
        ("log_rent_40", 21),
        ("rent_30", 16),
        ("rent_40", 21),
    ]


def test_constant_values_have_no_density_curve_or_correlation(spark):
    assert distributions.rent_density(prices(spark, 7_000, 7_000)).isEmpty()
    correlation_df = distributions.correlation_matrix(
        prices(spark, 7_000, 8_000), ["bhk", "price"]
    )
    assert [row.r for row in correlation_df.collect()] == [None, None, None, 1.0]


def test_whiskers_never_end_inside_the_box(spark):
    (box,) = distributions.rent_boxes(prices(spark, 10, 100, 100, 100)).collect()
    assert tuple(box) == (2, 4, 77.5, 100, 100, 77.5, 100, 1, 0)


@pytest.mark.parametrize(("n_levels", "n_rows"), [(3_000, 3_400), (40, 40), (30, 400)])
def test_fit_matches_minimum_norm_least_squares_for_any_furnishing_cardinality(
    spark, n_levels, n_rows
):
    rng = np.random.default_rng(n_rows)
    level_ids = np.arange(n_rows) % n_levels
    train_pdf = pd.DataFrame(
        rng.normal(5, 2, (n_rows, 7)),
        columns=[*regression.NUMERIC_FEATURES, regression.LABEL],
    )
    # The furnishing level fully determines the floor, so the two features are collinear.
    train_pdf = train_pdf.assign(
        floor=level_ids % 7, furnishing=[f"{level_id:04}" for level_id in level_ids]
    )
    train_pdf["tier"] = rng.choice(["mid", "budget"], n_rows)
    numeric_pdf = train_pdf[list(regression.NUMERIC_FEATURES)]
    one_hot_pdf = pd.get_dummies(
        train_pdf[list(regression.CATEGORICAL_FEATURES)], dtype=float
    )
    design_matrix = pd.concat(
        [(numeric_pdf - numeric_pdf.mean()) / numeric_pdf.std(ddof=0), one_hot_pdf],
        axis=1,
    )
    min_norm_coefs = np.linalg.lstsq(
        design_matrix - design_matrix.mean(),
        train_pdf.label - train_pdf.label.mean(),
        rcond=1e-10,
    )[0]
    intercept = train_pdf.label.mean() - design_matrix.mean() @ min_norm_coefs

    features_df = spark.createDataFrame(train_pdf.assign(listing_id=train_pdf.index))
    models = regression.fit(features_df)
    expected = dict(zip(design_matrix.columns, min_norm_coefs)) | {
        "intercept": intercept
    }
    assert dict(
        models.terms().select("feature", "coef_log").collect()
    ) == pytest.approx(expected, abs=1e-9, rel=0)
    predictions = collect_column(
        regression.with_prediction(features_df, models), "predicted_log"
    )
    assert predictions == pytest.approx(
        list(design_matrix @ min_norm_coefs + intercept), abs=1e-9, rel=0
    )
    last_row = (
        regression.design_matrix(features_df)
        .where(f"listing_id = {n_rows - 1}")
        .first()
    )
    assert [
        *last_row[1:7],
        *last_row.furnishing_flags,
        *last_row.tier_flags,
    ] == pytest.approx(list(design_matrix.iloc[-1]))
