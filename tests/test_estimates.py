"""Tests that sketches, samples and cross-validation folds stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from fairlease.operators import market as market_operators
from fairlease.operators import profiling, validation
from fairlease.plans import cleaning, cleaning_sql, market, market_sql, model
from fairlease.sources.tables import read_input
from tests.by_hand.model import accuracy, table
from tests.support import assert_same_rows, run_sql, sql_rows


@pytest.fixture
def clean(data_dir):
    return run_sql(data_dir, cleaning_sql.CLEAN_LISTINGS_SQL).to_pandas()


def within_one_percent_of_rank(
    estimate: float, values: pd.Series, quantile: float
) -> bool:
    sorted_values, count = sorted(values), len(values)
    return (
        sorted_values[max(math.floor((quantile - 0.01) * count), 1) - 1]
        <= estimate
        <= sorted_values[math.ceil((quantile + 0.01) * count) - 1]
    )


def test_approx_locality_medians_are_within_error_bounds(spark, data_dir, clean):
    actual = {
        row.locality: row
        for row in market.approx_locality_medians(spark, data_dir).collect()
    }
    assert actual.keys() == set(clean.locality.dropna())
    for locality, locality_pdf in clean.groupby("locality"):
        row = actual[locality]
        assert row.n_listings == len(locality_pdf)
        assert within_one_percent_of_rank(row.median_rent, locality_pdf.price, 0.5)
        assert within_one_percent_of_rank(
            row.median_rent_per_sqft, locality_pdf.rent_per_sqft, 0.5
        )
        n_cheaper = sum(
            other.median_rent_per_sqft < row.median_rent_per_sqft
            for other in actual.values()
        )
        assert (
            row.tier
            == ("budget", "mid", "premium")[
                sum(3 * n_cheaper > tertile * (len(actual) - 1) for tertile in (1, 2))
            ]
        )


def test_approx_quartiles_are_within_error_bounds(spark, data_dir, clean):
    actual = {
        (row.city, row.bhk): row
        for row in market.approx_rent_quartiles(spark, data_dir).collect()
    }
    assert actual.keys() == set(zip(clean.city, clean.bhk))
    for group_key, prices in clean.groupby(["city", "bhk"]).price:
        row = actual[group_key]
        assert (row.n, row.min_rent, row.max_rent) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        assert all(
            within_one_percent_of_rank(estimate, prices, quantile)
            for estimate, quantile in [
                (row.q1, 0.25),
                (row.median_rent, 0.5),
                (row.q3, 0.75),
            ]
        )


def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir):
    actual = {
        (row.city, row.source): row
        for row in cleaning.approx_distinct_counts(spark, data_dir).collect()
    }
    exact = {
        (row["city"], row["source"]): row
        for row in sql_rows(data_dir, cleaning_sql.EXACT_DISTINCT_COUNTS_SQL)
    }
    assert actual.keys() == exact.keys()
    for group_key, counts in exact.items():
        assert actual[group_key].n_rows == counts["n_rows"]
        assert all(
            actual[group_key][column] == pytest.approx(counts[column], rel=0.05, abs=2)
            for column in ("n_urls", "n_localities")
        )


def test_approx_distinct_counts_are_unaffected_by_duplicates(spark):
    def estimate_distinct_counts(ids_df):
        df = ids_df.selectExpr(
            "'c' as city",
            "'s' as source",
            "string(id) as url",
            "string(id % 900) as locality",
        )
        return profiling.source_coverage(df).select("n_urls", "n_localities").first()

    baseline = estimate_distinct_counts(spark.range(0, 200_000, 1, 1))
    assert baseline.n_urls == pytest.approx(200_000, rel=0.03)
    assert (
        estimate_distinct_counts(
            spark.range(199_999, 0, -3, 5).union(spark.range(0, 200_000, 1, 3))
        )
        == baseline
    )


def test_stratified_sample_is_representative_of_each_tier(spark, data_dir):
    points_pdf = (
        run_sql(data_dir, market_sql.RENT_AREA_POINTS_SQL)
        .to_pandas()
        .fillna({"tier": "unknown"})
    )
    sample_pdf = market.sample_scatter_points(spark, data_dir).toPandas()
    assert set(sample_pdf.tier) == set(points_pdf.tier)
    assert (
        len(
            sample_pdf.merge(
                points_pdf, on=["listing_id", "tier", "area_sqft", "price"]
            )
        )
        == sample_pdf.listing_id.nunique()
        == len(sample_pdf)
    )
    for tier, tier_sample in sample_pdf.groupby("tier"):
        tier_population = points_pdf[points_pdf.tier == tier]
        assert list(tier_sample.sort_values("listing_id").sample_no) == list(
            range(1, min(len(tier_population), 1_000) + 1)
        )
        assert set(tier_sample.weight) == {len(tier_population) / len(tier_sample)}
        for column in ("price", "listing_id"):
            ecdfs = [
                np.searchsorted(
                    np.sort(rows[column]), tier_population[column], side="right"
                )
                / len(rows)
                for rows in (tier_sample, tier_population)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.08


def test_sample_and_folds_do_not_depend_on_row_order(spark, typical_dir):
    points_df = read_input(spark, typical_dir, "raw_listings").withColumnRenamed(
        "source", "tier"
    )
    shuffled_df = points_df.repartition(5, "price").sortWithinPartitions("url")
    assert_same_rows(
        market_operators.sample_points(shuffled_df),
        market_operators.sample_points(points_df),
    )
    assert_same_rows(
        *(
            validation.with_fold(df).select("listing_id", "fold")
            for df in (shuffled_df, points_df)
        )
    )


def test_folds_are_balanced_and_randomized(spark, data_dir, clean):
    fold_by_id = dict(model.assign_folds(spark, data_dir).collect())
    assert fold_by_id.keys() == set(clean.listing_id)
    orderings = [
        list(clean.sort_values(column).listing_id) for column in ("listing_id", "price")
    ]
    midpoint = len(clean) // 2
    for ids in [
        orderings[0],
        *[ordering[:midpoint] for ordering in orderings],
        *[ordering[midpoint:] for ordering in orderings],
    ]:
        fold_sizes = [
            sum(fold_by_id[listing_id] == fold for listing_id in ids)
            for fold in range(5)
        ]
        assert sum(fold_sizes) == len(ids)
        assert all(
            abs(size - len(ids) / 5) <= 2 * math.sqrt(len(ids)) for size in fold_sizes
        )
