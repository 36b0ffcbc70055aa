"""Test the amenity model, monthly retraining and sparse vectors against NumPy. All listings are synthetic."""

import math
import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression

from fairlease.jobs import retraining
from fairlease.jobs.model import load_model
from fairlease.operators import regression
from fairlease.operators.amenity_model import AGE, AMENITIES
from fairlease.operators.regression import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from fairlease.plans import model
from fairlease.plans.cleaning_sql import FLOOR_BANDS_SQL
from fairlease.sources import files
from tests.awkward import block, card, make_listing
from tests.by_hand.model import accuracy, table
from tests.support import write_tables

FEATURES_WITH_AMENITIES = (
    (*NUMERIC_FEATURES, AGE),
    (*CATEGORICAL_FEATURES, *AMENITIES, "floor_band"),
)


def make_monthly_listings(month: int, count: int = 20) -> list[dict]:
    rng = random.Random(month)
    return [
        make_listing(
            100 * month + i,
            scraped_at=(
                datetime(2025, month, 1)
                if i % 2
                else datetime(2025, month, 28, 23, 59, 59)
            ),
            locality=rng.choice([None, "Old", "Older", f"New {month}"]),
            price=rng.randrange(30_000, 90_000),
            floor=rng.choice([None, month, 9]),
        )
        for i in range(count)
    ]


@pytest.mark.parametrize(
    "query", [model.train_amenity_model, model.retrain_model_monthly]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_high_cardinality_design_matrix_stays_sparse_and_trains_in_mllib(
    spark, tmp_path
):
    rng = random.Random(2)
    rows = [
        make_listing(
            n,
            furnishing=f"style {n % 3_000}",
            area_sqft=rng.randrange(800, 1_200),
            price=40_000 + 7 * n % 21_000,
        )
        for n in range(9_000)
    ]
    features = model.load_training_set(
        spark, write_tables(tmp_path, raw_listings=rows)
    ).features
    vectors, columns = regression.sparse_design_matrix(features)
    feature_names = dict(columns.collect())
    assert sorted(feature_names) == list(range(len(NUMERIC_FEATURES) + 3_001))
    for listing_id, vector, _ in vectors.collect():
        assert vector.size == len(feature_names)
        assert [*map(feature_names.get, vector.indices)] == [
            *NUMERIC_FEATURES,
            f"furnishing_style {listing_id % 3_000}",
            "tier_budget",
        ]
    mllib_model = LinearRegression(solver="l-bfgs", maxIter=30).fit(vectors)
    assert mllib_model.summary.r2 == pytest.approx(
        regression.fit(features)[0].r2, abs=1e-6
    )
