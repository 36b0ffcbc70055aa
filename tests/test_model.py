"""Test the rent model, its validation and its pricing verdicts against an in-memory reference implementation."""

import math
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression

from fairlease.operators import regression
from fairlease.plans import model
from tests.by_hand.model import accuracy, to_records, table
from tests.support import assert_same_rows


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def folds(spark, data_dir):
    return dict(model.assign_folds(spark, data_dir).collect())


def assert_matches_pandas(actual, expected: pd.DataFrame):
    assert len(expected) > 0
    assert_same_rows(actual, to_records(expected, actual.columns))


def test_predictions_match_mllib(spark, sample_dir):
    features = model.load_training_set(spark, sample_dir).features
    formula = RFormula(
        formula=f"label ~ {' + '.join([*regression.NUMERIC_FEATURES, *regression.CATEGORICAL_FEATURES])}"
    )
    mllib_model = Pipeline(stages=[formula, LinearRegression(solver="normal")]).fit(
        features
    )
    predictions = mllib_model.transform(
        regression.with_prediction(features, regression.fit(features))
    )
    assert (
        predictions.selectExpr("max(abs(prediction - predicted_log))").first()[0] < 1e-9
    )
