"""Train the rent model, stored as two tables, and score new flats without refitting."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairlease.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    filter_area,
    normalize,
    filter_and_normalize,
)
from fairlease.operators.decisions import DEFAULT_POLICY, PricingPolicy, judge
from fairlease.operators.features import (
    IMPUTED_COLUMNS,
    MarketStats,
    TrainingSet,
    build_inference_features,
)
from fairlease.operators.joins import attach
from fairlease.operators.proximity import with_metro_km
from fairlease.operators.regression import (
    LinearModel,
    ModelSet,
    Term,
    fit,
    fit_per_group,
    with_prediction,
)
from fairlease.schemas import DOUBLE, MODEL_LOCALITIES, make_schema
from fairlease.sources.tables import InputError, create_small_df

# A single model has fewer non-furnishing terms than this, so reading more rows could only return duplicates.
_MIN_MULTI_MODEL_ROWS = 64


@dataclass(frozen=True)
class RentModel:
    """A trained rent model: coefficients, scaling parameters, imputation values and locality statistics."""

    terms: DataFrame
    localities: DataFrame

    def price(self, flats: DataFrame, stations: DataFrame) -> DataFrame:
        """Add feature columns and ``predicted_log`` to normalised flats. Each flat is scored independently."""
        model_set, market = self._parts
        return with_prediction(
            build_inference_features(with_metro_km(flats, stations), market), model_set
        )

    @cached_property
    def _parts(self) -> tuple[ModelSet, MarketStats]:
        is_furnishing = col("variable").eqNullSafe("furnishing")
        rows = self.terms.filter(~is_furnishing).take(_MIN_MULTI_MODEL_ROWS)
        if len({row.feature for row in rows}) < len(rows):
            raise InputError("These terms are those of several models; choose one.")
        fill_values = {row.variable: row.fill for row in rows}
        schema = make_schema(**{f"{name}_fill": DOUBLE for name in IMPUTED_COLUMNS})
        market = MarketStats(
            self.localities,
            create_small_df(
                self.terms.sparkSession, [map(fill_values.get, IMPUTED_COLUMNS)], schema
            ),
        )
        base_model = LinearModel(
            tuple(Term(*(row[name] for name in Term._fields)) for row in rows)
        )
        effects = self.terms.filter(is_furnishing).selectExpr(
            "0 as model", "level as furnishing", "coef_log as effect"
        )
        return ModelSet({0: base_model}, effects), market


def train(training_set: TrainingSet) -> RentModel:
    """Fit the model on all rows of a single market."""
    return build_rent_model(fit(training_set.features).terms(), training_set.market)


def train_per_market(training_set: TrainingSet) -> RentModel:
    """Fit a separate model per market. Both tables include the market column; filter to one market before scoring."""
    (market_col,) = training_set.market.by
    return build_rent_model(
        fit_per_group(training_set.features, market_col), training_set.market
    )


def estimate_unpriced(
    raw_listings: DataFrame,
    stations: DataFrame,
    model: RentModel,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict a fair rent for each listing with a valid area and a null price."""
    flats = normalize(filter_area(raw_listings.filter("price is null"), rules), rules)
    return model.price(flats, stations).selectExpr(
        "listing_id",
        "locality",
        "n_listings > 0 as known_locality",
        "tier",
        "bhk",
        "median_rps_loo",
        "expm1(predicted_log) as predicted_rent",
    )


def score_new_listings(
    raw_listings: DataFrame,
    stations: DataFrame,
    model: RentModel,
    columns: Sequence[str],
    rules: CleaningRules = DEFAULT_RULES,
    policy: PricingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Score valid new listings and select ``columns`` from ``decisions.judge``. ``predicted_rent`` is not rounded."""
    scored = judge(
        model.price(filter_and_normalize(raw_listings, rules), stations), policy
    )
    return scored.withColumn("predicted_rent", col("estimate")).select(*columns)


def build_rent_model(terms: DataFrame, market: MarketStats) -> RentModel:
    """Build a model from fitted terms and the training market's imputation values and locality statistics."""
    fill_cases = " ".join(
        f"when '{name}' then coalesce({name}_fill, 0)" for name in IMPUTED_COLUMNS
    )
    terms_with_fills = attach(terms, market.fills, market.by).selectExpr(
        *terms.columns, f"case variable {fill_cases} end as fill"
    )
    return RentModel(
        terms_with_fills, market.localities.select(*market.by, *MODEL_LOCALITIES.names)
    )
