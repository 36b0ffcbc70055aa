"""Feature engineering for the rent model, covering both training and inference."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fairlease.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    compute_floor_fills,
    filter_and_normalize,
)
from fairlease.operators.joins import attach, is_broadcastable, materialize_aggregate
from fairlease.operators.localities import (
    RATE_MEASURES,
    profile_localities,
    with_leave_one_out_rate,
    with_locality,
)
from fairlease.operators.market import UNKNOWN
from fairlease.operators.proximity import with_metro_km
from fairlease.operators.quantiles import exact_medians, get_scalar_keys
from fairlease.session import run_concurrently
from fairlease.sources.scratch import materialize
from fairlease.sources.tables import ensure_parallelism

# Nullable numeric features. Each has a per-market imputation value named ``<feature>_fill``.
IMPUTED_COLUMNS = ("floor", "metro_km", "median_rps_loo")

_MODEL_COLUMNS = (
    "listing_id",
    "locality",
    "bhk",
    "price",
    "area_sqft",
    "rent_per_sqft",
    "floor",
    "floor_missing",
    "furnishing",
    "lat",
    "lng",
)


@dataclass(frozen=True)
class MarketStats:
    """Locality statistics and imputation values used to build features.

    ``by`` names the grouping columns that identify separate markets, such as cities or training folds.
    """

    localities: DataFrame
    fills: DataFrame
    by: Sequence[str] = ()


@dataclass(frozen=True)
class TrainingSet:
    """One feature row per cleaned listing, and the market statistics used to build them."""

    features: DataFrame
    market: MarketStats


def prepare_model_listings(
    raw: DataFrame,
    stations: DataFrame,
    market_col: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean listings and materialize the model's input columns for reuse. Floors are not yet imputed."""
    projected = filter_and_normalize(
        ensure_parallelism(raw, "listing_id"), rules
    ).select(*filter(None, [market_col]), *_MODEL_COLUMNS)
    return materialize(with_metro_km(projected, stations, market_col), "listings")


def training_set_from_raw(
    raw: DataFrame,
    stations: DataFrame,
    market_col: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> TrainingSet:
    """Clean raw listings and build their features, per market if ``market_col`` is given."""
    by = [market_col] if market_col else []

    def prepare_and_profile() -> tuple[DataFrame, DataFrame]:
        listings = prepare_model_listings(raw, stations, market_col, rules)
        return listings, profile_localities(listings, RATE_MEASURES, by)

    (listings, profile), floor_fills = run_concurrently(
        raw.sparkSession,
        prepare_and_profile,
        lambda: compute_floor_fills(raw, by, rules),
    )
    return build_training_set(listings, profile, floor_fills, by)


def build_training_set(
    listings: DataFrame,
    profile: DataFrame,
    floor_fills: DataFrame,
    by: Sequence[str] = (),
) -> TrainingSet:
    """Build features for the listings that ``profile`` and ``floor_fills`` were computed from.

    The locality's rent level is encoded as a leave-one-out median to prevent target leakage.
    Missing values are imputed with the feature's exact median.
    """
    projected = listings.select(*by, *_MODEL_COLUMNS, "metro_km")
    enriched = with_leave_one_out_rate(projected, profile, "tier", "median_rent", by=by)
    if get_scalar_keys(listings, by) == list(by) and not is_broadcastable(profile):
        # The join shuffles the listings in this case, so materialize it to avoid reshuffling in later passes.
        # With overlapping markets, joining twice is cheaper than storing a copy of the listings per market.
        enriched = materialize(enriched, "rated_listings")
    fill_inputs = enriched.selectExpr(
        *by, "metro_km as metro_km_fill", "median_rps_loo as median_rps_loo_fill"
    )
    fills = exact_medians(fill_inputs, by, ["metro_km_fill", "median_rps_loo_fill"])
    fills = (
        fills.join(floor_fills, list(by), "full")
        if by
        else attach(fills, floor_fills, by)
    )
    market = MarketStats(profile, materialize_aggregate(fills, by), by)
    return TrainingSet(_impute_and_log_transform(enriched, market), market)


def build_inference_features(listings: DataFrame, market: MarketStats) -> DataFrame:
    """Build features for unseen listings, which must be normalized and have a ``metro_km`` column.

    They did not contribute to the market statistics, so the plain locality median is their leave-one-out median.
    """
    enriched = with_locality(
        listings,
        market.localities,
        "tier",
        "n_listings",
        "median_rent_per_sqft",
        by=market.by,
    )
    return _impute_and_log_transform(
        enriched.withColumn("median_rps_loo", col("median_rent_per_sqft")), market
    )


def _impute_and_log_transform(df: DataFrame, market: MarketStats) -> DataFrame:
    """Impute nulls and add log-scale columns, since size and location affect rent multiplicatively."""
    column_exprs = {
        name: f"coalesce({name}, {name}_fill, 0)" for name in IMPUTED_COLUMNS
    } | {
        "furnishing": f"coalesce(furnishing, '{UNKNOWN}')",
        "tier": f"coalesce(tier, '{UNKNOWN}')",
        "n_listings": "coalesce(n_listings, 0)",
        "log_area": "log1p(area_sqft)",
        "label": "log1p(price)",
    }
    imputed = attach(df, market.fills, market.by).withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    )
    return imputed.drop(*[f"{name}_fill" for name in IMPUTED_COLUMNS])
