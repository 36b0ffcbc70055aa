"""Cross-validation for the rent model: fold assignment, out-of-fold predictions and metrics.

Standard validation builds features once over all listings before splitting, so held-out prices
leak into tiers and other rows' locality medians. ``leak_free_predictions`` avoids this target leakage.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, expr, lit, posexplode, rint

from fairlease.functions.numbers import round_half_even
from fairlease.operators.cleaning import compute_floor_fills
from fairlease.operators.features import (
    MarketStats,
    build_inference_features,
    build_training_set,
)
from fairlease.operators.joins import attach, materialize_aggregate
from fairlease.operators.localities import RATE_MEASURES, profile_localities
from fairlease.operators.quantiles import explode_array_keys, exact_medians
from fairlease.operators.regression import (
    NUMERIC_FEATURES,
    SufficientStats,
    LinearModel,
    ModelSet,
    with_prediction,
)
from fairlease.schemas import DOUBLE, INT, TEXT, make_schema
from fairlease.session import run_concurrently
from fairlease.sources.tables import create_small_df

FOLDS = 5
SEED = 42

# The final feature set, plus ablations that each revert one feature engineering choice.
FEATURE_SETS = {
    "final": NUMERIC_FEATURES,
    "raw_area": tuple(
        "area_sqft" if name == "log_area" else name for name in NUMERIC_FEATURES
    ),
    "no_floor_flag": tuple(
        name for name in NUMERIC_FEATURES if name != "floor_missing"
    ),
    "plain_median": tuple(
        "plain_median" if name == "median_rps_loo" else name
        for name in NUMERIC_FEATURES
    ),
}
TRAINING_PERCENTS = (1, 3, 10, 30, 100)


@dataclass(frozen=True)
class CrossValidationResult:
    """Out-of-fold predictions for every listing, plus the model fitted on all listings and its terms."""

    scored: DataFrame
    full_model: LinearModel
    terms: DataFrame


def with_fold(listings: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add ``fold`` by hashing the listing ID and seed, so it is independent of row order, files and cluster size."""
    return listings.withColumn(
        "fold", expr(f"int(pmod(xxhash64({seed}, listing_id), {folds}))")
    )


def cross_validate(
    features: DataFrame, folds: int = FOLDS, seed: int = SEED
) -> CrossValidationResult:
    """Add ``fold`` and the out-of-fold ``predicted_log``. All models are fitted in a single pass over the rows."""
    fold_df = with_fold(features, folds, seed)
    models = _fold_sufficient_stats(fold_df, folds).solve()
    return CrossValidationResult(
        with_prediction(fold_df, models, "fold"), models[folds], models.terms(folds)
    )


def summarize_fold_scores(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return pooled metrics, per-fold metrics (``folds``) and their mean and standard deviation per ``by`` group."""
    fold_errors = _aggregate_errors(scored, [*by, "fold"])
    total_sum_squares = (
        "sum(spread + n * centre * centre) - pow(sum(n * centre), 2) / sum(n)"
    )
    metric_exprs = {
        "n_listings": "coalesce(sum(n), 0)",
        "oof_r2": f"if(max(highest) > min(lowest), 1 - try_divide(sum(log_squares), {total_sum_squares}), null)",
        "mae_rupees": "sum(n * mae_rupees) / sum(n)",
        "rmse_rupees": "sqrt(sum(rupee_squares) / sum(n))",
        "folds": "sort_array(collect_list(struct(fold, n, r2, mae_rupees)))",
        "r2_mean": "avg(r2)",
        "r2_std": "stddev_pop(r2)",
        "mae_mean": "avg(mae_rupees)",
        "mae_std": "stddev_pop(mae_rupees)",
    }
    return fold_errors.groupBy(*by).agg(
        *[expr(sql).alias(name) for name, sql in metric_exprs.items()]
    )


def fold_metrics(cv_result: CrossValidationResult) -> DataFrame:
    """Return log-scale R² and MAE in rupees per fold, with their mean and standard deviation."""
    return summarize_fold_scores(cv_result.scored).selectExpr(
        "inline(folds)", "r2_mean", "r2_std", "mae_mean", "mae_std"
    )


def model_metrics(cv_result: CrossValidationResult) -> DataFrame:
    """Return pooled out-of-fold and in-sample metrics; a large gap indicates overfitting."""
    scores = summarize_fold_scores(cv_result.scored).withColumn(
        "in_sample_r2", lit(cv_result.full_model.r2).cast("double")
    )
    return scores.selectExpr(
        "n_listings",
        "in_sample_r2",
        "oof_r2",
        "in_sample_r2 - oof_r2 as overfit_gap",
        "mae_rupees",
        "rmse_rupees",
    )


def kpi_table(cv_result: CrossValidationResult, localities: DataFrame) -> DataFrame:
    """Return the eight KPIs in long format, with ``metric`` and ``value`` columns."""
    metrics = summarize_fold_scores(cv_result.scored).select(
        round_half_even("r2_mean", 3).alias("cv_r2"),
        round_half_even("r2_std", 3).alias("cv_r2_std"),
        round_half_even("oof_r2", 3).alias("oof_r2"),
        rint("mae_rupees").alias("mae_rupees"),
        rint("rmse_rupees").alias("rmse_rupees"),
        "n_listings",
    )
    coverage = localities.selectExpr(
        "double(count(*)) as n_localities", "double(count_if(n_listings = 1)) as n_solo"
    )
    return metrics.unpivot([], None, "metric", "value").union(
        coverage.unpivot([], None, "metric", "value")
    )


def compare_feature_sets(
    features: DataFrame, feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS
) -> DataFrame:
    """Cross-validate several numeric feature sets on the same folds, with one pass to fit and one to score."""
    median_fill = materialize_aggregate(
        exact_medians(
            features.selectExpr("median_rent_per_sqft as plain_fill"),
            (),
            ["plain_fill"],
        ),
        (),
    )
    imputed = attach(features, median_fill, ()).selectExpr(
        "*", "coalesce(median_rent_per_sqft, plain_fill, 0) as plain_median"
    )
    fold_df = with_fold(imputed)
    return score_feature_sets(fold_df, fit_feature_sets(fold_df, feature_sets))


def fit_feature_sets(
    fold_df: DataFrame, feature_sets: Mapping[str, Sequence[str]]
) -> dict[str, ModelSet]:
    """For each feature set, fit one model per held-out ``fold`` and one on all rows (at index ``FOLDS``)."""
    stats = _fold_sufficient_stats(
        fold_df,
        FOLDS,
        sorted(
            {name for feature_cols in feature_sets.values() for name in feature_cols}
        ),
    )
    return {
        name: stats.solve(feature_cols) for name, feature_cols in feature_sets.items()
    }


def score_feature_sets(
    fold_df: DataFrame, models_by_spec: Mapping[str, ModelSet]
) -> DataFrame:
    """Return in-sample and out-of-fold metrics for each ``spec`` fitted by ``fit_feature_sets``."""
    scored, spec_rows = fold_df, []
    for index, (name, models) in enumerate(models_by_spec.items()):
        scored = with_prediction(scored, models, "fold").withColumnRenamed(
            "predicted_log", f"score_{index}"
        )
        spec_rows.append((index, name, models[FOLDS].r2))
    predictions = array(*[f"score_{index}" for index, _, _ in spec_rows])
    stacked = scored.select(
        "fold",
        "label",
        "price",
        posexplode(predictions).alias("number", "predicted_log"),
    )
    specs = create_small_df(
        fold_df.sparkSession,
        spec_rows,
        make_schema(number=INT, spec=TEXT, in_sample_r2=DOUBLE),
    )
    return specs.join(
        summarize_fold_scores(stacked, ["number"]), "number", "left"
    ).selectExpr(
        "spec",
        "coalesce(n_listings, 0) as n_listings",
        "in_sample_r2",
        "oof_r2",
        "r2_std as cv_r2_std",
        "mae_rupees",
        "rmse_rupees",
    )


def leak_free_predictions(
    listings: DataFrame, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Predict each listing's rent using tiers, medians, imputed values and a model from the other folds only.

    ``listings`` is the output of ``features.prepare_model_listings``. Each fold's training rows are
    treated as a separate market, so all folds are prepared in the same few passes.
    """
    fold_df = with_fold(listings, folds, seed)
    train_df = fold_df.withColumn(
        "trial", expr(f"array_remove(sequence(0, {folds - 1}), fold)")
    )
    scored, _, _ = _run_trials(train_df, fold_df.withColumn("trial", array("fold")))
    return scored.selectExpr(
        "listing_id",
        "fold",
        "tier",
        "median_rps_loo",
        "price as actual_rent",
        "expm1(predicted_log) as predicted_rent",
    )


def learning_curve(
    listings: DataFrame,
    percents: Sequence[int] = TRAINING_PERCENTS,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Compute cross-validated metrics for nested training samples of increasing size.

    ``listings`` is the output of ``features.prepare_model_listings``. Locality statistics are recomputed
    per sample, so the curve shows the effect of sparse localities and plateaus where more data stops helping.
    Each metric is averaged over the folds; held-out R² and MAE also include a standard deviation.
    """
    # Each combination of sample size and held-out fold is a separate trial.
    fold_df = with_fold(listings, folds, seed)
    trial_offsets = range(0, len(percents) * folds, folds)
    sample_bucket = f"pmod(xxhash64('share', {seed}, listing_id), 100)"
    train_trial_exprs = [
        f"if({sample_bucket} < {percent}, array_remove(sequence({offset}, {offset + folds - 1}), {offset} + fold), array())"
        for offset, percent in zip(trial_offsets, percents)
    ]
    train_df = fold_df.withColumn("trial", concat(*map(expr, train_trial_exprs)))
    held_out_df = fold_df.withColumn(
        "trial", array(*[offset + col("fold") for offset in trial_offsets])
    )
    scored, market, models = _run_trials(train_df, held_out_df)

    trial_rows = [
        (trial, percents[trial // folds] / 100, models[trial].r2)
        for trial in range(len(percents) * folds)
    ]
    curve = create_small_df(
        listings.sparkSession,
        trial_rows,
        make_schema(trial=INT, share=DOUBLE, train_r2=DOUBLE),
    )
    train_sizes = (
        explode_array_keys(train_df, ["trial"])
        .groupBy("trial")
        .agg(expr("count(*) as n_train"))
    )
    locality_stats = market.localities.groupBy("trial").agg(
        expr("count(*) as n_localities"),
        expr("count_if(n_listings = 1) as n_solo"),
        expr("avg(n_listings) as listings_per_locality"),
    )
    metrics = _aggregate_errors(
        scored, ["trial"], "avg(int(n_listings > 0)) as known_locality_share"
    )
    for trial_stats in (train_sizes, locality_stats, metrics):
        curve = curve.join(trial_stats, "trial", "left")
    summary_exprs = (
        *[
            f"avg(coalesce({name}, 0)) as {name}"
            for name in ("n_train", "n_localities", "n_solo")
        ],
        "avg(listings_per_locality) as listings_per_locality",
        "sum(coalesce(n, 0)) as n_held_out",
        "avg(known_locality_share) as known_locality_share",
        "avg(train_r2) as train_r2",
        "avg(r2) as held_out_r2",
        "stddev_pop(r2) as held_out_r2_std",
        "avg(mae_rupees) as mae_rupees",
        "stddev_pop(mae_rupees) as mae_std",
        "avg(sqrt(try_divide(rupee_squares, n))) as rmse_rupees",
    )
    return curve.groupBy("share").agg(*map(expr, summary_exprs)).orderBy("share")


def _fold_sufficient_stats(
    fold_df: DataFrame, folds: int, feature_cols: Sequence[str] = NUMERIC_FEATURES
) -> SufficientStats:
    """Build sufficient statistics for one model per held-out fold and one on all rows (at index ``folds``)."""
    return SufficientStats(
        fold_df, ["fold"], f"array_remove(sequence(0, {folds}), fold)", feature_cols
    )


def _run_trials(
    train_df: DataFrame, held_out_df: DataFrame
) -> tuple[DataFrame, MarketStats, ModelSet]:
    """Fit market statistics and a model on each trial's training rows only, then score its held-out rows.

    The input ``trial`` column is an array of the trials a row belongs to. The scored output has one row for each.
    """
    by = ["trial"]
    locality_profile, floor_fills = run_concurrently(
        train_df.sparkSession,
        lambda: profile_localities(train_df, RATE_MEASURES, by),
        lambda: compute_floor_fills(explode_array_keys(train_df, by), by),
    )
    training_set = build_training_set(train_df, locality_profile, floor_fills, by)
    models = SufficientStats(training_set.features, by, "array(trial)").solve()
    return (
        with_prediction(
            build_inference_features(held_out_df, training_set.market), models, "trial"
        ),
        training_set.market,
        models,
    )


def _aggregate_errors(
    scored: DataFrame, keys: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Compute error metrics per group, along with the partial aggregates needed to pool groups."""
    metric_exprs = (
        "count(*) as n",
        "min(price) as lowest",
        "max(price) as highest",
        "avg(label) as centre",
        "var_pop(label) * count(*) as spread",
        "sum((label - predicted_log) * (label - predicted_log)) as log_squares",
        "sum(miss * miss) as rupee_squares",
        "avg(abs(miss)) as mae_rupees",
        *extra_exprs,
    )
    error_stats = (
        scored.withColumn("miss", expr("price - expm1(predicted_log)"))
        .groupBy(*keys)
        .agg(*map(expr, metric_exprs))
    )
    return error_stats.withColumn(
        "r2", expr("if(highest > lowest, 1 - try_divide(log_squares, spread), null)")
    )
