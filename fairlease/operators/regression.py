"""Linear models of log rent, fitted from sufficient statistics computed in a single pass over the data.

Least squares needs only counts, sums and sums of products. These are additive, so one aggregation by
fold or city and category levels supports every model at once: per-fold models, the full model and
models on feature subsets. Furnishing has unbounded cardinality, so its levels stay in a DataFrame
throughout; see ``functions.least_squares``. Every level gets a coefficient, and each category's
coefficients sum to zero, so an unseen level contributes zero and is priced like an average level.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, from_json, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from fairlease.functions.least_squares import (
    Moments,
    merge_moments,
    compute_level_moments,
    solve_min_norm,
)
from fairlease.operators.joins import attach, lookup, materialize_aggregate
from fairlease.operators.localities import TIERS
from fairlease.operators.market import UNKNOWN
from fairlease.operators.ordering import with_row_number
from fairlease.schemas import (
    DOUBLE,
    INT,
    LONG,
    MODEL_TERMS,
    TEXT,
    make_schema,
    drop_fields,
)
from fairlease.session import run_concurrently
from fairlease.sources.scratch import materialize
from fairlease.sources.tables import create_small_df

NUMERIC_FEATURES = (
    "log_area",
    "bhk",
    "floor",
    "floor_missing",
    "metro_km",
    "median_rps_loo",
)
CATEGORICAL_FEATURES = ("furnishing", "tier")
TIER_LEVELS = tuple(sorted([*TIERS, UNKNOWN]))
LABEL = "label"
INTERCEPT = "intercept"
# Optional categorical features with a few fixed levels. Each level is a 0/1 indicator and is not standardised.
INDICATOR_LEVELS = dict.fromkeys(
    ("lift", "parking", "balcony"), ("no", UNKNOWN, "yes")
) | {"floor_band": ("high", "low", "mid", UNKNOWN)}
INDICATOR_FEATURES = {
    f"{name}_{level}": (name, level)
    for name, levels in INDICATOR_LEVELS.items()
    for level in levels
}

# Subtracting these typical values before summing keeps variances numerically stable over billions of rows.
_CENTERING_OFFSETS = {
    "log_area": 7.0,
    "area_sqft": 1_000.0,
    "median_rps_loo": 100.0,
    LABEL: 11.0,
}
_TERMS_SCHEMA = drop_fields(MODEL_TERMS, "fill")
_VECTOR = ArrayType(DOUBLE)
_MATRIX = ArrayType(_VECTOR)
_MOMENTS_SCHEMA = make_schema(
    total=_MATRIX, within=_MATRIX, between=_MATRIX, lows=_VECTOR, highs=_VECTOR
)
_TIER_INDEX_SQL = f"int(array_position(array{TIER_LEVELS}, tier)) - 1"
_LEVEL_EFFECT_SQL = "aggregate(transform(means, (mean, i) -> weights[i] * (mean - centre[i])), 0d, (sum, part) -> sum + part)"


class Term(NamedTuple):
    """The coefficient of a standardised ``variable``, a categorical ``level`` or the intercept."""

    feature: str
    variable: str | None
    level: str | None
    mean: float
    scale: float
    coef_log: float


@dataclass(frozen=True)
class LinearModel:
    """A fitted model's non-furnishing terms and training R². Empty if there were no training rows.

    A furnishing level's effect is the dot product of ``weights`` and the deviation of its means from the ``centre``
    of all levels.
    """

    terms: tuple[Term, ...] = ()
    r2: float | None = None
    n_levels: int = 0
    weights: Sequence[float] = ()
    centre: Sequence[float] = ()
    n_rows: int = 0

    def score_at_zero(self) -> float | None:
        """Return the intercept for the raw, unstandardised variables."""
        contributions = [
            term.coef_log * (-term.mean / term.scale if term.variable else 1)
            for term in self.terms
        ]
        return sum(contributions) if contributions else None

    def slopes(self) -> dict[str, float]:
        """Return the coefficients of the numeric variables, in original units, and of the ``INDICATOR_FEATURES``."""
        return {
            term.feature: term.coef_log / term.scale
            for term in self.terms
            if term.variable not in (None, "tier")
        }

    def tier_effects(self) -> list[float]:
        """Return the coefficient of each level in ``TIER_LEVELS``, or 0 for levels not seen in training."""
        coef_by_level = {
            term.level: term.coef_log for term in self.terms if term.variable == "tier"
        }
        return [coef_by_level.get(level, 0.0) for level in TIER_LEVELS]


@dataclass(frozen=True)
class ModelSet:
    """A few models keyed by small integer IDs, with a DataFrame of the ``effect`` per ``model`` and ``furnishing``."""

    fits: Mapping[int, LinearModel]
    effects: DataFrame

    def __getitem__(self, number: int) -> LinearModel:
        return self.fits.get(number, LinearModel())

    def terms(self, number: int = 0) -> DataFrame:
        """Return all terms of the given model, including furnishing."""
        base_terms = create_small_df(
            self.effects.sparkSession, self[number].terms, _TERMS_SCHEMA
        )
        return base_terms.coalesce(1).union(
            _furnishing_terms(self.effects.where(f"model = {number}"))
        )


class SparseDesign(NamedTuple):
    """A sparse design matrix.

    ``rows`` has ``listing_id``, ``features`` and ``label``. ``columns`` maps each vector ``index`` to its ``feature``.
    """

    rows: DataFrame
    columns: DataFrame


class SufficientStats:
    """Sufficient statistics for least squares, materialized per model and furnishing level.

    ``model_ids_sql`` is a SQL expression over the ``by`` columns that returns the array of models each row trains.
    """

    def __init__(
        self,
        features: DataFrame,
        by: Sequence[str] = (),
        model_ids_sql: str = "array(0)",
        variables: Sequence[str] = NUMERIC_FEATURES,
    ):
        self._variables = list(variables)
        cells = _cell_sums(features, by, variables).withColumn(
            "model", explode(expr(model_ids_sql))
        )
        cell_sql = f"struct({_TIER_INDEX_SQL} as tier, n, sums, products, lows, highs)"
        levels = cells.groupBy("model", "furnishing").agg(
            expr(f"collect_list({cell_sql}) as cells")
        )
        schema = make_schema(
            model=levels.schema["model"].dataType,
            furnishing=TEXT,
            means=_VECTOR,
            moments=_MOMENTS_SCHEMA,
        )
        arrow_schema = to_arrow_schema(schema)
        stats = materialize(
            levels.mapInArrow(
                lambda batches: _compute_moments(batches, arrow_schema), schema
            ),
            "levels",
        )
        self.means = stats.where("furnishing is not null").drop("moments")
        self.task_moments = stats.where("furnishing is null").select("model", "moments")

    def solve(self, predictors: Sequence[str] | None = None) -> ModelSet:
        """Fit the models on ``predictors``, which defaults to all variables.

        This runs on the driver, so the number of models must be bounded, such as one per fold.
        """
        predictors = self._variables if predictors is None else predictors
        fits = {
            model_id: _solve_least_squares(moments, self._variables, predictors)
            for model_id, moments in self._moments.items()
        }
        model_list = _to_model_list(fits)
        effect_inputs = self.means.selectExpr(
            "*",
            f"{_element_at_sql([_array_literal_sql(model.weights) for model in model_list], 'model')} as weights",
            f"{_element_at_sql([_array_literal_sql(model.centre) for model in model_list], 'model')} as centre",
        )
        return ModelSet(
            fits,
            effect_inputs.selectExpr(
                "model", "furnishing", f"{_LEVEL_EFFECT_SQL} as effect"
            ),
        )

    @cached_property
    def _moments(self) -> dict[int, Moments]:
        partials_by_model = defaultdict(list)
        for model_id, moments in self.task_moments.collect():
            partials_by_model[model_id].append(moments)
        return {
            model_id: merge_moments(partials)
            for model_id, partials in partials_by_model.items()
        }


def fit(features: DataFrame) -> ModelSet:
    """Fit a single model, with ID 0, on all rows."""
    return SufficientStats(features).solve()


def fit_per_group(features: DataFrame, group_col: str) -> DataFrame:
    """Fit one model per ``group_col`` value and return its terms and ``n_listings``. Scales to any number of groups."""
    stats = SufficientStats(features, [group_col], f"array({group_col})")
    schema = make_schema(
        model=features.schema[group_col].dataType,
        n_listings=LONG,
        terms=ArrayType(_TERMS_SCHEMA),
        weights=_VECTOR,
        centre=_VECTOR,
    )
    arrow_schema = to_arrow_schema(schema)

    def solve_group(group: pa.Table) -> pa.Table:
        moments = merge_moments(
            [Moments(**partial) for partial in group["moments"].to_pylist()]
        )
        model = _solve_least_squares(moments, NUMERIC_FEATURES, NUMERIC_FEATURES)
        row = (
            group["model"][0].as_py(),
            int(moments.total[0, 0]),
            model.terms,
            model.weights,
            model.centre,
        )
        return pa.Table.from_pylist([dict(zip(schema.names, row))], arrow_schema)

    fits = materialize(
        stats.task_moments.groupBy("model").applyInArrow(solve_group, schema), "fits"
    )
    effects = lookup(stats.means, fits.drop("terms"), ["model"], "inner").withColumn(
        "effect", expr(_LEVEL_EFFECT_SQL)
    )
    base_terms = fits.selectExpr("model", "n_listings", "inline(terms)")
    return base_terms.union(
        _furnishing_terms(effects, "model", "n_listings")
    ).withColumnRenamed("model", group_col)


def with_prediction(
    features: DataFrame, models: ModelSet, model_id_sql: str = "0"
) -> DataFrame:
    """Add ``predicted_log`` using the model that ``model_id_sql`` selects for each row, or null if it does not exist."""
    model_list = _to_model_list(models.fits)
    slopes = [model.slopes() for model in model_list]
    variables = sorted(set().union(*slopes))
    tier_effects = [effect for model in model_list for effect in model.tier_effects()]
    term_exprs = [
        f"get({_array_literal_sql([model.score_at_zero() for model in model_list])}, _model)",
        *[
            f"get({_array_literal_sql([coefs.get(name, 0.0) for coefs in slopes])}, _model) * {name}"
            for name in variables
        ],
        f"get({_array_literal_sql(tier_effects)}, _model * {len(TIER_LEVELS)} + {_TIER_INDEX_SQL})",
        "coalesce(_effect, 0)",
    ]
    effects = models.effects.selectExpr(
        "model as _model", "furnishing", "effect as _effect"
    )
    with_effects = lookup(
        features.withColumn("_model", expr(model_id_sql)),
        effects,
        ["_model", "furnishing"],
    )
    return with_effects.selectExpr(
        *features.columns, f"{' + '.join(term_exprs)} as predicted_log"
    )


def design_matrix(features: DataFrame) -> DataFrame:
    """Build the full model's design matrix: standardised ``z_`` columns and a one-hot array per categorical feature."""
    standardised, levels, _ = _standardise_features(features)
    one_hot_sql = (
        f"array_insert(array_repeat(0, {max(levels.count() - 1, 0)}), int(place), 1)"
    )
    return standardised.selectExpr(
        "listing_id",
        *[f"z_{name}" for name in NUMERIC_FEATURES],
        f"{one_hot_sql} as furnishing_flags",
        "transform(tiers, level -> int(level = tier)) as tier_flags",
    )


def sparse_design_matrix(features: DataFrame) -> SparseDesign:
    """Build ``design_matrix`` as one sparse MLlib vector per row, with the same column order.

    Each row stores its z-scores and one entry per categorical feature, so its size is independent of cardinality.
    Feature names are kept in a DataFrame, whereas MLlib's encoder would store them all in the schema.
    """
    standardised, levels, scaling = _standardise_features(features)
    tiers = scaling.first().tiers
    tier_offset = len(NUMERIC_FEATURES) + levels.count()
    furnishing_index = f"int({len(NUMERIC_FEATURES) - 1} + place)"
    indices = [
        *map(str, range(len(NUMERIC_FEATURES))),
        furnishing_index,
        f"int({tier_offset - 1} + array_position(tiers, tier))",
    ]
    values = [*(f"z_{name}" for name in NUMERIC_FEATURES), "1d", "1d"]
    # Parsing is the only way to build a vector with built-in functions. Type 0 denotes a sparse vector.
    vector = expr(
        f"struct(0 as type, {tier_offset + len(tiers)} as size, "
        f"array({', '.join(indices)}) as indices, array({', '.join(values)}) as values) as features"
    )
    parsed = from_json(to_json(struct(vector)), make_schema(features=VectorUDT()))
    base_columns = [
        *enumerate(NUMERIC_FEATURES),
        *enumerate([f"tier_{level}" for level in tiers], tier_offset),
    ]
    columns = create_small_df(
        features.sparkSession, base_columns, make_schema(index=INT, feature=TEXT)
    )
    return SparseDesign(
        standardised.select("listing_id", parsed.features.alias("features"), LABEL),
        columns.union(
            levels.selectExpr(furnishing_index, "'furnishing_' || furnishing")
        ),
    )


def _standardise_features(
    features: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Standardise the numeric features and index the furnishing levels.

    Return the rows with ``z_`` columns and a furnishing index (``place``), the indexed levels, and the scaling
    statistics with the observed ``tiers``.
    """
    agg_exprs = ["sort_array(collect_set(tier)) as tiers"]
    for name in NUMERIC_FEATURES:
        has_variance = f"min({name}) < max({name})"
        agg_exprs += [
            f"if({has_variance}, avg({name}), min({name})) as {name}_mean",
            f"if({has_variance}, stddev_pop({name}), 1) as {name}_scale",
        ]
    scaling, levels = run_concurrently(
        features.sparkSession,
        lambda: materialize_aggregate(features.selectExpr(*agg_exprs), ()),
        lambda: with_row_number(
            features.select("furnishing").distinct(), ["furnishing"], "place"
        ),
    )
    z_scores = {
        f"z_{name}": expr(f"({name} - {name}_mean) / {name}_scale")
        for name in NUMERIC_FEATURES
    }
    return (
        attach(lookup(features, levels, ["furnishing"]), scaling, ()).withColumns(
            z_scores
        ),
        levels,
        scaling,
    )


def _cell_sums(
    features: DataFrame, by: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Aggregate sufficient statistics per cell, a combination of ``by`` values and category levels.

    Indicators are additional grouping keys. They are constant within a cell, so they are factored out of its sums.
    """
    columns = [*variables, LABEL]
    indicators = [name for name in variables if name in INDICATOR_FEATURES]

    def sum_product_sql(*factors: str) -> str:
        shifted = [
            f"({name} - {_CENTERING_OFFSETS.get(name, 0.0)}d)"
            for name in factors
            if name not in indicators
        ]
        return " * ".join(
            [
                f"sum({' * '.join(shifted) or '1d'})",
                *(name for name in factors if name in indicators),
            ]
        )

    array_exprs = {
        "sums": [sum_product_sql(name) for name in columns],
        "products": [
            sum_product_sql(*pair) for pair in combinations_with_replacement(columns, 2)
        ],
        "lows": [
            f"double({name if name in indicators else f'min({name})'})"
            for name in columns
        ],
        "highs": [
            f"double({name if name in indicators else f'max({name})'})"
            for name in columns
        ],
    }
    aggregates = [
        expr(f"array({', '.join(exprs)}) as {name}")
        for name, exprs in array_exprs.items()
    ]
    return features.groupBy(*by, *CATEGORICAL_FEATURES, *indicators).agg(
        expr("count(*) as n"), *aggregates
    )


def _compute_moments(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield one row of means per model and level, then one row per model with the partition's merged moments."""
    moments_by_model = defaultdict(list)
    for batch in batches:
        for model_id in pc.unique(batch["model"]).to_pylist():
            levels = batch.filter(pc.equal(batch["model"], model_id))
            means, moments = compute_level_moments(levels["cells"], len(TIER_LEVELS))
            moments_by_model[model_id] = [
                merge_moments([*moments_by_model[model_id], moments])
            ]
            columns = [
                levels["model"],
                levels["furnishing"],
                means.tolist(),
                [None] * len(levels),
            ]
            yield pa.record_batch(columns, schema=schema)
    totals = [
        {"model": model_id, "moments": tuple(array.tolist() for array in merged)}
        for model_id, (merged,) in moments_by_model.items()
    ]
    yield pa.RecordBatch.from_pylist(totals, schema)


def _solve_least_squares(
    moments: Moments, variables: Sequence[str], predictors: Sequence[str]
) -> LinearModel:
    label_index = 1 + len(variables)
    numeric_indices = {name: 1 + variables.index(name) for name in predictors}
    numeric_indices = {
        name: index
        for name, index in numeric_indices.items()
        if name not in INDICATOR_FEATURES or moments.total[0, index]
    }
    scaled_indices = [
        index
        for name, index in numeric_indices.items()
        if name not in INDICATOR_FEATURES
    ]
    tier_indices = {
        level: index
        for index, level in enumerate(TIER_LEVELS, label_index + 1)
        if moments.total[0, index]
    }
    feature_indices = [*numeric_indices.values(), *tier_indices.values()]
    coefficients, scale, r2 = solve_min_norm(moments, feature_indices, scaled_indices)

    mean = moments.total[0] / moments.total[0, 0]
    centre = moments.between[0] / moments.between[0, 0]
    weights = np.zeros(len(mean))
    weights[label_index], weights[feature_indices] = 1, -coefficients / scale
    intercept = (
        _CENTERING_OFFSETS[LABEL]
        + weights @ centre
        - weights[scaled_indices] @ mean[scaled_indices]
    )
    offsets = np.array(
        [_CENTERING_OFFSETS.get(name, 0.0) for name in [*variables, LABEL]]
    )
    raw_means = np.where(
        moments.lows == moments.highs, moments.lows, mean[1 : label_index + 1] + offsets
    ).tolist()

    term_specs = [
        (
            (name, *INDICATOR_FEATURES[name], 0.0)
            if name in INDICATOR_FEATURES
            else (name, name, None, raw_means[index - 1])
        )
        for name, index in numeric_indices.items()
    ]
    term_specs += [(f"tier_{level}", "tier", level, 0.0) for level in tier_indices]
    terms = [
        Term(*spec, *estimates)
        for spec, *estimates in zip(term_specs, scale.tolist(), coefficients.tolist())
    ]
    terms.append(Term(INTERCEPT, None, None, 0.0, 1.0, float(intercept)))
    n_levels = int(moments.between[0, 0])
    n_rows = int(moments.total[0, 0])
    return LinearModel(
        tuple(terms), r2, n_levels, weights.tolist(), centre.tolist(), n_rows
    )


def _furnishing_terms(effects: DataFrame, *keys: str) -> DataFrame:
    return effects.selectExpr(
        *keys,
        "'furnishing_' || furnishing",
        "'furnishing'",
        "furnishing",
        "0d",
        "1d",
        "effect",
    )


def _to_model_list(fits: Mapping[int, LinearModel]) -> list[LinearModel]:
    return [
        fits.get(model_id, LinearModel())
        for model_id in range(max(fits, default=0) + 1)
    ]


def _array_literal_sql(values: Sequence[float | None]) -> str:
    return f"cast(array({', '.join('null' if value is None else f'{value!r}d' for value in values)}) as array<double>)"


def _element_at_sql(elements: Sequence[str], index_sql: str) -> str:
    """Return SQL that selects the element at a zero-based index, or null if the index is out of bounds."""
    return f"get(array({', '.join(elements)}), {index_sql})"
