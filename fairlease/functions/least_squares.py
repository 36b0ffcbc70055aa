"""Linear algebra for the rent model, on matrices whose size is independent of row count and furnishing cardinality.

Furnishing is scraped text and may have any number of levels, so it is never one-hot encoded.
Centring every variable within each level absorbs the levels as fixed effects: the other coefficients are
solved from the centred sums, and each level's effect is then its mean residual.

The *columns* of all matrices here are a constant 1, the variables, the label, and one indicator per tier.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Directions whose within-level variance is below this fraction of the feature variance are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-10


class Moments(NamedTuple):
    """Sufficient statistics for a set of levels, which can be merged across tasks.

    Holds the column cross-products over all rows (``total``), the same after within-level centring (``within``),
    the cross-products of the level means (``between``), and the minima and maxima of the variables and the label.
    """

    total: np.ndarray
    within: np.ndarray
    between: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class Solution(NamedTuple):
    """Fitted ``coefficients`` of the selected columns, in units of their ``scale``; 0 for constant columns."""

    coefficients: np.ndarray
    scale: np.ndarray
    r2: float | None


def compute_level_moments(
    levels: pa.ListArray, n_tiers: int
) -> tuple[np.ndarray, Moments]:
    """Compute per-level column means and the combined moments from each level's list of aggregate cells.

    A cell has a ``tier`` index, a row count ``n``, and the ``sums``, upper-triangle ``products``,
    ``lows`` and ``highs`` of the variables and the label.
    """
    cells = levels.flatten()
    level_idx = levels.value_parent_indices().to_numpy()
    sums, products, minima, maxima = (
        cells.field(name).flatten().to_numpy().reshape(len(cells), -1)
        for name in ("sums", "products", "lows", "highs")
    )
    n_vars = sums.shape[1]
    tier_sums = np.zeros((len(levels), n_tiers, 1 + n_vars))
    np.add.at(
        tier_sums,
        (level_idx, cells.field("tier").to_numpy()),
        np.column_stack([cells.field("n"), sums]),
    )

    rows, columns = np.triu_indices(n_vars)
    tier_columns = 1 + n_vars + np.arange(n_tiers)
    upper = np.zeros((len(levels), 1 + n_vars + n_tiers, 1 + n_vars + n_tiers))
    np.add.at(upper, (level_idx[:, None], 1 + rows, 1 + columns), products)
    upper[:, 0, : 1 + n_vars] = tier_sums.sum(axis=1)
    upper[:, : 1 + n_vars, 1 + n_vars :] = tier_sums.transpose(0, 2, 1)
    upper[:, tier_columns, tier_columns] = tier_sums[:, :, 0]
    total = upper + np.triu(upper, 1).transpose(0, 2, 1)

    means = total[:, 0] / total[:, 0, :1]
    within = total - total[:, 0, :, None] * means[:, None, :]
    return means, Moments(
        total.sum(axis=0),
        within.sum(axis=0),
        means.T @ means,
        minima.min(axis=0),
        maxima.max(axis=0),
    )


def merge_moments(partials: Sequence[Moments]) -> Moments:
    """Merge partial moments computed over separate sets of levels."""
    total, within, between, minima, maxima = (
        np.array(values) for values in zip(*partials)
    )
    return Moments(
        total.sum(axis=0),
        within.sum(axis=0),
        between.sum(axis=0),
        minima.min(axis=0),
        maxima.max(axis=0),
    )


def solve_min_norm(
    moments: Moments, columns: Sequence[int], standardised: Sequence[int]
) -> Solution:
    """Fit the label on the selected columns and the level fixed effects by least squares.

    ``standardised`` excludes indicator columns. If the fit is not unique, return the minimum-norm
    solution, with the level effects included in the norm.
    """
    label_idx = len(moments.lows)
    selected = np.array([*columns, label_idx])
    variance = _scatter_matrix(moments.total).diagonal() / moments.total[0, 0]
    # Zero the variance of constant columns so rounding error is not mistaken for variation.
    variance[1 : 1 + label_idx][moments.lows == moments.highs] = 0
    has_variance = variance[selected] > 0
    std = np.sqrt(np.where(has_variance, variance[selected], 1))
    scale = np.where(np.isin(selected, standardised), std, 1)
    within, between = (
        matrix[np.ix_(selected, selected)]
        * np.outer(has_variance / scale, has_variance / scale)
        for matrix in (
            moments.within / moments.total[0, 0],
            _scatter_matrix(moments.between),
        )
    )

    # Test collinearity relative to each column's standard deviation, so a rare tier is not flagged as collinear.
    feature_std = (std / scale)[:-1]
    eigenvalues, eigenvectors = np.linalg.eigh(
        within[:-1, :-1] / np.outer(feature_std, feature_std)
    )
    eigenvectors /= feature_std[:, None]
    is_identified = eigenvalues > _COLLINEARITY_TOLERANCE
    identified_basis = eigenvectors[:, is_identified]
    null_basis = eigenvectors[:, ~is_identified]
    coefficients = identified_basis @ (
        identified_basis.T @ within[:-1, -1] / eigenvalues[is_identified]
    )
    # The level effects offset any change along the null space, so include them in the norm being minimized.
    penalty = np.eye(len(columns)) + between[:-1, :-1]
    coefficients += null_basis @ np.linalg.solve(
        null_basis.T @ penalty @ null_basis,
        null_basis.T @ (between[:-1, -1] - penalty @ coefficients),
    )
    coefficients = np.where(has_variance[:-1], coefficients, 0.0)

    residual_variance = within[-1, -1] - coefficients @ within[:-1, -1]
    return Solution(
        coefficients,
        scale[:-1],
        (
            float(1 - residual_variance / variance[label_idx])
            if has_variance[-1]
            else None
        ),
    )


def _scatter_matrix(products: np.ndarray) -> np.ndarray:
    """Return the mean-centred cross-products, deriving the means from the constant column."""
    return products - np.outer(products[0], products[0]) / products[0, 0]
