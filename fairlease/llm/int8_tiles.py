"""Find vector pairs that meet a cosine threshold, using tiled matrix products of their int8 codes.

A unit vector ``u`` is quantised as ``step * code``, leaving a residual of known norm ``error``. By the
Cauchy-Schwarz inequality, the dot product of two quantised vectors differs from the true cosine by at most
``e + f + e * f`` for errors ``e`` and ``f``. If a pair's whole error interval lies on one side of the threshold,
the codes alone decide it. Only the remaining pairs are recomputed from the original vectors, so there are no false
negatives or false positives.
"""

from typing import NamedTuple, Self

import numpy as np

from fairlease.functions.kernels import component_roots

_LEVELS = 127
# Up to this many dimensions, float32 represents every dot product of two codes exactly.
_MAX_FLOAT32_DIM = 2**24 // _LEVELS**2
# Added to every vector's error to cover float32 rounding in the bounds themselves.
_ROUNDING_TOLERANCE = 1e-6
_TILE_ROWS = 512
_ELEMENTS_PER_BATCH = 2**21


class QuantisedVectors(NamedTuple):
    """Vectors and their ``norms``, with the int8 ``codes``, ``steps`` and ``errors`` of their unit vectors."""

    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    def part(self, rows: slice) -> Self:
        """Return the given slice of the vectors."""
        return self._make(values[rows] for values in self)


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Quantise the rows of a matrix to int8. Every row must be non-zero and contain only finite values."""
    vectors = vectors.astype(np.float64)
    # Scaling by a power of two preserves cosines and keeps the squares from overflowing or underflowing.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    unit_vectors = vectors / norms[:, None]
    steps = (np.abs(unit_vectors).max(axis=1) / _LEVELS).astype(np.float32)
    codes = np.rint(unit_vectors / steps[:, None])
    errors = (
        np.linalg.norm(unit_vectors - codes * steps[:, None], axis=1)
        + _ROUNDING_TOLERANCE
    )
    return QuantisedVectors(
        vectors, norms, codes.astype(np.int8), steps, errors.astype(np.float32)
    )


def estimate_cosines(
    left: QuantisedVectors, right: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise cosines estimated from the codes, and their error bounds."""
    # NumPy has no fast integer matrix product, so the codes are multiplied as floats, without any rounding.
    exact_dtype = np.float32 if left.codes.shape[1] <= _MAX_FLOAT32_DIM else np.float64
    estimates = left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    estimates *= left.steps[:, None]
    estimates *= right.steps
    error_bounds = np.outer(1 + left.errors, right.errors)
    error_bounds += left.errors[:, None]
    return estimates, error_bounds


def linked_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> np.ndarray:
    """Return a boolean matrix marking the pairs whose double-precision cosine is at least the threshold."""
    estimates, error_bounds = estimate_cosines(left, right)
    linked = estimates + error_bounds >= threshold
    if not linked.any():
        return linked
    rows, columns = np.nonzero(linked & (estimates - error_bounds < threshold))
    batch_size = max(_ELEMENTS_PER_BATCH // left.vectors.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        left_idx = rows[start : start + batch_size]
        right_idx = columns[start : start + batch_size]
        dot_products = (left.vectors[left_idx] * right.vectors[right_idx]).sum(axis=1)
        linked[left_idx, right_idx] = (
            dot_products / (left.norms[left_idx] * right.norms[right_idx]) >= threshold
        )
    return linked


def link_blocks(
    vectors: np.ndarray, copies: np.ndarray, n_left: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the first ``n_left`` vectors with the rest, or with each other if there are no others.

    Returns each vector's link count, with every neighbour weighted by its ``copies``, and the lowest index in
    its connected component. The pairs themselves are discarded after each tile.
    """
    quantised = quantise(vectors)
    n_links = np.zeros(len(vectors), np.int64)
    roots = np.arange(len(vectors))
    for row_start in range(0, n_left, _TILE_ROWS):
        rows = slice(row_start, min(row_start + _TILE_ROWS, n_left))
        for column_start in range(
            row_start if n_left == len(vectors) else n_left, len(vectors), _TILE_ROWS
        ):
            columns = slice(column_start, column_start + _TILE_ROWS)
            linked = linked_pairs(
                quantised.part(rows), quantised.part(columns), threshold
            )
            if column_start == row_start:
                linked = np.triu(linked, 1)
            if linked.any():
                n_links[rows] += linked @ copies[columns]
                n_links[columns] += copies[rows] @ linked
                roots = _merge_components(roots, rows, columns, linked)
    return n_links, roots


def _merge_components(
    roots: np.ndarray, rows: slice, columns: slice, linked: np.ndarray
) -> np.ndarray:
    """Merge the components connected by a tile's links.

    In each iteration, every vector follows one link to another component, which halves the number left to merge.
    """
    while (cross_links := linked & (roots[rows, None] != roots[columns])).any():
        row_idx = np.flatnonzero(cross_links.any(axis=1))
        column_idx = np.flatnonzero(cross_links.any(axis=0))
        left_idx = np.concatenate([row_idx, cross_links[:, column_idx].argmax(axis=0)])
        right_idx = np.concatenate([cross_links[row_idx].argmax(axis=1), column_idx])
        old_roots, new_roots = component_roots(
            roots[rows][left_idx], roots[columns][right_idx]
        )
        root_mapping = np.arange(len(roots))
        root_mapping[old_roots] = new_roots
        roots = root_mapping[roots]
    return roots
