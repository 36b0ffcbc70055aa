"""Compute hashed word shingles and pairwise overlaps between shingle sets."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# For shingles that occur in more sets than this, a matrix product is faster than enumerating pairs.
_RARE_SHINGLE_THRESHOLD = 8
_COLUMN_BATCH_SIZE = 2048


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``width`` words
    yields a single shingle, and a text with no words yields none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = max(min(width, len(words)), 1)
    count = len(words) - width + 1
    shingles = hashes[:count] * _HASH_MULTIPLIER
    for offset in range(1, width):
        shingles += hashes[offset : offset + count]
        shingles *= _HASH_MULTIPLIER
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def overlap_counts(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes."""
    sizes = [len(values) for values in sets]
    values = np.concatenate(sets)
    order = np.argsort(values)
    values, set_ids = (
        values[order],
        np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order],
    )
    columns = np.cumsum(np.diff(values, prepend=values[:1]) != 0)
    frequencies = np.bincount(columns)
    counts = np.zeros((len(sets), len(sets)), np.int32)

    rare_mask = ((frequencies > 1) & (frequencies <= _RARE_SHINGLE_THRESHOLD))[columns]
    rare_columns = columns[rare_mask]
    rare_set_ids = set_ids[rare_mask]
    for lag in range(1, min(_RARE_SHINGLE_THRESHOLD, len(sets))):
        matches = np.flatnonzero(rare_columns[lag:] == rare_columns[:-lag])
        left = rare_set_ids[matches].astype(np.int64)
        right = rare_set_ids[matches + lag].astype(np.int64)
        np.add.at(
            counts.reshape(-1),
            np.concatenate([left * len(sets) + right, right * len(sets) + left]),
            np.int32(1),
        )

    is_common = frequencies > _RARE_SHINGLE_THRESHOLD
    common_mask = is_common[columns]
    common_columns = (np.cumsum(is_common) - 1)[columns[common_mask]]
    common_set_ids = set_ids[common_mask]
    n_common = int(is_common.sum())
    for start in range(0, n_common, _COLUMN_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(common_columns, [start, start + _COLUMN_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, n_common - start)), np.float32
        )
        incidence[common_set_ids[batch], common_columns[batch] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(counts, sizes)
    return counts
