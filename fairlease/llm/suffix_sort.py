"""NumPy routines for repeated-span removal: anchor selection and hash-based suffix sorting."""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fairlease.llm.batches import find_runs

_HASH_BASE = 0x9E3779B97F4A7C15
# Number of windows hashed per block, small enough for the arrays to fit in the CPU cache.
_BLOCK_SIZE = 32_768
_POSITION_BITS = 24
_PAIR_BATCH_SIZE = 4096


class Contexts(NamedTuple):
    """Byte ranges ``data[begin:end]``, each covering the consecutive windows that share an ``anchor``."""

    begin: np.ndarray
    anchor: np.ndarray
    end: np.ndarray


class PrefixHashes:
    """Polynomial prefix hashes modulo 2**64 of a byte array, for constant-time substring comparison."""

    def __init__(self, data: np.ndarray, base: int):
        self._powers = _powers(base, len(data) + 1)
        self._sums = _prefix_sums(data, self._powers)

    def common_extension(
        self, pos_a: np.ndarray, pos_b: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common extension of each position pair, up to ``limit``, by binary search on hashes."""
        sums, powers = self._sums, self._powers
        prefix_a = sums[pos_a]
        prefix_b = sums[pos_b]
        scale_a = powers[pos_b]
        scale_b = powers[pos_a]
        length = np.zeros_like(limit)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            candidate = np.minimum(length + (1 << bit), limit)
            equal = (sums[pos_a + candidate] - prefix_a) * scale_a == (
                sums[pos_b + candidate] - prefix_b
            ) * scale_b
            length = np.where(equal, candidate, length)
        return length


def choose_anchors(
    data: np.ndarray, offsets: np.ndarray, width: int, ngram_size: int
) -> tuple[Contexts, np.ndarray]:
    """Return contexts covering all ``width``-byte windows of the texts delimited by ``offsets``, and their keys.

    A window's anchor is its minimizer: the leftmost ``ngram_size``-byte n-gram with the lowest hash. That hash
    is the key, so identical windows have the same key and the same relative anchor position. Every window belongs
    to exactly one context, and a context has about half as many windows as a window has n-grams.
    """
    powers = _powers(_HASH_BASE, _BLOCK_SIZE + width)
    # Make n-gram hashes position-independent, keeping one extra factor so the first byte affects the high bits.
    rescale = _powers(pow(_HASH_BASE, -1, 2**64), _BLOCK_SIZE + width) * np.uint64(
        _HASH_BASE
    )
    positions = np.arange(_BLOCK_SIZE + width, dtype=np.uint64)
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    begins = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    keys = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - width + 1, _BLOCK_SIZE):
        sums = _prefix_sums(data[start : start + _BLOCK_SIZE + width - 1], powers)
        hashes = (sums[ngram_size:] - sums[:-ngram_size]) * rescale[
            : len(sums) - ngram_size
        ] + np.uint64(_HASH_BASE)
        minimizers = _sliding_minimum(
            hashes & ~position_mask | positions[: len(hashes)], width - ngram_size + 1
        )
        run_starts = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
        anchor_offsets = (minimizers[run_starts] & position_mask).astype(np.int64)
        begins.append(start + run_starts)
        anchors.append(start + anchor_offsets)
        keys.append(hashes[anchor_offsets])

    # Exclude windows that cross a text boundary.
    run_starts = np.concatenate(begins)
    start_limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([run_starts, offsets, start_limits]))
    non_empty = boundaries[:-1] < boundaries[1:]
    begin = boundaries[:-1][non_empty]
    stop = boundaries[1:][non_empty]
    in_bounds = begin < start_limits[np.searchsorted(offsets, begin, "right") - 1]
    run_idx = np.searchsorted(run_starts, begin[in_bounds], "right") - 1
    contexts = Contexts(
        begin[in_bounds], np.concatenate(anchors)[run_idx], stop[in_bounds] + width - 1
    )
    return contexts, np.concatenate(keys)[run_idx].view(np.int64)


def flag_periodic_repeats(
    data: np.ndarray, contexts: Contexts, keys: np.ndarray, width: int
) -> np.ndarray:
    """Flag contexts that duplicate and overlap the previous one, as happens at every period of a periodic text."""
    begin, _, end = contexts
    is_candidate = (
        (np.diff(keys) == 0)
        & (np.diff(end - begin) == 0)
        & (end[:-1] - begin[1:] == width - 1)
    )
    is_repeat = np.zeros(len(keys), bool)
    for first, last in zip(*find_runs(is_candidate)):
        segment = data[begin[first] : end[last]]
        period = begin[first + 1] - begin[first]
        mismatches = begin[first] + np.flatnonzero(
            segment[period:] != segment[:-period]
        )
        prev = slice(first, last)
        is_repeat[first + 1 : last + 1] = np.searchsorted(
            mismatches, begin[prev]
        ) == np.searchsorted(mismatches, end[prev])
    return is_repeat


def sort_suffixes(
    data: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    group: np.ndarray,
    base: int = _HASH_BASE,
) -> np.ndarray:
    """Return the indices that sort the strings ``data[start:end]`` within each group. ``group`` must be ascending.

    The merge sort compares hashes, so its result is verified byte by byte on all adjacent pairs. If a hash
    collision produced the wrong order, the sort is retried with a different base.
    """
    pairs = np.flatnonzero(group[1:] == group[:-1])
    for attempt in count():
        order = _mergesort(
            data,
            PrefixHashes(data, base * pow(_HASH_BASE, attempt, 2**64) % 2**64),
            start,
            end,
            group,
        )
        idx_a, idx_b = order[pairs], order[pairs + 1]
        limit = np.minimum((end - start)[idx_a], (end - start)[idx_b])
        lcp = _common_prefix_lengths(data, start[idx_a], start[idx_b], limit)
        if not _precedes(
            data, start[idx_b] + lcp, end[idx_b], start[idx_a] + lcp, end[idx_a]
        ).any():
            return order


def find_matches(
    data: np.ndarray, contexts: Contexts, group: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of earlier and later context indices, and their match lengths left and right of the anchor.

    Only matches of at least ``width`` bytes are yielded. Together they link all occurrences of each window in
    a group. Among contexts with a common left extension, the longest match to the right is adjacent in suffix
    order. Each sorted group is therefore repeatedly partitioned on the first byte to the left where its
    members differ, and only adjacent contexts are compared.
    """
    begin, anchor, end = contexts
    reversed_data = data[::-1].copy()
    max_left = anchor - begin
    max_right = end - anchor
    members = sort_suffixes(data, anchor, end, group)
    bucket = group
    while len(pairs := np.flatnonzero(bucket[1:] == bucket[:-1])):
        idx_a, idx_b = members[pairs], members[pairs + 1]
        right_len = _common_prefix_lengths(
            data,
            anchor[idx_a],
            anchor[idx_b],
            np.minimum(max_right[idx_a], max_right[idx_b]),
        )
        left_len = _common_prefix_lengths(
            reversed_data,
            len(data) - anchor[idx_a],
            len(data) - anchor[idx_b],
            np.minimum(max_left[idx_a], max_left[idx_b]),
        )
        is_match = left_len + right_len >= width
        yield idx_a[is_match], idx_b[is_match], left_len[is_match], right_len[is_match]

        bucket = np.cumsum(np.diff(bucket, prepend=bucket[0]) != 0)
        common_left_len = np.full(bucket[-1] + 1, len(data))
        np.minimum.at(common_left_len, bucket[pairs], left_len)
        can_extend = common_left_len[bucket] < max_left[members]
        members = members[can_extend]
        bucket = bucket[can_extend]
        split_key = 256 * bucket + data[anchor[members] - common_left_len[bucket] - 1]
        order = np.argsort(split_key, kind="stable")
        members, bucket = members[order], split_key[order]


def _mergesort(
    data: np.ndarray,
    hashes: PrefixHashes,
    start: np.ndarray,
    end: np.ndarray,
    group: np.ndarray,
) -> np.ndarray:
    """Merge sort all groups at once, bottom-up, binary searching the right run for each string in the left run."""
    positions = np.arange(len(group))
    length = end - start
    group_start = np.searchsorted(group, group, "left")
    group_end = np.searchsorted(group, group, "right")
    order, run_size = positions, 1
    while run_size < (group_end - group_start).max(initial=0):
        pair_offset = (positions - group_start) % (2 * run_size)
        left = np.flatnonzero(pair_offset < run_size)
        right_start = np.minimum(left - pair_offset[left] + run_size, group_end[left])
        low = right_start.copy()
        high = np.minimum(right_start + run_size, group_end[left])
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            idx_a, idx_b = order[left[active]], order[middle]
            lcp = hashes.common_extension(
                start[idx_a], start[idx_b], np.minimum(length[idx_a], length[idx_b])
            )
            b_precedes = _precedes(
                data, start[idx_b] + lcp, end[idx_b], start[idx_a] + lcp, end[idx_a]
            )
            low[active[b_precedes]], high[active[~b_precedes]] = (
                middle[b_precedes] + 1,
                middle[~b_precedes],
            )
        merged = np.full(len(order), -1)
        # Insertion points are non-decreasing unless a hash collision made the comparisons inconsistent.
        merged[left + np.maximum.accumulate(low) - right_start] = order[left]
        merged[merged < 0] = order[pair_offset >= run_size]
        order, run_size = merged, 2 * run_size
    return order


def _precedes(
    data: np.ndarray,
    pos_a: np.ndarray,
    end_a: np.ndarray,
    pos_b: np.ndarray,
    end_b: np.ndarray,
) -> np.ndarray:
    """Return whether string a sorts strictly before string b, given the positions where their common prefix ends."""
    return (pos_b < end_b) & (
        (pos_a == end_a)
        | (data.take(pos_a, mode="clip") < data.take(pos_b, mode="clip"))
    )


def _common_prefix_lengths(
    data: np.ndarray, pos_a: np.ndarray, pos_b: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each position pair, up to ``limit``, by comparing bytes."""
    width = int(limit.max(initial=0)) + 1
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )
    length = np.empty_like(limit)
    for start in range(0, len(limit), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        mismatches = windows[pos_a[batch]] != windows[pos_b[batch]]
        mismatches[:, -1] = True
        length[batch] = mismatches.argmax(axis=1)
    return np.minimum(length, limit)


def _powers(base: int, length: int) -> np.ndarray:
    factors = np.full(length, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, out=factors)


def _prefix_sums(data: np.ndarray, powers: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=sums[1:])
    return sums


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
