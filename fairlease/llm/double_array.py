"""A double-array trie of phrases, with construction and lookup vectorized in NumPy.

See Aoe, "An efficient digital search algorithm by using a double-array structure", 1989. A phrase is a row of 64-bit
word symbols, which the trie reads byte by byte. From state ``s``, byte ``b`` transitions to ``base[s] + b`` if
``check`` holds ``s`` at that index. A state reached by only one phrase is accepting: its negative ``base`` encodes
that phrase's index, and the rest of the phrase is compared in one step.
"""

from typing import NamedTuple, Self

import numpy as np

_ROOT = 0
_FREE = -1
_BYTE_VALUES = 256
# The arrays grow whenever an attempt places less than this fraction of the pending states.
_MIN_SUCCESS_RATE = 0.05


class DoubleArray(NamedTuple):
    """The ``base`` and ``check`` arrays, and the ``phrases`` matrix that the accepting states index into."""

    base: np.ndarray
    check: np.ndarray
    phrases: np.ndarray

    @classmethod
    def of(cls, phrases: np.ndarray) -> Self:
        """Build a trie from one or more equal-length phrases. Among duplicates, the first receives all matches."""
        parents, labels, phrase_ids = _build_trie_edges(phrases)
        bases = _place(parents, labels, len(parents) + 1)
        slots = np.concatenate([[_ROOT], bases[parents] + labels])
        base, check = (
            np.full(bases.max() + _BYTE_VALUES, _FREE, np.int32) for _ in range(2)
        )
        base[slots] = np.concatenate(
            [bases[:1], np.where(phrase_ids >= 0, ~phrase_ids, bases[1:])]
        )
        check[slots[1:]] = slots[parents]
        return cls(base, check, phrases)

    @classmethod
    def from_bytes(
        cls, base: bytes, check: bytes, phrases: bytes, n_words: int
    ) -> Self:
        """Deserialize a trie from the raw bytes of its three arrays."""
        symbols = np.frombuffer(phrases, np.uint64).reshape(-1, n_words)
        return cls(
            np.frombuffer(base, np.int32), np.frombuffer(check, np.int32), symbols
        )

    def count(
        self, windows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the occurrences of each phrase in ``windows`` (rows of symbols), with optional per-row ``weights``."""
        key_bytes = np.ascontiguousarray(windows).view(np.uint8)
        active = np.arange(len(windows))
        states = np.full(len(windows), _ROOT, np.int32)
        offsets = self.base[states]
        phrase_ids = np.full(len(windows), -1, np.int32)
        for column in _key_byte_order(windows.shape[1]):
            targets = offsets + key_bytes[active, column]
            has_transition = self.check[targets] == states
            offsets = self.base[targets]
            accepting = np.flatnonzero(has_transition & (offsets < 0))
            phrase_ids[active[accepting]] = ~offsets[accepting]
            remaining = np.flatnonzero(has_transition & (offsets >= 0))
            if not len(remaining):
                break
            active = active[remaining]
            states = targets[remaining]
            offsets = offsets[remaining]
        matches = np.flatnonzero(phrase_ids >= 0)
        matches = matches[
            (self.phrases[phrase_ids[matches]] == windows[matches]).all(axis=1)
        ]
        counts = np.bincount(
            phrase_ids[matches],
            None if weights is None else weights[matches],
            len(self.phrases),
        )
        return counts.astype(np.int64, copy=False)


def _key_byte_order(n_words: int) -> list[int]:
    """Return the order in which key bytes are read: round-robin over the words, two bytes at a time.

    Symbols are hashes, so the first round distinguishes nearly all phrases.
    """
    return (
        np.arange(8 * n_words)
        .reshape(n_words, 4, 2)
        .transpose(1, 0, 2)
        .ravel()
        .tolist()
    )


def _build_trie_edges(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parent, incoming byte and accepted phrase index (or -1) of each non-root state, in level order."""
    key_bytes = np.ascontiguousarray(phrases).view(np.uint8)
    order = _key_byte_order(phrases.shape[1])
    active_phrases = np.arange(len(phrases))
    states = np.full(len(phrases), _ROOT)
    levels, n_states = [], 1
    for column in order:
        edges = states * _BYTE_VALUES + key_bytes[active_phrases, column]
        edges, first, inverse, counts = np.unique(
            edges, return_index=True, return_inverse=True, return_counts=True
        )
        is_accepting = (counts == 1) | (column == order[-1])
        levels.append(
            (
                *np.divmod(edges, _BYTE_VALUES),
                np.where(is_accepting, active_phrases[first], -1),
            )
        )
        active_phrases = active_phrases[~is_accepting[inverse]]
        states = n_states + inverse[~is_accepting[inverse]]
        n_states += len(edges)
    return tuple(map(np.concatenate, zip(*levels)))


def _place(parents: np.ndarray, labels: np.ndarray, n_states: int) -> np.ndarray:
    """Assign each state a base offset such that no two edges share a slot.

    States with high out-degree are placed first. In each attempt, all pending states draw a random base; a state
    keeps it if all its slots are free and none is lost to another pending state.
    """
    rng = np.random.default_rng(0)
    bases = np.zeros(n_states, np.int64)
    n_edges = np.bincount(parents)
    max_base = len(parents)
    occupied = np.zeros(0, bool)
    degree_buckets = np.frexp(n_edges)[1][parents]
    for bucket in np.unique(degree_buckets)[::-1]:
        pending, owner = np.unique(
            parents[degree_buckets == bucket], return_inverse=True
        )
        edge_labels = labels[degree_buckets == bucket]
        while len(pending):
            if len(occupied) <= max_base + _BYTE_VALUES:
                occupied = np.pad(
                    occupied, (0, 2 * (max_base + _BYTE_VALUES) - len(occupied))
                )
                slot_owners = np.empty(len(occupied), np.int32)
            candidate_bases = rng.integers(1, max_base + 1, len(pending))
            slots = candidate_bases[owner] + edge_labels
            slot_owners[slots] = owner
            failed = np.zeros(len(pending), bool)
            failed[owner[occupied[slots] | (slot_owners[slots] != owner)]] = True
            bases[pending[~failed]] = candidate_bases[~failed]
            retry = failed[owner]
            occupied[slots[~retry]] = True
            if failed.mean() > 1 - _MIN_SUCCESS_RATE:
                max_base += len(slots) // 8 + 1
            pending = pending[failed]
            owner = (np.cumsum(failed) - 1)[owner[retry]]
            edge_labels = edge_labels[retry]
    return bases
