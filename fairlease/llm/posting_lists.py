"""Top-k document retrieval over the posting lists of one index segment.

Implements the hybrid strategy of Fontoura et al., "Evaluation strategies for top-k queries over memory-resident
inverted indexes", 2011. Short lists, which contribute most of the score, are accumulated term-at-a-time. Their
partial scores form an additional list with an exact upper bound and provide the initial score threshold. The lists
are then merged document-at-a-time with Turtle and Flood's MaxScore: non-essential lists, whose combined upper bound
does not exceed the threshold, generate no candidates and are only probed for candidates from the essential lists.
"""

from bisect import bisect_left
from collections.abc import Sequence
from heapq import heappush, heappushpop
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_END_OF_POSTINGS = 2**31


class PostingList(NamedTuple):
    """A term's ascending document numbers, its score contribution to each, and its maximum contribution."""

    docs: np.ndarray
    impacts: np.ndarray
    bound: int


class PostingCursor:
    """A forward-only cursor over a posting list, weighted by the query term frequency ``query_tf``."""

    __slots__ = ("_docs", "_impacts", "_place", "_times", "bound", "doc")

    def __init__(self, postings: PostingList, query_tf: int = 1):
        self._docs = memoryview(postings.docs)
        self._impacts = memoryview(postings.impacts)
        self._place, self._times = 0, query_tf
        self.bound, self.doc = query_tf * postings.bound, self._docs[0]

    def take(self, doc: int) -> int:
        """Advance past ``doc`` and return the term's contribution to its score."""
        if self.doc > doc:
            return 0
        docs, impact = self._docs, 0
        position = (
            self._place if self.doc == doc else bisect_left(docs, doc, self._place)
        )
        if position < len(docs) and docs[position] == doc:
            impact = self._times * self._impacts[position]
            position += 1
        self._place, self.doc = position, (
            docs[position] if position < len(docs) else _END_OF_POSTINGS
        )
        return impact


def top_k_documents(
    terms: Sequence[tuple[PostingList, int]],
    n_docs: int,
    k: int,
    max_short_length: float,
    threshold: int = 0,
) -> list[tuple[int, int]]:
    """Return (score, document number) for the top ``k`` documents scoring above ``threshold``.

    Ties go to the lower document number. ``terms`` holds (posting list, query term frequency) pairs. Lists with at
    most ``max_short_length`` documents are accumulated term-at-a-time.
    """
    partial_scores = np.zeros(n_docs, np.int64)
    cursors = []
    for postings, query_tf in terms:
        if len(postings.docs) <= max_short_length:
            partial_scores[postings.docs] += query_tf * postings.impacts
        else:
            cursors.append(PostingCursor(postings, query_tf))
    if n_docs >= k:
        threshold = max(threshold, int(np.partition(partial_scores, -k)[-k]) - 1)
    # Prune partial scores that cannot exceed the threshold even with the maximum from every long list.
    candidates = np.flatnonzero(
        partial_scores > max(threshold - sum(cursor.bound for cursor in cursors), 0)
    )
    if len(candidates):
        cursors.append(
            PostingCursor(
                PostingList(
                    candidates, partial_scores[candidates], int(partial_scores.max())
                )
            )
        )
    return _max_score_search(sorted(cursors, key=attrgetter("bound")), k, threshold)


def _max_score_search(
    cursors: list[PostingCursor], k: int, threshold: int
) -> list[tuple[int, int]]:
    cumulative_bounds = list(accumulate(cursor.bound for cursor in cursors))
    essential, non_essential, heap = cursors, [], []
    while True:
        while essential and cumulative_bounds[len(non_essential)] <= threshold:
            essential, non_essential = essential[1:], [
                (essential[0], cumulative_bounds[len(non_essential)]),
                *non_essential,
            ]
        doc = min([cursor.doc for cursor in essential], default=_END_OF_POSTINGS)
        if doc == _END_OF_POSTINGS:
            return [(score, -negated_doc) for score, negated_doc in heap]
        score = sum([cursor.take(doc) for cursor in essential])
        for cursor, remaining_bound in non_essential:
            if score + remaining_bound <= threshold:
                break
            score += cursor.take(doc)
        if score > threshold:
            (heappush if len(heap) < k else heappushpop)(heap, (score, -doc))
            if len(heap) == k:
                threshold = heap[0][0]
