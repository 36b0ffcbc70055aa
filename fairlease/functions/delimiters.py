"""Locate JSON and CSV delimiters in a chunk of bytes, given whether the chunk starts inside quotes."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Self

import numpy as np

_QUOTE, _BACKSLASH, _COMMA, _LINE_FEED = b'"\\,\n'
_MAX_SENTINEL = 2**62


class Delimiters(NamedTuple):
    """Offsets of the unquoted brackets and separators, and whether the chunk ends inside quotes (``quoted``).

    ``steps`` holds the depth changes: 1 for an opening bracket, -1 for a closing one and 0 for a separator.
    """

    places: np.ndarray
    steps: np.ndarray
    quoted: bool


class ScanSummary(NamedTuple):
    """A chunk's effect on quote state and nesting. Summaries can be merged, so chunks can be scanned independently.

    ``depth`` is the net depth change. ``lowest`` is the minimum depth after any delimiter, ``n_lowest`` counts the
    delimiters that reach it, and ``first`` is the byte value of the first delimiter.
    """

    quoted: int
    depth: int = 0
    lowest: int = _MAX_SENTINEL
    n_lowest: int = 0
    first: int = 0
    n_bytes: int = 0

    @classmethod
    def of(cls, data: np.ndarray, delimiters: Delimiters) -> Self:
        """Build a summary from a chunk and its delimiters."""
        if not len(delimiters.places):
            return cls(int(delimiters.quoted), n_bytes=len(data))
        depths = np.cumsum(delimiters.steps)
        min_depth = depths.min()
        fields = (
            delimiters.quoted,
            depths[-1],
            min_depth,
            (depths == min_depth).sum(),
            data[delimiters.places[0]],
            len(data),
        )
        return cls(*map(int, fields))

    def then(self, other: Self) -> Self:
        """Merge this summary with that of the next chunk."""
        minima = (self.lowest, self.n_lowest), (
            self.depth + other.lowest,
            other.n_lowest,
        )
        min_depth = min(minima)[0]
        n_at_min_depth = sum(
            count for chunk_min, count in minima if chunk_min == min_depth
        )
        depth = self.depth + other.depth
        n_bytes = self.n_bytes + other.n_bytes
        return self._make(
            (
                other.quoted,
                depth,
                min_depth,
                n_at_min_depth,
                self.first or other.first,
                n_bytes,
            )
        )


class SplitSyntax(NamedTuple):
    """Splitting rules for a file format.

    Splits begin at an ``anchor`` character, which must be frequent and must not affect quoting. ``scan``
    finds the delimiters. The file is split at the separators at the given ``depth`` and their enclosing brackets.
    ``is_whole`` is a basic well-formedness check on the scan summary of an entire file.
    """

    anchor: str
    scan: Callable[[np.ndarray, bool], Delimiters]
    depth: int
    is_whole: Callable[[ScanSummary], bool]


def json_delimiters(data: np.ndarray, quoted: bool) -> Delimiters:
    """Find unquoted brackets, braces and commas. A quote after an odd number of backslashes is escaped."""
    is_quote = np.append(data == _QUOTE, False)
    starts, ends = _find_runs(data == _BACKSLASH)
    is_quote[ends[(ends - starts) % 2 == 1]] = False
    in_quotes = np.logical_xor.accumulate(is_quote) ^ bool(quoted)
    # Each square bracket differs from the corresponding brace only in bit 0x20.
    is_opening, is_closing = (data | 0x20 == brace for brace in b"{}")
    offsets = np.flatnonzero(
        (is_opening | is_closing | (data == _COMMA)) & ~in_quotes[:-1]
    )
    return Delimiters(
        offsets,
        is_opening[offsets].astype(np.int64) - is_closing[offsets],
        bool(in_quotes[-1]),
    )


def csv_delimiters(data: np.ndarray, quoted: bool) -> Delimiters:
    """Find the line feeds that terminate records.

    Doubled quotes leave the quote state unchanged. An odd-length run after a comma or line feed toggles it. Any other
    odd-length run resets it to unquoted, because it either closes a field or is part of an unquoted one.
    """
    starts, ends = _find_runs(data == _QUOTE)
    odd_run_starts = starts[(ends - starts) % 2 == 1]
    is_toggle = (odd_run_starts == 0) | np.isin(
        data[odd_run_starts - 1], (_COMMA, _LINE_FEED)
    )
    n_toggles = np.cumsum(is_toggle) + quoted
    toggles_since_reset = n_toggles - np.maximum.accumulate(
        np.where(is_toggle, 0, n_toggles)
    )
    in_quotes = np.append(bool(quoted), toggles_since_reset % 2 == 1)
    line_feeds = np.flatnonzero(data == _LINE_FEED)
    offsets = line_feeds[~in_quotes[np.searchsorted(odd_run_starts, line_feeds)]]
    return Delimiters(offsets, np.zeros(len(offsets), np.int64), bool(in_quotes[-1]))


def _is_single_value(opener: str, course: ScanSummary) -> bool:
    return not course.quoted and (
        course.depth,
        course.lowest,
        course.n_lowest,
        course.first,
    ) == (0, 0, 1, ord(opener))


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


# A single JSON object, split into the entries of its member arrays and objects.
JSON_OBJECT = SplitSyntax("{", json_delimiters, 2, partial(_is_single_value, "{"))
# A single JSON array, split into its elements.
JSON_LIST = SplitSyntax("{", json_delimiters, 1, partial(_is_single_value, "["))
# CSV records, which may contain line breaks inside quoted fields.
CSV_RECORDS = SplitSyntax("\n", csv_delimiters, 0, lambda course: not course.quoted)
