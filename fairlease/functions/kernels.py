"""The NumPy steps that run inside tasks, on one Arrow batch or one size-checked table at a time."""

import math

import numpy as np

from fairlease.functions.geo import EARTH_RADIUS_KM

# A station is ruled out only if it loses by more than the rounding error of a dot product.
TIE_TOLERANCE = 1e-14
# A chord computed from a dot product is less precise than the product itself.
_CHORD_TOLERANCE = 1e-6


class StationFinder:
    """Exact nearest-station search over an array of (lat, lng) rows; ties go to the earlier row.

    The stations are split into compact tiles. A point looks at its closest tile first, and then only
    at tiles whose bounding ball reaches nearer than what it found there. On the unit sphere the
    nearest station has the greatest dot product, so looking at a tile is one matrix product.
    """

    def __init__(self, stations: np.ndarray):
        self._stations = stations
        self._vectors = _unit_vectors(stations)
        _, distinct = np.unique(stations, axis=0, return_index=True)
        self._tiles = self._split(distinct, max(16, math.isqrt(2 * len(distinct))))
        members = [self._vectors[tile] for tile in self._tiles]
        self._centres = np.array(
            [held[(held @ held.mean(axis=0)).argmax()] for held in members]
        )
        self._radii = np.array(
            [
                np.linalg.norm(held - centre, axis=1).max()
                for held, centre in zip(members, self._centres)
            ]
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of each point's nearest station, and its distance in kilometres."""
        point, station = self._finalists(_unit_vectors(points))
        km = _haversine_km(points[point], self._stations[station])
        least_km = np.full(len(points), np.inf)
        winners = np.full(len(points), len(self._stations))
        np.minimum.at(least_km, point, km)
        tied = km == least_km[point]
        np.minimum.at(winners, point[tied], station[tied])
        return winners, least_km

    def _split(self, rows: np.ndarray, size: int) -> list[np.ndarray]:
        """Cut at the middle of the longest side until no tile has more than ``size`` stations."""
        held = self._vectors[rows]
        side = held[:, np.ptp(held, axis=0).argmax()]
        lower = side <= (side.min() + side.max()) / 2
        if len(rows) <= size or lower.all():
            return [rows]
        return self._split(rows[lower], size) + self._split(rows[~lower], size)

    def _finalists(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The (point, station) pairs that are nearest to within rounding error: nearly always one per point."""
        to_centres = vectors @ self._centres.T
        home = to_centres.argmax(axis=1)
        best = np.empty(len(vectors))
        for number in np.unique(home):
            rows = np.flatnonzero(home == number)
            best[rows] = (self._vectors[self._tiles[number]] @ vectors[rows].T).max(
                axis=0
            )

        reach = np.sqrt(np.abs(2 - 2 * best)) + _CHORD_TOLERANCE
        found = []
        for tile, centre, radius in zip(self._tiles, self._centres, self._radii):
            rows = np.flatnonzero(2 - 2 * (vectors @ centre) <= (reach + radius) ** 2)
            closeness = self._vectors[tile] @ vectors[rows].T
            best[rows] = np.maximum(best[rows], closeness.max(axis=0))
            member, row = np.unravel_index(
                np.flatnonzero(closeness >= best[rows] - TIE_TOLERANCE), closeness.shape
            )
            found.append((rows[row], tile[member], closeness[member, row]))
        point, station, closeness = map(np.concatenate, zip(*found))
        unbeaten = closeness >= best[point] - TIE_TOLERANCE
        return point[unbeaten], station[unbeaten]


def component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the edges ``left[i]``-``right[i]``, and the least node connected to each."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    ends = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while ends.size:
        np.minimum.at(root, ends.max(axis=0), ends.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        ends = root[ends]
        ends = ends[:, ends[0] != ends[1]]
    return nodes, nodes[root]


def _unit_vectors(places: np.ndarray) -> np.ndarray:
    lat, lng = np.radians(places).T
    across = np.cos(lat)
    return np.column_stack([across * np.cos(lng), across * np.sin(lng), np.sin(lat)])


def _haversine_km(here: np.ndarray, there: np.ndarray) -> np.ndarray:
    north, east = np.sin(np.radians(there - here).T / 2) ** 2
    narrowing = np.cos(np.radians(here[:, 0])) * np.cos(np.radians(there[:, 0]))
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(np.sqrt(np.clip(north + narrowing * east, 0, 1)))
    )
