"""Sums over the points in many overlapping areas, without testing each point for each area.

The points are halved again and again, by latitude and longitude in turn. A part that lies in
an area as a whole adds its sum, one that lies outside is dropped, and only parts at the edge
are looked at more closely. An area so costs about the root of the number of points.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Parts of fewer than twice as many points aren't halved.
LEAF = 16
# Areas and groups that are summed up at a time, to bound the memory.
AREAS, GROUPS = 500, 64
# Slack for rounding where a part is judged as a whole.
PAD = 1e-9

# How far points are outside an area (0 or less: they are in it), from their latitudes and
# longitudes and the area's columns.
Excess = Callable[[np.ndarray, np.ndarray, dict[str, np.ndarray]], np.ndarray]


class HalvedPoints:
    """Points with an amount ``n`` and a group number each, below ``groups``."""

    def __init__(self, lat: np.ndarray, lon: np.ndarray, n: np.ndarray, group: np.ndarray,
                 groups: int):
        self.depth = max(0, int(np.log2(len(lat) / LEAF)))
        self.groups = groups
        # The last point fills up the parts, with an amount of 0.
        more = (0, -len(lat) % 2 ** self.depth)
        lat, lon, group = (np.pad(a, more, "edge") for a in (lat, lon, group))
        order = np.arange(len(lat))
        for level in range(self.depth):
            parts = order.reshape(2 ** level, -1)
            by = (lat, lon)[level % 2][parts].argsort(axis=1)
            order = np.take_along_axis(parts, by, axis=1).ravel()
        leaves = 2 ** self.depth
        self.lat, self.lon, self.n, self.group = (
            a[order].reshape(leaves, -1) for a in (lat, lon, np.pad(n, more), group))
        self.sums = np.bincount((np.arange(leaves)[:, None] * groups + self.group).ravel(),
                                self.n.ravel(), leaves * groups).reshape(leaves, groups)

    def _parts(self, level: int) -> tuple[np.ndarray, ...]:
        """Middle, half the longer side in degrees, and sums of each part."""
        lat, lon = (a.reshape(2 ** level, -1) for a in (self.lat, self.lon))
        south, north, west, east = lat.min(1), lat.max(1), lon.min(1), lon.max(1)
        return ((south + north) / 2, (west + east) / 2, np.maximum(north - south, east - west) / 2,
                self.sums.reshape(2 ** level, -1, self.groups).sum(1))

    def sums_in(self, areas: dict[str, np.ndarray], excess: Excess, per_degree: float) -> np.ndarray:
        """Sums per area and group. ``excess`` changes by ``per_degree`` at most when both
        coordinates of a point change by up to a degree."""
        size = len(next(iter(areas.values())))
        starts = range(0, size, AREAS)
        levels = [self._parts(level) for level in range(self.depth + 1)]
        return np.concatenate([self._sums_in({k: v[i:i + AREAS] for k, v in areas.items()},
                                             min(AREAS, size - i), levels, excess, per_degree)
                               for i in starts])

    def _sums_in(self, areas, size, levels, excess, per_degree) -> np.ndarray:
        totals = np.zeros((size, self.groups))
        area, part = np.arange(size), np.zeros(size, dtype=int)
        for level, (lat, lon, half, sums) in enumerate(levels):
            if level:
                area, part = area.repeat(2), (2 * part[:, None] + [0, 1]).ravel()
            out = excess(lat[part], lon[part], {k: v[area] for k, v in areas.items()})
            reach = half[part] * per_degree + PAD
            whole = out + reach < 0
            if whole.any():
                # Parts are in order of their areas, so each area's parts are added as one run.
                of = area[whole]
                first = np.flatnonzero(np.diff(of, prepend=-1))
                totals[of[first]] += np.add.reduceat(sums[part[whole]], first, axis=0)
            edge = ~(whole | (out - reach > 0))
            area, part = area[edge], part[edge]
        held = excess(self.lat[part], self.lon[part],
                      {k: v[area, None] for k, v in areas.items()}) <= 0
        at = (area[:, None] * self.groups + self.group[part])[held]
        return totals + np.bincount(at, self.n[part][held], totals.size).reshape(totals.shape)


def sums_in_areas(lat: np.ndarray, lon: np.ndarray, n: np.ndarray, group: np.ndarray, groups: int,
                  areas: dict[str, np.ndarray], excess: Excess, per_degree: float) -> np.ndarray:
    """Sum of ``n`` per area and group, over the points for which ``excess`` is 0 or less."""
    columns = []
    for first in range(0, groups, GROUPS):
        some = (group >= first) & (group < first + GROUPS)
        points = HalvedPoints(lat[some], lon[some], n[some], group[some] - first,
                              min(GROUPS, groups - first))
        columns.append(points.sums_in(areas, excess, per_degree))
    return np.concatenate(columns, axis=1)
