"""Nearest centroids for many points at once, without comparing every pair.

The points of a batch are put in Z-order and cut into small leaves, and leaves into ever
larger nodes with bounding boxes. A search starts with all centroids at the root and hands
down to each node only those that may be nearest somewhere in its box. Most leaves end
with one centroid, which then takes all their points without a single distance. Work so
grows with the borders between clusters and hardly with the number of centroids.

Where centroids are many, they are sorted into a grid instead, and each point looks at the
cells around its own, in growing squares, until nothing outside can be nearer. That takes
about the same time for a thousand centroids as for a million.

Labels equal those of a full scan: all squared distances stay below 2^53, where doubles are
exact, and equally near centroids are handed down together, so that the one listed first wins.
Points and centroids with coordinates of 2^25 or more are compared one by one.
"""

from __future__ import annotations

import sys
from functools import cached_property

import numpy as np
from pyspark import cloudpickle

from centrum.operators.kernels import nearest_positions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF_POINTS = 16
NODE_CHILDREN = 4
EXACT_REACH = 1 << 25
# Sets of at least this many centroids are searched by grid.
GRID_CENTROIDS = 500
GRID_SQUARES = (1, 2, 4)  # cells around a point's own that are searched before the tree takes over


def ranges(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its stop, one range after the other."""
    length = stop - start
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


def z_order(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Positions of the points along a Z-curve over their bounding box."""
    code = np.zeros(len(x), np.int64)
    if len(x):
        span = max(int(np.ptp(x)), int(np.ptp(y)), 1)
        for shift, values in ((0, x), (1, y)):
            bits = (values - values.min()) * 0xFFFF // span
            for width, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
                bits = (bits | bits << width) & mask
            code |= bits << shift
    return np.argsort(code, kind="stable")


def _first_least(values: np.ndarray, owner: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every group of ``values`` (sorted by ``owner``), where its first least value stands."""
    hits = np.nonzero(values == np.minimum.reduceat(values, starts)[owner])[0]
    return hits[np.diff(owner[hits], prepend=-1) > 0]


class CentroidGrid:
    """Centroids by grid cell, about two in each. Cells at the edge reach to infinity."""

    def __init__(self, cx: np.ndarray, cy: np.ndarray):
        self.side = max(1, int(np.sqrt(len(cx) / 2)))
        # Without the outermost hundredths, a few outliers don't make all cells huge.
        (self.x0, x1), (self.y0, y1) = np.quantile(cx, (0.01, 0.99)), np.quantile(cy, (0.01, 0.99))
        self.width, self.height = max(1.0, (x1 - self.x0) / self.side), max(1.0, (y1 - self.y0) / self.side)
        column, row = self.cell(cx, cy)
        self.order = np.argsort(row * self.side + column, kind="stable")
        self.starts = np.searchsorted((row * self.side + column)[self.order], np.arange(self.side**2 + 1))
        self.cx, self.cy = cx.astype(np.float64), cy.astype(np.float64)

    def cell(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        clip = lambda v: np.clip(np.floor(v), 0, self.side - 1).astype(np.int64)
        return clip((x - self.x0) / self.width), clip((y - self.y0) / self.height)

    def around(self, x: np.ndarray, y: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, int]:
        """The nearest centroid within ``reach`` cells of each point, whether none outside
        can be as near, and how many distances that took."""
        column, row = self.cell(x, y)
        left, right = np.maximum(column - reach, 0), np.minimum(column + reach, self.side - 1)
        low, high = np.maximum(row - reach, 0), np.minimum(row + reach, self.side - 1)
        owner = np.repeat(np.arange(len(x)), high - low + 1)
        rows = ranges(low, high + 1) * self.side
        start, stop = self.starts[rows + left[owner]], self.starts[rows + right[owner] + 1]
        tried, owner = self.order[ranges(start, stop)], np.repeat(owner, stop - start)
        distance = (x[owner] - self.cx[tried]) ** 2 + (y[owner] - self.cy[tried]) ** 2
        best, least = np.full(len(x), len(self.cx)), np.full(len(x), np.inf)
        np.minimum.at(least, owner, distance)
        tie = distance == least[owner]
        np.minimum.at(best, owner[tie], tried[tie])
        # How far the searched cells reach beyond the point; at the edge of the grid, forever.
        gaps = [
            np.where(left > 0, x - (self.x0 + left * self.width), np.inf),
            np.where(right < self.side - 1, self.x0 + (right + 1) * self.width - x, np.inf),
            np.where(low > 0, y - (self.y0 + low * self.height), np.inf),
            np.where(high < self.side - 1, self.y0 + (high + 1) * self.height - y, np.inf),
        ]
        # A little less, as the borders of cells are rounded.
        gap = np.maximum(np.min(gaps, axis=0) - 1e-3, 0)
        return best, least < gap**2, len(tried)


class CentroidSet:
    """Centroids in the order that settles ties, and what is built to search them."""

    def __init__(self, cx: np.ndarray, cy: np.ndarray):
        self.cx, self.cy = cx.astype(np.int64), cy.astype(np.int64)

    def __len__(self) -> int:
        return len(self.cx)

    @cached_property
    def exact(self) -> bool:
        return bool(len(self)) and max(np.abs(self.cx).max(), np.abs(self.cy).max()) < EXACT_REACH

    @cached_property
    def grid(self) -> CentroidGrid:
        return CentroidGrid(self.cx, self.cy)


def leaves(x: np.ndarray, y: np.ndarray, size: int = LEAF_POINTS) -> tuple[np.ndarray, np.ndarray]:
    """``(order, starts)``: the points in Z-order, and where each leaf starts there, with the end.

    Points too far out for exact doubles come last, in leaves of their own."""
    near = (np.abs(x) < EXACT_REACH) & (np.abs(y) < EXACT_REACH)
    parts = [np.nonzero(side)[0] for side in (near, ~near)]
    order = np.concatenate([part[z_order(x[part], y[part])] for part in parts])
    return order, np.concatenate([np.arange(0, len(parts[0]), size), np.arange(len(parts[0]), len(x), size), [len(x)]])


def boxes_of(x: np.ndarray, y: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """The least and greatest x and y of every leaf."""
    return [f.reduceat(v, starts[:-1]) if len(v) else v for v in (x, y) for f in (np.minimum, np.maximum)]


class PointTree:
    """Points in leaves that are searched for their nearest centroids, for one or many sets.

    ``compared`` counts the distances and box tests so far."""

    def __init__(self, x: np.ndarray, y: np.ndarray, starts: np.ndarray, boxes: list[np.ndarray]):
        self.x, self.y, self.starts = x, y, starts
        near = np.max(np.abs(boxes), axis=0) < EXACT_REACH
        self.near, far = np.nonzero(near)[0], np.nonzero(~near)[0]
        self.far = ranges(starts[far], starts[far + 1])
        self.boxes = []
        corners = [b[self.near].astype(np.float64) for b in boxes]
        while len(corners[0]):
            self.boxes.append(corners)
            groups = np.arange(0, len(corners[0]), NODE_CHILDREN)
            corners = [f.reduceat(c, groups) for f, c in zip((np.minimum, np.maximum) * 2, corners)] if len(corners[0]) > 1 else [groups[:0]]
        self.compared = 0

    def _candidates(self, cx: np.ndarray, cy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The centroids that may be nearest in each near leaf, and where each leaf's start."""
        found, starts = np.arange(len(cx)), np.array([0, len(cx)])
        for level, (x0, x1, y0, y1) in reversed(list(enumerate(self.boxes))):
            above = np.arange(len(x0)) // NODE_CHILDREN
            length = starts[above + 1] - starts[above]
            found = found[ranges(starts[above], starts[above + 1])]
            node = np.repeat(np.arange(len(x0)), length)
            starts = np.concatenate([[0], np.cumsum(length)])
            fx, fy = cx[found], cy[found]
            middle = (fx - ((x0 + x1) / 2)[node]) ** 2 + (fy - ((y0 + y1) / 2)[node]) ** 2
            central = _first_least(middle, node, starts[:-1])
            sx, sy = fx[central][node], fy[central][node]
            # Where the box reaches farthest towards a centroid, it must beat the central one.
            vx, vy = np.where(fx > sx, x1[node], x0[node]), np.where(fy > sy, y1[node], y0[node])
            able = (vx - fx) ** 2 + (vy - fy) ** 2 <= (vx - sx) ** 2 + (vy - sy) ** 2
            self.compared += len(found)
            found = found[able]
            starts = np.concatenate([[0], np.cumsum(np.bincount(node[able], minlength=len(x0)))])
        return found, starts

    def settled(self, centroids: CentroidSet) -> tuple[np.ndarray, np.ndarray]:
        """Leaves that lie wholly with one centroid, by their boxes alone, and that centroid."""
        if not centroids.exact or len(centroids) >= GRID_CENTROIDS:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        found, starts = self._candidates(centroids.cx.astype(np.float64), centroids.cy.astype(np.float64))
        whole = np.nonzero(np.diff(starts)[:len(self.near)] == 1)[0]
        return self.near[whole], found[starts[whole]]

    def _scan(self, points: np.ndarray, centroids: CentroidSet) -> np.ndarray:
        self.compared += len(points) * len(centroids)
        return nearest_positions(self.x[points], self.y[points], centroids.cx, centroids.cy)

    def _search_tree(self, centroids: CentroidSet) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        cx, cy = centroids.cx.astype(np.float64), centroids.cy.astype(np.float64)
        found, starts = self._candidates(cx, cy)
        number = np.diff(starts)[:len(self.near)]
        settled, open_ = np.nonzero(number == 1)[0], np.nonzero(number > 1)[0]
        first, last = self.starts[self.near[open_]], self.starts[self.near[open_] + 1]
        points, leaf = ranges(first, last), np.repeat(open_, last - first)
        tried, owner = found[ranges(starts[leaf], starts[leaf + 1])], np.repeat(np.arange(len(points)), number[leaf])
        nearest = points[:0]
        if len(points):
            distance = (self.x[points][owner] - cx[tried]) ** 2 + (self.y[points][owner] - cy[tried]) ** 2
            nearest = tried[_first_least(distance, owner, np.cumsum(number[leaf]) - number[leaf])]
            self.compared += len(tried)
        return self.near[settled], found[starts[settled]], points, nearest

    def _search_grid(self, grid: CentroidGrid) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Points with their nearest centroids, and those that need a wider search."""
        left = ranges(self.starts[self.near], self.starts[self.near + 1])
        points, nearest = [left[:0]], [left[:0]]
        for reach in GRID_SQUARES:
            best, sure, compared = grid.around(self.x[left], self.y[left], reach)
            points.append(left[sure])
            nearest.append(best[sure])
            left = left[~sure]
            self.compared += compared
        return np.concatenate(points), np.concatenate(nearest), left

    def search(self, centroids: CentroidSet) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(leaves, theirs, points, nearest)``: leaves with one nearest centroid for all their
        points, and all other points with theirs."""
        none = np.zeros(0, np.int64)
        if not centroids.exact:
            points = np.arange(len(self.x))
            return none, none, points, self._scan(points, centroids)
        if len(centroids) < GRID_CENTROIDS:
            settled, theirs, points, nearest = self._search_tree(centroids)
        else:
            settled, theirs = none, none
            points, nearest, left = self._search_grid(centroids.grid)
            if len(left):
                order, few = tree_of(self.x[left], self.y[left])
                found = np.empty(len(left), np.int64)
                found[order] = few.labels(*few._search_tree(centroids))
                self.compared += few.compared
                points, nearest = np.concatenate([points, left]), np.concatenate([nearest, found])
        return settled, theirs, np.concatenate([points, self.far]), np.concatenate([nearest, self._scan(self.far, centroids)])

    def labels(self, leaves: np.ndarray, theirs: np.ndarray, points: np.ndarray, nearest: np.ndarray) -> np.ndarray:
        """The result of a search as one centroid position per point."""
        found = np.empty(len(self.x), np.int64)
        start, stop = self.starts[leaves], self.starts[leaves + 1]
        found[ranges(start, stop)] = np.repeat(theirs, stop - start)
        found[points] = nearest
        return found


def tree_of(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, PointTree]:
    """A tree over the points, and their order in it."""
    order, starts = leaves(x, y)
    return order, PointTree(x[order], y[order], starts, boxes_of(x[order], y[order], starts))


def nearest_centroids(x: np.ndarray, y: np.ndarray, sets: list[CentroidSet]) -> list[np.ndarray]:
    """For every set, the position of each point's nearest centroid; ties go to the lowest."""
    order, tree = tree_of(x, y)
    found = [np.empty(len(x), np.int64) for _ in sets]
    for positions, centroids in zip(found, sets):
        positions[order] = tree.labels(*tree.search(centroids))
    return found
