"""A binary tree over points, searched for nearest neighbours with whole arrays.

Every node halves its points at the median of their widest coordinate, so all
leaves hold equally many.  A search compares a query with the points of those
leaves only whose box is no farther away than the neighbours known so far.
"""

from __future__ import annotations

import numpy as np

#: Points in a leaf, and points that a query is compared with first.
LEAF_POINTS = 8
FIRST_POINTS = 64
#: Queries handled at a time.
CHUNK = 4096
#: Boxes count as this much nearer, so that rounding never hides an equally near point.
GUARD = 1e-9


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i]`` to ``starts[i] + counts[i] - 1`` of all i, end to end."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def split_evenly(points: np.ndarray, levels: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Order of the points by leaf, and for each level the coordinate and value that split its nodes."""
    order, axes, cuts = np.arange(len(points)), [], []
    for level in range(levels):
        bounds = node_bounds(len(points), level)
        own = points[order]
        span = np.maximum.reduceat(own, bounds[:-1]) - np.minimum.reduceat(own, bounds[:-1])
        axis = span.argmax(axis=1)
        node = np.repeat(np.arange(1 << level), np.diff(bounds))
        order = order[np.lexsort((own[np.arange(len(own)), axis[node]], node))]
        middle = node_bounds(len(points), level + 1)[1::2]
        axes.append(axis)
        cuts.append(points[order[middle], axis])
    return order, axes, cuts


def leaf_of(points: np.ndarray, axes: list[np.ndarray], cuts: list[np.ndarray]) -> np.ndarray:
    """The leaf that each point falls into, with the splits of :func:`split_evenly`."""
    node = np.zeros(len(points), dtype=np.int64)
    for axis, cut in zip(axes, cuts):
        node = 2 * node + (points[np.arange(len(node)), axis[node]] >= cut[node])
    return node


def node_bounds(n: int, level: int) -> np.ndarray:
    """Where the nodes of a level begin among ``n`` points in leaf order."""
    return np.arange((1 << level) + 1) * n >> level


def levels_for(n: int, leaf: int) -> int:
    return max(int(n // leaf).bit_length() - 1, 0)


def reached(queries: np.ndarray, radius: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, leaf) for leaves whose box lies within the query's radius.

    ``low`` and ``high`` are the corners of the leaves' boxes, a power of two
    of them in tree order.  Boxes above them are those of two nodes together.
    """
    boxes = [(low, high)]
    while len(boxes[-1][0]) > 1:
        low, high = boxes[-1]
        boxes.append((np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])))
    who, node = np.arange(len(queries)), np.zeros(len(queries), dtype=np.int64)
    for depth, (low, high) in enumerate(reversed(boxes)):
        if depth:
            who, node = np.repeat(who, 2), np.repeat(2 * node, 2)
            node[1::2] += 1
        gap = np.maximum(np.maximum(low[node] - queries[who], queries[who] - high[node]), 0)
        near = np.sqrt((gap * gap).sum(axis=1)) * (1 - GUARD) - GUARD <= radius[who]
        who, node = who[near], node[near]
    return who, node


class PartitionTree:
    """Points with an id and a site; points of one site are no neighbours of each other."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, sites: np.ndarray):
        self.levels = levels_for(len(points), LEAF_POINTS)
        order = split_evenly(points, self.levels)[0]
        self.points, self.ids, self.sites = points[order], ids[order], sites[order]
        self.bounds = node_bounds(len(points), self.levels)
        self.low = np.minimum.reduceat(self.points, self.bounds[:-1])
        self.high = np.maximum.reduceat(self.points, self.bounds[:-1])
        self.place = np.empty(len(order), dtype=np.int64)
        self.place[order] = np.arange(len(order))
        #: Pairs of query and point compared so far.
        self.compared = 0

    def nearest(self, queries: np.ndarray, sites: np.ndarray, need: np.ndarray, radius: np.ndarray,
                own: np.ndarray | None = None, slack: tuple[float, float] | None = None,
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, distance) of each query's ``need`` nearest points, nearest first.

        Points beyond ``radius`` may be left out.  ``own`` gives the numbers of
        queries that are points of the tree; they are compared with the points
        around them first.  For ``slack`` see :func:`searched_radius`.
        """
        found = []
        for low in range(0, len(queries), CHUNK):
            part = slice(low, low + CHUNK)
            q, s, n, r = queries[part], sites[part], need[part], radius[part]
            first = []
            if own is not None:
                around = node_bounds(len(self.points), max(self.levels - levels_for(FIRST_POINTS, LEAF_POINTS), 0))
                group = np.searchsorted(around, self.place[own[part]], "right") - 1
                first = self._best(q, s, n, r, np.arange(len(q)), around[group], np.diff(around)[group])
                r = np.minimum(r, farthest(first[0], first[2], n))
            who, leaf = reached(q, searched_radius(r, slack), self.low, self.high)
            best = self._best(q, s, n, r, who, self.bounds[leaf], np.diff(self.bounds)[leaf])
            if len(first):
                # With a slack, leaves around the query may have been skipped the second time.
                best = nearest_of(*(np.concatenate(c) for c in zip(first, best)), n)
            found.append((best[0] + low, *best[1:]))
        return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int),) * 3

    def _best(self, queries, sites, need, radius, who, starts, counts):
        at, who = spread(starts, counts), np.repeat(who, counts)
        self.compared += len(at)
        total = np.zeros(len(at))
        for axis in range(queries.shape[1]):
            step = queries[who, axis] - self.points[at, axis]
            total += step * step
        distance = np.sqrt(total)
        use = (self.sites[at] != sites[who]) & (distance <= radius[who])
        return nearest_of(who[use], self.ids[at[use]], distance[use], need)


def nearest_of(who: np.ndarray, ids: np.ndarray, distance: np.ndarray, need: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each query's ``need`` nearest of the given (query, id, distance), each id once, equal distances by id."""
    order = np.lexsort((ids, distance, who))
    who, ids, distance = who[order], ids[order], distance[order]
    new = np.ones(len(who), dtype=bool)
    new[1:] = (who[1:] != who[:-1]) | (ids[1:] != ids[:-1])
    who, ids, distance = who[new], ids[new], distance[new]
    best = np.arange(len(who)) - np.searchsorted(who, who) < need[who]
    return who[best], ids[best], distance[best]


def farthest(who: np.ndarray, distance: np.ndarray, need: np.ndarray) -> np.ndarray:
    """Distance of each query's last neighbour; infinite while some are missing."""
    counts = np.bincount(who, minlength=len(need))
    last = np.full(len(need), np.inf)
    full = counts >= np.maximum(need, 1)
    last[full] = distance[np.cumsum(counts)[full] - 1]
    return last


def searched_radius(radius: np.ndarray, slack: tuple[float, float] | None) -> np.ndarray:
    """How far boxes are searched when neighbours within ``radius`` are known.

    With a ``slack`` of (ratio, add) the last neighbour's distance may be
    ``ratio`` times the exact one, or ``add`` more, and nearer boxes suffice.
    """
    if slack is None:
        return radius
    return np.maximum(np.minimum(radius / slack[0], radius - slack[1]), 0)
