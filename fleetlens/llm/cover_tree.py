"""Cover trees over unit vectors, and a dual traversal that counts all close pairs exactly."""

from __future__ import annotations

import numpy as np

#: Nodes with so few points are compared point by point.
LEAF = 48
EPSILON = 1e-7
ROWS = 512


class CoverTree:
    """Nested levels of centres: a node's children lie at least half as far apart as its own siblings.

    Every node covers a slice of ``order`` and knows its exact covering
    radius: the largest distance from its centre to a point it covers.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.order = np.arange(len(points))
        self.centre, self.radius, self.start, self.stop = [0], [self._radius(0, self.order)], [0], [len(points)]
        self.children: list[np.ndarray | None] = [None]
        waiting = [0]
        while waiting:
            node = waiting.pop()
            own = self.order[self.start[node] : self.stop[node]]
            if len(own) <= LEAF or self.radius[node] <= EPSILON:
                continue
            # The next level whose radius is below this node's; levels halve from 1.
            group, centres = self._separate(own, 2.0 ** np.floor(np.log2(self.radius[node] * 0.75)))
            by_group = np.argsort(group, kind="stable")
            self.order[self.start[node] : self.stop[node]] = own = own[by_group]
            edges = self.start[node] + np.searchsorted(group[by_group], np.arange(len(centres) + 1))
            first = len(self.centre)
            for centre, start, stop in zip(centres, edges, edges[1:]):
                self.centre.append(centre)
                self.start.append(start)
                self.stop.append(stop)
                self.radius.append(self._radius(centre, self.order[start:stop]) if stop - start > 1 else 0.0)
                self.children.append(None)
            self.children[node] = np.arange(first, len(self.centre))
            waiting += [n for n in range(first, len(self.centre)) if self.stop[n] - self.start[n] > LEAF]
        self.centre, self.radius, self.start, self.stop = (np.array(x) for x in (self.centre, self.radius, self.start, self.stop))
        self.size = self.stop - self.start

    def _radius(self, centre: int, covered: np.ndarray) -> float:
        nearest = (self.points[covered] @ self.points[centre]).min()
        return float(np.sqrt(max(0.0, 2 - 2 * nearest)))

    def _separate(self, own: np.ndarray, radius: float) -> tuple[np.ndarray, list[int]]:
        """Centres more than ``radius`` apart that cover all points, and each point's centre."""
        within, group, centres = 1 - radius**2 / 2, np.empty(len(own), int), []
        for at in range(0, len(own), ROWS):
            block = self.points[own[at : at + ROWS]]
            left = np.arange(len(block))
            if centres:
                near = block @ self.points[centres].T
                covered = near.max(1) >= within
                group[at + left[covered]] = near.argmax(1)[covered]
                left = left[~covered]
            while len(left):
                near = block[left] @ block[left[0]] >= within
                near[0] = True
                group[at + left[near]] = len(centres)
                centres.append(own[at + left[0]])
                left = left[~near]
        return group, centres

    def below(self, node: int) -> np.ndarray:
        return np.array([node]) if self.children[node] is None else self.children[node]

    def covered(self, node: int) -> np.ndarray:
        return self.order[self.start[node] : self.stop[node]]


class CloseLinks:
    """How many points are close to each point, and links that connect those that are."""

    def __init__(self, left: CoverTree, right: CoverTree, left_weight: np.ndarray, right_weight: np.ndarray, cosine: float):
        """With ``right is left``, pairs within one tree; else pairs across. Weights say how often a point counts."""
        self._left, self._right, self._cosine = left, right, cosine
        self._weights = left_weight, right_weight
        self.left_count, self.right_count = np.zeros(len(left.points), "i8"), np.zeros(len(right.points), "i8")
        self.links: list[np.ndarray] = []
        reach = np.sqrt(2 - 2 * cosine)
        waiting = [(0, 0)]
        while waiting:
            p, q = waiting.pop()
            if left.children[p] is None and right.children[q] is None:
                self._compare(left.covered(p), right.covered(q), left is right and p == q)
                continue
            ps, qs = left.below(p), right.below(q)
            same = left is right and p == q
            for at in range(0, len(ps), ROWS):
                some = ps[at : at + ROWS]
                near = left.points[left.centre[some]] @ right.points[right.centre[qs]].T
                apart = np.sqrt(np.maximum(0, 2 - 2 * near))
                # Too far apart even at the edges that face each other: no pair below can be close.
                open_pairs = apart <= left.radius[some][:, None] + right.radius[qs] + reach + EPSILON
                if same:
                    open_pairs &= some[:, None] <= qs
                single = (left.size[some] == 1)[:, None] & (right.size[qs] == 1)
                i, j = np.nonzero(open_pairs & single & (near >= cosine))
                i, j = left.centre[some[i]], right.centre[qs[j]]
                self._link(*((i[i != j], j[i != j]) if same else (i, j)))
                i, j = np.nonzero(open_pairs & ~single)
                waiting += zip(some[i].tolist(), qs[j].tolist())

    def _compare(self, left: np.ndarray, right: np.ndarray, same: bool) -> None:
        for at in range(0, len(left), ROWS):
            some = left[at : at + ROWS]
            i, j = np.nonzero(self._left.points[some] @ self._right.points[right].T >= self._cosine)
            i, j = some[i], right[j]
            self._link(*((i[i < j], j[i < j]) if same else (i, j)))

    def _link(self, i: np.ndarray, j: np.ndarray) -> None:
        if len(i):
            left_weight, right_weight = self._weights
            self.left_count += np.bincount(i, right_weight[j], len(self.left_count)).astype("i8")
            self.right_count += np.bincount(j, left_weight[i], len(self.right_count)).astype("i8")
            self.links.append(np.stack([i, j]))


def smallest_reachable(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For points 0 to count - 1, the smallest one reachable through the links a-b."""
    root = np.arange(count)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            break
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    return root
