"""A metric tree over points of whole numbers that assigns them to their nearest of many entries, ball by ball.

The tree is built from the middle out. A few anchors are placed, each new one
at the point farthest from its own anchor, and take over the points that are
nearer to them. Neighbouring anchors are then joined to larger balls up to the
root, and anchors with many points are divided in the same way. Every ball
knows the number and sum of its points.

To assign the points, a ball inherits the entries that can be nearest to any
point of the ball around it, and drops those that are too far from its own
centre. When one is left, the whole ball belongs to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

#: Balls with so many points or fewer are not divided.
LEAF = 256

# Room for rounding in distances, as a share of the largest length; an entry kept in error only costs time.
_ROOM = 1e-6


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances; exact for whole numbers while they stay below 2**53."""
    return (points**2).sum(1)[:, None] + (entries**2).sum(1) - 2 * points @ entries.T


def _anchored(points: np.ndarray, count: int) -> np.ndarray:
    """The anchor, numbered from 0, that each point belongs to."""
    owner = np.zeros(len(points), "i8")
    places = [0]
    away = np.sqrt(squares(points, points[:1])[:, 0])
    while len(places) < count:
        new = int(away.argmax())
        if away[new] == 0:
            break
        between = np.sqrt(np.maximum(0, squares(points[places], points[new : new + 1])[:, 0]))
        near = np.flatnonzero(away * 2 >= between[owner])  # the others are surely nearer to their own anchor
        distance = np.sqrt(np.maximum(0, squares(points[near], points[new : new + 1])[:, 0]))
        taken = distance < away[near]
        owner[near[taken]], away[near[taken]] = len(places), distance[taken]
        places.append(new)
    return owner


class AnchorTree:
    """Balls as arrays, the root first; ``left`` is -1 where a ball is not divided."""

    def __init__(self, points: np.ndarray):
        self.points = points.astype("f8")
        self._balls: list[tuple[np.ndarray, int, int]] = []
        root = self._divide(np.arange(len(points)))
        self._arrange(root)

    def _add(self, members: np.ndarray, left: int = -1, right: int = -1) -> int:
        self._balls.append((members, left, right))
        return len(self._balls) - 1

    def _divide(self, members: np.ndarray) -> int:
        if len(members) <= LEAF:
            return self._add(members)
        owner = _anchored(self.points[members], math.isqrt(len(members)))
        groups = [members[owner == i] for i in range(owner.max() + 1)]
        if len(groups) == 1:  # all points are equal
            return self._add(members)
        return self._joined([self._divide(group) for group in groups])

    def _joined(self, balls: list[int]) -> int:
        """Join the two balls whose common ball is smallest until one is left."""
        centres = np.array([self.points[self._balls[b][0]].mean(0) for b in balls])
        radii = np.array([self._radius(self._balls[b][0], c) for b, c in zip(balls, centres)])
        span = np.sqrt(np.maximum(0, squares(centres, centres))) + radii[:, None] + radii
        np.fill_diagonal(span, np.inf)
        gone = np.zeros(len(balls), bool)
        a = 0
        for _ in range(len(balls) - 1):
            a, b = divmod(int(span.argmin()), len(balls))
            members = np.concatenate([self._balls[balls[a]][0], self._balls[balls[b]][0]])
            balls[a] = self._add(members, balls[a], balls[b])
            centres[a] = self.points[members].mean(0)
            radii[a] = self._radius(members, centres[a])
            gone[b] = True
            across = np.sqrt(((centres - centres[a]) ** 2).sum(1)) + radii + radii[a]
            across[gone] = across[a] = np.inf
            span[a], span[:, a] = across, across
            span[b], span[:, b] = np.inf, np.inf
        return balls[a]

    def _radius(self, members: np.ndarray, centre: np.ndarray) -> float:
        return float(np.sqrt(((self.points[members] - centre) ** 2).sum(1).max()))

    def _arrange(self, root: int) -> None:
        """Number the balls from the root and order the points so that every ball's lie together."""
        order, number, queue, rows = [], {}, [root], []
        while queue:
            ball = queue.pop()
            members, left, right = self._balls[ball]
            number[ball] = len(rows)
            rows.append((ball, len(order)))
            if left < 0:
                order.extend(members.tolist())
            else:
                queue += [right, left]
        self.left = np.array([number.get(self._balls[ball][1], -1) for ball, _ in rows])
        self.right = np.array([number.get(self._balls[ball][2], -1) for ball, _ in rows])
        self.start = np.array([start for _, start in rows])
        self.count = np.array([len(self._balls[ball][0]) for ball, _ in rows])
        self.order = np.array(order)
        self.points = self.points[self.order]
        ranges = [self.points[s : s + n] for s, n in zip(self.start, self.count)]
        self.sum = np.array([points.sum(0) for points in ranges])
        self.centre = self.sum / self.count[:, None]
        self.radius = np.array([np.sqrt(((p - c) ** 2).sum(1).max()) for p, c in zip(ranges, self.centre)])
        del self._balls

    def _owners(self, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Balls that together hold every point once, each with the entries that may own its points, mostly one."""
        listed = np.zeros(len(entries), bool)
        listed[np.unique(entries, axis=0, return_index=True)[1]] = True  # a repeated entry loses every tie
        room = _ROOM * (1 + np.sqrt(max((entries**2).sum(1).max(), (self.centre**2).sum(1).max())))
        balls, lists = np.array([0]), listed[None]
        while len(balls):
            away = np.where(lists, np.sqrt(np.maximum(0, squares(self.centre[balls], entries))), np.inf)
            lists = away <= (away.min(1) + 2 * self.radius[balls] + room)[:, None]
            settled = (lists.sum(1) == 1) | (self.left[balls] < 0)
            yield from zip(balls[settled].tolist(), map(np.flatnonzero, lists[settled]))
            open_balls, lists = balls[~settled], lists[~settled]
            balls, lists = np.concatenate([self.left[open_balls], self.right[open_balls]]), np.concatenate([lists, lists])

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each entry, the sum and the number of the points nearest to it; ties go to the first entry."""
        sums, counts = np.zeros(entries.shape), np.zeros(len(entries), "i8")
        for ball, owners in self._owners(entries):
            if len(owners) == 1:
                sums[owners[0]] += self.sum[ball]
                counts[owners[0]] += self.count[ball]
            else:
                points = self._inside(ball)
                nearest = owners[squares(points, entries[owners]).argmin(1)]
                np.add.at(sums, nearest, points)
                counts += np.bincount(nearest, minlength=len(entries))
        return sums, counts

    def codes(self, entries: np.ndarray) -> np.ndarray:
        """The number of each point's nearest entry, in the order in which the points were given."""
        codes = np.empty(len(self.points), "i8")
        for ball, owners in self._owners(entries):
            inside = self.order[self.start[ball] : self.start[ball] + self.count[ball]]
            codes[inside] = owners[0] if len(owners) == 1 else owners[squares(self._inside(ball), entries[owners]).argmin(1)]
        return codes

    def _inside(self, ball: int) -> np.ndarray:
        return self.points[self.start[ball] : self.start[ball] + self.count[ball]]
