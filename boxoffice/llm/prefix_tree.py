"""Overlaps of sets through a prefix tree."""

from __future__ import annotations

import numpy as np


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All whole numbers of the given ranges, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class PrefixTree:
    """Sets stored as paths of elements in one global order, the most common first, so that they share paths.

    A path runs through branches. A set's branch begins where it leaves the sets stored before it.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        _, numbers, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        places = np.empty(len(counts), dtype=np.int64)
        places[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        self.paths = [np.sort(path) for path in np.split(places[numbers], np.cumsum(self.sizes)[:-1])]
        self.order = sorted(range(len(sets)), key=lambda k: self.paths[k].astype(">u4").tobytes())
        self.marks = np.zeros(len(counts), dtype=np.int64)

        size = len(sets)
        self.depth, self.parent, self.level = np.zeros(size, int), np.full(size, -1), np.zeros(size, int)
        stack: list[int] = []
        for row in range(1, size):
            last, own = self.paths[self.order[row - 1]], self.paths[self.order[row]]
            short = min(len(last), len(own))
            differ = np.flatnonzero(last[:short] != own[:short])
            shared = int(differ[0]) if len(differ) else short
            stack.append(row - 1)
            while stack and self.depth[stack[-1]] >= shared:
                stack.pop()
            self.depth[row] = shared
            if stack:
                self.parent[row], self.level[row] = stack[-1], self.level[stack[-1]] + 1
        self.length = self.sizes[self.order] - self.depth
        self.start = np.cumsum(self.length) - self.length
        self.elements = np.concatenate([self.paths[k][d:] for k, d in zip(self.order, self.depth, strict=True)])
        # The smallest and largest set on each branch and those that leave it.
        self.least, self.most = self.sizes[self.order].copy(), self.sizes[self.order].copy()
        for row in range(size - 1, 0, -1):
            if self.parent[row] >= 0:
                self.least[self.parent[row]] = min(self.least[self.parent[row]], self.least[row])
                self.most[self.parent[row]] = max(self.most[self.parent[row]], self.most[row])
        self.levels = [np.flatnonzero(self.level == k) for k in range(self.level.max() + 1)]

    def similar(self, query: int, percent: int) -> np.ndarray:
        """Sets whose intersection with set ``query`` is at least ``percent`` of the union, itself included.

        Sets share the overlap counted on their common path. Branches are left out when even a full match of
        what remains on them could not reach the share.
        """
        path, size = self.paths[query], self.sizes[query]
        self.marks[path] = 1
        counted = np.zeros(len(self.elements) + 1, dtype=np.int64)
        before = np.zeros(len(self.order), dtype=np.int64)
        live = np.zeros(len(self.order), dtype=bool)
        found = []
        for rows in self.levels:
            parents = self.parent[rows]
            rows = rows[(parents < 0) | live[parents]]
            parents = self.parent[rows]
            at = self.start[parents] + self.depth[rows] - self.depth[parents]  # where the branch leaves its parent
            before[rows] = np.where(parents < 0, 0, before[parents] + counted[at])
            best = before[rows] + np.minimum(self.most[rows] - self.depth[rows], size - before[rows])
            rows = rows[(100 + percent) * best >= percent * (size + self.least[rows])]
            live[rows] = True
            places = ranges(self.start[rows], self.length[rows])
            sums = np.cumsum(self.marks[self.elements[places]])
            ends = np.cumsum(self.length[rows])
            own = np.concatenate(([0], sums))
            # `counted` holds running sums within each branch, at the place after each element.
            counted[places + 1] = sums - np.repeat(own[ends - self.length[rows]], self.length[rows])
            both = before[rows] + own[ends] - own[ends - self.length[rows]]
            found.append(rows[100 * both >= percent * (size + self.sizes[self.order][rows] - both)])
        self.marks[path] = 0
        return np.array(self.order)[np.concatenate(found)]


def clusters(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it reaches over links between similar sets."""
    root = np.arange(len(sets))
    if len(sets) > 1:
        tree = PrefixTree(sets)
        for query in range(len(sets)):
            roots = np.unique(root[tree.similar(query, percent)])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
    return root
