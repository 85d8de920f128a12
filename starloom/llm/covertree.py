"""A cover tree for exact searches by inner product.

Every vector gets one more component that makes all norms equal.  Inner
products with a query then fall with the distance from it, and a node that
covers its vectors within a radius bounds all their inner products.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 64
SHARED = 8


def augmented(rows: np.ndarray, norm: float) -> np.ndarray:
    """The vectors with a last component that brings each to ``norm``."""
    rest = np.sqrt(np.maximum(norm**2 - np.einsum("ij,ij->i", rows, rows), 0))
    return np.column_stack([rows, rest])


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", points - centre, points - centre))


@dataclass
class Node:
    """``rows[begin:end]`` lie within ``radius`` of the vector ``centre``."""

    centre: np.ndarray
    radius: float
    begin: int
    end: int
    children: list[int]


class CoverTree:
    """Labelled vectors with ids under nodes whose radius halves from level to level.

    A node is not split further when it is small, or when its children would
    cover fewer than SHARED vectors each, as for vectors without clusters:
    scanning it costs less than bounding it.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.norm = float(np.sqrt(np.einsum("ij,ij->i", rows, rows).max()))
        points = augmented(rows, self.norm)
        order = np.arange(len(rows))
        self.nodes: list[Node] = []
        open_nodes = [(0, len(rows), 0, -1)]
        while open_nodes:
            begin, end, centre, parent = open_nodes.pop()
            own = order[begin:end]
            far = distances(points[own], points[centre])
            node = Node(points[centre], float(far.max()), begin, end, [])
            if parent >= 0:
                self.nodes[parent].children.append(len(self.nodes))
            self.nodes.append(node)
            if len(own) > LEAF_ROWS and node.radius > 0:
                groups = self._cover(points, own, centre, far, node.radius / 2)
                if groups:
                    order[begin:end] = np.concatenate([g for _, g in groups])
                    at = begin
                    for child, group in groups:
                        open_nodes.append((at, at + len(group), child, len(self.nodes) - 1))
                        at += len(group)
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]
        self.whole: np.ndarray | None = None
        self.centres = np.stack([n.centre[:-1] for n in self.nodes])
        self.radii = np.array([n.radius for n in self.nodes])

    @staticmethod
    def _cover(points: np.ndarray, own: np.ndarray, centre: int, far: np.ndarray, radius: float) -> list:
        """Centres and the vectors within ``radius`` of each; nothing if that isn't worth it."""
        groups, left = [], own
        while len(left):
            near = far <= radius
            groups.append((centre, left[near]))
            left = left[~near]
            if len(groups) % 16 == 0 and len(own) - len(left) < SHARED * len(groups):
                return []
            if len(left):
                centre = int(left[np.argmax(far[~near])])
                far = distances(points[left], points[centre])
        return groups if len(groups) * SHARED <= len(own) else []

    def search(self, query: np.ndarray, label: int, own_id: int, same: bool, windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """The first ``k`` (score, id) with a score inside each window, best first, ties by smaller id.

        Either vectors of the query's own label count, without the one whose
        id is ``own_id``, or those of all other labels.
        """
        size = float(np.sqrt(query @ query))
        slack = 1e-9 * size * self.norm + 1e-3  # for rounding in the bounds
        middle = self.centres @ query
        upper, lower = middle + size * self.radii + slack, middle - size * self.radii - slack
        rows = self.rows
        if size * self.norm >= 2**53:  # beyond what doubles hold exactly
            self.whole = rows = self.rows.astype(np.int64) if self.whole is None else self.whole
            query = query.astype(np.int64)
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        floors = [low for low, _ in windows]
        heap = [(-upper[0], 0)]
        while heap:
            best, at = heapq.heappop(heap)
            if -best < min(floors, default=np.inf):
                break
            node = self.nodes[at]
            if not any(lower[at] <= high and upper[at] >= floor for floor, (_, high) in zip(floors, windows)):
                continue
            if node.children:
                for child in node.children:
                    heapq.heappush(heap, (-upper[child], child))
                continue
            part = slice(node.begin, node.end)
            scores = rows[part] @ query
            fits = (self.labels[part] == label) & (self.ids[part] != own_id) if same else self.labels[part] != label
            for w, (_, high) in enumerate(windows):
                which = np.flatnonzero(fits & (scores >= floors[w]) & (scores <= high))
                if len(which) > k:
                    which = which[np.lexsort((self.ids[part][which], -scores[which]))[:k]]
                if len(which):
                    new = zip((-scores[which]).astype(np.int64).tolist(), self.ids[part][which].tolist())
                    found[w] = sorted([*found[w], *new])[:k]
                    if len(found[w]) == k:
                        floors[w] = max(floors[w], -found[w][-1][0])
        return [[(-score, i) for score, i in own] for own in found]
