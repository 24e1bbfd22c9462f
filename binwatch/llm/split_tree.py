"""A tree over vectors that tells which of its leaves can hold scores within given bounds.

Every node has some split points, and a vector goes to the subtree of the nearest one. A split
point knows how near and how far the vectors of each sibling's subtree lie. If a query wants vectors
at some distance only, the triangle inequality rules out siblings whose range cannot meet it.

Scores are inner products. With one more coordinate, which makes all vectors equally long (`height`),
the distance of a query to a vector follows from their score alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

FANOUT = 8
#: Vectors of the sample that one leaf holds at most, unless they are all equal.
LEAF_SAMPLE = 32
#: Vectors have whole components; nearer than this, they are equal.
EQUAL = 0.5


@dataclass
class Node:
    points: np.ndarray
    children: list[Node | int]  # a number is a leaf
    near: np.ndarray = field(init=False)  # of subtree i to split point j
    far: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.near = np.full((len(self.points),) * 2, np.inf)
        self.far = np.full((len(self.points),) * 2, -np.inf)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


class SplitTree:
    """Built from a sample of vectors; `widen` then takes in the distances of all vectors."""

    def __init__(self, sample: np.ndarray, longest: float) -> None:
        self.longest, self.leaves = longest, 0
        self.margin = 1e-3 + 1e-6 * float(np.sqrt(longest))  # for what rounding may take from a distance
        self.root = self.grow(self.lifted(sample))

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        height = np.sqrt(np.maximum(self.longest - (vectors * vectors).sum(1), 0))
        return np.hstack([vectors, height[:, None]])

    def grow(self, vectors: np.ndarray) -> Node | int:
        """Split points are taken one by one, each the vector farthest from those before it."""
        if len(vectors) > LEAF_SAMPLE:
            chosen, apart = [0], distances(vectors, vectors[:1])[:, 0]
            while len(chosen) < FANOUT and apart.max() > EQUAL:
                chosen.append(int(apart.argmax()))
                apart = np.minimum(apart, distances(vectors, vectors[chosen[-1:]])[:, 0])
            if len(chosen) > 1:
                points = vectors[chosen]
                nearest = distances(vectors, points).argmin(1)
                return Node(points, [self.grow(vectors[nearest == i]) for i in range(len(chosen))])
        self.leaves += 1
        return self.leaves - 1

    def nodes(self) -> list[Node]:
        """All nodes, in an order that is the same in every copy of the tree."""
        found = [self.root] if isinstance(self.root, Node) else []
        for node in found:
            found += [child for child in node.children if isinstance(child, Node)]
        return found

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector. Each node on the way takes in its distances."""
        leaves = np.zeros(len(vectors), np.int32)

        def descend(node: Node | int, rows: np.ndarray, part: np.ndarray) -> None:
            if not isinstance(node, Node):
                leaves[rows] = node
                return
            away = distances(part, node.points)
            nearest = away.argmin(1)
            for i in np.unique(nearest).tolist():
                of_child = nearest == i
                node.near[i] = np.minimum(node.near[i], away[of_child].min(0))
                node.far[i] = np.maximum(node.far[i], away[of_child].max(0))
                descend(node.children[i], rows[of_child], part[of_child])

        if len(vectors):
            descend(self.root, np.arange(len(vectors)), self.lifted(vectors))
        return leaves

    def ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """The distances taken in so far, least and greatest, of all nodes one after another."""
        nodes = self.nodes()
        if not nodes:
            return np.zeros(0), np.zeros(0)
        return np.concatenate([n.near.ravel() for n in nodes]), np.concatenate([n.far.ravel() for n in nodes])

    def widen(self, near: np.ndarray, far: np.ndarray) -> None:
        start = 0
        for node in self.nodes():
            end = start + node.near.size
            node.near = np.minimum(node.near, near[start:end].reshape(node.near.shape))
            node.far = np.maximum(node.far, far[start:end].reshape(node.far.shape))
            start = end

    def visits(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves with the queries (row numbers) that may find a score there between `low` and `high`.

        Both have a row for each query and a column for each of its windows; a window with
        low > high is empty.
        """
        squares = (queries * queries).sum(1)[:, None] + self.longest
        inner = np.where(low > high, np.inf, np.sqrt(np.maximum(squares - 2 * high, 0)) - self.margin)
        outer = np.where(low > high, -np.inf, np.sqrt(np.maximum(squares - 2 * low, 0)) + self.margin)
        flat = np.hstack([queries, np.zeros((len(queries), 1))])

        def descend(node: Node | int, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
            if not len(rows):
                return
            if not isinstance(node, Node):
                yield node, rows
                return
            away = distances(flat[rows], node.points)[:, None, :]
            for i, child in enumerate(node.children):
                if np.isfinite(node.near[i, 0]):
                    least = np.maximum(node.near[i] - away, away - node.far[i]).max(2)
                    most = (away + node.far[i]).min(2)
                    open_ = ((least <= outer[rows]) & (most >= inner[rows])).any(1)
                    yield from descend(child, rows[open_])

        yield from descend(self.root, np.flatnonzero((low <= high).any(1)))
