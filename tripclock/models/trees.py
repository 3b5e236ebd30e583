"""Regression trees as flat arrays, the form in which they travel to tasks."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, fields, replace

import numpy as np

LEAF = -1

# Models are held whole by every task. At about 40 bytes a node, this bounds one at some 160 MB.
MAX_NODES = 4_000_000

# Up to this size, comparing whole columns is faster than looking up each row's own test.
_SMALL_TREE_NODES = 63


@dataclass(frozen=True, eq=False)
class Tree:
    """One binary tree, one array element per node, the root first.

    Attributes:
        feature: position of the tested feature in the model's list, or :data:`LEAF`.
        threshold: a row goes left if its value is at most this.
        left: position of the left child.
        right: position of the right child.
        value: what a leaf adds to the model's output.
        cover: training rows that reached the node.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def from_lists(cls, lists: Mapping[str, list]) -> "Tree":
        """The tree that :meth:`to_lists` describes."""
        return cls(**{name: np.array(values) for name, values in lists.items()})

    def to_lists(self) -> dict[str, list]:
        """The arrays by name, as JSON can hold them."""
        return {name: values.tolist() for name, values in vars(self).items()}

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches, given a matrix of features by rows."""
        if 1 < len(self.feature) <= _SMALL_TREE_NODES:
            return self._select(columns, 0).astype(np.intp)
        return self._walk(columns)

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """The value of each row's leaf."""
        return self.value[self.leaves(columns)]

    def inner_levels(self) -> Iterator[np.ndarray]:
        """The inner nodes, level by level from the root."""
        level = np.zeros(1, dtype=np.intp)
        while (level := level[self.feature[level] != LEAF]).size:
            yield level
            level = np.concatenate([self.left[level], self.right[level]])

    def mean_value(self) -> float:
        """The mean leaf value over the training rows."""
        is_leaf = self.feature == LEAF
        return float(np.average(self.value[is_leaf], weights=self.cover[is_leaf]))

    def scaled(self, weight: float) -> "Tree":
        """The same tree with its leaf values multiplied."""
        return replace(self, value=self.value * weight)

    def summed_up(self, per_leaf: np.ndarray) -> np.ndarray:
        """For each node, the total of a figure over the leaves below it."""
        totals = per_leaf.copy()
        for level in reversed(list(self.inner_levels())):
            totals[level] = totals[self.left[level]] + totals[self.right[level]]
        return totals

    def with_leaf_counts(self, counts: np.ndarray) -> "Tree":
        """The same tree with the cover that follows from the rows counted in its leaves."""
        return replace(self, cover=self.summed_up(counts.astype(np.int64)))

    def without_small_sides(self, min_rows: int) -> "Tree":
        """Replace each split that has fewer rows on one side by its larger side. Count the cover anew."""
        stand_in = np.arange(len(self.feature), dtype=np.int32)
        for level in reversed(list(self.inner_levels())):
            left, right = self.left[level], self.right[level]
            larger = np.where(self.cover[left] >= self.cover[right], left, right)
            stand_in[level] = np.where(
                self.cover[level] - self.cover[larger] < min_rows,
                stand_in[larger],
                level,
            )
        return self._renumbered(stand_in)

    def reachable(self) -> "Tree":
        """The same tree without the nodes that lie below its leaves."""
        return self._renumbered(np.arange(len(self.feature), dtype=np.int32))

    def _renumbered(self, stand_in: np.ndarray) -> "Tree":
        """The nodes that the root reaches, level by level, when each is replaced by its stand-in."""
        levels = [stand_in[:1]]
        while (inner := levels[-1][self.feature[levels[-1]] != LEAF]).size:
            levels.append(stand_in[np.r_[self.left[inner], self.right[inner]]])
        kept = np.concatenate(levels)
        position = np.zeros_like(stand_in)
        position[kept] = np.arange(len(kept))
        children = position[stand_in[[self.left[kept], self.right[kept]]]]
        left, right = np.where(self.feature[kept] == LEAF, LEAF, children)
        return Tree(
            self.feature[kept],
            self.threshold[kept],
            left,
            right,
            self.value[kept],
            self.cover[kept],
        )

    def _walk(self, columns: np.ndarray) -> np.ndarray:
        """Move all rows down a level at a time. A leaf is its own child, so rows can wait in it."""
        rows = np.arange(columns.shape[1])
        is_leaf = self.feature == LEAF
        children = np.where(
            is_leaf, np.arange(len(is_leaf)), [self.left, self.right]
        ).ravel(order="F")
        column_start = np.where(is_leaf, 0, self.feature.astype(np.intp) * len(rows))
        cells, node = columns.ravel(), np.zeros_like(rows)
        for _ in self.inner_levels():
            node = children[
                2 * node + (cells[column_start[node] + rows] > self.threshold[node])
            ]
        return node

    def _select(self, columns: np.ndarray, node: int) -> np.ndarray:
        """Put every test to every row, and pick between the two subtrees' leaves bytewise."""
        if self.feature[node] == LEAF:
            return np.uint8(node)
        left = self._select(columns, self.left[node])
        right = self._select(columns, self.right[node])
        goes_right = columns[self.feature[node]] > self.threshold[node]
        return left ^ (goes_right.view(np.uint8) * (left ^ right))


TREE_ARRAYS = tuple(field.name for field in fields(Tree))


def sum_tree_predictions(trees: Iterable[Tree], columns: np.ndarray) -> np.ndarray:
    """Each row's leaf values added up in tree order, so that equal rows get equal sums."""
    return sum(
        (tree.predict(columns) for tree in trees), start=np.zeros(columns.shape[1])
    )
