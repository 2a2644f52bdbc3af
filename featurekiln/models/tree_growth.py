"""The split rule and level-wise tree growth for random forests.

A split depends only on the node's rows and its path from the root. Targets are quantized to fixed point, so their
sums are exact in any order. A node therefore gets the same split whether its rows are in a single task or
distributed across the cluster. ``functions/BranchGrower.java`` applies the same rule within a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
from pyspark.sql import Column

from featurekiln.functions.hashing import hash64

Numbers = TypeVar("Numbers", np.ndarray, Column)

LEAF = -1
# A task holds a subtree's rows in a single array, so this cap applies regardless of the session's group size limit.
MAX_TASK_ROWS = 2**21
# Filtering out rows that have reached a leaf costs more than a traversal step, so do it once per this many steps.
STEPS_PER_BATCH = 4

# Per-node statistics: distinct row count, total sample weight, and weighted target sum.
SUM_FIELDS = ("n_rows", "weight", "total")
# Rows with a feature value in ``[low, high]`` go to node ``left``; all others go to node ``left + 1``.
NODE_DTYPE = np.dtype(
    [
        ("tree", "i4"),
        ("depth", "i4"),
        ("key", "u8"),
        *[(name, "i8") for name in SUM_FIELDS],
    ]
    + [("feature", "i4"), ("left", "i4"), ("low", "f8"), ("high", "f8"), ("gain", "f8")]
)
# The split threshold lies between ``value`` and ``next_value``; the sums describe the left child.
SPLIT_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("value", "f8"),
        ("next_value", "f8"),
        ("gain", "f8"),
        *[(n, "i8") for n in SUM_FIELDS],
    ]
)


def split_gain(
    left_weight: Numbers, left_total: Numbers, weight: Numbers, total: Numbers
) -> Numbers:
    """Return a split's reduction in squared error. NumPy and Spark round identically, even with the sides swapped."""
    right_weight = weight - left_weight
    mean_diff = left_total / left_weight - (total - left_total) / right_weight
    return mean_diff * mean_diff * (1.0 * left_weight * right_weight) / weight


def empty_splits(size: int) -> np.ndarray:
    return np.full(size, -1, SPLIT_DTYPE)


@dataclass(frozen=True)
class SplitRule:
    """Split each impure node to minimize squared error, keeping at least ``min_leaf`` rows in each child.

    Numeric features split between any two values; categorical features split one-vs-rest. Each node has its own
    random feature order. It tries the first ``n_tried`` features and falls back to the rest only if none yields a valid
    split. Ties are broken by the earlier feature, then by the smaller value.

    ``extremes`` holds the minimum and maximum target. A node whose mean equals either is pure, so its rows need not
    be scanned. For binary targets, this detects every pure node.
    """

    is_category: np.ndarray
    n_tried: int
    min_leaf: int
    max_depth: int | None
    extremes: tuple[int, ...] = ()

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        below_max_depth = (
            True if self.max_depth is None else nodes["depth"] < self.max_depth
        )
        means, remainders = np.divmod(nodes["total"], nodes["weight"])
        return (
            below_max_depth
            & ((remainders != 0) | ~np.isin(means, self.extremes))
            & (nodes["n_rows"] >= 2 * self.min_leaf)
        )

    def feature_orders(self, nodes: np.ndarray) -> np.ndarray:
        return np.argsort(
            hash64(nodes["key"][:, None], np.arange(len(self.is_category))), axis=1
        )

    def apply(
        self,
        nodes: np.ndarray,
        indices: np.ndarray,
        splits: np.ndarray,
        first_child: int,
    ) -> np.ndarray:
        """Apply the splits in place to the nodes at ``indices`` and return their children."""
        value = splits["value"]
        next_value = splits["next_value"]
        is_category = self.is_category[splits["feature"]]
        with np.errstate(invalid="ignore"):
            midpoint = value / 2 + next_value / 2
        nodes["low"][indices] = np.where(is_category, value, -np.inf)
        nodes["high"][indices] = np.where(
            ~is_category & (value < midpoint) & (midpoint < next_value), midpoint, value
        )
        nodes["left"][indices] = first_child + 2 * np.arange(len(indices))
        for name in ("feature", "gain"):
            nodes[name][indices] = splits[name]

        parents = nodes[indices]
        children = np.zeros((len(indices), 2), NODE_DTYPE)
        children["tree"], children["depth"] = (
            parents["tree"][:, None],
            parents["depth"][:, None] + 1,
        )
        children["key"], children["left"] = (
            hash64(parents["key"][:, None], [-1, -2]),
            LEAF,
        )
        for name in SUM_FIELDS:
            children[name] = np.column_stack(
                [splits[name], parents[name] - splits[name]]
            )
        return children.ravel()


class SplitFinder(Protocol):
    """Strategy for finding the best splits, under a ``SplitRule``, for the current level of a set of trees."""

    def open_nodes(self, levels: list[np.ndarray]) -> np.ndarray:
        """Return the indices, within the last level, of the nodes this finder should try to split."""

    def best_splits(self, indices: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return each given node's best split among its row of ``features``, with a gain of -1 if there is none."""


def grow_trees(roots: np.ndarray, rule: SplitRule, finder: SplitFinder) -> np.ndarray:
    """Grow trees from ``roots`` and return all nodes, including the roots, in level order."""
    levels = [roots.copy()]
    while len(indices := finder.open_nodes(levels)):
        splits = empty_splits(len(indices))
        for features in np.hsplit(
            rule.feature_orders(levels[-1][indices]), [rule.n_tried]
        ):
            if features.size and (needs_split := splits["gain"] < 0).any():
                splits[needs_split] = finder.best_splits(
                    indices[needs_split], features[needs_split]
                )
        has_split = splits["gain"] >= 0
        levels.append(
            rule.apply(
                levels[-1], indices[has_split], splits[has_split], sum(map(len, levels))
            )
        )
    return np.concatenate(levels)


class Trees(NamedTuple):
    """Columnar node storage for tree traversal. ``value`` is a node's mean target."""

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray) -> Trees:
        return cls(
            *[nodes[name].copy() for name in cls._fields[:-1]],
            nodes["total"] / nodes["weight"],
        )

    def step(
        self, nodes: np.ndarray, rows: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        feature_values = values.take(rows * values.shape[1] + self.feature.take(nodes))
        goes_right = (feature_values < self.low.take(nodes)) | (
            feature_values > self.high.take(nodes)
        )
        return np.add(self.left.take(nodes), goes_right, dtype=np.int64)

    def root_of(self, node: int) -> int:
        while len(
            parents := np.flatnonzero(
                (self.left >= 0) & ((self.left == node) | (self.left + 1 == node))
            )
        ):
            node = parents[0]
        return int(node)

    def groups(
        self,
        root: int,
        columns: np.ndarray,
        rows: np.ndarray,
        follow_both: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty leaf with the rows that reach it. This is the faster traversal for small trees.

        At nodes flagged in ``follow_both``, all rows go to both children.
        """
        stack = [(root, rows)]
        while stack:
            node, rows = stack.pop()
            if not len(rows):
                continue
            if (left := self.left[node]) < 0:
                yield node, rows
                continue
            if follow_both is not None and follow_both[node]:
                stack += [(left + 1, rows), (left, rows)]
                continue
            feature_values = columns[self.feature[node]].take(rows)
            goes_right = (feature_values < self.low[node]) | (
                feature_values > self.high[node]
            )
            stack += [
                (left + 1, rows.compress(goes_right)),
                (left, rows.compress(~goes_right)),
            ]

    def _ends(self, root: int, values: np.ndarray) -> np.ndarray:
        leaves = np.full(len(values), root)
        rows = np.arange(len(values))
        nodes, flat_values = leaves.copy(), values.ravel()
        while len(rows):
            row_offsets = rows * values.shape[1]
            for _ in range(STEPS_PER_BATCH):
                feature_values = flat_values.take(
                    row_offsets + self.feature.take(nodes, mode="clip"), mode="clip"
                )
                goes_right = feature_values < self.low.take(nodes, mode="clip")
                goes_right |= feature_values > self.high.take(nodes, mode="clip")
                # Children have higher indices than their parent, so the maximum keeps finished rows at their leaf.
                np.maximum(
                    nodes, self.left.take(nodes, mode="clip") + goes_right, out=nodes
                )
            leaves[rows], active = nodes, np.flatnonzero(self.left.take(nodes) >= 0)
            rows = rows.take(active)
            nodes = nodes.take(active)
        return leaves

    def descend(
        self, root: int, values: np.ndarray, contributions: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each row's leaf. ``contributions`` accumulates the change in node mean per row and split feature."""
        if contributions is None:
            return self._ends(root, values)
        leaves = np.full(len(values), root)
        rows = np.arange(len(values))
        nodes = leaves
        while (active := self.left[nodes] >= 0).any():
            rows, parents = rows[active], nodes[active]
            leaves[rows] = nodes = self.step(parents, rows, values)
            contributions[rows, self.feature[parents]] += (
                self.value[nodes] - self.value[parents]
            )
        return leaves
