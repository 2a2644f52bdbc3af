"""Tree traversal that evaluates a row at many grid points in one pass.

The set of grid points that reach a node does not depend on the row. Each row therefore traverses the tree once, follows
both children wherever a split separates the points, and reaches a few leaves that together partition the grid.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from featurekiln.models.tree_growth import Trees

ROWS_PER_BATCH = 2**13


class Grid(NamedTuple):
    """A grid of feature values. Each row of ``points`` has one value per feature index in ``features``."""

    features: Sequence[int]
    points: np.ndarray


class GridTraversal(NamedTuple):
    """``masks`` holds a bitmask of the points reaching each node. ``forks`` flags nodes that send points both ways."""

    trees: Trees
    masks: np.ndarray
    forks: np.ndarray

    @classmethod
    def of(
        cls, trees: Trees, n_roots: int, grid: Grid, root_mask: np.ndarray | None = None
    ) -> GridTraversal:
        root_mask = (
            np.packbits(np.ones(len(grid.points), bool))
            if root_mask is None
            else root_mask
        )
        masks = np.zeros((len(trees.left), len(root_mask)), np.uint8)
        nodes = np.arange(n_roots)
        masks[nodes] = root_mask
        low = trees.low.copy()
        high = trees.high.copy()
        forks = np.zeros(len(masks), bool)
        while len(nodes := nodes[trees.left[nodes] >= 0]):
            children = trees.left[nodes]
            masks[children] = masks[children + 1] = masks[nodes]
            for feature, values in zip(grid.features, grid.points.T):
                split_nodes = nodes[trees.feature[nodes] == feature]
                in_range = np.packbits(
                    (low[split_nodes, None] <= values)
                    & (values <= high[split_nodes, None]),
                    axis=1,
                )
                masks[trees.left[split_nodes]] &= in_range
                masks[trees.left[split_nodes] + 1] &= ~in_range
                has_left, has_right = (
                    masks[trees.left[split_nodes] + side].any(axis=1) for side in (0, 1)
                )
                # Make the range unbounded or empty so that the row's actual feature value is ignored.
                high[split_nodes] = np.where(has_left, np.inf, -np.inf)
                low[split_nodes], forks[split_nodes] = (
                    -high[split_nodes],
                    has_left & has_right,
                )
            nodes = np.append(children, children + 1)
        return cls(trees._replace(low=low, high=high), masks, forks)

    def ends(
        self, root: int, values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per batch of rows, all (row, terminal node) index pairs reached for any grid point."""
        for start in range(0, len(values), ROWS_PER_BATCH):
            rows = np.arange(start, min(start + ROWS_PER_BATCH, len(values)))
            leaf_pairs = []
            nodes = np.full(len(rows), root)
            while len(rows):
                if (is_leaf := self.trees.left.take(nodes) < 0).any():
                    finished = np.flatnonzero(is_leaf)
                    active = np.flatnonzero(~is_leaf)
                    leaf_pairs.append((rows.take(finished), nodes.take(finished)))
                    rows = rows.take(active)
                    nodes = nodes.take(active)
                fork_idx = np.flatnonzero(self.forks.take(nodes))
                nodes = self.trees.step(nodes, rows, values)
                if len(fork_idx):
                    rows = np.append(rows, rows.take(fork_idx))
                    nodes = np.append(nodes, nodes.take(fork_idx) + 1)
            yield tuple(map(np.concatenate, zip(*leaf_pairs)))

    def count_ends(self, root: int, values: np.ndarray, counts: np.ndarray) -> None:
        for _, nodes in self.ends(root, values):
            np.add.at(counts, nodes, 1)

    def totals(self, counts: np.ndarray, n_points: int) -> np.ndarray:
        """Sum the outputs for each grid point, given the row count of each terminal node."""
        nodes = np.flatnonzero(counts)
        outputs = counts[nodes] * self.trees.value[nodes]
        return point_sums(
            np.zeros_like(nodes), self.masks[nodes], outputs, 1, n_points
        )[0]


def point_sums(
    rows: np.ndarray, masks: np.ndarray, outputs: np.ndarray, n_rows: int, n_points: int
) -> np.ndarray:
    """For each row and grid point, sum the row's outputs whose bitmask includes that point."""
    set_bits = np.flatnonzero(np.unpackbits(masks.ravel()).view(bool))
    output_idx, point_idx = np.divmod(set_bits, 8 * masks.shape[1])
    flat_idx = rows.take(output_idx) * n_points + point_idx
    return np.bincount(flat_idx, outputs.take(output_idx), n_rows * n_points).reshape(
        n_rows, n_points
    )
