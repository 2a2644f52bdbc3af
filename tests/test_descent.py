"""Tests that tree traversal reaches the same leaves regardless of the number of steps per iteration."""

import numpy as np

from featurekiln.models.tree_growth import LEAF, Trees


def test_finished_rows_stay_at_leaves_while_traversal_continues(monkeypatch):
    # A right-skewed tree in which value k reaches the leaf at node 2k + 1.
    nodes = np.arange(23)
    left = np.where((nodes % 2 == 0) & (nodes < 22), nodes + 1, LEAF)
    tree = Trees(np.ones(23, np.int32), nodes / 2, nodes / 2, left, nodes * 1.0)
    values = np.column_stack([np.zeros(13), [*range(11), -np.inf, np.inf]])
    expected = tree.descend(0, values, np.zeros(values.shape)).tolist()
    mask_sizes, flatnonzero = [], np.flatnonzero
    monkeypatch.setattr(
        np,
        "flatnonzero",
        lambda mask: mask_sizes.append(len(mask)) or flatnonzero(mask),
    )
    assert tree.descend(0, values).tolist() == expected == [
        *range(1, 22, 2),
        22,
        22,
    ] and mask_sizes == [13, 9, 5]
    assert tree.descend(1, values).tolist() == [1] * 13 and not len(
        tree.descend(0, values[:0])
    )
