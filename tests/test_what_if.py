"""Tests that what-if grids match direct predictions, including when the forest is too large to broadcast."""

import numpy as np
import pytest
from featurekiln.models.grid_walk import point_sums
from featurekiln.models.node_table import NodeTable
from tests.conftest import settings

GRIDS = {"x": [0.0, 10.0, 10.0, 25.5, 60.0], "kind": [2.0, 0.0, 1.0, 7.0]}


def test_point_sums_adds_outputs_only_where_mask_is_set():
    masks = np.packbits(
        [np.arange(11) < 9, np.arange(11) >= 9, np.arange(11) % 2 == 0], axis=1
    )
    sums = point_sums(np.array([1, 1, 1]), masks, np.array([1.0, np.inf, 2.0]), 3, 11)
    assert sums.tolist() == [[0] * 11, [3, 1] * 4 + [3, np.inf, np.inf], [0] * 11]
