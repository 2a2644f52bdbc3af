"""Nearest-neighbour search on a large table uses a few large buckets without losing recall."""

import numpy as np
import pyarrow as pa
import pytest

from featurekiln.operators import neighbours
from featurekiln.operators.matrices import normalize_rows


@pytest.mark.parametrize("small_gain, circles_meet", [(0.15, False), (1.0, True)])
def test_neighbourhood_refinement_runs_only_when_bucket_gain_is_low(
    spark, monkeypatch, small_gain, circles_meet
):
    refinement_calls = []
    original_fn = neighbours._changed_circles
    monkeypatch.setattr(
        neighbours,
        "_changed_circles",
        lambda graph: refinement_calls.append(graph) or original_fn(graph),
    )
    for name, value in {
        "GROUP_SIZE": 8,
        "FEW_BUCKETS": 4,
        "SCORES_AT_ONCE": 2000,
        "SMALL_GAIN": small_gain,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    x = normalize_rows(np.random.default_rng(0).normal(size=(300, 32)))
    vectors = spark.createDataFrame(pa.table({"id": range(300), "x": list(x)}))
    pairs = neighbours.search_neighbours(vectors, "id", "x", 32).neighbours.toPandas()
    assert pairs.cosine.to_numpy() == pytest.approx(
        np.vecdot(x[pairs.id], x[pairs.neighbour_id])
    )
    assert (
        pairs.cosine >= np.sort(x @ x.T, axis=1)[pairs.id, -11] - 1e-9
    ).sum() >= 0.92 * 3000
    assert (
        bool(refinement_calls) == circles_meet
        and not pairs.duplicated(["id", "neighbour_id"]).any()
    )
