"""Rows shuffled once per tree are losslessly downcast to reduce shuffle size."""

import numpy as np

from featurekiln.models import forest
from featurekiln.models.forest import Forest, ForestSettings, make_numeric_features
from featurekiln.models.narrow_rows import (
    downcast_rows,
    infer_narrowest_types,
    upcast_rows,
)
from featurekiln.operators.frames import small_frame
from tests.traffic import track_shuffle_bytes


def test_infers_narrowest_lossless_type_per_feature(spark):
    rows = [
        [-128.0, 128.0, 2.0**24 + 1, np.inf, 0.1, 2.0**24 + 1],
        [127.0, -1.0, 0.0, 0.5, 1.0, 0.5],
    ]
    types = infer_narrowest_types(
        small_frame(spark, zip(rows), "values array<double>").repartition(2), 6
    )
    assert (
        types == "bhifdd"
        and upcast_rows(downcast_rows(np.array(rows), types), types).tolist() == rows
    )


def test_large_tree_trains_on_downcast_rows(spark, monkeypatch):
    shuffle_bytes = track_shuffle_bytes(monkeypatch, forest)
    df = spark.range(5000).selectExpr("id", "id % 2 AS odd", "id AS y")
    tree = Forest.fit(
        df,
        ["id"],
        make_numeric_features(["id", "odd"]),
        "y",
        ForestSettings(trees=1, bootstrap=False),
    )
    assert (
        shuffle_bytes == [5000 * (2 + 1 + 12)]
        and tree.nodes.rows.filter("part = 0").count() == 9999
    )
    assert tree.predict(df).filter("prediction != y").isEmpty()
