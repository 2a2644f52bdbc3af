"""Tests that tree growth sorts values of every byte width correctly and stores a node's descendants contiguously."""

import numpy as np

from featurekiln.models.forest import Forest, ForestSettings, make_numeric_features

SINGLE_TREE_SETTINGS = ForestSettings(trees=1, bootstrap=False)


def test_split_thresholds_are_midpoints_for_all_feature_types(spark):
    # The features fit 1-, 2- and 4-byte integers, a float and a double. Each varies in a fifth of the rows.
    scales = [1, 200, 10_000_001, 0.25, 0.1]
    columns = [
        f"IF(id % 5 = {i}, step * {scale}D, -0D) AS x{i}"
        for i, scale in enumerate(scales)
    ]
    df = spark.range(1000).selectExpr(
        "id", "id DIV 5 - 100 AS step", *columns, "hash(id) % 999 - 300 AS y"
    )
    df = df.where("step != 0")
    feature_names = [f"x{i}" for i in range(5)]
    tree = Forest.fit(
        df, ["id"], make_numeric_features(feature_names), "y", SINGLE_TREE_SETTINGS
    )
    splits = tree.nodes.rows.where("left >= 0").toPandas()
    half_steps = 2 * splits.high / np.take(scales, splits.feature)
    assert (
        set(splits.feature) == set(range(5))
        and np.allclose(half_steps, half_steps.round())
        and half_steps.abs().max() < 200
    )
    assert tree.predict(df).where("prediction != y").isEmpty()


def test_subtrees_grow_depth_first(spark):
    df = spark.range(8).selectExpr("id", "id AS y")
    tree = Forest.fit(
        df, ["id"], make_numeric_features(["id"]), "y", SINGLE_TREE_SETTINGS
    )
    means = [
        node.value
        for node in tree.nodes.rows.where("part = 0").orderBy("node").collect()
    ]
    assert means == [3.5, 1.5, 5.5, 0.5, 2.5, 0, 1, 2, 3, 4.5, 6.5, 4, 5, 6, 7]
