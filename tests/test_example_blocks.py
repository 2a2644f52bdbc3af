"""Tests that split search over packed blocks for large nodes matches single-task split search."""

import numpy as np

from featurekiln.models import example_blocks
from featurekiln.models.example_blocks import Examples, pack_example_blocks
from featurekiln.models.forest import Feature, Forest, ForestSettings
from featurekiln.session import MAX_GROUP_ROWS_CONF
from tests.conftest import settings
from tests.test_forest_growth import describe_nodes


def test_blocks_use_narrow_dtypes_and_round_trip(spark):
    columns = [
        "array(id % 3 / 7, double(-id)) AS values",
        "id - 9 AS target",
        "array(1, int(id % 129)) AS draws",
    ]
    packed = pack_example_blocks(
        spark.range(0, 1000, 1, 1).selectExpr(*columns)
    ).toArrow()
    ids = np.arange(1000)
    (block,) = Examples.within(packed.to_batches())
    assert [codes.itemsize for codes in block.codes] == [1, 2] and (
        block.targets == ids - 9
    ).all()
    assert (block.columns() == [ids % 3 / 7, -ids]).all() and (
        block.bags == [np.ones(1000), ids % 129]
    ).all()


def test_indicator_features_are_encoded_without_hashing(monkeypatch):
    def encode(*values: float) -> list[list]:
        return [
            part.tolist()
            for part in example_blocks._dictionary_encode(np.array(values, float))
        ]

    assert encode(1, 1) == [[1], [0, 0]] and encode(1, np.inf, 0) == [
        [0, 1, np.inf],
        [1, 2, 0],
    ]
    monkeypatch.setattr(example_blocks, "pa", None)
    assert encode(1, 0, 1) == [[0, 1], [1, 0, 1]]


def test_blocks_with_different_dictionaries_produce_same_forest(spark, monkeypatch):
    edge_case_expr = "CASE id % 11 WHEN 0 THEN double('-inf') WHEN 1 THEN NULL WHEN 2 THEN -0D ELSE (id - 900) / 7 END AS x"
    df = spark.range(2000).selectExpr(
        "id", edge_case_expr, "id % 400 AS kind", "id / 99 + 500 * int(kind = 301) AS y"
    )
    features = [Feature("x", "x"), Feature("kind", "kind", True)]
    oversampling_settings = ForestSettings(trees=3, max_depth=2, sample_rows=400_000)
    expected_forest = Forest.fit(df, ["id"], features, "y", oversampling_settings)
    monkeypatch.setattr(example_blocks, "BLOCK_BYTES", 1)
    with settings(
        spark,
        {
            MAX_GROUP_ROWS_CONF: "20",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "150",
        },
    ):
        assert describe_nodes(
            Forest.fit(df, ["id"], features, "y", oversampling_settings)
        ) == describe_nodes(expected_forest)
