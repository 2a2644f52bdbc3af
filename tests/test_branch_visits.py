"""Tests that shuffling rows to a large forest's branches gives the same predictions as broadcasting the forest."""

from dataclasses import replace

import pytest

from featurekiln.models import node_table
from featurekiln.models.forest import (
    Feature,
    Forest,
    ForestSettings,
    make_numeric_features,
)
from featurekiln.models.packed_nodes import unpack_fields, node_runs
from featurekiln.session import MAX_GROUP_ROWS_CONF
from tests.conftest import settings


@pytest.fixture(scope="module")
def rows(spark):
    # The features fit 1-, 2- and 4-byte integers, a float and a double.
    columns = [
        "id % 9 AS kind",
        "id % 999 - 500 AS a",
        "hash(id) AS b",
        "nullif(id % 50, 7) / 4 AS c",
        "id / 7 AS d",
    ]
    return spark.range(4000).selectExpr(
        "id", *columns, "hash(-id) % 99 + 50 * int(kind = 4) AS y"
    )


@pytest.fixture(scope="module")
def forest(rows):
    features = [
        Feature("kind", "kind", True),
        *make_numeric_features(["a", "b", "c", "d"]),
    ]
    return Forest.fit(rows, ["id"], features, "y", ForestSettings(trees=2))


def test_stored_node_runs_are_read_without_python_udfs(forest):
    field_names = ["left", "value"]
    nodes_df = forest.nodes.rows
    expected = nodes_df.where("part = 1").orderBy("node").toPandas()
    assert (
        "Arrow"
        not in node_runs(forest.nodes.stored, field_names)
        ._jdf.queryExecution()
        .toString()
    )
    for source_df in (forest.nodes.stored, nodes_df, nodes_df.repartition(2, "node")):
        runs = (
            node_runs(source_df, field_names)
            .where("part = 1")
            .orderBy("first_node")
            .collect()
        )
        fields = unpack_fields([run.content for run in runs], field_names)
        assert [field.tolist() for field in fields] == [
            expected[name].tolist() for name in field_names
        ]


@pytest.mark.parametrize(
    "group_rows", ["150", "100000"], ids=["several_copies", "several_parcels"]
)
def test_jvm_traversal_matches_broadcast_predictions(
    spark, rows, forest, monkeypatch, group_rows
):
    expected = forest.predict_each(rows).orderBy("id").collect()
    monkeypatch.setattr(node_table, "MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(node_table.NodeTable, "_n_returns", lambda *_: 1)
    large_forest = replace(forest, nodes=replace(forest.nodes))
    with settings(spark, {MAX_GROUP_ROWS_CONF: group_rows}):
        scored_df = large_forest.predict_each(rows)
        assert "branchwalker" in scored_df._jdf.queryExecution().toString().lower()
        assert (
            scored_df.orderBy("id").collect() == expected
            and large_forest.predict(rows.where("id < 0")).isEmpty()
        )
