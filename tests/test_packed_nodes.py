"""Forests are saved in a packed format, and the one-row-per-node format still loads."""

from featurekiln.models import node_table
from featurekiln.models.forest import Forest, ForestSettings, make_numeric_features
from featurekiln.models.node_table import NodeTable
from featurekiln.sources.runs import Run


def test_packed_and_unpacked_nodes_load_as_same_forest(spark, output_dir, monkeypatch):
    df = spark.range(3000).selectExpr("id", "0 AS flat", "hash(id) AS y")
    run = Run.start(spark, output_dir)
    settings = ForestSettings(trees=1, bootstrap=False, target_unit=1.0)
    forest = Forest.fit(
        df, ["id"], make_numeric_features(["flat", "id"]), "y", settings
    )
    forest.save(run, "packed")
    Forest(NodeTable(forest.nodes.rows, 1, 2), forest.features, settings).save(
        run, "single"
    )
    assert [run.load(name).count() for name in ("packed", "single")] == [25, 6000]
    for name, max_nodes in [
        ("packed", 6000),
        ("packed", 0),
        ("single", 6000),
        ("single", 0),
    ]:
        monkeypatch.setattr(node_table, "MAX_BROADCAST_NODES", max_nodes)
        loaded = Forest.load(run, name)
        assert loaded.predict(df).filter("prediction = y").count() == 3000
        assert loaded.importances() == {"flat": 0, "id": 1}
