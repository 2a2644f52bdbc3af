"""Level-wise search finds exact splits for large nodes in few passes and materializes little data."""

import pytest

from featurekiln.models import level_search
from featurekiln.models.forest import Forest, ForestSettings, make_numeric_features
from featurekiln.session import MAX_GROUP_ROWS_CONF
from tests.conftest import settings
from tests.test_forest_growth import describe_nodes


@pytest.fixture
def stored(monkeypatch) -> list:
    """Record every DataFrame that the split search materializes."""
    materialized_dfs = []
    original_materialize = level_search.materialize
    monkeypatch.setattr(
        level_search,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    return materialized_dfs


def fit_and_compare_strategies(df, forest_settings: ForestSettings) -> Forest:
    single_task_forest = Forest.fit(
        df, ["id"], make_numeric_features(["a", "b"]), "y", forest_settings
    )
    with settings(df.sparkSession, {MAX_GROUP_ROWS_CONF: "1000"}):
        level_wise_forest = Forest.fit(
            df, ["id"], single_task_forest.features, "y", forest_settings
        )
    assert describe_nodes(level_wise_forest) == describe_nodes(single_task_forest)
    return level_wise_forest


def test_only_candidate_ranges_and_best_splits_are_materialized(spark, stored):
    df = spark.range(20_000).selectExpr(
        "id", "hash(id) / 2e9 AS a", "hash(-id) AS b", "a + xxhash64(id) / 9e19 AS y"
    )
    fit_and_compare_strategies(df, ForestSettings(trees=2, max_depth=1))
    assert stored and max(materialized_df.count() for materialized_df in stored) <= 16


def test_large_low_cardinality_range_is_resolved_in_one_step(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(level_search, "RANGES", 2)
    df = spark.range(20_000).selectExpr(
        "id", "id % 40 AS a", "id % 7 AS b", "int(a > 33) AS y"
    )
    fit_and_compare_strategies(df, ForestSettings(trees=1, max_depth=1))
    assert len(stored) == 2


@pytest.mark.parametrize("n_marked", [300, 19_700])
def test_pure_nodes_skip_split_search_and_subtree_tasks(spark, monkeypatch, n_marked):
    search_calls = []
    original_search = level_search.LevelSplitFinder._search
    monkeypatch.setattr(
        level_search.LevelSplitFinder,
        "_search",
        lambda *args: search_calls.append(1) or original_search(*args),
    )
    df = spark.range(20_000).selectExpr(
        "id", "id DIV 100 AS a", "id % 7 AS b", f"id < {n_marked} AS y"
    )
    forest = fit_and_compare_strategies(df, ForestSettings(trees=2))
    assert len(search_calls) == 1 and forest.nodes.stored.where("part >= 0").isEmpty()


def test_unbalanced_splits_fall_back_to_single_task(spark):
    # Each split isolates the row with the largest remaining target.
    df = spark.range(8000).selectExpr(
        "id", "id AS a", "0 AS b", "IF(id < 12, pow(4, 12 - id), 0) AS y"
    )
    nodes = fit_and_compare_strategies(
        df, ForestSettings(trees=1, bootstrap=False)
    ).nodes.rows.toPandas()
    assert nodes.depth.max() == 12 and nodes.depth[nodes.part < 0].max() == 3
