"""Forest training matches a recursive reference, wherever it switches from level-wise to single-task growth."""

import math
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from featurekiln.functions.hashing import hash64
from featurekiln.models import level_search, node_table
from featurekiln.models.bags import bootstrap_draws, exact_draws
from featurekiln.models.forest import Feature, Forest, ForestSettings
from featurekiln.session import MAX_GROUP_ROWS_CONF
from tests.comparison import assert_same_rows
from tests.conftest import settings

FEATURES = [
    Feature("x", "x"),
    Feature("coarse", "x"),
    Feature("kind", "kind", True),
    Feature("flat", "flat"),
]
DEEP_FOREST_SETTINGS = ForestSettings(trees=5, min_leaf=2, feature_share=0.5)


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(0)
    x = rng.normal(size=300)
    coarse = rng.integers(12, size=300).astype(float)
    kind = rng.integers(9, size=300)
    y = np.where(
        x > 1, 3.0, x + coarse / 6 + 2 * (kind == 4) + rng.normal(scale=0.3, size=300)
    )
    x[::29], coarse[::31], coarse[1::37] = np.nan, np.inf, -np.inf
    return pd.DataFrame(
        {"id": range(300), "x": x, "coarse": coarse, "kind": kind, "flat": 1.0, "y": y}
    )


@pytest.fixture(scope="module")
def examples(spark, table):
    return spark.createDataFrame(table).coalesce(2)


@pytest.fixture(scope="module")
def forest(examples):
    return Forest.fit(examples, ["id"], FEATURES, "y", DEEP_FOREST_SETTINGS)


def reference_tree_predictions(
    values: np.ndarray,
    targets: list[int],
    draws: list[int],
    rows: list[int],
    node_seed: np.ndarray,
) -> dict:
    """Return each row's prediction using an exhaustive split search with exact rational arithmetic."""
    in_bag_rows = [row for row in rows if draws[row]]

    def weighted_mean(subset: list[int]) -> Fraction:
        return Fraction(
            sum(draws[row] * targets[row] for row in subset),
            sum(draws[row] for row in subset),
        )

    def squared_error(subset: list[int]) -> Fraction:
        return sum(draws[row] * targets[row] ** 2 for row in subset) - weighted_mean(
            subset
        ) ** 2 * sum(draws[row] for row in subset)

    splits = []
    for feature_rank, feature in enumerate(
        np.argsort(hash64(node_seed, range(len(FEATURES))))
        if squared_error(in_bag_rows)
        else []
    ):
        if feature_rank == len(FEATURES) // 2 and splits:
            break
        column = values[:, feature]
        distinct_values = sorted(set(values[in_bag_rows, feature]))
        for value, next_value in zip(distinct_values, [*distinct_values[1:], math.inf]):
            threshold = (
                (value + next_value) / 2
                if math.isfinite(value) and math.isfinite(next_value)
                else value
            )
            goes_left = (
                column == value
                if FEATURES[feature].is_category
                else column <= threshold
            )
            children = [
                [row for row in in_bag_rows if goes_left[row] == is_left]
                for is_left in (True, False)
            ]
            if min(map(len, children)) >= DEEP_FOREST_SETTINGS.min_leaf:
                splits.append(
                    (sum(map(squared_error, children)), feature_rank, value, goes_left)
                )
    if not splits:
        return dict.fromkeys(
            rows, float(weighted_mean(in_bag_rows)) * DEEP_FOREST_SETTINGS.target_unit
        )
    goes_left = min(splits, key=lambda split: split[:3])[3]
    left = reference_tree_predictions(
        values,
        targets,
        draws,
        [row for row in rows if goes_left[row]],
        hash64(node_seed, -1),
    )
    return left | reference_tree_predictions(
        values,
        targets,
        draws,
        [row for row in rows if not goes_left[row]],
        hash64(node_seed, -2),
    )


def test_tree_and_out_of_bag_predictions_match_recursive_reference(
    table, examples, forest
):
    scored = forest.predict_out_of_bag(examples).toPandas().sort_values("id")
    values = table[[feature.name for feature in FEATURES]].fillna(np.inf).to_numpy()
    draws = np.stack(scored.draws)
    targets = [round(y / DEEP_FOREST_SETTINGS.target_unit) for y in table.y]
    rows = list(range(300))
    tree_predictions = [
        reference_tree_predictions(
            values, targets, bag.tolist(), rows, hash64(DEEP_FOREST_SETTINGS.seed, tree)
        )
        for tree, bag in enumerate(draws.T)
    ]
    expected = pd.DataFrame(tree_predictions).T.sort_index()
    assert np.stack(scored.tree_predictions) == pytest.approx(
        expected.to_numpy(), abs=1e-12
    )
    assert scored.oob_prediction.tolist() == pytest.approx(
        expected.where(draws == 0).mean(axis=1), nan_ok=True
    )


def describe_nodes(forest: Forest) -> list:
    """Return the sorted nodes, excluding duplicate subtree roots and storage-specific IDs."""
    nodes = forest.nodes.rows.toPandas()
    is_subtree_root = (nodes.part == node_table.TOP_TREE_PART) & nodes.node.isin(
        nodes.part
    )
    return sorted(
        nodes[~is_subtree_root]
        .drop(columns=["part", "node", "left"])
        .itertuples(index=False)
    )


def test_model_is_independent_of_single_task_threshold(
    spark, examples, forest, monkeypatch
):
    passes = []
    original_aggregate = level_search.LevelSplitFinder._aggregate
    monkeypatch.setattr(level_search, "RANGES", 8)
    monkeypatch.setattr(
        level_search.LevelSplitFinder,
        "_aggregate",
        lambda finder, plan: passes.append(plan) or original_aggregate(finder, plan),
    )
    with settings(spark, {MAX_GROUP_ROWS_CONF: "12"}):
        level_wise_forest = Forest.fit(
            examples.repartition(3), ["id"], FEATURES, "y", DEEP_FOREST_SETTINGS
        )
        assert describe_nodes(level_wise_forest) == describe_nodes(forest)
        depth = (
            level_wise_forest.nodes.rows.where("part = -1")
            .agg(F.max("depth"))
            .first()[0]
        )
        assert (
            2 <= depth <= sum(plan.grain == 0 for plan in passes) <= 2 * depth
            and len(passes[0].trees) == DEEP_FOREST_SETTINGS.trees
        )

        expected = forest.predict_each(forest.explain(examples)).toArrow()
        monkeypatch.setattr(node_table, "MAX_BROADCAST_NODES", 0)
        assert_same_rows(
            level_wise_forest.predict_each(level_wise_forest.explain(examples)).select(
                expected.schema.names
            ),
            expected,
        )


@pytest.mark.parametrize("signal", [1, 0], ids=["signal", "noise"])
def test_bounds_prune_most_ranges_and_preserve_best_split(spark, monkeypatch, signal):
    columns = [
        "hash(id) / 2e9 AS a",
        "hash(-id) / 2e9 AS b",
        f"{signal} * a + xxhash64(id) / 4e18 AS y",
    ]
    df = spark.range(300_000).selectExpr("id", *columns)
    features = [Feature("a", "a"), Feature("b", "b")]
    stump_settings = ForestSettings(trees=3, max_depth=1)
    single_task_forest = Forest.fit(df, ["id"], features, "y", stump_settings)
    row_counts = []
    original_aggregate = level_search.LevelSplitFinder._aggregate

    def aggregate_spy(finder, plan):
        row_counts.append((histogram_df := original_aggregate(finder, plan)).count())
        return histogram_df

    monkeypatch.setattr(level_search.LevelSplitFinder, "_aggregate", aggregate_spy)
    with settings(spark, {MAX_GROUP_ROWS_CONF: "30000"}):
        assert describe_nodes(
            Forest.fit(df, ["id"], features, "y", stump_settings)
        ) == describe_nodes(single_task_forest)
    assert len(row_counts) == 3 - signal and sum(row_counts) < 0.15 * 3 * 2 * 190_000


def test_zero_gain_split_is_allowed(spark):
    df = spark.range(4).selectExpr(
        "id", "id % 2 AS x", "id div 2 AS coarse", "int(x = coarse) AS y"
    )
    tree = Forest.fit(
        df,
        ["id"],
        FEATURES[:2],
        "y",
        ForestSettings(trees=1, feature_share=0.5, bootstrap=False),
    )
    assert [row.prediction for row in tree.predict(df).orderBy("id").collect()] == [
        1,
        0,
        0,
        1,
    ]


def test_sample_rows_controls_draws_per_tree(examples):
    sampled_forest = Forest.fit(
        examples,
        ["id"],
        FEATURES,
        "y",
        replace(DEEP_FOREST_SETTINGS, trees=50, max_depth=0, sample_rows=60),
    )
    assert sampled_forest.nodes.rows.agg(avg("weight")).first()[0] == pytest.approx(
        60, abs=4
    )


def test_fit_rejects_invalid_targets(examples):
    with pytest.raises(ValueError, match="no rows"):
        Forest.fit(
            examples.withColumn("y", lit(math.nan)),
            ["id"],
            FEATURES,
            "y",
            DEEP_FOREST_SETTINGS,
        )
    with pytest.raises(ValueError, match="target_unit"):
        Forest.fit(
            examples.withColumn("y", lit(1e10)),
            ["id"],
            FEATURES,
            "y",
            DEEP_FOREST_SETTINGS,
        )


@pytest.mark.parametrize("rate", [1, 0.1, 50])
def test_bootstrap_draws_follow_poisson_distribution(spark, rate):
    draws = np.stack(
        spark.range(100_000)
        .select(bootstrap_draws(["id"], [0, 1], rate))
        .toPandas()
        .iloc[:, 0]
    )
    assert (draws.mean(), draws.var()) == pytest.approx((rate, rate), rel=0.02)
    assert ((draws == 0).mean(), np.corrcoef(draws.T)[0, 1]) == pytest.approx(
        (math.exp(-rate), 0), abs=0.02
    )


def test_exact_draws_sum_to_sample_size_and_are_uniform_for_any_partitioning(spark):
    def collect_draws(num_partitions: int) -> np.ndarray:
        df = (
            spark.range(5100)
            .repartition(num_partitions)
            .withColumn("draws", exact_draws("id", 5000, 2500, 200))
        )
        return np.stack(df.toPandas().sort_values("id").draws)

    draws = collect_draws(1)
    assert (
        (draws == collect_draws(4)).all()
        and (draws.sum(axis=0) == 2500).all()
        and not draws[5000:].any()
    )
    assert draws[:5000].reshape(10, -1).mean(axis=1) == pytest.approx(0.5, abs=0.01)
    assert (draws[:5000] == 0).mean() == pytest.approx(math.exp(-0.5), abs=0.01)
