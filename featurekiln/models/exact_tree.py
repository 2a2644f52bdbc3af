"""Regression trees that evaluate every distinct value as a threshold, whereas ``pyspark.ml`` uses only bin edges.

Each tree level is one aggregation over all its nodes and features. Rows are grouped by distinct feature value, and
running sums over the groups give the count, sum and sum of squares on both sides of every candidate split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    broadcast,
    col,
    count,
    explode,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from featurekiln.functions.arrays import evaluate_once
from featurekiln.functions.metrics import variance
from featurekiln.functions.values import constant
from featurekiln.operators.frames import materialize, small_frame
from featurekiln.operators.ordering import max_group_size, running_sums
from featurekiln.operators.sampling import SEED, sample_without_replacement

# Scores within this relative tolerance of the minimum are tied. Ties go to the earlier feature, then the lower threshold.
TIE_TOLERANCE = 1e-9
# A squared error below this fraction of the node's total is floating-point noise from the sums and is treated as 0.
RELATIVE_NOISE_TOLERANCE = 1e-13
MAX_DEPTH = 16
MAX_SAMPLE_ROWS = 100_000

Criterion = Callable[[Column, Column], Column]


def weighted_deviation(n_rows: Column, squared_error: Column) -> Column:
    """Return the cost of one side of a split as its row count times its population standard deviation."""
    return sqrt(n_rows * squared_error)


def summed_squares(n_rows: Column, squared_error: Column) -> Column:
    """Return the cost of one side of a split as its sum of squared errors."""
    return squared_error


@dataclass(frozen=True)
class Node:
    """A tree node and its split, if any. ``path`` is 'T' followed by 'L' (feature <= threshold) or 'R' per level."""

    path: str
    n_rows: int
    mean_target: float
    mse: float
    feature: str | None = None
    threshold: float | None = None
    score: float | None = None


NODE_SCHEMA = "path string, n_rows bigint, mean_target double, mse double, feature string, threshold double, score double"


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as a list of nodes, with the root first."""

    features: Sequence[str]
    nodes: Sequence[Node]

    def leaf_index(self) -> Column:
        """Return the index in ``nodes`` of the leaf that each row is assigned to."""
        index_by_path = {node.path: idx for idx, node in enumerate(self.nodes)}
        # Both child pointers of a leaf refer to itself, so every row can take the same number of steps.
        rules = constant(
            [
                {
                    "feature": self.features.index(node.feature) if node.feature else 0,
                    "threshold": node.threshold,
                    "left": index_by_path.get(f"{node.path}L", idx),
                    "right": index_by_path.get(f"{node.path}R", idx),
                }
                for idx, node in enumerate(self.nodes)
            ],
            "array<struct<feature: int, threshold: double, left: int, right: int>>",
        )
        steps = array_repeat(lit(0), max(len(node.path) for node in self.nodes) - 1)

        def traverse(values: Column) -> Column:
            def select_child(idx: Column, _: Column) -> Column:
                rule = rules[idx]
                return when(
                    values[rule["feature"]] <= rule["threshold"], rule["left"]
                ).otherwise(rule["right"])

            return aggregate(steps, lit(0), select_child)

        return evaluate_once(_feature_array(self.features), traverse)

    def mean_at(self, index: Column) -> Column:
        return constant([node.mean_target for node in self.nodes], "array<double>")[
            index
        ]

    def prediction(self) -> Column:
        return self.mean_at(self.leaf_index())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return small_frame(spark, map(astuple, self.nodes), NODE_SCHEMA)


def _feature_array(features: Sequence[str]) -> Column:
    return array(*[col(name).cast("double") for name in features])


def _init_tree(df: DataFrame, features: Sequence[str], target: str) -> Tree:
    n_rows, mean, mse = df.agg(count("*"), avg(target), variance(target)).first()
    return Tree(list(features), [Node("T", n_rows, mean, mse)])


def _value_sums(
    df: DataFrame, tree: Tree, target: str, leaves: Sequence[int]
) -> DataFrame:
    """Aggregate target statistics per leaf, feature and value, centred on the leaf mean for numerical stability."""
    assigned_df = df.withColumn("node", explode(array(tree.leaf_index()))).where(
        col("node").isin(list(leaves))
    )
    centred_df = assigned_df.select(
        "node", (col(target) - tree.mean_at(col("node"))).alias("_y"), *tree.features
    )
    long_df = centred_df.select(
        "node",
        "_y",
        posexplode(_feature_array(tree.features)).alias("feature", "threshold"),
    )
    return long_df.groupBy("node", "feature", "threshold").agg(
        count("*").alias("n"),
        F.sum("_y").alias("sum"),
        F.sum(col("_y") * col("_y")).alias("squares"),
    )


def _best_splits(
    sums: DataFrame,
    group_col: str,
    criterion: Criterion,
    min_leaf: int,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Return the lowest-scoring split per 'node' or 'feature', with each side's row count, mean shift and error."""
    cumulative_df = running_sums(
        sums,
        ["node", "feature"],
        ["threshold"],
        ["n", "sum", "squares"],
        max_group_rows,
    )
    left = [col(f"{name}_so_far") for name in ("n", "sum", "squares")]
    right = [
        col(f"{name}_total") - col(f"{name}_so_far") for name in ("n", "sum", "squares")
    ]

    def build_stats(
        side: str, n: Column, total: Column, sum_squares: Column
    ) -> list[Column]:
        error = sum_squares - try_divide(total * total, n)
        error = when(
            error > RELATIVE_NOISE_TOLERANCE * col("squares_total"), error
        ).otherwise(0.0)
        return [
            n.alias(f"n_{side}"),
            try_divide(total, n).alias(f"shift_{side}"),
            error.alias(f"error_{side}"),
        ]

    valid_df = cumulative_df.where((left[0] >= min_leaf) & (right[0] >= min_leaf))
    candidates = valid_df.select(
        "node",
        "feature",
        "threshold",
        *build_stats("left", *left),
        *build_stats("right", *right),
    )
    candidates = candidates.withColumn(
        "score",
        criterion(col("n_left"), col("error_left"))
        + criterion(col("n_right"), col("error_right")),
    )
    # Safe to broadcast: one row per node in the level (bounded by MAX_DEPTH) or per feature (bounded by the schema).
    min_scores = broadcast(
        candidates.groupBy(group_col).agg(F.min("score").alias("_lowest"))
    )
    tied_df = candidates.join(min_scores, group_col).where(
        col("score") <= col("_lowest") * (1 + TIE_TOLERANCE)
    )
    return (
        tied_df.groupBy(group_col)
        .agg(F.min(struct(*candidates.columns)).alias("split"))
        .select("split.*")
    )


def best_split_per_feature(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    min_leaf: int,
    criterion: Criterion = weighted_deviation,
) -> DataFrame:
    """Return ``threshold``, ``score``, ``n_left`` and ``n_right`` for each feature's best split, or nulls if none."""
    tree = _init_tree(df, features, target)
    splits = _best_splits(
        materialize(_value_sums(df, tree, target, [0])), "feature", criterion, min_leaf
    )
    feature_names = small_frame(
        df.sparkSession, enumerate(features), "feature int, name string"
    )
    return feature_names.join(splits, "feature", "left").select(
        col("name").alias("feature"), "threshold", "score", "n_left", "n_right"
    )


def grow_tree(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    max_depth: int,
    min_leaf: int = 1,
    criterion: Criterion = weighted_deviation,
) -> Tree:
    """Grow one tree on all rows. The input should have no nulls and be materialized, as it is scanned once per level."""
    if max_depth > MAX_DEPTH:
        raise ValueError(
            f"A tree over all rows can be at most {MAX_DEPTH} levels deep."
        )
    tree = _init_tree(df, features, target)
    if tree.nodes[0].n_rows == 0:
        return Tree(tree.features, [])
    max_cardinality = max_group_size(_value_sums(df, tree, target, [0]), ["feature"])
    for depth in range(max_depth):
        nodes = list(tree.nodes)
        leaves = [
            idx
            for idx, node in enumerate(nodes)
            if len(node.path) == depth + 1 and node.n_rows >= 2 * min_leaf
        ]
        if not leaves:
            break
        max_group_rows = min(max_cardinality, max(nodes[idx].n_rows for idx in leaves))
        sums = _value_sums(df, tree, target, leaves)
        for split in sorted(
            _best_splits(sums, "node", criterion, min_leaf, max_group_rows).collect()
        ):
            parent = nodes[split.node]
            rule = {
                "feature": features[split.feature],
                "threshold": split.threshold,
                "score": split.score,
            }
            nodes[split.node] = replace(parent, **rule)
            for branch, side in (("L", "left"), ("R", "right")):
                n_rows = split[f"n_{side}"]
                mean = parent.mean_target + split[f"shift_{side}"]
                nodes.append(
                    Node(
                        parent.path + branch,
                        n_rows,
                        mean,
                        split[f"error_{side}"] / n_rows,
                    )
                )
        tree = Tree(tree.features, nodes)
    return tree


def _find_sample_split(
    x: np.ndarray, y: np.ndarray, min_leaf: int
) -> tuple[int, float, float] | None:
    """Return the feature, threshold and weighted-deviation score of an in-memory sample's best split, or None."""
    if len(y) < 2 * min_leaf:
        return None
    order = np.argsort(x.T, axis=1)
    values = np.take_along_axis(x.T, order, axis=1)
    centred = (y - y.mean())[order]
    sizes = np.arange(1, len(y))

    def compute_costs(targets: np.ndarray) -> np.ndarray:
        errors = (
            np.cumsum(targets**2, axis=1)[:, :-1]
            - np.cumsum(targets, axis=1)[:, :-1] ** 2 / sizes
        )
        return np.sqrt(
            sizes
            * np.where(
                errors > RELATIVE_NOISE_TOLERANCE * (centred[0] ** 2).sum(), errors, 0.0
            )
        )

    is_valid = (values[:, :-1] < values[:, 1:]) & (
        np.minimum(sizes, sizes[::-1]) >= min_leaf
    )
    if not is_valid.any():
        return None
    scores = np.where(
        is_valid,
        compute_costs(centred) + compute_costs(centred[:, ::-1])[:, ::-1],
        np.inf,
    )
    feature, split_idx = np.argwhere(scores <= scores.min() * (1 + TIE_TOLERANCE))[0]
    return feature, values[feature, split_idx], scores[feature, split_idx]


def grow_sampled_trees(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    trees: int,
    sample_rows: int,
    min_leaf: int = 1,
    seed: int = SEED,
) -> list[Tree]:
    """Grow trees to full depth, each on its own sample drawn without replacement.

    Spark draws the samples from the whole table. Samples have a small, fixed size, so each tree is grown within a
    single task, which avoids running a Spark job per level.
    """
    if sample_rows > MAX_SAMPLE_ROWS:
        raise ValueError(
            f"A sample holds at most {MAX_SAMPLE_ROWS} rows; use grow_tree or a Forest for more."
        )
    features = list(features)

    def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(list(keys))
        stack = [
            ("T", sample[features].to_numpy(float), sample[target].to_numpy(float))
        ]
        nodes = []
        while stack:
            path, x, y = stack.pop()
            node = Node(path, len(y), y.mean(), y.var())
            if split := _find_sample_split(x, y, min_leaf):
                feature, threshold, score = split
                node = replace(
                    node, feature=features[feature], threshold=threshold, score=score
                )
                left_mask = x[:, feature] <= threshold
                stack += [
                    (f"{path}L", x[left_mask], y[left_mask]),
                    (f"{path}R", x[~left_mask], y[~left_mask]),
                ]
            nodes.append(vars(node))
        return pd.DataFrame(nodes).assign(bag=sample["bag"].iloc[0])

    input_df = df.select(*dict.fromkeys([*keys, *features, target]))
    samples = sample_without_replacement(input_df, keys, sample_rows, trees, seed=seed)
    node_rows = sorted(
        samples.groupBy("bag")
        .applyInPandas(fit_tree, f"bag int, {NODE_SCHEMA}")
        .collect()
    )
    if not node_rows:
        raise ValueError("There are no rows to train on.")
    return [
        Tree(features, [Node(*row[1:]) for row in node_rows if row.bag == bag])
        for bag in range(trees)
    ]
