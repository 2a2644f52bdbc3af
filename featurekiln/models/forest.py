"""Random forests with exact splits, a bootstrap sample per tree, and unlimited depth.

All trees are trained together. While nodes are too large for one task, each level is split using full-table
aggregations, so the number of passes scales with that depth rather than the number of trees. Rows are then partitioned
by splittable node, and each subtree is completed in its own task. Both phases use the same split rule, so the model is
independent of the switchover point, the table's partitioning and the cluster size.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    inline,
    least,
    lit,
    rint,
    sequence,
    size,
    transform,
    try_divide,
    try_sum,
)

from featurekiln.functions.arrays import total
from featurekiln.functions.hashing import hash64
from featurekiln.functions.jvm import register_java_udf
from featurekiln.functions.values import finite_or_null, is_finite, shuffle_key
from featurekiln.models.bags import bootstrap_draws, poisson_counts
from featurekiln.models.example_blocks import Examples, pack_example_blocks
from featurekiln.models.grid_walk import Grid
from featurekiln.models.level_search import LevelSplitFinder
from featurekiln.models.narrow_rows import downcast_rows, infer_narrowest_block_types
from featurekiln.models.node_table import TOP_TREE_PART, NodeTable
from featurekiln.models.packed_nodes import PACKED_RUN_SCHEMA, pack_nodes
from featurekiln.models.tree_growth import (
    LEAF,
    MAX_TASK_ROWS,
    NODE_DTYPE,
    SUM_FIELDS,
    SplitRule,
    Trees,
    grow_trees,
)
from featurekiln.operators.frames import cached, materialize
from featurekiln.operators.parcels import (
    MESSAGE_SCHEMA,
    deliver,
    pack,
    to_records,
    concat_payloads,
)
from featurekiln.operators.sampling import SEED
from featurekiln.session import get_max_group_rows
from featurekiln.sources.runs import Run

# Packed rows are compact, so a task can grow a subtree from this many times the usual row limit per group.
GROUPS_PER_BRANCH = 5


@dataclass(frozen=True)
class Feature:
    """A numeric input column and the source column it is derived from. Categorical codes are unordered."""

    name: str
    source: str
    is_category: bool = False


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Without ``max_depth``, nodes are split until they are pure or have too few rows.

    With ``bootstrap``, each tree samples ``sample_rows`` rows on average, defaulting to the row count. ``min_leaf``
    counts distinct rows. Targets are rounded to integer multiples of ``target_unit``.
    """

    trees: int = 40
    min_leaf: int = 1
    feature_share: float = 1.0
    max_depth: int | None = None
    sample_rows: int | None = None
    bootstrap: bool = True
    target_unit: float = 2.0**-24
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            min(
                self.trees,
                self.min_leaf,
                1 if self.sample_rows is None else self.sample_rows,
            )
            < 1
        ):
            raise ValueError(
                "The numbers of trees, of rows per leaf and of rows per sample must be at least 1."
            )

    def rule(self, features: Sequence[Feature]) -> SplitRule:
        is_category = np.array([feature.is_category for feature in features])
        return SplitRule(
            is_category,
            max(1, int(self.feature_share * len(features))),
            self.min_leaf,
            self.max_depth,
        )


def make_numeric_features(names: Sequence[str]) -> list[Feature]:
    return [Feature(name, name) for name in names]


def get_source_columns(features: Sequence[Feature]) -> list[str]:
    return list(dict.fromkeys(feature.source for feature in features))


def _feature_array(
    features: Sequence[Feature], overrides: Mapping[str, Column] | None = None
) -> Column:
    values = [
        (overrides or {}).get(feature.name, col(feature.name)) for feature in features
    ]
    # Map null and NaN to infinity: ``least`` skips nulls, and Spark orders NaN above infinity.
    return array(*[least(value.cast("double"), lit(math.inf)) for value in values])


def _init_roots(examples: DataFrame, settings: ForestSettings) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for targets, bags, *_ in Examples.within(batches):
            sums = [
                (
                    (bag > 0).sum(),
                    bag.sum(),
                    (targets * bag).sum(),
                    (np.fabs(targets) * bag).sum(),
                )
                for bag in bags
            ]
            yield pa.record_batch(
                [np.arange(settings.trees), *map(np.array, zip(*sums))],
                ["tree", *SUM_FIELDS, "size"],
            )

    partials = examples.mapInArrow(
        compute_partial_sums,
        "tree bigint, n_rows bigint, weight bigint, total bigint, size double",
    )
    totals = (
        partials.groupBy("tree")
        .agg(*[try_sum(name).alias(name) for name in (*SUM_FIELDS, "size")])
        .toArrow()
    )
    if not len(totals):
        raise ValueError("There are no rows to train on.")
    if totals["size"].to_numpy().max() >= 2**62:
        raise ValueError(
            "The targets add up to too many units; choose a larger target_unit or a sample size."
        )
    roots = np.zeros(settings.trees, NODE_DTYPE)
    tree_ids = np.arange(settings.trees)
    roots["tree"], roots["key"], roots["left"] = (
        tree_ids,
        hash64(settings.seed, tree_ids),
        LEAF,
    )
    for name in SUM_FIELDS:
        roots[name][totals["tree"].to_numpy()] = totals[name].to_numpy()
    return roots


def _get_target_range(examples: DataFrame) -> tuple[int, int]:
    return tuple(examples.agg(F.min("lowest"), F.max("highest")).first())


@contextmanager
def _bag_examples(
    rows: DataFrame,
    columns: Sequence[Column],
    keys: Sequence[str],
    settings: ForestSettings,
    given: Column | None,
) -> Iterator[tuple[DataFrame, Column, np.ndarray]]:
    """Yield the cached examples, their sample counts and the root nodes. Empty bootstrap samples are resampled."""
    if given is None and not settings.bootstrap:
        given = array_repeat(lit(1), settings.trees)
    rate = (
        settings.sample_rows / max(rows.count(), 1)
        if settings.sample_rows and given is None
        else 1.0
    )
    bag_ids, unused_ids = range(settings.trees), count(settings.trees)
    while True:
        sample_counts = (
            bootstrap_draws(keys, bag_ids, rate, settings.seed)
            if given is None
            else given
        )
        sampling_input = shuffle_key(settings.seed, *keys) if given is None else given
        sampler = (
            partial(poisson_counts, bags=bag_ids, rate=rate) if given is None else None
        )
        with cached(
            pack_example_blocks(
                rows.select(*columns, sampling_input.alias("draws")), sampler
            )
        ) as examples:
            roots = _init_roots(examples, settings)
            if roots["n_rows"].all():
                yield examples, sample_counts, roots
                return
        if given is not None:
            raise ValueError("Every tree must draw at least one row.")
        bag_ids = [
            bag_id if n_rows else next(unused_ids)
            for bag_id, n_rows in zip(bag_ids, roots["n_rows"])
        ]


def _grow_subtrees(
    examples: DataFrame,
    top_nodes: np.ndarray,
    root_ids: np.ndarray,
    rule: SplitRule,
    target_unit: float,
) -> DataFrame:
    """Partition the rows across the top-level nodes listed in ``root_ids`` and grow a subtree from each."""
    # Addresses are assigned to tasks round-robin, so sorting by size roughly balances the rows per task.
    root_ids = root_ids[np.argsort(-top_nodes["n_rows"][root_ids], kind="stable")]
    spark = examples.sparkSession
    addresses = np.full(len(top_nodes), -1)
    addresses[root_ids] = np.arange(len(root_ids))
    broadcast = spark.sparkContext.broadcast(
        (tuple(Trees.of(top_nodes)), addresses, root_ids, top_nodes[root_ids])
    )
    types = infer_narrowest_block_types(examples, len(rule.is_category))

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = Trees(*broadcast.value[0])
        address_by_node = broadcast.value[1]
        for block in Examples.within(batches):
            columns = block.columns()
            weights = np.zeros(len(block.targets), np.int32)
            rows = to_records(
                values=downcast_rows(columns.T, types),
                target=block.targets,
                weight=weights,
            )
            for tree, bag in enumerate(block.bags):
                messages = []
                for node, row_indices in trees.groups(
                    tree, columns, np.flatnonzero(bag > 0)
                ):
                    if address_by_node[node] >= 0:
                        node_rows = rows.take(row_indices)
                        node_rows["weight"] = bag.take(row_indices)
                        messages.append(pack(address_by_node[node], node_rows))
                if messages:
                    yield pa.concat_batches(messages)

    def merge_messages(messages: pa.Table) -> pa.Table:
        address, (_, _, part_ids, roots) = (
            messages["address"][0].as_py(),
            broadcast.value,
        )
        part = part_ids[[address]].astype(np.int32)
        root = [roots[[address]].tobytes()]
        return pa.table({"part": part, "root": root, "rows": concat_payloads(messages)})

    max_depth = sys.maxsize if rule.max_depth is None else rule.max_depth
    udf_args = map(
        lit,
        (
            types,
            rule.is_category.tobytes(),
            rule.n_tried,
            rule.min_leaf,
            max_depth,
            target_unit,
        ),
    )
    runs = register_java_udf(
        spark, "BranchGrower", f"array<struct<{PACKED_RUN_SCHEMA}>>"
    )("root", "rows", *udf_args)
    grouped = deliver(examples.mapInArrow(route_rows, MESSAGE_SCHEMA), len(root_ids))
    return grouped.applyInArrow(
        merge_messages, "part int, root binary, rows binary"
    ).select("part", inline(runs))


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. It predicts the mean target, which is the positive-class probability for a 0/1 target.

    ``draws`` is an expression for the number of times each tree sampled a training row. It is not saved with the model.
    """

    nodes: NodeTable
    features: Sequence[Feature]
    settings: ForestSettings
    draws: Column | None = None

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        features: Sequence[Feature],
        target: str,
        settings: ForestSettings,
        draws: Column | None = None,
    ) -> Forest:
        """Train a forest on the rows with a finite target. Null and NaN features are treated as positive infinity.

        Bootstrap samples are derived by hashing ``keys``, which should uniquely identify a row, unless ``draws``
        supplies a sample count per tree.
        """
        spark = rows.sparkSession
        rule = settings.rule(features)
        label = col(target).cast("double")
        max_task_rows = min(
            GROUPS_PER_BRANCH * get_max_group_rows(spark), MAX_TASK_ROWS
        )
        quantized_label = rint(finite_or_null(label) / settings.target_unit).cast(
            "bigint"
        )
        columns = [
            _feature_array(features).alias("values"),
            quantized_label.alias("target"),
        ]
        with _bag_examples(
            rows.filter(is_finite(label)), columns, keys, settings, draws
        ) as (examples, sample_counts, roots):
            if (roots["n_rows"] > max_task_rows).any():
                rule = replace(rule, extremes=_get_target_range(examples))
            split_finder = LevelSplitFinder(rule, examples, max_task_rows)
            top_nodes = grow_trees(roots, rule, split_finder)
            nodes = spark.createDataFrame(
                pa.table(pack_nodes(TOP_TREE_PART, top_nodes, settings.target_unit))
            ).coalesce(1)
            if len(
                subtree_root_ids := np.flatnonzero(
                    rule.may_split(top_nodes) & split_finder.fits_task(top_nodes)
                )
            ):
                nodes = nodes.union(
                    _grow_subtrees(
                        examples,
                        top_nodes,
                        subtree_root_ids,
                        rule,
                        settings.target_unit,
                    )
                )
            return cls(
                NodeTable(materialize(nodes), settings.trees, len(features)),
                features,
                settings,
                sample_counts,
            )

    def predict(
        self,
        df: DataFrame,
        name: str = "prediction",
        overrides: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add the mean prediction across trees. ``overrides`` maps feature names to replacement expressions."""
        values = _feature_array(self.features, overrides)
        scored = self.nodes.with_outputs(
            df, values, name, lambda outputs: outputs.mean(axis=1, keepdims=True), False
        )
        return scored.withColumn(name, col(name)[0])

    def predict_each(self, df: DataFrame, name: str = "tree_predictions") -> DataFrame:
        """Add an array column of per-tree predictions."""
        return self.nodes.with_outputs(
            df, _feature_array(self.features), name, np.asarray, False
        )

    def _grid(
        self, grid_features: Sequence[str], points: Sequence[Sequence[float]]
    ) -> Grid:
        feature_ids = [
            i
            for i, feature in enumerate(self.features)
            if feature.name in grid_features
        ]
        positions = [grid_features.index(self.features[i].name) for i in feature_ids]
        return Grid(
            feature_ids,
            np.fmin(
                np.array(points, np.float64).reshape(-1, len(grid_features))[
                    :, positions
                ],
                math.inf,
            ),
        )

    def predict_at(
        self,
        df: DataFrame,
        grid_features: Sequence[str],
        points: Sequence[Sequence[float]],
        name: str,
    ) -> DataFrame:
        """Add an array column with one prediction per grid point, setting ``grid_features`` to that point's values."""
        values = _feature_array(self.features, dict.fromkeys(grid_features, lit(0)))
        return self.nodes.with_grid_means(
            df, values, name, self._grid(grid_features, points)
        )

    def totals_at(
        self,
        df: DataFrame,
        grid_features: Sequence[str],
        points: Sequence[Sequence[float]],
    ) -> DataFrame:
        """Sum the ``predict_at`` predictions over all rows, returning a ``total`` per zero-based ``point`` index."""
        values = _feature_array(self.features, dict.fromkeys(grid_features, lit(0)))
        return self.nodes.grid_totals(df, values, self._grid(grid_features, points))

    def predict_out_of_bag(self, df: DataFrame) -> DataFrame:
        """Add ``draws``, ``tree_predictions``, their mean ``prediction``, and two out-of-bag columns for training rows.

        ``oob_trees`` lists the indices of the trees that did not sample the row. ``oob_prediction`` is their mean
        prediction, or null if there are none.
        """
        if self.draws is None:
            raise ValueError("A loaded forest does not know its bags.")
        tree_ids = sequence(lit(0), lit(self.settings.trees - 1))
        oob_predictions = transform(
            "oob_trees", lambda tree: col("tree_predictions")[tree]
        )
        return (
            self.predict_each(df)
            .withColumn("draws", self.draws)
            .withColumn(
                "oob_trees", F.filter(tree_ids, lambda tree: col("draws")[tree] == 0)
            )
            .withColumn("prediction", total("tree_predictions") / self.settings.trees)
            .withColumn(
                "oob_prediction", try_divide(total(oob_predictions), size("oob_trees"))
            )
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and its additive breakdown: ``bias`` and a per-source-column ``contributions`` array.

        A split's contribution is the change in mean target from the parent node to the child on the row's path.
        """
        n_trees = self.settings.trees
        sources = get_source_columns(self.features)
        source_mask = np.equal.outer(
            [feature.source for feature in self.features], sources
        )

        def aggregate_by_source(outputs: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [
                    outputs[:, :n_trees].mean(axis=1),
                    outputs[:, n_trees:] @ source_mask / n_trees,
                ]
            )

        return self.nodes.with_outputs(
            df,
            _feature_array(self.features),
            "contributions",
            aggregate_by_source,
            True,
        ).withColumns(
            {
                "prediction": col("contributions")[0],
                "bias": lit(self.nodes.root_mean()),
                "contributions": F.slice("contributions", 2, len(sources)),
            }
        )

    def feature_importances(self) -> np.ndarray:
        """Return each feature's fraction of the total squared error reduction, or all zeros if there is none."""
        gains = self.nodes.gains()
        return gains / (gains.sum() or 1.0)

    def importances(self) -> dict[str, float]:
        """Return feature importances summed by source column. Importances are uniform if no tree found a split."""
        by_source = dict.fromkeys(get_source_columns(self.features), 0.0)
        for feature, importance in zip(
            self.features, self.feature_importances().tolist()
        ):
            by_source[feature.source] += importance
        return (
            by_source
            if any(by_source.values())
            else dict.fromkeys(by_source, 1 / len(by_source))
        )

    def save(self, run: Run, name: str = "forest") -> None:
        run.save(name, self.nodes.stored)
        run.save_json(
            f"{name}_layout",
            {
                "features": list(map(asdict, self.features)),
                "settings": asdict(self.settings),
            },
        )

    @classmethod
    def load(cls, run: Run, name: str = "forest") -> Forest:
        metadata = run.load_json(f"{name}_layout")
        features = [Feature(**feature) for feature in metadata["features"]]
        settings = ForestSettings(**metadata["settings"])
        return cls(
            NodeTable(run.load(name), settings.trees, len(features)), features, settings
        )
