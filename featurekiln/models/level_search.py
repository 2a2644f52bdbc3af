"""Exact best-split search for nodes too large for a single task, across all trees of a forest at once.

Each level runs one weighted aggregation over (node, feature, value range). This histogram gives the gain at every bin
boundary and an upper bound on the gain inside each bin. Only candidate bins, whose bound reaches the node's best gain,
are rescanned (following Alsabti, Ranka and Singh, 1998): with finer bins while they hold many values, and then by
distinct value. Binning therefore affects the shuffle size, but never which split is chosen. Each candidate bin carries
the prefix sums of everything before it, so a pass does not need the histogram of an earlier pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from featurekiln.functions.jvm import register_java_udf
from featurekiln.models.example_blocks import Examples, joined
from featurekiln.models.tree_growth import (
    MAX_TASK_ROWS,
    NODE_DTYPE,
    SUM_FIELDS,
    SplitRule,
    Trees,
    empty_splits,
    split_gain,
)
from featurekiln.operators.frames import materialize
from featurekiln.operators.matrices import from_matrix, to_matrix
from featurekiln.operators.ordering import running_sums
from featurekiln.operators.parcels import run_starts
from featurekiln.session import get_max_group_rows

RANGES = 256
# A bin can be subdivided into 64 finer bins, up to three times.
REFINING_BITS, REFINEMENTS = 6, 3
RANGE_SAMPLE_ROWS = 20_000
# Broadcast limits: every task receives the large nodes, a few bytes per (node, feature) tried, and the candidate bins.
MAX_CROWN_NODES = 2**21
MAX_TRIED_PER_PASS = 2**19
MAX_DOUBTFUL_RANGES = 2**21
# A node LATE_LEVELS deeper than balanced splits need may have LATE_FACTOR times a task's rows, at 8 bytes per value.
LATE_LEVELS = 2
LATE_FACTOR = 4
MAX_LATE_VALUES = 2**25

# ``slot`` is a node's index within a pass and ``turn`` a feature's rank in that node's feature order. ``parent`` is the
# previous pass's candidate bin that contains the cell. ``n_values`` bounds the cells it yields when grouped by value.
CELL_KEY = ["slot", "turn", "is_category", "parent", "range"]
CELL_SCHEMA = (
    "slot bigint, turn bigint, is_category boolean, parent bigint, range bigint, low double, high double, "
    "n_rows bigint, weight bigint, total bigint, squares double, n_values bigint"
)
CELL_DTYPE = np.dtype(
    [
        ("slot", "i8"),
        ("turn", "i8"),
        ("is_category", "?"),
        ("parent", "i8"),
        ("range", "i8"),
    ]
    + [
        ("low", "f8"),
        ("high", "f8"),
        *[(name, "i8") for name in SUM_FIELDS],
        ("squares", "f8"),
        ("n_values", "i8"),
    ]
)
RUNNING_SUM_COLUMNS = (*SUM_FIELDS, "squares")
PARENT_KEY = ["slot", "turn", "parent"]


class HistogramPass(NamedTuple):
    """Parameters a task needs to aggregate its rows, either into bins refined ``grain`` times or ``by_value``.

    After the first pass only candidate bins are aggregated. ``masks`` is their bitmap, keyed by the sorted ``mask_keys``.
    """

    crown: tuple[np.ndarray, ...]
    trees: np.ndarray
    slots: np.ndarray
    turns: np.ndarray
    centres: np.ndarray
    borders: list[np.ndarray]
    is_category: np.ndarray
    grain: int = 0
    by_value: bool = False
    mask_keys: np.ndarray = np.zeros(0, np.int64)
    masks: np.ndarray = np.zeros(0, np.int64)

    def mask_key(
        self, slots: np.ndarray, feature_ranks: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        return (slots * self.turns.shape[1] + feature_ranks) << 32 | word_indices

    def packed(self) -> bytes:
        """Serialize the pass for ``functions/RangeCounter.java``."""
        top_tree = Trees(*self.crown)
        settings = np.array([self.grain, REFINING_BITS, self.by_value])
        nodes = [
            top_tree.feature,
            top_tree.low,
            top_tree.high,
            top_tree.left,
            self.trees,
            self.slots,
            self.turns,
            self.centres,
        ]
        return joined(
            [
                settings,
                *nodes,
                self.is_category.astype(np.int8),
                self.mask_keys,
                self.masks,
                *self.borders,
            ]
        )


def _unpack_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for cells in (
        np.frombuffer(chunk.as_buffer(), CELL_DTYPE)
        for batch in batches
        for chunk in batch["piece"]
    ):
        yield pa.record_batch({name: cells[name].copy() for name in CELL_DTYPE.names})


def _gain_bound() -> Column:
    """Return an upper bound on the gain of any split inside a bin.

    The gain is S^2 W / (L R), where S sums the left side's deviations from the node's mean, and L, R and W are the left,
    right and total weights. By the Cauchy-Schwarz inequality, a bin's sum of squares bounds how much S varies within it,
    and S^2 is at most either side's weight times its sum of squares.
    """
    weight = col("weight")
    node_weight = col("weight_total").cast("double")
    min_left = col("weight_so_far") - weight + 1
    min_right = node_weight - col("weight_so_far") + 1

    def bound_norm(sum_squares: Column, sum_weights: Column) -> Column:
        """Bound the root sum of squares, allowing for the squares being centred on the floored mean."""
        return sqrt(
            greatest(sum_squares, lit(0.0)) + col("squares_total") * 1e-12
        ) + 2 * sqrt(sum_weights)

    midpoint = (
        col("total_so_far")
        - col("total") / 2
        - col("total_total") / node_weight * (min_left - 1 + weight / 2)
    )
    max_deviation = (
        F.abs(midpoint) + bound_norm(col("squares"), weight) * sqrt(weight) / 2
    )
    suffix_squares = col("squares_total") - col("squares_so_far") + col("squares")
    return (1 + 1e-9) * least(
        try_divide(
            max_deviation**2 * node_weight,
            least(
                min_left * (node_weight - min_left),
                min_right * (node_weight - min_right),
            ),
        ),
        bound_norm(col("squares_so_far"), col("weight_so_far")) ** 2
        * node_weight
        / min_right,
        bound_norm(suffix_squares, node_weight - min_left + 1) ** 2
        * node_weight
        / min_left,
    )


def _best_per_slot(pass_results: list[pa.Table], name: str) -> pa.Table:
    """Return each slot's lowest-loss split in column ``name`` across all passes, as ``slot`` and the split's fields."""
    rows = (
        pa.concat_tables(table.select(["slot", name]) for table in pass_results)
        .drop_null()
        .flatten()
    )
    rows = rows.rename_columns(
        [column.removeprefix(f"{name}.") for column in rows.column_names]
    )
    rows = rows.sort_by(
        [(column, "ascending") for column in ("slot", "loss", "turn", "value")]
    )
    return rows.take(run_starts(rows["slot"].to_numpy()))


class LevelSplitFinder:
    """Finds splits for nodes too large for one task. ``examples`` is a cached DataFrame from ``pack_example_blocks``."""

    def __init__(self, rule: SplitRule, examples: DataFrame, task_rows: int):
        self.rule = rule
        self.examples = examples
        self.task_rows = task_rows
        self.nodes = np.zeros(0, NODE_DTYPE)
        self.level_start = 0

    def open_nodes(self, levels: list[np.ndarray]) -> np.ndarray:
        self.nodes = np.concatenate(levels)
        self.level_start = len(self.nodes) - len(levels[-1])
        if len(self.nodes) > MAX_CROWN_NODES:
            raise ValueError(
                f"Over {MAX_CROWN_NODES} nodes are too large for a task; set a sample size or a depth."
            )
        return np.flatnonzero(
            self.rule.may_split(levels[-1]) & ~self.fits_task(levels[-1])
        )

    def fits_task(self, nodes: np.ndarray) -> np.ndarray:
        """Flag nodes that fit one task: up to ``task_rows`` rows, or more if much deeper than balanced splits need.

        With uninformative features each split separates only a few rows, yet every level costs full table scans.
        """
        balanced_depth = math.log2(self.nodes["n_rows"].max() / self.task_rows)
        n_features = len(self.rule.is_category)
        max_rows = min(
            LATE_FACTOR * self.task_rows,
            MAX_LATE_VALUES // max(n_features, 1),
            MAX_TASK_ROWS,
        )
        is_deep = nodes["depth"] >= balanced_depth + LATE_LEVELS
        return (nodes["n_rows"] <= self.task_rows) | is_deep & (
            nodes["n_rows"] <= max_rows
        )

    def best_splits(self, node_offsets: np.ndarray, features: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            np.arange(len(node_offsets)), -(-features.size // MAX_TRIED_PER_PASS)
        )
        return np.concatenate(
            [
                self._search(self.level_start + node_offsets[batch], features[batch])
                for batch in batches
            ]
        )

    @cached_property
    def _borders(self) -> list[np.ndarray]:
        fraction = min(
            1.0, RANGE_SAMPLE_ROWS / self.examples.agg(F.sum("n_rows")).first()[0]
        )

        def sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in Examples.within(batches):
                size = len(block.targets)
                rows = np.random.default_rng(size).choice(
                    size, math.ceil(fraction * size), replace=False
                )
                sampled_block = block._replace(
                    codes=[codes.take(rows) for codes in block.codes]
                )
                yield pa.record_batch(
                    {"values": from_matrix(sampled_block.columns().T)}
                )

        sample = (
            self.examples.mapInArrow(sample_rows, "values array<double>")
            .limit(2 * RANGE_SAMPLE_ROWS)
            .toArrow()
        )
        values = np.sort(
            to_matrix(sample["values"], len(self.rule.is_category)), axis=0
        )
        return [
            np.unique(column)
            for column in values[np.arange(1, RANGES) * len(values) // RANGES].T
        ]

    def _aggregate(self, plan: HistogramPass) -> DataFrame:
        spark = self.examples.sparkSession
        plan_df = broadcast(spark.createDataFrame(pa.table({"plan": [plan.packed()]})))
        chunks = explode(
            register_java_udf(spark, "RangeCounter", "array<binary>")("block", "plan")
        ).alias("piece")
        partial_cells = (
            self.examples.crossJoin(plan_df)
            .select(chunks)
            .mapInArrow(_unpack_cells, CELL_SCHEMA)
        )
        if not plan.grain:
            partial_cells = partial_cells.withColumn("parent", lit(0).cast("bigint"))
        cells = partial_cells.groupBy(
            *CELL_KEY, *([col("low").alias("value")] if plan.by_value else [])
        )
        sums = [F.sum(name).alias(name) for name in (*RUNNING_SUM_COLUMNS, "n_values")]
        return cells.agg(
            F.min("low").alias("low"), F.max("high").alias("high"), *sums
        ).drop("value")

    @cached_property
    def _bound(self) -> Column:
        return _gain_bound()

    def _candidate(self, left: dict[str, Column], value: str, condition: str) -> Column:
        """Build a split struct from the left-side sums, or null if the split is not allowed. The best split sorts first."""
        is_allowed = (
            least(left["n_rows"], col("n_rows_total") - left["n_rows"])
            >= self.rule.min_leaf
        )
        gain = split_gain(
            left["weight"], left["total"], col("weight_total"), col("total_total")
        )
        sums = [column.alias(name) for name, column in left.items()]
        split = struct((-gain).alias("loss"), "turn", col(value).alias("value"), *sums)
        return when(is_allowed & expr(condition), split)

    @cached_property
    def _candidates(self) -> dict[str, Column]:
        """The splits ``after`` and ``before`` a cell. Each threshold appears as both, giving the values on either side."""
        after = {
            name: expr(f"IF(is_category, {name}, {name}_so_far)") for name in SUM_FIELDS
        }
        before = {name: expr(f"{name}_so_far - {name}") for name in SUM_FIELDS}
        return {
            "after": self._candidate(after, "high", "NOT is_category OR low = high"),
            "before": self._candidate(before, "low", "NOT is_category"),
        }

    def _judged(
        self, plan: HistogramPass, parents: DataFrame | None, longest: int
    ) -> DataFrame:
        """Evaluate a pass and materialize one row per relevant ``word`` of 64 bins. ``longest`` bounds cells per parent.

        Each row holds the best splits ``after`` and ``before`` a cell. Bins that may contain a better split are flagged
        in its ``mask`` and listed as the ``parents`` of the next pass.
        """
        cells = self._aggregate(plan)
        if longest > get_max_group_rows(cells.sparkSession):
            cells = materialize(cells)
        elif not plan.by_value:
            # Partition by slot so that all the windows and aggregations below share one shuffle.
            cells = cells.repartition(
                cells.sparkSession.sparkContext.defaultParallelism, "slot"
            )
        cumulative = running_sums(
            cells, PARENT_KEY, ["low"], RUNNING_SUM_COLUMNS, longest
        )
        if parents is None:
            cumulative = cumulative.filter("squares_total > 0").withColumn(
                "best", lit(-1.0)
            )
        else:
            cumulative = cumulative.join(parents, PARENT_KEY).withColumns(
                {
                    f"{name}_so_far": expr(f"{name}_before + {name}_so_far")
                    for name in RUNNING_SUM_COLUMNS
                }
                | {
                    f"{name}_total": col(f"{name}_of_node")
                    for name in RUNNING_SUM_COLUMNS
                }
            )
        bins = cumulative.withColumns({**self._candidates, "is_doubtful": lit(False)})
        if not plan.by_value:
            best_gain = greatest(
                "best", expr("max(-after.loss) OVER (PARTITION BY slot)")
            )
            needs_refinement = expr("low < high") & (
                col("is_category") | (self._bound >= col("best"))
            )
            bins = bins.withColumn("best", best_gain).withColumn(
                "is_doubtful", needs_refinement
            )
        bins = bins.filter("is_doubtful OR -least(after.loss, before.loss) >= best")
        sums = [
            f"{name}_so_far - {name} AS {name}_before, {name}_total AS {name}_of_node"
            for name in RUNNING_SUM_COLUMNS
        ]
        bitmap_words = bins.groupBy("slot", "turn", expr("range DIV 64 AS word")).agg(
            *[F.min(name).alias(name) for name in ("best", "after", "before")],
            expr("bit_or(IF(is_doubtful, shiftleft(1L, int(range % 64)), 0)) AS mask"),
            expr("sum(IF(is_doubtful, n_values, 0)) AS n_values"),
            expr(
                f"collect_list(IF(is_doubtful, struct(range AS parent, {', '.join(sums)}), NULL)) AS parents"
            ),
        )
        return materialize(bitmap_words)

    def _passes(self, plan: HistogramPass) -> Iterator[pa.Table]:
        """Yield the result of each pass until no bin needs refinement."""
        parents, max_cells_per_parent = None, RANGES
        while True:
            evaluated = self._judged(plan, parents, max_cells_per_parent)
            yield (pass_result := evaluated.drop("parents").toArrow())
            to_refine = pass_result.select(
                ["slot", "turn", "word", "mask", "n_values"]
            ).filter(pc.field("mask") != 0)
            if not len(to_refine):
                return
            to_refine = to_refine.sort_by(
                [(name, "ascending") for name in ("slot", "turn", "word")]
            )
            slots, feature_ranks, word_indices, masks, n_values = (
                column.to_numpy() for column in to_refine.columns
            )
            keys = plan.mask_key(slots, feature_ranks, word_indices)
            max_values = np.add.reduceat(n_values, run_starts(keys >> 32)).max()
            is_last = (
                plan.grain == REFINEMENTS
                or np.bitwise_count(masks.view(np.uint64)).sum() > MAX_DOUBTFUL_RANGES
            )
            by_value = bool(
                is_last or max_values <= get_max_group_rows(evaluated.sparkSession)
            )

            plan = plan._replace(
                grain=plan.grain + 1, by_value=by_value, mask_keys=keys, masks=masks
            )
            parents = evaluated.select("slot", "turn", "best", inline("parents"))
            max_cells_per_parent = int(n_values.max()) if by_value else 2**REFINING_BITS

    def _search(self, nodes: np.ndarray, features: np.ndarray) -> np.ndarray:
        slots = np.full(len(self.nodes), -1)
        feature_ranks = np.full((len(nodes), len(self.rule.is_category)), -1, np.int16)
        slots[nodes], selected = np.arange(len(nodes)), self.nodes[nodes]
        np.put_along_axis(feature_ranks, features, np.arange(features.shape[1]), axis=1)
        top_tree = tuple(Trees.of(self.nodes))
        centres = selected["total"] // selected["weight"]
        plan = HistogramPass(
            top_tree,
            np.unique(selected["tree"]),
            slots,
            feature_ranks,
            centres,
            self._borders,
            self.rule.is_category,
        )
        pass_results = list(self._passes(plan))
        after = _best_per_slot(pass_results, "after")
        before = _best_per_slot(pass_results, "before")

        splits = empty_splits(len(nodes))
        split_slots = after["slot"].to_numpy()
        splits["feature"][split_slots], splits["gain"][split_slots] = (
            features[split_slots, after["turn"].to_numpy()],
            -after["loss"].to_numpy(),
        )
        splits["next_value"][before["slot"].to_numpy()] = before["value"].to_numpy()
        for name in ("value", *SUM_FIELDS):
            splits[name][split_slots] = after[name].to_numpy()
        return splits
