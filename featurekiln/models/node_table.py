"""Store a forest's nodes as a table and score rows against a forest of any size.

Fully grown trees have about as many nodes as training rows, so a forest may be far too large for one machine. The table
stores it in parts. The top tree, part -1, holds the roots and the children of all nodes that were too large for a task.
Every other part is a subtree that was trained in a single task, identified by the top-tree node it is rooted at.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    inline,
    lit,
    monotonically_increasing_id,
)

from featurekiln.functions.hashing import hash64
from featurekiln.functions.jvm import register_java_udf
from featurekiln.models.grid_walk import Grid, GridTraversal, point_sums
from featurekiln.models.narrow_rows import (
    packed_row_dtype,
    downcast_rows,
    infer_narrowest_types,
    upcast_rows,
)
from featurekiln.models.packed_nodes import (
    FIELDS,
    NODE_SCHEMA,
    count_nodes,
    collect_nodes,
    unpack_fields,
    node_runs,
    scan_nodes,
)
from featurekiln.models.tree_growth import Trees
from featurekiln.operators.frames import materialize
from featurekiln.operators.matrices import from_matrix, to_matrix
from featurekiln.operators.parcels import (
    MESSAGE_SCHEMA,
    as_binary,
    get_payloads,
    deliver,
    iter_chunks,
    pack,
    to_records,
    run_starts,
    concat_payloads,
    unpack,
)
from featurekiln.session import get_max_group_rows

TOP_TREE_PART = -1
# Forests of up to this many nodes (32 bytes each) are broadcast. For larger ones, rows are shuffled to the subtrees.
MAX_BROADCAST_NODES = 2**21
# Packed rows are compact, so one subtree replica handles this many times the rows of a regular group.
GROUPS_PER_COPY = 10
CHUNK_BYTES = 2**24
VISITORS_AT_ONCE = 2**15
ANSWERS_PER_GROUP = 2**22
# Node runs are shuffled with the rows routed to them. Their message kind is this value plus their first node's id.
NODES_KIND = 1
# A single-point grid that leaves every feature value unchanged.
IDENTITY_GRID = Grid([], np.zeros((1, 0)))
POINT_TOTALS_SCHEMA = "point bigint, total double"
SUBTREE_INPUT_SCHEMA = ", ".join(
    [*[f"{name} binary" for name in Trees._fields], "tree bigint", "rows binary"]
)


@dataclass(frozen=True)
class RoutedRows:
    """The rows in a subtree's messages. Iterating yields their ids and feature values in batches of bounded size."""

    parcels: pa.Table
    types: str

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = unpack(
            self.parcels, [("row", "i8"), ("values", packed_row_dtype(self.types))]
        )
        for batch in np.split(
            rows, range(VISITORS_AT_ONCE, len(rows), VISITORS_AT_ONCE)
        ):
            yield batch["row"], upcast_rows(batch["values"], self.types)


CombineFn = Callable[[np.ndarray], np.ndarray]
# Called with a subtree, its tree index, the mask of grid points that reach it, and the rows routed to it.
SubtreeFn = Callable[[Trees, int, np.ndarray, RoutedRows], pa.RecordBatch]


def _assemble_trees(rows: pa.Table) -> Trees:
    """Merge complete parts into one node set. If the top tree is included, each subtree replaces its top-tree node."""
    order = np.argsort(
        rows["part"].to_numpy().astype(np.int64) << 32 | rows["node"].to_numpy(),
        kind="stable",
    )
    parts = rows["part"].to_numpy()[order]
    trees = Trees(*[rows[name].to_numpy()[order] for name in Trees._fields])
    starts = run_starts(parts)
    trees.left[:] += np.repeat(starts, np.diff(starts, append=len(parts))) * (
        trees.left >= 0
    )
    if parts[0] == TOP_TREE_PART:
        for column in trees:
            column[parts[starts[1:]]] = column[starts[1:]]
    return trees


def _point_totals(
    traversal: GridTraversal, counts: np.ndarray, grid: Grid
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "point": np.arange(len(grid.points)),
            "total": traversal.totals(counts, len(grid.points)),
        }
    )


def _pack_results(results: list[np.ndarray], n_buckets: int) -> pa.RecordBatch:
    records = np.concatenate(results)
    return pack(hash64(records["row"]) % n_buckets, records)


def _serialize_subtree_input(
    branch: Trees, tree: int, _: np.ndarray, visitors: RoutedRows
) -> pa.RecordBatch:
    """Serialize a subtree and its routed rows as one input row for ``functions/BranchWalker.java``."""
    nodes = {name: as_binary(column) for name, column in branch._asdict().items()}
    return pa.record_batch(
        {**nodes, "tree": [tree], "rows": concat_payloads(visitors.parcels)}
    )


def _numbered(df: DataFrame, values: Column, name: str) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a materialized ``_row`` id, and a projection of it with only ``row`` and ``values``."""
    indexed_df = materialize(
        df.withColumns({name: values, "_row": monotonically_increasing_id()})
    )
    return indexed_df.drop(name), indexed_df.select("_row", name).toDF("row", "values")


def _join_results(
    rows: DataFrame,
    results: DataFrame,
    n_buckets: int,
    aggregate: Callable[[pa.Table], pa.Table],
    name: str,
) -> DataFrame:
    aggregated = deliver(results, n_buckets).applyInArrow(
        aggregate, f"_row bigint, `{name}` array<double>"
    )
    return rows.join(aggregated, "_row").drop("_row")


@dataclass(frozen=True)
class NodeTable:
    """A forest backed by ``stored``, a table of packed or unpacked nodes. The first ``n_trees`` top-tree nodes are roots."""

    stored: DataFrame
    n_trees: int
    n_features: int

    @property
    def rows(self) -> DataFrame:
        """One row per node, with schema ``NODE_SCHEMA``."""
        return scan_nodes(self.stored, list(FIELDS), iter, NODE_SCHEMA)

    def _shared(self, nodes_df: DataFrame) -> Broadcast:
        return nodes_df.sparkSession.sparkContext.broadcast(
            tuple(_assemble_trees(collect_nodes(nodes_df, Trees._fields)))
        )

    @cached_property
    def _whole(self) -> Broadcast | None:
        return (
            self._shared(self.stored)
            if count_nodes(self.stored) <= MAX_BROADCAST_NODES
            else None
        )

    @cached_property
    def _crown(self) -> Broadcast:
        return self._shared(self.stored.filter(col("part") == TOP_TREE_PART))

    def root_mean(self) -> float:
        return float(
            np.cumsum(Trees(*self._crown.value).value[: self.n_trees])[-1]
            / self.n_trees
        )

    def gains(self) -> np.ndarray:
        """Return the total reduction in squared error from each feature's splits."""
        n_features = self.n_features

        def sum_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums = np.bincount(
                    batch["feature"].to_numpy(), batch["gain"].to_numpy(), n_features
                )
                yield pa.record_batch({"feature": np.arange(n_features), "gain": sums})

        partial_sums = scan_nodes(
            self.stored, ["feature", "gain"], sum_gains, "feature bigint, gain double"
        )
        return (
            partial_sums.groupBy("feature")
            .sum("gain")
            .toArrow()
            .sort_by("feature")[1]
            .to_numpy()
        )

    def with_outputs(
        self,
        df: DataFrame,
        values: Column,
        name: str,
        combine: CombineFn,
        explain: bool,
    ) -> DataFrame:
        """Score the feature array ``values`` and add an array column with ``combine`` applied to each row's outputs.

        There is one output per tree. With ``explain``, one contribution per feature is appended: the change in the mean
        caused by that feature's splits along the row's decision paths, summed over all trees.
        """
        if self._whole is None:
            return self._by_branches(df, values, name, combine, explain)
        forest_bc = self._whole
        n_trees = self.n_trees
        n_features = self.n_features

        def score(rows: pa.Array) -> pa.Array:
            trees = Trees(*forest_bc.value)
            matrix = to_matrix(rows, n_features)
            outputs = np.zeros((len(rows), n_trees + explain * n_features))
            for tree in range(n_trees):
                outputs[:, tree] = trees.value[
                    trees.descend(
                        tree, matrix, outputs[:, n_trees:] if explain else None
                    )
                ]
            return from_matrix(combine(outputs))

        # Mark the UDF nondeterministic so the optimizer does not duplicate it in every expression that uses its result.
        return df.withColumn(
            name, arrow_udf(score, "array<double>").asNondeterministic()(values)
        )

    def with_grid_means(
        self, df: DataFrame, values: Column, name: str, grid: Grid
    ) -> DataFrame:
        """Add an array column with the mean tree output at each grid point."""
        forest_bc = self._whole
        n_trees = self.n_trees
        n_features = self.n_features
        n_points = len(grid.points)
        if forest_bc is None:
            return self._grid_by_branches(df, values, name, grid)

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            traversal = GridTraversal.of(Trees(*forest_bc.value), n_trees, grid)
            for batch in batches:
                matrix, sums = to_matrix(batch, n_features), np.zeros(
                    (len(batch), n_points)
                )
                for rows, nodes in (
                    leaf_hits
                    for tree in range(n_trees)
                    for leaf_hits in traversal.ends(tree, matrix)
                ):
                    sums += point_sums(
                        rows,
                        traversal.masks[nodes],
                        traversal.trees.value[nodes],
                        *sums.shape,
                    )
                yield from_matrix(sums / n_trees)

        return df.withColumn(
            name, arrow_udf(score, "array<double>").asNondeterministic()(values)
        )

    def grid_totals(self, df: DataFrame, values: Column, grid: Grid) -> DataFrame:
        """Return the ``total`` of the rows' mean outputs per ``point`` index. Leaf counts avoid a shuffle back to rows."""
        forest_bc = self._whole
        n_trees = self.n_trees
        n_features = self.n_features

        def sum_forest_outputs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            traversal = GridTraversal.of(Trees(*forest_bc.value), n_trees, grid)
            counts = np.zeros(len(traversal.masks), np.int64)
            for batch in batches:
                for tree in range(n_trees):
                    traversal.count_ends(
                        tree, to_matrix(batch["values"], n_features), counts
                    )
            yield _point_totals(traversal, counts, grid)

        def sum_subtree_outputs(
            branch: Trees, _: int, mask: np.ndarray, visitors: RoutedRows
        ) -> pa.RecordBatch:
            traversal = GridTraversal.of(branch, 1, grid, mask)
            counts = np.zeros(len(branch.left), np.int64)
            for _, matrix in visitors:
                traversal.count_ends(0, matrix, counts)
            return _point_totals(traversal, counts, grid)

        if forest_bc is None:
            inputs = materialize(
                df.select(
                    monotonically_increasing_id().alias("row"), values.alias("values")
                )
            )
            totals = self._visit(
                inputs,
                infer_narrowest_types(inputs, n_features),
                grid,
                sum_subtree_outputs,
                POINT_TOTALS_SCHEMA,
            )
        else:
            totals = df.select(values.alias("values")).mapInArrow(
                sum_forest_outputs, POINT_TOTALS_SCHEMA
            )
        return totals.groupBy("point").agg((F.sum("total") / n_trees).alias("total"))

    def _copies(self, inputs: DataFrame, grid: Grid) -> np.ndarray:
        """Return the replica count for each top-tree node: the number of tasks needed for the rows routed to it."""
        top_tree_bc = self._crown
        n_trees = self.n_trees
        n_features = self.n_features

        def count_routed_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            traversal = GridTraversal.of(Trees(*top_tree_bc.value), n_trees, grid)
            counts = np.zeros(len(traversal.masks), np.int64)
            for chunk in iter_chunks(batches, CHUNK_BYTES):
                columns = to_matrix(chunk["values"], n_features).T.copy()
                for tree in range(n_trees):
                    for part, rows in traversal.trees.groups(
                        tree, columns, np.arange(len(chunk)), traversal.forks
                    ):
                        counts[part] += len(rows)
            yield pa.record_batch(
                {"part": np.flatnonzero(counts), "n_rows": counts[counts > 0]}
            )

        row_counts = (
            inputs.mapInArrow(count_routed_rows, "part bigint, n_rows bigint")
            .groupBy("part")
            .sum("n_rows")
            .toArrow()
        )
        n_replicas = np.zeros(len(top_tree_bc.value[0]), np.int64)
        max_rows = GROUPS_PER_COPY * get_max_group_rows(inputs.sparkSession)
        n_replicas[row_counts["part"].to_numpy()] = -(
            -row_counts[1].to_numpy() // max_rows
        )
        return n_replicas

    def _visit(
        self,
        inputs: DataFrame,
        type_codes: str,
        grid: Grid,
        subtree_fn: SubtreeFn,
        columns: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Route each row through the top tree, once to every subtree it reaches at any grid point; apply ``subtree_fn``."""
        top_tree_bc = self._crown
        n_trees = self.n_trees
        n_features = self.n_features
        n_replicas = self._copies(inputs, grid)
        first_address = np.cumsum(n_replicas) - n_replicas
        parts = np.repeat(np.arange(len(n_replicas)), n_replicas)
        masks = GridTraversal.of(Trees(*top_tree_bc.value), n_trees, grid).masks[parts]

        def get_addresses(part: int, rows: np.ndarray) -> np.ndarray | int:
            return first_address[part] + (
                (hash64(rows) >> 1).astype(np.int64) % n_replicas[part]
                if n_replicas[part] > 1
                else 0
            )

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            traversal = GridTraversal.of(Trees(*top_tree_bc.value), n_trees, grid)
            for chunk in iter_chunks(batches, CHUNK_BYTES):
                feature_columns = to_matrix(chunk["values"], n_features).T.copy()
                packed = to_records(
                    row=chunk["row"].to_numpy(),
                    values=downcast_rows(feature_columns.T, type_codes),
                )
                for tree in range(n_trees):
                    groups = traversal.trees.groups(
                        tree, feature_columns, np.arange(len(chunk)), traversal.forks
                    )
                    routed = ((part, packed.take(indices)) for part, indices in groups)
                    yield pa.concat_batches(
                        [
                            pack(get_addresses(part, records["row"]), records)
                            for part, records in routed
                        ]
                    )

        def process_subtree(messages: pa.Table) -> pa.Table:
            address = messages["address"][0].as_py()
            top_tree = Trees(*top_tree_bc.value)
            kinds = messages["kind"].to_numpy()
            part = parts[address]
            if len(
                run_indices := np.argsort(kinds)[np.count_nonzero(kinds < NODES_KIND) :]
            ):
                subtree = Trees(
                    *unpack_fields(get_payloads(messages, run_indices), Trees._fields)
                )
            else:
                subtree = Trees(*[column[[part]] for column in top_tree])
            return pa.table(
                subtree_fn(
                    subtree,
                    top_tree.root_of(part),
                    masks[address],
                    RoutedRows(messages, type_codes),
                )
            )

        # There are about as many addresses as top-tree nodes, so the lookup table is small enough to broadcast.
        address_lookup = pa.table(
            {
                "part": parts.astype(np.int32),
                "address": np.arange(len(parts), dtype=np.int32),
            }
        )
        addresses = broadcast(inputs.sparkSession.createDataFrame(address_lookup))
        runs = node_runs(
            self.stored.filter(col("part") != TOP_TREE_PART), Trees._fields
        ).join(addresses, "part")
        subtree_messages = runs.select(
            "address", (NODES_KIND + col("first_node")).alias("kind"), "content"
        )
        messages = inputs.mapInArrow(route_rows, MESSAGE_SCHEMA).union(subtree_messages)
        return deliver(messages, len(parts)).applyInArrow(process_subtree, columns)

    def _n_returns(self, inputs: DataFrame, results_per_tree: int = 1) -> int:
        """Return the number of hash buckets used to aggregate results by row."""
        spark = inputs.sparkSession
        n_results = inputs.count() * self.n_trees * results_per_tree
        return max(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_results / ANSWERS_PER_GROUP),
        )

    def _by_branches(
        self,
        df: DataFrame,
        values: Column,
        name: str,
        combine: CombineFn,
        explain: bool,
    ) -> DataFrame:
        """Score each row on its subtree of every tree, then aggregate the results by row."""
        top_tree_bc = self._crown
        n_trees = self.n_trees
        n_contributions = explain * self.n_features
        indexed_df, inputs = _numbered(df, values, name)
        n_buckets = self._n_returns(inputs, 1 + n_contributions // 2)
        result_dtype = [
            ("row", "i8"),
            ("tree", "i4"),
            ("output", "f8"),
            ("changes", "f8", (n_contributions,)),
        ]

        def explain_subtree(
            branch: Trees, tree: int, _: np.ndarray, visitors: RoutedRows
        ) -> pa.RecordBatch:
            results = []
            for row_ids, matrix in visitors:
                contributions = np.zeros((len(row_ids), n_contributions))
                tree_ids = np.full(len(row_ids), tree, np.int32)
                Trees(*top_tree_bc.value).descend(tree, matrix, contributions)
                outputs = branch.value[branch.descend(0, matrix, contributions)]
                results.append(
                    to_records(
                        row=row_ids,
                        tree=tree_ids,
                        output=outputs,
                        changes=contributions,
                    )
                )
            return _pack_results(results, n_buckets)

        def aggregate_by_row(messages: pa.Table) -> pa.Table:
            results = unpack(messages, result_dtype)
            row_ids = pa.array(results["row"]).dictionary_encode()
            indices = (row_ids.indices.to_numpy(), results["tree"])
            shape = (len(row_ids.dictionary), n_trees)
            outputs = np.zeros(shape)
            contributions = np.zeros((*shape, n_contributions))
            outputs[indices], contributions[indices] = (
                results["output"],
                results["changes"],
            )
            combined = combine(np.hstack([outputs, contributions.sum(axis=1)]))
            return pa.table({"_row": row_ids.dictionary, name: from_matrix(combined)})

        type_codes = infer_narrowest_types(inputs, self.n_features)
        if explain:
            results = self._visit(inputs, type_codes, IDENTITY_GRID, explain_subtree)
        else:
            subtree_inputs = self._visit(
                inputs,
                type_codes,
                IDENTITY_GRID,
                _serialize_subtree_input,
                SUBTREE_INPUT_SCHEMA,
            )
            traverse_udf = register_java_udf(
                df.sparkSession, "BranchWalker", f"array<struct<{MESSAGE_SCHEMA}>>"
            )
            results = subtree_inputs.select(
                inline(
                    traverse_udf(
                        *subtree_inputs.columns, lit(type_codes), lit(n_buckets)
                    )
                )
            )
        return _join_results(indexed_df, results, n_buckets, aggregate_by_row, name)

    def _grid_by_branches(
        self, df: DataFrame, values: Column, name: str, grid: Grid
    ) -> DataFrame:
        """Compute grid means by subtree. Each leaf a row reaches emits one result, with a mask of the matching points."""
        (indexed_df, inputs), n_trees, n_points = (
            _numbered(df, values, name),
            self.n_trees,
            len(grid.points),
        )
        n_buckets = self._n_returns(inputs, n_points)
        result_dtype = [
            ("row", "i8"),
            ("tree", "i4"),
            ("output", "f8"),
            ("mask", "u1", (-(-n_points // 8),)),
        ]

        def score_subtree(
            branch: Trees, tree: int, mask: np.ndarray, visitors: RoutedRows
        ) -> pa.RecordBatch:
            traversal = GridTraversal.of(branch, 1, grid, mask)
            results = []
            for row_ids, matrix in visitors:
                for indices, nodes in traversal.ends(0, matrix):
                    leaf_fields = {
                        "output": branch.value.take(nodes),
                        "mask": traversal.masks.take(nodes, axis=0),
                    }
                    results.append(
                        to_records(
                            row=row_ids[indices],
                            tree=np.full(len(indices), tree, np.int32),
                            **leaf_fields,
                        )
                    )
            return _pack_results(results, n_buckets)

        def aggregate_by_row(messages: pa.Table) -> pa.Table:
            results = unpack(messages, result_dtype)
            # Sum in tree order so that floating-point rounding does not depend on the order in which results arrive.
            results = results.take(np.argsort(results["tree"], kind="stable"))
            row_ids = pa.array(results["row"]).dictionary_encode()
            leaf_hits = (
                row_ids.indices.to_numpy().astype(np.int64),
                results["mask"].copy(),
                results["output"].copy(),
            )
            means = point_sums(*leaf_hits, len(row_ids.dictionary), n_points) / n_trees
            return pa.table({"_row": row_ids.dictionary, name: from_matrix(means)})

        results = self._visit(
            inputs, infer_narrowest_types(inputs, self.n_features), grid, score_subtree
        )
        return _join_results(indexed_df, results, n_buckets, aggregate_by_row, name)
