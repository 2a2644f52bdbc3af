"""Compute the connected components of an edge list by contracting the graph until no edges remain."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from featurekiln.llm.batches import splitmix64
from featurekiln.llm.corpus import stage

EDGES_PER_TASK = 1_000_000


def _local_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, for nodes indexed from 0."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_to_stars(edges: DataFrame, n_partitions: int, depth: int) -> DataFrame:
    """Within each partition of the edges, map every node to the root of its local component.

    The first round uses the smallest ids as roots, which collapses a cluster of duplicates in one pass. Later rounds
    choose roots by hash, so that even a chain of ascending ids loses a constant fraction of its nodes per round.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (
            edge_arrays := [
                np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
                for batch in batches
            ]
        ):
            return
        endpoints = np.hstack(edge_arrays).ravel()
        priorities = splitmix64(splitmix64(endpoints) + depth) if depth else endpoints
        _, first_indices, inverse = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[_local_components(*inverse.reshape(2, -1), len(nodes))],
            }
        )

    return stage(
        edges.repartition(n_partitions).mapInArrow(contract, "node bigint, root bigint")
    )


def _find_roots(edges: DataFrame, links_per_task: int, depth: int = 0) -> DataFrame:
    n_partitions = max(1, -(-edges.count() // links_per_task))
    stars = _contract_to_stars(edges, n_partitions, depth)
    if n_partitions == 1:
        return stars
    parents = stage(stars.groupBy("node").agg(F.min("root").alias("parent")))
    root_edges = (
        stars.join(parents, "node")
        .filter("root != parent")
        .selectExpr("root AS a", "parent AS b")
    )
    roots = _find_roots(
        stage(root_edges.distinct()), links_per_task, depth + 1
    ).withColumnRenamed("node", "parent")
    return stage(
        parents.join(roots, "parent", "left").selectExpr(
            "node", "coalesce(root, parent) AS root"
        )
    )


def connected_components(
    edges: DataFrame,
    label: Callable[[str], Column] = col,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return the ``component`` of each ``node`` in a materialized edge list with integer columns ``a`` and ``b``.

    A component is identified by the smallest ``label`` of its nodes. Each task holds at most about ``links_per_task``
    edges, regardless of component size.
    """
    roots = _find_roots(edges.select("a", "b"), links_per_task)
    component_labels = roots.groupBy("root").agg(
        F.min(label("node")).alias("component")
    )
    return roots.join(component_labels, "root").select("node", "component")
