"""Exact cosine k-nearest-neighbour search for every vector, with pruning to avoid comparing all pairs.

Each vector is assigned to the cell of its nearest centroid. Vectors are sorted by cell and angle to the centroid, then
split into narrow angular bands (rings). Consecutive rings form a task-sized block, identified by the ``shelf`` column.
By the triangle inequality, a query whose angle to a centroid is far from a ring's cannot be near any vector in that
ring. Each vector first searches its own block. It is then shuffled only to blocks with a ring that could improve its
current results, and scans only those rings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from featurekiln.functions.values import fill_null, integer_divide, shuffle_key
from featurekiln.operators.frames import materialize
from featurekiln.operators.joins import join_table
from featurekiln.operators.matrices import from_matrix, to_matrix, normalize_rows
from featurekiln.operators.ordering import number_rows, top_per_group
from featurekiln.operators.parcels import scatter_add_rows, run_starts
from featurekiln.operators.sampling import SEED, sample_rows
from featurekiln.operators.similarity import (
    MAX_SCORES,
    TopKBuffer,
    neighbour_order,
    pair_schema,
)

VECTORS_PER_RING = 32
# Vector elements per task, for the block and the queries each. The size of the broadcast centroids is also bounded.
SHELF_NUMBERS = 2**22
MAX_CELLS = 2048
SAMPLED_PER_CELL = 16
CENTRING_PASSES = 6
# Angle added to the pruning bounds to absorb rounding error, even between nearly identical vectors.
BOUND_TOLERANCE = 1e-4
NO_LOWER_BOUND = -2.0


class ExactSearchResult(NamedTuple):
    """Neighbours (``id``, ``neighbour_id``, ``cosine``, ``place``) and the fraction of all ordered pairs compared."""

    neighbours: DataFrame
    compared_share: float


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))


def _is_candidate_ring(
    angles: np.ndarray, inner: np.ndarray, outer: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Check whether a ring could contain a cosine >= ``thresholds``, given the queries' angles to its centroid."""
    return (
        np.maximum(angles - outer, inner - angles)
        <= _angles(thresholds) + BOUND_TOLERANCE
    )


def _iter_normalized_chunks(
    vectors: pa.Array | pa.ChunkedArray, centroids: np.ndarray, row_width: int = 0
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield L2-normalized chunks, sized to fit each vector's centroid scores or ``row_width`` values in memory."""
    step = max(1, MAX_SCORES // max(*centroids.shape, row_width))
    for start in range(0, len(vectors), step):
        yield slice(start, start + step), normalize_rows(
            to_matrix(vectors[start : start + step], centroids.shape[1])
        )


def _find_centres(
    vectors: DataFrame, width: int, n_cells: int, seed: int
) -> np.ndarray:
    """Run spherical k-means on a bounded sample in one task. The centroids affect search cost, but not results."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        points = normalize_rows(to_matrix(sample.sort_by("lot")["vector"], width))
        centroids = points[:n_cells]
        for _ in range(CENTRING_PASSES):
            sums = 1e-3 * centroids
            for chunk in np.array_split(points, SAMPLED_PER_CELL):
                scatter_add_rows(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
            centroids = normalize_rows(sums)
        return pa.table({"centre": from_matrix(centroids)})

    sample = sample_rows(vectors, ["id"], n_cells * SAMPLED_PER_CELL, seed).withColumn(
        "lot", shuffle_key(seed, "id")
    )
    return to_matrix(
        sample.groupBy()
        .applyInArrow(fit_centroids, "centre array<double>")
        .toArrow()["centre"],
        width,
    )


def _assign_blocks(
    vectors: DataFrame, centroids: Broadcast, block_size: int
) -> DataFrame:
    def assign_cells(batch: pa.Array) -> pa.Array:
        cosines = (
            normalized @ centroids.value.T
            for _, normalized in _iter_normalized_chunks(batch, centroids.value)
        )
        return from_matrix(
            np.vstack(
                [
                    np.c_[chunk.argmax(axis=1), _angles(chunk.max(axis=1))]
                    for chunk in cosines
                ]
            )
        )

    assigned_df = vectors.withColumn(
        "site", arrow_udf(assign_cells, "array<double>")("vector")
    )
    cells_df = materialize(
        assigned_df.selectExpr(
            "id", "vector", "int(site[0]) AS cell", "site[1] AS angle"
        )
    )
    return number_rows(cells_df, ["cell", "angle", "id"]).rows.withColumn(
        "shelf", integer_divide("position", block_size)
    )


def _search_block(
    queries: pa.Table, block: pa.Table, centroids: np.ndarray, k: int
) -> Iterator[pa.Table]:
    """Yield each query's top-k pairs in a block, plus rows without ids that count the pairs ``compared``."""
    block = block.sort_by("id")
    order = np.argsort(block["position"].to_numpy())
    block_vectors = normalize_rows(to_matrix(block["vector"], centroids.shape[1]))
    (cells, cell_indices), angles = (
        np.unique(block["cell"].to_numpy(), return_inverse=True),
        block["angle"].to_numpy(),
    )
    rings = [
        ring
        for members in np.split(order, run_starts(cell_indices[order])[1:])
        for ring in np.array_split(members, math.ceil(len(members) / VECTORS_PER_RING))
    ]
    for chunk, query_vectors in _iter_normalized_chunks(queries["vector"], centroids):
        top_k = TopKBuffer(queries["id"][chunk], block["id"], k)
        n_compared = 0
        query_angles = _angles(query_vectors @ centroids[cells].T)
        min_cosines = queries["floor"][chunk].to_numpy()
        nearest_cells = query_angles.argmin(axis=1)
        # Search the nearest cell first: its matches raise the threshold used to prune the other cells.
        for is_nearest, ring in (
            (is_nearest, ring) for is_nearest in (True, False) for ring in rings
        ):
            cell = cell_indices[ring[0]]
            thresholds = np.maximum(min_cosines, top_k.floors())
            is_candidate = _is_candidate_ring(
                query_angles[:, cell], angles[ring[0]], angles[ring[-1]], thresholds
            )
            rows = np.flatnonzero(
                is_candidate & ((nearest_cells == cell) == is_nearest)
            )
            top_k.offer(rows, ring, query_vectors[rows] @ block_vectors[ring].T)
            n_compared += len(rows) * len(ring)
        yield top_k.pairs(query_vectors, block_vectors)
        yield pa.table({"compared": [n_compared]})


def _visit(
    queries_df: DataFrame,
    blocks_df: DataFrame,
    centroids: Broadcast,
    k: int,
    block_size: int,
) -> DataFrame:
    """Search each query's assigned block. Heavily queried blocks are salted and replicated to bound the load per task."""

    def search_group(queries: pa.Table, block: pa.Table) -> pa.Table:
        empty_pairs = TopKBuffer(queries["id"][:0], block["id"], k).pairs(
            np.zeros((0, 1)), np.zeros((0, 1))
        )
        results = [
            empty_pairs,
            pa.table({"compared": [0]}),
            *_search_block(queries, block, centroids.value, k),
        ]
        return pa.concat_tables(results, promote_options="default")

    salts = materialize(
        queries_df.groupBy("shelf").agg(ceil(count("*") / block_size).alias("n_waves"))
    )
    query_side = join_table(queries_df, salts, "shelf").withColumn(
        "wave", pmod(xxhash64("id"), col("n_waves"))
    )
    block_side = blocks_df.join(salts, "shelf").withColumn(
        "wave", explode(sequence(lit(0), col("n_waves") - 1))
    )
    # Both sides derive from the same table, so re-alias their columns to avoid ambiguous references.
    query_side, block_side = (
        side.toDF(*side.columns).groupBy("shelf", "wave")
        for side in (query_side, block_side)
    )
    return materialize(
        query_side.cogroup(block_side).applyInArrow(
            search_group, f"{pair_schema(blocks_df)}, compared bigint"
        )
    )


def _candidate_blocks(blocks_df: DataFrame, centroids: Broadcast) -> Column:
    """Return the ids of the blocks to search for each ``vector``, given its cosine threshold (``floor``).

    The broadcast bounds table has one row per block, plus at most one more per cell.
    """
    angle_ranges = (
        blocks_df.groupBy("shelf", "cell")
        .agg(F.min("angle"), F.max("angle"))
        .toArrow()
        .sort_by("shelf")
    )
    bounds = blocks_df.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in angle_ranges.columns]
    )

    def select_blocks(batch: pa.Array, thresholds: pa.Array) -> pa.Array:
        block_ids, cell_ids, inner, outer = bounds.value
        starts, candidates = run_starts(block_ids), []
        for chunk, normalized in _iter_normalized_chunks(
            batch, centroids.value, len(cell_ids)
        ):
            angles = _angles(normalized @ centroids.value.T)[:, cell_ids]
            threshold = thresholds[chunk].to_numpy()[:, None]
            is_candidate = np.logical_or.reduceat(
                _is_candidate_ring(angles, inner, outer, threshold), starts, axis=1
            )
            offsets = np.append(0, np.cumsum(is_candidate.sum(axis=1)))
            candidates.append(
                pa.ListArray.from_arrays(
                    offsets, block_ids[starts][np.nonzero(is_candidate)[1]]
                )
            )
        return pa.concat_arrays(candidates)

    return arrow_udf(select_blocks, "array<bigint>").asNondeterministic()(
        "vector", "floor"
    )


def all_nearest_neighbours(
    vectors: DataFrame, width: int, k: int, seed: int = SEED
) -> ExactSearchResult:
    """Find the ``k`` nearest other rows for each row of a materialized table of ``id`` and non-zero ``vector``.

    Ties are broken by the smaller id. Pruning depends on how clustered the vectors are: on uniformly distributed,
    high-dimensional data, any exact method has to compare most pairs.
    """
    spark = vectors.sparkSession
    n_vectors = vectors.count()
    block_size = max(SHELF_NUMBERS // width, k + 1)
    if not n_vectors:
        return ExactSearchResult(
            spark.createDataFrame([], f"{pair_schema(vectors)}, place int"), 0.0
        )
    n_cells = min(math.ceil(2 * math.sqrt(n_vectors)), MAX_CELLS)
    centroids = spark.sparkContext.broadcast(
        _find_centres(vectors, width, n_cells, seed)
    )
    blocks_df = _assign_blocks(vectors, centroids, block_size)

    own_block_queries = blocks_df.select(
        "id", "vector", lit(NO_LOWER_BOUND).alias("floor"), "shelf"
    )
    results = _visit(own_block_queries, blocks_df, centroids, k, block_size)
    if n_vectors > block_size:
        thresholds = results.groupBy("id").agg(
            when(count("cosine") == k, F.min("cosine")).alias("floor")
        )
        queries = blocks_df.join(thresholds, "id", "left").withColumn(
            "floor", fill_null("floor", NO_LOWER_BOUND)
        )
        routed = queries.withColumn("reached", _candidate_blocks(blocks_df, centroids))
        routed = materialize(
            routed.select(
                "id",
                "vector",
                "floor",
                array_remove("reached", col("shelf")).alias("shelf"),
            )
        )
        results = results.union(
            _visit(
                routed.withColumn("shelf", explode("shelf")),
                blocks_df,
                centroids,
                k,
                block_size,
            )
        )
    neighbours = top_per_group(
        results.filter("compared IS NULL").drop("compared"),
        ["id"],
        neighbour_order(),
        k,
    )
    return ExactSearchResult(
        neighbours, results.agg(F.sum("compared")).first()[0] / n_vectors**2
    )
