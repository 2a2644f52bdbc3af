"""Approximate nearest neighbour search for every vector, by cosine similarity.

Vectors are compared only within small groups: random-projection LSH buckets, and each vector's current neighbourhood,
whose members are likely to be near each other (NN-Descent; Dong, Charikar and Li, 2011). A neighbourhood is revisited
only after it gains a member. Each pass generates a bounded number of candidates per vector. Passes continue until
recall, measured against an exact search for a small sample of vectors, reaches the target.

A comparison within a group is far cheaper than shuffling a vector to that group. Large tables therefore use larger
buckets, up to a cap, and enable NN-Descent, which adds one group per vector, only once recall from LSH alone plateaus.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from featurekiln.functions.values import shuffle_key
from featurekiln.operators.frames import append, materialize
from featurekiln.operators.joins import join_table
from featurekiln.operators.matrices import from_matrix, to_matrix, normalize_rows
from featurekiln.operators.ordering import top_per_group
from featurekiln.operators.sampling import SEED
from featurekiln.operators.similarity import (
    neighbour_order,
    top_k_pairs,
    exact_neighbours,
    pair_schema,
)

GROUP_SIZE, LARGEST_GROUP_SIZE = 128, 4096
# Beyond this many buckets per hash table, similar vectors rarely collide, so the bucket size grows instead.
FEW_BUCKETS = 128
# Recall has plateaued when a pass finds less than this fraction of the sample's missing neighbours.
SMALL_GAIN = 0.15
SCORES_AT_ONCE = 2**21
MAX_DIRECTIONS = 256
BUCKETS_PER_PASS = 4
PILOT_VECTORS = 512
MAX_PASSES = 1000
# The sample estimates recall to about 0.01, so this target keeps overall recall above 0.9.
TARGET_RECALL = 0.92


class NeighbourSearchResult(NamedTuple):
    """The neighbours found, the recall measured on the sample, and the mean number of comparisons per vector."""

    neighbours: DataFrame
    recall: float
    comparisons: float


def _lsh_buckets(n_buckets: int, width: int, rng: np.random.Generator) -> Column:
    """Assign each vector one bucket per hash table, concatenating hashes if a single one gives too few buckets."""
    n_hashes = max(1, math.ceil(math.log(n_buckets, MAX_DIRECTIONS)))
    n_directions = math.ceil(n_buckets ** (1 / n_hashes))
    tables = [
        [
            normalize_rows(rng.normal(size=(n_directions, width)))
            for _ in range(n_hashes)
        ]
        for _ in range(BUCKETS_PER_PASS)
    ]

    def assign_buckets(vectors: pa.Array) -> pa.Array:
        rows, buckets = to_matrix(vectors, width), []
        for bucket, projections in enumerate(tables):
            for directions in projections:
                bucket = bucket * n_directions + (rows @ directions.T).argmax(axis=1)
            buckets.append(bucket)
        return from_matrix(np.column_stack(buckets))

    return arrow_udf(assign_buckets, "array<bigint>")("vector")


def _salt_large_groups(memberships: DataFrame, size: int, seed: int) -> DataFrame:
    """Randomly split oversized groups into parts averaging at most ``2 * size`` members."""
    part_counts = memberships.groupBy("group").agg(
        ceil(count("*") / (2 * size)).alias("n_parts")
    )
    salt = pmod(shuffle_key(seed, "id", "group"), coalesce("n_parts", lit(1)))
    return memberships.join(part_counts.filter("n_parts > 1"), "group", "left").select(
        "id", "group", salt.alias("part")
    )


def _changed_circles(found: DataFrame) -> DataFrame:
    """Return the ``(id, group)`` memberships of each undirected neighbourhood with an edge marked ``is_new``."""
    endpoints = [("id", "neighbour_id"), ("neighbour_id", "id")]
    edges = append(
        found.select(col(src).alias("id"), xxhash64(dst).alias("group"), "is_new")
        for src, dst in endpoints
    )
    changed_groups = edges.filter("is_new").select("group").distinct()
    return edges.join(changed_groups, "group", "semi").select("id", "group").distinct()


def _search(
    vectors: DataFrame, width: int, k: int, recall: float, seed: int
) -> NeighbourSearchResult:
    def search_group(group: pa.Table) -> pa.Table:
        batch_size = math.ceil(SCORES_AT_ONCE / len(group))
        query_batches = (
            group.slice(offset, batch_size)
            for offset in range(0, len(group), batch_size)
        )
        return pa.concat_tables(
            [top_k_pairs(queries, group, width, k) for queries in query_batches]
        )

    n_vectors = vectors.count()
    rng = np.random.default_rng(seed)
    sample = materialize(vectors.orderBy(shuffle_key(seed, "id")).limit(PILOT_VECTORS))
    ground_truth = exact_neighbours(vectors, sample, width, k).groupBy("id")
    thresholds = materialize(
        ground_truth.agg(F.min("cosine").alias("bar"), count("*").alias("n_true"))
    )
    n_true = thresholds.agg(F.sum("n_true")).first()[0]
    found = vectors.sparkSession.createDataFrame(
        [], f"{pair_schema(vectors)}, is_new boolean"
    ).limit(0)
    group_size = min(max(GROUP_SIZE, n_vectors // FEW_BUCKETS), LARGEST_GROUP_SIZE)
    n_hits = 0
    n_comparisons = 0
    use_nn_descent = group_size == GROUP_SIZE
    for iteration in range(MAX_PASSES):
        if not n_true or n_hits >= recall * n_true:
            return NeighbourSearchResult(
                found.drop("is_new"),
                n_hits / n_true if n_true else 1.0,
                n_comparisons / max(n_vectors, 1),
            )
        hashed = vectors.select(
            "id",
            _lsh_buckets(math.ceil(n_vectors / group_size), width, rng).alias("groups"),
        )
        bucketed = hashed.select("id", explode("groups").alias("group"))
        memberships = materialize(
            bucketed.union(_changed_circles(found)) if use_nn_descent else bucketed
        )
        groups = _salt_large_groups(memberships, group_size, seed + iteration)
        n_comparisons += (
            groups.groupBy("group", "part")
            .count()
            .agg(expr("sum(count * (count - 1))"))
            .first()[0]
        )
        candidates = (
            groups.join(vectors, "id")
            .groupBy("group", "part")
            .applyInArrow(search_group, pair_schema(vectors))
        )
        pairs = (
            candidates.withColumn("is_new", lit(True))
            .union(found)
            .groupBy(*candidates.columns)
        )
        merged = pairs.agg(bool_and("is_new").alias("is_new"))
        found = materialize(
            top_per_group(merged, ["id"], neighbour_order(), k).drop("place")
        )
        n_prev_hits = n_hits
        n_hits = found.join(broadcast(thresholds), "id").filter("cosine >= bar").count()
        use_nn_descent |= n_hits - n_prev_hits < SMALL_GAIN * (n_true - n_prev_hits)
    raise RuntimeError(
        f"The search has not reached a recall of {recall} in {MAX_PASSES} passes."
    )


def search_neighbours(
    df: DataFrame,
    key: str,
    vector: str,
    width: int,
    k: int = 10,
    recall: float = TARGET_RECALL,
    seed: int = SEED,
) -> NeighbourSearchResult:
    """Find up to ``k`` neighbours per vector, as rows of ``place`` (rank), ``neighbour_id`` and exact ``cosine``.

    Vectors must be non-zero. The search achieves roughly the target ``recall`` or better. Because ties go to the
    smaller key, only the first ``k`` + 1 duplicates of a vector are searched; the rest reuse the neighbours of the
    last one searched.
    """
    fingerprint = concat_ws(":", shuffle_key(1, vector), shuffle_key(2, vector))
    vectors = materialize(
        df.select(
            col(key).alias("id"), col(vector).alias("vector"), fingerprint.alias("copy")
        )
    )
    representatives = materialize(
        top_per_group(vectors, ["copy"], ["id"], k + 1, "copy_no")
    )
    result = _search(representatives.select("id", "vector"), width, k, recall, seed)

    last_duplicates = representatives.filter(col("copy_no") > k).select("copy", "id")
    shared_neighbours = materialize(
        last_duplicates.join(result.neighbours, "id").withColumnRenamed("id", "lender")
    )
    propagated = join_table(
        vectors.select("id", "copy"), shared_neighbours, "copy", how="inner"
    ).filter("id > lender")
    ranked = top_per_group(
        result.neighbours.union(propagated.select(result.neighbours.columns)),
        ["id"],
        neighbour_order(),
        k,
    )
    return result._replace(
        neighbours=ranked.select(
            col("id").alias(key), "place", "neighbour_id", "cosine"
        )
    )
