"""Alternating least squares (ALS) that never reshuffles the ratings and supports any number of ratings per id.

The ratings are bucketed once by user and once by item. A routing table records which vectors each block needs from each
shard, so a half-step shuffles only vectors, each at most once per block. Hot ids are salted across several blocks.
Normal equations are sums over ratings, so a hot id's partial sums merge into its full system, which is solved once.

To reuse each shuffled vector for as many ratings as possible, blocks are as large as a task can handle once every core
has one, and ids with the same most-rated counterpart are co-located. Neither optimization affects the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, pmod, struct, xxhash64

from featurekiln.functions.hashing import random_vectors
from featurekiln.models import shards
from featurekiln.operators.frames import materialize
from featurekiln.operators.joins import join_table
from featurekiln.operators.ordering import running_sums
from featurekiln.operators.parcels import (
    MESSAGE_SCHEMA,
    deliver,
    iter_chunks,
    pack,
    to_records,
    run_starts,
    settle,
    unpack,
)
from featurekiln.session import get_max_group_rows

RATINGS_PER_BLOCK = 50_000
MOST_RATINGS_PER_BLOCK = 4_000_000
MOST_VECTORS_PER_BLOCK = 500_000
VALUES_PER_BATCH = 2**21
RATING_DTYPE = np.dtype(
    [("id", "i8"), ("other", "i8"), ("rating", "f8"), ("is_split", "?")]
)
# Message kinds for the vectors sent to a block.
OTHERS, OWN = 0, 1


@dataclass(frozen=True)
class DotProductLoss:
    """Squared error between ratings and dot products, with L2 regularization scaled by each id's rating count."""

    rank: int
    penalty: float
    needs_own_vectors: ClassVar[bool] = False

    @property
    def width(self) -> int:
        return self.rank

    @property
    def layout(self) -> np.dtype:
        return np.dtype([("id", "i8"), ("vector", "f8", (self.width,))])

    def start(self, ids: np.ndarray, seed: int) -> np.ndarray:
        return random_vectors(seed, ids, self.width, 1 / math.sqrt(self.rank))

    def linear_system(
        self,
        own_vectors: np.ndarray | None,
        other_vectors: np.ndarray,
        ratings: np.ndarray,
    ) -> np.ndarray:
        """Build the augmented matrix, one row per rating: the coefficients of the id's new vector, then the target."""
        return np.column_stack([other_vectors, ratings])

    def ridge(self, n_ratings: np.ndarray) -> np.ndarray:
        """Return the L2 regularization weight for each vector entry, given a column of rating counts per id."""
        return self.penalty * n_ratings

    def solve(self, ids: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Solve for each id's vector, given the sums from ``normal_equations``."""
        equations = sums[:, :-1].reshape(-1, self.width, self.width + 1).copy()
        diagonal = np.arange(self.width)
        equations[:, diagonal, diagonal] += self.ridge(sums[:, -1:])
        return to_records(
            id=ids,
            vector=np.linalg.solve(equations[..., :-1], equations[..., -1:])[..., 0],
        )


def normal_equations(
    ids: np.ndarray, system: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, each id's first row index and its flattened normal equations followed by its row count.

    ``ids`` must be sorted. Ids with similar row counts are padded to the same length, so each batch needs only one
    matrix multiplication.
    """
    starts = run_starts(ids)
    padded = np.vstack([system, np.zeros(system.shape[1])])
    sizes = np.diff(starts, append=len(ids))
    padded_lengths = 2 ** np.ceil(np.log2(sizes)).astype(int)
    for length in np.unique(padded_lengths):
        bucket = np.flatnonzero(padded_lengths == length)
        offsets = np.arange(length)
        batch_size = math.ceil(
            VALUES_PER_BATCH / system.shape[1] / max(length, system.shape[1])
        )
        for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            rows = padded[
                np.where(
                    offsets < sizes[batch, None], starts[batch, None] + offsets, -1
                )
            ]
            yield starts[batch], np.column_stack(
                [(rows[..., :-1].mT @ rows).reshape(len(batch), -1), sizes[batch]]
            )


def _block_count(ratings: DataFrame, side: str, other_side: str, n_ratings: int) -> int:
    """Return the smallest block count that keeps all cores busy and the expected vectors per block within the limit."""
    parallelism = min(
        math.ceil(n_ratings / RATINGS_PER_BLOCK),
        ratings.sparkSession.sparkContext.defaultParallelism,
    )
    limits = MOST_RATINGS_PER_BLOCK, MOST_VECTORS_PER_BLOCK
    min_blocks, max_blocks = (
        max(1, parallelism, math.ceil(n_ratings / limit)) for limit in limits
    )
    if min_blocks >= max_blocks:
        return min_blocks
    candidates = np.unique(
        np.geomspace(min_blocks, max_blocks, 16).round().astype(int)
    ).tolist()

    def estimate_vectors_per_block(n_blocks: int) -> Column:
        n_own = col(f"{side}_ratings")
        n_other = col(f"{other_side}_ratings")
        return F.sum(
            (1 - F.pow(1 - 1 / n_blocks, n_other)) / n_other + 1 / (n_blocks * n_own)
        )

    estimates = ratings.agg(*map(estimate_vectors_per_block, candidates)).first()
    return next(
        (
            count
            for count, n_vectors in zip(candidates, estimates)
            if n_vectors <= MOST_VECTORS_PER_BLOCK
        ),
        max_blocks,
    )


def _with_blocks(
    ratings: DataFrame, side: str, other_side: str, n_blocks: int
) -> DataFrame:
    """Assign each rating to a ``block`` and add an ``is_split`` flag for ids salted across several blocks."""
    n_salts = ceil(col(f"{side}_ratings") / get_max_group_rows(ratings.sparkSession))
    salted_block = pmod(xxhash64(side, pmod(F.hash(other_side), n_salts)), n_blocks)
    if n_blocks == 1:
        return ratings.withColumns({"block": salted_block, "is_split": n_salts > 1})
    locality_key = xxhash64(F.max(struct(f"{other_side}_ratings", other_side))).alias(
        "partner"
    )
    id_counts = (
        ratings.filter(n_salts <= 1)
        .groupBy(side)
        .agg(locality_key, F.count("*").alias("n"))
    )
    cumulative_counts = running_sums(id_counts, [], ["partner", side], ["n"])
    assignments = materialize(
        cumulative_counts.selectExpr(
            side, f"(n_so_far - n) * {n_blocks} DIV n_total AS block"
        )
    )
    block_columns = {"block": coalesce("block", salted_block), "is_split": n_salts > 1}
    return join_table(ratings, assignments, side).withColumns(block_columns)


class AlsHalfStep:
    """Solves for one side's vectors with the other side fixed. Blocks and routes live until ``exit_stack`` closes."""

    def __init__(
        self,
        ratings: DataFrame,
        side: str,
        other_side: str,
        n_ratings: int,
        loss: DotProductLoss,
        exit_stack: ExitStack,
    ):
        def to_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks, *fields = (
                    column.to_numpy(zero_copy_only=False) for column in batch.columns
                )
                yield pack(blocks, np.rec.fromarrays(fields, RATING_DTYPE))

        def get_required_ids(block: pa.Table) -> list[np.ndarray]:
            return [
                unpack(block, RATING_DTYPE)[name]
                for name in ("other", "id")[: 1 + loss.needs_own_vectors]
            ]

        n_blocks = _block_count(ratings, side, other_side, n_ratings)
        bucketed_df = _with_blocks(ratings, side, other_side, n_blocks)
        messages = bucketed_df.select(
            "block", side, other_side, "rating", "is_split"
        ).mapInArrow(to_messages, MESSAGE_SCHEMA)
        is_hot = col(f"{side}_ratings") > get_max_group_rows(ratings.sparkSession)
        self.loss = loss
        self.has_hot_ids = not ratings.filter(is_hot).isEmpty()
        self.blocks = exit_stack.enter_context(settle(messages, n_blocks))
        self.routes = exit_stack.enter_context(
            settle(
                shards.routes_of(self.blocks.rows, get_required_ids, n_blocks), n_blocks
            )
        )

    def start(self, seed: int) -> DataFrame:
        """Randomly initialize this side's vectors. A hot id gets the same vector from each of its blocks."""
        loss = self.loss
        n_shards = self.routes.n_addresses

        def init_vectors(block: pa.Table) -> pa.Table:
            ids = np.unique(unpack(block, RATING_DTYPE)["id"])
            return pa.table(
                pack(
                    shards.shard_of(ids, n_shards),
                    to_records(id=ids, vector=loss.start(ids, seed)),
                )
            )

        return self.blocks.rows.groupBy("address").applyInArrow(
            init_vectors, MESSAGE_SCHEMA
        )

    def solutions(self, own_vectors: DataFrame, other_vectors: DataFrame) -> DataFrame:
        """Return messages with the updated vectors, and ``ANSWER`` messages with the partial equations of hot ids."""
        loss = self.loss
        n_shards = self.routes.n_addresses

        def solve_block(
            block: pa.Table, messages: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            vectors_by_kind = {
                kind: shards.by_id(unpack(messages, loss.layout, kind))
                for kind in (OTHERS, OWN)
            }

            def get_vectors(ids: np.ndarray, kind: int) -> np.ndarray:
                return vectors_by_kind[kind]["vector"][
                    shards.places_of(ids, vectors_by_kind[kind])
                ]

            sorted_ratings = unpack(block, RATING_DTYPE)
            sorted_ratings = sorted_ratings.take(
                np.lexsort((sorted_ratings["other"], sorted_ratings["id"]))
            )
            starts = run_starts(sorted_ratings["id"])
            for ratings in np.split(
                sorted_ratings, starts[run_starts(starts // RATINGS_PER_BLOCK)][1:]
            ):
                current_vectors = (
                    get_vectors(ratings["id"], OWN) if loss.needs_own_vectors else None
                )
                system = loss.linear_system(
                    current_vectors,
                    get_vectors(ratings["other"], OTHERS),
                    ratings["rating"],
                )
                for rows, sums in normal_equations(ratings["id"], system):
                    ids, is_split = ratings["id"][rows], ratings["is_split"][rows]
                    yield pack(
                        shards.shard_of(ids[~is_split], n_shards),
                        loss.solve(ids[~is_split], sums[~is_split]),
                    )
                    yield shards.answer(ids[is_split], sums[is_split], n_shards)

        vectors = (
            other_vectors.union(own_vectors.withColumn("kind", lit(OWN)))
            if loss.needs_own_vectors
            else other_vectors
        )
        messages = shards.send(
            self.routes, vectors, lambda shard, kind: unpack(shard, loss.layout, kind)
        )
        return self.blocks.meet(messages, solve_block)

    def solve(self, own_vectors: DataFrame, other_vectors: DataFrame) -> DataFrame:
        loss = self.loss
        results = materialize(self.solutions(own_vectors, other_vectors))
        if not self.has_hot_ids:
            return results

        def solve_hot_ids(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(
                0, [("id", "i8"), ("sums", "f8", (loss.width * (loss.width + 1) + 1,))]
            )
            for chunk in iter_chunks(batches, shards.ANSWER_BYTES_AT_ONCE):
                totals = shards.folded(
                    np.concatenate([totals, unpack(chunk, totals.dtype, shards.ANSWER)])
                )
            yield pack(key[0].as_py(), loss.solve(totals["id"], totals["sums"]))

        is_partial = col("kind") == shards.ANSWER
        hot_vectors = deliver(
            results.filter(is_partial), self.routes.n_addresses
        ).applyInArrow(solve_hot_ids, MESSAGE_SCHEMA)
        return results.filter(~is_partial).union(hot_vectors)


def run_als(
    ratings: DataFrame, n_ratings: int, loss: DotProductLoss, sweeps: int, seed: int
) -> dict[str, DataFrame]:
    """Run ALS and return a DataFrame of ids and their ``vector`` for each of 'user' and 'item'.

    ``ratings`` is a materialized DataFrame with ``user``, ``item``, ``rating`` and the counts ``user_ratings`` and
    ``item_ratings``.
    """
    with ExitStack() as exit_stack:
        user_step = AlsHalfStep(ratings, "user", "item", n_ratings, loss, exit_stack)
        item_step = AlsHalfStep(ratings, "item", "user", n_ratings, loss, exit_stack)
        user_vectors, item_vectors = user_step.start(seed + 1), item_step.start(seed)
        for _ in range(sweeps):
            user_vectors = user_step.solve(user_vectors, item_vectors)
            item_vectors = item_step.solve(item_vectors, user_vectors)
    vectors = {"user": user_vectors, "item": item_vectors}
    return {
        side: shards.to_vectors(df, loss.layout, "double").toDF(side, "vector")
        for side, df in vectors.items()
    }
