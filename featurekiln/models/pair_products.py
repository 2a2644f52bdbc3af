"""Compute factor dot products for a table of user-item pairs without shuffling a vector for every pair."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, size

from featurekiln.functions.arrays import dot
from featurekiln.functions.hashing import hash64
from featurekiln.models import shards
from featurekiln.operators.frames import materialize
from featurekiln.operators.joins import fits_broadcast, join_table
from featurekiln.operators.parcels import (
    MESSAGE_SCHEMA,
    pack,
    to_records,
    settle,
    unpack,
)

SIDES = ("user", "item")
PAIR_DTYPE = np.dtype([(side, "i8") for side in SIDES])
PAIRS_PER_BLOCK, PAIRS_AT_ONCE = 500_000, 2**12


def _compute_dot_products(
    pairs: DataFrame, users: DataFrame, items: DataFrame, rank: int
) -> DataFrame:
    """Compute dot products on a square block grid, sending each user vector to one row and each item vector to one column."""
    grid_size = max(1, math.ceil(math.sqrt(pairs.count() / PAIRS_PER_BLOCK)))
    n_blocks = grid_size**2
    factor_dtype = np.dtype([("id", "i8"), ("vector", "f8", (rank,))])
    n_shards = max(
        n_blocks, math.ceil((users.count() + items.count()) / PAIRS_PER_BLOCK)
    )

    def partition_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = to_records(
                **{side: batch[side].to_numpy().astype(np.int64) for side in SIDES}
            )
            yield pack(
                hash64(records["user"]) % grid_size * grid_size
                + hash64(1, records["item"]) % grid_size,
                records,
            )

    def multiply_factors(
        block: pa.Table, messages: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        block_pairs = unpack(block, PAIR_DTYPE)
        factors = [
            shards.by_id(unpack(messages, factor_dtype, kind))
            for kind in range(len(SIDES))
        ]
        factor_indices = np.array(
            [
                shards.places_of(block_pairs[side], entries)
                for side, entries in zip(SIDES, factors)
            ]
        )
        matched = np.flatnonzero((factor_indices >= 0).all(axis=0))
        for chunk in np.split(
            matched, range(PAIRS_AT_ONCE, len(matched), PAIRS_AT_ONCE)
        ):
            terms = np.multiply(
                *[
                    entries["vector"][indices]
                    for entries, indices in zip(factors, factor_indices[:, chunk])
                ]
            )
            # Sum from left to right to match the floating-point rounding of ``dot``.
            yield pa.record_batch(
                {side: block_pairs[side][chunk] for side in SIDES}
                | {"_dot": terms.cumsum(axis=1)[:, -1]}
            )

    user_shards, item_shards = (
        shards.from_vectors(
            table.selectExpr(f"bigint({side}) AS id", f"{side}_factors AS vector"),
            n_shards,
        )
        for side, table in zip(SIDES, (users, items))
    )
    with settle(
        pairs.select(*SIDES)
        .dropna()
        .distinct()
        .mapInArrow(partition_pairs, MESSAGE_SCHEMA),
        n_blocks,
    ) as blocks:
        requests = shards.routes_of(
            blocks.rows,
            lambda block: [unpack(block, PAIR_DTYPE)[side] for side in SIDES],
            n_shards,
        )
        with settle(requests, n_shards) as routes:
            model = user_shards.union(item_shards.withColumn("kind", lit(1)))
            messages = shards.send(
                routes, model, lambda shard, kind: unpack(shard, factor_dtype, kind)
            )
            return materialize(
                blocks.meet(
                    messages, multiply_factors, "user bigint, item bigint, _dot double"
                )
            )


def with_prediction_terms(
    pairs: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Add ``user_bias``, ``item_bias`` and the ``_dot`` product of the factors; null where an id is unknown."""
    if fits_broadcast(items) or users.isEmpty():
        joined = join_table(join_table(pairs, users, "user"), items, "item")
        return joined.withColumn("_dot", dot("user_factors", "item_factors"))
    products = _compute_dot_products(
        pairs, users, items, users.select(size("user_factors")).first()[0]
    )
    joined = join_table(
        join_table(pairs, users.drop("user_factors"), "user"),
        items.drop("item_factors"),
        "item",
    )
    return join_table(joined, products, list(SIDES))
