"""Per-tree bootstrap sample counts for each row, as an array column that any task can compute independently."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, floor

from featurekiln.functions.hashing import random_uniform
from featurekiln.functions.values import shuffle_key
from featurekiln.operators.frames import task_count
from featurekiln.operators.matrices import from_matrix
from featurekiln.operators.sampling import SEED

POSITIONS_PER_BLOCK = 1024
SLICES, HASHES_AT_ONCE = 2**12, 512


def poisson_counts(hashes: np.ndarray, bags: Sequence[int], rate: float) -> np.ndarray:
    """Return one row of Poisson counts with mean ``rate`` per bag id in ``bags``, determined by ``hashes``."""
    support = np.arange(math.ceil(rate + 10 * math.sqrt(rate) + 10))
    log_factorials = np.cumsum(np.log(support.clip(1)))
    cdf = np.cumsum(np.exp(support * math.log(rate) - rate - log_factorials))
    # Inverse CDF lookup table. Most buckets map to a single count; the few that don't are marked with -1.
    edge_counts = np.searchsorted(cdf, np.arange(SLICES + 1) / SLICES, "right")
    lookup_table = np.where(np.diff(edge_counts) == 0, edge_counts[:-1], -1).astype(
        np.int32
    )
    draws = np.empty((len(bags), len(hashes)), np.int32)
    bag_ids = np.array(bags)[:, None]
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        uniforms = random_uniform(hashes[start : start + HASHES_AT_ONCE], bag_ids)
        counts = lookup_table.take((uniforms * SLICES).astype(np.int64))
        ambiguous_idx = np.flatnonzero(counts < 0)
        counts.flat[ambiguous_idx] = np.searchsorted(
            cdf, uniforms.take(ambiguous_idx), "right"
        )
        draws[:, start : start + HASHES_AT_ONCE] = counts
    return draws


def bootstrap_draws(
    keys: Sequence[str], bags: Sequence[int], rate: float = 1.0, seed: int = SEED
) -> Column:
    """Return a Poisson count with mean ``rate`` per bag id in ``bags``, determined by the row's keys and ``seed``."""

    def sample_counts(hashes: pa.Array) -> pa.Array:
        return from_matrix(poisson_counts(hashes.to_numpy(), bags, rate).T)

    return arrow_udf(sample_counts, "array<int>")(shuffle_key(seed, *keys))


def repartition_for_draws(df: DataFrame, position: str) -> DataFrame:
    """Repartition by position block and sort within partitions, so ``exact_draws`` computes each block about once."""
    block = floor(col(position) / POSITIONS_PER_BLOCK)
    return df.repartition(task_count(df), block).sortWithinPartitions(position)


def exact_draws(
    position: Column | str, n_rows: int, size: int, bags: int, seed: int = SEED
) -> Column:
    """Return sample counts from exactly ``size`` draws per bag, with replacement, over positions ``[0, n_rows)``.

    Each bag's draws are recursively split between the two halves of the range by binomial sampling, down to a single
    block. A task traverses only the paths to its own blocks, so individual draws are never materialized or shuffled.
    Positions at or beyond ``n_rows`` get zero counts.
    """

    def sample_block(block: int) -> np.ndarray:
        start = 0
        end = math.ceil(n_rows / POSITIONS_PER_BLOCK)
        counts = np.full(bags, size)
        while True:
            rng = np.random.default_rng([seed, size, start, end])
            mid = (start + end) // 2
            n_positions = (
                min(end * POSITIONS_PER_BLOCK, n_rows) - start * POSITIONS_PER_BLOCK
            )
            if mid == start:
                return rng.multinomial(counts, np.full(n_positions, 1 / n_positions)).T
            left_counts = rng.binomial(
                counts, (mid - start) * POSITIONS_PER_BLOCK / n_positions
            )
            start, end, counts = (
                (start, mid, left_counts)
                if block < mid
                else (mid, end, counts - left_counts)
            )

    def sample_counts(positions: pa.Array) -> pa.Array:
        blocks, offsets = np.divmod(positions.to_numpy(), POSITIONS_PER_BLOCK)
        draws = np.zeros((len(positions), bags), np.int32)
        in_range = positions.to_numpy() < n_rows
        for block in np.unique(blocks[in_range]).tolist():
            mask = in_range & (blocks == block)
            draws[mask] = sample_block(block)[offsets[mask]]
        return from_matrix(draws)

    return arrow_udf(sample_counts, "array<int>")(position)
