"""Exact-size sampling, train/validation splits, folds and bagging.

Randomness comes from hashing a seed with the row's ``keys``, which must uniquely identify it. Results are therefore
deterministic across runs, regardless of file order, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from featurekiln.functions.values import as_column, integer_divide, shuffle_key, uniform
from featurekiln.operators.frames import BYTES_PER_TASK, estimated_bytes, materialize
from featurekiln.operators.ordering import NumberedRows, number_rows, number_within
from featurekiln.operators.profiling import DATE_TYPES
from featurekiln.session import get_max_group_rows

SEED = 42
SKETCH_ACCURACY = 1000
DRAWS_PER_TASK = 5_000_000


def resolve_row_count(size: float, total: int) -> int:
    """Convert ``size`` to a row count: 0 to 1 is a fraction of ``total``, rounded down; larger values are counts."""
    if size < 0:
        raise ValueError("An amount of rows cannot be negative.")
    return (
        math.floor(Fraction(str(size)) * total) if size <= 1 else min(int(size), total)
    )


def split_at(
    position: Column | str, n_first: int, first: str = "train", rest: str = "valid"
) -> Column:
    """Return the split label: ``first`` for the first ``n_first`` positions and ``rest`` otherwise."""
    return when(as_column(position) < n_first, first).otherwise(rest)


def split_by_quota(
    position: Column | str, quotas: Mapping[str, int], rest: str = "train"
) -> Column:
    """Assign consecutive positions to each named split up to its quota, and the remainder to ``rest``."""
    boundaries = zip(quotas, accumulate(quotas.values()))
    return coalesce(
        *[when(as_column(position) < end, label) for label, end in boundaries],
        lit(rest),
    )


def shuffle_rows(
    df: DataFrame, keys: Sequence[str], name: str = "position", seed: int = SEED
) -> NumberedRows:
    """Assign zero-based row numbers in random order."""
    return number_rows(df, [shuffle_key(seed, *keys), *keys], name)


def split_in_order(
    df: DataFrame,
    order: Sequence[Column | str],
    train_size: float,
    name: str = "split",
    rest: str = "valid",
) -> DataFrame:
    """Label the first ``train_size`` rows (a fraction or a count) as 'train' and the remainder as ``rest``."""
    numbered_df, total = number_rows(df, order, name)
    return numbered_df.withColumn(
        name, split_at(name, resolve_row_count(train_size, total), rest=rest)
    )


def split_at_random(
    df: DataFrame,
    keys: Sequence[str],
    train_size: float,
    name: str = "split",
    seed: int = SEED,
) -> DataFrame:
    """Randomly label exactly ``train_size`` rows (a fraction or a count) as 'train' and the remainder as 'valid'."""
    return split_in_order(df, [shuffle_key(seed, *keys), *keys], train_size, name)


def hold_out_at_random(
    df: DataFrame,
    keys: Sequence[str],
    share: float = 0.2,
    holdout: int = 0,
    name: str = "split",
    seed: int = SEED,
) -> DataFrame:
    """Label a random ``share`` of the rows, rounded down, as 'valid'. Each ``holdout`` index selects a disjoint set."""
    shuffled_df, total = shuffle_rows(df, keys, name, seed)
    is_holdout = (
        holdout_number(name, resolve_row_count(share, total), holdout + 1) == holdout
    )
    return shuffled_df.withColumn(name, when(is_holdout, "valid").otherwise("train"))


def holdout_number(position: Column | str, size: int, n_holdouts: int) -> Column:
    """Assign positions to ``n_holdouts`` consecutive sets of exactly ``size`` rows. Remaining rows get null."""
    return when(
        as_column(position) < size * n_holdouts, integer_divide(position, max(size, 1))
    ).cast("int")


def fold_number(position: Column | str, folds: int) -> Column:
    """Assign every position to a fold round-robin, so fold sizes differ by at most one."""
    return (as_column(position) % folds).cast("int")


def _last_rows(keys_df: DataFrame, n_last: int, total: int) -> DataFrame:
    """Return the last ``n_last`` rows of a DataFrame when sorted by all of its columns."""
    descending = [desc(name) for name in keys_df.columns]
    # A top-k collects k rows from every task into a single partition, so use it only when that total is small.
    if n_last * max(
        1, estimated_bytes(keys_df) // BYTES_PER_TASK
    ) <= get_max_group_rows(keys_df.sparkSession):
        return keys_df.orderBy(*descending).limit(n_last)
    first_field = keys_df.schema.fields[0]
    if isinstance(first_field.dataType, (NumericType, *DATE_TYPES)):
        # Pre-filter so only the tail is sorted, using a quantile below the cutoff by more than the sketch's error.
        probability = max(0.0, 1 - n_last / total - 2 / SKETCH_ACCURACY)
        lower_bound = keys_df.agg(
            percentile_approx(first_field.name, probability, SKETCH_ACCURACY)
        )
        keys_df = keys_df.filter(col(first_field.name) >= lower_bound.scalar())
    return number_rows(keys_df, descending, "_from_end").rows.filter(
        col("_from_end") < n_last
    )


def is_among_last(
    df: DataFrame, order: Sequence[str], n_last: int, total: int
) -> Column:
    """Build a predicate for the last ``n_last`` of ``total`` rows. ``order`` must be a unique, non-null sort key.

    Only the cutoff row is looked up, using just the sort columns; the full table is not sorted.
    """
    if n_last == 0:
        return lit(False)
    tail_df = _last_rows(df.select(*order), n_last, total)
    # Collect the cutoff as strings so timestamps are not converted to the driver's local time zone.
    min_key = F.min(struct(*order))
    cutoff = tail_df.agg(*[min_key[name].cast("string") for name in order]).first()
    cutoff_values = [
        lit(text).cast(df.schema[name].dataType).alias(name)
        for name, text in zip(order, cutoff)
    ]
    return struct(*order) >= struct(*cutoff_values)


def sample_without_replacement(
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    bags: int = 1,
    total: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer, independently for each ``bag``.

    Each bag takes the rows with its smallest random values. Only rows below a threshold slightly above the expected
    cutoff are shuffled. The threshold is doubled until every bag has enough rows.
    """
    total = df.count() if total is None else total
    size = min(size, total)
    bag_rows = df.withColumn("bag", explode(sequence(lit(0), lit(bags - 1))))
    if size in (0, total):
        return bag_rows.filter(lit(size > 0))
    bag_rows = bag_rows.withColumn("_lot", uniform(seed, "bag", *keys))
    threshold = (size + 6 * math.sqrt(size) + 20) / total
    while True:
        candidates = materialize(bag_rows.filter(col("_lot") < threshold))
        counts = [row["count"] for row in candidates.groupBy("bag").count().collect()]
        if threshold >= 1 or (len(counts) == bags and min(counts) >= size):
            break
        threshold *= 2
    ranked = number_within(
        candidates, ["bag"], ["_lot", *keys], "_place", longest=max(counts, default=0)
    )
    return ranked.filter(col("_place") < size).drop("_lot", "_place")


def sample_rows(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer."""
    return sample_without_replacement(df, keys, size, seed=seed).drop("bag")


def sample_with_replacement(
    numbered: NumberedRows, position: str, size: int, bags: int = 1, seed: int = SEED
) -> DataFrame:
    """Draw exactly ``size`` samples per ``bag``, returning each sampled row once with its count in ``draws``."""
    spark = numbered.rows.sparkSession
    n_draws = bags * size if numbered.total else 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_draws / DRAWS_PER_TASK)
    )
    draws = spark.range(0, n_draws, 1, n_partitions).select(
        (col("id") % bags).cast("int").alias("bag"),
        pmod(shuffle_key(seed, "id"), lit(max(numbered.total, 1))).alias(position),
    )
    counts = (
        draws.repartition(n_partitions, position)
        .groupBy(position, "bag")
        .agg(count("*").alias("draws"))
    )
    return numbered.rows.join(counts, position)
