"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers.

Row ``r`` of the sorted table maps to position ``p(r)``, which is slot ``p(r) // n_shards`` of shard
``p(r) % n_shards``. Shard sizes therefore differ by at most one row, and slots are contiguous. The permutation is
invertible: the seed and row count are enough to map any row to its slot, or any slot back to its row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
)

from featurekiln.llm.batches import splitmix64
from featurekiln.llm.corpus import stage, temp_column_name, with_struct_fields
from featurekiln.operators.ordering import NumberedRows, running_sums
from featurekiln.session import get_max_group_rows, get_shuffle_partitions

FEISTEL_ROUNDS = 8
# Unlike a struct, numeric keys are joined without a cast, so the join and the window can share one shuffle.
ROW_KEY = ["order_hash", "content"]


@dataclass(frozen=True)
class Permutation:
    """A seeded, invertible permutation of ``0 .. size - 1``."""

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        return self._walk(row_numbers, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return splitmix64(
            splitmix64(np.array([self.seed]))
            + np.arange(FEISTEL_ROUNDS, dtype=np.uint64)
        )

    def _feistel(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Permute values over the smallest even bit width that fits ``size``. Reversing the keys gives the inverse."""
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64(2**half_bits - 1)
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        return right << half_bits | left

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Cycle-walk each value until it is back in range, which takes at most four steps on average."""
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} can be permuted.")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._feistel(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def _as_function(permutation: Permutation) -> Callable:
    @arrow_udf("bigint")
    def position(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return position


def _explode_ranges(ranges_df: DataFrame, chunk_size: int) -> DataFrame:
    """Explode each row into ``n`` rows numbered from ``first``, spread across tasks in chunks of bounded size."""
    bounds_df = ranges_df.withColumn("last", col("first") + col("n") - 1)
    chunks_df = bounds_df.select(
        "row",
        "last",
        explode(sequence("first", "last", lit(chunk_size))).alias("start"),
    )
    row_numbers = sequence("start", least(col("start") + chunk_size - 1, "last"))
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(ranges_df.sparkSession), "start"
    )
    return repartitioned_df.select("row", explode(row_numbers).alias("first"))


def _number_rows(df: DataFrame, order_cols: Sequence[str]) -> NumberedRows:
    """Assign 0-based row numbers. Only the keys are sorted; full rows are shuffled once, to join in their numbers.

    The sort key ends with a hash of the full row, which breaks ties and spreads hot ``order_cols`` values across tasks.
    If any row has too many duplicates for one task, duplicates are aggregated before the shuffle and exploded after.
    """
    rows_df = df.select(struct("*").alias("row"), struct(*order_cols).alias("order"))
    keyed_df = rows_df.selectExpr(
        "*", "xxhash64(order) AS order_hash", "xxhash64(string(row)) AS content"
    )
    counts_df = stage(
        keyed_df.groupBy("order", *ROW_KEY).agg(count("*").alias("copies"))
    )
    n_rows, max_copies = (
        n or 0 for n in counts_df.agg(F.sum("copies"), F.max("copies")).first()
    )
    cumulative_df = running_sums(counts_df, [], ["order", "content"], ["copies"])
    offsets_df = cumulative_df.selectExpr(*ROW_KEY, "copies_so_far - copies AS first")

    max_group_rows = get_max_group_rows(df.sparkSession)
    is_skewed = max_copies > max_group_rows
    weighted_df = (
        keyed_df.groupBy("row", *ROW_KEY).agg(count("*").alias("n"))
        if is_skewed
        else keyed_df.withColumn("n", lit(1))
    )
    running_window = (
        Window.partitionBy(*ROW_KEY)
        .orderBy(*ROW_KEY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranges_df = weighted_df.join(offsets_df, ROW_KEY).withColumn(
        "first", col("first") + F.sum("n").over(running_window) - col("n")
    )
    temp_col = temp_column_name()
    numbered_df = (
        _explode_ranges(ranges_df, max_group_rows) if is_skewed else ranges_df
    ).select("row.*", col("first").alias(temp_col))
    return NumberedRows(
        numbered_df.withColumn("row_number", col(temp_col)).drop(temp_col), n_rows
    )


def assign_shards(
    df: DataFrame, order_cols: Sequence[str], n_shards: int, seed: int = 0
) -> DataFrame:
    """Add ``row_number`` (0-based, ordered by ``order_cols``), ``shard`` and ``slot``.

    The result depends only on the rows and the seed, not on input partitioning. Nulls sort first, ties are broken by
    row hash, and each duplicate row gets its own slot. If there are fewer rows than shards, the last shards
    are empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered_df, n_rows = _number_rows(df, order_cols)
    position = _as_function(Permutation(n_rows, seed))("row_number")
    shard = (position % n_shards).cast("int")
    slot = call_function("div", position, lit(n_shards))
    return with_struct_fields(
        numbered_df, struct(shard.alias("shard"), slot.alias("slot"))
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 20_000
) -> DataFrame:
    """Write the rows in slot order to ``shard=S/shard_file=N`` Parquet partitions and return them as read back.

    Work is partitioned by file, so many tasks can write a single large shard. Rows are staged before repartitioning so
    that the row-numbering shuffle and this one never occupy disk at the same time. If the input already has a
    ``shard_file`` column, underscores are appended to the partition column name until it is unique.
    """
    file_col = "shard_file"
    while file_col in map(str.lower, sharded_df.columns):
        file_col += "_"
    output_df = stage(sharded_df).withColumn(
        file_col, call_function("div", col("slot"), lit(rows_per_file))
    )
    sorted_df = output_df.repartition("shard", file_col).sortWithinPartitions(
        "shard", file_col, "slot"
    )
    sorted_df.write.partitionBy("shard", file_col).parquet(path, compression="zstd")
    return (
        sharded_df.sparkSession.read.schema(output_df.schema)
        .parquet(path)
        .drop(file_col)
    )
