"""Row numbering, running sums and top-k selection under an explicit sort order.

A window function processes each group in a single task. When a group, or the whole table, is too large for that, the
rows are range-partitioned into evenly sized blocks instead. Blocks are processed independently and exchange only one
summary row each. The sort order should be unique within a group; ties are broken arbitrarily.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from featurekiln.functions.values import constant, fill_null
from featurekiln.operators.frames import materialize
from featurekiln.session import get_max_group_rows

Order = Sequence[Column | str]

BLOCK = "_block"
PLACE_IN_BLOCK = "_place_in_block"
# Spark pushes a rank filter below the shuffle (window group limit) only for limits up to this value.
MAX_TRIMMED_RANK = 1000
MAX_LISTED_GROUPS = 1000


class NumberedRows(NamedTuple):
    """A numbered DataFrame and its total row count."""

    rows: DataFrame
    total: int


def _sort_into_blocks(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort the rows, then materialize them so partition boundaries are never resampled."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The lower 33 bits of this ID are the row index within the partition.
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return materialize(
        sorted_df.withColumns({BLOCK: spark_partition_id(), PLACE_IN_BLOCK: row_index})
    )


def _per_block(values: dict[int, object], data_type: str) -> Column:
    block_values = [
        values.get(block_id) for block_id in range(max(values, default=0) + 1)
    ]
    return constant(block_values, f"array<{data_type}>")[col(BLOCK)]


def _summarize_blocks(blocks: DataFrame, *aggregates: Column) -> list:
    return sorted(
        blocks.groupBy(BLOCK).agg(*aggregates).collect(), key=lambda row: row[BLOCK]
    )


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return (
        df.groupBy(*keys).agg(count("*").alias("_size")).agg(F.max("_size")).first()[0]
        or 0
    )


def number_rows(df: DataFrame, order: Order, name: str = "position") -> NumberedRows:
    """Assign global zero-based row numbers in the given order, using one range shuffle."""
    if not order:
        raise ValueError(
            "Rows have no order of their own; name the columns that give one."
        )
    blocks = _sort_into_blocks(df, order)
    block_sizes = dict(_summarize_blocks(blocks, count("*")))
    offsets = dict(zip(block_sizes, accumulate(block_sizes.values(), initial=0)))
    numbered = blocks.withColumn(
        name, _per_block(offsets, "bigint") + col(PLACE_IN_BLOCK)
    )
    return NumberedRows(numbered.drop(BLOCK, PLACE_IN_BLOCK), sum(block_sizes.values()))


def _window_sums(
    df: DataFrame, keys: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {f"{name}_so_far": F.sum(name).over(running_window) for name in columns}
        | {f"{name}_total": F.sum(name).over(full_window) for name in columns}
    )


def _sums_in_other_blocks(
    blocks: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute per-block sum offsets for groups that span block boundaries. A block has at most two such groups."""
    subtotals = blocks.groupBy(BLOCK, *keys).agg(
        lit(1).alias("_parts"), *[F.sum(name).alias(name) for name in columns]
    )
    spanning_groups = _window_sums(
        subtotals, keys, [BLOCK], ["_parts", *columns]
    ).filter("_parts_total > 1")
    return materialize(
        spanning_groups.select(
            *[col(name).alias(f"_of_{name}") for name in (BLOCK, *keys)],
            *[
                (col(f"{name}_so_far") - col(name)).alias(f"_other_{name}_so_far")
                for name in columns
            ],
            *[
                (col(f"{name}_total") - col(name)).alias(f"_other_{name}_total")
                for name in columns
            ],
        )
    )


def _sums_by_blocks(
    df: DataFrame, keys: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    blocks = _sort_into_blocks(df, [*keys, *order])
    offsets = _sums_in_other_blocks(blocks, keys, columns)
    local_sums = _window_sums(blocks, [BLOCK, *keys], [PLACE_IN_BLOCK], columns)
    join_conditions = [
        col(name).eqNullSafe(col(f"_of_{name}")) for name in (BLOCK, *keys)
    ]
    sum_columns = [
        f"{name}_{suffix}" for name in columns for suffix in ("so_far", "total")
    ]
    return (
        local_sums.join(broadcast(offsets), join_conditions, "left")
        .withColumns(
            {name: col(name) + fill_null(f"_other_{name}", 0) for name in sum_columns}
        )
        .drop(BLOCK, PLACE_IN_BLOCK, *offsets.columns)
    )


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Sequence[str],
    longest: int | None = None,
) -> DataFrame:
    """Add the per-group running sum ``<column>_so_far``, including the current row, and total ``<column>_total``.

    The summed columns must not contain nulls. ``longest`` is a known upper bound on group size, which can avoid a
    counting pass. Without keys, the whole table is one group. Only hot groups are range-partitioned, unless there are
    more than ``MAX_LISTED_GROUPS`` of them.
    """
    if not keys:
        return _sums_by_blocks(df, keys, order, columns)
    max_rows = get_max_group_rows(df.sparkSession)
    key_hash = xxhash64(*keys)
    if longest is not None and longest <= max_rows:
        return _window_sums(df, keys, order, columns)
    hot_keys = [
        value
        for value, _ in df.groupBy(key_hash)
        .count()
        .filter(col("count") > max_rows)
        .take(MAX_LISTED_GROUPS + 1)
    ]
    if not hot_keys:
        return _window_sums(df, keys, order, columns)
    if len(hot_keys) > MAX_LISTED_GROUPS:
        return _sums_by_blocks(df, keys, order, columns)
    small_group_sums = _window_sums(
        df.filter(~key_hash.isin(hot_keys)), keys, order, columns
    )
    return small_group_sums.unionByName(
        _sums_by_blocks(df.filter(key_hash.isin(hot_keys)), keys, order, columns)
    )


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    size: str | None = None,
    longest: int | None = None,
) -> DataFrame:
    """Assign zero-based row numbers within each group. ``size`` optionally names a column for the group's row count."""
    counted = running_sums(
        df.withColumn("_row", lit(1)), keys, order, ["_row"], longest
    )
    new_columns = {name: col("_row_so_far") - 1} | (
        {size: col("_row_total")} if size else {}
    )
    return counted.withColumns(new_columns).drop("_row", "_row_so_far", "_row_total")


def number_runs(df: DataFrame, column: str, order: Order, name: str) -> DataFrame:
    """Number rows from 0, resetting whenever ``column`` is null or differs from the previous row."""
    blocks = _sort_into_blocks(df, order)
    value = col(column)
    row_index = col(PLACE_IN_BLOCK)
    window = Window.partitionBy(BLOCK).orderBy(row_index)
    continues_run = fill_null(value == lag(value).over(window), False)
    run_start = F.max(when(~continues_run, row_index)).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_runs = materialize(blocks.withColumn(name, row_index - run_start))

    summaries = _summarize_blocks(
        local_runs,
        min_by(value, row_index),
        max_by(value, row_index),
        max_by(name, row_index) + 1,
        count("*"),
    )
    offsets, run_value, run_length = {}, None, 0
    for block_id, first_value, last_value, last_length, block_size in summaries:
        offsets[block_id] = (
            run_length if first_value is not None and first_value == run_value else 0
        )
        run_value = last_value
        run_length = last_length + (
            offsets[block_id] if last_length == block_size else 0
        )
    in_first_run = col(name) == row_index
    counter = col(name) + when(in_first_run, _per_block(offsets, "bigint")).otherwise(0)
    return local_runs.withColumn(name, counter).drop(BLOCK, PLACE_IN_BLOCK)


def top_rows(df: DataFrame, order: Order, k: int, name: str = "place") -> DataFrame:
    """Return the top ``k`` rows with a one-based rank. Each task retains only its local top ``k``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(name, row_number().over(Window.orderBy(*order)))
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, name: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows of each group with a one-based rank."""
    if k <= MAX_TRIMMED_RANK:
        ranked = df.withColumn(
            name, row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = number_within(df, keys, order, name).withColumn(name, col(name) + 1)
    return ranked.filter(col(name) <= k).withColumn(name, col(name).cast("int"))


def most_frequent_keys(
    df: DataFrame, key: str, k: int, name: str = "n_rows"
) -> DataFrame:
    """Return the ``k`` most frequent non-null keys and their counts, breaking ties by ascending key."""
    counts = df.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias(name))
    return counts.orderBy(desc(name), key).limit(k)


def index_by_first_appearance(
    df: DataFrame, key: str, order: Sequence[str], name: str
) -> NumberedRows:
    """Map each key to a consecutive zero-based index in order of first appearance."""
    first_seen = df.groupBy(key).agg(F.min(struct(*order)).alias("_first"))
    numbered = number_rows(first_seen, ["_first", key], name)
    return NumberedRows(numbered.rows.drop("_first"), numbered.total)


def drop_boundary_groups(df: DataFrame, key: str, order: str) -> DataFrame:
    """Drop the groups containing the first and last rows, which may be truncated in a slice of a larger file."""
    first_key, last_key = df.agg(min_by(key, order), max_by(key, order)).first()
    return df.filter(~col(key).eqNullSafe(first_key) & ~col(key).eqNullSafe(last_key))
