"""Helpers for persisting, repartitioning and creating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import ArrayType, StructType

from featurekiln.functions.values import constant
from featurekiln.session import get_shuffle_partitions
from featurekiln.sources.files import new_staging_path

BYTES_PER_TASK = 8 * 2**20


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to the shared staging directory as Parquet and read it back.

    This truncates lineage in a way that survives executor loss, enables column pruning downstream, and gives the
    planner accurate size statistics. The files are deleted when the application ends.
    """
    staging_path = new_staging_path(df.sparkSession)
    df.write.partitionBy(*partition_by).parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which is close for stored tables but too high after joins and filters."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def source_bytes(df: DataFrame) -> int:
    """Return the size of the DataFrame's largest source table, which joins do not inflate. Unknown sizes count as 0."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return max((size for size in sizes if size != unknown_size), default=0)


def task_count(df: DataFrame) -> int:
    """Return a task count for expensive per-row work on a stored table: at least one per core, scaling with size."""
    spark = df.sparkSession
    tasks_by_size = min(
        estimated_bytes(df) // BYTES_PER_TASK, get_shuffle_partitions(spark)
    )
    return max(spark.sparkContext.defaultParallelism, tasks_by_size)


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a DataFrame that is too small to use all cores, ahead of expensive per-row work.

    Large DataFrames are returned unchanged. ``keys`` should have high cardinality to avoid partition skew.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *keys)
        if estimated_bytes(df) < cores * BYTES_PER_TASK
        else df
    )


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows of numbers, strings and lists without starting a Python worker."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(inline(constant(records, ArrayType(fields))))


def append(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_suffixed(df: DataFrame, suffix: str = "_y") -> DataFrame:
    """Drop every column whose name ends in ``suffix``, such as duplicate columns from a join."""
    return df.drop(*[name for name in df.columns if name.endswith(suffix)])
