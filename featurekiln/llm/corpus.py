"""Corpus table schemas and helpers for reading, staging, filtering and sampling DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from featurekiln.functions.values import as_column
from featurekiln.sources.files import join_path, new_staging_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        join_path(input_dir, f"{name}.parquet")
    )


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared staging directory and read it back, so executor loss does not recompute its lineage.

    The shuffle files are no longer needed after the write, so Spark is configured to clean them up immediately.
    """
    spark = df.sparkSession
    staging_path = new_staging_path(spark)
    previous_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(staging_path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(df.schema).parquet(staging_path)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text)), lit(""))


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once. Existing columns with the same names are replaced."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def filter_rows(
    df: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame],
    input_cols: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Apply ``filter_fn`` and preserve the original columns. Only ``input_cols`` are exposed to it by name."""
    renamed_df = df.toDF(
        *[name if name in input_cols else temp_column_name() for name in df.columns]
    )
    return filter_fn(renamed_df).select(renamed_df.columns).toDF(*df.columns)


def sample_by_key(df: DataFrame, key: Column | str, size: int) -> DataFrame:
    """Return one row for each of the ``size`` keys with the smallest hashes, independent of partitioning."""
    key_hash = xxhash64(as_column(key))
    smallest_hashes = (
        df.select(key_hash.alias("draw")).distinct().orderBy("draw").limit(size)
    )
    max_hash = smallest_hashes.agg(F.max("draw")).first()[0]
    sampled_df = df.filter(key_hash <= lit(max_hash)).select(
        key_hash.alias("draw"), F.struct("*").alias("row")
    )
    return sampled_df.groupBy("draw").agg(F.min("row").alias("row")).select("row.*")
