"""Decoding and resizing of images stored in a binary column."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, percentile_approx

from featurekiln.functions.images import resized
from featurekiln.functions.jvm import register_java_udf
from featurekiln.operators.frames import ensure_parallelism
from featurekiln.sources.files import join_path
from featurekiln.sources.runs import Run

DECODED_SCHEMA = "width int, height int, data binary"
RESIZED_SCHEMA = "width int, height int, rgb binary, mean_level double"
# Approximate number of images per commit, which bounds the work lost when a job is interrupted.
IMAGES_PER_BATCH = 50_000_000


def decode_images(df: DataFrame, key: str, data_col: str) -> DataFrame:
    """Return the ``key`` and decoded ``image`` of each JPEG, dropping rows that are null or do not fully decode.

    Each task decodes its own rows, without a shuffle. ``image`` has the same ``width``, ``height`` and ``data``
    that Spark's image data source produces.
    """
    image = register_java_udf(df.sparkSession, "JpegDecoder", DECODED_SCHEMA)(
        col(data_col)
    )
    # Drop nulls with explode: a filter would be pushed below the projection and decode every image twice.
    return df.select(key, explode(array_compact(array(image))).alias("image"))


def _key_ranges(keys_df: DataFrame, key: str, batch_size: int) -> list[tuple[int, int]]:
    """Split the keys into inclusive (first, last) ranges of about ``batch_size`` keys each."""
    count, min_key, max_key = keys_df.agg(F.count(key), F.min(key), F.max(key)).first()
    n_ranges = math.ceil(count / batch_size)
    if n_ranges <= 1:
        return [(min_key, max_key)] * n_ranges
    quantiles = [index / n_ranges for index in range(1, n_ranges)]
    upper_bounds = sorted(
        {*keys_df.agg(percentile_approx(key, quantiles)).first()[0], max_key}
    )
    return list(zip([min_key, *[bound + 1 for bound in upper_bounds]], upper_bounds))


def resize_into_store(
    df: DataFrame,
    key: str,
    data_col: str,
    store_dir: str,
    shorter_side: int,
    images_per_wave: int = IMAGES_PER_BATCH,
) -> DataFrame:
    """Resize the valid JPEGs in a binary column, write them to ``<store_dir>/<shorter_side>`` and return that store.

    ``key`` is an integer image id. Each batch (wave) covers a key range, so it scans only its own part of a table
    stored in key order. Batches are committed independently and images already in the store are skipped, so an
    interrupted job resumes where it left off.
    """
    spark = df.sparkSession
    store = Run(spark, join_path(store_dir, str(shorter_side)))

    def read_store() -> DataFrame:
        reader = spark.read.schema(f"`{key}` bigint, {RESIZED_SCHEMA}")
        return reader.parquet(*[store.path(name) for name in store.names()])

    pending_df = df.select(col(key).cast("bigint"), data_col)
    n_committed = len(list(store.names()))
    if n_committed:
        pending_df = pending_df.join(read_store().select(key), key, "anti")
    for batch_id, (first, last) in enumerate(
        _key_ranges(pending_df.select(key), key, images_per_wave), n_committed
    ):
        images = decode_images(
            ensure_parallelism(pending_df.filter(col(key).between(first, last)), key),
            key,
            data_col,
        )
        resized_df = images.select(
            key, resized(col("image"), shorter_side).alias("new")
        ).select(key, "new.*")
        store.save(f"wave-{batch_id:06d}", resized_df)
    return read_store()
