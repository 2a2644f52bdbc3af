"""Batching of token sequences for neural network training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from featurekiln.functions.values import integer_divide, shuffle_key
from featurekiln.operators.frames import materialize
from featurekiln.operators.joins import join_table
from featurekiln.operators.ordering import NumberedRows, number_rows, running_sums
from featurekiln.operators.sampling import SEED, shuffle_rows


def concatenate(documents: DataFrame, key: str, sequence_col: str) -> NumberedRows:
    """Concatenate sequences in ``key`` order: add each document's ``start`` offset and compute the total length.

    The concatenated stream exists only as these offsets; only the lengths are sorted, never the sequences themselves.
    """
    with_lengths = materialize(documents.withColumn("_length", size(sequence_col)))
    end_offsets = running_sums(
        with_lengths.select(key, "_length"), [], [key], ["_length"]
    )
    start_offsets = end_offsets.select(
        key, (col("_length_so_far") - col("_length")).alias("start")
    )
    total_length = with_lengths.agg(F.sum("_length")).first()[0] or 0
    return NumberedRows(
        with_lengths.drop("_length").join(start_offsets, key), total_length
    )


def next_token_batches(
    documents: DataFrame,
    key: str,
    ids_col: str,
    n_lanes: int,
    seq_len: int,
    reverse: bool = False,
) -> DataFrame:
    """Split the concatenated ids into equal-length streams (lanes), and each lane into batches of ``seq_len`` inputs.

    The result has ``batch``, ``lane``, ``inputs`` and ``targets``, which are the inputs shifted by one token. Trailing
    ids that do not divide evenly among the lanes are dropped. With ``reverse``, each lane is read from its end.
    Documents are sliced at lane and batch boundaries, so the shuffle moves one row per slice rather than per token.
    """
    with_offsets, total_length = concatenate(
        documents.select(key, col(ids_col).alias("ids")), key, "ids"
    )
    lane_length = total_length // n_lanes
    in_range = with_offsets.filter(
        (size("ids") > 0) & (col("start") < lane_length * n_lanes)
    )
    lane_slices = _cut(
        in_range.select("start", "ids"), "lane", max(lane_length, 1)
    ).filter(col("lane") < n_lanes)
    if reverse:
        reversed_start = lane_length - col("start") - size("ids")
        lane_slices = lane_slices.withColumns(
            {"start": reversed_start, "ids": F.reverse("ids")}
        )
    batch_slices = _cut(lane_slices, "batch", seq_len, overlap=1)
    merged_ids = flatten(sort_array(collect_list(struct("start", "ids")))["ids"])
    batches = batch_slices.groupBy("batch", col("lane").cast("int").alias("lane")).agg(
        merged_ids.alias("ids")
    )
    n_inputs = size("ids") - 1
    return batches.filter(n_inputs > 0).select(
        "batch",
        "lane",
        F.slice("ids", 1, n_inputs).alias("inputs"),
        F.slice("ids", 2, n_inputs).alias("targets"),
    )


def _cut(
    slices: DataFrame, segment_col: str, length: int, overlap: int = 0
) -> DataFrame:
    """Split stream slices, given as ``start`` and ``ids``, at segment boundaries every ``length`` tokens.

    Each segment also includes the first ``overlap`` tokens of the next. ``start`` becomes relative to the segment.
    """
    start = col("start")
    end = col("start") + size("ids")
    segments = sequence(
        integer_divide(greatest(start - overlap, lit(0)), length),
        integer_divide(end - 1, length),
    )
    offset = col(segment_col) * length
    slice_start = greatest(start, offset)
    slice_end = least(end, offset + length + overlap)
    slice_ids = F.slice(
        "ids",
        (slice_start - start + 1).cast("int"),
        (slice_end - slice_start).cast("int"),
    )
    return slices.withColumn(segment_col, explode(segments)).withColumns(
        {"ids": slice_ids, "start": slice_start - offset}
    )


def similar_length_batches(
    documents: DataFrame,
    keys: Sequence[str],
    length_col: str,
    batch_size: int,
    chunk_batches: int = 50,
    seed: int = SEED,
) -> DataFrame:
    """Add ``chunk``, ``batch``, ``slot`` and ``padding`` to form random, length-bucketed batches with little padding.

    Documents are randomly shuffled, split into chunks of ``chunk_batches`` batches, and sorted by descending length
    within each chunk. Batch order is random, except that the first batch holds a longest document, so the network
    allocates its largest buffers up front.
    """
    shuffled = shuffle_rows(documents, keys, "_position", seed).rows
    chunks = shuffled.withColumn(
        "chunk", integer_divide("_position", batch_size * chunk_batches)
    )
    rank_in_chunk = (
        row_number().over(
            Window.partitionBy("chunk").orderBy(desc(length_col), "_position")
        )
        - 1
    )
    batched = materialize(
        chunks.withColumn("_place", rank_in_chunk)
        .withColumns(
            {
                "_cut": integer_divide("_place", batch_size),
                "slot": col("_place") % batch_size,
            }
        )
        .drop("_position", "_place")
    )
    max_lengths = batched.filter("slot = 0").select(
        "chunk", "_cut", col(length_col).alias("_widest")
    )
    max_length_chunk = max_lengths.agg(
        F.max(struct("_widest", "chunk"))["chunk"]
    ).first()[0]
    is_first_batch = col("chunk").eqNullSafe(max_length_chunk) & (col("_cut") == 0)
    batch_ids = number_rows(
        max_lengths,
        [~is_first_batch, shuffle_key(seed, "chunk", "_cut"), "chunk", "_cut"],
        "batch",
    ).rows
    return join_table(batched, batch_ids, ["chunk", "_cut"], how="inner").select(
        *documents.columns,
        "chunk",
        "batch",
        "slot",
        (col("_widest") - col(length_col)).alias("padding"),
    )
