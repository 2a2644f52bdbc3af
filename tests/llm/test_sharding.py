"""Tests for the Feistel permutation and the shard assignment built on it."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from featurekiln.llm import jobs
from featurekiln.llm.sharding import Permutation, assign_shards, write_shards
from featurekiln.session import MAX_GROUP_ROWS_CONF
from tests.comparison import assert_same_rows, load_table, collect_rows
from tests.conftest import settings
from tests.llm.samples import EDGE_CASE_TEXTS, create_df


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=-7)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(indices)
    assert list(permutation.backward(positions)) == list(indices)


def reference_feistel_position(index: int, size: int, seed: int) -> int:
    """Apply the eight-round Feistel network in pure Python, cycle-walking until the result is in range."""

    def splitmix64(value: int) -> int:
        value = (value + 0x9E3779B97F4A7C15) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    base = next(2**half_bits for half_bits in range(1, 32) if 4**half_bits >= size)
    while True:
        left, right = divmod(index, base)
        for round_index in range(8):
            left, right = (
                right,
                left
                ^ splitmix64(right ^ splitmix64(splitmix64(seed) + round_index)) % base,
            )
        if (index := right * base + left) < size:
            return index


def test_written_shards_match_reference_feistel_and_preserve_conflicting_column(
    spark, output_dir
):
    docs_df = create_df(
        spark, [(key, "mine") for key in range(70)], "doc_id bigint, shard_file string"
    )
    written_df = write_shards(assign_shards(docs_df, ["doc_id"], 3, seed=5), output_dir)
    expected = [
        (key, "mine", *divmod(reference_feistel_position(key, 70, 5), 3))
        for key in range(70)
    ]
    assert_same_rows(
        written_df.select("doc_id", "shard_file", "slot", "shard"), expected
    )


def test_permutation_is_uncorrelated_depends_on_seed_and_supports_large_sizes():
    indices = np.arange(20_000)
    positions_a, positions_b = (
        Permutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    for x, y in [
        (indices, positions_a),
        (positions_a, positions_b),
        (positions_a[1:], positions_a[:-1]),
    ]:
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.03
    large_permutation = Permutation(10**13 + 1)
    assert list(
        large_permutation.backward(large_permutation.forward([0, 10**13]))
    ) == [0, 10**13]
    with pytest.raises(ValueError):
        large_permutation.forward([-1])


def test_edge_case_rows_get_balanced_contiguous_shards_regardless_of_partitioning(
    cramped, output_dir
):
    rows = [
        (i % 5 or None, text, "mine", "mine", 1)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 3
    schema = "doc_id bigint, text string, slot string, row string, `a.b` int"
    sharded_df = assign_shards(create_df(cramped, rows, schema), ["doc_id"], 5)
    written_df = write_shards(sharded_df, output_dir, rows_per_file=3).select(
        "doc_id", "text", "row", "row_number", "shard", "slot"
    )
    reordered_df = assign_shards(
        create_df(cramped, rows[::-1], schema, partitions=1), ["doc_id"], 5
    )
    assert_same_rows(written_df, reordered_df.select(written_df.columns))

    actual = sorted(collect_rows(written_df), key=lambda row: row[3])
    assert Counter(row[:3] for row in actual) == Counter(row[:3] for row in rows)
    assert [row[0] or 0 for row in actual] == sorted(row[0] or 0 for row in rows)
    assert [slot * 5 + shard for *_, shard, slot in actual] == list(
        Permutation(len(rows)).forward(np.arange(len(rows)))
    )
    assert pq.read_table(f"{output_dir}/shard=2/shard_file=1")["slot"].to_pylist() == [
        3,
        4,
        5,
    ]


def test_skewed_duplicates_are_split_across_tasks_without_changing_result(cramped):
    # (99, None) and (99, "null") are distinct rows, although they look the same when rendered as strings.
    rows = (
        [(7, "copy")] * 600
        + [(doc_id, "own") for doc_id in range(50)]
        + [(99, None), (99, "null")] * 20
    )
    docs_df = create_df(cramped, rows, "doc_id bigint, text string")
    actual = (
        assign_shards(docs_df, ["doc_id"], 5)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    with settings(cramped, {MAX_GROUP_ROWS_CONF: "1000"}):
        baseline_df = assign_shards(docs_df, ["doc_id"], 5).drop("text")
        assert_same_rows(
            baseline_df,
            [(row.doc_id, row.row_number, row.shard, row.slot) for row in actual],
        )
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert max(Counter(row.task for row in actual if row.text == "copy").values()) < 200


def test_empty_table_produces_no_shards(spark, output_dir):
    assert (
        write_shards(
            assign_shards(create_df(spark, [], "doc_id bigint"), ["doc_id"], 4),
            output_dir,
        ).count()
        == 0
    )


def test_sharding_job_reports_sizes_checksums_and_positions(spark, small_dir):
    result_pdf = jobs.shuffled_shards(spark, small_dir).toPandas().sort_values("doc_id")
    contents = [
        text.encode()
        for text in load_table(small_dir, "documents").sort_values("doc_id").text
    ]
    assert list(result_pdf["size"]) == [len(content) + 8 for content in contents]
    assert list(result_pdf.text_crc32) == list(map(zlib.crc32, contents))
    assert sorted(result_pdf.slot * 24 + result_pdf.shard) == list(range(len(contents)))
