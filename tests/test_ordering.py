"""Check row numbers, running sums and series features against plain Python, with half the rows on one hot key."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from featurekiln.operators import ordering
from tests.comparison import assert_same_rows

RNG = random.Random(2)
ROWS = [
    (3 * i, RNG.choice(["hot"] * 4 + ["a", "b", "z", None]), RNG.randint(-9, 9))
    for i in range(700)
]


def create_shuffled_df(spark, rows=ROWS):
    return spark.createDataFrame(
        random.Random(3).sample(rows, len(rows)), "id bigint, key string, value int"
    )


def groups():
    return [[row for row in ROWS if row[1] == key] for key in {row[1] for row in ROWS}]


def test_rows_are_numbered_in_order(either):
    numbered_df, total = ordering.number_rows(
        create_shuffled_df(either), [desc("value"), "id"]
    )
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    assert total == len(ROWS)
    assert_same_rows(
        numbered_df, [(*row, position) for position, row in enumerate(sorted_rows)]
    )


def test_number_rows_requires_sort_columns(spark):
    with pytest.raises(ValueError, match="order"):
        ordering.number_rows(create_shuffled_df(spark), [])


def test_empty_input_returns_empty_output(cramped):
    empty_df = create_shuffled_df(cramped, [])
    assert ordering.number_rows(empty_df, ["id"]).total == 0
    assert ordering.running_sums(empty_df, [], ["id"], ["value"]).isEmpty()
    assert ordering.number_runs(empty_df, "key", ["id"], "count").isEmpty()


def test_running_sums_within_groups(either):
    expected = [
        (*row, running_sum, sum(value for *_, value in group))
        for group in groups()
        for row, running_sum in zip(
            group, itertools.accumulate(value for *_, value in group)
        )
    ]
    assert_same_rows(
        ordering.running_sums(create_shuffled_df(either), ["key"], ["id"], ["value"]),
        expected,
    )


def test_hot_key_is_spread_across_partitions(cramped):
    numbered_df = ordering.number_within(
        create_shuffled_df(cramped), ["key"], ["id"], "number"
    )
    partitions_pdf = numbered_df.select(
        "key", "number", spark_partition_id().alias("task")
    ).toPandas()
    assert partitions_pdf[partitions_pdf.key == "hot"].task.nunique() > 1


def test_run_numbering_continues_across_blocks(either):
    keys = (
        ["a"] * 3
        + [None] * 70
        + ["b"] * 300
        + ["a"] * 2
        + ["b"] * 90
        + [None, "b", "c"]
    )
    rows = [(5 * i, key, 0) for i, key in enumerate(keys)]
    counts = [
        i if key else 0
        for key, run in itertools.groupby(keys)
        for i, _ in enumerate(run)
    ]
    numbered_df = ordering.number_runs(
        create_shuffled_df(either, rows), "key", ["id"], "count"
    )
    assert_same_rows(numbered_df, [(*row, count) for row, count in zip(rows, counts)])


@pytest.mark.parametrize("k", [3, ordering.MAX_TRIMMED_RANK + 1])
def test_top_rows_per_group(spark, k):
    expected = [
        (*row, rank)
        for group in groups()
        for rank, row in enumerate(group[::-1][:k], 1)
    ]
    assert_same_rows(
        ordering.top_per_group(create_shuffled_df(spark), ["key"], [desc("id")], k),
        expected,
    )
