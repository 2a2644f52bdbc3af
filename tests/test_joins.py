"""Broadcast and salted lookup joins return the same rows."""

import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from featurekiln.operators.frames import append, drop_suffixed, small_frame
from featurekiln.operators.joins import anti_join, flag_members, join_table, semi_join
from tests.comparison import assert_same_rows, get_physical_plan

FACT_ROWS = [
    (row_id, key, "ours")
    for row_id, key in enumerate([1] * 120 + [None] * 60 + [2, 2, 3])
]
DIMENSION_ROWS = [(1, "one"), (2, "two"), (2, "deux"), (None, "none"), (4, "four")]


def facts(spark):
    return small_frame(spark, FACT_ROWS, "id int, key bigint, name string")


def table(spark):
    return small_frame(spark, DIMENSION_ROWS, "key int, name string")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_null_safe_join_matches_pandas_merge(either, how):
    expected = pd.DataFrame(
        FACT_ROWS, columns=["id", "key", "name"], dtype=object
    ).merge(
        pd.DataFrame(DIMENSION_ROWS, columns=["key", "name"], dtype=object),
        how,
        "key",
        suffixes=("", "_y"),
    )
    joined_df = join_table(
        facts(either), table(either), "key", how=how, match_nulls=True
    )
    assert joined_df.columns == list(expected.columns)
    assert_same_rows(
        joined_df,
        list(expected.where(expected.notna(), None).itertuples(index=False, name=None)),
    )
    assert drop_suffixed(joined_df).columns == ["id", "key", "name"]


def test_default_and_differently_named_join_keys(spark):
    renamed_df = table(spark).toDF("code", "label")
    assert join_table(facts(spark), renamed_df, "key", "code").columns == [
        "id",
        "key",
        "name",
        "code",
        "label",
    ]
    assert join_table(facts(spark), table(spark), how="inner").isEmpty()
    with pytest.raises(ValueError, match="share no column"):
        join_table(facts(spark), renamed_df)


def test_null_keys_never_match_in_membership_joins(either):
    matched_rows = [row for row in FACT_ROWS if row[1] in (1, 2)]
    assert_same_rows(semi_join(facts(either), table(either), "key"), matched_rows)
    assert_same_rows(
        anti_join(facts(either), table(either), "key"),
        [row for row in FACT_ROWS if row not in matched_rows],
    )
    assert_same_rows(
        flag_members(facts(either), table(either), "key", "in"),
        [(*row, row in matched_rows) for row in FACT_ROWS],
    )


def test_small_table_is_broadcast(spark):
    assert "SortMergeJoin" not in get_physical_plan(
        join_table(facts(spark), table(spark), "key")
    )


def test_skewed_keys_are_salted_when_table_cannot_be_broadcast(cramped):
    joined_df = join_table(facts(cramped).repartition(2), table(cramped), "key")
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    with_partition_id = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert with_partition_id[with_partition_id.key == 1].task.nunique() > 2
    assert with_partition_id[with_partition_id.key.isna()].task.nunique() > 1


def test_append_unions_by_column_name(spark):
    union_df = append(
        [
            small_frame(spark, [(1, "x")], "a int, b string"),
            small_frame(spark, [("y",)], "b string"),
        ]
    )
    assert_same_rows(union_df, [(1, "x"), (None, "y")])
