"""Physical plans contain no redundant scans, sorts or shuffles."""

import re

from pyspark.sql.functions import col

from featurekiln.operators.ordering import top_per_group
from featurekiln.plans import retail, review_language, scores
from tests.comparison import get_physical_plan


def count_plan_operators(df, pattern: str) -> int:
    return len(re.findall(rf"- {pattern}\b", get_physical_plan(df)))


def test_all_event_columns_share_one_sort_and_one_window(spark, small_dir):
    events_df = retail.build_event_table(spark, small_dir)
    assert (
        count_plan_operators(events_df, "Sort"),
        count_plan_operators(events_df, "Window"),
    ) == (1, 1)
    assert "customers" not in get_physical_plan(events_df)


def test_small_lookups_are_broadcast(spark, small_dir):
    joined_df = retail.build_joined_table(spark, small_dir)
    assert (
        count_plan_operators(joined_df, "BroadcastHashJoin")
        == count_plan_operators(joined_df, r"\w+Join")
        == 4
    )


def test_feature_table_scans_and_shuffles_store_days_once(spark, small_dir):
    features_df = retail.RetailData.read(spark, small_dir).features()
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*school_holiday",
                get_physical_plan(features_df),
            )
        )
        == 1
    )
    assert count_plan_operators(features_df, r"Exchange hashpartitioning\(store") == 1
    assert (
        count_plan_operators(features_df, "BroadcastHashJoin")
        == count_plan_operators(features_df, r"\w+Join")
        == 4
    )


def test_scores_are_shuffled_once(spark, small_dir):
    assert (
        count_plan_operators(scores.predict_with_tta(spark, small_dir), "Exchange") == 1
    )


def test_small_vocabulary_is_applied_without_exploding_tokens(spark, small_dir):
    encoded_df = review_language.token_ids(spark, small_dir)
    assert (
        count_plan_operators(encoded_df, "Generate"),
        count_plan_operators(encoded_df, "ArrowEvalPython"),
    ) == (0, 1)


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 3
    )
    assert "WindowGroupLimit" in get_physical_plan(top_df).split("- Exchange")[1]
