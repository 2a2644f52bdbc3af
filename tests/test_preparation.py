"""Check fitted encoders and preprocessing steps on small worked examples."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, substring

from featurekiln.operators.correlation import average_linkage
from featurekiln.operators.encoding import Categories, MedianImputer, Standardizer
from featurekiln.operators.frames import small_frame
from featurekiln.operators.preparation import Preprocessor
from featurekiln.operators.profiling import exact_quantiles
from featurekiln.plans import auction_tables
from featurekiln.sources.runs import Run
from tests.comparison import assert_same_rows


def collect_column(df, name):
    return [row[name] for row in df.orderBy("id").collect()]


def create_indexed_df(spark, values, data_type):
    return small_frame(spark, enumerate(values), f"id int, x {data_type}")


def test_category_codes_come_from_training_and_unseen_values_map_to_zero(spark):
    categories = Categories.fit(
        create_indexed_df(spark, ["a", "b", "a"], "string"), ["x"]
    )
    assert collect_column(
        categories.encode(create_indexed_df(spark, ["b", "a", "c", None], "string")),
        "x",
    ) == [2, 1, 0, 0]


def test_category_codes_follow_explicit_order(spark):
    df = create_indexed_df(spark, ["Low", "High", "high", "Medium"], "string")
    assert collect_column(
        Categories.fit(df, ["x"], {"x": ["High", "Medium", "Low"]}).encode(df), "x"
    ) == [3, 1, 0, 2]


def test_high_cardinality_bigints_are_encoded_in_numeric_order(either):
    values = [9, 10, -3, *range(2**62, 2**62 + 100)]
    df = create_indexed_df(either, values, "bigint")
    categories = Categories.fit(df, ["x"])
    assert collect_column(categories.encode(df), "x") == [
        sorted(values).index(value) + 1 for value in values
    ]


def test_missing_values_are_imputed_with_median_or_override(spark):
    df = create_indexed_df(spark, [1, None, 3, math.nan], "double")
    imputed_df = MedianImputer.fit(df, ["id", "x"]).apply(df)
    assert_same_rows(
        imputed_df, [(0, 1.0, False), (1, 2.0, True), (2, 3.0, False), (3, 2.0, True)]
    )
    assert MedianImputer.fit(df, ["x"], exact=False).values["x"] in (1, 3)
    assert collect_column(MedianImputer.fit(df, ["x"], {"x": 500}).apply(df), "x") == [
        1,
        500,
        3,
        500,
    ]


def test_nulls_unseen_in_training_are_imputed_without_indicator_column(spark):
    imputer = MedianImputer.fit(create_indexed_df(spark, [1, 2], "int"), ["x"])
    assert_same_rows(
        imputer.apply(create_indexed_df(spark, [10, None, 20], "int")),
        [(0, 10.0), (1, 15.0), (2, 20.0)],
    )


def test_standardizer_uses_population_stddev(spark):
    df = create_indexed_df(spark, [4, 6, 3, 3, 2, 3, 5, 4], "int").withColumn(
        "flat", lit(0.5)
    )
    scaled_df = Standardizer.fit(df, ["x", "flat"]).apply(df)
    assert collect_column(scaled_df, "x") == pytest.approx(
        [0.21, 1.88, -0.63, -0.63, -1.46, -0.63, 1.04, 0.21], abs=0.005
    )
    assert collect_column(scaled_df, "flat") == [0.0] * 8


def test_saved_preprocessor_applies_training_schema_to_new_rows(spark, output_dir):
    schema = (
        "kind string, size string, hours double, note string, outcome string, id int"
    )
    train_df = small_frame(
        spark,
        [
            ("a.b", "s", 1, "", "no", 0),
            ("A.b", "m", None, "", "yes", 1),
            ("nan", "l", 3, "", "no", 2),
        ],
        schema,
    )
    preprocessor = Preprocessor(
        target="outcome",
        keep=["id"],
        skip=["note"],
        prepare=lambda df: df.withColumn("hours", col("hours") * 10),
        max_indicators=3,
        orders={"size": ["s", "m", "l", "xl"]},
    )
    with Run.start(spark, output_dir) as run:
        preprocessor.fit(train_df).save(run)
    new_df = small_frame(
        spark,
        [("new", "l", None, "", "yes", 3), ("a.b", None, 5, "", "maybe", 4)],
        schema,
    )
    result_df = preprocessor.load(Run.latest(spark, output_dir)).apply(new_df)
    assert (
        result_df.columns
        == "id size hours outcome hours_na kind_A_b kind_a_b_2 kind_nan kind_nan_2".split()
    )
    assert_same_rows(
        result_df,
        [(3, 3, 20.0, 1, True, 0, 0, 0, 1), (4, 0, 50.0, -1, False, 0, 1, 0, 0)],
    )


def test_preprocessor_rejects_unexpanded_dates(spark):
    with pytest.raises(ValueError, match="expand dates"):
        Preprocessor().fit(spark.range(1).withColumn("day", lit(date(2020, 1, 1))))


def test_preprocess_sales_supports_skip_keep_and_custom_transform(spark, odd_dir):
    result_df = auction_tables.preprocess_sales(
        spark,
        odd_dir,
        skip=["machine_hours", "model_id", "usage_band"],
        keep=["enclosure", "sale_date"],
        prepare=lambda df: df.withColumn("maker", substring("base_model", 1, 1)),
    )
    dtypes = dict(result_df.dtypes)
    assert not {"machine_hours", "machine_hours_na", "model_id", "usage_band"} & set(
        dtypes
    )
    assert (dtypes["enclosure"], dtypes["sale_date"], dtypes["maker"]) == (
        "string",
        "timestamp_ntz",
        "int",
    )


def test_quantiles_are_exact_and_interpolated(either):
    values = [0.0] * 300 + np.random.default_rng(0).normal(size=501).tolist()
    levels = [0, 1 / 9, 0.5, 0.99, 1]
    df = create_indexed_df(either, [*values, None, math.inf], "double").withColumn(
        "empty", lit(None).cast("int")
    )
    assert exact_quantiles(df, ["x", "empty"], levels) == {
        "x": pytest.approx(np.quantile(values, levels).tolist())
    }


def test_average_linkage_merges_closest_clusters_first():
    distances = np.array([[0, 1, 4], [1, 0, 6], [4, 6, 0]])
    assert average_linkage("abc", distances) == [
        (["a"], ["b"], 1.0),
        (["c"], ["a", "b"], 5.0),
    ]
