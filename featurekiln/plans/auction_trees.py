"""Interpretable regression trees for auction prices, using exact splits on a small feature set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, year

from featurekiln.functions.arrays import total
from featurekiln.models.exact_tree import (
    best_split_per_feature,
    grow_sampled_trees,
    grow_tree,
    summed_squares,
)
from featurekiln.operators.frames import append, materialize, ensure_parallelism
from featurekiln.operators.ordering import number_rows
from featurekiln.operators.preparation import Preprocessor
from featurekiln.operators.sampling import (
    SEED,
    sample_with_replacement,
    sample_without_replacement,
)
from featurekiln.plans.auction_tables import build_time_holdout, read_sales

# Feature order breaks ties between splits.
FEATURES = [
    "machine_id",
    "year_made",
    "machine_hours",
    "product_size",
    "enclosure",
    "coupler_system",
    "sale_year",
]
MIN_LEAF_SIZE = 6


def _read_priced_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    sales = (
        read_sales(spark, input_dir)
        .dropna(subset="log_price")
        .withColumn("sale_year", year("sale_date"))
    )
    return sales.select("sales_id", "sale_date", "log_price", *FEATURES)


def _encode_sales(
    spark: SparkSession, input_dir: str, teaches: Column | None = None
) -> DataFrame:
    """Impute and encode sales with a valid price. The result is materialized because a tree scans it once per level.

    Medians and category codes are fitted on rows matching the ``teaches`` predicate, or on all rows if it is None.
    """
    sales = _read_priced_sales(spark, input_dir)
    preprocessor = Preprocessor(
        target="log_price",
        keep=["sales_id", "sale_date", "machine_id", "sale_year"],
        always_flag=["year_made", "machine_hours"],
    )
    fitted = preprocessor.fit(sales if teaches is None else sales.filter(teaches))
    return materialize(
        fitted.apply(ensure_parallelism(sales, "sales_id")).select(*sales.columns)
    )


def best_splits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the split threshold for each feature that minimizes the weighted standard deviation of log price."""
    return best_split_per_feature(
        _encode_sales(spark, input_dir), FEATURES, "log_price", MIN_LEAF_SIZE
    )


def fit_exact_tree(
    spark: SparkSession, input_dir: str, max_depth: int = 6
) -> DataFrame:
    """Fit a regression tree with exact splits that minimize weighted standard deviation, and return its nodes."""
    tree = grow_tree(
        _encode_sales(spark, input_dir), FEATURES, "log_price", max_depth, MIN_LEAF_SIZE
    )
    return tree.to_frame(spark).select(
        "path", "feature", "threshold", "score", "n_rows", "mean_target"
    )


def extract_tree_rules(
    spark: SparkSession, input_dir: str, max_depth: int = 3
) -> DataFrame:
    """Return the rules of a shallow squared-error tree, with each node's row count, mean target and MSE."""
    tree = grow_tree(
        _encode_sales(spark, input_dir),
        FEATURES,
        "log_price",
        max_depth,
        criterion=summed_squares,
    )
    return tree.to_frame(spark).select(
        "path", "feature", "threshold", "n_rows", "mean_target", "mse"
    )


def predict_with_bagged_trees(
    spark: SparkSession, input_dir: str, trees: int = 5, sample_size: int = 1000
) -> DataFrame:
    """Predict holdout log prices by averaging fully grown trees, each trained on its own small sample."""
    is_holdout, _, _ = build_time_holdout(_read_priced_sales(spark, input_dir))
    sales = _encode_sales(spark, input_dir, teaches=~is_holdout)
    training = sales.filter(~is_holdout)
    ensemble = grow_sampled_trees(
        training, ["sales_id"], FEATURES, "log_price", trees, sample_size, MIN_LEAF_SIZE
    )
    tree_predictions = array(*[tree.prediction() for tree in ensemble]).alias(
        "tree_predictions"
    )
    scored = sales.filter(is_holdout).select("sales_id", "log_price", tree_predictions)
    return scored.withColumn("prediction", total("tree_predictions") / trees)


def draw_bootstrap_samples(
    spark: SparkSession,
    input_dir: str,
    trees: int = 10,
    fixed_rows: int = 20_000,
    distinct_rows: int = 1000,
) -> DataFrame:
    """Sample rows for each tree using three schemes: full bootstrap, fixed-size bootstrap and without replacement."""
    sales = number_rows(read_sales(spark, input_dir).select("sales_id"), ["sales_id"])
    samples_by_scheme = {
        "full": sample_with_replacement(sales, "position", sales.total, trees, SEED),
        "fixed": sample_with_replacement(
            sales, "position", fixed_rows, trees, SEED + 1
        ),
        "distinct": sample_without_replacement(
            sales.rows, ["sales_id"], distinct_rows, trees, sales.total
        ).withColumn("draws", lit(1)),
    }
    return append(
        samples.select(
            lit(scheme).alias("scheme"), col("bag").alias("tree"), "sales_id", "draws"
        )
        for scheme, samples in samples_by_scheme.items()
    )
