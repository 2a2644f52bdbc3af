"""Classifier evaluation reports that need more than a single aggregation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, stack, try_divide, when

from featurekiln.functions.metrics import SetOverlap, weighted_mean
from featurekiln.functions.values import fill_null, integer_divide, shuffle_key
from featurekiln.operators.frames import append
from featurekiln.operators.ordering import number_rows, top_per_group
from featurekiln.operators.sampling import SEED

# An aggregate expression, or a function that takes one batch's predictions and targets as NumPy arrays.
BatchMetric = Column | Callable[[np.ndarray, np.ndarray], float]


def confusion_matrix(
    df: DataFrame, predicted: str, actual: str, n_classes: int, name: str = "n_rows"
) -> DataFrame:
    """Count rows per (true, predicted) class pair, including zeros. ``row_share`` is normalized by true class."""
    empty_cells = df.sparkSession.range(n_classes**2).select(
        integer_divide("id", n_classes).cast("int").alias(actual),
        (col("id") % n_classes).cast("int").alias(predicted),
        lit(0).alias(name),
    )
    cells = df.select(actual, predicted, lit(1).alias(name)).unionByName(empty_cells)
    counts = cells.groupBy(actual, predicted).agg(F.sum(name).alias(name))
    return counts.withColumn(
        "row_share", try_divide(name, F.sum(name).over(Window.partitionBy(actual)))
    )


def class_report(df: DataFrame, predicted: str, actual: str) -> DataFrame:
    """Compute precision, recall, F1 and support per ``class_name``, plus a support-weighted 'average'. 0/0 gives 0."""
    pair_counts = df.groupBy(actual, predicted).count()
    n, zero = col("count"), lit(0)
    true_pos = when(col(actual) == col(predicted), n).otherwise(zero)
    stacked_counts = pair_counts.select(
        stack(
            lit(2),
            actual,
            true_pos,
            zero.cast("bigint"),
            n,
            predicted,
            zero.cast("bigint"),
            n,
            zero.cast("bigint"),
        )
    ).toDF("class", "hits", "predicted", "support")
    overlap = SetOverlap(col("hits"), col("predicted"), col("support")).summed()
    class_metrics = stacked_counts.groupBy("class").agg(
        fill_null(overlap.precision(), 0.0).alias("precision"),
        fill_null(overlap.recall(), 0.0).alias("recall"),
        overlap.f_beta_or_zero().alias("f1"),
        overlap.actual.alias("support"),
    )
    # A class with zero support has no true positives, so its metrics are 0 under any weighting.
    metrics = [
        fill_null(weighted_mean(name, "support"), 0.0).alias(name)
        for name in ("precision", "recall", "f1")
    ]
    report = class_metrics.rollup("class").agg(
        *metrics, F.sum("support").alias("support")
    )
    return report.where(col("support").isNotNull()).select(
        fill_null(col("class").cast("string"), "average").alias("class_name"),
        "precision",
        "recall",
        "f1",
        "support",
    )


def class_accuracy(
    df: DataFrame,
    predicted: str,
    actual: str,
    by: Sequence[str] = (),
    name: str = "n_rows",
) -> DataFrame:
    """Compute the row count, correct count and accuracy per true class. Supports streaming DataFrames."""
    n_correct = count_if(col(predicted) == col(actual))
    counts = df.groupBy(*by, actual).agg(
        count("*").alias(name), n_correct.alias("n_correct")
    )
    return counts.withColumn("accuracy", col("n_correct") / col(name))


def select_diagnostic_examples(
    df: DataFrame,
    key: str,
    predicted: str,
    actual: str,
    probability: str,
    n_classes: int,
    k: int = 4,
) -> DataFrame:
    """Select the top ``k`` rows per true class and ``kind``: most correct, most incorrect and most uncertain.

    ``probability`` is the predicted probability of the true class; a row is uncertain when it is near ``1 / n_classes``.
    """
    true_prob = col(probability)
    is_correct = col(predicted) == col(actual)
    kinds = stack(
        lit(2),
        when(is_correct, "most_correct").otherwise("most_incorrect"),
        when(is_correct, -true_prob).otherwise(true_prob),
        lit("most_uncertain"),
        F.abs(true_prob - 1 / n_classes),
    )
    candidates = df.select(actual, key, probability, kinds.alias("kind", "_order"))
    top_examples = top_per_group(candidates, [actual, "kind"], ["_order", key], k)
    return top_examples.select(actual, "kind", "place", key, probability)


def random_examples(
    df: DataFrame, key: str, predicted: str, actual: str, k: int = 4, seed: int = SEED
) -> DataFrame:
    """Sample ``k`` correctly classified and ``k`` misclassified rows, flagged by the ``correct`` column."""
    flagged_df = df.withColumn("correct", col(predicted) == col(actual))
    return top_per_group(flagged_df, ["correct"], [shuffle_key(seed, key), key], k)


def batched_metrics(
    df: DataFrame,
    order_by: Sequence[str],
    predictions: str,
    targets: str,
    metrics: Mapping[str, BatchMetric],
    batch_size: int,
) -> DataFrame:
    """Evaluate each metric on consecutive batches and take the mean weighted by batch size, as in a validation loop.

    The result has columns ``metric``, ``n_batches``, ``n_rows`` and ``value``.
    """
    numbered_df = number_rows(df, order_by, "_position").rows
    batches = numbered_df.groupBy(
        integer_divide("_position", batch_size).alias("_batch")
    )
    expressions = {
        name: metric for name, metric in metrics.items() if isinstance(metric, Column)
    }
    functions = {
        name: metric for name, metric in metrics.items() if name not in expressions
    }

    def evaluate_batch(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("_position")
        arguments = np.stack(batch[predictions].to_list()), np.stack(
            batch[targets].to_list()
        )
        values = [float(function(*arguments)) for function in functions.values()]
        return pd.DataFrame(
            {"n_rows": len(batch), "metric": list(functions), "value": values}
        )

    results = []
    if expressions:
        agg_exprs = [
            metric.cast("double").alias(name) for name, metric in expressions.items()
        ]
        wide_df = batches.agg(count("*").alias("n_rows"), *agg_exprs)
        results.append(wide_df.unpivot("n_rows", list(expressions), "metric", "value"))
    if functions:
        results.append(
            batches.applyInPandas(
                evaluate_batch, "n_rows bigint, metric string, value double"
            )
        )
    return (
        append(results)
        .groupBy("metric")
        .agg(
            count("*").alias("n_batches"),
            F.sum("n_rows").alias("n_rows"),
            weighted_mean("value", "n_rows").alias("value"),
        )
    )
