"""Per-class classifier accuracy, updated incrementally as scores arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurekiln.functions.arrays import argmax
from featurekiln.operators.evaluation import class_accuracy
from featurekiln.plans.scores import has_known_breed, filter_valid_scores
from featurekiln.streaming.inbox import UpsertTable, read_inbox_stream

OUTPUT_SCHEMA = (
    "aug_round int, true_class int, n_images bigint, n_correct bigint, accuracy double"
)


def follow_scores(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest new breed scores and return the accuracy per augmentation round and true breed.

    Duplicates are dropped no matter how late they arrive, so the deduplication state retains every key.
    """
    scores = filter_valid_scores(
        read_inbox_stream(spark, inbox_dir, "image_scores", files_per_batch), "breed"
    )
    predictions = (
        scores.filter(has_known_breed())
        .select(
            "image_id",
            "aug_round",
            "true_class",
            argmax("log_probs").alias("predicted_class"),
        )
        .dropDuplicates(["image_id", "aug_round"])
    )
    accuracy = class_accuracy(
        predictions, "predicted_class", "true_class", by=["aug_round"], name="n_images"
    )
    return UpsertTable(
        spark, output_dir, OUTPUT_SCHEMA, ["aug_round", "true_class"]
    ).follow(accuracy)
