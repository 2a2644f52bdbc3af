"""Evaluate two image models from their raw scores: a multiclass breed classifier and a multilabel tagger."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    avg,
    col,
    collect_set,
    count,
    exp,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    rint,
    sort_array,
    struct,
    transform,
    zip_with,
)

from featurekiln.functions import arrays, metrics
from featurekiln.functions.metrics import SetOverlap
from featurekiln.functions.values import fill_null, finite_or_null
from featurekiln.operators import evaluation
from featurekiln.operators.evaluation import BatchMetric
from featurekiln.operators.frames import materialize
from featurekiln.sources.runs import Run
from featurekiln.sources.tables import read_table

N_BREEDS, N_TAGS = 12, 17
N_OUTPUTS = {"breed": N_BREEDS, "tags": N_TAGS}
# Candidate decision thresholds for the tagger, in percent.
THRESHOLDS = range(17, 24)


def filter_valid_scores(scores: DataFrame, task: str) -> DataFrame:
    """Return the rows for ``task`` with a complete, valid log-probability vector. Supports streaming DataFrames."""
    log_probs = col("log_probs")
    is_valid = arrays.is_finite_vector(log_probs, N_OUTPUTS[task]) & (
        array_max(log_probs) <= 0
    )
    return scores.filter((col("task") == task) & is_valid)


def has_known_breed() -> Column:
    return col("true_class").between(0, N_BREEDS - 1)


def _read_scores(spark: SparkSession, input_dir: str, task: str) -> DataFrame:
    label_col = "true_class" if task == "breed" else "true_tags"
    scores = filter_valid_scores(read_table(spark, input_dir, "image_scores"), task)
    rows = scores.select("image_id", "aug_round", label_col, "loss_weight", "log_probs")
    # collect_set deduplicates rows before the shuffle and colocates each image's augmentations for downstream steps.
    deduplicated = rows.groupBy("image_id").agg(
        collect_set(struct(rows.columns[1:])).alias("copies")
    )
    return deduplicated.select("image_id", inline("copies"))


def _average_augmented_scores(
    spark: SparkSession, input_dir: str, task: str
) -> DataFrame:
    """Average each image's ``probabilities`` over augmentation rounds, keeping the first round's label and weight."""
    scores = _read_scores(spark, input_dir, task)
    means = ", ".join(
        f"avg(exp(log_probs[{index}]))" for index in range(N_OUTPUTS[task])
    )
    first_round_cols = [
        min_by(name, "aug_round").alias(name) for name in scores.columns[2:-1]
    ]
    return scores.groupBy("image_id").agg(
        count("*").cast("int").alias("n_rounds"),
        expr(f"array({means})").alias("probabilities"),
        *first_round_cols,
    )


def _predict_breeds(spark: SparkSession, input_dir: str) -> DataFrame:
    images = _average_augmented_scores(spark, input_dir, "breed").filter(
        has_known_breed()
    )
    return images.withColumn("predicted_class", arrays.argmax("probabilities"))


def _load_tag_scores_with_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    return _average_augmented_scores(spark, input_dir, "tags").withColumn(
        "targets", arrays.n_hot("true_tags", N_TAGS)
    )


def _mean_f2(threshold_pct: int) -> Column:
    return avg(
        SetOverlap.of_row(
            "probabilities", "targets", threshold_pct / 100
        ).f_beta_or_zero(2)
    )


def predict_with_tta(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` breeds per image, averaging over test-time augmentations (TTA) to reduce variance."""
    images = _average_augmented_scores(spark, input_dir, "breed").withColumn(
        "top_classes", arrays.top_k_indices("probabilities", k)
    )
    predicted = col("top_classes")[0]
    top_probabilities = F.slice(sort_array("probabilities", asc=False), 1, k)
    return images.select(
        "image_id",
        "n_rounds",
        "probabilities",
        predicted.alias("predicted_class"),
        "top_classes",
        transform(
            top_probabilities, lambda probability: rint(probability * 100).cast("int")
        ).alias("top_percents"),
        (predicted == col("true_class")).alias("correct"),
    )


def compute_confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the confusion matrix of true versus predicted breeds."""
    images = _predict_breeds(spark, input_dir)
    return evaluation.confusion_matrix(
        images, "predicted_class", "true_class", N_BREEDS, "n_images"
    )


def build_classification_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report precision, recall and F1 per breed, with their average weighted by support."""
    return evaluation.class_report(
        _predict_breeds(spark, input_dir), "predicted_class", "true_class"
    )


def compute_class_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute accuracy per breed and augmentation round to identify the worst-performing breeds and augmentations."""
    scores = _read_scores(spark, input_dir, "breed").filter(has_known_breed())
    predictions = scores.withColumn("predicted_class", arrays.argmax("log_probs"))
    return evaluation.class_accuracy(
        predictions, "predicted_class", "true_class", by=["aug_round"], name="n_images"
    )


def summarize_loss(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the breed classifier's accuracy, log loss and sample-weighted log loss."""
    probability = col("probabilities")[col("true_class")]
    return _predict_breeds(spark, input_dir).agg(
        count("*").alias("n_images"),
        metrics.accuracy("predicted_class", "true_class").alias("accuracy"),
        metrics.log_loss(probability).alias("log_loss"),
        metrics.log_loss(
            probability, fill_null(finite_or_null("loss_weight"), 1.0)
        ).alias("weighted_loss"),
    )


def compute_class_weighted_loss(
    spark: SparkSession, input_dir: str, class_weights: Sequence[float] | None = None
) -> DataFrame:
    """Compute the breed classifier's class-weighted cross-entropy and each class's contribution to it.

    ``class_weights`` must have one weight per breed. The default is balanced weighting: every class present in the
    data gets the same total weight, which upweights rare classes.
    """
    if class_weights is not None and len(class_weights) != N_BREEDS:
        raise ValueError(f"There must be one weight for each of the {N_BREEDS} breeds.")
    loss = metrics.cross_entropy(
        "probabilities", arrays.n_hot(array("true_class"), N_BREEDS)
    )
    images = _average_augmented_scores(spark, input_dir, "breed").filter(
        has_known_breed()
    )
    class_stats = images.groupBy("true_class").agg(
        count("*").alias("n_images"), avg(loss).alias("mean_loss")
    )
    global_window = Window.partitionBy()
    class_fraction = col("n_images") / F.sum("n_images").over(global_window)
    balanced_weight = 1 / (class_fraction * count("*").over(global_window))
    weight = (
        balanced_weight
        if class_weights is None
        else arrays.as_vector(class_weights)[col("true_class")]
    )
    weighted = class_stats.select(
        "true_class",
        "n_images",
        weight.alias("class_weight"),
        "mean_loss",
        (weight * class_fraction * col("mean_loss")).alias("contribution"),
    )
    return weighted.withColumn(
        "weighted_loss", F.sum("contribution").over(global_window)
    )


def telling_examples(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, k: int = 4
) -> DataFrame:
    """Select each breed's most correct, most incorrect and most uncertain predictions on unaugmented images.

    Saves the ``random_examples`` report, a small random sample of correct and incorrect predictions.
    """
    unaugmented = _read_scores(spark, input_dir, "breed").filter(
        (col("aug_round") == 0) & has_known_breed()
    )
    images = materialize(
        unaugmented.select(
            "image_id",
            "true_class",
            arrays.argmax("log_probs").alias("predicted_class"),
            exp(col("log_probs")[col("true_class")]).alias("probability"),
        )
    )
    eval_args = (images, "image_id", "predicted_class", "true_class")
    with Run.start(spark, output_dir) as run:
        run.report("random_examples", evaluation.random_examples(*eval_args, k))
    return evaluation.select_diagnostic_examples(*eval_args, "probability", N_BREEDS, k)


def compute_multilabel_metrics(
    spark: SparkSession, input_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute the tagger's micro-averaged metrics and mean per-image F2 at the given threshold."""
    losses = zip_with("probabilities", "targets", metrics.binary_surprise)
    counts = SetOverlap.of_row("probabilities", "targets", threshold)
    images = _load_tag_scores_with_targets(spark, input_dir).withColumns(
        {"loss": arrays.total(losses), **counts._asdict()}
    )
    per_image = SetOverlap(*map(col, SetOverlap._fields))
    overall = per_image.summed()
    return images.agg(
        count("*").alias("n_images"),
        (1 - avg(per_image.mistakes()) / N_TAGS).alias("accuracy"),
        overall.precision().alias("precision"),
        overall.recall().alias("recall"),
        overall.f_beta(1).alias("f1"),
        overall.f_beta(2).alias("f2"),
        (avg("loss") / N_TAGS).alias("binary_loss"),
        avg(per_image.f_beta(2, epsilon=1e-9)).alias("image_f2"),
    )


def tune_threshold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the tagging threshold with the best mean F2 score, evaluating all candidates in one pass."""
    trials = [
        struct(lit(pct).alias("threshold_pct"), _mean_f2(pct).alias("f2"))
        for pct in THRESHOLDS
    ]
    scores = _load_tag_scores_with_targets(spark, input_dir).agg(
        array(*trials).alias("trials")
    )
    sort_keys = transform(
        "trials",
        lambda trial: struct(-F.round(trial["f2"], 12), trial["threshold_pct"]),
    )
    results = scores.select(
        inline("trials"), array_min(sort_keys)["threshold_pct"].alias("best")
    ).dropna(subset="f2")
    return results.select(
        "threshold_pct", "f2", (col("threshold_pct") == col("best")).alias("is_best")
    )


def compute_tag_overlap(
    spark: SparkSession, input_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute the Jaccard index and hard and soft Dice scores between predictions and targets for each tag."""
    images = _load_tag_scores_with_targets(spark, input_dir)
    image_tags = images.select(
        posexplode(arrays_zip("probabilities", "targets")).alias("tag", "cell")
    )
    probability = col("cell.probabilities")
    target = col("cell.targets")
    predicted = (probability > threshold).cast("int")
    hard_overlap = SetOverlap(predicted * target, predicted, target).summed()
    return image_tags.groupBy("tag").agg(
        hard_overlap.jaccard().alias("jaccard"),
        hard_overlap.dice().alias("dice"),
        hard_overlap.dice(smoothing=1).alias("smooth_dice"),
        SetOverlap(probability * target, probability, target)
        .summed()
        .dice()
        .alias("soft_dice"),
        SetOverlap(probability * target, probability * probability, target)
        .summed()
        .dice()
        .alias("squared_dice"),
    )


def compute_batched_metrics(
    spark: SparkSession,
    input_dir: str,
    batch_size: int = 64,
    own_metrics: Mapping[str, BatchMetric] | None = None,
) -> DataFrame:
    """Evaluate the tagger batch by batch so the results are comparable to a training loop's logged validation metrics.

    ``own_metrics`` adds custom metrics: either aggregate expressions over ``probabilities`` and ``targets``, or
    functions that take both as NumPy arrays.
    """
    unaugmented = _read_scores(spark, input_dir, "tags").filter("aug_round = 0")
    images = unaugmented.select(
        "image_id",
        transform("log_probs", exp).alias("probabilities"),
        arrays.n_hot("true_tags", N_TAGS).alias("targets"),
    )
    batch_metrics = {
        "accuracy": 1
        - avg(SetOverlap.of_row("probabilities", "targets").mistakes()) / N_TAGS,
        "best_f2": greatest(*map(_mean_f2, THRESHOLDS)),
        **(own_metrics or {}),
    }
    results = evaluation.batched_metrics(
        images, ["image_id"], "probabilities", "targets", batch_metrics, batch_size
    )
    return results.withColumnRenamed("n_rows", "n_images")
