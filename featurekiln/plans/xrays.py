"""Jobs for a chest X-ray index with all-string columns: target encoding, patient-level splits and value parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    sort_array,
    when,
)

from featurekiln.functions.dates import (
    DATE_PART_EXTRACTORS,
    combine_timestamp,
    date_parts,
    parse_timestamp,
)
from featurekiln.functions.strings import split_labels
from featurekiln.functions.values import fill_null, parse_number
from featurekiln.operators.joins import flag_members, join_table
from featurekiln.operators.labels import class_list, with_numeric_targets, with_targets
from featurekiln.operators.ordering import (
    NumberedRows,
    index_by_first_appearance,
    number_rows,
)
from featurekiln.operators.profiling import value_counts
from featurekiln.operators.sampling import hold_out_at_random, split_in_order
from featurekiln.session import run_concurrently
from featurekiln.sources import files
from featurekiln.sources.delimited import read_label_file
from featurekiln.sources.runs import Run
from featurekiln.sources.tables import read_table

TRAIN_VAL_SPLIT = "train_val"
STUDY_TIME_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
    "M/d/yyyy H:mm",
)
STUDY_DATE_PARTS = ("year", "month", "dayofweek", "hour", "minute", "second", "elapsed")


def read_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """The image index. The files ``test_list.txt`` and ``train_val_list.txt``, if given, set ``listed_in``."""
    index = read_table(spark, input_dir, "xray_index")
    for split in ("test", TRAIN_VAL_SPLIT):
        path = files.join_path(input_dir, f"{split}_list.txt")
        if files.exists(spark, path):
            flagged = flag_members(
                index, spark.read.text(path).toDF("image"), "image", "is_listed"
            )
            listed_in = when(col("is_listed"), split).otherwise(col("listed_in"))
            index = flagged.withColumn("listed_in", listed_in).drop("is_listed")
    return index


def read_findings(
    spark: SparkSession, input_dir: str, separator: str = "|"
) -> DataFrame:
    """Read each ``image`` and its sorted, deduplicated ``label_list`` from ``labels.csv`` or, if absent, the index."""
    path = files.join_path(input_dir, "labels.csv")
    if files.exists(spark, path):
        findings = read_label_file(spark, path, separator).toDF("image", "labels")
    else:
        index = read_table(spark, input_dir, "xray_index")
        findings = index.select(
            "image", split_labels("findings", separator).alias("labels")
        )
    return findings.select(
        "image", sort_array(array_distinct("labels")).alias("label_list")
    )


def split_by_patient(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    holdout_fraction: float = 0.2,
) -> DataFrame:
    """Split images by patient so that training and validation do not overlap, and check the split lists for leakage.

    ``leaked`` flags patients with images both inside and outside the train/validation pool. Saves the ``images`` table,
    partitioned by ``in_pool``, the ``pool_index`` CSV and the ``sides`` report.
    """
    index = read_index(spark, input_dir).withColumn(
        "in_pool", col("listed_in").eqNullSafe(TRAIN_VAL_SPLIT)
    )
    pool_images = index.filter("in_pool")
    test_images = index.filter("not in_pool")

    def assign_patient_splits() -> DataFrame:
        indexed_patients = index_by_first_appearance(
            pool_images, "patient_id", ["image"], "patient_index"
        ).rows
        return hold_out_at_random(
            indexed_patients, ["patient_id"], holdout_fraction
        ).withColumn("in_pool", lit(True))

    leaked_patients = (
        pool_images.select("patient_id")
        .distinct()
        .intersect(test_images.select("patient_id").distinct())
    )
    patients, flagged = run_concurrently(
        spark,
        [
            assign_patient_splits,
            lambda: flag_members(index, leaked_patients, "patient_id", "leaked"),
        ],
    )
    assigned = join_table(flagged, patients, ["patient_id", "in_pool"]).withColumn(
        "split", fill_null("split", "test")
    )
    with Run.start(spark, output_dir) as run:
        images = run.save("images", assigned, ["in_pool"])
        grouped_counts = (
            images.groupBy("in_pool", "patient_id", "leaked").count().groupBy("in_pool")
        )
        totals = grouped_counts.agg(
            F.sum("count").alias("n_images"),
            count("*").alias("n_patients"),
            count_if("leaked").alias("n_on_both"),
        )
        run_concurrently(
            spark,
            [
                lambda: run.report("sides", totals),
                lambda: run.save_csv("pool_index", images.filter("in_pool")),
            ],
        )
    return images.select(
        "image", "patient_id", "in_pool", "patient_index", "leaked", "split"
    )


def build_label_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    separator: str = "|",
) -> DataFrame:
    """Encode each image's delimited labels as a multi-hot target vector. Saves the ``classes`` table."""
    findings = read_findings(spark, input_dir, separator)
    classes, n_classes = class_list(
        findings.select(explode("label_list").alias("label")), "label"
    )
    with Run.start(spark, output_dir) as run:
        return with_targets(
            findings,
            "image",
            "label_list",
            NumberedRows(run.save("classes", classes), n_classes),
        )


def compute_label_frequencies(
    spark: SparkSession, input_dir: str, separator: str = "|"
) -> DataFrame:
    """Rank labels by image count to show class imbalance."""
    labels = read_findings(spark, input_dir, separator).select(
        explode("label_list").alias("label")
    )
    ranked = number_rows(
        value_counts(labels, "label", "n_images"), [desc("n_images"), "label"]
    ).rows
    return ranked.select((col("position") + 1).alias("place"), "label", "n_images")


def check_patient_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each patient's images are in the train/validation pool, the test set or both (data leakage)."""
    index = read_index(spark, input_dir)
    in_pool = col("listed_in").eqNullSafe(TRAIN_VAL_SPLIT)
    membership = (
        when(bool_and(in_pool), "pool").when(bool_or(in_pool), "both").otherwise("test")
    )
    return index.groupBy("patient_id").agg(
        membership.alias("side"),
        count_if(in_pool).alias("n_pool_images"),
        count_if(~in_pool).alias("n_test_images"),
    )


def build_pneumo_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    keyword: str = "pneumo",
) -> DataFrame:
    """Label frontal (PA) images by whether their findings contain ``keyword``, and split them 50/50 in name order.

    Saves the training split as the ``labels`` CSV.
    """
    frontal_images = read_table(spark, input_dir, "xray_index").filter(
        "view_position = 'PA'"
    )
    label = when(lower("findings").contains(keyword), keyword).otherwise(
        f"no {keyword}"
    )
    images = split_in_order(
        frontal_images.select("image", label.alias("label")),
        ["image"],
        0.5,
        rest="test",
    )
    with Run.start(spark, output_dir) as run:
        run.save_csv("labels", images.filter("split = 'train'").drop("split"))
    return images


def compute_patient_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each patient's images and sum width plus height over the rows where both parse as numbers."""
    size = parse_number("width") + parse_number("height")
    image_sizes = read_table(spark, input_dir, "xray_index").select(
        "patient_id", size.alias("size")
    )
    return image_sizes.groupBy("patient_id").agg(
        count("*").alias("n_images"),
        count("size").alias("n_sized"),
        F.sum("size").alias("size_total"),
    )


def extract_study_time_parts(
    spark: SparkSession, input_dir: str, parts: Sequence[str] = STUDY_DATE_PARTS
) -> DataFrame:
    """Parse mixed-format study times, then add the requested date parts and the timestamp six months later."""
    index = read_table(spark, input_dir, "xray_index")
    studies = index.select(
        "image", parse_timestamp("study_time", STUDY_TIME_FORMATS).alias("studied_at")
    )
    year, month, day, hours, minutes, seconds = (
        DATE_PART_EXTRACTORS[part](col("studied_at"))
        for part in ("year", "month", "day", "hour", "minute", "second")
    )
    half_year_later = combine_timestamp(
        year, month + 6, day, hours=hours, minutes=minutes, seconds=seconds
    )
    return studies.withColumns(
        date_parts("studied_at", parts, prefix="study_")
        | {"half_year_later": half_year_later}
    )


def parse_regression_targets(
    spark: SparkSession, input_dir: str, separator: str = "|", n_targets: int = 4
) -> DataFrame:
    """Parse the delimited numbers in ``labels.csv`` into one regression target vector per image.

    ``targets`` is null unless there are exactly ``n_targets`` values and all are numeric; ``n_unreadable`` counts the
    values that fail to parse.
    """
    labels = read_label_file(
        spark, files.join_path(input_dir, "labels.csv"), separator, keep_empty=True
    )
    n_invalid = F.size("targets") - F.size(array_compact("targets"))
    return with_numeric_targets(labels, "labels").select(
        col("item").alias("image"),
        when((F.size("targets") == n_targets) & (n_invalid == 0), col("targets")).alias(
            "targets"
        ),
        n_invalid.alias("n_unreadable"),
    )
