"""Load the movie review corpus and tokenize it into words and sentences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from featurekiln.functions import text
from featurekiln.functions.values import shuffle_key
from featurekiln.operators.frames import (
    append,
    materialize,
    source_bytes,
    ensure_parallelism,
    task_count,
)
from featurekiln.operators.joins import flag_members
from featurekiln.operators.vocabulary import count_terms, index_terms
from featurekiln.sources import files
from featurekiln.sources.folders import read_class_documents
from featurekiln.sources.runs import Run
from featurekiln.sources.tables import read_table

DATASETS = ("train", "test")
# A review's label is the index of its folder in this tuple.
CLASS_FOLDERS = ("neg", "pos")
TEXT_BYTES_PER_TASK = 2**22


def read_review_folders(
    spark: SparkSession, input_dir: str, folders: Sequence[str] | None = None
) -> DataFrame:
    """Read a corpus laid out as ``<dataset>/<folder>/<name>.txt`` into the review table schema.

    Reads all folders unless ``folders`` is given. A numeric file name becomes the review ID if that number is unique.
    All other files get an ID hashed from their relative path.
    """
    paths = {dataset: files.join_path(input_dir, dataset) for dataset in DATASETS}
    dataset_dfs = [
        read_class_documents(spark, path, folders).withColumn("dataset", lit(dataset))
        for dataset, path in paths.items()
        if files.exists(spark, path)
    ]
    if not dataset_dfs:
        raise FileNotFoundError(f"{input_dir} holds none of the folders {DATASETS}.")
    reviews = materialize(
        append(dataset_dfs).withColumn("number", col("name").try_cast("bigint"))
    )
    duplicate_numbers = reviews.groupBy("number").count().filter("count > 1")
    review_id = coalesce(
        when(~col("is_shared"), col("number")), shuffle_key(0, "dataset", "path")
    )
    flagged = flag_members(reviews, duplicate_numbers, "number", "is_shared")
    return flagged.select(review_id, "dataset", "label", "text").toDF(
        "review_id", "dataset", "folder", "body"
    )


def read_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read reviews from class folders of text files if ``input_dir`` has them, otherwise from the review table."""
    if files.exists(spark, files.join_path(input_dir, DATASETS[0])):
        return read_review_folders(spark, input_dir)
    return read_table(spark, input_dir, "movie_reviews")


def repartition_by_review(reviews: DataFrame, terms_per_token: int = 1) -> DataFrame:
    """Repartition raw text by review ID, so the far more numerous exploded terms can be grouped without a shuffle.

    Each task holds all the terms of its reviews, so the partition count scales with the source data size.
    """
    partitions_by_size = source_bytes(reviews) * terms_per_token // TEXT_BYTES_PER_TASK
    return reviews.repartition(
        max(task_count(reviews), partitions_by_size), "review_id"
    )


def review_label() -> Column:
    return (
        (array_position(lit(list(CLASS_FOLDERS)), col("folder")) - 1)
        .cast("int")
        .alias("label")
    )


def labelled(reviews: DataFrame) -> DataFrame:
    """Return the training and test reviews that have a sentiment class, encoded as ``label``."""
    labelled_reviews = reviews.filter(
        col("folder").isin(*CLASS_FOLDERS) & col("dataset").isin(*DATASETS)
    )
    return labelled_reviews.select("review_id", "dataset", review_label(), "body")


def load_class_folders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the labelled reviews of a corpus with one text file per review. Saves the ``totals`` report."""
    reviews = labelled(read_review_folders(spark, input_dir, CLASS_FOLDERS))
    reviews = reviews.withColumn("n_words", size(text.split_on_whitespace("body")))
    with Run.start(spark, output_dir) as run:
        totals = reviews.groupBy("dataset").agg(
            count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
        )
        run.report("totals", totals)
    return reviews


def clean_word_counts(
    spark: SparkSession,
    input_dir: str,
    stop_words: Sequence[str] = (),
    max_words: int = 5000,
) -> DataFrame:
    """Count the most frequent words in labelled training reviews, excluding markup, stop words and one-letter words."""
    training = repartition_by_review(
        labelled(read_reviews(spark, input_dir)).filter("dataset = 'train'")
    )
    counts = count_terms(
        training.select("review_id", text.tokenize_html("body").alias("words")), "words"
    )
    totals = counts.groupBy(col("term").alias("word")).agg(
        F.sum("occurrences").alias("occurrences"), count("*").alias("n_reviews")
    )
    filtered_totals = totals.filter(
        (length("word") > 1) & ~col("word").isin(list(stop_words))
    )
    vocabulary = index_terms(
        filtered_totals, "word", "occurrences", "word_index", max_words
    ).rows
    return vocabulary.select(
        "word", col("word_index").cast("int"), "occurrences", "n_reviews"
    )


def split_into_sentences(reviews: DataFrame) -> DataFrame:
    sentences = reviews.select(
        "review_id",
        posexplode(text.split_sentences("body")).alias("sentence_no", "sentence"),
    )
    return sentences.select(
        "review_id", "sentence_no", text.tokenize_html("sentence").alias("words")
    )


def sentence_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each review into tokenized sentences for training word embeddings."""
    return split_into_sentences(
        ensure_parallelism(read_reviews(spark, input_dir), "review_id")
    )


def one_hot_encode_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode each distinct word against its review's vocabulary, as a vector size and an index."""
    words = sort_array(array_distinct(text.tokenize_plain_text("body"))).alias("words")
    reviews = ensure_parallelism(read_reviews(spark, input_dir), "review_id").select(
        "review_id", words
    )
    indexed_words = reviews.select(
        "review_id",
        size("words").alias("vector_size"),
        posexplode("words").alias("hot_index", "word"),
    )
    return indexed_words.select("review_id", "word", "vector_size", "hot_index")
