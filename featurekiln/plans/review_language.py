"""Language model preprocessing for movie reviews: tokenization, encoding, batching and a bigram baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, count, desc, log, posexplode, size

from featurekiln.functions import metrics, text
from featurekiln.functions.arrays import add_boundary_tokens, pad_or_truncate
from featurekiln.functions.values import fill_null
from featurekiln.operators.batching import (
    concatenate,
    next_token_batches,
    similar_length_batches,
)
from featurekiln.operators.frames import materialize, ensure_parallelism
from featurekiln.operators.joins import join_table
from featurekiln.operators.ordering import top_per_group
from featurekiln.operators.vocabulary import (
    BEGIN_ID,
    END_ID,
    PAD_ID,
    RESERVED_TOKENS,
    UNKNOWN_ID,
    explode_terms,
    fit_vocabulary,
    lookup_token_ids,
    explode_bigrams,
)
from featurekiln.plans.review_corpus import labelled, read_reviews
from featurekiln.session import run_concurrently
from featurekiln.sources.runs import Run


def _read_partitioned_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    return ensure_parallelism(read_reviews(spark, input_dir), "review_id")


def _read_tokenized_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    return (
        _read_partitioned_reviews(spark, input_dir)
        .withColumn("tokens", text.tokenize("body"))
        .drop("body")
    )


def tokenize_reviews_with_markers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokenize reviews with special tokens for repetition and case, preserving emphasis with a small vocabulary."""
    return _read_partitioned_reviews(spark, input_dir).select(
        "review_id", text.tokenize_with_special_tokens("body").alias("tokens")
    )


def token_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_tokens: int = 50_000,
) -> DataFrame:
    """Fit and save a frequency-ranked training vocabulary, then use the saved copy to encode reviews as token IDs."""
    reviews = _read_tokenized_reviews(spark, input_dir)
    with Run.start(spark, output_dir) as run:
        vocabulary = run.save(
            "vocabulary",
            fit_vocabulary(reviews.filter("dataset = 'train'"), "tokens", max_tokens),
        )
    return lookup_token_ids(reviews, "review_id", "tokens", vocabulary, "ids").select(
        "review_id",
        add_boundary_tokens("ids", BEGIN_ID, END_ID).alias("token_ids"),
        (size("ids") - size(array_remove("ids", UNKNOWN_ID))).alias("n_unknown"),
    )


def build_language_model_batches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_size: int = 64,
    seq_len: int = 70,
    backwards: bool = False,
) -> DataFrame:
    """Concatenate the training reviews into one token stream and split it into batches with next-token targets.

    Appends an EOS token to each review and maps rare tokens to the unknown ID. Saves ``vocabulary`` and ``batches``.
    """
    reviews = materialize(
        _read_tokenized_reviews(spark, input_dir)
        .filter("dataset = 'train'")
        .select("review_id", "tokens")
    )
    with Run.start(spark, output_dir) as run:
        vocabulary = run.save(
            "vocabulary", fit_vocabulary(reviews, "tokens", more_than=10)
        )
        encoded = lookup_token_ids(reviews, "review_id", "tokens", vocabulary, "ids")
        with_eos = encoded.withColumn("ids", add_boundary_tokens("ids", last=END_ID))
        return run.save(
            "batches",
            next_token_batches(
                with_eos, "review_id", "ids", batch_size, seq_len, backwards
            ),
        )


def batch_reviews_by_length(
    spark: SparkSession, input_dir: str, batch_size: int = 64
) -> DataFrame:
    """Bucket training reviews by length into shuffled batches to reduce padding in classifier inputs."""
    reviews = _read_tokenized_reviews(spark, input_dir).filter("dataset = 'train'")
    lengths = materialize(reviews.select("review_id", size("tokens").alias("n_tokens")))
    return similar_length_batches(lengths, ["review_id"], "n_tokens", batch_size)


def build_padded_batches(
    spark: SparkSession, input_dir: str, batch_size: int = 64
) -> DataFrame:
    """Batch the labelled training reviews and left-pad their token IDs to the longest sequence in each batch."""
    train_reviews = _read_partitioned_reviews(spark, input_dir).filter(
        "dataset = 'train'"
    )
    tokens = text.tokenize("body")
    vocabulary = materialize(
        fit_vocabulary(train_reviews.withColumn("tokens", tokens), "tokens")
    )
    encoded = lookup_token_ids(
        labelled(train_reviews).withColumn("tokens", tokens),
        "review_id",
        "tokens",
        vocabulary,
        "ids",
    )
    reviews = materialize(
        encoded.select("review_id", "label", "ids", size("ids").alias("n_tokens"))
    )
    assignments = similar_length_batches(
        reviews.select("review_id", "n_tokens"), ["review_id"], "n_tokens", batch_size
    )
    padded = pad_or_truncate("ids", col("n_tokens") + col("padding"), PAD_ID).alias(
        "token_ids"
    )
    return assignments.join(reviews.drop("n_tokens"), "review_id").select(
        "batch", "slot", "review_id", "label", padded
    )


def build_token_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten the training corpus into one sequence, with one row per token and an EOS token after each review."""
    reviews = _read_tokenized_reviews(spark, input_dir).filter("dataset = 'train'")
    with_eos = reviews.select(
        "review_id",
        add_boundary_tokens("tokens", last=RESERVED_TOKENS[END_ID]).alias("tokens"),
    )
    exploded = concatenate(with_eos, "review_id", "tokens").rows.select(
        "*", posexplode("tokens").alias("place", "token")
    )
    return exploded.select(
        (col("start") + col("place")).alias("position"), "review_id", "token"
    )


def build_next_word_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count bigrams within review boundaries and compute the conditional probability of each next word."""
    words = _read_partitioned_reviews(spark, input_dir).select(
        text.tokenize_plain_text("body").alias("words")
    )
    bigrams = explode_bigrams(words, "words").toDF("word", "next_word")
    bigrams = materialize(
        bigrams.groupBy("word", "next_word").agg(count("*").alias("occurrences"))
    )
    context_counts = materialize(
        bigrams.groupBy("word").agg(F.sum("occurrences").alias("starts"))
    )
    return (
        join_table(bigrams, context_counts)
        .withColumn("probability", col("occurrences") / col("starts"))
        .drop("starts")
    )


def get_top_next_words(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """Return the bigram baseline's predictions: the ``k`` most frequent next words for each word."""
    predictions = top_per_group(
        build_next_word_table(spark, input_dir),
        ["word"],
        [desc("occurrences"), "next_word"],
        k,
    )
    return predictions.select("word", "place", "next_word", "probability")


def compute_bigram_perplexity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a bigram model with add-one smoothing on the training reviews and compute perplexity per split and folder."""
    reviews = _read_tokenized_reviews(spark, input_dir).drop("review_id")
    train_tokens = explode_terms(
        reviews.filter("dataset = 'train'").select("tokens"), "tokens"
    )
    bigrams = explode_bigrams(reviews, "tokens")
    bigrams, vocab_size = run_concurrently(
        spark,
        [
            lambda: materialize(bigrams.groupBy(*bigrams.columns).count()),
            train_tokens.distinct().count,
        ],
    )
    train_bigrams = bigrams.filter("dataset = 'train'")
    bigram_counts, context_counts = run_concurrently(
        spark,
        [
            lambda: materialize(
                train_bigrams.groupBy("token", "next_token").agg(
                    F.sum("count").alias("seen")
                )
            ),
            lambda: materialize(
                train_bigrams.groupBy("token").agg(F.sum("count").alias("starts"))
            ),
        ],
    )
    # Add one to the vocabulary size so that all out-of-vocabulary tokens share a single extra outcome.
    probability = (fill_null("seen", 0) + 1) / (fill_null("starts", 0) + vocab_size + 1)
    mean_loss = metrics.weighted_mean(-log(probability), "count")
    return (
        join_table(join_table(bigrams, bigram_counts), context_counts)
        .groupBy("dataset", "folder")
        .agg(
            F.sum("count").alias("n_pairs"),
            mean_loss.alias("mean_loss"),
            metrics.perplexity(mean_loss).alias("perplexity"),
        )
    )
