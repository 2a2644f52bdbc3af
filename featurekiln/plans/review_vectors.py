"""Train word vectors on movie reviews and run similarity, analogy and context queries against the saved models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, desc, lit, nullif, when

from featurekiln.models.word_vectors import WordModel, WordSettings, lookup_vectors
from featurekiln.operators.cell_search import all_nearest_neighbours
from featurekiln.operators.frames import materialize, small_frame
from featurekiln.operators.similarity import (
    additive_score,
    exact_neighbours,
    multiplicative_score,
)
from featurekiln.plans.review_corpus import (
    repartition_by_review,
    read_reviews,
    split_into_sentences,
)
from featurekiln.sources.files import join_path, new_scratch_path
from featurekiln.sources.runs import Run

VECTOR_SIZE = 300
MIN_COUNT = 40
SUBSAMPLING_THRESHOLD = 0.001
SENTENCE_KEY = ["review_id", "sentence_no"]
ANALOGY_METHODS = ("similar", "additive", "multiplicative")


def _read_sentences(spark: SparkSession, input_dir: str, dataset: str) -> DataFrame:
    return split_into_sentences(
        repartition_by_review(
            read_reviews(spark, input_dir).filter(col("dataset") == dataset)
        )
    )


def word_vectors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Train vectors for frequent words on all training reviews, labelled or not. Saves ``word_vectors``."""
    settings = WordSettings(VECTOR_SIZE, min_count)
    with Run.start(spark, output_dir) as run:
        model = WordModel.fit(
            _read_sentences(spark, input_dir, "train"), SENTENCE_KEY, "words", settings
        )
        return run.save("word_vectors", model.unit_vectors())


def train_cbow_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Train a continuous bag-of-words (CBOW) model and return each word's input and output vectors.

    Frequent words are subsampled during training. Saves ``word_model`` for ``predict_word_from_context``, and the
    ``contest`` report, which measures how often the target word outscores a negative sample on the test reviews.
    """
    settings = WordSettings(VECTOR_SIZE, min_count, common_share=SUBSAMPLING_THRESHOLD)
    with Run.start(spark, output_dir) as run:
        WordModel.fit(
            _read_sentences(spark, input_dir, "train"), SENTENCE_KEY, "words", settings
        ).save(run)
        model = WordModel.load(run)
        run.report(
            "contest",
            model.contest(
                _read_sentences(spark, input_dir, "test"), SENTENCE_KEY, "words"
            ),
        )
    return model.words


def predict_word_from_context(
    spark: SparkSession, model_dir: str, context: Sequence[str], k: int = 10
) -> DataFrame:
    """Predict the top ``k`` words for ``context`` using the model saved in ``model_dir`` by ``train_cbow_model``."""
    return WordModel.load(Run.latest(spark, model_dir)).likeliest_words(
        [word.lower() for word in context], k
    )


def find_nearest_words(
    spark: SparkSession,
    model_dir: str,
    words: Sequence[str] | None = None,
    k: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of ``words`` using the ``word_vectors`` output saved in ``model_dir``.

    If ``words`` is None, queries every word and saves the ``search`` report with the fraction of pairs compared.
    """
    saved_vectors = Run.latest(spark, model_dir).load("word_vectors")
    vectors = saved_vectors.select(col("word").alias("id"), "vector")
    if words is None:
        neighbours, compared_fraction = all_nearest_neighbours(vectors, VECTOR_SIZE, k)
        with Run.start(spark, output_dir) as run:
            run.report("search", {"compared_share": compared_fraction})
    else:
        query_vectors = dict(zip(words, lookup_vectors(saved_vectors, words)))
        queries = small_frame(
            spark, query_vectors.items(), "id string, vector array<float>"
        )
        neighbours = exact_neighbours(vectors, queries, VECTOR_SIZE, k)
    return neighbours.select("id", "place", "neighbour_id", "cosine").toDF(
        "word", "place", "similar_word", "cosine"
    )


def score_analogy(
    spark: SparkSession,
    model_dir: str,
    positive: Sequence[str],
    negative: Sequence[str] = (),
    k: int = 10,
) -> DataFrame:
    """Score every word by similarity to the ``positive`` words and dissimilarity to the ``negative`` words.

    Uses the ``word_vectors`` output saved in ``model_dir``. ``similar_score`` is the cosine similarity to the first
    positive word only; ``additive_score`` and ``multiplicative_score`` use all query words. Each score is null for
    the query words it uses. The top ``k`` words by each score are ranked, with ties broken alphabetically.
    """
    saved_vectors = Run.latest(spark, model_dir).load("word_vectors")
    positive_vectors = lookup_vectors(saved_vectors, positive)
    negative_vectors = lookup_vectors(saved_vectors, negative)

    def mask_words(words: Sequence[str], score: Column) -> Column:
        return when(~col("word").isin(list(words)), score)

    scores = dict.fromkeys(ANALOGY_METHODS, lit(None).cast("double"))
    if positive:
        scores["similar"] = mask_words(
            positive[:1], additive_score("vector", positive_vectors[:1])
        )
    if query_words := [*positive, *negative]:
        scores["additive"] = mask_words(
            query_words, additive_score("vector", positive_vectors, negative_vectors)
        )
        scores["multiplicative"] = mask_words(
            query_words,
            multiplicative_score("vector", positive_vectors, negative_vectors),
        )
    scored = materialize(
        saved_vectors.withColumns(
            {f"{method}_score": score for method, score in scores.items()}
        )
    )

    def rank_top_k(score_col: str) -> Column:
        top_words = [
            word
            for (word,) in scored.dropna(subset=score_col)
            .orderBy(desc(score_col), "word")
            .select("word")
            .take(k)
        ]
        return nullif(
            array_position(lit(top_words).cast("array<string>"), col("word")), lit(0)
        ).cast("int")

    return scored.withColumns(
        {f"{method}_place": rank_top_k(f"{method}_score") for method in ANALOGY_METHODS}
    )


def train_and_find_similar_words(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Train word vectors and return each word's nearest neighbours as a sanity check.

    The search report is saved under ``<output_dir>/similar``.
    """
    output_dir = output_dir or new_scratch_path(spark, "output")
    word_vectors(spark, input_dir, output_dir, min_count)
    return find_nearest_words(
        spark, output_dir, k=k, output_dir=join_path(output_dir, "similar")
    )


def train_and_score_analogy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Train word vectors and score an analogy with the two most frequent words as positive and the third as negative.

    The query is empty if the vocabulary has fewer than three words.
    """
    output_dir = output_dir or new_scratch_path(spark, "output")
    vectors = word_vectors(spark, input_dir, output_dir, min_count)
    top_words = [
        word
        for (word,) in vectors.orderBy(desc("occurrences"), "word")
        .select("word")
        .take(3)
    ]
    query_words = top_words if len(top_words) == 3 else []
    return score_analogy(spark, output_dir, query_words[:2], query_words[2:])
