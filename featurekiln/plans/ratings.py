"""Movie ratings: ID indexing, cross-validation folds, matrix factorization, and analysis of biases and factors."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    transform,
    when,
)

from featurekiln.functions import metrics
from featurekiln.functions.arrays import evaluate_once, total
from featurekiln.functions.values import fill_null, is_finite
from featurekiln.models.factors import Biases, FactorModel
from featurekiln.models.squashed_factors import SigmoidFactorModel
from featurekiln.operators.frames import (
    append,
    materialize,
    small_frame,
    ensure_parallelism,
)
from featurekiln.operators.joins import join_table
from featurekiln.operators.matrices import top_eigenpairs, local_gram, dot_with_rows
from featurekiln.operators.ordering import (
    index_by_first_appearance,
    most_frequent_keys,
    top_rows,
)
from featurekiln.operators.profiling import crosstab
from featurekiln.operators.sampling import (
    fold_number,
    hold_out_at_random,
    holdout_number,
    shuffle_rows,
)
from featurekiln.session import run_concurrently
from featurekiln.sources.runs import Run
from featurekiln.sources.tables import read_table

RATING_KEY = ["user_id", "movie_id"]
N_FACTORS = 50
# Movies with few ratings have unreliable biases and factors, so rankings use only the N most rated movies.
N_POPULAR_MOVIES = 3000


def read_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the deduplicated, finite ratings as ``user``, ``item`` and ``rating`` columns."""
    ratings = read_table(spark, input_dir, "movie_ratings").filter(is_finite("rating"))
    return (
        ratings.select(*RATING_KEY, col("rating").cast("double"))
        .toDF("user", "item", "rating")
        .distinct()
    )


def _materialize_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    return materialize(
        ensure_parallelism(read_ratings(spark, input_dir), "user", "item")
    )


def _select_popular_movies(movies: DataFrame) -> DataFrame:
    most_rated = movies.orderBy(desc("n_ratings"), "item").limit(N_POPULAR_MOVIES)
    return materialize(most_rated.withColumnRenamed("item", "movie_id"))


def _get_top_and_bottom_k(
    movies: DataFrame, score: Column, k: int, top_label: str, bottom_label: str
) -> DataFrame:
    """Return the top and bottom ``k`` movies by ``score``, labelled by ``side`` and ranked within it by ``place``."""
    return append(
        top_rows(movies, [order, "movie_id"], k).withColumn("side", lit(side))
        for side, order in ((top_label, score.desc()), (bottom_label, score.asc()))
    )


def assign_contiguous_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign contiguous indexes to users and movies in order of first appearance, for use in embedding tables.

    Saves the ``user_index`` and ``movie_index`` mapping tables.
    """
    ratings = read_table(spark, input_dir, "movie_ratings")

    with Run.start(spark, output_dir) as run:

        def save_index(key: str, name: str) -> DataFrame:
            return run.save(
                name,
                index_by_first_appearance(
                    ratings, key, ["rated_at", *RATING_KEY], name
                ).rows,
            )

        users, movies = run_concurrently(
            spark,
            [
                partial(save_index, "user_id", "user_index"),
                partial(save_index, "movie_id", "movie_index"),
            ],
        )
    pairs = ratings.select(*RATING_KEY, col("rating").cast("double")).distinct()
    return join_table(join_table(pairs, users), movies).select(
        *RATING_KEY, "user_index", "movie_index", "rating"
    )


def assign_cross_validation_folds(
    spark: SparkSession, input_dir: str, folds: int = 5
) -> DataFrame:
    """Split the ratings into folds covering all rows and into equal-sized holdout sets, using one seeded shuffle."""
    pairs = read_table(spark, input_dir, "movie_ratings").select(*RATING_KEY).distinct()
    shuffled, n_rows = shuffle_rows(pairs, RATING_KEY, "shuffled_position")
    return shuffled.withColumns(
        {
            "fold": fold_number("shuffled_position", folds),
            "holdout": holdout_number("shuffled_position", n_rows // folds, folds),
        }
    )


def top_crosstab(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, k: int = 15
) -> DataFrame:
    """Cross-tabulate ratings of the most rated movies by the most active users. Saves the wide ``crosstab`` CSV."""
    ratings = materialize(read_ratings(spark, input_dir))
    users, movies = run_concurrently(
        spark, [most_frequent_keys(ratings, key, k).collect for key in ("user", "item")]
    )
    user_ids, movie_ids = ([key for key, _ in rows] for rows in (users, movies))
    pairs = small_frame(
        spark,
        [
            (user, movie, user_count, movie_count)
            for user, user_count in users
            for movie, movie_count in movies
        ],
        "user_id bigint, movie_id bigint, n_user_ratings bigint, n_movie_ratings bigint",
    )
    observed = ratings.filter(
        col("user").isin(user_ids) & col("item").isin(movie_ids)
    ).toDF(*RATING_KEY, "rating")
    table = pairs.join(observed, RATING_KEY, "left")
    with Run.start(spark, output_dir) as run:
        run.save_csv(
            "crosstab", crosstab(table, "user_id", "movie_id", movie_ids, "rating")
        )
    return table


def rank_movies_by_bias(spark: SparkSession, input_dir: str, k: int = 15) -> DataFrame:
    """Return the best and worst popular movies by item bias, controlling for user bias."""
    movies = _select_popular_movies(
        Biases.fit(_materialize_ratings(spark, input_dir)).items
    )
    ranking = _get_top_and_bottom_k(movies, F.round("item_bias", 9), k, "best", "worst")
    return ranking.select(
        "side", "place", "movie_id", "n_ratings", col("item_bias").alias("bias")
    )


def _compute_errors_by_split(predictions: DataFrame) -> DataFrame:
    errors = [
        metrics.mse("prediction", "rating").alias("mse"),
        metrics.rmse("prediction", "rating").alias("rmse"),
    ]
    return predictions.groupBy("split").agg(*errors)


def train_factor_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit user and movie factors and predict every rating, holding out a random 20% for validation.

    Saves the factors and biases, keyed by the original IDs, and the ``scores`` report.
    """
    ratings = hold_out_at_random(read_ratings(spark, input_dir), ["user", "item"])
    with Run.start(spark, output_dir) as run:
        FactorModel.fit(
            ratings.filter("split = 'train'").drop("split"), N_FACTORS
        ).save(run)
        predictions = materialize(FactorModel.load(run).predict(ratings))
        run.report("scores", _compute_errors_by_split(predictions))
    return predictions.withColumnsRenamed({"user": "user_id", "item": "movie_id"})


def train_joint_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Jointly fit factors and biases, using a sigmoid scaled to the rating range, and return the model parameters.

    Returns one row per ``side`` ('user' or 'movie') and ``id``. A random 20% of the ratings is held out for validation,
    and each user's row lists those movies in ``held_out``. IDs without training ratings get a zero bias and factors.
    Saves the model for ``predict_ratings``, along with the ``scores`` report.
    """
    ratings = hold_out_at_random(read_ratings(spark, input_dir), ["user", "item"])
    min_rating, max_rating = ratings.agg(
        fill_null(F.min("rating"), 0.0), fill_null(F.max("rating"), 0.0)
    ).first()
    with Run.start(spark, output_dir) as run:
        SigmoidFactorModel.fit(
            ratings.filter("split = 'train'"), min_rating, max_rating, N_FACTORS
        ).save(run)
        model = SigmoidFactorModel.load(run)
        run.report("scores", _compute_errors_by_split(model.predict(ratings)))

    def build_parameter_table(
        side: str, key: str, parameters: DataFrame, held_out: Column
    ) -> DataFrame:
        ids = ratings.groupBy(key).agg(
            count("*").alias("n_ratings"), held_out.alias("held_out")
        )
        return ids.join(parameters, key, "left").select(
            lit(side).alias("side"),
            col(key).alias("id"),
            "n_ratings",
            fill_null(f"{key}_bias", 0.0).alias("bias"),
            coalesce(f"{key}_factors", array_repeat(lit(0.0), N_FACTORS)).alias(
                "factors"
            ),
            "held_out",
        )

    held_out_movies = sort_array(
        collect_list(when(col("split") == "valid", col("item")))
    )
    users = build_parameter_table("user", "user", model.users, held_out_movies)
    return users.union(
        build_parameter_table(
            "movie", "item", model.items, lit(None).cast("array<bigint>")
        )
    )


def predict_ratings(spark: SparkSession, input_dir: str, model_dir: str) -> DataFrame:
    """Score user-movie pairs, rated or not, with the latest model saved to ``model_dir`` by ``train_joint_model``."""
    pairs = (
        read_table(spark, input_dir, "movie_ratings")
        .select(*RATING_KEY)
        .toDF("user", "item")
        .distinct()
    )
    return (
        SigmoidFactorModel.load(Run.latest(spark, model_dir))
        .predict(pairs)
        .toDF(*RATING_KEY, "prediction")
    )


def compute_factor_components(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, axes: int = 3
) -> DataFrame:
    """Project the latent factors of popular movies onto their leading principal components.

    Saves the ``axis_ends`` report: the top and bottom ten movies on the first two components, to help interpret them.
    """
    model = FactorModel.fit(_materialize_ratings(spark, input_dir), N_FACTORS)
    movies = _select_popular_movies(model.items).select(
        "movie_id", "n_ratings", col("item_factors").alias("factors")
    )
    centred = evaluate_once(
        total("factors") / N_FACTORS,
        lambda mean: transform("factors", lambda factor: factor - mean),
    )
    eigenvalues, eigenvectors = top_eigenpairs(
        local_gram(movies, centred, N_FACTORS), axes
    )
    singular_values = np.sqrt(np.maximum(eigenvalues, np.finfo(float).tiny))
    # Like the centred rows, each eigenvector sums to 0, so projecting the uncentred factors gives the same result.
    movies = materialize(
        movies.withColumn(
            "components",
            dot_with_rows("factors", eigenvectors / singular_values[:, None]),
        )
    )
    with Run.start(spark, output_dir) as run:
        extremes = append(
            _get_top_and_bottom_k(
                movies, col("components")[axis], 10, "high", "low"
            ).withColumn("axis", lit(axis))
            for axis in range(min(axes, 2))
        )
        run.report("axis_ends", extremes.select("axis", "side", "place", "movie_id"))
    return movies
