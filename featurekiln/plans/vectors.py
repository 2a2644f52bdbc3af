"""Embedding jobs: standardization, projection, similarity search and classification."""

from __future__ import annotations

import operator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    exp,
    inline,
    lit,
    tanh,
    when,
)

from featurekiln.functions import arrays, metrics
from featurekiln.functions.values import constant
from featurekiln.models.logistic import MAX_WEIGHTS, classify_by_softmax
from featurekiln.operators import matrices
from featurekiln.operators.frames import materialize, small_frame
from featurekiln.operators.matrices import VectorScaler
from featurekiln.operators.neighbours import TARGET_RECALL, search_neighbours
from featurekiln.operators.sampling import is_among_last, resolve_row_count
from featurekiln.operators.similarity import (
    additive_score,
    best_matches,
    multiplicative_score,
)
from featurekiln.sources.runs import Run
from featurekiln.sources.tables import read_table

EMBEDDING_DIM = 64
TRAIN_FRACTION = 0.8
WEIGHT_DECAY = 0.001


def read_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the embeddings that have the expected dimension and contain only finite values."""
    return read_table(spark, input_dir, "embeddings").filter(
        arrays.is_finite_vector("embedding", EMBEDDING_DIM)
    )


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter((array_min("embedding") != 0) | (array_max("embedding") != 0))


def _add_split_column(vectors: DataFrame) -> DataFrame:
    n_rows = vectors.count()
    is_validation = is_among_last(
        vectors, ["vec_id"], n_rows - resolve_row_count(TRAIN_FRACTION, n_rows), n_rows
    )
    return vectors.withColumn("split", when(is_validation, "valid").otherwise("train"))


def standardize_vectors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize all vectors with the training split's mean and standard deviation, globally and per dimension.

    Saves the fitted scaler as ``vector_scaling``; its ``denormalize`` method inverts the transform.
    """
    vectors = _add_split_column(read_vectors(spark, input_dir))
    scaler = VectorScaler.fit(vectors.filter("split = 'train'"), "embedding")
    if scaler is None:
        overall = per_position = lit(None).cast("array<double>")
        n_above_mean = lit(None)
    else:
        with Run.start(spark, output_dir) as run:
            scaler.save(run)
        overall = scaler.normalize("embedding")
        per_position = scaler.normalize("embedding", per_position=True)
        n_above_mean = arrays.total(
            arrays.elementwise("embedding", operator.gt, scaler.means)
        )
    return vectors.select(
        "vec_id",
        "split",
        overall.alias("overall"),
        per_position.alias("per_position"),
        n_above_mean.cast("int").alias("n_above"),
    )


def project_onto_principal_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Project all vectors onto the first two principal components (PCA) for 2D visualization."""
    projected = matrices.principal_components(
        read_vectors(spark, input_dir), "embedding", EMBEDDING_DIM, 2
    )
    return projected.select(
        "vec_id", *[col("components")[axis].alias(f"pc{axis + 1}") for axis in range(2)]
    )


def compute_gram_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the Gram matrix X^T X of the embeddings X, its row totals and the outer product of X's column sums."""
    # Append 1 to every vector so that the last row of the Gram matrix holds the column sums.
    augmented = arrays.add_boundary_tokens(
        col("embedding").cast("array<double>"), last=1.0
    )
    gram = materialize(
        matrices.gram(read_vectors(spark, input_dir), augmented, EMBEDDING_DIM + 1)
    )
    column_sums = arrays.as_vector(
        [
            value
            for _, _, value in sorted(gram.filter(col("i") == EMBEDDING_DIM).collect())
        ]
    )
    return gram.filter((col("i") < EMBEDDING_DIM) & (col("j") < EMBEDDING_DIM)).select(
        "i",
        "j",
        col("value").alias("product"),
        F.sum("value").over(Window.partitionBy("i")).alias("row_total"),
        (column_sums[col("i")] * column_sums[col("j")]).alias("outer_product"),
    )


def compute_linear_layer_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pass all vectors through a linear layer with one unit per label, using the label centroids as weights.

    Returns one row per vector and unit, with the raw score and the outputs of common activation functions.
    """
    vectors = read_vectors(spark, input_dir)
    centroids = matrices.mean_vectors(
        vectors.dropna(subset="label"), ["label"], "embedding", EMBEDDING_DIM
    )
    layer = centroids.orderBy("label").limit(MAX_WEIGHTS // EMBEDDING_DIM + 1).collect()
    if len(layer) * EMBEDDING_DIM > MAX_WEIGHTS:
        raise ValueError(
            f"A layer can have at most {MAX_WEIGHTS // EMBEDDING_DIM} units."
        )
    units = [unit.label for unit in layer]
    weights = np.reshape([unit.embedding for unit in layer], (-1, EMBEDDING_DIM))
    scores = vectors.select(
        "vec_id", matrices.dot_with_rows("embedding", weights).alias("scores")
    )
    unit_scores = arrays_zip(
        constant(units, "array<int>"), "scores", arrays.log_softmax("scores")
    )
    return scores.select(
        "vec_id", inline(unit_scores).alias("unit", "score", "log_softmax")
    ).select(
        "vec_id",
        "unit",
        "score",
        arrays.sigmoid("score").alias("sigmoid"),
        tanh("score").alias("tanh"),
        arrays.relu("score").alias("relu"),
        arrays.scaled_sigmoid(
            "score", float(min(units, default=0)), float(max(units, default=0))
        ).alias("ranged"),
        exp("log_softmax").alias("softmax"),
        "log_softmax",
    )


def search_analogies(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """Find the top ``k`` matches for a and for the analogy a + b - c, where a, b and c are the first three vectors."""
    vectors = _filter_nonzero_vectors(read_vectors(spark, input_dir))
    query_rows = vectors.orderBy("vec_id").limit(3).collect()
    if len(query_rows) < 3:
        return small_frame(
            spark, [], "method string, place int, vec_id bigint, score double"
        )
    query_ids, (a, b, c) = [row.vec_id for row in query_rows], [
        row.embedding for row in query_rows
    ]
    is_candidate = ~col("vec_id").isin(query_ids)
    scores = {
        "similar": when(
            col("vec_id") != query_ids[0], additive_score("embedding", [a])
        ),
        "additive": when(is_candidate, additive_score("embedding", [a, b], [c])),
        "multiplicative": when(
            is_candidate, multiplicative_score("embedding", [a, b], [c])
        ),
    }
    return best_matches(vectors, "vec_id", scores, k)


def find_approximate_neighbours(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Find each vector's ``k`` approximate nearest neighbours. Saves recall and cost in the ``search`` report."""
    vectors = _filter_nonzero_vectors(read_vectors(spark, input_dir))
    result = search_neighbours(vectors, "vec_id", "embedding", EMBEDDING_DIM, k, recall)
    with Run.start(spark, output_dir) as run:
        run.report(
            "search",
            {
                "pilot_recall": result.recall,
                "comparisons_per_vector": result.comparisons,
            },
        )
    return result.neighbours


def train_softmax_classifier(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a multinomial logistic regression on the standardized vectors. Saves the ``scores`` report."""
    vectors = _add_split_column(read_vectors(spark, input_dir).dropna(subset="label"))
    scaler = VectorScaler.fit(vectors.filter("split = 'train'"), "embedding")
    if scaler is None:
        raise ValueError("There are no rows to train on.")
    scaled = vectors.withColumn("embedding", scaler.normalize("embedding"))
    scored = classify_by_softmax(
        scaled.filter("split = 'train'"),
        scaled,
        "embedding",
        EMBEDDING_DIM,
        "label",
        WEIGHT_DECAY,
    )
    scored = materialize(scored.drop("embedding"))
    with Run.start(spark, output_dir) as run:
        split_metrics = scored.groupBy("split").agg(
            metrics.log_loss("label_probability").alias("loss"),
            metrics.accuracy("prediction", "label").alias("accuracy"),
        )
        run.report("scores", split_metrics)
    return scored.drop("label_probability")
