"""Linear algebra on tall-and-skinny tables of vectors and on matrices in coordinate (COO) format ``(i, j, value)``."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, expr, posexplode, when

from featurekiln.functions import arrays
from featurekiln.functions.metrics import variance
from featurekiln.functions.values import as_column
from featurekiln.operators.joins import join_table
from featurekiln.sources.runs import Run


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a float64 matrix with one row per list."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .astype(np.float64, copy=False)
        .reshape(-1, width)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of ``to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def gram(df: DataFrame, vector: Column | str, width: int) -> DataFrame:
    """Compute the Gram matrix ``X.T @ X`` in COO format, with the vectors as the rows of X. Empty input gives no rows.

    Each task computes a partial product from its own rows, so only one small matrix per task is shuffled.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product, n_rows = np.zeros((width, width)), 0
        for batch in batches:
            rows = to_matrix(batch[0], width)
            product += rows.T @ rows
            n_rows += len(rows)
        if n_rows:
            i, j = np.indices(product.shape, dtype=np.int32)
            yield pa.RecordBatch.from_pydict(
                {"i": i.ravel(), "j": j.ravel(), "value": product.ravel()}
            )

    partial = df.select(as_column(vector).alias("vector")).mapInArrow(
        compute_partial_gram, "i int, j int, value double"
    )
    return partial.groupBy("i", "j").agg(F.sum("value").alias("value"))


def local_gram(df: DataFrame, vector: Column | str, width: int) -> np.ndarray:
    """Collect ``gram`` to the driver as a NumPy matrix. Its size depends only on ``width``, not on the row count."""
    matrix = np.zeros((width, width))
    for i, j, value in gram(df, vector, width).collect():
        matrix[i, j] = value
    return matrix


def top_eigenpairs(
    symmetric_matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvalues and unit eigenvectors (rows), each with its largest-magnitude entry positive."""
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    eigenvalues = eigenvalues[::-1][:k]
    axes = eigenvectors.T[::-1][:k]
    dominant_entries = np.take_along_axis(
        axes, np.abs(axes).argmax(axis=1)[:, None], axis=1
    )
    return eigenvalues, axes * np.sign(dominant_entries)


def dot_with_rows(
    vector: Column | str, rows: Sequence[Sequence[float]] | np.ndarray
) -> Column:
    """Compute the vector's dot product with each row of a small constant matrix, using a vectorized UDF."""
    weights = np.asarray(rows, dtype=np.float64)

    def multiply_batch(vectors: pa.Array) -> pa.Array:
        return from_matrix(to_matrix(vectors, weights.shape[1]) @ weights.T)

    return arrow_udf(multiply_batch, "array<double>")(vector)


def principal_components(
    df: DataFrame, vector: str, width: int, k: int, name: str = "components"
) -> DataFrame:
    """Add each centred vector's projection onto the top ``k`` principal components."""
    scaler = VectorScaler.fit(df, vector)
    centred = arrays.normalize(vector, scaler.means if scaler else 0.0, 1.0)
    _, axes = top_eigenpairs(local_gram(df, centred, width), k)
    return df.withColumn(name, dot_with_rows(centred, axes))


def mean_vectors(
    df: DataFrame,
    by: Sequence[str],
    vector: str,
    width: int,
    count_column: str = "n_rows",
) -> DataFrame:
    """Return the row count and element-wise mean vector of each group."""
    mean_exprs = ", ".join(f"avg(`{vector}`[{index}])" for index in range(width))
    return df.groupBy(*by).agg(
        count("*").alias(count_column), expr(f"array({mean_exprs})").alias(vector)
    )


@dataclass(frozen=True)
class VectorScaler:
    """Global and per-position mean and population standard deviation of vectors. Zero deviations are stored as 1."""

    mean: float
    deviation: float
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, vector: str) -> VectorScaler | None:
        """Fit on equal-length vectors in a single pass. Return None if there are no vectors."""
        entries = df.select(
            posexplode(col(vector).cast("array<double>")).alias("position", "entry")
        )
        mean = when(F.min("entry") == F.max("entry"), F.min("entry")).otherwise(
            avg("entry")
        )
        position_stats = sorted(
            entries.groupBy("position").agg(mean, variance("entry")).collect()
        )
        if not position_stats:
            return None
        _, means, variances = map(np.array, zip(*position_stats))
        overall_variance = variances.mean() + (means - means[0]).var()
        return cls(
            float(means.mean()),
            float(np.sqrt(overall_variance)) or 1.0,
            means.tolist(),
            [deviation or 1.0 for deviation in np.sqrt(variances).tolist()],
        )

    def _moments(self, per_position: bool) -> tuple:
        return (
            (self.means, self.deviations)
            if per_position
            else (self.mean, self.deviation)
        )

    def normalize(self, vector: Column | str, per_position: bool = False) -> Column:
        return arrays.normalize(vector, *self._moments(per_position))

    def denormalize(self, vector: Column | str, per_position: bool = False) -> Column:
        return arrays.denormalize(vector, *self._moments(per_position))

    def save(self, run: Run, name: str = "vector_scaling") -> None:
        run.save_json(name, asdict(self))

    @classmethod
    def load(cls, run: Run, name: str = "vector_scaling") -> VectorScaler:
        return cls(**run.load_json(name))


def to_coordinates(df: DataFrame, row_key: str, vector: str) -> DataFrame:
    """Convert a table of vectors to a COO matrix, using ``row_key`` as ``i``."""
    return df.select(
        col(row_key).alias("i"),
        posexplode(col(vector).cast("array<double>")).alias("j", "value"),
    )


def transpose(matrix: DataFrame) -> DataFrame:
    return matrix.select(col("j").alias("i"), col("i").alias("j"), "value")


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two COO matrices. Pass a vector as a single-column matrix.

    Cost scales with the number of matching entries, so this suits a sparse ``left`` and a narrow ``right``. Use
    ``gram`` to compute ``X.T @ X`` for a tall matrix.
    """
    factors = right.select(
        col("i").alias("j"), col("j").alias("_column"), col("value").alias("_factor")
    )
    terms = join_table(left.select("i", "j", "value"), factors, "j", how="inner")
    products = terms.groupBy("i", "_column").agg(
        F.sum(col("value") * col("_factor")).alias("value")
    )
    return products.withColumnRenamed("_column", "j")


def sums_along(matrix: DataFrame, index: str) -> DataFrame:
    """Return the row sums (``index`` 'i') or column sums ('j')."""
    return matrix.groupBy(index).agg(F.sum("value").alias("value"))


def combine_along(
    matrix: DataFrame,
    index: str,
    combine: Callable[[Column, Column], Column],
    vector: DataFrame,
) -> DataFrame:
    """Apply ``combine`` to each entry and the ``vector`` value for its row (``index`` 'i') or column ('j')."""
    joined = join_table(
        matrix, vector.select(index, col("value").alias("_other")), index, how="inner"
    )
    return joined.withColumn("value", combine(col("value"), col("_other"))).drop(
        "_other"
    )
