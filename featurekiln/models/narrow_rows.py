"""Lossless downcasting of feature values, to shrink rows that are shuffled once per tree.

A table's feature types are encoded as a string with one NumPy type code per feature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from featurekiln.models.example_blocks import Examples
from featurekiln.operators.matrices import to_matrix

TYPE_CODES_BY_WIDTH = "bhifd"


def infer_narrowest_types(df: DataFrame, n_features: int) -> str:
    """Return the narrowest type for each position of the ``values`` array that is lossless in every row."""
    return _infer_types(
        df.select("values"),
        n_features,
        lambda batch: [to_matrix(batch["values"], n_features).T],
    )


def infer_narrowest_block_types(blocks: DataFrame, n_features: int) -> str:
    """Return the narrowest lossless type for each feature of packed examples, checking only the distinct values."""
    return _infer_types(
        blocks,
        n_features,
        lambda batch: (block.distinct for block in Examples.within([batch])),
    )


def _infer_types(
    df: DataFrame, n_features: int, read_columns: Callable[[pa.RecordBatch], Iterable]
) -> str:
    def find_lossy_casts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_lossy = np.zeros((len(TYPE_CODES_BY_WIDTH) - 1, n_features), bool)
        for columns in (
            columns for batch in batches for columns in read_columns(batch)
        ):
            with np.errstate(all="ignore"):
                is_lossy |= [
                    [(col.astype(code) != col).any() for col in columns]
                    for code in TYPE_CODES_BY_WIDTH[:-1]
                ]
        yield pa.record_batch({"misfit": np.flatnonzero(is_lossy)})

    lossy_casts = df.mapInArrow(find_lossy_casts, "misfit bigint").distinct().toArrow()
    is_lossless = np.ones((len(TYPE_CODES_BY_WIDTH), n_features), bool)
    is_lossless.flat[lossy_casts["misfit"].to_numpy()] = False
    return "".join(TYPE_CODES_BY_WIDTH[index] for index in is_lossless.argmax(axis=0))


def _fields(type_codes: str) -> np.dtype:
    return np.dtype([(f"f{feature}", code) for feature, code in enumerate(type_codes)])


def packed_row_dtype(type_codes: str) -> np.dtype:
    """Return a raw-bytes dtype for one row, which NumPy copies faster than a structured dtype with many fields."""
    return np.dtype((np.void, _fields(type_codes).itemsize))


def downcast_rows(matrix: np.ndarray, type_codes: str) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(matrix.T, _fields(type_codes))).view(
        packed_row_dtype(type_codes)
    )


def upcast_rows(rows: np.ndarray, type_codes: str) -> np.ndarray:
    records = np.ascontiguousarray(rows).view(_fields(type_codes))
    return (
        records.astype(_fields("d" * len(type_codes)))
        .view(np.float64)
        .reshape(len(rows), len(type_codes))
    )
