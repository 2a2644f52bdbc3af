"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def load_table(data_dir: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _non_float_key(value):
    if isinstance(value, (list, tuple)):
        return [_non_float_key(entry) for entry in value]
    return "" if value is None or isinstance(value, float) else repr(value)


def _sort_key(row: tuple) -> tuple:
    return repr(_non_float_key(row)), [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _is_approx_equal(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_is_approx_equal, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(
        expected if isinstance(expected, list) else collect_rows(expected),
        key=_sort_key,
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _is_approx_equal(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert_same_rows(actual, expected)


def load_embeddings(
    data_dir: str, labelled: bool = False
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the rows with a valid embedding, sorted by ID, and their embeddings as a matrix."""
    table = load_table(data_dir, "embeddings").dropna(
        subset=["embedding", "label"] if labelled else "embedding"
    )
    table = table[
        [len(vector) == 64 and np.isfinite(vector).all() for vector in table.embedding]
    ].sort_values("vec_id")
    return table, np.stack(table.embedding).astype(float)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
