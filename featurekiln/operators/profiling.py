"""Exact summary statistics for multiple columns.

Statistics are derived from one table of value counts, built in a single pass with map-side aggregation. A heavily
skewed value collapses to one row, and quantiles never require moving a whole column to a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    isnan,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from featurekiln.functions.values import fill_null, finite_or_null
from featurekiln.operators.frames import materialize, small_frame
from featurekiln.operators.ordering import running_sums

DATE_TYPES = (DateType, TimestampType, TimestampNTZType)
# Typed fields that hold a cell of any column and preserve its sort order. One is non-null, or none if missing.
CELL_FIELDS = ("whole", "real", "text")
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _cell(name: str, data_type: DataType) -> Column:
    fields = {"whole": lit(None), "real": lit(None), "text": lit(None)}
    if isinstance(data_type, IntegralType):
        fields["whole"] = col(name)
    elif isinstance(data_type, FractionalType):
        fields["real"] = finite_or_null(name)
    else:
        fields["text"] = col(name)
    typed = [
        fields[key].cast(dtype).alias(key)
        for key, dtype in zip(CELL_FIELDS, ("bigint", "double", "string"))
    ]
    return struct(lit(name).alias("column_name"), *typed)


def cell_number() -> Column:
    return coalesce(col("real"), col("whole").cast("double"))


def cell_text() -> Column:
    return coalesce(*[col(field).cast("string") for field in CELL_FIELDS])


def cell_is_not_null() -> Column:
    return col("whole").isNotNull() | col("real").isNotNull() | col("text").isNotNull()


def to_cells(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns of mixed types to one row per cell. NaN and infinity count as missing."""
    schema = df.schema
    return df.select(
        *id_columns,
        inline(array(*[_cell(name, schema[name].dataType) for name in columns])),
    )


def count_cells(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each distinct value per group and column, including missing values."""
    return (
        to_cells(df, columns, by)
        .groupBy(*by, "column_name", *CELL_FIELDS)
        .agg(count("*").alias("n"))
    )


def value_counts(df: DataFrame, column: str, count_col: str = "n_rows") -> DataFrame:
    """Count the occurrences of each non-null value in a column."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(count_col))
    )


def _quantile(probability: float) -> Column:
    """Build an aggregate expression for the linearly interpolated quantile from cumulative value counts."""
    position = (col("n_total") - 1) * probability
    lower, upper = (
        F.min(when(col("n_so_far") > index, col("number")))
        for index in (floor(position), ceil(position))
    )
    return lower + F.max(position - floor(position)) * (upper - lower)


def _with_running_counts(
    counts: DataFrame, keys: Sequence[str], max_group_size: int | None = None
) -> DataFrame:
    numeric_counts = counts.select(*keys, cell_number().alias("number"), "n").filter(
        col("number").isNotNull()
    )
    return running_sums(numeric_counts, keys, ["number"], ["n"], max_group_size)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute interpolated quantiles of each column's finite values. Columns with no finite values are omitted."""
    if not columns:
        return {}
    cumulative = _with_running_counts(
        materialize(count_cells(df, columns)), ["column_name"]
    )
    return dict(
        cumulative.groupBy("column_name")
        .agg(array(*map(_quantile, probabilities)))
        .collect()
    )


def medians(
    df: DataFrame, columns: Sequence[str], exact: bool = True
) -> dict[str, float]:
    """Compute the median of each column's finite values, or 0 if it has none. Approximate mode takes a single pass."""
    if exact or not columns:
        result = {
            name: values[0]
            for name, values in exact_quantiles(df, columns, [0.5]).items()
        }
    else:
        result = (
            df.agg(
                *[
                    percentile_approx(finite_or_null(name), 0.5).alias(name)
                    for name in columns
                ]
            )
            .first()
            .asDict()
        )
    return {name: result.get(name) or 0.0 for name in columns}


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics for each column within each group, ignoring missing values.

    Every column gets ``n_values`` and ``n_distinct``. Numeric columns get the mean, sample standard deviation, min,
    max and exact quartiles; other columns get their mode as ``top``, with ties broken by the smallest value.
    """
    keys = [*by, "column_name"]
    counts = materialize(count_cells(df, columns, by))
    number = cell_number()
    is_not_null = cell_is_not_null()
    n = col("n")
    mode = F.min(when(col("text").isNotNull(), struct((-n).alias("fewer"), "text")))
    base_stats = counts.groupBy(*keys).agg(
        F.sum(when(is_not_null, n).otherwise(0)).alias("n_values"),
        count_if(is_not_null).alias("n_distinct"),
        mode["text"].alias("top"),
        (-mode["fewer"]).alias("top_count"),
    )

    numeric_df = counts.filter(number.isNotNull()).select(
        *keys, number.alias("number"), n, (n * number).alias("sum")
    )
    cumulative = running_sums(numeric_df, keys, ["number"], ["n", "sum"])
    mean = col("sum_total") / col("n_total")
    numeric_stats = cumulative.groupBy(
        *[col(key).alias(f"_of_{key}") for key in keys]
    ).agg(
        F.max(mean).alias("mean"),
        sqrt(try_divide(F.sum(n * (col("number") - mean) ** 2), F.sum(n) - 1)).alias(
            "std"
        ),
        F.min("number").alias("min"),
        *[
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.max("number").alias("max"),
    )
    join_condition = [col(key).eqNullSafe(col(f"_of_{key}")) for key in keys]
    return base_stats.join(numeric_stats, join_condition, "left").drop(
        *[f"_of_{key}" for key in keys]
    )


def summarize_columns(df: DataFrame) -> DataFrame:
    """Profile every column: count its non-missing, distinct and missing (null or NaN) values and infer its kind."""
    value_exprs, type_kinds = [], []
    for field in df.schema:
        value = col(field.name)
        if isinstance(field.dataType, FractionalType):
            # Cast to string so infinity is not counted as missing. Adding 0 normalizes -0.0 to 0.0.
            value = when(~isnan(value), (value + 0).cast("string"))
        value_exprs.append(value.alias(field.name))
        is_numeric = isinstance(field.dataType, NumericType)
        is_date = isinstance(field.dataType, DATE_TYPES)
        type_kinds.append(
            (field.name, "numeric" if is_numeric else "date" if is_date else None)
        )

    is_not_null, n = cell_is_not_null(), col("n")
    type_kinds_df = small_frame(
        df.sparkSession, type_kinds, "column_name string, type_kind string"
    )
    stats = (
        count_cells(df.select(*value_exprs), df.columns)
        .unionByName(type_kinds_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            fill_null(F.sum(when(is_not_null, n)), 0).alias("n_values"),
            count_if(is_not_null).alias("n_distinct"),
            fill_null(F.sum(when(~is_not_null, n)), 0).alias("n_missing"),
            bool_or(col("type_kind") == "numeric").alias("is_number"),
            bool_or(col("type_kind") == "date").alias("is_date"),
        )
    )
    n_values = col("n_values")
    n_distinct = col("n_distinct")
    n_missing = col("n_missing")
    kind = (
        when(n_distinct == 1, "constant")
        .when(n_distinct == 2, "bool")
        .when(col("is_number"), "numeric")
        .when(col("is_date"), "date")
        .when(n_distinct == n_values, "unique")
        .otherwise("categorical")
    )
    missing_pct = try_divide(100.0 * n_missing, n_values + n_missing)
    return stats.withColumns({"missing_pct": missing_pct, "kind": kind}).drop(
        "is_number", "is_date"
    )


def crosstab(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    pivot_values: Sequence,
    value_col: str,
) -> DataFrame:
    """Pivot on ``pivot_col`` and sum ``value_col``, with one row per ``index_col`` and one column per pivot value."""
    return (
        df.groupBy(index_col).pivot(pivot_col, list(pivot_values)).agg(F.sum(value_col))
    )
