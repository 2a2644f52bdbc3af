"""Encoders that are fitted on one DataFrame, applied to any other, and can be saved with a run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_or,
    col,
    count,
    floor,
    least,
    lit,
    sqrt,
)
from pyspark.sql.types import ArrayType, DataType

from featurekiln.functions.arrays import evaluate_once
from featurekiln.functions.metrics import variance
from featurekiln.functions.values import constant, fill_null, finite_or_null
from featurekiln.operators.frames import small_frame
from featurekiln.operators.joins import entry_bytes, join_table, map_column_values
from featurekiln.operators.ordering import number_rows
from featurekiln.operators.profiling import (
    CELL_FIELDS,
    cell_is_not_null,
    cell_text,
    medians,
    to_cells,
)
from featurekiln.sources.runs import Run

# Columns up to this cardinality are encoded with an expression; those above it use a join.
MAX_LISTED_CATEGORIES = 64
MISSING_SUFFIX = "_na"
MAX_EMBEDDING_WIDTH = 50


@dataclass(frozen=True)
class Categories:
    """Ordinal encoder for multiple columns. Codes start at 1; null and unseen values map to 0.

    ``entries`` is the lookup table of ``column_name``, ``value`` (as a string) and ``code``. It stays distributed
    because cardinality is unbounded. ``listed`` holds a local copy of the values of low-cardinality columns, and
    ``table_bytes`` holds the lookup table size of each remaining column.
    """

    entries: DataFrame
    sizes: dict[str, int]
    listed: dict[str, list[str]]
    table_bytes: dict[str, int]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        orders: Mapping[str, Sequence[str]] | None = None,
    ) -> Categories:
        """Assign codes to each column's distinct values in sorted order, or in the order specified by ``orders``."""
        preset = {
            name: list(values)
            for name, values in (orders or {}).items()
            if name in columns
        }
        preset_rows = [
            (name, value, code)
            for name, values in preset.items()
            for code, value in enumerate(values, 1)
        ]
        entries = small_frame(
            df.sparkSession,
            preset_rows,
            "column_name string, value string, code bigint",
        )
        high_cardinality_stats = []
        if columns_to_index := [name for name in columns if name not in preset]:
            indexed_df, column_stats = _index_values(df, columns_to_index)
            entries = indexed_df.unionByName(entries) if preset else indexed_df
            high_cardinality_stats = [
                stats for stats in column_stats if stats.size > MAX_LISTED_CATEGORIES
            ]

        table_bytes = {
            stats.column_name: stats.n_bytes for stats in high_cardinality_stats
        }
        listed = {name: [] for name in columns if name not in table_bytes}
        local_entries = entries.filter(col("column_name").isin(list(listed))).collect()
        for entry in sorted(local_entries, key=lambda entry: entry.code):
            listed[entry.column_name].append(entry.value)
        lookup_sizes = {
            stats.column_name: stats.size for stats in high_cardinality_stats
        }
        sizes = {
            name: len(listed[name]) if name in listed else lookup_sizes[name]
            for name in columns
        }
        return cls(entries, sizes, listed, table_bytes)

    def _listed_code(self, name: str, data_type: DataType) -> Column:
        values = constant(self.listed[name], "array<string>").cast(ArrayType(data_type))
        # Inlining a dozen of these lookups makes the generated method too large for the JVM to compile.
        return evaluate_once(col(name), lambda value: array_position(values, value))

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the values of the fitted columns with their codes."""
        codes = {name: col(name) for name in self.table_bytes}
        codes |= {
            name: self._listed_code(name, df.schema[name].dataType)
            for name in self.listed
        }
        return map_column_values(df, self.entries, self.table_bytes).withColumns(
            {
                name: fill_null(code, 0).cast(
                    "int" if self.sizes[name] < 2**31 else "bigint"
                )
                for name, code in codes.items()
            }
        )

    def values(self, name: str) -> list[str]:
        """Return the categories of a low-cardinality column in code order."""
        if name not in self.listed:
            raise ValueError(
                f"{name} has {self.sizes[name]} categories, too many to list; use its codes."
            )
        return self.listed[name]

    def indicators(self, name: str) -> list[tuple[str, Column]]:
        """Return one-hot columns for an encoded column: ``<name>_<value>`` per value, then ``<name>_nan`` for code 0."""
        categories = [*enumerate(self.values(name), 1), (0, "nan")]
        return [
            (f"{name}_{value}", (col(name) == code).cast("int"))
            for code, value in categories
        ]

    def save(self, run: Run, name: str = "categories") -> None:
        run.save(name, self.entries)
        run.save_json(
            f"{name}_summary",
            {
                "sizes": self.sizes,
                "listed": self.listed,
                "table_bytes": self.table_bytes,
            },
        )

    @classmethod
    def load(cls, run: Run, name: str = "categories") -> Categories:
        return cls(run.load(name), **run.load_json(f"{name}_summary"))


def _index_values(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[Row]]:
    """Return the category lookup table and per-column statistics.

    All columns share one global sort, so each code is a 1-based position relative to its column's first value.
    """
    distinct_df = to_cells(df, columns).distinct().filter(cell_is_not_null())
    numbered_df = number_rows(distinct_df, ["column_name", *CELL_FIELDS]).rows
    column_stats = (
        numbered_df.groupBy("column_name")
        .agg(
            F.min("position").alias("start"),
            count("*").alias("size"),
            entry_bytes(cell_text()).alias("n_bytes"),
        )
        .collect()
    )
    offsets = constant(
        {stats.column_name: stats.start for stats in column_stats},
        "map<string, bigint>",
    )
    code = col("position") - offsets[col("column_name")] + 1
    return (
        numbered_df.select(
            "column_name", cell_text().alias("value"), code.alias("code")
        ),
        column_stats,
    )


def embedding_sizes(
    df: DataFrame, columns: Sequence[str], max_width: int = MAX_EMBEDDING_WIDTH
) -> DataFrame:
    """Return the ``cardinality`` (including one slot for null or unseen values) and embedding ``width`` per ``feature``."""
    null_slots = small_frame(
        df.sparkSession, [[name] for name in columns], "column_name string"
    )
    slots = (
        to_cells(df, columns)
        .distinct()
        .filter(cell_is_not_null())
        .select("column_name")
        .unionByName(null_slots)
    )
    sizes = slots.groupBy(col("column_name").alias("feature")).agg(
        count("*").alias("cardinality")
    )
    return sizes.withColumn(
        "width", least(floor((col("cardinality") + 1) / 2), lit(max_width)).cast("int")
    )


def columns_with_missing(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the numeric columns that contain null or non-finite values."""
    if not columns:
        return []
    missing_flags = df.agg(
        *[bool_or(finite_or_null(name).isNull()) for name in columns]
    ).first()
    return [name for name, has_missing in zip(columns, missing_flags) if has_missing]


def fill_missing(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Cast the named columns to double and replace null or non-finite values with the given fill values."""
    return df.withColumns(
        {
            name: fill_null(finite_or_null(name), float(value))
            for name, value in values.items()
        }
    )


@dataclass(frozen=True)
class MedianImputer:
    """Imputes missing numeric values with the training median and adds missing-value indicator columns."""

    columns: list[str]
    values: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        values: Mapping[str, float] | None = None,
        always_flag: Sequence[str] = (),
        exact: bool = True,
    ) -> MedianImputer:
        """Determine a fill value for each column that has missing values or appears in ``values`` or ``always_flag``."""
        values = dict(values or {})
        columns_to_check = [
            name for name in columns if name not in values and name not in always_flag
        ]
        flagged_columns = {*always_flag, *columns_with_missing(df, columns_to_check)}
        values |= medians(
            df,
            [
                name
                for name in columns
                if name in flagged_columns and name not in values
            ],
            exact,
        )
        return cls(
            list(columns), {name: values[name] for name in columns if name in values}
        )

    @property
    def flags(self) -> list[str]:
        return [name + MISSING_SUFFIX for name in self.values]

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute and add the indicators chosen during fitting, so the output columns are always the same.

        Columns without a fitted fill value are imputed with this DataFrame's median and get no indicator.
        """
        fallbacks = medians(
            df,
            columns_with_missing(
                df, [name for name in self.columns if name not in self.values]
            ),
        )
        flagged_df = df.withColumns(
            {
                name + MISSING_SUFFIX: finite_or_null(name).isNull()
                for name in self.values
            }
        )
        return fill_missing(flagged_df, self.values | fallbacks)

    def save(self, run: Run, name: str = "gap_filling") -> None:
        run.save_json(name, asdict(self))

    @classmethod
    def load(cls, run: Run, name: str = "gap_filling") -> MedianImputer:
        return cls(**run.load_json(name))


@dataclass(frozen=True)
class Standardizer:
    """Standardises columns using the training mean and population standard deviation (treated as 1 if it is 0)."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Standardizer:
        if not columns:
            return cls({}, {})
        numeric_columns = [col(name).cast("double") for name in columns]
        moments = df.agg(
            *[array(avg(column), sqrt(variance(column))) for column in numeric_columns]
        ).first()
        return cls(
            {name: mean or 0.0 for name, (mean, _) in zip(columns, moments)},
            {name: stddev or 1.0 for name, (_, stddev) in zip(columns, moments)},
        )

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: (col(name).cast("double") - mean) / self.deviations[name]
                for name, mean in self.means.items()
            }
        )

    def save(self, run: Run, name: str = "scaling") -> None:
        run.save_json(name, asdict(self))

    @classmethod
    def load(cls, run: Run, name: str = "scaling") -> Standardizer:
        return cls(**run.load_json(name))


def target_means(train_df: DataFrame, key: str, target: str, name: str) -> DataFrame:
    """Compute the mean target per key (target encoding), which shallow trees can use at any cardinality."""
    # Cast to single precision to drop the trailing digits, which vary with summation order.
    return train_df.groupBy(key).agg(avg(target).cast("float").alias(name))


def with_target_means(
    df: DataFrame, means_df: DataFrame, default: float | None
) -> DataFrame:
    """Join the encoding from a materialized ``target_means`` table; keys unseen in training get ``default``."""
    key, name = means_df.columns
    return join_table(df, means_df, key).withColumn(
        name, fill_null(name, default).cast("float")
    )
