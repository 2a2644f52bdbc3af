"""Convert a raw table to numeric features in one fitted step: imputation, scaling, and ordinal and one-hot encoding."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, NumericType, StringType

from featurekiln.operators.encoding import Categories, MedianImputer, Standardizer
from featurekiln.session import run_concurrently
from featurekiln.sources.runs import Run


def _column_name(label: str, used_names: set[str]) -> str:
    """Sanitize and reserve an indicator column name, numbering duplicates. Like Spark, the comparison ignores case."""
    name = base_name = re.sub(r"[.`]", "_", label)
    suffix = 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    used_names.add(name.lower())
    return name


@dataclass(frozen=True)
class Preprocessor:
    """Settings for converting a table to model input. ``fit`` learns the required state from training data.

    Attributes:
        target: a column excluded from imputation and scaling. Strings become class indices from 0, or -1 if unseen.
        keep: passthrough columns, placed first in the output.
        skip: columns to drop.
        prepare: a custom transform applied to each DataFrame first.
        scale: whether to standardise numeric columns, boolean columns and missing-value flags.
        max_indicators: string columns with at most this many categories are one-hot encoded; others get ordinal codes.
        orders: explicit category orderings by string column, which determine the ordinal codes.
        fill_values: imputation values by column, used instead of the median.
        always_flag: columns that get a missing-value flag even if the training data has no missing values.
        exact_medians: whether to compute exact medians rather than approximate them with a shuffle-free sketch.
    """

    target: str | None = None
    keep: Sequence[str] = ()
    skip: Sequence[str] = ()
    prepare: Callable[[DataFrame], DataFrame] | None = None
    scale: bool = False
    max_indicators: int | None = None
    orders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    fill_values: Mapping[str, float] = field(default_factory=dict)
    always_flag: Sequence[str] = ()
    exact_medians: bool = True

    def inputs(self, df: DataFrame) -> DataFrame:
        return (self.prepare(df) if self.prepare else df).drop(*self.skip)

    def fit(self, train_df: DataFrame) -> FittedPreprocessor:
        df = self.inputs(train_df)
        fields = [column for column in df.schema if column.name not in self.keep]

        def get_columns_of_type(*types: type) -> list[str]:
            return [
                column.name for column in fields if isinstance(column.dataType, types)
            ]

        supported = get_columns_of_type(NumericType, BooleanType, StringType)
        unsupported = [column.name for column in fields if column.name not in supported]
        if unsupported:
            raise ValueError(
                f"Cannot encode {unsupported}: expand dates into parts first, or keep or skip the columns."
            )
        numeric_columns = [
            name for name in get_columns_of_type(NumericType) if name != self.target
        ]
        boolean_columns = [
            name for name in get_columns_of_type(BooleanType) if name != self.target
        ]

        def fit_imputer_and_scaler() -> tuple[MedianImputer, Standardizer]:
            imputer = MedianImputer.fit(
                df,
                numeric_columns,
                self.fill_values,
                self.always_flag,
                self.exact_medians,
            )
            if not self.scale:
                return imputer, Standardizer({}, {})
            return imputer, Standardizer.fit(
                imputer.apply(df), [*numeric_columns, *boolean_columns, *imputer.flags]
            )

        (imputer, scaler), categories = run_concurrently(
            df.sparkSession,
            [
                fit_imputer_and_scaler,
                lambda: Categories.fit(
                    df, get_columns_of_type(StringType), self.orders
                ),
            ],
        )
        return FittedPreprocessor(self, imputer, scaler, categories)

    def load(self, run: Run) -> FittedPreprocessor:
        """Load this preprocessor's fitted state from a run."""
        return FittedPreprocessor(
            self, MedianImputer.load(run), Standardizer.load(run), Categories.load(run)
        )


@dataclass(frozen=True)
class FittedPreprocessor:
    """A preprocessor with its fitted state. Produces the same output columns for every DataFrame."""

    settings: Preprocessor
    filling: MedianImputer
    scaling: Standardizer
    categories: Categories

    @property
    def indicator_columns(self) -> list[str]:
        """The string columns that are one-hot encoded."""
        max_indicators = self.settings.max_indicators
        target = self.settings.target
        if max_indicators is None:
            return []
        return [
            name
            for name, size in self.categories.sizes.items()
            if size <= max_indicators and name != target
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        settings = self.settings
        encoded = self.categories.encode(
            self.scaling.apply(self.filling.apply(settings.inputs(df)))
        )
        if settings.target in self.categories.sizes:
            encoded = encoded.withColumn(settings.target, col(settings.target) - 1)
        base_columns = [
            *settings.keep,
            *[name for name in encoded.columns if name not in settings.keep],
        ]
        used_names = {name.lower() for name in base_columns}
        indicators: list[Column] = [
            indicator.alias(_column_name(label, used_names))
            for name in self.indicator_columns
            for label, indicator in self.categories.indicators(name)
        ]
        return encoded.select(
            *[name for name in base_columns if name not in self.indicator_columns],
            *indicators,
        )

    def save(self, run: Run) -> None:
        self.filling.save(run)
        self.scaling.save(run)
        self.categories.save(run)
