"""Encode label arrays as model targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, get, lit, size, transform

from featurekiln.functions.arrays import n_hot
from featurekiln.functions.values import constant, finite_or_null, parse_number
from featurekiln.operators.encoding import MAX_LISTED_CATEGORIES
from featurekiln.operators.ordering import NumberedRows, number_rows
from featurekiln.operators.vocabulary import lookup_token_ids


def class_list(df: DataFrame, label: str) -> NumberedRows:
    """Return the distinct labels with a zero-based ``label_index`` in code point order."""
    return number_rows(df.select(label).dropna().distinct(), [label], "label_index")


def with_targets(
    df: DataFrame, key: str, labels: str, classes: NumberedRows
) -> DataFrame:
    """Add classification targets from each row's array of distinct labels.

    ``n_hot`` is a multi-hot vector with one entry per class. If every row has exactly one label, ``class_index``
    holds that label's index; otherwise it is null for all rows.
    """
    is_single_label = df.filter(size(labels) != 1).isEmpty()
    label_ids = classes.rows.toDF("token", "id")
    if classes.total <= MAX_LISTED_CATEGORIES:
        class_labels = constant(
            [label for label, _ in sorted(label_ids.collect(), key=lambda row: row.id)],
            "array<string>",
        )
        indexed = df.withColumn(
            "_indexes",
            transform(
                labels,
                lambda label: array_position(class_labels, label).cast("int") - 1,
            ),
        )
    else:
        indexed = lookup_token_ids(df, key, labels, label_ids, "_indexes", unknown=-1)
    class_index = get("_indexes", 0) if is_single_label else lit(None).cast("int")
    return indexed.withColumns(
        {"n_hot": n_hot("_indexes", classes.total), "class_index": class_index}
    ).drop("_indexes")


def with_numeric_targets(
    df: DataFrame, labels: str, name: str = "targets"
) -> DataFrame:
    """Parse labels as regression targets. Labels that are not plain numbers within float range become null."""
    return df.withColumn(
        name,
        transform(
            labels,
            lambda label: finite_or_null(parse_number(label).cast("float")).cast(
                "float"
            ),
        ),
    )
