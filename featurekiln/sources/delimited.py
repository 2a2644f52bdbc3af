"""Read and write delimited text. Schemas are explicit, since inference would cost an extra pass over the data.

Parsing is strict: a row with the wrong number of fields, or a value that cannot be cast to its type, fails the job.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    lower,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from featurekiln.functions.dates import parse_timestamp
from featurekiln.functions.strings import split_parts
from featurekiln.session import get_csv_multiline

MONTH_FIRST_FORMATS = ("M/d/yyyy H:mm", "M/d/yyyy H:mm:ss", "M/d/yyyy")
# Lowercase markers that are read as null in non-string columns.
MISSING_VALUES = ("", "na", "n/a", "null")
# Passed as Spark's nullValue option, whose default (the empty string) would turn quoted empty strings into null.
# Generated randomly at import time so that it does not collide with real data.
NULL_SENTINEL = uuid.uuid4().hex


def _build_csv_options(
    separator: str, header: bool, quoted: bool, trim: bool = False
) -> dict:
    quote = '"' if quoted else ""
    return {
        "sep": separator,
        "header": header,
        "quote": quote,
        "escape": quote,
        "ignoreLeadingWhiteSpace": trim,
        "ignoreTrailingWhiteSpace": trim,
    }


def _cast_field(field: StructField) -> Column:
    """Cast a string column to its declared type, failing on invalid values and on nulls in a non-nullable field."""
    raw = value = col(f"`{field.name}`")
    if not isinstance(field.dataType, StringType):
        casts = [raw.try_cast(field.dataType)]
        if isinstance(field.dataType, IntegralType):
            casts.append(
                regexp_replace(F.trim(raw), r"\.0*\z", "").try_cast(field.dataType)
            )
        if isinstance(field.dataType, (DateType, TimestampNTZType)):
            month_first = parse_timestamp(F.trim(raw), MONTH_FIRST_FORMATS).cast(
                field.dataType
            )
            casts = [when(raw.contains("/"), month_first).otherwise(casts[0])]
        error_message = concat(
            lit(
                f"Column {field.name} cannot be read as {field.dataType.simpleString()}: "
            ),
            raw,
        )
        value = when(
            ~lower(F.trim(raw)).isin(*MISSING_VALUES),
            coalesce(*casts, raise_error(error_message)),
        )
    if not field.nullable:
        value = coalesce(
            value, raise_error(f"Column {field.name} must have a value in every row.")
        )
    return value.alias(field.name)


def has_quoted_line_breaks(
    spark: SparkSession, path: str, separator: str = ","
) -> bool:
    """Return whether any line ends inside a quoted field. Lines are checked independently, so files stay splittable."""
    sep = re.escape(separator)
    quoted_text = '(?:[^"]++|"")*+'
    open_quote_regex = (
        rf'\A(?:(?: *"{quoted_text}"|(?! *"))[^{sep}]*+{sep})*+ *"{quoted_text}\z'
    )
    return (
        not spark.read.text(str(path))
        .filter(col("value").contains('"') & col("value").rlike(open_quote_regex))
        .isEmpty()
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    separator: str = ",",
    header: bool = True,
    quoted: bool = True,
    trim: bool = False,
    multi_line: bool | None = False,
    **options,
) -> DataFrame:
    """Read a delimited file or folder, matching columns to ``schema`` by position.

    An empty field is read as null and ``""`` as the empty string. Dates may be ISO or month-first, and integers may end
    in ``.0``. ``quoted=False`` treats quotes as literal characters; ``trim`` strips whitespace around fields.

    ``multi_line`` allows line breaks in quoted fields, which prevents splitting a file across tasks. If it is None,
    the session setting is used; if that is unset too, the input is scanned to detect them.
    """
    multi_line = get_csv_multiline(spark) if multi_line is None else multi_line
    if multi_line is None:
        multi_line = quoted and has_quoted_line_breaks(spark, path, separator)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # Disable column pruning: Spark only validates a row's field count when it parses every column.
    strict_options = {
        "mode": "FAILFAST",
        "columnPruning": False,
        "nullValue": NULL_SENTINEL,
    }
    reader = spark.read.options(
        **_build_csv_options(separator, header, quoted, trim),
        **strict_options,
        multiLine=multi_line,
        **options,
    )
    raw_df = reader.csv(
        str(path),
        StructType([StructField(name, StringType()) for name in schema.names]),
    )
    return raw_df.select(*map(_cast_field, schema))


def read_as_strings(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    quoted: bool = True,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a file with a header, leaving every column as a string."""
    schema = StructType(
        [
            StructField(name, StringType())
            for name in _read_header(spark, path, separator, quoted)
        ]
    )
    return read_delimited(
        spark, path, schema, separator, quoted=quoted, multi_line=multi_line
    )


def _read_header(
    spark: SparkSession, path: str, separator: str, quoted: bool
) -> list[str]:
    return (
        spark.read.options(**_build_csv_options(separator, True, quoted))
        .csv(str(path))
        .columns
    )


def read_by_header(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = ",",
    quoted: bool = True,
    **options,
) -> DataFrame:
    """Read the columns of ``schema`` by header name. Missing columns are null and extra columns are dropped."""
    file_columns = _read_header(spark, path, separator, quoted)
    file_schema = StructType(
        [
            schema[name] if name in schema.names else StructField(name, StringType())
            for name in file_columns
        ]
    )
    df = read_delimited(spark, path, file_schema, separator, quoted=quoted, **options)
    return df.select(
        *[
            (
                col(field.name)
                if field.name in file_columns
                else lit(None).cast(field.dataType).alias(field.name)
            )
            for field in schema
        ]
    )


def read_label_file(
    spark: SparkSession,
    path: str,
    label_separator: str = " ",
    header: bool = True,
    keep_empty: bool = False,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a two-column CSV of item names and delimited labels as ``item`` and a ``labels`` array."""
    df = read_delimited(
        spark, path, "item string, labels string", header=header, multi_line=multi_line
    )
    labels = split_parts("labels", label_separator)
    return df.withColumn("labels", labels if keep_empty else array_remove(labels, ""))


def write_delimited(
    df: DataFrame,
    folder: str,
    separator: str = ",",
    header: bool = True,
    quoted: bool = True,
    partition_by: Sequence[str] = (),
) -> None:
    """Write delimited files to a new folder, one per task, preserving whitespace in values."""
    writer = df.write.options(
        **_build_csv_options(separator, header, quoted),
        emptyValue='""' if quoted else "",
    )
    writer.partitionBy(*partition_by).csv(str(folder))
