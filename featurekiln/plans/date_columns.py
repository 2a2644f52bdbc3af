"""Format inference and parsing for date columns whose formats are unknown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from featurekiln.operators.date_formats import (
    DateFormat,
    DateOrderPreference,
    infer_formats,
    parse_dates,
)
from featurekiln.sources.delimited import read_as_strings
from featurekiln.sources.runs import Run


def _infer_and_report_formats(
    df: DataFrame,
    columns: Sequence[str],
    prefer: DateOrderPreference,
    output_dir: str | None,
) -> dict[str, DateFormat]:
    formats = infer_formats(df, columns, prefer)
    with Run.start(df.sparkSession, output_dir) as run:
        run.report(
            "formats",
            {name: date_format._asdict() for name, date_format in formats.items()},
        )
    return formats


def preview_parsed_dates(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    output_dir: str | None = None,
) -> DataFrame:
    """Return each raw ``date_text`` in ``columns`` alongside its ``parsed`` timestamp for manual review.

    Columns with ambiguous day/month order are parsed month-first and flagged ``ambiguous``. Saves the ``formats`` report.
    """
    preview_structs = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("date_text"),
            date_format.parse(name).alias("parsed"),
            lit(date_format.ambiguous).alias("ambiguous"),
        )
        for name, date_format in _infer_and_report_formats(
            df, columns, "month_first", output_dir
        ).items()
    ]
    return df.select(*keys, inline(array(*preview_structs)))


def read_csv_with_dates(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str],
    output_dir: str | None = None,
    prefer: DateOrderPreference = None,
) -> DataFrame:
    """Read a CSV file or directory with a header, and parse ``columns`` as timestamps using inferred formats.

    An ambiguous column fails the job unless ``prefer`` is 'month_first' or 'day_first'. Saves the ``formats`` report.
    """
    df = read_as_strings(spark, input_dir)
    return parse_dates(df, _infer_and_report_formats(df, columns, prefer, output_dir))
