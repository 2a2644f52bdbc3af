"""Tests for inferring date formats and parsing date columns."""

from datetime import datetime

import pytest

from featurekiln.operators.date_formats import DateFormat, infer_formats, parse_dates
from featurekiln.operators.frames import small_frame
from featurekiln.plans.date_columns import read_csv_with_dates
from featurekiln.sources.runs import Run

TIMESTAMPS = [
    datetime(2006, 11, 6, 0, 5, 7, 250_000),
    datetime(1969, 2, 28, 12, 0),
    datetime(2017, 10, 15, 0, 30, 59),
]
# Maps the strftime format used to write a column to the Spark pattern that should be inferred.
STRFTIME_TO_SPARK_FORMATS = {
    "%Y-%m-%d %H:%M:%S": "yyyy-MM-dd HH:mm:ss",
    "%Y-%m-%dT%H:%M:%S.%f": "yyyy-MM-dd'T'HH:mm:ss.S",
    "%-m/%-d/%Y %-H:%M": "M/d/yyyy H:mm",
    "%d.%m.%Y": "dd.MM.yyyy",
    "%b %-d, %Y": "MMM d, yyyy",
    "%A, %-d %B %Y %-I:%M %p": "EEE, d MMM yyyy h:mm a",
    "%d-%b-%y": "dd-MMM-yy",
    "%Y%m%d": "yyyyMMdd",
    "%Y%m%d%H%M%S": "yyyyMMddHHmmss",
    "%B %Y": "MMM yyyy",
}


def create_text_df(spark, *texts: str | None):
    return small_frame(spark, [[text] for text in texts], "text string")


def test_all_formats_are_inferred_and_parsing_matches_strptime(cramped):
    columns = [f"style_{i}" for i in range(len(STRFTIME_TO_SPARK_FORMATS))]
    rows = [
        [timestamp.strftime(fmt) for fmt in STRFTIME_TO_SPARK_FORMATS]
        for timestamp in TIMESTAMPS
    ]
    df = small_frame(
        cramped,
        [*rows, [None] * len(STRFTIME_TO_SPARK_FORMATS)],
        ", ".join(f"{name} string" for name in columns),
    )
    formats = infer_formats(df, columns)
    assert list(formats.values()) == [
        DateFormat(pattern) for pattern in STRFTIME_TO_SPARK_FORMATS.values()
    ]
    expected = [
        [
            datetime.strptime(text, fmt.replace("%-", "%"))
            for text, fmt in zip(row, STRFTIME_TO_SPARK_FORMATS)
        ]
        for row in rows
    ]
    assert list(map(list, parse_dates(df, formats).collect())) == [
        *expected,
        [None] * len(STRFTIME_TO_SPARK_FORMATS),
    ]


def test_parses_utc_offsets_fractional_seconds_and_ordinals(spark):
    rows = [
        ("2006-01-01 00:00:00.5-03:30", " Sept 3rd, 2006"),
        ("2006-01-01 00:00:00.123456789Z", "MAY 21ST, 2200 "),
    ]
    df = small_frame(spark, rows, "zoned string, spoken string")
    assert parse_dates(df, infer_formats(df, df.columns)).collect() == [
        (datetime(2006, 1, 1, 3, 30, 0, 500_000), datetime(2006, 9, 3)),
        (datetime(2006, 1, 1, 0, 0, 0, 123_456), datetime(2200, 5, 21)),
    ]


def test_single_day_first_value_determines_column_format(spark):
    df = spark.range(0, 30_000, 1, 5).selectExpr(
        "IF(id = 29999, '13/1/2006', '1/3/2006') AS text"
    )
    assert infer_formats(df, ["text"], "month_first") == {
        "text": DateFormat("d/M/yyyy")
    }


def test_ambiguous_column_requires_date_order_preference(spark):
    df = create_text_df(spark, "1/3/2006", "12/12/2006")
    with pytest.raises(ValueError, match="ambiguous: it fits M/d/yyyy and d/M/yyyy"):
        infer_formats(df, ["text"])
    for preference, pattern in {
        "month_first": "M/d/yyyy",
        "day_first": "d/M/yyyy",
    }.items():
        assert infer_formats(df, ["text"], preference) == {
            "text": DateFormat(pattern, ambiguous=True)
        }


@pytest.mark.parametrize(
    "texts",
    [
        ("13/1/2006", "1/13/2006"),
        ("2006-01-02", "1/2/2006"),
        ("2006-02-29",),
        ("1699-12-31",),
        ("2006-13-01",),
        ("",),
    ],
)
def test_inference_fails_when_no_single_format_matches(spark, texts):
    with pytest.raises(
        ValueError, match=f"No one date format fits column text.*'{texts[-1]}'"
    ):
        infer_formats(create_text_df(spark, *texts), ["text"], "month_first")


def test_empty_or_all_null_column_has_no_format(spark):
    formats = infer_formats(create_text_df(spark, None), ["text"])
    assert (
        formats
        == infer_formats(create_text_df(spark), ["text"])
        == {"text": DateFormat(None)}
    )
    assert parse_dates(create_text_df(spark, None), formats).dtypes == [
        ("text", "timestamp_ntz")
    ]


def test_read_csv_parses_dates_and_saves_inferred_formats(spark, tmp_path, output_dir):
    (tmp_path / "sales.csv").write_text('id,sold.on\n1,"Nov 6, 2006"\n2,\n')
    parsed_df = read_csv_with_dates(
        spark, str(tmp_path / "sales.csv"), ["sold.on"], output_dir
    )
    assert parsed_df.collect() == [("1", datetime(2006, 11, 6)), ("2", None)]
    assert (
        Run.latest(spark, output_dir).load_json("formats")["sold.on"]["pattern"]
        == "MMM d, yyyy"
    )
