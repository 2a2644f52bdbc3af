"""Date and time expressions. Dates and ``timestamp_ntz`` values are read as UTC regardless of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    dayofmonth,
    dayofyear,
    expr,
    floor,
    hour,
    last_day,
    lit,
    minute,
    pmod,
    second,
    timestamp_add,
    try_to_timestamp,
    unix_date,
    unix_micros,
    weekday,
    weekofyear,
    when,
)

from featurekiln.functions.values import as_column, clip

SECONDS_PER_DAY = 86_400
# 0001-01-01 and 9999-12-31 as days since the Unix epoch.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896

TIMESTAMP_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
    "M/d/yyyy H:mm",
    "M/d/yyyy",
)


def _to_date(moment: Column) -> Column:
    return moment.cast("date")


def _to_timestamp_ntz(moment: Column) -> Column:
    return moment.cast("timestamp_ntz")


def _is_month_start(moment: Column) -> Column:
    return dayofmonth(_to_date(moment)) == 1


def _is_month_end(moment: Column) -> Column:
    return _to_date(moment) == last_day(_to_date(moment))


def epoch_seconds(moment: Column) -> Column:
    """Return the number of seconds since the Unix epoch, rounded down."""
    ts = _to_timestamp_ntz(moment)
    seconds_since_midnight = (hour(ts) * 60 + minute(ts)) * 60 + second(ts)
    return (
        unix_date(_to_date(moment)).cast("bigint") * SECONDS_PER_DAY
        + seconds_since_midnight
    )


DATE_PART_EXTRACTORS: dict[str, Callable[[Column], Column]] = {
    "year": lambda moment: F.year(_to_date(moment)),
    "month": lambda moment: F.month(_to_date(moment)),
    "week": lambda moment: weekofyear(_to_date(moment)),
    "day": lambda moment: dayofmonth(_to_date(moment)),
    "dayofweek": lambda moment: weekday(_to_date(moment)),
    "dayofyear": lambda moment: dayofyear(_to_date(moment)),
    "is_month_end": _is_month_end,
    "is_month_start": _is_month_start,
    "is_quarter_end": lambda moment: _is_month_end(moment)
    & (F.month(_to_date(moment)) % 3 == 0),
    "is_quarter_start": lambda moment: _is_month_start(moment)
    & (F.month(_to_date(moment)) % 3 == 1),
    "is_year_end": lambda moment: _is_month_end(moment)
    & (F.month(_to_date(moment)) == 12),
    "is_year_start": lambda moment: dayofyear(_to_date(moment)) == 1,
    "hour": lambda moment: hour(_to_timestamp_ntz(moment)),
    "minute": lambda moment: minute(_to_timestamp_ntz(moment)),
    "second": lambda moment: second(_to_timestamp_ntz(moment)),
    "elapsed": epoch_seconds,
}
ALL_DATE_PARTS = tuple(DATE_PART_EXTRACTORS)
CALENDAR_PARTS = tuple(
    part for part in DATE_PART_EXTRACTORS if part not in ("hour", "minute", "second")
)


def date_parts(
    column: str,
    parts: Sequence[str] = CALENDAR_PARTS,
    prefix: str | None = None,
    flag_prefix: str | None = None,
) -> dict[str, Column]:
    """Extract parts of a date or timestamp column as a mapping for ``withColumns``.

    Weeks are ISO weeks, Monday is day 0 and ``elapsed`` is in epoch seconds. Output names start with ``prefix``,
    which defaults to the column name without a trailing 'date'. ``flag_prefix`` overrides it for the ``is_*`` flags.
    """
    unknown_parts = [part for part in parts if part not in DATE_PART_EXTRACTORS]
    if unknown_parts:
        raise ValueError(
            f"Unknown date parts {unknown_parts}; choose from {list(DATE_PART_EXTRACTORS)}."
        )
    prefix = re.sub("[Dd]ate$", "", column) if prefix is None else prefix
    flag_prefix = prefix if flag_prefix is None else flag_prefix
    return {
        (flag_prefix if part.startswith("is_") else prefix)
        + part: DATE_PART_EXTRACTORS[part](col(column))
        for part in parts
    }


def _format_to_regex(fmt: str) -> str:
    """Convert a numeric datetime format to an anchored regular expression."""

    def translate(match: re.Match) -> str:
        field = match["field"]
        literal = match["quoted"] or match[0]
        if not field:
            return re.escape(literal)
        return "[0-9]{1,2}" if len(field) == 1 else f"[0-9]{{{len(field)}}}"

    return (
        r"\A"
        + re.sub(r"(?P<field>([yMdHmsS])\2*)|'(?P<quoted>[^']+)'|.", translate, fmt)
        + r"\z"
    )


def parse_timestamp(
    text: Column | str, formats: Sequence[str] = TIMESTAMP_FORMATS
) -> Column:
    """Parse text with the first numeric format that fully matches. Return null if none does or the value is invalid.

    Each format is guarded by a regex check, because every failed parse incurs the cost of an exception.
    """
    text = as_column(text)
    utc_text = concat(text, lit("Z"))
    parsed_ts = coalesce(
        *[
            when(
                text.rlike(_format_to_regex(fmt)),
                try_to_timestamp(utc_text, lit(f"{fmt}X")),
            )
            for fmt in formats
        ]
    )
    return _from_micros(unix_micros(parsed_ts))


def _from_micros(micros: Column) -> Column:
    micros_per_day = SECONDS_PER_DAY * 10**6
    in_range = micros.between(
        FIRST_DAY * micros_per_day, (LAST_DAY + 1) * micros_per_day - 1
    )
    return when(
        in_range,
        timestamp_add("microsecond", micros, expr("timestamp_ntz '1970-01-01'")),
    )


def _from_days(days: Column) -> Column:
    return when(
        days.between(FIRST_DAY, LAST_DAY), date_from_unix_date(days.try_cast("int"))
    )


def _whole(value: Column | str | int) -> Column:
    return (lit(value) if isinstance(value, int) else as_column(value)).cast("bigint")


def _days_to_month_start(year: Column, month: Column) -> Column:
    """Return the first of the month as days since the Unix epoch, using the 400-year cycle to support any year."""
    months_since_2000 = (year - 2000) * 12 + month - 1
    start_in_cycle = add_months(
        expr("date '2000-01-01'"), pmod(months_since_2000, lit(4800)).cast("int")
    )
    return floor(months_since_2000 / 4800) * 146_097 + unix_date(start_in_cycle)


def combine_date(
    year: Column | str | int, month: Column | str | int = 1, day: Column | str | int = 1
) -> Column:
    """Build a date from its components, or null outside years 1 to 9999. Out-of-range months and days roll over."""
    return _from_days(
        _days_to_month_start(_whole(year), _whole(month)) + _whole(day) - 1
    )


def combine_timestamp(
    year: Column | str | int,
    month: Column | str | int = 1,
    day: Column | str | int = 1,
    weeks: Column | str | int = 0,
    hours: Column | str | int = 0,
    minutes: Column | str | int = 0,
    seconds: Column | str | int = 0,
    milliseconds: Column | str | int = 0,
    microseconds: Column | str | int = 0,
    nanoseconds: Column | str | int = 0,
) -> Column:
    """Build a microsecond-precision ``timestamp_ntz``, or null outside years 1 to 9999. All components roll over."""
    days = unix_date(combine_date(year, month, _whole(day) + _whole(weeks) * 7)).cast(
        "bigint"
    )
    total_seconds = ((days * 24 + _whole(hours)) * 60 + _whole(minutes)) * 60 + _whole(
        seconds
    )
    subsecond_micros = (
        _whole(milliseconds) * 1000
        + _whole(microseconds)
        + floor(_whole(nanoseconds) / 1000)
    )
    return _from_micros(total_seconds * 10**6 + subsecond_micros)


def iso_week_monday(year: Column | str | int, week: Column | str | int) -> Column:
    """Return the Monday of an ISO week, or null outside years 1 to 9999. Out-of-range weeks roll over."""
    january_4 = _days_to_month_start(_whole(year), lit(1)) + 3
    days_after_monday = pmod(january_4 - FIRST_DAY, lit(7))
    return _from_days(january_4 - days_after_monday + (_whole(week) - 1) * 7)


def count_full_periods(days: Column | str, period_days: int, most: int) -> Column:
    """Count the complete periods in a number of days, capped at ``most``."""
    return clip(floor(as_column(days) / period_days), high=most).cast("int")
