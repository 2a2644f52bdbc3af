"""Date format inference and parsing for string columns.

Each column has a single format, inferred from all of its values. The first pass finds their common shape, such as
``0/0/0000 0:0``, which gives a few candidate formats. The second pass keeps the candidates that parse every value as a
valid date. Both passes are plain aggregations over all columns at once, so the result is independent of row order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    find_in_set,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    struct,
    timestamp_add,
    trim,
    try_make_timestamp_ntz,
    when,
    zeroifnull,
)

from featurekiln.functions.values import as_column

FIRST_YEAR, LAST_YEAR = 1700, 2200
# Two-digit years map to the 100-year range starting at this year, following POSIX.
TWO_DIGIT_YEAR_START = 1969
MONTH_NAMES = "january february march april may june july august september october november december".split()
DAY_NAMES = "monday tuesday wednesday thursday friday saturday sunday".split()


def _names_to_regex(names: Sequence[str]) -> str:
    return "|".join(f"{name[:3]}(?:{name[3:]})?" for name in names)


# Regex for each format field. Keys follow Spark's datetime patterns, and 'th' matches any ordinal suffix.
FIELD_PATTERNS = {
    "yyyy": "[0-9]{4}",
    "MMM": f"sept|{_names_to_regex(MONTH_NAMES)}",
    "EEE": _names_to_regex(DAY_NAMES),
    "'th'": "st|nd|rd|th",
    "'T'": "T",
    **dict.fromkeys(["yy", "MM", "dd", "HH"], "[0-9]{2}"),
    **dict.fromkeys(["mm", "ss"], "[0-5][0-9]"),
    **dict.fromkeys(["M", "d", "H"], "[0-9]{1,2}"),
    "h": "1[0-2]|0?[1-9]",
    "S": "[0-9]{1,9}",
    "a": "[ap]m",
    "X": "Z|[+-][01][0-9]:?[0-5][0-9]",
}
# Regex replacements, applied in order, that mask a string down to the shape determined by its format.
SHAPE_REPLACEMENTS = [
    ("[0-9]", "0"),
    (r"(?<=:00[.,])0+", "0"),
    (r"(?<=:00(?:[.,]0)? ?)[+-]00:?00\z", "Z"),
    ("[A-Za-z]{3,}", "Aaa"),
    ("(?i)(?<=0)(st|nd|rd|th)", "th"),
    ("(?i)[ap]m", "pm"),
]
TIME_SHAPE = re.compile(
    r"(?:(?:T|,? )0:0(?::0(?:[.,]0)?)?(?: ?pm)?(?: ?Z)?|(?<=^0{8})[T ]?0000(?:00)?)$"
)
# Candidate field orders for each date shape. Month-first orders are listed before day-first ones.
DATE_ORDERS = {
    "0000 0 0": ["yyyy M d"],
    "0 0 0000": ["M d yyyy", "d M yyyy"],
    "0 0 0": ["M d yy", "d M yy"],
    "00000000": ["yyyyMMdd", "MMddyyyy", "ddMMyyyy"],
    "0000 Aaa 0": ["yyyy MMM d"],
    "Aaa 0 0000": ["MMM d yyyy"],
    "0 Aaa 0000": ["d MMM yyyy"],
    "Aaa 0 0": ["MMM d yy"],
    "0 Aaa 0": ["d MMM yy"],
    "0000 0": ["yyyy M"],
    "0 0000": ["M yyyy"],
    "Aaa 0000": ["MMM yyyy"],
}

DateOrderPreference = Literal["month_first", "day_first"] | None


class DateFormat(NamedTuple):
    """A column's date ``pattern`` (None if all null), flagged ``ambiguous`` if day and month could be swapped."""

    pattern: str | None
    ambiguous: bool = False

    def parse(self, column: Column | str) -> Column:
        """Parse to ``timestamp_ntz``, returning null unless the value is a valid date in this format from 1700 to 2200.

        A missing day defaults to 1 and missing time fields to 0. Timestamps with an offset are converted to UTC.
        """
        if self.pattern is None:
            return lit(None).cast("timestamp_ntz")
        tokens = re.findall("|".join([*FIELD_PATTERNS, "."]), self.pattern)
        regex = "".join(
            (
                f"({FIELD_PATTERNS[token]})"
                if token in FIELD_PATTERNS
                else re.escape(token)
            )
            for token in tokens
        )
        groups = {
            field: regexp_extract(column, rf"(?i)\A *{regex} *\z", group)
            for group, field in enumerate(
                [token for token in tokens if token in FIELD_PATTERNS], 1
            )
        }

        def get_int(*fields: str, default: int = 0) -> Column:
            return next(
                (groups[field].try_cast("int") for field in fields if field in groups),
                lit(default),
            )

        year = get_int("yyyy")
        month = get_int("M", "MM")
        hour = get_int("H", "HH")
        if "yy" in groups:
            year = TWO_DIGIT_YEAR_START + pmod(
                get_int("yy") - TWO_DIGIT_YEAR_START, 100
            )
        if "MMM" in groups:
            month = find_in_set(
                lower(groups["MMM"].substr(1, 3)),
                lit(",".join(name[:3] for name in MONTH_NAMES)),
            )
        if "a" in groups:
            hour = get_int("h") % 12 + when(lower(groups["a"]) == "pm", 12).otherwise(0)
        # Validating the month first avoids an exception for most values parsed with the wrong format.
        month = when(year.between(FIRST_YEAR, LAST_YEAR) & month.between(1, 12), month)
        timestamp = try_make_timestamp_ntz(
            year,
            month,
            get_int("d", "dd", default=1),
            hour,
            get_int("mm"),
            get_int("ss"),
        )
        if "S" in groups:
            timestamp = timestamp_add(
                "microsecond", rpad(groups["S"], 6, "0").cast("int"), timestamp
            )
        if "X" in groups:
            offset = zeroifnull(replace(groups["X"], lit(":")).try_cast("int"))
            timestamp = timestamp_add(
                "minute", -(offset / 100).cast("int") * 60 - offset % 100, timestamp
            )
        return timestamp


def _shape(column: Column | str) -> Column:
    shape = trim(as_column(column))
    for pattern, replacement in SHAPE_REPLACEMENTS:
        shape = regexp_replace(shape, pattern, replacement)
    return shape


def _patterns_for(shape: str, is_padded: bool) -> list[str]:
    """Return the candidate patterns for a shape in which ``0`` represents any one- or two-digit number."""
    time = match[0] if (match := TIME_SHAPE.search(shape)) else ""
    date = shape.removesuffix(time)
    time_fields = iter(["h" if "pm" in time else "H", "mm", "ss", "S"])
    time = (
        re.sub("00?", lambda _: next(time_fields), time)
        .replace("pm", "a")
        .replace("Z", "X")
        .replace("T", "'T'")
    )
    parts = re.findall("0+|Aaa", date)
    template = re.sub("0+|Aaa", "{}", date)
    if not re.fullmatch(r"(\{\}(th)?[-/., ]*)+", template):
        return []
    orders = DATE_ORDERS.get(" ".join(parts), [])
    if not orders and parts[0] == "Aaa":
        orders = [f"EEE {order}" for order in DATE_ORDERS.get(" ".join(parts[1:]), [])]
    patterns = [
        template.replace("th", "'th'").format(*order.split()) + time for order in orders
    ]
    return [
        re.sub(r"([MdH])\1*", lambda m: m[0].ljust(1 + is_padded, m[1]), pattern)
        for pattern in patterns
    ]


def _candidates(name: str, profile: Row) -> list[str]:
    if profile.first is None:
        return []
    if profile.first.shape != profile.last.shape:
        raise ValueError(
            f"No one date format fits column {name}: it has {profile.first.text!r} and {profile.last.text!r}."
        )
    if not (patterns := _patterns_for(profile.first.shape, profile.is_padded)):
        raise ValueError(
            f"No one date format fits column {name}: {profile.first.text!r} does not look like a date."
        )
    return patterns


def _choose_format(
    name: str, parse_failures: dict[str, str | None], prefer: DateOrderPreference
) -> DateFormat:
    """Select a column's format. ``parse_failures`` maps each candidate to a value it cannot parse, or None."""
    matching = [pattern for pattern, value in parse_failures.items() if value is None]
    if parse_failures and not matching:
        reasons = "; ".join(
            f"{value!r} is not {pattern}" for pattern, value in parse_failures.items()
        )
        raise ValueError(
            f"No one date format fits column {name} with years {FIRST_YEAR} to {LAST_YEAR}: {reasons}."
        )
    if len(matching) > 1 and prefer is None:
        raise ValueError(
            f"Column {name} is ambiguous: it fits {' and '.join(matching)}. Say which order to prefer."
        )
    return DateFormat(
        matching[-1 if prefer == "day_first" else 0] if matching else None,
        len(matching) > 1,
    )


def infer_formats(
    df: DataFrame, columns: Sequence[str], prefer: DateOrderPreference = None
) -> dict[str, DateFormat]:
    """Infer the format that parses all non-null values of each column. A leading year is always followed by the month.

    Raises ValueError if no format matches, or if both month-first and day-first match and ``prefer`` is not set.
    """
    if prefer not in ("month_first", "day_first", None):
        raise ValueError(
            f"prefer is 'month_first', 'day_first' or None, not {prefer!r}."
        )
    cols = {name: col(f"`{name}`") for name in columns}

    def profile_column(column: Column) -> Column:
        unpadded_shape = regexp_replace(_shape(column), "(?<!0)00(?!0)", "0")
        example = when(
            column.isNotNull(),
            struct(unpadded_shape.alias("shape"), column.alias("text")),
        )
        is_padded = ~bool_or(column.rlike(r"(?<![0-9]|:[0-9]{2}[.,])[0-9](?![0-9])"))
        return struct(
            F.min(example).alias("first"),
            F.max(example).alias("last"),
            is_padded.alias("is_padded"),
        )

    def find_parse_failures(column: Column, patterns: list[str]) -> Column:
        return array(
            *[
                F.min(when(DateFormat(pattern).parse(column).isNull(), column))
                for pattern in patterns
            ]
        )

    profiles = df.agg(*map(profile_column, cols.values())).first()
    candidates = {
        name: _candidates(name, profile) for name, profile in zip(cols, profiles)
    }
    failures = df.agg(
        *[
            find_parse_failures(cols[name], patterns)
            for name, patterns in candidates.items()
        ]
    ).first()
    return {
        name: _choose_format(name, dict(zip(candidates[name], values)), prefer)
        for name, values in zip(cols, failures)
    }


def parse_dates(df: DataFrame, formats: dict[str, DateFormat]) -> DataFrame:
    """Replace string columns with parsed timestamps. Formats inferred from one table can be reused on others."""
    return df.withColumns(
        {
            name: date_format.parse(col(f"`{name}`"))
            for name, date_format in formats.items()
        }
    )
