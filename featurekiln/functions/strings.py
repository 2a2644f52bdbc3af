"""String expressions for delimited values, labels, encoded data and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    greatest,
    left,
    length,
    lit,
    lpad,
    octet_length,
    regexp_replace,
    replace,
    split,
    try_element_at,
    try_url_decode,
    unbase64,
    url_encode,
    when,
)

from featurekiln.functions.values import as_column, fill_null

PADDED_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"
# Sentinel for the empty name. Percent-encoding never produces a lone percent sign, so it cannot collide.
EMPTY_NAME = "%"


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(char):x}}}" for char in text)


def split_part(text: Column | str, separator: str, index: int) -> Column:
    """Split text and return the part at a 0-based index, or null if out of range. Negative indices count from the end."""
    parts = split(text, _escape_regex(separator))
    return try_element_at(parts, lit(index + 1 if index >= 0 else index))


def split_parts(text: Column | str, separator: str) -> Column:
    """Split a delimited string, preserving order and treating null as an empty string."""
    return split(fill_null(text, ""), _escape_regex(separator))


def split_labels(text: Column | str, separator: str) -> Column:
    """Split a delimited string into non-empty parts, preserving order. Return an empty array for null."""
    return array_remove(split_parts(text, separator), "")


def strip_suffix(text: Column | str, suffix: str) -> Column:
    """Remove ``suffix`` from the text. Return null if the text does not end with it."""
    text = as_column(text)
    return when(text.endswith(suffix), left(text, length(text) - len(suffix)))


def zero_pad(number: Column | str, width: int) -> Column:
    """Left-pad a non-negative number with zeros. Unlike plain ``lpad``, this never truncates longer numbers."""
    text = as_column(number).cast("string")
    return lpad(text, greatest(length(text), lit(width)), "0")


def decode_base64(text: Column | str) -> Column:
    """Decode standard padded base64 with no whitespace. Return null for any other input."""
    text = as_column(text)
    return when(
        (octet_length(text) % 4 == 0) & text.rlike(PADDED_BASE64_PATTERN),
        unbase64(text),
    )


def percent_decode(text: Column | str) -> Column:
    """Decode percent-encoded text, leaving plus signs and malformed input unchanged."""
    text = as_column(text)
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def escape_name(text: Column | str) -> Column:
    """Encode text as a safe ASCII file name, preventing hidden files, glob patterns and path traversal."""
    escaped = url_encode(as_column(text))
    for pattern, replacement in (
        (r"\+", "%20"),
        (r"\*", "%2A"),
        (r"\A\.", "%2E"),
        (r"\A_", "%5F"),
        (r"\A\z", EMPTY_NAME),
    ):
        escaped = regexp_replace(escaped, pattern, replacement)
    return escaped


def unescape_name(name: Column | str) -> Column:
    """Decode a name produced by ``escape_name``. Unescaped names pass through unchanged."""
    return when(as_column(name) == EMPTY_NAME, "").otherwise(percent_decode(name))
