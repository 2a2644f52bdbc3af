"""Tokenization and text cleaning. Null text is treated as empty, and whitespace follows the Unicode definition."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    split,
)

from featurekiln.functions.values import fill_null

# Characters emitted as separate tokens: ASCII punctuation except the backslash, plus some typographic symbols.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~“”¨«»®´·º½¾¿¡§£₤‘’"
# The characters with the Unicode White_Space property.
WHITESPACE = " \t\n\v\f\r\x85" + "".join(
    c for c in map(chr, range(0xA0, 0x3001)) if unicodedata.category(c)[0] == "Z"
)

HTML_TAG_PATTERN = r"</?[A-Za-z][^<>]*>"
HTML_ENTITY_PATTERN = r"&#?[A-Za-z0-9]+;"
LINE_BREAK_TAG_PATTERN = rf"(?i)<[{WHITESPACE}]*br[{WHITESPACE}]*/?>"

# Special language model tokens that mark repeated characters, repeated words and all-caps words.
REPEATED_CHARACTER = "tk_rep"
REPEATED_WORD = "tk_wrep"
CAPITALS = "t_up"


def _extract_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into whitespace-delimited tokens."""
    return _extract_all(fill_null(text, ""), r"\P{IsWhite_Space}+")


def split_on_punctuation(text: Column | str, punctuation: str = PUNCTUATION) -> Column:
    """Split text on whitespace, emitting each ``punctuation`` character as a separate token."""
    char_class = "".join(rf"\x{{{ord(char):x}}}" for char in punctuation)
    return _extract_all(
        fill_null(text, ""), rf"[^{char_class}\p{{IsWhite_Space}}]+|[{char_class}]"
    )


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase word and punctuation tokens, preserving order."""
    return split_on_punctuation(lower(text))


def strip_markup(text: Column | str) -> Column:
    """Remove HTML tags and replace HTML entities with spaces."""
    return regexp_replace(
        regexp_replace(text, HTML_TAG_PATTERN, ""), HTML_ENTITY_PATTERN, " "
    )


def tokenize_html(text: Column | str) -> Column:
    """Strip HTML markup and extract sequences of ASCII letters as lowercase tokens."""
    # Replace non-ASCII characters first, because lowercasing maps a few of them to ASCII.
    ascii_text = regexp_replace(
        strip_markup(fill_null(text, "")), r"[^\x00-\x7f]+", " "
    )
    return _extract_all(lower(ascii_text), "[a-z]+")


def tokenize_plain_text(text: Column | str) -> Column:
    """Remove everything except ASCII letters, apostrophes and whitespace, then split into lowercase words."""
    return _extract_all(
        lower(regexp_replace(fill_null(text, ""), r"[^A-Za-z'\p{IsWhite_Space}]+", "")),
        "[a-z']+",
    )


def split_sentences(text: Column | str) -> Column:
    """Split text into sentences at whitespace following '.', '?' or '!'. Return an empty array for blank text."""
    trimmed = btrim(fill_null(text, ""), lit(WHITESPACE))
    return array_remove(split(trimmed, r"(?<=[.?!])\p{IsWhite_Space}+"), "")


def line_breaks_to_newlines(text: Column | str) -> Column:
    return regexp_replace(text, LINE_BREAK_TAG_PATTERN, "\n")


def _mark_all_caps(run: re.Match) -> str:
    is_all_caps = len(run[0]) > 2 and run[0].isupper()
    return (f" {CAPITALS} " if is_all_caps else "") + run[0].lower()


# Replacement rules, applied in order. The last rule only matches spans that lowercasing could change.
SPECIAL_TOKEN_RULES = (
    (
        rf"([^{WHITESPACE}])\1{{3,}}",
        lambda run: f" {REPEATED_CHARACTER} {len(run[0])} {run[1]} ",
    ),
    (
        r"(\b\w+\W+)(\1{3,})",
        lambda run: f" {REPEATED_WORD} {1 + len(re.findall(f'[^{WHITESPACE}]+', run[2]))} {run[1]} ",
    ),
    (
        r"\b[a-z0-9_]*[^\Wa-z0-9_]\w*|(?<!\W)[^\w\x80-\U0010ffff]*[^\w\x00-\x7f]\W*",
        _mark_all_caps,
    ),
)


def _apply_special_token_rules(texts: pd.Series) -> pd.Series:
    texts = texts.astype(object)
    for pattern, replacement in SPECIAL_TOKEN_RULES:
        texts = texts.str.replace(pattern, replacement, regex=True)
    return texts


def tokenize_with_special_tokens(text: Column | str) -> Column:
    """Lowercase and tokenize text for a language model, adding special tokens for collapsed repeats and all-caps words.

    The replacements depend on the length of each match, which Spark's regex functions cannot express, so
    that step runs in a pandas UDF.
    """
    annotated_text = pandas_udf(_apply_special_token_rules, "string")(
        line_breaks_to_newlines(fill_null(text, ""))
    )
    return split_on_punctuation(annotated_text, PUNCTUATION.replace("_", ""))
