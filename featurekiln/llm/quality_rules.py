"""Quality filtering with a decision list learned from the statistics of labelled documents.

Two fixed rules apply first: a text must have at least ten words, and at most 20% of them may be in repeated passages.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, struct, xxhash64

from featurekiln.llm import batches
from featurekiln.llm.batches import TokenizedTexts, list_sums, parent_indices
from featurekiln.llm.corpus import sample_by_key, with_struct_fields
from featurekiln.llm.decision_list import DecisionList

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_punctuation",
    "n_digits",
    "n_upper_words",
    "n_letterless_words",
    "n_doubled_words",
)


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Flag the words in any window that repeats within its text. Hash matches are verified word by word."""
    text_indices = parent_indices(words.sizes)
    starts = batches.concat_ranges(
        batches.sizes_to_offsets(words.sizes)[:-1],
        np.maximum(words.sizes - REPEAT_WINDOW + 1, 0),
    )
    word_keys = text_indices << 32 | words.codes
    hashes = batches.window_hashes(batches.splitmix64(word_keys), REPEAT_WINDOW)[starts]
    order = np.argsort(hashes)
    hash_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    first = starts[order[hash_matches]]
    second = starts[order[hash_matches + 1]]
    is_equal = np.all(
        [
            word_keys[first + shift] == word_keys[second + shift]
            for shift in range(REPEAT_WINDOW)
        ],
        axis=0,
    )
    is_repeated = np.zeros(len(text_indices), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[first[is_equal] + shift] = is_repeated[second[is_equal] + shift] = (
            True
        )
    return is_repeated


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = batches.encode_nonempty_words(pc.split_pattern(texts, "\n"))
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy() > 0
    )[lines.codes]
    distinct_lines = np.unique(
        (parent_indices(lines.sizes) << 32 | lines.codes)[has_word]
    )
    n_lines = list_sums(has_word, lines.sizes)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_lines >> 32, minlength=len(texts)),
    }


def _compute_text_stats(texts: pa.Array) -> pa.Array:
    """Compute ``COUNT_COLUMNS`` for each text. Most counts are computed once per distinct word, then summed."""
    words = batches.split_words(texts)
    data, offsets = batches.flatten_bytes(words.vocabulary)

    def count_chars(characters: str) -> np.ndarray:
        return list_sums(
            np.isin(np.arange(256), list(characters.encode()))[data], np.diff(offsets)
        )

    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    word_stats = {
        "word_chars": lengths,
        "n_symbols": count_chars(SYMBOLS),
        "n_punctuation": count_chars(string.punctuation),
        "n_digits": count_chars(string.digits),
        "n_upper_words": pc.utf8_is_upper(words.vocabulary).to_numpy(
            zero_copy_only=False
        )
        & (lengths > 1),
        "n_letterless_words": ~pc.match_substring_regex(
            words.vocabulary, r"\pL"
        ).to_numpy(zero_copy_only=False),
    }
    is_doubled = (
        np.diff(parent_indices(words.sizes) << 32 | words.codes, prepend=-1) == 0
    )
    counts = {
        name: list_sums(values[words.codes], words.sizes)
        for name, values in word_stats.items()
    } | {
        "n_words": words.sizes,
        "n_repeat_words": list_sums(_in_repeated_window(words), words.sizes),
        "n_doubled_words": list_sums(is_doubled, words.sizes),
        **_count_lines(texts),
    }
    return batches.to_struct_array({name: counts[name] for name in COUNT_COLUMNS})


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``COUNT_COLUMNS`` for each full text (all 0 for null) and ``base_failed``, true if it fails a fixed rule.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines are ignored, and a
    line is a duplicate if it equals an earlier one. ``n_repeat_words`` counts the words in five-word windows that
    occur more than once, including the first occurrence. A doubled word is one that equals the previous word.
    """
    stats_df = with_struct_fields(
        docs,
        batches.per_text(
            _compute_text_stats,
            text_col,
            ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
        ),
    )
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return stats_df.withColumn("base_failed", (n_words < MIN_WORDS) | too_repetitive)


def _features() -> dict[str, Column]:
    """Return the feature expressions for rules. All but ``n_words`` are ratios, so they apply to any text length."""
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "punctuation_per_word": ("n_punctuation", "n_words"),
        "digit_share": ("n_digits", "word_chars"),
        "upper_word_share": ("n_upper_words", "n_words"),
        "letterless_word_share": ("n_letterless_words", "n_words"),
        "doubled_word_share": ("n_doubled_words", "n_words"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "duplicate_line_share": ("n_dup_lines", "n_lines"),
    }
    ratio_exprs = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in ratios.items()
    }
    return {"n_words": col("n_words").cast("double"), **ratio_exprs}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled: int = 20_000,
) -> DecisionList:
    """Learn rules from at most ``max_labelled`` documents, sampled by key hash. Label 0 means low quality.

    Labels with a null key or value are ignored. Keys are deduplicated, and conflicting labels resolve to low quality.
    Documents that fail the fixed rules are excluded from training, since they are rejected whatever is learned.
    """
    valid_labels = labels.select(
        col(key_col).alias("key"), col(label_col).cast("int").alias("label")
    ).dropna()
    sampled_labels = broadcast(sample_by_key(valid_labels, "key", max_labelled))
    labelled_docs = docs.select(
        col(key_col).alias("key"), col(text_col).alias("text")
    ).join(sampled_labels, "key")
    features = _features()
    example = struct(
        "label", *[column.alias(name) for name, column in features.items()]
    )
    examples = (
        with_text_statistics(labelled_docs)
        .filter(~col("base_failed"))
        .groupBy(xxhash64("key").alias("draw"))
        .agg(F.min(example).alias("example"))
        .select("draw", "example.*")
        .toArrow()
        .sort_by("draw")
    )
    return DecisionList.learn(
        {name: examples[name].to_numpy() for name in features},
        examples["label"].to_numpy() == 0,
    )


def apply_quality_rules(
    docs: DataFrame, rules: DecisionList, text_col: str = "text"
) -> DataFrame:
    """Add the text statistics, ``kept``, and ``rejected_by`` (the first matching learned rule, or null).

    Rows are evaluated independently, without a shuffle. Null or empty text fails the fixed rules. Duplicate rows are
    preserved, and empty input returns no rows.
    """
    evaluated_df = with_text_statistics(docs, text_col).withColumn(
        "rejected_by", rules.first_match(_features())
    )
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )
