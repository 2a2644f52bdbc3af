"""Group spelling variants by mapping each rare word to a much more frequent neighbour at edit distance 1.

Words are compared using a bit-sliced position index. To keep each index small, the vocabulary is split into groups. A
group holds the words of a given length, or one letter longer, that match outside a span of positions. The span starts
as the whole word. An oversized group is replaced by the groups for each half of its span, since the first mismatch
between two neighbours falls in only one half. Each pair of neighbours is therefore found exactly once, and pairs are
never materialized: a popcount gives a word's neighbour count, and the lowest set bit its most frequent neighbour.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    shiftright,
    struct,
    substr,
    translate,
    when,
    zeroifnull,
)

from featurekiln.llm.batches import as_objects, list_sums, parent_indices, concat_ranges
from featurekiln.llm.corpus import sanitize_text, stage
from featurekiln.llm.position_index import (
    LANE_BITS,
    PositionIndex,
    as_bitset,
    low_bits_mask,
    lowest_set_bit,
)
from featurekiln.operators.frames import append
from featurekiln.operators.joins import Lookup, join_table

# Matches runs of ASCII letters and characters in the Latin-1 letter block.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
MAX_WORDS_PER_GROUP = 4096
MAX_SPAN = 64


def extract_words(text_col: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract all words from a text, lowercasing only A to Z. Null text yields no words."""
    lowercased = translate(
        sanitize_text(text_col), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(pattern), 0)


def count_words(
    occurrences: DataFrame,
    word_col: str = "word",
    min_letters: int = 5,
    min_count: int = 3,
) -> DataFrame:
    """Count rows per ``word`` as ``n``, dropping nulls and words below the minimum length (in code points) or count."""
    words = occurrences.select(col(word_col).alias("word")).filter(
        length("word") >= min_letters
    )
    return (
        words.groupBy("word").agg(count("*").alias("n")).filter(col("n") >= min_count)
    )


def _with_group_key(entries: DataFrame) -> DataFrame:
    """Add the blocking key ``group``, built from the span's ``start`` and ``width`` and the letters outside it."""
    prefix = left("word", "start")
    suffix = substr("word", col("start") + col("width") + col("extra") + 1)
    return entries.withColumn(
        "group", concat_ws(" ", "start", "width", concat(prefix, suffix))
    )


def _bisect_spans(entries: DataFrame) -> DataFrame:
    half = shiftright("width", 1)
    spans = [(col("start"), half), (col("start") + half, col("width") - half)]
    halves = array(
        *[struct(start.alias("start"), width.alias("width")) for start, width in spans]
    )
    return entries.select("word", "n", "extra", inline(halves))


def _iter_bounded_groups(
    vocabulary: DataFrame, group_words: int
) -> Iterator[DataFrame]:
    """Yield entries in groups small enough to index. One-letter spans are not split: the alphabet bounds the group."""
    entries = vocabulary.select(
        "word", "n", explode(lit([0, 1])).alias("extra"), lit(0).alias("start")
    )
    entries = _with_group_key(
        entries.withColumn("width", length("word") - col("extra"))
    )
    while True:
        group_sizes = entries.groupBy("group", "width").count()
        is_oversized = (col("count") > group_words) & (col("width") > 1) | (
            col("width") > MAX_SPAN
        )
        oversized_groups = stage(group_sizes.filter(is_oversized).drop("width"))
        if oversized_groups.isEmpty():
            yield entries
            return
        joined_df = Lookup(entries, "group", sizes=oversized_groups).join(
            oversized_groups
        )
        yield joined_df.filter("count IS NULL").drop("count")
        # Drop singleton groups: a long word alone in its group has no candidates to compare against.
        entries = _with_group_key(
            _bisect_spans(stage(joined_df.filter("count > 1").drop("group", "count")))
        )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no group crosses a batch boundary."""
    buffered = []
    for batch in batches:
        entries = pa.Table.from_batches([*buffered, batch])
        last_group_start = pc.index(entries["group"], entries["group"][-1]).as_py()
        if last_group_start:
            yield entries[:last_group_start]
        buffered = entries[last_group_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _search(entries: pa.Table) -> pa.Table:
    """Count each entry's neighbours within its group and select the first one in sort order."""
    index = PositionIndex(as_objects(entries["span"].combine_chunks()))
    group_ends = (
        pc.run_end_encode(entries["group"].combine_chunks())
        .run_ends.to_numpy()
        .astype(np.int64)
    )
    group_sizes = np.diff(group_ends, prepend=0)
    start = np.repeat(group_ends - group_sizes, group_sizes)
    end = np.repeat(group_ends, group_sizes)
    n_lanes = np.where(
        end - start > 1, (end - 1) // LANE_BITS - start // LANE_BITS + 1, 0
    )
    queries = parent_indices(n_lanes)
    lanes = concat_ranges(start // LANE_BITS, n_lanes)
    group_mask = low_bits_mask(end[queries] - lanes * LANE_BITS) & ~low_bits_mask(
        start[queries] - lanes * LANE_BITS
    )

    extra = entries["extra"].to_numpy()
    ends_word = entries["ends_word"].to_numpy()
    # If the span is at the end of the word, also allow an edit at the position just after it.
    matches = index.match(
        queries, lanes, group_mask, (index.sizes - extra + ends_word)[queries]
    )
    longer_mask = as_bitset(extra == 1)[lanes]
    inserted = matches.inserted | np.where(ends_word[queries], matches.exact, 0)
    neighbours = np.where(
        extra[queries],
        matches.deleted & ~longer_mask,
        matches.replaced & ~longer_mask | inserted & longer_mask,
    )

    hits = np.flatnonzero(neighbours)
    matched, first_hits = np.unique(queries[hits], return_index=True)
    best = entries.take(
        lanes[hits[first_hits]] * LANE_BITS
        + lowest_set_bit(neighbours[hits[first_hits]])
    )
    n_near = list_sums(np.bitwise_count(neighbours), n_lanes)[matched]
    return pa.table(
        {
            "word": entries["word"].take(matched),
            "n_near": n_near,
            "form": best["word"],
            "form_n": best["n"],
        }
    )


def _find_similar_words(vocabulary: DataFrame, group_words: int) -> DataFrame:
    """Return words with neighbours, their count ``n_near``, and the most frequent one as ``form`` and ``form_n``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _rebatch_by_group(batches):
            yield from _search(groups).to_batches()

    span_length = col("width") + col("extra")
    entries = append(_iter_bounded_groups(vocabulary, group_words)).repartition("group")
    sorted_df = entries.sortWithinPartitions("group", desc("n"), "word").select(
        "group",
        "word",
        "n",
        "extra",
        substr("word", col("start") + 1, span_length).alias("span"),
        (col("start") + span_length == length("word")).alias("ends_word"),
    )
    matches_df = sorted_df.mapInArrow(
        search_partition, "word string, n_near bigint, form string, form_n bigint"
    )
    best = F.min(struct(-col("form_n"), "form", "form_n"))
    return matches_df.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        best["form"].alias("form"),
        best["form_n"].alias("form_n"),
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a ``form`` by pointer jumping. Each join doubles the hop count."""
    roots_df = words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined_df = stage(
            join_table(roots_df, roots_df.toDF("root", "further"), "root")
        )
        roots_df = joined_df.select("word", coalesce("further", "root").alias("root"))
        if joined_df.filter("further IS NOT NULL").isEmpty():
            return roots_df


def group_spellings(
    word_counts: DataFrame, min_ratio: float = 2, group_words: int = MAX_WORDS_PER_GROUP
) -> DataFrame:
    """Map each ``word``, given its count ``n``, to its preferred spelling ``form`` and the ``root`` of its group.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` is a word's
    neighbour count. ``form`` is its most frequent neighbour, with ties broken in code-point order, provided that
    neighbour's count ``form_n`` is at least ``min_ratio`` times ``n``. Otherwise both are null. ``root`` is the last
    word in the chain of forms. ``group_words`` limits the size of each comparison group and does not affect the result.

    Counts of duplicate words are summed. Null or empty words and rows without a positive count are dropped. Words may
    be of any length. Other columns are ignored, and empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form."
        )
    valid_counts = word_counts.select(sanitize_text("word").alias("word"), "n").filter(
        "word != '' AND n > 0"
    )
    vocabulary = stage(
        valid_counts.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    )
    meets_min_ratio = col("form_n") >= min_ratio * col("n")
    words = stage(
        vocabulary.join(
            _find_similar_words(vocabulary, group_words), "word", "left"
        ).withColumns(
            {"n_near": zeroifnull("n_near")}
            | {name: when(meets_min_ratio, col(name)) for name in ("form", "form_n")}
        )
    )
    resolved_df = words.join(_resolve_roots(words), "word", "left")
    return resolved_df.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
