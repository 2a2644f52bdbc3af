"""Tests for spelling variant grouping against a brute-force pairwise comparison. All words are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from featurekiln.llm import jobs
from featurekiln.llm.position_index import PositionIndex, low_bits_mask
from featurekiln.llm.spelling import (
    _iter_bounded_groups,
    count_words,
    group_spellings,
    extract_words,
)
from tests.comparison import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, create_df

WORD_COUNTS_SCHEMA = "word string, n bigint"


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_corrections(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [candidate for candidate in counts if is_one_edit_apart(word, candidate)]
        for word in counts
    }
    top_neighbors = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def generate_word_counts(
    seed: int, n_samples: int, alphabet: str, max_length: int
) -> dict[str, int]:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(n_samples)
    )
    return {word: 2 ** rng.randrange(9) for word in words}


def test_position_index_distinguishes_edit_types():
    words = ["hallo", "hello", "halo", "halloo", "shallo", "olleh"]
    full_mask = low_bits_mask(np.array([len(words)]))
    matches = PositionIndex(words).match(
        np.array([0]), np.array([0]), full_mask, np.array([5])
    )

    def select_words(bitset: np.ndarray, length: int) -> list[str]:
        return [
            word
            for bit, word in enumerate(words)
            if int(bitset[0]) >> bit & 1 and len(word) == length
        ]

    assert (select_words(matches.replaced, 5), select_words(matches.deleted, 4)) == (
        ["hello"],
        ["halo"],
    )
    assert (select_words(matches.inserted, 6), select_words(matches.exact, 6)) == (
        ["shallo"],
        ["halloo"],
    )


@pytest.mark.parametrize("group_words", [4096, 5])
def test_spelling_groups_match_brute_force(cramped, group_words):
    counts = generate_word_counts(group_words, 1200, "aé￮🙂", 7)
    result_df = group_spellings(
        create_df(cramped, list(counts.items()), WORD_COUNTS_SCHEMA),
        group_words=group_words,
    )
    assert_same_rows(result_df, brute_force_corrections(counts))


def test_words_with_common_prefix_are_split_into_bounded_groups(spark):
    counts = {
        "internationalis" + word: n
        for word, n in generate_word_counts(1, 900, "abcd", 6).items()
    }
    vocabulary_df = create_df(spark, list(counts.items()), WORD_COUNTS_SCHEMA)
    max_group_sizes = [
        level_df.groupBy("group").count().agg(F.max("count")).first()[0]
        for level_df in _iter_bounded_groups(vocabulary_df, 30)
    ]
    assert len(max_group_sizes) > 2 and max(filter(None, max_group_sizes)) <= 30


def test_edge_case_rows_and_very_long_words(spark):
    long_word = "ab" * 300
    valid_counts = {
        long_word: 8,
        long_word + "b": 4,
        long_word[1:]: 1,
        long_word[:300] + "x" + long_word[301:]: 5,
        "tie": 2,
        "tin": 4,
        "die": 4,
    }
    edge_case_rows = [
        (None, 3),
        ("", 9),
        ("tia", None),
        ("tit", 0),
        ("twice", 1),
        ("twice", 1),
    ]
    counts_df = create_df(
        spark,
        [(*row, "mine") for row in [*valid_counts.items(), *edge_case_rows]],
        f"{WORD_COUNTS_SCHEMA}, root string",
    )
    assert_same_rows(
        group_spellings(counts_df), brute_force_corrections(valid_counts | {"twice": 2})
    )
    assert group_spellings(counts_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="above 1"):
        group_spellings(counts_df, min_ratio=1)


def test_long_correction_chain_resolves_to_root(spark):
    counts = {"a" * length: 2**length for length in range(1, 12)}
    assert {
        row.root
        for row in group_spellings(
            create_df(spark, list(counts.items()), WORD_COUNTS_SCHEMA)
        ).collect()
    } == {"a" * 11}


def test_extract_words_matches_letter_sequences_and_lowercases_only_ascii(spark):
    words_df = documents(spark, EDGE_CASE_TEXTS).select(
        explode(extract_words("text")).alias("word")
    )
    counts = Counter(dict(count_words(words_df, min_letters=4, min_count=1).collect()))
    assert (counts["École"], counts["very"], counts["a" * 3000], counts["two"]) == (
        1,
        30_000,
        1,
        0,
    )


def test_spelling_job_maps_every_word_to_root_with_no_further_correction(
    spark, small_dir
):
    words_pdf = jobs.spelling_variants(spark, small_dir).toPandas().set_index("word")
    assert (
        words_pdf.form.notna().any()
        and words_pdf.form[words_pdf.root].isna().all()
        and words_pdf.n.min() == 3
    )
