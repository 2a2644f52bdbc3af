"""Tests for the partition filter, Jaccard join and connected components against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from featurekiln.llm import jaccard_join, jobs, jobs_sql
from featurekiln.llm.components import connected_components
from featurekiln.llm.jaccard_join import (
    count_near_duplicates,
    drop_near_duplicates,
    group_near_duplicates,
)
from featurekiln.llm.set_partitions import Segments, Similarity, merge_similar_groups
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, create_df, generate_words


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts: list, similarity: Similarity) -> list[tuple]:
    shingle_sets, labels = [
        shingles(text, similarity.shingle_words) for text in texts
    ], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= similarity.percent * len(shingle_sets[i] | shingle_sets[j]):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id])
        for doc_id in range(len(texts))
    ]


def generate_near_duplicates(
    seed: int, lengths: list[int], variants_per_length: int
) -> list[str]:
    """Generate texts through successive random edits, so many pairs fall just above or below any threshold."""
    rng, texts = random.Random(seed), []
    for length in lengths:
        variants = [generate_words(rng.random(), length)]
        while len(variants) < variants_per_length:
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(length // 45 + 2)):
                position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[position : position + rng.randrange(3)] = generate_words(
                    rng.random(), rng.randrange(3)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity",
    [Similarity(3, 90), Similarity(5, 80), Similarity(1, 40), Similarity(2, 100)],
)
@pytest.mark.parametrize("seed", range(3))
def test_single_block_components_match_brute_force(seed, similarity):
    texts = generate_near_duplicates(seed, [1, 3, 11, 18, 34, 66, 130, 260], 25)
    full_mask = np.ones(len(texts), bool)
    groups = merge_similar_groups(
        pa.array(texts), np.arange(len(texts)), full_mask, full_mask, similarity
    ).tolist()
    assert [groups.index(group) for group in groups] == [
        label for *_, label in brute_force_clusters(texts, similarity)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_any_unit_allocation_finds_all_similar_pairs(seed):
    similarity = Similarity(1, 80)
    texts = generate_near_duplicates(seed, [15, 31, 63], 25)
    segments = Segments(pa.array(texts), similarity)
    rng = np.random.default_rng(seed)
    costs = rng.integers(0, 9, len(segments.whole))
    units = segments.allocate(costs, costs, np.zeros(len(segments.shingles)))
    assert (units == 2).any() and np.array_equal(
        np.bincount(segments.entry_of_segment, units), segments.n_units
    )

    segment_signatures = segments.whole
    deletion_signatures = segments.deletions()
    segment_set_ids = segments.set_of_entry[segments.entry_of_segment]
    deletion_set_ids = segments.set_of_entry[segments.entry_of_shingle()]
    for probe, candidate in combinations(range(len(texts)), 2):
        if similarity.links(texts[probe], texts[candidate]):
            segment_lookup_keys = {
                *segment_signatures[(segment_set_ids == probe) & (units > 0)],
                *deletion_signatures[
                    (deletion_set_ids == probe)
                    & (units[segments.segment_of_shingle] > 1)
                ],
            }
            deletion_lookup_keys = set(
                segment_signatures[(segment_set_ids == probe) & (units > 1)]
            )
            assert segment_lookup_keys & set(
                segment_signatures[segment_set_ids == candidate]
            ) or deletion_lookup_keys & set(
                deletion_signatures[deletion_set_ids == candidate]
            )


@pytest.mark.parametrize(
    ("similarity", "block_weight"),
    [(Similarity(3, 90), 500), (Similarity(5, 80), 6000)],
)
def test_join_is_exact_when_clusters_span_many_blocks(
    cramped, similarity, block_weight
):
    passage = " ".join(generate_words(1, 60))
    boilerplate = [
        f"{passage} {' '.join(generate_words(i, i % 20))}" for i in range(60)
    ]
    texts = [
        *generate_near_duplicates(0, [2, 12, 33, 130], 20),
        *generate_near_duplicates(1, [64], 200),
        *boilerplate,
        *EDGE_CASE_TEXTS * 2,
        *["A B", "a  b"] * 80,
    ]
    clusters_df = group_near_duplicates(
        documents(cramped, texts), similarity, block_weight=block_weight
    )
    assert_same_rows(clusters_df, brute_force_clusters(texts, similarity))


def test_pairs_are_counted_once_across_blocks_bands_and_exact_duplicates(spark):
    texts = [
        *generate_near_duplicates(0, [2, 33, 130], 20),
        *generate_near_duplicates(1, [66], 120),
        *EDGE_CASE_TEXTS * 2,
        *["A B", "a  b"] * 40,
    ]
    shingle_sets = [shingles(text, 3) for text in texts]
    expected_counts = [
        (
            sum(
                100 * len(left & right) >= 80 * len(left | right)
                for right in shingle_sets
            )
            - 1
            if left
            else 0
        )
        for left in shingle_sets
    ]
    keys = [i % 200 or None for i in range(len(texts))]
    docs_df = create_df(
        spark,
        [(*row, "mine") for row in zip(keys, texts)],
        "doc_id bigint, text string, copies string",
    )
    assert_same_rows(
        count_near_duplicates(docs_df, Similarity(3, 80), block_weight=2000),
        list(zip(keys, expected_counts)),
    )
    assert count_near_duplicates(documents(spark, [])).collect() == []


def generate_templated_texts(count: int) -> list[str]:
    """Generate texts sharing 90% of their words, so they are candidates but stay below the similarity threshold."""
    return [
        " ".join(generate_words(count, 180) + generate_words(seed, 20))
        for seed in range(count)
    ]


@pytest.mark.parametrize("count", [100, 400])
def test_templated_documents_shuffle_sketches_but_not_texts_between_blocks(
    spark, monkeypatch, count
):
    original_fn = jaccard_join._meetings
    shuffle_counts = {}

    def record_shuffle_counts(block_members_df, probe_sketches_df, *args):
        result_df = original_fn(block_members_df, probe_sketches_df, *args)
        shuffle_counts.update(
            sketches=probe_sketches_df.count(), texts=result_df.count()
        )
        return result_df

    monkeypatch.setattr(jaccard_join, "_meetings", record_shuffle_counts)
    texts = generate_templated_texts(count)
    clusters_df = group_near_duplicates(
        documents(spark, texts), Similarity(3, 90), block_weight=5000
    )
    assert_same_rows(clusters_df, brute_force_clusters(texts, Similarity(3, 90)))
    assert shuffle_counts["sketches"] > count / 2 and shuffle_counts["texts"] == 0


def test_hot_signatures_skip_shuffle_without_losing_matches(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PROBE_EVERY", 3)
    similarity = Similarity(3, 90)
    texts = [*generate_templated_texts(60), *generate_near_duplicates(2, [64], 90)]
    hot_signatures = jaccard_join._find_hot_signatures(
        documents(spark, texts).toDF("id", "text"), similarity
    )
    segments = Segments(pa.array(texts[:1]), similarity)
    posting_signatures = jaccard_join._build_postings(
        np.array([0]), segments, hot_signatures
    )["signature"].to_numpy()
    assert (
        np.isin(segments.whole, hot_signatures).any()
        and not np.isin(posting_signatures, hot_signatures).any()
    )
    assert_same_rows(
        group_near_duplicates(documents(spark, texts), similarity),
        brute_force_clusters(texts, similarity),
    )


def test_hot_key_block_assignment_is_unchanged_without_broadcast(cramped, monkeypatch):
    candidates_df = cramped.range(300).selectExpr(
        "id", "if(id < 200, 0, id) AS anchor", "100L AS weight"
    )
    texts_df = cramped.range(300).selectExpr("id", "string(id) AS text")
    expected = jaccard_join._pack_into_blocks(candidates_df, texts_df, 2000).collect()
    assert len({row.block for row in expected if row.id < 200}) == 10
    monkeypatch.setattr(jaccard_join, "MAX_BROADCAST_KEYS", 0)
    assert_same_rows(
        jaccard_join._pack_into_blocks(candidates_df, texts_df, 2000),
        list(map(tuple, expected)),
    )


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(12)]
    full_mask = np.ones(3, bool)
    texts = pa.array([" ".join(words), " ".join(words[:11]), " ".join(words[2:])])
    base_group, at_threshold_group, below_threshold_group = merge_similar_groups(
        texts, np.arange(3), full_mask, full_mask, Similarity(3, 90)
    )
    assert base_group == at_threshold_group != below_threshold_group


def test_deduplication_keeps_one_row_per_cluster_with_null_and_duplicate_keys(spark):
    text_a, text_b, text_c = (" ".join(generate_words(seed, 80)) for seed in range(3))
    retained_rows = [
        (-4, text_a),
        (2, text_b),
        (None, text_a),
        (None, text_a),
        (5, None),
        (6, None),
        (7, ""),
        (8, "a first text"),
    ]
    dropped_rows = [
        (1, text_a.upper()),
        (3, text_a + " more"),
        (2, text_b),
        (9, text_b),
        (8, text_c),
        (10, text_c),
    ]
    docs_df = create_df(
        spark,
        [(*row, "mine", "mine") for row in retained_rows + dropped_rows],
        "doc_id bigint, text string, id string, component_id string",
    )
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*row, "mine", "mine") for row in retained_rows]
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_has_no_near_duplicates(spark, texts):
    assert_same_rows(
        group_near_duplicates(documents(spark, texts)),
        brute_force_clusters(texts, Similarity()),
    )


def test_finds_connected_components_spanning_multiple_tasks(spark):
    chain = [(node, node + 1) for node in range(-20, 60)]
    star = [(500, node) for node in range(400, 440)]
    edges_df = create_df(
        spark, [*chain, *star, (700, 701), (701, 700), (800, 800)], "a bigint, b bigint"
    )
    expected = [(node, -20) for node in range(-20, 61)] + [
        (node, 400) for node in [*range(400, 440), 500]
    ]
    assert_same_rows(
        connected_components(edges_df, links_per_task=25),
        [*expected, (700, 700), (701, 700), (800, 800)],
    )


def test_near_duplicates_job_matches_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.near_duplicates(spark, medium_dir),
        jobs_sql.NEAR_DUPLICATES_SQL,
        medium_dir,
    )


def test_near_duplicate_counts_job_matches_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.near_duplicate_counts(spark, medium_dir),
        jobs_sql.NEAR_DUPLICATE_COUNTS_SQL,
        medium_dir,
    )
