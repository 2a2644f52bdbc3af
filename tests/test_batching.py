"""Tests for vocabularies and training batches against pure Python reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from featurekiln.operators.batching import next_token_batches, similar_length_batches
from featurekiln.operators.frames import small_frame
from featurekiln.operators.vocabulary import PAD_ID, fit_vocabulary, get_top_k_terms
from featurekiln.plans import review_language, review_sql, scores
from tests.comparison import assert_same_rows, collect_rows, run_sql


@pytest.mark.parametrize("k", [1, 3, 5, 9])
def test_top_k_breaks_ties_by_ascending_term(spark, k):
    term_counts = [("z", 9), ("é", 2), ("b", 2), ("B", 2), ("a", 2), ("0", 1)]
    top_k_df = get_top_k_terms(
        small_frame(spark, term_counts, "term string, n bigint"), "term", "n", k
    )
    assert_same_rows(
        top_k_df, sorted(term_counts, key=lambda row: (-row[1], row[0]))[:k]
    )


def test_token_ids_are_assigned_by_frequency_after_reserved_ids(spark):
    documents_df = small_frame(
        spark,
        [(list("cbbaad"),), (list("ccde") + ["_eos_"] * 9,), ([],)],
        "tokens array<string>",
    )
    vocabulary = (
        fit_vocabulary(documents_df, "tokens", max_tokens=3, more_than=1)
        .orderBy("id")
        .collect()
    )
    assert [row.token for row in vocabulary] == [
        "_bos_",
        "_pad_",
        "_eos_",
        "_unk_",
        "c",
        "a",
        "b",
    ]
    assert [row.id for row in vocabulary] == list(range(7))


@pytest.mark.parametrize(
    "lanes, steps, backwards",
    [(3, 7, False), (4, 1, False), (5, 13, True), (999, 5, False)],
)
def test_next_token_batches_match_reshaped_stream(spark, lanes, steps, backwards):
    rng = random.Random(4)
    documents = [
        (key, rng.sample(range(1000), size))
        for key, size in enumerate([0, 9, 1, 200, 0, 14, 7, 0, 30, 1])
    ]
    stream = [token for _, ids in documents for token in ids]
    length = len(stream) // lanes
    expected = []
    for lane in range(lanes):
        ids = stream[lane * length : (lane + 1) * length][:: -1 if backwards else 1]
        for batch, start in enumerate(range(0, length - 1, steps)):
            expected.append(
                (
                    batch,
                    lane,
                    ids[:-1][start : start + steps],
                    ids[1:][start : start + steps],
                )
            )
    documents_df = small_frame(spark, documents[::-1], "key int, ids array<int>")
    assert_same_rows(
        next_token_batches(documents_df, "key", "ids", lanes, steps, backwards),
        expected,
    )


def test_batches_group_documents_of_similar_length(either):
    documents_df = either.range(1003).withColumn("length", pmod(F.hash("id"), lit(500)))
    batched_pdf = similar_length_batches(
        documents_df, ["id"], "length", batch_size=8, chunk_batches=50
    ).toPandas()
    batches = batched_pdf.sort_values("slot").groupby("batch")
    assert sorted(batched_pdf.id) == list(range(1003))
    assert batched_pdf.chunk.value_counts().sort_index().tolist() == [400, 400, 203]
    assert (
        list(batches.groups) == list(range(126))
        and sorted(batches.size()) == [3] + [8] * 125
    )
    assert (
        batched_pdf.padding
        == batches.length.transform("max").sort_index() - batched_pdf.length
    ).all()
    assert batches.get_group(0).length.max() == batched_pdf.length.max()
    assert not batches.chunk.first().iloc[1:].is_monotonic_increasing
    length_ranges = batches.agg(
        chunk=("chunk", "max"), low=("length", "last"), high=("length", "first")
    )
    for _, chunk_ranges in length_ranges.groupby("chunk"):
        assert (
            np.diff(
                chunk_ranges.sort_values(["low", "high"])[["low", "high"]]
                .to_numpy()
                .ravel()
            )
            >= 0
        ).all()


def test_review_batches_cover_all_training_reviews(spark, odd_dir):
    sql = f"SELECT review_id, len(token_ids) - 2 FROM ({review_sql.TOKEN_IDS}) JOIN movie_reviews USING (review_id)"
    batched_df = review_language.batch_reviews_by_length(spark, odd_dir)
    assert_same_rows(
        batched_df.select("review_id", "n_tokens"),
        run_sql(f"{sql} WHERE dataset = 'train'", odd_dir),
    )


def test_padded_batches_are_rectangular_and_preserve_token_ids(spark, odd_dir):
    token_ids = {
        review_id: tokens[1:-1]
        for review_id, tokens, _ in collect_rows(run_sql(review_sql.TOKEN_IDS, odd_dir))
    }
    for _, batch in (
        review_language.build_padded_batches(spark, odd_dir, batch_size=8)
        .toPandas()
        .groupby("batch")
    ):
        max_length = max(len(token_ids[review_id]) for review_id in batch.review_id)
        for review_id, padded in zip(batch.review_id, batch.token_ids):
            assert (
                padded.tolist()
                == [PAD_ID] * (max_length - len(token_ids[review_id]))
                + token_ids[review_id]
            )


def test_custom_metric_receives_each_batch_as_arrays(spark, odd_dir):
    custom_metrics = {
        "by_hand": lambda probabilities, targets: (
            (probabilities > 0.5) == targets
        ).mean()
    }
    metrics_df = scores.compute_batched_metrics(
        spark, odd_dir, batch_size=7, own_metrics=custom_metrics
    )
    results = {row.metric: row for row in metrics_df.collect()}
    assert (
        results["by_hand"][1:] == pytest.approx(results["accuracy"][1:])
        and results["by_hand"].n_batches > 2
    )
