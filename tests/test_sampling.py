"""Samples, splits and bootstrap samples have exact sizes, appear random, and do not depend on partitioning."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from featurekiln.operators import sampling
from featurekiln.plans import auction_trees, ratings, xrays
from featurekiln.sources.runs import Run
from tests.comparison import assert_same_rows, load_table


@pytest.mark.parametrize(
    ("amount", "rows"),
    [(0, 0), (0.29, 29), (0.75, 75), (1, 100), (2, 2), (20_000, 100)],
)
def test_resolve_row_count_accepts_fraction_or_count(amount, rows):
    assert sampling.resolve_row_count(amount, 100) == rows


def test_sample_depends_on_seed_but_not_partitioning(either):
    def sample_ids(n_partitions, seed):
        df = either.range(0, 5000, 1, n_partitions)
        return {row.id for row in sampling.sample_rows(df, ["id"], 100, seed).collect()}

    sample = sample_ids(1, seed=1)
    assert len(sample) == 100
    assert sample == sample_ids(7, seed=1) != sample_ids(1, seed=2)


def test_holdouts_are_disjoint_and_of_equal_size(spark):
    def get_holdout_ids(fold):
        split_df = sampling.hold_out_at_random(spark.range(103), ["id"], 0.2, fold)
        return {row.id for row in split_df.where("split = 'valid'").collect()}

    first = get_holdout_ids(0)
    last = get_holdout_ids(4)
    assert len(first) == len(last) == 20 and not first & last
    assert (
        sampling.split_at_random(spark.range(103), ["id"], 60)
        .where("split = 'train'")
        .count()
        == 60
    )


@pytest.mark.parametrize("n_last", [0, 1, 250, 3000])
def test_last_rows_are_selected_without_global_sort(either, n_last):
    df = either.range(3000).withColumn(
        "day", expr("date '2020-01-01' + int(id div 40)")
    )
    tail_df = df.where(sampling.is_among_last(df, ["day", "id"], n_last, 3000))
    assert sorted(row.id for row in tail_df.collect()) == list(
        range(3000 - n_last, 3000)
    )


def test_bootstrap_samples_have_exact_draw_counts(spark, odd_dir):
    n = len(load_table(odd_dir, "auctions"))
    samples = auction_trees.draw_bootstrap_samples(
        spark, odd_dir, fixed_rows=900, distinct_rows=120
    ).toPandas()
    assert not samples.duplicated(["scheme", "tree", "sales_id"]).any()
    assert samples.groupby(["scheme", "tree"]).sales_id.agg(frozenset).nunique() == 30
    for (scheme, _), sample in samples.groupby(["scheme", "tree"]):
        m = {"full": n, "fixed": 900, "distinct": 120}[scheme]
        assert sample.draws.sum() == m
        assert len(sample) == (
            m
            if scheme == "distinct"
            else pytest.approx(n * (1 - (1 - 1 / n) ** m), abs=2 * n**0.5)
        )


def test_rating_folds_come_from_one_permutation(spark, odd_dir):
    n = len(
        load_table(odd_dir, "movie_ratings").drop_duplicates(["user_id", "movie_id"])
    )
    folds = (
        ratings.assign_cross_validation_folds(spark, odd_dir)
        .toPandas()
        .sort_values(["user_id", "movie_id"])
    )
    assert sorted(folds.shuffled_position) == list(range(n))
    assert (folds.fold == folds.shuffled_position % 5).all()
    assert folds.holdout.value_counts().tolist() == [n // 5] * 5
    assert abs(np.corrcoef(folds.shuffled_position, range(n))[0, 1]) < 4 / math.sqrt(n)


def test_no_patient_is_in_both_training_and_validation(either, odd_dir, output_dir):
    index = load_table(odd_dir, "xray_index").sort_values("image")
    in_train_val = index.listed_in == "train_val"
    patients = list(index[in_train_val].patient_id.unique())
    test_ids = set(index[~in_train_val].patient_id)
    result_df = xrays.split_by_patient(either, odd_dir, output_dir)
    val_ids = {row.patient_id for row in result_df.where("split = 'valid'").collect()}
    assert len(val_ids) == len(patients) // 5
    expected = [
        (
            (
                image,
                patient,
                True,
                patients.index(patient),
                patient in test_ids,
                "valid" if patient in val_ids else "train",
            )
            if is_train_val
            else (image, patient, False, None, patient in patients, "test")
        )
        for image, patient, is_train_val in zip(
            index.image, index.patient_id, in_train_val
        )
    ]
    assert_same_rows(result_df, expected)
    stats = {
        row["in_pool"]: row for row in Run.latest(either, output_dir).load_json("sides")
    }
    assert (stats[True]["n_patients"], stats[True]["n_on_both"]) == (
        len(patients),
        len(test_ids & set(patients)),
    )
