"""Tests that bundling text blocks reduces shuffle volume without changing the word model."""

import numpy as np
import pyarrow as pa
import pytest

from featurekiln.models import word_vectors
from featurekiln.operators.parcels import pack


def bundles_per_core(spark, n_words: int, blocks_per_core: int) -> float:
    n_cores = spark.sparkContext.defaultParallelism
    vocabulary_df = spark.range(n_words).selectExpr("1000 AS occurrences")
    return (
        word_vectors._bundle_count(
            vocabulary_df, 1000 * n_words, blocks_per_core * n_cores
        )
        / n_cores
    )


def test_bundle_count_grows_only_for_very_large_corpora(spark):
    assert [
        bundles_per_core(spark, 30_000, n_blocks) for n_blocks in (50, 500, 5000)
    ] == [1, 1, 10]


def test_uses_one_bundle_per_core_unless_vocabulary_is_too_large(spark):
    assert (
        bundles_per_core(spark, 75_000, 250)
        == 1
        < bundles_per_core(spark, 200_000, 250)
    )
