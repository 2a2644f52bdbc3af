"""Tests that bootstrap counts generated during block packing match the precomputed column."""

import math
from functools import partial

import numpy as np
import pytest

from featurekiln.functions.hashing import random_uniform
from featurekiln.functions.values import shuffle_key
from featurekiln.models.bags import (
    POSITIONS_PER_BLOCK,
    bootstrap_draws,
    repartition_for_draws,
    poisson_counts,
)
from featurekiln.models.example_blocks import pack_example_blocks


@pytest.mark.parametrize("rate", [0.001, 1.0, 7.0])
def test_counts_match_inverse_poisson_cdf(rate):
    hashes, bags = np.arange(-9000, 9000), [0, 5, 2]
    cdf = np.cumsum(
        [math.exp(-rate) * rate**count / math.factorial(count) for count in range(60)]
    )
    expected = [
        np.searchsorted(cdf, random_uniform(hashes, bag), "right") for bag in bags
    ]
    assert (poisson_counts(hashes, bags, rate) == expected).all()


def test_per_block_draws_match_precomputed_draws(spark):
    df = spark.range(0, 700, 1, 1).selectExpr(
        "id", "array(id / 3) AS values", "id AS target"
    )
    expected_df = pack_example_blocks(
        df.withColumn("draws", bootstrap_draws(["id"], range(4), seed=3))
    )
    actual_df = pack_example_blocks(
        df.withColumn("draws", shuffle_key(3, "id")),
        partial(poisson_counts, bags=range(4), rate=1.0),
    )
    assert actual_df.collect() == expected_df.collect()


def test_repartition_keeps_position_blocks_contiguous(spark):
    df = repartition_for_draws(
        spark.range(20 * POSITIONS_PER_BLOCK).repartition(5), "id"
    )
    result_pdf = df.selectExpr("id", "spark_partition_id() AS task").toPandas()
    assert (
        np.count_nonzero(np.diff(result_pdf.id // POSITIONS_PER_BLOCK)) == 19
        and result_pdf.task.nunique() > 1
    )
