"""Tests that the partition count for sampling with replacement scales with the number of draws."""

from featurekiln.operators import sampling
from featurekiln.operators.ordering import NumberedRows


def test_draws_per_task_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(sampling, "DRAWS_PER_TASK", 100)
    rows = NumberedRows(spark.range(500).toDF("position").hint("broadcast"), 500)
    assert (
        sampling.sample_with_replacement(
            rows, "position", 500, bags=4
        ).rdd.getNumPartitions()
        == 20
    )
