"""Users who rate the same items share a block, so each item vector is shuffled to only a few blocks."""

from contextlib import ExitStack

from featurekiln.models import least_squares
from featurekiln.models.least_squares import DotProductLoss, AlsHalfStep


def test_block_size_is_maximized_within_vector_limit(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "MOST_VECTORS_PER_BLOCK", 100)
    for ratings_per_id, n_blocks in [(40, 1), (1, 16)]:
        id_exprs = [
            f"id DIV {ratings_per_id} AS user",
            f"id % {1600 // ratings_per_id} AS item",
        ]
        count_exprs = [
            f"{ratings_per_id}L AS {side}_ratings" for side in ("user", "item")
        ]
        ratings_df = spark.range(1600).selectExpr(
            *id_exprs, "1D AS rating", *count_exprs
        )
        with ExitStack() as stack:
            assert (
                AlsHalfStep(
                    ratings_df, "user", "item", 1600, DotProductLoss(3, 0.1), stack
                ).blocks.n_addresses
                == n_blocks
            )
