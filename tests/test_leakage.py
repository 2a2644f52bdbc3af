"""Predictions are independent of holdout targets and input row order."""

from functools import partial

from featurekiln.plans import auction_forests
from tests.comparison import assert_same_rows
from tests.odd_tables import write_modified_table


def assert_no_target_leakage(
    job, source_dir: str, modified_dir, table: str, key: str, target: str
) -> None:
    before = job(source_dir).select(key, "prediction").toArrow()
    holdout_keys = set(before[key].to_pylist())
    assert holdout_keys

    def perturb_rows(rows: list[dict]) -> list[dict]:
        return [
            row | {target: 12_345.0} if row[key] in holdout_keys else row
            for row in reversed(rows)
        ]

    after = job(write_modified_table(source_dir, modified_dir, table, perturb_rows))
    assert_same_rows(after.select(key, "prediction"), before)


def test_price_forest_has_no_target_leakage(spark, odd_dir, tmp_path):
    job = partial(auction_forests.price_forest, spark, trees=5, max_depth=5)
    assert_no_target_leakage(
        job, odd_dir, tmp_path, "auctions", "sales_id", "sale_price"
    )
