"""Factors too large to broadcast are shuffled once per block and produce the same predictions."""

from featurekiln.models import pair_products
from featurekiln.models.factors import FactorModel
from featurekiln.operators import parcels
from tests.conftest import settings
from tests.traffic import track_shuffle_bytes


def test_vectors_are_shuffled_per_block_not_per_pair(spark, monkeypatch):
    def create_factors_df(side: str):
        factors_expr = f"transform(sequence(1, 20), place -> hash(id, place, '{side}') / 3e9) AS {side}_factors"
        return spark.range(30).selectExpr(
            f"id AS {side}", f"id / 70 AS {side}_bias", factors_expr
        )

    # Include duplicate pairs and pairs with a null or unknown ID.
    pairs_df = spark.range(1200).selectExpr(
        "id", "nullif(id % 32, 3) AS user", "nullif(id DIV 32 % 32, 5) AS item"
    )
    model = FactorModel(
        3.0, -50.0, 50.0, create_factors_df("user"), create_factors_df("item")
    )
    expected = sorted(model.predict(pairs_df).collect())
    shuffle_bytes = track_shuffle_bytes(monkeypatch, parcels)
    monkeypatch.setattr(pair_products, "PAIRS_PER_BLOCK", 300)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert sorted(model.predict(pairs_df).collect()) == expected
        assert shuffle_bytes[-1] == 2 * (29 + 29) * 8 * 21
        assert model.predict(pairs_df.filter("user IS NULL")).count() == 38
