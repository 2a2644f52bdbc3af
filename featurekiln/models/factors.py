"""Collaborative filtering on ``user``, ``item`` and ``rating``: fit biases, then latent factors on the residuals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, avg, col, count, lit

from featurekiln.functions.values import clip, fill_null
from featurekiln.models.least_squares import DotProductLoss, run_als
from featurekiln.models.pair_products import with_prediction_terms
from featurekiln.operators.frames import materialize
from featurekiln.operators.joins import Lookup
from featurekiln.operators.sampling import SEED
from featurekiln.session import run_concurrently
from featurekiln.sources.runs import Run

# Conservative size estimate for one id and its bias, allowing for error in the approximate distinct count.
BYTES_PER_BIAS = 32
CHECKPOINT_INTERVAL = 3


@dataclass(frozen=True)
class Biases:
    """The global mean rating and each user's and item's offset from it: ``user_bias`` and ``item_bias``."""

    mean: float | None
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, sweeps: int = 10, damping: float = 10.0) -> Biases:
        """Alternately set item and user biases to their damped mean residual. ``ratings`` should be materialized.

        Both bias tables include ``n_ratings`` per id. Each half-step is one join and one aggregation with a map-side
        combine, so hot keys (popular items or very active users) only cost in proportion to their row count.
        """
        mean, n_users, n_items = ratings.agg(
            avg("rating"), approx_count_distinct("user"), approx_count_distinct("item")
        ).first()
        residuals = ratings.select(
            "user", "item", (col("rating") - lit(mean)).alias("residual")
        )
        lookups = {side: Lookup(residuals, side) for side in ("user", "item")}
        estimated_bytes = {
            "user": n_users * BYTES_PER_BIAS,
            "item": n_items * BYTES_PER_BIAS,
        }

        def update_biases(
            side: str, other_side: str, other_biases: DataFrame | None
        ) -> DataFrame:
            if other_biases is None:
                df = residuals.withColumn(f"{other_side}_bias", lit(0.0))
            else:
                df = lookups[other_side].join(
                    other_biases.drop("n_ratings"),
                    table_bytes=estimated_bytes[other_side],
                )
            bias = F.sum(col("residual") - col(f"{other_side}_bias")) / (
                count("*") + damping
            )
            return df.groupBy(side).agg(
                bias.alias(f"{side}_bias"), count("*").alias("n_ratings")
            )

        users = items = None
        for iteration in range(1, sweeps + 1):
            items = update_biases("item", "user", users)
            if (sweeps - iteration) % CHECKPOINT_INTERVAL == 0:
                items = materialize(items)
            users = update_biases("user", "item", items)
        return cls(mean, users, items)


@dataclass(frozen=True)
class FactorModel:
    """Biased matrix factorization: mean + user bias + item bias + factor dot product, clipped to the training range.

    ``users`` has ``user``, ``user_bias``, ``user_factors`` and ``n_ratings``; ``items`` has the equivalent columns.
    """

    mean: float
    lowest: float
    highest: float
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        rank: int = 50,
        penalty: float = 0.1,
        sweeps: int = 8,
        seed: int = SEED,
    ) -> FactorModel:
        """Fit biases, then fit factors to the residuals with ALS. ``ratings`` should be materialized."""
        n_ratings, min_rating, max_rating = ratings.agg(
            count("*"), F.min("rating"), F.max("rating")
        ).first()
        if n_ratings == 0:
            raise ValueError("There are no ratings to train on.")
        biases = Biases.fit(ratings, sweeps=2, damping=5.0)
        users = materialize(biases.users)
        items = biases.items
        enriched_df = ratings
        for side, bias_df in (("user", users), ("item", items)):
            lookup_df = bias_df.withColumnRenamed("n_ratings", f"{side}_ratings")
            enriched_df = Lookup(
                enriched_df, side, sizes=bias_df.select(side, "n_ratings")
            ).join(lookup_df)
        residual = (
            col("rating") - biases.mean - col("user_bias") - col("item_bias")
        ).alias("rating")
        residuals = materialize(
            enriched_df.select("user", "item", "user_ratings", "item_ratings", residual)
        )
        vectors = run_als(
            residuals, n_ratings, DotProductLoss(rank, penalty), sweeps, seed
        )
        users = users.join(
            vectors["user"].withColumnRenamed("vector", "user_factors"), "user"
        )
        items = items.join(
            vectors["item"].withColumnRenamed("vector", "item_factors"), "item"
        )
        return cls(biases.mean, min_rating, max_rating, users, items)

    def predict(self, pairs: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the predicted rating. For an unseen user or item, the missing terms default to zero."""
        terms_df = with_prediction_terms(pairs, self.users, self.items)
        rating = (
            self.mean
            + fill_null("user_bias", 0.0)
            + fill_null("item_bias", 0.0)
            + fill_null("_dot", 0.0)
        )
        return terms_df.select(
            *pairs.columns, clip(rating, self.lowest, self.highest).alias(output_col)
        )

    def save(self, run: Run, name: str = "factors") -> None:
        run_concurrently(
            run.spark,
            [
                lambda: run.save(f"{name}_users", self.users),
                lambda: run.save(f"{name}_items", self.items),
            ],
        )
        run.save_json(
            f"{name}_range",
            {"mean": self.mean, "lowest": self.lowest, "highest": self.highest},
        )

    @classmethod
    def load(cls, run: Run, name: str = "factors") -> FactorModel:
        return cls(
            **run.load_json(f"{name}_range"),
            users=run.load(f"{name}_users"),
            items=run.load(f"{name}_items"),
        )
