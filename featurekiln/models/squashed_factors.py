"""Matrix factorization with jointly learned biases and a sigmoid output scaled to the rating range.

A rating is modeled as ``low + (high - low) * sigmoid(s)``, where ``s`` is the dot product of the user and item factors
plus both biases. With one side fixed, each id on the other side is a small independent subproblem. Each half-iteration
takes one Gauss-Newton step per id, updating its factors and bias together, and reuses the blocks and routing tables of
alternating least squares (ALS). Unlike SGD, the updates do not depend on rating order or on how a hot key is split.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from featurekiln.functions.arrays import scaled_sigmoid
from featurekiln.functions.hashing import random_vectors
from featurekiln.functions.values import fill_null
from featurekiln.models.least_squares import DotProductLoss, run_als
from featurekiln.models.pair_products import SIDES, with_prediction_terms
from featurekiln.operators.frames import materialize
from featurekiln.operators.joins import Lookup
from featurekiln.operators.sampling import SEED
from featurekiln.session import run_concurrently
from featurekiln.sources.runs import Run

INIT_STDDEV = 0.05


@dataclass(frozen=True)
class SigmoidLoss(DotProductLoss):
    """Squared error between ratings in [0, 1] and sigmoid scores. Each vector holds the factors followed by the bias.

    Factor regularization scales with the square root of an id's rating count; bias regularization is constant.
    """

    bias_penalty: float = 0.1
    needs_own_vectors: ClassVar[bool] = True

    @property
    def width(self) -> int:
        return self.rank + 1

    def start(self, ids: np.ndarray, seed: int) -> np.ndarray:
        return random_vectors(seed, ids, self.width, INIT_STDDEV)

    def linear_system(
        self,
        own_vectors: np.ndarray | None,
        fixed_vectors: np.ndarray,
        ratings: np.ndarray,
    ) -> np.ndarray:
        inputs = np.column_stack([fixed_vectors[:, :-1], np.ones(len(fixed_vectors))])
        own_score = np.vecdot(own_vectors, inputs)
        predicted = (1 + np.tanh((own_score + fixed_vectors[:, -1]) / 2)) / 2
        slope = predicted * (1 - predicted)
        return np.column_stack(
            [slope[:, None] * inputs, slope * own_score + ratings - predicted]
        )

    def ridge(self, n_ratings: np.ndarray) -> np.ndarray:
        return np.where(
            np.arange(self.width) < self.rank,
            self.penalty * np.sqrt(n_ratings),
            self.bias_penalty,
        )


@dataclass(frozen=True)
class SigmoidFactorModel:
    """Fitted factor model. ``users`` has ``user``, ``user_bias`` and ``user_factors``; ``items`` is analogous."""

    low: float
    high: float
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        low: float,
        high: float,
        rank: int = 50,
        penalty: float = 0.03,
        sweeps: int = 6,
        seed: int = SEED,
    ) -> SigmoidFactorModel:
        """Fit on a materialized table of ``user``, ``item`` and ``rating``, with ratings in ``[low, high]``."""
        scaled_rating = fill_null(try_divide(col("rating") - low, lit(high - low)), 0.5)
        train_df = ratings.select(*SIDES, scaled_rating.alias("rating"))
        n_ratings = ratings.count()
        for side in SIDES:
            counts = materialize(
                ratings.groupBy(side).agg(count("*").alias(f"{side}_ratings"))
            )
            train_df = Lookup(train_df, side, sizes=counts).join(counts)
        vectors = run_als(
            materialize(train_df), n_ratings, SigmoidLoss(rank, penalty), sweeps, seed
        )
        columns = [col("vector")[rank], F.slice("vector", 1, rank)]
        tables = [
            vectors[side]
            .select(side, *columns)
            .toDF(side, f"{side}_bias", f"{side}_factors")
            for side in SIDES
        ]
        return cls(low, high, *tables)

    def predict(self, pairs: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the predicted rating. The bias and factors of an unknown user or item default to 0."""
        terms_df = with_prediction_terms(pairs, self.users, self.items)
        score = (
            fill_null("_dot", 0.0)
            + fill_null("user_bias", 0.0)
            + fill_null("item_bias", 0.0)
        )
        return terms_df.select(
            *pairs.columns, scaled_sigmoid(score, self.low, self.high).alias(output_col)
        )

    def save(self, run: Run, name: str = "joint") -> None:
        tables = {f"{name}_users": self.users, f"{name}_items": self.items}
        run_concurrently(
            run.spark, [partial(run.save, *table) for table in tables.items()]
        )
        run.save_json(f"{name}_range", {"low": self.low, "high": self.high})

    @classmethod
    def load(cls, run: Run, name: str = "joint") -> SigmoidFactorModel:
        return cls(
            **run.load_json(f"{name}_range"),
            users=run.load(f"{name}_users"),
            items=run.load(f"{name}_items"),
        )
