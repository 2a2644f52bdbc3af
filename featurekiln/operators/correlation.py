"""Pairwise rank correlation and hierarchical clustering for finding redundant columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull, when

from featurekiln.operators.frames import materialize
from featurekiln.operators.joins import entry_bytes, map_column_values
from featurekiln.operators.matrices import local_gram
from featurekiln.operators.ordering import running_sums
from featurekiln.operators.profiling import CELL_FIELDS, cell_text, count_cells


def centred_ranks(df: DataFrame) -> DataFrame:
    """Replace each value with its rank within its column, centred on 0 and divided by the row count.

    Ties get their average rank, and missing values rank lowest. Only distinct values are sorted.
    """
    counts = running_sums(
        materialize(count_cells(df, df.columns)), ["column_name"], CELL_FIELDS, ["n"]
    )
    rank = (2 * col("n_so_far") - col("n") - col("n_total")) / (2 * col("n_total"))
    ranks = materialize(
        counts.select("column_name", cell_text().alias("value"), rank.alias("rank"))
    )
    missing_rank = F.max(when(isnull("value"), col("rank")))
    stats = (
        ranks.groupBy("column_name")
        .agg(entry_bytes(col("value")), missing_rank)
        .collect()
    )
    ranked_df = map_column_values(
        df,
        ranks,
        dict.fromkeys(df.columns, 0) | {name: size for name, size, _ in stats},
    )
    return ranked_df.fillna(
        {name: null_rank for name, _, null_rank in stats if null_rank is not None}
    )


def rank_correlations(df: DataFrame) -> np.ndarray:
    """Return the Spearman correlation matrix of all columns, with NaN where either column is constant."""
    gram = local_gram(centred_ranks(df), array(*df.columns), len(df.columns))
    gram = (gram + gram.T) / 2
    norms = np.sqrt(np.diag(gram))
    with np.errstate(invalid="ignore"):
        return gram / np.outer(norms, norms)


def average_linkage(
    names: Sequence[str], distances: np.ndarray
) -> list[tuple[list[str], list[str], float]]:
    """Cluster columns by average linkage and return each merge as (left cluster, right cluster, mean distance)."""
    clusters = [[index] for index in range(len(names))]
    merges = []
    while len(clusters) > 1:
        distance, left, right = min(
            (distances[np.ix_(a, b)].mean(), a, b) for a, b in combinations(clusters, 2)
        )
        clusters = [cluster for cluster in clusters if cluster not in (left, right)] + [
            left + right
        ]
        merges.append(
            (
                [names[index] for index in left],
                [names[index] for index in right],
                float(distance),
            )
        )
    return merges
