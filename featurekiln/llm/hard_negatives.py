"""Mine hard negatives for contrastive training: rows with a different label that score just below a positive.

Each task builds cover trees over its partition once. Anchors are then broadcast in size-bounded blocks and queried
against all trees, first for positives and then for the negatives in each positive's score window. Only each task's
top-k rows per window are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, desc, floor, lit, struct, transform

from featurekiln.llm.batches import parent_indices, concat_ranges, share
from featurekiln.llm.corpus import stage
from featurekiln.llm.cover_tree import (
    NO_ID,
    NO_SCORE,
    CoverTree,
    QueryBatch,
    TopKResults,
)
from featurekiln.operators.frames import cached, ensure_parallelism
from featurekiln.operators.ordering import number_rows, top_per_group
from featurekiln.sources.files import new_staging_path

# Number of vector components per tree and per broadcast block of anchors.
TREE_NUMBERS, BLOCK_NUMBERS = 2**20, 2**19
# Minimum vector dimension assumed when sizing trees and blocks, to account for per-row memory overhead.
MIN_WIDTH = 64
MAX_SQUARED_LENGTH = 2.0**62
TRIPLET_SCHEMA = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Components are quantized to ``floor(scale * x)``. A negative must score between ``low_percent`` and ``high_percent``
    of its positive's score.
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: int = 256

    def windows(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return inclusive integer score bounds for negatives, computed with Python ints to avoid overflow."""
        exact_scores = scores.astype(object)
        lows = -(-self.low_percent * exact_scores // 100)
        highs = self.high_percent * exact_scores // 100
        return tuple(
            bound.clip(NO_SCORE + 1, NO_ID - 1).astype(np.int64)
            for bound in (lows, highs)
        )


def _select_valid_rows(
    df: DataFrame, is_anchor: Column, key: str, vector: str, label: str, scale: int
) -> DataFrame:
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    scaled_df = df.select(
        col(key).cast("bigint"), col(label).cast("bigint"), scaled, is_anchor
    )
    # The squared norm check also rejects vectors with a null, NaN or infinite component.
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    valid_df = scaled_df.toDF("id", "label", "vector", "is_anchor").filter(
        squared_norm < MAX_SQUARED_LENGTH
    )
    row = struct(
        "label", transform("vector", lambda x: floor(x)).alias("vector"), "is_anchor"
    )
    return (
        valid_df.dropna(subset=["id", "label"])
        .groupBy("id")
        .agg(F.min(row).alias("row"))
        .select("id", "row.*")
    )


def _as_arrays(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = pc.list_value_length(table["vector"]).to_numpy()
    vectors = np.zeros((len(table), dim), np.int64)
    vectors[parent_indices(sizes), concat_ranges(0, sizes)] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return table["id"].to_numpy(), table["label"].to_numpy(), vectors


def _build_trees(df: DataFrame, dim: int, rows_per_tree: int) -> DataFrame:
    def build_tree_batch(table: pa.Table) -> pa.RecordBatch:
        return pa.record_batch(
            {"tree": [CoverTree.build(*_as_arrays(table, dim)).to_bytes()]}
        )

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            pending = pa.Table.from_batches([*buffer, batch])
            while len(pending) > rows_per_tree:
                yield build_tree_batch(pending[:rows_per_tree])
                pending = pending[rows_per_tree:]
            buffer = pending.to_batches()
        if buffer:
            yield build_tree_batch(pa.Table.from_batches(buffer))

    return ensure_parallelism(df.drop("is_anchor"), "id").mapInArrow(
        build_partition_trees, "tree binary"
    )


def _search(trees: DataFrame, queries: QueryBatch, k: int) -> DataFrame:
    """Return the ``id``, ``score`` and ``rank`` of the top ``k`` rows for each ``query`` and ``window`` index."""
    broadcast_queries = share(trees.sparkSession, queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = TopKResults(broadcast_queries.value, k)
        for batch in batches:
            for serialized_tree in batch["tree"]:
                CoverTree.from_bytes(serialized_tree.as_py()).search(results)
        query, window, _ = filled = np.nonzero(results.scores != NO_SCORE)
        yield pa.record_batch(
            {
                "query": query,
                "window": window,
                "id": results.ids[filled],
                "score": results.scores[filled],
            }
        )

    candidates_df = trees.mapInArrow(
        search_partition, "query bigint, window bigint, id bigint, score bigint"
    )
    try:
        return stage(
            top_per_group(
                candidates_df, ["query", "window"], [desc("score"), "id"], k, "rank"
            )
        )
    finally:
        broadcast_queries.destroy()


def _mine_block(
    trees: DataFrame, anchors: tuple[np.ndarray, ...], config: MiningConfig
) -> DataFrame:
    ids = anchors[0]
    full_range = np.full((len(ids), 1), NO_SCORE + 1), np.full((len(ids), 1), NO_ID - 1)
    hits = _search(
        trees, QueryBatch(*anchors, *full_range, same_label=True), config.positives
    ).toArrow()
    query = hits["query"].to_numpy()
    window = hits["rank"].to_numpy() - 1
    positives = {
        "anchor_id": ids[query],
        "positive_id": hits["id"],
        "positive_score": hits["score"],
    }

    lows = np.ones((len(ids), config.positives), np.int64)
    highs = np.zeros((len(ids), config.positives), np.int64)
    lows[query, window], highs[query, window] = config.windows(hits["score"].to_numpy())
    negatives_df = _search(
        trees, QueryBatch(*anchors, lows, highs, same_label=False), config.negatives
    )
    pairs_df = trees.sparkSession.createDataFrame(
        pa.table({"query": query, "window": window} | positives)
    )
    renamed_df = negatives_df.withColumnsRenamed(
        {"id": "negative_id", "score": "negative_score"}
    )
    return renamed_df.join(pairs_df, ["query", "window"]).drop("query", "window")


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    tree_numbers: int = TREE_NUMBERS,
    block_numbers: int = BLOCK_NUMBERS,
) -> DataFrame:
    """Find each anchor's top positives and the top negatives in each positive's score window, using exact search.

    A row's score is its integer inner product with the anchor; ties go to the smaller key. Positives are other rows
    with the anchor's label, and negatives are rows with a different label. The result has ``anchor_id``,
    ``positive_id``, the negative's 1-based ``rank``, ``negative_id`` and both scores. Empty windows and empty input
    produce no rows.

    Keys and labels must be integers. A row is dropped if its key, label or vector is null, if a component is null or
    non-finite, or if its norm is large enough that scores could overflow 64 bits. Shorter vectors are zero-padded. Rows
    are deduplicated by key, keeping the first by label and vector. Other columns are ignored. Tree and block sizes do
    not affect the result.
    """
    valid_df = stage(
        _select_valid_rows(df, is_anchor, key, vector, label, config.scale)
    )
    dim = valid_df.agg(F.max(F.size("vector"))).first()[0] or 1
    rows_per_tree, rows_per_block = (
        math.ceil(size / max(dim, MIN_WIDTH)) for size in (tree_numbers, block_numbers)
    )
    anchors_df, n_anchors = number_rows(valid_df.filter("is_anchor"), ["id"])
    if not n_anchors:
        return df.sparkSession.createDataFrame([], TRIPLET_SCHEMA)
    staging_path = new_staging_path(df.sparkSession)
    with cached(_build_trees(valid_df, dim, rows_per_tree)) as trees:
        for start in range(0, n_anchors, rows_per_block):
            block = anchors_df.filter(
                col("position").between(start, start + rows_per_block - 1)
            ).toArrow()
            _mine_block(trees, _as_arrays(block, dim), config).write.mode(
                "append"
            ).parquet(staging_path)
    return df.sparkSession.read.schema(TRIPLET_SCHEMA).parquet(staging_path)
