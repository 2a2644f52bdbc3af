"""Cosine similarity search for a small set of queries over a collection of vectors. All vectors must be nonzero."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, pmod, xxhash64

from featurekiln.operators.frames import append, materialize
from featurekiln.operators.matrices import from_matrix, to_matrix, normalize_rows
from featurekiln.operators.ordering import top_per_group

# Avoids division by zero in the multiplicative score when a vector is opposite to a negative example.
EPSILON = 1e-6
TIE_DECIMALS = 9
# Limits on the query vector elements per broadcast and on the similarity scores a task holds in memory at once.
MAX_QUERY_VALUES = MAX_SCORES = 2**22

Vectors = Sequence[Sequence[float]]


def cosines(vector: Column | str, queries: Vectors) -> Column:
    """Return an array of the cosine similarities between the vector and each query."""
    unit_queries = normalize_rows(np.array(queries, dtype=np.float64))

    def compute_similarities(vectors: pa.Array) -> pa.Array:
        return from_matrix(
            normalize_rows(to_matrix(vectors, unit_queries.shape[1])) @ unit_queries.T
        )

    return arrow_udf(compute_similarities, "array<double>")(vector)


def additive_score(
    vector: Column | str, positive: Vectors, negative: Vectors = ()
) -> Column:
    """Compute the cosine similarity to the sum of the positive unit vectors minus the negative ones."""
    signs = [1] * len(positive) + [-1] * len(negative)
    return cosines(
        vector,
        [signs @ normalize_rows(np.array([*positive, *negative], dtype=np.float64))],
    )[0]


def multiplicative_score(
    vector: Column | str, positive: Vectors, negative: Vectors = ()
) -> Column:
    """Compute the 3CosMul analogy score (Levy and Goldberg, 2014), which keeps one large similarity from dominating."""
    queries = [*positive, *negative]
    similarities = cosines(vector, queries)
    rescaled = [(1 + similarities[index]) / 2 for index in range(len(queries))]
    return math.prod(rescaled[: len(positive)]) / (
        math.prod(rescaled[len(positive) :]) + EPSILON
    )


def best_matches(
    df: DataFrame, key: str, scores: Mapping[str, Column], k: int = 10
) -> DataFrame:
    """Return the top ``k`` rows for each scoring ``method`` in a single pass.

    A null score excludes the row for that method. Near-equal scores are treated as ties and ordered by ascending key.
    """
    scored = (
        df.withColumns(dict(scores))
        .unpivot(key, list(scores), "method", "score")
        .dropna(subset="score")
    )
    top_matches = top_per_group(
        scored, ["method"], [F.round("score", TIE_DECIMALS).desc(), key], k
    )
    return top_matches.select("method", "place", key, "score")


def neighbour_order() -> list[Column]:
    return [desc("cosine"), col("neighbour_id")]


def pair_schema(vectors: DataFrame) -> str:
    id_type = vectors.schema["id"].dataType.simpleString()
    return f"id {id_type}, neighbour_id {id_type}, cosine double"


class TopKBuffer:
    """Running top ``k`` candidates for each query, excluding self-matches. Candidates must be sorted by id.

    The rounded cosine and candidate index are packed into one integer, so a partial sort breaks ties by smaller id.
    """

    def __init__(
        self, query_ids: pa.ChunkedArray, candidate_ids: pa.ChunkedArray, k: int
    ):
        self.question_ids = query_ids
        self.answer_ids = candidate_ids
        self.own = pc.index_in(query_ids, candidate_ids).fill_null(-1).to_numpy()
        self.vacant = 2 * 10**TIE_DECIMALS * len(candidate_ids)
        self.keys = np.full((len(query_ids), k), self.vacant)

    def floors(self) -> np.ndarray:
        """Return each query's k-th highest cosine, or -2 if it has fewer than ``k`` candidates."""
        return -(self.keys[:, -1] // len(self.answer_ids)) / 10**TIE_DECIMALS

    def offer(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, similarities: np.ndarray
    ) -> None:
        keys = (
            np.rint(similarities * -(10**TIE_DECIMALS)).astype(np.int64)
            * len(self.answer_ids)
            + candidate_idx
        )
        keys[self.own[query_idx, None] == candidate_idx] = self.vacant
        k = self.keys.shape[1]
        self.keys[query_idx] = np.partition(
            np.hstack([self.keys[query_idx], keys]), k - 1, axis=1
        )[:, :k]

    def pairs(self, unit_queries: np.ndarray, unit_candidates: np.ndarray) -> pa.Table:
        """Return one row per buffered query-neighbour pair, recomputing its cosine from the unit vectors."""
        query_idx, slots = np.nonzero(self.keys != self.vacant)
        candidate_idx = self.keys[query_idx, slots] % len(self.answer_ids)
        # A row-wise dot product always gives the same cosine for a pair, which a matrix product does not guarantee.
        similarities = (
            (unit_queries[query_idx] * unit_candidates[candidate_idx])
            .sum(axis=1)
            .clip(-1, 1)
        )
        ids = {
            "id": self.question_ids.take(query_idx),
            "neighbour_id": self.answer_ids.take(candidate_idx),
        }
        return pa.table(ids | {"cosine": similarities})


def top_k_pairs(queries: pa.Table, candidates: pa.Table, dim: int, k: int) -> pa.Table:
    """Return each query's ``k`` nearest candidates, excluding self-matches and breaking ties by smaller ``id``."""
    candidates = candidates.sort_by("id")
    unit_queries, unit_candidates = (
        normalize_rows(to_matrix(table["vector"], dim))
        for table in (queries, candidates)
    )
    buffer = TopKBuffer(queries["id"], candidates["id"], k)
    buffer.offer(
        np.arange(len(unit_queries)),
        np.arange(len(unit_candidates)),
        unit_queries @ unit_candidates.T,
    )
    return buffer.pairs(unit_queries, unit_candidates)


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, dim: int, k: int
) -> DataFrame:
    """Return each query's exact ``k`` nearest neighbours as ``id``, ``neighbour_id``, ``cosine`` and ``place``.

    Self-matches are excluded. Both inputs must be materialized tables of ``id`` and ``vector``. Queries are broadcast
    in blocks, with one scan of ``vectors`` per block.
    """
    n_blocks = max(1, math.ceil(queries.count() * dim / MAX_QUERY_VALUES))

    def search_block(block_id: int) -> DataFrame:
        block = queries.filter(pmod(xxhash64("id"), n_blocks) == block_id).toArrow()
        block_bc = vectors.sparkSession.sparkContext.broadcast(block)
        step = max(1, MAX_SCORES // max(len(block), 1))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), step):
                    yield from top_k_pairs(
                        block_bc.value, pa.table(batch[start : start + step]), dim, k
                    ).to_batches()

        top_k = materialize(
            top_per_group(
                vectors.mapInArrow(search, pair_schema(vectors)),
                ["id"],
                neighbour_order(),
                k,
            )
        )
        block_bc.destroy()
        return top_k

    return append(map(search_block, range(n_blocks)))
