"""A cover tree for exact maximum inner product search over integer vectors, restricted to score windows.

Vectors are augmented with one extra coordinate to give them all the same norm (Bachrach et al., 2014), so the inner
product depends only on distance. Each node is one of the vectors and covers its descendants within a radius that
shrinks by a fixed factor per level, while its children are separated by more than their own level's radius (Beygelzimer
et al., 2006). The radius gives lower and upper bounds on the scores of all vectors in the node's subtree.
"""

from __future__ import annotations

import heapq
import io
import math
from collections import deque
from itertools import count
from typing import NamedTuple

import numpy as np

from featurekiln.llm.batches import concat_ranges

BASE = 1.3
# A child with fewer vectors is cheaper to score than to bound, so its vectors become leaves of its parent.
MIN_NODE_SIZE = 16
VECTOR_BATCH_SIZE = 512
# Bounds are widened by this angle, which far exceeds any floating-point rounding error.
TOLERANCE = 1e-6
NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using the much faster float64 path when no sum can exceed 2 ** 53."""
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64)
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


class QueryBatch(NamedTuple):
    """Query vectors and their score windows. ``same_label`` selects rows with the query's label or with any other."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    same_label: bool


class TopKResults:
    """The running top ``k`` rows for each query and window, ordered by score descending, then id ascending."""

    def __init__(self, queries: QueryBatch, k: int):
        self.queries = queries
        self.scores = np.full((*queries.lows.shape, k), NO_SCORE)
        self.ids = np.full((*queries.lows.shape, k), NO_ID)
        self.n_scored = 0

    def _floors(self, active: np.ndarray) -> np.ndarray:
        """Return the minimum score needed to enter each top-k list, or an unreachable sentinel for an empty window."""
        cutoffs = np.maximum(self.queries.lows[active], self.scores[active, :, -1])
        return np.where(cutoffs <= self.queries.highs[active], cutoffs, NO_ID)

    def may_gain(
        self, active: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the active queries for which a score within the bounds could still enter a top-k list."""
        return (
            (upper[:, None] >= self._floors(active))
            & (lower[:, None] <= self.queries.highs[active])
        ).any(axis=1)

    def verify(
        self,
        active: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Score candidate rows exactly and insert those that outrank the current k-th result."""
        queries = self.queries
        cutoffs = self._floors(active)
        scores = inner_products(queries.vectors[active], vectors)
        self.n_scored += scores.size
        positions, rows = np.nonzero(scores >= cutoffs.min(axis=1, keepdims=True))
        query = active[positions]
        eligible = ((queries.labels[query] == labels[rows]) == queries.same_label) & (
            queries.ids[query] != ids[rows]
        )
        positions = positions[eligible]
        rows = rows[eligible]
        query = query[eligible]
        score = scores[positions, rows][:, None]
        row_id = ids[rows][:, None]
        outranks_kth = (score > self.scores[query, :, -1]) | (
            row_id < self.ids[query, :, -1]
        )
        hits, window = np.nonzero(
            (score >= cutoffs[positions])
            & (score <= queries.highs[query])
            & outranks_kth
        )
        self._merge(
            query[hits] * cutoffs.shape[1] + window, score[hits, 0], row_id[hits, 0]
        )

    def _merge(
        self, list_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        k = self.scores.shape[-1]
        affected = np.unique(list_indices)
        current_scores = self.scores.reshape(-1, k)
        current_ids = self.ids.reshape(-1, k)
        list_indices = np.append(list_indices, affected.repeat(k))
        scores = np.append(scores, current_scores[affected])
        ids = np.append(ids, current_ids[affected])
        order = np.lexsort((ids, ~scores, list_indices))
        top_k = order[
            np.searchsorted(list_indices[order], affected)[:, None] + np.arange(k)
        ]
        current_scores[affected], current_ids[affected] = scores[top_k], ids[top_k]


def _build_epsilon_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Build an epsilon-net over unit vectors and return the index of each vector's centre.

    Every vector is within ``radius`` of its centre, and centres are more than ``radius`` apart. The first vector is
    always a centre, so a node is always among its own children.
    """
    min_cosine = 1 - radius**2 / 2
    assignments = np.zeros(len(points), np.int64)
    similarity = points @ points[0]
    while len(uncovered := np.flatnonzero(similarity < min_cosine)[:VECTOR_BATCH_SIZE]):
        conflicts = np.triu(points[uncovered] @ points[uncovered].T >= min_cosine, 1)
        is_centre = np.ones(len(uncovered), bool)
        for i in np.flatnonzero(conflicts.any(axis=1)):
            if is_centre[i]:
                is_centre &= ~conflicts[i]
        centres = uncovered[is_centre]
        cosines = points @ points[centres].T
        nearest = centres[cosines.argmax(axis=1)]
        best = cosines.max(axis=1)
        assignments = np.where(best > similarity, nearest, assignments)
        similarity = np.maximum(best, similarity)
    return assignments


class CoverTree(NamedTuple):
    """A cover tree stored in level order. Each node has contiguous ranges of child nodes and leaf rows.

    ``directions`` are the augmented centres normalized to unit length, without the extra coordinate, which is 0 in
    every query. ``angles`` are the angular covering radii, and ``length`` is the norm shared by all augmented vectors.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    length: np.ndarray
    directions: np.ndarray
    angles: np.ndarray
    child_borders: np.ndarray
    leaf_borders: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray
    ) -> CoverTree:
        squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        max_squared_norm = max(squared_norms.max(), 1.0)
        points = np.column_stack(
            [vectors, np.sqrt(max_squared_norm - squared_norms)]
        ) / math.sqrt(max_squared_norm)
        queue = deque([np.argsort(ids)])
        centres = []
        angles = []
        n_children = []
        leaves = []
        while queue:
            members = queue.popleft()
            radius = np.linalg.norm(points[members] - points[members[0]], axis=1).max()
            children, leaf_rows = [], members
            if radius > TOLERANCE and len(members) >= 2 * MIN_NODE_SIZE:
                # Skip levels at which the centre would be its own only child.
                level = math.ceil(math.log(0.99 * radius, BASE)) - 1
                assignments = _build_epsilon_net(points[members], BASE**level)
                grouped = members[
                    np.lexsort((assignments != np.arange(len(members)), assignments))
                ]
                sizes = np.unique(assignments, return_counts=True)[1]
                starts, is_node = np.cumsum(sizes) - sizes, sizes >= MIN_NODE_SIZE
                children = [
                    grouped[start : start + size]
                    for start, size in zip(starts[is_node], sizes[is_node])
                ]
                leaf_rows = grouped[concat_ranges(starts[~is_node], sizes[~is_node])]
            queue.extend(children)
            centres.append(members[0])
            angles.append(2 * math.asin(min(radius / 2, 1)))
            n_children.append(len(children))
            leaves.append(leaf_rows)
        rows = np.concatenate(leaves)
        return cls(
            ids[rows],
            labels[rows],
            vectors[rows].astype(np.min_scalar_type(-np.abs(vectors).max() - 1)),
            np.sqrt(max_squared_norm),
            points[centres, :-1],
            np.array(angles),
            np.cumsum([1, *n_children]),
            np.cumsum([0, *map(len, leaves)]),
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        return cls(**np.load(io.BytesIO(data)))

    def bounds(
        self, nodes: slice, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the scores in each node's subtree, for each query."""
        norms = np.linalg.norm(queries, axis=1)
        angle = np.arccos(
            (self.directions[nodes] @ queries.T / np.maximum(norms, 1)).clip(-1, 1)
        )
        radius = self.angles[nodes, None] + TOLERANCE
        scale = norms * self.length
        lower = np.cos((angle + radius).clip(max=np.pi))
        upper = np.cos((angle - radius).clip(min=0))
        return scale * (lower - TOLERANCE), scale * (upper + TOLERANCE)

    def search(self, results: TopKResults) -> None:
        """Update ``results`` in place with this tree's rows.

        The queries share one best-first traversal. A node is pruned for a query if its score bounds fall outside all
        windows or below all current top-k results.
        """
        vectors = results.queries.vectors.astype(np.float64)
        max_scores = results.queries.highs.max(axis=1)
        heap, tiebreaker = [], count()

        def enqueue(first: int, end: int, active: np.ndarray) -> None:
            for node, lower, upper in zip(
                range(first, end), *self.bounds(slice(first, end), vectors[active])
            ):
                if (mask := results.may_gain(active, lower, upper)).any():
                    priority = np.minimum(upper, max_scores[active])[mask].mean()
                    heapq.heappush(
                        heap,
                        (
                            -priority,
                            next(tiebreaker),
                            node,
                            active[mask],
                            lower[mask],
                            upper[mask],
                        ),
                    )

        enqueue(0, 1, np.arange(len(vectors)))
        while heap:
            _, _, node, active, lower, upper = heapq.heappop(heap)
            if not len(active := active[results.may_gain(active, lower, upper)]):
                continue
            first, end = self.leaf_borders[node : node + 2]
            for start in range(first, end, VECTOR_BATCH_SIZE):
                rows = slice(start, min(start + VECTOR_BATCH_SIZE, end))
                results.verify(
                    active, self.ids[rows], self.labels[rows], self.vectors[rows]
                )
            enqueue(*self.child_borders[node : node + 2], active)
