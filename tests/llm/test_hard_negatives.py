"""Test hard negative mining against brute-force integer scoring, and check the cover tree invariants."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from featurekiln.llm import jobs
from featurekiln.llm.cover_tree import (
    BASE,
    NO_ID,
    NO_SCORE,
    CoverTree,
    QueryBatch,
    TopKResults,
)
from featurekiln.llm.hard_negatives import mine_hard_negatives
from tests.comparison import assert_same_rows, load_table
from tests.llm.samples import create_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_triplets(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    vectors = {
        key: [math.floor(256 * float(x)) for x in vector] for key, vector, _ in rows
    }
    labels = {key: label for key, _, label in rows}
    triplets = []
    for anchor in (key for key in vectors if key % anchor_stride == 0):
        scores = {
            key: sum(a * b for a, b in zip(vectors[anchor], vectors[key]))
            for key in vectors
            if key != anchor
        }
        ranked = sorted(scores, key=lambda key: (-scores[key], key))
        for positive in [key for key in ranked if labels[key] == labels[anchor]][:5]:
            candidates = [
                key
                for key in ranked
                if 80 * scores[positive] <= 100 * scores[key] <= 100 * scores[positive]
            ]
            for rank, negative in enumerate(
                [key for key in candidates if labels[key] != labels[anchor]][:5], 1
            ):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return triplets


def generate_clustered_vectors(seed: int, n_vectors: int, dim: int = 8) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(30, dim)) * rng.uniform(0.3, 1, size=(30, 1))
    return centroids[rng.integers(30, size=n_vectors)] + rng.normal(
        scale=0.03, size=(n_vectors, dim)
    )


def get_subtree_rows(tree: CoverTree, node: int) -> list[int]:
    child_rows = [
        get_subtree_rows(tree, child)
        for child in range(*tree.child_borders[node : node + 2])
    ]
    return sum(child_rows, list(range(*tree.leaf_borders[node : node + 2])))


@pytest.fixture(scope="module")
def tree():
    cover_tree = CoverTree.build(
        np.arange(6000),
        np.arange(6000) % 3,
        np.floor(256 * generate_clustered_vectors(0, 6000)).astype(np.int64),
    )
    return CoverTree.from_bytes(cover_tree.to_bytes())


def test_nodes_bound_subtree_scores_and_radii_shrink_per_level(tree):
    queries = np.random.default_rng(1).integers(-300, 300, size=(20, 8)).astype(float)
    assert sorted(tree.ids[get_subtree_rows(tree, 0)]) == list(range(6000))
    radii = 2 * np.sin(tree.angles / 2)
    for node in range(len(radii)):
        (lower,), (upper,) = tree.bounds(slice(node, node + 1), queries)
        scores = tree.vectors[get_subtree_rows(tree, node)] @ queries.T
        assert (lower <= scores).all() and (scores <= upper).all()
        max_child_radius = BASE ** math.floor(math.log(radii[node], BASE))
        assert (
            radii[slice(*tree.child_borders[node : node + 2])] <= max_child_radius
        ).all()


def test_search_prunes_most_rows_on_clustered_data(tree):
    unbounded_range = np.full((50, 1), NO_SCORE + 1), np.full((50, 1), NO_ID - 1)
    top_k = TopKResults(
        QueryBatch(
            np.full(50, -1),
            np.zeros(50),
            tree.vectors[::120],
            *unbounded_range,
            same_label=False,
        ),
        5,
    )
    tree.search(top_k)
    scores = (
        tree.vectors[::120].astype(int) @ tree.vectors[tree.labels != 0].astype(int).T
    )
    assert (
        top_k.scores[:, 0] == -np.sort(-scores)[:, :5]
    ).all() and top_k.n_scored < 0.25 * 50 * 6000


@pytest.mark.parametrize("scale", [1, 0.01, 1e6])
def test_triplets_match_brute_force(cramped, scale):
    """The small scale produces many ties; the large scale produces scores that doubles cannot represent exactly."""
    vectors = scale * generate_clustered_vectors(2, 900)
    vectors[::3] = vectors[0]
    rows = [(i - 100, vector.tolist(), i % 4) for i, vector in enumerate(vectors)]
    df = create_df(cramped, rows, EMBEDDINGS_SCHEMA)
    size_limits = {"tree_numbers": 64 * 200, "block_numbers": 64 * 25}
    assert_same_rows(
        mine_hard_negatives(df, col("vec_id") % 20 == 0, **size_limits),
        brute_force_triplets(rows, 20),
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 1.0], 1),
        (1, [1.0], 1),
        (2, [0.9, 0.0, 5.0], 2),
        (3, [-1.0, 0.0], 1),
        (4, [-1.0, 0.0], 2),
    ]
    valid_rows += [
        (5, [], 1),
        (6, [0.0, 0.0], 3),
        (10, [1.0, 1.0], 9),
        (20, [0.0, 0.0], 2),
    ]
    bad_rows = [
        (30, None, 1),
        (31, [1.0, None], 2),
        (32, [math.nan, 1.0], 2),
        (33, [math.inf, 1.0], 1),
        (34, [1e30], 1),
    ]
    bad_rows += [
        (35, [1.0, 0.0], None),
        (None, [1.0, 0.0], 2),
        (2, [1.0, 0.0], 7),
        *valid_rows,
    ]
    df = create_df(
        spark,
        [(*row, "mine", 0) for row in valid_rows + bad_rows],
        f"{EMBEDDINGS_SCHEMA}, id string, vector int",
    )
    is_anchor = col("vec_id") % 10 == 0
    assert_same_rows(
        mine_hard_negatives(df, is_anchor), brute_force_triplets(valid_rows, 10)
    )
    assert mine_hard_negatives(df.filter("vec_id = 0"), is_anchor).count() == 0
    assert mine_hard_negatives(df.limit(0), is_anchor).count() == 0


def test_job_matches_brute_force_on_sample_embeddings(spark, medium_dir):
    rows = list(load_table(medium_dir, "embeddings").itertuples(index=False))
    assert_same_rows(
        jobs.hard_negatives(spark, medium_dir), brute_force_triplets(rows, 100)
    )
