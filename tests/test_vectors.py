"""Tests for matrix algebra, nearest-neighbour search and embeddings, using NumPy as the reference."""

import itertools
import operator

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from featurekiln.models import least_squares
from featurekiln.models.factors import FactorModel
from featurekiln.models.word_vectors import WordModel, WordSettings
from featurekiln.operators import cell_search, matrices
from featurekiln.operators.frames import materialize, small_frame
from featurekiln.operators.matrices import VectorScaler
from featurekiln.operators.neighbours import search_neighbours
from featurekiln.plans import ratings, review_corpus, review_vectors, vectors
from featurekiln.session import MAX_GROUP_ROWS_CONF
from featurekiln.sources.runs import Run
from tests.comparison import assert_same_rows, load_table, load_embeddings
from tests.conftest import settings


def create_vector_df(spark, matrix):
    return small_frame(
        spark, enumerate(np.asarray(matrix, float).tolist()), "id int, x array<double>"
    )


def to_coordinate_entries(matrix):
    return [(i, j, float(value)) for (i, j), value in np.ndenumerate(matrix)]


def test_coordinate_matrix_algebra(either):
    a = np.arange(60.0).reshape(20, 3)
    b = np.array([[1.0, 0], [2, -1], [0.5, 3]])
    left, right = (
        matrices.to_coordinates(create_vector_df(either, matrix), "id", "x")
        for matrix in (a, b)
    )
    assert_same_rows(matrices.multiply(left, right), to_coordinate_entries(a @ b))
    assert_same_rows(
        matrices.multiply(matrices.transpose(left), left),
        matrices.gram(create_vector_df(either, a), "x", 3),
    )
    shifted_df = matrices.combine_along(
        left, "i", operator.add, matrices.sums_along(left, "i")
    )
    assert_same_rows(
        shifted_df, to_coordinate_entries(a + a.sum(axis=1, keepdims=True))
    )


def test_saved_scaler_restores_original_vectors(spark, odd_dir, output_dir):
    scaled_df = vectors.standardize_vectors(spark, odd_dir, output_dir).orderBy(
        "vec_id"
    )
    scaler = VectorScaler.load(Run.latest(spark, output_dir))
    restored_df = scaled_df.select(
        scaler.denormalize("overall"),
        scaler.denormalize("per_position", per_position=True),
    )
    for restored_vectors in zip(*restored_df.collect()):
        assert np.allclose(restored_vectors, load_embeddings(odd_dir)[1])


def test_principal_components_match_svd(spark, odd_dir):
    _, x = load_embeddings(odd_dir)
    centred = x - x.mean(axis=0)
    axes = np.array(
        [
            axis * np.sign(axis[np.abs(axis).argmax()])
            for axis in np.linalg.svd(centred)[2][:2]
        ]
    )
    projected = (
        vectors.project_onto_principal_components(spark, odd_dir)
        .toPandas()
        .sort_values("vec_id")
    )
    assert np.allclose(projected[["pc1", "pc2"]], centred @ axes.T, atol=1e-6)


def test_approximate_search_has_high_recall_with_duplicate_vectors(either, odd_dir):
    table, x = load_embeddings(odd_dir)
    ids = table.vec_id[x.any(axis=1)]
    x = x[x.any(axis=1)]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    cosines = pd.DataFrame(x @ x.T - 3 * np.eye(len(x)), ids, ids)
    neighbours = vectors.find_approximate_neighbours(
        either, odd_dir, recall=0.92
    ).toPandas()
    n_correct = 0
    for vec_id, group in neighbours.sort_values(
        ["cosine", "neighbour_id"], ascending=[False, True]
    ).groupby("vec_id"):
        assert (
            group.place.tolist() == list(range(1, len(group) + 1))
            and group.neighbour_id.is_unique
            and len(group) <= 10
        )
        assert np.allclose(group.cosine, cosines.loc[vec_id, group.neighbour_id])
        n_correct += (
            group.cosine >= cosines.loc[vec_id].nlargest(10).min() - 1e-9
        ).sum()
    assert n_correct / (10 * len(ids)) > 0.88


@pytest.mark.parametrize("n_rows", [0, 1, 2])
def test_neighbour_search_handles_empty_and_small_inputs(spark, n_rows):
    neighbours_df = search_neighbours(
        create_vector_df(spark, [[1, 0], [0, 2]][:n_rows]), "id", "x", 2
    ).neighbours
    assert_same_rows(
        neighbours_df,
        [(i, 1, j, 0.0) for i, j in itertools.permutations(range(n_rows), 2)],
    )


def test_same_topic_words_have_similar_vectors(spark):
    # Synthetic sentences, each sampling its words from one of four topics.
    rng = np.random.default_rng(0)
    sentences = list(
        enumerate(
            [f"{topic}{word}" for word in rng.integers(8, size=8)]
            for topic in "abcd" * 150
        )
    )
    corpus_df = small_frame(
        spark, [*sentences, (600, []), (601, ["rare"])], "id int, words array<string>"
    )
    embeddings = (
        WordModel.fit(
            corpus_df, ["id"], "words", WordSettings(16, min_count=5, passes=3)
        )
        .unit_vectors()
        .toPandas()
    )
    unit_vectors = np.stack(embeddings.vector)
    topics = embeddings.word.str[0].to_numpy()
    assert (
        len(embeddings) == 32
        and embeddings.occurrences.sum() == 4800
        and np.allclose(np.linalg.norm(unit_vectors, axis=1), 1)
    )
    assert (
        topics[(unit_vectors @ unit_vectors.T - 2 * np.eye(32)).argmax(axis=1)]
        == topics
    ).all()


def test_fraction_of_pairs_compared_decreases_with_input_size(spark):
    compared_fractions = []
    for n_rows in (1500, 12_000):
        rng = np.random.default_rng(n_rows)
        x = matrices.normalize_rows(rng.normal(size=(n_rows, 16)))
        search = search_neighbours(
            spark.createDataFrame(pa.table({"id": range(n_rows), "x": list(x)})),
            "id",
            "x",
            16,
        )
        neighbours = search.neighbours.where("id < 500").toPandas()
        tenth_best_cosine = np.sort(x[:500] @ x.T, axis=1)[:, -11]
        assert (
            neighbours.cosine >= tenth_best_cosine[neighbours.id] - 1e-9
        ).sum() > 0.9 * 5000
        compared_fractions.append(search.comparisons / n_rows)
    assert compared_fractions[1] < compared_fractions[0] / 3


@pytest.mark.parametrize("shelf_vectors", [10**5, 300])
def test_exact_search_prunes_most_pairs_of_clustered_vectors(
    spark, monkeypatch, shelf_vectors
):
    monkeypatch.setattr(cell_search, "SHELF_NUMBERS", 16 * shelf_vectors)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(40, 16))[rng.integers(40, size=2000)] + rng.normal(
        scale=0.2, size=(2000, 16)
    )
    x[:700:2] = x[0]
    cosines = matrices.normalize_rows(x) @ matrices.normalize_rows(x).T - 3 * np.eye(
        2000
    )
    nearest = np.argsort(-cosines.round(12), axis=1, kind="stable")[:, :5]
    expected = [
        (i, int(j), cosines[i, j], rank + 1) for (i, rank), j in np.ndenumerate(nearest)
    ]
    vectors_df = materialize(
        spark.createDataFrame(pa.table({"id": range(2000), "vector": list(x)}))
    )
    search = cell_search.all_nearest_neighbours(vectors_df, 16, 5)
    assert_same_rows(search.neighbours, expected)
    assert 5 / 2000 < search.compared_share < 0.15


@pytest.fixture(scope="module")
def learned(spark, large_dir, tmp_path_factory):
    """Train word vectors and return their output folder and the analogy scores indexed by word."""
    folder = str(tmp_path_factory.mktemp("vectors"))
    return (
        folder,
        review_vectors.train_and_score_analogy(spark, large_dir, folder)
        .toPandas()
        .set_index("word")
        .sort_index(),
    )


def test_cooccurring_words_have_above_average_similarity(spark, large_dir, learned):
    words = learned[1]
    train_df = review_corpus.read_reviews(spark, large_dir).where("dataset = 'train'")
    tokens = review_corpus.split_into_sentences(train_df).toPandas().words.explode()
    incidence = np.zeros((tokens.index.max() + 1, len(words) + 1), np.float32)
    incidence[tokens.index, words.index.get_indexer(tokens)] = 1
    cooccurrence = (incidence.T @ incidence)[:-1, :-1]
    jaccard = cooccurrence / (
        cooccurrence.diagonal() + cooccurrence.diagonal()[:, None] - cooccurrence
    ) - np.eye(len(words))
    cosines = np.stack(words.vector) @ np.stack(words.vector).T
    assert (
        words.occurrences.min() >= 40
        and words.occurrences.sum() == tokens.isin(words.index).sum()
    )
    assert (
        cosines[range(len(words)), jaccard.argmax(axis=1)].mean() > cosines.mean() + 0.1
    )


def test_similar_words_match_brute_force(spark, learned):
    folder, words = learned
    unit_vectors = matrices.normalize_rows(np.stack(words.vector).astype(float))
    cosines = pd.DataFrame(
        unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors)),
        words.index,
        words.index,
    )
    expected = [
        (word, rank, *neighbour)
        for word in cosines
        for rank, neighbour in enumerate(cosines[word].nlargest(5).items(), 1)
    ]
    assert_same_rows(review_vectors.find_nearest_words(spark, folder), expected)
    assert_same_rows(
        review_vectors.find_nearest_words(spark, folder, [words.index[0]]), expected[:5]
    )


def test_analogies_match_brute_force(spark, learned):
    folder, words = learned
    query_words = words.occurrences.nlargest(3).index
    unit_vectors, (a, b, c) = (
        np.stack(words.vector).astype(float),
        words.vector[query_words],
    )
    expected = {
        "similar": (unit_vectors @ a, query_words[:1]),
        "additive": (
            unit_vectors @ (a + b - c) / np.linalg.norm(a + b - c),
            query_words,
        ),
        "multiplicative": (
            (1 + unit_vectors @ a)
            * (1 + unit_vectors @ b)
            / 4
            / ((1 + unit_vectors @ c) / 2 + 1e-6),
            query_words,
        ),
    }
    for method, (values, excluded_words) in expected.items():
        scores = pd.Series(values, words.index).drop(excluded_words)
        assert words[f"{method}_score"].dropna().to_dict() == pytest.approx(
            scores.to_dict(), abs=1e-5
        )
        assert list(words[f"{method}_place"].dropna().sort_values().index) == list(
            scores.nlargest(10).index
        )
    with pytest.raises(ValueError, match="no vector: zzzz"):
        review_vectors.score_analogy(spark, folder, [query_words[0]], ["zzzz"])


def test_empty_vocabulary_returns_no_results(spark, small_dir):
    assert (
        review_vectors.train_and_score_analogy(
            spark, small_dir, min_count=10**6
        ).collect()
        == []
    )
    assert (
        review_vectors.train_and_find_similar_words(
            spark, small_dir, min_count=10**6
        ).collect()
        == []
    )


def test_factors_predict_held_out_ratings(spark, medium_dir, output_dir):
    scored = ratings.train_factor_model(spark, medium_dir, output_dir).toPandas()
    n = len(load_table(medium_dir, "movie_ratings").dropna().drop_duplicates())
    training = scored.query("split == 'train'")
    held_out = scored.query("split == 'valid'")
    assert (len(scored), len(held_out)) == (n, n // 5) and scored.prediction.between(
        0.5, 5
    ).all()
    predictions = held_out.prediction, training.rating.mean()
    model_rmse, baseline_rmse = (
        np.sqrt(((prediction - held_out.rating) ** 2).mean())
        for prediction in predictions
    )
    assert model_rmse < 0.62 * baseline_rmse
    assert (
        Run.latest(spark, output_dir).load("factors_users").count()
        == training.user_id.nunique()
    )


def test_factor_model_handles_skewed_large_and_unseen_ids(cramped):
    # Two synthetic user groups with opposite preferences; every movie's rating count far exceeds the per-task limit.
    id_offset = 2**62
    rows = [
        (id_offset + user, -id_offset - item, 5.0 if (user + item) % 2 else 1.0)
        for user in range(60)
        for item in range(6)
    ]
    train_df = materialize(
        small_frame(cramped, rows, "user bigint, item bigint, rating double")
    )
    query_df = train_df.unionByName(
        small_frame(cramped, [(0, 0, 3.0)], "user bigint, item bigint, rating double")
    )
    scored = FactorModel.fit(train_df, rank=2).predict(query_df).toPandas()
    assert len(scored) == 361 and np.allclose(
        scored.prediction, scored.rating, atol=0.3
    )


def test_splitting_hot_keys_does_not_change_predictions(spark, medium_dir):
    train_df = materialize(ratings.read_ratings(spark, medium_dir))

    def fit_and_predict(max_group_rows: int) -> np.ndarray:
        with settings(spark, {MAX_GROUP_ROWS_CONF: str(max_group_rows)}):
            return (
                FactorModel.fit(train_df, rank=8, sweeps=2)
                .predict(train_df)
                .orderBy("user", "item")
                .toPandas()
                .prediction
            )

    unsplit_predictions = fit_and_predict(100_000)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(least_squares, "RATINGS_PER_BLOCK", 1000)
        assert np.abs(fit_and_predict(50) - unsplit_predictions).max() < 1e-8


def test_factor_components_match_singular_vectors(spark, odd_dir, output_dir):
    movies = ratings.compute_factor_components(spark, odd_dir, output_dir).toPandas()
    factors = np.stack(movies.factors)
    singular_vectors = np.linalg.svd(factors - factors.mean(axis=1, keepdims=True))[0][
        :, :3
    ]
    assert np.allclose(
        np.abs(singular_vectors.T @ np.stack(movies.components)), np.eye(3), atol=1e-6
    )
    assert len(Run.latest(spark, output_dir).load_json("axis_ends")) == 40
