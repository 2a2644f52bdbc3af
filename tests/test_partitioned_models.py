"""Check models with partitioned weight tables: gradients against finite differences, and fits against NumPy."""

from contextlib import ExitStack

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from featurekiln.functions.hashing import random_vectors
from featurekiln.models import least_squares, word_contexts, word_vectors
from featurekiln.models.factors import Biases
from featurekiln.models.least_squares import (
    DotProductLoss,
    AlsHalfStep,
    run_als,
    normal_equations,
)
from featurekiln.models.squashed_factors import SigmoidFactorModel, SigmoidLoss
from featurekiln.models.word_contexts import TokenSequence
from featurekiln.models.word_vectors import WordModel, WordSettings
from featurekiln.operators.frames import materialize, small_frame
from featurekiln.operators.parcels import pack, to_records, settle, unpack
from featurekiln.plans import ratings, review_corpus, review_vectors
from featurekiln.session import MAX_GROUP_ROWS_CONF
from featurekiln.sources.runs import Run
from tests.comparison import assert_same_rows, load_table, get_physical_plan
from tests.conftest import settings
from tests.odd_tables import write_modified_table


def compute_numerical_gradient(loss_fn, weights: np.ndarray) -> np.ndarray:
    steps = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    return np.reshape(
        [(loss_fn(weights + step) - loss_fn(weights - step)) / 2e-6 for step in steps],
        weights.shape,
    )


def test_pack_routes_every_record_to_its_address():
    records = to_records(
        id=np.arange(9000), vector=np.random.default_rng(0).random((9000, 5))
    )
    parcels = pa.Table.from_batches(
        [
            pack(records["id"] % 3, records),
            pack(1, records[:7], kind=5),
            pack(1, records[:0]),
        ]
    )
    received = parcels.filter(parcels["address"].to_numpy() == 1)
    assert (
        len(received) > 2 and (unpack(received, records.dtype) == records[1::3]).all()
    )
    assert (unpack(received, records.dtype, 5) == records[:7]).all()


def test_rows_stay_cached_when_identical_dataframe_is_unpersisted(spark):
    df = spark.range(6).selectExpr("int(id % 2) AS address")
    with settle(df, 2) as cached:
        with settle(df, 2):
            pass
        assert "InMemoryTableScan" in get_physical_plan(cached.rows.select("*"))


def get_context_indices(sentence_ids: np.ndarray, window: int) -> list[list[int]]:
    spans = (
        range(max(pos - window, 0), min(pos + window + 1, len(sentence_ids)))
        for pos in range(len(sentence_ids))
    )
    return [
        [i for i in span if i != pos and sentence_ids[i] == sentence_ids[pos]]
        for pos, span in enumerate(spans)
    ]


def test_cbow_gradient_matches_numerical_gradient_of_per_token_loss():
    rng = np.random.default_rng(0)
    sentence_ids = np.repeat(np.arange(6), [1, 2, 500, 1, 90, 7])
    words = rng.integers(4, size=601)
    negatives = rng.integers(4, size=(19, 3))
    context_counts = np.array(
        [
            np.bincount(words[idx], minlength=4)
            for idx in get_context_indices(sentence_ids, 10)
        ]
    )

    def compute_loss(vectors: np.ndarray) -> float:
        total = 0.0
        for pos in np.flatnonzero(context_counts.any(axis=1)):
            scores = vectors[1] @ (
                context_counts[pos] @ vectors[0] / context_counts[pos].sum()
            ) - np.log(5)
            total += (
                np.logaddexp(0, -scores[words[pos]])
                + 5 * np.logaddexp(0, scores[negatives[pos // 32]]).mean()
            )
        return total

    vectors = rng.normal(size=(2, 4, 2))
    actual = word_contexts.compute_gradients(
        TokenSequence.of(words, sentence_ids, 10), negatives, *vectors, 5
    )
    assert np.array(actual) == pytest.approx(
        compute_numerical_gradient(compute_loss, vectors), abs=1e-4
    )


def reference_win_rate(words: pd.DataFrame, sentences: pd.Series) -> tuple[int, float]:
    tokens = sentences.explode()
    tokens = tokens[tokens.isin(words.index)]
    word_ids = words.index.get_indexer(tokens)
    input_vectors = np.stack(words.input_vector)
    output_vectors = np.stack(words.output_vector)
    unigram_probs = (words.occurrences / words.occurrences.sum()).to_numpy()
    win_rates = []
    for word_id, context_indices in zip(
        word_ids, get_context_indices(tokens.index.to_numpy(), 10)
    ):
        if context_indices:
            scores = output_vectors @ input_vectors[word_ids[context_indices]].mean(
                axis=0
            )
            win_rates.append(
                unigram_probs @ (np.sign(scores[word_id] - scores) + 1) / 2
            )
    return len(win_rates), np.mean(win_rates)


def test_word_model_trains_across_multiple_blocks_and_shards(spark, monkeypatch):
    monkeypatch.setattr(word_vectors, "PLACES_PER_BLOCK", 1500)
    monkeypatch.setattr(word_vectors, "WORDS_PER_SHARD", 12)
    # Synthetic sentences on four topics, with one word accounting for a third of all tokens.
    rng = np.random.default_rng(0)
    sentences = [
        [f"{topic}{word}" if word < 8 else "the" for word in rng.integers(12, size=9)]
        for topic in "abcd" * 150
    ]
    sentences += [[], ["a1"], ["rare", "a1", None], None]
    corpus_df = small_frame(spark, enumerate(sentences), "id int, words array<string>")
    model = WordModel.fit(
        corpus_df, ["id"], "words", WordSettings(16, 5, passes=3, steps_per_pass=2)
    )
    assert {
        row.word[0]
        for row in model.likeliest_words(["b1", "the", "b2", "unknown"], k=5).collect()
    } == {"b"}
    n_tokens, win_rate = reference_win_rate(
        model.words.toPandas().set_index("word"), pd.Series(sentences)
    )
    assert win_rate > 0.65
    assert tuple(model.contest(corpus_df, ["id"], "words").first()) == pytest.approx(
        (n_tokens, win_rate), 1e-4
    )
    with pytest.raises(ValueError, match="None of these"):
        model.likeliest_words(["unknown"])


def test_cbow_model_predicts_words_in_unseen_reviews(spark, large_dir, output_dir):
    words = (
        review_vectors.train_cbow_model(spark, large_dir, output_dir)
        .toPandas()
        .set_index("word")
    )
    test_df = review_corpus.read_reviews(spark, large_dir).where(
        "dataset = 'test' AND review_id % 16 = 0"
    )
    _, win_rate = reference_win_rate(
        words, review_corpus.split_into_sentences(test_df).toPandas().words
    )
    (metrics,) = Run.latest(spark, output_dir).load_json("contest")
    assert win_rate > 0.64 and metrics["win_rate"] == pytest.approx(win_rate, abs=0.02)
    scores = pd.Series(
        np.stack(words.output_vector) @ words.input_vector.iloc[:2].mean(), words.index
    )
    top_df = review_vectors.predict_word_from_context(
        spark, output_dir, [word.upper() for word in words.index[:2]], k=3
    )
    assert [row.word for row in top_df.orderBy("place").collect()] == list(
        scores.nlargest(3).index
    )


def test_empty_vocabulary_reports_null_win_rate(spark, small_dir, output_dir):
    assert (
        review_vectors.train_cbow_model(
            spark, small_dir, output_dir, min_count=10**6
        ).count()
        == 0
    )
    assert Run.latest(spark, output_dir).load_json("contest") == [
        {"n_places": 0, "win_rate": None}
    ]


@pytest.fixture(scope="module")
def rated(spark):
    """Return synthetic ratings as pandas and Spark DataFrames, with a third of the rows on one hot item."""
    rng = np.random.default_rng(0)
    pairs = {
        (user, item)
        for user in range(150)
        for item in (0, *rng.integers(1, 20, size=2))
    }
    ratings_pdf = pd.DataFrame(sorted(pairs), columns=["user", "item"]).assign(
        rating=rng.uniform(size=len(pairs))
    )
    counts = {
        f"{side}_ratings": ratings_pdf.groupby(side).rating.transform("size")
        for side in ("user", "item")
    }
    return ratings_pdf, materialize(spark.createDataFrame(ratings_pdf.assign(**counts)))


def test_als_matches_per_id_numpy_solution(spark, rated, monkeypatch):
    ratings_pdf, ratings_df = rated
    vectors = {
        "user": np.zeros((150, 3)),
        "item": random_vectors(7, np.arange(20), 3, 3**-0.5),
    }
    for side, fixed_side in [("user", "item"), ("item", "user")] * 2:
        for key, group in ratings_pdf.groupby(side):
            fixed = vectors[fixed_side][group[fixed_side]]
            vectors[side][key] = np.linalg.solve(
                fixed.T @ fixed + 0.1 * len(group) * np.eye(3), fixed.T @ group.rating
            )
    monkeypatch.setattr(least_squares, "RATINGS_PER_BLOCK", 150)
    with settings(spark, {MAX_GROUP_ROWS_CONF: "40"}):
        for side, actual_df in run_als(
            ratings_df, len(ratings_pdf), DotProductLoss(3, 0.1), 2, 7
        ).items():
            assert np.stack(
                actual_df.toPandas().sort_values(side).vector
            ) == pytest.approx(vectors[side], abs=1e-10)


def test_als_half_step_shuffles_vectors_but_not_ratings(rated):
    with ExitStack() as stack:
        half_step = AlsHalfStep(
            rated[1], "user", "item", 10**5, DotProductLoss(3, 0.1), stack
        )
        vectors_df = materialize(half_step.start(0))
        lines = get_physical_plan(
            half_step.solutions(vectors_df, vectors_df)
        ).splitlines()
    left_inputs = [
        next_line
        for line, next_line in zip(lines, lines[1:])
        if "FlatMapCoGroupsInArrow" in line
    ]
    assert len(left_inputs) == 2 and all(
        "InMemoryTableScan" in line for line in left_inputs
    )


def test_sigmoid_normal_equations_match_regularized_loss_gradient():
    rng = np.random.default_rng(0)
    loss = SigmoidLoss(3, 0.2)
    weights = rng.normal(size=4)
    fixed_vectors = rng.normal(size=(9, 4))
    targets = rng.uniform(size=9)

    def compute_loss(vector: np.ndarray) -> float:
        predicted = 1 / (
            1
            + np.exp(
                -(fixed_vectors[:, :3] @ vector[:3] + fixed_vectors[:, 3] + vector[3])
            )
        )
        return (
            ((predicted - targets) ** 2).sum()
            + 0.2 * 3 * vector[:3] @ vector[:3]
            + 0.1 * vector[3] ** 2
        )

    ((_, sums),) = normal_equations(
        np.zeros(9),
        loss.linear_system(np.tile(weights, (9, 1)), fixed_vectors, targets),
    )
    equations = sums[0, :-1].reshape(4, 5)
    gradient = 2 * (
        equations[:, :4] @ weights
        - equations[:, 4]
        + loss.ridge(sums[:, -1:])[0] * weights
    )
    assert gradient == pytest.approx(
        compute_numerical_gradient(compute_loss, weights), abs=1e-7
    )
    assert compute_loss(loss.solve(np.zeros(1, int), sums)["vector"][0]) < compute_loss(
        weights
    )


def test_splitting_hot_item_does_not_change_joint_model(spark, rated, monkeypatch):
    def fit_and_predict():
        pairs_df = rated[1].select("user", "item", "rating")
        return (
            SigmoidFactorModel.fit(pairs_df, 0.0, 1.0, rank=3, sweeps=2)
            .predict(pairs_df)
            .toArrow()
        )

    expected = fit_and_predict()
    monkeypatch.setattr(least_squares, "RATINGS_PER_BLOCK", 150)
    with settings(spark, {MAX_GROUP_ROWS_CONF: "40"}):
        assert_same_rows(fit_and_predict(), expected)


def test_joint_model_outperforms_bias_only_baseline(spark, medium_dir, output_dir):
    model = ratings.train_joint_model(spark, medium_dir, output_dir).toPandas()
    users, movies = (
        model[model.side == side].set_index("id") for side in ("user", "movie")
    )
    observed = load_table(medium_dir, "movie_ratings").dropna().drop_duplicates()
    held_out = np.array(
        [
            movie in users.held_out[user]
            for user, movie in zip(observed.user_id, observed.movie_id)
        ]
    )
    assert (
        held_out.sum() == len(observed) // 5
        and movies.n_ratings.to_dict() == observed.movie_id.value_counts().to_dict()
    )
    user = users.loc[observed.user_id]
    movie = movies.loc[observed.movie_id]
    scores = (
        np.vecdot(np.stack(user.factors), np.stack(movie.factors))
        + user.bias.to_numpy()
        + movie.bias.to_numpy()
    )

    train_pdf = (
        observed[~held_out]
        .astype({"rating": float})
        .set_axis(["user", "item", "rating", "time"], axis=1)
    )
    biases = Biases.fit(materialize(spark.createDataFrame(train_pdf)), sweeps=3)
    user_biases, movie_biases = (
        dict(df.drop("n_ratings").collect()) for df in (biases.users, biases.items)
    )
    baseline = (
        biases.mean
        + observed.user_id.map(user_biases).fillna(0)
        + observed.movie_id.map(movie_biases).fillna(0)
    )
    preds = 0.5 + 4.5 / (1 + np.exp(-scores)), baseline, biases.mean
    joint_rmse, bias_rmse, mean_rmse = (
        np.sqrt(((pred - observed.rating)[held_out] ** 2).mean()) for pred in preds
    )
    assert joint_rmse < 0.95 * bias_rmse and joint_rmse < 0.6 * mean_rmse
    reported_rmse = {
        row["split"]: row["rmse"]
        for row in Run.latest(spark, output_dir).load_json("scores")
    }
    assert reported_rmse["valid"] == pytest.approx(joint_rmse)
    assert (
        ratings.predict_ratings(spark, medium_dir, output_dir)
        .toPandas()
        .prediction.between(0.5, 5)
        .all()
    )


@pytest.mark.parametrize("n_rows", [0, 5])
def test_cold_start_ids_have_zero_bias_and_factors(spark, small_dir, tmp_path, n_rows):
    def make_disjoint_pairs(rows: list[dict]) -> list[dict]:
        return [
            rows[0] | {"user_id": 2**62 + key, "movie_id": -key, "rating": 3.0}
            for key in range(n_rows)
        ]

    model = ratings.train_joint_model(
        spark,
        write_modified_table(small_dir, tmp_path, "movie_ratings", make_disjoint_pairs),
    ).collect()
    assert len(model) == 2 * n_rows
    assert [(row.bias, row.factors) for row in model if row.held_out] == [
        (0.0, [0.0] * 50)
    ] * (n_rows // 5)
