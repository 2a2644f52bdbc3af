"""Logistic regression models converge to the minimum of their objective and classify unseen rows."""

import re
import string
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from featurekiln.plans import vectors
from featurekiln.sources.runs import Run
from tests.comparison import load_embeddings


def token_counts(body: str | None) -> Counter:
    punctuation = re.escape(string.punctuation.replace("\\", "") + "“”¨«»®´·º½¾¿¡§£₤‘’")
    return Counter(
        re.sub(
            f"([{punctuation}])", r" \1 ", body.lower() if isinstance(body, str) else ""
        ).split()
    )


def exact_probabilities(
    reviews: pd.DataFrame, binarize: bool, inverse_reg: float
) -> pd.Series:
    """Compute reference probabilities with dense Newton steps in the span of the training rows, where the weights must lie."""
    is_train = ((reviews.dataset == "train") & (reviews.folder != "unsup")).to_numpy()
    x = pd.DataFrame(map(token_counts, reviews.body)).fillna(0).to_numpy()
    x = np.sign(x) if binarize else x
    x = np.column_stack([x @ np.linalg.qr(x[is_train].T).Q, np.ones(len(x))])
    signed_x = x[is_train] * np.where(reviews.folder[is_train] == "pos", 1, -1)[:, None]
    weights = np.zeros(x.shape[1])
    penalty = np.append(np.ones(x.shape[1] - 1), 0)
    for step in range(120):
        loss_weight = min(inverse_reg, 1.3**step / 100)
        error_probs = np.exp(-np.logaddexp(0, signed_x @ weights))
        gradient = penalty * weights - loss_weight * error_probs @ signed_x
        weights -= np.linalg.solve(
            loss_weight * signed_x.T * (error_probs * (1 - error_probs)) @ signed_x
            + np.diag(penalty),
            gradient,
        )
    assert np.linalg.norm(gradient) < 1e-4
    return pd.Series(np.exp(-np.logaddexp(0, -x @ weights)), reviews.review_id)


def test_softmax_probabilities_match_newton_reference(spark, odd_dir, output_dir):
    table, x = load_embeddings(odd_dir, labelled=True)
    n = len(table) * 4 // 5
    x = np.column_stack([(x - x[:n].mean()) / x[:n].std(), np.ones(len(x))])
    targets = pd.get_dummies(table.label[:n])
    k = targets.shape[1]
    weight_decay = np.append(np.full(64, 0.001), 1e-12)

    def predict_proba(weights):
        logits = x @ weights.T
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    weights = np.zeros((k, 65))
    for _ in range(40):
        p = predict_proba(weights)[:n]
        gradient = (p - targets.to_numpy()).T @ x[:n] / n + weights * weight_decay
        blocks = [
            [x[:n].T * (p[:, a] * ((a == b) - p[:, b])) @ x[:n] for b in range(k)]
            for a in range(k)
        ]
        hessian = np.block(blocks) / n + np.diag(np.tile(weight_decay, k))
        weights -= 0.5 * np.linalg.solve(hessian, gradient.ravel()).reshape(k, 65)

    scored = (
        vectors.train_softmax_classifier(spark, odd_dir, output_dir)
        .toPandas()
        .sort_values("vec_id")
    )
    assert scored.split.tolist() == ["train"] * n + ["valid"] * (len(table) - n)
    assert np.abs(np.stack(scored.probabilities) - predict_proba(weights)).max() < 0.005
    assert (
        scored.prediction.tolist()
        == targets.columns[np.stack(scored.probabilities).argmax(axis=1)].tolist()
    )
    assert len(Run.latest(spark, output_dir).load_json("scores")) == 2
