"""Word2vec gradient computation and scoring for one block of text within a task.

The model is continuous bag of words (CBOW) with negative sampling (Mikolov et al., 2013): a word's score at a position
is the dot product of its output vector with the mean input vector of the context words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from featurekiln.operators.parcels import scatter_add_rows

# Each group of consecutive positions shares its negative samples, so scoring them is a single matrix multiplication.
PLACES_PER_GROUP, RIVALS_PER_GROUP = 32, 16
POSITIONS_PER_BATCH = 16 * PLACES_PER_GROUP


class TokenSequence(NamedTuple):
    """Ordered tokens, each with its word index and the bounds of its context window within the sentence."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, words: np.ndarray, sentence_ids: np.ndarray, window: int
    ) -> TokenSequence:
        """Build the context windows. ``sentence_ids`` holds each token's sentence id and must be sorted ascending."""
        positions = np.arange(len(words))
        starts = np.maximum(
            np.searchsorted(sentence_ids, sentence_ids), positions - window
        )
        return cls(
            words,
            starts,
            np.minimum(
                np.searchsorted(sentence_ids, sentence_ids, "right"),
                positions + window + 1,
            ),
        )

    def stretches(self) -> Iterator[tuple[TokenSequence, slice]]:
        """Yield bounded batches, each as a subsequence that includes its context and a slice selecting its targets."""
        for start in range(0, len(self.words), POSITIONS_PER_BATCH):
            end = min(start + POSITIONS_PER_BATCH, len(self.words))
            low, high = self.starts[start], self.ends[end - 1]
            starts, ends = (
                bounds[low:high].clip(low, high) - low
                for bounds in (self.starts, self.ends)
            )
            yield TokenSequence(self.words[low:high], starts, ends), slice(
                start - low, end - low
            )

    def around(self, vectors: np.ndarray) -> np.ndarray:
        """Sum the vectors in each position's context window, excluding the position itself."""
        prefix_sums = np.zeros((len(vectors) + 1, vectors.shape[1]), vectors.dtype)
        np.cumsum(vectors, axis=0, out=prefix_sums[1:])
        return prefix_sums[self.ends] - prefix_sums[self.starts] - vectors

    def shares(self) -> np.ndarray:
        """Return each position's context weight, ``1 / context size``, or 0 if its context is empty."""
        sizes = self.ends - self.starts - 1
        return (sizes > 0) / np.maximum(sizes, 1)


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(scores / 2)) / 2


def compute_gradients(
    sequence: TokenSequence,
    negatives: np.ndarray,
    inputs: np.ndarray,
    outputs: np.ndarray,
    n_negatives: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative sampling log loss with respect to the input and output vectors.

    ``negatives`` has one row of samples per group of positions, with a combined weight of ``n_negatives`` positives.
    ``log(n_negatives)`` is subtracted from every score, so the vectors need no shared direction to encode that prior.
    """
    input_grad = np.zeros_like(inputs)
    output_grad = np.zeros_like(outputs)
    batch_starts = range(0, len(negatives), POSITIONS_PER_BATCH // PLACES_PER_GROUP)
    for (batch, targets), neg_words in zip(
        sequence.stretches(), np.split(negatives, batch_starts[1:])
    ):
        weights = batch.shares()[targets, None].astype(inputs.dtype)
        words = batch.words[targets]
        padded = np.zeros(
            (len(neg_words) * PLACES_PER_GROUP, inputs.shape[1]), inputs.dtype
        )
        contexts = np.multiply(
            batch.around(inputs[batch.words])[targets],
            weights,
            out=padded[: len(words)],
        )
        grouped = padded.reshape(len(neg_words), PLACES_PER_GROUP, -1)
        pos_vectors = outputs[words]
        neg_vectors = outputs[neg_words]

        pos_error = (
            _sigmoid(np.vecdot(contexts, pos_vectors) - math.log(n_negatives))[:, None]
            - 1
        )
        neg_error = _sigmoid(grouped @ neg_vectors.mT - math.log(n_negatives)) * (
            n_negatives / neg_words.shape[1]
        )
        scatter_add_rows(output_grad, words, pos_error * contexts)
        scatter_add_rows(output_grad, neg_words, neg_error.mT @ grouped)
        context_grad = np.zeros((len(batch.words), inputs.shape[1]), inputs.dtype)
        context_grad[targets] = (
            pos_error * pos_vectors
            + (neg_error @ neg_vectors).reshape(padded.shape)[: len(words)]
        ) * weights
        scatter_add_rows(input_grad, batch.words, batch.around(context_grad))
    return input_grad, output_grad


def score_against_negatives(
    sequence: TokenSequence,
    inputs: np.ndarray,
    outputs: np.ndarray,
    negatives: np.ndarray,
    weights: np.ndarray,
) -> tuple[int, float]:
    """Return the number of tokens with a context and the total weight of negatives they outscore; ties count half."""
    n_tokens, wins = 0, 0.0
    for batch, targets in sequence.stretches():
        has_context = batch.shares()[targets] > 0
        contexts = batch.around(inputs[batch.words])[targets][has_context]
        words = batch.words[targets][has_context]
        margins = (
            np.vecdot(contexts, outputs[words])[:, None]
            - contexts @ outputs[negatives].T
        )
        margins[words[:, None] == negatives] = 0
        n_tokens = n_tokens + len(words)
        wins = wins + float((np.sign(margins) + 1).sum(axis=0) @ weights) / 2
    return n_tokens, wins
