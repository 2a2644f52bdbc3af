"""TF-IDF passage vectors and their distributed randomized SVD (Halko, Martinsson and Tropp, 2011)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.llm import batches
from featurekiln.llm.batches import (
    sizes_to_offsets,
    list_sums,
    parent_indices,
    concat_ranges,
    share,
    iter_slices,
)
from featurekiln.llm.corpus import sanitize_text
from featurekiln.operators.matrices import from_matrix
from featurekiln.operators.parcels import run_starts

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
FREQUENCY_BUCKETS = 2**18
MAX_DIMENSIONS = 2**14
OVERSAMPLING = 10
POWER_ITERATIONS = 1
FITTING_SLICE_BYTES = 2**17
# Each distinct word of a slice is hashed once, so larger slices cost less per word.
TERM_SLICE_BYTES = 2**22
PASSAGES_PER_PRODUCT, PRODUCTS_PER_STACK = 128, 16
# Lowercases ASCII letters and maps non-alphanumeric ASCII to spaces. Multi-byte characters are left unchanged.
ASCII_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


class Terms(NamedTuple):
    """Lowercased alphanumeric tokens for a batch of texts, dictionary-encoded as indices into an array of hashes."""

    codes: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Terms:
        """Tokenize and hash texts. ASCII is normalized bytewise; only distinct non-ASCII words need Unicode lookups."""
        data, offsets = batches.flatten_bytes(texts)
        normalized = batches.unflatten_bytes(
            np.frombuffer(
                data.tobytes().translate(ASCII_NORMALIZATION_TABLE), np.uint8
            ),
            offsets,
        )
        words = batches.split_words(normalized.view(pa.large_string()))
        is_ascii = pc.string_is_ascii(words.vocabulary).to_numpy(zero_copy_only=False)
        lowercased = pc.utf8_lower(words.vocabulary.filter(~is_ascii))
        unicode_words = batches.split_words(
            pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", " ")
        )

        sizes = np.ones(len(is_ascii), np.int64)
        sizes[~is_ascii] = unicode_words.sizes
        hashes = np.empty(sizes.sum(), np.uint64)
        ascii_mask = np.repeat(is_ascii, sizes)
        hashes[ascii_mask] = batches.hash_strings(words.vocabulary.filter(is_ascii))
        hashes[~ascii_mask] = batches.hash_strings(unicode_words.vocabulary)[
            unicode_words.codes
        ]
        terms = pa.array(hashes).dictionary_encode()
        n_terms = sizes.take(words.codes)
        codes = terms.indices.to_numpy().take(
            concat_ranges(sizes_to_offsets(sizes).take(words.codes), n_terms)
        )
        return cls(codes, list_sums(n_terms, words.sizes), terms.dictionary.to_numpy())

    def per_text(self) -> list[np.ndarray]:
        return np.split(self.hashes[self.codes], sizes_to_offsets(self.sizes)[1:-1])

    def buckets(self) -> np.ndarray:
        return (self.hashes % FREQUENCY_BUCKETS).astype(np.int64)


def inverse_document_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Compute the smoothed IDF of each term hash bucket over all documents."""
    frequencies = document_frequencies(docs, text)
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def document_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Return the document frequency of each hash bucket, followed by the total document count."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENCY_BUCKETS + 1, np.int64)
        for batch in record_batches:
            for rows in iter_slices(batch["text"], TERM_SLICE_BYTES):
                terms = Terms.of(batch["text"][rows])
                key_dtype = np.min_scalar_type(len(terms.sizes) * FREQUENCY_BUCKETS)
                pair_keys = np.repeat(
                    np.arange(len(terms.sizes), dtype=key_dtype) * FREQUENCY_BUCKETS,
                    terms.sizes,
                )
                pair_keys += terms.buckets().astype(key_dtype).take(terms.codes)
                pair_keys.sort()
                buckets = pair_keys.take(run_starts(pair_keys)) & FREQUENCY_BUCKETS - 1
                counts += np.bincount(buckets.astype(np.int64), minlength=len(counts))
            counts[-1] += len(batch)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_df = docs.select(sanitize_text(text).alias("text")).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(FREQUENCY_BUCKETS + 1)
    frequencies[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return frequencies


class Vocabulary:
    """Maps the hash buckets of the given terms to ``size`` dimensions, plus one index for out-of-vocabulary terms.

    If there are more buckets than dimensions, the buckets of the rarest terms share dimensions.
    """

    def __init__(self, hashes: np.ndarray, idf: np.ndarray):
        buckets = np.unique(hashes % FREQUENCY_BUCKETS)
        buckets_by_idf = buckets[np.argsort(idf[buckets], kind="stable")]
        indices = np.arange(len(buckets))
        half = MAX_DIMENSIONS // 2
        self.idf = idf
        self.size = min(len(buckets), MAX_DIMENSIONS)
        self.dimensions = np.full(FREQUENCY_BUCKETS, self.size, np.int32)
        self.dimensions[buckets_by_idf] = np.where(
            indices < half, indices, half + indices % half
        )
        self._weights = np.append(idf[buckets_by_idf[: self.size]], np.float32(0))

    def weights(self) -> np.ndarray:
        return self._weights[:, None]


class Passages:
    """Full texts split into sliding windows (passages) of 32 terms with 50% overlap.

    Texts are stored in chunks of 16 terms, and each passage spans two chunks. Terms are deduplicated within a chunk
    to dampen repetition. Out-of-vocabulary terms contribute only to a passage's norm (``length``).
    """

    def __init__(self, terms: Terms, vocabulary: Vocabulary):
        n_chunks = np.where(
            terms.sizes > 0, np.maximum(-(-terms.sizes // STRIDE), 2), 0
        )
        chunk_offsets = sizes_to_offsets(n_chunks)
        n_passages = np.maximum(n_chunks - 1, 0)
        self.text = parent_indices(n_passages)
        self.offset = concat_ranges(0, n_passages) * STRIDE
        self._strip = concat_ranges(chunk_offsets[:-1], n_passages)

        pad_code = len(terms.hashes)
        chunks = np.full((chunk_offsets[-1], STRIDE), pad_code, np.int32)
        run_lengths = np.column_stack(
            [terms.sizes, n_chunks * STRIDE - terms.sizes]
        ).ravel()
        chunks.ravel()[
            np.repeat(np.tile([True, False], len(n_chunks)), run_lengths)
        ] = terms.codes
        chunks.sort(axis=1)
        chunks[:, 1:][chunks[:, 1:] == chunks[:, :-1]] = pad_code
        dimensions = np.append(
            vocabulary.dimensions[terms.buckets()], vocabulary.size
        ).take(chunks)
        is_known = dimensions < vocabulary.size
        # Move in-vocabulary terms to the front of each chunk so that matrix products can skip the padding.
        self._n_known = is_known.sum(axis=1)
        self._dimensions = np.full_like(dimensions, vocabulary.size)
        self._dimensions[np.arange(STRIDE) < self._n_known[:, None]] = (
            dimensions.compress(is_known.ravel())
        )
        squared_norms = (
            np.append(vocabulary.idf[terms.buckets()] ** 2, np.float32(0))
            .take(chunks)
            .sum(axis=1)
        )
        self.length = np.sqrt(
            squared_norms[self._strip] + squared_norms[self._strip + 1]
        )

    def __len__(self) -> int:
        return len(self.text)

    def times(self, matrix: np.ndarray, rows: slice = slice(None)) -> np.ndarray:
        """Multiply the term counts of the selected passages by ``matrix``, which has one row per dimension."""
        chunk_ids = self._strip[rows]
        n_known = self._n_known[chunk_ids[0] : chunk_ids[-1] + 2]
        order = np.argsort(-n_known)
        sums = np.zeros((len(n_known), matrix.shape[1]), matrix.dtype)
        row_counts = np.bincount(n_known)[:0:-1].cumsum()
        for column, n_rows in zip(
            self._dimensions[chunk_ids[0] + order].T, row_counts[::-1].tolist()
        ):
            active_sums = sums[:n_rows]
            active_sums += matrix.take(column[:n_rows], axis=0)
        inverse_order = np.argsort(order)
        product = sums.take(inverse_order[chunk_ids - chunk_ids[0]], axis=0)
        product += sums.take(inverse_order[chunk_ids - chunk_ids[0] + 1], axis=0)
        return product

    def add_transposed(self, matrix: np.ndarray, total: np.ndarray) -> None:
        """Multiply the transposed term counts by ``matrix`` (one row per passage) and add the result to ``total``."""
        chunk_sums = np.zeros((len(self._dimensions), matrix.shape[1]), matrix.dtype)
        chunk_sums[self._strip] += matrix
        chunk_sums[self._strip + 1] += matrix
        chunk_ids, positions = np.nonzero(self._dimensions < len(total) - 1)
        dimensions = self._dimensions[chunk_ids, positions]
        for column, values in enumerate(chunk_sums.T.copy()):
            total[:, column] += np.bincount(dimensions, values[chunk_ids], len(total))


def _multiply_gram(
    texts: DataFrame, vocabulary: Vocabulary, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where the rows of ``A`` are the weighted unit TF-IDF vectors of all passages."""
    broadcast = share(texts.sparkSession, (vocabulary, basis.astype(np.float32)))

    def multiply_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_vocabulary, local_basis = broadcast.value
        weighted_basis = local_vocabulary.weights() * local_basis
        total = np.zeros(local_basis.shape)
        for batch in record_batches:
            for rows in iter_slices(batch["text"], FITTING_SLICE_BYTES):
                if passages := Passages(
                    Terms.of(batch["text"][rows]), local_vocabulary
                ):
                    scales = (
                        batch["weight"][rows].to_numpy()[passages.text]
                        / passages.length**2
                    )
                    passages.add_transposed(
                        passages.times(weighted_basis) * scales[:, None], total
                    )
        nonzero_dims = np.flatnonzero(total.any(axis=1))
        rows = pa.array(
            list((local_vocabulary.weights() * total)[nonzero_dims]),
            pa.list_(pa.float64()),
        )
        yield pa.record_batch({"dimension": nonzero_dims, "row": rows})

    try:
        return _sum_partial_matrices(texts, multiply_partition, basis.shape)
    finally:
        broadcast.destroy()


def _project_gram(
    texts: DataFrame, vocabulary: Vocabulary, basis: np.ndarray
) -> np.ndarray:
    """Compute ``basis.T @ A.T @ A @ basis`` (see ``_multiply_gram``). Each task emits one rank-by-rank matrix."""
    broadcast = share(texts.sparkSession, (vocabulary, basis.astype(np.float32)))
    shape = (basis.shape[1],) * 2

    def project_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_vocabulary, local_basis = broadcast.value
        weighted_basis = local_vocabulary.weights() * local_basis
        total = np.zeros(shape)
        buffer = np.empty(
            (PRODUCTS_PER_STACK * PASSAGES_PER_PRODUCT, shape[1]), np.float32
        )
        for batch in record_batches:
            for rows in iter_slices(batch["text"], TERM_SLICE_BYTES):
                passages = Passages(Terms.of(batch["text"][rows]), local_vocabulary)
                scales = (
                    np.sqrt(batch["weight"][rows].to_numpy())[passages.text]
                    / passages.length
                ).astype(np.float32)
                for starts in batched(
                    range(0, len(passages), PASSAGES_PER_PRODUCT), PRODUCTS_PER_STACK
                ):
                    vectors = buffer[: len(passages) - starts[0]]
                    for span in (
                        slice(start, start + PASSAGES_PER_PRODUCT) for start in starts
                    ):
                        out_view = vectors[
                            span.start - starts[0] : span.stop - starts[0]
                        ]
                        np.multiply(
                            passages.times(weighted_basis, span),
                            scales[span, None],
                            out=out_view,
                        )
                    total += vectors.T @ vectors
        yield pa.record_batch(
            {"dimension": np.arange(len(total)), "row": from_matrix(total)}
        )

    try:
        return _sum_partial_matrices(texts, project_partition, shape)
    finally:
        broadcast.destroy()


def _sum_partial_matrices(
    texts: DataFrame, partition_func: Callable, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the per-partition matrices that ``partition_func`` emits as ``(dimension, row)`` records."""
    sums = (
        texts.select(sanitize_text("text").alias("text"), "weight")
        .mapInArrow(partition_func, "dimension bigint, row array<double>")
        .groupBy("dimension")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("row"))).alias("row"))
        .toArrow()
    )
    product = np.zeros(shape)
    product[sums["dimension"].to_numpy()] = (
        pc.list_flatten(sums["row"]).to_numpy().reshape(-1, shape[1])
    )
    return product


def truncated_svd(
    texts: DataFrame, vocabulary: Vocabulary, rank: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors of the passages in a ``(text, weight)`` DataFrame.

    Passages stay on the executors. Only vocabulary-by-rank matrices are broadcast and collected.
    """
    n_dimensions = vocabulary.size + 1
    sketch = np.random.default_rng(seed).standard_normal(
        (n_dimensions, min(rank + OVERSAMPLING, n_dimensions))
    )
    for _ in range(POWER_ITERATIONS + 2):
        basis = np.linalg.qr(sketch).Q
        sketch = _multiply_gram(texts, vocabulary, basis)
    eigvals, eigvecs = np.linalg.eigh(basis.T @ sketch)
    return np.sqrt(eigvals[::-1][:rank].clip(0)), (
        basis @ eigvecs[:, ::-1][:, :rank]
    ).astype(np.float32)


def fit_latent_embedding(
    query_df: DataFrame, corpus_df: DataFrame, vocabulary: Vocabulary, rank: int
) -> np.ndarray:
    """Fit the matrix that projects term counts into the latent space, given two ``(text, weight)`` DataFrames.

    The top singular vectors of the ``query_df`` passages span the space. Its axes and singular values are computed from
    all passages of both DataFrames projected into that space, which takes a single pass over ``corpus_df``.

    Components are divided by their singular values, as in Deerwester et al. (1990). Otherwise the few that represent
    common words would make all passages in a language look similar. Singular values are clipped to at least 1, since a
    smaller value is less than a single passage contributes and would only amplify noise.
    """
    singular_values, basis = truncated_svd(query_df, vocabulary, rank)
    eigvals, eigvecs = np.linalg.eigh(
        np.diag(singular_values**2) + _project_gram(corpus_df, vocabulary, basis)
    )
    return (
        vocabulary.weights() * (basis @ eigvecs) / np.sqrt(eigvals.clip(min=1))
    ).astype(np.float32)
