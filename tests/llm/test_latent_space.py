"""Tests for term extraction, passage vectors and fitting the latent space on all passages."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from featurekiln.llm.decontamination import _fit_latent_space
from featurekiln.llm.latent_space import (
    FREQUENCY_BUCKETS,
    STRIDE,
    Passages,
    Terms,
    Vocabulary,
)
from tests.llm.samples import documents, generate_words


def test_latent_space_is_fitted_on_all_items_and_documents(spark):
    texts = [" ".join(generate_words(seed, 40, 30)) for seed in range(720)]
    items_df = documents(spark, texts[:20])
    docs_df = documents(spark, [*texts[20:], None, ""])
    # Pass an item byte count large enough to give the documents full weight.
    vocabulary, embedding = _fit_latent_space(docs_df, items_df, 10**9, 8)
    passages = Passages(Terms.of(pa.array(texts)), vocabulary)
    vectors = passages.times(embedding) / passages.length[:, None]
    assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-3)


def test_unicode_regex_runs_only_on_non_ascii_words(monkeypatch):
    regex_inputs = []
    original_replace = pc.replace_substring_regex

    def record_regex_inputs(words, *args):
        regex_inputs.extend(words.to_pylist())
        return original_replace(words, *args)

    monkeypatch.setattr(pc, "replace_substring_regex", record_regex_inputs)
    # Synthetic texts with a control character and punctuation inside words.
    terms = Terms.of(
        pa.array(["left out", "The cat's 2nd_LIFE.", "", "— !", "“THE” Été—cat\x00s"])[
            1:
        ]
    )
    expected = [["the", "cat", "s", "2nd", "life"], [], [], ["the", "été", "cat", "s"]]
    assert [hashes.tolist() for hashes in terms.per_text()] == [
        list(map(xxh3_64_intdigest, words)) for words in expected
    ]
    assert terms.codes[5] == terms.codes[0] and regex_inputs == [
        "—",
        "“the”",
        "été—cat",
    ]


def test_matrix_product_counts_each_vocabulary_term_once_per_stride():
    texts = [" ".join(generate_words(size, size, 30)) for size in (70, 0, 3, 32)]
    terms = Terms.of(pa.array([*texts, "unknown"]))
    vocabulary = Vocabulary(terms.hashes[:12], np.ones(FREQUENCY_BUCKETS, np.float32))
    passages = Passages(terms, vocabulary)
    matrix = np.eye(vocabulary.size + 1) * vocabulary.weights()
    for i, (text_index, offset) in enumerate(zip(passages.text, passages.offset)):
        stride_terms = [
            np.unique(terms.per_text()[text_index][start : start + STRIDE])
            for start in (offset, offset + STRIDE)
        ]
        expected = matrix[
            vocabulary.dimensions[np.concatenate(stride_terms) % FREQUENCY_BUCKETS]
        ].sum(axis=0)
        assert (passages.times(matrix)[i] == expected).all()
        assert (passages.times(matrix, slice(i, i + 1)) == expected).all()
