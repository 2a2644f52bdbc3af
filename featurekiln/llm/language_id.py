"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists n-grams in descending order of frequency. Each document is assigned the language whose profile has the
smallest out-of-place distance to the document's own profile.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from featurekiln.llm.batches import (
    as_objects,
    sizes_to_offsets,
    find_sorted,
    per_text,
    share,
    iter_slices,
    to_struct_array,
)
from featurekiln.llm.corpus import sanitize_text, with_struct_fields
from featurekiln.operators.ordering import top_per_group

UNDETERMINED = "und"
WORD_BOUNDARY = ord(" ")
# Three code points of this width fit into one 64-bit integer, so n-grams need no hashing.
CODE_POINT_BITS = 21
MAX_PROFILE_ENTRIES = 1_000_000
# Counting uses about 100 bytes per character, so process text in chunks of roughly this length to bound memory.
PIECE_LENGTH = 2**18

NgramCounts = tuple[np.ndarray, np.ndarray]


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else WORD_BOUNDARY
    )


def _normalize_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and a letter mask. Anything but a letter or mark becomes a word boundary."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    unique_codes = np.flatnonzero(np.bincount(code_points))
    normalized = np.zeros(unique_codes[-1] + 1, np.int64)
    is_letter = np.zeros(unique_codes[-1] + 1, bool)
    normalized[unique_codes] = [_normalize_char(chr(code)) for code in unique_codes]
    is_letter[unique_codes] = [chr(code).isalpha() for code in unique_codes]
    return normalized[code_points], is_letter[code_points]


def _letters(texts: list[str]) -> list[np.ndarray]:
    """Normalize each text and pad both ends with a word boundary. Texts without letters give empty arrays."""
    codes, is_letter = _normalize_text(f" {' '.join(texts)} ")
    offsets = sizes_to_offsets(np.array([len(text) + 1 for text in texts], np.int64))
    has_letter = np.logical_or.reduceat(is_letter, offsets[:-1])
    return [
        codes[start : end + 1 if keep else start]
        for start, end, keep in zip(offsets, offsets[1:], has_letter)
    ]


def _count_ngrams(codes: np.ndarray, before: int | None = None) -> NgramCounts:
    """Return the distinct character 1- to 3-grams of boundary-padded words, with their counts.

    If ``before`` is set, count only n-grams that start before that index.
    """
    in_word = codes != WORD_BOUNDARY
    bigrams = codes[:-1] << CODE_POINT_BITS | codes[1:]
    trigrams = bigrams[:-1] << CODE_POINT_BITS | codes[2:]
    candidates = [
        (codes, in_word),
        (bigrams, in_word[:-1] | in_word[1:]),
        (trigrams, in_word[1:-1]),
    ]
    ngram_counts = pc.value_counts(
        np.concatenate([ngrams[:before][mask[:before]] for ngrams, mask in candidates])
    )
    return (
        ngram_counts.field("values").to_numpy(),
        ngram_counts.field("counts").to_numpy(),
    )


def _count_ngrams_chunked(text: str) -> NgramCounts:
    """Count n-grams in a text of any length. Chunks overlap by two characters so no n-gram is lost at a split."""
    ngrams = np.zeros(0, np.int64)
    counts = np.zeros(0, np.int64)
    has_letter = False
    padded = f" {text} "
    for start in range(0, len(padded), PIECE_LENGTH):
        codes, is_letter = _normalize_text(padded[start : start + PIECE_LENGTH + 2])
        chunk_ngrams, chunk_counts = _count_ngrams(codes, PIECE_LENGTH)
        ngrams, inverse = np.unique(
            np.append(ngrams, chunk_ngrams), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, chunk_counts)).astype(np.int64)
        has_letter |= is_letter.any()
    return (ngrams, counts) if has_letter else (ngrams[:0], counts[:0])


def _is_long(text: str) -> bool:
    return len(text) > PIECE_LENGTH


def _count_ngrams_per_text(texts: list[str]) -> Iterator[NgramCounts]:
    short_codes = iter(_letters(list(filterfalse(_is_long, texts))))
    return (
        (
            _count_ngrams_chunked(text)
            if _is_long(text)
            else _count_ngrams(next(short_codes))
        )
        for text in texts
    )


def _count_ngrams_combined(texts: list[str]) -> Iterator[NgramCounts]:
    yield from map(_count_ngrams_chunked, filter(_is_long, texts))
    if short_texts := list(filterfalse(_is_long, texts)):
        yield _count_ngrams(np.concatenate(_letters(short_texts)))


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for rows in iter_slices(texts, PIECE_LENGTH):
                for ngrams, counts in _count_ngrams_combined(as_objects(texts[rows])):
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram ranks. A rank of ``size`` means absent, and the last row covers all unknown n-grams."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        language: str = "lang",
        size: int = 1000,
    ) -> LanguageProfiles:
        """Build profiles of each language's ``size`` most frequent n-grams from the full text of all labelled rows.

        Tasks shuffle partial counts rather than texts, so a dominant language does not skew the shuffle.
        Ties are broken by n-gram length (shortest first), then by code point.
        """
        labelled_df = docs.select(
            col(language).cast("string").alias("language"),
            sanitize_text(text).alias("text"),
        )
        counts_df = (
            labelled_df.dropna(subset="language")
            .mapInArrow(
                _count_by_language, "language string, gram bigint, count bigint"
            )
            .groupBy("language", "gram")
            .agg(F.sum("count").alias("count"))
        )
        top_ngrams_df = top_per_group(
            counts_df, ["language"], [desc("count"), "gram"], size
        )
        entries = top_ngrams_df.limit(MAX_PROFILE_ENTRIES + 1).toArrow()
        if len(entries) > MAX_PROFILE_ENTRIES:
            raise ValueError(
                f"{language!r} has too many values for profiles of {size} n-grams each."
            )
        languages, columns = np.unique(
            entries["language"].to_numpy(), return_inverse=True
        )
        ngrams, rows = np.unique(entries["gram"].to_numpy(), return_inverse=True)
        ranks = np.full(
            (len(ngrams) + 1, len(languages)), size, np.min_scalar_type(size)
        )
        ranks[rows, columns] = entries["place"].to_numpy() - 1
        return cls(languages.tolist(), ngrams, ranks, size)

    def _closest(
        self, ngrams: np.ndarray, counts: np.ndarray, document_size: int
    ) -> tuple[str, float]:
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.lexsort((ngrams, -counts))[: min(document_size, self.size)]]
        ranks = self.ranks[find_sorted(self.grams, profile)]
        out_of_place = np.where(
            ranks == self.size,
            self.size,
            np.abs(ranks - np.arange(len(profile))[:, None]),
        )
        distances = out_of_place.sum(axis=0)
        best = distances.argmin()
        return self.languages[best], 1 - distances[best] / (len(profile) * self.size)

    def identify(
        self, docs: DataFrame, text: str = "text", document_size: int = 300
    ) -> DataFrame:
        """Add ``lang_pred`` and ``score`` columns using the ``document_size`` most frequent n-grams of each full text.

        The score is 1 if all ranks match the language profile and 0 if it contains none of the n-grams. Ties go to the
        language that sorts first. Null texts and texts without letters get ``und`` with score 0, as do all texts if
        the profiles are empty. Very long texts are counted in chunks to limit memory use, with identical results.
        """
        broadcast = share(docs.sparkSession, self)

        def predict_languages(texts: pa.Array) -> pa.Array:
            predictions = [
                broadcast.value._closest(*ngram_counts, document_size)
                for ngram_counts in _count_ngrams_per_text(as_objects(texts))
            ]
            languages, scores = zip(*predictions)
            return to_struct_array(
                {"lang_pred": pa.array(languages), "score": np.array(scores)}
            )

        return with_struct_fields(
            docs, per_text(predict_languages, text, "lang_pred string, score double")
        )
