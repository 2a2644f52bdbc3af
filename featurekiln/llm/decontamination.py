"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic retrieval.

Items and documents are split into passages and projected onto the leading singular vectors of their TF-IDF matrix.
Every document passage is compared with the benchmark passages by cosine similarity. Candidates are verified by
word-level longest common subsequence (LCS), with a lower threshold if the document also contains the item's answer.
Items too short to distinguish a paraphrase from chance overlap require an exact match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    greatest,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    transform,
    xxhash64,
)

from featurekiln.llm.batches import (
    parent_indices,
    per_text,
    concat_ranges,
    share,
    window_hashes,
)
from featurekiln.llm.corpus import (
    sanitize_text,
    stage,
    temp_column_name,
    with_struct_fields,
)
from featurekiln.llm.latent_space import (
    PASSAGE_WORDS,
    PASSAGES_PER_PRODUCT,
    TERM_SLICE_BYTES,
    Passages,
    Terms,
    Vocabulary,
    document_frequencies,
    inverse_document_frequencies,
    fit_latent_embedding,
)
from featurekiln.operators.frames import ensure_parallelism
from featurekiln.operators.joins import join_table

MATCH_SCHEMA = "overlap double, answer_found boolean, cosine double, item_id bigint, word_offset bigint"
MATCH_ARROW_TYPE = pa.struct(
    {
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
        "cosine": pa.float64(),
        "item_id": pa.int64(),
        "word_offset": pa.int64(),
    }
)
CLOSING_WORDS = 4
PART_WORDS = 16 * PASSAGE_WORDS
# Maximum length of a paraphrase, as a multiple of the benchmark passage's length.
MAX_STRETCH = 1.5
# Total weight of the corpus in the SVD, as a fraction of the benchmark's weight.
CORPUS_WEIGHT = 0.25


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for candidate retrieval and verification.

    A candidate must reach ``cosine_share`` of the cosine similarity it would have if it contained the benchmark passage
    verbatim, which avoids penalizing short items and common words. It is confirmed if it contains a fraction
    ``overlap`` of that passage's words in order, or ``overlap_with_answer`` if the document contains the answer. At
    least ``min_words`` words must match in either case.
    """

    cosine_share: float = 0.3
    overlap: float = 0.6
    overlap_with_answer: float = 0.45
    min_words: int = 8


class Match(NamedTuple):
    overlap: float
    answer_found: bool
    cosine: float
    item_id: int
    word_offset: int


def lcs_length(
    position_masks: dict[int, int], length: int, words: Sequence[int]
) -> int:
    """Compute the longest common subsequence length with the bit-parallel algorithm (Crochemore et al., 2001).

    The other sequence has ``length`` words, and ``position_masks`` maps each of them to a bitmask of its positions.
    """
    unmatched = full_mask = (1 << length) - 1
    for word_mask in filter(None, map(position_masks.get, words)):
        matches = unmatched & word_mask
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return length - unmatched.bit_count()


class BenchmarkPassage:
    """One passage of a benchmark item."""

    def __init__(self, item_id: int, words: list[int], answer: np.ndarray):
        self.item_id = item_id
        self.length = len(words)
        self.answer = answer.tobytes()
        self.places: dict[int, int] = {}
        for position, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << position

    def best_span(self, words: list[int], min_lcs: int) -> tuple[int, int]:
        """Return the LCS length and start offset of the best bounded-width span, or (0, 0) if below ``min_lcs``."""
        max_lcs = lcs_length(self.places, self.length, words)
        best = (0, 0)
        width = math.ceil(MAX_STRETCH * self.length)
        for start, word in enumerate(words if max_lcs >= min_lcs else []):
            if word in self.places and best[0] < max_lcs:
                span_lcs = lcs_length(
                    self.places, self.length, words[start : start + width]
                )
                if span_lcs >= max(min_lcs, best[0] + 1):
                    best = span_lcs, start
        return best


class ShortItemMatcher:
    """Match short items by exact word sequence. The document must also contain the item's answer, if it has one."""

    def __init__(self, items: list[tuple[int, np.ndarray, np.ndarray]]):
        self.items, self.hashes = {}, {}
        for item_id, words, answer in items:
            self.items.setdefault(words.tobytes(), []).append(
                (item_id, answer.tobytes())
            )
            self.hashes.setdefault(len(words), []).append(
                window_hashes(words, len(words))[0]
            )

    def improve(self, matches: list[Match | None], terms: Terms) -> None:
        if not self.items:
            return
        word_hashes = terms.hashes[terms.codes]
        words = terms.per_text()
        seen = set()
        doc_indices = parent_indices(terms.sizes)
        offsets = concat_ranges(0, terms.sizes)
        for length, hashes in self.hashes.items():
            hits = np.flatnonzero(np.isin(window_hashes(word_hashes, length), hashes))
            for doc_idx, offset in zip(
                doc_indices[hits].tolist(), offsets[hits].tolist()
            ):
                phrase = words[doc_idx][offset : offset + length].tobytes()
                if not matches[doc_idx] and (doc_idx, phrase) not in seen:
                    seen.add((doc_idx, phrase))
                    matched = [
                        item
                        for item in self.items.get(phrase, [])
                        if item[1] in words[doc_idx].tobytes()
                    ]
                    matches[doc_idx] = (
                        Match(1.0, bool(matched[0][1]), 1.0, matched[0][0], offset)
                        if matched
                        else None
                    )


class BenchmarkIndex:
    """A passage index over one size-bounded block of benchmark items, in the full benchmark's latent space."""

    def __init__(
        self,
        items: pa.Table,
        vocabulary: Vocabulary,
        embedding: np.ndarray,
        thresholds: Thresholds,
    ):
        self.vocabulary = vocabulary
        self.embedding = embedding
        self.thresholds = thresholds
        terms, answers = (
            Terms.of(items[name].combine_chunks()) for name in ("text", "answer")
        )
        self.items = list(
            zip(items["item_id"].to_pylist(), terms.per_text(), answers.per_text())
        )
        self.short = ShortItemMatcher(
            [item for item in self.items if 0 < len(item[1]) < thresholds.min_words]
        )

        passages = Passages(terms, vocabulary)
        is_long = terms.sizes[passages.text] >= thresholds.min_words
        self.origins = np.column_stack([passages.text, passages.offset])[is_long]
        vectors = (passages.times(embedding) if passages else embedding[:0])[is_long]
        # Scale so that a dot product of 1 corresponds to the cosine similarity of a verbatim copy.
        self.targets = vectors.T / np.maximum(
            np.vecdot(vectors, vectors), np.finfo(np.float32).tiny
        )
        # Projection and scoring are both linear, so with few targets it is cheaper to fuse them into one matrix.
        self.onto_targets = (
            embedding @ self.targets if len(vectors) <= 2 * embedding.shape[1] else None
        )

    def _target(self, target_idx: int) -> BenchmarkPassage:
        (item_id, words, answer), offset = (
            self.items[self.origins[target_idx, 0]],
            self.origins[target_idx, 1],
        )
        passage = words[offset : offset + PASSAGE_WORDS].tolist()
        return BenchmarkPassage(
            item_id, passage, answer if len(answer) else words[-CLOSING_WORDS:]
        )

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int]]:
        for start in range(0, len(passages), PASSAGES_PER_PRODUCT):
            rows = slice(start, start + PASSAGES_PER_PRODUCT)
            if self.onto_targets is None:
                scores = passages.times(self.embedding, rows) @ self.targets
            else:
                scores = passages.times(self.onto_targets, rows)
            for flat_idx in np.flatnonzero(
                scores >= self.thresholds.cosine_share
            ).tolist():
                row, target_idx = divmod(flat_idx, scores.shape[1])
                yield start + row, target_idx

    def _cosine(self, passages: Passages, passage_idx: int, target_idx: int) -> float:
        u = passages.times(self.embedding, slice(passage_idx, passage_idx + 1))[0]
        v = self.targets[:, target_idx]
        return round(float(u @ v / (np.linalg.norm(u) * np.linalg.norm(v) or 1)), 3)

    def _confirm(
        self, words: np.ndarray, offset: int, target: BenchmarkPassage
    ) -> Match | None:
        thresholds = self.thresholds
        window_start = max(offset - PASSAGE_WORDS, 0)
        min_lcs = max(
            thresholds.min_words,
            math.ceil(
                min(thresholds.overlap, thresholds.overlap_with_answer) * target.length
            ),
        )
        span_lcs, start = target.best_span(
            words[window_start : offset + 2 * PASSAGE_WORDS].tolist(), min_lcs
        )
        if not span_lcs:
            return None
        overlap = span_lcs / target.length
        answer_found = target.answer in words.tobytes()
        is_confirmed = answer_found or overlap >= thresholds.overlap
        return (
            Match(overlap, answer_found, math.nan, target.item_id, window_start + start)
            if is_confirmed
            else None
        )

    def best_matches(self, terms: Terms) -> list[Match | None]:
        """Return the best confirmed match for each document, stopping at its first full-overlap match."""
        passages = Passages(terms, self.vocabulary)
        words = terms.per_text()
        get_target = cache(self._target)
        matches: list[Match | None] = [None] * len(terms.sizes)
        for passage_idx, target_idx in self.candidates(passages):
            doc_idx = passages.text[passage_idx]
            if matches[doc_idx] and matches[doc_idx].overlap == 1:
                continue
            if match := self._confirm(
                words[doc_idx],
                int(passages.offset[passage_idx]),
                get_target(target_idx),
            ):
                match = match._replace(
                    cosine=self._cosine(passages, passage_idx, target_idx)
                )
                matches[doc_idx] = max(matches[doc_idx] or match, match)
        self.short.improve(matches, terms)
        return matches


def _fit_latent_space(
    docs: DataFrame, items: DataFrame, n_bytes: int, rank: int
) -> tuple[Vocabulary, np.ndarray]:
    vocabulary = Vocabulary(
        np.flatnonzero(document_frequencies(items)[:-1]),
        inverse_document_frequencies(docs),
    )
    if not vocabulary.size:
        return vocabulary, vocabulary.weights()
    weight = min(
        CORPUS_WEIGHT
        * n_bytes
        / (docs.agg(F.sum(octet_length("text"))).first()[0] or 1),
        1.0,
    )
    items_df = items.select("text", lit(1.0).alias("weight"))
    corpus_df = docs.withColumn("weight", lit(weight))
    return vocabulary, fit_latent_embedding(
        ensure_parallelism(items_df), corpus_df, vocabulary, rank
    )


def _search(index: Broadcast, texts: pa.Array) -> pa.Array:
    return pa.array(index.value.best_matches(Terms.of(texts)), MATCH_ARROW_TYPE)


def _find_best_match(index: Broadcast, text_col: str) -> Column:
    return per_text(partial(_search, index), text_col, MATCH_SCHEMA, TERM_SLICE_BYTES)


def _with_matches(
    docs: DataFrame, text_col: str, indexes: Iterator[Broadcast], out_col: str
) -> DataFrame:
    """Search each block in turn, staging only the matches keyed by text hash, and join the best back to ``docs``."""
    hash_col, best_df = temp_column_name(), None
    keyed_df = docs.withColumn(hash_col, md5(sanitize_text(text_col)))
    for index in indexes:
        hits = keyed_df.select(
            hash_col, _find_best_match(index, text_col).alias(out_col)
        ).dropna()
        best_df = stage(
            (hits.union(best_df) if best_df else hits)
            .groupBy(hash_col)
            .agg(F.max(out_col).alias(out_col))
        )
        index.destroy()
    return join_table(keyed_df, best_df, hash_col).drop(hash_col)


def _chunk_items(benchmark: DataFrame, answer: str | None) -> DataFrame:
    """Deduplicate items and split very long ones into overlapping chunks so that no item exceeds a block."""
    items = benchmark.select(
        col("item_id").cast("bigint"),
        regexp_extract_all(sanitize_text("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias(
            "words"
        ),
        (sanitize_text(answer) if answer else lit("")).alias("answer"),
    )
    starts = sequence(
        lit(1), greatest(size("words") - PASSAGE_WORDS, lit(1)), lit(PART_WORDS)
    )
    chunks = transform(
        starts,
        lambda start: array_join(
            F.slice("words", start, PART_WORDS + PASSAGE_WORDS), " "
        ),
    )
    return (
        items.dropna()
        .select("item_id", explode(chunks).alias("text"), "answer")
        .distinct()
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    answer: str | None = None,
    thresholds: Thresholds = Thresholds(),
    rank: int = 384,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Add a ``contaminated`` flag and, for flagged rows, details of the best match in ``benchmark``.

    The match columns are ``item_id``, ``overlap``, ``cosine``, ``answer_found`` and ``word_offset``, which points at or
    shortly before the match. ``benchmark`` must have ``item_id`` and ``text`` columns, and ``answer`` optionally names
    its answer column. If an item has no answer, its last words are used instead. Case and punctuation are ignored.

    Term weights are computed from all documents. The items span a space of the given ``rank``, in which a single SVD is
    fitted on all item and document passages. Document text is never shuffled or persisted: each broadcast block of
    about ``block_bytes`` of the benchmark takes one additional scan. Matches only need to be joined back when the
    benchmark exceeds one block.

    Each row is evaluated on its own text, so duplicate rows are preserved, null or empty text is not flagged, and empty
    input returns no rows. Items with a null id or no words never match. An item shorter than ``thresholds.min_words``
    words must appear in full, along with its answer if it has one. Ties go to the first full-overlap match.
    """
    items = stage(_chunk_items(benchmark, answer))
    n_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("answer"))).first()[0] or 0
    )
    n_blocks = n_bytes // block_bytes + 1
    latent_space = _fit_latent_space(
        docs.select(sanitize_text(text_col).alias("text")), items, n_bytes, rank
    )

    def broadcast_index(block_id: int) -> Broadcast:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_id
        ).toArrow()
        sorted_items = block_items.sort_by(
            [(name, "ascending") for name in items.columns]
        )
        return share(
            docs.sparkSession, BenchmarkIndex(sorted_items, *latent_space, thresholds)
        )

    match_col = temp_column_name()
    if n_blocks == 1:
        df = docs.withColumn(match_col, _find_best_match(broadcast_index(0), text_col))
    else:
        df = _with_matches(
            docs, text_col, map(broadcast_index, range(n_blocks)), match_col
        )
    return (
        with_struct_fields(df, col(match_col))
        .withColumn("contaminated", col("item_id").isNotNull())
        .drop(match_col)
    )
