"""Exact Jaccard similarity search by partitioning the shingle universe (Deng, Li, Wen and Feng, 2015).

Similar sets differ in at most ``H`` shingles, where ``H`` depends on their sizes. Sets in the same size band hash
their shingles into the same segments. A probing set allocates a budget of ``H + 1`` units across its segments: one
unit finds sets with an identical segment, and a second finds those whose segment has one shingle more or fewer. By the
pigeonhole principle any allocation finds every similar set, so each set picks the one with the shortest posting lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from featurekiln.llm import batches
from featurekiln.llm.batches import (
    sizes_to_offsets,
    find_sorted,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    splitmix64,
)

# Over-allocate each band's segments by this factor so that even its largest sets can skip long posting lists.
SEGMENT_HEADROOM_FACTOR = 1.25


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if their word shingle sets have a Jaccard similarity of at least ``percent`` percent."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the percentage must be from 1 to 100."
            )

    def most_differences(
        self, left_size: np.ndarray | int, right_size: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        return (left_size + right_size) * (100 - self.percent) // (100 + self.percent)

    def links(self, left: str, right: str) -> bool:
        """Return whether two texts meet the threshold, comparing actual words rather than hashes."""
        left_set = self._shingles(left)
        right_set = self._shingles(right)
        return bool(left_set) and len(left_set ^ right_set) <= self.most_differences(
            len(left_set), len(right_set)
        )

    def _shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *[words[shift:] for shift in range(min(self.shingle_words, len(words)))]
            )
        )


class ShingleSets(NamedTuple):
    """The sorted, distinct 64-bit shingle hashes of each text in a batch."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        words = batches.split_words(pc.ascii_lower(texts))
        hashes = batches.hash_strings(words.vocabulary)[words.codes]
        windows = splitmix64(batches.window_hashes(hashes, width))

        def get_distinct_shingles(start: int, size: int) -> np.ndarray:
            if size < width:
                return splitmix64(
                    batches.window_hashes(hashes[start : start + size], max(size, 1))
                )
            sorted_hashes = np.sort(windows[start : start + size - width + 1])
            return np.delete(
                sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
            )

        sets = list(
            map(
                get_distinct_shingles,
                sizes_to_offsets(words.sizes).tolist(),
                words.sizes.tolist(),
            )
        )
        return cls(np.concatenate(sets), np.array([len(shingles) for shingles in sets]))


class Segments:
    """The segments of a batch of sets, built for each set's size band and any higher band that could hold a match.

    Band ``k`` covers sizes up to ``2 ** k`` shingles. An *entry* is a (set, band) pair. A segment's signature is the
    sum of a tag and its shingle hashes, so subtracting one hash gives a signature in its one-deletion neighbourhood.
    """

    def __init__(self, texts: pa.Array, similarity: Similarity):
        sets = ShingleSets.of(texts, similarity.shingle_words)
        max_match_size = sets.sizes * 100 // similarity.percent
        first_band = np.frexp(sets.sizes - 1)[1]
        last_band = np.frexp(max_match_size - 1)[1]
        n_bands = np.where(sets.sizes > 0, last_band - first_band + 1, 0)
        self.set_of_entry = parent_indices(n_bands)
        self.band = concat_ranges(first_band, n_bands)
        self.size = sets.sizes[self.set_of_entry]
        band_max = 2**self.band
        self.n_units = (
            similarity.most_differences(
                self.size, np.minimum(band_max, max_match_size[self.set_of_entry])
            )
            + 1
        )
        self.n_segments = np.ceil(
            SEGMENT_HEADROOM_FACTOR
            * (similarity.most_differences(band_max, band_max) + 1)
        ).astype(np.int64)
        self.first_segment = sizes_to_offsets(self.n_segments)[:-1]
        self.entry_of_segment = parent_indices(self.n_segments)

        self.shingles = sets.hashes[
            concat_ranges(sizes_to_offsets(sets.sizes)[self.set_of_entry], self.size)
        ]
        local_segment = (self.shingles >> 32).astype(np.int64) * np.repeat(
            self.n_segments, self.size
        ) >> 32
        self.segment_of_shingle = (
            np.repeat(self.first_segment, self.size) + local_segment
        )
        signatures = splitmix64(concat_ranges(self.band << 32, self.n_segments))
        np.add.at(signatures, self.segment_of_shingle, self.shingles)
        self.whole = signatures.view(np.int64)

    def entry_of_shingle(self) -> np.ndarray:
        return parent_indices(self.size)

    def deletions(self) -> np.ndarray:
        """Return, for each shingle, the signature of its segment with that shingle removed."""
        return self.whole[self.segment_of_shingle] - self.shingles.view(np.int64)

    def parities(self) -> np.ndarray:
        """Return a 32-bit parity sketch per segment, in which each shingle flips one bit.

        The Hamming distance between sketches is a lower bound on the size of the sets' symmetric difference.
        """
        bits = np.zeros(len(self.whole), np.uint32)
        np.bitwise_xor.at(
            bits,
            self.segment_of_shingle,
            np.uint32(1) << (self.shingles & 31).astype(np.uint32),
        )
        return bits

    def allocate(
        self,
        exact_costs: np.ndarray,
        superset_costs: np.ndarray,
        subset_costs: np.ndarray,
    ) -> np.ndarray:
        """Allocate each entry's probe budget at minimum cost and return the units (0 to 2) per segment.

        Costs are posting list lengths. ``exact_costs`` and ``superset_costs`` are per segment, for identical segments
        and those with one extra shingle. ``subset_costs`` is per shingle, for segments that lack only that shingle.
        """
        neighbour_costs = superset_costs + np.bincount(
            self.segment_of_shingle, subset_costs, len(exact_costs)
        )
        # The second unit depends on the first, so it must never rank as cheaper.
        costs = np.concatenate([exact_costs, np.maximum(exact_costs, neighbour_costs)])
        cost_order = np.lexsort((costs, np.tile(self.entry_of_segment, 2)))
        selected = cost_order[concat_ranges(2 * self.first_segment, self.n_units)]
        return np.bincount(
            selected % max(len(exact_costs), 1), minlength=len(exact_costs)
        )


class InvertedIndex:
    """Maps each signature to a posting list of entries. Missing signatures map to a trailing empty list."""

    def __init__(self, signatures: np.ndarray, entries: np.ndarray):
        order = np.argsort(signatures)
        self.signatures, lengths = np.unique(signatures[order], return_counts=True)
        self.lengths = np.append(lengths, 0)
        self._entries = entries[order]
        self._starts = sizes_to_offsets(lengths)

    def find(self, signatures: np.ndarray) -> np.ndarray:
        return find_sorted(self.signatures, signatures)

    def entries(self, list_ids: np.ndarray) -> np.ndarray:
        return self._entries[
            concat_ranges(self._starts[list_ids], self.lengths[list_ids])
        ]


def _find_similar_pairs(
    texts: pa.Array,
    is_indexed: np.ndarray,
    is_probing: np.ndarray,
    similarity: Similarity,
    should_verify: Callable,
) -> Iterator[tuple[int, int]]:
    """Yield the indices of each similar (probing text, indexed text) pair once.

    ``should_verify(probe, others)`` selects the candidates to verify. Its result may change as pairs are consumed.
    """
    segments = Segments(texts, similarity)
    entry_to_text = segments.set_of_entry
    deletions = segments.deletions()

    def build_index(signatures: np.ndarray, entries: np.ndarray) -> InvertedIndex:
        mask = is_indexed[entry_to_text[entries]]
        return InvertedIndex(signatures[mask], entries[mask])

    segment_index = build_index(segments.whole, segments.entry_of_segment)
    deletion_index = build_index(deletions, segments.entry_of_shingle())
    exact_lists = segment_index.find(segments.whole)
    superset_lists = deletion_index.find(segments.whole)
    subset_lists = segment_index.find(deletions)
    n_others = (
        segment_index.lengths[exact_lists]
        - is_indexed[entry_to_text[segments.entry_of_segment]]
    )
    units = segments.allocate(
        n_others,
        deletion_index.lengths[superset_lists],
        segment_index.lengths[subset_lists],
    )
    exact_lists[units < 1] = superset_lists[units < 2] = subset_lists[
        units[segments.segment_of_shingle] < 2
    ] = -1

    last_probe = np.full(len(texts), -1)
    parities = segments.parities()
    shingle_offsets = sizes_to_offsets(segments.size)
    for entry in np.flatnonzero(is_probing[entry_to_text]):
        probe = entry_to_text[entry]
        start = segments.first_segment[entry]
        count = segments.n_segments[entry]
        is_candidate = np.zeros(len(entry_to_text), bool)
        is_candidate[segment_index.entries(exact_lists[start : start + count])] = True
        is_candidate[deletion_index.entries(superset_lists[start : start + count])] = (
            True
        )
        is_candidate[
            segment_index.entries(
                subset_lists[shingle_offsets[entry] : shingle_offsets[entry + 1]]
            )
        ] = True
        candidates = np.flatnonzero(is_candidate)
        candidates = candidates[should_verify(probe, entry_to_text[candidates])]
        if not len(candidates):
            continue
        sketches = sliding_window_view(parities, count)
        min_diffs = np.bitwise_count(
            sketches[segments.first_segment[candidates]] ^ sketches[start]
        ).sum(axis=1)
        max_diffs = similarity.most_differences(
            segments.size[entry], segments.size[candidates]
        )
        probe_shingles = segments.shingles[
            shingle_offsets[entry] : shingle_offsets[entry + 1]
        ]
        for candidate, max_diff in zip(
            candidates[min_diffs <= max_diffs], max_diffs[min_diffs <= max_diffs]
        ):
            other = entry_to_text[candidate]
            if last_probe[other] == probe or not should_verify(probe, other):
                continue
            last_probe[other] = probe
            candidate_shingles = segments.shingles[
                shingle_offsets[candidate] : shingle_offsets[candidate + 1]
            ]
            meets_threshold = (
                len(np.setxor1d(probe_shingles, candidate_shingles, assume_unique=True))
                <= max_diff
            )
            if meets_threshold and similarity.links(
                texts[probe].as_py(), texts[other].as_py()
            ):
                yield probe, other


def candidate_mask(
    sketches: pa.Array,
    bands: np.ndarray,
    sizes: np.ndarray,
    groups: np.ndarray,
    is_indexed: np.ndarray,
    similarity: Similarity,
) -> np.ndarray:
    """Flag the entries in candidate pairs of a probing entry and an indexed entry with a lower group ID.

    ``sketches`` holds each entry's ``Segments.parities`` as bytes. Sketches never overestimate a difference, so both
    entries of every true match are flagged.
    """
    is_candidate = np.zeros(len(bands), bool)
    for band in np.intersect1d(bands[is_indexed], bands[~is_indexed]):
        indexed, probing = (
            np.flatnonzero((bands == band) & side) for side in (is_indexed, ~is_indexed)
        )
        indexed = indexed[np.argsort(groups[indexed])]
        indexed_sketches, probe_sketches = (
            flatten_bytes(sketches.take(side))[0].reshape(len(side), -1)
            for side in (indexed, probing)
        )
        indexed_sketches = indexed_sketches.view(np.uint32)
        probe_sketches = probe_sketches.view(np.uint32)
        for probe, sketch, n_lower in zip(
            probing, probe_sketches, np.searchsorted(groups[indexed], groups[probing])
        ):
            lower_entries = indexed[:n_lower]
            min_diffs = np.bitwise_count(indexed_sketches[:n_lower] ^ sketch).sum(
                axis=1
            )
            candidates = lower_entries[
                min_diffs
                <= similarity.most_differences(sizes[probe], sizes[lower_entries])
            ]
            is_candidate[candidates], is_candidate[probe] = True, len(candidates) > 0
    return is_candidate


def merge_similar_groups(
    texts: pa.Array,
    groups: np.ndarray,
    is_indexed: np.ndarray,
    is_probing: np.ndarray,
    similarity: Similarity,
) -> np.ndarray:
    """Merge each probing text's group with those of similar indexed texts and return the updated group IDs.

    Candidates already in the same group are skipped, so a group of near-duplicates needs about one
    verification per text rather than one per pair.
    """
    groups = groups.copy()

    def in_different_group(probe: int, others: np.ndarray) -> np.ndarray:
        return groups[others] != groups[probe]

    for probe, other in _find_similar_pairs(
        texts, is_indexed, is_probing, similarity, in_different_group
    ):
        groups[groups == groups[probe]] = groups[other]
    return groups


def count_similar(
    texts: pa.Array,
    ids: np.ndarray,
    copy_counts: np.ndarray,
    is_indexed: np.ndarray,
    is_probing: np.ndarray,
    similarity: Similarity,
) -> np.ndarray:
    """Sum ``copy_counts`` over each text's matches. A pair is counted only when the higher ID probes the lower."""
    counts = np.zeros(len(texts), np.int64)
    pairs = _find_similar_pairs(
        texts,
        is_indexed,
        is_probing,
        similarity,
        lambda probe, others: ids[others] < ids[probe],
    )
    for probe, other in pairs:
        counts[probe] += copy_counts[other]
        counts[other] += copy_counts[probe]
    return counts
