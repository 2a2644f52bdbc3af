"""A bit-sliced word index that finds words at edit distance 1, checking 64 candidates at a time.

The index stores one bitset over the words for each (position, letter) pair. A query is scanned letter by letter while
four bitsets track the match state: words that match exactly so far, and words that had one mismatch and have since
matched at the same position (substitution), the next position (insertion) or the previous position (deletion).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from featurekiln.llm.batches import sizes_to_offsets, parent_indices, concat_ranges

LANE_BITS = 64
ONE = np.uint64(1)


class MatchBitsets(NamedTuple):
    """Bitsets of the words that match the query exactly or with a single substitution, insertion or deletion."""

    exact: np.ndarray
    replaced: np.ndarray
    inserted: np.ndarray
    deleted: np.ndarray


def low_bits_mask(n_bits: np.ndarray) -> np.ndarray:
    """Return masks with the lowest ``n_bits`` set. In NumPy a shift by 64 gives zero, which underflows to all ones."""
    return (ONE << n_bits.clip(0, LANE_BITS).astype(np.uint64)) - ONE


def lowest_set_bit(bitsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(~bitsets & (bitsets - ONE)).astype(np.int64)


def as_bitset(flags: np.ndarray) -> np.ndarray:
    return np.packbits(
        np.pad(flags, (0, -len(flags) % LANE_BITS)), bitorder="little"
    ).view("<u8")


class PositionIndex:
    """Word ``i`` maps to bit ``i % 64`` of lane ``i // 64``. Only observed (position, letter) pairs get a bitset."""

    def __init__(self, words: list[str]):
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self._starts = sizes_to_offsets(self.sizes)
        alphabet, self._letters = np.unique(
            np.frombuffer("".join(words).encode("utf-32-le"), "<u4"),
            return_inverse=True,
        )
        # Positions are 1-based so that lookups just past either end of a word hit the empty bitset in row 0.
        cells, rows = np.unique(
            concat_ranges(1, self.sizes) * len(alphabet) + self._letters,
            return_inverse=True,
        )
        self._rows = np.zeros((self.sizes.max(initial=0) + 2, len(alphabet)), np.int64)
        self._rows.flat[cells] = np.arange(1, len(cells) + 1)
        self._bitsets = np.zeros(
            (len(cells) + 1, -(-len(words) // LANE_BITS)), np.uint64
        )
        lanes, bits = np.divmod(parent_indices(self.sizes), LANE_BITS)
        np.bitwise_or.at(
            self._bitsets, (rows + 1, lanes), ONE << bits.astype(np.uint64)
        )

    def match(
        self,
        queries: np.ndarray,
        lanes: np.ndarray,
        candidates: np.ndarray,
        prefix_lengths: np.ndarray,
    ) -> MatchBitsets:
        """Match each indexed word in ``queries`` against the ``candidates`` bitset of its lane in ``lanes``.

        An edit is located at the first mismatch, which must be within the first ``prefix_lengths`` letters. Candidate
        letters past the end of the query are ignored, so the caller must filter candidates by length.
        """
        matches = np.zeros((len(MatchBitsets._fields), len(queries)), np.uint64)
        matches[0] = candidates
        sizes = self.sizes[queries]
        starts = self._starts[queries]
        active = np.arange(len(queries))
        for position in range(sizes.max(initial=0)):
            active = active[sizes[active] > position]
            letters, lane = self._letters[starts[active] + position], lanes[active]
            prev_bits, curr_bits, next_bits = (
                self._bitsets[self._rows[position + shift, letters], lane]
                for shift in range(3)
            )
            exact, replaced, inserted, deleted = matches[:, active]
            mismatch = np.where(
                position < prefix_lengths[active], exact & ~curr_bits, 0
            )
            states = (
                exact & curr_bits,
                replaced & curr_bits | mismatch,
                (inserted | mismatch) & next_bits,
                deleted & prev_bits | mismatch,
            )
            matches[:, active] = states
            active = active[np.any(states, axis=0)]
        return MatchBitsets(*matches)
