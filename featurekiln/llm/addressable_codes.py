"""A token id file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is split into chunks of bits, least significant first. Level 0 holds the first chunk of every id, level 1 the
second chunk of the ids that need one, and so on. A continuation bitmap flags the ids that have another chunk, and an
id's rank (the number of set bits before it) is its index in the next level. Small ids therefore take fewer bits, and
any id can be read without decoding its neighbours.

A file is a sequence of little-endian 64-bit words:

* the magic number, the number of documents and the number of levels;
* the chunk width and chunk count of each level;
* the document keys, their null bitmap, and the documents' token offsets;
* for each level its packed chunks and, except for the last, its bitmap and a rank index sampled every 512 bits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from featurekiln.llm.batches import sizes_to_offsets
from featurekiln.llm.pieces import TOKEN_ID

MAGIC = int.from_bytes(b"TOKDAC01", "little")
WORD = np.dtype("<u8")
WORD_BITS = 64
WORDS_PER_RANK = 8
BITS_PER_RANK = WORDS_PER_RANK * WORD_BITS
BITS_PER_FLAG = 1 + WORD_BITS / BITS_PER_RANK


def optimal_chunk_widths(ids: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize file size, using dynamic programming from the highest bit down."""
    n_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    best_by_start: dict[int, tuple[float, list[int]]] = {n_bits: (0, [])}
    for start in reversed(range(n_bits)):
        n_chunks = np.count_nonzero(ids >= 2**start) if start else len(ids)
        best_by_start[start] = min(
            (
                n_chunks * (end - start + BITS_PER_FLAG * (end < n_bits)) + cost,
                [end - start, *widths],
            )
            for end, (cost, widths) in best_by_start.items()
        )
    return best_by_start[0][1]


def _count_chunk_words(count: int, width: int) -> int:
    """Count the words for packed chunks, plus one of padding so 8 bytes can be read from any chunk's first byte."""
    return -(-count // WORD_BITS) * width + 1


def _count_bitmap_words(count: int) -> int:
    return -(-count // BITS_PER_RANK) * WORDS_PER_RANK


def _as_words(data: np.ndarray, n_words: int) -> np.ndarray:
    return np.pad(data, (0, n_words * WORD.itemsize - len(data))).view(WORD)


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks into words. Eight chunks fill ``width`` bytes, so every eighth chunk uses the same shifts."""
    lanes = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8).T
    packed = np.zeros((width, lanes.shape[1]), np.uint8)
    for lane_index, lane in enumerate(lanes):
        first_byte, shift = divmod(lane_index * width, 8)
        shifted = lane.astype(np.uint64) << shift
        for byte in range(-(-(shift + width) // 8)):
            packed[first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return _as_words(packed.T.ravel(), _count_chunk_words(len(chunks), width))


def _pack_flags(flags: np.ndarray) -> np.ndarray:
    return _as_words(
        np.packbits(flags, bitorder="little"), _count_bitmap_words(len(flags))
    )


def _unpack_flags(bitmap: np.ndarray, count: int) -> np.ndarray:
    return np.unpackbits(bitmap.view(np.uint8), count=count, bitorder="little").view(
        bool
    )


def encode_file(keys: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> bytes:
    """Serialize documents to a token file, given their keys, their flattened ids and their offsets into ``ids``."""
    widths = optimal_chunk_widths(ids)
    shapes, levels = [], []
    for level, width in enumerate(widths, 1):
        shapes += [width, len(ids)]
        levels.append(_pack_chunks(ids & (2**width - 1), width))
        if level < len(widths):
            has_next_chunk = ids >= 2**width
            bitmap = _pack_flags(has_next_chunk)
            levels += [
                bitmap,
                sizes_to_offsets(np.bitwise_count(bitmap))[:-1:WORDS_PER_RANK],
            ]
            ids = ids.compress(has_next_chunk) >> width
    header = np.array([MAGIC, len(keys), len(widths), *shapes], WORD)
    documents = [
        keys.fill_null(0).to_numpy(),
        _pack_flags(keys.is_null().to_numpy(zero_copy_only=False)),
        offsets,
    ]
    return b"".join(
        section.astype(WORD).tobytes() for section in [header, *documents, *levels]
    )


class Level(NamedTuple):
    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    ranks: np.ndarray

    def _from_every_byte(self) -> np.ndarray:
        return np.ndarray(
            self.chunks.nbytes - WORD.itemsize + 1, WORD, self.chunks, strides=1
        )

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            self._from_every_byte()[bit_offsets >> 3] >> (bit_offsets & 7)
            & (2**self.width - 1)
        ).astype(TOKEN_ID)

    def all_chunks(self) -> np.ndarray:
        chunks = np.empty((-(-self.count // 8), 8), TOKEN_ID)
        for lane_index in range(8):
            first_byte, shift = divmod(lane_index * self.width, 8)
            chunks[:, lane_index] = (
                self._from_every_byte()[first_byte :: self.width][: len(chunks)]
                >> shift
            )
        return chunks.ravel()[: self.count] & (2**self.width - 1)

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices // WORD_BITS] >> indices % WORD_BITS & 1).astype(
            bool
        )

    def marks_before(self, indices: np.ndarray) -> np.ndarray:
        """Compute ranks: the sampled rank plus the popcounts of the full words after it and the final partial word."""
        word, bit = np.divmod(indices, WORD_BITS)
        entry, n_full_words = np.divmod(word, WORDS_PER_RANK)
        popcounts = np.bitwise_count(self.bitmap.reshape(-1, WORDS_PER_RANK)[entry])
        full_popcount = popcounts.sum(
            axis=1,
            where=np.arange(WORDS_PER_RANK) < n_full_words[:, None],
            dtype=np.uint64,
        )
        return (
            self.ranks[entry]
            + full_popcount
            + np.bitwise_count(self.bitmap[word] & (np.uint64(1) << bit) - 1)
        )


class TokenFile:
    """A zero-copy view of a token file. A memory-mapped file is only read where it is accessed."""

    def __init__(self, data: bytes | memoryview | pa.Buffer):
        self._unread = np.frombuffer(data, WORD, len(data) // WORD.itemsize)
        magic, n_documents, n_levels = self._take(3).tolist()
        if magic != MAGIC:
            raise ValueError("This is not a token file.")
        shapes = self._take(2 * n_levels).reshape(-1, 2).tolist()
        keys = self._take(n_documents).view("<i8")
        self.keys = pa.array(
            keys,
            mask=_unpack_flags(
                self._take(_count_bitmap_words(n_documents)), n_documents
            ),
        )
        self.borders = self._take(n_documents + 1).view("<i8")
        self.levels = []
        for level, (width, count) in enumerate(shapes, 1):
            chunks = self._take(_count_chunk_words(count, width))
            bitmap = self._take(_count_bitmap_words(count) if level < n_levels else 0)
            self.levels.append(
                Level(
                    width,
                    count,
                    chunks,
                    bitmap,
                    self._take(len(bitmap) // WORDS_PER_RANK),
                )
            )

    def _take(self, n_words: int) -> np.ndarray:
        if n_words > len(self._unread):
            raise ValueError("The token file is cut off.")
        words, self._unread = self._unread[:n_words], self._unread[n_words:]
        return words

    def __len__(self) -> int:
        return self.levels[0].count

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the ids at arbitrary positions, each in constant time per level."""
        indices = np.asarray(positions).astype(np.uint64)
        if (indices >= len(self)).any():
            raise IndexError(f"The file holds {len(self)} tokens.")
        ids = np.zeros(len(indices), TOKEN_ID)
        pending = np.arange(len(indices))
        shift = 0
        for level in self.levels:
            ids[pending] |= level.chunks_at(indices) << shift
            if level is not self.levels[-1]:
                has_next_chunk = level.goes_on(indices)
                pending = pending[has_next_chunk]
                indices = level.marks_before(indices[has_next_chunk])
            shift += level.width
        return ids

    def all_ids(self) -> np.ndarray:
        """Decode all ids sequentially, which needs no rank lookups."""
        ids = self.levels[-1].all_chunks()
        for level in reversed(self.levels[:-1]):
            high_bits, ids = ids, level.all_chunks()
            ids[np.flatnonzero(_unpack_flags(level.bitmap, level.count))] |= (
                high_bits << level.width
            )
        return ids
