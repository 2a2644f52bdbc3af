"""Pre-tokenize texts into pieces and cache their token ids, so that each frequent word is tokenized only once.

Token ids are packed into binary values as little-endian uint32, a format that data loaders can memory-map directly.
"""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import length

from featurekiln.llm.batches import as_objects, unflatten_bytes, flatten_bytes
from featurekiln.sources.files import join_path

TOKEN_ID = np.dtype("<u4")
# The code points with the Unicode property White_Space.
WHITESPACE_CODE_POINTS = [
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
MAX_CACHED_PIECE_LENGTH = 32
PIECES_PER_CALL = 4096


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the local directory ``$TOKENIZER_DIR``."""
    return join_path(
        folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}", name
    )


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of whether a piece ends between two bytes, indexed by the pair as a little-endian uint16."""
    is_non_whitespace = np.ones(256, bool)
    is_non_whitespace[
        [chr(code_point).encode()[-1] for code_point in WHITESPACE_CODE_POINTS]
    ] = False
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[list(string.whitespace.encode())] = is_non_whitespace
    is_boundary[np.ix_(list(b".,"), list(string.ascii_letters.encode()))] = True
    return is_boundary.ravel()


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where word-level pre-tokenizers always split. Return all pieces and the text offsets into them.

    Splits occur at the start of whitespace, and before a period or comma that follows an ASCII letter.
    """
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _build_boundary_table()[
        data[1:].astype(np.uint16) << 8 | data[:-1]
    ]
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, piece_offsets).view(
        pa.large_string()
    ), np.searchsorted(piece_offsets, text_offsets)


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def count_ids(packed: Column | str) -> Column:
    return (length(packed) / TOKEN_ID.itemsize).cast("bigint")


class PieceEncoder:
    """Encodes texts with ``encode_pieces``, caching the results for roughly ``capacity`` short pieces.

    As part of a broadcast variable it lives as long as its Python worker, so later tasks start with a warm cache.
    """

    def __init__(
        self, encode_pieces: Callable[[list[str]], list[bytes]], capacity: int
    ):
        self._capacity = capacity
        self._encode_pieces = encode_pieces
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        pieces, text_offsets = pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        packed = pa.array(
            self._look_up(as_objects(dict_encoded.dictionary)), pa.large_binary()
        )
        data, piece_offsets = flatten_bytes(packed.take(dict_encoded.indices))
        return unflatten_bytes(data, piece_offsets[text_offsets])

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        if len(self._known) > self._capacity:
            # Evict the newest entries: frequent pieces are cached early, so the newest are the least likely to recur.
            for _ in range(len(self._known) // 3):
                self._known.popitem()
        packed = list(map(self._known.get, pieces))
        for miss_indices in batched(
            [index for index, ids in enumerate(packed) if ids is None], PIECES_PER_CALL
        ):
            uncached_pieces = [pieces[index] for index in miss_indices]
            for index, piece, ids in zip(
                miss_indices, uncached_pieces, self._encode_pieces(uncached_pieces)
            ):
                packed[index] = ids
                if len(piece) <= MAX_CACHED_PIECE_LENGTH:
                    self._known[piece] = ids
        return packed
