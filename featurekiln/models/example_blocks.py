"""Binary block format for random forest training rows, read on every pass without per-value conversion.

Features are dictionary-encoded: a block stores each feature's distinct values in ascending order, and rows store only
the ``codes``. Anything that depends only on a value is therefore computed once per block.
``functions/RangeCounter.java`` reads the same layout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from featurekiln.operators.parcels import iter_chunks

# Size of a block's rows before encoding.
BLOCK_BYTES = 2**26


def joined(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays into one buffer, prefixing each with its length and NumPy type character."""
    with_headers = (
        (np.array([array.size, ord(array.dtype.char)], np.int32), array)
        for array in arrays
    )
    return b"".join(part.tobytes() for pair in with_headers for part in pair)


def _unpack_arrays(content: pa.Buffer) -> Iterator[np.ndarray]:
    offset = 0
    while offset < content.size:
        size, type_code = np.frombuffer(content, np.int32, 2, offset).tolist()
        yield (array := np.frombuffer(content, chr(type_code), size, offset + 8))
        offset += 8 + array.nbytes


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(
        np.min_scalar_type(min(int(counts.min()), -1 - int(counts.max())))
    )


def _dictionary_encode(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's sorted distinct values and codes. A 0/1 indicator column uses its values as codes."""
    is_one = column == 1
    if 0 < np.count_nonzero(is_one) < len(column) and (is_one | (column == 0)).all():
        return np.array([0.0, 1.0]), is_one.view(np.int8)
    encoded = pa.array(column).dictionary_encode()
    distinct, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, _downcast_counts(ranks).take(encoded.indices.to_numpy())


class Examples(NamedTuple):
    """A deserialized block of training examples.

    ``targets`` are integers, ``bags`` has one row of sample counts per tree, and ``distinct`` and ``codes`` have one
    array per feature.
    """

    targets: np.ndarray
    bags: np.ndarray
    distinct: list[np.ndarray]
    codes: list[np.ndarray]

    @classmethod
    def within(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[Examples]:
        for targets, bags, *features in (
            _unpack_arrays(block.as_buffer())
            for batch in batches
            for block in batch["block"]
        ):
            yield cls(
                targets, bags.reshape(-1, len(targets)), features[::2], features[1::2]
            )

    def columns(self) -> np.ndarray:
        """Decode the feature values into a matrix with one row per feature."""
        return np.stack(
            [values.take(codes) for values, codes in zip(self.distinct, self.codes)]
        )


def pack_example_blocks(
    rows: DataFrame, sampler: Callable[[np.ndarray], np.ndarray] | None = None
) -> DataFrame:
    """Pack rows of feature ``values``, a ``target`` and per-tree sample counts (``draws``) into binary blocks.

    Each output row has a ``block``, its ``n_rows`` and its ``lowest`` and ``highest`` target. If ``sampler`` is given,
    ``draws`` holds a single number per row, from which the sampler generates one row of sample counts per tree.
    """

    def encode_chunk(chunk: pa.Table) -> Iterator[np.ndarray]:
        def to_matrix(name: str) -> np.ndarray:
            return pc.list_flatten(chunk[name]).to_numpy().reshape(len(chunk), -1)

        values = to_matrix("values")
        sample_counts = (
            sampler(chunk["draws"].to_numpy()) if sampler else to_matrix("draws").T
        )
        yield from (chunk["target"].to_numpy(), _downcast_counts(sample_counts))
        for column in values.T:
            # Adding zero normalizes -0.0 to 0.0.
            yield from _dictionary_encode(column + 0.0)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(
            batches,
            BLOCK_BYTES,
            sampler(np.zeros(1, np.int64)).nbytes if sampler else 0,
        ):
            targets = chunk["target"].to_numpy()
            stats = {
                "n_rows": [len(chunk)],
                "lowest": [targets.min()],
                "highest": [targets.max()],
            }
            yield pa.record_batch({"block": [joined(encode_chunk(chunk))], **stats})

    return rows.mapInArrow(
        pack_blocks, "block binary, n_rows bigint, lowest bigint, highest bigint"
    )
