"""Shuffle numeric arrays as packed binary messages, for models whose tasks exchange many small records.

A message is a row with an integer ``address``, a ``kind`` and a binary ``content`` payload of contiguous NumPy records
of one dtype. Spark then sorts and shuffles a few large rows, and neither side serializes individual values.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit

from featurekiln.operators.frames import cached
from featurekiln.session import get_shuffle_partitions

MESSAGE_SCHEMA = "address int, kind int, content binary"
MESSAGE_BYTES = 2**16


def to_records(**fields: np.ndarray) -> np.ndarray:
    """Combine equal-length arrays into a structured array. A matrix contributes one row per record."""
    dtype = [(name, values.dtype, values.shape[1:]) for name, values in fields.items()]
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack(
    addresses: np.ndarray | int, content: np.ndarray, kind: int = 0
) -> pa.RecordBatch:
    """Pack records into messages by destination address. Message size is capped to keep Arrow batches small."""
    starts = np.arange(0, len(content), math.ceil(MESSAGE_BYTES / content.itemsize))
    if np.ndim(addresses):
        addresses = np.broadcast_to(addresses, len(content)).astype(np.int32)
        # Downcast because NumPy sorts integers of up to 16 bits in linear time.
        order = np.argsort(
            addresses.astype(np.min_scalar_type(addresses.max(initial=0))),
            kind="stable",
        )
        addresses = addresses[order]
        content = content.take(order)
        starts = np.union1d(run_starts(addresses), starts)
    else:
        addresses = np.broadcast_to(np.int32(addresses), len(content))
        content = np.ascontiguousarray(content)
        content = content.view("u1").copy().view(content.dtype)
    buffers = [
        None,
        pa.py_buffer(np.append(starts, len(content)) * content.itemsize),
        pa.py_buffer(content.view("u1")),
    ]
    payloads = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )
    return pa.record_batch(
        {
            "address": addresses[starts],
            "kind": np.full(len(starts), kind, "i4"),
            "content": payloads,
        }
    )


def unpack(
    messages: pa.Table | pa.RecordBatch, dtype: np.dtype | list, kind: int = 0
) -> np.ndarray:
    """Deserialize the records from messages of the given kind. Order is not guaranteed."""
    payloads = messages["content"].filter(pa.array(messages["kind"].to_numpy() == kind))
    return np.frombuffer(
        bytearray().join(payloads.to_numpy(zero_copy_only=False)), dtype
    )


def get_payloads(messages: pa.Table, rows: np.ndarray) -> list[pa.Buffer]:
    """Return the payloads at the given row indices as zero-copy buffers."""
    payloads = messages["content"]
    return [payloads[row].as_buffer() for row in rows.tolist()]


def as_binary(content: bytes | np.ndarray) -> pa.Array:
    """Wrap ``content`` in a zero-copy, single-element binary array for passing to a JVM function."""
    buffer = pa.py_buffer(content)
    return pa.Array.from_buffers(
        pa.binary(),
        1,
        [None, pa.py_buffer(np.array([0, buffer.size], np.int32)), buffer],
    )


def concat_payloads(messages: pa.Table, kind: int = 0) -> pa.Array:
    """Concatenate the payloads of messages of the given kind into one binary value."""
    return as_binary(
        b"".join(
            get_payloads(messages, np.flatnonzero(messages["kind"].to_numpy() == kind))
        )
    )


def _repartition_by_address(rows: DataFrame, n_addresses: int) -> DataFrame:
    spark = rows.sparkSession
    max_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return rows.repartitionById(max(1, min(n_addresses, max_partitions)), "address")


def deliver(rows: DataFrame, n_addresses: int) -> GroupedData:
    """Group rows by their zero-based ``address``, distributing addresses evenly across partitions round-robin."""
    return _repartition_by_address(rows, n_addresses).groupBy("address")


class PrepartitionedRows(NamedTuple):
    """Cached rows co-partitioned with the output of ``deliver``, so repeated cogroups do not reshuffle them."""

    rows: DataFrame
    n_addresses: int

    def meet(
        self,
        messages: DataFrame,
        compute: Callable[[pa.Table, pa.Table], Iterable[pa.RecordBatch]],
        columns: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Cogroup the rows with ``messages`` by address and apply ``compute``, which must yield at least one batch."""

        def process_cogroup(
            local_rows: pa.Table, incoming_messages: pa.Table
        ) -> pa.Table:
            return pa.Table.from_batches(compute(local_rows, incoming_messages))

        cogrouped = self.rows.groupBy("address").cogroup(
            deliver(messages, self.n_addresses)
        )
        return cogrouped.applyInArrow(process_cogroup, columns)


@contextmanager
def settle(rows: DataFrame, n_addresses: int) -> Iterator[PrepartitionedRows]:
    """Partition rows by address once and cache them. Partitions lost with an executor are recomputed."""
    # Spark shares one cache entry between identical plans. Tag the plan so that the first of two fits to finish
    # does not unpersist the other's data.
    tagged = rows.filter(lit(uuid.uuid4().hex).isNotNull())
    with cached(
        _repartition_by_address(tagged, n_addresses).sortWithinPartitions("address")
    ) as cached_df:
        cached_df.write.format("noop").mode("append").save()
        yield PrepartitionedRows(cached_df, n_addresses)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int, extra_bytes_per_row: int = 0
) -> Iterator[pa.Table]:
    """Combine a task's batches into tables of about ``n_bytes``, allowing for extra bytes added to each row later."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes + extra_bytes_per_row * len(batch)
        if buffered_bytes >= n_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.append(len(sorted_values) > 0, sorted_values[1:] != sorted_values[:-1])
    )


def scatter_add_rows(sums: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add ``rows`` in place to the contiguous matrix ``sums`` at ``indices``. Repeated indices accumulate."""
    width = sums.shape[1]
    np.add.at(
        sums.reshape(-1),
        (indices.reshape(-1, 1) * width + np.arange(width)).ravel(),
        rows.ravel(),
    )
