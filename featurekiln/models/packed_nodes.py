"""Packed storage for forest nodes: each row holds a run of nodes from one part, with one binary column per field.

A forest has about as many nodes as its trees have training rows, so writing and reading nodes individually would take
nearly as long as training. The readers also accept unpacked tables with one row per node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat

FIELDS = dict(tree="i4", depth="i4", n_rows="i8", weight="i8", feature="i4", left="i4")
FIELDS |= dict.fromkeys(("low", "high", "value", "gain"), "f8")
NODE_SCHEMA = (
    "part int, node int, tree int, depth int, n_rows bigint, weight bigint, feature int, left int, low double, "
    "high double, value double, gain double"
)
PACKED_RUN_SCHEMA = ", ".join(
    ["first_node int", *[f"{name} binary" for name in FIELDS]]
)
# Keep rows small, because readers fetch thousands of them per batch.
NODES_PER_ROW = 256

Batches = Iterator[pa.RecordBatch]


def pack_nodes(part: int, nodes: np.ndarray, target_scale: float) -> pa.RecordBatch:
    """Pack a part's nodes into storage rows, converting means and gains back to the scale of the target."""
    scaled = {
        "value": nodes["total"] / nodes["weight"] * target_scale,
        "gain": nodes["gain"] * target_scale**2,
    }
    offsets = np.append(np.arange(0, len(nodes), NODES_PER_ROW), len(nodes)).astype(
        np.int32
    )
    columns = {
        "part": np.full(len(offsets) - 1, part, np.int32),
        "first_node": offsets[:-1],
    }
    for name, dtype in FIELDS.items():
        values = (scaled[name] if name in scaled else nodes[name]).astype(dtype)
        buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.record_batch(columns)


def _unpack_nodes(
    batch: pa.RecordBatch | pa.Table, field_names: Sequence[str]
) -> pa.RecordBatch | pa.Table:
    if "node" in batch.column_names:
        return batch
    fields = {
        name: np.frombuffer(b"".join(batch[name].to_numpy(False)), FIELDS[name])
        for name in field_names
    }
    run_lengths = (
        pc.binary_length(batch[field_names[0]]).to_numpy()
        // fields[field_names[0]].itemsize
    )
    id_offsets = np.repeat(
        batch["first_node"].to_numpy() + run_lengths - np.cumsum(run_lengths),
        run_lengths,
    )
    node_ids = (id_offsets + np.arange(len(id_offsets))).astype(np.int32)
    return pa.record_batch(
        {
            "part": np.repeat(batch["part"].to_numpy(), run_lengths),
            "node": node_ids,
            **fields,
        }
    )


def scan_nodes(
    nodes_df: DataFrame,
    field_names: Sequence[str],
    map_fn: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to batches with one row per node: its ``part``, its ``node`` id and the requested fields."""
    projected = nodes_df.select(*nodes_df.columns[:2], *field_names)
    return projected.mapInArrow(
        lambda batches: map_fn(_unpack_nodes(batch, field_names) for batch in batches),
        schema,
    )


def collect_nodes(nodes_df: DataFrame, field_names: Sequence[str]) -> pa.Table:
    """Collect ``part``, ``node`` and the requested fields to the driver, with one row per node."""
    return pa.table(
        _unpack_nodes(
            nodes_df.select(*nodes_df.columns[:2], *field_names).toArrow(), field_names
        )
    )


def node_runs(nodes_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return one row per run of nodes: ``part``, ``first_node`` and the requested fields concatenated as ``content``."""
    if "node" not in nodes_df.columns:
        return nodes_df.select(
            "part", "first_node", concat(*field_names).alias("content")
        )

    def to_runs(batches: Batches) -> Batches:
        for batch in batches:
            parts = batch["part"].to_numpy()
            node_ids = batch["node"].to_numpy()
            is_run_start = (
                (np.diff(parts) != 0)
                | (np.diff(node_ids) != 1)
                | (node_ids[1:] % NODES_PER_ROW == 0)
            )
            starts = np.flatnonzero(np.append(True, is_run_start))
            fields = [
                np.split(batch[name].to_numpy(), starts[1:]) for name in field_names
            ]
            payloads = [
                b"".join(field.tobytes() for field in run) for run in zip(*fields)
            ]
            yield pa.record_batch(
                {
                    "part": parts[starts],
                    "first_node": node_ids[starts],
                    "content": payloads,
                }
            )

    return scan_nodes(
        nodes_df, field_names, to_runs, "part int, first_node int, content binary"
    )


def unpack_fields(
    payloads: Sequence[bytes | pa.Buffer], field_names: Sequence[str]
) -> list[np.ndarray]:
    """Decode ``node_runs`` payloads into one array per field. The payloads must be in node order."""
    offsets = list(
        accumulate((np.dtype(FIELDS[name]).itemsize for name in field_names), initial=0)
    )
    runs = [(memoryview(payload), len(payload) // offsets[-1]) for payload in payloads]
    return [
        np.frombuffer(
            b"".join(run[start * n_nodes : end * n_nodes] for run, n_nodes in runs),
            FIELDS[name],
        )
        for name, (start, end) in zip(field_names, pairwise(offsets))
    ]


def count_nodes(nodes_df: DataFrame) -> int:
    if "node" in nodes_df.columns:
        return nodes_df.count()
    return (
        nodes_df.selectExpr("sum(length(tree))").first()[0]
        // np.dtype(FIELDS["tree"]).itemsize
    )
