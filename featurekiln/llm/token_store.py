"""Store a tokenized corpus as binary files that support random access to any token.

A store is a Parquet table named ``files``. Each row holds one file in the ``addressable_codes`` format, along with its
offset and sizes. Spark writes and commits the table, so it works on any file system Spark supports, and partial output
from lost executors is never read. ``export_token_files`` extracts the files for data loaders that use memory mapping.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    format_string,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from featurekiln.functions.values import constant
from featurekiln.llm.addressable_codes import TokenFile, encode_file
from featurekiln.llm.batches import (
    as_objects,
    unflatten_bytes,
    flatten_bytes,
    share,
    iter_slices,
)
from featurekiln.llm.corpus import sanitize_text, stage
from featurekiln.llm.pieces import TOKEN_ID, PieceEncoder, pack_ids
from featurekiln.operators.frames import task_count
from featurekiln.session import get_max_group_rows
from featurekiln.sources import files
from featurekiln.sources.folders import write_files

FILE_ENTRY_SCHEMA = "start_in_block bigint, n_tokens bigint, n_documents bigint, n_bytes bigint, content binary"
TOKENS_PER_FILE = 2**21
# Rows are large and already compressed. Limiting the rows per Parquet file bounds writer and reader memory.
TABLE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "maxRecordsPerFile": "4",
}
MAX_CACHED_PIECES = 1_200_000
# Covers every type of boundary at which texts are split into pieces.
PROBE_TEXT = " One word,two.  Three!\nIt's 4 5.\n\n\tsix... é \r\nEnd, "


class _Encoder:
    """Encodes texts piece by piece if that yields the same token ids, and falls back to whole texts otherwise."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._word_ends = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._word_ends[
                [
                    idx
                    for token, idx in tokenizer.get_vocab().items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._pieces = PieceEncoder(self._encode_pieces, MAX_CACHED_PIECES)
        probes = [
            PROBE_TEXT,
            *[
                f"a {token.content} b"
                for token in tokenizer.get_added_tokens_decoder().values()
            ],
        ]
        ids_match = as_objects(
            self._pieces.encode(pa.array(probes))
        ) == self._encode_each(probes)
        self._by_piece = ids_match and tokenizer.pre_tokenizer is not None

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [
            pack_ids(encoded.ids)
            for encoded in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, joining them to avoid per-text overhead if the tokenizer has an end-of-word suffix."""
        if self._word_ends.any():
            ids = np.frombuffer(
                self._encode_each([" ".join(map(str.lstrip, words))])[0], TOKEN_ID
            )
            offsets = np.flatnonzero(np.append(True, self._word_ends[ids]))
            if len(offsets) == len(words) + 1:
                return as_objects(unflatten_bytes(ids, offsets * TOKEN_ID.itemsize))
        return self._encode_each(words)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        word_mask = [piece.lstrip(string.whitespace).isalpha() for piece in pieces]
        word_ids = iter(self._encode_words(list(compress(pieces, word_mask))))
        other_ids = iter(
            self._encode_each(
                [piece for piece, is_word in zip(pieces, word_mask) if not is_word]
            )
        )
        return [next(word_ids if is_word else other_ids) for is_word in word_mask]

    def encode(self, texts: pa.Array) -> pa.Array:
        # Each task has one core, so tokenizer threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._by_piece:
            return self._pieces.encode(texts)
        return pa.array(self._encode_each(as_objects(texts)), pa.large_binary())


def _encode_for_files(
    batches: Iterator[pa.RecordBatch], encoder: _Encoder, n_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield the keys and packed token ids of a partition's documents in batches of about ``n_tokens`` tokens."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"], n_tokens):
            packed = encoder.encode(batch["text"][row_slice])
            buffer.append(
                pa.record_batch({"key": batch["key"][row_slice], "ids": packed})
            )
            n_buffered += (
                len(packed)
                + pc.sum(pc.binary_length(packed)).as_py() // TOKEN_ID.itemsize
            )
            if n_buffered >= n_tokens:
                yield pa.concat_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a new store in ascending order of the integer key.

    Texts are sorted first and tokenized during the write, so token ids are never shuffled. A null text is treated as
    empty and produces only ``end_id``. Null keys sort first. Rows with duplicate keys are all kept, ordered by text
    hash. A document is never split across files. Empty input produces a store with no files.
    """
    spark = docs.sparkSession
    encoder = share(
        spark, _Encoder(Tokenizer.from_str(files.read_text(spark, tokenizer_file)))
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for documents in _encode_for_files(batches, encoder.value, tokens_per_file):
            packed, offsets = flatten_bytes(documents["ids"])
            offsets //= TOKEN_ID.itemsize
            ids = np.insert(packed.view(TOKEN_ID), offsets[1:], end_id)
            data = encode_file(documents["key"], ids, offsets + np.arange(len(offsets)))
            sizes = {
                "n_tokens": len(ids),
                "n_documents": len(documents),
                "n_bytes": len(data),
            }
            yield pa.RecordBatch.from_pylist(
                [{"start_in_block": start, **sizes, "content": data}]
            )
            start += len(ids)

    input_df = docs.select(
        col(key).cast("bigint").alias("key"), sanitize_text(text).alias("text")
    )
    sort_cols = [col("key"), xxhash64("text")]
    sorted_df = input_df.repartitionByRange(
        task_count(docs), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    encoded_df = sorted_df.mapInArrow(encode_partition, FILE_ENTRY_SCHEMA).withColumn(
        "block", spark_partition_id()
    )
    encoded_df.write.options(**TABLE_OPTIONS).parquet(files.join_path(folder, "files"))


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the store's table, adding each file's global ``start`` offset and a ``name`` that sorts by that offset."""
    reader = spark.read.schema(f"{FILE_ENTRY_SCHEMA}, block int")
    files_df = reader.parquet(
        files.join_path(folder, "files"), pathGlobFilter="*.parquet"
    )
    block_sizes = dict(files_df.groupBy("block").agg(F.sum("n_tokens")).collect())
    block_offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=0,
    )
    start = constant(list(block_offsets), "array<bigint>")[col("block")] + col(
        "start_in_block"
    )
    return files_df.withColumn("start", start).withColumn(
        "name", format_string("%019d.dac", "start")
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's ``name``, the global position of its first token (``start``), and its sizes."""
    return _read_files(spark, folder).select(
        "name", "start", "n_tokens", "n_documents", "n_bytes"
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with its ``key``, global ``start`` position and packed ``token_ids``.

    Each document's first token is also read by random access, so a file with corrupt rank directories fails the job.
    """

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n_tokens, content in zip(*batch.columns):
                file = TokenFile(content.as_py())
                ids = file.all_ids()
                doc_offsets = file.borders[:-1]
                if len(ids) != n_tokens.as_py() or not np.array_equal(
                    file.ids_at(doc_offsets), ids[doc_offsets]
                ):
                    raise ValueError(
                        f"The token file that starts at position {start} is damaged."
                    )
                packed = unflatten_bytes(ids, file.borders * TOKEN_ID.itemsize).cast(
                    pa.binary()
                )
                yield pa.record_batch(
                    {
                        "key": file.keys,
                        "start": start.as_py() + doc_offsets,
                        "token_ids": packed,
                    }
                )

    files_df = _read_files(spark, folder).select("start", "n_tokens", "content")
    return files_df.mapInArrow(
        decode_files, "key bigint, start bigint, token_ids binary"
    )


def lookup_tokens(
    positions: DataFrame, folder: str, position: str = "position"
) -> DataFrame:
    """Look up the ``token_id`` at each global ``position``. Null and out-of-range positions are dropped.

    Only blocks containing a requested position are read. Lookups for a hot file are salted across several tasks.
    """
    spark = positions.sparkSession

    def lookup_in_file(lookups: pa.Table, file: pa.Table) -> pa.Table:
        ids = TokenFile(file["content"][0].as_py()).ids_at(
            lookups["position"].to_numpy() - file["start"][0].as_py()
        )
        return pa.table(
            {"position": lookups["position"], "token_id": ids.astype(np.int64)}
        )

    files_df = _read_files(spark, folder)
    strides = f"explode(sequence(start DIV {TOKENS_PER_FILE}, (start + n_tokens - 1) DIV {TOKENS_PER_FILE})) AS stride"
    matched_positions = stage(
        positions.select(col(position).cast("bigint").alias("position"))
        .selectExpr("position", f"position DIV {TOKENS_PER_FILE} AS stride")
        .join(files_df.selectExpr("block", "start", "n_tokens", strides), "stride")
        .filter("position >= start AND position < start + n_tokens")
        .select(
            "block",
            "start",
            "position",
            xxhash64(monotonically_increasing_id()).alias("draw"),
        )
    )
    n_salts = ceil(count("*") / get_max_group_rows(spark)).alias("n_turns")
    salt_counts = stage(matched_positions.groupBy("block", "start").agg(n_salts))
    blocks = [block for (block,) in salt_counts.select("block").distinct().collect()]
    salted_lookups = matched_positions.join(salt_counts, "start").select(
        "start", pmod("draw", "n_turns").alias("turn"), "position"
    )
    replicated_files = (
        files_df.filter(col("block").isin(blocks))
        .join(salt_counts, "start")
        .selectExpr("start", "explode(sequence(0L, n_turns - 1)) AS turn", "content")
    )
    cogrouped = salted_lookups.groupBy("start", "turn").cogroup(
        replicated_files.groupBy("start", "turn")
    )
    return cogrouped.applyInArrow(lookup_in_file, "position bigint, token_id bigint")


def export_token_files(spark: SparkSession, folder: str, target: str) -> int:
    """Export the store's files by name to a new folder accessible to PyArrow, and return the file count."""
    return write_files(_read_files(spark, folder), target, col("name"), col("content"))


def open_token_file(path: str) -> TokenFile:
    """Memory-map an exported token file from a mounted file system."""
    with pa.memory_map(path) as source:
        return TokenFile(source.read_buffer())
