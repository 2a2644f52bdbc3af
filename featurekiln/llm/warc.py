"""A content-addressed web archive, with import from and export to WARC files.

An archive consists of two tables. ``payloads`` stores each distinct payload once, keyed by its SHA-256 digest.
``headers`` stores each record's raw header bytes and payload digest. Joining them reconstructs the original records.
Payloads are deduplicated map-side before the shuffle, and adaptive query execution handles skewed digests in the join.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    first,
    length,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    when,
    xxhash64,
)

from featurekiln.functions.values import as_column, fill_null
from featurekiln.sources.files import join_path

LINE_END = "\r\n"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_MAGIC = b"\x1f\x8b"
BATCH_BYTES = 16 * 2**20

PAYLOAD_SCHEMA = "digest string, first_id bigint, n_records bigint, payload binary"
HEADER_SCHEMA = "digest string, holds_payload boolean, header binary"


def header_field(header: Column | str, name: str) -> Column:
    """Extract a WARC header field by case-insensitive name, or null if it is missing or empty."""
    fields = substring_index(as_column(header).cast("string"), LINE_END * 2, 1)
    return nullif(
        regexp_extract(fields, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def _format_header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block terminated by an empty line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(LINE_END, lit(start_line), *lines, lit(LINE_END))


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID, so a revisit record can reference its response without a lookup."""
    md5_hex = md5(concat_ws(" ", page_id, col("digest")))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _page_header(is_revisit: Column, captured_at: str) -> Column:
    n_bytes = col("n_bytes")
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": lit("text/html; charset=utf-8"), "Content-Length": n_bytes},
    )
    target_uri = regexp_replace(
        regexp_replace(fill_null("url", "about:blank"), "\r", "%0D"), "\n", "%0A"
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("id")),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("first_id"))),
        "Page-ID": col("id"),
        "Refers-To-Page-ID": when(is_revisit, col("first_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(n_bytes),
    }
    return concat(_format_header_block("WARC/1.1", fields), http_header).cast("binary")


def _validate_digest(is_valid: Column, error_message: str) -> Column:
    error = raise_error(concat(lit(f"{error_message}: "), "digest"))
    return when(is_valid, col("digest")).otherwise(error).alias("digest")


def _store_payloads(records: DataFrame, folder: str) -> DataFrame:
    """Write payloads deduplicated by digest. A second, independent hash detects digest collisions."""
    checksum = xxhash64("payload")
    deduplicated_df = records.groupBy("digest").agg(
        F.min("id").alias("first_id"),
        count("*").alias("n_records"),
        first("payload").alias("payload"),
        (F.min(checksum) == F.max(checksum)).alias("agree"),
    )
    digest = _validate_digest(col("agree"), "Different payloads have the digest")
    path = join_path(folder, "payloads")
    deduplicated_df.select(digest, "first_id", "n_records", "payload").write.parquet(
        path, compression="zstd"
    )
    return records.sparkSession.read.schema(PAYLOAD_SCHEMA).parquet(path)


def archive_pages(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    body: str = "html",
    min_revisit_bytes: int = 100,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a new archive with one WARC record per row, using the UTF-8 encoded body as the payload.

    For duplicate payloads of at least ``min_revisit_bytes``, all rows with the smallest key become response records
    and the rest become revisit records. A revisit never refers to a null key. A null body becomes an empty payload and
    a null URL becomes ``about:blank``. Line breaks in URLs are percent-encoded. Other columns are not stored. Empty
    input produces an empty archive.
    """
    payload = coalesce(col(body).cast("binary"), lit(b""))
    records = pages.select(
        col(key).cast("bigint").alias("id"),
        col(url).alias("url"),
        payload.alias("payload"),
        octet_length(payload).alias("n_bytes"),
        sha2(payload, 256).alias("digest"),
    )
    duplicates = (
        _store_payloads(records, folder)
        .filter("n_records > 1")
        .select("digest", "first_id")
    )
    is_duplicate = col("first_id").isNotNull() & ~col("id").eqNullSafe(col("first_id"))
    is_revisit = is_duplicate & (col("n_bytes") >= min_revisit_bytes)
    headers = records.join(duplicates, "digest", "left").select(
        "digest",
        (~is_revisit).alias("holds_payload"),
        _page_header(is_revisit, captured_at).alias("header"),
    )
    headers.write.parquet(join_path(folder, "headers"), compression="zstd")


def archive_records(records: DataFrame, folder: str) -> None:
    """Write a new archive from existing records' ``header`` and ``payload`` bytes, treating nulls as empty.

    A revisit record that declares a hex SHA-256 digest is keyed by that digest, so its full payload resolves on read.
    """
    records = records.select(
        *[coalesce(name, lit(b"")).alias(name) for name in ("header", "payload")]
    )
    declared_digest = regexp_extract(
        lower(header_field("header", "WARC-Payload-Digest")),
        "^sha256:([0-9a-f]{64})$",
        1,
    )
    is_revisit = (
        (header_field("header", "WARC-Type") == "revisit")
        & (length("payload") == 0)
        & (declared_digest != "")
    )
    keyed_df = records.select(
        when(is_revisit, declared_digest)
        .otherwise(sha2("payload", 256))
        .alias("digest"),
        (~fill_null(is_revisit, False)).alias("holds_payload"),
        "header",
        "payload",
    )
    _store_payloads(
        keyed_df.filter("holds_payload").withColumn("id", lit(None).cast("bigint")),
        folder,
    )
    keyed_df.drop("payload").write.parquet(
        join_path(folder, "headers"), compression="zstd"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record: ``header``, the full ``payload``, its size and digest, and the original ``record``.

    Stored payloads are verified against their digests, and a corrupt or missing payload fails the job. The payload is
    null only for a revisit whose response is in another archive. Payload bytes are shuffled only if the caller uses them.
    """
    payloads = spark.read.schema(PAYLOAD_SCHEMA).parquet(join_path(folder, "payloads"))
    checked_payloads = payloads.select(
        "digest",
        "payload",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        (sha2("payload", 256) == col("digest")).alias("is_intact"),
    )
    headers = spark.read.schema(HEADER_SCHEMA).parquet(join_path(folder, "headers"))
    is_valid = coalesce(col("is_intact"), ~col("holds_payload"))
    integrity_check = _validate_digest(
        is_valid, "The archive lacks an intact payload for the digest"
    ).isNotNull()
    block = when(col("holds_payload"), col("payload")).otherwise(lit(b""))
    record = concat("header", block, lit(RECORD_END))
    return (
        headers.join(checked_payloads, "digest", "left")
        .filter(integrity_check)
        .select(
            "header",
            "payload",
            "payload_bytes",
            col("digest").alias("payload_digest"),
            record.alias("record"),
        )
    )


def write_warc_files(
    archive: DataFrame, folder: str, compression: str = "gzip"
) -> None:
    """Export the ``record`` column as WARC files, one per task and in no particular order."""
    # The text writer does not validate the bytes, and its line separator restores the record terminator.
    body = substring("record", 1, length("record") - len(RECORD_END)).cast("string")
    archive.select(body).write.text(folder, compression, RECORD_END.decode())


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while first_line := stream.readline():
        lines = [first_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = re.search(rb"(?im)^content-length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(
                f"{path} holds something that is not a WARC record: {header[:60]!r}"
            )
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{path} holds a record that is cut off or states a wrong length."
            )
        if re.search(rb"(?im)^content-type:[ \t]*application/http", header):
            http_header, separator, block = block.partition(RECORD_END)
            header += http_header + separator
        yield header, block


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, n_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            data = content.as_py()
            stream = (
                gzip.GzipFile(fileobj=io.BytesIO(data))
                if data.startswith(GZIP_MAGIC)
                else io.BytesIO(data)
            )
            for header, payload in _parse_records(stream, path.as_py()):
                records.append({"header": header, "payload": payload})
                n_bytes += len(header) + len(payload)
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, n_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``header`` (including any HTTP headers) and ``payload`` from plain or gzipped WARC files.

    A task loads each raw file into memory, so files must be under 2 GB. A malformed record fails the job.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(_parse_files, "header binary, payload binary")
