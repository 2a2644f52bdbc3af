"""Tests for lossless WARC archive round trips and corruption detection."""

import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from featurekiln.llm import jobs, jobs_sql, warc
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    load_table,
    collect_rows,
)
from tests.llm.samples import EDGE_CASE_TEXTS, create_df
from tests.odd_tables import write_modified_table

PAGES_SCHEMA = "page_id bigint, url string, html string, digest string"
# Synthetic payload that mimics a record terminator followed by the next record's header.
FAKE_HEADER_PAYLOAD = "é" * 40 + "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def record(
    warc_type: str, block: bytes, content_type: str = "application/http"
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type:  {warc_type}\r\nContent-Type: {content_type}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_pages_round_trip_through_archive_and_warc_files(cramped, tmp_path):
    bodies = [*EDGE_CASE_TEXTS, FAKE_HEADER_PAYLOAD] * 2
    urls = [None, "http://a/\r\nWARC-Type: forged", *["http://a/b c"] * len(bodies)]
    rows = [
        (page_id, url, body, "mine")
        for page_id, (url, body) in enumerate(zip(urls, bodies))
    ]
    rows += [(None, "", FAKE_HEADER_PAYLOAD, ""), rows[len(EDGE_CASE_TEXTS)]]
    warc.archive_pages(create_df(cramped, rows, PAGES_SCHEMA), str(tmp_path / "first"))
    archive_df = warc.read_archive(cramped, str(tmp_path / "first"))
    fields = [
        warc.header_field("header", name)
        for name in ("Page-ID", "WARC-Type", "WARC-Record-ID", "WARC-Refers-To")
    ]
    assert_same_rows(
        archive_df.select(fields[0].cast("int"), "payload"),
        [(row[0], (row[2] or "").encode()) for row in rows],
    )
    assert cramped.read.parquet(str(tmp_path / "first/payloads")).count() == len(
        {body or "" for body in bodies}
    )

    records = collect_rows(archive_df.select("payload", *fields[1:]))
    responses = {
        record_id: payload
        for payload, warc_type, record_id, _ in records
        if warc_type == "response"
    }
    revisits = [
        (payload, refers_to)
        for payload, warc_type, _, refers_to in records
        if warc_type == "revisit"
    ]
    assert len(revisits) == 4 and all(
        responses[refers_to] == payload for payload, refers_to in revisits
    )

    warc.write_warc_files(archive_df, str(tmp_path / "files"))
    warc.archive_records(
        warc.read_warc_files(cramped, str(tmp_path / "files")), str(tmp_path / "second")
    )
    assert_same_rows(warc.read_archive(cramped, str(tmp_path / "second")), archive_df)


def test_external_records_round_trip_byte_for_byte(spark, tmp_path, output_dir):
    image = bytes(range(256))
    records = [
        record(
            "warcinfo",
            b"software: made up\r\n\r\nfor the test",
            "application/warc-fields",
        ),
        record("request", b"GET / HTTP/1.1\r\n\r\n"),
        record("response", b"HTTP/1.1 200 OK\r\nX-Odd: \xff\r\n\r\n" + image),
        record("resource", image, "image/png"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    warc.archive_records(
        warc.read_warc_files(spark, str(tmp_path / "crawl.warc.gz")), output_dir
    )
    archive_df = warc.read_archive(spark, output_dir)
    assert_same_rows(archive_df.select("record"), [(data,) for data in records])
    assert (
        archive_df.filter(
            col("payload_digest") == hashlib.sha256(image).hexdigest()
        ).count()
        == 2
    )

    warc.write_warc_files(
        archive_df.orderBy("record").coalesce(1),
        str(tmp_path / "again"),
        compression="none",
    )
    assert next(Path(tmp_path, "again").glob("part-*")).read_bytes() == b"".join(
        sorted(records)
    )


def test_read_fails_on_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(record("resource", b"0123456789")[:-8])
    with pytest.raises(Exception, match="cut off"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("is_lost", [False, True])
def test_read_fails_on_corrupt_or_missing_payload(spark, tmp_path, is_lost):
    warc.archive_pages(
        create_df(spark, [(1, "u", "body", "")], PAGES_SCHEMA), str(tmp_path / "good")
    )
    spark.read.parquet(str(tmp_path / "good/headers")).write.parquet(
        str(tmp_path / "bad/headers")
    )
    # Deliberately corrupt the payload.
    payloads_df = spark.read.parquet(str(tmp_path / "good/payloads")).withColumn(
        "payload", lit(b"b0dy")
    )
    payloads_df.filter(lit(not is_lost)).write.parquet(str(tmp_path / "bad/payloads"))
    with pytest.raises(Exception, match="lacks an intact payload"):
        warc.read_archive(spark, str(tmp_path / "bad")).select("header").collect()


def test_empty_input_produces_empty_archive(spark, output_dir):
    warc.archive_pages(create_df(spark, [], PAGES_SCHEMA), output_dir)
    assert warc.read_archive(spark, output_dir).collect() == []


def test_job_matches_sql_and_python_references(spark, small_dir, tmp_path):
    def add_duplicates(rows: list[dict]) -> list[dict]:
        bodies = [None, "", "x" * 99, "é" * 50, rows[3]["html"]] * 3
        return rows + [
            {"page_id": 1000 - i, "url": None, "html": body}
            for i, body in enumerate(bodies)
        ]

    data_dir = write_modified_table(small_dir, tmp_path, "pages", add_duplicates)
    actual = jobs.web_archive(spark, data_dir).toArrow()
    assert_matches_sql(actual, jobs_sql.WEB_ARCHIVE_SQL, data_dir)

    first_id_by_payload, expected = {}, []
    for page in (
        load_table(data_dir, "pages").fillna("").sort_values("page_id").itertuples()
    ):
        payload = page.html.encode()
        first_id = first_id_by_payload.setdefault(payload, page.page_id)
        dedup_fields = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id != page.page_id
            else ("response", None)
        )
        expected.append(
            (
                page.page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *dedup_fields,
            )
        )
    assert_same_rows(actual, expected)
