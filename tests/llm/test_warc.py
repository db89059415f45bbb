"""Tests for WARC round trips and for assembling captures from other crawlers' archives.

All pages, hosts and corrupt archives are synthetic.
"""

import gzip
import hashlib
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest

from haulview.llm import warc
from tests.llm.corpora import sorted_tuples, write_corpus_table

NOON = datetime(2026, 1, 15, 7, tzinfo=timezone(timedelta(hours=-5)))
PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})


def round_trip_warc(spark, folder, rows):
    table = pa.Table.from_pylist(
        [dict(zip(PAGES.names, row, strict=True)) for row in rows], PAGES
    )
    pages = write_corpus_table(spark, folder, table, "pages").selectExpr(
        "*",
        "if(page_id > 1, 'GET / HTTP/1.1\\r\\n\\r\\n', NULL) AS sent",
        "1 payload",
        "2 digest",
    )
    warc.write_archives(pages, str(folder / "archives"), NOON, request="sent")
    return warc.assemble_captures(warc.read_records(spark, str(folder / "archives")))


def make_warc_record(record_type, record_id, *concurrent_ids, block=b"", extra=""):
    concurrent_headers = "".join(
        f"WARC-Concurrent-To: <{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:<{record_id}>\r\n{concurrent_headers}{extra}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_round_trip_preserves_pages_and_stores_large_duplicates_as_revisits(
    spark, tmp_path
):
    large, small = "ñ" * 500, "x" * 999
    embedded_warc = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0🚚\r\n\r\n"
    rows = [
        (1, "http://a.test/", large),
        (10, "http://b.test/", large),
        (9, "http://c.test/", large),
        (9, "http://c.test/", large),
        (None, "http://d.test/", large),
        (2, None, small),
        (3, "http://e.test/\r\nWARC-Type: resource", small),
        (-4, "http://f.test/ü", None),
        (5, "", embedded_warc),
        *[(6, "http://g.test/", "long " * 1_000_000)] * 2,
    ]
    sanitized_urls = {2: "about:blank", 3: "http://e.test/%0D%0AWARC-Type: resource"}

    def build_expected_row(page_id, url, html):
        payload = (html or "").encode()
        is_revisit = html == large and page_id != 10
        type_and_reference = ("revisit", 10) if is_revisit else ("response", None)
        digest = hashlib.sha1(payload).hexdigest()
        return (
            page_id,
            sanitized_urls.get(page_id, url),
            *type_and_reference,
            payload,
            len(payload),
            digest,
        )

    captures = round_trip_warc(spark, tmp_path, rows)
    index = warc.page_index(captures, "payload", "payload_bytes", "payload_digest")
    assert sorted_tuples(index.collect()) == sorted_tuples(
        build_expected_row(*row) for row in rows
    )
    capture_rows = captures.collect()
    assert sorted(len(row.requests) for row in capture_rows) == [0] * 3 + [1] * 8
    assert {row.response.date for row in capture_rows} == {"2026-01-15T12:00:00Z"}
    content = b"".join(
        gzip.decompress(f.read_bytes()) for f in tmp_path.glob("archives/*.gz")
    )
    assert content.count(large.encode()) == 1


def test_empty_input_returns_no_captures(spark, tmp_path):
    assert warc.page_index(round_trip_warc(spark, tmp_path, [])).count() == 0


def test_concurrent_records_are_joined_across_archives_in_either_direction(
    spark, tmp_path
):
    extra_headers = "Content-Type: application/http\r\nNote: folded\r\n\tline\r\n"
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record(
            "response",
            "a",
            "a-request",
            block=b"HTTP/1.1 200 OK\r\n\r\n\xff\xfe",
            extra=extra_headers,
        ),
        make_warc_record("request", "b-request", "b"),
        make_warc_record("metadata", "b-note-2", "b-request", "b"),
        make_warc_record("request", "orphan", "lost"),
    ]
    gzip_records = [
        make_warc_record("request", "a-request"),
        make_warc_record("metadata", "a-note", "a-request"),
        make_warc_record("revisit", "b"),
        *[make_warc_record("metadata", "b-note-1", "b")] * 2,
        make_warc_record("resource", "c"),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))

    records = warc.read_records(spark, str(tmp_path))
    capture_rows = warc.assemble_captures(records).collect()
    assert sorted(
        (
            row.capture_id,
            row.response and row.response.record_type,
            [request.record_id for request in row.requests],
            [record.record_id for record in row.metadata],
        )
        for row in capture_rows
    ) == [
        ("<a>", "response", ["<a-request>"], ["<a-note>"]),
        ("<b>", "revisit", ["<b-request>"], ["<b-note-1>", "<b-note-2>"]),
        ("<c>", "resource", [], []),
        ("<orphan>", None, ["<orphan>"], []),
    ]
    response = min(capture_rows, key=lambda row: row.capture_id).response
    assert (response.http_head, response.payload) == ("HTTP/1.1 200 OK", b"\xff\xfe")
    assert response.other_fields == {"note": "folded line"}
    stripped_response = (
        warc.drop_response_payloads(records).where("record_id = '<a>'").first()
    )
    assert (stripped_response.payload, stripped_response.payload_digest) == (
        None,
        response.payload_digest,
    )


@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        make_warc_record("response", "a", block=b"0123456789")[:-8],
        gzip.compress(b"WARC/1.0")[:-9],
    ],
    ids=["no archive", "cut record", "cut gzip"],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(Exception, match="bad.warc is not a whole WARC archive"):
        warc.read_records(spark, str(tmp_path)).collect()
