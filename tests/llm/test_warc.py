"""Tests for writing and range-reading ZIP-packaged WARC files. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tablemill.llm.jobs import page_archive
from tablemill.llm.warc_reader import (
    fetch_spans,
    read_index,
    read_packages,
    read_records,
    resolve_revisits,
)
from tablemill.llm.warc_record import parse_record
from tablemill.llm.warc_writer import write_packages
from tablemill.llm.zip_directory import list_members
from tablemill.sources.tables import from_rows
from tests.compare import assert_rows
from tests.llm.corpus import LONG_TEXT, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def build_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, (data, method) in members.items():
            package.writestr(name, data, method)
    return buffer.getvalue()


def make_third_party_package(
    spark, folder, records, index_name="index.cdx", index_method=0, warc_method=0
):
    """Write a WACZ package as a third-party tool might, with non-gzipped records and index numbers as strings."""
    offsets = [sum(map(len, records[:count])) for count in range(len(records))]
    spans = zip(offsets, map(len, records))
    entries = [
        {"filename": "a.warc", "offset": str(offset), "length": str(length)}
        for offset, length in spans
    ]
    index = "\n".join(
        f"org,example)/ 2020 {json.dumps(entry)}" for entry in entries
    ).encode()
    if index_name.endswith(".gz"):
        index = gzip.compress(index[:50]) + gzip.compress(index[50:])
    path = folder / "foreign.wacz"
    members = {
        f"indexes/{index_name}": (index, index_method),
        "archive/a.warc": (b"".join(records), warc_method),
    }
    path.write_bytes(build_zip(members))
    return from_rows(
        spark, [(path.as_uri(),), (path.as_uri(),), (None,)], "path string"
    )


def make_resource_record(payload):
    digest = base64.b32encode(hashlib.sha1(payload).digest())
    warc_header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:" + digest
    )
    return b"%s\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (
        warc_header,
        len(payload),
        payload,
    )


def make_http_record(
    warc_type, record_id, body, digest_input, http_header=b"Server: test"
):
    """Build a WARC record with the SHA-256 of ``digest_input`` as its payload digest and no WARC-Refers-To header."""
    block = b"HTTP/1.1 200 OK\r\n%s\r\n\r\n%s" % (http_header, body)
    warc_header = (
        f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\nContent-Type: application/http\r\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(digest_input).hexdigest()}\r\nContent-Length: {len(block)}"
    )
    return b"%s\r\n\r\n%s\r\n\r\n" % (warc_header.encode(), block)


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_zip_members_from_central_directory(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 3)
    contents = {"first": b"one two", "empty": b"", "å/霧": b"PK\x05\x06" * 9}
    data = build_zip(
        {name: (content, 0) for name, content in contents.items()},
        comment=b"PK\x05\x06" + bytes(30),
    )
    assert (b"PK\x06\x06" in data) == zip64
    members = list_members(pa.BufferReader(data))
    assert {
        member.name: data[member.offset : member.offset + member.size]
        for member in members
    } == contents


@pytest.mark.parametrize("kept_bytes", [0, 10, -1])
def test_rejects_truncated_zip_file(kept_bytes):
    with pytest.raises(ValueError, match="ZIP"):
        list(
            list_members(
                pa.BufferReader(build_zip({"a": (b"content", 0)})[:kept_bytes])
            )
        )


def test_pages_round_trip_across_multiple_packages_and_ranges(spark, tmp_path):
    pages = [
        (n, f"http://example.org/{n}", f"{prose(n, 50)}\r\n\r\nWARC/1.1\r\n")
        for n in range(60)
    ]
    pages.append((60, "u", LONG_TEXT))
    manifest_df = write_packages(
        with_conflicting_columns(from_rows(spark, pages, PAGES_SCHEMA)),
        f"{tmp_path}/a b",
        package_bytes=2000,
    )
    records_df = read_packages(manifest_df, range_bytes=300).selectExpr(
        "int(headers['page-id'])", "payload", "error"
    )
    assert_rows(
        records_df, [(page_id, html.encode(), None) for page_id, _, html in pages]
    )

    packages = [
        zipfile.ZipFile(path) for path in Path(tmp_path, "a b").glob("packages/*")
    ]
    assert len(packages) == manifest_df.count() > 8 and not any(
        package.testzip() for package in packages
    )
    assert (
        sum(
            gzip.decompress(package.read("archive/data.warc.gz")).count(b"WARC-Type")
            for package in packages
        )
        == 61
    )


def test_deduplicates_large_payloads_and_preserves_edge_case_pages(spark, tmp_path):
    large, small = "é" * 500, "x" * 999
    pages = [(n, f"http://example.org/{n}", large) for n in range(40)]
    pages += [pages[3], (None, None, large), (52, "u", None), (53, "u", "")]
    pages += [
        (50, "a b\r\nWARC-Type: revisit", small),
        (51, "", small),
        (51, "", small),
    ]
    from_rows(spark, pages, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        dedup_fields = (
            ("revisit", 39) if html == large and page_id != 39 else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *dedup_fields)
        )
    assert_rows(
        page_archive(spark, str(tmp_path), f"{tmp_path}/out").drop("url"), expected
    )
    records_df = read_packages(spark.read.parquet(f"{tmp_path}/out/manifest"))
    assert records_df.filter("length(payload) = 1000").count() == 1


def test_empty_input_produces_no_records(spark, tmp_path):
    from_rows(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert page_archive(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "index_name, index_method",
    [("index.cdx", 0), ("index.cdxj", 8), ("index.cdx.gz", 0)],
)
def test_reads_third_party_packages_and_reports_corrupt_records(
    spark, tmp_path, index_name, index_method
):
    corrupt_records = [
        make_resource_record(b"intact").replace(b"intact", b"broken"),
        b"\x1f\x8b rubbish",
    ]
    records = [
        make_resource_record(b"first"),
        *corrupt_records,
        make_resource_record(b""),
    ]
    result_df = read_packages(
        make_third_party_package(spark, tmp_path, records, index_name, index_method),
        range_bytes=7,
    )
    assert_rows(
        result_df.selectExpr("payload", "error IS NULL"),
        [(b"first", True), (b"", True), *[(None, False)] * 2],
    )


@pytest.mark.parametrize(
    "flaw, message",
    [({"warc_method": 8}, "not stored"), ({"index_name": "notes.txt"}, "index")],
)
def test_rejects_package_without_range_read_support(spark, tmp_path, flaw, message):
    with pytest.raises(PythonException, match=f"foreign.wacz: .*{message}"):
        read_packages(
            make_third_party_package(
                spark, tmp_path, [make_resource_record(b"x")], **flaw
            )
        )


def test_reads_only_records_selected_from_index(spark, tmp_path):
    pages = [
        (n, f"http://{'example.org' if n % 5 else 'example.com'}/{n}", prose(n, 20))
        for n in range(20)
    ]
    index_df = read_index(
        write_packages(from_rows(spark, pages, PAGES_SCHEMA), f"{tmp_path}/out")
    )
    selected_df = index_df.filter(
        "url LIKE 'http://example.com/%' AND mime = 'text/html' AND timestamp > '2020'"
    )
    entries_df = with_conflicting_columns(
        selected_df.union(selected_df).unionByName(
            selected_df.drop("offset"), allowMissingColumns=True
        )
    )
    assert_rows(
        read_records(entries_df).select("payload"),
        [(html.encode(),) for _, _, html in pages[::5]],
    )


def test_fetch_spans_coalesces_nearby_reads_and_skips_large_gaps():
    data = LONG_TEXT.encode()
    file = Mock(wraps=pa.BufferReader(data))
    spans = [(10, 50), (20, 5), (100, 7), (300_000, 9)]
    assert list(fetch_spans(file, spans[::-1] * 2)) == [
        (offset, data[offset : offset + size]) for offset, size in spans
    ]
    assert [call.args for call in file.read_at.call_args_list] == [
        (97, 10),
        (9, 300_000),
    ]


def test_chunked_response_accepts_raw_or_decoded_body_and_digest():
    chunked = b"4;x=y\r\nab\r\n\r\nA\r\n0123456789\r\n0\r\n\r\n"
    decoded = b"ab\r\n0123456789"
    header = b"Transfer-Encoding: chunked"
    for body, digest_input in [
        (chunked, decoded),
        (chunked, chunked),
        (decoded, decoded),
    ]:
        assert (
            parse_record(make_http_record("response", "a", body, digest_input, header))[
                "payload"
            ]
            == decoded
        )
    assert (
        parse_record(make_http_record("response", "a", chunked, chunked))["payload"]
        == chunked
    )
    with pytest.raises(ValueError, match="digest"):
        parse_record(make_http_record("response", "a", chunked, b"other", header))


def test_resolves_revisit_by_digest_when_refers_to_is_missing(spark, tmp_path):
    records = [
        make_http_record("response", record_id, b"shared", b"shared")
        for record_id in "cab"
    ]
    records += [
        make_http_record("revisit", "d", b"", b"shared"),
        make_http_record("revisit", "e", b"", b"absent"),
    ]
    resolved_df = resolve_revisits(
        read_packages(make_third_party_package(spark, tmp_path, records))
    )
    result_df = resolved_df.selectExpr(
        "headers['warc-record-id']",
        "payload_bytes",
        "original_headers['warc-record-id']",
    )
    assert_rows(
        result_df,
        [
            *[(record_id, 6, None) for record_id in "abc"],
            ("d", 6, "a"),
            ("e", None, None),
        ],
    )
