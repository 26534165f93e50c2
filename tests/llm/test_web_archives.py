"""Tests for web archive round trips and for reading third-party WACZ packages. All pages are synthetic."""

import base64
import gzip
import hashlib
import json
import zipfile
import zlib
from contextlib import suppress

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from postlens.llm import warc_records, zip_directory
from postlens.llm.web_archives import (
    find_packages,
    read_indexes,
    read_records,
    write_web_archives,
)
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

PAGE_SCHEMA = "page_id bigint, url string, html string, digest string"
FIELDS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def compute_reference_records(pages, min_revisit_bytes=0):
    first_id_by_payload = {}
    for page in sorted(
        pages, key=lambda page: (page["page_id"] is None, page["page_id"] or 0)
    ):
        payload = (page["html"] or "").encode()
        is_revisit = (
            len(payload) >= min_revisit_bytes
            and first_id_by_payload.setdefault(payload, page["page_id"])
            != page["page_id"]
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield dict(zip(FIELDS, (page["page_id"], len(payload), digest, *type_and_ref)))


def generate_edge_case_pages():
    htmls = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        *["<p>hot</p>" * 9] * 40,
    ]
    urls = [
        None,
        "",
        "http://x.example/a b\r\nWARC-Type: é",
        "https://www.x.example/?q=%20#top",
        "http://[broken",
    ]
    pages = [
        {"page_id": 30 - i, "url": urls[i % len(urls)], "html": html}
        for i, html in enumerate(htmls)
    ]
    return [
        *pages,
        pages[-1],
        pages[-2],
        pages[-1] | {"page_id": None},
        {"page_id": None, "html": "alone"},
    ]


@pytest.mark.parametrize("least", [0, 20])
def test_round_trip(spark, tmp_path, as_if_huge, least):
    pages = generate_edge_case_pages()
    packages = write_web_archives(
        create_df(spark, pages, PAGE_SCHEMA),
        str(tmp_path / "out [1]"),
        least,
        package_bytes=3000,
    )
    records = collect_rows(read_records(read_indexes(packages), range_bytes=1000))
    assert_same_rows(
        [{name: row[name] for name in FIELDS} for row in records],
        compute_reference_records(pages, least),
    )
    payloads = {row["record_id"]: row["payload"] for row in records}
    payload_refs = [
        (row["page_id"], row["refers_to_record"] or row["record_id"]) for row in records
    ]
    restored = [
        {"page_id": page_id, "html": payloads[record_id]}
        for page_id, record_id in payload_refs
    ]
    assert_same_rows(
        restored,
        [
            {"page_id": page["page_id"], "html": (page["html"] or "").encode()}
            for page in pages
        ],
    )

    for path in (tmp_path / "out [1]").glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )


def test_ignores_files_from_failed_task_attempt(spark, tmp_path, monkeypatch):
    format_record = warc_records.format_record
    pages = generate_edge_case_pages()

    def fail_once(page, captured_at):
        if page["page_id"] == 0 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        return format_record(page, captured_at)

    monkeypatch.setattr(warc_records, "format_record", fail_once)
    packages = write_web_archives(
        create_df(spark, pages, PAGE_SCHEMA).coalesce(1),
        str(tmp_path),
        package_bytes=3000,
    )
    assert len(list(tmp_path.glob("*.wacz"))) > packages.count()
    assert_same_rows(
        read_records(read_indexes(packages)).select(FIELDS),
        compute_reference_records(pages),
    )


def test_empty_input_produces_no_packages(spark, tmp_path):
    assert (
        collect_rows(
            read_records(
                read_indexes(
                    write_web_archives(create_df(spark, [], PAGE_SCHEMA), str(tmp_path))
                )
            )
        )
        == []
    )


def build_warc_record(url, block, extra_headers=""):
    headers = f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n {url}\r\nContent-Type: application/http\r\n{extra_headers}"
    return f"{headers}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()


def write_third_party_package(
    path, compression=zipfile.ZIP_STORED, comment=b"a comment"
):
    """Write two WARC files, indexed by classic CDX and CDXJ. The last record deliberately has a wrong digest."""
    chunked_response = "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhe\r\n3\r\nllo\r\n0\r\n\r\n"
    chunked_record = build_warc_record("http://a.example/", chunked_response)
    valid_record = gzip.compress(
        build_warc_record("http://b.example/", "HTTP/1.1 200 OK\r\n\r\nworld")
    )
    wrong_digest = f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n"
    invalid_record = gzip.compress(
        build_warc_record("http://c.example/", "HTTP/1.1 200 OK\r\n\r\nx", wrong_digest)
    )
    entries = [
        ("http://b.example/", 0, len(valid_record)),
        ("http://c.example/", len(valid_record), len(invalid_record)),
    ]
    locations = [
        {"url": url, "offset": str(offset), "length": length}
        for url, offset, length in entries
    ]
    lines = [json.dumps(location | {"filename": "é.warc.gz"}) for location in locations]
    with zipfile.ZipFile(path, "w", compression) as package:
        package.comment = comment
        package.writestr("archive/a.warc", chunked_record)
        package.writestr("archive/é.warc.gz", valid_record + invalid_record)
        classic_cdx = f" CDX N b a m s k r M S V g\nexample,a)/ 2020 http://a.example/ - 200 - - - {len(chunked_record)} 0 a.warc"
        package.writestr("indexes/a.cdx", classic_cdx, zipfile.ZIP_DEFLATED)
        package.writestr(
            "indexes/b.cdx.gz",
            b"".join(gzip.compress(f"key 2020 {line}\n".encode()) for line in lines),
        )


@pytest.mark.parametrize("zip64_from", [0, 2**31])
def test_zip_directory_matches_stdlib_zipfile(tmp_path, monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    write_third_party_package(tmp_path / "a.zip")
    data = (tmp_path / "a.zip").read_bytes()
    assert (b"PK\x06\x06" in data) == (zip64_from == 0)
    with zipfile.ZipFile(tmp_path / "a.zip") as package, pa.BufferReader(data) as file:
        members = zip_directory.read_directory(file)
        contents = {
            member.name: b"".join(zip_directory.iter_member_chunks(file, member))
            for member in members
        }
        assert contents == {name: package.read(name) for name in package.namelist()}
    for truncated in (b"", data[:10], data[:-1], data[200:]):
        with pytest.raises(ValueError):
            zip_directory.read_directory(pa.BufferReader(truncated))


def test_corrupt_bytes_raise_only_expected_errors(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 0)
    write_third_party_package(tmp_path / "a.zip")
    data = (tmp_path / "a.zip").read_bytes()
    for offset, byte in enumerate(data):
        # Deliberately corrupt one byte at a time.
        file = pa.BufferReader(
            data[:offset] + bytes([byte ^ 0xFF]) + data[offset + 1 :]
        )
        with suppress(ValueError, zlib.error):
            for member in zip_directory.read_directory(file):
                b"".join(zip_directory.iter_member_chunks(file, member))


def test_rejects_truncated_index():
    index = gzip.compress(b"one\n") + gzip.compress(b"two\n")
    assert (
        b"".join(zip_directory.inflate([index[:30], index[30:]], warc_records.GZIP))
        == b"one\ntwo\n"
    )
    with pytest.raises(ValueError, match="cut off"):
        list(zip_directory.inflate([index[:30]], warc_records.GZIP))


def test_reads_only_selected_records_from_third_party_package(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 0)
    write_third_party_package(
        tmp_path / "crawl 1.wacz",
        comment=b"PK\x05\x06 is also how the end record starts",
    )
    packages = find_packages(spark, str(tmp_path))
    entries = read_indexes(packages.union(packages))
    records = read_records(entries.filter("url != 'http://c.example/'")).select(
        "url", "payload"
    )
    assert dict(records.collect()) == {
        "http://a.example/": b"hello",
        "http://b.example/": b"world",
    }
    with pytest.raises(
        PythonException, match="crawl 1.wacz cannot be read.*does not match its digest"
    ):
        read_records(entries).collect()


def test_zip_compressed_archives_raise_error_with_package_name(spark, tmp_path):
    write_third_party_package(tmp_path / "packed.zip", zipfile.ZIP_DEFLATED)
    with pytest.raises(
        PythonException, match="packed.zip cannot be read: its archives are compressed"
    ):
        read_indexes(find_packages(spark, str(tmp_path))).collect()
