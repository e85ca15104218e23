"""Tests for writing WARC archives and reading them back through their index."""

import gzip
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PythonException

from offerlink.llm import queries, warc
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns
from tests.support import to_multiset, parse_utc, values

# The last payload is crafted to look like a WARC record boundary.
PAYLOADS = [
    *EDGE_CASE_TEXTS,
    "x" * 999,
    "é" * 500,
    prose(1, 800_000),
    "\r\n\r\nWARC/1.1\r\n" * 99,
]
PAGES = [(n, f"http://a.test/{n}", html) for n, html in enumerate(PAYLOADS * 3)]


def test_pages_round_trip_across_multiple_files(spark, tmp_path):
    rows = [*PAGES, PAGES[-1], (None, None, "no id")]
    pages = with_conflicting_columns(table(spark, "pages", rows))

    index = warc.write_archives(pages, str(tmp_path / "a folder é"), file_bytes=1_000)

    expected = Counter((page_id, url, html or "") for page_id, url, html in rows)
    assert to_multiset(warc.read_pages(index)) == expected
    assert values(warc.read_pages(index, index.filter("page_id = 9"))) == [PAGES[9]]
    assert len(list(tmp_path.glob("*/archives/*.warc.gz"))) > 8
    rebuilt_index = warc.index_archives(spark, str(tmp_path / "a folder é/archives"))
    assert to_multiset(rebuilt_index.drop("file")) == to_multiset(index.drop("file"))


def test_third_party_archives_are_indexed_and_read(spark, tmp_path):
    def make_record(warc_type: str, content_type: str, block: str) -> bytes:
        header = f"warc-type: {warc_type}\r\nWARC-Record-ID: <urn:{warc_type}>\r\nContent-Type: {content_type}"
        text = f"WARC/1.0\r\n{header}\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
        return gzip.compress(text.encode())

    warcinfo = make_record("warcinfo", "application/warc-fields", "a: b\r\n\r\nc")
    response = make_record("response", "application/http", "HTTP/1.0 200 OK\r\n\r\nabc")
    (tmp_path / "whole.warc.gz").write_bytes(warcinfo + response)

    records = warc.read_records(warc.index_archives(spark, str(tmp_path)))

    payloads = dict(values(records, "record_id", "payload"))
    assert payloads == {"urn:warcinfo": b"a: b\r\n\r\nc", "urn:response": b"abc"}
    (tmp_path / "cut.warc.gz").write_bytes(warcinfo + response[:-9])
    with pytest.raises(PythonException, match="cut off"):
        warc.index_archives(spark, str(tmp_path)).collect()


def test_record_follows_warc_spec_and_prevents_header_injection(spark, tmp_path):
    pages = table(spark, "pages", [(7, "http://a.test/é\r\nWARC-Type: x", "abc")])

    warc.write_archives(
        pages, str(tmp_path), fetched_at=parse_utc("2024-05-06T07:08:09")
    )

    [file] = tmp_path.glob("archives/*")
    header_text, block = (
        gzip.decompress(file.read_bytes()).decode().split("\r\n\r\n", 1)
    )
    version, *headers = header_text.split("\r\n")
    assert version == "WARC/1.1" and block.endswith("\r\n\r\nabc\r\n\r\n")
    assert set(headers) >= {
        "WARC-Type: response",
        "WARC-Date: 2024-05-06T07:08:09Z",
        "WARC-Target-URI: http://a.test/%C3%A9%0D%0AWARC-Type:%20x",
        "WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
        f"Content-Length: {len(block) - 4}",
    }


def test_decodes_only_selected_records_and_detects_corruption(spark, tmp_path):
    pages = table(spark, "pages", [(n, None, prose(n)) for n in range(3)]).coalesce(1)
    index = warc.write_archives(pages, str(tmp_path))
    [(offset, length)] = values(index.filter("page_id = 1"), "offset", "length")
    [file] = Path(tmp_path).glob("archives/*")
    # Simulate corruption by overwriting the middle of one record.
    with file.open("r+b") as archive:
        archive.seek(offset + length // 2)
        archive.write(b"damage")

    intact_df = warc.read_records(index.filter("page_id != 1"))

    assert dict(values(intact_df, "page_id", "payload")) == {
        n: prose(n).encode() for n in (0, 2)
    }
    with pytest.raises(PythonException):
        warc.read_records(index).collect()


def test_nearby_ranges_coalesce_into_bounded_reads():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 80), (80, 90), (90, 500)]

    reads = list(warc.coalesce_ranges(ranges, max_gap_bytes=5, max_read_bytes=50))

    assert reads == [ranges[:3], ranges[3:5], ranges[5:6], ranges[6:]]
