"""Web archives: round trips, revisits and the two-level index, against the pages in memory."""

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from flowlex.llm import archives, queries

SCHEMA = "page_id bigint, url string, html string"


def _pages():
    pages = [(i, f"http://h{i % 7}.example.org/{i % 11}?q={i}", f"<p>page {i % 30} é</p>\r\n\r\n") for i in range(90)]
    pages += [(100 + i, "http://one.example.org/", "same") for i in range(40)]
    return pages + [(200, None, None), (201, "", ""), (202, "http://x.org/a b\r\nc", "x" * 300_000), (-5, "q", "minus"),
                    (203, "HTTP://User@WWW.Example.org:80/A#b", "unique"), (204, "http://[bad", "same"),
                    (205, "http://long.org/" + "a" * 5000, "long"), (205, "http://long.org/" + "a" * 5000, "long")]


def _expected(pages):
    largest = {}
    for page, _, html in pages:
        largest[html or ""] = max(page, largest.get(html or "", page))
    rows = []
    for page, _, html in pages:
        data, first = (html or "").encode(), largest[html or ""]
        rows.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if page == first else "revisit", None if page == first else first))
    return sorted(rows, key=repr)


@pytest.fixture()
def small_parts(monkeypatch):
    """Blocks and archives so small that searches cross several of them."""
    monkeypatch.setattr(archives, "BLOCK_LINES", 4)
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", 3000)
    monkeypatch.setattr(archives, "READ_BYTES", 1000)


def test_query_returns_every_page(spark, tmp_dir, small_parts):
    pages = _pages()
    spark.createDataFrame(pages, SCHEMA).repartition(4).write.parquet(f"{tmp_dir}/pages.parquet")
    found = queries.archived_pages(spark, tmp_dir).collect()
    assert sorted(map(tuple, found), key=repr) == _expected(pages)


def test_no_pages(spark, tmp_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_dir}/pages.parquet")
    assert queries.archived_pages(spark, tmp_dir).collect() == []


def test_lookup_reads_payloads_of_one_address(spark, tmp_dir, small_parts):
    folder = f"{tmp_dir}/web"
    pages = spark.createDataFrame([*_pages(), (None, "http://none.org", "same"), (None, "http://none.org", "alone")], SCHEMA)
    index = archives.build_index(archives.write_archives(pages, folder, min_revisit_bytes=5), folder)
    urls = spark.createDataFrame([("https://one.example.org/#top",), ("http://absent.org/",), ("http://none.org",)], "url string")
    found = archives.find_captures(urls.select(archives.capture_key(F.col("url")).alias("key")), index, folder)
    rows = archives.read_records(found, folder).collect()
    # Payloads under five bytes are stored each time.
    assert sorted((r.page_id or 0, r.record_type, bytes(r.payload).decode()) for r in rows) == [
        (0, "response", "alone"), (0, "response", "same"), *((100 + i, "response", "same") for i in range(40))]


def test_archives_are_plain_warc_files(spark, tmp_dir):
    pages = spark.createDataFrame([(1, "http://a.org/", "text"), (2, "http://b.org/", "text")], SCHEMA).coalesce(1)
    captures = archives.write_archives(pages, f"{tmp_dir}/web").collect()
    for capture in captures:
        with open(f"{tmp_dir}/web/{capture.archive}", "rb") as file:
            file.seek(capture.offset)
            record = gzip.decompress(file.read(capture.length))
        head, _, rest = record.partition(b"\r\n\r\n")
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert int(re.search(rb"\r\nContent-Length: (\d+)", head)[1]) == len(rest) - 4


def test_damaged_payload_is_an_error():
    record = archives._record(1, "http://a.org/", b"text", None, "2024-01-01T00:00:00Z")
    assert archives._parse(record, True)[-1] == b"text"
    with pytest.raises(ValueError, match="damaged"):
        archives._parse(record.replace(b"\r\n\r\ntext", b"\r\n\r\ntest"), True)
