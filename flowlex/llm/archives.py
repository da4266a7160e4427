"""Web archives (WARC) with a two-level capture index.

``write_archives`` stores pages as WARC records, one gzip member each, so that a record
can be read by its offset alone. A page whose payload another page already has becomes a
short revisit record. ``build_index`` sorts all captures by key (the URL with its host
reversed) into index files: compressed blocks of lines, and beside each file a sparse
directory with the first key of each block. ``find_captures`` searches the index files'
first keys, then a directory, then one block, by bisection each time, and
``read_records`` reads the records found, range by range.

Files lie in a folder that all executors reach, and are opened with ``pyarrow.fs``: a
shared disk, S3, GCS, or HDFS where its client library is installed. A task names its
files anew each time it runs, and only files in the returned tables count, so a
repeated task does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlex.session import materialize

#: Size at which a task starts another archive, lines per index block, bytes fetched at once.
ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 3000
READ_BYTES = 1 << 22
#: Longer keys end in a digest of the rest.
KEY_CHARS = 2000
CAPTURES = "key string, archive string, offset bigint, length bigint"
SHARDS = "first string, name string"
RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string, payload binary")
PAGE = "urn:x-page:"


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path in it."""
    folder = re.sub("^file:/+", "/", folder)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def capture_key(url: Column) -> Column:
    """``com,example,www)/path?query`` in lower case up to the path, without scheme, port and fragment; ``-`` for null."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")), ",")
    key = F.regexp_replace(F.concat(host, F.lit(")"), F.regexp_extract(url, parts, 2)), r"[\s\p{Cntrl}]", "%20")
    short = F.when(F.length(key) > KEY_CHARS, F.concat(F.substring(key, 1, KEY_CHARS), F.sha2(key, 256))).otherwise(key)
    return F.coalesce(short, F.lit("-"))


def with_originals(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` plus ``refers_to``: the largest id among equal payloads, for all others of at least ``min_bytes``.

    Few payloads can each hold a thousandth of all rows. Those are looked up in a
    broadcast table of under 1,000 rows, and their pages spread over all tasks.
    """
    keyed = pages.withColumn("same", F.sha2("payload", 256))
    counts = materialize(keyed.groupBy("same").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")),
                         "payloads")
    total = counts.agg(F.sum("n")).first()[0] or 0
    repeated = counts.where("n > 1")
    common = F.broadcast(repeated.where(F.col("n") * 1000 > total).select("same", F.col("original").alias("_common")))
    spread = F.when(F.col("_common").isNull(), F.col("same")).otherwise(
        F.concat(F.lit("~"), F.xxhash64("page_id", "url").cast("string")))
    found = (keyed.join(common, "same", "left").withColumn("same", spread)
             .join(repeated.select("same", "original"), "same", "left"))
    original = F.coalesce("_common", "original")
    revisits = (F.octet_length("payload") >= min_bytes) & F.coalesce(F.col("page_id") != original, original.isNotNull())
    return found.select("page_id", "url", "key", "payload", F.when(revisits, original).alias("refers_to"))


def _name(page_id: int | None) -> str:
    return f"<{PAGE}{uuid.uuid4() if page_id is None else page_id}>"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header, with the payload's length, but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    kind, body = ("response", payload) if refers_to is None else ("revisit", b"")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [("WARC-Type", kind), ("WARC-Record-ID", _name(page_id)), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", len(http) + len(body))]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\s\x00-\x1f]", "%20", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", _name(refers_to)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"".join([b"WARC/1.1\r\n", head.encode(), b"\r\n", http, body, b"\r\n\r\n"])


def _write(folder: str, date: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = storage(folder)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, key, payload, refers_to in zip(*batch.columns, strict=True):
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                data = gzip.compress(_record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date), 3)
                out.write(data)
                rows.append((key.as_py(), name, at, len(data)))
                at += len(data)
            if rows:
                yield _batch(rows, CAPTURES)
        if out is not None:
            out.close()

    return run


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(f.split() for f in schema.split(", ")), strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      names=list(names))


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_revisit_bytes: int = 0) -> DataFrame:
    """Write a WARC record per row below ``folder`` and return the captures: ``(key, archive, offset, length)``.

    A null payload is empty. Rows without an id are never referred to. Rows that repeat
    an id and its payload are all responses. An empty table writes no archive.
    """
    system, path = storage(folder)
    system.create_dir(path, recursive=True)
    named = pages.select(F.col(page_id).cast("bigint").alias("page_id"), F.col(url).alias("url"),
                         capture_key(F.col(url)).alias("key"),
                         F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialize(with_originals(named, min_revisit_bytes).mapInArrow(_write(folder, date), CAPTURES), "captures")


def _write_index(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = storage(folder)
        name, directory, at, out = uuid.uuid4().hex, [], 0, None
        lines: list[tuple] = []

        def write_block() -> None:
            nonlocal at
            data = gzip.compress("".join("\t".join(map(str, line)) + "\n" for line in lines).encode())
            out.write(data)
            directory.append((lines[0][0], at, len(data)))
            at += len(data)
            lines.clear()

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out = out or system.open_output_stream(f"{path}/{name}.cdx.gz", compression=None)
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    write_block()
        if out is None:
            return
        if lines:
            write_block()
        out.close()
        with system.open_output_stream(f"{path}/{name}.idx.gz", compression="gzip") as sparse:
            sparse.write("".join(f"{key}\t{start}\t{size}\n" for key, start, size in directory).encode())
        yield _batch([(directory[0][0], name)], SHARDS)

    return run


def build_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write the index below ``folder``; returns the first key and name of each index file, in order.

    There is one file per range of keys, so the list is as long as the shuffle has partitions.
    """
    ranged = captures.repartitionByRange("key", "archive", "offset").sortWithinPartitions("key", "archive", "offset")
    shards = materialize(ranged.select("key", "archive", "offset", "length").mapInArrow(_write_index(folder), SHARDS),
                         "index-files")
    return sorted(tuple(row) for row in shards.collect())


class IndexFile:
    """One index file: its sparse directory, and the block last read."""

    def __init__(self, folder: str, name: str):
        system, path = storage(folder)
        with system.open_input_stream(f"{path}/{name}.idx.gz", compression="gzip") as sparse:
            entries = [line.split("\t") for line in sparse.read().decode().split("\n")[:-1]]
        self.firsts = [key for key, _, _ in entries]
        self.ranges = [(int(start), int(size)) for _, start, size in entries]
        self.data = system.open_input_file(f"{path}/{name}.cdx.gz")
        self.number, self.keys, self.lines = -1, [], []

    def _load(self, number: int) -> None:
        start, size = self.ranges[number]
        text = gzip.decompress(self.data.read_at(size, start)).decode()
        self.lines = [line.split("\t") for line in text.split("\n")[:-1]]
        self.number, self.keys = number, [line[0] for line in self.lines]

    def find(self, key: str) -> Iterator[tuple[str, str, int, int]]:
        for number in range(*_candidates(self.firsts, key)):
            if number != self.number:
                self._load(number)
            for line in self.lines[bisect_left(self.keys, key):bisect_right(self.keys, key)]:
                yield key, line[1], int(line[2]), int(line[3])


def _candidates(firsts: list[str], key: str) -> tuple[int, int]:
    """The range of sorted parts that may hold ``key``, by their first keys."""
    return max(bisect_left(firsts, key) - 1, 0), bisect_right(firsts, key)


def find_captures(keys: DataFrame, shards: list[tuple[str, str]], folder: str) -> DataFrame:
    """All captures of the distinct ``key`` values; a key without any has no row.

    Each index file is searched by one task with the keys that fall into its range. A key
    with very many captures spans several files, which answer it apart.
    """
    firsts = [first for first, _ in shards]

    @F.arrow_udf("array<int>")
    def files_of(values: pa.Array) -> pa.Array:
        return pa.array([list(range(*_candidates(firsts, v))) for v in values.to_pylist()], pa.list_(pa.int32()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, index, found = None, None, []
        for batch in batches:
            for file, key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file != number:
                    number, index = file, IndexFile(folder, shards[file][1])
                for capture in index.find(key):
                    found.append(capture)
                    if len(found) == 10_000:
                        yield _batch(found, CAPTURES)
                        found = []
        if found:
            yield _batch(found, CAPTURES)

    asked = keys.select("key").distinct().select(F.explode(files_of("key")).alias("file"), "key")
    return asked.repartition("file").sortWithinPartitions("file", "key").mapInArrow(run, CAPTURES)


def _parse(data: bytes, payloads: bool) -> tuple:
    """A record as a row of ``RECORDS``."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\r\nContent-Length: ([0-9]+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        found = base64.b32encode(hashlib.sha1(body).digest()).decode()
        if (len(body), found) != (size, digest):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}: {found} instead of {digest}")

    def page(name: str | None) -> int | None:
        number = re.fullmatch(rf"<{PAGE}(-?[0-9]+)>", name or "")
        return int(number[1]) if number else None

    return (page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            page(fields.get("WARC-Refers-To")), size, digest, body if payloads and fields["WARC-Type"] == "response" else None)


def _read(folder: str, payloads: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = storage(folder)
        name, file, held, begin = None, None, b"", 0
        for batch in batches:
            rows, size = [], 0
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if archive != name:
                    name, file, held, begin = archive, system.open_input_file(f"{path}/{archive}"), b"", 0
                if offset < begin or offset + length > begin + len(held):
                    held, begin = file.read_at(max(length, READ_BYTES), offset), offset
                rows.append(_parse(gzip.decompress(held[offset - begin:offset - begin + length]), payloads))
                size += len(rows[-1][-1] or b"")
                if size >= READ_BYTES:
                    yield _batch(rows, RECORDS)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, RECORDS)

    return run


def read_records(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of ``captures``: page, URL, type, what a revisit refers to, size and digest of the full payload.

    White space in a URL comes back as ``%20``. ``payload`` is null for revisits (read the page that they refer to) and without
    ``payloads``. Neighbouring records are fetched together. A record whose payload does
    not have its stated length and digest is an error.
    """
    part = F.floor(F.col("offset") / (16 * READ_BYTES)).alias("part")
    dealt = captures.select("archive", "offset", "length", part).repartition("archive", "part").sortWithinPartitions(
        "archive", "offset")
    return dealt.select("archive", "offset", "length").mapInArrow(_read(folder, payloads), RECORDS)
