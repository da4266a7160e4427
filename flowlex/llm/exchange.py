"""Finding equal content between texts: keys meet by value, marks go back to their texts.

Both repeat finders send one entry (key, document, position) for each place they
consider, several per sentence. As single rows these would outweigh the corpus, so
entries travel packed: tasks deal them into buckets by key and compress each bucket's
columns. The number of buckets follows the amount of text, so what meets in one task
stays the same at any size. A key that many documents share is settled where it can be:
of what one task gathers at a time, two entries stand for all whose answer is known.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlex.llm.texts import per_value
from flowlex.session import materialize

#: Text per bucket, in characters.
BUCKET_CHARS = 10_000_000
#: Entries a task gathers before it sends them.
FLUSH_ENTRIES = 500_000
RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
#: Odd numbers that spread hashes over 64 bits.
FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Rows without an id are numbered from here down, so that they rank behind all others.
LAST_ID = (1 << 63) - 1


def squeeze(*columns: np.ndarray) -> bytes:
    """Compress equally long columns; bytes of equal weight lie together."""
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns]
    return zstandard.compress(b"".join(planes), 1)


def unsqueeze(data: bytes, n: int, *types: type) -> list[np.ndarray]:
    raw, at, columns = np.frombuffer(zstandard.decompress(data), np.uint8), 0, []
    for kind in types:
        width = np.dtype(kind).itemsize
        columns.append(np.ascontiguousarray(raw[at:at + n * width].reshape(width, n).T).view(kind).reshape(n))
        at += n * width
    return columns


def n_buckets(texts: DataFrame) -> int:
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    return 1 + chars // BUCKET_CHARS


def texts_by_id(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """``(doc_id, text)`` with the text as bytes, and ``(doc_id, numbered)`` of the rows that had no id.

    A null text is empty. Each row without an id gets a number of its own, which is stored,
    since marks come back by it.
    """
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    numbered = materialize(texts.where("doc_id IS NULL").select(
        (F.lit(LAST_ID) - F.monotonically_increasing_id()).alias("doc_id"), "text", F.lit(True).alias("numbered")),
        "texts-without-id")
    # No null is left, but only coalesce tells the planner: both joins with the texts then share one shuffle.
    every = texts.where("doc_id IS NOT NULL").union(numbered.select("doc_id", "text")).select(
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), "text")
    return every, numbered.select("doc_id", "numbered")


def own_ids(rows: DataFrame, numbered: DataFrame) -> DataFrame:
    """``rows`` with a null id again where :func:`texts_by_id` gave a number."""
    return rows.join(numbered, "doc_id", "left").withColumn(
        "doc_id", F.when(F.col("numbered").isNull(), F.col("doc_id"))).drop("numbered")


def dealt(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Entry numbers of each bucket that has any."""
    own = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(own, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(own[order]) != 0]) if len(own) else []
    for start, end in zip(starts, [*starts[1:], len(own)], strict=True):
        yield int(own[order[start]]), order[start:end]


def by_key(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of entries by key, then id, and where each key starts in it."""
    order = np.lexsort((ids, keys))
    ordered = keys[order]
    return order, np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])


def known(keys: np.ndarray, ids: np.ndarray, repeated: Callable) -> np.ndarray:
    """Entries already sure to be repeated, but for the first and last of each key, which tell the others."""
    order, starts = by_key(keys, ids)
    inner = repeated(ids[order], starts)
    inner[starts] = inner[np.r_[starts[1:], len(keys)] - 1] = False
    found = np.empty(len(keys), bool)
    found[order] = inner
    return found


def settled_bucket(key: int) -> int:
    """A bucket for what needs no comparison; these are negative and spread like keys."""
    return -1 - (int(key) >> 1)


def send(entries: Callable, repeated: Callable, buckets: int) -> Callable:
    """A task function that sends ``entries(text, ...) -> (keys, places)`` of every row, packed by bucket."""
    def flush(held: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys = np.concatenate([k for _, k, _ in held])
        places = np.concatenate([p for _, _, p in held]).astype(np.uint32)
        ids = np.repeat(np.array([d for d, _, _ in held], np.int64), [len(k) for _, k, _ in held])
        settled = known(keys, ids, repeated)
        open_ones, rows = np.flatnonzero(~settled), []
        parts = [(bucket, open_ones[own]) for bucket, own in dealt(keys[open_ones], buckets)]
        if settled.any():
            parts.append((settled_bucket(keys[0]), np.flatnonzero(settled)))
            keys[settled] = 0  # no longer needed, and zeros take no room
        for bucket, own in parts:
            steps = np.diff(ids[own], prepend=0)
            rows.append((bucket, len(own), squeeze(keys[own], steps, places[own])))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["bucket", "n", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                doc = row[0].as_py()
                keys, places = entries(*row[1:])
                if len(keys):
                    held.append((doc, keys, places))
                    size += len(keys)
                if size >= FLUSH_ENTRIES:
                    yield flush(held)
                    held, size = [], 0
        if held:
            yield flush(held)

    return run


def bucketwise(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """Each bucket with its rows, one after the other; a task may get several, in order."""
    held, current = [], None
    for batch in batches:
        for bucket, *rest in zip(*batch.columns, strict=True):
            if bucket.as_py() != current and held:
                yield current, held
                held = []
            current = bucket.as_py()
            held.append(tuple(value.as_py() for value in rest))
    if held:
        yield current, held


def meet(sent: DataFrame) -> DataFrame:
    """Bring the rows of each bucket together."""
    return sent.repartition("bucket").sortWithinPartitions("bucket")


def receive(repeated: Callable) -> Callable:
    """A task function that returns the places ``repeated(keys, ids)`` chooses, by document.

    ``repeated`` gets entries sorted by key, with the start of each key, and returns a mask.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in bucketwise(batches):
            held = [unsqueeze(data, n, np.uint64, np.int64, np.uint32) for n, data in rows]
            keys = np.concatenate([k for k, _, _ in held])
            ids = np.concatenate([np.cumsum(d) for _, d, _ in held])
            places = np.concatenate([p for _, _, p in held])
            chosen = np.arange(len(keys))
            if bucket >= 0:
                order, starts = by_key(keys, ids)
                chosen = order[repeated(ids[order], starts)]
            for at in range(0, len(chosen), 100_000):
                part = chosen[at:at + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[part], pa.int64()), pa.array(places[part], pa.int64())], ["doc_id", "place"])

    return run


SENT = "bucket bigint, n bigint, data binary"
RETURNED = "doc_id bigint, place bigint"


def marked_places(rows: DataFrame, entries: Callable, repeated: Callable, buckets: int) -> DataFrame:
    """``(doc_id, marks)``: places of each document whose key ``repeated`` marks, in any order."""
    met = meet(rows.mapInArrow(send(entries, repeated, buckets), SENT))
    return (met.mapInArrow(receive(repeated), RETURNED)
            .groupBy("doc_id").agg(F.collect_list("place").alias("marks")))


def places(marks: pa.Scalar) -> np.ndarray:
    """The marked places of one document."""
    return marks.values.to_numpy() if marks.is_valid else np.empty(0, np.int64)


def _union(ranges: list[dict] | None) -> list[tuple[int, int]]:
    joined: list[list[int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
        if joined and joined[-1][1] >= start:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    return [tuple(r) for r in joined]


def union_of_ranges(ranges: str) -> Column:
    """Ranges [start, end) in order, joined where they overlap or touch; none for null."""
    return per_value(lambda: _union, "array<struct<start: bigint, end: bigint>>")(ranges)
