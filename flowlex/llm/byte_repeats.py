"""Long byte strings that occur more than once anywhere in a corpus.

A suffix array finds them as neighbouring suffixes with a common prefix of at least
``LENGTH`` bytes, but one suffix tuple per byte is many times the corpus. This version
sorts a sample and induces the rest, as induced sorting does: of every ``LENGTH``-byte
window only the suffix at its smallest 32-byte gram is sampled, about one in 190
bytes. Equal windows sample the same place. Samples with equal grams meet first;
windows around a gram that occurs twice are then compared in full, at their place
relative to it. A string shorter than a window may lie in very many texts, each with other
text around it. Around such a crowded gram, each window goes by its own hash instead,
so that different surroundings spread over all tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlex.llm import exchange
from flowlex.llm.exchange import FACTOR, MIX

LENGTH = 400
GRAM = 32
REACH = LENGTH - GRAM + 1
#: Bytes of text hashed at once, and windows compared at once.
CHUNK = 1 << 22
FLUSH_BYTES = 24 << 20
#: Different contexts from which on a gram is crowded, as estimated from one block of text in SHARE.
CROWD = 20_000
SHARE = 16
#: Bits of the filter that holds crowded grams.
SLOTS = 1 << 22
BLOCK = 1 << 16
RANGE = "doc_id bigint, start bigint, end bigint"


def _hashes(text: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Hashes of all strings of each length (sums of powers of two), by doubling."""
    power, size, factor = text.astype(np.uint64) + np.uint64(1), 1, int(FACTOR)
    parts = {n: None for n in lengths}
    done = dict.fromkeys(lengths, 0)
    while size <= max(lengths):
        for n in lengths:
            if n & size:
                count = len(text) - n + 1
                part = power[done[n]:done[n] + count]
                parts[n] = part if parts[n] is None else parts[n] * np.uint64(factor ^ int(MIX)) + part
                done[n] += size
        if size * 2 <= max(lengths):
            power = power[:-size] * np.uint64(factor) + power[size:]
            factor = factor * factor * int(MIX) % (1 << 64)
        size *= 2
    found = []
    for n in lengths:
        mixed = (parts[n] ^ (parts[n] >> np.uint64(32))) * MIX
        found.append(mixed ^ (mixed >> np.uint64(29)))
    return found


def samples(text: bytes) -> Iterator[tuple[int, int, int, int]]:
    """``(gram hash, place, first, end)``: the windows starting in [first, end) sample ``place``."""
    windows = len(text) - LENGTH + 1
    start = 0
    while start < windows:  # stretch by stretch, so that a long text takes bounded memory
        stop = min(windows, start + CHUNK)
        grams, = _hashes(np.frombuffer(text, np.uint8, stop - start + LENGTH - 1, start), GRAM)
        at, count = 0, stop - start
        while at < count:
            place = at + int(grams[at:at + REACH].argmin())
            end = min(place + 1, count)
            smaller = grams[at + REACH:end - 1 + REACH] < grams[place]
            if len(smaller) and smaller[first := int(smaller.argmax())]:
                end = at + 1 + first
            yield int(grams[place]), start + place, start + at, start + end
            at = end
        start = stop


def _places(text: pa.Scalar):
    found = list(samples(text.as_py()))
    return np.array([s[0] for s in found], np.uint64), np.array([s[2] for s in found], np.int64)


def _repeated(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    counts = np.diff(np.r_[starts, len(ids)])
    return np.repeat(counts > 1, counts)


def _crowded(texts: DataFrame) -> np.ndarray:
    """A filter of the grams with more different contexts than should meet in one task.

    It has a fixed size. A gram that it takes for crowded by mistake only costs more entries.
    """
    share = SHARE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                for start in range(0, len(text), BLOCK):
                    block = text[start:start + BLOCK + LENGTH - 1]
                    if xxhash.xxh64_intdigest(block) % share:
                        continue
                    found = [(gram, xxhash.xxh64_intdigest(block[first:end - 1 + LENGTH]))
                             for gram, _, first, end in samples(block)]
                    pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["gram", "context"])

    counts = texts.select("text").mapInArrow(run, "gram bigint, context bigint").distinct().groupBy("gram").count()
    slot = F.pmod(F.col("gram"), F.lit(SLOTS)).alias("slot")
    taken = counts.where(F.col("count") > CROWD // SHARE).select(slot).distinct().toArrow().column("slot").to_numpy()
    crowded = np.zeros(SLOTS, bool)
    crowded[taken] = True
    return np.packbits(crowded)


def _among(gram: int, crowded: np.ndarray) -> bool:
    slot = gram % SLOTS
    return bool(crowded[slot >> 3] >> (7 - (slot & 7)) & 1)


def _crowded_windows(crowded: np.ndarray):
    """Hashes and starts of the windows that sample a crowded gram."""
    def entries(text: pa.Scalar, marks: pa.Scalar):
        text, marked = text.as_py(), set(exchange.places(marks).tolist())
        found = [(first, end) for gram, _, first, end in samples(text) if first in marked and _among(gram, crowded)]
        if not found:
            return (), ()
        return (np.concatenate([_hashes(np.frombuffer(text, np.uint8, end - 1 + LENGTH - first, first), LENGTH)[0]
                                for first, end in found]),
                np.concatenate([np.arange(first, end) for first, end in found]))

    return entries


def _ranges_of_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ranges that the marked windows of each document cover."""
    for batch in batches:
        for doc, marks in zip(*batch.columns, strict=True):
            starts = np.sort(exchange.places(marks))
            last = np.r_[np.diff(starts) > 1, True]
            firsts, ends = starts[np.r_[True, last[:-1]]], starts[last] + LENGTH
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(firsts), doc.as_py(), np.int64)), pa.array(firsts), pa.array(ends)],
                ["doc_id", "start", "end"])


def _send_contexts(buckets: int, crowded: np.ndarray):
    """Send, by gram, the text around each sample whose gram occurs more than once and is not crowded.

    Two equal contexts are proof enough: of further ones only the place is sent.
    """
    def head(chosen: list[tuple[int, int, int, bytes]]) -> bytes:
        return exchange.squeeze(*(np.array(c, np.int64) for c in (
            [h[1] for h in chosen], [h[2] for h in chosen], [len(h[3]) for h in chosen])))

    def flush(held: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        held.sort(key=lambda h: h[0])  # equal contexts lie together and compress away
        times: Counter[bytes] = Counter()
        compared, settled, rows = [], [], []
        for context in held:
            times[context[3]] += 1
            (compared if times[context[3]] <= 2 else settled).append(context)
        for bucket, own in exchange.dealt(np.array([h[0] for h in compared], np.uint64), buckets):
            chosen = [compared[i] for i in own]
            rows.append((bucket, len(chosen), head(chosen), zstandard.compress(b"".join(h[3] for h in chosen), 3)))
        if settled:
            rows.append((exchange.settled_bucket(held[0][0]), len(settled), head(settled), b""))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
            ["bucket", "n", "head", "body"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc, text, marks in zip(*batch.columns, strict=True):
                doc, text, marked = doc.as_py(), text.as_py(), set(exchange.places(marks).tolist())
                for gram, _, first, end in samples(text):
                    if first in marked and not _among(gram, crowded):
                        held.append((gram, doc, first, text[first:end - 1 + LENGTH]))
                        size += len(held[-1][3])
                    if size >= FLUSH_BYTES:
                        yield flush(held)
                        held, size = [], 0
        if held:
            yield flush(held)

    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of the windows that occur more than once among the contexts of each bucket."""
    for bucket, rows in exchange.bucketwise(batches):
        found = list(_repeated_windows(rows) if bucket >= 0 else _whole_contexts(rows))
        for at in range(0, len(found), 50_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*found[at:at + 50_000], strict=True)],
                ["doc_id", "start", "end"])


def _whole_contexts(rows: list[tuple]) -> Iterator[tuple[int, int, int]]:
    for n, head, _ in rows:
        for doc, first, size in zip(*(c.tolist() for c in exchange.unsqueeze(head, n, *[np.int64] * 3)), strict=True):
            yield doc, first, first + size


def _repeated_windows(rows: list[tuple]) -> Iterator[tuple[int, int, int]]:
    """``(document, start, end)`` of the repeated windows around samples whose grams met.

    Equal contexts are kept once, with the number of times they occurred: their windows
    all repeat. The windows of the others are hashed and sorted.
    """
    number: dict[int, int] = {}
    owners, hashes, fresh = [], [], []

    def hash_fresh():
        own, = _hashes(np.frombuffer(b"".join(fresh), np.uint8), LENGTH)
        end = 0
        for context in fresh:
            end += len(context)
            hashes.append(own[end - len(context):end - LENGTH + 1].copy())
        fresh.clear()

    for n, head, body in rows:
        body, at = zstandard.decompress(body), 0
        for doc, first, size in zip(*(c.tolist() for c in exchange.unsqueeze(head, n, *[np.int64] * 3)), strict=True):
            context = body[at:at + size]
            at += size
            key = xxhash.xxh3_128_intdigest(context)
            if key not in number:
                number[key] = len(number)
                fresh.append(context)
                if len(fresh) == 1024:
                    hash_fresh()
            owners.append((doc, first, number[key]))
    if fresh:
        hash_fresh()
    windows = np.concatenate(hashes)
    order = np.argsort(windows, kind="stable")
    equal = windows[order[1:]] == windows[order[:-1]]
    repeats = np.zeros(len(windows), bool)
    repeats[order[1:]] = equal
    repeats[order[:-1]] |= equal
    times = np.bincount([context for _, _, context in owners])
    runs, at = [], 0
    for n, size in zip(times.tolist(), map(len, hashes), strict=True):
        own = np.ones(size, bool) if n > 1 else repeats[at:at + size]
        edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
        runs.append(list(zip(edges[::2], edges[1::2], strict=True)))
        at += size
    for doc, first, context in owners:
        for start, end in runs[context]:
            yield doc, first + start, first + end - 1 + LENGTH


def repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text, spans)``: byte ranges of each text inside strings that occur elsewhere.

    Texts are UTF-8 bytes and come back as such; a null text is empty. A string of 400
    bytes that starts at two places, in one document or two, repeats at both. Ids must be
    unique; of rows that share one the marks are shared too. Rows may have none.
    """
    texts, numbered = exchange.texts_by_id(docs, doc_id, text)
    buckets = exchange.n_buckets(texts)
    sampled = exchange.marked_places(texts, _places, _repeated, buckets)
    near = texts.join(sampled, "doc_id").select("doc_id", "text", "marks")
    crowded = _crowded(texts)
    contexts = near.mapInArrow(_send_contexts(buckets, crowded), "bucket bigint, n bigint, head binary, body binary")
    ranges = exchange.meet(contexts).mapInArrow(_compare, RANGE)
    if crowded.any():  # one entry per byte, so more and smaller buckets
        windows = exchange.marked_places(near, _crowded_windows(crowded), _repeated, 4 * buckets)
        ranges = ranges.union(windows.mapInArrow(_ranges_of_windows, RANGE))
    marks = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return (exchange.own_ids(texts.join(marks, "doc_id", "left"), numbered)
            .select("doc_id", "text", exchange.union_of_ranges("ranges").alias("spans")))
