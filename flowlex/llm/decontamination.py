"""Benchmark decontamination with a generalised suffix automaton of the test items.

All items are normalised to words and put into one suffix automaton. Every text
streams through it: after each word the automaton knows the longest run of words,
ending there, that occurs in some item. A run of ``window`` words or more is
contamination; items shorter than a window count when they occur whole.

Texts are read once, without a shuffle. Items are broadcast in packed automata of at
most ``MAX_ITEM_WORDS`` words; a task opens one at a time for each batch of texts. Only
a benchmark of more than ``MAX_AUTOMATA`` of them takes another pass over the texts.

Words are the runs of ``[0-9a-z]`` and non-ASCII characters after lower-casing A-Z.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

from flowlex.session import materialize

WINDOW = 10
MAX_ITEM_WORDS = 200_000
MAX_AUTOMATA = 16
MAX_COVERAGE = 0.5
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Lower-cases A-Z and turns every ASCII character that no word holds into a space.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
OVERLAP = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"


def words(text: bytes | None) -> list[bytes]:
    return text.translate(FOLD).split() if text else []


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items behind each window."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        #: Items by the state of a window or of a short item that occurs whole; its length beside it.
        self.windows: dict[int, set] = defaultdict(set)
        self.wholes: dict[int, tuple[int, set]] = {}
        for name, item in items:
            state = 0
            for end, word in enumerate(item, 1):
                state = self.next[state][word]
                if end >= window:
                    self.windows[self._suffix_state(state, window)].add(name)
            if 0 < len(item) < window:
                self.wholes.setdefault(self._suffix_state(state, len(item)), (len(item), set()))[1].add(name)
        # States from short to long, so that a state knows whether any shorter suffix is a whole item.
        self.ends_whole = set()
        for state in sorted(range(len(self.link)), key=self.length.__getitem__):
            if state in self.wholes or self.link[state] in self.ends_whole:
                self.ends_whole.add(state)

    def _suffix_state(self, state: int, length: int) -> int:
        """The state that holds the last ``length`` words of what ``state`` stands for."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _split(self, state: int, word: bytes, target: int) -> int:
        clone = len(self.next)
        self.next.append(dict(self.next[target]))
        self.link.append(self.link[target])
        self.length.append(self.length[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        """Append ``word`` behind state ``last``; shared prefixes and substrings reuse their states."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = len(self.next)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            exact = self.length[target] == self.length[last] + 1
            self.link[new] = target if exact else self._split(last, word, target)
        return new

    def overlaps(self, text: list[bytes]) -> tuple[list[list[int]], set]:
        """Word ranges [start, end) inside windows that occur in items, merged, and those items."""
        following, link, length, window, ends_whole = (
            self.next, self.link, self.length, self.window, self.ends_whole)
        root = following[0]
        spans: list[list[int]] = []
        items: set = set()
        state = matched = 0
        for end, word in enumerate(text, 1):
            if word not in root:
                state = matched = 0
                continue
            while word not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state][word]
            matched += 1
            if matched < window and state not in ends_whole:
                continue
            longest = 0
            if matched >= window:
                longest = window
                items |= self.windows[self._suffix_state(state, window)]
            suffix = state
            while suffix in ends_whole:
                size, names = self.wholes.get(suffix, (0, ()))
                if 0 < size <= matched:
                    longest = max(longest, size)
                    items.update(names)
                suffix = link[suffix]
            if longest:
                start = end - longest
                while spans and spans[-1][0] >= start:
                    spans.pop()
                if spans and spans[-1][1] >= start:
                    spans[-1][1] = end
                else:
                    spans.append([start, end])
        return spans, items


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if merged and merged[-1]["end"] >= start:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    return merged


def _automata(items: DataFrame, item_id: str, text: str, window: int, limit: int) -> Iterator[bytes]:
    """One packed automaton for each ``limit`` words of items; the driver holds one open at a time."""
    def pack(shard: list[tuple[str | None, list[bytes]]]) -> bytes:
        return zlib.compress(pickle.dumps(ItemAutomaton(shard, window)), 1)

    shard, size = [], 0
    for name, body in items.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        found = words(bytes(body) if body is not None else None)
        if shard and size + len(found) > limit:
            yield pack(shard)
            shard, size = [], 0
        shard.append((name, found))
        size += len(found)
    yield pack(shard)


@lru_cache(maxsize=1)
def _opened(packed: Broadcast) -> ItemAutomaton:
    """A broadcast automaton; each Python worker keeps the last one it used."""
    return pickle.loads(zlib.decompress(packed.value))


def _find(automata: list[Broadcast]):
    """A column function that adds the automata's findings to those of an earlier pass."""
    arrow_type = to_arrow_type(_parse_datatype_string(OVERLAP))

    @F.arrow_udf(OVERLAP)
    def overlap(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found = [before or {"n_words": 0, "spans": [], "items": []} for before in earlier.to_pylist()]
        for packed in automata:
            automaton = _opened(packed)
            for row, text in zip(found, texts, strict=True):
                body = words(text.as_py())
                spans, names = automaton.overlaps(body)
                row["n_words"] = len(body)
                if spans:
                    row["spans"] = _merged([*map(tuple, spans), *((s["start"], s["end"]) for s in row["spans"])])
                    row["items"] = sorted(names.union(row["items"]) - {None})
        return pa.array(found, type=arrow_type)

    return overlap.asNondeterministic()


def with_overlap(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window: int = WINDOW, into: str = "overlap",
                 max_item_words: int = MAX_ITEM_WORDS) -> DataFrame:
    """``docs`` plus a struct column: word count, contaminated word ranges and the items behind them.

    Null and wordless texts overlap with nothing, as do null and wordless items. An
    item without an id marks words but is not listed. Any column may be null, and an
    existing column of the name ``into`` is replaced.
    """
    spark = docs.sparkSession
    docs = docs.withColumn(into, F.lit(None).cast(OVERLAP))
    previous: list[Broadcast] = []
    for packed in batched(_automata(items, item_id, item_text, window, max_item_words), MAX_AUTOMATA):
        if previous:
            docs = materialize(docs, "overlap")
            for automaton in previous:
                automaton.unpersist()
        previous = [spark.sparkContext.broadcast(automaton) for automaton in packed]
        docs = docs.withColumn(into, _find(previous)(F.col(text).cast("binary"), F.col(into)))
    return docs


def without_words(text: Column, spans: Column) -> Column:
    """The text with the given word ranges cut out; all other characters stay."""
    @F.arrow_udf("string")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        kept = []
        for body, cuts in zip(texts, ranges, strict=True):
            body, cuts = body.as_py(), cuts.as_py()
            if body and cuts:
                at = [m.span() for m in WORD.finditer(body.lower())]
                parts, done = [], 0
                for cut in cuts:
                    parts.append(body[done:at[cut["start"]][0]])
                    done = at[cut["end"] - 1][1]
                body = b"".join([*parts, body[done:]])
            kept.append(None if body is None else body.decode("utf-8", "replace"))
        return pa.array(kept, type=pa.string())

    return cut(text.cast("binary"), spans)


def remove_overlap(docs: DataFrame, items: DataFrame, text: str = "text",
                   max_coverage: float = MAX_COVERAGE, **options) -> DataFrame:
    """``docs`` with contaminated passages cut out of ``text``.

    A text of which more than ``max_coverage`` of the words are contaminated goes as a
    whole. Clean texts, empty and null ones included, stay as they are.
    """
    into = "_".join(["overlap", *docs.columns])  # longer than any column's name, so none of them is replaced
    found = with_overlap(docs, items, text, into=into, **options)
    spans = F.col(f"`{into}`.spans")
    n_hit = F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    kept = found.where(n_hit <= max_coverage * F.col(f"`{into}`.n_words"))
    cleaned = F.when(F.size(spans) > 0, without_words(F.col(text), spans))
    return kept.withColumn(text, F.coalesce(cleaned, text)).drop(into)
