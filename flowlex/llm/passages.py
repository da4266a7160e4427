"""Passages of words that earlier documents already hold, found by difference-cover anchors.

A passage repeats when a window of 13 words also starts in a document with a smaller
id. Comparing all windows of a corpus would send one key per word. Instead, 7-word
anchors are taken only where the word's position modulo 7 lies in {0, 1, 3}. Every
shift between two documents is a difference of two numbers of that set, so two equal
windows always have an anchor at the same place inside them. Anchors that only one
document holds rule out most text; around the others, windows are extended to their
full length and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlex.llm import exchange
from flowlex.llm.exchange import FACTOR, MIX

WINDOW = 13
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
MAX_WORDS = 100_000


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, from the words' hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for at in range(length):
        total = total * FACTOR + words[at:at + n]
    total = (total ^ (total >> np.uint64(32))) * MIX
    return total ^ (total >> np.uint64(29))


def _word_hashes(text: bytes, known: WordHashes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def _anchors(known: WordHashes):
    def entries(text: pa.Scalar):
        words = _word_hashes(text.as_py(), known)
        if len(words) < WINDOW:
            return (), ()
        hashes = run_hashes(words, ANCHOR)
        at = np.arange(len(hashes))
        at = at[np.isin(at % PERIOD, COVER)]
        return hashes[at] >> np.uint64(24), at  # 40 bits will do: a chance hit only costs a comparison

    return entries


def _windows(known: WordHashes):
    def entries(text: pa.Scalar, marks: pa.Scalar):
        words = _word_hashes(text.as_py(), known)
        hashes = run_hashes(words, WINDOW)
        near = np.zeros(len(words) + 1, np.int64)
        anchors = exchange.places(marks)
        np.add.at(near, np.maximum(anchors - PERIOD + 1, 0), 1)
        np.add.at(near, anchors + 1, -1)
        at = np.flatnonzero(np.cumsum(near)[:len(hashes)])
        return hashes[at], at

    return entries


def _in_several(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Entries whose key occurs in more than one document."""
    several = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
    return np.repeat(several, np.diff(np.r_[starts, len(ids)]))


def _in_smaller(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Entries whose key also occurs in a document with a smaller id."""
    return ids > np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.r_[starts, len(ids)]))


def _ranges(starts: np.ndarray) -> list[dict]:
    """Word ranges covered by the windows at ``starts``, joined where they overlap or touch."""
    if not len(starts):
        return []
    starts = np.unique(starts)
    gaps = np.flatnonzero(np.diff(starts) > WINDOW)
    firsts, lasts = starts[np.r_[0, gaps + 1]], starts[np.r_[gaps, len(starts) - 1]] + WINDOW
    return [{"start": a, "end": b} for a, b in zip(firsts.tolist(), lasts.tolist(), strict=True)]


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text, spans)``: word ranges of each text that repeat an earlier document.

    Words are separated by ASCII white space and compared as they are. A null text is
    empty; texts of fewer than 13 words repeat nothing. Ids order the documents and must
    be unique among different texts; rows without an id rank last, in any order among
    themselves. Texts come as bytes.
    """
    texts, numbered = exchange.texts_by_id(docs, doc_id, text)
    buckets = exchange.n_buckets(texts)
    anchored = exchange.marked_places(texts, _anchors(WordHashes()), _in_several, buckets)
    repeats = exchange.marked_places(texts.join(anchored, "doc_id").select("doc_id", "text", "marks"),
                                     _windows(WordHashes()), _in_smaller, buckets)

    @F.arrow_udf("array<struct<start: bigint, end: bigint>>")
    def windows(marks: pa.Array) -> pa.Array:
        return pa.array([_ranges(exchange.places(m)) for m in marks], exchange.RANGES)

    return (exchange.own_ids(texts.join(repeats, "doc_id", "left"), numbered)
            .select("doc_id", "text", windows("marks").alias("spans")))
