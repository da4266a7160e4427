"""Near-duplicate texts by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, each set when most shingles of the text have it set in
their hash. Texts are linked when their fingerprints differ in at most ``radius``
bits, and linked texts form groups.

The fingerprints of a large corpus do not fit into one tree, let alone a broadcast,
so they are dealt into shards: the bits are cut into ``radius + 6`` blocks, and a
fingerprint goes to one shard for every choice of 6 blocks, under the bits of those
blocks. Two fingerprints within the radius agree in some 6 blocks and meet there. As
a shard fixes three quarters of the bits, its BK-tree holds at most 2^16
fingerprints at the default radius, however skewed the corpus is. Copies share a
fingerprint and enter once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlex.llm.texts import per_value
from flowlex.operators.graph import link_components
from flowlex.session import materialize

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
SHARED_BLOCKS = 6
#: Shingles hashed at once, which bounds the memory a long text takes.
CHUNK = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint; a text without words has 0."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:len(words) - size + 1], ends[size - 1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        bounds = zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in bounds], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    majority = np.packbits(counts * 2 > len(starts), bitorder="little")
    return int(majority.view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    return per_value(lambda: lambda value: text_fingerprint(value, shingle_words), "bigint")(text.cast("binary"))


class BKTree:
    """Fingerprints as a tree: each child hangs under its Hamming distance to the parent."""

    def __init__(self):
        self.root: tuple[int, dict] | None = None

    def near_then_add(self, value: int, radius: int) -> list[int]:
        """Fingerprints within ``radius`` of ``value``, which is then added."""
        near = []
        node = (value, {})
        if self.root is None:
            self.root = node
            return near
        waiting = [self.root]
        while waiting:
            other, children = waiting.pop()
            distance = (other ^ value).bit_count()
            if distance <= radius:
                near.append(other)
            for edge in range(max(1, distance - radius), distance + radius + 1):
                if edge in children:
                    waiting.append(children[edge])
        at = self.root
        while (edge := (at[0] ^ value).bit_count()) in at[1]:
            at = at[1][edge]
        at[1][edge] = node
        return near


def _shard_masks(radius: int) -> list[int]:
    blocks = radius + SHARED_BLOCKS
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(masks, SHARED_BLOCKS)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _tree_links(prints: list[int], owners: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what lies within the radius inside one shard, without redundant ones."""
    tree, parent = BKTree(), {}

    def root(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    owner = {}
    for value, doc in zip(prints, owners, strict=True):
        value &= (1 << 64) - 1
        parent[value], owner[value] = value, doc
        for other in tree.near_then_add(value, radius):
            a, b = root(value), root(other)
            if a != b:
                parent[a] = b
                yield doc, owner[other]


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` between owners of distinct fingerprints (``fp, owner``) that connect each group."""
    shards = prints.select("fp", "owner", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("bits"))
        for i, mask in enumerate(_shard_masks(radius))])).alias("s")).select("s.*", "fp", "owner")
    dealt = shards.repartition("choice", "bits").sortWithinPartitions("choice", "bits", "fp")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((4, 0), np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            held = np.concatenate([held, rows], axis=1)
            held = yield from _shards_done(held, radius, last=False)
        yield from _shards_done(held, radius, last=True)

    return dealt.mapInArrow(search, "a bigint, b bigint")


def _shards_done(rows: np.ndarray, radius: int, last: bool):
    """Search the complete shards in ``rows``; the rows of the last one, which may go on, are returned."""
    new = np.flatnonzero(np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)) + 1
    cuts = [0, *new.tolist(), *([rows.shape[1]] if last else [])]
    found = []
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end - start > 1:
            found += _tree_links(rows[2, start:end].tolist(), rows[3, start:end].tolist(), radius)
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])
    return rows[:, cuts[-1]:]


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fp, component_id)`` of every row: the smallest id reachable over links.

    Null, empty and blank texts share the fingerprint 0 and link like any other. A
    repeated row gives a repeated result; a row without an id gets a fingerprint and
    the group of its text but never names a group that has ids.
    """
    prints = materialize(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"),
                                     fingerprint(F.col(text), shingle_words).alias("fp")), "fingerprints")
    owners = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("owner")), "fingerprint-owners")
    groups = link_components(links(owners.where("owner is not null"), radius), "a", "b")
    named = (owners.join(groups, owners.owner == groups.node, "left")
             .select(F.col("fp").alias("owned"), F.coalesce("component", "owner").alias("component_id")))
    return prints.join(named, prints.fp == named.owned).select("doc_id", "fp", "component_id")
