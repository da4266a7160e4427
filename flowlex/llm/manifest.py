"""Merkle manifest of a dataset: one root digest, and a witness for every row.

Rows are leaves. The leaves of a group, in order, form a tree in which every ``ARITY``
consecutive nodes become their common digest; the groups' roots form a last tree in the
same way. A row's witness lists, level by level, the digests beside it, so whoever holds
the root can tell from the row and its witness alone whether the row is unchanged.

Trees grow by appending. Rows are cut into aligned blocks of ``ARITY ** BLOCK_LEVELS``
leaves. A task appends a block's leaves one by one: an open subtree keeps the unfinished
witnesses of its leaves, and whenever its siblings are complete, they extend these
witnesses by one level. The block's root is then one more leaf to append, in a block of
block roots, and so on. No task holds more than a block, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, _parse_datatype_string

from flowlex.session import materialize

ARITY = 3
BLOCK_LEVELS = 7
STEPS = "array<struct<before: string, after: string>>"
ARROW_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 over the values, each with its length in UTF-8 bytes; null is told apart from all of them."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _height(n: int) -> int:
    """Levels above ``n`` nodes until one is left."""
    height = 0
    while n > 1:
        n, height = -(-n // ARITY), height + 1
    return height


class OpenBlock:
    """Appends nodes to a block; every leaf's witness grows as its siblings complete."""

    def __init__(self, height: int):
        self.witnesses: list[list[tuple[str, str]]] = []
        #: Per level, nodes that wait for siblings: digest, first leaf, end of leaves.
        self.waiting: list[list[tuple[str, int, int]]] = [[] for _ in range(height + 1)]

    def _complete(self, level: int) -> None:
        run, self.waiting[level] = self.waiting[level], []
        digests = [digest for digest, _, _ in run]
        for i, (_, first, end) in enumerate(run):
            step = ("".join(digests[:i]), "".join(digests[i + 1:]))
            for witness in self.witnesses[first:end]:
                witness.append(step)
        self._add(level + 1, (hashlib.sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2]))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        self.waiting[level].append(node)
        if len(self.waiting[level]) == ARITY and level + 1 < len(self.waiting):
            self._complete(level)

    def append(self, digest: str) -> None:
        at = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, (digest, at, at + 1))

    def close(self) -> str:
        """Complete what still waits and return the block's root."""
        for level in range(len(self.waiting) - 1):
            if self.waiting[level]:
                self._complete(level)
        return self.waiting[-1][0][0]


def _append_blocks(levels: int):
    """A task function that adds each node's ``steps`` inside its block and, at its first node, the block's root."""
    size = ARITY ** levels

    def finished(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        block = OpenBlock(min(levels, _height(rows["n"][0].as_py())))
        for digest in rows["digest"].to_pylist():
            block.append(digest)
        root = block.close()
        return (rows.append_column("steps", pa.array(block.witnesses, ARROW_STEPS))
                .append_column("top", pa.array([root] + [None] * (len(rows) - 1), pa.string())).to_batches()[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            done = 0
            for start in np.flatnonzero(batch["place"].to_numpy() % size == 0).tolist():
                held.append(batch.slice(done, start - done))
                if any(map(len, held)):
                    yield finished(held)
                held, done = [], start
            held.append(batch.slice(done))
        if any(map(len, held)):
            yield finished(held)

    return run


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their tree, from 0, and the tree's size ``n``.

    Ranges of the sorted nodes are numbered apart; only their sizes are summed, so a large tree needs no single task.
    """
    stored = materialize(nodes, "manifest-nodes")  # finding the ranges would compute them again
    ranged = materialize(stored.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumn("at", F.monotonically_increasing_id()), "manifest-ranges")
    ranged = ranged.withColumn("range", F.shiftright("at", 33))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (ranged.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("own"))
             .withColumn("shift", F.coalesce(F.sum("own").over(earlier), F.lit(0)) - F.col("first"))
             .withColumn("n", F.sum("own").over(Window.partitionBy("tree"))))
    return (ranged.join(sizes.select("tree", "range", "shift", "n"), ["tree", "range"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift"))


def _appended(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with ``block``, ``steps`` inside the block and ``top``."""
    size = ARITY ** levels
    dealt = nodes.withColumn("block", F.floor(F.col("place") / size)).repartition("tree", "block").sortWithinPartitions(
        "tree", "block", "place")
    schema = StructType([*dealt.schema.fields]).add("steps", _parse_datatype_string(STEPS)).add("top", StringType())
    return materialize(dealt.mapInArrow(_append_blocks(levels), schema), "manifest-blocks")


def _to_root(nodes: DataFrame, levels: int) -> DataFrame:
    """``(tree, place, steps, root)`` of each node, up to the root of its tree."""
    if (nodes.agg(F.max("n")).first()[0] or 0) <= 1:
        return nodes.select("tree", "place", F.array().cast(STEPS).alias("steps"), F.col("digest").alias("root"))
    inside = _appended(nodes, levels)
    return _with_above(inside, _to_root(_tops(inside, levels), levels)).select("tree", "place", "steps", "root")


def _tops(inside: DataFrame, levels: int) -> DataFrame:
    """The block roots as nodes."""
    return inside.where("top IS NOT NULL").select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("n") / ARITY ** levels).alias("n"),
        F.col("top").alias("digest"))


def _with_above(inside: DataFrame, above: DataFrame) -> DataFrame:
    """Steps inside a block continued by those of the block's root; a block is small, so no key is hot."""
    above = above.withColumnsRenamed({"place": "block", "steps": "_above"})
    return inside.join(above, ["tree", "block"]).withColumn("steps", F.concat("steps", "_above")).drop("_above")


def prove(leaves: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id",
          block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` plus ``witness``, the group's ``subroot`` and the ``root`` of all.

    ``leaf`` holds digests (:func:`row_digest`). Leaves ascend by ``order`` in their
    group, nulls first, equal ones by digest; groups ascend bytewise, null first. A
    witness is one ``(before, after)`` pair per level: the joined digests on either
    side, both empty where a node had no sibling. Repeated rows are leaves of their own.
    An empty table has no rows and no root. Columns of these three names are replaced.
    """
    rows = leaves.drop("witness", "subroot", "root")
    # One struct carries the caller's columns, whatever their names; a null group sorts before the empty one.
    nodes = rows.select(F.struct("*").alias("row"), F.col(leaf).alias("digest"), F.col(order).alias("rank"),
                        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"))
    inside = _appended(_placed(nodes, ["rank", "digest"]).drop("rank"), block_levels)
    blocks = materialize(_to_root(_tops(inside, block_levels), block_levels), "manifest-groups")
    groups = blocks.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    placed = materialize(_placed(groups, ["name"]), "manifest-top")
    top = placed.select("name", "place").join(_to_root(placed, block_levels), "place").select(
        F.col("name").alias("tree"), F.col("steps").alias("_last"), F.col("root").alias("all"))
    above = blocks.withColumnRenamed("root", "subroot").join(top, "tree").withColumn(
        "steps", F.concat("steps", "_last")).drop("_last")
    return _with_above(inside, above).select(
        "row.*", F.col("steps").alias("witness"), "subroot", F.col("all").alias("root"))


def folded(leaf: Column, witness: Column) -> Column:
    """The root that ``leaf`` leads to; the row is unchanged if that is the known root."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
