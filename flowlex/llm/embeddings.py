"""Near-duplicate vectors by an epsilon grid order join.

Two unit vectors have a cosine of at least t exactly when they lie within
``eps = sqrt(2 - 2t)`` of each other. Vectors are projected on their leading
principal axes and sorted by the grid cells of width ``eps`` they fall in. The sorted
sequence is cut into blocks of bounded size. The length of what the axes leave out is one
more coordinate. Pairs of blocks whose boxes are further apart than ``eps`` are dropped;
the others are joined recursively, again skipping intervals that are provably too far
apart, down to small ones that are compared in full: first in single precision and, where
that leaves a link possible, in double precision.

Runs of ``TILE_BLOCKS`` blocks meet in one task, so that a block travels once for all its
partners there and not once for each.

Only vectors with equal labels are compared. Equal vectors enter once with their
count, and each pair of blocks returns a count and one connecting link per vector, not
its pairs, so a large group of copies costs no more than other rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from flowlex.operators.graph import link_components
from flowlex.session import materialize

THRESHOLD = 0.93
AXES = 4
#: Vectors from which the principal axes are taken. They steer the order, never the result.
AXES_SAMPLE = 4096
BLOCK_ROWS = 1024
LEAF_ROWS = 256
#: Blocks that travel together. A task holds two such runs at a time.
TILE_BLOCKS = 8


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _principal_axes(distinct: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal axes by vector length, from a bounded sample."""
    rows = distinct.select("vector").orderBy(F.xxhash64("id")).limit(AXES_SAMPLE).collect()
    by_length: dict[int, list] = {}
    for row in rows:
        by_length.setdefault(len(row.vector), []).append(row.vector)
    axes = {}
    for length, vectors in by_length.items():
        units = _unit(np.array(vectors, np.float64))
        _, _, found = np.linalg.svd(units - units.mean(axis=0), full_matrices=False)
        axes[length] = found[:AXES]
    return axes


def _coordinates(units: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    """Places on the axes, and the length of the rest. No two vectors are closer than their coordinates."""
    size = units.shape[1]
    on_axes = units @ axes[size].T if size in axes else units[:, :AXES]
    rest = np.sqrt(np.maximum(0, 1 - np.square(on_axes).sum(axis=1, keepdims=True)))
    return np.hstack([on_axes, rest])


def _blocks(distinct: DataFrame, axes: dict[int, np.ndarray], eps: float) -> DataFrame:
    """Blocks of the grid-ordered sequence: their box on the axes, and their rows packed as bytes."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for vector in batch.column("vector").to_pylist():
                at = _coordinates(_unit(np.array([vector], np.float64)), axes)[0]
                cells.append(np.floor(at / eps).astype(np.int32).tolist())
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int32())))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and (len(held) == BLOCK_ROWS or held[0]["label"] != row["label"]
                             or len(held[0]["vector"]) != len(row["vector"])):
                    yield _block(number, held, axes)
                    number, held = number + 1, []
                held.append(row)
        if held:
            yield _block(number, held, axes)

    order = ["label", F.size("vector"), "cells", "id"]
    placed = distinct.mapInArrow(place, StructType([*distinct.schema, StructField("cells", ArrayType(IntegerType()))]))
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut, "block bigint, label string, size int, low array<double>, high array<double>, "
             "ids binary, copies binary, units binary")


def _block(number: int, rows: list[dict], axes: dict[int, np.ndarray]) -> pa.RecordBatch:
    units = _unit(np.array([r["vector"] for r in rows], np.float64))
    at = _coordinates(units, axes)
    return pa.RecordBatch.from_pylist([{
        "block": number, "label": rows[0]["label"], "size": units.shape[1],
        "low": at.min(axis=0).tolist(), "high": at.max(axis=0).tolist(),
        "ids": np.array([r["id"] for r in rows], np.int64).tobytes(),
        "copies": np.array([r["copies"] for r in rows], np.int64).tobytes(), "units": units.tobytes()}],
        pa.schema([("block", pa.int64()), ("label", pa.string()), ("size", pa.int32()),
                   ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())),
                   ("ids", pa.binary()), ("copies", pa.binary()), ("units", pa.binary())]))


def _close_blocks(blocks: DataFrame, eps: float) -> DataFrame:
    """Pairs ``(a, b)`` of blocks whose boxes come within ``eps``; they meet by slabs of the first axis."""
    boxes = blocks.select("block", "label", "size", "low", "high")

    def slab(end: str):
        return F.floor(F.col(end)[0] / eps)

    left = boxes.select(*(F.col(c).alias(f"{c}_a") for c in boxes.columns),
                        F.explode(F.sequence(slab("low"), slab("high"))).alias("slab_a"))
    right = boxes.select(*(F.col(c).alias(f"{c}_b") for c in boxes.columns),
                         F.explode(F.sequence(slab("low") - 1, slab("high") + 1)).alias("slab_b"))
    gaps = F.zip_with(F.zip_with("low_a", "high_b", lambda low, high: low - high),
                      F.zip_with("low_b", "high_a", lambda low, high: low - high),
                      lambda above, below: F.greatest(above, below, F.lit(0.0)))
    # The margin is for rounding, which the square root of the rest makes larger near 0.
    near = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap) <= (eps + 1e-6) ** 2
    return left.join(right, (F.col("label_a") == F.col("label_b")) & (F.col("size_a") == F.col("size_b"))
                     & (F.col("slab_a") == F.col("slab_b")) & (F.col("block_a") <= F.col("block_b")) & near
                     ).select(F.col("block_a").alias("a"), F.col("block_b").alias("b")).distinct()


class _Side:
    def __init__(self, ids: bytes, copies: bytes, units: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.copies = np.frombuffer(copies, np.int64)
        self.units = np.frombuffer(units, np.float64).reshape(len(self.ids), -1)
        self.rough = self.units.astype(np.float32)


def _rough_error(size: int) -> float:
    """How far the product of two unit vectors in single precision can be from the true one."""
    return (size + 4) * 2.0 ** -23


def _join(a: _Side, b: _Side, same: bool, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(ids, linked vectors, an id of the same group)`` of each small interval pair with links."""
    eps = np.sqrt(2 - 2 * threshold) * (1 + 1e-9)
    waiting = [(0, len(a.ids), 0, len(b.ids))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        if same and b1 <= a0:
            continue  # the mirror image of an interval pair that is joined
        left, right = a.units[a0:a1], b.units[b0:b1]
        gap = np.maximum(left.min(axis=0) - right.max(axis=0), right.min(axis=0) - left.max(axis=0))
        if np.square(np.maximum(gap, 0)).sum() > eps * eps:
            continue
        if max(a1 - a0, b1 - b0) > LEAF_ROWS:
            if a1 - a0 >= b1 - b0:
                middle = (a0 + a1) // 2
                waiting += [(a0, middle, b0, b1), (middle, a1, b0, b1)]
            else:
                middle = (b0 + b1) // 2
                waiting += [(a0, a1, b0, middle), (a0, a1, middle, b1)]
            continue
        if not (a.rough[a0:a1] @ b.rough[b0:b1].T >= threshold - _rough_error(left.shape[1])).any():
            continue
        linked = left @ right.T >= threshold
        if same:
            linked &= np.arange(a0, a1)[:, None] < np.arange(b0, b1)
        if not linked.any():
            continue
        # Spread the smallest row over everything linked, so that one link per vector connects each group.
        none = a1 - a0
        rows, before = np.arange(none), None
        while before is None or (rows != before).any():
            before = rows
            columns = np.where(linked, rows[:, None], none).min(axis=0)
            rows = np.minimum(rows, np.where(linked, columns, none).min(axis=1))
        for side, at, partners, group in (
                (a, a0, linked @ b.copies[b0:b1], rows), (b, b0, a.copies[a0:a1] @ linked, columns)):
            hit = np.flatnonzero(partners)
            yield side.ids[at + hit], partners[hit], a.ids[a0 + group[hit]]


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                           label: str = "label", threshold: float = THRESHOLD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every row.

    Vectors link when their labels are equal and not null and their cosine is at least
    ``threshold``. Null, empty and zero vectors and those with null or non-finite
    components link with nothing, and neither do vectors of different lengths. ``kept``
    marks the smallest id of each group. Rows that share an id are vectors of their own. A
    row without an id links like any other, and is kept only if its whole group has no id.
    """
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(label).cast("string").alias("label"),
                          F.col(embedding).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    comparable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    valid = rows.where(comparable)
    named = materialize(valid.groupBy("label", "vector").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("id", F.monotonically_increasing_id()), "vectors")
    distinct = named.drop("vec_id")
    eps = float(np.sqrt(2 - 2 * threshold))
    blocks = materialize(_blocks(distinct, _principal_axes(distinct), eps), "vector-blocks")
    def join(tile: pa.Table) -> pa.Table:
        sides = {row["block"]: (_Side(row["ids"], row["copies"], row["units"]), row["partners"])
                 for row in tile.to_pylist()}
        links = [found for one, (left, partners) in sides.items() for other in partners
                 for found in _join(left, sides[other][0], one == other, threshold)]
        columns = [np.concatenate(column) for column in zip(*links, strict=True)] or [np.array([], np.int64)] * 3
        return pa.table(columns, ["id", "partners", "group"])

    tiles = [F.expr(f"{side} div {TILE_BLOCKS}").alias(f"tile_{side}") for side in ("a", "b")]
    needed = (_close_blocks(blocks, eps)
              .select(*tiles, F.expr("inline(array(named_struct('block', a, 'partner', b), "
                                     "named_struct('block', b, 'partner', cast(null as bigint))))"))
              .groupBy("tile_a", "tile_b", "block").agg(F.collect_list("partner").alias("partners")))
    met = needed.join(blocks.select("block", "ids", "copies", "units"), "block").groupBy("tile_a", "tile_b")
    found = materialize(met.applyInArrow(join, "id bigint, partners bigint, group bigint"), "vector-links")
    partners = found.groupBy("id").agg(F.sum("partners").alias("partners"))
    joined = link_components(found, "id", "group").withColumnRenamed("node", "id")
    groups = joined.unionByName(joined.select(F.col("component").alias("id"), "component").distinct())
    smallest = groups.join(named.select("id", "vec_id"), "id").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    linked = (named.join(partners, "id", "left").join(groups.join(smallest, "component"), "id", "left")
              .select("label", "vector", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("smallest", "vec_id").alias("component_id")))
    keyed = rows.withColumn("label", F.when(comparable, F.col("label")))
    return (keyed.join(linked, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull())))
