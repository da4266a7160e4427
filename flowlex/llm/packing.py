"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut into pieces. Pieces, longest first, go
into the open sequence they fill best. When none has room, a new one opens. Its length is
chosen with all others in view: for each permitted length the pieces that still wait show how
full it would get, and the one with the least cost per token opens. Costs grow faster than
lengths, as attention does, so short sequences pay wherever pieces fill them. At the end
every sequence shrinks to the shortest permitted length that holds its contents.

Only ids and lengths move. Tasks pack their own pieces in batches, each large enough
to fill sequences well and small enough for a task's memory.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITIES = (1024, 2048, 4096, 8192)
#: Fixed work of one training example, in tokens, and the length at which attention doubles a token's cost.
OVERHEAD, ATTENTION = 64, 16_384
BATCH_PIECES = 200_000
PACKED = ("sequence_id bigint, capacity bigint, used bigint, position bigint, "
          "doc_id bigint, piece bigint, start bigint, length bigint")


def sequence_cost(capacity: int) -> float:
    """Work of training on a sequence, in tokens of a very short one."""
    return OVERHEAD + capacity * (1 + capacity / ATTENTION)


def best_fit(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES,
             cost: Callable[[int], float] = sequence_cost) -> tuple[list[int], list[int], list[int]]:
    """Sequence and position of each piece, and the capacity of each sequence.

    ``lengths`` must be sorted from long to short and fit the largest capacity.
    """
    capacities = sorted(capacities)
    costs = {c: cost(c) for c in capacities}
    # The first piece of each length or less: what waits behind a piece starts there or right behind it.
    at_most = [bisect_left(lengths, -room, key=lambda n: -n) for room in range(capacities[-1] + 1)]

    def fill(capacity: int, piece: int) -> int:
        """Tokens that a sequence opened for a piece would hold, given the pieces that wait."""
        room = capacity - lengths[piece]
        while room and (piece := max(piece + 1, at_most[room])) < len(lengths) and lengths[piece]:
            room -= lengths[piece]
        return capacity - room

    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set when a sequence has exactly r tokens of room
    used: list[int] = []
    chosen, positions = [], []
    for piece, length in enumerate(lengths):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in capacities if c >= length), key=lambda c: (costs[c] / max(1, fill(c, piece)), c))
            sequence = len(used)
            used.append(0)
        chosen.append(sequence)
        positions.append(used[sequence])
        used[sequence] += length
        room -= length
        if room:
            with_room.setdefault(room, []).append(sequence)
            rooms |= 1 << room
    return chosen, positions, [next(c for c in capacities if c >= n) for n in used]


def pack(lengths: DataFrame, doc_id: str = "doc_id", n_tokens: str = "n_tokens",
         capacities: Sequence[int] = CAPACITIES, cost: Callable[[int], float] = sequence_cost) -> DataFrame:
    """One row per piece: its sequence, the sequence's capacity and fill, and which tokens it holds.

    ``cost`` gives the work of a sequence of each capacity. A document without tokens, or with a null or negative count, takes no room and
    gets one piece of length 0. Repeated rows are packed as often as they occur.
    """
    longest = max(capacities)
    n = F.greatest(F.coalesce(F.col(n_tokens).cast("bigint"), F.lit(0)), F.lit(0))
    # Rows without an id are dealt by number, or all of them would meet in one task.
    rows = lengths.select(F.col(doc_id).cast("bigint").alias("doc_id"), n.alias("n"),
                          F.monotonically_increasing_id().alias("row"))
    pieces = (rows.select("doc_id", "n", F.coalesce("doc_id", "row").alias("dealt"), F.explode(F.sequence(
                  F.lit(0).cast("bigint"), F.greatest(F.ceil(F.col("n") / longest) - 1, F.lit(0)))).alias("piece"))
              .select("dealt", "doc_id", "piece", (F.col("piece") * longest).alias("start"),
                      F.least(F.col("n") - F.col("piece") * longest, F.lit(longest)).alias("length")))
    dealt = pieces.repartition("dealt", "piece").sortWithinPartitions("dealt", "piece").drop("dealt")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = TaskContext.get().partitionId() << 40
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= BATCH_PIECES:
                done, packed = _packed(held, capacities, cost, done)
                held, size = [], 0
                yield packed
        if size:
            yield _packed(held, capacities, cost, done)[1]

    return dealt.mapInArrow(fill, PACKED)


def _packed(batches: list[pa.RecordBatch], capacities: Sequence[int], cost: Callable[[int], float],
            first: int) -> tuple[int, pa.RecordBatch]:
    rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    lengths = rows.column("length").to_numpy()
    order = np.argsort(-lengths, kind="stable")
    sequences, positions, sizes = best_fit(lengths[order].tolist(), capacities, cost)
    sequences, sizes = np.array(sequences), np.array(sizes)
    used = np.bincount(sequences, weights=lengths[order]).astype(np.int64)
    rows = rows.take(pa.array(order))
    columns = [first + sequences, sizes[sequences], used[sequences], np.array(positions)]
    names = ["sequence_id", "capacity", "used", "position"]
    return first + len(sizes), pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns), *rows.columns], [*names, *rows.schema.names])
