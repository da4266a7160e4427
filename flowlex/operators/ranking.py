"""Ranges, sorts, ranks and top-k cuts.

Ties are always broken by ascending key in code-point order, so every cut is a
fixed set. A cut with ``k > 0`` plans as ``TakeOrderedAndProject``: each task
keeps its own k best rows and only those reach the final merge. Ranking all
rows uses a range-partitioned sort and per-partition offsets, so no single
task ever holds the whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlex.session import materialize, shuffle_partitions


def filter_range(df: DataFrame, col: str, low=None, high=None) -> DataFrame:
    """Keep rows with ``low <= col <= high``; a bound of None (or -1) is no bound."""
    cond = F.lit(True)
    if low is not None and low != -1:
        cond = cond & (F.col(col) >= F.lit(low))
    if high is not None and high != -1:
        cond = cond & (F.col(col) <= F.lit(high))
    return df.where(cond)


def _order(value: str, key: str, ascending: bool = False) -> list[Column]:
    return [F.col(value).asc() if ascending else F.col(value).desc(), F.col(key).asc()]


def sort_by_value(df: DataFrame, value: str, key: str, ascending: bool = False) -> DataFrame:
    """Global sort on a measure, ties by ascending key."""
    return df.orderBy(*_order(value, key, ascending))


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending code-point order of string keys ('01' ... '16', 'Info', 'Null'), null first."""
    return df.orderBy(*keys)


def with_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
              partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of every row in ``order`` without a single-task sort.

    Rows are range-partitioned and sorted within partitions, so partition i
    holds the i-th slice of the order. Each row's position inside its
    partition comes from ``monotonically_increasing_id`` (record number in the
    low 33 bits); the counts per partition give each slice's offset. The sorted
    rows are stored before they are counted: a second run of the sort could cut
    the slices elsewhere. The offsets table has one row per partition.
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    ordered = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_idx", F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)), "ranked")
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size"))
                           .alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_offset") + F.col("_idx") + 1).cast("int"))
            .drop("_part", "_idx", "_offset"))


def top_k(df: DataFrame, value: str, key: str, k: int | None, ascending: bool = False,
          rank_col: str | None = "rank") -> DataFrame:
    """The k rows with the largest ``value`` (ties by ascending ``key``), with a 1-based rank.

    ``k`` of None or ``<= 0`` keeps all rows.
    """
    order = _order(value, key, ascending)
    if k is None or k <= 0:
        ranked = with_rank(df, order, rank_col or "rank")
        return ranked if rank_col else ranked.drop("rank")
    best = sort_by_value(df, value, key, ascending).limit(int(k))
    if not rank_col:
        return best
    # At most k rows reach this window.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], value: str, key: str, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The k best rows of every group, ranked 1..k inside the group.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle, so each map task sends at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*_order(value, key))
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k) if k and k > 0 else ranked


PREVIEW_CAP = 200


def preview(df: DataFrame, value: str, key: str, n: int | None) -> DataFrame:
    """The first ``min(n, 200)`` ranked rows; ``n <= 0`` keeps every row, uncapped."""
    if n is None or n <= 0:
        return top_k(df, value, key, 0)
    return top_k(df, value, key, min(int(n), PREVIEW_CAP))
