"""Running values per key without a task that holds a whole key.

Rows are put in one global order, keys first, and cut into slices of similar size, so a
busy key spreads over many slices. Windows then work inside a slice. What they need from
earlier or later slices comes from a small table with one row per slice and key. Slices may
also be stretches of fixed width, which takes no order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowlex.session import materialize

#: Rows that a slice, and a task that works on slices, holds on average at most.
SLICE_ROWS = 1_000_000


def _tasks(stored: DataFrame) -> list[int]:
    """How many tasks to deal a large stored table out to; nothing for a small one, where the session decides."""
    n = math.ceil(stored.count() / SLICE_ROWS)
    return [max(n, stored.sparkSession.sparkContext.defaultParallelism)] if n > 1 else []


def even_width(stored: DataFrame, order: str) -> int:
    """How wide slices over the whole number ``order`` may be to hold ``SLICE_ROWS`` rows of all keys on average at most."""
    least, most, n = stored.agg(F.min(order), F.max(order), F.count(F.lit(1))).first()
    slices = max(math.ceil(n / SLICE_ROWS), stored.sparkSession.sparkContext.defaultParallelism)
    return math.ceil((most - least + 1) / slices) if n else 1


def sliced(df: DataFrame, keys: list[str], order: str, name: str, width: int | None = None) -> DataFrame:
    """``df``, stored, with the number of each row's ``slice``; rows equal in keys and order share one.

    With ``width``, a slice is a stretch of so many units of the whole number ``order``, and its number
    is where it begins. That takes no look at other rows, so ``df`` is neither stored nor moved.
    """
    if width:
        return df.withColumn("slice", F.col(order) - F.pmod(F.col(order), F.lit(width)))
    stored = materialize(df, name)  # finding the cuts would compute it again
    return materialize(stored.repartitionByRange(*_tasks(stored), *keys, order).withColumn("slice", F.spark_partition_id()), name)


def spread(rows: DataFrame, by: list[str], stored: DataFrame | None = None) -> DataFrame:
    """``rows`` dealt out by columns, to more tasks the more rows ``stored`` has (default: ``rows``, if stored)."""
    tasks = _tasks(rows if stored is None else stored)
    return rows.repartition(*tasks, *by) if tasks else rows


def inside(keys: list[str]) -> WindowSpec:
    """The rows of a key in one slice."""
    return Window.partitionBy("slice", *keys)


def earlier(keys: list[str]) -> WindowSpec:
    """All slices of a key before the current one, over a table with one row for each."""
    return Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)


def later(keys: list[str]) -> WindowSpec:
    """All slices of a key after the current one, over a table with one row for each."""
    return Window.partitionBy(*keys).orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)


def running_sums(df: DataFrame, keys: list[str], order: str, value: str, name: str, out: str = "running") -> DataFrame:
    """``df`` plus its ``slice`` and the sum of ``value`` over the key's rows up to this one.

    ``order`` is unique within a key.
    """
    rows = sliced(df, keys, order, name)
    before = rows.groupBy("slice", *keys).agg(F.sum(value).alias("_own")).select(
        "slice", *keys, F.coalesce(F.sum("_own").over(earlier(keys)), F.lit(0)).alias("_before"))
    own = F.sum(value).over(inside(keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return spread(rows, ["slice", *keys]).withColumn("_own", own).join(before, ["slice", *keys]).withColumn(
        out, F.col("_own") + F.col("_before")).drop("_own", "_before")


def exact_percentiles(df: DataFrame, key: str, value: str, percents: dict[str, int], name: str) -> DataFrame:
    """Per key, ``n`` and for each percentage the smallest value that so many percent of the values don't exceed.

    ``percents`` gives each percentage its column. Null values do not count; a key without others is not returned.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    running = materialize(running_sums(counts, [key], value, "_n", name).drop("slice"), name)
    totals = running.groupBy(key).agg(F.max("running").alias("n"))
    return running.join(totals, key).groupBy(key).agg(F.first("n").alias("n"), *[
        F.min(F.when(F.col("running") * 100 >= F.col("n") * percent, F.col(value))).alias(column)
        for column, percent in percents.items()])
