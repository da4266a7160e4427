"""Exactly-once result tables for streaming aggregations.

A streaming aggregation in ``update`` mode emits, per micro-batch, the new
value of every key it changed. ``foreachBatch`` writes those rows to
``<table>/batch=<id>``, replacing that folder if the batch is re-run after a
failure, so a replayed batch never adds twice. The current result is the row
of the highest batch for each key: an aggregation over the log, not a
rewrite of the whole table per batch.

Additive increments (batch-local partial counts) use the same layout; their
current result is the sum over batches. :func:`compact` writes the current result as
a snapshot of all batches so far, after a run or every few batches, so reads cost the
result size plus the batches since, not the whole history.

A log is described by its folder, its schema and a function that turns the rows of all
batches, which carry their ``batch``, into the current result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_writer(table: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function that stores each micro-batch under ``batch=<id>``, idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stored(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of a table of batches; none when nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_log(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of all batches with their ``batch``; none when nothing has been written yet."""
    return stored(spark, table, f"{schema}, batch bigint")


def _snapshots(table: str) -> str:
    return f"{table}.snapshots"


#: Batches between two snapshots of a log that is read in every batch.
SUMMARY_BATCHES = 8


def summed(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Current result of increments: per key, the sum over all batches."""
    return lambda log: log.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def latest(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Current result of updates: per key, the values of its latest batch."""
    return lambda log: log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v")).select(
        *keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _latest_snapshot(spark: SparkSession, table: str, schema: str, before: int | None) -> tuple[int, DataFrame | None]:
    marks = stored(spark, _snapshots(table), f"{schema}, upto bigint")
    if before is not None:
        marks = marks.where(F.col("upto") < before)
    upto = marks.select(F.max("upto")).first()[0]
    if upto is None:
        return -1, None
    return upto, marks.where(F.col("upto") == upto).drop("upto")


def current(spark: SparkSession, table: str, schema: str, combine: Callable[[DataFrame], DataFrame],
            before: int | None = None) -> DataFrame:
    """The current result of a log, or what it was ahead of batch ``before``."""
    upto, snapshot = _latest_snapshot(spark, table, schema, before)
    log = read_log(spark, table, schema).where(F.col("batch") > upto)
    if before is not None:
        log = log.where(F.col("batch") < before)
    if snapshot is not None:
        log = snapshot.withColumn("batch", F.lit(upto).cast("bigint")).unionByName(log)
    return combine(log)


def compact(spark: SparkSession, table: str, schema: str, combine: Callable[[DataFrame], DataFrame],
            before: int | None = None) -> None:
    """Write the current result as a snapshot covering every batch, or those ahead of ``before``.

    Later reads start from the newest snapshot and only read batches after
    it. Batches are never deleted; writing a snapshot again for the same last
    batch replaces it with the same rows. A batch that is still running must not be covered,
    since it may run again.
    """
    log = read_log(spark, table, schema)
    last = (log if before is None else log.where(F.col("batch") < before)).select(F.max("batch")).first()[0]
    upto, _ = _latest_snapshot(spark, table, schema, before)
    if last is None or last <= upto:
        return
    current(spark, table, schema, combine, before).write.mode("overwrite").parquet(f"{_snapshots(table)}/upto={last}")
