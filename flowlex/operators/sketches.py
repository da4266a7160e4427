"""Approximate answers with stated error bounds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna sketch behind ``percentile_approx``; both are mergeable
aggregates, so each task sends one small sketch to the final merge.
Heavy hitters are found from exact per-host counts: with map-side combining
an exact count costs one row per host and task, which already meets any
count-error bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 5% allowed error is five of these.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 100_000
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct(df: DataFrame, col: str, group: list[str] | None = None,
                    out: str = "distinct") -> DataFrame:
    group = group or []
    agg = F.approx_count_distinct(col, DISTINCT_RSD).cast("double").alias(out)
    return df.groupBy(*group).agg(agg) if group else df.agg(agg)


def approx_quantiles(df: DataFrame, col: str, quantiles=QUANTILES) -> DataFrame:
    """One row per quantile ``q`` with a value of ``col`` at that rank (within 1/accuracy)."""
    probs = F.array(*[F.lit(q) for q in quantiles])
    values = F.percentile_approx(col, probs, QUANTILE_ACCURACY)
    row = df.agg(values.alias("_v"))
    return row.select(F.inline(F.arrays_zip(probs.alias("q"), F.col("_v").alias(col))))


def heavy_hitters(counts: DataFrame, key: str, value: str, share: float = 0.01) -> DataFrame:
    """Keys whose count is at least ``share`` of the total, with their count.

    The total is one number, computed by a global aggregate before the filter.
    """
    total = counts.agg(F.sum(value)).first()[0] or 0
    return counts.where(F.col(value) >= F.lit(share * total))


#: Logarithm of a stored sketch's size; its relative standard deviation is under 1%.
SKETCH_LOG_SIZE = 14


def hourly_hosts(adus: DataFrame) -> DataFrame:
    """``(hour_start, hosts)``: a mergeable sketch of the hosts active in each UTC hour."""
    known = adus.where(F.col("host1").isNotNull() & F.col("host2").isNotNull() & F.col("ts").isNotNull())
    return known.select(F.date_trunc("hour", "ts").alias("hour_start"), F.explode(F.array("host1", "host2")).alias("host")
                        ).groupBy("hour_start").agg(F.hll_sketch_agg("host", SKETCH_LOG_SIZE).alias("hosts"))


def distinct_by_period(sketches: DataFrame, hours: Sequence[int]) -> DataFrame:
    """``(hour_start, hours, distinct_hosts)``: distinct hosts of the periods that end with each stored hour."""
    one_each = sketches.groupBy("hour_start").agg(F.hll_union_agg("hosts").alias("hosts"))
    lengths = F.explode(F.array(*[F.lit(h) for h in sorted(set(hours))])).alias("hours")
    # An hour counts in every period that ends with it or up to hours - 1 hours later.
    spread = one_each.select("hour_start", "hosts", lengths).select(
        "hosts", "hours", F.explode(F.sequence(F.lit(0), F.col("hours") - 1)).alias("_later"), "hour_start").select(
        "hosts", "hours", F.timestamp_seconds(F.unix_seconds("hour_start") + F.col("_later") * 3600).alias("hour_start"))
    ends = sketches.select("hour_start").distinct()
    return spread.join(ends, "hour_start").groupBy("hour_start", "hours").agg(
        F.hll_sketch_estimate(F.hll_union_agg("hosts")).cast("double").alias("distinct_hosts"))
