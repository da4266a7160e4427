"""Independent recounts and result comparison.

A recount takes the ``>`` and ``<`` records separately, counts each group by
the host in the role of interest, appends the two and sums per host. It must
agree with the one-pass counts; ``diff_results`` reports any disagreement as a
multiset difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("sender", "receiver")


def recount_by_union(flows: DataFrame, role: str) -> DataFrame:
    """Per-host record count for ``role``, from the two directions counted apart."""
    if role not in ROLES:
        raise ValueError(f"role must be one of {ROLES}")
    usable = flows.where(F.col("sender").isNotNull())
    out_col, in_col = ("host1", "host2") if role == "sender" else ("host2", "host1")
    outgoing = (usable.where(F.col("direction") == ">")
                .groupBy(F.col(out_col).alias("host")).agg(F.count(F.lit(1)).alias("n")))
    incoming = (usable.where(F.col("direction") == "<")
                .groupBy(F.col(in_col).alias("host")).agg(F.count(F.lit(1)).alias("n")))
    return (outgoing.unionByName(incoming).groupBy("host").agg(F.sum("n").alias("n"))
            .where(F.col("n") > 0).select(F.lit(role).alias("role"), "host", "n"))


def diff_results(left: DataFrame, right: DataFrame, left_name: str = "left",
                 right_name: str = "right", side_col: str = "side") -> DataFrame:
    """Rows in only one input, as a multiset difference both ways; empty means equal."""
    cols = left.columns
    right = right.select(*cols)
    only_left = left.exceptAll(right).select(F.lit(left_name).alias(side_col), *cols)
    only_right = right.exceptAll(left).select(F.lit(right_name).alias(side_col), *cols)
    return only_left.unionByName(only_right)
