"""Reply trees: root, depth and size of what hangs below, for replies nested to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlex.session import materialize


def reply_trees(ids: DataFrame, answers: DataFrame) -> DataFrame:
    """``(id, root_id, depth, n_below)`` for each ``id``, given ``answers`` as ``(id, parent)``.

    Every id has one parent at most, and parents are ids. Each pass doubles the
    distance that an id looks up its branch, so the number of passes grows with the
    logarithm of the deepest branch. Passes end when none brings another id to its
    root; what is left then runs in circles and has nulls.
    """
    known = F.col("up").isNull()
    state = materialize(ids.select("id").join(answers.withColumnRenamed("parent", "up"), "id", "left").select(
        "id", "up", F.when(known, F.col("id")).alias("root_id"), F.when(known, F.lit(0)).cast("bigint").alias("depth"),
        F.lit(1).cast("bigint").alias("size")), "reply-trees")
    distance, before = 1, None
    while (climbing := state.where(~known).count()) and climbing != before:
        above = state.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("root_id").alias("_root"),
                             F.col("depth").alias("_depth"))
        moved = state.where(~known).join(above, "up").select(
            "id", F.col("_up").alias("up"), F.col("_root").alias("root_id"),
            (F.col("_depth") + distance).alias("depth"), "size")
        gained = state.where(~known).groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("_gained"))
        state = materialize(state.where(known).unionByName(moved).join(gained, "id", "left").select(
            "id", "up", "root_id", "depth",
            (F.col("size") + F.coalesce("_gained", F.lit(0))).alias("size")), "reply-trees")
        distance, before = distance * 2, climbing
    return state.select("id", "root_id", "depth", F.when(F.col("root_id").isNotNull(), F.col("size") - 1).alias("n_below"))
