"""Set phrases: word sequences of any length that recur more often than chance would have it.

A phrase recurs only where all its parts do. So texts are cut into runs of frequent words,
and longer sequences are counted only where the shorter ones they consist of are frequent. Each
round doubles the length: a sequence of k + s words is named by its first and its last k
words, so no round handles long strings, and the longest phrase takes few rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlex.session import materialize


def _runs(docs: DataFrame, tokens: str, min_n: int) -> tuple[DataFrame, DataFrame]:
    """Runs of frequent words: ``(run, words)``, and the places of the words ``(run, at, id, n)``."""
    words = docs.select(F.monotonically_increasing_id().alias("doc"), F.col(tokens).alias("t")).select(
        "doc", F.posexplode("t").alias("pos", "word"))
    stored = materialize(words, "phrase-words")
    frequent = materialize(stored.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_n)
                           .withColumn("id", F.monotonically_increasing_id()), "phrase-words")
    kept = stored.join(frequent, "word")
    # Places that follow each other keep the same distance to their rank.
    run = F.col("pos") - F.row_number().over(Window.partitionBy("doc").orderBy("pos"))
    runs = materialize(
        kept.withColumn("_run", run).groupBy("doc", "_run").agg(F.array_sort(F.collect_list(F.struct("pos", "word", "id", "n"))).alias("w"))
        .select(F.monotonically_increasing_id().alias("run"), "w"), "phrase-runs")
    places = runs.select("run", F.posexplode("w").alias("at", "_w")).select("run", "at", "_w.id", "_w.n")
    return runs.select("run", F.col("w.word").alias("words")), places


def _longer(places: DataFrame, k: int, min_n: int) -> DataFrame:
    """``(run, at, words, id, n, chosen)`` of the frequent sequences of k + 1 to 2k words, given those of k.

    ``chosen`` marks one place of each sequence.
    """
    rank = F.row_number().over(Window.partitionBy("run").orderBy("at"))
    blocks = places.withColumn("_block", F.col("at") - rank).groupBy("run", "_block").agg(
        F.min("at").alias("first"), F.array_sort(F.collect_list(F.struct("at", "id"))).alias("b"))
    ids = F.col("b.id")
    pairs = (blocks.select("run", "first", ids.alias("ids"), F.posexplode(ids).alias("i", "left"))
             .select("run", (F.col("first") + F.col("i")).alias("at"), "left",
                     F.posexplode(F.slice("ids", F.col("i") + 2, k)).alias("more", "right")))
    key = ["left", "right", "more"]
    counts = materialize(
        pairs.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("run", "at")).alias("_one"))
        .where(F.col("n") >= min_n).withColumn("id", F.monotonically_increasing_id()), "phrase-counts")
    return materialize(pairs.join(counts, key).select(
        "run", "at", (F.col("more") + k + 1).alias("words"), "id", "n",
        (F.struct("run", "at") == F.col("_one")).alias("chosen")), "phrase-places")


def _at(counts: Column, at: Column, words: Column) -> Column:
    """How often the sequence of so many words at a place occurs; null if it is not frequent."""
    return F.get(F.get(counts, at), words - 1)["n"]


def phrases(docs: DataFrame, tokens: str, min_n: int = 5) -> DataFrame:
    """``(phrase, n_words, n)``: sequences of two or more words of one document that occur ``min_n`` times or more.

    Wherever a phrase is cut in two, it occurs more often than its parts would meet by chance,
    and no phrase of one more word around it occurs as often. Occurrences may overlap.
    Null and empty token lists have no phrases.
    """
    runs, places = _runs(docs, tokens, min_n)
    total = docs.agg(F.sum(F.greatest(F.size(tokens), F.lit(0)))).first()[0] or 0
    found, k = [places.select("run", "at", F.lit(1).alias("words"), "n", F.lit(False).alias("chosen"))], 1
    while not places.isEmpty():
        longer = _longer(places, k, min_n)
        found.append(longer.select("run", "at", "words", "n", "chosen"))
        places, k = longer.where(F.col("words") == 2 * k).select("run", "at", "id"), 2 * k
    by_place = reduce(DataFrame.unionByName, found).groupBy("run", "at").agg(
        F.array_sort(F.collect_list(F.struct("words", "n", "chosen"))).alias("s"))
    # Per run, a list by place of lists by length: every frequent sequence's parts are frequent, so none has a hole.
    by_run = by_place.groupBy("run").agg(F.array_sort(F.collect_list(F.struct("at", "s"))).alias("p")).select(
        "run", F.col("p.s").alias("counts"))
    counts, wide = F.col("counts"), "decimal(19,0)"

    def holds(at: Column, s: Column) -> Column:
        words, n = s["words"], s["n"]
        beyond_chance = F.forall(
            F.sequence(F.lit(1), words - 1),
            lambda cut: n.cast(wide) * F.lit(total).cast(wide)
            > _at(counts, at, cut).cast(wide) * _at(counts, at + cut, words - cut).cast(wide))
        whole = (F.coalesce(_at(counts, at, words + 1), F.lit(0)) != n) & (
            F.coalesce(_at(counts, at - 1, words + 1), F.lit(0)) != n)
        return s["chosen"] & whole & beyond_chance

    kept = F.flatten(F.transform(counts, lambda own, at: F.transform(
        F.filter(own, lambda s: holds(at, s)), lambda s: F.struct(at.alias("at"), s["words"].alias("n_words"), s["n"].alias("n")))))
    return by_run.select("run", F.inline(kept)).join(runs, "run").select(
        F.array_join(F.slice("words", F.col("at") + 1, F.col("n_words")), " ").alias("phrase"), "n_words", "n")
