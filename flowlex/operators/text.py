"""Tokens and word frequencies.

Tokenizing is a narrow projection (regex replaces, lower-case, split, filter)
followed by one ``posexplode``; counting is a ``groupBy`` that Spark combines
map-side, so frequent words such as "the" never concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlex.functions.text import token_array
from flowlex.operators.ranking import top_k_per_group


def tokenize(docs: DataFrame, text_col: str, keys: list[str], mode: str = "text") -> DataFrame:
    """One row per kept token: ``keys``, 1-based ``pos`` among kept tokens, ``token``."""
    return (docs.select(*keys, F.posexplode(token_array(F.col(text_col), mode)).alias("_p", "token"))
            .select(*keys, (F.col("_p") + 1).cast("int").alias("pos"), "token"))


def doc_word_counts(docs: DataFrame, text_col: str, group: list[str] | None = None,
                    mode: str = "text") -> DataFrame:
    """Word frequencies straight from documents, without keeping positions."""
    group = group or []
    words = docs.select(*group, F.explode(token_array(F.col(text_col), mode)).alias("word"))
    return words.groupBy(*group, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, group: list[str], k: int) -> DataFrame:
    """The k most frequent words of each group, ties by word; rank is 1-based within the group."""
    return top_k_per_group(counts, group, "n", "word", k)
