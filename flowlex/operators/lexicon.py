"""Matching tokens against a lexicon of exact and prefix terms.

A token matches an exact entry when it equals the term and a prefix entry
when it starts with the term (equality included). Every (token occurrence,
entry line) pair is one match: a term in two categories, a term listed both
exact and prefix, and nested prefixes all count.

A ``startswith`` join would plan as a nested loop (tokens x entries). Here
each token instead emits its prefixes of the lengths that occur in the
lexicon (at most one candidate per length), and the candidates meet the
lexicon in an equality join on ``candidate = term``. Each entry has one
length, so no match is produced twice. Spark broadcasts a small lexicon and
shuffles for a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlex.sources.lexicon import Lexicon

INFO, NULL_KEY = "Info", "Null"


def candidates(token: Column, lex: Lexicon) -> Column:
    """Array of ``struct(cand, cand_len, tok_len)``: the token's prefixes of every lexicon term length."""
    lengths = F.array(*map(F.lit, lex.lengths)).cast("array<int>")
    fitting = F.filter(lengths, lambda n: n <= F.length(token))
    return F.transform(fitting, lambda n: F.struct(
        token.substr(F.lit(1), n).alias("cand"), n.alias("cand_len"), F.length(token).alias("tok_len")))


def _is_match() -> Column:
    return (F.col("cand") == F.col("term")) & (F.col("is_prefix") | (F.col("cand_len") == F.col("tok_len")))


def token_matches(tokens: DataFrame, lex: Lexicon, kind: str | None = None,
                  token_col: str = "token") -> DataFrame:
    """Every (token row, entry) match: token rows plus lex_line, term, category.

    ``kind`` restricts the entries to ``"exact"`` or ``"prefix"``.
    """
    entries = lex.entries
    if kind == "exact":
        entries = entries.where(~F.col("is_prefix"))
    elif kind == "prefix":
        entries = entries.where(F.col("is_prefix"))
    entries = entries.select(F.col("line_no").alias("lex_line"), "term", "is_prefix", "category")
    cols = tokens.columns
    exploded = tokens.select(*cols, F.inline(candidates(F.col(token_col), lex)))
    return exploded.join(entries, _is_match()).select(*cols, "lex_line", "term", "category")


def _all_candidates(tokens_col: str, lex: Lexicon) -> Column:
    tokens = F.coalesce(F.col(tokens_col), F.array().cast("array<string>"))
    return F.flatten(F.transform(tokens, lambda t: candidates(t, lex)))


def _counted(keys: DataFrame, group: list[str]) -> DataFrame:
    return keys.groupBy(*group, "key").agg(F.count(F.lit(1)).alias("n"))


def _matches_by_document(docs: DataFrame, tokens_col: str, lex: Lexicon, group: list[str]) -> DataFrame:
    """``(*group, found)``: the category of each match of a document, for all documents, in one pass.

    Beside its candidates each document sends a marker that matches nothing, so that
    documents without a match are kept. Markers differ, or a join by shuffle would
    bring all of them to one task.
    """
    number = F.monotonically_increasing_id()
    none = F.lit(None).cast("int")
    marker = F.array(F.struct(F.col("_doc").cast("string").alias("cand"), none.alias("cand_len"), none.alias("tok_len")))
    rows = docs.withColumn("_doc", number).select(
        *group, "_doc", F.inline(F.concat(marker, _all_candidates(tokens_col, lex))))
    entries = lex.entries.select("term", "is_prefix", "category")
    found = rows.join(entries, _is_match() & F.col("tok_len").isNotNull(), "left")
    return (found.where(F.col("tok_len").isNull() | F.col("term").isNotNull())
            .groupBy(*group, "_doc").agg(F.collect_list("category").alias("found")).drop("_doc"))


def _coverage() -> Column:
    return F.when(F.size("found") > 0, INFO).otherwise(NULL_KEY)


def category_counts(docs: DataFrame, tokens_col: str, lex: Lexicon, group: list[str] | None = None) -> DataFrame:
    """Matches per category (not documents); categories without a match are absent."""
    group = group or []
    rows = docs.select(*group, F.inline(_all_candidates(tokens_col, lex)))
    found = rows.join(lex.entries.select("term", "is_prefix", F.col("category").alias("key")), _is_match())
    return _counted(found, group).withColumnRenamed("key", "category")


def coverage_counts(docs: DataFrame, tokens_col: str, lex: Lexicon, group: list[str] | None = None) -> DataFrame:
    """Documents with at least one match (``Info``) and without (``Null``)."""
    group = group or []
    return _counted(_matches_by_document(docs, tokens_col, lex, group).select(*group, _coverage().alias("key")), group)


def lexicon_report(docs: DataFrame, tokens_col: str, lex: Lexicon, group: list[str] | None = None) -> DataFrame:
    """Category match counts plus Info/Null document counts, as ``(*group, key, n)``."""
    group = group or []
    found = _matches_by_document(docs, tokens_col, lex, group)
    return _counted(found.select(*group, F.explode(F.concat(F.array(_coverage()), "found")).alias("key")), group)
