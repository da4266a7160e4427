"""Screening hosts against lists of regular-expression patterns, of any length.

Most listed patterns are host names: literal characters and ``.``, which stands for
any character. Such a pattern matches where some part of a host, masked at the
pattern's dots, equals the pattern. Hosts emit their masked parts and meet the
patterns in a hash join, so no host is ever compared with every pattern. Only the
distinct layouts (length and dot positions) shape the plan. Patterns with other syntax
are evaluated as expressions. Layouts and expressions are both taken ``BATCH`` at a
time, and the matches of each batch are stored before the next one starts. So neither
a plan nor the driver ever holds more than one batch, however long the list is.

Patterns follow POSIX extended syntax as far as Java's expressions share it; bracket
classes such as ``[:digit:]`` are translated. An invalid pattern matches nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched, chain

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlex.session import materialize, run_dir

BATCH = 500
#: Syntax that makes a pattern more than literal characters and dots.
SYNTAX = r"[\\^$|?*+()\[\]{}]"
#: POSIX bracket classes and the Java classes of the same characters.
POSIX_CLASSES = {
    "alpha": r"\p{Alpha}", "digit": r"\p{Digit}", "alnum": r"\p{Alnum}", "upper": r"\p{Upper}",
    "lower": r"\p{Lower}", "space": r"\s", "blank": r"\p{Blank}", "punct": r"\p{Punct}",
    "print": r"\p{Print}", "graph": r"\p{Graph}", "cntrl": r"\p{Cntrl}", "xdigit": r"\p{XDigit}",
}


def java_pattern(spark: SparkSession, pattern: str) -> str | None:
    """The pattern as the engine that runs it reads it, or None when it is not valid there."""
    translated = re.sub(r"\[:(\w+):\]", lambda m: POSIX_CLASSES.get(m[1], m[0]), pattern)
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(translated)
    except IllegalArgumentException:
        return None
    return translated


def _masked(text: Column, dots: Column, length: Column) -> Column:
    """``text`` with the characters at the 1-based positions in ``dots`` replaced by '.'."""
    chars = F.transform(F.sequence(F.lit(1), length),
                        lambda i: F.when(F.array_contains(dots, i), F.lit(".")).otherwise(text.substr(i, F.lit(1))))
    return F.array_join(chars, "")


def _literal_hits(hosts: DataFrame, listed: DataFrame) -> Iterator[DataFrame]:
    """Matches of patterns made of literal characters and dots."""
    dots = F.filter(F.sequence(F.lit(1), F.length("pattern")), lambda i: F.col("pattern").substr(i, F.lit(1)) == ".")
    keyed = listed.select("id", F.length("pattern").alias("length"), dots.alias("dots"), F.col("pattern").alias("key"))
    host = F.col("host")
    for layouts in batched(keyed.select("length", "dots").distinct().toLocalIterator(), BATCH):
        known = F.array(*[F.struct(F.lit(r.length).alias("length"),
                                   F.array(*map(F.lit, r.dots)).cast("array<int>").alias("dots")) for r in layouts])
        parts = F.flatten(F.transform(
            F.filter(known, lambda m: m["length"] <= F.length(host)),
            lambda m: F.transform(F.sequence(F.lit(1), F.length(host) - m["length"] + 1), lambda at: F.struct(
                m["length"].alias("length"), m["dots"].alias("dots"),
                _masked(host.substr(at, m["length"]), m["dots"], m["length"]).alias("key")))))
        yield hosts.select("host", F.inline(parts)).join(keyed, ["length", "dots", "key"]).select("host", "id")


def _expression_hits(hosts: DataFrame, listed: DataFrame) -> Iterator[DataFrame]:
    """Matches of patterns with other syntax."""
    for rows in batched(listed.toLocalIterator(), BATCH):
        valid = [(r.id, p) for r in rows if (p := java_pattern(hosts.sparkSession, r.pattern)) is not None]
        if valid:
            ids = F.array_compact(F.array(*[F.when(F.col("host").rlike(p), F.lit(i)) for i, p in valid]))
            yield hosts.select("host", F.explode(ids).alias("id"))


def matching_patterns(df: DataFrame, col: str, patterns: DataFrame, id_col: str, pattern_col: str) -> DataFrame:
    """``(host, id)``: each distinct value of ``col`` with the ids of the patterns found in it.

    Null values and patterns match nothing; an empty pattern matches every value.
    """
    hosts = materialize(df.select(F.col(col).alias("host")).where("host IS NOT NULL").distinct(), "screened-hosts")
    listed = materialize(patterns.select(F.col(id_col).alias("id"), F.col(pattern_col).alias("pattern"))
                         .where("id IS NOT NULL AND pattern IS NOT NULL").distinct(), "patterns")
    special = F.col("pattern").rlike(SYNTAX) | (F.col("pattern") == "")
    spark, folder = df.sparkSession, run_dir(df.sparkSession, "pattern-hits")
    schema = StructType([hosts.schema["host"], listed.schema["id"]])
    spark.createDataFrame([], schema).write.parquet(folder)
    for hits in chain(_literal_hits(hosts, listed.where(~special)), _expression_hits(hosts, listed.where(special))):
        hits.write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder).distinct()


def pattern_semi_join(df: DataFrame, col: str, patterns: DataFrame, pattern_col: str) -> DataFrame:
    """Rows whose ``col`` contains a match of at least one pattern."""
    hits = matching_patterns(df, col, patterns, pattern_col, pattern_col)
    return df.join(hits.select(F.col("host").alias(col)).distinct(), col, "left_semi")


def screen_hosts(hosts: DataFrame, col: str, patterns: DataFrame, id_col: str, pattern_col: str,
                 out: str = "n_patterns") -> DataFrame:
    """Rows of ``hosts`` matching at least one listed pattern, with the number of matching ids."""
    hits = matching_patterns(hosts, col, patterns, id_col, pattern_col)
    return hosts.join(hits.groupBy(F.col("host").alias(col)).agg(F.count("id").alias(out)), col)
