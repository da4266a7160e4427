"""Writing and reading result files.

Two formats exist: tab-separated part files (``host<TAB>n``), split by key
and sorted by key inside each part, and ``key: value`` report lines in result
order. All files are UTF-8 text written by the executors. An existing output
is replaced only when ``overwrite`` is set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def _as_text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def tsv_lines(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One ``value`` column: the row's fields joined by tabs (NULL as an empty field)."""
    cols = cols or df.columns
    return df.select(F.concat_ws("\t", *[_as_text(c) for c in cols]).alias("value"))


def write_tsv(df: DataFrame, path: str, key: str, parts: int = 10, overwrite: bool = False) -> None:
    """Write ``parts`` tab-separated part files, each key in exactly one, sorted by key within it."""
    split = df.repartition(parts, key).sortWithinPartitions(key)
    tsv_lines(split).write.mode(_mode(overwrite)).text(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read tab-separated lines back with a declared schema; unparsable fields become NULL."""
    fields = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(fields, i)
        cols.append((raw if isinstance(f.dataType, T.StringType) else raw.try_cast(f.dataType)).alias(f.name))
    return spark.read.text(path).select(*cols)


def report_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.select(F.concat(_as_text(key), F.lit(": "), _as_text(value)).alias("value"))


def write_report(df: DataFrame, path: str, key: str, value: str, order: list[Column],
                 single_file: bool = False, overwrite: bool = False) -> None:
    """Write ``key: value`` lines in ``order``.

    The sort is range-partitioned, so part files taken in name order hold the
    lines in result order. ``single_file`` is for small reports (a lexicon
    report, a top list): its rows pass through one task.
    """
    ordered = df.repartition(1).sortWithinPartitions(*order) if single_file else df.orderBy(*order)
    report_lines(ordered, key, value).write.mode(_mode(overwrite)).text(path)


REPORT_PATTERN = r"(?s)^(.*): (.*)$"


def read_report(spark: SparkSession, path: str, key: str = "key", value: str = "n") -> DataFrame:
    """Read ``key: value`` lines back, splitting each at its last ``': '``; the value as BIGINT."""
    lines = spark.read.text(path)
    return lines.select(F.regexp_extract("value", REPORT_PATTERN, 1).alias(key),
                        F.regexp_extract("value", REPORT_PATTERN, 2).try_cast("bigint").alias(value))


def merge_parts(spark: SparkSession, src: str, dst: str, overwrite: bool = False) -> DataFrame:
    """Compact the part files in ``src`` into exactly one file in ``dst``; returns its lines.

    One writer task concatenates the parts: the merged file is a result
    (one line per key), not raw input.
    """
    spark.read.text(src).coalesce(1).write.mode(_mode(overwrite)).text(dst)
    return spark.read.text(dst).select(F.col("value").alias("line"))


def read_results(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a result folder back: ``fmt="tsv"`` with ``schema``, or ``fmt="report"`` as ``key, n``."""
    if fmt == "tsv":
        if schema is None:
            raise ValueError("reading tab-separated results needs a schema")
        return read_tsv(spark, path, schema)
    if fmt == "report":
        names = schema.fieldNames() if schema is not None else ["key", "n"]
        return read_report(spark, path, names[0], names[1])
    raise ValueError(f"unknown result format {fmt!r}")
