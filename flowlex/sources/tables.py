"""Loading the raw line tables.

Every raw input arrives as lines: ``(file_name, line_no, line)``. The tables
are stored as Parquet named ``<table>.parquet`` inside one data folder; plain
text files can be read with :func:`read_lines` instead.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlex.session import materialize

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, plain or compressed, as ``(file_name, line_no, line)``.

    ``path`` is a file, a folder read with all below it, or a pattern. Large files,
    bzip2 ones included, are read in several splits. Lines are counted per split, and
    the splits before one in its file give its first number, so numbers run from 1
    however the file was divided. The lines are stored once, since the count and the
    numbering must see the same splits. ``file_name`` is the full path.
    """
    scanned = materialize(spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")), "text-lines")
    splits = scanned.groupBy("file_name", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "_start", (F.coalesce(F.sum("_n").over(before), F.lit(0))
                                                    - F.col("_first") + 1).alias("_shift"))
    return scanned.join(offsets, ["file_name", "_start"]).select(
        "file_name", (F.col("_id") + F.col("_shift")).alias("line_no"), "line")


def numbered_text_lines(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """``(source, file_name, line_no, line)`` of all files below each folder, by the name given to it.

    ``file_name`` is the path below the folder.
    """
    parts = []
    for source, folder in folders.items():
        below = F.substring_index("file_name", f"/{folder.rstrip('/').rsplit('/', 1)[-1]}/", -1)
        parts.append(read_lines(spark, folder).select(F.lit(source).alias("source"), below.alias("file_name"),
                                                      "line_no", "line"))
    return reduce(DataFrame.unionByName, parts)


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of appended files.

    A folder is watched for new Parquet files. A single local ``.parquet``
    file is read through its parent folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
