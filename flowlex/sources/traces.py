"""Parsing raw traffic-trace lines into typed, validated records.

Validation never fails the job: every line gives one record, unusable columns
are NULL, and ``problem`` names the first check that failed. Parsing is a
narrow projection, so it fuses into the scan's whole-stage code and only the
columns a query needs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlex.functions.traffic import (
    direction_of,
    epoch_timestamp,
    host_of,
    is_signed_number,
    port_of,
    split_fields,
    unsigned_bytes,
)

PARSED_COLUMNS = ["file_name", "line_no", "ts", "host1", "direction", "host2", "bytes", "problem"]


def parse_adus(lines: DataFrame, keep_line: bool = False, strict: bool = False,
               keep_ports: bool = False) -> DataFrame:
    """``(file_name, line_no, line)`` to one typed record per line.

    Columns: file_name, line_no, ts, host1, direction, host2, bytes, problem
    (plus the raw ``line`` when ``keep_line``, and port1 and port2 when ``keep_ports``). ``problem`` is the first of
    too_few_fields (under five fields), bad_endpoint, bad_direction,
    signed_bytes or bad_bytes that applies, else NULL. Each column is derived
    from its own field, independently of the others.

    With ``strict`` the first invalid line fails the job instead.

    The fields are split once per line by a one-element ``explode``: a filter
    on a generator's output is not pushed below it, so later filters (such as
    ``problem IS NULL``) read the split fields instead of splitting again.
    """
    keep = ["line"] if keep_line else []
    split = lines.select(
        "file_name", "line_no", *keep, F.explode(F.array(split_fields(F.col("line")))).alias("_f"))
    fields = F.col("_f")
    size_field = F.get(fields, 5)
    ports = [port_of(F.get(fields, 2)).alias("port1"), port_of(F.get(fields, 4)).alias("port2")] if keep_ports else []
    parsed = split.select(
        "file_name", "line_no", *keep, *ports,
        epoch_timestamp(F.get(fields, 1)).alias("ts"),
        host_of(F.get(fields, 2)).alias("host1"),
        direction_of(F.get(fields, 3)).alias("direction"),
        host_of(F.get(fields, 4)).alias("host2"),
        unsigned_bytes(size_field).alias("bytes"),
        F.coalesce(F.size(fields), F.lit(0)).alias("_n"),
        is_signed_number(size_field).alias("_signed"),
    )
    problem = (
        F.when(F.col("_n") < 5, "too_few_fields")
        .when(F.col("host1").isNull() | F.col("host2").isNull(), "bad_endpoint")
        .when(F.col("direction").isNull(), "bad_direction")
        .when(F.coalesce(F.col("_signed"), F.lit(False)), "signed_bytes")
        .when(F.col("bytes").isNull(), "bad_bytes")
    )
    if strict:
        message = F.concat(F.lit("invalid trace line "), F.col("file_name"), F.lit(":"),
                           F.col("line_no").cast("string"), F.lit(": "), problem)
        problem = F.when(problem.isNotNull(), F.raise_error(message).cast("string"))
    return parsed.withColumn("problem", problem).drop("_n", "_signed")


def with_roles(adus: DataFrame) -> DataFrame:
    """Add ``sender`` and ``receiver``.

    ``>`` means host1 sends to host2, ``<`` that host1 receives from host2.
    Both roles are NULL when the direction or either host is NULL.
    """
    usable = F.col("host1").isNotNull() & F.col("host2").isNotNull()
    out = F.col("direction") == ">"
    inc = F.col("direction") == "<"
    sender = F.when(usable & out, F.col("host1")).when(usable & inc, F.col("host2"))
    receiver = F.when(usable & out, F.col("host2")).when(usable & inc, F.col("host1"))
    return adus.withColumn("sender", sender).withColumn("receiver", receiver)


def adu_rejects(lines: DataFrame) -> DataFrame:
    """Lines that fail validation, raw text unchanged, with their problem."""
    return (parse_adus(lines, keep_line=True)
            .where(F.col("problem").isNotNull())
            .select("file_name", "line_no", "line", "problem"))


def problem_counts(adus: DataFrame) -> DataFrame:
    """Number of records per validation problem; problems that never occur have no row."""
    return adus.where(F.col("problem").isNotNull()).groupBy("problem").agg(F.count(F.lit(1)).alias("n"))
