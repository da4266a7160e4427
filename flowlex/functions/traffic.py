"""Expressions for raw traffic-trace fields.

A trace line looks like ``ADU: <epoch.micros> <a.b.c.d.port> <dir> <a.b.c.d.port> <bytes> ...``.
Fields are separated by exactly one white-space character; runs are not
collapsed, so a doubled space shifts every later field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
FIELD_SEPARATOR = r"\s"

# Validation problems, in the order they are tested; the first that applies wins.
PROBLEMS = ("too_few_fields", "bad_endpoint", "bad_direction", "signed_bytes", "bad_bytes")


def split_fields(line: Column) -> Column:
    """Split at every single separator, keeping empty fields (limit -1)."""
    return F.split(line, FIELD_SEPARATOR, -1)


def host_of(endpoint: Column) -> Column:
    """Cut ``a.b.c.d.port`` before its last dot; NULL without a dot or with nothing before it."""
    tail = F.substring_index(endpoint, ".", -1)
    head_len = F.length(endpoint) - F.length(tail) - 1
    host = F.when(F.instr(endpoint, ".") > 0, endpoint.substr(F.lit(1), head_len))
    return F.nullif(host, F.lit(""))


def port_of(endpoint: Column) -> Column:
    """The text after the last dot of ``a.b.c.d.port``, as written."""
    return F.substring_index(endpoint, ".", -1)


def network_of(host: Column, level: int) -> Column:
    """The first ``level`` dot-separated parts of a host that has more; NULL for others."""
    return F.nullif(F.substring_index(host, ".", level), host)


def direction_of(field: Column) -> Column:
    """Keep ``>`` or ``<`` as is; anything else is NULL."""
    return F.when(field.isin(">", "<"), field)


def unsigned_bytes(field: Column) -> Column:
    """ASCII digits that fit a BIGINT, else NULL (signs, 1e6, 0x1f, overflow are rejected)."""
    return F.when(field.rlike(r"^[0-9]+\z"), field.try_cast("bigint"))


def is_signed_number(field: Column) -> Column:
    return field.rlike(r"^[+-][0-9]+\z")


def epoch_timestamp(field: Column) -> Column:
    """``seconds[.fraction]`` with at most six fraction digits as a UTC timestamp, else NULL."""
    ok = field.rlike(r"^[0-9]+(\.[0-9]{1,6})?\z")
    seconds = F.substring_index(field, ".", 1).try_cast("bigint")
    fraction = F.when(F.instr(field, ".") > 0,
                      F.rpad(F.substring_index(field, ".", -1), 6, "0")).otherwise(F.lit("0"))
    micros = F.try_add(F.try_multiply(seconds, F.lit(1_000_000)), fraction.try_cast("bigint"))
    return F.when(ok, F.timestamp_micros(micros))
