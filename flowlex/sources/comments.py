"""Reading monthly comment dumps.

Each line of a dump should be one JSON object with 21 flat fields in any
order. Lines are parsed with Spark's VARIANT type: one parse per line, then a
typed lookup per field, so a number where a string belongs (or the reverse)
gives NULL instead of a silently converted value. A line counts as a comment
only if it is exactly one JSON object; everything else is quarantined. An
object with a repeated key is valid JSON; its last value wins.

The dump's month comes from its file name (``RC_yyyy-MM/...``), which is how
the archives are organised; plain and bzip2 shards are read alike.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlex.sources.tables import read_lines

STRING, BIGINT, BOOLEAN, EPOCH, EDITED = "string", "bigint", "boolean", "epoch", "edited"

# The 21 fields of a comment record, in their usual order, with how each is typed.
COMMENT_FIELDS = [
    ("id", STRING), ("name", STRING), ("parent_id", STRING), ("link_id", STRING),
    ("author", STRING), ("subreddit", STRING), ("subreddit_id", STRING), ("body", STRING),
    ("created_utc", EPOCH), ("retrieved_on", BIGINT), ("score", BIGINT), ("ups", BIGINT),
    ("downs", BIGINT), ("gilded", BIGINT), ("controversiality", BIGINT),
    ("score_hidden", BOOLEAN), ("archived", BOOLEAN), ("edited", EDITED),
    ("distinguished", STRING), ("author_flair_text", STRING), ("author_flair_css_class", STRING),
]

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def period_of(file_name: Column) -> Column:
    """The ``yyyy-MM`` after ``RC_`` in a dump's file name."""
    return F.nullif(F.regexp_extract(file_name, r"RC_([0-9]{4}-[0-9]{2})", 1), F.lit(""))


def _wrapped(line: Column) -> Column:
    # Parsed as an array, a line with a second value after a comma shows a second element.
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))


def _is_one_object(line: Column, wrapped: Column) -> Column:
    # The parser stops where the array ends, so "{...}] more" needs a second look, inside an object.
    closes_array = line.rlike(r"\}[ \t\n\r]*\]")
    whole = F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}"))).isNotNull()
    return (wrapped.isNotNull()
            & line.rlike(r"^[ \t\n\r]*\{")
            & F.variant_get(wrapped, "$[1]", "variant").isNull()
            & F.when(closes_array, whole).otherwise(True))


def _typed_field(obj: Column, name: str, kind: str) -> Column:
    path = f"$.{name}"
    raw = F.variant_get(obj, path, "variant")
    json_type = F.schema_of_variant(raw)
    is_int = json_type.isin(*_INTEGER_TYPES)
    if kind == STRING:
        return F.when(json_type == "STRING", F.variant_get(obj, path, "string"))
    if kind == BIGINT:
        return F.when(is_int, F.variant_get(obj, path, "bigint"))
    if kind == BOOLEAN:
        return F.when(json_type == "BOOLEAN", F.variant_get(obj, path, "boolean"))
    if kind == EPOCH:
        text = F.variant_get(obj, path, "string")
        seconds = (F.when(is_int, F.variant_get(obj, path, "bigint"))
                   .when((json_type == "STRING") & text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint")))
        return F.timestamp_micros(F.try_multiply(seconds, F.lit(1_000_000)))
    if kind == EDITED:
        is_number = is_int | json_type.isin("FLOAT", "DOUBLE") | json_type.startswith("DECIMAL")
        return (F.when(json_type == "BOOLEAN", F.variant_get(obj, path, "boolean"))
                .when(is_number, F.lit(True)))
    raise ValueError(kind)


@contextmanager
def _duplicate_keys_allowed(spark):
    """Parse objects with a repeated key as JSON parsers commonly do: the last value wins.

    The setting is read when the parse expression is built, so it is set only
    around building it and then restored.
    """
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _parsed(lines: DataFrame) -> DataFrame:
    # Parse once per line: a filter on a generator's output is not pushed below
    # it, so the validity test and the field lookups all read this one parse.
    wrapped = _wrapped(F.col("line"))
    with _duplicate_keys_allowed(lines.sparkSession):
        parsed = lines.select("*", F.explode(F.array(wrapped)).alias("_json"))
        return parsed.withColumn("_valid", _is_one_object(F.col("line"), F.col("_json")))


def decoded_lines(lines: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Every line once: its typed fields if it is a comment, else its raw text as ``rejected``.

    Columns are file_name, line_no, period, the chosen ``fields`` (all 21 by default) and
    ``rejected``, which is null for comments.
    """
    obj = F.when(F.col("_valid"), F.variant_get(F.col("_json"), "$[0]", "variant"))
    typed = [_typed_field(obj, name, kind).alias(name) for name, kind in COMMENT_FIELDS
             if fields is None or name in fields]
    return _parsed(lines).select("file_name", "line_no", period_of(F.col("file_name")).alias("period"), *typed,
                                 F.when(~F.col("_valid"), F.coalesce("line", F.lit(""))).alias("rejected"))


def rejects_of(decoded: DataFrame) -> DataFrame:
    """The quarantine of :func:`decoded_lines`: raw text of what is no comment."""
    return decoded.where(F.col("rejected").isNotNull()).select("file_name", "line_no", F.col("rejected").alias("line"))


def comment_records(lines: DataFrame) -> DataFrame:
    """Typed comment records (21 fields plus file_name, line_no, period) of the valid lines."""
    parsed = _parsed(lines).where("_valid")
    obj = F.variant_get(F.col("_json"), "$[0]", "variant")
    fields = [_typed_field(obj, name, kind).alias(name) for name, kind in COMMENT_FIELDS]
    return parsed.select("file_name", "line_no", period_of(F.col("file_name")).alias("period"), *fields)


def comment_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON object, raw text unchanged."""
    return _parsed(lines).where(~F.col("_valid")).select("file_name", "line_no", "line")


def comment_bodies(lines: DataFrame) -> DataFrame:
    """Decoded body of every valid comment with its id and dump month."""
    return comment_records(lines).select("file_name", "line_no", "period", "id", "body")


BODY_MARK = 'body":"'
BODY_END = '","'


def compat_body(line: Column) -> Column:
    """Raw text between the first ``body":"`` and the next ``","`` (or the line's end), undecoded.

    NULL when the marker does not occur, so a space after the colon, a JSON
    null or a missing body all give NULL.
    """
    start = F.instr(line, BODY_MARK)
    rest = F.substring_index(F.expr(f"substr(line, instr(line, '{BODY_MARK}') + {len(BODY_MARK)})"),
                             BODY_END, 1)
    return F.when(start > 0, rest)


def comment_bodies_compat(lines: DataFrame) -> DataFrame:
    """Every line, JSON or not, with its raw body text cut out by markers (see :func:`compat_body`)."""
    return lines.select("file_name", "line_no", period_of(F.col("file_name")).alias("period"),
                        compat_body(F.col("line")).alias("body"))


def read_monthly_corpus(spark, path: str, mode: str = "text") -> DataFrame:
    """Read monthly dump files (plain or bzip2, any glob) as ``period, file_name, line_no, id, body``.

    ``mode="text"`` decodes the JSON; ``mode="compat"`` cuts the raw body text
    by markers, undecoded (``id`` is then NULL).
    """
    lines = read_lines(spark, path)
    if mode == "compat":
        bodies = comment_bodies_compat(lines).withColumn("id", F.lit(None).cast("string"))
    else:
        bodies = comment_bodies(lines)
    return bodies.select("period", "file_name", "line_no", "id", "body")


def both_mode_bodies(lines: DataFrame) -> DataFrame:
    """Each line as up to two documents in one pass: ``(mode, file_name, line_no, period, body)``.

    Every line gives a ``compat`` document (the raw body cut out by markers);
    a line that is one JSON object also gives a ``text`` document (its decoded
    body).
    """
    parsed = _parsed(lines)
    obj = F.variant_get(F.col("_json"), "$[0]", "variant")
    decoded = F.struct(F.lit("text").alias("mode"), _typed_field(obj, "body", STRING).alias("body"))
    raw = F.struct(F.lit("compat").alias("mode"), compat_body(F.col("line")).alias("body"))
    docs = F.when(F.col("_valid"), F.array(decoded, raw)).otherwise(F.array(raw))
    return parsed.select("file_name", "line_no", period_of(F.col("file_name")).alias("period"), F.inline(docs))
