"""Streaming notices to authors whose comment was answered.

Comment lines are decoded once, into a table of comments. A second stream reads that table
and joins replies with their parents, whichever arrives first. Both sides are kept in
Spark's state store by comment id for as long as the job lives, since any time may pass
between a comment and its answer; so a micro-batch costs what it brings, not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlex.plans import text as text_sql
from flowlex.session import run_dir
from flowlex.sources import comments as src
from flowlex.sources.tables import LINES_SCHEMA, stream_table
from flowlex.streaming.sinks import read_log, run_to_end, batch_writer

COMMENTS = ("file_name string, line_no bigint, id string, parent_id string, author string, created_utc timestamp, "
            "retrieved_on bigint")
NOTICES = "reply_id string, parent_id string, reply_author string, parent_author string"


def _answers(comments: DataFrame) -> DataFrame:
    """``comments`` that answer another, with the bare id of what they answer."""
    return comments.where(F.col("parent_id").startswith("t1_")).withColumn("parent_id", F.substring("parent_id", 4, 1 << 30))


def _paired(comments: DataFrame) -> DataFrame:
    """One row per reply and parent of a stream of comments, once both have arrived.

    Further versions of a comment, repeated lines included, pair with nothing again.
    """
    replies = _answers(comments).select(F.col("id").alias("reply_id"), "parent_id", F.col("author").alias("reply_author")
                                        ).dropDuplicates(["reply_id", "parent_id"])
    parents = comments.select(F.col("id").alias("parent_id"), F.col("author").alias("parent_author")
                              ).dropDuplicates(["parent_id"])
    return replies.join(parents, "parent_id").select("reply_id", "parent_id", "reply_author", "parent_author")


def stream_reply_notices(spark: SparkSession, data_dir: str, work: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Replies paired with their parents, with the seconds between them.

    Notices lie below ``work`` as ``notices``, one per reply, with the authors known when
    it was written. The result has the latest version of each comment instead: a reply
    that has since moved to another parent is paired with that one.
    """
    work = work or run_dir(spark, "stream_reply_notices")
    records = src.comment_records(stream_table(spark, data_dir, "comment_lines", LINES_SCHEMA, max_files_per_trigger))
    columns = [field.split()[0] for field in COMMENTS.split(", ")]
    run_to_end(records.where("id IS NOT NULL").select(*columns).writeStream.format("parquet")
               .option("path", f"{work}/comments").option("checkpointLocation", f"{work}/checkpoints/comments")
               .trigger(availableNow=True).start())
    comments = spark.readStream.schema(COMMENTS).parquet(f"{work}/comments")
    run_to_end(_paired(comments).writeStream.foreachBatch(batch_writer(f"{work}/notices"))
               .option("checkpointLocation", f"{work}/checkpoints/notices").trigger(availableNow=True).start())
    version = F.struct("retrieved_on", "file_name", "line_no", "parent_id", "author", "created_utc")
    latest = spark.read.schema(COMMENTS).parquet(f"{work}/comments").groupBy("id").agg(
        F.max(version).alias("v")).select("id", "v.parent_id", "v.author", "v.created_utc")
    told = read_log(spark, f"{work}/notices", NOTICES).select("reply_id", "parent_id").distinct()
    replies = _answers(latest).withColumnsRenamed({"id": "reply_id", "author": "reply_author", "created_utc": "_replied"})
    parents = latest.select(F.col("id").alias("parent_id"), F.col("author").alias("parent_author"),
                            F.col("created_utc").alias("_written"))
    return replies.join(told, ["reply_id", "parent_id"]).join(parents, "parent_id").select(
        "reply_id", "parent_id", "reply_author", "parent_author",
        (F.unix_seconds("_replied") - F.unix_seconds("_written")).alias("wait_seconds"))


# ---------------------------------------------------------------- reference SQL (final result)

STREAM_REPLY_NOTICES_SQL = f"""
WITH latest AS (
  SELECT id, parent_id, author, created_utc FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, file_name DESC,
                                                          line_no DESC) AS pick
    FROM ({text_sql.COMMENT_RECORDS_SQL}) records WHERE id IS NOT NULL) ranked
  WHERE pick = 1)
SELECT r.id AS reply_id, p.id AS parent_id, r.author AS reply_author, p.author AS parent_author,
       CAST(epoch(r.created_utc) - epoch(p.created_utc) AS BIGINT) AS wait_seconds
FROM latest r JOIN latest p ON r.parent_id = 't1_' || p.id"""
