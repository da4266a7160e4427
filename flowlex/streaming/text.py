"""Streaming text jobs: comment dumps and wiki pages arriving as new files.

The monthly lexicon report needs, per comment, whether any of its tokens
matched. All tokens of a comment come from one line, and a line arrives whole
in one micro-batch, so each micro-batch is scored with the batch report
(:func:`flowlex.operators.lexicon.lexicon_report`) and its partial counts are
stored as an increment; the result sums the increments. The lexicon is a
static table loaded once at start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlex.functions.text import token_array
from flowlex.operators import lexicon as match
from flowlex.plans import text as text_sql
from flowlex.session import materialize, run_dir
from flowlex.sources import comments as src
from flowlex.sources.lexicon import DEFAULT_FILE, load_lexicon
from flowlex.sources.tables import LINES_SCHEMA, read_table, stream_table
from flowlex.streaming.sinks import batch_writer, compact, current, latest, run_to_end, summed


def stream_monthly_lexicon_report(spark: SparkSession, data_dir: str, file: str = DEFAULT_FILE,
                                  work: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The per-month lexicon report kept up to date as comment lines arrive; non-JSON lines quarantined."""
    work = work or run_dir(spark, "stream_monthly_lexicon_report")
    lex = load_lexicon(spark, read_table(spark, data_dir, "lexicon_lines"), file)
    lines = stream_table(spark, data_dir, "comment_lines", LINES_SCHEMA, max_files_per_trigger)

    def score(batch: DataFrame, batch_id: int) -> None:
        decoded = materialize(src.decoded_lines(batch, ["body"]), "comment-batch")
        src.rejects_of(decoded).write.mode("overwrite").parquet(f"{work}/quarantine/batch={batch_id}")
        docs = decoded.where(F.col("rejected").isNull()).withColumn("tokens", token_array(F.col("body"), "text"))
        report = match.lexicon_report(docs, "tokens", lex, ["period"])
        report.write.mode("overwrite").parquet(f"{work}/increments/batch={batch_id}")

    query = (lines.writeStream.foreachBatch(score)
             .option("checkpointLocation", f"{work}/checkpoints/report")
             .trigger(availableNow=True).start())
    run_to_end(query)
    log = (f"{work}/increments", "period string, key string, n bigint", summed(["period", "key"], ["n"]))
    compact(spark, *log)
    return current(spark, *log)


def stream_word_counts(spark: SparkSession, data_dir: str, work: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word frequencies over wiki page lines as they arrive."""
    work = work or run_dir(spark, "stream_word_counts")
    lines = stream_table(spark, data_dir, "page_lines", LINES_SCHEMA, max_files_per_trigger)
    counts = (lines.select(F.explode(token_array(F.col("line"), "text")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    query = (counts.writeStream.outputMode("update").foreachBatch(batch_writer(f"{work}/words"))
             .option("checkpointLocation", f"{work}/checkpoints/words")
             .trigger(availableNow=True).start())
    run_to_end(query)
    log = (f"{work}/words", "word string, n bigint", latest(["word"], ["n"]))
    compact(spark, *log)
    return current(spark, *log)


# ---------------------------------------------------------------- reference SQL (final results)

STREAM_MONTHLY_LEXICON_REPORT_SQL = text_sql.MONTHLY_LEXICON_REPORT_SQL
STREAM_WORD_COUNTS_SQL = text_sql.PAGE_WORD_COUNTS_SQL
