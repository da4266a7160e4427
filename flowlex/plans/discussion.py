"""How comments answer each other, and how their use of a lexicon spreads and changes.

Each function takes ``(spark, data_dir, ...)`` and returns a DataFrame. The ``*_SQL``
constants state the same results in plain SQL over the raw tables (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlex.functions.text import token_array
from flowlex.operators import lexicon as match
from flowlex.operators.phrases import phrases
from flowlex.operators.threads import reply_trees
from flowlex.plans import text as text_sql
from flowlex.session import materialize
from flowlex.sources import comments as src
from flowlex.sources.lexicon import DEFAULT_FILE, load_lexicon
from flowlex.sources.tables import read_table
from flowlex.streaming.incremental import latest_versions


def _current_comments(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """The latest version of each comment with ``more`` of its fields."""
    records = src.comment_records(read_table(spark, data_dir, "comment_lines"))
    return materialize(latest_versions(records, more), "current-comments")


def _answers(comments: DataFrame) -> DataFrame:
    """``(id, parent)`` of the comments that answer one of ``comments``."""
    named = comments.where(F.col("parent_id").startswith("t1_")).select(
        "id", F.regexp_replace("parent_id", "^t1_", "").alias("parent"))
    return named.join(comments.select(F.col("id").alias("parent")), "parent", "left_semi").select("id", "parent")


def _categories(docs: DataFrame, tokens: str, lex, key: str) -> DataFrame:
    """``(key, categories)`` of the documents with a match; a lexicon's categories fit into a row."""
    counts = match.category_counts(docs, tokens, lex, [key])
    return counts.groupBy(key).agg(F.collect_set("category").alias("categories"))


def _lift(both: str, total: int, left: str, right: str) -> Column:
    """How many times more often two things meet than if they were independent."""
    return (F.col(both).cast("double") * total / (F.col(left).cast("double") * F.col(right))).alias("lift")


def comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment's topmost ancestor, its depth and how many comments hang below it."""
    comments = _current_comments(spark, data_dir, "parent_id")
    return reply_trees(comments, _answers(comments))


def reply_uptake_job(spark: SparkSession, data_dir: str, file: str = DEFAULT_FILE) -> DataFrame:
    """How often replies take up lexicon categories of the comment they answer, per pair of categories."""
    lex = load_lexicon(spark, read_table(spark, data_dir, "lexicon_lines"), file)
    comments = _current_comments(spark, data_dir, "parent_id")
    docs = comments.select("id", token_array(F.col("body"), "text").alias("tokens"))
    found = materialize(_categories(docs, "tokens", lex, "id"), "comment-categories")
    replies = materialize(
        _answers(comments).join(found.withColumnRenamed("categories", "own"), "id", "left")
        .join(found.select(F.col("id").alias("parent"), F.col("categories").alias("answered")), "parent", "left")
        .select("own", "answered"), "replies")

    def count(categories: str, name: str, out: str) -> DataFrame:
        return replies.select(F.explode(categories).alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias(out))

    pairs = (replies.select("own", F.explode("answered").alias("parent_category"))
             .select("parent_category", F.explode("own").alias("reply_category"))
             .groupBy("parent_category", "reply_category").agg(F.count(F.lit(1)).alias("n")))
    return (pairs.join(count("answered", "parent_category", "n_parent"), "parent_category")
            .join(count("own", "reply_category", "n_reply"), "reply_category")
            .select("parent_category", "reply_category", "n", "n_parent", "n_reply",
                    _lift("n", replies.count(), "n_parent", "n_reply")))


def lexicon_candidates_job(spark: SparkSession, data_dir: str, file: str = DEFAULT_FILE,
                           min_docs: int = 5) -> DataFrame:
    """Words that share comments with a category's terms more often than chance, as candidates for the lexicon."""
    lex = load_lexicon(spark, read_table(spark, data_dir, "lexicon_lines"), file)
    docs = materialize(src.comment_bodies(read_table(spark, data_dir, "comment_lines")).select(
        F.monotonically_increasing_id().alias("doc"),
        F.array_distinct(token_array(F.col("body"), "text")).alias("words")), "comment-words")
    found = materialize(_categories(docs, "words", lex, "doc"), "comment-categories")

    def count(df: DataFrame, *names: str, out: str) -> DataFrame:
        return df.groupBy(*names).agg(F.count(F.lit(1)).alias(out))

    both = docs.join(found, "doc").select("words", F.explode("categories").alias("category")).select(
        "category", F.explode("words").alias("word"))
    total = docs.count()
    wide = "decimal(19,0)"  # products of two counts may exceed a bigint
    pairs = materialize(
        count(both, "category", "word", out="n_both").where(F.col("n_both") >= min_docs)
        .join(count(docs.select(F.explode("words").alias("word")), "word", out="n_word"), "word")
        .join(count(found.select(F.explode("categories").alias("category")), "category", out="n_category"), "category")
        .where(F.col("n_both").cast(wide) * F.lit(total).cast(wide)
               > F.col("n_word").cast(wide) * F.col("n_category").cast(wide)), "word-candidates")
    listed = match.token_matches(pairs.select("word").distinct(), lex, token_col="word").select("category", "word")
    return pairs.join(listed, ["category", "word"], "left_anti").select(
        "category", "word", "n_both", "n_word", "n_category", _lift("n_both", total, "n_word", "n_category"))


def lexicon_trends_job(spark: SparkSession, data_dir: str, file: str = DEFAULT_FILE) -> DataFrame:
    """Each category's matches per comment and month, against the same month a year before."""
    report = materialize(text_sql.monthly_lexicon_report(spark, data_dir, file), "monthly-report")
    coverage = F.col("key").isin(match.INFO, match.NULL_KEY)
    months = report.where(coverage).groupBy("period").agg(F.sum("n").alias("n_comments"))
    counts = report.where(~coverage).groupBy("period").agg(F.map_from_entries(
        F.collect_list(F.struct("key", "n"))).alias("counts"))
    # The categories of a lexicon are few; each month gets the whole list.
    categories = [r.key for r in report.where(~coverage).select("key").distinct().collect()]
    rates = materialize(
        months.join(counts.withColumnRenamed("period", "_period"), F.col("period").eqNullSafe(F.col("_period")), "left")
        .select("period", "n_comments", "counts",
                F.explode(F.array(*map(F.lit, categories)).cast("array<string>")).alias("category"))
        .select("period", "category", F.coalesce(F.try_element_at("counts", "category"), F.lit(0)).alias("n"),
                "n_comments")
        .withColumn("rate", F.col("n") / F.col("n_comments")), "category-rates")
    a_year_on = F.concat(F.lpad((F.substring("period", 1, 4).cast("int") + 1).cast("string"), 4, "0"),
                         F.substring("period", 5, 3))
    earlier = rates.select(a_year_on.alias("period"), "category", F.col("rate").alias("year_before"))
    return rates.join(earlier, ["period", "category"], "left").select(
        "period", "category", "n", "n_comments", "rate", "year_before",
        (F.col("rate") / F.nullif("year_before", F.lit(0.0))).alias("ratio"))


def comment_phrases_job(spark: SparkSession, data_dir: str, min_n: int = 5) -> DataFrame:
    """The set phrases of all comments: word sequences that recur more often than chance."""
    comments = _current_comments(spark, data_dir)
    return phrases(materialize(comments.select(token_array(F.col("body"), "text").alias("tokens")), "comment-words"),
                   "tokens", min_n)


def community_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of communities with common authors, and how alike their authors are.

    Authors with the same communities are counted together first, so that the many who
    write in two or three places cost one row per combination.
    """
    comments = _current_comments(spark, data_dir, "author", "subreddit")
    written = comments.where((F.col("author") != "[deleted]") & F.col("subreddit").isNotNull())
    # An author has no more entries than there are communities.
    groups = materialize(
        written.groupBy("author").agg(F.array_sort(F.collect_set("subreddit")).alias("all")).groupBy("all").agg(
            F.count(F.lit(1)).alias("n")), "community-groups")
    sizes = groups.select(F.explode("all").alias("community"), "n").groupBy("community").agg(F.sum("n").alias("n"))
    shared = (groups.select("n", "all", F.posexplode("all").alias("i", "community_a"))
              .select("n", "community_a", F.explode(F.slice("all", F.col("i") + 2, F.size("all"))).alias("community_b"))
              .groupBy("community_a", "community_b").agg(F.sum("n").alias("n_shared")))
    return (shared.join(sizes.select(F.col("community").alias("community_a"), F.col("n").alias("n_a")), "community_a")
            .join(sizes.select(F.col("community").alias("community_b"), F.col("n").alias("n_b")), "community_b")
            .select("community_a", "community_b", "n_shared", "n_a", "n_b",
                    (F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))).alias("similarity")))


# ---------------------------------------------------------------- reference SQL

_LATEST = f"""
latest AS (
  SELECT row_number() OVER () AS rid, id, parent_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, file_name DESC,
                                                          line_no DESC) AS pick
    FROM ({text_sql.COMMENT_RECORDS_SQL}) records WHERE id IS NOT NULL) ranked
  WHERE pick = 1
), answers AS (
  SELECT c.id, p.id AS parent FROM latest c LEFT JOIN latest p ON c.parent_id = 't1_' || p.id
)"""

COMMENT_THREADS_SQL = f"""
WITH RECURSIVE {_LATEST}, above(id, ancestor, distance) AS (
  SELECT id, id, 0 FROM latest
  UNION ALL
  SELECT u.id, a.parent, u.distance + 1 FROM above u JOIN answers a ON u.ancestor = a.id
  WHERE a.parent IS NOT NULL AND u.distance < (SELECT count(*) FROM latest)
), roots AS (
  SELECT u.id, u.ancestor AS root_id, u.distance AS depth FROM above u JOIN answers a ON u.ancestor = a.id
  WHERE a.parent IS NULL
), below AS (SELECT ancestor AS id, count(*) - 1 AS n_below FROM above GROUP BY ancestor)
SELECT l.id, r.root_id, CAST(r.depth AS BIGINT) AS depth, CASE WHEN r.id IS NOT NULL THEN b.n_below END AS n_below
FROM latest l LEFT JOIN roots r USING (id) LEFT JOIN below b USING (id)"""

REPLY_UPTAKE_JOB_SQL = f"""
WITH {_LATEST}, tokens AS (
  SELECT id, unnest({text_sql.BODY_TOKENS}) AS token FROM latest
), lex AS (
  SELECT p[1] AS term, p[2] = '1' AS is_prefix, p[3] AS category
  FROM (SELECT string_split(line, '/') AS p FROM lexicon_lines WHERE file_name = 'lexicon/full_16.dic')
  WHERE p[2] <> ''
), has AS (
  SELECT DISTINCT t.id, l.category FROM tokens t JOIN lex l
    ON t.token = l.term OR (l.is_prefix AND starts_with(t.token, l.term))
), replies AS (SELECT id, parent FROM answers WHERE parent IS NOT NULL),
own AS (SELECT category, count(*) AS n FROM replies JOIN has USING (id) GROUP BY category),
answered AS (SELECT category, count(*) AS n FROM replies r JOIN has h ON h.id = r.parent GROUP BY category),
pairs AS (
  SELECT p.category AS parent_category, o.category AS reply_category, count(*) AS n
  FROM replies r JOIN has p ON p.id = r.parent JOIN has o ON o.id = r.id GROUP BY ALL)
SELECT parent_category, reply_category, pairs.n, answered.n AS n_parent, own.n AS n_reply,
       pairs.n * (SELECT count(*) FROM replies) / (answered.n * own.n) AS lift
FROM pairs JOIN answered ON answered.category = parent_category JOIN own ON own.category = reply_category"""

LEXICON_CANDIDATES_JOB_SQL = text_sql.COMMENT_SQL + """
, doc_words AS (SELECT DISTINCT rid, token AS word FROM tokens),
doc_categories AS (SELECT DISTINCT rid, category FROM matches),
w AS (SELECT word, count(*) AS n_word FROM doc_words GROUP BY word),
c AS (SELECT category, count(*) AS n_category FROM doc_categories GROUP BY category),
b AS (SELECT category, word, count(*) AS n_both FROM doc_words JOIN doc_categories USING (rid) GROUP BY ALL)
SELECT category, word, n_both, n_word, n_category,
       n_both * (SELECT count(*) FROM bodies) / (n_word * n_category) AS lift
FROM b JOIN w USING (word) JOIN c USING (category)
WHERE n_both >= 5 AND n_both * (SELECT count(*) FROM bodies) > n_word * n_category
  AND (category, word) NOT IN (SELECT (category, token) FROM matches)"""

LEXICON_TRENDS_JOB_SQL = f"""
WITH monthly AS ({text_sql.MONTHLY_LEXICON_REPORT_SQL}),
months AS (SELECT period, CAST(sum(n) AS BIGINT) AS n_comments FROM monthly WHERE key IN ('Info', 'Null') GROUP BY period),
categories AS (SELECT DISTINCT key AS category FROM monthly WHERE key NOT IN ('Info', 'Null')),
rates AS (
  SELECT m.period, c.category, coalesce(r.n, 0) AS n, m.n_comments, coalesce(r.n, 0) / m.n_comments AS rate
  FROM months m CROSS JOIN categories c
  LEFT JOIN monthly r ON r.period IS NOT DISTINCT FROM m.period AND r.key = c.category)
SELECT r.period, r.category, r.n, r.n_comments, r.rate, y.rate AS year_before, r.rate / nullif(y.rate, 0) AS ratio
FROM rates r LEFT JOIN rates y ON y.category = r.category
  AND y.period = printf('%04d', CAST(substr(r.period, 1, 4) AS INTEGER) - 1) || substr(r.period, 5)"""

COMMUNITY_OVERLAP_JOB_SQL = f"""
WITH latest AS (
  SELECT author, subreddit FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, file_name DESC,
                                                          line_no DESC) AS pick
    FROM ({text_sql.COMMENT_RECORDS_SQL}) records WHERE id IS NOT NULL) ranked
  WHERE pick = 1
), members AS (SELECT DISTINCT author, subreddit AS c FROM latest WHERE author <> '[deleted]' AND subreddit IS NOT NULL),
sizes AS (SELECT c, count(*) AS n FROM members GROUP BY c)
SELECT a.c AS community_a, b.c AS community_b, count(*) AS n_shared, any_value(x.n) AS n_a, any_value(y.n) AS n_b,
       count(*) / (any_value(x.n) + any_value(y.n) - count(*)) AS similarity
FROM members a JOIN members b ON a.author = b.author AND a.c < b.c JOIN sizes x ON x.c = a.c JOIN sizes y ON y.c = b.c
GROUP BY a.c, b.c"""
