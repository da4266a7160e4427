"""Comment, wiki-text and lexicon queries over a data folder.

Tables: ``comment_lines`` (monthly comment dumps), ``page_lines`` (wiki text)
and ``lexicon_lines`` (lexicon files). Each function takes
``(spark, data_dir, ...)`` and returns a lazy DataFrame; a lexicon file is
loaded (and validated) when the query is built. The ``*_SQL`` constants state
the same results in plain SQL over the raw tables (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlex.functions.text import token_array
from flowlex.operators import lexicon as match
from flowlex.operators import sketches
from flowlex.operators import text as words
from flowlex.operators.ranking import sort_by_key
from flowlex.session import materialize
from flowlex.sources import comments as src
from flowlex.sources.lexicon import DEFAULT_FILE, Lexicon, load_lexicon
from flowlex.sources.lexicon import lexicon_entries as entries_of
from flowlex.sources.lexicon import lexicon_rejects as lexicon_line_rejects
from flowlex.sources.tables import read_table

DEFAULT_TOP_WORDS = 10


def _comment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_lines")


def _lexicon(spark: SparkSession, data_dir: str, file: str) -> Lexicon:
    return load_lexicon(spark, read_table(spark, data_dir, "lexicon_lines"), file)


def _decoded_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded comments with their kept-token arrays."""
    bodies = src.comment_bodies(_comment_lines(spark, data_dir))
    return bodies.withColumn("tokens", token_array(F.col("body"), "text"))


def _compat_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment line with its raw body cut out and tokenized in ``compat`` mode."""
    bodies = src.comment_bodies_compat(_comment_lines(spark, data_dir))
    return bodies.withColumn("tokens", token_array(F.col("body"), "compat"))


def _sorted_report(df: DataFrame, group: list[str]) -> DataFrame:
    return sort_by_key(df.select(*group, "key", "n"), *group, "key")


# ---------------------------------------------------------------- records

def comment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every comment line that is one JSON object; the others go to a quarantine table."""
    decoded = materialize(src.decoded_lines(_comment_lines(spark, data_dir)), "comments")
    materialize(src.rejects_of(decoded), "comment-quarantine")
    return decoded.where(F.col("rejected").isNull()).drop("rejected")


def comment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment lines that are not one JSON object, as a stored quarantine table."""
    return materialize(src.comment_rejects(_comment_lines(spark, data_dir)), "comment-quarantine")


def comment_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded body, id and dump month of every comment."""
    return src.comment_bodies(_comment_lines(spark, data_dir))


def comment_bodies_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecoded body text of every line, cut out between ``body":"`` and ``","``."""
    return src.comment_bodies_compat(_comment_lines(spark, data_dir))


def monthly_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All months' comments in one scan, tagged with the month of their dump."""
    return comment_bodies(spark, data_dir).select("period", "file_name", "line_no", "id", "body")


def lexicon_entries(spark: SparkSession, data_dir: str, file: str = DEFAULT_FILE) -> DataFrame:
    """One lexicon file as terms, prefix flags and categories."""
    lines = read_table(spark, data_dir, "lexicon_lines")
    if lines.where(F.col("file_name") == file).limit(1).count() == 0:
        raise FileNotFoundError(f"lexicon file {file!r} not found")
    return entries_of(lines, file)


def lexicon_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon lines that are skipped or can never match, over all lexicon files."""
    return lexicon_line_rejects(read_table(spark, data_dir, "lexicon_lines"))


# ---------------------------------------------------------------- tokens and words

def comment_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept token of the decoded comment bodies."""
    return words.tokenize(comment_bodies(spark, data_dir), "body", ["file_name", "line_no"], "text")


def comment_tokens_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept token of the raw, undecoded bodies, tokenized in ``compat`` mode."""
    return words.tokenize(comment_bodies_compat(spark, data_dir), "body", ["file_name", "line_no"], "compat")


def comment_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over all decoded comments."""
    return words.doc_word_counts(comment_bodies(spark, data_dir), "body")


def monthly_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies per dump month."""
    return words.doc_word_counts(comment_bodies(spark, data_dir), "body", ["period"]).select(
        "period", "word", "n")


def top_words_by_month(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_WORDS) -> DataFrame:
    """The k most frequent words of every month."""
    return words.top_words(monthly_word_counts(spark, data_dir), ["period"], k).select(
        "period", "rank", "word", "n")


def approx_distinct_words_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words per dump month (HyperLogLog++)."""
    docs = comment_bodies(spark, data_dir).select(
        "period", F.explode(token_array(F.col("body"), "text")).alias("word"))
    return sketches.approx_distinct(docs, "word", ["period"], out="distinct_words")


# ---------------------------------------------------------------- lexicon matching

def lexicon_exact_matches(spark: SparkSession, data_dir: str, file: str = DEFAULT_FILE) -> DataFrame:
    """Every token occurrence that equals an exact entry, once per entry line."""
    return match.token_matches(comment_tokens(spark, data_dir), _lexicon(spark, data_dir, file), "exact")


def lexicon_prefix_matches(spark: SparkSession, data_dir: str, file: str = DEFAULT_FILE) -> DataFrame:
    """Every token occurrence that starts with a prefix entry, once per entry line."""
    return match.token_matches(comment_tokens(spark, data_dir), _lexicon(spark, data_dir, file), "prefix")


def category_counts(spark: SparkSession, data_dir: str, file: str = DEFAULT_FILE) -> DataFrame:
    """Lexicon matches per category over all decoded comments."""
    return match.category_counts(_decoded_docs(spark, data_dir), "tokens", _lexicon(spark, data_dir, file))


def lexicon_coverage(spark: SparkSession, data_dir: str, file: str = DEFAULT_FILE) -> DataFrame:
    """Comments with at least one match (Info) and without (Null)."""
    return match.coverage_counts(_decoded_docs(spark, data_dir), "tokens", _lexicon(spark, data_dir, file))


def lexicon_report(spark: SparkSession, data_dir: str, file: str = DEFAULT_FILE) -> DataFrame:
    """Matches per category plus Info/Null comment counts, sorted by key."""
    report = match.lexicon_report(_decoded_docs(spark, data_dir), "tokens", _lexicon(spark, data_dir, file))
    return _sorted_report(report, [])


def lexicon_report_compat(spark: SparkSession, data_dir: str, file: str = DEFAULT_FILE) -> DataFrame:
    """The lexicon report over raw bodies and ``compat`` tokens; every line is a document."""
    report = match.lexicon_report(_compat_docs(spark, data_dir), "tokens", _lexicon(spark, data_dir, file))
    return _sorted_report(report, [])


def lexicon_report_by_subreddit(spark: SparkSession, data_dir: str, file: str = DEFAULT_FILE) -> DataFrame:
    """The lexicon report per community."""
    records = comment_records(spark, data_dir).select(
        "subreddit", token_array(F.col("body"), "text").alias("tokens"))
    report = match.lexicon_report(records, "tokens", _lexicon(spark, data_dir, file), ["subreddit"])
    return _sorted_report(report, ["subreddit"])


def lexicon_report_by_created_month(spark: SparkSession, data_dir: str,
                                    file: str = DEFAULT_FILE) -> DataFrame:
    """The lexicon report by the UTC month a comment was written."""
    # Render the instant as UTC wall-clock time, whatever the session time zone.
    zone = spark.conf.get("spark.sql.session.timeZone")
    records = comment_records(spark, data_dir).select(
        F.date_format(F.to_utc_timestamp("created_utc", zone), "yyyy-MM").alias("period"),
        token_array(F.col("body"), "text").alias("tokens"))
    report = match.lexicon_report(records, "tokens", _lexicon(spark, data_dir, file), ["period"])
    return _sorted_report(report, ["period"])


def monthly_lexicon_report(spark: SparkSession, data_dir: str, file: str = DEFAULT_FILE) -> DataFrame:
    """The lexicon report of every dump month, computed in one pass."""
    report = match.lexicon_report(_decoded_docs(spark, data_dir), "tokens",
                                  _lexicon(spark, data_dir, file), ["period"])
    return _sorted_report(report, ["period"])


def page_lexicon_report(spark: SparkSession, data_dir: str, file: str = DEFAULT_FILE) -> DataFrame:
    """The lexicon report over wiki page lines, each line a document."""
    pages = read_table(spark, data_dir, "page_lines").select(token_array(F.col("line"), "text").alias("tokens"))
    return _sorted_report(match.lexicon_report(pages, "tokens", _lexicon(spark, data_dir, file)), [])


def comment_scores_by_author(spark: SparkSession, data_dir: str, file: str = DEFAULT_FILE,
                             min_comments: int = 5) -> DataFrame:
    """Lexicon category rates per author: matches per comment, for authors with enough comments.

    One pass of the grouped lexicon report gives, per author, the matches of
    each category and the Info/Null comment counts; the comment count is their
    sum. A NULL author is its own group.
    """
    records = comment_records(spark, data_dir).select(
        "author", token_array(F.col("body"), "text").alias("tokens"))
    keys = match.lexicon_report(records, "tokens", _lexicon(spark, data_dir, file), ["author"])
    docs = (keys.where(F.col("key").isin(match.INFO, match.NULL_KEY))
            .groupBy("author").agg(F.sum("n").alias("n_comments"))
            .where(F.col("n_comments") >= min_comments))
    cats = keys.where(~F.col("key").isin(match.INFO, match.NULL_KEY)).withColumnRenamed("key", "category")
    return (cats.join(docs, cats["author"].eqNullSafe(docs["author"]))
            .select(cats["author"], "category", F.col("n").alias("n_matches"), "n_comments",
                    (F.col("n") / F.col("n_comments")).alias("rate")))


def comment_category_scores(spark: SparkSession, data_dir: str, file: str = DEFAULT_FILE) -> DataFrame:
    """Matches per comment and category; comments without a match have no row."""
    docs = _decoded_docs(spark, data_dir)
    keys = ["file_name", "line_no", "id"]
    return match.category_counts(docs, "tokens", _lexicon(spark, data_dir, file), keys).select(
        *keys, "category", "n")


def lexicon_mode_diff(spark: SparkSession, data_dir: str, file: str = DEFAULT_FILE) -> DataFrame:
    """Keys where the decoded and the ``compat`` reports disagree.

    Both reports come from one pass: every line is read once and yields its
    documents of both modes, and one report grouped by mode counts them.
    """
    lex = _lexicon(spark, data_dir, file)
    docs = src.both_mode_bodies(_comment_lines(spark, data_dir))
    tokens = F.when(F.col("mode") == "compat", token_array(F.col("body"), "compat")).otherwise(
        token_array(F.col("body"), "text"))
    report = match.lexicon_report(docs.withColumn("tokens", tokens), "tokens", lex, ["mode"])
    text_side = report.where("mode = 'text'").select("key", F.col("n").alias("n_text"))
    compat_side = report.where("mode = 'compat'").select("key", F.col("n").alias("n_compat"))
    both = text_side.join(compat_side, "key", "full")
    return both.where(~F.col("n_text").eqNullSafe(F.col("n_compat"))).select("key", "n_text", "n_compat")


# ---------------------------------------------------------------- reference SQL

_DELETE = r"""'[-+`.~@$#&%;=*^!'':(),?{}\[\]]'"""

# Kept tokens of a decoded ``body``.
BODY_TOKENS = r"""list_filter(string_split(lower(regexp_replace(regexp_replace(body, """ + _DELETE + r""", '', 'g'),
      '[_\\/"\t\n\r]', ' ', 'g')), ' '), lambda t: regexp_matches(t, '[^\x00-\x20]'))"""

COMMENT_SQL = r"""
WITH valid AS (
  SELECT row_number() OVER () AS rid, file_name, line_no, line,
         nullif(regexp_extract(file_name, 'RC_([0-9]{4}-[0-9]{2})', 1), '') AS period
  FROM comment_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), bodies AS (
  SELECT rid, file_name, line_no, period,
    CASE WHEN json_type(line, '$.id') = 'VARCHAR' THEN json_extract_string(line, '$.id') END AS id,
    CASE WHEN json_type(line, '$.subreddit') = 'VARCHAR' THEN json_extract_string(line, '$.subreddit') END AS subreddit,
    CASE WHEN json_type(line, '$.author') = 'VARCHAR' THEN json_extract_string(line, '$.author') END AS author,
    CASE WHEN json_type(line, '$.body') = 'VARCHAR' THEN json_extract_string(line, '$.body') END AS body
  FROM valid
), compat AS (
  SELECT row_number() OVER () AS rid, file_name, line_no,
    nullif(regexp_extract(file_name, 'RC_([0-9]{4}-[0-9]{2})', 1), '') AS period,
    CASE WHEN strpos(line, 'body":"') > 0 THEN
      split_part(substr(line, strpos(line, 'body":"') + 7), '","', 1) END AS body
  FROM comment_lines
), doc_tokens AS (
  SELECT rid, file_name, line_no, period, id, subreddit, body,
    list_filter(string_split(lower(regexp_replace(regexp_replace(body, """ + _DELETE + r""", '', 'g'),
      '[_\\/"\t\n\r]', ' ', 'g')), ' '), lambda t: regexp_matches(t, '[^\x00-\x20]')) AS toks
  FROM bodies
), compat_tokens AS (
  SELECT rid, file_name, line_no, period, body,
    list_filter(string_split(lower(regexp_replace(regexp_replace(regexp_replace(body, '[\n\r]', ' ', 'g'),
      """ + _DELETE + r""", '', 'g'), '\\[nr]|[_\\/"]', ' ', 'g')), ' '), lambda t: regexp_matches(t, '[^\x00-\x20]')) AS toks
  FROM compat
), tokens AS (
  SELECT rid, file_name, line_no, period, generate_subscripts(toks, 1) AS pos, unnest(toks) AS token FROM doc_tokens
), ctokens AS (
  SELECT rid, file_name, line_no, period, generate_subscripts(toks, 1) AS pos, unnest(toks) AS token FROM compat_tokens
), lex AS (
  SELECT CAST(line_no AS INTEGER) AS lex_line, p[1] AS term, p[2] = '1' AS is_prefix, p[3] AS category
  FROM (SELECT line_no, string_split(line, '/') AS p FROM lexicon_lines WHERE file_name = 'lexicon/full_16.dic')
  WHERE p[2] <> ''
), matches AS (
  SELECT t.*, l.lex_line, l.term, l.category, l.is_prefix FROM tokens t JOIN lex l
    ON (t.token = l.term) OR (l.is_prefix AND starts_with(t.token, l.term))
), cmatches AS (
  SELECT t.*, l.lex_line, l.term, l.category FROM ctokens t JOIN lex l
    ON (t.token = l.term) OR (l.is_prefix AND starts_with(t.token, l.term))
), report AS (
  SELECT category AS key, count(*) AS n FROM matches GROUP BY category
  UNION ALL
  SELECT CASE WHEN rid IN (SELECT rid FROM matches) THEN 'Info' ELSE 'Null' END AS key, count(*) AS n
  FROM bodies GROUP BY 1
), creport AS (
  SELECT category AS key, count(*) AS n FROM cmatches GROUP BY category
  UNION ALL
  SELECT CASE WHEN rid IN (SELECT rid FROM cmatches) THEN 'Info' ELSE 'Null' END AS key, count(*) AS n
  FROM compat GROUP BY 1
)
"""

COMMENT_BODIES_SQL = COMMENT_SQL + "SELECT file_name, line_no, period, id, body FROM bodies"
MONTHLY_CORPUS_SQL = COMMENT_SQL + "SELECT period, file_name, line_no, id, body FROM bodies"
COMMENT_BODIES_COMPAT_SQL = COMMENT_SQL + "SELECT file_name, line_no, period, body FROM compat"
COMMENT_REJECTS_SQL = """
SELECT file_name, line_no, line FROM comment_lines
WHERE NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END, false)"""
COMMENT_TOKENS_SQL = COMMENT_SQL + "SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, token FROM tokens"
COMMENT_TOKENS_COMPAT_SQL = COMMENT_SQL + "SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, token FROM ctokens"
COMMENT_WORD_COUNTS_SQL = COMMENT_SQL + "SELECT token AS word, count(*) AS n FROM tokens GROUP BY token"
MONTHLY_WORD_COUNTS_SQL = COMMENT_SQL + "SELECT period, token AS word, count(*) AS n FROM tokens GROUP BY period, token"
TOP_WORDS_BY_MONTH_SQL = COMMENT_SQL + f"""
SELECT period, rank, word, n FROM (
  SELECT period, CAST(row_number() OVER (PARTITION BY period ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
  FROM (SELECT period, token AS word, count(*) AS n FROM tokens GROUP BY period, token) c) r
WHERE rank <= {DEFAULT_TOP_WORDS}"""
LEXICON_EXACT_MATCHES_SQL = COMMENT_SQL + """
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, token, lex_line, term, category FROM matches WHERE NOT is_prefix"""
LEXICON_PREFIX_MATCHES_SQL = COMMENT_SQL + """
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, token, lex_line, term, category FROM matches WHERE is_prefix"""
CATEGORY_COUNTS_SQL = COMMENT_SQL + "SELECT category, count(*) AS n FROM matches GROUP BY category"
LEXICON_COVERAGE_SQL = COMMENT_SQL + "SELECT key, n FROM report WHERE key IN ('Info', 'Null')"
LEXICON_REPORT_SQL = COMMENT_SQL + "SELECT key, n FROM report"
MONTHLY_LEXICON_REPORT_SQL = COMMENT_SQL + """
SELECT period, category AS key, count(*) AS n FROM matches GROUP BY period, category
UNION ALL
SELECT period, CASE WHEN rid IN (SELECT rid FROM matches) THEN 'Info' ELSE 'Null' END, count(*) FROM bodies GROUP BY 1, 2"""
LEXICON_REPORT_BY_SUBREDDIT_SQL = COMMENT_SQL + """
SELECT b.subreddit, m.category AS key, count(*) AS n FROM matches m JOIN bodies b USING (rid) GROUP BY 1, 2
UNION ALL
SELECT subreddit, CASE WHEN rid IN (SELECT rid FROM matches) THEN 'Info' ELSE 'Null' END, count(*) FROM bodies GROUP BY 1, 2"""
LEXICON_REPORT_COMPAT_SQL = COMMENT_SQL + "SELECT key, n FROM creport"
COMMENT_CATEGORY_SCORES_SQL = COMMENT_SQL + """
SELECT m.file_name, m.line_no, b.id, m.category, count(*) AS n FROM matches m JOIN bodies b USING (rid)
GROUP BY m.file_name, m.line_no, b.id, m.category"""
LEXICON_MODE_DIFF_SQL = COMMENT_SQL + """
SELECT coalesce(r.key, c.key) AS key, r.n AS n_text, c.n AS n_compat
FROM report r FULL OUTER JOIN creport c ON r.key = c.key
WHERE r.n IS DISTINCT FROM c.n"""

LEXICON_REJECTS_SQL = r"""
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, line,
  CASE WHEN p[2] = '' THEN 'empty_flag' ELSE 'unmatchable' END AS reason
FROM (SELECT *, string_split(line, '/') AS p FROM lexicon_lines)
WHERE p[2] = '' OR regexp_matches(p[1], '[ \t\-+`.~@$#&%;=*^!'':(),?{}\[\]_\\/"]') OR lower(p[1]) <> p[1]"""

_JSON_INTEGERS = "('UBIGINT', 'BIGINT')"


def _record_field_sql(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    json_type = f"json_type(j, {path})"
    if kind == src.STRING:
        value = f"CASE WHEN {json_type} = 'VARCHAR' THEN json_extract_string(j, {path}) END"
    elif kind == src.BIGINT:
        value = f"CASE WHEN {json_type} IN {_JSON_INTEGERS} THEN TRY_CAST(json_extract(j, {path}) AS BIGINT) END"
    elif kind == src.BOOLEAN:
        value = f"CASE WHEN {json_type} = 'BOOLEAN' THEN CAST(json_extract(j, {path}) AS BOOLEAN) END"
    elif kind == src.EPOCH:
        text_value = f"json_extract_string(j, {path})"
        seconds = (f"CASE WHEN {json_type} IN {_JSON_INTEGERS} THEN TRY_CAST(json_extract(j, {path}) AS BIGINT) "
                   f"WHEN {json_type} = 'VARCHAR' AND regexp_full_match({text_value}, '-?[0-9]+') "
                   f"THEN TRY_CAST({text_value} AS BIGINT) END")
        value = f"make_timestamp(({seconds}) * 1000000)"
    else:
        value = (f"CASE WHEN {json_type} = 'BOOLEAN' THEN CAST(json_extract(j, {path}) AS BOOLEAN) "
                 f"WHEN {json_type} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN true END")
    return f"{value} AS {name}"


# Typed records, one column per comment field, generated from the same field list as the query.
COMMENT_RECORDS_SQL = (
    "SELECT file_name, line_no, nullif(regexp_extract(file_name, 'RC_([0-9]{4}-[0-9]{2})', 1), '') AS period, "
    + ", ".join(_record_field_sql(n, k) for n, k in src.COMMENT_FIELDS)
    + " FROM (SELECT file_name, line_no, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS j"
    + " FROM comment_lines) checked WHERE j IS NOT NULL")

LEXICON_REPORT_BY_CREATED_MONTH_SQL = (
    "WITH records AS (" + COMMENT_RECORDS_SQL.replace("SELECT file_name,", "SELECT row_number() OVER () AS rid, file_name,", 1)
    + "), toks AS (SELECT rid, strftime(created_utc, '%Y-%m') AS period, "
    r"""list_filter(string_split(lower(regexp_replace(regexp_replace(body, """ + _DELETE + r""", '', 'g'),
      '[_\\/"\t\n\r]', ' ', 'g')), ' '), lambda t: regexp_matches(t, '[^\x00-\x20]')) AS tl FROM records
), tokens AS (SELECT rid, period, unnest(tl) AS token FROM toks
), lex AS (
  SELECT CAST(line_no AS INTEGER) AS lex_line, p[1] AS term, p[2] = '1' AS is_prefix, p[3] AS category
  FROM (SELECT line_no, string_split(line, '/') AS p FROM lexicon_lines WHERE file_name = 'lexicon/full_16.dic')
  WHERE p[2] <> ''
), matches AS (
  SELECT t.rid, t.period, l.category FROM tokens t JOIN lex l
    ON (t.token = l.term) OR (l.is_prefix AND starts_with(t.token, l.term))
)
SELECT period, category AS key, count(*) AS n FROM matches GROUP BY period, category
UNION ALL
SELECT period, CASE WHEN rid IN (SELECT rid FROM matches) THEN 'Info' ELSE 'Null' END, count(*) FROM toks GROUP BY 1, 2""")

LEXICON_ENTRIES_SQL = """
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, p[1] AS term, p[2] = '1' AS is_prefix, p[3] AS category
FROM (SELECT file_name, line_no, string_split(line, '/') AS p FROM lexicon_lines WHERE file_name = 'lexicon/full_16.dic')
WHERE p[2] <> ''"""

PAGE_SQL = r"""
WITH page_docs AS (
  SELECT row_number() OVER () AS rid,
    list_filter(string_split(lower(regexp_replace(regexp_replace(line, """ + _DELETE + r""", '', 'g'),
      '[_\\/"\t\n\r]', ' ', 'g')), ' '), lambda t: regexp_matches(t, '[^\x00-\x20]')) AS toks
  FROM page_lines
), page_tokens AS (
  SELECT rid, unnest(toks) AS token FROM page_docs
), lex AS (
  SELECT CAST(line_no AS INTEGER) AS lex_line, p[1] AS term, p[2] = '1' AS is_prefix, p[3] AS category
  FROM (SELECT line_no, string_split(line, '/') AS p FROM lexicon_lines WHERE file_name = 'lexicon/full_16.dic')
  WHERE p[2] <> ''
), page_matches AS (
  SELECT t.rid, l.category FROM page_tokens t JOIN lex l
    ON (t.token = l.term) OR (l.is_prefix AND starts_with(t.token, l.term))
)
"""

PAGE_LEXICON_REPORT_SQL = PAGE_SQL + """
SELECT category AS key, count(*) AS n FROM page_matches GROUP BY category
UNION ALL
SELECT CASE WHEN rid IN (SELECT rid FROM page_matches) THEN 'Info' ELSE 'Null' END, count(*) FROM page_docs GROUP BY 1"""

PAGE_WORD_COUNTS_SQL = PAGE_SQL + "SELECT token AS word, count(*) AS n FROM page_tokens GROUP BY token"

SINGLE_MONTH_REPORT_SQL = COMMENT_SQL + """
SELECT category AS key, count(*) AS n FROM matches WHERE period = '2013-06' GROUP BY category
UNION ALL
SELECT CASE WHEN rid IN (SELECT rid FROM matches) THEN 'Info' ELSE 'Null' END, count(*) FROM bodies
WHERE period = '2013-06' GROUP BY 1"""

COMMENT_SCORES_BY_AUTHOR_SQL = COMMENT_SQL + """
, author_docs AS (SELECT author, count(*) AS n_comments FROM bodies GROUP BY author HAVING count(*) >= 5)
SELECT b.author, m.category, count(*) AS n_matches, d.n_comments, count(*) / d.n_comments AS rate
FROM matches m JOIN bodies b USING (rid) JOIN author_docs d ON b.author IS NOT DISTINCT FROM d.author
GROUP BY b.author, m.category, d.n_comments"""
