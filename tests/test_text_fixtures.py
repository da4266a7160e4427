"""Tokenizer modes, lexicon matching rules and comment parsing on small hand-made inputs."""

import pytest
from pyspark.sql import functions as F

from conftest import lines_df
from flowlex.functions.text import token_array
from flowlex.operators import lexicon as match
from flowlex.sources import comments as src
from flowlex.sources.lexicon import lexicon_entries, lexicon_rejects, load_lexicon

LF, TAB, BS = "\n", "\t", "\\"

TOKEN_CASES = [
    ("buzz-kill", ["buzzkill"], ["buzzkill"]),
    (f"one{BS}ntwo", ["one", "two"], ["one", "ntwo"]),
    (f"one{LF}two", ["one", "two"], ["one", "two"]),
    (f"a{BS}tb", ["a", "tb"], ["a", "tb"]),
    (f"x{BS}.ny", ["x", "y"], ["x", "ny"]),
    (f"x{BS}Ny", ["x", "ny"], ["x", "ny"]),
    ("a_b/c", ["a", "b", "c"], ["a", "b", "c"]),
    ("&gt; quoted", ["gt", "quoted"], ["gt", "quoted"]),
    ("[deleted]", ["deleted"], ["deleted"]),
    (f"a {TAB} b", ["a", "b"], ["a", "b"]),
    ("?!", [], []),
    ("Ünïcode <3 a|b", ["ünïcode", "<3", "a|b"], ["ünïcode", "<3", "a|b"]),
    (None, None, None),
]


@pytest.mark.parametrize("raw,compat,decoded", TOKEN_CASES)
def test_token_modes(spark, raw, compat, decoded):
    df = spark.createDataFrame([(raw,)], "t string")
    row = df.select(token_array(F.col("t"), "compat").alias("c"), token_array(F.col("t"), "text").alias("d")).first()
    assert row.c == compat and row.d == decoded


# An invented lexicon shaped like real ones: a prefix term, a term in two
# categories, a term listed exact and prefix, a term that cannot match.
LEXICON = ["peace/1/01", "war/0/02", "war/0/15", "kill/0/02", "ruin/1/02", "bank/0/12", "bank/1/12",
           "interest rate/1/12", "skipped//03", "war/0/02"]

# Comments made up for these tests; the last one is deliberately cut off.
COMMENTS = [
    ("RC_2008-01/part-000", '{"id":"c1","body":"Peaceful, peaceful WAR!","edited":false}'),
    ("RC_2008-01/part-000", '{"id":"c2","body":"wars and warm water","edited":false}'),
    ("RC_2008-01/part-000", '{"id":"c3","body":"buzz-kill","edited":false}'),
    ("RC_2008-01/part-000", '{"id":"c4","body":"ruined\\nbank","edited":false}'),
    ("RC_2008-02/part-000.bz2", '{"id":"c5","body":"interest rate","edited":false}'),
    ("RC_2008-02/part-000.bz2", '{"id":"c6","body":"[deleted]","edited":false}'),
    ("RC_2008-02/part-000.bz2", '{"id":"c7","body":"","edited":false}'),
    ("RC_2008-02/part-000.bz2", '{"id":"c8","body":"no\\twar","edited":false}'),
    ("RC_2008-02/part-000.bz2", '{"id":"c9","body":null}'),
    ("RC_2008-02/part-000.bz2", '{"id":"c10","body":"war'),
]


@pytest.fixture(scope="module")
def lex(spark):
    lines = lines_df(spark, LEXICON, "lex/test.dic").withColumn("line_no", F.col("line_no").cast("int"))
    return load_lexicon(spark, lines, "lex/test.dic")


@pytest.fixture(scope="module")
def comment_lines(spark):
    rows = [(f, i + 1, line) for i, (f, line) in enumerate(COMMENTS)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def report(df):
    return {(tuple(r[c] for c in df.columns[:-2]), r.key): r.n for r in df.collect()}


def test_lexicon_load_rules(lex):
    assert len(lex.entries.collect()) == 9
    prefixes = {r.term for r in lex.entries.where("is_prefix").collect()}
    assert prefixes == {"bank", "interest rate", "peace", "ruin"}


def test_report_text_mode(lex, comment_lines):
    docs = src.comment_bodies(comment_lines).withColumn("tokens", token_array(F.col("body"), "text"))
    got = {k: n for (_, k), n in report(match.lexicon_report(docs, "tokens", lex)).items()}
    # war counts in 02 twice (repeated entry) and in 15; bank counts exact and prefix.
    assert got == {"01": 2, "02": 5, "12": 2, "15": 2, "Info": 3, "Null": 6}


def test_report_compat_mode(lex, comment_lines):
    docs = src.comment_bodies_compat(comment_lines).withColumn("tokens", token_array(F.col("body"), "compat"))
    got = {k: n for (_, k), n in report(match.lexicon_report(docs, "tokens", lex)).items()}
    # The cut-off line c10 still yields "war"; "no\twar" gives "twar".
    assert got == {"01": 2, "02": 5, "12": 2, "15": 2, "Info": 3, "Null": 7}


def test_report_per_month_sums_to_total(lex, comment_lines):
    docs = src.comment_bodies(comment_lines).withColumn("tokens", token_array(F.col("body"), "text"))
    monthly = match.lexicon_report(docs, "tokens", lex, ["period"]).collect()
    assert {(r.period, r.key): r.n for r in monthly}[("2008-02", "Null")] == 4
    assert sum(r.n for r in monthly if r.key in ("Info", "Null")) == 9


def test_match_rows(lex, spark):
    tokens = spark.createDataFrame([("warp", 1), ("war", 2), ("bank", 3), ("banking", 4)], "token string, pos int")
    exact = sorted((r.token, r.category) for r in match.token_matches(tokens, lex, "exact").collect())
    assert exact == [("bank", "12"), ("war", "02"), ("war", "02"), ("war", "15")]
    prefix = sorted((r.token, r.term) for r in match.token_matches(tokens, lex, "prefix").collect())
    assert prefix == [("bank", "bank"), ("banking", "bank")]


def test_lexicon_failures(spark):
    bad = lines_df(spark, ["ok/1/01", "/1/02"], "lex/bad.dic").withColumn("line_no", F.col("line_no").cast("int"))
    with pytest.raises(Exception):
        lexicon_entries(bad, "lex/bad.dic").collect()
    with pytest.raises(FileNotFoundError):
        load_lexicon(spark, bad, "lex/missing.dic")


def test_lexicon_rejects(spark):
    lines = lines_df(spark, ["ok/1/01", "x//02", "two words/0/03", "Upper/0/04", "a-b/0/05"], "l.dic")
    got = {r.line: r.reason for r in lexicon_rejects(lines.withColumn("line_no", F.col("line_no").cast("int"))).collect()}
    assert got == {"x//02": "empty_flag", "two words/0/03": "unmatchable", "Upper/0/04": "unmatchable",
                   "a-b/0/05": "unmatchable"}


def test_json_typing(spark):
    # Made-up comment lines, some deliberately malformed.
    lines = [
        '{"id":"a","body":"caf\\u00e9 \\ud83d\\ude00","score":5,"created_utc":"1294617590","edited":false}',
        '{"id":7,"body":"x","score":"5","created_utc":1294617590,"edited":1294617999}',
        ' {"id":"b","body":"y","edited":true}\r',
        '{"id":"c"} {"id":"d"}',
        '{"id":"e","body":"unterminated',
        '',
        '[1,2]',
        '{"id":"f","id":"g","body":"z"}',
    ]
    df = lines_df(spark, lines, "RC_2011-01/part-000")
    recs = src.comment_records(df).orderBy("line_no").collect()
    assert [r.line_no for r in recs] == [1, 2, 3, 8]
    assert recs[3].id == "g"
    assert recs[0].body == "café 😀" and recs[0].score == 5 and recs[0].period == "2011-01"
    assert recs[0].created_utc is not None and recs[0].edited is False
    assert recs[1].id is None and recs[1].score is None and recs[1].edited is True
    assert recs[1].created_utc == recs[0].created_utc
    assert recs[2].edited is True
    assert [r.line_no for r in src.comment_rejects(df).orderBy("line_no").collect()] == [4, 5, 6, 7]


def test_compat_body_cut(spark):
    # Made-up lines: an escaped quote, a space after the colon, a cut-off line.
    lines = ['{"body":"a\\"b","x":1}', '{"body": "spaced"}', '{"id":"1","body":"tail']
    got = [r.body for r in src.comment_bodies_compat(lines_df(spark, lines, "RC_2011-01/p")).orderBy("line_no").collect()]
    assert got == ['a\\"b', None, "tail"]


def test_shuffled_lexicon_agrees(spark, lex, comment_lines):
    """A lexicon too large to broadcast gives the same results."""
    def results():
        for mode, bodies in (("text", src.comment_bodies), ("compat", src.comment_bodies_compat)):
            docs = bodies(comment_lines).withColumn("tokens", token_array(F.col("body"), mode))
            for group in ([], ["period"]):
                yield match.lexicon_report(docs, "tokens", lex, group)
            yield match.coverage_counts(docs, "tokens", lex)
            yield match.category_counts(docs, "tokens", lex)
        yield match.token_matches(spark.createDataFrame([("warp",), ("war",), ("banking",)], "token string"), lex)

    usual = [sorted(map(tuple, df.collect())) for df in results()]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = [sorted(map(tuple, df.collect())) for df in results()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert usual == shuffled and all(usual)


def test_lexicon_of_many_entries(spark):
    entries = spark.range(20_000).select(
        F.lit("lex/many.dic").alias("file_name"), "id", F.format_string("term%05d/0/c%d", "id", F.col("id") % 3).alias("line"))
    many = load_lexicon(spark, entries.withColumnRenamed("id", "line_no"), "lex/many.dic")
    docs = spark.createDataFrame([(["term00001", "term19999", "term"],), ([],), (None,)], "tokens array<string>")
    assert report(match.lexicon_report(docs, "tokens", many)) == {((), "c1"): 2, ((), "Info"): 1, ((), "Null"): 2}
