"""Operators that look at one text at a time, against plain versions of what they compute."""

import random
import re

import pytest
from pyspark.sql import functions as F

from flowlex.llm import decontamination, personal_data, token_counts, toxicity

VOCABULARY = {"▁": -4.0, "▁a": -2.0, "a": -3.0, "b": -3.0, "ab": -3.5, "▁ab": -5.1, "ba": -4.0, "abab": -6.9, "c": -5.0}


def _fewest_pieces(word):
    """Best (score, -pieces) over all segmentations, by trying every one."""
    if not word:
        return 0.0, 0
    best = None
    for n in range(1, len(word) + 1):
        piece = word[:n]
        if piece in VOCABULARY:
            own, pieces = VOCABULARY[piece], 1
        elif n == 1:
            pieces = len(piece.encode())
            own = pieces * (min(VOCABULARY.values()) - token_counts.BYTE_PENALTY)
        else:
            continue
        score, rest = _fewest_pieces(word[n:])
        best = max(best or (score + own, rest - pieces), (score + own, rest - pieces))
    return best


def test_token_counts(spark):
    texts = ["abab ab", "a b c", "", None, "  ", "é ab€", "cabbage abababab", "ab " * 3000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    found = dict(df.select("id", token_counts.token_count(F.col("text"), VOCABULARY)).collect())
    assert found == {i: sum(-_fewest_pieces("▁" + w)[1] for w in (t or "").split()) for i, t in enumerate(texts)}


def test_trie_limit_changes_no_count():
    words = [f"a{'ba' * (i % 7)}c{'b' * (i % 5)}" for i in range(200)]
    small, large = token_counts.PieceCounts(VOCABULARY, 10), token_counts.PieceCounts(VOCABULARY)
    assert [small[w] for w in words] == [large[w] for w in words]


ITEMS = [("1", "one two three four five six seven eight nine ten eleven twelve"), ("2", "Short item, here!"),
         ("10", "five six seven eight nine ten eleven twelve one two three"), ("4", None), ("5", "?!"), (None, "no id")]
TEXTS = [None, "", "x", "zero one two three four five six seven eight nine TEN. eleven y",
         "a short item here and short item here", "five six seven eight nine ten eleven twelve one two",
         "one two three four five six seven eight nine", "short item", "é no id é",
         " ".join(["one two three four five six seven eight nine ten eleven twelve"] * 40)]


def _overlap(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    hit, names = set(), set()
    for name, item in ITEMS:
        item = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (item or "").lower())
        size = min(10, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                names |= {name} - {None}
    return len(words), sorted(hit), sorted(names)


@pytest.mark.parametrize(("limit", "automata"), [(decontamination.MAX_ITEM_WORDS, 1), (5, 16), (5, 2)])
def test_benchmark_overlap(spark, monkeypatch, limit, automata):
    monkeypatch.setattr(decontamination, "MAX_AUTOMATA", automata)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    found = decontamination.with_overlap(docs, items, max_item_words=limit).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        hit = [i for s in row.overlap.spans for i in range(s.start, s.end)]
        assert (row.overlap.n_words, hit, row.overlap["items"]) == _overlap(row.text)


def test_overlap_is_cut_out(spark):
    filler = "clean words stay "
    docs = spark.createDataFrame([(0, f"Keep, {filler * 9}(short item here) end."), (1, "short item here"), (2, None),
                                  (3, "")], "doc_id int, text string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    kept = {r.doc_id: r.text for r in decontamination.remove_overlap(docs, items).collect()}
    assert kept == {0: f"Keep, {filler * 9}() end.", 2: None, 3: ""}


# Invented personal data.
PERSONAL = [
    ("mail bob.b@ex-ample.co.uk. or a@b", [("email", 5, 25)]),
    ("x@y.zz_q@r.st", [("email", 0, 6), ("email", 6, 13)]),
    ("10.0.0.1 300.1.1.1 1.2.3.4.5", [("ip", 0, 8), ("ip", 19, 26)]),
    ("card 4111 1111 1111 1111, 4111 1111 1111 1112", [("card", 5, 24)]),
    ("call +1 (555) 010-9999 now, +12", [("phone", 5, 22)]),
    ("é GB82 WEST 1234 5698 7654 32", [("iban", 2, 29)]), ("GB83 WEST 1234 5698 7654 32", []),
    ("078-05-1120", []), ("ssn 078-05-1120", [("id_number", 4, 15)]), ("", []), (None, []),
    ("9" * 50_000, []), ("a" * 50_000 + "@", []), ("@" + "a" * 50_000, []),
]


def test_personal_data(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(PERSONAL)], "id int, text string")
    found = df.select("id", personal_data.personal_data(F.col("text")).alias("spans"),
                      personal_data.redacted(F.col("text")).alias("clean")).collect()
    assert [[tuple(s)[:3] for s in r.spans] for r in found] == [expected for _, expected in PERSONAL]
    assert found[3].clean == "card [CARD], 4111 1111 1111 1112"
    assert found[10].clean is None


def _labelled(n):
    """Made-up texts: toxic ones hold an insult among harmless words."""
    harmless = ["table", "window", "green", "river", "walks", "paper", "stone", "light"]
    rng = random.Random(6)
    for i in range(n):
        words = [rng.choice(harmless) + rng.choice("abcdefg") for _ in range(29)]
        if i % 4 == 0:
            words[i % 29] = ["grumbold", "snarkling"][i // 4 % 2]
        yield i, " ".join(words), int(i % 4 == 0)


def test_toxicity(spark):
    rows = list(_labelled(400))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([*((i, y) for i, _, y in rows), (None, 1), (3, None)], "doc_id bigint, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels.where("doc_id % 3 = 0"))
    assert set(lexicon.terms) == {"grumbold", "snarkling"}
    cases = {"You GRUMBOLD!": 1, "what a grumbald": 1, "snarklings everywhere": 1, "they said \"grumbold\" to me": 0,
             "crumbs on bold paper": 0, "": 0, None: 0, "table " * 20_000: 0}
    df = spark.createDataFrame([(t,) for t in cases], "text string")
    scores = df.select(toxicity.toxicity(F.col("text"), lexicon)).collect()
    assert [int(s[0] >= toxicity.THRESHOLD) for s in scores] == list(cases.values())
    held_out = docs.where("doc_id % 3 != 0").select("doc_id", toxicity.toxicity(F.col("text"), lexicon).alias("s"))
    assert all((r.s >= toxicity.THRESHOLD) == (r.doc_id % 4 == 0) for r in held_out.collect())


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.learn_lexicon(docs, labels).score("a text") == 0
