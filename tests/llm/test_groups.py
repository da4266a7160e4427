"""Operators that compare texts or vectors with each other, against comparing all pairs."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from flowlex.llm import byte_repeats, embeddings, exchange, passages, simhash


def _smallest_reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def _words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def _texts():
    """Texts with shared passages, near copies, copies and repeated words, and odd ones."""
    rng = random.Random(3)
    passage = _words(rng, 120)
    texts = [" ".join(_words(rng, rng.choice([3, 12, 13, 40, 300]))) for _ in range(30)]
    for i in range(30):
        start, size = rng.randrange(60), rng.choice([12, 13, 20, 60])
        texts.append(" ".join([*_words(rng, rng.randrange(20)), *passage[start:start + size], *_words(rng, 15)]))
    long = _words(rng, 500)
    for i in range(12):
        changed = list(long)
        changed[rng.randrange(500)] = f"x{i}"
        texts.append("\n".join(changed))
    return [*texts, texts[5], texts[35], texts[35], "a " * 900, "aa" * 500, "é" * 450, "", None, " ", "\t", "one", "One"]


def _fingerprint(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    texts = dict(enumerate(_texts()))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").withColumn("fp", F.lit("extra"))
    found = {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = _smallest_reachable(prints, links)
    assert found == {i: (prints[i], groups[i]) for i in prints}


def test_shards_lose_no_link_within_the_radius(spark):
    rng = random.Random(8)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for value in list(prints):
        for _ in range(4):
            prints.add(value ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    rows = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(sorted(prints))]
    found = simhash.links(spark.createDataFrame(rows, "fp bigint, owner bigint")).collect()
    values = sorted(prints)
    pairs = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 2]
    assert _smallest_reachable(range(len(values)), found) == _smallest_reachable(range(len(values)), pairs)


@pytest.mark.parametrize("tasks", [1, 8])
def test_repeated_passages(spark, tasks):
    texts = dict(enumerate(_texts()))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").withColumn("marks", F.lit(1))
    docs = docs.repartition(tasks)
    first = {}
    split = {i: (t or "").split() for i, t in texts.items()}
    for i, words in split.items():
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at:at + 13]), i)
    expected = {i: sorted({at + k for at in range(len(w) - 12) if first[tuple(w[at:at + 13])] < i for k in range(13)})
                for i, w in split.items()}
    found = {r.doc_id: [k for s in r.spans for k in range(s.start, s.end)]
             for r in passages.repeated_passages(docs).collect()}
    assert any(expected.values()) and found == expected


def _repeated_bytes(texts):
    """The bytes of each text that lie in a string of 400 bytes with another start."""
    starts = defaultdict(list)
    for i, text in texts.items():
        for at in range(len(text) - 399):
            starts[text[at:at + 400]].append((i, at))
    hit = {i: set() for i in texts}
    for places in starts.values():
        for i, at in places if len(places) > 1 else ():
            hit[i].update(range(at, at + 400))
    return hit


@pytest.mark.parametrize("tasks", [1, 8])
def test_repeated_bytes(spark, tasks):
    hit = _repeated_bytes({i: (t or "").encode() for i, t in enumerate(_texts())})
    docs = spark.createDataFrame(list(enumerate(_texts())), "doc_id bigint, text string").repartition(tasks)
    found = {r.doc_id: {k for s in r.spans for k in range(s.start, s.end)}
             for r in byte_repeats.repeated_bytes(docs).collect()}
    assert any(hit.values()) and found == hit


def test_a_short_string_in_many_texts_does_not_bring_them_to_one_task(spark, monkeypatch):
    monkeypatch.setattr(byte_repeats, "CROWD", 20, raising=False)
    monkeypatch.setattr(byte_repeats, "SHARE", 1, raising=False)
    sent, meet = [], exchange.meet
    monkeypatch.setattr(exchange, "meet", lambda rows: sent.append(rows) or meet(rows))
    rng = random.Random(5)
    shared = " ".join(_words(rng, 75))[:300]
    texts = [" ".join([*_words(rng, 100), shared, *_words(rng, 100)]) for _ in range(200)]
    texts += [f"{rng.random()} {t[150:1000]} {rng.random()}" for t in texts[:9]] + texts[9:12] + _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: {k for s in r.spans for k in range(s.start, s.end)}
             for r in byte_repeats.repeated_bytes(docs).collect()}
    assert found == _repeated_bytes({i: (t or "").encode() for i, t in enumerate(texts)})
    contexts, = (rows for rows in sent if "body" in rows.columns)
    grams = Counter()
    for row in contexts.where("bucket >= 0").collect():
        size = exchange.unsqueeze(row.head, row.n, *[np.int64] * 3)[2]
        body, at = zstandard.decompress(row.body), 0
        for n in size.tolist():
            grams[shared.encode()[100:200] in body[at:at + n]] += 1
            at += n
    assert grams[True] < 100  # beside other grams, a context may still reach into the string


def test_texts_without_an_id_keep_their_own_marks(spark):
    rng = random.Random(7)
    known, unique, twice = (" ".join(_words(rng, 150)) for _ in range(3))
    texts = [(4, known), (None, f"{known} a"), (None, unique), (None, twice), (None, twice), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)
    marked = {"passages": [], "bytes": []}
    for name, find in (("passages", passages.repeated_passages), ("bytes", byte_repeats.repeated_bytes)):
        rows = find(docs).collect()
        assert sorted((r.doc_id or 0, r.text.decode()) for r in rows) == sorted((i or 0, t or "") for i, t in texts)
        marked[name] = sorted(r.text.decode() for r in rows if r.spans)
    assert marked == {"passages": sorted([f"{known} a", twice]),
                      "bytes": sorted([known, f"{known} a", twice, twice])}


def test_sampling_is_the_same_in_any_stretch(monkeypatch):
    text = " ".join(_words(random.Random(1), 900)).encode()
    whole = {(g, p) for g, p, _, _ in byte_repeats.samples(text)}
    monkeypatch.setattr(byte_repeats, "CHUNK", 500)
    parts = list(byte_repeats.samples(text))
    assert {(g, p) for g, p, _, _ in parts} == whole
    assert [a for _, _, a, _ in parts[1:]] == [b for _, _, _, b in parts[:-1]]


def test_vector_groups(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 16)
    monkeypatch.setattr(embeddings, "LEAF_ROWS", 4)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + 0.25 * rng.normal(size=8)).tolist() for i in range(150)]
    vectors += [vectors[0]] * 5 + [[3 * x for x in vectors[1]]]
    rows = [(i, v, i % 3) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, vectors[0], None), (301, vectors[0], None)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    units = {i: np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float))
             for i, v, _ in rows[:156]}
    links = [(a, b) for a in units for b in units if a < b and a % 3 == b % 3 and units[a] @ units[b] >= 0.93]
    groups = _smallest_reachable([r[0] for r in rows], links)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicate_vectors(df).collect()}
    assert len(links) > 50
    assert found == {i: (sum(i in link for link in links), groups[i], groups[i] == i) for i, _, _ in rows}


def test_vectors_without_an_id_of_their_own(spark):
    a, b, c = [1.0, 0.0], [1.0, 0.1], [0.0, 1.0]
    rows = [(None, a), (5, b), (5, c), (7, c), (None, [-1.0, 0.0]), (None, [-1.0, 0.1]), (8, [0.0, -1.0]), (8, [0.0, -1.0])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, embedding array<float>, label int")
    found = sorted((tuple(r) for r in embeddings.near_duplicate_vectors(df).collect()), key=str)
    assert found == sorted([(None, 1, 5, False), (5, 1, 5, True), (5, 1, 5, True), (7, 1, 5, False),
                            (None, 1, None, True), (None, 1, None, True), (8, 1, 8, True), (8, 1, 8, True)], key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert passages.repeated_passages(docs).count() == 0
    assert byte_repeats.repeated_bytes(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert embeddings.near_duplicate_vectors(vectors).count() == 0
