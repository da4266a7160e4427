"""Ranked search against scores of all pairs, computed plainly."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flowlex.llm import queries, search

DOCUMENTS = "doc_id bigint, text string, n bigint"


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, k=20):
    found = [(doc[0], Counter(_terms(doc[1]))) for doc in docs]
    n_docs, n_words = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    df = Counter(t for _, c in found for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, counts in found:
            score, length = 0, 75 + 25 * counts.total() * n_docs // max(n_words, 1)
            for term in _terms(text):
                if tf := counts[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 12 * length))
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


def _data():
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Éa", "ß", "x9"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    def text(n):
        return " ".join(draw.choices(vocabulary, weights, k=n))
    docs = [(i, text(draw.randint(1, 40)), i) for i in range(600)]
    docs += [(1000 + i, "W50-w51, w52!\nw52", 0) for i in range(50)]  # equal scores
    docs += [(2000, None, 0), (2001, "", 0), (2002, " .,-_ ", 0), (None, "w50 w51", 0), (2003, text(30_000), 0),
             (5, "w3 w4 w50", 0), (5, "w3 w4 w50", 0)]
    items = [(i, text(draw.randint(1, 12))) for i in range(40)]
    return docs, items + [(90, None), (91, "unknown"), (92, "w50 w51 W52"), (None, "w1 w1 w55"), (93, "É ß."), (92, "w9")]


@pytest.mark.parametrize("small", [True, False])
def test_query_matches_scores_of_all_pairs(spark, tmp_dir, monkeypatch, small):
    if small:  # deep trees, several per task, and several blocks of items
        for name, value in {"FAN": 2, "TREE_DOCUMENTS": 64, "BLOCK_TERMS": 80}.items():
            monkeypatch.setattr(search, name, value)
    docs, items = _data()
    spark.createDataFrame(docs, DOCUMENTS).repartition(3).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    found = sorted(map(tuple, queries.benchmark_search(spark, tmp_dir).collect()), key=repr)
    assert found == _expected(docs, items)


def test_empty_tables(spark):
    docs, items = _data()
    no_docs, no_items = (spark.createDataFrame([], s) for s in (DOCUMENTS, "item_id string, text string"))
    assert search.ranked_documents(no_docs, spark.createDataFrame(items, "item_id bigint, text string")).collect() == []
    assert search.ranked_documents(spark.createDataFrame(docs, DOCUMENTS), no_items).collect() == []


def test_bounds_close_most_documents(monkeypatch):
    """Documents of many subjects: few of them are compared with a query word by word."""
    draw = random.Random(1)
    docs = [Counter(f"s{i % 200}-{draw.randrange(30)}".encode() for _ in range(20)) for i in range(4000)]
    df = Counter(search.term_id(t) for d in docs for t in d)
    items = [(i, {search.term_id(t): 1 for t in docs[i]}) for i in range(0, 4000, 400)]
    block = search.ItemBlock(items, dict(df), len(docs), 80_000, 5)
    offered = []
    offer = search.ItemBlock._offer
    monkeypatch.setattr(search.ItemBlock, "_offer",
                        lambda self, item, nodes, scores: (offered.append(len(nodes)), offer(self, item, nodes, scores)))
    block.search(pa.array(range(4000)), np.full(4000, 20), np.array([len(d) for d in docs]),
                 np.array([search.term_id(t) for d in docs for t in d]), np.array([c for d in docs for c in d.values()]))
    assert [best[2, 0] for best in block.best] == block.numbers  # each text is its own best match
    assert sum(offered) < 0.1 * 10 * 4000
