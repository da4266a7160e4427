"""Witnesses and roots against a tree built in memory, level by level."""

import hashlib
import zlib

import pytest

from flowlex.llm import manifest, queries

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc, text):
    values = (doc[0], doc[3], doc[2], doc[4], text)
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(leaves):
    """The root and each leaf's siblings as (before, after) per level."""
    nodes, steps = [(d, [i]) for i, d in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for i, (_, below) in enumerate(run):
                for leaf in below:
                    steps[leaf].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1:])))
            above.append((_hash(*(d for d, _ in run)), [leaf for _, below in run for leaf in below]))
        nodes = above
    return nodes[0][0], steps


def _expected(docs):
    groups = {}
    for doc in docs:
        groups.setdefault(doc[3], []).append(doc)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for rows in groups.values():
        rows.sort(key=lambda d: (d[0] is not None, d[0] or 0, _leaf(d, d[1])))
    trees = [_tree([_leaf(d, d[1]) for d in groups[n]]) for n in names]
    root, last = _tree([subroot for subroot, _ in trees])
    rows = []
    for name, (subroot, steps), above in zip(names, trees, last, strict=True):
        for doc, own in zip(groups[name], steps, strict=True):
            text = doc[1]
            if doc[0] is not None and text is not None and zlib.crc32(str(doc[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node = _leaf(doc, text)
            for before, after in own + above:
                node = _hash(before, node, after)
            proof = _hash(*(b + a for b, a in own + above))
            rows.append((doc[0], _leaf(doc, doc[1]), subroot, root, proof, node, node == root))
    return sorted(rows, key=repr)


def _documents():
    docs = [(i, f"line {i}\nnext é" if i % 5 else f"one line {i}", "en", "big", i) for i in range(100, 0, -1)]
    docs += [(200 + i, None if i == 1 else "a\n" * i, None, "small", None) for i in range(4)]
    docs += [(300, "", "", "", 0), (301, "\n", "en", None, 1), (302, "x" * 200_000 + "\n", "en", None, 200_001)]
    return docs + [(None, "no id\n", "en", "small", 6), (203, "same id", "en", "small", 7), (300, "", "", "", 0)]


@pytest.fixture()
def folder(spark, tmp_dir):
    def write(docs):
        spark.createDataFrame(docs, SCHEMA).repartition(5).write.parquet(f"{tmp_dir}/documents.parquet")
        return tmp_dir
    return write


@pytest.mark.parametrize("levels", [2, 7])
def test_rows_match_a_tree_in_memory(spark, folder, monkeypatch, levels):
    docs = _documents()
    monkeypatch.setattr(manifest.prove, "__defaults__", ("leaf", "source", "doc_id", levels))
    found = queries.document_witnesses(spark, folder(docs)).collect()
    assert sorted(map(tuple, found), key=repr) == _expected(docs)


def test_one_row_and_no_row(spark, folder):
    docs = [(1, "alone\n", "en", "s", 6)]
    assert [tuple(r) for r in queries.document_witnesses(spark, folder(docs)).collect()] == _expected(docs)
    none = spark.createDataFrame([], "doc_id bigint, source string, leaf string, root string")
    assert manifest.prove(none).collect() == []


def test_other_columns_come_back_whatever_their_names(spark):
    rows = spark.createDataFrame([(i, "s", f"{i:064}", i, i) for i in range(5)],
                                 "doc_id int, source string, leaf string, place int, tree int")
    found = manifest.prove(rows)
    assert found.columns == ["doc_id", "source", "leaf", "place", "tree", "witness", "subroot", "root"]
    assert {(r.doc_id, r.place, r.tree) for r in found.collect()} == {(i, i, i) for i in range(5)}
