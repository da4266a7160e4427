"""Every column that the queries return, against plain versions over the same small tables."""

import hashlib
import re
import zlib

import pytest
from pyspark.sql import functions as F

from flowlex.llm import queries
from test_groups import _fingerprint, _repeated_bytes, _smallest_reachable, _texts
from test_texts import ITEMS, PERSONAL, TEXTS, _labelled, _overlap

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"


def _write(spark, folder, texts, labels=(), items=()):
    docs = [(i, t, "en", "made up", None) for i, t in texts]
    for name, rows, schema in (("documents", docs, DOCUMENTS), ("labels", list(labels), LABELS),
                               ("benchmark", list(items), "item_id string, text string"),
                               ("embeddings", [], "vec_id bigint, embedding array<float>, label int")):
        spark.createDataFrame(rows, schema).coalesce(3).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def texts():
    personal = [t for t, _ in PERSONAL if len(t or "") < 1000]
    return dict(enumerate([*_texts(), *TEXTS, *personal], 7))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    _write(spark, path, texts.items(), items=ITEMS)
    return path


def _sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def _rows(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_benchmark_overlap(spark, folder, texts):
    expected = {}
    for i, text in texts.items():
        n_words, hit, names = _overlap(text)
        expected[i] = (n_words, len(hit), len(names), _sha(",".join(names)), bool(hit))
    assert _rows(queries.benchmark_overlap(spark, folder)) == expected


def test_document_groups(spark, folder, texts):
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = _smallest_reachable(prints, links)
    assert _rows(queries.document_groups(spark, folder)) == {i: (f"{prints[i]:016x}", groups[i]) for i in texts}


def test_document_passages(spark, folder, texts):
    words = {i: [w for w in re.split("[\x20\x09-\x0d]+", t or "") if w] for i, t in texts.items()}
    first, expected = {}, {}
    for i, own in words.items():
        for at in range(len(own) - 12):
            first.setdefault(tuple(own[at:at + 13]), i)
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - 12) if first[tuple(own[at:at + 13])] < i for k in range(13)}
        expected[i] = (len(own), len(gone), _sha(" ".join(w for k, w in enumerate(own) if k not in gone)))
    assert _rows(queries.document_passages(spark, folder)) == expected


def test_document_byte_repeats(spark, folder, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    expected = {}
    for i, gone in _repeated_bytes(data).items():
        left = bytes(b for k, b in enumerate(data[i]) if k not in gone)
        expected[i] = (len(data[i]), len(gone), sum(k - 1 not in gone for k in gone), _sha(left))
    assert _rows(queries.document_byte_repeats(spark, folder)) == expected


def _luhn(digits):
    values = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(values) % 10 == 0


#: The kinds that are always reported, with what their matches must fulfil.
KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found, digits: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda found, digits: all(int(p) <= 255 for p in found.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda found, digits: 12 <= len(digits) <= 19 and _luhn(digits)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda found, digits: 9 <= len(digits) <= 15),
}


def test_document_personal_data(spark, folder, texts):
    found = {r.doc_id: r for r in queries.document_personal_data(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = [(m.start(), order, kind, m.end()) for order, (kind, (pattern, holds)) in enumerate(KINDS.items())
                 for m in re.finditer(pattern, text or "") if holds(m[0], re.sub("[^0-9]", "", m[0]))]
        counts = tuple(sum(s[2] == kind for s in spans) for kind in KINDS)
        named = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert tuple(found[i])[1:6] == (*counts, _sha(",".join(named)))
        assert set(named) <= set(found[i].spans.split(","))


def test_document_toxicity(spark, tmp_dir):
    rows = [*_labelled(600), (1000, None, 0), (1001, "", 0)]
    _write(spark, tmp_dir, [(i, t) for i, t, _ in rows], [(i, 1, y) for i, _, y in rows])
    found = _rows(queries.document_toxicity(spark, tmp_dir))
    assert found.keys() == {i for i, _, _ in rows}
    for i, _, toxic in rows:
        held_out, score, predicted = found[i]
        assert held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == int(score >= 0.7) == toxic
    # Labels of held-out documents change nothing.
    again = f"{tmp_dir}/again"
    _write(spark, again, [(i, t) for i, t, _ in rows], [(i, 1, 1 - y if found[i][0] else y) for i, _, y in rows])
    assert _rows(queries.document_toxicity(spark, again)) == found


def test_empty_tables_give_no_rows(spark, tmp_dir):
    _write(spark, tmp_dir, [])
    for query in (queries.vector_groups, queries.document_toxicity, queries.benchmark_overlap, queries.document_groups,
                  queries.document_passages, queries.document_byte_repeats, queries.document_personal_data,
                  queries.packed_documents, queries.benchmark_search, queries.document_witnesses):
        assert query(spark, tmp_dir).collect() == [], query.__name__


#: Names that the operators use for columns of their own.
INNER = ("id", "node", "fp", "owner", "component", "component_id", "bucket", "spans", "marks", "numbered", "overlap",
         "_overlap", "_toxicity", "_id", "_labelled", "sketch", "toxic", "n", "terms", "counts", "item", "rank", "score",
         "tree", "place", "digest", "leaf", "witness", "subroot", "root", "steps", "row", "dealt", "piece", "word", "key")


def test_extra_columns_change_nothing(spark, folder, texts, tmp_dir):
    import corpus_pipeline

    for name in ("documents", "benchmark", "labels"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        extra = {c: F.lit("extra") for c in INNER if c not in table.columns}
        table.withColumns(extra).write.parquet(f"{tmp_dir}/{name}.parquet")
    for query in (queries.document_toxicity, queries.benchmark_overlap, queries.document_groups,
                  queries.document_passages, queries.document_byte_repeats, queries.document_personal_data,
                  queries.benchmark_search, queries.document_witnesses):
        plain, more = (sorted(map(tuple, query(spark, f).collect()), key=str) for f in (folder, tmp_dir))
        assert plain and more == plain, query.__name__
    docs = spark.read.parquet(f"{tmp_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tmp_dir)
        assert kept.columns == docs.columns, name
        assert kept.where("_overlap = 'extra' AND _toxicity = 'extra' AND fp = 'extra'").count() == kept.count() > 0
