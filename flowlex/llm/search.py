"""Ranked word search of many queries at once, exact, by a dual-tree walk.

A document is a vector with one impact per term, a query one with a weight per term; the
score is their product. Tasks arrange documents and queries in two trees whose nodes hold
the maximum of each coordinate below them. The product of two nodes' maxima bounds every
score between their members, so a pair of nodes is skipped as soon as its bound is below
the weakest ``k``-th score that any query of the node has so far.

Texts are read once and kept as vectors of those terms that queries hold. Queries are
sent to the tasks in blocks of at most ``BLOCK_TERMS`` terms; each block reads the vectors.
All arithmetic on scores is in 64-bit integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlex.llm.decontamination import words
from flowlex.session import materialize

K = 20
BLOCK_TERMS = 200_000
#: Bits of the filter that tells a text's terms which of them queries may hold.
FILTER_BITS = 1 << 26
#: Documents and terms that form one tree, and children of a node.
TREE_DOCUMENTS, TREE_TERMS, FAN = 8192, 4_000_000, 16
#: Terms a task remembers between texts.
MAX_KNOWN = 1_000_000
VECTORS = "doc_id bigint, n bigint, terms array<bigint>, counts array<int>"
FOUND = "item bigint, doc_id bigint, score bigint"


def term_id(word: bytes) -> int:
    """A signed 64-bit number for a term."""
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def _vectors(shared) -> Callable:
    """A task function: each document's length and its counts of terms that pass the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, known = shared.value, {}

        def number(word: bytes) -> int | None:
            term = term_id(word)
            bit = term % FILTER_BITS
            return term if bits[bit >> 3] >> (bit & 7) & 1 else None

        for batch in batches:
            ns, terms, counts = [], [], []
            for text in batch["text"]:
                found = words(text.as_py())
                ns.append(len(found))
                kept = []
                for word, count in Counter(found).items():
                    if word not in known:
                        if len(known) == MAX_KNOWN:
                            known.clear()
                        known[word] = number(word)
                    if known[word] is not None:
                        kept.append((known[word], count))
                terms.append([t for t, _ in kept])
                counts.append([c for _, c in kept])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ns, pa.int64()), pa.array(terms, pa.list_(pa.int64())),
                 pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "counts"])

    return run


class Level:
    """Nodes of one height: sparse rows of term numbers and values."""

    def __init__(self, nodes: np.ndarray, terms: np.ndarray, values: np.ndarray):
        """Entries by node; every node from 0 on has one at least."""
        self.terms, self.values = terms, values
        self.starts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]]) if len(nodes) else np.empty(0, np.int64)
        self.sizes = np.diff(np.r_[self.starts, len(nodes)])

    def __len__(self) -> int:
        return len(self.starts)

    def rows(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers of the given nodes, and where each node starts among them."""
        sizes = self.sizes[nodes]
        ends = np.cumsum(sizes)
        return np.repeat(self.starts[nodes] - (ends - sizes), sizes) + np.arange(ends[-1]), ends - sizes

    def products(self, nodes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The product of each node's row and a dense vector."""
        entries, starts = self.rows(nodes)
        return np.add.reduceat(weights[self.terms[entries]] * self.values[entries], starts)

    def parents(self, n_terms: int) -> Level:
        """The next level: ``FAN`` nodes share a parent that holds their maxima."""
        keys = np.repeat(np.arange(len(self)) // FAN, self.sizes) * n_terms + self.terms
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return Level(keys[first] // n_terms, keys[first] % n_terms, np.maximum.reduceat(self.values[order], first))


def tree(nodes: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int) -> list[Level]:
    """Levels from the members up to at most ``FAN`` nodes."""
    levels = [Level(nodes, terms, values)]
    while len(levels[-1]) > FAN:
        levels.append(levels[-1].parents(n_terms))
    return levels


def _gathered(nodes: np.ndarray, terms: np.ndarray, values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Renumber members so that those with the same strongest term are neighbours.

    Returns the old numbers in their new order, and the entries by new number. Only members with entries stay.
    """
    best = np.lexsort((terms, -values * weights[terms], nodes))
    first = best[np.flatnonzero(np.r_[True, np.diff(nodes[best]) != 0])] if len(best) else best
    members = nodes[first][np.argsort(terms[first], kind="stable")]
    place = np.zeros(nodes.max() + 1 if len(nodes) else 0, np.int64)
    place[members] = np.arange(len(members))
    order = np.argsort(place[nodes], kind="stable")
    return members, place[nodes][order], terms[order], values[order]


class ItemBlock:
    """The tree of a block of queries, with their best documents so far."""

    def __init__(self, items: list[tuple[int, dict[int, int]]], df: dict[int, int], n_docs: int, n_words: int, k: int):
        """``items`` are (number, count per term); ``df`` counts the documents of each term that any has."""
        self.vocabulary = np.array(sorted(df), np.int64)
        self.n_docs, self.n_words, self.k = n_docs, n_words, k
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                           for t in self.vocabulary.tolist()], np.int64)
        entries = [(i, t, c) for i, (_, counts) in enumerate(items) for t, c in counts.items() if t in df]
        rows, terms, counts = (np.array(c, np.int64) for c in (zip(*entries, strict=True) if entries else ([], [], [])))
        terms = np.searchsorted(self.vocabulary, terms)
        values = counts * weight[terms]
        some = values > 0
        members, rows, terms, values = _gathered(rows[some], terms[some], values[some], np.ones_like(weight))
        self.numbers = [items[i][0] for i in members]
        self.levels = tree(rows, terms, values, len(weight))
        self.weight = weight
        self.weights = np.zeros(len(weight), np.int64)
        # Score, whether the document has no id, and id of the best documents of each query.
        self.best = [np.empty((3, 0), np.int64) for _ in self.numbers]
        self.weakest = np.zeros(len(self.numbers), np.int64)

    def search(self, ids: pa.Array, n: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Offer documents to every query."""
        if not self.numbers:
            return
        rows, at = np.repeat(np.arange(len(sizes)), sizes), np.searchsorted(self.vocabulary, terms)
        at[at == len(self.vocabulary)] = 0
        some = self.vocabulary[at] == terms
        rows, terms, counts = rows[some], at[some], counts[some].astype(np.int64)
        length = 75 + 25 * n * self.n_docs // max(self.n_words, 1)
        impacts = 1_000_000_000 * counts // (1000 * counts + 12 * length[rows])
        some = impacts > 0
        members, rows, terms, impacts = _gathered(rows[some], terms[some], impacts[some], self.weight)
        if not len(members):
            return
        absent = np.asarray(pc.is_null(ids))[members].astype(np.int64)
        self.ids = np.stack([absent, np.asarray(ids.fill_null(0))[members]])
        self.docs = tree(rows, terms, impacts, len(self.vocabulary))
        top = np.arange(len(self.docs[-1]))
        for node in range(len(self.levels[-1])):
            self._visit(len(self.levels) - 1, node, len(self.docs) - 1, top)

    def _visit(self, height: int, node: int, depth: int, nodes: np.ndarray) -> None:
        """Compare a node of queries with document nodes of one level, and go down where the bound allows."""
        row = slice(self.levels[height].starts[node], self.levels[height].starts[node] + self.levels[height].sizes[node])
        own = self.levels[height].terms[row]
        self.weights[own] = self.levels[height].values[row]
        bounds = self.docs[depth].products(nodes, self.weights)
        self.weights[own] = 0
        if height == 0 and depth == 0:
            self._offer(node, nodes, bounds)
            return
        if height and height >= depth:
            children = range(node * FAN, min((node + 1) * FAN, len(self.levels[height - 1])))
            for child in children:
                alive = nodes[self._open(bounds, height, node)]
                if len(alive):
                    self._visit(height - 1, child, depth, alive)
            return
        # The best nodes first, in growing groups: what they bring up closes many of the others.
        order, step = np.argsort(-bounds, kind="stable"), 4
        while len(order):
            order = order[self._open(bounds[order], height, node)]
            part, order, step = order[:step], order[step:], step * 4
            if len(part):
                below = (nodes[part][:, None] * FAN + np.arange(FAN)).ravel()
                self._visit(height, node, depth - 1, below[below < len(self.docs[depth - 1])])

    def _open(self, bounds: np.ndarray, height: int, node: int) -> np.ndarray:
        """Whether a bound reaches the weakest ``k``-th score below a node of queries; equal scores may still win by id."""
        size = FAN ** height
        return bounds >= max(1, self.weakest[node * size:(node + 1) * size].min())

    def _offer(self, item: int, docs: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= max(1, self.weakest[item])
        if good.any():
            rows = np.concatenate([self.best[item], np.vstack([scores[good], self.ids[:, docs[good]]])], axis=1)
            rows = rows[:, np.lexsort((rows[2], rows[1], -rows[0]))[:self.k]]
            self.best[item] = rows
            if rows.shape[1] == self.k:
                self.weakest[item] = rows[0, -1]


def _search(shared) -> Callable:
    """A task function: the best of the task's documents for each query of the block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = shared.value, [], 0

        def flush() -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            ids, n, terms, counts = (rows[c].combine_chunks() for c in ("doc_id", "n", "terms", "counts"))
            block.search(ids, n.to_numpy(), pc.list_value_length(terms).to_numpy(zero_copy_only=False).astype(np.int64),
                         terms.flatten().to_numpy(), counts.flatten().to_numpy())

        block.best = [np.empty((3, 0), np.int64) for _ in block.numbers]
        block.weakest[:] = 0
        for batch in batches:
            for at in range(0, len(batch), 1024):
                held.append(batch.slice(at, 1024))
                size += len(held[-1]["terms"].flatten())
                if size >= TREE_TERMS or len(held) * 1024 >= TREE_DOCUMENTS:
                    flush()
                    held, size = [], 0
        if held:
            flush()
        for number, (scores, absent, ids) in zip(block.numbers, block.best, strict=True):
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * len(ids), pa.int64()), pa.array(ids, pa.int64(), mask=absent.astype(bool)),
                 pa.array(scores, pa.int64())], ["item", "doc_id", "score"])

    return run


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, dict[int, int]]]]:
    """Queries as (number, count per term), in blocks; the driver holds one at a time."""
    block, size = [], 0
    for number, text in items.select("item", "text").toLocalIterator():
        counts = Counter(map(term_id, words(bytes(text) if text is not None else None)))
        if block and size + len(counts) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append((number, counts))
        size += len(counts)
    if block:
        yield block


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each item with their rank; parts of an item's rows are cut first."""
    order = (F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    cut = found.withColumn("rank", F.row_number().over(Window.partitionBy("item", part).orderBy(*order))).where(
        F.col("rank") <= k)
    return cut.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = K, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for each item's text, best first.

    A term's weight grows with its rarity among documents, its impact with its count in a
    document, less so in long ones. Equal scores rank by ascending id, null last. Documents
    that share no term with an item, null and wordless texts included, are not returned;
    neither are items without a match. Repeated documents and items count each by itself.
    """
    spark = docs.sparkSession
    items = materialize(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_id).alias("item_id"),
                                     F.col(item_text).cast("binary").alias("text")), "search-items")
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for block in _blocks(items):
        terms = np.array([t for _, counts in block for t in counts], np.int64) % FILTER_BITS
        np.bitwise_or.at(bits, terms >> 3, np.left_shift(1, terms & 7).astype(np.uint8))
    wanted = spark.sparkContext.broadcast(bits.tobytes())
    vectors = materialize(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))
                          .mapInArrow(_vectors(wanted), VECTORS), "search-vectors")
    n_docs, n_words = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = materialize(vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("df")), "search-terms")
    found = spark.createDataFrame([], FOUND)
    for block in _blocks(items):
        terms = spark.createDataFrame(pa.table({"term": pa.array(sorted({t for _, counts in block for t in counts}), pa.int64())}))
        known = dict(map(tuple, df.join(terms, "term").select("term", "df").collect()))
        shared = spark.sparkContext.broadcast(ItemBlock(block, known, n_docs, n_words, k))
        found = found.union(materialize(vectors.mapInArrow(_search(shared), FOUND), "search-found"))
        shared.unpersist()
    return _best(found, k).join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
