"""Toxicity scores from a learned lexicon, matched with a Levenshtein automaton.

The lexicon is learned from labelled texts: word beginnings that toxic texts share
and clean ones lack. It becomes a trie. To catch misspelled terms, the trie is
intersected with the Levenshtein automaton of each incoming word; the pairs (trie
node, edits so far) that are alive after each letter form one state, and states and
their transitions are kept once computed, so a word costs a few lookups.

A match counts by how well the term separates the classes. Words around it decide
whether it is abuse or a quotation: inside quotation marks, or next to a verb of
reporting, it counts for less.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlex.llm.texts import per_value
from flowlex.session import materialize

#: Labelled texts used for learning, at most: those with the smallest hash of their id.
MAX_TOXIC, MAX_CLEAN = 4_000, 8_000
MIN_TERM, MAX_TERM = 4, 16
#: Terms of this length or more may be misspelled by one edit.
MIN_FUZZY = 5
#: How sure a term must be: minus the log of the chance that only toxic texts hold it.
MIN_EVIDENCE = 14.0
MISSPELLED, QUOTED = 0.85, 0.4
THRESHOLD = 0.7
CONTEXT_CHARS = 60
MAX_STATES = 100_000
#: Rounds of dropping near copies before learning; one copy in ten or so escapes each round.
SKETCHES = 3
WORD = re.compile(r"[\w@$*]+")
OPENING, CLOSING = re.compile(r"[“„«]|(?<!\S)[\"']"), re.compile(r"[”»“]|(?<=\S)[\"'](?!\w)")
REPORTING = re.compile(r"\b(said|says|called|wrote|quoted?|sagte|nannte|schrieb|dit|appelé|écrit|dijo|llamó|escribió)\b")


@dataclass
class Term:
    weight: float      # how surely a text with this term is toxic, 0 to 1
    whole: bool        # mostly seen as a whole word, so a near miss is a misspelling


class LexiconAutomaton:
    """The lexicon trie intersected with words up to one edit away, determinised as needed."""

    def __init__(self, terms: dict[str, Term], clean_words: frozenset[str] = frozenset()):
        self.terms, self.clean_words = terms, clean_words
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        for term in terms:
            node = 0
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                node = self.children[node][char]
            self.ends[node] = term
        self._reset()

    def __reduce__(self):
        return LexiconAutomaton, (self.terms, self.clean_words)

    def _reset(self) -> None:
        self.ids: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.exact: list[str | None] = []
        self.near: list[str | None] = []
        self.steps: dict[tuple[int, str], int] = {}
        self.words: dict[str, tuple[str, bool] | None] = {}
        self._state({0: 0})

    def _state(self, edits: dict[int, int]) -> int:
        for node in [n for n, e in edits.items() if e == 0]:  # a letter of the term left out
            for child in self.children[node].values():
                edits.setdefault(child, 1)
        key = frozenset(edits.items())
        if key not in self.ids:
            self.ids[key] = len(self.states)
            self.states.append(key)
            ends = {e: self.ends[n] for n, e in sorted(edits.items(), reverse=True) if n in self.ends}
            near = ends.get(1)
            self.exact.append(ends.get(0))
            self.near.append(near if near and len(near) >= MIN_FUZZY and self.terms[near].whole else None)
        return self.ids[key]

    def _step(self, state: int, char: str) -> int:
        edits: dict[int, int] = {}
        for node, used in self.states[state]:
            same = self.children[node].get(char)
            if same is not None:
                edits[same] = min(used, edits.get(same, 1))
            if used == 0:
                edits.setdefault(node, 1)                        # a letter too many
                for child in self.children[node].values():
                    edits.setdefault(child, 1)                   # another letter
        return self._state(edits)

    def match(self, word: str) -> tuple[str, bool] | None:
        """The term that ``word`` begins with, or that it misspells (then True)."""
        if word in self.words:
            return self.words[word]
        if len(self.states) > MAX_STATES or len(self.words) > MAX_STATES:
            self._reset()
        state, found = 0, None
        for char in word:
            following = self.steps.get((state, char))
            if following is None:
                following = self.steps[state, char] = self._step(state, char)
            state = following
            if self.exact[state]:
                found = self.exact[state], False
                break
            if not self.states[state]:
                break
        else:
            if self.near[state] and word not in self.clean_words:
                found = self.near[state], True
        self.words[word] = found
        return found

    def score(self, text: str | None) -> float:
        """Chance that the text is toxic: that not every match is harmless."""
        if not text:
            return 0.0
        text = text.lower()
        hits = {word for word in set(WORD.findall(text)) if self.match(word)}
        if not hits:
            return 0.0
        best: dict[str, float] = {}
        for found in WORD.finditer(text):
            if found[0] in hits:
                term, misspelled = self.match(found[0])
                weight = self.terms[term].weight * (MISSPELLED if misspelled else 1)
                if best.get(term, 0) < weight:
                    weight *= QUOTED if _quoted(text, found.start(), found.end()) else 1
                    best[term] = max(weight, best.get(term, 0))
        return 1 - math.prod(1 - weight for weight in best.values())


def _quoted(text: str, start: int, end: int) -> bool:
    before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
    opened = max((m.start() for m in OPENING.finditer(before)), default=-1)
    closed = max((m.start() for m in CLOSING.finditer(before)), default=-1)
    return opened > closed and bool(CLOSING.search(after)) or bool(REPORTING.search(before[-CONTEXT_CHARS // 2:]))


def _beginnings(text: str | None) -> set[str]:
    words = set(WORD.findall((text or "").lower()))
    return {word[:n] for word in words for n in range(MIN_TERM, min(len(word), MAX_TERM) + 1)} | {
        f"{word} " for word in words if MIN_TERM <= len(word) <= MAX_TERM}


def _sketch(text: str | None) -> list[int]:
    """Smallest hashes of the text's three-word runs; near copies have most of them in common."""
    words = (text or "").lower().split()
    runs = {" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))}
    return [min(xxhash.xxh64_intdigest(run, seed) >> 1 for run in runs) for seed in range(SKETCHES)]


def _text_counts(sample: DataFrame, keys_of) -> DataFrame:
    """``(key, toxic, clean)``: in how many texts of each class ``keys_of`` finds a key."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = keys_of()
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                (toxic if label else clean).update(each(text))
            keys = list(toxic | clean)
            yield pa.RecordBatch.from_arrays([
                pa.array(keys, pa.string()), pa.array([toxic[k] for k in keys], pa.int64()),
                pa.array([clean[k] for k in keys], pa.int64())], ["key", "toxic", "clean"])

    return (sample.select("text", "toxic").mapInArrow(count, "key string, toxic bigint, clean bigint")
            .groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def learn_lexicon(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  toxic: str = "toxic") -> LexiconAutomaton:
    """Learn the lexicon from labelled rows (``toxic`` 1 or 0; others are ignored).

    At most MAX_TOXIC toxic and MAX_CLEAN clean rows are used, which also bounds the lexicon. Near copies of a text
    count once, or words that only they share would pass for a class's. Without toxic rows
    the lexicon is empty and every score is 0.
    """
    def some(label: int, n: int) -> DataFrame:
        return (labels.where((F.col(toxic) == label) & F.col(doc_id).isNotNull())
                .select(F.col(doc_id).alias("_labelled"), F.lit(label).alias("toxic"))
                .orderBy(F.xxhash64("_labelled"), "_labelled").limit(n))

    chosen = some(1, MAX_TOXIC).unionByName(some(0, MAX_CLEAN))  # so few that every executor can hold them
    sample = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
              .join(F.broadcast(chosen), F.col("_id") == F.col("_labelled"))
              .select("toxic", "text", per_value(lambda: _sketch, "array<bigint>")("text").alias("sketch")))
    for i in range(SKETCHES):
        sample = sample.groupBy(F.col("sketch")[i]).agg(F.max(F.struct("toxic", "text", "sketch")).alias("s")).select("s.*")
    sample = materialize(sample, "toxicity-sample")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic:
        return LexiconAutomaton({})
    surprise = math.log1p(n_clean / n_toxic)
    counts = _text_counts(sample, lambda: _beginnings)
    found = {r.key: (r.toxic, r.clean) for r in counts.where(
        (F.col("toxic") * surprise >= MIN_EVIDENCE) & (F.col("clean") <= 0.01 * F.col("toxic")))
        .orderBy(F.desc("toxic"), "key").collect()}
    longer_by = defaultdict(list)
    for key in found:
        longer_by[key[:-1]].append(key)
    terms = {}
    for term in sorted(found, key=len):
        if term[-1] == " " or any(term[:n] in found for n in range(MIN_TERM, len(term))):
            continue  # a shorter beginning already says as much
        support = found[term]
        while longer := [k for k in longer_by[term] if k[-1] != " " and found[k][0] >= 0.95 * support[0]]:
            term = longer[0]
        in_toxic, in_clean = (support[0] + 0.1) / (n_toxic + 0.2), (support[1] + 0.1) / (n_clean + 0.2)
        whole = found.get(f"{term} ", (0, 0))[0] >= 0.5 * support[0]
        terms[term] = Term(min(0.99, in_toxic / (in_toxic + in_clean)), whole)
    lexicon = LexiconAutomaton(terms)

    def near_misses():
        return lambda value: {w for w in set(WORD.findall((value or "").lower())) if (lexicon.match(w) or "  ")[1] is True}

    seen = _text_counts(sample, near_misses).where("clean > 0")
    innocent = [r.key for r in seen.collect()]
    # A term that many clean words resemble says nothing when misspelled.
    for term, n in Counter(lexicon.match(word)[0] for word in innocent).items():
        terms[term].whole &= n < 5
    return LexiconAutomaton(terms, frozenset(innocent))


def toxicity(text: Column, lexicon: LexiconAutomaton) -> Column:
    """Score from 0 to 1 of each text; null, empty and wordless texts have 0."""
    return per_value(lambda: lexicon.score, "double")(text)
