"""Phrases against counting every word sequence of every length."""

import random
from collections import Counter

from flowlex.operators.phrases import phrases


def _expected(docs, min_n):
    n = Counter(tuple(d[i:j]) for d in docs for i in range(len(d)) for j in range(i + 1, len(d) + 1))
    total = sum(map(len, docs))
    longer = Counter()  # the most frequent sequence of one more word around each
    for p, count in n.items():
        for part in (p[1:], p[:-1]):
            longer[part] = max(longer[part], count)
    return sorted((" ".join(p), len(p), count) for p, count in n.items()
                  if len(p) > 1 and count >= min_n and longer[p] != count
                  and all(count * total > n[p[:c]] * n[p[c:]] for c in range(1, len(p))))


def test_phrases_of_any_length(spark):
    draw = random.Random(4)
    words = [*"abcdefgh", "é"]
    song = [draw.choice(words) for _ in range(21)]
    docs = [draw.choices(words, [9, 5, 4, 3, 2, 1, 1, 1, 1], k=draw.randrange(12)) for _ in range(120)]
    docs += [["x", *song, "y"], song, [*song, "a"], song[3:], ["ha"] * 13, ["once"], []]
    rows = [(d, 1) for d in docs] + [(None, 1)]
    df = spark.createDataFrame(rows, "words array<string>, run int").repartition(3)
    for min_n in (3, 5):
        assert sorted(map(tuple, phrases(df, "words", min_n).collect())) == _expected(docs, min_n)


def test_nothing_recurs(spark):
    assert phrases(spark.createDataFrame([(["a", "b"],), (None,)], "t array<string>"), "t").collect() == []
