"""Packing, preference formatting and the pipeline as a whole."""

import math
import random
from collections import defaultdict

import pyarrow.parquet as pq

from flowlex.llm import packing, preferences


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(4)
    lengths = {i: rng.choice([0, 1, 1024, 8192, 20_001, rng.randrange(9000)]) for i in range(600)}
    rows = [*lengths.items(), (None, 7), (900, None), (901, -3)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id bigint, n_tokens bigint")).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        pieces[r.doc_id].append((r.start, r.start + r.length))
        sequences[r.sequence_id].append(r)
    for doc, n in {**lengths, None: 7, 900: 0, 901: 0}.items():
        cuts = sorted(pieces[doc])
        assert cuts[0][0] == 0 and cuts[-1][1] == n
        assert all(a[1] == b[0] for a, b in zip(cuts, cuts[1:], strict=False))
    for rows in sequences.values():
        ends = 0
        for r in sorted(rows, key=lambda r: (r.position, r.length)):
            assert r.position == ends
            ends += r.length
        assert ends == rows[0].used <= rows[0].capacity
        assert rows[0].capacity == min(c for c in packing.CAPACITIES if c >= ends)
    filled = sum(rows[0].used for rows in sequences.values()) / sum(rows[0].capacity for rows in sequences.values())
    assert filled > 0.95


def test_best_fit_takes_the_tightest_room():
    sequences, positions, capacities = packing.best_fit([900, 700, 300, 100], [1000])
    assert (sequences, positions, capacities) == ([0, 1, 1, 0], [0, 0, 700, 900], [1000, 1000])


def _least_cost(lengths, capacities):
    """The cheapest of all ways to group the pieces."""
    def groups(rest):
        if not rest:
            yield []
            return
        for others in groups(rest[1:]):
            yield [[rest[0]], *others]
            for i, group in enumerate(others):
                yield [*others[:i], [rest[0], *group], *others[i + 1:]]

    def cost(way):
        sizes = [min((c for c in capacities if c >= sum(g)), default=None) for g in way]
        return math.inf if None in sizes else sum(map(packing.sequence_cost, sizes))
    return min(map(cost, groups(lengths)))


def test_packing_comes_close_to_the_least_cost():
    rng, ratios = random.Random(8), []
    for _ in range(60):
        lengths = sorted((int(rng.choice([1, 1, 4]) * rng.randrange(100, 2000)) for _ in range(7)), reverse=True)
        _, _, sizes = packing.best_fit(lengths)
        ratios.append(sum(map(packing.sequence_cost, sizes)) / _least_cost(lengths, packing.CAPACITIES))
    assert max(ratios) < 1.35 and sum(ratios) / len(ratios) < 1.06


def test_several_lengths_cost_less_than_the_longest_alone(sf001):
    lengths = pq.read_table(f"{sf001}/documents.parquet", columns=["text"])["text"].to_pylist()
    lengths = sorted((n for t in lengths for n in [min(len((t or "").encode()) + 1, 8192)]), reverse=True)
    sizes = packing.best_fit(lengths)[2]
    alone = packing.best_fit(lengths, [8192])[2]
    assert len(set(sizes)) == 4
    assert sum(map(packing.sequence_cost, sizes)) < 0.95 * sum(map(packing.sequence_cost, alone))
    assert sum(lengths) > 0.9 * sum(sizes)


def test_packing_of_empty_documents_only(spark):
    assert packing.best_fit([8192, 0]) == ([0, 1], [0, 0], [8192, 1024])
    packed = packing.pack(spark.createDataFrame([(1, 0), (2, None)], "doc_id bigint, n_tokens bigint")).collect()
    assert sorted((r.doc_id, r.piece, r.length, r.used) for r in packed) == [(1, 0, 0, 0), (2, 0, 0, 0)]


def test_preferences(spark):
    # Made-up conversations.
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Sum?"), (1, 3, "assistant", "Four"),
              (2, 1, "assistant", None), (2, 0, None, "x"), (3, 0, "user", "alone"), (None, 0, "user", "q")]
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Sum?"), (1, 3, "assistant", "5"),
                (1, 4, "user", "No"), (2, 0, None, "x"), (2, 1, "assistant", None), (None, 0, "user", "q")]
    schema = "pair_id bigint, turn bigint, role string, text string"
    found = {r.pair_id: r for r in preferences.format_preferences(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    one = found[1]
    assert one.n_prompt_turns == 3
    assert one.prompt == ("<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
                          "<|im_start|>user\nSum?<|im_end|>\n")
    assert one.chosen == "<|im_start|>assistant\nFour<|im_end|>\n"
    assert [one.chosen[s.start:s.end] for s in one.chosen_learned] == ["Four<|im_end|>\n"]
    assert [one.rejected[s.start:s.end] for s in one.rejected_learned] == ["5<|im_end|>\n"]
    assert (found[2].n_prompt_turns, found[2].chosen, found[2].rejected) == (2, "", "")
    assert (found[3].prompt, found[3].rejected, found[3].rejected_learned) == ("", "", [])



def test_turns_without_a_pair_id_stand_alone(spark):
    # Made-up turns.
    schema = "pair_id bigint, turn bigint, role string, text string"
    chosen = spark.createDataFrame([(None, 0, "user", "q"), (None, 1, "assistant", "a")], schema)
    rejected = spark.createDataFrame([(None, 0, "user", "q")], schema)
    found = preferences.format_preferences(chosen, rejected).collect()
    question, answer = "<|im_start|>user\nq<|im_end|>\n", "<|im_start|>assistant\na<|im_end|>\n"
    assert sorted((r.pair_id, r.prompt, r.chosen, r.rejected) for r in found) == sorted(
        [(None, "", question, ""), (None, "", answer, ""), (None, "", "", question)], key=str)


def test_pipeline(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns
    packed = corpus_pipeline.run(spark, sf0001)
    assert 0 < packed.select("doc_id").distinct().count() == docs.count()


def test_near_duplicate_stage_keeps_rows_it_cannot_tell_apart(spark):
    import corpus_pipeline

    words = " ".join(f"w{i}" for i in range(60))
    other = " ".join(f"v{i}" for i in range(60))
    rows = [(1, words), (2, words), (1, words), (3, other), (3, None), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, words), (3, other), (3, None), (None, "no id")], key=str)
