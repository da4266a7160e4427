"""Preference pairs as training text: one shared prompt and two masked completions.

A pair is a chosen and a rejected conversation. The turns they have in common from
the start are rendered once, as the prompt; what follows is rendered for each side as
its completion. In a completion only what the assistant says is to be learned, so
each carries the character ranges that count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
#: Text around the role and content of each turn.
TURN_START, ROLE_END, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"


def _opening(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit(ROLE_END))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), t["text"], F.lit(TURN_END))), "")


def _learned(turns: Column) -> Column:
    """Character ranges of the assistant's words and end marks in the rendered turns."""
    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_opening(turn))
        end = start + F.length(turn["text"]) + len(TURN_END)
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == ASSISTANT, F.concat(state["spans"], own)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<struct<start: int, end: int>>").alias("spans"))
    return F.aggregate(turns, nothing, add, lambda state: state["spans"])


def _conversations(turns: DataFrame, pair_id: str, side: str) -> DataFrame:
    """One row per conversation, turns in order; a null role or text counts as empty.

    ``alone`` numbers the turns without a pair id, each a conversation of its own.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    alone = F.when(F.col(pair_id).isNull(), F.monotonically_increasing_id()).otherwise(0)
    return (turns.select(F.col(pair_id).alias("pair_id"), alone.alias("alone"), turn.alias("said"))
            .groupBy("pair_id", "alone")
            .agg(F.transform(F.array_sort(F.collect_list("said")),
                             lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(side)))


def format_preferences(chosen: DataFrame, rejected: DataFrame, pair_id: str = "pair_id") -> DataFrame:
    """``(pair_id, n_prompt_turns, prompt, chosen, chosen_learned, rejected, rejected_learned)``.

    Both tables have the columns ``turn, role, text`` beside ``pair_id``. Turns are
    ordered by number, then role and text; repeated turns are kept. Conversations that
    agree to the end give empty completions. A pair with only one side has no common
    turn: its prompt is empty and the missing side is an empty completion. A turn
    without a pair id belongs to no other: it is a pair with only one side.
    """
    others = _conversations(rejected, pair_id, "r").withColumnsRenamed({"pair_id": "other_id", "alone": "other_alone"})
    # Null ids meet nothing; the number spreads them over the tasks of the join.
    sides = _conversations(chosen, pair_id, "c").join(
        others, (F.col("pair_id") == F.col("other_id")) & (F.col("alone") == F.col("other_alone")), "full")
    none = F.lit([]).cast("array<struct<role: string, text: string>>")
    sides = sides.select(F.coalesce("pair_id", "other_id").alias("pair_id"),
                         F.coalesce("c", none).alias("c"), F.coalesce("r", none).alias("r"))
    differ = F.array_position(F.zip_with("c", "r", lambda a, b: ~a.eqNullSafe(b)), True)
    split = sides.withColumn("n", F.when(differ > 0, differ - 1).otherwise(F.size("c")).cast("int"))
    rest = {side: F.slice(side, F.col("n") + 1, F.greatest(F.size(side) - F.col("n"), F.lit(0))) for side in "cr"}
    return split.select(
        "pair_id", F.col("n").alias("n_prompt_turns"), _rendered(F.slice("c", F.lit(1), F.col("n"))).alias("prompt"),
        _rendered(rest["c"]).alias("chosen"), _learned(rest["c"]).alias("chosen_learned"),
        _rendered(rest["r"]).alias("rejected"), _learned(rest["r"]).alias("rejected_learned"))
