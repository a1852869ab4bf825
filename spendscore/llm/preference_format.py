"""Preference pairs formatted for training on chosen and rejected answers.

A pair is two conversations on one key. The turns that both share at the start
are rendered once, as the prompt; what follows in either is its completion. Each
completion comes with the spans of its text that a trainer may learn from: the
assistant's words and their end mark. The rest, such as role headers and the
user's later turns, is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
LEARNT_ROLE = "assistant"


def _turns(df: DataFrame, key: str, side: str) -> DataFrame:
    """The turns of one side under fixed names, so that other columns of the table can't clash."""
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    return df.select(
        F.col(key).alias("pair_id"), F.lit(side).alias("side"), F.struct(F.col("turn"), role.alias("role"), text.alias("text")).alias("turn")
    )


def _rendered(turns: Column) -> Column:
    def one(turn: Column) -> Column:
        return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"), turn["text"], F.lit(f"{CLOSE}\n"))

    return F.array_join(F.transform(turns, one), "")


def _learnt(turns: Column) -> Column:
    """Start and end, in characters of the rendered text, of what the assistant says in ``turns``."""

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + len(OPEN) + F.length(turn["role"]) + 1
        end = start + F.length(turn["text"]) + len(CLOSE)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == LEARNT_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame, key: str) -> DataFrame:
    """One row per key that either table has: prompt, both completions and what may be learnt of each.

    Both tables hold one turn a row: ``key``, turn, role and text; further columns
    are left out. Turns go by their number; NULL numbers come first and ties by
    role and text. Repeated rows are turns of their own. Turns are shared as long
    as role and text are equal, a NULL being an empty string. A key that one table
    lacks has no shared turns, and that side's completion is empty. Rows with a
    NULL key belong to no pair and are left out.
    Columns: pair_id, shared_turns, prompt, chosen, rejected, chosen_learnt,
    rejected_learnt (arrays of start and end in characters, end exclusive).
    """
    turns = _turns(chosen, key, "chosen").unionByName(_turns(rejected, key, "rejected")).filter("pair_id is not null")

    def side(name: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("side") == name, F.col("turn")))).alias(name)

    pairs = turns.groupBy("pair_id").agg(side("chosen"), side("rejected"))
    same = F.zip_with(
        "chosen", "rejected", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False))
    )
    first_difference = F.array_position(same, F.lit(False)).cast("int")
    shared = F.when(first_difference == 0, F.size(same)).otherwise(first_difference - 1)
    pairs = pairs.withColumn("shared_turns", shared)
    own = {name: F.slice(name, F.col("shared_turns") + 1, F.size(name)) for name in ("chosen", "rejected")}
    return pairs.select(
        "pair_id",
        "shared_turns",
        _rendered(F.slice("chosen", F.lit(1), F.col("shared_turns"))).alias("prompt"),
        *[_rendered(turns).alias(name) for name, turns in own.items()],
        *[_learnt(turns).alias(f"{name}_learnt") for name, turns in own.items()],
    )
