"""Preference pairs for training: a shared prompt and two completions with the parts to learn from.

A pair holds a chosen and a rejected conversation. The longest run of turns that both begin with is
rendered once as the prompt; what follows are the completions, in which only the assistant's words count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before a turn's role, between role and text, and after a turn.
OPEN, BREAK, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"


def conversations_of(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` with its turns in order as ``messages``; ties are ordered by role and text."""
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("messages"))


def _plain(text: Column) -> Column:
    """A turn's own text, in which nothing can pass for a turn's marks."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), _plain(turn["role"]), F.lit(BREAK))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _plain(t["text"]), F.lit(CLOSE))), "")


def _learned(turns: Column, role: str) -> Column:
    """Ranges of the rendered turns that hold what ``role`` says, with the closing mark, in characters."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(_head(turn))
        end = begin + F.length(_plain(turn["text"])) + len(CLOSE)
        spans = F.when(turn["role"] == role, F.concat(done["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"))))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda done: done["spans"])


def preference_pairs(pairs: DataFrame, role: str = "assistant") -> DataFrame:
    """Prompt and masked completions of every pair.

    ``pairs`` has ``pair_id`` and the arrays ``chosen`` and ``rejected`` of turns with ``role`` and ``text``.
    Returns ``pair_id``, ``shared_turns``, ``prompt``, ``chosen``, ``chosen_learned``, ``rejected``,
    ``rejected_learned`` and ``usable``. The ``learned`` arrays hold the ranges of a completion that count
    for the loss: what ``role`` says there. ``usable`` is false if either completion has none, as when a
    conversation is the beginning of the other. Turns are equal if role and text are, nulls included; null
    texts are rendered empty and a null array has no turns. Repeated pairs and null ids give rows like any
    other; other columns are ignored.
    """
    turns = "array<struct<role:string,text:string>>"
    rows = pairs.select("pair_id", *(F.coalesce(F.col(c).cast(turns), F.array().cast(turns)).alias(c) for c in ("chosen", "rejected")))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with(F.slice("chosen", 1, shorter), F.slice("rejected", 1, shorter), lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, False).cast("int")
    rows = rows.withColumn("shared_turns", F.when(differs > 0, differs - 1).otherwise(shorter))
    rest = {c: F.slice(c, F.col("shared_turns") + 1, F.size(c)) for c in ("chosen", "rejected")}
    rows = rows.select("pair_id", "shared_turns", F.slice("chosen", 1, F.col("shared_turns")).alias("prompt"), *(r.alias(c) for c, r in rest.items()))
    learned = {c: _learned(F.col(c), role) for c in rest}
    result = rows.select(
        "pair_id", "shared_turns", _rendered(F.col("prompt")).alias("prompt"),
        _rendered(F.col("chosen")).alias("chosen"), learned["chosen"].alias("chosen_learned"),
        _rendered(F.col("rejected")).alias("rejected"), learned["rejected"].alias("rejected_learned"),
    )
    return result.withColumn("usable", (F.size("chosen_learned") > 0) & (F.size("rejected_learned") > 0))
