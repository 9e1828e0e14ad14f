"""Format preference pairs for training, in DataFrame operations alone.

A pair is two versions of a conversation, one preferred.  The turns that both begin with
become the prompt, rendered once; what follows becomes two completions, each with the
spans of characters that a model should learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before and after a turn's text.
OPEN = "<|{role}|>\n"
CLOSE = "<|end|>\n"


def _header(turn: Column) -> Column:
    before, after = OPEN.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(after))


def _learned(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(CLOSE))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _learned(t))), "")


def _spans(turns: Column, role: str) -> Column:
    """Start and end, in characters, of each of the role's texts with its end mark in the rendered turns."""
    empty = F.array().cast("array<struct<start: int, end: int>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_header(turn))
        end = begin + F.length(_learned(turn))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        own = F.coalesce(turn["role"] == role, F.lit(False))
        return F.struct(end.alias("at"), F.when(own, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def format_preferences(turns: DataFrame, role: str = "assistant") -> DataFrame:
    """One row per pair: ``pair_id``, ``prompt``, ``chosen``, ``rejected`` and the spans to learn from in each completion.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``, ``role`` and
    ``text``.  The prompt is the longest run of first turns with equal role and text on
    both sides, nulls included; a null role or text is rendered empty.  Repeated rows count
    once, turns without a pair_id are left out, and turns of one number are ordered by role and text.  When one side is missing or
    only continues the other, the shorter completion is empty.
    """
    said = F.struct("turn", "role", "text")
    sides = turns.filter("pair_id is not null").groupBy("pair_id").agg(*[
        F.sort_array(F.collect_set(F.when(F.col("side") == side, said))).alias(side) for side in ("chosen", "rejected")
    ])
    chosen, rejected = F.col("chosen"), F.col("rejected")
    shorter = F.least(F.size(chosen), F.size(rejected))

    def equal(turn: Column, at: Column) -> Column:
        other = F.get(rejected, at)
        return turn["role"].eqNullSafe(other["role"]) & turn["text"].eqNullSafe(other["text"])

    differs = F.array_position(F.transform(F.slice(chosen, F.lit(1), shorter), equal), F.lit(False))
    split = sides.withColumn("common", F.when(differs > 0, differs - 1).otherwise(shorter).cast("int")).select(
        "pair_id", F.slice(chosen, F.lit(1), F.col("common")).alias("prompt"),
        *[F.slice(F.col(s), F.col("common") + 1, F.size(s)).alias(s) for s in ("chosen", "rejected")],
    )
    return split.select(
        "pair_id", *[_rendered(F.col(c)).alias(c) for c in ("prompt", "chosen", "rejected")],
        *[_spans(F.col(c), role).alias(f"{c}_learned") for c in ("chosen", "rejected")],
    )
