"""Preference pairs for training: one prompt, and a preferred and a rejected way to go on.

The prompt is the longest run of turns with which both conversations begin, written once. What
follows in each is its completion. Only the assistant's words are to be learned, so each completion
comes with the spans of text that count; the rest is masked.

Everything is a DataFrame expression. A turn is written as a header with its role, its text, and an
end mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, END = "<|%s|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def header(turn: Column) -> Column:
    return F.format_string(HEADER, F.coalesce(turn["role"], F.lit("unknown")))


def body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(header(t), body(t))), "")


def learned_spans(turns: Column) -> Column:
    """``array<struct<start, end>>`` of the assistant's texts and end marks in the rendered turns, in
    code points from 0, the end exclusive."""
    size = F.transform(turns, lambda t: F.struct(F.length(header(t)).alias("head"), F.length(body(t)).alias("body"), t["role"].alias("role")))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, t: Column) -> Column:
        start = state["at"] + t["head"]
        end = start + t["body"]
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["role"] == LEARNED_ROLE, F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(size, zero, step, lambda s: s["spans"])


def preference_pairs(turns: DataFrame) -> DataFrame:
    """``pair_id, shared_turns, prompt, chosen, chosen_spans, rejected, rejected_spans`` from rows of
    ``pair_id, preferred, turn, role, text``.

    Turns are equal if role and text are (null equals null). Turns with the same number are ordered by
    role and text, those without one come first. Where one conversation goes on from the end of the
    other, the shorter has an empty completion; so has a side that is missing. Rows without a side are
    left out."""
    turn = F.struct("turn", "role", "text")
    side = lambda preferred: F.array_sort(F.collect_list(F.when(F.col("preferred") == preferred, turn)))
    pairs = turns.groupBy("pair_id").agg(side(True).alias("chosen"), side(False).alias("rejected"))
    equal = F.zip_with("chosen", "rejected", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    differ = F.array_position(F.slice(equal, 1, shorter), False)
    pairs = pairs.withColumn("shared_turns", F.when(differ > 0, differ - 1).otherwise(shorter).cast("int"))
    rest = lambda turns: F.slice(turns, F.col("shared_turns") + 1, F.size(turns))
    return pairs.select(
        "pair_id", "shared_turns", rendered(F.slice("chosen", 1, F.col("shared_turns"))).alias("prompt"),
        rendered(rest("chosen")).alias("chosen"), learned_spans(rest("chosen")).alias("chosen_spans"),
        rendered(rest("rejected")).alias("rejected"), learned_spans(rest("rejected")).alias("rejected_spans"),
    )
