"""Preference records for chat models from pairs of conversations.

A chosen and a rejected conversation usually start alike. Their longest
common prefix of turns is rendered once as the prompt; what follows on each
side is its completion, with a mask that marks the text to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before and after a turn's text; ``{role}`` is the speaker.
OPENING = "<|{role}|>\n"
CLOSING = "<|end|>\n"
#: The speaker whose turns a model learns.
LEARNED = "assistant"


def format_preferences(turns: DataFrame) -> DataFrame:
    """One record for each ``pair_id`` of ``turns`` (``pair_id, side, turn, role, text``).

    ``side`` is chosen or rejected; rows of other sides are ignored. Turns are
    taken by number, and those of one number by role and text; an exact repeat
    of a turn counts once. A null role is ``user``, a null text empty.

    Returns ``pair_id, prompt, prompt_turns, chosen, chosen_mask, rejected,
    rejected_mask``. The prompt holds the turns that both sides share from the
    start. A mask lists the parts of a completion to learn from, as start and
    end characters: each assistant text with its end mark. If one side is
    missing, or is the start of the other, its completion is empty.
    """
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    side = lambda name: F.sort_array(F.collect_set(F.when(F.col("side") == name, turn))).alias(name)
    pairs = turns.where(F.col("side").isin("chosen", "rejected")).groupBy("pair_id").agg(side("chosen"), side("rejected"))
    said = lambda t: F.struct(t["role"], t["text"])
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(said(a) == said(b), F.lit(False)))
    differs = F.array_position(same, False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int")
    after = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.size(name), F.lit(1)))
    return pairs.withColumn("prompt_turns", shared).select(
        "pair_id",
        _rendered(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
        "prompt_turns",
        _rendered(after("chosen")).alias("chosen"),
        _mask(after("chosen")).alias("chosen_mask"),
        _rendered(after("rejected")).alias("rejected"),
        _mask(after("rejected")).alias("rejected_mask"),
    )


def _opening(turn: Column) -> Column:
    before, after = OPENING.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), t["text"], F.lit(CLOSING))), "")


def _mask(turns: Column) -> Column:
    """Start and end, in the rendered text, of each learned turn's text and end mark."""
    closing = len(CLOSING.rstrip("\n"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def add(done: Column, t: Column) -> Column:
        begin = done["at"] + F.length(_opening(t))
        end = begin + F.length(t["text"])
        span = F.array(F.struct(begin.alias("start"), (end + closing).alias("end")))
        spans = F.when(t["role"] == LEARNED, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((end + len(CLOSING)).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda done: done["spans"])
