"""Rendering of conversations for chat training, once from each participant's side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"


def _safe(text: Column) -> Column:
    """Text that can't be read as a turn marker."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def rotate(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation and participant: ``conv_id``, ``speaker``, ``rendered`` and ``masks``.

    The participant's turns are rendered as the assistant's, the others' as
    those of users with their names; system turns stay as they are and are no
    participant's.  ``masks`` has the character ranges [start, end) to learn
    from: the assistant's words with their end marker.

    Turns are put in order of turn number, then speaker and text, NULLs first.
    A turn sent twice with all four values equal counts once.  A NULL text is
    an empty turn, a NULL or blank speaker is named ``unknown``.  Rows without a
    conversation id belong to no conversation and are left out; a conversation
    of system turns alone gives no row.  A conversation is one text, so its
    turns meet in one task; conversations don't.
    """
    name = F.when(F.trim(speaker) == "", None).otherwise(F.col(speaker))
    rows = turns.select(
        F.col(conv).alias("conv_id"), F.col(turn).alias("turn"), F.regexp_replace(_safe(F.coalesce(name, F.lit("unknown"))), r"\s+", " ").alias("speaker"),
        _safe(F.coalesce(F.col(text), F.lit(""))).alias("text"),
    ).where("conv_id IS NOT NULL")
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_set(F.struct("turn", "speaker", "text"))).alias("turns"))
    people = F.array_distinct(F.transform(F.filter("turns", lambda t: t["speaker"] != SYSTEM), lambda t: t["speaker"]))
    each = talks.select("conv_id", "turns", F.explode(people).alias("speaker"))
    own = lambda t: t["speaker"] == F.col("speaker")
    heads = lambda t: F.when(own(t), F.lit("assistant")).when(t["speaker"] == SYSTEM, F.lit(SYSTEM)).otherwise(F.concat(F.lit("user name="), t["speaker"]))
    parts = F.transform("turns", lambda t: F.struct(F.concat(F.lit(OPEN), heads(t), F.lit("\n")).alias("head"), F.concat(t["text"], F.lit(CLOSE)).alias("body"), own(t).alias("own")))
    shown = each.select("conv_id", "speaker", parts.alias("parts"))
    zero = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("masks"))

    def step(done: Column, p: Column) -> Column:
        start = done["at"] + F.length(p["head"])
        end = start + F.length(p["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(p["own"], F.concat(done["masks"], span)).otherwise(done["masks"]).alias("masks"))

    return shown.select(
        "conv_id", "speaker", F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "").alias("rendered"),
        F.aggregate("parts", zero, step, lambda x: x["masks"]).alias("masks"),
    )
