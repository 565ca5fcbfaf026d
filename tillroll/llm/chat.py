"""Collapse of cumulative chat logs, and rendering for training.

Services often log a conversation again after every turn.  Each log gets a
rolling hash per turn, over everything said so far; a log whose last hash is
an earlier hash of a longer log is a snapshot of it.  Anti-joins drop those
before anything is rendered.  Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import staged

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _rolling(turns: Column) -> Column:
    """Two 64-bit hashes of the first 1, 2, ... turns, newest first."""
    start = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.lit(1).cast("long").alias("b")))
    said = F.aggregate(turns, start, lambda hashes, turn: F.concat(F.array(F.struct(
        F.xxhash64(hashes[0]["a"], F.coalesce(turn["role"], F.lit("\x00")), F.coalesce(turn["text"], F.lit("\x00"))).alias("a"),
        F.xxhash64(hashes[0]["b"], F.coalesce(turn["text"], F.lit("\x00")), F.coalesce(turn["role"], F.lit("\x00"))).alias("b"),
    )), hashes))
    return F.slice(said, 1, F.size(said) - 1)


def render(turns: Column) -> Column:
    """The turns in ChatML.  Marks inside a text are broken up, so that no
    text can open or close a turn; a null role becomes ``user``."""
    def plain(value: Column) -> Column:
        return F.replace(F.replace(value, F.lit(OPEN), F.lit("<| im_start |>")), F.lit(CLOSE), F.lit("<| im_end |>"))

    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(OPEN), plain(F.coalesce(t["role"], F.lit("user"))), F.lit("\n"),
        plain(F.coalesce(t["text"], F.lit(""))), F.lit(CLOSE + "\n"))), "")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text): every conversation of ``turns`` (conv_id,
    turn, role, text) that isn't a snapshot of another one, rendered.

    A log is a snapshot if its turns are the first turns of a longer log; of
    equal logs the one with the smallest ``conv_id`` stays.  Turns are ordered
    by ``turn``, nulls first, then role and text; rows repeated within a
    conversation count once.  Rows without ``conv_id`` belong to no
    conversation and are left out.
    """
    logs = staged(turns.where("conv_id is not null")
                  .groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
                  .withColumn("said", _rolling(F.col("turns"))), "chats")
    whole = logs.select("conv_id", F.size("turns").alias("n_turns"), F.col("said")[0].alias("end"))
    parts = (logs.where(F.size("said") > 1)
             .select(F.explode(F.slice("said", 2, F.size("said") - 1)).alias("end")).distinct())
    kept = whole.groupBy("end", "n_turns").agg(F.min("conv_id").alias("conv_id")).join(parts, "end", "left_anti")
    return logs.join(kept.select("conv_id", "n_turns"), "conv_id").select(
        "conv_id", "n_turns", render(F.col("turns")).alias("text"))
