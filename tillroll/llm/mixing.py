"""Mixing sources to target weights by Sainte-Laguë apportionment.

Documents are dealt to shards.  In each shard the words that every source
owes are turned into whole blocks of equal size: block after block goes to the
source with the highest quotient of its claim and 2s + 1, where s is the
number of blocks it has.  A source's blocks are then laid over its documents
in a seeded order, as often around as its quota asks, so that only the
document in which the last block ends is taken in part.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbering import numbered
from tillroll.llm.common import n_words, own_columns, set_aside, staged, with_lookup

BLOCK_WORDS = 16
SHARD_WORDS = 250_000


def apportion(claims: np.ndarray, seats: int) -> np.ndarray:
    """Whole seats for each claim by the highest quotients claim / (2s + 1);
    ties go to the earlier claim.

    Rounding the exact shares gives what the method deals for a number of
    seats close by; the few that are missing or too many follow one by one."""
    total = claims.sum()
    if seats <= 0 or total <= 0:
        return np.zeros(len(claims), np.int64)
    dealt = np.floor(claims * (seats / total) + 0.5).astype(np.int64)
    missing = seats - int(dealt.sum())
    if missing > 0:
        queue = [(-c / (2 * s + 1), i) for i, (c, s) in enumerate(zip(claims.tolist(), dealt.tolist()))]
    else:
        queue = [(c / (2 * s - 1), -i) for i, (c, s) in enumerate(zip(claims.tolist(), dealt.tolist())) if s]
    heapq.heapify(queue)
    for _ in range(abs(missing)):
        i = abs(queue[0][1])
        dealt[i] += 1 if missing > 0 else -1
        if missing > 0:
            heapq.heapreplace(queue, (-claims[i] / (2 * dealt[i] + 1), i))
        elif dealt[i]:
            heapq.heapreplace(queue, (claims[i] / (2 * dealt[i] - 1), -i))
        else:
            heapq.heappop(queue)
    return dealt


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """(source, source_size, n_docs, target) per source of ``sizes`` (source, size).

    Sources in code-point order, null last, get ``weights`` in turn and share
    the total size by them.  No target exceeds ``most_repeats`` times its
    source's size: a level per weight rises until the targets add up to the
    total, and sources that it would take beyond their limit stay there."""
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    ranked = numbered(per_source.orderBy(F.col("source").asc_nulls_last()), "nth")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("nth") % len(weights)).cast("int"))
    limits = ranked.select("source", "source_size", "n_docs", weight.alias("weight"),
                           (F.col("source_size") * float(most_repeats)).alias("limit"))
    total, open_weight = limits.agg(F.sum("source_size"), F.sum("weight")).first()
    level, before = (total or 0) / (open_weight or 1), None
    while before is None or level > before:  # each turn adds sources that are full, until none is new
        full = F.col("limit") <= F.lit(level) * F.col("weight")
        taken, open_weight = limits.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, ((total - (taken or 0.0)) / open_weight if open_weight else level)
    target = F.least(F.col("limit"), F.lit(float(level)) * F.col("weight"))
    return staged(limits.select("source", "source_size", "n_docs", target.alias("target")), "sources")


def _take(shard: pd.DataFrame, most_repeats: int) -> pd.DataFrame:
    """Words taken of each document of a shard."""
    shard = shard.sort_values(["source_key", "turn", "doc_id", "size"], kind="stable").reset_index(drop=True)
    size = shard["size"].to_numpy()
    starts = np.flatnonzero(~shard["source_key"].duplicated())
    have = np.add.reduceat(size, starts)
    claims = have * shard["share"].to_numpy()[starts]
    blocks = apportion(claims, int(round(claims.sum() / BLOCK_WORDS)))
    quota = np.minimum(blocks * BLOCK_WORDS, have * most_repeats)
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(shard))))
    before = np.cumsum(size) - size
    before -= before[starts][group]
    rounds, rest = np.divmod(quota, np.maximum(have, 1))
    shard["taken"] = rounds[group] * size + np.clip(rest[group] - before, 0, size)
    return shard[["doc_id", "sig", "size", "source_size", "target", "taken"]]


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, seed: int = 7) -> DataFrame:
    """(doc_id, sig, size, source_size, target, taken) for every row of
    ``docs``: how many of its ``size`` words the mix takes, repeats counted.

    ``taken // size`` whole copies and the first ``taken % size`` words belong
    to the mix.  No document is taken more than ``most_repeats`` times.  A null
    source is a source of its own, a text without words is never taken, and
    repeated rows are separate documents.  ``sig`` is a hash of the text.
    """
    sizes = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", n_words(F.col("text")).alias("size"),
                               F.xxhash64("text").alias("sig")), "sizes")
    sources = source_targets(sizes, weights, most_repeats)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    shards = max(1, round(total / SHARD_WORDS))
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")

    # A source's documents go to so many shards that each gets a good part of
    # them, and only so many of these owe words that each owes many blocks.
    spread = F.least(F.lit(shards), F.floor((F.col("source_size") + F.col("n_docs")) / (SHARD_WORDS // 8)) + 1)
    owing = F.least(spread, F.floor(F.col("target") / (64 * BLOCK_WORDS)) + 1)
    plan = sources.select(key, "source_size", "target", spread.alias("spread"), owing.alias("owing"))
    place = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "sig"), F.col("spread"))
    dealt = with_lookup(sizes.select("doc_id", "sig", "size", key), plan, "source_key").withColumn("place", place)
    owed = staged(dealt.groupBy("source_key").agg(F.sum(F.when(F.col("place") < F.col("owing"), F.col("size"))).alias("owing_size")),
                  "owing")
    # If the chosen shards happen to hold too little, all owe their share.
    enough = F.coalesce(F.col("owing_size") >= F.col("target"), F.lit(False))
    share = (F.when(F.col("source_size") == 0, 0.0).when(~enough, F.col("target") / F.col("source_size"))
              .when(F.col("place") < F.col("owing"), F.col("target") / F.col("owing_size")).otherwise(0.0))
    return (with_lookup(dealt, owed, "source_key").withColumn("share", share)
            .withColumn("turn", F.xxhash64(F.lit(seed), "doc_id", "sig"))
            # Shares differ within a source where only some of its shards owe words, but never within a shard's part of it.
            .groupBy(F.pmod(F.xxhash64(F.lit(seed + 2), "source_key") + F.col("place"), F.lit(shards)).alias("shard"))
            .applyInPandas(lambda shard: _take(shard, most_repeats), "doc_id long, sig long, size long, source_size long, target double, taken long"))


def _first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its first ``count`` words."""
    def head(value: str, words: int) -> str:
        data = value.encode()
        parts = data.split(None, words)
        return (data[:len(data) - len(parts[-1])] if len(parts) > words else data).decode()

    @F.pandas_udf("string")
    def cut(texts: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else head(t, int(n)) for t, n in zip(texts, counts)], dtype=object)

    return cut(text, count)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: a row per copy,
    the last of which may hold only the first words of its text.  ``options``
    are those of ``mix``.  Further columns of ``docs`` stay, whatever their
    names."""
    taken = (mix(docs, **options).groupBy(F.col("doc_id").alias("_id"), F.col("sig").alias("_sig"))
             .agg(F.first("size").alias("_size"), F.sort_array(F.collect_list("taken")).alias("_taken"))
             .where(F.element_at("_taken", -1) > 0))
    repeat = Window.partitionBy("_doc", "_hash").orderBy("_doc")
    rows = (set_aside(docs).withColumns({"_doc": F.col("own_doc_id").cast("long"), "_hash": F.xxhash64("own_text")})
            .withColumn("_nth", F.row_number().over(repeat)))
    copies = (rows.join(taken, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_sig")))
              .withColumn("_words", F.get("_taken", F.col("_nth") - 1)).where("_words > 0")
              .withColumn("_copy", F.explode(F.expr("sequence(1L, cast(ceil(_words / _size) as bigint))")))
              .withColumn("_part", F.when(F.expr("_copy * _size > _words"), F.col("own_text"))))
    text = F.coalesce(_first_words(F.col("_part"), F.expr("_words % _size")), F.col("own_text"))
    return copies.withColumn("own_text", text).select(*own_columns(docs.columns))
