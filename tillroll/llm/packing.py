"""Packing documents into training sequences of fixed length.

Documents longer than a sequence are cut; the pieces are dealt to shards and
each shard is packed by best fit, largest piece first.  Open bins are kept in
the order of their residual space, and each carries one bitmap of the sources
and one of the duplicate clusters it holds.  The search starts at the
tightest bin that has room and goes on to its successors until the bitmaps
show no conflict, so a piece always gets the tightest compatible bin.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import n_words, staged, with_lookup

SHARD_PIECES = 2048
LOOK_AT_ONCE = 64


def _bits(values: np.ndarray) -> np.ndarray:
    """A bit number for every value that occurs twice or more, -1 for others
    and for null (code -1): what occurs once can't conflict."""
    codes, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = (counts > 1) & (codes != -1)
    return np.where(shared, np.cumsum(shared) - 1, -1)[inverse]


def best_fit(lengths: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int,
             most_of_source: int) -> np.ndarray:
    """Bin number of each piece, taken in the given order.

    A bin holds no two pieces of one cluster, and of one source at most
    ``most_of_source``: its bitmap marks the sources that have reached it."""
    source_bit, cluster_bit = _bits(sources), _bits(clusters)
    full_of = np.zeros((len(lengths), source_bit.max(initial=-1) // 64 + 1), np.uint64)
    holds = np.zeros((len(lengths), cluster_bit.max(initial=-1) // 64 + 1), np.uint64)
    in_bin: dict[tuple[int, int], int] = {}
    residuals, order = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = used = 0
    out = np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths):
        s, c = int(source_bit[i]), int(cluster_bit[i])
        at, chosen = int(np.searchsorted(residuals[:opened], length)), -1
        while at < opened and chosen < 0:
            bins = order[at:min(at + LOOK_AT_ONCE, opened)]
            conflict = np.zeros(len(bins), np.uint64)
            if s >= 0:
                conflict |= full_of[bins, s >> 6] >> np.uint64(s & 63)
            if c >= 0:
                conflict |= holds[bins, c >> 6] >> np.uint64(c & 63)
            free = np.flatnonzero(conflict & np.uint64(1) == 0)
            if len(free):
                at, chosen = at + int(free[0]), int(bins[free[0]])
            else:
                at += len(bins)
        if chosen < 0:
            chosen, left, used = used, capacity - length, used + 1
        else:
            left = residuals[at] - length
            residuals[at:opened - 1], order[at:opened - 1] = residuals[at + 1:opened].copy(), order[at + 1:opened].copy()
            opened -= 1
        if s >= 0:
            in_bin[chosen, s] = in_bin.get((chosen, s), 0) + 1
            if in_bin[chosen, s] >= most_of_source:
                full_of[chosen, s >> 6] |= np.uint64(1 << (s & 63))
        if c >= 0:
            holds[chosen, c >> 6] |= np.uint64(1 << (c & 63))
        if left:
            to = int(np.searchsorted(residuals[:opened], left))
            residuals[to + 1:opened + 1], order[to + 1:opened + 1] = residuals[to:opened].copy(), order[to:opened].copy()
            residuals[to], order[to] = left, chosen
            opened += 1
        out[i] = chosen
    return out


def pack(docs: DataFrame, capacity: int = 2048, most_of_source: int = 2, cluster: Column | None = None,
         merged: DataFrame | None = None, seed: int = 3) -> DataFrame:
    """(bin_id, doc_id, start, length, offset): where each piece of a document
    lies in the packed sequences of ``capacity`` words.

    ``start`` is the piece's first word in its document and ``offset`` its
    place in the sequence.  No sequence holds two pieces of one duplicate
    cluster (``cluster``; by default documents with equal text) or more than
    ``most_of_source`` pieces of one source.  ``merged`` (cluster, into) joins
    clusters, named by the ``xxhash64`` of ``cluster`` or of the text, into
    larger ones; those it doesn't list stay as they are.  Texts without words
    take no space and give no row.  A null source conflicts with none.
    Repeated rows are packed as often as they occur, each in another sequence.
    """
    same = F.xxhash64("text") if cluster is None else F.xxhash64(cluster)
    sizes = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                               F.when(F.col("source").isNull(), -1).otherwise(F.xxhash64("source")).alias("source"),
                               same.alias("cluster"), n_words(F.col("text")).alias("size")).where("size > 0"), "pieces")
    if merged is not None:
        sizes = staged(with_lookup(sizes, staged(merged, "clusters"), "cluster").select(
            "doc_id", "source", F.coalesce("into", "cluster").alias("cluster"), "size"), "pieces")
    pieces = (sizes.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1,
                                                             F.lit(capacity).cast("long"))))
              .withColumn("length", F.least(F.col("size") - F.col("start"), F.lit(capacity))))
    total = sizes.agg(F.sum(F.ceil(F.col("size") / capacity))).first()[0] or 0
    shards = max(1, round(total / SHARD_PIECES))

    def fill(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "doc_id", "start", "cluster"], ascending=[False, True, True, True],
                                  kind="stable")
        bins = best_fit(*(shard[c].to_numpy() for c in ("length", "source", "cluster")), capacity, most_of_source)
        shard["bin_id"] = key[0] * (1 << 32) + bins
        shard["offset"] = shard.groupby("bin_id")["length"].cumsum() - shard["length"]
        return shard[["bin_id", "doc_id", "start", "length", "offset"]]

    shard = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start", "cluster"), F.lit(shards)).alias("shard")
    return pieces.groupBy(shard).applyInPandas(
        fill, "bin_id long, doc_id long, start long, length long, offset long")
