"""Near-duplicate documents by SimHash with a pigeonring filter.

A fingerprint of 64 bits is cut into ``max_bits + 1`` segments laid out in a
ring.  If two fingerprints differ in at most ``max_bits`` bits, the pigeonring
principle promises a start segment from which every chain of l consecutive
segments differs in at most ``l * max_bits / segments`` bits.  So the first
segment of the chain is equal and the first two differ in one bit at most:
that pair of segments is the key under which candidates meet, and the longer
chains prune them before the full distance is taken.

Only distinct fingerprints are compared, so exact copies cost one row however
many there are.  Within a bucket, a search from fingerprint to fingerprint
returns one link per member instead of all pairs; connected components of the
links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.components import connected_components
from tillroll.llm.common import key_runs, run_bounds, staged

BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words.

    A-Z count as a-z.  Repeated shingles weigh as often as they occur, and a
    text shorter than a shingle is one shingle."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    first, last = starts[:n].tolist(), ends[width - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42)
                              for a, b in zip(first[at:at + BLOCK], last[at:at + BLOCK])), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """``fingerprint`` as a column expression."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _segments(count: int) -> list[tuple[int, int]]:
    """(shift, width) of the ring's segments."""
    edges = [round(i * 64 / count) for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _each_flipped(flips: Column, base: Column, near: Column) -> Column:
    return F.transform(flips, lambda x: base + near.bitwiseXOR(x))


def _candidate_keys(fp: Column, segments: list[tuple[int, int]]) -> Column:
    """Keys (start segment, its bits, next segment's bits) under which two
    fingerprints meet if the first segments agree and the second ones differ
    in at most one bit: of two such values exactly one has even parity, and
    that one also takes the keys of its one-bit neighbours."""
    keys = []
    for i, (shift, width) in enumerate(segments):
        after, span = segments[(i + 1) % len(segments)]
        own = F.shiftrightunsigned(fp, shift).bitwiseAND((1 << width) - 1)
        near = F.shiftrightunsigned(fp, after).bitwiseAND((1 << span) - 1)
        base = F.shiftleft(own, span) + F.lit(i << 57)
        flips = F.array(*[F.lit(0), *[F.lit(1 << b) for b in range(span)]]).cast("array<long>")
        spread = F.when(F.bit_count(near) % 2 == 0, flips).otherwise(F.array(F.lit(0).cast("long")))
        keys.append(_each_flipped(spread, base, near))
    return F.flatten(F.array(*keys))


def _bucket_links(fps: np.ndarray, start: int, segments: list[tuple[int, int]], max_bits: int) -> list[tuple[int, int]]:
    """Links (index, index) that connect what is near in one bucket.  Each
    fingerprint that the search reaches is compared with those not yet
    reached, through ever longer chains and then over all bits."""
    masks, mask = [], np.uint64(0)
    for chain in range(1, len(segments) + 1):
        shift, width = segments[(start + chain - 1) % len(segments)]
        mask |= np.uint64(((1 << width) - 1) << shift)
        if chain > 1:
            masks.append((mask, chain * max_bits // len(segments)))
    left, links = np.arange(len(fps)), []
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            at = reached.pop()
            differ, near = fps[left] ^ fps[at], np.arange(len(left))
            for part, budget in masks:
                near = near[np.bitwise_count(differ[near] & part) <= budget]
            found = left[near]
            links += [(at, int(x)) for x in found]
            reached += found.tolist()
            left = np.delete(left, near)
    return links


def fingerprint_links(groups: DataFrame, max_bits: int, most_in_bucket: int = 20_000) -> DataFrame:
    """(a, b): links between the ``id`` of fingerprints ``fp`` at most
    ``max_bits`` bits apart, enough to connect all that are near.

    A bucket of over ``most_in_bucket`` fingerprints is dealt to several
    tasks, each of which compares two of its blocks."""
    segments = _segments(max_bits + 1)
    keyed = groups.select("id", "fp", F.explode(_candidate_keys(F.col("fp"), segments)).alias("key"))
    large = staged(keyed.groupBy("key").count().where(F.col("count") > most_in_bucket)
                   .select("key", F.ceil(F.col("count") / most_in_bucket).cast("long").alias("blocks")), "simhash")
    part = F.lit(0).cast("long")
    if large.limit(1).count():
        own, other = F.pmod(F.xxhash64("fp"), F.col("blocks")), F.col("other")
        hot = (keyed.join(large, "key").withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select("id", "fp", "key", (F.least("own", other) * F.col("blocks") + F.greatest("own", other)).alias("part")))
        keyed = keyed.join(large, "key", "left_anti").withColumn("part", part).unionByName(hot)
    else:
        keyed = keyed.withColumn("part", part)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, ("key", "part")):
            ids, fps, keys, parts = (table.column(c).to_numpy() for c in ("id", "fp", "key", "part"))
            bounds, fps, out = run_bounds(keys, parts), fps.view(np.uint64), []
            for k in np.flatnonzero(np.diff(bounds) > 1):
                a, b = bounds[k], bounds[k + 1]
                out += [(ids[a + x], ids[a + y]) for x, y in
                        _bucket_links(fps[a:b], int(keys[a]) >> 57, segments, max_bits)]
            if out:
                pairs = np.array(out, np.int64)
                yield pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (keyed.repartition("key", "part").sortWithinPartitions("key", "part")
            .mapInArrow(link, "a long, b long"))


def near_duplicate_texts(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(cluster, into): for the ``xxhash64`` of each text with near-duplicates
    of another hash, the smallest hash in their group, unless it is its own."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    return (near_duplicates(texts, shingle_words, max_bits).where("doc_id != component_id")
            .select(F.col("doc_id").alias("cluster"), F.col("component_id").alias("into")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` that links reach, the
    document itself included.  A null or blank text has fingerprint zero and
    is linked like any other.  A row without ``doc_id`` links nothing and
    gets the component of its fingerprint, if that has any.  Repeated rows
    stay repeated; other columns are ignored.
    """
    prints = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                simhash(F.col("text"), shingle_words).alias("fp")), "simhash")
    groups = staged(prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("id")), "simhash")
    reached = connected_components(fingerprint_links(groups, max_bits), "a", "b")
    named = (groups.join(reached, groups["id"] == reached["node"], "left")
             .select("fp", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(named, "fp", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))
