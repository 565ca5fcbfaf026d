"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are scaled to length one, projected on seeded Gaussian directions and
quantised to cells of a fixed width.  The cells of several projections form a
bucket key; several tables of such keys make it very likely that two near
vectors share a bucket somewhere.  All pairs of a bucket are then checked by
exact cosine in double precision, inside the task: it returns a count per
vector and enough links to connect the bucket, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.components import connected_components
from tillroll.llm.common import key_runs, run_bounds, staged

WIDTH = 2.0
ROWS_AT_ONCE = 512


def meeting_chance(distance: float, width: float = WIDTH) -> float:
    """Probability that one quantised projection puts two points at this
    distance into the same cell."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def plan_tables(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """(projections per key, tables): enough projections that an unrelated
    pair shares a bucket about once per ``rows``, and enough tables that a
    pair at ``cosine`` is found with probability ``recall``."""
    apart = meeting_chance(math.sqrt(2))
    near = meeting_chance(max(math.sqrt(max(2 - 2 * cosine, 0)), 1e-3))
    projections = max(8, math.ceil(math.log(max(rows, 2)) / -math.log(apart)))
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - near ** projections))


def _unit(vectors) -> np.ndarray:
    """Rows of length one.  Scaling by the largest component first keeps
    squares of very large or small numbers finite."""
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _table_keys(projections: int, tables: int, seed: int):
    """Column function: the bucket key of a vector in each table."""
    @F.pandas_udf("array<long>")
    def keys(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        sizes = vectors.map(len)
        out = pd.Series([None] * len(vectors), index=vectors.index, dtype=object)
        for size in sizes.unique():
            rng = np.random.default_rng([seed, int(size)])
            lines = rng.standard_normal((int(size), tables * projections))
            offsets = rng.uniform(0, WIDTH, tables * projections)
            mix = rng.integers(1, 2 ** 62, projections, dtype=np.int64) | 1
            own = vectors[sizes == size]
            cells = np.floor((_unit(own) @ lines + offsets) / WIDTH).astype(np.int64)
            with np.errstate(over="ignore"):
                hashed = (cells.reshape(len(own), tables, projections) * mix).sum(axis=2) + int(size)
            for i, k in zip(own.index, hashed):
                out[i] = k
        return out

    return keys


def _bucket(x: np.ndarray, keys: np.ndarray, table: int, copies: np.ndarray, block: np.ndarray, cross: bool,
            cosine: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Counts of near vectors and connecting links of one bucket.  A pair
    counts only in the first table where it meets, and with ``cross`` only if
    its vectors belong to different blocks."""
    n = len(x)
    near = np.zeros((n, n), bool)
    for at in range(0, n, ROWS_AT_ONCE):
        rows = slice(at, at + ROWS_AT_ONCE)
        part = x[rows] @ x.T >= cosine
        for t in range(table):
            part &= keys[rows, t, None] != keys[None, :, t]
        if cross:
            part &= block[rows, None] != block[None, :]
        near[rows] = part
    np.fill_diagonal(near, False)
    left, links = np.ones(n, bool), []
    for first in range(n):
        if not left[first]:
            continue
        left[first], reached = False, [first]
        while reached:
            at = reached.pop()
            found = np.flatnonzero(near[at] & left)
            left[found] = False
            links += [(at, int(i)) for i in found]
            reached += found.tolist()
    return near @ copies, links


def near_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.999, seed: int = 11,
                 most_in_bucket: int = 2048) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``
    (vec_id, embedding, label).

    Two vectors of the same label are linked if their cosine is at least
    ``cosine``; ``recall`` is the chance that a pair just at that limit is
    found.  ``component_id`` is the smallest ``vec_id`` that links reach and
    ``kept`` marks it.  Vectors without a label or id, and those that are
    null, empty, zero or hold a null or non-finite component, link with
    nothing.  Equal vectors are compared once and counted as often as they
    occur.  A bucket of over ``most_in_bucket`` vectors is dealt to several
    tasks, each of which compares two of its blocks.
    """
    value = F.col("embedding").cast("array<double>")
    odd = F.exists(value, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & value.isNotNull()
              & F.coalesce(~odd, F.lit(False)) & F.exists(value, lambda v: v != 0))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding",
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    groups = staged(rows.where("usable").groupBy("label", "embedding")
                    .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    projections, tables = plan_tables(groups.count(), cosine, recall)
    keyed = staged(groups.withColumn("keys", _table_keys(projections, tables, seed)("embedding")), "vectors")
    met = keyed.select("*", F.posexplode("keys").alias("table", "key"))
    size = (met.groupBy("label", "table", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
            .withColumn("blocks", F.ceil(F.col("size") / most_in_bucket).cast("int")))
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.col("other")
    dealt = (met.join(size, ["label", "table", "key"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "embedding", "copies", "keys", "table", "own",
                     F.xxhash64("label", "table", "key", F.least("own", other), F.greatest("own", other)).alias("task"),
                     (F.least("own", other) != F.greatest("own", other)).alias("cross")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in key_runs(batches, ("task",)):
            bounds = run_bounds(whole.column("task").to_numpy())
            for a, b in zip(bounds, bounds[1:]):
                run = whole.slice(a, b - a)
                ids, own, copies = (run.column(c).to_numpy() for c in ("id", "own", "copies"))
                counts, links = _bucket(_unit(run.column("embedding").to_pylist()),
                                        np.array(run.column("keys").to_pylist(), np.int64),
                                        run.column("table")[0].as_py(), copies, own,
                                        run.column("cross")[0].as_py(), cosine)
                has = np.flatnonzero(counts)
                pairs = np.array(links, np.int64).reshape(-1, 2)
                yield pa.record_batch({"a": np.concatenate([ids[has], ids[pairs[:, 0]]]),
                                       "b": np.concatenate([ids[has], ids[pairs[:, 1]]]),
                                       "n": np.concatenate([counts[has], np.zeros(len(pairs), np.int64)])})

    found = staged(dealt.repartition("task").sortWithinPartitions("task")
                   .mapInArrow(compare, "a long, b long, n long"), "vectors")
    reached = connected_components(found.where("n = 0"), "a", "b")
    counts = found.where("n > 0").groupBy(F.col("a").alias("counted")).agg(F.sum("n").alias("n"))
    named = (groups.join(counts, F.col("id") == F.col("counted"), "left")
             .join(reached, F.col("id") == F.col("node"), "left")
             .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    linked = rows.where("usable").join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                            F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
