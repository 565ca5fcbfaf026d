"""Clustering vectors around centroids by a Walsh-Hadamard progressive search.

Vectors and centroids are turned into integers and transformed by the Walsh
functions, ordered from coarse to fine.  The squared differences of the
coefficients add up to the squared distance times the number of components,
so their sum over the first few is a lower bound of the whole.  A search
finishes the centroid that looks nearest on the coarsest coefficients, then
adds finer ones for the others and drops each as soon as its sum is greater
than that full distance.  Only centroids that never exceed it are compared to
the last coefficient.  All sums are integers, so ties are ties.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import staged

#: Components are multiples of 1 / SCALE, rounded down.
SCALE = 1024
#: Components from this size on are out of range: distances might not fit 64 bits.
LARGEST = 2 ** 17
#: Transformed components up to this size can be squared and summed in 64 bits.
SAFE = 2 ** 30


def walsh_functions(size: int) -> np.ndarray:
    """The Walsh functions of a power of two as columns, fewest sign changes first."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < size:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows, axis=1) != 0).sum(axis=1), kind="stable")].T


def transformed(vectors: np.ndarray) -> np.ndarray:
    """Exact Walsh-Hadamard transform of integer row vectors.  Doubles hold
    every intermediate sum exactly; Python integers take over where squares
    would not fit 64 bits."""
    out = (vectors.astype(np.float64) @ walsh_functions(vectors.shape[1]).astype(np.float64)).astype(np.int64)
    return out.astype(object) if out.size and np.abs(out).max() >= SAFE else out


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each integer row vector the number of the nearest centroid (the
    smaller one of a tie) and the squared distance to it."""
    size = vectors.shape[1]
    v, c = transformed(vectors), transformed(centroids)
    if v.dtype != c.dtype:
        v, c = v.astype(object), c.astype(object)

    def gap(rows: np.ndarray, cols: np.ndarray, start: int, stop: int) -> np.ndarray:
        return ((v[rows, start:stop] - c[cols, start:stop]) ** 2).sum(axis=1)

    n, k = len(v), len(c)
    at = min(4, size)
    every = np.arange(n)
    sums = np.stack([gap(every, np.full(n, j), 0, at) for j in range(k)], axis=1)
    first = sums.argmin(axis=1)
    full = sums[every, first] + gap(every, first, at, size)
    open_ = sums <= full[:, None]
    open_[every, first] = False
    while at < size:
        rows, cols = np.nonzero(open_)
        sums[rows, cols] += gap(rows, cols, at, 2 * at)
        open_[rows, cols] = sums[rows, cols] <= full[rows]
        at *= 2
    sums[every, first] = full
    open_[every, first] = True
    # Dropped centroids are strictly farther than the finished one.
    best = np.where(open_, sums, full[:, None] + 1).argmin(axis=1)
    return best, sums[every, best] // size


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Number of vectors and component sums per cluster, for as many rows as
    there are centroids and components."""
    size = centroids.shape[1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["ints"], size)
                chosen, _ = nearest(x, centroids)
                counts += np.bincount(chosen, minlength=len(centroids))
                for j in np.unique(chosen):
                    sums[j] += x[chosen == j].sum(axis=0)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(centroids)), "n": counts,
                                          "sums": pa.array(list(sums), pa.list_(pa.int64()))})

    rows = (vectors.select("ints").mapInArrow(partial, "cluster long, n long, sums array<long>").where("n > 0")
            .select("cluster", "n", F.posexplode("sums").alias("at", "part"))
            .groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
            .collect())
    found: dict[int, tuple[int, list[int]]] = {}
    for r in rows:
        found.setdefault(r["cluster"], (r["n"], [0] * size))[1][r["at"]] = int(r["total"])
    return found


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, size: int = 64) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) per
    vector of ``vectors`` (vec_id, embedding): its centroid's number and
    components, the squared distance to it, and the sums of that distance over
    the cluster and over all vectors.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``.  Each round assigns all vectors and moves every
    centroid that has any to their mean, rounded down.

    Vectors of another length than ``size`` (a power of two), null ones and
    those with null, non-finite or out-of-range components (2**17 or more in
    size) are left out.  Repeated rows are separate vectors.  A vector without
    ``vec_id`` is clustered but never a first centroid.  Further columns are
    ignored; without any usable vector the result is empty.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    usable = (F.size("embedding") == size) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    rows = staged(vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", whole.alias("ints")), "vectors")
    start = (rows.where("vec_id is not null")
             .select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("turn"), "ints")
             .orderBy("turn", "ints").limit(clusters).collect())
    centroids = np.array([r["ints"] for r in start], np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        moved = centroids.copy()
        for j, (n, sums) in _cluster_sums(rows, centroids).items():
            moved[j] = [total // n for total in sums]
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(centroids):
                chosen, distance = nearest(_matrix(batch["ints"], size), centroids)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(chosen, pa.int32()),
                                                  pa.array(distance.astype(np.int64))], ["vec_id", "cluster", "distance"])

    id_type = dict(rows.dtypes)["vec_id"]
    found = staged(rows.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    # One row per centroid.
    inertia = {r["cluster"]: int(r["part"]) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("part")).collect()}
    total = Decimal(sum(inertia.values()))
    summary = found.sparkSession.createDataFrame(
        [(j, c, Decimal(inertia.get(j, 0)), total) for j, c in enumerate(centroids.tolist())],
        "cluster int, centroid array<long>, part decimal(38,0), total decimal(38,0)")
    return found.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", F.col("part").try_cast("long").alias("cluster_inertia"),
        F.col("total").try_cast("long").alias("inertia"), "centroid")
