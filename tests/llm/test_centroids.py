"""Clustering by the progressive search against plain k-means on Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from corpus_rows import bag

from tillroll.llm.centroids import cluster_vectors, nearest, walsh_functions

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(vectors: list[tuple], k: int, rounds: int, seed: int) -> list[tuple]:
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors]
    turn = lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted((turn(i), v) for i, v in whole if i is not None)[:k]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda v: min((distance(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[v for _, v in whole if best(v)[1] == j] for j in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *best(v)[::-1]) for i, v in whole]
    inertia = [sum(d for _, c, d in found if c == j) for j in range(len(centroids))]
    return [(i, c, d, inertia[c], sum(inertia), tuple(centroids[c])) for i, c, d in found]


def rows_of(df) -> list[tuple]:
    return [(*r[:5], tuple(r["centroid"])) for r in df.collect()]


def test_clusters_are_those_of_plain_k_means(spark):
    draw = np.random.default_rng(4)
    x = (draw.standard_normal((150, 64)) * 0.2 + draw.integers(0, 5, (150, 1)) * 0.1).astype("f4").tolist()
    usable = [(i, v) for i, v in enumerate(x)] + [(7, x[7]), (7, x[8]), (None, x[9]), (500, [0.0] * 64), (501, [90000.5] * 64)]
    odd = [(900, None), (901, []), (902, x[0][1:]), (903, [None, *x[0][1:]]), (904, [math.nan, *x[0][1:]]),
           (905, [math.inf] * 64), (906, x[0] * 2)]
    table = spark.createDataFrame([(*r, "own") for r in usable + odd], SCHEMA)
    got = cluster_vectors(table, clusters=8, rounds=4, seed=3)
    assert bag(rows_of(got)) == bag(plain_clusters(usable, 8, 4, 3))
    few = spark.createDataFrame([(*r, "own") for r in usable[:3]], SCHEMA)
    assert bag(rows_of(cluster_vectors(few))) == bag(plain_clusters(usable[:3], 8, 10, 3))
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("spread", [3, 1000, 2 ** 30])
def test_the_search_finds_the_first_of_the_nearest(spread):
    draw = np.random.default_rng(spread)
    v, c = draw.integers(-spread, spread, (400, 16)), draw.integers(-spread, spread, (9, 16))
    c[5] = c[2]
    want = [min((sum((x - y) ** 2 for x, y in zip(a, b)), j) for j, b in enumerate(c.tolist())) for a in v.tolist()]
    chosen, distance = nearest(v, c)
    assert list(zip(distance.tolist(), chosen.tolist())) == want


def test_walsh_functions_are_orthogonal_and_ordered():
    h = walsh_functions(64)
    assert (h.T @ h == 64 * np.eye(64)).all()
    assert (np.diff(h, axis=0) != 0).sum(axis=0).tolist() == list(range(64))
