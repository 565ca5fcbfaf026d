"""Targets of the source mix against a plain computation, and their being met
where sources are many, thinly spread or very large for their share."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm.mixing import mix, source_targets


def plain_targets(sizes: dict, weights: tuple, most: float) -> dict:
    """Share the total by weight and fix sources at their limit until none is above it."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    found, left = {}, sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in found]
        level = left / (sum(weight[s] for s in open_) or 1)
        full = [s for s in open_ if weight[s] * level > most * sizes[s]]
        if not full:
            return found | {s: weight[s] * level for s in open_}
        found |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)


@pytest.mark.parametrize("most", [1, 3])
def test_targets_are_those_of_a_plain_computation(spark, most):
    sizes = {None: 40, "": 0, "a": 3, "b": 1000, "é": 70, "\U0001f600": 9, "￿": 30, "c": 5, "d": 2, "e": 900}
    rows = spark.createDataFrame([(s, n) for s, size in sizes.items() for n in (size // 2, size - size // 2)], "source string, size long")
    got = {r["source"]: r["target"] for r in source_targets(rows, (5, 2, 1), most).collect()}
    assert got == pytest.approx(plain_targets(sizes, (5, 2, 1), most))


def test_every_source_comes_near_its_target(spark):
    small = spark.range(100_000).select(F.col("id").alias("doc_id"), F.format_string("s%06d", "id").alias("source"),
                                        F.repeat(F.lit("w "), 60).alias("text"))
    large = spark.range(200_000, 202_000).select(F.col("id").alias("doc_id"), F.lit("large").alias("source"),
                                                 F.repeat(F.lit("w "), 2000).alias("text"))
    # Many short documents of one source.
    thin = spark.range(300_000, 303_000).select(F.col("id").alias("doc_id"), F.lit("thin").alias("source"), F.lit("a b").alias("text"))
    docs = small.unionByName(large).unionByName(thin)
    found = mix(docs).join(docs.select("doc_id", "source"), "doc_id")
    off = (found.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size"))
           .withColumn("off", F.abs(F.col("taken") - F.col("target"))))
    worst = off.orderBy(F.desc(F.col("off") - F.col("target") * 0.02)).limit(5).collect()
    assert all(r["off"] <= 16 + 0.02 * r["target"] for r in worst), worst
    named = {r["source"]: r for r in off.where("source in ('large', 'thin')").collect()}
    assert named["large"]["target"] < 1000 < named["large"]["size"] and named["large"]["taken"] > 0
